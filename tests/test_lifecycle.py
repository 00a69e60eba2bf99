"""Models from training to service: registration, promotion, and scoring with what was promoted."""

import datetime as dt
import os
import threading
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest

from aspectra.operators import evaluation as ev
from aspectra.operators import model as M
from aspectra.operators import registry as reg
from aspectra.operators.dataset import validate_dataset
from aspectra.operators.registry import RegistryError
from aspectra.operators.registry_store import RegistryStore
from aspectra.plans import evaluation, models, registry, retrain, streaming
from aspectra.sources.publish import exists, folders, publish
from aspectra.sources.tables import read_table


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_promoted_model_is_compared_and_served(spark, small, tmp_path):
    state = str(tmp_path / "state")
    clock = dt.datetime(2024, 5, 5, 2)
    first = retrain.register_model(spark, small, clock, state).orderBy("created_at", ascending=False).first()["version"]
    files = sorted(os.listdir(os.path.join(state, "models", first, "weights")))
    retrain.promote_model(spark, small, first, clock, state)
    assert registry.production_model(spark, small, state).first()["version"] == first
    for job in (retrain.register_model, retrain.retrain_and_promote):
        with pytest.raises(RegistryError):
            job(spark, small, clock=clock, state_dir=state)
    assert sorted(os.listdir(os.path.join(state, "models", first, "weights"))) == files
    row = retrain.retrain_and_promote(spark, small, clock=clock + dt.timedelta(days=7), state_dir=state).first()
    assert row["production_version"] == first and row["production_accuracy"] is not None and row["reason"] is None
    served = streaming.stream_model_switch(spark, small, state, str(tmp_path / "out"))
    expected = registry.production_model(spark, small, state).first()["version"]
    assert {r["model_version"] for r in served.select("model_version").distinct().collect()} == {expected}


def test_simultaneous_promotions_are_logged_in_one_order(spark, small, tmp_path, monkeypatch):
    table = read_table(spark, small, "model_versions")
    versions = [r["version"] for r in table.select("version").limit(3).collect()]
    together, entry = threading.Barrier(3), reg.promotion_entry

    def wait(registry, log, version, clock):
        row = spark.createDataFrame(entry(registry, log, version, clock).collect(), reg.PROMOTION_LOG_SCHEMA)
        if row.first()["seq"] == 1:
            together.wait(60)  # all three have seen an empty log
        return row

    monkeypatch.setattr(reg, "promotion_entry", wait)
    with ThreadPoolExecutor(3) as pool:
        list(pool.map(lambda v: RegistryStore(table, str(tmp_path)).promote(v, dt.datetime(2024, 5, 5)), versions))
    log = RegistryStore(table, str(tmp_path)).log().orderBy("seq").collect()
    assert [r["seq"] for r in log] == [1, 2, 3] and {r["version"] for r in log} == set(versions)
    assert reg.production_version(RegistryStore(table, str(tmp_path)).current()) == log[-1]["version"]


def test_published_folder_never_changes(spark, tmp_path):
    root = str(tmp_path / "table")
    assert publish(spark.range(5), root, "part=1")
    before = spark.read.parquet(root)  # a reader that holds on to the files it has listed
    assert not publish(spark.range(9), root, "part=1")
    assert before.count() == spark.read.parquet(root).count() == 5
    assert folders(spark, root + "/none") == [] and not exists(spark, root + "/none")


def test_streams_share_a_folder(spark, small, tmp_path):
    out, topic = str(tmp_path / "out"), os.path.join(small, "review_messages.parquet")
    model = streaming.default_version(spark, small, None)
    for name in ("a", "b", "b"):
        chooser = streaming.ss.VersionChooser(spark, out, lambda: model, models.model_loader(spark, small))
        streaming.run_scoring(spark, streaming.ss.file_messages(spark, topic), chooser, out, str(tmp_path / name))
    one = streaming.stream_scoring(spark, small).count()
    assert streaming.ss.read_predictions(spark, out).count() == 2 * one > 0


def test_model_store_has_a_folder_per_version(spark, small, tmp_path):
    models.model_store(spark, small, str(tmp_path)).collect()
    versions = {r["version"] for r in read_table(spark, small, "model_weights").select("version").distinct().collect()}
    assert set(os.listdir(tmp_path)) == versions
    for v in versions:
        stored, table = M.load_stored_model(spark, str(tmp_path), v), models.model_loader(spark, small)(v)
        assert stored.tokens == table.tokens and np.array_equal(stored.weights, table.weights)


def test_empty_model_and_registry_tables(spark, small, tmp_path):
    for name in ("vocabulary", "model_weights", "model_versions"):
        read_table(spark, small, name).limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    for name in ("labelled_reviews", "head_scores"):
        os.symlink(os.path.join(small, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    assert models.model_store(spark, str(tmp_path)).isEmpty()
    assert evaluation.evaluate_model(spark, str(tmp_path)).isEmpty()


def test_missing_column_keeps_other_counts(spark, small):
    labelled = read_table(spark, small, "labelled_reviews")
    full = {r["dataset"]: r for r in validate_dataset(labelled).collect()}
    for r in validate_dataset(labelled.drop("others")).collect():
        assert not r["passed"] and r["null_review_count"] == full[r["dataset"]]["null_review_count"]
        assert 0 <= r["bad_label_count"] <= full[r["dataset"]]["bad_label_count"]


def test_version_without_test_rows_has_empty_metrics(spark, small):
    labelled, scores = (read_table(spark, small, t) for t in ("labelled_reviews", "head_scores"))
    version = scores.first()["version"]
    rows = ev.evaluate_versions(labelled.where("dataset = 'train'"), scores, version).collect()
    assert len(rows) == 1 and rows[0]["version"] == version and rows[0]["avg_accuracy"] is None


def test_retrained_model_is_served(spark, small, tmp_path):
    state = str(tmp_path / "state")
    served = streaming.retrain_and_serve(spark, small, dt.datetime(2024, 5, 5, 2), state)
    version = registry.production_model(spark, small, state).first()["version"]
    assert [r["model_version"] for r in served.select("model_version").distinct().collect()] == [version]
    assert served.count() == served.select("id").distinct().count() == streaming.stream_scoring(spark, small).count()


def test_recovered_reviews_are_not_lost_again(spark, small, tmp_path):
    lost = streaming.recover_lost_reviews(spark, small, out_dir=str(tmp_path))
    added = spark.read.parquet(str(tmp_path / "predictions"))
    known = read_table(spark, small, "sentiment_analysis").select("id")
    assert added.count() == lost.agg({"lost": "sum"}).first()[0] > 0
    assert added.select("id").union(known).distinct().count() == added.count() + known.count()
    assert streaming.recover_lost_reviews(spark, small, out_dir=str(tmp_path)).isEmpty()
