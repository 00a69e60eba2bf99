"""Streaming equals batch; restarts neither lose nor repeat rows; live rollup equals batch."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from aspectra.config import ASPECTS
from aspectra.operators import reports
from aspectra.operators import scoring as S
from aspectra.operators.model import load_linear_model
from aspectra.plans import reports as plans
from aspectra.plans.streaming import live_sentiment_rollup
from aspectra.sources import messages
from aspectra.sources.tables import read_table
from aspectra.streaming import rollup
from aspectra.streaming import scoring as ss

VERSION = "v_20240324_022349"


@pytest.fixture(scope="module")
def setup(spark, sf001):
    model = load_linear_model(read_table(spark, sf001, "vocabulary"), read_table(spark, sf001, "model_weights"),
                              VERSION)
    landing = tempfile.mkdtemp(prefix="aspectra-landing-test-")
    msgs = read_table(spark, sf001, "review_messages")
    msgs.repartition(4).write.mode("overwrite").parquet(os.path.join(landing, "topic"))
    return model, os.path.join(landing, "topic"), msgs


@pytest.fixture(scope="module")
def rollup_dir(spark, sf001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("rollup"))
    live_sentiment_rollup(spark, sf001, folder)
    return folder


def run(spark, model, topic, stop_after=None):
    out = tempfile.mkdtemp(prefix="aspectra-stream-test-")
    chooser = ss.VersionChooser(spark, out, lambda: VERSION, lambda v: model)
    fired = set()
    for _ in range(10):
        def handle(batch, batch_id):
            ss.scoring_batch(batch, batch_id, chooser, out)
            if stop_after is not None and batch_id == stop_after and batch_id not in fired:
                fired.add(batch_id)
                raise RuntimeError("stop for the test")
        q = (ss.file_messages(spark, topic, 1).writeStream.foreachBatch(handle)
             .option("checkpointLocation", os.path.join(out, "ckpt")).trigger(availableNow=True).start())
        try:
            q.awaitTermination()
            break
        except Exception:
            continue
    return ss.read_predictions(spark, out), ss.read_rejects(spark, out)


def test_stream_equals_batch_and_survives_restart(spark, setup):
    model, topic, msgs = setup
    batch = messages.decode_messages(msgs).where("valid")
    expected = {(r["partition"], r["offset"]): (r["review"], list(r["codes"]))
                for r in S.with_codes(batch, model).collect()}
    for stop in (None, 1):
        preds, rejects = run(spark, model, topic, stop)
        got = [(r["partition"], r["offset"], r["review"], [r[f"pred_{a}"] for a in
               ("price", "shipping", "outlook", "quality", "size", "shop_service", "general", "others")])
               for r in preds.collect()]
        assert len(got) == len({(p, o) for p, o, _, _ in got}) == len(expected)
        assert {(p, o): (rv, c) for p, o, rv, c in got} == expected
        assert rejects.count() == msgs.count() - len(expected)
        assert preds.select("id").distinct().count() == len(expected)


def test_rollup_equals_batch_with_late_rows(spark, sf001, tmp_path):
    preds = read_table(spark, sf001, "sentiment_analysis")
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    # Newest rows first, so later files carry older minutes (late rows).
    preds.orderBy(F.desc("processed_at")).repartitionByRange(5, F.desc("processed_at")).write.parquet(src)
    stream = spark.readStream.schema(preds.schema).option("maxFilesPerTrigger", 1).parquet(src)
    rollup.start_rollup(stream, out, str(tmp_path / "ckpt"), compact_after=2).awaitTermination()
    want = {(r["minute"], r["aspect"], r["sentiment"]): r["count"] for r in reports.minute_counts(preds).collect()}

    def counts():
        return {(r["minute"], r["aspect"], r["sentiment"]): r["count"] for r in rollup.current_counts(spark, out).collect()}

    assert counts() == want
    assert sorted(os.listdir(tmp_path / "out" / "snapshots"))[-2:] == ["upto=1", "upto=3"]
    assert [f for f in os.listdir(tmp_path / "out" / "batches" / "after=3") if f[0] != "_"] == ["batch_id=4"]
    for again in (1, 4):  # repeated batches, in a snapshot and after it
        rollup.add_batch(preds, again, out)
    assert counts() == want


def test_large_batches_are_counted_by_several_tasks(spark, sf001, tmp_path):
    preds = read_table(spark, sf001, "sentiment_analysis")
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    preds.repartition(3).write.parquet(src)
    merged = "spark.sql.adaptive.coalescePartitions.enabled"  # would put so few rows into one task
    spark.conf.set(merged, "false")
    try:
        rollup.start_rollup(spark.readStream.schema(preds.schema).parquet(src), out, str(tmp_path / "ckpt")).awaitTermination()
    finally:
        spark.conf.set(merged, "true")
    files = os.listdir(tmp_path / "out" / "batches" / "after=-1" / "batch_id=0")
    assert len([f for f in files if f.endswith(".parquet")]) == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert rollup.current_counts(spark, out).agg(F.sum("count")).first()[0] == 8 * preds.count()
    want, got = plans.dashboard_refresh(spark, sf001).collect(), plans.refresh_from_rollup(spark, sf001, rollup_dir=out).collect()
    assert {tuple(r) for r in got} == {tuple(r) for r in want}


def test_counts_of_one_split_are_stored_by_size(spark, tmp_path):
    time = F.lit("2024-01-01").cast("timestamp_ntz") + F.make_dt_interval(mins=F.col("id").cast("int"))
    preds = spark.range(0, 20000, numPartitions=1).select(time.alias("processed_at"), *[F.lit(1).alias(f"pred_{a}") for a in ASPECTS])
    size = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    spark.conf.set(size, "10k")
    try:
        rollup.add_batch(preds, 0, str(tmp_path / "large"))
    finally:
        spark.conf.unset(size)
    rollup.add_batch(preds.limit(20), 0, str(tmp_path / "small"))
    count = {k: len([f for f in os.listdir(tmp_path / k / "batches" / "after=-1" / "batch_id=0") if f.endswith(".parquet")])
             for k in ("large", "small")}
    assert count["large"] > 1 and count["small"] == 1


@pytest.mark.parametrize("as_of,hours", [("latest", 24), ("2024-02-10 10:20:30.5", 168), ("2024-02-10 10:20:00", 1), ("2030-01-01", 24)])
def test_figures_from_rollup_equal_those_from_rows(spark, sf001, rollup_dir, as_of, hours):
    want = plans.dashboard_refresh(spark, sf001, as_of, hours).collect()
    got = plans.refresh_from_rollup(spark, sf001, as_of, hours, rollup_dir).collect()
    assert len(got) == len(want) >= 4
    assert {tuple(r)[:4]: r["value"] for r in got} == {tuple(r)[:4]: r["value"] for r in want}


def test_stream_follows_promotions(spark, sf001, setup):
    from aspectra.operators.registry_store import RegistryStore
    from aspectra.operators import registry as reg
    import datetime as dt

    model, topic, msgs = setup
    other = load_linear_model(read_table(spark, sf001, "vocabulary"), read_table(spark, sf001, "model_weights"),
                              "v_20240310_020709")
    models = {VERSION: model, "v_20240310_020709": other}
    out = tempfile.mkdtemp(prefix="aspectra-switch-test-")
    store = RegistryStore(read_table(spark, sf001, "model_versions"), os.path.join(out, "registry"))
    chooser = ss.VersionChooser(spark, out, lambda: reg.production_version(store.current()), models.__getitem__)

    def handle(batch, batch_id):
        ss.scoring_batch(batch, batch_id, chooser, out)
        if batch_id == 1:
            store.promote("v_20240310_020709", dt.datetime(2024, 4, 1))

    (ss.file_messages(spark, topic, 1).writeStream.foreachBatch(handle)
     .option("checkpointLocation", os.path.join(out, "ckpt")).trigger(availableNow=True).start()
     .awaitTermination())
    used = {r["batch_id"]: r["model_version"] for r in
            spark.read.parquet(os.path.join(out, "predictions")).select("batch_id", "model_version")
            .distinct().collect()}
    assert used[0] == VERSION and used[1] == VERSION
    assert all(v == "v_20240310_020709" for b, v in used.items() if b >= 2)
