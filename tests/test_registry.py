"""Registry: promotion decisions, registration and promotion through the log."""

import datetime as dt
import tempfile

import pytest

from aspectra.operators import registry as reg
from aspectra.operators.registry_store import RegistryStore

LAYOUT = "version string, avg_accuracy double, avg_f1_score double"


def decision(spark, prod, cand):
    c = spark.createDataFrame([("c", *cand)] if cand else [], LAYOUT)
    p = spark.createDataFrame([("p", *prod)] if prod and prod != "broken" else [], LAYOUT)
    row = reg.compare_decision(c, p, "c", None if prod is None else "p").first()
    return row["wins"], row["reason"]


@pytest.mark.parametrize("prod, cand, wins, reason", [
    ((0.80, 0.70), (0.81, 0.71), True, None),
    ((0.80, 0.70), (0.90, 0.70), False, None),
    ((0.80, 0.70), (0.79, 0.90), False, None),
    (None, (0.10, 0.10), True, "no production model"),
    ("broken", (0.90, 0.90), False, "production failed to load"),
    (None, None, False, "candidate failed to load"),
])
def test_compare_decision(spark, prod, cand, wins, reason):
    assert decision(spark, prod, cand) == (wins, reason)


def base_registry(spark):
    # Two registry rows made up for the test.
    clock = dt.datetime(2024, 1, 7, 3, 0)
    a = reg.registry_row(spark, "v_20240107_020000", "/m/a", {"avg_accuracy": 0.8, "avg_f1_score": 0.7},
                         {"epochs": 1}, clock)
    b = reg.registry_row(spark, "v_20240114_020000", "/m/b", {"avg_accuracy": 0.9}, {}, clock)
    return a.unionByName(b).withColumn("is_production", (a.version == "v_20240107_020000"))


def test_register_and_promote(spark):
    store = RegistryStore(base_registry(spark), tempfile.mkdtemp(prefix="aspectra-reg-test-"))
    clock = dt.datetime(2024, 1, 21, 2, 0, 5)
    new = reg.registry_row(spark, reg.version_for(clock), "/m/c", {"avg_accuracy": 0.5}, {"epochs": 1}, clock)
    after = store.register(new)
    assert after.count() == 3
    assert after.where("version = 'v_20240121_020005'").first()["is_production"] is False
    with pytest.raises(reg.RegistryError):
        store.register(new)
    with pytest.raises(reg.RegistryError):
        store.promote("v_19990101_000000", clock)
    flags = {r["version"]: r["is_production"] for r in store.promote("v_20240121_020005", clock).collect()}
    assert flags == {"v_20240107_020000": False, "v_20240114_020000": False, "v_20240121_020005": True}
    store.promote("v_20240121_020005", clock)
    log = store.log().orderBy("seq").collect()
    assert [r["seq"] for r in log] == [1, 2]
    assert reg.production_version(store.current()) == "v_20240121_020005"


def test_latest_candidate_empty_registry_is_error(spark):
    empty = spark.createDataFrame([], reg.REGISTRY_SCHEMA)
    with pytest.raises(reg.RegistryError):
        reg.latest_candidate(empty)


def test_notes_round_trip(spark):
    clock = dt.datetime(2024, 1, 7, 3, 0)
    row = reg.registry_row(spark, "v_20240107_020000", "/m/a", {"avg_accuracy": 0.8, "avg_f1_score": 0.7},
                           {"train_samples": 10, "val_samples": 2, "epochs": 1, "val_loss": 1.5}, clock)
    parsed = reg.parse_training_notes(row).first()
    assert (parsed["train_samples"], parsed["val_samples"], parsed["epochs"]) == (10, 2, 1)
    assert parsed["val_loss"] == 1.5 and parsed["notes_avg_accuracy"] == 0.8


def test_notes_that_are_no_json(spark):
    notes = spark.createDataFrame([("a", reg.NOTES_PREFIX + '{"epochs": 3} junk'), ("b", reg.NOTES_PREFIX + "{'epochs': 3}"),
                                   ("c", reg.NOTES_PREFIX + '{"epochs": 3}\n'), ("d", None)], "version string, notes string")
    assert {r["version"]: r["epochs"] for r in reg.parse_training_notes(notes).collect()} == {"a": None, "b": None, "c": 3, "d": None}


def test_audit_flags(spark):
    audit = {r["version"]: r for r in reg.registry_audit(base_registry(spark)).collect()}
    assert audit["v_20240107_020000"]["metrics_missing"] is True
    assert audit["v_20240107_020000"]["production_count"] == 1
    assert audit["v_20240107_020000"]["version_malformed"] is False
    bad = base_registry(spark).limit(1).withColumn("version", reg.F.lit("v_20240230_020000"))
    assert reg.registry_audit(bad).first()["version_malformed"] is True


@pytest.mark.parametrize("prod_version, prod, cand, auto, expected", [
    ("p", (0.80, 0.70), (0.81, 0.71), True, "promote"),
    ("p", (0.80, 0.70), (0.81, 0.71), False, "evaluate_only"),
    ("p", (0.80, 0.70), (0.90, 0.70), True, "keep"),
    ("p", (0.80, 0.70), (0.79, 0.90), True, "keep"),
    (None, None, (0.10, 0.10), True, "promote"),
    (None, None, (0.10, 0.10), False, "evaluate_only"),
    ("p", None, (0.90, 0.90), True, "keep"),
    (None, None, None, True, "refuse"),
])
def test_promotion_decision(prod_version, prod, cand, auto, expected):
    from aspectra.plans.retrain import promotion_decision

    assert promotion_decision(cand, prod_version, prod, auto) == expected
