"""The weekly retraining job and the registry changes it makes.

validate -> split -> vocabulary -> train -> store -> register with validation
metrics -> evaluate candidate and production on the same test rows -> decide
-> promote through the promotion log.  Only the capped vocabulary, the
weights and the metrics ever reach the driver.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from aspectra.config import VOCAB_CAP
from aspectra.operators import model as M
from aspectra.operators import registry as reg
from aspectra.operators.dataset import training_part, validate_dataset
from aspectra.operators.registry_store import RegistryStore
from aspectra.plans import models as jobs
from aspectra.session import new_work_dir
from aspectra.sources.tables import read_table

DECISION_SCHEMA = ("candidate_version string, production_version string, candidate_accuracy double, "
                   "candidate_f1 double, production_accuracy double, production_f1 double, decision string, "
                   "reason string")


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


def _metrics(df: DataFrame) -> dict | None:
    row = df.first()
    return row.asDict() if row else None


def train_candidate(spark: SparkSession, labelled: DataFrame, version: str, store_root: str,
                    cap: int = VOCAB_CAP, learner: str = "naive_bayes"):
    """Train on the train part, store the model, evaluate it on the validation part.

    Returns (model, validation metrics, training facts, model path)."""
    rows = jobs.train_rows(labelled).cache()
    try:
        vocab = jobs._build_vocabulary(rows, cap).select("token", "id").cache()
        if learner == "logistic":
            weights = jobs.TR.logistic_weights(rows, vocab)
        else:
            weights = jobs.TR.naive_bayes_weights(rows, vocab)
        path = M.save_model_frames(store_root, version, vocab, weights)
        model = M.load_stored_model(spark, store_root, version)
        validation = training_part(labelled, "validation", 42, "review", *jobs.ASPECTS, distinct=False)
        metrics = _metrics(jobs.evaluate_linear_model(validation, model)) or {}
        facts = {"train_samples": rows.count(),
                 "val_samples": validation.select("review_id").distinct().count(),
                 "epochs": 1, "val_loss": jobs.validation_loss(validation, model)}
        vocab.unpersist()
    finally:
        rows.unpersist()
    return model, metrics, facts, path


def _state(spark, state_dir):
    return state_dir or new_work_dir(spark, "registry-state")


def register_model(spark: SparkSession, tables_dir: str, clock: dt.datetime | None = None,
                   state_dir: str | None = None) -> DataFrame:
    """Train a candidate, then append it to the registry with its validation metrics.

    Returns the registry after the call."""
    clock = clock or _now()
    state_dir = _state(spark, state_dir)
    store = RegistryStore(read_table(spark, tables_dir, "model_versions"), state_dir)
    version = reg.version_for(clock)
    store.require_new(version)
    _, metrics, facts, path = train_candidate(spark, read_table(spark, tables_dir, "labelled_reviews"),
                                              version, os.path.join(state_dir, "models"))
    row = reg.registry_row(spark, version, path, metrics, facts, clock)
    return store.register(row)


def promote_model(spark: SparkSession, tables_dir: str, version: str | None = None,
                  clock: dt.datetime | None = None, state_dir: str | None = None) -> DataFrame:
    """Make ``version`` (default: the newest registered model) the production model
    through the promotion log; returns the flag of every registry row."""
    store = RegistryStore(read_table(spark, tables_dir, "model_versions"), _state(spark, state_dir))
    if version is None:
        version = reg.latest_candidate(store.current()).first()["version"]
    return store.promote(version, clock or _now()).select("version", "is_production")


def promotion_decision(candidate: tuple | None, production_version: str | None,
                       production: tuple | None, auto_deploy: bool) -> str:
    """'refuse', 'evaluate_only', 'promote' or 'keep' for a candidate's (accuracy, F1).

    A candidate that cannot be scored is refused.  Without auto-deploy nothing is
    promoted.  With no production model the candidate is promoted; a production
    model that cannot be scored blocks it; otherwise both means must be strictly
    higher (a tie is not a win)."""
    if candidate is None or candidate[0] is None or candidate[1] is None:
        return "refuse"
    if not auto_deploy:
        return "evaluate_only"
    if production_version is None:
        return "promote"
    if production is None or production[0] is None or production[1] is None:
        return "keep"
    return "promote" if candidate[0] > production[0] and candidate[1] > production[1] else "keep"


def retrain_and_promote(spark: SparkSession, tables_dir: str, auto_deploy: bool = True,
                        clock: dt.datetime | None = None, state_dir: str | None = None) -> DataFrame:
    """The weekly job; one decision row.  The decision and its test metrics are kept
    under the state folder."""
    clock = clock or _now()
    state_dir = _state(spark, state_dir)
    labelled = read_table(spark, tables_dir, "labelled_reviews")
    store = RegistryStore(read_table(spark, tables_dir, "model_versions"), state_dir)
    candidate_version = reg.version_for(clock)
    store.require_new(candidate_version)
    production_version = reg.production_version(store.current())

    def decide(c_acc, c_f1, p_acc, p_f1, decision, reason):
        out = spark.createDataFrame([(candidate_version, production_version, c_acc, c_f1, p_acc, p_f1,
                                      decision, reason)], DECISION_SCHEMA)
        out.write.mode("append").parquet(os.path.join(state_dir, "decisions"))
        return spark.read.parquet(os.path.join(state_dir, "decisions")).where(
            F.col("candidate_version") == candidate_version)

    checks = {r["dataset"]: r["passed"] for r in validate_dataset(labelled).collect()}
    if not (checks.get("train") and checks.get("test")):
        return decide(None, None, None, None, "refuse", "validation failed")

    try:
        model, metrics, facts, path = train_candidate(spark, labelled, candidate_version,
                                                      os.path.join(state_dir, "models"))
    except M.ModelLoadError as exc:
        return decide(None, None, None, None, "refuse", f"candidate failed to load: {exc}")
    store.register(reg.registry_row(spark, candidate_version, path, metrics, facts, clock))

    tests = labelled.where(F.col("dataset") == "test")
    cand = _metrics(jobs.evaluate_linear_model(tests, model))
    if cand is None:
        return decide(None, None, None, None, "refuse", "candidate failed to load")
    prod = None
    reason = None
    if production_version is not None:
        try:
            prod_model = jobs.model_loader(spark, tables_dir, state_dir)(production_version)
            prod = _metrics(jobs.evaluate_linear_model(tests, prod_model))
        except M.ModelLoadError:
            prod = None
        if prod is None:
            reason = "production failed to load"
    else:
        reason = "no production model"
    c_acc, c_f1 = cand["avg_accuracy"], cand["avg_f1_score"]
    p_acc = prod["avg_accuracy"] if prod else None
    p_f1 = prod["avg_f1_score"] if prod else None
    decision = promotion_decision((c_acc, c_f1), production_version, (p_acc, p_f1) if prod else None,
                                  auto_deploy)
    if decision == "promote":
        store.promote(candidate_version, clock)
    return decide(c_acc, c_f1, p_acc, p_f1, decision, reason)


# DuckDB statement of the flags after promoting the newest registered model.
PROMOTE_MODEL_SQL = (
    "SELECT version, version = (SELECT version FROM model_versions "
    "ORDER BY created_at DESC NULLS LAST, version DESC LIMIT 1) AS is_production FROM model_versions")
