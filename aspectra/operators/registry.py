"""Model registry: lookups, audit, registration and promotion.

The registry is an append-only table of trained models.  Production is
decided by a promotion log: each promotion appends one row, and the flag
each reader sees is derived from the log's newest row, so a promotion is one
atomic append that keeps the history of earlier ones.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from aspectra.config import ASPECTS
from aspectra.operators.evaluation import REGISTRY_METRICS
from aspectra.sources.messages import strict_json

NOTES_PREFIX = "Training metrics: "
VERSION_FORMAT = "yyyyMMdd_HHmmss"

REGISTRY_SCHEMA = T.StructType(
    [T.StructField("version", T.StringType()), T.StructField("model_path", T.StringType())]
    + [T.StructField(m, T.DoubleType()) for m in REGISTRY_METRICS]
    + [T.StructField("is_production", T.BooleanType()), T.StructField("notes", T.StringType()),
       T.StructField("created_at", T.TimestampNTZType())])

PROMOTION_LOG_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("version", T.StringType()),
    T.StructField("avg_accuracy", T.DoubleType()), T.StructField("avg_f1_score", T.DoubleType()),
    T.StructField("promoted_at", T.TimestampNTZType())])


class RegistryError(ValueError):
    """A registry operation that was refused; nothing was changed."""


def version_for(clock: dt.datetime) -> str:
    """Version name of a model trained at ``clock``: 'v_' + yyyyMMdd_HHmmss."""
    return "v_" + clock.strftime("%Y%m%d_%H%M%S")


def latest_candidate(registry: DataFrame) -> DataFrame:
    """The newest registered model (NULL created_at counts as oldest).

    An empty registry is an error."""
    if registry.isEmpty():
        raise RegistryError("the model registry is empty")
    return (registry.orderBy(F.desc_nulls_last("created_at"), F.desc("version")).limit(1)
            .select("version", "model_path", "created_at"))


def production_model(registry: DataFrame) -> DataFrame:
    """The production model (newest if several are flagged), or no row."""
    return (registry.where(F.coalesce(F.col("is_production"), F.lit(False)))
            .orderBy(F.desc_nulls_last("created_at"), F.desc("version")).limit(1)
            .select("version", "model_path"))


def production_version(registry: DataFrame) -> str | None:
    row = production_model(registry).first()
    return row["version"] if row else None


NOTES_SCHEMA = T.StructType([
    T.StructField("train_samples", T.LongType()), T.StructField("val_samples", T.LongType()),
    T.StructField("epochs", T.LongType()), T.StructField("val_loss", T.DoubleType()),
    T.StructField("avg_accuracy", T.DoubleType()), T.StructField("avg_f1_score", T.DoubleType())])


def notes_json(notes: Column) -> Column:
    """The JSON part of a notes text, NULL unless it starts with the expected prefix."""
    return F.when(notes.startswith(NOTES_PREFIX), F.substring(notes, len(NOTES_PREFIX) + 1, 1 << 30))


def parse_training_notes(registry: DataFrame) -> DataFrame:
    """Typed training facts from each row's notes; NULL where absent or malformed."""
    text = notes_json(F.col("notes"))
    parsed = F.from_json(F.when(strict_json(text).isNotNull(), text), NOTES_SCHEMA, {"mode": "PERMISSIVE"})
    return registry.select("version", parsed.alias("j")).select(
        "version", F.col("j.train_samples").alias("train_samples"),
        F.col("j.val_samples").alias("val_samples"), F.col("j.epochs").alias("epochs"),
        F.col("j.val_loss").alias("val_loss"), F.col("j.avg_accuracy").alias("notes_avg_accuracy"),
        F.col("j.avg_f1_score").alias("notes_avg_f1_score"))


def registry_audit(registry: DataFrame) -> DataFrame:
    """Per row: missing metrics, averages that disagree with their parts, malformed
    version names, NULL flags, and the table-wide count of production rows."""
    metrics_missing = F.lit(False)
    for m in REGISTRY_METRICS:
        metrics_missing = metrics_missing | F.col(m).isNull()

    def mean8(prefix: str) -> Column:
        total = None
        for a in ASPECTS:
            total = F.col(f"{prefix}{a}") if total is None else total + F.col(f"{prefix}{a}")
        return total / len(ASPECTS)

    acc_off = F.abs(F.col("avg_accuracy") - mean8("accuracy_")) > 1e-6
    f1_off = F.abs(F.col("avg_f1_score") - mean8("f1_score_")) > 1e-6
    mismatch = F.coalesce(acc_off | f1_off, F.lit(False))
    mismatch = F.when(metrics_missing, F.lit(False)).otherwise(mismatch)
    stamp = F.substring(F.col("version"), 3, 1 << 30)
    well_formed = (F.col("version").rlike(r"^v_[0-9]{8}_[0-9]{6}$")
                   & F.try_to_timestamp(stamp, F.lit(VERSION_FORMAT)).isNotNull()
                   & (F.date_format(F.try_to_timestamp(stamp, F.lit(VERSION_FORMAT)), VERSION_FORMAT) == stamp))
    production_count = (registry.where(F.col("is_production"))
                        .select(F.count(F.lit(1))).scalar())
    return registry.select(
        "version", metrics_missing.alias("metrics_missing"), mismatch.alias("average_mismatch"),
        (~F.coalesce(well_formed, F.lit(False))).alias("version_malformed"),
        F.col("is_production").isNull().alias("flag_null"),
        production_count.cast("long").alias("production_count"))


def registry_row(spark: SparkSession, version: str, model_path: str, metrics: dict,
                 facts: dict, clock: dt.datetime) -> DataFrame:
    """One new registry row: not in production, notes holding metrics and facts as JSON."""
    notes = NOTES_PREFIX + json.dumps({**facts, **{m: metrics.get(m) for m in REGISTRY_METRICS}}, indent=2)
    values = [version, model_path, *[None if metrics.get(m) is None else float(metrics[m])
                                     for m in REGISTRY_METRICS],
              False, notes, clock.replace(tzinfo=None)]
    return spark.createDataFrame([tuple(values)], REGISTRY_SCHEMA)


def register_model(registry: DataFrame, new_row: DataFrame) -> DataFrame:
    """The registry after appending ``new_row``; a repeated version is refused."""
    clash = registry.join(new_row.select("version"), "version", "left_semi")
    if not clash.isEmpty():
        raise RegistryError("version already registered")
    cols = [f.name for f in REGISTRY_SCHEMA.fields]
    return registry.select(*cols).unionByName(new_row.select(*cols))


def promotion_entry(registry: DataFrame, log: DataFrame, version: str, clock: dt.datetime
                    ) -> DataFrame:
    """The promotion-log row for promoting ``version``; unknown versions are refused."""
    target = registry.where(F.col("version") == version)
    if target.isEmpty():
        raise RegistryError(f"version {version!r} is not registered")
    next_seq = log.select(F.coalesce(F.max("seq"), F.lit(0)) + 1).scalar()
    stamp = F.lit(clock.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")
    return target.limit(1).select(next_seq.cast("long").alias("seq"), "version", "avg_accuracy",
                                  "avg_f1_score", stamp.alias("promoted_at"))


def flags_after(registry: DataFrame, log: DataFrame) -> DataFrame:
    """Production flags derived from the promotion log: the newest entry's version is
    in production, every other row is not.  Without log rows the stored flags stand."""
    newest = log.orderBy(F.desc("seq")).limit(1).select(F.col("version").alias("_promoted"))
    has_log = newest.select(F.count(F.lit(1))).scalar() > 0
    promoted = newest.select("_promoted").scalar()
    flag = F.when(has_log, F.col("version") == promoted).otherwise(F.col("is_production"))
    return registry.withColumn("is_production", flag)


def compare_decision(candidate: DataFrame, production: DataFrame | None, candidate_version: str,
                     production_version: str | None) -> DataFrame:
    """One decision row from the two evaluations (each at most one registry-layout row).

    The candidate wins only if it evaluates and production is absent or both of
    its means are strictly higher.  A model without an evaluation failed to load."""
    spark = candidate.sparkSession
    keys = spark.createDataFrame([(candidate_version, production_version)],
                                 "candidate_version string, production_version string")
    c = candidate.select(F.col("version").alias("candidate_version"),
                         F.col("avg_accuracy").alias("candidate_accuracy"),
                         F.col("avg_f1_score").alias("candidate_f1"), F.lit(True).alias("_c_ok"))
    out = keys.join(c, "candidate_version", "left")
    if production is not None and production_version is not None:
        p = production.select(F.col("version").alias("production_version"),
                              F.col("avg_accuracy").alias("production_accuracy"),
                              F.col("avg_f1_score").alias("production_f1"), F.lit(True).alias("_p_ok"))
        out = out.join(p, "production_version", "left")
    else:
        out = (out.withColumn("production_accuracy", F.lit(None).cast("double"))
               .withColumn("production_f1", F.lit(None).cast("double"))
               .withColumn("_p_ok", F.lit(None).cast("boolean")))
    c_ok = F.coalesce(F.col("_c_ok"), F.lit(False))
    p_ok = F.coalesce(F.col("_p_ok"), F.lit(False))
    p_given = F.col("production_version").isNotNull()
    better = ((F.col("candidate_accuracy") > F.col("production_accuracy"))
              & (F.col("candidate_f1") > F.col("production_f1")))
    wins = c_ok & (~p_given | (p_ok & F.coalesce(better, F.lit(False))))
    reason = (F.when(~c_ok, F.lit("candidate failed to load"))
              .when(p_given & ~p_ok, F.lit("production failed to load"))
              .when(~p_given, F.lit("no production model")))
    return out.select("candidate_version", "production_version", "candidate_accuracy", "candidate_f1",
                      "production_accuracy", "production_f1", wins.alias("wins"), reason.alias("reason"))


_RUN_METRICS = ("candidate_accuracy", "candidate_f1", "production_accuracy", "production_f1")


def retrain_history(log: DataFrame, runs: DataFrame) -> DataFrame:
    """Every promotion with the newest earlier evaluation of its model, and every other evaluation.

    ``log`` holds one row per promotion, ``runs`` one per evaluation run."""
    tried = log.join(runs, (log["version"] == runs["candidate_version"]) & (runs["run_at"] <= log["promoted_at"]))
    behind = tried.groupBy("seq").agg(F.max_by("run_id", F.struct("run_at", "run_id")).alias("behind"))
    entries = log.select("seq", "promoted_at", "version").join(behind, "seq", "left")
    return entries.join(runs, F.col("behind") == F.col("run_id"), "full").select(
        "seq", "promoted_at", F.coalesce("version", "candidate_version").alias("version"), "run_id", "run_at",
        "production_version", *_RUN_METRICS,
        (F.col("candidate_accuracy") - F.col("production_accuracy")).alias("accuracy_difference"),
        (F.col("candidate_f1") - F.col("production_f1")).alias("f1_difference"), "decision", "reason")
