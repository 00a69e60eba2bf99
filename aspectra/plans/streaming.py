"""Streaming jobs: score the review stream, follow the registry, roll up live
counts, and replay the test set through the stream."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from aspectra.config import ASPECTS
from aspectra.operators import evaluation as ev
from aspectra.operators import model as M
from aspectra.operators import registry as reg
from aspectra.operators import reports
from aspectra.operators.cleaning import distinct_reviews
from aspectra.operators.registry_store import RegistryStore
from aspectra.operators.scoring import with_codes
from aspectra.plans.common import long_sql
from aspectra.plans.evaluation import PRODUCTION_VERSION_SQL, default_version, eval_ctes
from aspectra.plans.ingest import SENT_REVIEWS_SQL
from aspectra.plans.models import linear_codes_sql, model_loader
from aspectra.plans.retrain import retrain_and_promote
from aspectra.session import new_work_dir
from aspectra.sources import messages as msg
from aspectra.sources.publish import publish
from aspectra.sources.tables import read_or_empty, read_table, stream_path, table_path
from aspectra.streaming import rollup
from aspectra.streaming import scoring as ss


def run_scoring(spark: SparkSession, stream: DataFrame, chooser: ss.VersionChooser, out_dir: str,
                checkpoint: str, passthrough: tuple[str, ...] = (), after_predictions=None) -> None:
    """Run the scoring stream until the available input is drained."""
    query = ss.start_stream_scoring(stream, chooser, out_dir, checkpoint, available_now=True,
                                    passthrough=passthrough, after_predictions=after_predictions)
    query.awaitTermination()


def stream_scoring(spark: SparkSession, tables_dir: str, version: str | None = None,
                   out_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Score the stored message stream with one model version (default: production);
    predictions and rejects are written under ``out_dir``."""
    v = default_version(spark, tables_dir, version)
    out_dir = out_dir or new_work_dir(spark, "stream-scoring")
    chooser = ss.VersionChooser(spark, out_dir, lambda: v, model_loader(spark, tables_dir))
    stream = ss.file_messages(spark, table_path(tables_dir, "review_messages"), max_files)
    run_scoring(spark, stream, chooser, out_dir, os.path.join(out_dir, "checkpoint"))
    return ss.read_predictions(spark, out_dir).select(*ss.PREDICTION_COLUMNS)


def stream_model_switch(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                        out_dir: str | None = None) -> DataFrame:
    """Stream scoring that uses, for each micro-batch, the version in production when
    the batch starts (read from the registry and its promotion log)."""
    out_dir = out_dir or new_work_dir(spark, "stream-switch")
    store = RegistryStore(read_table(spark, tables_dir, "model_versions"),
                          state_dir or os.path.join(out_dir, "registry"))

    def production() -> str:
        v = reg.production_version(store.current())
        if v is None:
            raise M.ModelLoadError("no model is in production")
        return v

    chooser = ss.VersionChooser(spark, out_dir, production, model_loader(spark, tables_dir, store.state_dir))
    stream = ss.file_messages(spark, table_path(tables_dir, "review_messages"))
    run_scoring(spark, stream, chooser, out_dir, os.path.join(out_dir, "checkpoint"))
    return ss.read_predictions(spark, out_dir).select(*ss.PREDICTION_COLUMNS)


def retrain_and_serve(spark: SparkSession, tables_dir: str, clock: dt.datetime | None = None,
                      state_dir: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Run the weekly retraining job, then score the message stream with the model in production after it.

    Raises when no model is in production or it cannot be loaded."""
    state_dir = state_dir or new_work_dir(spark, "registry-state")
    out_dir = out_dir or new_work_dir(spark, "serving")
    retrain_and_promote(spark, tables_dir, auto_deploy=True, clock=clock, state_dir=state_dir)
    v = reg.production_version(RegistryStore(read_table(spark, tables_dir, "model_versions"), state_dir).current())
    if v is None:
        raise M.ModelLoadError("no model is in production")
    chooser = ss.VersionChooser(spark, out_dir, lambda: v, model_loader(spark, tables_dir, state_dir))
    stream = ss.file_messages(spark, table_path(tables_dir, "review_messages"))
    run_scoring(spark, stream, chooser, out_dir, os.path.join(out_dir, "checkpoint"))
    return ss.read_predictions(spark, out_dir).select(*ss.PREDICTION_COLUMNS)


def live_topic_report(spark: SparkSession, tables_dir: str, version: str | None = None, out_dir: str | None = None,
                      max_files: int | None = None) -> DataFrame:
    """Score the message stream and keep counts of each aspect's codes per minute of sending.

    Each micro-batch adds its own counts under its number once, so a repeated batch
    changes nothing, late messages count, and the report is the sum over the batches."""
    v = default_version(spark, tables_dir, version)
    out_dir = out_dir or new_work_dir(spark, "topic-report")
    checkpoint = os.path.join(out_dir, "checkpoint")
    chooser = ss.VersionChooser(spark, out_dir, lambda: v, model_loader(spark, tables_dir))
    stream = ss.stream_name(checkpoint)

    def count(batch_id: int) -> None:
        folder = ss.batch_folder(chooser.plan_for(batch_id, stream)[1], stream, batch_id)
        scored = spark.read.parquet(os.path.join(out_dir, "predictions", folder))
        publish(reports.minute_opinions(scored, "ts"), os.path.join(out_dir, "minutes"), f"batch_id={batch_id}")

    messages = ss.file_messages(spark, table_path(tables_dir, "review_messages"), max_files, extra="ts TIMESTAMP_NTZ")
    run_scoring(spark, messages, chooser, out_dir, checkpoint, ("ts",), count)
    return spark.read.parquet(os.path.join(out_dir, "minutes")).groupBy("minute", "aspect").agg(
        *[F.sum(c).alias(c) for c in ("reviews", "positive", "negative", "neutral")])


def recover_lost_reviews(spark: SparkSession, tables_dir: str, version: str | None = None,
                         out_dir: str | None = None) -> DataFrame:
    """Score reviews that were sent more often than stored, and append the missing predictions.

    They go to ``predictions`` under ``out_dir``, whose rows count as stored, so a
    second run on the same folder finds nothing.  A failed write raises."""
    out_dir = out_dir or new_work_dir(spark, "recovered")
    model = model_loader(spark, tables_dir)(default_version(spark, tables_dir, version))
    path = os.path.join(out_dir, "predictions")
    kept = read_table(spark, tables_dir, "sentiment_analysis").select("id", "review").unionByName(
        read_or_empty(spark, path, "id long, review string"))
    sent = msg.with_decoded(read_table(spark, tables_dir, "review_messages").select("value")).where(
        F.col("review").isNotNull()).groupBy("review").agg(F.count("*").alias("messages"))
    stored = kept.groupBy("review").agg(F.count("*").alias("stored"))
    lost = sent.join(stored, "review", "left").withColumn("stored", F.coalesce("stored", F.lit(0).cast("long"))).where(
        "messages > stored")
    report = os.path.join(out_dir, "reports", uuid.uuid4().hex)
    codes = [F.get("codes", i).alias(f"pred_{a}") for i, a in enumerate(ASPECTS)]
    with_codes(lost, model).select("review", "messages", "stored", (F.col("messages") - F.col("stored")).alias("lost"),
                                   *codes, F.lit(model.version).alias("model_version")).write.parquet(report)
    found = spark.read.parquet(report)
    newest = kept.agg(F.max("id")).first()[0] or 0
    clock = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    (found.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "lost")))
     .select((F.lit(newest + 1) + F.monotonically_increasing_id()).alias("id"), "review", *[f"pred_{a}" for a in ASPECTS],
             F.lit(clock.isoformat(sep=" ")).cast("timestamp_ntz").alias("processed_at"), "model_version")
     .write.mode("append").parquet(path))
    return found


# The stored predictions as the rollup stream reads them.
PREDICTIONS_SCHEMA = ("id BIGINT, review STRING, " + ", ".join(f"pred_{a} INT" for a in ASPECTS)
                      + ", processed_at TIMESTAMP_NTZ, model_version STRING")


def live_sentiment_rollup(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                          max_files: int | None = None) -> DataFrame:
    """Per-minute counts of each aspect's codes, kept current under ``out_dir`` as predictions stream in."""
    out_dir = out_dir or new_work_dir(spark, "rollup")
    path = table_path(tables_dir, "sentiment_analysis")
    reader = spark.readStream.schema(PREDICTIONS_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    query = rollup.start_rollup(reader.parquet(stream_path(path)), out_dir, os.path.join(out_dir, "checkpoint"))
    query.awaitTermination()
    return rollup.current_counts(spark, out_dir)


def replay_evaluation(spark: SparkSession, tables_dir: str, version: str | None = None,
                      work_dir: str | None = None) -> DataFrame:
    """Publish the test set as messages, score them through the stream, and measure
    per-aspect accuracy and weighted F1 against the labels."""
    v = default_version(spark, tables_dir, version)
    work_dir = work_dir or new_work_dir(spark, "replay")
    labelled = read_table(spark, tables_dir, "labelled_reviews").where(F.col("dataset") == "test")
    tests = distinct_reviews(labelled, "review", *ASPECTS)
    topic = os.path.join(work_dir, "topic")
    msg.write_messages(msg.to_messages(tests), topic)
    chooser = ss.VersionChooser(spark, work_dir, lambda: v, model_loader(spark, tables_dir))
    run_scoring(spark, ss.file_messages(spark, topic, extra="review_id BIGINT"), chooser, work_dir,
                os.path.join(work_dir, "checkpoint"),
                passthrough=("review_id",))
    preds = ss.read_predictions(spark, work_dir).select(
        "review_id", F.lit(v).alias("version"),
        F.array(*[F.col(f"pred_{a}") for a in ASPECTS]).alias("codes"))
    rows = ev.evaluation_rows(tests.select("review_id", *ASPECTS), preds)
    return ev.aspect_metrics(ev.confusion_counts(rows)).select("aspect", "rows", "accuracy", "weighted_f1")


# DuckDB statement of the rollup's final counts: the same aggregation in batch.
LIVE_SENTIMENT_ROLLUP_SQL = (
    "WITH l AS (" + long_sql("sentiment_analysis", "date_trunc('minute', processed_at) AS minute") + ") "
    "SELECT minute, aspect, sentiment, count(*) AS count FROM l GROUP BY minute, aspect, sentiment")

# DuckDB statement of the replay's metrics: scoring the test reviews that carry
# a text, in batch, gives the same numbers as the stream.
_REPLAYED = ("SELECT DISTINCT review_id, review FROM labelled_reviews "
             "WHERE dataset = 'test' AND review IS NOT NULL")
REPLAY_EVALUATION_SQL = (
    eval_ctes(f"SELECT review_id, {PRODUCTION_VERSION_SQL} AS version, codes "
              f"FROM ({linear_codes_sql(_REPLAYED, 'review_id')})")
    + "SELECT aspect, rows, accuracy, weighted_f1 FROM m")

# DuckDB statements of the topic report and of lost reviews: the same counts made in batch.
_SENT = f"SELECT row_number() OVER () AS n, ts, review FROM ({SENT_REVIEWS_SQL})"
LIVE_TOPIC_REPORT_SQL = (
    f"WITH m AS MATERIALIZED ({_SENT}), k AS ({linear_codes_sql('SELECT n, review FROM m', 'n')}), l AS ("
    + " UNION ALL ".join(f"SELECT date_trunc('minute', ts) AS minute, '{a}' AS aspect, codes[{i + 1}] AS code "
                         "FROM m JOIN k USING (n)" for i, a in enumerate(ASPECTS))
    + ") SELECT minute, aspect, count(*) AS reviews, count(CASE WHEN code = 1 THEN 1 END) AS positive, "
    "count(CASE WHEN code = 0 THEN 1 END) AS negative, count(CASE WHEN code = 2 THEN 1 END) AS neutral "
    "FROM l GROUP BY minute, aspect")
RECOVER_LOST_REVIEWS_SQL = (
    f"WITH m AS (SELECT review, count(*) AS messages FROM ({SENT_REVIEWS_SQL}) GROUP BY review), "
    "s AS (SELECT review, count(*) AS stored FROM sentiment_analysis GROUP BY review), "
    "d AS MATERIALIZED (SELECT review, review AS text, messages, coalesce(stored, 0) AS stored FROM m LEFT JOIN s USING (review) "
    "WHERE messages > coalesce(stored, 0)), "
    f"k AS ({linear_codes_sql('SELECT text, review FROM d', 'text')}) "
    "SELECT review, messages, stored, messages - stored AS lost, "
    + ", ".join(f"codes[{i + 1}] AS pred_{a}" for i, a in enumerate(ASPECTS))
    + f", {PRODUCTION_VERSION_SQL} AS model_version FROM d JOIN k USING (text)")
