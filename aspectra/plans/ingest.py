"""Ingest jobs: message decoding and quarantine, publishing, labelled CSV files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from aspectra.operators.cleaning import distinct_reviews
from aspectra.operators.partitioning import spread
from aspectra.session import new_work_dir
from aspectra.sources import csv_reviews, messages
from aspectra.sources.tables import read_table


def _message_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored messages, spread over the cores when the scan has too few splits:
    parsing every value is the per-row work of these jobs."""
    return spread(read_table(spark, tables_dir, "review_messages"))


def decode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review text of every stored message, NULL when it carries no usable review."""
    return messages.decode_messages(_message_scan(spark, tables_dir))


def quarantine_bad_messages(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Write every message without a usable review to a rejects table, with its reason."""
    rejects = messages.quarantine(_message_scan(spark, tables_dir))
    path = output or new_work_dir(spark, "rejects")
    rejects.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def publish_reviews(spark: SparkSession, tables_dir: str, dataset: str = "test",
                    output: str | None = None) -> DataFrame:
    """One keyless JSON message per labelled review of a data set, written as message files."""
    labelled = read_table(spark, tables_dir, "labelled_reviews").where(F.col("dataset") == dataset)
    msgs = messages.to_messages(distinct_reviews(labelled, "review"))
    path = output or new_work_dir(spark, "messages")
    messages.write_messages(msgs, path)
    back = spark.read.parquet(path)
    return back.select("review_id", F.col("key").alias("message_key"), F.col("value").cast("string").alias("value"))


def scan_review_csv(spark: SparkSession, sources: dict[str, str]) -> DataFrame:
    """Typed labelled rows from CSV files, one source per data set name."""
    return csv_reviews.read_labelled_sets(spark, sources)


def csv_sources(folder: str, datasets: list[str]) -> dict[str, str]:
    return {d: os.path.join(folder, d) for d in datasets}


_TEXT = "CASE WHEN value IS NULL THEN NULL ELSE decode(value) END"
_OK = ("(CASE WHEN s IS NULL OR starts_with(s, chr(65279)) THEN false "
       "WHEN json_valid(s) THEN json_type(s) = 'OBJECT' ELSE false END)")
_REVIEW = ("CASE WHEN NOT ok THEN NULL ELSE (CASE json_type(CASE WHEN ok THEN s END, '$.review') "
           "WHEN 'VARCHAR' THEN (CASE WHEN ok THEN s END) ->> '$.review' "
           "WHEN 'BIGINT' THEN CAST(json_extract(CASE WHEN ok THEN s END, '$.review') AS VARCHAR) "
           "WHEN 'UBIGINT' THEN CAST(json_extract(CASE WHEN ok THEN s END, '$.review') AS VARCHAR) "
           "WHEN 'DOUBLE' THEN CAST(json_extract(CASE WHEN ok THEN s END, '$.review') AS VARCHAR) "
           "WHEN 'BOOLEAN' THEN CAST(json_extract(CASE WHEN ok THEN s END, '$.review') AS VARCHAR) END) END")
_DECODED = (f"SELECT partition, \"offset\", s, coalesce({_OK}, false) AS ok FROM "
            f"(SELECT partition, \"offset\", {_TEXT} AS s FROM review_messages)")
#: Time and text of every usable message.
SENT_REVIEWS_SQL = (f"SELECT * FROM (SELECT ts, {_REVIEW} AS review FROM (SELECT ts, s, coalesce({_OK}, false) AS ok "
                    f"FROM (SELECT ts, {_TEXT} AS s FROM review_messages))) WHERE review IS NOT NULL")
DECODE_MESSAGES_SQL = (f"SELECT partition, \"offset\", review, review IS NOT NULL AS valid FROM "
                       f"(SELECT partition, \"offset\", {_REVIEW} AS review FROM ({_DECODED}))")
QUARANTINE_BAD_MESSAGES_SQL = (
    f"SELECT partition, \"offset\", s AS value, CASE WHEN ok THEN 'missing review' ELSE 'malformed' END AS reason "
    f"FROM ({_DECODED}) WHERE ({_REVIEW}) IS NULL")


def rejects_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily counts of quarantined messages per topic partition and reason, with their share."""
    return messages.rejects_by_day(_message_scan(spark, tables_dir))


REJECTS_REPORT_SQL = (
    f"WITH r AS (SELECT CAST(ts AS DATE) AS day, partition, "
    f"CASE WHEN ({_REVIEW}) IS NULL THEN (CASE WHEN ok THEN 'missing review' ELSE 'malformed' END) END AS reason "
    f"FROM (SELECT ts, partition, s, coalesce({_OK}, false) AS ok FROM "
    f"(SELECT ts, partition, {_TEXT} AS s FROM review_messages))), "
    "g AS (SELECT day, partition, reason, count(*) AS n, sum(count(*)) OVER (PARTITION BY day, partition) AS messages "
    "FROM r GROUP BY day, partition, reason) "
    "SELECT day, partition, reason, n AS rejects, CAST(messages AS BIGINT) AS messages, n / messages AS share "
    "FROM g WHERE reason IS NOT NULL")
