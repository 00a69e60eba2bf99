"""Relational database sink for scored predictions.

The database assigns the row key; the review column is NOT NULL there, so
rows without a review are kept apart as rejects instead of failing the
batch.  A failed write raises, so the micro-batch is retried rather than
skipped.  Reads back in parallel ranges of the key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from aspectra.config import PRED_COLUMNS

SINK_COLUMNS = ["review", *PRED_COLUMNS, "processed_at"]


def split_for_database(predictions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows to insert, rejects with a reason)."""
    ok = predictions.where(F.col("review").isNotNull()).select(*SINK_COLUMNS)
    bad = predictions.where(F.col("review").isNull()).select(
        *SINK_COLUMNS, F.lit("review is NULL").alias("reason"))
    return ok, bad


def append_predictions(predictions: DataFrame, url: str, table: str, properties: dict,
                       rejects_path: str | None = None) -> None:
    """Append predictions to ``table``; rows without a review go to ``rejects_path``."""
    ok, bad = split_for_database(predictions)
    ok.write.jdbc(url, table, mode="append", properties=properties)
    if rejects_path is not None:
        bad.write.mode("append").parquet(rejects_path)


def read_predictions(spark: SparkSession, url: str, table: str, properties: dict,
                     lower: int, upper: int, partitions: int) -> DataFrame:
    """Read the table back in ``partitions`` parallel ranges of its id."""
    return spark.read.jdbc(url, table, column="id", lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=properties)
