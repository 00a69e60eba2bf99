"""Live per-minute sentiment counts over streaming predictions.

Every micro-batch adds its own counts per (minute, aspect, code) under its number.  Counts
add up, so a row counts however late it arrives, a repeated batch changes nothing, and the
stream keeps no state.  After every ``COMPACT_AFTER`` batches the counts so far are summed up
in a snapshot, so readers sum one snapshot and the few batches after it.  Snapshots are
partitioned by day, so a report over a window reads its days only."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from aspectra.operators.reports import minute_counts
from aspectra.sources.publish import folders, publish
from aspectra.sources.tables import read_or_empty

COMPACT_AFTER = 100
COUNTS_SCHEMA = "minute timestamp_ntz, aspect string, sentiment int, count long, day date"


def _last_snapshot(spark: SparkSession, out_dir: str) -> int:
    """Number of the last batch in the newest snapshot, -1 if there is none."""
    names = folders(spark, os.path.join(out_dir, "snapshots"))
    return max((int(n.split("=")[1]) for n in names if n.startswith("upto=")), default=-1)


def current_counts(spark: SparkSession, out_dir: str, since=None) -> DataFrame:
    """The counts so far: minute, aspect, sentiment, count.  ``since`` (a timestamp column) leaves out earlier minutes."""
    last = _last_snapshot(spark, out_dir)
    parts = [read_or_empty(spark, os.path.join(out_dir, "batches", f"after={last}"), COUNTS_SCHEMA).select("minute", "aspect", "sentiment", "count", "day")]
    if last >= 0:
        parts.append(spark.read.schema(COUNTS_SCHEMA).parquet(os.path.join(out_dir, "snapshots", f"upto={last}")).select(*parts[0].columns))
    if since is not None:
        parts = [p.where((F.col("day") >= F.to_date(since)) & (F.col("minute") >= since)) for p in parts]
    counts = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return counts.groupBy("minute", "aspect", "sentiment").agg(F.sum("count").alias("count"))


def add_batch(batch: DataFrame, batch_id: int, out_dir: str, compact_after: int = COMPACT_AFTER) -> None:
    """Add the counts of one micro-batch, once."""
    spark = batch.sparkSession
    last = _last_snapshot(spark, out_dir)
    if batch_id <= last:
        return
    day = F.to_date("minute").alias("day")
    # Adaptive execution sets the number of files by the size of the counts: one for a small batch, and no task reads a large batch alone.
    publish(minute_counts(batch).select("*", day), os.path.join(out_dir, "batches", f"after={last}"), f"batch_id={batch_id}")
    if batch_id - last >= compact_after:
        # One file a day: a day has at most 1440 minutes.
        publish(current_counts(spark, out_dir).select("*", day).repartition("day"), os.path.join(out_dir, "snapshots"),
                f"upto={batch_id}", ("day",))


def start_rollup(predictions: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True,
                 interval: str = "1 minute", compact_after: int = COMPACT_AFTER) -> StreamingQuery:
    """Keep the counts under ``out_dir`` up to date; each trigger adds those of its new rows."""
    writer = predictions.writeStream.foreachBatch(lambda batch, i: add_batch(batch, i, out_dir, compact_after)).option(
        "checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()
