"""Partitioning helpers for CPU-heavy per-row stages."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin repartition only when the input has too few partitions to use
    the cluster (a single large file or row group).  Inputs that already have
    enough splits, as any large table does, are left as they are.

    Apply it to a scan (or a micro-batch) only: counting the partitions of a
    scan only lists its splits, while under a shuffle adaptive execution
    would have to run the shuffle first to know them."""
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
