"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from aspectra.session import new_work_dir


def components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node: node, component.

    ``edges`` has long columns ``a`` and ``b``.  Each pass points all larger
    neighbours of a node to the smallest one, then all smaller neighbours and the
    node itself, until every component is a star around its smallest node.  The
    number of passes grows with the logarithm of the number of nodes."""
    spark = edges.sparkSession
    work = new_work_dir(spark, "components")
    stars = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    for k in range(64):
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"),
                                              F.col("m").alias("b")).distinct()
        small.union(least.select("a", "m")).distinct().write.parquet(f"{work}/{k}")
        stars = spark.read.parquet(f"{work}/{k}")
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
