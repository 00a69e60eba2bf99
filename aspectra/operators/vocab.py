"""Vocabulary building and vocabulary-based measures."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from aspectra.config import PAD_TOKEN, UNK_TOKEN, VOCAB_CAP
from aspectra.operators.window import day_of


def build_vocabulary(tokens: DataFrame, cap: int = VOCAB_CAP, tokens_col: str = "tokens") -> DataFrame:
    """Rank tokens by total occurrences into ids 2.. (ties: token descending by code point).

    Rows ('', 0) and ('[UNK]', 1) come first with a NULL count.  The top-k is
    taken before numbering, so the one-partition numbering step sees at most
    ``cap - 2`` rows whatever the corpus size."""
    spark = tokens.sparkSession
    counts = (tokens.select(F.explode(F.col(tokens_col)).alias("token"))
              .groupBy("token").agg(F.count(F.lit(1)).alias("count")))
    top = counts.orderBy(F.desc("count"), F.desc("token")).limit(max(int(cap) - 2, 0))
    numbered = top.select("token", (F.row_number().over(Window.orderBy(F.desc("count"), F.desc("token"))) + 1)
                          .cast("int").alias("id"), F.col("count").cast("long").alias("count"))
    reserved = spark.createDataFrame([(PAD_TOKEN, 0, None), (UNK_TOKEN, 1, None)],
                                     "token string, id int, count bigint")
    return reserved.unionByName(numbered)


def unknown_token_share(tokens: DataFrame, vocabulary: DataFrame, tokens_col: str = "tokens",
                        time_col: str = "processed_at") -> DataFrame:
    """Per UTC day: rows, token occurrences, occurrences missing from the vocabulary, share.

    Words are counted per day first, so that the vocabulary is joined with the day's
    distinct words and not with every occurrence."""
    known = vocabulary.select("token").distinct().withColumn("_known", F.lit(True))
    words = tokens.select(day_of(F.col(time_col)).alias("day"), F.posexplode_outer(F.col(tokens_col)).alias("pos", "token")).groupBy(
        "day", "token").agg(F.count("token").alias("n"), F.count(F.when(F.coalesce("pos", F.lit(0)) == 0, 1)).alias("first"))
    unknown = F.when(F.col("_known").isNull(), F.col("n")).otherwise(0)
    out = words.join(known, "token", "left").groupBy("day").agg(
        F.sum("first").alias("rows"), F.sum("n").alias("tokens"), F.sum(unknown).alias("unknown_tokens"))
    return out.withColumn("unknown_share", F.when(F.col("tokens") == 0, F.lit(None).cast("double"))
                          .otherwise(F.col("unknown_tokens") / F.col("tokens")))
