"""Token totals by source, language and tokenizer version, kept current by signed changes.

A change has the columns source, lang, tokenizer, old_tokens and new_tokens: an
insert has no old count, a delete no new one, and a revision both.  A batch of
changes is summed per key and appended; totals are the sum over all batches.

A batch counts once its id stands in the ``commits`` table.  Repeating a batch
does nothing.  If two writers race or a writer dies half-way, only the attempt
with the smallest id among the committed ones counts.  Null keys are groups of
their own, and a change with neither count adds nothing."""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

from aspectra.llm.tokens import encoder, read_tokenizer
from aspectra.session import ship_package

KEYS = ("source", "lang", "tokenizer")


def count_tokens(docs: DataFrame, version: str, tokenizer: str | None = None) -> DataFrame:
    """Token counts of whole texts: doc_id, source, lang, tokenizer (the given version), tokens.  A null text has 0."""
    definition = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))
    ship_package(docs.sparkSession)

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        parts = [np.diff(offsets) for _, _, _, offsets in encoder(definition.value).encode(texts)]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0, np.int64), pa.int64())

    return docs.select("doc_id", "source", "lang", F.lit(version).alias("tokenizer"), count(F.col("text")).alias("tokens"))


def _commits(spark: SparkSession, store: str) -> DataFrame | None:
    try:
        return spark.read.schema("batch string, attempt string").parquet(f"{store}/commits")
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def commit_batch(changes: DataFrame, store: str, batch: str) -> bool:
    """Add a batch of changes to the totals under ``store``; False if it was there already."""
    spark = changes.sparkSession
    done = _commits(spark, store)
    if done is not None and not done.where(F.col("batch") == batch).isEmpty():
        return False
    attempt = uuid.uuid4().hex
    old, new = F.coalesce("old_tokens", F.lit(0)), F.coalesce("new_tokens", F.lit(0))
    sign = F.col("new_tokens").isNotNull().cast("long") - F.col("old_tokens").isNotNull().cast("long")
    (changes.groupBy(*KEYS).agg(F.sum(sign).alias("documents"), F.sum(new - old).cast("long").alias("tokens"))
     .select(F.lit(batch).alias("batch"), F.lit(attempt).alias("attempt"), *KEYS, "documents", "tokens")
     .write.mode("append").parquet(f"{store}/deltas"))
    spark.range(1).select(F.lit(batch).alias("batch"), F.lit(attempt).alias("attempt")).write.mode("append").parquet(
        f"{store}/commits")
    return True


def totals(spark: SparkSession, store: str) -> DataFrame:
    """Current totals: source, lang, tokenizer, documents, tokens, without keys that have neither."""
    valid = spark.read.parquet(f"{store}/commits").groupBy("batch").agg(F.min("attempt").alias("attempt"))
    return (spark.read.parquet(f"{store}/deltas").join(valid, ["batch", "attempt"], "left_semi")
            .groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
            .where("documents <> 0 or tokens <> 0"))
