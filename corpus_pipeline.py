"""From raw documents to packed training sequences, one stored table per stage.

Each stage takes ``(spark, docs, tables_dir)``.  Its result is written as Parquet
and read again as the next one's ``docs``.  All but the last return the columns of
``documents``; the source mix adds ``mix_slot``, the order in which texts are packed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from aspectra.llm import chunks, minhash, mixing, packing, quality
from aspectra.session import new_work_dir
from aspectra.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that a quality rule rejects."""
    return quality.keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group whose sets of five-word runs overlap by 80 % or more."""
    return minhash.drop_near_duplicates(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that already stand in an earlier document, and count the characters anew."""
    return chunks.drop_repeats(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Put the documents in training order, with sources weighted by the root of their size.

    ``mix_slot`` tells each document's place, as the order of stored rows is lost when they are read."""
    return mixing.mixed(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the texts into sequences of at most 1024 token ids, which follow the source mix in order of ``sequence_id``."""
    return packing.pack_documents(docs, order="mix_slot" if "mix_slot" in docs.columns else None)


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("source mix", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the stored ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    work = new_work_dir(spark, "pipeline")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{work}/{i}")
        docs = spark.read.parquet(f"{work}/{i}")
    return docs
