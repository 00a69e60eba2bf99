"""Jobs over the stored ``documents`` and ``embeddings`` tables, one per operator.

Each takes ``(spark, tables_dir)`` and covers every row and every whole text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from aspectra.llm import chunks, hamming, huffman, maxent, minhash, mixing, packing, parity, quality, repeats
from aspectra.session import new_work_dir
from aspectra.sources.tables import read_table


def token_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as compressed token ids, read them back, and report each one's place and checksum."""
    path = new_work_dir(spark, "token-table")
    huffman.write_token_table(read_table(spark, tables_dir, "documents"), path)
    return huffman.token_digests(spark, path)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 1024 token ids."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents whose sets of 3-word runs overlap by 85 % or more."""
    return minhash.link_documents(read_table(spark, tables_dir, "documents"), width=3, percent=85)


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link documents whose sets of 4-word runs overlap by 85 % or more."""
    return parity.join_similar(read_table(spark, tables_dir, "documents"), width=4, percent=85)


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's text counts and whether the quality rules keep it."""
    short = F.col("n_words") < quality.MIN_WORDS
    failed = short | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return quality.measured(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (F.col("kept") & ~failed).alias("kept"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without passages that already stand in an earlier place, and how many characters went."""
    docs = read_table(spark, tables_dir, "documents")
    return chunks.drop_repeats(docs.withColumn("chars_before", F.coalesce(F.length("text"), F.lit(0)))).withColumn(
        "chars_removed", F.col("chars_before") - F.coalesce(F.length("text"), F.lit(0))).drop("chars_before")


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order in which to train on all documents when sources weigh as the root of their size."""
    return mixing.mixed(read_table(spark, tables_dir, "documents")).select("mix_slot", "doc_id", "source")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten stored vectors nearest in sign bits to every twentieth one."""
    codes = read_table(spark, tables_dir, "embeddings").select(
        F.col("vec_id").alias("id"), hamming.sign_code(F.col("embedding")).alias("code"))
    return hamming.nearest(codes, codes.where("id % 20 = 0"))


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model scores of all documents; a seventh of them is held out of training."""
    docs = read_table(spark, tables_dir, "documents")
    return maxent.score(docs, F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 7 == 2)


def unique_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without strings of 400 bytes that start anywhere else too."""
    return repeats.without_repeats(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
