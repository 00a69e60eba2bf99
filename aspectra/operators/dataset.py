"""Labelled data sets: validation, label statistics, label encoding and the
seeded train/validation split."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from aspectra.config import ASPECTS, NUM_CLASSES, SPLIT_SEED, VALIDATION_THRESHOLD
from aspectra.functions.codes import valid_code
from aspectra.operators.cleaning import distinct_reviews

REQUIRED_COLUMNS: tuple[str, ...] = ("review", *ASPECTS)


def missing_columns(columns: list[str], required: tuple[str, ...] = REQUIRED_COLUMNS) -> list[str]:
    """Required columns absent from ``columns``, matched case-insensitively, in required order."""
    have = {c.lower() for c in columns}
    return [c for c in required if c.lower() not in have]


def validate_dataset(labelled: DataFrame, datasets: tuple[str, ...] = ("train", "test")) -> DataFrame:
    """One row per data set: rows, NULL reviews, rows with any bad label, missing
    columns and whether the set may be used.  One aggregation over the table;
    exact repeats count as rows."""
    missing = missing_columns(labelled.columns)
    by_name = {c.lower(): c for c in labelled.columns}
    bad_any = F.lit(False)
    for a in ASPECTS:
        if a in by_name:
            bad_any = bad_any | ~valid_code(F.col(by_name[a]))
    null_review = F.col(by_name["review"]).isNull() if "review" in by_name else F.lit(False)
    ds = F.col(by_name["dataset"]) if "dataset" in by_name else F.lit(None).cast("string")
    aggs = []
    for i, d in enumerate(datasets):
        in_d = ds == d
        aggs += [F.count(F.when(in_d, 1)).alias(f"r{i}"),
                 F.count(F.when(in_d & null_review, 1)).alias(f"n{i}"),
                 F.count(F.when(in_d & bad_any, 1)).alias(f"b{i}")]
    missing_arr = F.array(*[F.lit(c) for c in missing]).cast("array<string>")
    rows = F.inline(F.array(*[
        F.struct(F.lit(d).alias("dataset"), F.col(f"r{i}").alias("row_count"),
                 F.col(f"n{i}").alias("null_review_count"), F.col(f"b{i}").alias("bad_label_count"),
                 missing_arr.alias("missing_columns"),
                 ((F.col(f"r{i}") > 0) & F.lit(not missing)).alias("passed"))
        for i, d in enumerate(datasets)]))
    return labelled.agg(*aggs).select(rows)


def long_labels(reviews: DataFrame, keys: list[str]) -> DataFrame:
    """One row per (review, aspect): keys, aspect, label (the stored value)."""
    return reviews.select(*keys, *ASPECTS).unpivot(keys, list(ASPECTS), "aspect", "label")


def label_distribution(labelled: DataFrame) -> DataFrame:
    """Per data set and aspect, how often each stored label value occurs (NULL and
    invalid values included), with its share of the data set's reviews."""
    reviews = distinct_reviews(labelled, "dataset", *ASPECTS)
    counts = (long_labels(reviews, ["dataset"]).groupBy("dataset", "aspect", "label")
              .agg(F.count(F.lit(1)).alias("count")))
    total = F.sum("count").over(Window.partitionBy("dataset", "aspect"))
    return counts.select("dataset", "aspect", "label", "count", (F.col("count") / total).alias("share"))


def one_hot(class_index: Column, num_classes: int = NUM_CLASSES) -> Column:
    return F.transform(F.sequence(F.lit(0), F.lit(num_classes - 1)),
                       lambda i: F.when(i == class_index, F.lit(1.0)).otherwise(F.lit(0.0)).cast("float"))


def encode_labels(labelled: DataFrame) -> DataFrame:
    """One row per (review, aspect) with a valid label: class index and one-hot vector."""
    reviews = distinct_reviews(labelled, "dataset", *ASPECTS)
    longs = long_labels(reviews, ["review_id", "dataset"]).where(valid_code(F.col("label")))
    ci = (F.col("label") + 1).cast("int")
    return longs.select("review_id", "aspect", "dataset", F.col("label").cast("int").alias("label"),
                        ci.alias("class_index"), one_hot(ci).alias("one_hot"))


def split_part(review_id: Column, seed: int = SPLIT_SEED) -> Column:
    """'validation' when md5("<seed>:<id>")[:8] < threshold, else 'train'.

    Depends only on the id and the seed, never on partitioning or order."""
    digest = F.substring(F.md5(F.concat(F.lit(f"{seed}:"), review_id.cast("string"))), 1, 8)
    return F.when(digest < F.lit(VALIDATION_THRESHOLD), F.lit("validation")).otherwise(F.lit("train"))


def split_dataset(labelled: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """Training-set review ids with their part, 'train' or 'validation'."""
    ids = labelled.where(F.col("dataset") == "train").select("review_id").distinct()
    return ids.select("review_id", split_part(F.col("review_id"), seed).alias("part"))


def training_part(labelled: DataFrame, part: str = "train", seed: int = SPLIT_SEED,
                  *cols: str, distinct: bool = True) -> DataFrame:
    """Training-set reviews that the split puts in ``part`` (one per id unless
    ``distinct`` is off, which keeps copies for row-local work before a later
    de-duplication)."""
    keep = cols or tuple(c for c in labelled.columns if c != "review_id")
    rows = labelled.where((F.col("dataset") == "train") & (split_part(F.col("review_id"), seed) == part))
    if not distinct:
        return rows.select("review_id", *keep)
    return distinct_reviews(rows, *keep)
