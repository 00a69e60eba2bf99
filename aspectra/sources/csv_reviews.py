"""Labelled review CSV files with a header.

Columns are bound by header name (case-insensitively), never by position,
so files may reorder columns or carry extra ones.  Quoted fields may hold
newlines and doubled quotes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from aspectra.config import ASPECTS

HEADER = ("Review", "Price", "Shipping", "Outlook", "Quality", "Size", "Shop_Service", "General", "Others")
CSV_OPTIONS = {"header": "true", "multiLine": "true", "escape": '"', "quote": '"', "mode": "PERMISSIVE"}
# Spark's reader maps a quoted empty field to its null value; reading quoted
# empty fields as this marker keeps "" (empty text) apart from an unquoted
# empty field (NULL).
EMPTY_MARK = "\u0000"


class CsvSchemaError(ValueError):
    """A labelled file lacks a required column."""


def header_of(spark: SparkSession, path: str) -> list[str]:
    return spark.read.options(**CSV_OPTIONS).csv(path).columns


def read_review_csv(spark: SparkSession, path: str, dataset: str | None = None) -> DataFrame:
    """Typed rows of one labelled CSV source: review, the 8 labels and the data set name.

    The file is read with an explicit all-text schema built from its header;
    labels that are not integers become NULL.  A missing column is refused."""
    columns = header_of(spark, path)
    lookup = {c.lower(): c for c in columns}
    required = ["review", *ASPECTS]
    missing = [c for c in required if c not in lookup]
    if missing:
        raise CsvSchemaError(f"{path}: missing required columns {missing}")
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    raw = (spark.read.options(**CSV_OPTIONS).option("enforceSchema", "false").option("emptyValue", EMPTY_MARK)
           .schema(schema).csv(path))
    review = F.col(f"`{lookup['review']}`")
    return raw.select(F.when(review == EMPTY_MARK, F.lit("")).otherwise(review).alias("review"),
                      *[F.col(f"`{lookup[a]}`").try_cast("int").alias(a) for a in ASPECTS],
                      F.lit(dataset).cast("string").alias("dataset"))


def read_labelled_sets(spark: SparkSession, sources: dict[str, str]) -> DataFrame:
    """Union of several labelled files, each tagged with its data set name."""
    frames = [read_review_csv(spark, path, name) for name, path in sources.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
