"""Table-level review cleaning: one row per review with its normalised text,
tokens and cleaned text, all computed by native expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, functions as F

from aspectra.functions import text as T
from aspectra.functions.lexicons import SLANG, STOP_WORDS, VIETNAMESE_LETTERS


def distinct_reviews(labelled: DataFrame, *cols: str) -> DataFrame:
    """One row per review_id.

    Rows sharing an id are copies, so de-duplicating whole projected rows
    gives one row per id.  That plans as a hash aggregate keyed on the row,
    whose map-side step collapses copies before the shuffle (a hot id with
    many copies costs one row per task, not one group in one task)."""
    keep = ["review_id", *cols] if cols else labelled.columns
    return labelled.select(*keep).distinct()


def tokens_of(cleaned: Column) -> Column:
    """Tokens back from cleaned text (tokens never hold spaces; '' has none)."""
    return F.when(cleaned == F.lit(""), F.array().cast("array<string>")).otherwise(F.split(cleaned, " "))


def with_clean(df: DataFrame, text_col: str = "review", slang: Mapping[str, str] = SLANG,
               stop_words: Iterable[str] = STOP_WORDS, letters: str = VIETNAMESE_LETTERS,
               tokens_col: str = "tokens", cleaned_col: str = "cleaned") -> DataFrame:
    """Add the cleaned tokens and their space-joined text."""
    return (df.withColumn(tokens_col, T.clean_tokens(F.col(text_col), slang, stop_words, letters))
            .withColumn(cleaned_col, T.join_tokens(F.col(tokens_col))))


def normalized(df: DataFrame, text_col: str = "review") -> DataFrame:
    return df.withColumn("normalized", T.normalize_text(F.col(text_col)))
