"""Text jobs: cleaning steps over labelled reviews and the shared document corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from aspectra.functions import text as T
from aspectra.functions.lexicons import SLANG, STOP_WORDS, VIETNAMESE_LETTERS
from aspectra.operators.cleaning import tokens_of, with_clean
from aspectra.operators.partitioning import spread
from aspectra.sources.tables import read_table


def _reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    # Row-local text work runs on the scan's splits; each job then keeps one row
    # per review id (copies give equal results, and collapse map-side).
    return spread(read_table(spark, tables_dir, "labelled_reviews").select("review_id", "review"))


def normalize_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-cased review text with only Latin and Vietnamese letters and single spaces."""
    return _reviews(spark, tables_dir).select(
        "review_id", T.normalize_text(F.col("review")).alias("normalized")).distinct()


def tokenize_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of the normalised review text."""
    return _reviews(spark, tables_dir).select(
        "review_id", T.tokenize(T.normalize_text(F.col("review"))).alias("tokens")).distinct()


def expand_slang(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens with slang replaced by standard words, once."""
    return _reviews(spark, tables_dir).select(
        "review_id", T.expand_slang(T.tokenize(T.normalize_text(F.col("review")))).alias("tokens")).distinct()


def remove_stopwords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slang-expanded tokens without stop words."""
    return _reviews(spark, tables_dir).select("review_id", T.clean_tokens(F.col("review")).alias("tokens")).distinct()


def clean_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every review cleaned end to end: tokens and their space-joined text."""
    cleaned = with_clean(_reviews(spark, tables_dir)).select("review_id", "cleaned").distinct()
    return cleaned.select("review_id", "cleaned", tokens_of(F.col("cleaned")).alias("tokens"))


def clean_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The review cleaner over the shared document corpus (throughput at scale)."""
    docs = spread(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return with_clean(docs, "text").select("doc_id", "cleaned", "tokens")


# The same cleaning steps written in DuckDB SQL.
def _sql_quote(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def normalize_sql(col: str) -> str:
    return (f"trim(regexp_replace(lower(coalesce({col}, '')), "
            f"'[^a-z{VIETNAMESE_LETTERS}]+', ' ', 'g'))")


def tokens_sql(col: str) -> str:
    n = normalize_sql(col)
    return f"(CASE WHEN {n} = '' THEN []::VARCHAR[] ELSE string_split({n}, ' ') END)"


def slang_sql(tokens: str) -> str:
    cases = " ".join(f"WHEN {_sql_quote(k)} THEN {_sql_quote(v)}" for k, v in SLANG.items())
    return f"list_transform({tokens}, lambda t: CASE t {cases} ELSE t END)"


def stop_sql(tokens: str) -> str:
    stop = ", ".join(_sql_quote(w) for w in STOP_WORDS)
    return f"list_filter({tokens}, lambda t: NOT list_contains([{stop}], t))"


def clean_tokens_sql(col: str) -> str:
    return stop_sql(slang_sql(tokens_sql(col)))


CLEAN_TOKENS_SQL = clean_tokens_sql("review")
_REVIEWS = "(SELECT DISTINCT review_id, review FROM labelled_reviews)"

NORMALIZE_TEXT_SQL = f"SELECT review_id, {normalize_sql('review')} AS normalized FROM {_REVIEWS}"
TOKENIZE_REVIEWS_SQL = f"SELECT review_id, {tokens_sql('review')} AS tokens FROM {_REVIEWS}"
EXPAND_SLANG_SQL = f"SELECT review_id, {slang_sql(tokens_sql('review'))} AS tokens FROM {_REVIEWS}"
REMOVE_STOPWORDS_SQL = f"SELECT review_id, {CLEAN_TOKENS_SQL} AS tokens FROM {_REVIEWS}"
CLEAN_REVIEWS_SQL = (f"SELECT review_id, array_to_string(tokens, ' ') AS cleaned, tokens FROM "
                     f"(SELECT review_id, {CLEAN_TOKENS_SQL} AS tokens FROM {_REVIEWS})")
CLEAN_DOCUMENTS_SQL = (
    "SELECT doc_id, array_to_string(tokens, ' ') AS cleaned, tokens FROM "
    f"(SELECT doc_id, {clean_tokens_sql('text')} AS tokens FROM documents)")
