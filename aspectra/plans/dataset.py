"""Labelled data set jobs: validation, label statistics, encoding, split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aspectra.config import ASPECTS
from aspectra.operators import dataset
from aspectra.sources.tables import read_table


def _labelled(spark, tables_dir) -> DataFrame:
    return read_table(spark, tables_dir, "labelled_reviews")


def validate_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per data set (train, test): rows, NULL reviews, bad labels, missing columns, passed."""
    return dataset.validate_dataset(_labelled(spark, tables_dir))


def label_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each stored label value occurs per aspect and data set, with shares."""
    return dataset.label_distribution(_labelled(spark, tables_dir))


def encode_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class index and one-hot vector of every valid aspect label."""
    return dataset.encode_labels(_labelled(spark, tables_dir))


def split_dataset(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Seeded train/validation split of the training reviews."""
    return dataset.split_dataset(_labelled(spark, tables_dir), seed)


_BAD_ANY = " OR ".join(f"{a} IS NULL OR {a} NOT BETWEEN -1 AND 2" for a in ASPECTS)
VALIDATE_DATASET_SQL = (
    "SELECT d.dataset, count(l.review_id) AS row_count, "
    "count(CASE WHEN l.review_id IS NOT NULL AND l.review IS NULL THEN 1 END) AS null_review_count, "
    f"count(CASE WHEN l.review_id IS NOT NULL AND ({_BAD_ANY}) THEN 1 END) AS bad_label_count, "
    "[]::VARCHAR[] AS missing_columns, count(l.review_id) > 0 AS passed "
    "FROM (VALUES ('train'), ('test')) d(dataset) LEFT JOIN labelled_reviews l ON l.dataset = d.dataset "
    "GROUP BY d.dataset")

_DISTINCT = f"(SELECT DISTINCT review_id, dataset, {', '.join(ASPECTS)} FROM labelled_reviews)"
_LONG = " UNION ALL ".join(f"SELECT review_id, dataset, '{a}' AS aspect, {a} AS label FROM {_DISTINCT}"
                           for a in ASPECTS)
LABEL_DISTRIBUTION_SQL = (
    f"SELECT dataset, aspect, label, count(*) AS count, "
    f"count(*) / sum(count(*)) OVER (PARTITION BY dataset, aspect) AS share FROM ({_LONG}) "
    "GROUP BY dataset, aspect, label")
ENCODE_LABELS_SQL = (
    "SELECT review_id, aspect, dataset, label, label + 1 AS class_index, "
    "list_transform([0, 1, 2, 3], lambda i: CAST(CASE WHEN i = label + 1 THEN 1.0 ELSE 0.0 END AS FLOAT)) AS one_hot "
    f"FROM ({_LONG}) WHERE label BETWEEN -1 AND 2")
SPLIT_DATASET_SQL = (
    "SELECT review_id, CASE WHEN substr(md5('42:' || CAST(review_id AS VARCHAR)), 1, 8) < '33333333' "
    "THEN 'validation' ELSE 'train' END AS part "
    "FROM (SELECT DISTINCT review_id FROM labelled_reviews WHERE dataset = 'train')")
