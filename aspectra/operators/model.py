"""Linear aspect models: vocabulary plus one 32-weight row per token id.

A model maps a review's first ``max_len`` token ids to 8 heads of 4 class
scores: head k, class c scores ``W[0][4k+c] + sum_j W[x_j][4k+c]`` over the
non-padding positions.  Row 0 holds the biases; id 1 is the unknown word.

Models live in two tables keyed by version (``vocabulary`` and
``model_weights``) or in a model store with one folder per version.  Both
are bounded by the vocabulary cap, which is what allows a loaded model to be
broadcast to executors.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from aspectra.config import ASPECTS, MAX_BROADCAST_VOCAB, MAX_LEN, NUM_CLASSES

WIDTH = len(ASPECTS) * NUM_CLASSES


class ModelLoadError(RuntimeError):
    """A model version is missing or malformed."""


@dataclass
class LinearModel:
    version: str
    tokens: list[str]
    weights: np.ndarray
    max_len: int = MAX_LEN
    # ids whose weights row is missing or not WIDTH long; scoring a review that
    # uses one of them fails.
    bad_ids: frozenset = field(default_factory=frozenset)

    @property
    def size(self) -> int:
        return len(self.tokens)


WEIGHTS_SCHEMA = T.StructType([T.StructField("token_id", T.IntegerType()), T.StructField("token", T.StringType()),
                               T.StructField("weights", T.ArrayType(T.DoubleType()))])


def checked_collect(df: DataFrame, what: str, limit: int = MAX_BROADCAST_VOCAB) -> list:
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ModelLoadError(f"{what} has more than {limit} rows; too large to broadcast")
    return rows


def load_linear_model(vocabulary: DataFrame, model_weights: DataFrame, version: str,
                      max_len: int = MAX_LEN, strict: bool = True) -> LinearModel:
    """Collect one version's vocabulary and weights (size-checked) into a model.

    With ``strict`` any missing or malformed weights row is an error; otherwise
    such ids are recorded and only reviews that use them fail to score."""
    vocab_rows = checked_collect(vocabulary.where(F.col("version") == version).select("id", "token"),
                                  f"vocabulary {version}")
    weight_rows = checked_collect(model_weights.where(F.col("version") == version)
                                   .select("token_id", "weights"), f"weights {version}")
    return _build(version, [(r["id"], r["token"]) for r in vocab_rows],
                  [(r["token_id"], r["weights"]) for r in weight_rows], max_len, strict)


def _build(version, vocab_pairs, weight_pairs, max_len, strict) -> LinearModel:
    if not vocab_pairs:
        raise ModelLoadError(f"model {version} has no vocabulary")
    if not weight_pairs:
        raise ModelLoadError(f"model {version} has no weights")
    n = max(i for i, _ in vocab_pairs) + 1
    tokens = [""] * n
    seen = set()
    for i, tok in vocab_pairs:
        tokens[i] = tok
        seen.add(i)
    if len(seen) != n:
        raise ModelLoadError(f"model {version}: vocabulary ids are not contiguous")
    weights = np.full((n, WIDTH), np.nan)
    good = set()
    for i, w in weight_pairs:
        if i is None or i < 0 or i >= n:
            continue
        if w is not None and len(w) == WIDTH and all(x is not None for x in w):
            weights[i] = np.asarray(w, dtype=np.float64)
            good.add(i)
    bad = frozenset(set(range(n)) - good)
    if strict and bad:
        raise ModelLoadError(f"model {version}: missing or malformed weights for {len(bad)} ids")
    if 0 in bad:
        raise ModelLoadError(f"model {version}: no bias row")
    return LinearModel(version, tokens, weights, max_len, bad)


def model_frames(spark: SparkSession, model: LinearModel) -> tuple[DataFrame, DataFrame]:
    """The model as (vocabulary, weights) DataFrames in the stored layout."""
    vocab = spark.createDataFrame([(model.version, i, t) for i, t in enumerate(model.tokens)],
                                  "version string, id int, token string")
    weights = spark.createDataFrame(
        [(model.version, i, [float(x) for x in model.weights[i]]) for i in range(model.size)
         if i not in model.bad_ids], "version string, token_id int, weights array<double>")
    return vocab, weights


# Model store: <root>/<version>/{vocabulary,weights,meta}, each a Parquet folder.
def store_path(root: str, version: str) -> str:
    return os.path.join(root, version)


def save_model_frames(root: str, version: str, vocabulary: DataFrame, weights: DataFrame,
                      max_len: int = MAX_LEN) -> str:
    """Write one model version's vocabulary, weights and sequence length to its folder."""
    path = store_path(root, version)
    vocabulary.select(F.col("id").cast("int"), "token").write.mode("overwrite").parquet(os.path.join(path, "vocabulary"))
    weights.select(F.col("token_id").cast("int"), "weights").write.mode("overwrite").parquet(
        os.path.join(path, "weights"))
    spark = vocabulary.sparkSession
    spark.createDataFrame([(version, int(max_len))], "version string, max_len int").write.mode(
        "overwrite").parquet(os.path.join(path, "meta"))
    return path


def save_all_versions(root: str, vocabulary: DataFrame, model_weights: DataFrame, max_len: int = MAX_LEN) -> list[str]:
    """Write every version of the stored tables to a folder of its own; returns the versions."""
    versions = sorted(r["version"] for r in model_weights.select("version").distinct().collect())
    for v in versions:
        own = F.col("version") == v
        save_model_frames(root, v, vocabulary.where(own), model_weights.where(own), max_len)
    return versions


def load_stored_model(spark: SparkSession, root: str, version: str, strict: bool = True) -> LinearModel:
    """Load one version saved with ``save_model_frames``."""
    path = store_path(root, version)
    try:
        vocab = spark.read.parquet(os.path.join(path, "vocabulary")).withColumn("version", F.lit(version))
        weights = spark.read.parquet(os.path.join(path, "weights")).withColumn("version", F.lit(version))
        max_len = spark.read.parquet(os.path.join(path, "meta")).first()["max_len"]
    except Exception as exc:
        raise ModelLoadError(f"model {version} cannot be read from {path}: {exc}") from exc
    return load_linear_model(vocab, weights, version, max_len, strict)
