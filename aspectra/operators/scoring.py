"""Scoring reviews with a linear model inside Arrow-batched pandas UDFs.

Cleaning stays in native expressions; only the token-to-id lookup and the
weight sums run in Python, vectorised with NumPy over each Arrow batch.  The
model is broadcast once and cached per Python worker, so scoring needs no
shuffle and works the same way on batch and streaming DataFrames.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F, types as T

from aspectra.config import ASPECTS, NUM_CLASSES, UNK_ID
from aspectra.functions import text as TX
from aspectra.operators.model import LinearModel
from aspectra.session import ship_package

log = logging.getLogger("aspectra.scoring")

#: Words whose 32 weights are held in memory together.
WORDS_AT_ONCE = 1 << 16

_CACHE: dict = {}
_ALL_NONE = [-1] * len(ASPECTS)


class _Scorer:
    """Per-worker lookup structures of one model."""

    def __init__(self, model: LinearModel):
        self.model = model
        self.index = pd.Index(model.tokens)
        self.bias = model.weights[0]
        weights = model.weights.copy()
        weights[0] = 0.0
        self.weights = weights
        self.bad = np.zeros(model.size, dtype=bool)
        for i in model.bad_ids:
            self.bad[i] = True

    def ids(self, token_lists: pd.Series) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of every row (unknown -> 1), cut to max_len, flattened with row offsets."""
        cut = [(t[: self.model.max_len] if t is not None else []) for t in token_lists]
        lengths = np.fromiter((len(t) for t in cut), dtype=np.int64, count=len(cut))
        flat = np.concatenate([np.asarray(t, dtype=object) for t in cut]) if lengths.sum() else np.array([], dtype=object)
        ids = self.index.get_indexer(flat) if len(flat) else np.array([], dtype=np.int64)
        ids = np.where(ids < 0, UNK_ID, ids)
        return ids.astype(np.int64), lengths

    def codes(self, token_lists: pd.Series) -> tuple[np.ndarray, np.ndarray]:
        """(codes n x 8, failed n) for a batch of token lists."""
        scores, failed = self.scores(token_lists)
        codes = scores.reshape(len(scores), len(ASPECTS), NUM_CLASSES).argmax(axis=2) - 1
        return codes.astype(np.int32), failed

    def scores(self, token_lists: pd.Series) -> tuple[np.ndarray, np.ndarray]:
        """(raw class scores n x 32, failed n) for a batch of token lists."""
        ids, lengths = self.ids(token_lists)
        n = len(lengths)
        sums = np.zeros((n, self.weights.shape[1]))
        failed = np.zeros(n, dtype=bool)
        rows = np.repeat(np.arange(n), lengths)[ids != 0]
        ids = ids[ids != 0]
        starts = np.append(np.flatnonzero(np.diff(rows, prepend=-1)), len(rows))
        # Whole rows at a time, as many as their words' weights stay small in memory.
        first = 0
        while first < len(starts) - 1:
            last = max(first + 1, int(np.searchsorted(starts, starts[first] + WORDS_AT_ONCE, "right")) - 1)
            part = slice(starts[first], starts[last])
            sums[rows[starts[first:last]]] = np.add.reduceat(self.weights[ids[part]], starts[first:last] - starts[first], axis=0)
            first = last
        failed[rows[self.bad[ids]]] = True
        return self.bias + sums, failed


def _scorer(bc) -> _Scorer:
    """The worker's scorer for the broadcast model, rebuilt when the model changes.

    The cached scorer holds the model object itself, so an identity check is
    exact: a released model cannot be mistaken for a new one at the same address."""
    model = bc.value
    s = _CACHE.get("scorer")
    if s is None or s.model is not model:
        s = _CACHE["scorer"] = _Scorer(model)
    return s


_BROADCASTS: list = []
_KEEP_BROADCASTS = 4


def _broadcast(spark, model: LinearModel | list[str]):
    """One broadcast per loaded model or vocabulary, reused across queries and micro-batches;
    the oldest are released once more than a few models have been used."""
    ship_package(spark)
    for m, bc in _BROADCASTS:
        if m is model:
            return bc
    bc = spark.sparkContext.broadcast(model)
    _BROADCASTS.append((model, bc))
    while len(_BROADCASTS) > _KEEP_BROADCASTS:
        _, old = _BROADCASTS.pop(0)
        old.unpersist()
    return bc


def score_tokens(tokens: Column, model: LinearModel, spark) -> Column:
    """8 codes per row from its cleaned tokens; fails the task on a scoring error."""
    bc = _broadcast(spark, model)

    @F.pandas_udf(T.ArrayType(T.IntegerType()))
    def _score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = _scorer(bc)
        for tokens_batch in batches:
            codes, failed = scorer.codes(tokens_batch)
            if failed.any():
                raise RuntimeError(f"model {scorer.model.version}: {int(failed.sum())} rows use token ids "
                                   "without valid weights")
            yield pd.Series(list(codes))

    return _score(tokens)


def score_tokens_raw(tokens: Column, model: LinearModel, spark) -> Column:
    """The 32 raw class scores (head-major) of each row; fails the task on a scoring error."""
    bc = _broadcast(spark, model)

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def _raw(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = _scorer(bc)
        for tokens_batch in batches:
            scores, failed = scorer.scores(tokens_batch)
            if failed.any():
                raise RuntimeError(f"model {scorer.model.version}: rows use token ids without valid weights")
            yield pd.Series(list(scores))

    return _raw(tokens)


def head_cross_entropy(raw: Column, label: Column, head: int, floor: float = 1e-7) -> Column:
    """-ln(max(p, floor)) where p is the softmax probability of class label + 1 in one head."""
    s = F.slice(raw, head * NUM_CLASSES + 1, NUM_CLASSES)
    top = F.array_max(s)
    log_norm = top + F.log(F.aggregate(s, F.lit(0.0), lambda acc, x: acc + F.exp(x - top)))
    p = F.exp(F.get(s, (label + 1).cast("int")) - log_norm)
    return -F.log(F.greatest(p, F.lit(floor)))


FALLBACK_TYPE = T.StructType([T.StructField("codes", T.ArrayType(T.IntegerType())),
                              T.StructField("error", T.StringType())])


def score_tokens_with_fallback(tokens: Column, model: LinearModel | None, spark,
                               load_error: str | None = None) -> Column:
    """Like ``score_tokens`` but never fails: a failed row gets eight -1 codes and an error."""
    ship_package(spark)
    bc = _broadcast(spark, model) if model is not None else None
    message = load_error or "model could not be loaded"

    @F.pandas_udf(FALLBACK_TYPE)
    def _score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        wlog = logging.getLogger("aspectra.scoring")
        scorer = None
        scorer_error = None
        if bc is None:
            scorer_error = message
        else:
            try:
                scorer = _scorer(bc)
            except Exception as exc:
                scorer_error = f"model could not be prepared: {exc}"
        for tokens_batch in batches:
            n = len(tokens_batch)
            if scorer is None:
                wlog.warning("scoring failed for %d rows: %s", n, scorer_error)
                yield pd.DataFrame({"codes": [_ALL_NONE] * n, "error": [scorer_error] * n})
                continue
            try:
                codes, failed = scorer.codes(tokens_batch)
                errors = [None] * n
                out = list(codes)
                for i in np.flatnonzero(failed):
                    errors[i] = f"model {scorer.model.version}: review uses token ids without valid weights"
                    out[i] = np.asarray(_ALL_NONE, dtype=np.int32)
                if failed.any():
                    wlog.warning("scoring failed for %d of %d rows: %s", int(failed.sum()), n,
                                 errors[int(np.flatnonzero(failed)[0])])
            except Exception as exc:
                wlog.warning("scoring failed for a batch of %d rows: %s", n, exc)
                out = [_ALL_NONE] * n
                errors = [f"scoring failed: {exc}"] * n
            yield pd.DataFrame({"codes": out, "error": errors})

    return _score(tokens)


def encode_ids(tokens: Column, model_tokens: list[str], spark) -> Column:
    """Vocabulary ids of each token (unknown -> 1), all positions, in order."""
    bc = _broadcast(spark, model_tokens)

    @F.pandas_udf(T.ArrayType(T.IntegerType()))
    def _encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        index = pd.Index(bc.value)
        for tokens_batch in batches:
            lists = [t if t is not None else () for t in tokens_batch]
            lengths = np.fromiter((len(t) for t in lists), dtype=np.int64, count=len(lists))
            if lengths.sum() == 0:
                yield pd.Series([np.zeros(0, dtype=np.int32) for _ in lists])
                continue
            flat = np.concatenate([np.asarray(t, dtype=object) for t in lists])
            ids = index.get_indexer(flat)
            ids = np.where(ids < 0, UNK_ID, ids).astype(np.int32)
            yield pd.Series(np.split(ids, np.cumsum(lengths)[:-1]))

    return _encode(tokens)


def pad_ids(ids: Column, max_len: int) -> Column:
    """First ``max_len`` ids, padded on the right with 0, as 64-bit ids."""
    padded = F.slice(F.concat(ids.cast("array<bigint>"), F.array_repeat(F.lit(0).cast("bigint"), max_len)),
                     1, max_len)
    return padded


def with_codes(df: DataFrame, model: LinearModel, text_col: str = "review", out_col: str = "codes") -> DataFrame:
    """Clean ``text_col`` natively and add the model's 8 codes."""
    spark = df.sparkSession
    return df.withColumn(out_col, score_tokens(TX.clean_tokens(F.col(text_col)), model, spark))


def with_codes_or_fallback(df: DataFrame, model: LinearModel | None, text_col: str = "review",
                           load_error: str | None = None) -> DataFrame:
    spark = df.sparkSession
    scored = df.withColumn("_s", score_tokens_with_fallback(TX.clean_tokens(F.col(text_col)), model, spark,
                                                           load_error))
    return scored.withColumn("codes", F.col("_s.codes")).withColumn("error", F.col("_s.error")).drop("_s")
