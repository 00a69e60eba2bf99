"""Training per-aspect linear models in the stored-model layout.

Naive Bayes is one distributed count: each word's occurrences per aspect and
class, side by side, with map-side combining, so the shuffle carries one row per
word and task.  Softmax regression fits all aspects together, with one pass over
the encoded reviews per iteration.  Both give a
``vocabulary x 32`` weight table plus biases, served by the same scorer.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, functions as F

from aspectra.config import ASPECTS, MAX_LEN, NUM_CLASSES, UNK_ID
from aspectra.functions.codes import valid_code
from aspectra.operators import softmax
from aspectra.operators.model import WIDTH, checked_collect
from aspectra.operators.scoring import encode_ids


def _class_totals(rows: DataFrame, max_len: int, tokens_col: str = "tokens") -> tuple[np.ndarray, np.ndarray]:
    """N[k, c], training rows per aspect and class, and T[k, c], their token positions
    (tokens cut to max_len): one aggregate with a 64-number result.

    Every cleaned token has an id >= 1, so T[k, c] is also the sum of the
    per-id counts of that class without counting them first."""
    length = F.least(F.size(F.col(tokens_col)), F.lit(int(max_len)))
    aggs = []
    for k, a in enumerate(ASPECTS):
        for c in range(NUM_CLASSES):
            aggs += [F.count(F.when(F.col(a) == c - 1, 1)).alias(f"n{k}_{c}"),
                     F.coalesce(F.sum(F.when(F.col(a) == c - 1, length)), F.lit(0)).alias(f"t{k}_{c}")]
    row = rows.agg(*aggs).first()
    shape = (len(ASPECTS), NUM_CLASSES)
    n = np.array([row[f"n{k}_{c}"] for k in range(shape[0]) for c in range(shape[1])], dtype=np.float64)
    t = np.array([row[f"t{k}_{c}"] for k in range(shape[0]) for c in range(shape[1])], dtype=np.float64)
    return n.reshape(shape), t.reshape(shape)


def naive_bayes_weights(rows: DataFrame, vocabulary: DataFrame, max_len: int = MAX_LEN) -> DataFrame:
    """Multinomial naive Bayes per aspect with add-one smoothing, as log-weights.

    ``rows``: one row per training review with ``tokens`` and the 8 labels.
    Row t >= 1: ln((cnt_kc(t) + 1) / (T_kc + n - 1)); row 0: ln((N_kc + 1) / (N_k + 4)).
    Returns (token_id, token, weights)."""
    n = vocabulary.count()
    words = rows.select(*ASPECTS, F.explode(F.slice("tokens", 1, int(max_len))).alias("token")).groupBy("token").agg(*[
        F.count(F.when(F.col(a) == c - 1, 1)).alias(f"c{k * NUM_CLASSES + c}") for k, a in enumerate(ASPECTS) for c in range(NUM_CLASSES)])
    ids = vocabulary.where(F.col("id") >= 2).select("token", "id")
    per_id = words.join(ids, "token", "left").groupBy(F.coalesce("id", F.lit(UNK_ID)).alias("token_id")).agg(
        F.array(*[F.sum(f"c{s}") for s in range(WIDTH)]).alias("counts"))
    label_n, label_t = _class_totals(rows, max_len)
    totals = [float(label_t[s // NUM_CLASSES, s % NUM_CLASSES]) for s in range(WIDTH)]
    denom = F.array(*[F.lit(totals[s] + n - 1) for s in range(WIDTH)])
    weights = F.transform(F.sequence(F.lit(0), F.lit(WIDTH - 1)),
                          lambda s: F.log((F.coalesce(F.get("counts", s), F.lit(0)) + 1.0)
                                          / F.get(denom, s)))
    body = (vocabulary.where(F.col("id") >= 1).select(F.col("id").alias("token_id"), "token")
            .join(per_id, "token_id", "left")
            .select(F.col("token_id").cast("int"), "token", weights.alias("weights")))
    bias = [math.log((label_n[k, c] + 1.0) / (label_n[k].sum() + NUM_CLASSES))
            for k in range(len(ASPECTS)) for c in range(NUM_CLASSES)]
    spark = rows.sparkSession
    head = spark.createDataFrame([(0, vocabulary.where("id = 0").select("token").first()["token"], bias)],
                                 "token_id int, token string, weights array<double>")
    return head.unionByName(body)


def logistic_weights(rows: DataFrame, vocabulary: DataFrame, max_len: int = MAX_LEN,
                     max_iter: int = 40, reg_param: float = 1e-3) -> DataFrame:
    """Per aspect, a four-class softmax regression on token-id counts, all fitted together.

    Features count each id >= 1 among the review's first max_len positions.
    Classes absent from training get a very low bias so they are never chosen.
    Every iteration reads the encoded reviews once."""
    spark = rows.sparkSession
    words = [r["token"] for r in sorted(checked_collect(vocabulary.select("id", "token"), "vocabulary"), key=lambda r: r["id"])]
    classes = [F.when(valid_code(F.col(a)), F.col(a) + 1).cast("int").alias(a) for a in ASPECTS]
    features = rows.select(encode_ids(F.slice("tokens", 1, int(max_len)), words, spark).alias("ids"), *classes).cache()
    try:
        weights = softmax.fit(features, _class_totals(rows, max_len)[0], len(words), max_iter, reg_param)
    finally:
        features.unpersist()
    return spark.createDataFrame([(i, w, weights[i].tolist()) for i, w in enumerate(words)],
                                 "token_id int, token string, weights array<double>")
