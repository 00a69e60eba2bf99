"""Training: naive Bayes weights against their formula, vocabulary order, quality bound."""

import math
import random

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors

from aspectra.config import ASPECTS
from aspectra.operators import softmax, training as TR
from aspectra.operators.vocab import build_vocabulary
from aspectra.plans import models as jobs


def labelled_rows(spark):
    # Three tiny training reviews, made up for the test, with cleaned tokens and labels.
    data = [
        (1, ["tốt", "tốt", "đẹp"], [1, -1, -1, 1, -1, -1, 1, -1]),
        (2, ["chậm", "tệ"], [-1, 0, -1, 0, -1, -1, 0, None]),
        (3, [], [2, 2, 2, 2, 2, 2, 2, 5]),
    ]
    rows = [(i, toks, *labels) for i, toks, labels in data]
    schema = "review_id long, tokens array<string>, " + ", ".join(f"{a} int" for a in ASPECTS)
    return spark.createDataFrame(rows, schema)


def test_vocabulary_order_and_ties(spark):
    rows = labelled_rows(spark)
    vocab = [tuple(r) for r in build_vocabulary(rows, cap=5).orderBy("id").collect()]
    assert vocab[:2] == [("", 0, None), ("[UNK]", 1, None)]
    assert vocab[2] == ("tốt", 2, 2)
    assert [v[0] for v in vocab[3:]] == ["đẹp", "tệ"]  # ties: token descending by code point
    assert len(vocab) == 5


def test_naive_bayes_formula(spark):
    rows = labelled_rows(spark)
    vocab = build_vocabulary(rows, cap=100).select("token", "id")
    n = vocab.count()
    w = {r["token_id"]: r["weights"] for r in TR.naive_bayes_weights(rows, vocab, 750).collect()}
    ids = {r["token"]: r["id"] for r in vocab.collect()}
    assert set(w) == set(range(n))
    # price (k=0): class index 2 (code 1) has tokens tốt, tốt, đẹp; class 3 (code 2) has none.
    t_price_pos = 3
    assert w[ids["tốt"]][0 * 4 + 2] == pytest.approx(math.log((2 + 1) / (t_price_pos + n - 1)))
    assert w[ids["chậm"]][0 * 4 + 2] == pytest.approx(math.log((0 + 1) / (t_price_pos + n - 1)))
    # biases: price has N = 3 valid rows: one each of codes -1, 1, 2.
    assert w[0][0 * 4 + 0] == pytest.approx(math.log(2 / 7))
    assert w[0][0 * 4 + 1] == pytest.approx(math.log(1 / 7))
    # others (k=7): labels -1, NULL, 5 -> one valid row.
    assert w[0][7 * 4 + 0] == pytest.approx(math.log(2 / 5))


def test_trained_model_beats_majority_baseline(spark, sf001):
    quality = jobs.train_aspect_model(spark, sf001).collect()
    assert len(quality) == 8
    assert sum(r["accuracy"] for r in quality) / 8 > sum(r["baseline"] for r in quality) / 8


def test_logistic_model_beats_majority_baseline(spark, sf001):
    quality = jobs.train_aspect_model(spark, sf001, learner="logistic", version="lr").collect()
    assert sum(r["accuracy"] for r in quality) / 8 > sum(r["baseline"] for r in quality) / 8


def test_joint_fit_is_as_good_as_separate_fits(spark):
    # Made-up reviews of ten words whose labels lean on some of them; some labels are missing or invalid.
    rng = random.Random(3)
    data = []
    for i in range(300):
        tokens = [f"w{rng.randrange(10)}" for _ in range(rng.randrange(8))]
        labels = [rng.choice([None, 7]) if rng.random() < 0.05 else
                  1 if f"w{k}" in tokens and rng.random() < 0.8 else rng.choice([-1, 0]) for k in range(8)]
        data.append((i, tokens, *labels))
    rows = spark.createDataFrame(data, "review_id long, tokens array<string>, " + ", ".join(f"{a} int" for a in ASPECTS))
    words = ["", "[UNK]", *[f"w{i}" for i in range(9)]]
    vocab = spark.createDataFrame(list(enumerate(words)), "id int, token string")
    got = TR.logistic_weights(rows, vocab, max_len=6, max_iter=40, reg_param=0.01).orderBy("token_id").collect()
    assert [r["token"] for r in got] == words
    weights = np.array([r["weights"] for r in got])
    for k in (0, 5):
        valid = [(r[1][:6], r[2 + k] + 1) for r in data if r[2 + k] in (-1, 0, 1, 2)]
        x = np.array([[sum((t if t in words else "[UNK]") == w for t in tokens) for w in words[1:]] for tokens, _ in valid], float)
        y = np.array([c for _, c in valid])

        def loss(bias, coefficients):
            scores = x @ coefficients + bias
            log_p = scores - np.log(np.exp(scores - scores.max(1)[:, None]).sum(1))[:, None] - scores.max(1)[:, None]
            return -log_p[np.arange(len(y)), y].mean() + 0.005 * (coefficients ** 2).sum()

        table = spark.createDataFrame([(Vectors.dense(r), float(c)) for r, c in zip(x, y)], ["features", "label"])
        alone = LogisticRegression(family="multinomial", maxIter=100, regParam=0.01, standardization=False).fit(table)
        best = loss(alone.interceptVector.toArray(), alone.coefficientMatrix.toArray().T)
        head = weights[:, 4 * k:4 * k + 3]
        assert loss(head[0], head[1:]) <= best * 1.001
        assert weights[0, 4 * k + 3] < -1e6  # no review has this class


def test_all_functions_share_each_pass():
    centre, calls = np.arange(6.0).reshape(3, 2, 1), []

    def passes(point):
        calls.append(1)
        stretch = np.array([1, 10, 100])[:, None, None]
        return (stretch * (point - centre) ** 2).sum(axis=(1, 2)), 2 * stretch * (point - centre)

    assert np.allclose(softmax.minimise(passes, np.zeros((3, 2, 1)), 30), centre, atol=1e-2)
    assert len(calls) <= 31
