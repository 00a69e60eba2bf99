"""Encoding, padding and linear scoring against a brute-force NumPy scorer."""

import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from aspectra.functions import text as T
from aspectra.operators import model as M
from aspectra.operators import scoring as S

TOKENS = ["", "[UNK]", "tốt", "đẹp", "giao", "nhanh", "chậm"]


def make_model(seed=7, max_len=4):
    # A random model over a made-up vocabulary.
    rng = np.random.default_rng(seed)
    weights = rng.normal(size=(len(TOKENS), M.WIDTH))
    return M.LinearModel("v_test", TOKENS, weights, max_len)


def brute_force_codes(model, tokens):
    ids = [TOKENS.index(t) if t in TOKENS else 1 for t in tokens][: model.max_len]
    ids = ids + [0] * (model.max_len - len(ids))
    scores = model.weights[0].copy()
    for i in ids:
        if i != 0:
            scores = scores + model.weights[i]
    return [int(np.argmax(scores[4 * k: 4 * k + 4])) - 1 for k in range(8)]


def test_encode_and_pad(spark):
    df = spark.createDataFrame([(1, "tốt lạ"), (2, None), (3, "đẹp đẹp tốt tốt đẹp")], "id int, review string")
    out = df.select("id", S.encode_ids(T.clean_tokens(F.col("review")), TOKENS, spark).alias("ids"))
    out = out.select("id", "ids", S.pad_ids(F.col("ids"), 4).alias("x")).orderBy("id").collect()
    assert [r["ids"] for r in out] == [[2, 1], [], [3, 3, 2, 2, 3]]
    assert [r["x"] for r in out] == [[2, 1, 0, 0], [0, 0, 0, 0], [3, 3, 2, 2]]


def test_scores_match_brute_force(spark):
    model = make_model()
    rng = np.random.default_rng(1)
    words = TOKENS[2:] + ["lạ", "quá", "ok"]
    texts = [" ".join(rng.choice(words, size=rng.integers(0, 8))) for _ in range(300)] + [None, "", "😍"]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, review string").repartition(3)
    got = {r["id"]: r["codes"] for r in S.with_codes(df, model).collect()}
    cleaned = {r["id"]: r["t"] for r in df.select("id", T.clean_tokens(F.col("review")).alias("t")).collect()}
    for i in range(len(texts)):
        assert got[i] == brute_force_codes(model, cleaned[i]), texts[i]


def test_fallback_rows(spark):
    model = make_model()
    model.weights[5] = np.nan
    broken = M.LinearModel("v_broken", TOKENS, model.weights, 4, frozenset({5}))
    df = spark.createDataFrame([(1, "tốt"), (2, "giao nhanh")], "id int, review string")
    rows = {r["id"]: r for r in S.with_codes_or_fallback(df, broken).collect()}
    assert rows[1]["error"] is None and rows[1]["codes"] == brute_force_codes(make_model(), ["tốt"])
    assert rows[2]["codes"] == [-1] * 8 and rows[2]["error"]
    none = {r["id"]: r for r in S.with_codes_or_fallback(df, None, load_error="no weights").collect()}
    assert all(r["codes"] == [-1] * 8 and r["error"] == "no weights" for r in none.values())


def test_strict_scoring_raises(spark):
    model = make_model()
    model.weights[5] = np.nan
    broken = M.LinearModel("v_broken", TOKENS, model.weights, 4, frozenset({5}))
    df = spark.createDataFrame([(2, "giao nhanh")], "id int, review string")
    with pytest.raises(Exception):
        S.with_codes(df, broken).collect()


def test_load_refuses_missing_model(spark):
    vocab = spark.createDataFrame([("v1", 0, ""), ("v1", 1, "[UNK]")], "version string, id int, token string")
    weights = spark.createDataFrame([("v1", 0, [0.0] * 32)], "version string, token_id int, weights array<double>")
    with pytest.raises(M.ModelLoadError):
        M.load_linear_model(vocab, weights, "v2")
    with pytest.raises(M.ModelLoadError):
        M.load_linear_model(vocab, weights, "v1", strict=True)
    loose = M.load_linear_model(vocab, weights, "v1", strict=False)
    assert loose.bad_ids == frozenset({1})


def test_model_store_round_trip(spark):
    model = make_model()
    vocab, weights = M.model_frames(spark, model)
    root = tempfile.mkdtemp(prefix="aspectra-store-test-")
    M.save_model_frames(root, model.version, vocab, weights, 750)
    back = M.load_stored_model(spark, root, model.version)
    assert back.tokens == model.tokens and back.max_len == 750
    assert np.array_equal(back.weights, model.weights)


def test_cross_entropy_matches_numpy(spark):
    model = make_model(seed=11)
    df = spark.createDataFrame([(1, "tốt đẹp", 1), (2, "", -1), (3, "chậm", 2)], "id int, review string, label int")
    raw = df.withColumn("raw", S.score_tokens_raw(T.clean_tokens(F.col("review")), model, spark))
    got = {r["id"]: (r["raw"], r["loss"]) for r in raw.withColumn(
        "loss", S.head_cross_entropy(F.col("raw"), F.col("label"), 2)).collect()}
    for i, text, label in [(1, "tốt đẹp", 1), (2, "", -1), (3, "chậm", 2)]:
        scores = np.array(got[i][0][8:12])
        p = np.exp(scores - scores.max()) / np.exp(scores - scores.max()).sum()
        assert got[i][1] == pytest.approx(-np.log(max(p[label + 1], 1e-7)))
