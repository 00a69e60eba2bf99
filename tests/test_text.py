"""Review cleaning: worked cases and a brute-force comparison."""

import re
import unicodedata

import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from aspectra.functions import text as T
from aspectra.functions.lexicons import SLANG, STOP_WORDS, VIETNAMESE_LETTERS

NBSP = "\u00a0"


def plain_python_clean(text):
    """Plain-Python statement of the four cleaning steps."""
    lowered = ("" if text is None else text).replace("İ", "i").lower()
    normalized = re.sub(f"[^a-z{VIETNAMESE_LETTERS}]+", " ", lowered).strip(" ")
    tokens = normalized.split(" ") if normalized else []
    tokens = [SLANG.get(t, t) for t in tokens]
    return normalized, [t for t in tokens if t not in set(STOP_WORDS)]


CASES = [
    ("Sản phẩm tuyệt vời", "sản phẩm tuyệt vời", "sản phẩm tuyệt vời"),
    ("Ko đc, SP này OK 100% mn ơi!", "ko đc sp này ok mn ơi", "không sp ổn mọi_người"),
    ("giá 50k", "giá k", "giá không"),
    ("a1b", "a b", "a b"),
    ("dc vs j cx qa", "dc vs j cx qa", ""),
    ("mọi_người", "mọi người", "mọi người"),
    (f"tốt{NBSP}tốt\nnha", "tốt tốt nha", "tốt tốt"),
    (unicodedata.normalize("NFD", "đẹp tốt"), "đe p to t", "đe p to t"),
    (None, "", ""),
    ("😍!!! 123", "", ""),
    ("", "", ""),
    ("   ", "", ""),
]


@pytest.fixture(scope="module")
def cleaned(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "i int, review string")
    out = df.select("i", T.normalize_text(F.col("review")).alias("n"),
                    T.tokenize(T.normalize_text(F.col("review"))).alias("tok"),
                    T.join_tokens(T.clean_tokens(F.col("review"))).alias("c"),
                    T.clean_tokens(F.col("review")).alias("ct")).orderBy("i").collect()
    return out


@pytest.mark.parametrize("i", range(len(CASES)))
def test_worked_cases(cleaned, i):
    row = cleaned[i]
    assert row["n"] == CASES[i][1]
    assert row["c"] == CASES[i][2]
    assert row["tok"] == (CASES[i][1].split(" ") if CASES[i][1] else [])


def test_no_stop_word_survives_and_not_idempotent(spark):
    df = spark.createDataFrame([("mn ơi được quá",)], "review string")
    once = df.select(T.join_tokens(T.clean_tokens(F.col("review"))).alias("c")).first()["c"]
    assert once == "mọi_người"
    twice = spark.createDataFrame([(once,)], "review string").select(
        T.join_tokens(T.clean_tokens(F.col("review"))).alias("c")).first()["c"]
    assert twice == "mọi người"


ALPHABET = "abcxyz đẹpốtKOĐC_1 \t\n" + NBSP + "!,.😍" + "ơư" + unicodedata.normalize("NFD", "ế")


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=40) | st.sampled_from(list(SLANG) + list(STOP_WORDS)),
                min_size=30, max_size=60))
def test_matches_brute_force(spark, texts):
    rows = [(i, t) for i, t in enumerate(texts)] + [(len(texts), None)]
    df = spark.createDataFrame(rows, "i int, review string")
    got = {r["i"]: (r["n"], list(r["t"])) for r in df.select(
        "i", T.normalize_text(F.col("review")).alias("n"), T.clean_tokens(F.col("review")).alias("t")).collect()}
    for i, t in rows:
        assert got[i] == plain_python_clean(t), t
    stepwise = df.select("i", T.remove_stopwords(T.expand_slang(T.tokenize(T.normalize_text(F.col("review")))))
                         .alias("s"), T.clean_tokens(F.col("review")).alias("t"))
    assert stepwise.where(F.col("s") != F.col("t")).count() == 0


def test_letters_their_neighbours_and_private_use_characters(spark):
    near = sorted({cp + d for c in VIETNAMESE_LETTERS + "az" for cp in [ord(c)] for d in (-1, 0, 1)})
    upper = "".join(VIETNAMESE_LETTERS).upper()
    private_use = "a\ue000b\ue010ơ\uf8ffc\ue032"
    samples = ["".join(chr(cp) for cp in near), upper, private_use, " ".join(chr(cp) for cp in near)]
    df = spark.createDataFrame(list(enumerate(samples)), "i int, review string")
    got = {r["i"]: r["n"] for r in df.select("i", T.normalize_text(F.col("review")).alias("n")).collect()}
    for i, t in enumerate(samples):
        assert got[i] == plain_python_clean(t)[0], t


def test_private_use_letters_are_refused(spark):
    with pytest.raises(ValueError):
        T.normalize_text(F.col("review"), letters="\ue000ă")
