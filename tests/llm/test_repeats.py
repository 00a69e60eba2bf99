import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from aspectra.llm import repeats
from aspectra.llm.repeats import MOST_STRETCHES, maximal_repeats, without_repeats
from tests.llm.rows import frame, odd_documents, prose


def test_maximal_repeats_match_all_substrings():
    rng = random.Random(3)
    for _ in range(100):
        strings = [bytes(rng.choices(b"ab", k=rng.randrange(1, 25))) for _ in range(rng.randrange(1, 6))]
        text, ends = b"".join(strings), np.cumsum([len(s) for s in strings])
        starts = {int(e) - len(s) for e, s in zip(ends, strings)}
        found = {}
        for s, e in zip(strings, ends.tolist()):
            for i in range(len(s)):
                for n in range(4, len(s) - i + 1):
                    found.setdefault(s[i:i + n], []).append(e - len(s) + i)
        want = set()
        for s, at in found.items():
            left = {-p if p in starts else text[p - 1] for p in at}
            right = {-p if p + len(s) in ends else text[p + len(s)] for p in at}
            if len(at) > 1 and len(left) > 1 and len(right) > 1:
                want.add((len(s), tuple(sorted(at))))
        order, groups = maximal_repeats(np.frombuffer(text, np.uint8), ends, 4)
        assert {(n, tuple(sorted(order[a:b + 1].tolist()))) for a, b, n in groups} == want


@pytest.mark.parametrize("most", [1, 4, MOST_STRETCHES])
def test_bytes_of_repeated_strings_go(spark, most):
    rng = random.Random(9)
    shared = [prose(rng, 90), prose(rng, 140)]
    rows = odd_documents() + [
        (900 + i, prose(rng, 30 + i) + shared[i % 2][i:] + prose(rng, 20) + shared[0][: 380 + 5 * i], "en", "s", 1, 1, "x")
        for i in range(12)]
    texts = {r[0]: (r[1] or "").encode() for r in rows}
    seen = Counter(t[i:i + 400] for t in texts.values() for i in range(len(t) - 399))
    for r in without_repeats(frame(spark, rows), most=most).collect():
        text, gone = texts[r.doc_id], np.zeros(len(texts[r.doc_id]) + 1, bool)
        for i in range(len(text) - 399):
            if seen[text[i:i + 400]] > 1:
                gone[i:i + 400] = True
        kept = bytes(b for b, g in zip(text, gone) if not g)
        assert (r.n_bytes, r.n_removed, r.n_spans) == (len(text), gone.sum(), (np.diff(gone.astype(int), prepend=0) > 0).sum())
        assert hashlib.sha256(r.kept).digest() == hashlib.sha256(kept).digest()


def test_a_line_in_many_texts_takes_few_rows(spark, tmp_path, monkeypatch):
    """Texts that share one line are compared without a row for every string around it."""
    monkeypatch.setattr(repeats, "new_work_dir", lambda spark, purpose: str(tmp_path))
    rng = random.Random(4)
    line = prose(rng, 50)[:250]
    rows = [(i, prose(rng, 80) + line + prose(rng, 80), "en", "s", 1, 1, "x") for i in range(60)]
    assert {r.n_removed for r in without_repeats(frame(spark, rows), most=10).collect()} == {0}
    assert max(spark.read.parquet(str(p)).count() for p in tmp_path.iterdir()) < 60 * 60


def test_empty_table(spark):
    assert without_repeats(frame(spark, odd_documents()).where("false")).count() == 0
