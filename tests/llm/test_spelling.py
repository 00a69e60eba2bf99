import random
import re
from collections import Counter

import pytest

from aspectra.llm import spelling
from tests.llm.rows import frame, odd_documents


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.mark.parametrize("cell,sample", [(20_000, 200_000), (30, 100)])
def test_variants_match_all_pairs(spark, monkeypatch, cell, sample):
    monkeypatch.setattr(spelling, "CELL", cell)
    monkeypatch.setattr(spelling, "SAMPLE", sample)
    rng = random.Random(17)
    bases = ["".join(rng.choices("abcdeéß", k=rng.randrange(4, 9))) for _ in range(200)] + ["x" * 3000]
    texts = []
    for _ in range(400):  # made-up misspellings
        words = []
        for _ in range(30):
            w = rng.choice(bases[:rng.randrange(1, 201)])
            i = rng.randrange(len(w))
            words.append(rng.choice([w, w, w[:i] + w[i + 1:], w[:i] + "a" + w[i + 1:], w[:i] + "Z" + w[i:]]))
        texts.append(rng.choice([" ", ", ", "9", "漢"]).join(words))
    texts += [bases[-1] + " " + bases[-1][1:]] * 3
    rows = odd_documents() + [(5000 + i, t, "en", "s", 1, 1, "x") for i, t in enumerate(texts)]
    fold = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    n = Counter(w.translate(fold) for r in rows for w in re.findall(r"[A-Za-zÀ-ÿ]+", r[1] or ""))
    n = {w: c for w, c in n.items() if len(w) >= 5 and c >= 3}
    found = {w: [v for v in n if abs(len(v) - len(w)) < 2 and near(v, w)] for w in n}
    form = {}
    for w, others in found.items():
        best = min(others, key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 2 * n[w] else None
    want = set()
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        want.add((w, form[w], root, n[w], len(found[w]), n.get(form[w])))
    got = spelling.spelling_variants(frame(spark, rows)).collect()
    assert len(got) == len(want) > 500 and {tuple(r) for r in got} == want
    assert spelling.spelling_variants(frame(spark, rows).where("false")).count() == 0
