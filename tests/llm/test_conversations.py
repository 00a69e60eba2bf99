import hashlib
import random

import pytest

from aspectra.llm import conversations


@pytest.fixture
def small_shards(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_tree_matches_all_prefixes(spark, small_shards):
    rng = random.Random(21)
    # Made-up chat turns, few enough that conversations share many beginnings.
    texts = ["", None, "a b", "hello  there you", "x"]
    talks = {c: [(rng.choice(["user", None]), rng.choice(texts)) for _ in range(rng.randrange(7))] for c in rng.sample(range(3, 500), 120)}
    talks |= {600 + i: [("user", "same again")] * 5 for i in range(60)}
    rows = [(c, i if i else None, r, t, "x") for c, talk in talks.items() for i, (r, t) in enumerate(talk)]
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost", "x")], "conv_id long, turn long, role string, text string, depth string").repartition(5)
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    members = {}
    for c, talk in talks.items():
        clean = [(r or "", t or "") for r, t in talk]
        for d in range(len(clean) + 1):
            members.setdefault(tuple(clean[:d]), []).append(c)
    want = []
    for node, m in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(len(k) > len(n) and k[:len(n)] == n for k in below)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n)
        ends = ",".join(map(str, sorted(c for c in m if len(talks[c]) == len(node))))
        want.append((min(m), len(node), min(members[node[:-1]]) if node else None, len(m), len(children), len(leaves), saved,
                     hashlib.sha256(ends.encode()).hexdigest()))
    got = [tuple(r) for r in conversations.prefix_tree(turns, ids).collect()]
    assert sorted(got, key=lambda r: r[:2]) == sorted(want, key=lambda r: r[:2])
    assert conversations.prefix_tree(turns.where("false")).count() == 0
