import random
import re
from collections import Counter

import numpy as np
import pytest

from aspectra.llm import chunks, hamming, minhash, mixing, parity, quality, rollups
from tests.llm.rows import frame, odd_documents, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def docs(spark):
    return frame(spark, odd_documents()).cache()


def near_rows(rng):
    """Made-up copies with one to nine edited words each, exact copies among them."""
    base = prose(rng, 150).split()
    rows = []
    for i in range(150):
        words = list(base)
        for _ in range(rng.randrange(10)):
            words[rng.randrange(150)] = f"edit{rng.randrange(500)}"
        rows.append((i * 3 % 451, " ".join(words), "en", "s", 1, 1, "x"))
    return rows


@pytest.mark.parametrize("width,percent,operator", [
    (3, 85, minhash.link_documents), (5, 80, minhash.link_documents),
    (4, 85, parity.join_similar), (2, 60, parity.join_similar)])
def test_linked_documents_match_all_pairs(spark, width, percent, operator):
    rows = odd_documents() + [(1000 + i, *r) for i, *r in near_rows(random.Random(4))]
    fold = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    sets = {}
    for doc, text, *_ in rows:
        w = WORD.findall((text or "").translate(fold))
        sets[doc] = {tuple(w[i:i + width]) for i in range(max(1, len(w) - width + 1))} if w else set()
    root = {d: d for d in sets}

    def find(d):
        return d if root[d] == d else find(root[d])

    for a in sets:
        for b in sets:
            if a < b and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) > 0:
                x, y = sorted((find(a), find(b)))
                root[y] = x
    got = operator(frame(spark, rows), width, percent).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in got} == {(d, len(s), find(d)) for d, s in sets.items()}
    assert len(got) == len(rows)
    assert all(r.kept == (r.component_id == r.doc_id) for r in got if "kept" in r)
    assert operator(frame(spark, rows).where("false"), width, percent).count() == 0


def test_quality_rules(docs):
    rows = {r.doc_id: r for r in quality.measured(docs).collect()}
    for doc in docs.collect():
        text, r = doc.text or "", rows[doc.doc_id]
        words, seen, lines = WORD.findall(text), set(), 0
        for line in text.split("\n"):
            if WORD.search(line):
                lines += line in seen
                seen.add(line)
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        repeat = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(3)}
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), lines, len(repeat))
    kept = {r.doc_id for r in quality.keep_good(docs).collect()}
    assert kept == {d for d, r in rows.items() if r.kept}
    reverse = {r.doc_id for r in docs.where(quality.passes(docs.text, quality.RULES[::-1])).collect()}
    assert kept == reverse and kept


def test_repeated_passage_goes_once(spark):
    rng = random.Random(8)
    passage = prose(rng, 80)
    rows = [(i, f"{prose(rng, 100 + i)} {passage} {prose(rng, 60)}", "en", "s", 1, 1, "x") for i in range(8)]
    rows += [(50, None, None, None, None, None, None), (51, "", "en", "s", 0, 0, ""), (None, rows[0][1], "en", "s", 1, 1, "x")]
    docs = frame(spark, rows)
    got = chunks.drop_repeats(docs)
    assert got.columns == docs.columns
    texts = {r.doc_id: r.text for r in got.collect()}
    assert texts[0] == rows[0][1] and texts[None] == rows[0][1] and texts[50] is None and texts[51] == ""
    for i, text in [(r[0], r[1]) for r in rows[1:8]]:
        gone = len(text) - len(texts[i])
        assert len(passage) * 0.5 < gone <= len(passage)
        assert texts[i].startswith(text[:400]) and texts[i].endswith(text[-200:])


def test_passages_of_fifty_words_go_whole_in_any_surroundings(spark):
    rng = random.Random(12)
    passages = [prose(rng, 51).replace("\n", "") for _ in range(60)]
    rows = [(100 * k + i, f"{prose(rng, 40)}. {p} .{prose(rng, 30)}", "en", "s", 1, 1, "x") for k, p in enumerate(passages) for i in range(3)]
    rows.append((9000, "漢字" * 10 + passages[0] + "漢é" * 10, "en", "s", 1, 1, "x"))
    texts = {r.doc_id: r.text for r in chunks.drop_repeats(frame(spark, rows)).collect()}
    assert texts.pop(9000) == "漢字" * 10 + passages[0].split()[0] + " " + "漢é" * 10
    for doc, text, *_ in rows[:-1]:
        assert texts[doc] == (text if doc % 100 == 0 else text.replace(passages[doc // 100], ""))


def test_removed_bytes_match_all_strings(spark):
    rng = random.Random(13)
    rows = odd_documents() + [(900 + i, *r) for i, *r in near_rows(rng)[:40]]
    first, want = {}, {}
    for doc, text, *_ in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        want[doc] = set()
        for i in range(len(data) - 119):
            d, at = first.setdefault(data[i:i + 120], (doc, i))
            if d != doc or at + 120 <= i:
                want[doc].update(range(i, i + 120))
    got = {r.doc_id: {i for s in r.spans for i in range(s.a, s.b)} for r in chunks.repeated_places(frame(spark, rows)).collect()}
    found = sum(len(got.get(d, set()) & s) for d, s in want.items())
    assert found >= 0.98 * sum(map(len, want.values())), found / sum(map(len, want.values()))
    assert found >= 0.999 * sum(map(len, got.values()))
    assert chunks.drop_repeats(frame(spark, rows).where("false")).count() == 0


def test_no_repeated_string_is_left_whole():
    rng = random.Random(14)
    for _ in range(500):
        spans = [{"a": a, "b": a + rng.randrange(12, 40), "first_doc": rng.randrange(3), "shift": rng.randrange(2)}
                 for a in rng.choices(range(150), k=rng.randrange(1, 12))]
        gone = {i for a, b in chunks._to_remove(spans, 12) for i in range(a, b)}
        assert gone <= {i for s in spans for i in range(s["a"], s["b"])}
        assert all(gone & set(range(i, i + 12)) for s in spans for i in range(s["a"], s["b"] - 11))


def test_mix_stays_within_a_block_of_its_weights(spark):
    weights = spark.createDataFrame([("a", 5.0), ("b", 3.0), (None, 1.5), ("d", 0.5)], "source string, weight double")
    plan = mixing.schedule(weights, 200).orderBy("slot").collect()
    assert [r.slot for r in plan] == list(range(200))
    seen = Counter()
    for r in plan:
        assert r.turn == seen[r.source]
        seen[r.source] += 1
        for s in {(p.source, p.share) for p in plan}:
            assert abs(seen[s[0]] - s[1] * (r.slot + 1) / 200) < 1
    assert abs(seen["a"] - 100) <= 2


@pytest.mark.parametrize("n", [1, 3, 7, 20, 40])
def test_long_mix_is_never_a_block_off(n):
    rng = random.Random(n)
    for weights in ([rng.random() for _ in range(n)], [rng.random() ** 6 for _ in range(n)], [n / 2, *[1.0] * (n - 1)]):
        parts = mixing.whole_parts(weights, 50_000)
        assert sum(parts) == 50_000 and all(abs(p - w / sum(weights) * 50_000) < 1 or p == 1 for p, w in zip(parts, weights) if w < max(weights))
        turns = mixing.earliest_deadlines(parts, parts)
        assert sorted(slot for slots in turns for slot in slots) == list(range(50_000))
        for part, slots in zip(parts, turns):
            seen = np.cumsum(np.bincount(slots, minlength=50_000))
            assert np.abs(seen * 50_000 - part * np.arange(1, 50_001)).max() < 50_000


def test_mix_repeats_its_period(spark):
    weights = spark.createDataFrame([("a", 5.0), ("b", 3.0), ("c", 0.1)], "source string, weight double")
    plan = mixing.schedule(weights, 300, period=64).toPandas()
    assert sorted(plan.slot) == list(range(300))
    for _, rows in plan.groupby("source"):
        seen = np.cumsum(np.bincount(rows.slot, minlength=300))
        assert np.abs(seen - rows.share.iloc[0] / 300 * np.arange(1, 301)).max() < 1
        assert list(rows.sort_values("slot").turn) == list(range(len(rows)))


def test_mix_takes_any_number_of_sources(spark):
    docs = spark.range(6000).selectExpr("id AS doc_id", "'x' AS text", "CAST(id % 1500 AS string) AS source")
    assert sorted(r.doc_id for r in mixing.mixed(docs).collect()) == list(range(6000))


def test_mix_keeps_every_document(docs):
    got = mixing.mixed(docs, block_rows=3)
    assert sorted(r.doc_id for r in got.collect()) == sorted(r.doc_id for r in docs.collect())
    assert got.columns == [*docs.columns, "mix_slot"]
    assert mixing.mixed(docs.where("false")).count() == 0


def test_rollup_batches_count_once(spark, tmp_path):
    store = str(tmp_path / "totals")
    schema = "source string, lang string, tokenizer string, old_tokens long, new_tokens long"
    first = spark.createDataFrame([("a", "en", "v1", None, 10), ("a", "en", "v1", None, 5), (None, None, "v1", None, 7)], schema)
    second = spark.createDataFrame([("a", "en", "v1", 10, 12), ("a", "en", "v1", 5, None), (None, None, "v1", 7, None)], schema)
    assert rollups.commit_batch(first, store, "1") and rollups.commit_batch(second, store, "2")
    assert not rollups.commit_batch(second, store, "2")
    assert [tuple(r) for r in rollups.totals(spark, store).collect()] == [("a", "en", "v1", 1, 12)]


def test_nearest_codes_match_brute_force(spark):
    rng = np.random.default_rng(6)
    codes = rng.integers(-2**63, 2**63 - 1, 700)
    codes[100:400] = codes[0]  # a very common code
    codes[400:500] = codes[1] ^ (1 << rng.integers(0, 62, 100))
    rows = [(int(i), int(c)) for i, c in enumerate(codes)] + [(None, 3), (9999, None)]
    table = spark.createDataFrame(rows, "id long, code long")
    got = hamming.nearest(table, table.where("id % 20 = 0"), k=5, block_codes=150, block_queries=10).collect()
    by = {}
    for r in sorted(got, key=lambda r: r["rank"]):
        by.setdefault(r.query_id, []).append((r.distance, r.id))
    for q in range(0, 700, 20):
        far = np.bitwise_count(codes.view(np.uint64) ^ codes.view(np.uint64)[q])
        assert by[q] == sorted((int(d), i) for i, d in enumerate(far) if i != q)[:5]
    assert len(by) == 35


def test_copies_in_a_task_list_their_segments_once(spark):
    text = prose(random.Random(2), 100)
    rows = [(i, text, "en", "s", 1, 1, "x") for i in range(6)]
    docs = frame(spark, rows).coalesce(1)
    assert sum(len(r.segments) > 0 for r in parity.describe(docs, 4, 85).collect()) == 1
    assert {r.component_id for r in parity.join_similar(docs, 4, 85).collect()} == {0}


def test_few_other_rows_pass_for_wanted_ids(spark):
    rows, ids = spark.range(-20000, 20000).selectExpr("id", "'x' AS text"), spark.range(-20000, 20000, 100)
    found = {r.id for r in minhash.likely_rows(rows, ids).collect()}
    assert found >= {r.id for r in ids.collect()} and len(found) < 500
