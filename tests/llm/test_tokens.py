import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from aspectra.llm import tokens
from aspectra.llm.huffman import Codebook, code_lengths, read_token_table, token_digests, write_token_table
from aspectra.llm.packing import best_fit, lower_bound, pack, pack_documents
from aspectra.llm.tokens import END_ID, TextEncoder, read_tokenizer, tokenizer_path
from tests.llm.rows import frame, odd_documents


@pytest.fixture(scope="module")
def plain():
    t = Tokenizer.from_file(tokenizer_path())
    return lambda text: t.encode(text or "", add_special_tokens=False).ids


def test_parts_encode_like_whole_texts(plain):
    rng = random.Random(1)
    signs = [" ", "  ", "\n", "a", "B", "'", "s", "'ll", "re", ",", "9", "é", "×", "漢", " ", "\x1c", "\r", "_", " "]
    texts = ["".join(rng.choices(signs, k=25)) for _ in range(3000)] + [None, "", "<|endoftext|>"]
    got = []
    for _, _, ids, offsets in TextEncoder(read_tokenizer()).encode(pa.array(texts)):
        got += [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])]
    assert got == [plain(t) for t in texts]


def test_added_tokens_keep_their_ids(plain):
    rng = random.Random(4)
    signs = ["<|endoftext|>", "<|endoftext|>", "<|endof", "text|>", " ", "\n", "a", "B", "'s", ",", "9", "é", "漢"]
    texts = ["".join(rng.choices(signs, k=12)) for _ in range(2000)]
    assert plain("a<|endoftext|>")[1:] == [50256]
    got = []
    for _, _, ids, offsets in TextEncoder(read_tokenizer()).encode(pa.array(texts)):
        got += [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])]
    assert got == [plain(t) for t in texts]


def test_forgotten_parts_are_encoded_again(plain, monkeypatch):
    monkeypatch.setattr(tokens, "CACHE_PARTS", 40)
    rng = random.Random(2)
    coder = TextEncoder(read_tokenizer())
    for _ in range(60):
        text = " ".join(f"word{int(rng.expovariate(0.05))}" for _ in range(30))
        (_, _, ids, _), = coder.encode(pa.array([text]))
        assert ids.tolist() == plain(text)
        assert len(coder.known) == len(coder.uses) == len(coder.starts) - 1 <= 60


def test_code_lengths_are_optimal_and_limited():
    counts = np.array([1, 1, 2, 3, 5, 8, 13, 21, 34, 55])
    free = code_lengths(counts, 15)
    assert (2.0 ** -free).sum() == 1 and (free * counts).sum() == 363  # the sum of all inner nodes of the Huffman tree
    limited = code_lengths(counts, 4)
    assert limited.max() == 4 and (2.0 ** -limited).sum() <= 1
    assert code_lengths(np.array([9])).tolist() == [1] and code_lengths(np.array([], int)).tolist() == []


def test_codes_round_trip():
    rng = np.random.default_rng(3)
    ids = np.minimum(rng.geometric(0.01, 20000), 3000).astype(np.uint32)
    offsets = np.array([0, 0, 1, 256, 512, 513, 9000, 9000, 20000])
    seen, n = np.unique(ids, return_counts=True)
    book = Codebook(seen, code_lengths(n, 16))
    data, byte_at, bits, _ = book.encode(ids, offsets)
    assert (book.decode(data, byte_at, np.diff(offsets), bits) == ids).all()


def test_token_table_round_trip(spark, tmp_path, plain):
    rows = odd_documents()
    path = str(tmp_path / "t")
    write_token_table(frame(spark, rows), path)
    texts = {r[0]: r[1] for r in rows}
    read = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in read_token_table(spark, path).collect()}
    assert read == {i: [*plain(t), END_ID] for i, t in texts.items()}
    start = 0
    for r in token_digests(spark, path).orderBy("doc_id").collect():
        ids = read[r.doc_id]
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_empty_tables(spark, tmp_path):
    none = frame(spark, odd_documents()).where("false")
    write_token_table(none, str(tmp_path / "e"))
    assert token_digests(spark, str(tmp_path / "e")).count() == 0
    assert pack_documents(none).count() == 0


def check_sequences(rows, capacity):
    by = defaultdict(list)
    for r in rows:
        by[r.sequence_id].append((r.offset, r.length))
    for parts in by.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= capacity
    return len(by)


def test_packed_documents_are_whole(spark, plain):
    rows = odd_documents()
    packed = pack_documents(frame(spark, rows)).collect()
    n = check_sequences(packed, 1024)
    assert n <= 1.05 * lower_bound(np.array([r.length for r in packed])) + 1
    by = defaultdict(list)
    for r in packed:
        by[r.doc_id].append(r)
    for doc_id, text, *_ in rows:
        ids, at = np.array([*plain(text), END_ID], "<u4"), 0
        for k, r in enumerate(sorted(by[doc_id], key=lambda r: r.piece)):
            assert (r.piece, r.start, r.ids_crc32) == (k, at, zlib.crc32(ids[at:at + r.length].tobytes()))
            assert k == 0 or r.length == 1024
            at += r.length
        assert at == len(ids)


def test_shards_exchange_pieces(spark):
    rng = random.Random(2)
    lengths = [rng.choice([300, 350, 400, 700, 90]) for _ in range(600)]
    pieces = spark.createDataFrame([(n, -1, i) for i, n in enumerate(lengths)], "length long, offset long, key long")
    apart, together = pack(pieces, shard_pieces=40, rounds=1).collect(), pack(pieces, shard_pieces=40).collect()
    assert len(together) == len({r.key for r in together}) == 600
    assert lower_bound(np.array(lengths)) <= check_sequences(together, 1024) <= check_sequences(apart, 1024)


def test_bound_and_best_fit():
    assert lower_bound(np.array([600, 600, 600, 100]), 1024) == 3
    assert lower_bound(np.array([512, 512, 513]), 1024) == 2
    sequence, offset = best_fit(np.array([500, 524, 1000, 24]), 1024)
    assert sequence.max() == 1 and sorted(offset.tolist()) == [0, 0, 524, 1000]


def test_sequences_follow_the_order(spark):
    rng = random.Random(9)
    rows = [(rng.randrange(1 << 40), "w " * rng.choice([20, 90, 300, 700, 1500]), i) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, place long").repartition(5)
    packed = pack_documents(docs, order="place").collect()
    place = {d: i for d, _, i in rows}
    check_sequences(packed, 1024)
    assert len({r.doc_id for r in packed}) == 900
    first = [place[r.doc_id] for r in sorted(packed, key=lambda r: r.sequence_id) if r.offset == 0]
    assert first == sorted(first)
    pieces = spark.createDataFrame([(i, rng.randrange(30, 1025)) for i in range(2000)], "at long, length long").repartition(3)
    near = pack(pieces, shard_pieces=100, rounds=1, order=["at"]).collect()
    check_sequences(near, 1024)
    by = defaultdict(list)
    for r in near:
        by[r.sequence_id].append(r.at)
    assert sum(map(len, by.values())) == 2000 and max(max(a) - min(a) for a in by.values()) < 200
