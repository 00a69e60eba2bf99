"""Compressed token ids: canonical length-limited Huffman codes over all documents.

``write_token_table`` encodes every text, counts all ids, and writes one row per
document in ascending ``doc_id`` order: the code bits, and the bit length of
every block of ``BLOCK_IDS`` ids.  Blocks decode independently of each other, so
a reader can start at any of them and decodes many side by side with one lookup
per id.  The codebook (a code length for every id that occurs) lies beside the
rows and is bounded by the tokenizer's vocabulary.

Layout under the output folder, all Parquet: ``codebook`` (id, length, n) and
``rows`` (shard, doc_id, n_tokens, bits, block_bits).  Null texts count as empty
and hold the end id alone.  Null document ids come first.  Rows with equal ids
are all kept.  Other columns are ignored."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from aspectra.llm.bytetext import buffers, slices
from aspectra.llm.tokens import END_ID, encoder, read_tokenizer, with_end
from aspectra.session import new_work_dir, ship_package

BLOCK_IDS = 256
MAX_CODE_BITS = 20


def code_lengths(counts: np.ndarray, limit: int = MAX_CODE_BITS) -> np.ndarray:
    """Lengths of an optimal prefix code of at most ``limit`` bits, by package-merge.

    ``counts`` are positive; a single symbol gets one bit."""
    n = len(counts)
    if n < 2:
        return np.ones(n, np.int64)
    if n > 1 << limit:
        raise ValueError(f"{n} symbols do not fit codes of {limit} bits")
    order = np.argsort(counts, kind="stable")
    weights = counts[order].astype(np.float64)
    level, singles = weights, []
    for _ in range(limit - 1):
        pairs = level[: len(level) // 2 * 2].reshape(-1, 2).sum(1)
        merged = np.concatenate([weights, pairs])
        rank = np.argsort(merged, kind="stable")
        singles.append(rank < n)
        level = merged[rank]
    lengths, take = np.zeros(n, np.int64), 2 * n - 2
    for is_single in reversed(singles):
        own = int(is_single[:take].sum())
        lengths[:own] += 1
        take = 2 * (take - own)
    lengths[:take] += 1
    out = np.empty(n, np.int64)
    out[order] = lengths
    return out


class Codebook:
    """Canonical codes: ordered by length, then by id, and numbered upwards."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray) -> None:
        order = np.lexsort((ids, lengths))
        ids, lengths = ids[order].astype(np.int64), lengths[order].astype(np.int64)
        self.width = int(lengths[-1]) if len(ids) else 1
        spans = np.left_shift(np.int64(1), self.width - lengths)
        first = np.cumsum(spans) - spans
        size = int(ids.max()) + 1 if len(ids) else 1
        self.code, self.length = np.zeros(size, np.uint64), np.zeros(size, np.int64)
        self.code[ids], self.length[ids] = first >> (self.width - lengths), lengths
        self.symbol = np.zeros(1 << self.width, np.uint32)
        self.symbol[: spans.sum()] = np.repeat(ids, spans)
        self.step = np.ones(1 << self.width, np.uint8)
        self.step[: spans.sum()] = np.repeat(lengths, spans)

    def encode(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Code documents of ids, each from a byte border on.

        Returns all bytes, each document's first byte, the bit lengths of all
        blocks, and each document's first block."""
        length = self.length[ids]
        at = np.zeros(len(ids) + 1, np.int64)
        np.cumsum(length, out=at[1:])
        sizes = -(-(at[offsets[1:]] - at[offsets[:-1]]) // 8)
        byte_at = np.concatenate([[0], np.cumsum(sizes)])
        place = at[:-1] + np.repeat(8 * byte_at[:-1] - at[offsets[:-1]], np.diff(offsets))
        word, shift = place >> 5, 64 - (place & 31) - length
        pieces = self.code[ids] << shift.astype(np.uint64)
        out = np.zeros(byte_at[-1] // 4 + 3, np.uint64)
        if len(ids):
            start = np.flatnonzero(np.diff(word, prepend=-1))
            sums = np.add.reduceat(pieces, start)
            out[word[start]] += sums >> np.uint64(32)
            out[word[start] + 1] += sums & np.uint64(0xFFFFFFFF)
        counts = -(-np.diff(offsets) // BLOCK_IDS)
        block_at = np.concatenate([[0], np.cumsum(counts)])
        first = np.repeat(offsets[:-1] - block_at[:-1] * BLOCK_IDS, counts) + np.arange(block_at[-1]) * BLOCK_IDS
        last = np.minimum(first + BLOCK_IDS, np.repeat(offsets[1:], counts))
        return out.astype(">u4").view(np.uint8)[: byte_at[-1]], byte_at, at[last] - at[first], block_at

    def decode(self, data: np.ndarray, byte_at: np.ndarray, n_ids: np.ndarray, block_bits: np.ndarray) -> np.ndarray:
        """All ids of documents coded by ``encode``; every block is a lane, and all lanes advance together."""
        counts = -(-n_ids // BLOCK_IDS)
        block_at = np.concatenate([[0], np.cumsum(counts)])
        bits = np.concatenate([[0], np.cumsum(block_bits)]).astype(np.int64)
        place = bits[:-1] + np.repeat(8 * byte_at[:-1] - bits[block_at[:-1]], counts)
        left = np.full(block_at[-1], BLOCK_IDS)
        left[block_at[1:][counts > 0] - 1] = (n_ids[counts > 0] - 1) % BLOCK_IDS + 1
        begin = np.cumsum(left) - left
        padded = np.concatenate([data, np.zeros(8 + -len(data) % 4, np.uint8)]).view(">u4").astype(np.uint64)
        window = (padded[:-1] << np.uint64(32)) | padded[1:]
        out = np.empty(int(left.sum()), np.uint32)
        order = np.argsort(-left, kind="stable")
        place, begin, left = place[order], begin[order], left[order]
        mask = np.uint64((1 << self.width) - 1)
        for k in range(BLOCK_IDS):
            live = int(np.searchsorted(-left, -k))
            if not live:
                break
            p = place[:live]
            key = (window[p >> 5] >> (64 - self.width - (p & 31)).astype(np.uint64)) & mask
            out[begin[:live] + k] = self.symbol[key]
            p += self.step[key]
        return out


def _binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(offsets) - 1,
        [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))]).cast(pa.binary())


def token_ids(docs: DataFrame, tokenizer: str | None = None, end_id: int = END_ID) -> DataFrame:
    """Every document's ids and one end id: doc_id, n_tokens, ids (little-endian, two bytes each
    where the vocabulary allows, else four)."""
    definition = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))
    ship_package(docs.sparkSession)

    def run(batches):
        coder = encoder(definition.value)
        width = np.dtype("<u2" if coder.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        for batch in batches:
            for row, end, ids, offsets in coder.encode(batch.column(1)):
                ids, offsets = with_end(ids, offsets, end_id)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, end - row), pa.array(np.diff(offsets)),
                     pa.array(np.full(end - row, width.itemsize, np.int32)),
                     _binary(ids.astype(width).view(np.uint8), offsets * width.itemsize)],
                    ["doc_id", "n_tokens", "id_bytes", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text")).mapInArrow(
        run, "doc_id long, n_tokens long, id_bytes int, ids binary")


def _unpacked(batch: pa.RecordBatch):
    """Yield runs of a batch's rows, small enough for wide temporary arrays, with their ids and offsets."""
    width = batch.column("id_bytes")[0].as_py() if len(batch) else 2
    for row, end, part in slices(batch.column("ids")):
        yield batch.slice(row, end - row), part.data.view(f"<u{width}"), part.offsets // width


def count_ids(rows: DataFrame) -> DataFrame:
    """How often each id occurs: id, n.  Every task sends one row per id that it met."""
    def run(batches):
        total = np.zeros(1, np.int64)
        for batch in batches:
            for _, ids, _ in _unpacked(batch):
                found = np.bincount(ids)
                if len(found) > len(total):
                    total = np.pad(total, (0, len(found) - len(total)))
                total[: len(found)] += found
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["id", "n"])

    return rows.select("id_bytes", "ids").mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def write_token_table(docs: DataFrame, path: str, tokenizer: str | None = None) -> None:
    """Write all documents' ids in the format above under ``path``, a folder that does not exist yet."""
    spark = docs.sparkSession
    work = new_work_dir(spark, "token-ids")
    token_ids(docs, tokenizer).write.parquet(work)
    rows = spark.read.parquet(work)
    counts = count_ids(rows).toPandas().sort_values("id")
    book = pd.DataFrame({"id": counts["id"], "length": code_lengths(counts["n"].to_numpy()), "n": counts["n"]})
    spark.createDataFrame(book, "id long, length long, n long").coalesce(1).write.parquet(f"{path}/codebook")
    codes = spark.sparkContext.broadcast((book["id"].to_numpy(), book["length"].to_numpy()))

    def run(batches):
        coder = Codebook(*codes.value)
        for batch in batches:
            for some, ids, offsets in _unpacked(batch):
                data, byte_at, blocks, block_at = coder.encode(ids, offsets)
                yield pa.RecordBatch.from_arrays(
                    [some.column("doc_id"), some.column("n_tokens"), _binary(data, byte_at),
                     _binary(blocks.astype("<u2").view(np.uint8), 2 * block_at)],
                    ["doc_id", "n_tokens", "bits", "block_bits"])

    coded = rows.mapInArrow(run, "doc_id long, n_tokens long, bits binary, block_bits binary")
    (coded.repartitionByRange(F.col("doc_id").asc_nulls_first())
     .sortWithinPartitions(F.col("doc_id").asc_nulls_first(), "n_tokens", "bits")
     .select(F.spark_partition_id().alias("shard"), "*").write.parquet(f"{path}/rows"))


def read_token_table(spark: SparkSession, path: str) -> DataFrame:
    """Decode a token table: shard, doc_id, n_tokens, ids (binary, little-endian 32-bit)."""
    book = spark.read.parquet(f"{path}/codebook").toPandas()
    codes = spark.sparkContext.broadcast((book["id"].to_numpy(), book["length"].to_numpy()))
    ship_package(spark)

    def run(batches):
        coder = Codebook(*codes.value)
        for batch in batches:
            for row, end, part in slices(batch.column("bits")):
                some = batch.slice(row, end - row)
                blocks, block_at = buffers(some.column("block_bits"))
                n_ids = some.column("n_tokens").to_numpy()
                ids = coder.decode(part.data, part.offsets, n_ids, blocks[block_at[0]:block_at[-1]].view("<u2"))
                yield pa.RecordBatch.from_arrays(
                    [some.column("shard"), some.column("doc_id"), some.column("n_tokens"),
                     _binary(ids.view(np.uint8), 4 * np.concatenate([[0], np.cumsum(n_ids)]))],
                    ["shard", "doc_id", "n_tokens", "ids"])

    return spark.read.parquet(f"{path}/rows").mapInArrow(run, "shard int, doc_id long, n_tokens long, ids binary")


def token_digests(spark: SparkSession, path: str) -> DataFrame:
    """Each stored document's place and checksum: doc_id, start (ids of all documents
    before it), n_tokens, ids_crc32."""
    rows = read_token_table(spark, path).select("shard", "doc_id", "n_tokens", F.crc32("ids").alias("ids_crc32"))
    stored = spark.read.parquet(f"{path}/rows")
    shards = stored.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    before = shards.select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("before"))
    within = Window.partitionBy("shard").orderBy(F.col("doc_id").asc_nulls_first(), "n_tokens", "ids_crc32")
    return (rows.withColumn("within", F.sum("n_tokens").over(within.rowsBetween(Window.unboundedPreceding, 0)))
            .join(before, "shard")
            .select("doc_id", (F.col("before") + F.col("within") - F.col("n_tokens")).alias("start"),
                    "n_tokens", "ids_crc32"))
