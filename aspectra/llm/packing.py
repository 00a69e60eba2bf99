"""Packing documents into training sequences with a certificate of how good the packing is.

Only documents longer than a sequence are cut: into full pieces, with the
remainder as the first piece.  The shorter pieces are packed by best-fit
decreasing in shards.  For each shard a dual feasible function gives a lower
bound on the number of sequences.  A shard that meets its bound is finished.
The others give up their sequences that are not full, which are dealt into new
shards together and packed again, until no round saves a sequence.

Pieces can have an order, such as that of a source mix.  Then each shard is a run of
neighbours in that order, and a sequence takes the place of its first piece, so the
sequences follow the order too.

Null texts count as empty: they hold the end id alone.  Rows with a null or
repeated doc_id are packed one by one like all others."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from aspectra.llm.tokens import END_ID, encoder, read_tokenizer, with_end
from aspectra.session import new_work_dir, ship_package

CAPACITY = 1024
SHARD_PIECES = 50_000
#: Pieces of a shard when they have an order; a sequence's pieces lie no farther apart.
ORDERED_PIECES = 2_000
ROUNDS = 4


def cut_pieces(docs: DataFrame, capacity: int = CAPACITY, tokenizer: str | None = None,
               end_id: int = END_ID, order: str | None = None) -> DataFrame:
    """Encode all texts and cut the long ones: doc_id, piece, start, length, ids_crc32, and ``order``, a column of whole numbers, if given."""
    definition = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))
    ship_package(docs.sparkSession)

    def run(batches):
        coder = encoder(definition.value)
        for batch in batches:
            for row, _, ids, offsets in coder.encode(batch.column(1)):
                ids, offsets = with_end(ids, offsets, end_id)
                sizes = np.diff(offsets)
                counts = -(-sizes // capacity)
                doc = np.repeat(np.arange(len(sizes)), counts)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts)
                end = sizes[doc] - (counts[doc] - 1 - piece) * capacity
                start = np.maximum(end - capacity, 0)
                data = memoryview(ids.astype("<u4").view(np.uint8))
                at = 4 * offsets[doc]
                sums = [zlib.crc32(data[a:b]) for a, b in zip(at + 4 * start, at + 4 * end)]
                rows = pa.array(row + doc)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(rows), pa.array(piece.astype(np.int32)), pa.array(start),
                     pa.array(end - start), pa.array(sums, pa.int64()), *(c.take(rows) for c in batch.columns[2:])],
                    ["doc_id", "piece", "start", "length", "ids_crc32", *places])

    places = [] if order is None else [order]
    return docs.select(F.col("doc_id").cast("long"), F.col("text"), *(F.col(c).cast("long") for c in places)).mapInArrow(
        run, ", ".join(["doc_id long, piece int, start long, length long, ids_crc32 long", *(f"`{c}` long" for c in places)]))


def lower_bound(lengths: np.ndarray, capacity: int = CAPACITY) -> int:
    """Fewest sequences that any packing needs, by dual feasible functions.

    For a threshold t up to half the capacity, a piece longer than capacity - t
    counts as a whole sequence, one shorter than t as nothing, and the others by
    their length; no sequence can hold more than one whole.  The best threshold
    gives the bound."""
    sizes = np.bincount(lengths, minlength=capacity + 1).astype(np.int64)
    number, total = np.cumsum(sizes), np.cumsum(sizes * np.arange(capacity + 1))
    t = np.arange(capacity // 2 + 1)
    below = np.where(t > 0, total[t - 1], 0)
    whole = number[-1] - number[capacity - t]
    return int((whole - (-(total[capacity - t] - below) // capacity)).max())


def best_fit(lengths: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray]:
    """Best-fit decreasing: each piece's sequence (from 0) and its offset there."""
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    open_by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, used = 0, 0  # bit r of rooms: some open sequence has room for exactly r more ids
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            at = open_by_room[room].pop()
            if not open_by_room[room]:
                rooms ^= 1 << room
        else:
            room, at = capacity, used
            used += 1
        sequence[i], offset[i] = at, capacity - room
        if room > size:
            open_by_room[room - size].append(at)
            rooms |= 1 << (room - size)
    return sequence, offset


def pack(pieces: DataFrame, capacity: int = CAPACITY, shard_pieces: int = SHARD_PIECES,
         rounds: int = ROUNDS, order: list[str] | None = None) -> DataFrame:
    """Give each piece a ``sequence_id`` and its ``offset`` there, gapless from 0.

    ``pieces`` has a ``length`` from 1 to ``capacity``.  Its other columns are
    kept, but for columns that already have the names of the two new ones.  With
    ``order``, the columns by which pieces are sorted, ids ascend in that order."""
    spark = pieces.sparkSession
    ship_package(spark)
    work = new_work_dir(spark, "packing")
    pieces = pieces.drop("sequence_id", "offset")
    if order is not None:
        pieces.write.parquet(f"{work}/unordered")  # sorting reads its input twice
        pieces = spark.read.parquet(f"{work}/unordered").orderBy(*order)
    (pieces.select(F.struct(*pieces.columns).alias("row"), F.col("length").cast("long").alias("size"),
                   F.monotonically_increasing_id().alias("key")).write.parquet(f"{work}/pieces"))
    stored = spark.read.parquet(f"{work}/pieces")
    row_type = stored.schema["row"].dataType.simpleString()
    own_id = -1 - F.col("key") if order is None else F.col("key")
    done = stored.where(F.col("size") == capacity).select("row", own_id.alias("sequence_id"), F.lit(0).cast("long").alias("offset"))

    def pack_shard(table: pa.Table) -> pa.Table:
        lengths = table.column("size").to_numpy()
        sequence, offset = best_fit(lengths, capacity)
        gap = int(sequence.max()) + 1 - lower_bound(lengths, capacity)
        full = np.bincount(sequence, lengths)[sequence] == capacity
        kept = table.select(["row", "size", "key"])
        if order is None:
            ids = (table.column("shard").to_numpy() << 32) + sequence
        else:  # the key of the first piece, which no other sequence has
            first = np.flatnonzero(offset == 0)
            ids = table.column("key").to_numpy()[first[np.argsort(sequence[first])]][sequence]
        for name, values in (("sequence_id", ids), ("offset", offset),
                             ("settled", full | (gap == 0))):
            kept = kept.append_column(name, pa.array(values))
        return kept

    todo, before = stored.where(F.col("size") < capacity), None
    for k in range(rounds):
        # Numbers of shards go on from round to round, so sequences never share an id.
        shards = -(-todo.count() // shard_pieces)
        if not shards:
            break
        if order is None:
            shard = F.pmod(F.xxhash64("key", F.lit(k)), F.lit(shards)) + F.lit(k << 24)
        else:
            # Ids of rows begin anew, far higher, in each partition, so no shard crosses a border.
            todo = todo.repartitionByRange(-(-shards // 16), "key").sortWithinPartitions("key")
            shard = F.floor(F.monotonically_increasing_id() / F.lit(shard_pieces))
        (todo.select("row", "size", "key", shard.alias("shard")).groupBy("shard")
         .applyInArrow(pack_shard, f"row {row_type}, size long, key long, sequence_id long, offset long, settled boolean")
         .write.parquet(f"{work}/round-{k}"))
        packed = spark.read.parquet(f"{work}/round-{k}")
        first = F.col("offset") == 0
        used, open_ones = packed.agg(F.count_if(first), F.count_if(first & ~F.col("settled"))).first()
        if before is not None and used >= before[1]:
            break
        if before is not None:
            done = done.unionByName(before[0].where("settled").select(done.columns))
        before, todo = (packed, open_ones), packed.where(~F.col("settled"))
        if shards == 1 or not open_ones:
            break
    if before is not None:
        done = done.unionByName(before[0].select(done.columns))
    return done.select("row.*", "sequence_id", "offset")


def pack_documents(docs: DataFrame, capacity: int = CAPACITY, tokenizer: str | None = None, order: str | None = None) -> DataFrame:
    """Cut and pack whole documents: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    With ``order``, a column of whole numbers, the sequences follow it, and so do the rows."""
    if order is None:
        return pack(cut_pieces(docs, capacity, tokenizer), capacity)
    pieces = cut_pieces(docs, capacity, tokenizer, order=order)
    return pack(pieces, capacity, ORDERED_PIECES, order=[order, "doc_id", "piece"]).drop(order).orderBy("sequence_id", "offset")
