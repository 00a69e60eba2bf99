"""A prefix tree over conversations, built from vertical bitmaps.

Each distinct sequence of first turns (role and text) is a node, from the empty sequence
at the root.  Its members are the conversations that start with it.

Conversations are cut into shards in the order of their ids.  A shard keeps one bitset of
conversations for each turn at each position.  From the root down, a node's bitset is
intersected with those of the next turns of its members, which yields its children; their
bits are counted, and the members that end at the node are listed.  A conversation that is
alone in its shard from some turn on needs no bitsets from there.  Nodes of different shards
are the same if the hashes of their turns are, and their figures are added up.

What a subtree holds adds up over members too, so no node looks at its descendants.  A
conversation owns the nodes whose smallest member it is: all of its path from some depth on.
A node's subtree consists of the paths of its members, each counted from where they own it.

Null roles and texts count as empty.  Turns are ordered by number, null first, and turns with
the same number by a hash of their content.  Rows with a null conv_id take no part.  Extra
columns are ignored.  One conversation's turns, 20 bytes each, are held together in memory."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from aspectra.llm.bytetext import mix64
from aspectra.session import new_work_dir, ship_package

#: Conversations in a shard.
SHARD = 4096
WORD = r"[^\x20\x09-\x0D]+"
_BASES = np.array([0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93], np.uint64)


def _bits(rows: np.ndarray, n: int) -> int:
    mask = np.zeros(n, bool)
    mask[rows] = True
    return int.from_bytes(np.packbits(mask, bitorder="little").tobytes(), "little")


def _rows(bits: int, n: int) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(np.frombuffer(bits.to_bytes(-(-n // 8), "little"), np.uint8), bitorder="little"))


class Shard:
    """Some conversations in the order of their ids: conversation ``c`` has the turns ``at[c]`` to ``at[c + 1]``.

    ``turns`` has two hashes for each turn, ``words`` its number of words."""

    def __init__(self, ids: np.ndarray, at: np.ndarray, turns: np.ndarray, words: np.ndarray) -> None:
        self.ids, self.at, self.turns = ids, at, turns
        self.sizes = np.diff(at)
        self.owner = np.repeat(np.arange(len(ids)), self.sizes)
        self.position = np.arange(len(words)) - at[self.owner]
        #: Words in the turns before each turn of its conversation.
        self.before = self._running(words[None])[0] - words
        power = np.cumprod(np.repeat(_BASES[:, None], self.sizes.max(initial=0) + 1, axis=1), axis=1)
        #: Two hashes of all turns up to each turn.
        self.keys = mix64(self._running(mix64(turns) * power[:, self.position]))

    def _running(self, values: np.ndarray) -> np.ndarray:
        """Sums of ``values`` from the first turn of a conversation to each of its turns."""
        total = np.concatenate([np.zeros((len(values), 1), values.dtype), np.cumsum(values, axis=1)], axis=1)
        return total[:, 1:] - total[:, self.at[self.owner]]

    def walk(self) -> tuple[list[tuple[np.ndarray, int]], np.ndarray]:
        """The root and all nodes with two members or more, as members and depth, and from which depth on each
        conversation is alone (beyond its end if never)."""
        n = len(self.ids)
        if not n:
            return [], self.sizes
        order = np.lexsort((*self.turns, self.position))
        place = np.stack([self.position.view(np.uint64), *self.turns])[:, order]
        kind = np.empty(len(order), np.int64)
        kind[order] = np.cumsum(np.append(True, (place[:, 1:] != place[:, :-1]).any(axis=0))[: len(order)]) - 1
        starts = np.searchsorted(kind[order], np.arange(len(order) + 1))
        postings = {k: _bits(self.owner[order[starts[k]:starts[k + 1]]], n) for k in np.flatnonzero(np.diff(starts) > 1).tolist()}
        ends = {size: _bits(self.sizes == size, n) for size in np.unique(self.sizes).tolist()}
        kind, at, alone = kind.tolist(), self.at.tolist(), self.sizes + 1
        nodes, stack = [], [((1 << n) - 1, 0)]
        while stack:
            group, depth = stack.pop()
            nodes.append((_rows(group, n), depth))
            left = group & ~ends.get(depth, 0)
            while left:
                first = left & -left
                c = first.bit_length() - 1
                child = left & postings.get(kind[at[c] + depth], first)
                left ^= child
                if child == first:
                    alone[c] = depth + 1
                else:
                    stack.append((child, depth + 1))
        return nodes, alone


def _read(batch: pa.RecordBatch) -> Iterator[tuple[int, Shard]]:
    """The first row and the content of each shard of a batch of conv_id, first, second and words."""
    for row in range(0, batch.num_rows, SHARD):
        ids, *lists = (batch.column(k).slice(row, SHARD) for k in range(4))
        at = np.append(0, np.cumsum(lists[0].value_lengths().to_numpy(zero_copy_only=False)))
        turns = np.stack([c.flatten().to_numpy(zero_copy_only=False).view(np.uint64) for c in lists[:2]])
        yield row, Shard(ids.to_numpy(), at, turns, lists[2].flatten().to_numpy(zero_copy_only=False).astype(np.int64))


def _nodes(shard: Shard) -> tuple[dict[str, np.ndarray], list[np.ndarray]]:
    """All nodes of a shard: their columns, and the members of those that come first and have several."""
    shared, alone = shard.walk()
    own = np.flatnonzero(shard.position + 1 >= alone[shard.owner])
    first = np.concatenate([np.array([m[0] for m, _ in shared], np.int64), shard.owner[own]])
    depth = np.concatenate([np.array([d for _, d in shared], np.int64), shard.position[own] + 1])
    turn = shard.at[first] + depth - 1  # no turn for the root
    some, deep = depth > 0, depth > 1
    key, above, before = np.zeros((2, len(first)), np.uint64), np.zeros((2, len(first)), np.uint64), np.zeros(len(first), np.int64)
    key[:, some], above[:, deep] = shard.keys[:, turn[some]], shard.keys[:, turn[deep] - 1]
    before[some] = shard.before[turn[some]]
    return {"key": key[0].view(np.int64), "key2": key[1].view(np.int64), "above": above[0].view(np.int64),
            "above2": above[1].view(np.int64), "first": first, "depth": depth, "before": before}, [m for m, _ in shared]


def _summed(members: list[np.ndarray], first: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sums of the conversations' ``values`` over the members of each node."""
    return np.concatenate([np.array([values[m].sum() for m in members], np.int64), values[first[len(members):]]])


def _count_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, shard in _read(batch):
            node, members = _nodes(shard)
            first, depth = node["first"], node["depth"]
            n = np.concatenate([np.array([len(m) for m in members], np.int64), np.ones(len(first) - len(members), np.int64)])
            ends = np.concatenate([np.array([(shard.sizes[m] == d).sum() for m, d in zip(members, depth)], np.int64),
                                   shard.sizes[first[len(members):]] == depth[len(members):]])
            yield pa.RecordBatch.from_pydict({"key": node["key"], "key2": node["key2"], "conv_id": shard.ids[first], "depth": depth,
                                              "before": node["before"], "n": n, "ends": ends.astype(np.int64)})


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Figures of each node's members in a shard; the batches also have own, skipped and leaf (see ``prefix_tree``)."""
    for batch in batches:
        for row, shard in _read(batch):
            own, skipped, leaf = (batch.column(k).slice(row, SHARD).to_numpy(zero_copy_only=False) for k in (4, 5, 6))
            node, members = _nodes(shard)
            first, depth = node.pop("first"), node["depth"]
            tops = np.concatenate([np.array([(own[m] == d + 1).sum() for m, d in zip(members, depth)], np.int64),
                                   own[first[len(members):]] == depth[len(members):] + 1])
            ended = [shard.ids[m[shard.sizes[m] == d]].tolist() for m, d in zip(members, depth)]
            ended += [[i] if e else [] for i, e in zip(shard.ids[first[len(members):]].tolist(),
                                                      (shard.sizes[first] == depth)[len(members):].tolist())]
            ones = np.ones(len(shard.ids), np.int64)
            yield pa.RecordBatch.from_pydict({
                **node, "conv_id": shard.ids[first], "own": own[first], "own_skipped": skipped[first],
                "longer": (shard.sizes[first] > depth).astype(np.int64), "n": _summed(members, first, ones),
                "skipped": _summed(members, first, skipped), "tops": tops.astype(np.int64), "leaves": _summed(members, first, leaf),
                "ended": pa.array([",".join(map(str, e)) if e else None for e in ended], pa.string())})


def _hash_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One hash for all pieces of a list that follow each other under the same key."""
    key, state = None, None
    for batch in batches:
        done = []
        for *now, text in zip(*(c.to_pylist() for c in batch.columns)):
            if now == key:
                state.update(b",")
            else:
                if key:
                    done.append((*key, state.hexdigest()))
                key, state = now, hashlib.sha256()
            state.update(text.encode())
        yield _hashes(done)
    if key:
        yield _hashes([(*key, state.hexdigest())])


def _hashes(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else ([], [], [])
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()))],
                                      ["key", "key2", "ends_sha256"])


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """All nodes of the tree over ``turns``: conv_id, turn, role, text.  ``conversations`` may name more ids (conv_id),
    those without any turn.

    Returns conv_id (the smallest member), depth, parent_conv_id (the parent's conv_id), n_convs, n_children, n_leaves (nodes
    without children in the subtree, the node included), saved_tokens (words that are stored once instead of once per
    member, over the subtree) and ends_sha256 (hash of the comma-joined ids that end at the node, in order)."""
    spark = turns.sparkSession
    ship_package(spark)
    work = new_work_dir(spark, "prefix-tree")
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.select("conv_id", F.struct(
        "turn", F.xxhash64(role, text).alias("first"), F.xxhash64(F.lit(1), role, text).alias("second"),
        F.regexp_count(text, F.lit(WORD)).alias("words")).alias("t"))
    if conversations is not None:
        rows = rows.union(conversations.select("conv_id", F.lit(None)))
    (rows.where("conv_id is not null").groupBy(F.col("conv_id").cast("long")).agg(F.sort_array(F.collect_list("t")).alias("t"))
     .select("conv_id", "t.first", "t.second", "t.words").write.parquet(f"{work}/conversations"))
    stored = spark.read.parquet(f"{work}/conversations")

    def in_order(table: DataFrame) -> DataFrame:
        return table.repartitionByRange("conv_id").sortWithinPartitions("conv_id")

    counted = in_order(stored).mapInArrow(
        _count_members, "key long, key2 long, conv_id long, depth long, before long, n long, ends long")
    (counted.groupBy("key", "key2").agg(F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("before").alias("before"),
                                        F.sum("n").alias("n"), F.sum("ends").alias("ends")).write.parquet(f"{work}/nodes"))
    nodes = spark.read.parquet(f"{work}/nodes")

    # Per conversation: from which depth on it owns its nodes, the words before that, and whether its last node is a leaf of its own.
    owners = nodes.groupBy("conv_id").agg(F.min("depth").alias("own"), F.min_by("before", "depth").alias("skipped"),
                                          F.max_by((F.col("n") == F.col("ends")).cast("long"), "depth").alias("leaf"))
    total = F.aggregate("words", F.lit(0).cast("long"), lambda a, w: a + w)
    known = stored.join(owners, "conv_id", "left").select(
        "conv_id", "first", "second", "words", F.coalesce("own", F.lit(-1).cast("long")).alias("own"),
        F.coalesce("skipped", total).alias("skipped"), F.coalesce("leaf", F.lit(0).cast("long")).alias("leaf"))
    in_order(known).mapInArrow(_add_up, """key long, key2 long, above long, above2 long, depth long, before long, conv_id long, own long,
        own_skipped long, longer long, n long, skipped long, tops long, leaves long, ended string""").write.parquet(f"{work}/parts")
    parts = spark.read.parquet(f"{work}/parts")

    least = F.min(F.struct("conv_id", "own", "own_skipped", "longer", "above", "above2", "depth", "before"))
    sums = parts.groupBy("key", "key2").agg(least.alias("m"), *[F.sum(c).alias(c) for c in ("n", "skipped", "tops", "leaves")])
    ends = (parts.where("ended is not null").select("key", "key2", "conv_id", "ended").repartition("key", "key2")
            .sortWithinPartitions("key", "key2", "conv_id").select("key", "key2", "ended")
            .mapInArrow(_hash_lists, "key long, key2 long, ends_sha256 string"))
    found = sums.join(ends, ["key", "key2"], "left").select(
        "m.*", F.col("n").alias("n_convs"), (F.col("tops") + F.col("m.longer")).alias("n_children"), F.col("leaves").alias("n_leaves"),
        (F.col("skipped") - F.col("m.own_skipped") - (F.col("n") - 1) * F.col("m.before")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"))
    # Only where a conversation's own nodes begin does the parent belong to another one.
    parents = nodes.where("n > 1").select(F.col("key").alias("above"), F.col("key2").alias("above2"), (F.col("depth") + 1).alias("own"),
                                          F.col("conv_id").alias("parent"))
    top = F.col("depth") == F.col("own")
    return (found.withColumn("own", F.when(top, F.col("own"))).join(parents, ["above", "above2", "own"], "left")
            .select("conv_id", "depth", F.when(F.col("depth") > 0, F.coalesce("parent", "conv_id")).alias("parent_conv_id"),
                    "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"))
