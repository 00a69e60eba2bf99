"""Mixing sources to target weights, evenly at every point of the order.

Each source is cut into blocks of about ``block_rows`` documents by a hash.  Its weight
gives each block a window of slots: with a share w of all slots, block number j is
released at slot floor(j / w) and due before slot ceil((j + 1) / w).  Every slot goes to
the released block that is due first.  All blocks then meet their windows (Pfair
scheduling), so after any number of slots each source is less than one block away from
its exact share, as long as it has blocks left.

Shares are whole parts of a period of about a million slots.  After a period every source
has had exactly its parts, so the same turns begin again, and only one period is planned,
however long the order is.  A source that runs out leaves its slots empty, and the others
go on in their own proportions, so every document is used exactly once.

Documents without a source form a source of their own.  Sources without a positive
weight get the smallest weight of the others.  Repeated rows are kept, side by side.  A
``mix_slot`` column of the input is replaced.  An empty table gives an empty one.  The
driver plans from one row per source; everything else is built-in DataFrame functions."""

from __future__ import annotations

import heapq
import math

from pyspark.sql import Column, DataFrame, functions as F

BLOCK_ROWS = 100
#: Slots after which the turns begin again; at least 16 for each source.
PERIOD = 1 << 20
#: Up to so many sources the plan, of 4 bytes for each slot of a period and some for each source, is sent to all tasks.
BROADCAST_SOURCES = 1 << 16


def source_weights(docs: DataFrame, power: float = 0.5) -> DataFrame:
    """A weight for each source, its number of documents to a power; below 1 this favours small sources."""
    return docs.groupBy("source").agg(F.pow(F.count("*"), F.lit(power)).alias("weight"))


def whole_parts(weights: list[float | None], period: int = PERIOD) -> list[int]:
    """Each source's slots in a period: less than one off its exact share, but at least one."""
    known = [w for w in weights if w and 0 < w < math.inf]
    least = min(known, default=1.0)
    weights = [w if w and 0 < w < math.inf else least for w in weights]
    period = max(period, 16 * len(weights))
    total = math.fsum(weights)
    exact = [w / total * period for w in weights]
    parts = [max(1, math.floor(x)) for x in exact]
    spare = period - sum(parts)
    for i in sorted(range(len(parts)), key=lambda i: parts[i] - exact[i])[:max(0, spare)]:
        parts[i] += 1
    largest = [(-p, i) for i, p in enumerate(parts)]
    heapq.heapify(largest)
    for _ in range(-spare):  # what very small sources got beyond their shares
        p, i = largest[0]
        parts[i] -= 1
        heapq.heapreplace(largest, (p + 1, i))
    return parts


def earliest_deadlines(parts: list[int], blocks: list[int]) -> list[list[int]]:
    """The slots of each source's first blocks within a period, each given to the released block that is due first."""
    period = sum(parts)
    wanted = [min(p, b) for p, b in zip(parts, blocks)]
    slots: list[list[int]] = [[] for _ in parts]
    done, missing = [0] * len(parts), sum(wanted)
    waiting, released = [(0, i) for i in range(len(parts))], []
    for slot in range(period):
        if not missing:
            break
        while waiting and waiting[0][0] <= slot:
            i = heapq.heappop(waiting)[1]
            heapq.heappush(released, (-(-(done[i] + 1) * period // parts[i]), i))
        i = heapq.heappop(released)[1]
        if done[i] < wanted[i]:
            slots[i].append(slot)
            missing -= 1
        done[i] += 1
        heapq.heappush(waiting, (done[i] * period // parts[i], i))
    return slots


def _plan(sources: DataFrame, period: int = PERIOD) -> DataFrame:
    """source, blocks, part, period and slots for each row of ``sources``: source, weight, blocks."""
    rows = sources.select("source", "weight", "blocks").orderBy("source").collect()
    parts = whole_parts([r["weight"] for r in rows], period)
    slots = earliest_deadlines(parts, [r["blocks"] for r in rows])
    plan = sources.sparkSession.createDataFrame(
        [(r["source"], r["blocks"], p, sum(parts), s) for r, p, s in zip(rows, parts, slots)],
        "source string, blocks long, part long, period long, slots array<int>", verifySchema=False)
    return F.broadcast(plan) if len(rows) <= BROADCAST_SOURCES else plan


def _slot(block: Column) -> Column:
    turn = F.get("slots", (block % F.col("part")).cast("int"))
    return F.floor(block / F.col("part")) * F.col("period") + turn


def schedule(sources: DataFrame, slots: int = 1000, period: int = PERIOD) -> DataFrame:
    """The first slots of the order: source, share (its part of them), turn (its block), slot.

    ``sources`` has a row per source with a weight."""
    share = F.col("part") * slots / F.col("period")
    turns = _plan(sources.withColumn("blocks", F.lit(slots).cast("long")), period).select(
        "*", share.alias("share"), F.explode(F.sequence(F.lit(0).cast("long"), F.ceil(share))).alias("turn"))
    return turns.select("source", "share", "turn", _slot(F.col("turn")).alias("slot")).where(F.col("slot") < slots)


def mixed(docs: DataFrame, weights: DataFrame | None = None, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The documents in mixed order, with all their columns and ``mix_slot``, the slot of their block.

    ``weights`` has one row per source: source, weight."""
    sizes = docs.groupBy("source").agg(F.ceil(F.count("*") / F.lit(block_rows)).alias("blocks"))
    weights = source_weights(docs) if weights is None else weights.select("source", F.col("weight").cast("double"))
    plan = _plan(sizes.alias("a").join(weights.alias("b"), F.col("a.source").eqNullSafe(F.col("b.source")), "left").select(
        "a.source", "weight", "blocks")).withColumnRenamed("source", "mix_source")
    key = F.xxhash64("row.doc_id", "row.text")
    rows = (docs.select(F.struct(*docs.columns).alias("row"))
            .join(plan, F.col("row.source").eqNullSafe(F.col("mix_source")))
            .select("row", _slot(F.pmod(key, F.col("blocks"))).alias("mix_slot"), key.alias("key")))
    return (rows.repartitionByRange("mix_slot", "key").sortWithinPartitions("mix_slot", "key")
            .select(*(F.col("row")[c].alias(c) for c in docs.columns if c != "mix_slot"), "mix_slot"))
