"""Repeated byte strings across documents by enhanced suffix arrays.

``maximal_repeats`` sorts the suffixes of a set of strings, scans the common-prefix
lengths of neighbours with a stack, and reports every interval of suffixes whose
left neighbours differ: a maximal repeat with all its occurrences.

``repeated_spans`` does so for a whole table.  Every string of ``length`` bytes is
assigned to its anchor, the run of ``ANCHOR`` bytes in it with the smallest hash.
Equal strings have equal anchors at equal places, so strings are compared only
among texts around equal anchors.  Neighbouring strings mostly share an anchor; one
stretch of text around it holds them all.  Anchors that occur once are dropped
before any text is moved, and equal stretches are compared once.  Where an anchor has very many
different stretches, as in a passage that much of the corpus quotes, hashes of groups of their
strings are counted instead, which spreads over all tasks.

Matches never cross documents.  Null texts count as empty.  Rows with a null doc_id
take no part, and rows that share a doc_id count as one document."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from aspectra.llm.bytetext import TextSlice, slices
from aspectra.session import new_work_dir, ship_package

LENGTH = 400
ANCHOR = 100
#: Bytes of text whose suffixes one task sorts together.
SHARD_BYTES = 1 << 21
#: Different stretches around one anchor that are still sorted together.
MOST_STRETCHES = 1000
#: Neighbouring strings that are compared as one around more crowded anchors, in each step.
GROUP_WIDTHS = (38, 5, 1)


def suffix_array(text: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The suffixes that can start a maximal repeat of ``length`` bytes, in order, with common-prefix lengths.

    ``ends`` holds the end of each string in ``text``; no suffix reaches beyond its
    string.  A suffix whose first ``length`` bytes stand nowhere else, or always
    behind the same byte, starts none and is left out before the sorting.  Returns
    the suffixes, the bytes to their left (negative and unlike all others for a
    string's first byte), and the prefix length that each shares with the one before."""
    part = TextSlice(text, np.concatenate([[0], ends]))
    sizes = np.diff(part.offsets)
    string = np.repeat(np.arange(len(ends)), sizes)
    at = np.flatnonzero(np.arange(len(text)) + length <= ends[string]) if len(text) else np.zeros(0, np.int64)
    left = np.where(at == part.offsets[string[at]], -1 - string[at], text[at - 1].astype(np.int64))
    key = part.span_hashes(at, at + length)
    order = np.argsort(key)
    group = np.cumsum(np.diff(key[order], prepend=key[order[:1]]) != 0)
    first = np.flatnonzero(np.diff(group, prepend=-1))
    varied = np.minimum.reduceat(left[order], first) < np.maximum.reduceat(left[order], first) if len(at) else first > 0
    order = order[varied[group]]
    at, left = at[order], left[order]
    data, stop = text.tobytes(), ends[string[at]]
    suffixes = [data[a:b] for a, b in zip(at.tolist(), stop.tolist())]
    order = np.array(sorted(range(len(at)), key=suffixes.__getitem__), np.int64)
    at, left, stop = at[order], left[order], stop[order]
    common = np.zeros(len(at), np.int64)
    if len(at) > 1:
        a, b = at[:-1], at[1:]
        low, high = np.zeros(len(a), np.int64), np.minimum(stop[:-1] - a, stop[1:] - b)
        while (low < high).any():  # longest equal prefix, by halving
            half = (low + high + 1) // 2
            same = part.span_hashes(a, a + half) == part.span_hashes(b, b + half)
            low, high = np.where(same, half, low), np.where(same, high, half - 1)
        common[1:] = low
    return at, left, common


def maximal_repeats(text: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, list[tuple[int, int, int]]]:
    """Suffix order and intervals ``(first, last, common length)`` of it: all repeats of at least ``length`` bytes that
    cannot grow to either side, each with all its occurrences."""
    order, left, common = suffix_array(text, ends, length)
    found = []
    if not len(order):
        return order, found
    borders = np.flatnonzero(np.append(common, 0) < length)
    differ = np.concatenate([[0], np.cumsum(np.append(False, left[1:] != left[:-1]))])
    sizes = np.diff(borders)
    runs = np.flatnonzero((sizes > 1) & (differ[borders[1:]] > differ[borders[:-1] + 1]))
    for lo, hi in zip(borders[runs].tolist(), borders[runs + 1].tolist()):
        stack: list[list] = []  # common length, first suffix, last place before which left bytes change
        for i in range(lo + 1, hi + 1):
            now = int(common[i]) if i < hi else 0
            first = i - 1
            while stack and stack[-1][0] > now:
                size, first = stack.pop()
                if differ[i] > differ[first + 1]:
                    found.append((first, i - 1, size))
            if now and (not stack or stack[-1][0] < now):
                stack.append([now, first])
    return order, found


def _anchors(part: TextSlice, length: int, anchor: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of all strings of ``length`` bytes: their places, and the first and last start of the strings they serve."""
    n = len(part.data)
    if n < length:
        return (np.zeros(0, np.int64),) * 3
    at = np.arange(n - anchor + 1)
    bits = max(1, int(n).bit_length())
    least = (part.span_hashes(at, at + anchor) >> np.uint64(bits) << np.uint64(bits)) | at.astype(np.uint64)
    width, done = length - anchor + 1, 1
    while done < width:  # smallest value of each window, by doubling
        step = min(done, width - done)
        least = np.minimum(least[:-step], least[step:])
        done += step
    place = (least & np.uint64((1 << bits) - 1)).astype(np.int64)
    doc = np.searchsorted(part.offsets, np.arange(len(place)), "right") - 1
    start = np.flatnonzero(np.arange(len(place)) + length <= part.offsets[doc + 1])
    new = np.ones(len(start), bool)
    new[1:] = (place[start[1:]] != place[start[:-1]]) | (doc[start[1:]] != doc[start[:-1]])
    first = np.flatnonzero(new)
    return place[start[first]], start[first], start[np.append(first[1:], len(start)) - 1]


def anchor_table(docs: DataFrame, length: int, anchor: int) -> DataFrame:
    """One row per anchor: its hash, the hash of the stretch it serves, doc_id, and the stretch's place (lo, hi)."""
    ship_package(docs.sparkSession)

    def run(batches):
        for batch in batches:
            for row, _, part in slices(batch.column(1)):
                place, lo, hi = _anchors(part, length, anchor)
                hi = hi + length
                doc = np.searchsorted(part.offsets, lo, "right") - 1
                stretch = part.span_hashes(lo, hi)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part.span_hashes(place, place + anchor).view(np.int64)), pa.array(stretch.view(np.int64)),
                     batch.column(0).take(pa.array(row + doc)), pa.array((lo - part.offsets[doc]).astype(np.int32)),
                     pa.array((hi - part.offsets[doc]).astype(np.int32))], ["anchor", "stretch", "doc_id", "lo", "hi"])

    return docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text")).mapInArrow(
        run, "anchor long, stretch long, doc_id long, lo int, hi int")


def _string_groups(stretches: DataFrame, length: int, anchor: int, width: int) -> DataFrame:
    """Up to ``width`` neighbouring strings of some stretches as one row: core, strings, stretch, first, last.

    Strings are dealt by the anchor's place in them, so equal strings of two stretches are in groups with an equal core,
    the bytes that all strings of a group would have in common.  ``strings`` is the hash of the group's whole text, and
    ``first`` and ``last`` are the strings' numbers in the stretch.  ``stretches`` has stretch, anchor, first, last, text."""

    def run(batches):
        for batch in batches:
            stretch, key, first, last = (batch.column(k).to_numpy() for k in range(4))
            for row, end, part in slices(batch.column(4)):
                # Another row with the same doc_id can hold other text there.
                right = part.span_hashes(part.offsets[:-1], part.offsets[1:]).view(np.int64) == stretch[row:end]
                at = np.arange(max(len(part.data) - anchor + 1, 0))
                doc = np.searchsorted(part.offsets, at, "right") - 1
                found = right[doc] & (at + anchor <= part.offsets[doc + 1])
                found &= part.span_hashes(at, at + anchor).view(np.int64) == key[row + doc]
                doc, begin = np.unique(doc[found], return_index=True)
                place = at[found][begin] - part.offsets[doc]
                low, high = first[row + doc], last[row + doc]
                least = (place - high) // width
                count = (place - low) // width - least + 1
                owner = np.repeat(np.arange(len(doc)), count)
                group = least[owner] + np.arange(len(owner)) - (np.cumsum(count) - count)[owner]
                start = place[owner] - group * width  # of the last string in a full group
                a, b = np.maximum(start - width + 1, low[owner]), np.minimum(start, high[owner])
                text = part.offsets[doc][owner]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part.span_hashes(text + start, text + start - width + 1 + length).view(np.int64)),
                     pa.array(part.span_hashes(text + a, text + b + length).view(np.int64)), pa.array(stretch[row + doc][owner]),
                     pa.array(a.astype(np.int32)), pa.array(b.astype(np.int32))], ["core", "strings", "stretch", "first", "last"])

    return stretches.select("stretch", "anchor", "first", "last", "text").mapInArrow(
        run, "core long, strings long, stretch long, first int, last int")


def _in_crowds(texts: DataFrame, length: int, anchor: int, work: str) -> DataFrame:
    """Repeated parts of stretches around crowded anchors: stretch, a, b.  ``texts`` has anchor, stretch, text.

    Groups of neighbouring strings are compared by their hashes.  Equal groups are repeated as a whole, and only groups that
    differ but have a core in common are divided further, down to single strings."""
    spark = texts.sparkSession
    texts.select("stretch", "anchor", "text").write.parquet(f"{work}/crowded")
    crowded = spark.read.parquet(f"{work}/crowded")
    left = crowded.withColumns({"first": F.lit(0), "last": F.length("text") - length})
    repeated = []
    for width in GROUP_WIDTHS:
        _string_groups(left, length, anchor, width).write.parquet(f"{work}/groups-{width}")
        groups = spark.read.parquet(f"{work}/groups-{width}")
        kinds = groups.groupBy("core", "strings").agg(F.count("*").alias("n"), F.min(F.struct("stretch", "first", "last")).alias("one"))
        repeated.append(groups.join(kinds.where("n > 1").select("core", "strings"), ["core", "strings"]).select(
            "stretch", F.col("first").alias("a"), (F.col("last") + length).alias("b")))
        varied = kinds.groupBy("core").agg(F.count("*").alias("kinds")).where("kinds > 1")
        left = crowded.join(kinds.join(varied, "core").select("one.*"), "stretch")
    return reduce(DataFrame.unionByName, repeated)


def repeated_spans(docs: DataFrame, length: int = LENGTH, anchor: int = ANCHOR, most: int = MOST_STRETCHES) -> DataFrame:
    """Bytes covered by a string of ``length`` bytes that starts anywhere else too: doc_id, spans (pairs of first
    byte and end, in no order; they can overlap)."""
    spark = docs.sparkSession
    work = new_work_dir(spark, "repeats")
    anchor_table(docs, length, anchor).write.parquet(f"{work}/anchors")
    anchors = spark.read.parquet(f"{work}/anchors")
    one = F.struct("doc_id", "lo", "hi")
    kinds = anchors.groupBy("anchor", "stretch").agg(F.count("*").alias("n"), F.min(one).alias("one"))
    shared = kinds.groupBy("anchor").agg(F.count("*").alias("kinds"), F.sum("n").alias("total")).where("total > 1")
    kinds.join(shared, "anchor").select("anchor", "stretch", "n", "kinds", "one").write.parquet(f"{work}/kinds")
    kinds = spark.read.parquet(f"{work}/kinds")
    whole = kinds.where("n > 1").select("stretch", F.array(F.struct(
        F.lit(0).alias("a"), (F.col("one.hi") - F.col("one.lo")).alias("b"))).alias("covered"))

    def stretch_texts(kinds: DataFrame) -> DataFrame:
        wanted = kinds.groupBy(F.col("one.doc_id").alias("wanted_doc")).agg(
            F.collect_list(F.struct("anchor", "stretch", "n", "one.lo", "one.hi")).alias("wanted"))
        return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
                .join(wanted, F.col("doc_id") == F.col("wanted_doc")).select("text", F.explode("wanted").alias("w"))
                .select("w.anchor", "w.stretch", "w.n", F.substring("text", F.col("w.lo") + 1, F.col("w.hi") - F.col("w.lo")).alias("text")))

    # Stretches seen once whose anchor has others: compare their texts.
    few = kinds.where(F.col("kinds").between(2, most))

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        strings, twice = table.column("text").to_pylist(), table.column("n").to_numpy() > 1
        # A stretch that occurs again is put in twice, so that it repeats itself.
        owner = np.concatenate([np.arange(len(strings)), np.flatnonzero(twice)])
        ends = np.cumsum([len(strings[i]) for i in owner])
        text = np.frombuffer(b"".join(strings[i] for i in owner), np.uint8)
        order, found = maximal_repeats(text, ends, length)
        reach = np.zeros(len(text), np.int64)
        for first, last, size in sorted(found, key=lambda f: f[2]):
            reach[order[first:last + 1]] = size
        at = np.flatnonzero(reach)
        string = np.searchsorted(ends, at, "right")
        # Join what touches or overlaps in a string.
        end = np.maximum.accumulate(at + reach[at])
        first = np.flatnonzero(np.append(True, (at[1:] > end[:-1]) | (string[1:] != string[:-1]))[: len(at)])
        end = end[np.append(first[1:], len(at))[: len(first)] - 1]
        string, before = string[first], np.concatenate([[0], ends])[string[first]]
        some = string < len(strings)
        keep = pa.array(string[some])
        return pa.table({"anchor": table.column("anchor").take(keep), "stretch": table.column("stretch").take(keep),
                         "a": (at[first] - before)[some].astype(np.int32), "b": (end - before)[some].astype(np.int32)})

    size = few.agg(F.sum(F.col("one.hi") - F.col("one.lo"))).first()[0] or 0
    shard = F.pmod(F.xxhash64("anchor"), F.lit(size // SHARD_BYTES + 1))
    parts = (stretch_texts(few).withColumn("shard", shard).groupBy("shard")
             .applyInArrow(compare, "anchor long, stretch long, a int, b int").drop("anchor")
             .unionByName(_in_crowds(stretch_texts(kinds.where(F.col("kinds") > max(most, 1))), length, anchor, work))
             .groupBy("stretch").agg(F.collect_list(F.struct("a", "b")).alias("covered")))
    parts.unionByName(whole).write.parquet(f"{work}/covered")
    covered = spark.read.parquet(f"{work}/covered")
    spans = F.transform("covered", lambda s: F.struct((s["a"] + F.col("lo")).alias("a"), (s["b"] + F.col("lo")).alias("b")))
    return (anchors.join(covered, "stretch").select("doc_id", spans.alias("spans"))
            .groupBy("doc_id").agg(F.flatten(F.collect_list("spans")).alias("spans")))


def without_repeats(docs: DataFrame, length: int = LENGTH, most: int = MOST_STRETCHES) -> DataFrame:
    """What is left of each document: doc_id, n_bytes, n_removed, n_spans (removed runs), kept (binary)."""
    spans = repeated_spans(docs, length, most=most).withColumnRenamed("doc_id", "span_doc")

    @F.arrow_udf("n_bytes long, n_removed long, n_spans long, kept binary")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = []
        for text, parts in zip(texts.to_pylist(), spans.to_pylist()):
            text, at, gone, runs, kept = (text or "").encode(), 0, 0, 0, []
            end = -1
            for s in sorted(parts or (), key=lambda s: s["a"]):
                if s["a"] > end:
                    kept.append(text[max(end, 0):s["a"]])
                    runs += 1
                    end = s["a"]
                gone += max(0, s["b"] - end)
                end = max(end, s["b"])
            kept.append(text[max(end, 0):])
            rows.append({"n_bytes": len(text), "n_removed": gone, "n_spans": runs, "kept": b"".join(kept)})
        return pa.array(rows, pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]))

    return (docs.select("doc_id", "text").join(spans, F.col("doc_id") == F.col("span_doc"), "left")
            .select("doc_id", cut(F.col("text"), F.col("spans")).alias("c")).select("doc_id", "c.*"))
