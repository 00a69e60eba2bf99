"""Removal of repeated passages by content-defined chunks.

A gear hash rolls over the text, and a chunk ends wherever it is smaller than at all
places within ``REACH`` bytes.  Ends depend on nearby text alone, so an insertion changes the
chunks around it and no others, and a passage that many documents share has the same chunks
in all of them.  Chunks are some 40 bytes long, and longer ones, as in text that repeats a few
letters, are cut every ``MOST`` bytes.

The first place of a chunk, by doc_id and position, keeps its text.  Later ones are joined to
passages where their first places follow each other too, and each passage then grows to both
sides, byte by byte, as far as the texts around its two places agree.  It is removed if it has
``min_run`` bytes or more, so common phrases stay in place.

A passage is found if it holds a whole chunk: one of 50 words practically always, one of 120
bytes not always.  Where passages overlap, the longest goes first, and less than ``min_run``
bytes that only another one adds at its end stay.  Passages are removed from the first whole
word to the last, and the white space around them stays.  A word is whole if the white space
beside it is repeated too, or if the text begins or ends there.  Characters from U+0800 on
count as words of their own, as their scripts often do without white space.

Null and short texts are returned as they are.  Rows with a null doc_id neither lose
text nor count as occurrences, and rows that share a doc_id count as one document.  All
columns are kept."""

from __future__ import annotations

from bisect import bisect_left
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from aspectra.llm.bytetext import IS_SPACE, TextSlice, slices
from aspectra.session import new_work_dir, ship_package

MIN_RUN = 120
#: A chunk ends where the hash is smallest among this many places to either side.
REACH = 20
#: No chunk is longer.
MOST = 128
#: The hash depends on this many bytes.
ROLL = 16
#: How far a passage can grow beyond its chunks to either side.
EDGE = 256

_GEAR = np.random.default_rng(11).integers(0, 2**32, 256, dtype=np.uint32)

_SPACE = frozenset(np.flatnonzero(IS_SPACE).tolist())


def _joined(spans: list[list[int]]) -> list[list[int]]:
    """Spans in order, those that touch or overlap made one."""
    runs: list[list[int]] = []
    for a, b in sorted(spans):
        if runs and a <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], b)
        else:
            runs.append([a, b])
    return runs


def _to_remove(spans: list[dict], min_run: int) -> list[list[int]]:
    """Passages by length, the longest first, each without what is gone already; a rest under ``min_run`` bytes goes only
    between two others."""
    places: dict[tuple, list] = {}
    for s in spans:
        places.setdefault((s["first_doc"], s["shift"]), []).append([s["a"], s["b"]])
    passages = [p for same in places.values() for p in _joined(same)]
    if len(places) == 1:
        return passages
    gone: list[list[int]] = []
    for a, b in sorted(passages, key=lambda p: (p[0] - p[1], p[0])):
        i = bisect_left(gone, a, key=lambda g: g[1])
        at, between, found = a, False, []
        while i < len(gone) and gone[i][0] <= b:
            if gone[i][0] > at and (between or gone[i][0] - at >= min_run):
                found.append([at, gone[i][0]])
            at, between, i = max(at, gone[i][1]), True, i + 1
        if b - at >= min_run:
            found.append([at, b])
        if found:
            gone = _joined([*gone, *found])
    return gone


def _cut_out(text: bytes, spans: list[dict], min_run: int) -> bytes:
    """The text without the whole words of its repeated passages."""
    kept, at = [], 0
    for a, b in _to_remove(spans, min_run):
        b = min(b, len(text))
        low, high = a, b
        while 0 < a < b and text[a] < 0xE0 and (a == low or text[a] in _SPACE or text[a - 1] not in _SPACE):
            a += 1
        while a < b < len(text) and text[b] < 0xE0 and (b == high or text[b] not in _SPACE or text[b - 1] in _SPACE):
            b -= 1
        if a < b:
            kept.append(text[at:a])
            at = b
    return b"".join([*kept, text[at:]])


def _hash_minima(part: TextSlice) -> np.ndarray:
    """Where the gear hash is smallest among the places around, in each document of a slice."""
    gear, n = _GEAR[part.data], len(part.data)
    for step in (1, 2, 4, 8):  # sums over ROLL bytes
        wider = gear.copy()
        wider[step:] += gear[:-step] << np.uint32(step)
        gear = wider
    if n <= 2 * REACH:
        return np.zeros(0, np.int64)
    least, done = gear, 1
    while done < REACH:  # smallest value of REACH places, by doubling
        step = min(done, REACH - done)
        least = np.minimum(least[:-step], least[step:])
        done += step
    at = np.arange(REACH, n - REACH)
    at = at[(least[at - REACH] > gear[at]) & (least[at + 1] >= gear[at])]
    doc = np.searchsorted(part.offsets, at, "right") - 1
    # Elsewhere the hash or its neighbours belong to another document.
    inside = (at - part.offsets[doc] >= REACH + ROLL) & (part.offsets[doc + 1] - at > REACH)
    return at[inside]


def chunk_borders(part: TextSlice) -> np.ndarray:
    """Where the chunks of all documents of a slice begin and end, the documents' own borders included."""
    borders = np.unique(np.concatenate([part.offsets, _hash_minima(part)]))
    parts = -(-np.diff(borders) // MOST)
    within = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    return np.append(np.repeat(borders[:-1], parts) + within * MOST, borders[-1:])


def chunk_table(docs: DataFrame) -> DataFrame:
    """All chunks: digest, doc_id, a (first byte), b (end)."""
    ship_package(docs.sparkSession)

    def run(batches):
        for batch in batches:
            for row, _, part in slices(batch.column(1)):
                borders = chunk_borders(part)
                a, b = borders[:-1], borders[1:]
                doc = np.searchsorted(part.offsets, a, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part.span_hashes(a, b).view(np.int64)), batch.column(0).take(pa.array(row + doc)),
                     pa.array((a - part.offsets[doc]).astype(np.int32)), pa.array((b - part.offsets[doc]).astype(np.int32))],
                    ["digest", "doc_id", "a", "b"])

    return docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text")).mapInArrow(
        run, "digest long, doc_id long, a int, b int")


def _passages(chunks: pa.Array) -> pa.Array:
    """A document's repeated chunks in order, joined where they follow each other in both places."""
    rows = []
    for found in chunks.to_pylist():
        runs: list[dict] = []
        for c in found:
            if runs and (runs[-1]["b"], runs[-1]["first_doc"], runs[-1]["shift"]) == (c["a"], c["first_doc"], c["shift"]):
                runs[-1]["b"] = c["b"]
            else:
                runs.append(c)
        rows.append(runs)
    return pa.array(rows, pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32()), ("first_doc", pa.int64()), ("shift", pa.int32())])))


def _equal_bytes(one: pa.Array, other: pa.Array, backwards: pa.Array) -> pa.Array:
    """How many bytes two texts have in common from their start, or backwards from their end."""
    return pa.array([len(commonprefix([x[::-1], y[::-1]] if back else [x, y])) if x and y else 0
                     for x, y, back in zip(one.to_pylist(), other.to_pylist(), backwards.to_pylist())], pa.int32())


def _texts_beside(docs: DataFrame, places: DataFrame) -> DataFrame:
    """The text before or after some places: doc, at, before (which of them), piece.  ``places`` has the first three."""
    wanted = places.distinct().groupBy("doc").agg(F.collect_list(F.struct("at", "before")).alias("wanted"))
    start = F.when(F.col("w.before"), F.greatest(F.col("w.at") - EDGE, F.lit(0))).otherwise(F.col("w.at"))
    size = F.when(F.col("w.before"), F.col("w.at") - start).otherwise(F.lit(EDGE))
    return (docs.select(F.col("doc_id").cast("long").alias("doc"), F.col("text").cast("binary").alias("text")).join(wanted, "doc")
            .select("doc", "text", F.explode("wanted").alias("w"))
            .select("doc", "w.at", "w.before", F.substring("text", start + 1, size).alias("piece"))
            .groupBy("doc", "at", "before").agg(F.min("piece").alias("piece")))


def repeated_places(docs: DataFrame, min_run: int = MIN_RUN) -> DataFrame:
    """Passages of ``min_run`` bytes or more that stand in an earlier place too: doc_id, spans (first byte a, end b, and
    the earlier place: its doc_id and how far its first byte is from a), in no order; they can overlap."""
    spark = docs.sparkSession
    work = new_work_dir(spark, "passages")
    chunks = chunk_table(docs)
    chunks.select("digest").groupBy("digest").count().where("count > 1").select("digest").write.parquet(f"{work}/repeated")
    chunks.join(spark.read.parquet(f"{work}/repeated"), "digest").distinct().write.parquet(f"{work}/places")
    places = spark.read.parquet(f"{work}/places")
    first = places.groupBy("digest").agg(F.min(F.struct("doc_id", "a")).alias("first"))
    later = places.join(first, "digest").where(F.struct("doc_id", "a") != F.col("first"))
    joined = F.arrow_udf(_passages, "array<struct<a: int, b: int, first_doc: long, shift: int>>")
    found = F.sort_array(F.collect_list(F.struct("a", "b", F.col("first.doc_id").alias("first_doc"), (F.col("first.a") - F.col("a")).alias("shift"))))
    later.groupBy("doc_id").agg(found.alias("chunks")).select("doc_id", F.inline(joined("chunks"))).write.parquet(f"{work}/passages")
    passages = spark.read.parquet(f"{work}/passages")

    edges = passages.select("*", F.explode(F.array(F.lit(True), F.lit(False))).alias("before")).withColumn(
        "at", F.when(F.col("before"), F.col("a")).otherwise(F.col("b")))
    own, other = (F.col("doc_id").alias("doc"), "at", "before"), (F.col("first_doc").alias("doc"), (F.col("at") + F.col("shift")).alias("at"), "before")
    _texts_beside(docs, edges.select(*own).union(edges.select(*other))).write.parquet(f"{work}/beside")
    beside = spark.read.parquet(f"{work}/beside")
    grown = (edges.join(beside.select(F.col("doc").alias("doc_id"), "at", "before", F.col("piece").alias("one")), ["doc_id", "at", "before"])
             .withColumn("at", F.col("at") + F.col("shift"))
             .join(beside.select(F.col("doc").alias("first_doc"), "at", "before", F.col("piece").alias("other")), ["first_doc", "at", "before"])
             .withColumn("more", F.arrow_udf(_equal_bytes, "int")("one", "other", "before"))
             .groupBy("doc_id", "a", "b", "first_doc", "shift")
             .agg(F.sum(F.when(F.col("before"), F.col("more"))).cast("int").alias("left"),
                  F.sum(F.when(~F.col("before"), F.col("more"))).cast("int").alias("right")))
    end = F.col("b") + F.col("right")
    # Within one document, a passage does not grow into its own first place.
    start = F.when(F.col("doc_id") == F.col("first_doc"), F.greatest(F.col("a") - F.col("left"), F.least("a", end + F.col("shift")))).otherwise(
        F.col("a") - F.col("left"))
    return (grown.select("doc_id", start.alias("a"), end.alias("b"), "first_doc", "shift").where(F.col("b") - F.col("a") >= min_run)
            .groupBy("doc_id").agg(F.collect_set(F.struct("a", "b", "first_doc", "shift")).alias("spans")))


def drop_repeats(docs: DataFrame, min_run: int = MIN_RUN) -> DataFrame:
    """The documents without passages that already stand elsewhere, with all their columns."""
    spans = repeated_places(docs, min_run).withColumnRenamed("doc_id", "span_doc")

    @F.arrow_udf("string")
    def without(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array([t if not s or t is None else _cut_out(t.encode(), s, min_run).decode()
                         for t, s in zip(texts.to_pylist(), spans.to_pylist())], pa.string())

    joined = docs.select(F.struct(*docs.columns).alias("row")).join(spans, F.col("row.doc_id") == F.col("span_doc"), "left")
    return joined.select(*(without(F.col("row.text"), F.col("spans")).alias("text") if c == "text" else F.col("row")[c].alias(c)
                           for c in docs.columns))
