"""Similarity join of texts by parity sketches and exact verification.

A document's set holds its distinct runs of ``width`` lower-cased words (A-Z only); a
shorter text is one run of all its words.  Each element flips one bit of the document's
sketch, so an element that two sets share flips the same bit in both, and two sketches
differ in at most as many bits as the sets differ in elements.

Only sets of similar size can be similar, so sketches are made and compared per size band.
The largest sets of a band bound the number of differing elements, d, and sketches have
d + 1 + s segments there: two sketches that differ in at most d bits have s + 1 equal segments
or more, by the pigeonhole principle.  Each sketch leaves out its s segments with the fewest
bits, which many texts have by chance.  The fullest of the equal segments is left out by
neither, so documents with an equal segment are candidates, and their full sets decide.
Segments are long and mostly zero, so each is stored as one number, the combined hash of its
bits.

No link is lost.  Documents without a word, or with a null text, have an empty set and are
linked with nothing.  Rows with a null doc_id make no links; their group is that of an equal
set, or null.  Extra columns are ignored."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from aspectra.llm.bytetext import combine, mix64, slices
from aspectra.llm.minhash import link_members, shingles
from aspectra.session import new_work_dir, ship_package

#: The largest set of a size band is about this many times the smallest one.
BAND_RATIO = 1.6


def size_bands(percent: int) -> np.ndarray:
    """The smallest set of each size band.  Linked sets lie in the same band or in neighbouring ones."""
    limits = [1]
    while limits[-1] < 1 << 40:
        limits.append(max(limits[-1] + 1, int(limits[-1] * BAND_RATIO), -(-limits[-1] * 100 // percent)))
    return np.array(limits)


def _segments(keys: np.ndarray, at: np.ndarray, chosen: np.ndarray, band: np.ndarray, limits: np.ndarray,
              percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Segments of the sketches of some sets in given size bands: the set's number and the segment's hash."""
    most = (100 - percent) * 2 * (limits[band + 1] - 1) // (100 + percent)
    chosen, band, most = chosen[most > 0], band[most > 0], most[most > 0]  # other sets are linked only if equal
    if not len(chosen):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    sizes, spare = at[chosen + 1] - at[chosen], 1 + most // 4
    parts = most + 1 + spare
    begin = np.cumsum(parts) - parts
    owner = np.repeat(np.arange(len(chosen)), sizes)
    own = keys[at[chosen][owner] + np.arange(len(owner)) - (np.cumsum(sizes) - sizes)[owner]]
    # The upper half of a key chooses the segment, the lower half the bit.  Keys are in order, so those of a segment follow each other.
    part = begin[owner] + ((own >> np.uint64(32)) * parts[owner].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
    first = np.flatnonzero(np.diff(part, prepend=-1))
    bits = np.zeros(parts.sum(), np.uint64)
    bits[part[first]] = np.bitwise_xor.reduceat(mix64((own & np.uint64(0xFFFFFFFF)) + np.uint64(1)), first)
    owner = np.repeat(np.arange(len(chosen)), parts)
    order = np.lexsort((bits, np.bincount(part, minlength=len(bits)), owner))
    keep = order[np.arange(len(bits)) - begin[owner] >= spare[owner]]
    place = (keep - begin[owner[keep]]) + (band[owner[keep]] << 40)
    # 48 bits tell segments apart well enough and take less room; texts decide in the end.
    return chosen[owner[keep]], combine([bits[keep], place.astype(np.uint64)]) >> np.uint64(16)


def describe(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Per document: doc_id, n_shingles, the set's digest, and the hashes of its sketches' segments.

    Of equal sets in one task, the first has the segments and the others have none."""
    ship_package(docs.sparkSession)
    limits = size_bands(percent)

    def run(batches):
        seen = set()
        for batch in batches:
            for row, end, part in slices(batch.column(1), fold_case=True, size=1 << 18):
                keys, at = shingles(part, width)
                sizes = np.diff(at)
                full = np.flatnonzero(sizes)
                digest = np.zeros((2, end - row), np.uint64)
                if len(full):
                    digest[0, full] = np.add.reduceat(keys, at[full])
                    digest[1, full] = np.add.reduceat(keys * (keys | np.uint64(1)), at[full])
                new = []
                for i, key in zip(full.tolist(), digest[:, full].T.tolist()):
                    if (key := tuple(key)) not in seen:
                        seen.add(key)
                        new.append(i)
                full = np.array(new, np.int64)
                band = np.searchsorted(limits, sizes[full], "right") - 1
                above = 100 * sizes[full] >= percent * limits[band + 1]
                found = [_segments(keys, at, full, band, limits, percent),
                         _segments(keys, at, full[above], band[above] + 1, limits, percent)]
                owner, segment = (np.concatenate(column) for column in zip(*found))
                segment = segment[np.argsort(owner, kind="stable")]
                ends = np.cumsum(np.bincount(owner, minlength=end - row))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, end - row), pa.array(sizes), pa.array(digest[0].view(np.int64)),
                     pa.array(digest[1].view(np.int64)),
                     pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), pa.array(segment.view(np.int64)))],
                    ["doc_id", "n_shingles", "digest", "digest2", "segments"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text")).mapInArrow(
        run, "doc_id long, n_shingles long, digest long, digest2 long, segments array<long>")


def _candidates(described: DataFrame, sets: DataFrame, work: str) -> DataFrame:
    """Different sets with an equal segment: band (the segment), id, n_shingles.  Of segments with the same sets, one stays."""
    spark = described.sparkSession
    kind = F.xxhash64("n_shingles", "digest", "digest2").alias("kind")
    # Sorted by segment and kind of set, a row shares its segment if another kind stands before or after it.
    order = Window.partitionBy("band").orderBy("kind")
    (described.select(F.explode("segments").alias("band"), kind)
     .select("*", F.first("kind").over(order).alias("first"), F.lag("kind").over(order).alias("last"), F.lead("kind").over(order).alias("next"))
     .where("kind <> last or (kind = first and kind <> next)").select("band", "kind").write.parquet(f"{work}/equal-segments"))
    equal = spark.read.parquet(f"{work}/equal-segments")
    mark = [F.sum(F.xxhash64("kind", F.lit(i)).cast("decimal(38,0)")).alias(f"mark{i}") for i in range(2)]
    once = equal.groupBy("band").agg(F.count("*").alias("n"), *mark).groupBy("n", "mark0", "mark1").agg(F.min("band").alias("band"))
    return equal.join(once.select("band"), "band").join(sets.select(kind, "id", "n_shingles"), "kind").select("band", "id", "n_shingles")


def join_similar(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Link documents whose sets share at least ``percent`` of their union: doc_id, n_shingles, component_id (the
    smallest doc_id that links lead to, its own included)."""
    spark = docs.sparkSession
    work = new_work_dir(spark, "similarity-join")
    describe(docs, width, percent).write.parquet(f"{work}/described")
    described = spark.read.parquet(f"{work}/described")
    (described.where("n_shingles > 0 and doc_id is not null").groupBy("n_shingles", "digest", "digest2")
     .agg(F.min("doc_id").alias("id")).write.parquet(f"{work}/sets"))
    sets = spark.read.parquet(f"{work}/sets")
    _candidates(described, sets, work).write.parquet(f"{work}/members")
    members = spark.read.parquet(f"{work}/members")
    return link_members(docs, described.drop("segments"), sets, members, width, percent, work).drop("kept")
