"""Near-duplicate documents by circulant MinHash and exact Jaccard similarity.

A document's set holds its distinct runs of ``width`` lower-cased words (A-Z
only); a shorter text is one run of all its words.  Two fixed permutations of
32-bit numbers give all signature coordinates: the first is applied once, and
its result, shifted round by k, goes through the second for coordinate k.
Documents that agree on all coordinates of a band become candidates.

Candidates are compared on their full sets.  Equal sets are compared once.
In each band group a few leaders are compared with all members that are not yet
connected to them; leaders then retire, and the next, larger lot follows until
no two members that could still be linked are left.

A large group of copies with edits of their own would still need most pairs.
There the second leader, one with few shingles of its own, serves as a pivot.
Let d be the number of shingles in which a document and the pivot differ, and u
those that no other candidate has.  Two documents x and y share at most d - u of
these differences, so their sets differ in at least d(y) - d(x) + 2 u(x) shingles,
and the same with x and y exchanged.  Hash buckets of the differences bound what two
documents share of them in the same way.  Pairs for which that is too many are not
similar and need no look at their texts.  No link is lost.

Documents without a word, or with a null text, have an empty set and are linked
with nothing.  Rows with a null doc_id take no part.  Extra columns are ignored."""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window, functions as F

from aspectra.llm.bytetext import combine, slices
from aspectra.llm.components import components
from aspectra.session import new_work_dir, ship_package

BANDS, ROWS = 24, 5
#: Leaders of a band group in each round; the last number holds for all later rounds.
LEADERS = (1, 1, 32768)
#: Size of the bitmap that picks candidate documents, in words of 64 bits.
FILTER_WORDS = 1 << 18


def _first_permutation(x: np.ndarray) -> np.ndarray:
    x = x * np.uint32(0x9E3779B1)
    x ^= x >> np.uint32(15)
    return x * np.uint32(0x85EBCA77)


def _second_permutation(x: np.ndarray) -> np.ndarray:
    x = x * np.uint32(0xC2B2AE3D)
    x ^= x >> np.uint32(16)
    x *= np.uint32(0x27D4EB2F)
    x ^= x >> np.uint32(13)
    return x


def shingles(part, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each document of a slice, in a row, and where each document's begin."""
    keys, first = part.windows(width)
    doc = np.searchsorted(part.word_offsets, first, "right") - 1
    n = part.n_words
    for size in range(1, width):  # short texts: all words as one
        short = np.flatnonzero(n == size)
        if len(short):
            at = part.word_offsets[short]
            keys = np.append(keys, combine([part.word_hashes[at + i] for i in range(size)]))
            doc = np.append(doc, short)
    order = np.lexsort((keys, doc))
    keys, doc = keys[order], doc[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (doc[1:] != doc[:-1])
    return keys[new], np.searchsorted(doc[new], np.arange(part.n_docs + 1))


def signatures(keys: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Minimum of every coordinate over each (non-empty) set: one row per set."""
    base = _first_permutation((keys ^ (keys >> np.uint64(32))).astype(np.uint32))
    out = np.empty((len(starts), size), np.uint32)
    for k in range(size):
        out[:, k] = np.minimum.reduceat(_second_permutation(base + np.uint32(k)), starts)
    return out


def describe(docs: DataFrame, width: int, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """Per document: doc_id, n_shingles, the set's digest, and one hash per band."""
    ship_package(docs.sparkSession)

    def run(batches):
        for batch in batches:
            for row, end, part in slices(batch.column(1), fold_case=True, size=1 << 18):
                keys, at = shingles(part, width)
                sizes = np.diff(at)
                full = np.flatnonzero(sizes)
                digest, bits = np.zeros((2, end - row), np.uint64), np.zeros((end - row, bands), np.uint64)
                if len(full):
                    digest[0, full] = np.add.reduceat(keys, at[full])
                    digest[1, full] = np.add.reduceat(keys * (keys | np.uint64(1)), at[full])
                    found = signatures(keys, at[full], bands * rows).astype(np.uint64).reshape(len(full), bands, rows)
                    bits[full] = combine([np.ravel(found[:, :, i]) for i in range(rows)]).reshape(len(full), bands)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, end - row), pa.array(sizes), pa.array(digest[0].view(np.int64)),
                     pa.array(digest[1].view(np.int64)),
                     pa.ListArray.from_arrays(pa.array(np.arange(end - row + 1, dtype=np.int32) * bands),
                                              pa.array(bits.view(np.int64).ravel()))],
                    ["doc_id", "n_shingles", "digest", "digest2", "bands"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text")).mapInArrow(
        run, "doc_id long, n_shingles long, digest long, digest2 long, bands array<long>")


def shared_shingles(leader: str, other: str, width: int):
    """How many shingles the texts of two columns have in common, and those of one text only as 64 hash buckets."""
    @F.arrow_udf("shared long, buckets long")
    def run(leaders: pa.Array, others: pa.Array) -> pa.Array:
        shared, buckets = np.zeros(len(others), np.int64), np.zeros(len(others), np.uint64)
        text = own = None
        for row, end, part in slices(others, fold_case=True, size=1 << 18):
            keys, at = shingles(part, width)
            for i in range(end - row):
                if text is None or leaders[row + i] != text:  # rows come sorted by leader
                    text = leaders[row + i]
                    own = next(shingles(p, width)[0] for _, _, p in slices(pa.array([text.as_py()]), fold_case=True))
                both = np.concatenate([own, keys[at[i]:at[i + 1]]])
                both.sort()
                twice = np.append(both[1:] == both[:-1], False)
                shared[row + i] = twice.sum()
                twice[1:] |= twice[:-1]
                buckets[row + i] = np.bitwise_or.reduce(np.uint64(1) << (both[~twice] & np.uint64(63)), initial=0)
        return pa.StructArray.from_arrays([pa.array(shared), pa.array(buckets.view(np.int64))], ["shared", "buckets"])

    return run(F.col(leader), F.col(other))


def _candidate_groups(described: DataFrame, work: str) -> DataFrame:
    """Members of all band groups of two or more different sets: band, id, n_shingles."""
    spark = described.sparkSession
    (described.where("n_shingles > 0 and doc_id is not null").groupBy("n_shingles", "digest", "digest2")
     .agg(F.min("doc_id").alias("id"), F.first("bands").alias("bands")).write.parquet(f"{work}/sets"))
    every = spark.read.parquet(f"{work}/sets").select("id", "n_shingles", F.posexplode("bands")).select(
        F.xxhash64("pos", "col").alias("band"), "id", "n_shingles")
    shared = every.groupBy("band").count().where("count > 1").select("band")
    every.join(shared, "band").write.parquet(f"{work}/members")
    return spark.read.parquet(f"{work}/members")


def _undecided(members: DataFrame) -> DataFrame:
    """Members that may yet be linked to one of another component in their band group."""
    best = members.groupBy("band").agg(F.min("alone").alias("least_alone"), F.min("apart").alias("least_apart"))
    able = (members.join(best, "band").where("alone + least_apart <= 0 and apart + least_alone <= 0")
            .drop("least_alone", "least_apart"))
    mixed = able.groupBy("band").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo < hi")
    return able.join(mixed.select("band"), "band")


def _least_difference():
    """Fewest shingles in which two sets can differ, from their differences to the pivot.

    A bucket that only one of them has holds a difference that the other lacks."""
    def common(far: str, own: str, other: str):
        return F.col(far) - F.bit_count(F.col(own).bitwiseAND(F.bitwise_not(other)))

    return F.col("far") + F.col("far2") - 2 * F.least(common("far", "buckets", "buckets2"), common("far2", "buckets2", "buckets"))


def _own_shingles(texts: DataFrame, width: int) -> DataFrame:
    """How many shingles of each text occur in no other: id, own."""
    def run(batches):
        for batch in batches:
            for row, _, part in slices(batch.column(1), fold_case=True, size=1 << 18):
                keys, at = shingles(part, width)
                doc = np.repeat(np.arange(row, row + part.n_docs), np.diff(at))
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(doc)), pa.array(keys.view(np.int64))],
                                                 ["id", "shingle"])

    once = (texts.select("id", "text").mapInArrow(run, "id long, shingle long").groupBy("shingle")
            .agg(F.min("id").alias("id"), F.count("*").alias("n")).where("n = 1"))
    return once.groupBy("id").agg(F.count("*").alias("own"))


def likely_rows(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """All rows whose id is among ``ids``, and a few others.

    Every task gets a bitmap of the ids' hashes, which has the same size for any number of ids, so that other rows
    are dropped where they are read."""
    word, bit = F.pmod(F.shiftright(F.xxhash64("id"), 6), F.lit(FILTER_WORDS)), F.pmod(F.xxhash64("id"), F.lit(64)).cast("int")
    bitmap = ids.groupBy(word.alias("word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("bits"))
    return rows.join(F.broadcast(bitmap), word == F.col("word")).where(F.getbit("bits", bit) == 1).select(rows.columns)


def link_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group near-duplicates: doc_id, n_shingles, component_id (the smallest linked doc_id), kept.

    Documents are linked when their shingle sets share at least ``percent`` of
    their union.  ``kept`` marks one document of each group, the one with the
    smallest id."""
    spark = docs.sparkSession
    work = new_work_dir(spark, "near-duplicates")
    describe(docs, width).write.parquet(f"{work}/described")
    described = spark.read.parquet(f"{work}/described")
    members = _candidate_groups(described, work)
    return link_members(docs, described, spark.read.parquet(f"{work}/sets"), members, width, percent, work)


def link_members(docs: DataFrame, described: DataFrame, sets: DataFrame, members: DataFrame, width: int, percent: int,
                 work: str) -> DataFrame:
    """Compare the members of candidate groups on their full sets, and return what ``link_documents`` does.

    ``described`` has each document's doc_id, n_shingles, digest and digest2, ``sets`` one id for each different set,
    and ``members`` the ids in each group: band, id, n_shingles.  Two sets that can be linked share a group at least."""
    spark = docs.sparkSession
    members = members.select(
        "*", F.col("id").alias("component"), *(F.lit(0).cast("long").alias(c) for c in ("own", "alone", "apart")),
        *(F.lit(None).cast("long").alias(c) for c in ("far", "buckets")))
    ids = members.select("id").distinct()
    # Kept by id, so that a round moves the texts of its pairs only.
    texts = (likely_rows(docs.select(F.col("doc_id").cast("long").alias("id"), "text"), ids).join(ids, "id")
             .repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "id").persist(StorageLevel.DISK_ONLY))
    links, place = None, F.struct("own", "id")
    for k in count():
        pivot = k == 1
        rank = F.row_number().over(Window.partitionBy("band").orderBy("own", "id"))
        leaders = members.withColumn("rank", rank).where(F.col("rank") <= LEADERS[min(k, len(LEADERS) - 1)]).select(
            "band", place.alias("place"), F.col("id").alias("leader"), F.col("n_shingles").alias("size"),
            F.col("component").alias("group"), F.col("alone").alias("alone2"), F.col("apart").alias("apart2"), F.col("far").alias("far2"),
            F.col("buckets").alias("buckets2"))
        pairs = members.join(leaders, "band").where(place > F.col("place"))
        if not pivot:
            pairs = (pairs.where("component <> group and alone + apart2 <= 0 and alone2 + apart <= 0")
                     .where(100 * F.least("size", "n_shingles") >= percent * F.greatest("size", "n_shingles"))
                     .where(F.coalesce(_least_difference() * (100 + percent) <= (100 - percent) * (F.col("size") + F.col("n_shingles")),
                                       F.lit(True))))
        (pairs.select("id", "leader", "n_shingles", "size").distinct().join(texts, "id")
         .join(texts.select(F.col("id").alias("leader"), F.col("text").alias("leader_text")), "leader")
         .select("id", "leader", "n_shingles", "size", shared_shingles("leader_text", "text", width).alias("s"))
         .select("id", "leader", "n_shingles", "size", "s.shared", "s.buckets").write.parquet(f"{work}/compared-{k}"))
        compared = spark.read.parquet(f"{work}/compared-{k}")
        found = (compared.where((100 + percent) * F.col("shared") >= percent * (F.col("size") + F.col("n_shingles")))
                 .select(F.col("leader").alias("a"), F.col("id").alias("b")))
        links = components(found if links is None else found.union(links))
        if pivot:
            differ = (F.col("size") + F.col("n_shingles") - 2 * F.col("shared")) * (100 + percent)
            members = members.drop("far", "buckets").join(leaders.select("band", "leader"), "band").join(
                compared.select("id", "leader", "size", "shared", "buckets"), ["id", "leader"], "left")
            members = members.withColumn("far", F.col("size") + F.col("n_shingles") - 2 * F.col("shared"))
            allowed = (100 - percent) * F.col("n_shingles")
            members = members.withColumn("alone", F.coalesce(2 * (100 + percent) * F.col("own") - differ - allowed, F.lit(0))
                                         ).withColumn("apart", F.coalesce(differ - allowed, F.lit(0))).drop("leader", "size", "shared")
        retired = leaders.groupBy("band").agg(F.max("place").alias("last"))
        _undecided(members.join(retired, "band").where(place > F.col("last")).drop("last", "component")
                   .join(links.withColumnRenamed("node", "id"), "id", "left")
                   .withColumn("component", F.coalesce("component", "id"))).write.parquet(f"{work}/left-{k}")
        members = spark.read.parquet(f"{work}/left-{k}")
        if members.isEmpty():
            break
        if k == 0:
            own = _own_shingles(texts.join(members.select("id").distinct(), "id"), width)
            (members.drop("own").join(own, "id", "left").withColumn("own", F.coalesce("own", F.lit(0).cast("long")))
             .write.parquet(f"{work}/open"))
            members = spark.read.parquet(f"{work}/open")
    texts.unpersist()
    sets = sets.select("n_shingles", "digest", "digest2", F.col("id").alias("node"))
    grouped = sets.join(links, "node", "left").select(
        "n_shingles", "digest", "digest2", F.coalesce("component", "node").alias("component_id"))
    return (described.join(grouped, ["n_shingles", "digest", "digest2"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near-duplicates, with all its columns."""
    dropped = link_documents(docs, width, percent).where(~F.col("kept")).select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
