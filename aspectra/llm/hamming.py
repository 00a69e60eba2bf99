"""Exact nearest neighbours of binary codes by incremental multi-index hashing.

A 64-bit code holds the signs of a vector's first 64 values.  All rows are dealt
into blocks.  In a block, codes are indexed by each of their segments.  A search
looks up segment values at growing distance from the query's.  Once all segments
are done up to radius r, every code within Hamming distance m (r + 1) - 1 has been
seen (m segments), so the search ends when the k-th verified distance is covered.

Equal distances are ordered by id.  Equal codes are searched for once, and only
the first k + 1 ids of a code can be among the k nearest, which keeps a very common
vector from filling a block.  Rows with a null id, a null vector or fewer than 64
values take no part."""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from aspectra.session import ship_package

BITS = 64
BLOCK_CODES = 1 << 15
BLOCK_QUERIES = 1 << 11


def sign_code(vector: Column) -> Column:
    """The signs of the first 64 values as the bits of a long; null for shorter vectors."""
    bits = [F.when(vector[i] > 0, F.lit(1 << i if i < 63 else -(1 << 63)).cast("long")).otherwise(F.lit(0).cast("long"))
            for i in range(BITS)]
    total = bits[0]
    for b in bits[1:]:
        total = total.bitwiseOR(b)
    return F.when(F.size(vector) >= BITS, total)


class SegmentIndex:
    """Codes of one block, grouped by the value of each segment."""

    def __init__(self, codes: np.ndarray, ids: np.ndarray) -> None:
        order = np.argsort(ids, kind="stable")
        self.codes, self.ids = codes[order].view(np.uint64), ids[order]
        self.m = max(4, round(BITS / max(8.0, math.log2(len(codes) + 1))))
        edges = [BITS * i // self.m for i in range(self.m + 1)]
        self.segments = []
        for lo, hi in zip(edges, edges[1:]):
            value = self._segment(self.codes, lo, hi)
            order = np.argsort(value, kind="stable")
            self.segments.append((lo, hi, order, np.searchsorted(value[order], np.arange((1 << (hi - lo)) + 1))))

    @staticmethod
    def _segment(codes: np.ndarray, lo: int, hi: int) -> np.ndarray:
        return ((codes >> np.uint64(lo)) & np.uint64((1 << (hi - lo)) - 1)).astype(np.int64)

    def search(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The k nearest of each query by distance and id: query number, id, distance."""
        queries = queries.view(np.uint64)
        lot = max(1, (1 << 23) // len(self.codes))
        found = [self._search(queries[i:i + lot], min(k, len(self.codes))) + (i << 40) for i in range(0, len(queries), lot)]
        best = np.concatenate(found)
        return best >> 40, self.ids[best & 0xFFFFFFFF], (best >> 32) & 0xFF

    def _search(self, queries: np.ndarray, k: int) -> np.ndarray:
        """Sorted numbers made of query (from bit 40), distance (from bit 32) and place in id order."""
        best, worst, open_ones = np.zeros(0, np.int64), np.full(len(queries), BITS), np.arange(len(queries))
        for radius in range(BITS + 1):
            for lo, hi, order, starts in self.segments:
                masks = np.array([sum(1 << b for b in c) for c in combinations(range(hi - lo), radius)], np.int64)
                value = (self._segment(queries[open_ones], lo, hi)[:, None] ^ masks).ravel()
                n = starts[value + 1] - starts[value]
                query = np.repeat(np.repeat(open_ones, len(masks)), n)
                place = order[np.arange(n.sum()) + np.repeat(starts[value] - (np.cumsum(n) - n), n)]
                distance = np.bitwise_count(queries[query] ^ self.codes[place]).astype(np.int64)
                near = distance <= worst[query]
                best = np.unique(np.concatenate([best, (query[near] << 40) | (distance[near] << 32) | place[near]]))
                query = best >> 40
                first = np.searchsorted(query, np.arange(len(queries)))
                best = best[np.arange(len(best)) - first[query] < k]
                last = np.searchsorted(best >> 40, np.arange(len(queries)), "right") - 1
                full = np.bincount(best >> 40, minlength=len(queries)) == k
                worst[full] = (best[last[full]] >> 32) & 0xFF
            # What is farther apart differs by more than the radius in every segment.
            open_ones = np.flatnonzero(~full | (worst > self.m * (radius + 1) - 1))
            if not len(open_ones):
                break
        return best


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, block_codes: int = BLOCK_CODES,
            block_queries: int = BLOCK_QUERIES) -> DataFrame:
    """The k rows of ``vectors`` nearest to each row of ``queries``, itself excluded: query_id, rank, id, distance.

    Both tables have the columns id and code.  Each block of queries meets each
    block of codes in a task of its own, whose memory the two sizes bound."""
    ship_package(vectors.sparkSession)
    first = F.row_number().over(Window.partitionBy("code").orderBy("id"))
    index = vectors.where("id is not null and code is not null").select("id", "code").withColumn("r", first).where(F.col("r") <= k + 1)
    asked = queries.where("id is not null and code is not null").select("id", "code")
    codes = asked.select("code").distinct()
    n_index, n_codes = -(-index.count() // block_codes) or 1, -(-codes.count() // block_queries) or 1

    def dealt(rows: DataFrame, own: str, n: int, other: str, copies: int) -> DataFrame:
        return rows.withColumn(own, F.pmod(F.xxhash64(*rows.columns), F.lit(n))).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(copies - 1).cast("long"))))

    def meet(left: pa.Table, right: pa.Table) -> pa.Table:
        code = right.column("code").to_numpy()
        if not len(left) or not len(code):
            return pa.table({n: pa.array([], pa.int64()) for n in ("code", "id", "distance")})
        query, found, distance = SegmentIndex(left.column("code").to_numpy(), left.column("id").to_numpy()).search(code, k + 1)
        return pa.table({"code": code[query], "id": found, "distance": distance})

    near = (dealt(index.select("id", "code"), "block", n_index, "lot", n_codes).groupBy("block", "lot")
            .cogroup(dealt(codes, "lot", n_codes, "block", n_index).select("code", "block", "lot").groupBy("block", "lot"))
            .applyInArrow(meet, "code long, id long, distance long"))
    by_code = F.row_number().over(Window.partitionBy("code").orderBy("distance", "id"))
    near = (near.withColumn("r", by_code).where(F.col("r") <= k + 1).groupBy("code")
            .agg(F.sort_array(F.collect_list(F.struct("distance", "id"))).alias("near")))
    others = F.slice(F.filter("near", lambda x: x["id"] != F.col("query_id")), 1, k)
    return (asked.select(F.col("id").alias("query_id"), "code").join(near, "code")
            .select("query_id", F.posexplode(others).alias("rank", "hit"))
            .select("query_id", (F.col("rank") + 1).alias("rank"), "hit.id", "hit.distance"))
