"""Nearest neighbours by collision-counting hashing.

Vectors are scaled to length 1 and projected on ``PROJECTIONS`` random directions; each
projection is one sorted array.  A query opens a window around its own value in every array, and
a vector that lies in the window collides with it.  Windows widen step by step (virtual
rehashing: no second index), and only what each step adds is counted.  Vectors that collide in at
least ``THRESHOLD`` of the projections are verified by their exact cosine.  The query ends when a vector as
near as the last of its best ones would have been found with the probability ``FOUND``: how far a
window must reach for that follows from the normal distribution of projected distances, so the rule
is the same for tables of any size.

The table is cut into blocks of rows and the queries into blocks too; every pair of blocks is one
task of bounded size, so nothing is broadcast, and each query keeps its best from every block.

Defined results: vectors that are null, empty, all zero or hold null or non-finite components
take no part; only vectors of the query's length are its candidates; equal scores go to the
smaller id; a query with fewer candidates than asked for gets them all.  Of rows that repeat an id the
one with the smallest vector counts.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.session import ship_package

PROJECTIONS, THRESHOLD = 64, 0.85
#: The first window's half width for vectors of length 1, and the factor of each step.
FIRST, STEP = 0.5, 1.6
#: With this probability a vector as near as the last neighbour is found before a query ends.
FOUND = 0.98
#: Rows and queries in a block.
ROWS, QUERIES = 20_000, 5_000


def reach(found: float = FOUND, projections: int = PROJECTIONS, threshold: float = THRESHOLD) -> float:
    """Half width, as a multiple of a vector's distance, at which it collides often enough with probability ``found``."""
    need, width = math.ceil(threshold * projections), 1.0
    while True:
        p = math.erf(width / math.sqrt(2))  # a projected distance is normal, with the distance as its deviation
        if sum(math.comb(projections, i) * p**i * (1 - p) ** (projections - i) for i in range(need, projections + 1)) >= found:
            return width
        width += 0.01


REACH = reach()


class CollisionIndex:
    """Sorted projections of a block of vectors (rows of finite, non-zero numbers)."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, seed: int = 5) -> None:
        self.ids, self.vectors = ids, vectors.astype(np.float64)
        self.norms = np.sqrt((self.vectors**2).sum(axis=1))
        self.lines = np.random.default_rng(seed).standard_normal((vectors.shape[1], PROJECTIONS))
        values = (self.vectors / self.norms[:, None]) @ self.lines
        self.order = np.argsort(values, axis=0, kind="stable").T.copy()
        self.sorted = np.take_along_axis(values, self.order.T, axis=0).T.copy()

    def search(self, query: np.ndarray, k: int, own: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Ids and cosines of the ``k`` nearest found, nearest first; never the row with the id ``own``."""
        n, query = len(self.ids), query.astype(np.float64)
        length = math.sqrt((query**2).sum())
        centre = (query / length) @ self.lines
        need, hits, width = math.ceil(THRESHOLD * PROJECTIONS), np.zeros(n, np.int64), FIRST
        low = high = [int(np.searchsorted(s, c)) for s, c in zip(self.sorted, centre, strict=True)]
        score = np.full(n, -np.inf)  # of the verified vectors
        verified = self.ids == own if own is not None else np.zeros(n, bool)
        while True:
            ends = [np.searchsorted(s, (c - width, c + width)) for s, c in zip(self.sorted, centre, strict=True)]
            wider_low, wider_high = [min(int(a), l) for (a, _), l in zip(ends, low, strict=True)], [max(int(b), h) for (_, b), h in zip(ends, high, strict=True)]
            fresh = [o[a:b] for o, l, h, wl, wh in zip(self.order, low, high, wider_low, wider_high, strict=True) for a, b in ((wl, l), (h, wh))]
            hits += np.bincount(np.concatenate(fresh), minlength=n)
            low, high = wider_low, wider_high
            near = np.flatnonzero((hits >= need) & ~verified)
            score[near] = (self.vectors[near] * query).sum(axis=1) / (self.norms[near] * length)
            verified[near] = True
            if verified.all():
                break
            last = np.partition(score, n - k)[n - k] if n >= k else -np.inf
            # Rounding can leave a copy of the query at a tiny distance; the first window reaches that far.
            far = REACH * math.sqrt(max(0.0, 2 - 2 * last)) if last > -np.inf else math.inf
            if width >= far:
                break
            width = min(width * STEP, far)
        found = np.flatnonzero(score > -np.inf)
        best = found[np.lexsort((self.ids[found], -score[found]))[:k]]
        return self.ids[best], score[best]


def _block(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors, one row per id, scaled by powers of two (which leaves cosines as they are)."""
    ids, vectors = table["vec_id"].to_numpy(), np.stack(table["v"].to_numpy())
    if np.unique(ids).size < ids.size:
        order = np.lexsort((*vectors.T[::-1], ids))
        order = order[np.concatenate(([True], np.diff(ids[order]) != 0))]
        ids, vectors = ids[order], vectors[order]
    return ids, np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1))[1][:, None])


def usable(vector: Column) -> Column:
    """Has the vector a direction?"""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the ``k`` nearest ``vectors`` of every query.

    Both tables hold ``vec_id`` and ``embedding``; a query is never its own neighbour.
    """
    ship_package(vectors.sparkSession)
    known = lambda df: df.select("vec_id", F.col("embedding").cast("array<double>").alias("v")).where(F.col("vec_id").isNotNull() & usable(F.col("v")))
    rows, asked = known(vectors), known(queries)
    row_blocks = max(1, math.ceil(vectors.count() / ROWS))
    query_blocks = max(1, math.ceil(queries.count() / QUERIES))
    block = lambda of, n: F.pmod(F.xxhash64(of), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = rows.select("vec_id", "v", F.size("v").alias("width"), block("vec_id", row_blocks).alias("r"), every(query_blocks).alias("q"))
    right = asked.select("vec_id", "v", F.size("v").alias("width"), block("vec_id", query_blocks).alias("q"), every(row_blocks).alias("r"))

    def search(rows: pa.Table, asked: pa.Table) -> pa.Table:
        out: list[list] = [[], [], []]
        if rows.num_rows and asked.num_rows:
            index = CollisionIndex(*_block(rows))
            for own, query in zip(*_block(asked), strict=True):
                ids, scores = index.search(query, k, own)
                out[0] += [int(own)] * len(ids)
                out[1] += ids.tolist()
                out[2] += scores.tolist()
        return pa.table({"query_id": pa.array(out[0], pa.int64()), "vec_id": pa.array(out[1], pa.int64()), "score": pa.array(out[2], pa.float64())})

    keys = ["width", "r", "q"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
