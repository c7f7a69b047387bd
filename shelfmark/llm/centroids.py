"""Exact centroid clustering of integer vectors with a vantage-point tree over the centroids.

Every round builds the tree anew and broadcasts it; it holds one node per centroid, so its size
depends on the number of clusters alone.  Each vector searches it best first: of all subtrees still
open, the one whose centroids may lie nearest comes next, and the search ends when that bound lies
beyond the best distance found.  A bound that equals it is still followed, so ties are seen and go to
the smaller number.  Distances are exact integers.  The vectors of a batch take their steps together.

The sums of a round are formed per task; the driver gets one number per cluster and component.

Defined results: vectors that are null, of another length, or hold null or non-finite components
take no part, nor do those with a component beyond ``LARGEST``, whose squared distances would not fit
in 64 bits; with fewer vectors than clusters each starts a cluster; repeated rows count each.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.session import materialize, ship_package

#: Largest size of an integer component.
LARGEST = 2**27


class VantageTree:
    """Numbered centroids, each the vantage point of one node."""

    def __init__(self, centroids: np.ndarray) -> None:
        self.points = centroids.astype(np.int64)
        count = len(centroids)
        #: Per side (near, far): the child of each node, and how near and far its centroids lie from the node's.
        self.child = np.full((2, count), -1)
        self.low, self.high = np.zeros((2, count)), np.zeros((2, count))
        self.root = self._grow(np.arange(count))

    def _grow(self, members: np.ndarray) -> int:
        node, rest = int(members[0]), members[1:]
        far = np.sqrt(((self.points[rest] - self.points[node]) ** 2).sum(axis=1))
        order = np.argsort(far, kind="stable")
        for side, part in enumerate(np.array_split(order, 2)):
            if part.size:
                self.low[side, node], self.high[side, node] = far[part].min(), far[part].max()
                self.child[side, node] = self._grow(rest[part])
        return node

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest centroid of each vector and its squared distance."""
        bounds = np.full((len(vectors), len(self.points)), np.inf)
        bounds[:, self.root] = 0
        best = np.full(len(vectors), np.iinfo(np.int64).max)
        number = np.full(len(vectors), len(self.points))
        active = np.arange(len(vectors))
        while active.size:
            node = bounds[active].argmin(axis=1)
            bound = bounds[active, node]
            going = bound <= np.sqrt(best[active])
            active, node, bound = active[going], node[going], bound[going]
            bounds[active, node] = np.inf
            squared = ((vectors[active] - self.points[node]) ** 2).sum(axis=1)
            better = (squared < best[active]) | (squared == best[active]) & (node < number[active])
            best[active[better]], number[active[better]] = squared[better], node[better]
            away = np.sqrt(squared)
            for child, low, high in zip(self.child, self.low, self.high, strict=True):
                # The slack is far above the rounding of the roots, so no tie is lost to it.
                gap = np.maximum(low[node] - away, away - high[node]) - 1e-9 * (away + high[node])
                has = child[node] >= 0
                bounds[active[has], child[node[has]]] = np.maximum(bound, gap)[has]
        return number, best


def whole_components(vector: Column, scale: int) -> Column:
    """Each component times ``scale``, rounded down; null for vectors that take no part."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) * scale < LARGEST))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Centroids after one round: the rounded-down mean of each one's vectors; empty ones stay."""
    shared = vectors.sparkSession.sparkContext.broadcast(VantageTree(centroids))

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, members = np.zeros(centroids.shape, np.int64), np.zeros(len(centroids), np.int64)
        for batch in batches:
            rows = _matrix(batch.column("components"))
            number, _ = shared.value.nearest(rows)
            np.add.at(sums, number, rows)
            members += np.bincount(number, minlength=len(members))
        held = np.flatnonzero(members)
        width = centroids.shape[1]
        yield pa.RecordBatch.from_pydict({
            "cluster": np.repeat(held, width), "component": np.tile(np.arange(width), len(held)),
            "total": sums[held].ravel(), "members": np.repeat(members[held], width)})

    parts = vectors.select("components").mapInArrow(tally, "cluster long, component long, total long, members long")
    moved = centroids.copy()
    exact = [F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ("total", "members")]
    for row in parts.groupBy("cluster", "component").agg(*exact).collect():  # clusters x components
        moved[row["cluster"], row["component"]] = int(row["total"]) // int(row["members"])
    shared.unpersist()
    return moved


def cluster(vectors: DataFrame, width: int, clusters: int, rounds: int, first: Callable[[Column], Column], scale: int = 256) -> DataFrame:
    """Cluster the vectors of ``width`` components in ``vectors`` (``vec_id``, ``embedding``).

    The ``clusters`` vectors with the smallest ``first(vec_id)`` are the first centroids.  Rows:
    ``vec_id``, ``cluster``, ``distance`` (squared), ``cluster_inertia``, ``inertia`` and
    ``centroid_sha256`` (of the final centroid's components, joined by commas).
    """
    spark = vectors.sparkSession
    ship_package(spark)
    sized = F.when(F.size("embedding") == width, F.col("embedding"))
    kept = materialize(vectors.select("vec_id", whole_components(sized, scale).alias("components")).where("components IS NOT NULL"), "vectors")
    start = kept.orderBy(first(F.col("vec_id")), "components").limit(clusters).select("components").collect()
    centroids = np.array([r["components"] for r in start], np.int64).reshape(-1, width)
    for _ in range(rounds if start else 0):
        centroids = _moved(kept, centroids)
    shared = spark.sparkContext.broadcast(VantageTree(centroids) if start else None)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number, squared = shared.value.nearest(_matrix(batch.column("components")))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(number.astype(np.int32)), pa.array(squared)], ["vec_id", "cluster", "distance"])

    kind = vectors.schema["vec_id"].dataType.simpleString()
    assigned = materialize(kept.mapInArrow(assign, f"vec_id {kind}, cluster int, distance long"), "assigned")
    inertia = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).collect()  # a row per cluster
    total = sum(r["cluster_inertia"] for r in inertia)
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    facts = spark.createDataFrame([(*r, total, digest[r["cluster"]]) for r in inertia], "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(facts), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
