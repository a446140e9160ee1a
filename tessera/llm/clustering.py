"""Cluster vectors around k centroids, with a vantage-point tree over the centroids.

Components are turned into integers, so that distances, ties and centroids are exact and do not
depend on how rows are dealt to machines. In each round the driver builds a tree over the few
centroids and broadcasts it. Every vector then searches the tree best first: it opens the node
with the least possible distance and stops when no open node can hold a centroid as near as the
best one found. Nodes that could just tie stay open, so the smallest centroid number wins ties.
A task sums up its vectors for each centroid before anything is shuffled.

Nulls and odd rows: vectors that are null, have another number of components, or hold a null,
NaN or infinite component are left out. Repeated rows each count and each get a row. With fewer
vectors than wanted centroids, there are as many centroids as vectors. Components too large for
exact 64-bit distances raise an error. Extra columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import read, written

CLUSTERS = 8
ROUNDS = 10
DIMENSIONS = 64
SCALE = 1024
LEAF_SIZE = 4
SLICE_CELLS = 4_000_000
ROUNDING = 1e-12


@dataclass
class Node:
    """A vantage centroid with two children, or a leaf's centroids in ``members``.

    ``near`` and ``far`` are a child's number and its least and largest distance from the vantage.
    """

    members: np.ndarray
    near: tuple[int, float, float] | None = None
    far: tuple[int, float, float] | None = None


@dataclass
class CentroidTree:
    """A vantage-point tree over the rows of ``centroids``, whole numbers."""

    centroids: np.ndarray
    nodes: list[Node] = field(default_factory=list)

    def __post_init__(self):
        self._grow(np.arange(len(self.centroids)))

    def _grow(self, members: np.ndarray) -> int:
        number = len(self.nodes)
        self.nodes.append(Node(members))
        if len(members) > LEAF_SIZE:
            vantage, rest = members[:1], members[1:]
            apart = np.sqrt(_squared(self.centroids[rest], self.centroids[vantage[0]]).astype(float))
            order = np.argsort(apart, kind="stable")
            half = len(rest) // 2
            node = self.nodes[number]
            node.members = vantage
            node.near, node.far = (
                (self._grow(np.sort(rest[side])), float(apart[side[0]]), float(apart[side[-1]])) for side in (order[:half], order[half:]))
        return number

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroid of every vector and its squared distance; ties go to the smaller number."""
        step = max(1, SLICE_CELLS // max(vectors.shape[1], len(self.nodes)))
        parts = [self._search(vectors[i:i + step]) for i in range(0, len(vectors), step)]
        return tuple(np.concatenate(x) for x in zip(*parts)) if parts else (np.zeros(0, np.int64), np.zeros(0, np.int64))

    def _search(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Best-first search of all vectors side by side; ``least`` holds each one's open nodes."""
        best = np.full(len(vectors), np.iinfo(np.int64).max)
        which = np.full(len(vectors), len(self.centroids))
        least = np.full((len(vectors), len(self.nodes)), np.inf)
        least[:, 0] = 0
        active = np.arange(len(vectors))
        while len(active):
            chosen = least[active].argmin(axis=1)
            bound = least[active, chosen]
            hopeful = (bound <= np.sqrt(best[active].astype(float))) & np.isfinite(bound)
            active, chosen, bound = active[hopeful], chosen[hopeful], bound[hopeful]
            for number in np.unique(chosen):
                here = chosen == number
                rows, node = active[here], self.nodes[number]
                least[rows, number] = np.inf
                for member in node.members:
                    squared = _squared(vectors[rows], self.centroids[member])
                    better = (squared < best[rows]) | ((squared == best[rows]) & (member < which[rows]))
                    best[rows[better]], which[rows[better]] = squared[better], member
                if node.near:
                    away = np.sqrt(squared.astype(float))
                    for child, low, high in (node.near, node.far):
                        gap = np.maximum(low - away, away - high) - ROUNDING * (away + high)
                        least[rows, child] = np.maximum(gap, bound[here])
        return which, best


def _squared(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    apart = vectors - point
    return np.einsum("ij,ij->i", apart, apart)


def integer_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                    dimensions: int = DIMENSIONS, scale: int = SCALE) -> DataFrame:
    """``vec_id`` and ``point``, the floor of every component times ``scale``, of all whole vectors."""
    largest = int((2 ** 62 / dimensions) ** 0.5 / 2)
    usable = (F.size("v") == dimensions) & ~F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = lambda x: F.when(F.abs(x * scale) < largest, F.floor(x * scale)).otherwise(
        F.raise_error(F.lit(f"a component is beyond {largest // scale}, too large for exact distances")).cast("bigint"))
    vectors = rows.select(F.col(id_col).alias("vec_id"), F.col(vector_col).cast("array<double>").alias("v")).where(usable)
    return vectors.select("vec_id", F.transform("v", whole).alias("point"))


def _points(batch: pa.RecordBatch, column: str) -> np.ndarray:
    return batch.column(column).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def first_centroids(vectors: DataFrame, clusters: int = CLUSTERS, seed: int = 3) -> np.ndarray:
    """The vectors whose id has the smallest hash; ``clusters`` rows reach the driver."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = vectors.orderBy(order.asc_nulls_last(), "point").limit(clusters).collect()
    return np.array([r.point for r in rows], np.int64)


def move_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid replaced by the floored mean of its vectors; empty ones stay."""
    tree = vectors.sparkSession.sparkContext.broadcast(CentroidTree(centroids))

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros(len(centroids), np.int64), np.zeros_like(centroids)
        for batch in batches:
            points = _points(batch, "point")
            which, _ = tree.value.nearest(points)
            count += np.bincount(which, minlength=len(count))
            np.add.at(total, which, points)
        used = np.flatnonzero(count)
        yield pa.RecordBatch.from_pydict({"cluster": used, "n": count[used], "total": list(total[used])},
                                         pa.schema([("cluster", pa.int64()), ("n", pa.int64()), ("total", pa.list_(pa.int64()))]))

    sums = vectors.select("point").mapInArrow(summed, "cluster bigint, n bigint, total array<bigint>").groupBy("cluster").agg(
        F.sum("n").alias("n"), F.array(*[F.sum(F.col("total")[i].cast("decimal(38,0)")) for i in range(centroids.shape[1])]).alias("total"))
    moved = centroids.copy()
    for row in sums.collect():  # one row for each centroid
        moved[row.cluster] = [int(x) // row.n for x in row.total]
    tree.destroy()
    return moved


def assign(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``vec_id, cluster, distance``: every vector's nearest centroid and squared distance."""
    tree = vectors.sparkSession.sparkContext.broadcast(CentroidTree(centroids))

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            which, squared = tree.value.nearest(_points(batch, "point"))
            yield pa.record_batch([batch.column("vec_id"), pa.array(which.astype(np.int32)), pa.array(squared)], ["vec_id", "cluster", "distance"])

    kind = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.mapInArrow(assigned, f"vec_id {kind}, cluster int, distance bigint")


def cluster_vectors(rows: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = 3, id_col: str = "vec_id",
                    vector_col: str = "embedding", dimensions: int = DIMENSIONS, scale: int = SCALE) -> tuple[DataFrame, np.ndarray]:
    """``vec_id, cluster, distance`` after ``rounds`` moves of the centroids, and the centroids."""
    vectors = written(integer_vectors(rows, id_col, vector_col, dimensions, scale), "vectors")
    centroids = first_centroids(vectors, clusters, seed)
    if not len(centroids):
        return vectors.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("bigint").alias("distance")), centroids
    for _ in range(rounds):
        centroids = move_centroids(vectors, centroids)
    return written(assign(vectors, centroids), "clusters"), centroids


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every embedding, how tight clusters are, and a digest of each centroid."""
    assigned, centroids = cluster_vectors(read(spark, tables_dir, "embeddings"))
    digests = [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids.tolist())]
    named = spark.createDataFrame(digests, "cluster int, centroid_sha256 string")
    inertia = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    whole = assigned.agg(F.sum("distance").alias("inertia"))
    by_cluster = inertia.join(named, "cluster").crossJoin(whole)  # one row for each centroid, and one in all
    return assigned.join(F.broadcast(by_cluster), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
