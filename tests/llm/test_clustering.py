"""Clusters against a plain search of all centroids, in whole numbers."""

import hashlib
import math
import random

import numpy as np
import pytest

from tessera.llm.clustering import CentroidTree, cluster_vectors

SCHEMA = "vec_id long, embedding array<float>, cluster int"


@pytest.mark.parametrize("count", [1, 4, 5, 9, 300])
def test_tree_finds_the_nearest_and_smallest_number(count):
    rng = np.random.default_rng(count)
    centroids = rng.integers(-4, 5, (count, 3))  # a small grid has many ties and equal centroids
    vectors = np.concatenate([rng.integers(-9, 10, (2000, 3)), rng.integers(-2 ** 20, 2 ** 20, (50, 3))])
    squared = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    which, distance = CentroidTree(centroids).nearest(vectors)
    assert (which == squared.argmin(axis=1)).all() and (distance == squared.min(axis=1)).all()


def plain_clusters(rows, dimensions, clusters, rounds):
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v, _ in rows
            if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)]
    start = sorted(kept, key=lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in start[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))
    for _ in range(rounds):
        mine = [nearest(v)[1] for _, v in kept]
        for n in range(len(centroids)):
            own = [v for (_, v), m in zip(kept, mine) if m == n]
            if own:
                centroids[n] = [sum(x) // len(own) for x in zip(*own)]
    return sorted((i, nearest(v)[1], nearest(v)[0]) for i, v in kept), centroids


def test_matches_plain_clustering(spark):
    rng = random.Random(7)
    number = lambda: float(np.float32(rng.choice([0, 0.25, -0.5, rng.gauss(0, 1)])))
    rows = [(i, [number() for _ in range(5)], 0) for i in range(400)]
    rows += [rows[3], rows[3]] + [(i, rows[9][1], 0) for i in range(500, 560)]
    rows += [(600, None, 0), (601, [], 0), (602, [1.0] * 4, 0), (603, [1.0, None, 1.0, 1.0, 1.0], 0),
             (604, [math.nan] * 5, 0), (605, [1.0, 1.0, 1.0, 1.0, -math.inf], 0)]
    got, centroids = cluster_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3), clusters=11, rounds=4, dimensions=5)
    want, last = plain_clusters(rows, 5, 11, 4)
    assert sorted(map(tuple, got.collect())) == want
    assert centroids.tolist() == last


def test_few_vectors_and_none(spark):
    rows = [(1, [0.5], 0), (2, [-0.5], 0)]
    got, centroids = cluster_vectors(spark.createDataFrame(rows, SCHEMA), dimensions=1)
    assert len(centroids) == 2 and {r.distance for r in got.collect()} == {0}
    assert cluster_vectors(spark.createDataFrame([], SCHEMA))[0].count() == 0


def test_too_large_components_raise(spark):
    with pytest.raises(Exception, match="too large for exact distances"):
        cluster_vectors(spark.createDataFrame([(1, [1e30], 0)], SCHEMA), dimensions=1)
