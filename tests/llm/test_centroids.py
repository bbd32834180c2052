"""Exact clustering against plain k-means on whole numbers."""

import math
from hashlib import sha256

import numpy as np

from labflow.llm.centroids import cluster_vectors, interval_tables

SCHEMA = "vec_id bigint, embedding array<float>"


def plain(rows, k, rounds, size):
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows
            if i is not None and v is not None and len(v) == size
            and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda r: (sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))
    points = np.array([v for _, v in kept], np.int64)
    centroids = points[:k]

    def distances():
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    for _ in range(rounds):
        nearest = distances().argmin(axis=1)
        centroids = np.array([
            points[nearest == c].sum(axis=0) // (nearest == c).sum() if (nearest == c).any()
            else centroids[c] for c in range(len(centroids))])
    far = distances()
    return sorted(zip([i for i, _ in kept], far.argmin(axis=1).tolist(),
                      far.min(axis=1).tolist())), centroids.tolist()


def test_same_as_plain_k_means(spark):
    random = np.random.default_rng(5)
    vectors = np.float32(random.normal(size=(600, 5)) + random.integers(-3, 3, (600, 1)))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(1000 + i, rows[0][1]) for i in range(300)]  # one very common vector
    rows += [(7, rows[7][1]), (7, rows[8][1])]  # repeated keys
    rows += [(2000, None), (2001, [1.0]), (2002, [0.0, float("nan"), 0.0, 0.0, 0.0]),
             (2003, [None] * 5), (2004, [float("inf")] * 5), (None, [0.0] * 5)]
    df = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as row", "'x' as cluster")
    found, centroids = cluster_vectors(df, k=4, rounds=6, size=5)
    expected, means = plain(rows, 4, 6, 5)
    assert sorted(map(tuple, found.collect())) == expected
    assert centroids.tolist() == means


def test_small_tables(spark):
    empty, centroids = cluster_vectors(spark.createDataFrame([], SCHEMA), size=2)
    assert empty.columns == ["vec_id", "cluster", "distance"] and empty.count() == 0
    assert len(centroids) == 0
    # Fewer vectors than clusters, all alike: the first centroid takes them.
    rows = [(1, [0.5, 1.0]), (2, [0.5, 1.0]), (3, [1e9, 1.0])]
    found, _ = cluster_vectors(spark.createDataFrame(rows, SCHEMA), size=2)
    assert sorted(map(tuple, found.collect())) == [(1, 0, 0), (2, 0, 0)]


def test_intervals_hold_the_distances():
    random = np.random.default_rng(1)
    points = random.integers(-50, 50, (200, 3))
    centroids = random.integers(-50, 50, (4, 3))
    edges = np.stack([points.min(axis=0), np.median(points, axis=0).astype(int),
                      points.max(axis=0)])
    least, most = interval_tables(edges, centroids)
    cells = (points >= edges[1]).astype(int)
    low, high = (table[np.arange(3), cells].sum(axis=1) for table in (least, most))
    middle = centroids.mean(axis=0).astype(np.int64)
    exact = ((points[:, None] - centroids) ** 2).sum(axis=2) - (
        (points - middle) ** 2).sum(axis=1)[:, None]
    assert (low <= exact).all() and (exact <= high).all()
