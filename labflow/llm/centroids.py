"""Exact k-means with a vector approximation file.

Every dimension is cut into 256 cells of about equal population, and a vector
is filed as its cells, a byte a dimension. Lookup tables give the least and the
greatest distance that a cell allows from each centroid; their sums over all
dimensions bound a vector's distances. Where one centroid's interval lies below
all others, the cells alone decide. Full vectors are fetched only where
intervals overlap, or where a vector changes its cluster.

Distances are compared less the vector's squared distance from the middle of
all centroids. Every centroid has that part, and without it intervals are
several times narrower.

Clusters are kept as sums of their vectors, which change only by the vectors
that move. What the session's own process holds is one vector of sums for each
centroid.
"""

from __future__ import annotations

from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from labflow.llm.tables import map_batches, read_table
from labflow.session import materialize

_CELLS = 256
_LIMIT = 2 ** 27  # components below this keep squared distances within 64 bits
_BLOCK = 4096  # vectors compared at once


def _vectors(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _bytes_of(column: pa.Array, size: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, size)


def _file_cells(edges: np.ndarray, batches):
    """Each vector's cells, a byte a dimension."""
    for batch in batches:
        row, vectors = batch.columns
        points = _vectors(vectors, edges.shape[1])
        cells = np.stack([np.searchsorted(bounds, column, side="right") for bounds, column
                          in zip(edges[1:-1].T, points.T)], axis=1).astype(np.uint8)
        yield pa.RecordBatch.from_arrays(
            [row, pa.array([cell.tobytes() for cell in cells], pa.binary())], ["row", "cells"])


def interval_tables(edges: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What a cell adds at least, and at most, to the distance from each centroid.

    Both have the shape (dimensions, cells, centroids). ``edges`` holds the
    bounds of each dimension's cells (a column each), outer ones included. With
    x and c taken from the middle of all centroids, (x - c)^2 - x^2 is linear in
    x, so its extremes lie at a cell's bounds.
    """
    middle = centroids.mean(axis=0).astype(np.int64)
    from_middle = (centroids - middle).T[:, None]
    ends = from_middle ** 2 - 2 * (edges - middle).T[:, :, None] * from_middle
    return np.minimum(ends[:, :-1], ends[:, 1:]), np.maximum(ends[:, :-1], ends[:, 1:])


def _judge(tables, batches):
    """The centroids that may be nearest by the cells alone, as a list of numbers."""
    least, most = tables
    places = np.arange(len(least))
    for batch in batches:
        cells = _bytes_of(batch.column("cells"), len(least))
        options = []
        for start in range(0, len(cells), _BLOCK):
            block = cells[start:start + _BLOCK]
            low = least[places, block].sum(axis=1)
            open_ = low <= most[places, block].sum(axis=1).min(axis=1)[:, None]
            options += [np.flatnonzero(row).tolist() for row in open_]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(options, pa.list_(pa.int32()))],
            [*batch.schema.names, "options"])


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.stack([((points - centroid) ** 2).sum(axis=1) for centroid in centroids], axis=1)


def _measure(centroids: np.ndarray, batches):
    """The nearest of each vector's options, with its exact squared distance."""
    for batch in batches:
        row, cells, cluster, options, vectors = batch.columns
        nearest, distances = [], []
        points = _vectors(vectors, centroids.shape[1])
        possible = np.zeros((len(points), len(centroids)), bool)
        lengths = options.value_lengths().to_numpy()
        possible[np.repeat(np.arange(len(points)), lengths), options.flatten().to_numpy()] = True
        for start in range(0, len(points), _BLOCK):
            block = slice(start, start + _BLOCK)
            far = np.where(possible[block], _distances(points[block], centroids),
                           np.iinfo(np.int64).max)
            nearest.append(far.argmin(axis=1))  # the first of equals
            distances.append(far.min(axis=1))
        joined = [np.concatenate(x) if x else np.zeros(0, np.int64) for x in (nearest, distances)]
        yield pa.RecordBatch.from_arrays(
            [row, cells, cluster, pa.array(joined[0], pa.int32()),
             pa.array(joined[1], pa.int64()), vectors],
            ["row", "cells", "cluster", "nearest", "distance", "vector"])


def _moved_sums(size: int, batches):
    """Sums of the vectors that enter a cluster less those that leave it, by task."""
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        old, new, vectors = batch.columns
        points = _vectors(vectors, size)
        for sign, clusters in ((-1, old.to_numpy()), (1, new.to_numpy())):
            for cluster in np.unique(clusters[clusters >= 0]).tolist():
                rows = points[clusters == cluster]
                change = np.append(rows.sum(axis=0), len(rows)) * sign
                totals[cluster] = totals.get(cluster, 0) + change
    for cluster, change in totals.items():
        yield pa.RecordBatch.from_arrays(
            [pa.array([cluster] * (size + 1), pa.int32()), pa.array(range(size + 1), pa.int32()),
             pa.array(change, pa.int64())], ["cluster", "place", "total"])


def _start_hash(seed: int):
    return F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)


def cluster_vectors(rows: DataFrame, k: int = 8, rounds: int = 10, seed: int = 3,
                    size: int = 64, scale: int = 1024, key: str = "vec_id",
                    vector: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """The cluster and squared ``distance`` of every vector, and the final centroids.

    Components x count as floor(scale * x). The first centroids are the ``k``
    vectors whose keys have the smallest SHA-256 (of ``seed:key``). A round
    assigns each vector to its nearest centroid (ties: the first) and then moves
    each centroid that has vectors to the floor of their mean; after all rounds
    vectors are assigned once more. With fewer than ``k`` vectors, each starts one.

    Vectors that are null, have other than ``size`` components, or hold null,
    non-finite or huge ones (from 2^27 when scaled: their squared distances need
    not fit 64 bits) take no part, nor do rows with a null key. Rows that repeat
    a key are kept. Other columns are not read; no usable vector gives no rows.
    """
    points = rows.select(F.col(key).alias("id"), F.col(vector).alias("raw")).where(
        F.col("id").isNotNull() & (F.size("raw") == size)).where(F.forall("raw", lambda x: (
            x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) * scale < _LIMIT - 1))))
    points = materialize(points.select(
        F.monotonically_increasing_id().alias("row"), "id",
        F.transform(F.col("raw").cast("array<double>"), lambda x: F.floor(x * scale)).alias(
            "vector")), "vectors")
    first = points.orderBy(_start_hash(seed), "vector").limit(k).select("vector").collect()
    if not first:
        return points.select(F.col("id").alias(key), F.lit(0).alias("cluster"),
                             F.lit(0).cast("bigint").alias("distance")), np.zeros((0, size))
    centroids = np.array([r.vector for r in first], np.int64)

    inner = [i / _CELLS for i in range(1, _CELLS)]
    bounds = points.select(*[F.struct(
        F.min(x).alias("low"), F.percentile_approx(x, inner, 1000).alias("inner"),
        F.max(x).alias("high")).alias(f"d{i}") for i in range(size)
        for x in [F.get("vector", F.lit(i))]]).first()
    edges = np.array([[b.low, *b.inner, b.high] for b in bounds], np.int64).T

    vectors = points.select("row", "vector")
    filed = map_batches(vectors, partial(_file_cells, edges), "row bigint, cells binary")
    state = filed.withColumn("cluster", F.lit(-1))
    sums = np.zeros((len(centroids), size + 1), np.int64)
    for _ in range(rounds):
        judged = materialize(_judged(state, edges, centroids), "judged-vectors")
        settled = (F.size("options") == 1) & (F.get("options", F.lit(0)) == F.col("cluster"))
        measured = materialize(_measured(judged.where(~settled), vectors, centroids).withColumn(
            "vector", F.when(F.col("nearest") != F.col("cluster"), F.col("vector"))),
            "measured-vectors")
        moved = measured.where("vector is not null").select("cluster", "nearest", "vector")
        changes = map_batches(moved, partial(_moved_sums, size),
                              "cluster int, place int, total bigint")
        for change in changes.groupBy("cluster", "place").agg(F.sum("total")).collect():
            sums[change[0], change[1]] += change[2]
        counts = sums[:, size:]
        means = np.where(counts > 0, sums[:, :size] // np.maximum(counts, 1), centroids)
        state = judged.where(settled).select("row", "cells", "cluster").unionByName(
            measured.select("row", "cells", F.col("nearest").alias("cluster")))
        if (means == centroids).all():
            break  # every further round would repeat this one
        centroids = means
    last = _measured(_judged(state, edges, centroids), points.select("row", "vector"), centroids)
    return last.select("row", "nearest", "distance").join(points.select("row", "id"), "row").select(
        F.col("id").alias(key), F.col("nearest").alias("cluster"), "distance"), centroids


def _judged(state: DataFrame, edges: np.ndarray, centroids: np.ndarray) -> DataFrame:
    return map_batches(state, partial(_judge, interval_tables(edges, centroids)),
                       "row bigint, cells binary, cluster int, options array<int>")


def _measured(judged: DataFrame, vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    fetched = judged.join(vectors, "row").select("row", "cells", "cluster", "options", "vector")
    return map_batches(fetched, partial(_measure, centroids),
                       "row bigint, cells binary, cluster int, nearest int, distance bigint, "
                       "vector array<bigint>")


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The embeddings in eight clusters, with each cluster's and the total inertia."""
    found, centroids = cluster_vectors(read_table(spark, folder, "embeddings"))
    found = materialize(found, "clusters")
    digests = [(i, sha256(",".join(map(str, c)).encode()).hexdigest())
               for i, c in enumerate(centroids.tolist())]
    # One row for each centroid, so this side is always small.
    inertia = found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias(
        "part"))
    total = {r.cluster: int(r.part) for r in inertia.collect()}
    clusters = spark.createDataFrame(
        [(i, total.get(i, 0), sum(total.values()), digest) for i, digest in digests],
        "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return found.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
