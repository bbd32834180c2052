"""Exact top-k search by inner product, with a KD-tree in every shard.

Vectors are dealt to shards, and each shard stores one KD-tree: median splits
of the widest dimension, with a tight bounding box at every node. A query walks
a tree best first: a box's corner values bound the score of all vectors in it,
so boxes that cannot beat the query's k-th best score so far are never opened.
Queries first visit one shard each; the k-th score found there is propagated
to the search of all other shards.
"""

from __future__ import annotations

import pickle
from decimal import Decimal
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from labflow.llm.tables import join_counts, map_batches, read_table
from labflow.session import materialize

_SHARD_ROWS = 16384
_LEAF_ROWS = 256
_QUERY_ROWS = 512
_EXACT = 2 ** 53  # whole numbers below this are exact as doubles


class KdTree:
    """Whole-number vectors (rows of ``points``) with their ids."""

    def __init__(self, ids: np.ndarray, points: np.ndarray):
        order, leaves, todo = [], [], [(np.arange(len(ids)), -1)]
        low, high, least, children = [], [], [], []
        done = 0
        while todo:
            rows, parent = todo.pop()
            own = points[rows]
            node = len(low)
            low.append(own.min(axis=0))
            high.append(own.max(axis=0))
            least.append(ids[rows].min())
            children.append([])
            if parent >= 0:
                children[parent].append(node)
            spread = high[-1] - low[-1]
            if len(rows) <= _LEAF_ROWS or not spread.any():
                order.append(rows)
                leaves.append((done, done + len(rows)))
                done += len(rows)
                continue
            leaves.append(None)
            middle = len(rows) // 2
            halves = np.argpartition(own[:, spread.argmax()], middle)
            todo += [(rows[halves[:middle]], node), (rows[halves[middle:]], node)]
        order = np.concatenate(order)
        self.ids, self.points = ids[order], points[order]
        self.low, self.high, self.least = np.array(low), np.array(high), np.array(least)
        self.children, self.leaves = children, leaves

    @classmethod
    def restored(cls, fields: bytes) -> KdTree:
        """The tree whose ``vars`` were pickled."""
        tree = cls.__new__(cls)
        vars(tree).update(pickle.loads(fields))
        return tree

    def search(self, queries: np.ndarray, own: np.ndarray, k: int,
               floors: list[int | None]) -> list[list[tuple[int, int]]]:
        """For each query its up to ``k`` best (score, id), best first, without
        the row that has the query's own id. Rows that score below the query's
        floor may be missing."""
        exact = (np.abs(queries).max(initial=0).astype(float)
                 * max(np.abs(self.low).max(), np.abs(self.high).max())
                 * queries.shape[1]) < _EXACT
        kind = np.float64 if exact else object  # object: Python's unbounded integers
        points, queries = self.points.astype(kind), queries.astype(kind)
        bounds = (np.maximum(queries, 0) @ self.high.astype(kind).T
                  + np.minimum(queries, 0) @ self.low.astype(kind).T)
        found = []
        for query, mine, floor, bound in zip(queries, own, floors, bounds):
            best: list[tuple] = []  # (-score, id), ascending
            limit = (np.inf if floor is None else -floor, np.inf)
            heap = [(-bound[0], self.least[0], 0)]
            while heap:
                score, least, node = heappop(heap)
                if (score, least) > limit:
                    break  # no box left can hold a better row
                for child in self.children[node]:
                    entry = (-bound[child], self.least[child], child)
                    if entry[:2] <= limit:
                        heappush(heap, entry)
                if (leaf := self.leaves[node]) is None:
                    continue
                rows = slice(*leaf)
                scores, ids = -(points[rows] @ query), self.ids[rows]
                keep = (scores <= limit[0]) & (ids != mine)
                scores, ids = scores[keep], ids[keep]
                first = np.lexsort((ids, scores))[:k]
                best = sorted(best + list(zip(scores[first].tolist(), ids[first].tolist())))[:k]
                if len(best) == k:
                    limit = min(limit, best[-1])
            found.append([(-int(s), i) for s, i in best])
        return found


def _usable(rows: DataFrame) -> DataFrame:
    """Rows with an id and a vector of finite components."""
    return rows.where("id is not null and vector is not null and size(vector) > 0").where(
        F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x)
                 & (F.abs(x) < F.lit(float("inf")))))


def _numbers(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _packed(rows: DataFrame, group: list[str], scale: int, build) -> DataFrame:
    """One row per group: its name and ``build(ids, whole-number vectors)``, pickled."""
    def pack(name, table):
        ids = table.column("id").combine_chunks()
        with np.errstate(over="ignore"):
            vectors = np.floor(scale * _numbers(table.column("vector").combine_chunks()
                                                ).astype(np.float64))
        vectors = np.clip(vectors, -_EXACT, _EXACT).astype(np.int64)
        return pa.table({**{g: pa.array([n.as_py()], pa.int32()) for g, n in zip(group, name)},
                         "blob": pa.array([pickle.dumps(build(ids.to_numpy(), vectors))],
                                          pa.binary())})

    fields = ", ".join(f"{g} int" for g in group)
    return rows.groupBy(*group).applyInArrow(pack, f"{fields}, blob binary")


def top_k(rows: DataFrame, queries: DataFrame, k: int = 10, scale: int = 1024,
          key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` rows of largest inner product with each query, exactly.

    Components x count as floor(scale * x). Returns ``query_id``, ``rank`` (from
    1), ``key`` and ``score``; ties go to the smaller key, and a query's own key
    is never among its results. Vectors that are null, empty, or hold null or
    non-finite components take no part, nor do rows with a null key; a query
    meets vectors of its own length only. Rows that repeat a key are kept. Empty
    tables give an empty result; other columns are not read. Scaled components
    beyond 2^53 count as 2^53 (with their sign), and a score beyond the range of
    ``bigint`` is ranked by its true value but returned as the end of that range.
    """
    named = [F.col(key).cast("bigint").alias("id"), F.col(vector).cast("array<double>")
             .alias("vector")]
    points, asked = _usable(rows.select(*named)), _usable(queries.select(*named))
    points = points.withColumn("width", F.size("vector"))
    sized = materialize(points.groupBy("width").agg(F.count("*").alias("n")).withColumn(
        "shards", F.ceil(F.col("n") / _SHARD_ROWS).cast("int")), "vector-lengths")
    points = join_counts(points, sized, "width").withColumn(
        "shard", F.pmod(F.xxhash64("id", "vector"), "shards").cast("int"))
    trees = materialize(_packed(
        points, ["width", "shard"], scale, lambda ids, vectors: vars(KdTree(ids, vectors))),
        "kd-trees")

    asked = asked.withColumn("width", F.size("vector"))
    many = asked.groupBy("width").agg(F.count("*").alias("n")).withColumn(
        "blocks", F.ceil(F.col("n") / _QUERY_ROWS).cast("int"))
    many = materialize(many.join(sized.select("width"), "width", "left_semi"), "query-lengths")
    asked = join_counts(asked, many, "width").withColumn(
        "block", F.pmod(F.xxhash64("id", "vector"), "blocks").cast("int"))
    blocks = _packed(asked, ["width", "block"], scale, lambda ids, vectors: (ids, vectors))
    blocks = materialize(blocks.join(sized.select("width", "shards"), "width"), "query-blocks")
    blocks = blocks.withColumnRenamed("blob", "queries").withColumn(
        "home", F.pmod("block", "shards"))

    first = blocks.withColumn("shard", F.col("home")).withColumn("floors", F.lit(None).cast("binary"))
    first = materialize(_searched(first, trees, k), "first-shards")
    floors = first.select("width", "block", "floors")
    others = blocks.join(floors, ["width", "block"]).withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.col("shards") - 1))).where("shard <> home")
    rest = _searched(others, trees, k)
    order = Window.partitionBy("query_id", "query").orderBy(F.desc("score"), "id")
    results = first.unionByName(rest).select(
        "width", "block", F.explode("found").alias("x")).select("width", "block", "x.*")
    return results.withColumn("query", F.struct("width", "block", "place")).withColumn(
        "rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(key),
        F.least(F.greatest("score", F.lit(Decimal(-2 ** 63))), F.lit(Decimal(2 ** 63 - 1)))
        .cast("bigint").alias("score"))


def _searched(pairs: DataFrame, trees: DataFrame, k: int) -> DataFrame:
    """Each block of queries against one shard's tree: the rows found, and the
    k-th score of each query that has ``k`` results."""
    joined = pairs.join(trees, ["width", "shard"]).select(
        "width", "block", "queries", "floors", "blob")

    def search(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                width, block, queries, floors, tree = (c[row].as_py() for c in batch.columns)
                ids, vectors = pickle.loads(queries)
                known = pickle.loads(floors) if floors else [None] * len(ids)
                found = KdTree.restored(tree).search(vectors, ids, k, known)
                kth = [x[-1][0] if len(x) == k else None for x in found]
                rows = [{"query_id": int(q), "place": p, "id": i, "score": Decimal(s)}
                        for p, (q, x) in enumerate(zip(ids, found)) for s, i in x]
                yield pa.RecordBatch.from_pylist(
                    [{"width": width, "block": block, "floors": pickle.dumps(kth), "found": rows}],
                    schema=pa.schema([("width", pa.int32()), ("block", pa.int32()),
                                      ("floors", pa.binary()), ("found", pa.list_(pa.struct(
                                          [("query_id", pa.int64()), ("place", pa.int32()),
                                           ("id", pa.int64()), ("score", pa.decimal128(38))])))]))

    return map_batches(joined.repartition("width", "block", F.xxhash64("blob")), search,
                       "width int, block int, floors binary, found array<struct<query_id: bigint, "
                       "place: int, id: bigint, score: decimal(38, 0)>>")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten embeddings most alike to each hundredth one."""
    rows = read_table(spark, folder, "embeddings")
    return top_k(rows, rows.where("vec_id % 100 = 0"), k=10)
