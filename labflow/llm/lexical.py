"""Ranked lexical search with hashed max-sketches.

A document's sketch has a power-of-two number of slots, twice its distinct
terms or more. Each term is hashed to a slot, which keeps the greatest count of
all terms there. A term's impact grows with its count, so the slots of a
query's terms bound the document's score from above.

1. One pass over the texts stores every document with its sketch.
2. A second counts the documents that hold each query term.
3. For each query, the documents of highest bound are scored exactly. The k-th
   of these scores is a threshold that no result can lie below.
4. Every task goes through its documents by descending bound and scores them
   exactly, until the bounds fall below the threshold, which rises on the way.

Queries are taken in blocks of bounded size; for each, steps 2 to 4 are run.
"""

from __future__ import annotations

import math
from collections import Counter
from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from labflow.llm.tables import best_rows, map_batches, read_table
from labflow.session import materialize

_BLOCK_BYTES = 2 ** 20  # text of the queries searched for at once
_BLOCK_QUERIES = 1024
_PAIRS = 2 ** 22  # bounds held at once
_FULL = 255  # a slot's greatest count, which stands for any larger one too
# Upper case to lower; all ASCII but letters and digits to spaces.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32
                 for c in range(256))


def terms_of(text: str | None) -> list[bytes]:
    """The runs of letters, digits and non-ASCII characters in ``text``, in UTF-8;
    A to Z are lower-cased."""
    return (text or "").encode().translate(_LETTERS).split()


def sketch_of(counts: Counter) -> bytes:
    """The greatest count (255 at most) of the terms hashed to each slot."""
    slots = np.zeros(1 << (2 * len(counts)).bit_length(), np.uint8)
    places = np.fromiter(map(crc32, counts), np.int64, len(counts)) & (len(slots) - 1)
    tf = np.minimum(np.fromiter(counts.values(), np.int64, len(counts)), _FULL)
    np.maximum.at(slots, places, tf.astype(np.uint8))
    return slots.tobytes()


def _sketch(batches):
    from pyspark import TaskContext

    row = TaskContext.get().partitionId() << 40
    for batch in batches:
        ids, texts = batch.columns
        lengths, sketches = [], []
        for text in texts:
            terms = terms_of(text.as_py())
            lengths.append(len(terms))
            sketches.append(sketch_of(Counter(terms)))
        rows = pa.array(range(row, row + len(ids)), pa.int64())
        row += len(ids)
        yield pa.RecordBatch.from_arrays(
            [rows, ids, texts, pa.array(lengths, pa.int64()), pa.array(sketches, pa.binary())],
            ["row", "id", "text", "n_terms", "sketch"])


def _holders(wanted: frozenset, batches):
    """How many documents of this task hold each wanted term."""
    counts: Counter = Counter()
    for batch in batches:
        for text in batch.column(0):
            counts.update(wanted.intersection(terms_of(text.as_py())))
    yield pa.RecordBatch.from_arrays(
        [pa.array(counts, pa.binary()), pa.array(counts.values(), pa.int64())], ["term", "n"])


class Queries:
    """A block of queries: their terms with weights, one query after the other.

    ``held`` tells how many documents hold a term, ``documents`` how many have
    terms, and ``total`` how many terms all documents have.
    """

    def __init__(self, queries: list[Counter], held: dict[bytes, int], documents: int,
                 total: int):
        self.documents, self.total = documents, total
        terms = sorted(set().union(*queries))
        place = {term: i for i, term in enumerate(terms)}
        weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * held.get(t, 0) + 1)))
                   for t in terms]
        self.place, self.size = place, len(queries)
        self.terms = np.array([place[t] for query in queries for t in query], np.int64)
        self.weights = np.array([weights[place[t]] * n for query in queries
                                 for t, n in query.items()], np.int64)
        self.starts = np.cumsum([0, *map(len, queries)])[:-1]
        self.hashes = np.array([crc32(t) for t in terms], np.int64)

    def _impacts(self, counts: np.ndarray, n_terms: int) -> np.ndarray:
        length = 25 + 75 * n_terms * self.documents // self.total
        return 1_000_000_000 * counts // (1000 * counts + 8 * length)

    def bounds(self, sketch: bytes, n_terms: int) -> np.ndarray:
        """For each query, a score that the document doesn't exceed."""
        slots = np.frombuffer(sketch, np.uint8)
        impacts = self._impacts(np.arange(_FULL + 1), n_terms)
        impacts[_FULL] = 1_000_000  # what no count reaches
        found = impacts[slots[self.hashes & (len(slots) - 1)]]
        return np.add.reduceat(found[self.terms] * self.weights, self.starts)

    def scores(self, text: str, n_terms: int) -> np.ndarray:
        """Each query's exact score of the document."""
        counts = np.zeros(len(self.place), np.int64)
        for term, n in Counter(terms_of(text)).items():
            if (i := self.place.get(term)) is not None:
                counts[i] = n
        found = self._impacts(counts, n_terms)
        return np.add.reduceat(found[self.terms] * self.weights, self.starts)


def _highest_bounds(queries: Queries, k: int, batches):
    """This task's ``k`` documents of highest bound for each query."""
    best = np.zeros((0, queries.size), np.int64)
    rows = np.zeros((0, queries.size), np.int64)
    for batch in batches:
        row, lengths, sketches = batch.columns
        step = max(k, _PAIRS // queries.size)
        for start in range(0, len(row), step):
            part = [queries.bounds(s.as_py(), n.as_py()) for n, s in zip(
                lengths.slice(start, step), sketches.slice(start, step))]
            numbers = row.slice(start, step).to_numpy()
            best = np.concatenate([best, part])
            rows = np.concatenate([rows, np.repeat(numbers[:, None], queries.size, axis=1)])
            if len(best) > k:
                first = np.argpartition(-best, k - 1, axis=0)[:k]
                best = np.take_along_axis(best, first, 0)
                rows = np.take_along_axis(rows, first, 0)
    query = np.broadcast_to(np.arange(queries.size), best.shape)
    kept = best > 0
    yield pa.RecordBatch.from_arrays(
        [pa.array(query[kept], pa.int32()), pa.array(rows[kept]), pa.array(best[kept])],
        ["query", "row", "score"])


def _score(queries: Queries, floors: np.ndarray, k: int, batches):
    """This task's ``k`` best documents of each query, unless they score below its floor."""
    floors = np.maximum(floors, 1)
    best: list[list[tuple]] = [[] for _ in range(queries.size)]  # (-score, no id, id, row)
    step = max(1, _PAIRS // queries.size)
    for batch in batches:
        for start in range(0, batch.num_rows, step):
            row, ids, texts, lengths, sketches = batch.slice(start, step).columns
            bounds = np.array([queries.bounds(s.as_py(), n.as_py())
                               for n, s in zip(lengths, sketches)])
            exact: dict[int, np.ndarray] = {}
            for query in np.flatnonzero((bounds >= floors).any(axis=0)).tolist():
                for i in np.argsort(-bounds[:, query], kind="stable").tolist():
                    if bounds[i, query] < floors[query]:
                        break
                    if i not in exact:
                        exact[i] = queries.scores(texts[i].as_py(), lengths[i].as_py())
                    if (score := int(exact[i][query])) < floors[query]:
                        continue
                    key = ids[i].as_py()
                    best[query].append((-score, key is None, key or 0, row[i].as_py()))
                    if len(best[query]) >= 2 * k:
                        best[query] = sorted(best[query])[:k]
                        floors[query] = max(floors[query], -best[query][-1][0])
    found = [(query, -score, None if none else key, row) for query, rows in enumerate(best)
             for score, none, key, row in sorted(rows)[:k]]
    yield pa.RecordBatch.from_arrays(
        [pa.array([f[i] for f in found], kind) for i, kind in enumerate(
            (pa.int32(), pa.int64(), pa.int64(), pa.int64()))], ["query", "score", "id", "row"])


def search(docs: DataFrame, items: DataFrame, k: int = 10, key: str = "doc_id",
           text: str = "text", item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """The ``k`` documents of highest score for each row of ``items``, exactly.

    Returns ``item_key``, ``rank`` (from 1), ``key`` (a whole number) and
    ``score``. A query term that df of N documents hold weighs
    floor(1000 ln((2N + 2) / (2 df + 1))); its tf occurrences in a document
    count 10^9 tf div (1000 tf + 8 m), where m is 25 and 75 times the document's
    length by the mean length. Repeated query terms count each time.

    Documents and items without terms (null and empty texts) have no results,
    nor have documents that score 0. Equal scores go to the smaller key, null
    keys last. Rows that repeat a key are ranked, or searched for, one by one.
    Other columns are not read; an empty table on either side gives no rows.
    """
    stored = materialize(map_batches(
        docs.select(F.col(key).cast("bigint").alias("id"), F.col(text).alias("text")), _sketch,
        "row bigint, id bigint, text string, n_terms bigint, sketch binary"), "sketches")
    documents, total = stored.where("n_terms > 0").agg(
        F.count(F.lit(1)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()

    asked = materialize(items.select(
        F.col(item_key).alias("item"), F.col(item_text).alias("text"),
        F.monotonically_increasing_id().alias("number")).where("text is not null"), "queries")
    queries, size = asked.agg(F.count(F.lit(1)), F.coalesce(
        F.sum(F.octet_length("text")), F.lit(0))).first()
    blocks = max(-(-size // _BLOCK_BYTES), -(-queries // _BLOCK_QUERIES))
    results = None
    for block in range(blocks if documents else 0):
        rows = asked.where(F.pmod(F.xxhash64("number"), F.lit(blocks)) == block).collect()
        found = _search_block(stored, [Counter(terms_of(r.text)) for r in rows],
                              [r.number for r in rows], documents, total, k)
        results = found if results is None else results.unionByName(found)
    if results is None:
        return asked.limit(0).select(
            F.col("item").alias(item_key), F.lit(0).alias("rank"),
            F.lit(0).cast("bigint").alias(key), F.lit(0).cast("bigint").alias("score"))
    return results.join(asked, "number").select(
        F.col("item").alias(item_key), "rank", F.col("id").alias(key), "score")


def _search_block(stored: DataFrame, counts: list[Counter], numbers: list[int], documents: int,
                  total: int, k: int) -> DataFrame:
    present = [i for i, terms in enumerate(counts) if terms]
    counts, numbers = [counts[i] for i in present], [numbers[i] for i in present]
    spark = stored.sparkSession
    if not counts:
        return spark.createDataFrame([], "number bigint, rank int, id bigint, score bigint")
    wanted = frozenset().union(*counts)
    held = map_batches(stored.select("text"), partial(_holders, wanted), "term binary, n bigint")
    held = {bytes(r[0]): r[1] for r in held.groupBy("term").agg(F.sum("n")).collect()}
    queries = Queries(counts, held, documents, total)

    bounded = map_batches(stored.select("row", "n_terms", "sketch"),
                          partial(_highest_bounds, queries, k),
                          "query int, row bigint, score bigint")
    first = best_rows(bounded, "query", [F.desc("score"), "row"], k, "row")
    # At most k rows a query, and a block's queries are few.
    scored = stored.join(F.broadcast(first.select("row").distinct()), "row", "left_semi")
    columns = ["row", "id", "text", "n_terms", "sketch"]
    schema = "query int, score bigint, id bigint, row bigint"
    none = np.zeros(queries.size, np.int64)
    order = [F.desc("score"), F.asc_nulls_last("id"), "row"]
    seen = best_rows(map_batches(scored.select(*columns), partial(_score, queries, none, k),
                                 schema), "query", order, k, "row")
    floors = none.copy()
    for query, score in seen.where(F.col("rank") == k).select("query", "score").collect():
        floors[query] = score
    found = map_batches(stored.select(*columns), partial(_score, queries, floors, k), schema)
    names = F.array(*map(F.lit, numbers))
    return materialize(best_rows(found, "query", order, k, "row").select(
        F.get(names, F.col("query")).alias("number"), "rank", "id", "score"), "search-results")


def benchmark_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that share most with each benchmark item."""
    return search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
