"""Benchmark passages in training documents, by suffix arrays of the documents.

Each shard of documents gets a suffix array of its word positions; every
suffix of every benchmark item is binary-searched in it. The search yields all
verbatim matches of a window of words, their places and the longest match, so
affected documents can be marked or removed.

Suffixes that no window can match (they start with a word the benchmark lacks,
or reach one too early) are left out of the array before it is sorted.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from labflow.llm.encoding import even_batches
from labflow.llm.tables import map_batches, read_table

_BLOCK_BYTES = 32 << 20  # benchmark text that one pass over the documents looks for
#: Lower-cases A-Z; keeps digits, letters and all bytes of non-ASCII characters.
_WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32
                    for b in bytes(range(256)).lower())


def words_of(text: bytes | None) -> list[bytes]:
    """The words of a text: runs of letters, digits and non-ASCII characters."""
    return text.translate(_WORD_BYTES).split() if text else []


class TestSuffixes:
    """The benchmark's suffixes, as windows of word numbers by window length."""

    def __init__(self, items: list[tuple[int | None, bytes | None]], window: int):
        self.number: dict[bytes, int] = {}
        self.ids = [i for i, _ in items]
        found: dict[int, list[tuple[list[int], int, int]]] = {}
        for item, (_, text) in enumerate(items):
            words = [self.number.setdefault(w, len(self.number) + 1) for w in words_of(text)]
            size = min(window, len(words))
            for start in range(len(words) - size + 1 if words else 0):
                found.setdefault(size, []).append((words[start:start + size], item, start))
        self.by_size = {}
        for size, windows in found.items():
            keys = _as_keys(np.array([w for w, _, _ in windows]), size)
            order = np.argsort(keys, kind="stable")
            self.by_size[size] = (keys[order], np.array([i for _, i, _ in windows])[order],
                                  np.array([s for _, _, s in windows])[order])


def _as_keys(words: np.ndarray, size: int) -> np.ndarray:
    """Rows of ``size`` word numbers as byte strings in the same order."""
    return np.ascontiguousarray(words.astype(">u4")).view(f"S{4 * size}").ravel()


def search(tokens: np.ndarray, tests: TestSuffixes) -> tuple[np.ndarray, ...]:
    """All occurrences of the tests' windows in ``tokens`` (0: no benchmark word
    or a document's end): position, item, place in the item, window length."""
    stops = np.append(np.flatnonzero(tokens == 0), len(tokens))
    places = np.flatnonzero(tokens)
    runs = stops[np.searchsorted(stops, places)] - places  # benchmark words from here on
    found = [[np.zeros(0, np.int64)] for _ in range(4)]
    for size, (keys, items, starts) in tests.by_size.items():
        opens = np.zeros(len(tests.number) + 1, bool)
        opens[keys.view(">u4").reshape(len(keys), size)[:, 0]] = True
        suffixes = places[runs >= size]
        suffixes = suffixes[opens[tokens[suffixes]]]
        shard = _as_keys(tokens[suffixes[:, None] + np.arange(size)], size)
        order = np.argsort(shard, kind="stable")
        suffixes, shard = suffixes[order], shard[order]  # the suffix array
        low = np.searchsorted(shard, keys, "left")
        many = np.searchsorted(shard, keys, "right") - low
        which = np.repeat(np.arange(len(keys)), many)
        nth = np.arange(len(which)) - np.repeat(np.cumsum(many) - many, many)
        for part, values in zip(found, (suffixes[low[which] + nth], items[which],
                                        starts[which], np.full(len(which), size))):
            part.append(values)
    return tuple(np.concatenate(part) for part in found)


def _longest(position, item, start, size, doc, n_docs: int) -> np.ndarray:
    """Words of each document's longest verbatim match: windows that follow each
    other in both texts are one match."""
    order = np.lexsort((position, position - start, item, doc))
    position, item, start, size, doc = (x[order] for x in (position, item, start, size, doc))
    new = np.ones(len(order), bool)
    new[1:] = ((np.diff(position) != 1) | (np.diff(start) != 1) | (np.diff(item) != 0)
               | (np.diff(doc) != 0))
    first = np.flatnonzero(new)
    words = np.diff(first, append=len(order)) - 1 + size[first]
    longest = np.zeros(n_docs, np.int64)
    np.maximum.at(longest, doc[first], words)
    return longest


def match_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = 13,
                    key: str = "doc_id", text: str = "text", item: str = "item_id",
                    item_text: str = "text") -> DataFrame:
    """Verbatim matches of ``benchmark`` in every row of ``docs``.

    Returns ``key``, ``n_words``, ``n_hit`` (words inside any match), ``items``
    (ids of the matching items) and ``longest`` (words of the longest match).
    A match has ``window`` words, or a whole item that is shorter. Texts that
    are null or have no word match nothing; items with a null id mark words but
    are not listed; items with the same id are listed once; rows with null or
    repeated keys are kept; other columns are not read. A benchmark of more than
    32 MB of text is looked for in several passes of one Spark stage.
    """
    tests = benchmark.select(F.col(item).alias("id"), F.col(item_text).cast("binary").alias("text"))
    total = tests.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = total // _BLOCK_BYTES + 1
    kind = docs.schema[key].dataType.simpleString()
    fields = ("key " + kind + ", text binary, n_words bigint, n_hit bigint, items array<bigint>, "
              "longest bigint, hit binary")
    rows = docs.select(
        F.col(key).alias("key"), F.col(text).cast("binary").alias("text"),
        F.lit(0).cast("bigint").alias("n_words"), F.lit(0).cast("bigint").alias("n_hit"),
        F.array().cast("array<bigint>").alias("items"), F.lit(0).cast("bigint").alias("longest"),
        F.lit(None).cast("binary").alias("hit"))
    for block in range(blocks):
        own = tests.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block)
        suffixes = TestSuffixes([tuple(r) for r in own.collect()], window)  # one block at most
        rows = map_batches(rows, _marker(suffixes, block == blocks - 1), fields)
    return rows.select(F.col("key").alias(key), "n_words", "n_hit", "items", "longest")


def _marker(tests: TestSuffixes, last: bool):
    """Adds one block's matches to the rows; the last pass drops texts and marks."""
    def mark(batches):
        get = tests.number.get
        for batch in even_batches(batches, "text"):
            words = [words_of(t) for t in batch.column("text").to_pylist()]
            sizes = np.fromiter(map(len, words), np.int64, len(words))
            ends = np.cumsum(sizes + 1)  # a 0 ends each document
            first = ends - sizes - 1
            tokens = np.zeros(int(ends[-1]), np.int64)
            inner = np.ones(len(tokens), bool)
            inner[ends - 1] = False
            tokens[inner] = [get(w, 0) for w in chain.from_iterable(words)]
            position, item, start, size = search(tokens, tests)
            depth = np.zeros(len(tokens) + 1, np.int64)
            np.add.at(depth, position, 1)
            np.add.at(depth, position + size, -1)
            hit = np.cumsum(depth)[:-1] > 0
            for row, old in enumerate(batch.column("hit").to_pylist()):
                if old:
                    hit[first[row]:ends[row]] |= np.unpackbits(
                        np.frombuffer(old, np.uint8), count=sizes[row] + 1).view(bool)
            doc = np.searchsorted(ends, position, "right")
            items = [set(old) for old in batch.column("items").to_pylist()]
            for row, i in np.unique(np.stack([doc, item], axis=1), axis=0):
                if tests.ids[i] is not None:
                    items[row].add(tests.ids[i])
            longest = np.maximum(batch.column("longest").to_numpy(),
                                 _longest(position, item, start, size, doc, len(words)))
            none = pa.nulls(len(words), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), none if last else batch.column("text"),
                 pa.array(sizes), pa.array(np.add.reduceat(hit, first, dtype=np.int64)),
                 pa.array([sorted(x) for x in items], pa.list_(pa.int64())), pa.array(longest),
                 none if last else pa.array([np.packbits(hit[a:b]).tobytes()
                                             for a, b in zip(first, ends)], pa.binary())],
                names=batch.schema.names)
    return mark


def contaminated(n_hit: str = "n_hit", n_words: str = "n_words", share: int = 20) -> Column:
    """At least one word in ``share`` lies in a verbatim match."""
    return (F.col(n_hit) > 0) & (share * F.col(n_hit) >= F.col(n_words))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 13) -> DataFrame:
    """``docs`` without the documents that hold too much of the benchmark."""
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text")
    found = match_benchmark(rows, benchmark, window, key="row")
    return found.where(~contaminated()).select("row.*")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which ones."""
    found = match_benchmark(read_table(spark, folder, "documents"),
                            read_table(spark, folder, "benchmark"))
    names = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(names, 256).alias("items_sha256"),
                        contaminated().alias("contaminated"), "longest")
