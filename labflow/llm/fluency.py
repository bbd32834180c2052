"""Language-model scores of whole texts: stupid backoff over word n-grams.

Documents are dealt to buckets. Each bucket sums up its distinct n-grams of all
orders and sends their hashes, sorted and packed, to slots by hash. A slot adds up
the buckets' counts and answers each bucket with the totals alone, in the order
it was asked; with them every bucket adds up its documents' scores. An occurrence
does not vouch for itself: every count is taken less one, so an n-gram seen once
in the corpus backs off to its shorter ending.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from xxhash import xxh3_64_intdigest

from labflow.llm.decontamination import words_of
from labflow.llm.tables import read_table

_BUCKET = 8 << 20  # text bytes of the documents that one task call holds
_SLOT = 16 << 20  # text bytes whose n-grams are added up in one task call
_START = np.uint64(2)  # stands before a text


def _longer(codes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Codes of the n-grams that these n-grams and their next words make."""
    codes = (codes ^ words) * np.uint64(0x9E3779B97F4A7C15)
    return codes ^ codes >> np.uint64(31)


class _Grams:
    """The n-grams of some texts: at every place, the one that ends there.

    Texts follow each other, each with 2 (order - 1) start marks before it, so
    every word has a full context. ``ends[n]`` numbers the n-grams by place;
    ``codes`` (the same in every task, sorted) and ``counts`` cover all orders.
    """

    def __init__(self, texts: list[str | None], order: int):
        words = [words_of((t or "").lower().encode()) for t in texts]
        self.sizes = np.fromiter(map(len, words), np.int64, len(words))
        marks = 2 * (order - 1)
        self.first = np.cumsum(self.sizes + marks) - self.sizes  # each text's first word
        coded = pa.array(chain.from_iterable(words), pa.binary()).dictionary_encode()
        word = np.array([*map(xxh3_64_intdigest, coded.dictionary.to_pylist()), _START], np.uint64)
        self.words = np.repeat(self.first - np.cumsum(self.sizes) + self.sizes, self.sizes)
        self.words += np.arange(len(self.words))  # places of all words
        own = np.full(self.sizes.sum() + marks * len(texts), len(word) - 1)
        own[self.words] = coded.indices.to_numpy(zero_copy_only=False)

        counted = np.ones(len(own), bool)  # places whose context lies in one text
        counted[(self.first[:, None] - marks + np.arange(order - 1)).ravel()] = False
        places = np.flatnonzero(counted)
        self.ends, codes = [np.zeros(len(own), np.int64)], [np.ones(1, np.uint64)]
        counts = [np.array([len(places)])]
        for _ in range(order):
            pairs, number, many = np.unique(
                self.ends[-1][places - 1] * len(word) + own[places], return_inverse=True,
                return_counts=True)
            ends = np.full(len(own), number[0] if len(number) else 0)  # start marks alone
            ends[places] = number
            self.ends.append(ends)
            codes.append(_longer(codes[-1][pairs // len(word)], word[pairs % len(word)]))
            counts.append(many)
        self._many = [len(c) for c in codes]
        codes = np.concatenate(codes)
        self._order = np.argsort(codes)
        self.codes = codes[self._order]
        self.counts = np.concatenate(counts)[self._order].astype(np.uint64)

    def by_order(self, values: np.ndarray) -> list[np.ndarray]:
        """Values given in the order of ``codes``, as ``ends`` numbers the n-grams."""
        own = np.empty_like(values)
        own[self._order] = values
        return np.split(own, np.cumsum(self._many)[:-1])


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers of 8 bytes, compressed: all first bytes, then all second ones, ..."""
    return pa.compress(np.ascontiguousarray(numbers.view(np.uint8).reshape(-1, 8).T).tobytes(),
                       "zstd", asbytes=True)


def _unpacked(data: bytes, size: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 8 * size, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, size).T).view(np.uint64).ravel()


def _sent(order: int, slots: int):
    """One row for each slot, with the n-grams that a bucket has for it."""
    def send(documents: pa.Table) -> pa.Table:
        grams = _Grams(documents.column("text").to_pylist(), order)
        codes, counts = grams.codes, grams.counts
        slot = (codes >> np.uint64(32)) * np.uint64(slots) >> np.uint64(32)
        own, begins = np.unique(slot, return_index=True)
        spans = list(zip(begins, np.append(begins[1:], len(codes))))
        steps = [np.diff(codes[a:b], prepend=np.uint64(0)) for a, b in spans]
        return pa.table({
            "slot": pa.array(own.astype(np.int32)),
            "bucket": pa.array([documents.column("bucket")[0].as_py()] * len(spans), pa.int32()),
            "size": pa.array([b - a for a, b in spans], pa.int32()),
            "grams": pa.array([_packed(s) for s in steps], pa.binary()),
            "counts": pa.array([_packed(counts[a:b]) for a, b in spans], pa.binary())})
    return send


def _totals(rows: pa.Table) -> pa.Table:
    """The counts of a slot's n-grams in all buckets, for each bucket that asked."""
    sizes = rows.column("size").to_pylist()
    grams, counts = ([_unpacked(x, n) for x, n in zip(rows.column(name).to_pylist(), sizes)]
                     for name in ("grams", "counts"))
    _, place = np.unique(np.concatenate([np.cumsum(g) for g in grams]), return_inverse=True)
    totals = np.bincount(place, np.concatenate(counts)).astype(np.uint64)[place]
    return pa.table({
        "slot": rows.column("slot"), "bucket": rows.column("bucket"), "size": rows.column("size"),
        "totals": pa.array([_packed(t) for t in np.split(totals, np.cumsum(sizes)[:-1])],
                           pa.binary())})


def _scored(order: int, backoff: float):
    def score(documents: pa.Table, answers: pa.Table) -> pa.Table:
        grams = _Grams(documents.column("text").to_pylist(), order)
        answers = answers.sort_by("slot")  # slots follow the order of the n-grams' codes
        total = np.concatenate([_unpacked(x, n) for x, n in zip(
            answers.column("totals").to_pylist(), answers.column("size").to_pylist())])
        others = grams.by_order(total.astype(np.int64) - 1)  # besides the one that is scored
        # A word that occurs nowhere else:
        value = np.full(len(grams.words), order * np.log(backoff) - np.log(max(1, others[0][0])))
        left = np.arange(len(value))
        for size in range(order, 0, -1):
            seen = others[size][grams.ends[size][grams.words[left]]]
            use, seen, left = left[seen > 0], seen[seen > 0], left[seen == 0]
            context = others[size - 1][grams.ends[size - 1][grams.words[use] - 1]]
            value[use] = np.log(seen / context) + (order - size) * np.log(backoff)
        running = np.concatenate([[0], np.cumsum(value)])
        stops = np.cumsum(grams.sizes)
        return pa.table({"key": documents.column("key"), "n_scored": pa.array(grams.sizes),
                         "log_score": pa.array(running[stops] - running[stops - grams.sizes])})
    return score


def score_fluency(docs: DataFrame, key: str = "doc_id", text: str = "text", order: int = 3,
                  backoff: float = 0.4) -> DataFrame:
    """``key``, ``n_scored`` (words: runs of letters, digits and non-ASCII
    characters), ``log_score`` (natural logarithm, summed) and ``mean_score`` of every row.

    Texts are lower-cased. Texts without words, null ones included, have log score 0
    and a null mean. Null and repeated keys keep a row each; other columns are
    not read; an empty table gives an empty result.
    """
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).withColumn(
        "bucket", F.pmod(F.xxhash64("key", "text"), F.lit(size // _BUCKET + 1)).cast("int"))
    sent = rows.groupBy("bucket").applyInArrow(
        _sent(order, size // _SLOT + 1),
        "slot int, bucket int, size int, grams binary, counts binary")
    answers = sent.groupBy("slot").applyInArrow(
        _totals, "slot int, bucket int, size int, totals binary")
    kind = rows.schema["key"].dataType.simpleString()
    scored = rows.groupBy("bucket").cogroup(answers.groupBy("bucket")).applyInArrow(
        _scored(order, backoff), f"key {kind}, n_scored bigint, log_score double")
    return scored.select(
        F.col("key").alias(key), "n_scored", "log_score",
        F.when(F.col("n_scored") > 0, F.col("log_score") / F.col("n_scored")).alias("mean_score"))


def document_fluency(spark: SparkSession, folder: str) -> DataFrame:
    """How well each document fits the language of the whole corpus."""
    return score_fluency(read_table(spark, folder, "documents"))
