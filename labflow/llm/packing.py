"""Pack documents into training sequences of a fixed length, best fit first.

Bulk-synchronous best fit: documents are range-sorted by length and numbered
within each length, longest first. One round places all documents of one
length at once: a successor search finds the tightest gaps that hold them, the
documents' ranks decide which takes which gap, the gaps shrink, and the next
round follows. Documents of one length are alike, and so are sequences with
equal gaps, so the rounds work on runs (length or gap, how many). There are at
most as many lengths as a sequence has tokens, however large the corpus is;
ranking the documents and giving each its place are distributed.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from labflow.llm.encoding import BatchEncoder, even_batches, read_tokenizer, worker_cache
from labflow.llm.tables import map_batches, read_table
from labflow.llm.token_files import encode_with_end
from labflow.session import materialize

_RANKED_TOGETHER = 4096  # documents of one length that one window group numbers


def plan_rounds(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where documents go, as runs: one row (length, first rank, per sequence,
    first sequence, offset) says that the documents of ``length`` from ``first
    rank`` on (up to the next row's) fill consecutive sequences from ``first
    sequence`` on, ``per sequence`` in each, starting at ``offset``."""
    runs: dict[int, list[tuple[int, int]]] = defaultdict(list)  # gap: (sequence, how many)
    gaps: list[int] = []  # those with runs, ascending
    plan, opened = [], 0

    def add(gap: int, first: int, many: int) -> None:
        if gap and many:
            if not runs[gap]:
                insort(gaps, gap)
            runs[gap].append((first, many))

    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0
        while left:
            at = bisect_left(gaps, length)
            if at == len(gaps):
                new = -(-left // (capacity // length))
                add(capacity, opened, new)
                opened += new
                continue
            gap = gaps[at]
            first, many = runs[gap].pop()
            if not runs[gap]:
                gaps.pop(at)
            each = min(gap // length, left)
            used = min(many, left // each)
            plan.append((length, rank, each, first, capacity - gap))
            add(gap - each * length, first, used)
            add(gap, first + used, many - used)
            rank += used * each
            left -= used * each
    return np.array(plan, np.int64).reshape(-1, 5)


def pack_pieces(pieces: DataFrame, length: str = "length", capacity: int = 4096,
                identity: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every row of ``pieces``.

    ``pieces`` must be stored (not recomputed between reads); its rows have 1 to
    ``capacity`` tokens in ``length``, and ``identity`` names columns that tell
    rows apart. Rows that are equal in all of them still get places of their
    own. Sequences are filled without gaps from 0; an empty table stays empty.
    """
    columns = pieces.columns
    counts = {r[0]: r[1] for r in pieces.groupBy(length).count().collect()}  # <= capacity rows
    if counts and not (min(counts) >= 1 and max(counts) <= capacity):
        raise ValueError(f"{length} must lie between 1 and {capacity}")
    plan = plan_rounds(counts, capacity)
    # Rank the documents of each length in slots, so that a very common length
    # (a third of all documents may be copies) does not meet in one task.
    slots = max(1, -(-max(counts.values(), default=0) // _RANKED_TOGETHER))
    slotted = pieces.withColumn("_slot", F.pmod(F.xxhash64(*identity), F.lit(slots)))
    by_slot = Window.partitionBy(length).orderBy("_slot").rowsBetween(
        Window.unboundedPreceding, -1)
    sizes = slotted.groupBy(length, "_slot").count().select(
        length, "_slot", F.coalesce(F.sum("count").over(by_slot), F.lit(0)).alias("_before"))
    within = Window.partitionBy(length, "_slot").orderBy(*identity)
    ranked = (slotted.withColumn("_row", F.row_number().over(within) - 1)
              .join(sizes, [length, "_slot"])
              .select(*columns, (F.col("_row") + F.col("_before")).alias("_rank")))

    def place(batches):
        order = np.lexsort((plan[:, 1], plan[:, 0]))
        rows = plan[order]
        keys = (rows[:, 0] << 44) + rows[:, 1]
        for batch in batches:
            sizes = batch.column(length).to_numpy().astype(np.int64)
            ranks = batch.column("_rank").to_numpy()
            found = rows[np.searchsorted(keys, (sizes << 44) + ranks, "right") - 1]
            nth = ranks - found[:, 1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(found[:, 3] + nth // found[:, 2], pa.int64()),
                 pa.array(found[:, 4] + nth % found[:, 2] * sizes, pa.int64())],
                names=[*columns, "sequence_id", "offset"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields)
    return map_batches(ranked, place, f"{fields}, sequence_id bigint, offset bigint")


def token_pieces(docs: DataFrame, tokenizer: bytes, capacity: int = 4096, end_id: int = 1,
                 key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every document, add ``end_id`` and cut what is longer than
    ``capacity``: one row per piece with its place in the document and the
    CRC-32 of its ids. A null text is an empty one (one piece: ``end_id``)."""
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))

    def cut(batches):
        encoder = worker_cache(("encoder", hash(tokenizer)), lambda: BatchEncoder(tokenizer))
        for batch in even_batches(batches, "text"):
            ids, offsets = encode_with_end(encoder, batch.column("text"), end_id)
            ids = ids.astype("<u4")
            sizes = np.diff(offsets)
            many = -(-sizes // capacity)
            row = np.repeat(np.arange(len(sizes)), many)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(many) - many, many)
            start = piece * capacity
            length = np.minimum(sizes[row] - start, capacity)
            first = offsets[row] + start
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(first, first + length)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("key").take(pa.array(row)), pa.array(piece, pa.int32()),
                 pa.array(start, pa.int64()), pa.array(length, pa.int64()),
                 pa.array(sums, pa.int64())],
                names=[key, "piece", "start", "length", "ids_crc32"])

    kind = rows.schema["key"].dataType.simpleString()
    return map_batches(rows, cut, f"`{key}` {kind}, piece int, start bigint, length bigint, "
                                  "ids_crc32 bigint")


def pack_documents(docs: DataFrame, tokenizer: bytes, capacity: int = 4096) -> DataFrame:
    """Encode ``docs`` and pack them into sequences of ``capacity`` tokens.

    Null, empty and repeated documents are packed like any other, null ids too;
    other columns are not read; an empty table gives an empty result.
    """
    pieces = materialize(token_pieces(docs, tokenizer, capacity), "token-pieces")
    return pack_pieces(pieces, capacity=capacity,
                       identity=("doc_id", "piece", "start", "ids_crc32"))


def packed_documents(spark: SparkSession, folder: str,
                     tokenizers: str | None = None) -> DataFrame:
    """All documents in sequences of at most 4096 tokens."""
    return pack_documents(read_table(spark, folder, "documents"),
                          read_tokenizer(tokenizers, "word_bpe_49k.json"))
