"""Remove passages that already occur in an earlier document, byte for byte.

A byte goes if it lies in a string of ``length`` bytes that also starts in a
document with a smaller id. All such strings of the corpus are compared, but
few are ever moved:

1. Every window of ``length`` bytes is filed under its smallest hashed 16-byte
   part. Equal windows share that key, and neighbouring windows mostly do too,
   so a text is a short list of runs with one key each.
2. Documents are dealt into buckets. Each bucket sends the key, a hash of the
   text and the smallest document id of its distinct runs, and learns two bits of
   each: does an earlier document have the same text, and do other texts share
   the key? A run that an earlier document has too is a repeat as a whole.
3. Where texts with one key differ (mostly where a passage begins or ends), one
   run of each text follows in full. Sorting the windows puts equal ones
   together, and the smallest document id of each class tells the repeats.
   A passage that many documents have runs on into other words in each of them,
   so its edges give one key to many texts. Such a crowded key is not compared as
   a whole: each bucket sends the distinct windows, filed under their own hashes.
4. The repeated spans return to the documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from labflow.llm.encoding import even_batches
from labflow.llm.tables import map_batches, read_table

_PART = 16  # bytes that are hashed to file a window
_CHUNK = 1 << 20  # text bytes hashed at once
_BUCKET = 4 << 20  # text bytes of the documents that one task call holds
_SLOT = 32 << 20  # text bytes whose runs are compared in one task call
_SENT = 64  # texts with one key that a bucket tells of
_CROWD = 1 << 15  # texts with one key that are compared at once, in 50 MB or so
_ODD = 0x9E3779B97F4A7C15  # multiplier of hashes
_EVEN_OUT = pow(_ODD, -1, 1 << 64)  # its inverse
_LAST = 2 ** 63 - 1  # place of documents without an id: after all others


def _words(text: np.ndarray) -> np.ndarray:
    """The 8 bytes from every position on, as one number (a view)."""
    return np.ndarray((len(text) - 7,), "<u8", text, 0, (1,))


def _mixed(value: np.ndarray) -> np.ndarray:
    value ^= value >> np.uint64(29)
    value *= np.uint64(0xBF58476D1CE4E5B9)
    value ^= value >> np.uint64(32)
    return value


def _powers(base: int, count: int) -> np.ndarray:
    """1, base, base ** 2, ... modulo 2 ** 64."""
    factors = np.full(count, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors)


def window_runs(text: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """(key, hash of the text, first, stop) of the runs of window starts with one
    key. ``text`` holds several documents that end at ``ends``; no window crosses
    an end."""
    windows = len(text) - length + 1
    if windows < 1:
        return *np.zeros((2, 0), np.uint64), *np.zeros((2, 0), np.int64)
    words = _words(text)
    parts = low = _mixed(words[:len(text) - _PART + 1] * np.uint64(_ODD)
                         + words[8:8 + len(text) - _PART + 1])
    width, wanted = 1, length - _PART + 1  # smallest part of each window, by doubling
    while 2 * width <= wanted:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    if width < wanted:
        low = np.minimum(low[:width - wanted], low[wanted - width:])
    inside = np.ones(windows + 1, bool)
    crossing = (ends[:, None] - np.arange(1, length)).ravel()
    inside[crossing[(crossing >= 0) & (crossing < windows)]] = False
    inside[-1] = False
    first = inside[:-1].copy()
    first[1:] &= (low[1:] != low[:-1]) | ~inside[:-2]
    first = np.flatnonzero(first)
    # A run stops where the next one starts, or at the first window that crosses.
    crossings = np.flatnonzero(~inside)
    stop = np.minimum(np.append(first[1:], windows), crossings[np.searchsorted(crossings, first)])
    # A run's hash sums its parts, each times a power of its place in the run.
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(parts * _powers(_ODD, len(parts)))])
    hashes = (sums[stop + length - _PART] - sums[first]) * _powers(_EVEN_OUT, len(parts))[first]
    return low[first], hashes, first, stop


def _runs(texts: list[bytes], length: int) -> list[np.ndarray]:
    """Key, hash, document's position, start and stop (in bytes) of all runs."""
    found = []
    at = 0
    while at < len(texts):
        stop, size = at, 0
        while stop < len(texts) and (stop == at or size + len(texts[stop]) <= _CHUNK):
            size += len(texts[stop])
            stop += 1
        ends = np.cumsum([len(t) for t in texts[at:stop]])
        key, text, first, last = window_runs(
            np.frombuffer(b"".join(texts[at:stop]), np.uint8), ends, length)
        doc = np.searchsorted(ends, first, "right")
        begin = np.concatenate([[0], ends])[doc]
        found.append((key, text, at + doc, first - begin, last - begin + length - 1))
        at = stop
    return [np.concatenate(column) for column in zip(*found)]


def _packed(batches):
    """Texts compressed, so that fewer bytes are moved."""
    for batch in even_batches(batches, "text", _BUCKET):
        texts = [pa.compress(t, "zstd", asbytes=True) for t in batch.column("text").to_pylist()]
        yield batch.set_column(batch.schema.get_field_index("text"), "text",
                               pa.array(texts, pa.binary()))


def _unpacked(documents: pa.Table) -> tuple[pa.Table, list[bytes]]:
    """A bucket's documents in an order that does not depend on their arrival,
    and their texts."""
    documents = documents.sort_by([("place", "ascending"), ("text", "ascending")])
    return documents, [
        pa.decompress(t, n, "zstd", asbytes=True) if n else b"" for t, n in zip(
            documents.column("text").to_pylist(), documents.column("n_bytes").to_pylist())]


class _Bucket:
    """A bucket's documents and runs. Distinct runs (by key and text) are sorted
    by slot, the task call that compares them; ``first`` has the earliest run of
    each, and ``number`` tells which distinct run every run is. ``sent`` marks the
    distinct runs that the slot hears of, the first ``_SENT`` of each key; ``many``
    counts the distinct runs that each of them stands for; ``head`` has the first
    distinct run of each one's key."""

    def __init__(self, documents: pa.Table, length: int, slots: int):
        documents, self.texts = _unpacked(documents)
        self.key, self.hash, self.row, self.start, self.stop = _runs(self.texts, length)
        self.place = documents.column("place").to_numpy()[self.row]
        slot, short = (self.key >> np.uint64(32)) % np.uint64(slots), self.key.astype(np.uint32)
        order = np.lexsort((self.hash, short, slot))  # stable: earlier documents first
        new_key = np.ones(len(order), bool)
        new_key[1:] = False
        for column in (slot, short):
            new_key[1:] |= column[order[1:]] != column[order[:-1]]
        new = new_key.copy()
        new[1:] |= self.hash[order[1:]] != self.hash[order[:-1]]
        self.first = order[new]
        nth = np.arange(len(self.first))
        self.head = np.maximum.accumulate(np.where(new_key[new], nth, 0))
        self.sent = nth - self.head < _SENT
        self.many = (self.sent + np.bincount(self.head[~self.sent], minlength=len(nth)))[self.sent]
        self.number = np.empty(len(order), np.int64)
        self.number[order] = np.cumsum(new) - 1
        first = self.first[self.sent]
        self.short = short[first]
        self.slots, begins = np.unique(slot[first], return_index=True)
        self.bounds = np.append(begins, len(first))

    def answered(self, answers: pa.Table, name: str) -> np.ndarray:
        """A bit of the answers for each distinct run; 0 for those not sent."""
        found = np.zeros(len(self.first), bool)
        found[self.sent] = np.concatenate([np.zeros(0, bool), *[
            np.unpackbits(np.frombuffer(bits, np.uint8), count=n).astype(bool)
            for bits, n in zip(answers.column(name).to_pylist(), np.diff(self.bounds))]])
        return found


def _sent(length: int, slots: int):
    """One row for each slot, with the distinct runs that a bucket has for it."""
    def send(documents: pa.Table) -> pa.Table:
        own = _Bucket(documents, length, slots)
        spans = list(zip(own.bounds[:-1], own.bounds[1:]))
        first = own.first[own.sent]
        texts, places = own.hash[first], own.place[first]
        return pa.table({
            "slot": pa.array(own.slots.astype(np.int32)),
            "bucket": pa.array([documents.column("bucket")[0].as_py()] * len(spans), pa.int32()),
            "keys": pa.array([own.short[a:b].tobytes() for a, b in spans], pa.binary()),
            "texts": pa.array([texts[a:b].tobytes() for a, b in spans], pa.binary()),
            "many": pa.array([pa.compress(own.many[a:b].tobytes(), "zstd", asbytes=True)
                              for a, b in spans], pa.binary()),
            "places": pa.array([pa.compress(places[a:b].tobytes(), "zstd", asbytes=True)
                                for a, b in spans], pa.binary())})
    return send


def _compared(rows: pa.Table, crowd: int) -> pa.Table:
    """Three bits for each run of a slot: ``known`` if an earlier document of
    another bucket has the same text, ``mixed`` if other texts share its key, and
    ``crowded`` if the buckets have more than ``crowd`` runs with that key."""
    keys = rows.column("keys").to_pylist()
    sizes = [len(k) // 4 for k in keys]
    key = np.frombuffer(b"".join(keys), np.uint32)
    text = np.frombuffer(b"".join(rows.column("texts").to_pylist()), np.uint64)
    place, many = (np.frombuffer(b"".join(
        pa.decompress(p, 8 * n, "zstd", asbytes=True)
        for p, n in zip(rows.column(name).to_pylist(), sizes)), np.int64)
        for name in ("places", "many"))
    order = np.lexsort((place, text, key))
    new_key = np.ones(len(key), bool)
    new_key[1:] = key[order[1:]] != key[order[:-1]]
    new_text = new_key.copy()
    new_text[1:] |= text[order[1:]] != text[order[:-1]]
    number = np.cumsum(new_key) - 1
    known, mixed, crowded = np.empty((3, len(key)), bool)
    known[order] = place[order] > place[order[new_text]][np.cumsum(new_text) - 1]
    mixed[order] = np.bincount(number, new_text)[number] > 1
    crowded[order] = np.bincount(number, many[order])[number] > crowd
    ends = np.cumsum(sizes)
    bits = [pa.array([np.packbits(b[e - n:e]).tobytes() for e, n in zip(ends, sizes)], pa.binary())
            for b in (known, mixed, crowded)]
    return pa.table({"slot": rows.column("slot"), "bucket": rows.column("bucket"),
                     "known": bits[0], "mixed": bits[1], "crowded": bits[2]})


def _whole_keys(function):
    """Apply ``function`` to a stream sorted by ``key``, never dividing a key."""
    def apply(batches):
        kept: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            key = batch.column("key").to_numpy()
            whole = int(np.searchsorted(key, key[-1], "left"))
            if kept and (whole or kept[-1].column("key")[-1].as_py() != key[-1]):
                yield from function(pa.Table.from_batches([*kept, batch.slice(0, whole)]))
                kept = []
            elif whole:
                yield from function(pa.Table.from_batches([batch.slice(0, whole)]))
            kept.append(batch.slice(whole))
        if kept:
            yield from function(pa.Table.from_batches(kept))
    return apply


def _binaries(text: np.ndarray, first: np.ndarray, length: int) -> pa.Array:
    """The strings of ``length`` bytes that start at ``first``."""
    windows = np.ndarray((max(0, len(text) - length + 1), length), np.uint8, text, 0, (1, 1))
    offsets = np.arange(len(first) + 1, dtype=np.int32) * np.int32(length)
    return pa.Array.from_buffers(pa.binary(), len(first), [
        None, pa.py_buffer(offsets), pa.py_buffer(windows[first])])


def _texts(length: int, slots: int):
    """Runs that must be compared byte by byte, with their text, those of crowded
    keys window by window; repeats that are certain already, joined where they
    touch, without one."""
    def give(documents: pa.Table, answers: pa.Table) -> pa.Table:
        own = _Bucket(documents, length, slots)
        answers = answers.sort_by("slot")
        known = own.answered(answers, "known")[own.number]
        mixed, crowded = (own.answered(answers, name)[own.head][own.number]
                          for name in ("mixed", "crowded"))
        repeat = known | (own.place > own.place[own.first][own.number])
        ask = np.flatnonzero(mixed & ~crowded & ~repeat)
        texts = [own.texts[r][a:b] for r, a, b in zip(own.row[ask], own.start[ask], own.stop[ask])]
        # Windows of crowded keys: only the earliest document with each one asks.
        crowd = np.flatnonzero(mixed & crowded & ~repeat)
        run, nth = _spread(own.stop[crowd] - own.start[crowd] - length + 1)
        run = crowd[run]
        begin = own.start[run] + nth
        text = np.frombuffer(b"".join(own.texts), np.uint8)
        first = begin + np.cumsum([0, *map(len, own.texts)])[own.row[run]]
        value, again = repeated_windows(text, first, own.place[run], length)
        row = np.concatenate([own.row[repeat], own.row[run[again]]])
        start = np.concatenate([own.start[repeat], begin[again]])
        stop = np.concatenate([own.stop[repeat], begin[again] + length])
        row, start, stop = _joined(row, start, stop)
        run, begin, first, value = run[~again], begin[~again], first[~again], value[~again]
        bucket = documents.column("bucket")[0].as_py() if documents.num_rows else 0
        # Certain repeats are compared with nothing, so their keys only spread them.
        spread = _mixed((row + (bucket << 32)).astype(np.uint64) * np.uint64(_ODD))
        return pa.table({
            "key": pa.array(np.concatenate([spread, own.key[ask], value]).view(np.int64)),
            "bucket": pa.array(np.full(len(row) + len(ask) + len(run), bucket, np.int32)),
            "row": pa.array(np.concatenate([row, own.row[ask], own.row[run]]).astype(np.int32)),
            "start": pa.array(np.concatenate([start, own.start[ask], begin]).astype(np.int32)),
            "stop": pa.array(np.concatenate([stop, own.stop[ask], begin + length]).astype(np.int32)),
            "text": pa.chunked_array([pa.nulls(len(row), pa.binary()), pa.array(texts, pa.binary()),
                                      _binaries(text, first, length)]).combine_chunks(),
            "place": pa.array(np.concatenate([np.zeros(len(row), np.int64), own.place[ask],
                                              own.place[run]]))})
    return give


def _spread(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """0 ``sizes[0]`` times, 1 ``sizes[1]`` times, ..., and the count within each."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def _joined(row: np.ndarray, start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, ...]:
    """The same spans, as one where they touch or overlap in a row."""
    order = np.lexsort((start, row))
    row, start = row[order], start[order]
    reach = np.maximum.accumulate(row << 32 | stop[order])  # furthest stop so far
    begins = np.ones(len(row), bool)
    begins[1:] = (row[1:] << 32 | start[1:]) > reach[:-1]
    begins = np.flatnonzero(begins)
    stop = reach[np.append(begins[1:], len(row))[:len(begins)] - 1] & 0xFFFFFFFF
    return row[begins], start[begins], stop


def repeated_windows(text: np.ndarray, first: np.ndarray, place: np.ndarray,
                     length: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each window starting at ``first``, and whether it also occurs at a
    smaller place."""
    if not len(first):
        return np.zeros(0, np.uint64), np.zeros(0, bool)
    words = _words(text)
    offsets = [*range(0, length - 7, 8), length - 8]
    value = np.zeros(len(first), np.uint64)
    for offset in offsets:
        value = _mixed(value * np.uint64(_ODD) + words[first + offset])
    order = np.argsort(value, kind="stable")
    first, place = first[order], place[order]
    new = np.zeros(len(order), bool)
    new[:1] = True
    for offset in offsets:  # equal hashes count only if all bytes are equal
        part = words[first + offset]
        new[1:] |= part[1:] != part[:-1]
    group = np.cumsum(new) - 1
    least = np.minimum.reduceat(place, np.flatnonzero(new))
    repeated = np.zeros(len(order), bool)
    repeated[order] = least[group] < place
    return value, repeated


def _answers(length: int):
    """Repeated spans among runs with texts; spans without a text pass."""
    def answer(rows: pa.Table):
        known = rows.filter(pc.is_null(rows.column("text")))
        asked = rows.filter(pc.is_valid(rows.column("text")))
        if known.num_rows:
            yield from known.select(["bucket", "row", "start", "stop"]).to_batches()
        if not asked.num_rows:
            return
        texts = asked.column("text").to_pylist()
        sizes = np.array([len(t) for t in texts])
        run, nth = _spread(sizes - length + 1)
        _, repeated = repeated_windows(
            np.frombuffer(b"".join(texts), np.uint8), (np.cumsum(sizes) - sizes)[run] + nth,
            asked.column("place").to_numpy()[run], length)
        run, nth = run[repeated], nth[repeated]
        begins = np.ones(len(run), bool)
        begins[1:] = (np.diff(run) != 0) | (np.diff(nth) != 1)
        begins = np.flatnonzero(begins)
        last = (np.append(begins[1:], len(run)) - 1)[:len(begins)]
        asked = asked.select(["bucket", "row", "start"]).take(pa.array(run[begins]))
        start = asked.column("start").to_numpy()
        yield pa.RecordBatch.from_arrays(
            [asked.column("bucket").combine_chunks(), asked.column("row").combine_chunks(),
             pa.array(start + nth[begins], pa.int32()),
             pa.array(start + nth[last] + length, pa.int32())],
            names=["bucket", "row", "start", "stop"])

    return _whole_keys(answer)


def _whole_characters(text: np.ndarray, gone: np.ndarray) -> np.ndarray:
    """``gone`` with all bytes of every UTF-8 character that loses one."""
    first = (text & 0xC0) != 0x80
    return np.logical_or.reduceat(gone, np.flatnonzero(first))[np.cumsum(first) - 1]


def _cut(characters: bool, documents: pa.Table, spans: pa.Table) -> pa.Table:
    """The documents of one bucket without the spans."""
    documents, texts = _unpacked(documents)
    row, start, stop = (spans.column(c).to_numpy() for c in ("row", "start", "stop"))
    order = np.argsort(row, kind="stable")
    bounds = np.searchsorted(row[order], np.arange(documents.num_rows + 1))
    kept, removed, many = [], [], []
    for i, text in enumerate(texts):
        own = order[bounds[i]:bounds[i + 1]]
        if not len(own):
            kept.append(text)
            removed.append(0)
            many.append(0)
            continue
        depth = np.zeros(len(text) + 1, np.int32)
        np.add.at(depth, start[own], 1)
        np.add.at(depth, stop[own], -1)
        gone = np.cumsum(depth)[:-1] > 0
        data = np.frombuffer(text, np.uint8)
        if characters:
            gone = _whole_characters(data, gone)
        kept.append(data[~gone].tobytes())
        removed.append(int(gone.sum()))
        many.append(int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()))
    return pa.table({
        "carried": documents.column("carried"), "n_bytes": documents.column("n_bytes"),
        "n_removed": pa.array(removed, pa.int64()), "n_spans": pa.array(many, pa.int64()),
        "kept": pa.array(kept, pa.binary())})


def remove_repeats(docs: DataFrame, carried: str = "doc_id", key: str = "doc_id",
                   text: str = "text", length: int = 50, characters: bool = False) -> DataFrame:
    """Cut from every text the bytes that an earlier document already has.

    Returns column ``carried``, ``n_bytes`` (UTF-8), ``n_removed``, ``n_spans``
    (maximal removed runs) and ``kept`` (the remaining bytes). With ``characters``,
    a character that loses some of its bytes goes whole. Strings are judged
    on the input, not on what is left. Null texts count as empty; rows with a
    null key come after all others, and rows with the same key do not count as
    earlier than each other; an empty table gives an empty result.
    """
    if length < _PART:
        raise ValueError(f"length must be {_PART} or more")
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    buckets = total // _BUCKET + 1
    documents = docs.select(
        F.col(carried).alias("carried"), F.coalesce(F.col(key).cast("bigint"), F.lit(_LAST))
        .alias("place"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text")
    ).withColumn("bucket", F.pmod(F.xxhash64("place", "text"), F.lit(buckets)).cast("int"))
    slots = total // _SLOT + 1
    crowd = min(_CROWD, max(1024, total // 100_000))  # in a small corpus, fewer crowd a task
    kind = documents.schema["carried"].dataType.simpleString()
    packed = map_batches(documents.withColumn("n_bytes", F.length("text").cast("bigint")), _packed,
                         f"carried {kind}, place bigint, text binary, bucket int, n_bytes bigint")
    sent = packed.groupBy("bucket").applyInArrow(
        _sent(length, slots),
        "slot int, bucket int, keys binary, texts binary, many binary, places binary")
    answers = sent.groupBy("slot").applyInArrow(
        lambda rows: _compared(rows, crowd),
        "slot int, bucket int, known binary, mixed binary, crowded binary")
    asked = packed.groupBy("bucket").cogroup(answers.groupBy("bucket")).applyInArrow(
        _texts(length, slots),
        "key bigint, bucket int, row int, start int, stop int, text binary, place bigint")
    spans = map_batches(asked.repartition("key").sortWithinPartitions("key"), _answers(length),
                        "bucket int, row int, start int, stop int")
    return packed.groupBy("bucket").cogroup(spans.groupBy("bucket")).applyInArrow(
        lambda left, right: _cut(characters, left, right), f"carried {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"
    ).withColumnRenamed("carried", carried)


def without_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """``docs`` with their texts cut by ``remove_repeats``; characters that lost
    some of their bytes go whole. Documents that lost all of their text go."""
    # The text travels once, as what is cut; only whether it was null goes beside it.
    names = {c: f"c{i}" for i, c in enumerate(docs.columns) if c != "text"}
    others = [F.col(f"`{c}`").alias(name) for c, name in names.items()]
    rows = docs.select(F.struct(F.struct(*others).alias("row"), F.isnull("text").alias("null"))
                       .alias("carried"), "doc_id", "text")
    cut = remove_repeats(rows, "carried", length=length, characters=True).where(
        "n_removed = 0 or length(kept) > 0")
    text = F.when(~F.col("carried.null"), F.col("kept").cast("string"))
    return cut.select(*[(F.col(f"carried.row.{names[c]}") if c in names else text).alias(c)
                        for c in docs.columns])


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of earlier ones."""
    cut = remove_repeats(read_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans",
                      F.sha2("kept", 256).alias("kept_sha256"))
