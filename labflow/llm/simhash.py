"""Near-duplicate documents by SimHash fingerprints.

A document's 64-bit fingerprint is the majority vote of its shingles' hashes.
Documents whose fingerprints differ in few bits are linked. Two fingerprints
within the radius agree on some of the equal blocks that the 64 bits are cut
into, so only fingerprints that share such blocks are compared. Comparisons
are bit-sliced: the fingerprints of a group are stored as 64 bit planes, one
machine word holds the same bit of 64 fingerprints, carry-save counters add up
64 distances at once, and a query is abandoned as soon as all of its distances
exceed the radius.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from labflow.llm.components import connected_components, local_components
from labflow.llm.encoding import even_batches
from labflow.llm.tables import map_batches, read_table
from labflow.session import materialize

_TILE = 2048  # fingerprints compared with each other in one go
_PLANES_AT_ONCE = 8  # bit planes added between two looks at the distances


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of a text: words are split at white space, A-Z lower-cased."""
    from xxhash import xxh64_intdigest

    words = text.lower().split()  # bytes: ASCII letters and white space only
    if not words:
        return 0
    parts = zip(*(words[i:] for i in range(shingle))) if len(words) > shingle else [words]
    hashes = np.array([xxh64_intdigest(b" ".join(p), 42) for p in parts], "<u8")
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Plane b, word w: bit b of the values 64 w to 64 w + 63."""
    padded = np.zeros(-(-len(values) // 64) * 64, "<u8")
    padded[:len(values)] = values
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.packbits(bits.T.copy(), axis=1, bitorder="little").view("<u8")


def close_pairs(values: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """All i, j with i > j whose values differ in at most ``radius`` bits."""
    planes = bit_planes(values)
    masks = np.where(np.unpackbits(values.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1,
                                   bitorder="little"), ~np.uint64(0), np.uint64(0)).astype("<u8")
    rows = np.arange(len(values))
    counters = [np.zeros((len(rows), planes.shape[1]), "<u8")
                for _ in range(max(1, radius.bit_length()))]
    over = np.zeros_like(counters[0])
    for first in range(0, 64, _PLANES_AT_ONCE):
        for plane in range(first, first + _PLANES_AT_ONCE):
            carry = planes[plane][None, :] ^ masks[rows, plane][:, None]
            for counter in counters:  # carry-save addition of one bit to 64 distances
                counter ^= carry
                carry &= ~counter
            over |= carry
        equal, more = ~over, over.copy()  # more: distance > radius
        for k in reversed(range(len(counters))):
            if radius >> k & 1:
                equal &= counters[k]
            else:
                more |= equal & counters[k]
                equal &= ~counters[k]
        alive = (~more).any(axis=1)
        if not alive.all():
            rows, over, more = rows[alive], over[alive], more[alive]
            counters = [c[alive] for c in counters]
        if not len(rows):
            break
    found_i, found_j = [rows[:0]], [rows[:0]]
    for at in range(0, len(rows), 256):
        near = np.unpackbits((~more[at:at + 256]).view(np.uint8), axis=1, bitorder="little")
        i, j = np.nonzero(near[:, :len(values)])
        keep = j < rows[at + i]
        found_i.append(rows[at + i[keep]])
        found_j.append(j[keep])
    return np.concatenate(found_i), np.concatenate(found_j)


def _agreeing_blocks(radius: int) -> list[int]:
    """Bit masks such that any two values within ``radius`` agree on one of them.

    The bits are cut into radius + 2 blocks; values within the radius agree on
    two of these at least. Two blocks tell values apart far better than one.
    """
    cuts = [64 * i // (radius + 2) for i in range(radius + 3)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    return [a | b for a, b in combinations(blocks, 2)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def fingerprint_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (``a``, ``b``) that connect the distinct fingerprints in column
    ``print`` as all pairs within ``radius`` bits would: for each compared group
    a spanning star of each of its components, not all of its pairs."""
    masks = F.array(*[F.lit(_signed(m)) for m in _agreeing_blocks(radius)])
    keyed = prints.select("print", F.posexplode(masks).alias("band", "mask")).select(
        "print", "band", F.col("print").bitwiseAND(F.col("mask")).alias("bits"))
    # Buckets too large for one comparison are cut into slices, and each pair of
    # slices is compared by a task of its own.
    large = keyed.groupBy("band", "bits").count().where(F.col("count") > _TILE).select(
        "band", "bits", F.ceil(F.col("count") / F.lit(_TILE)).cast("int").alias("slices"))
    sliced = keyed.join(large, ["band", "bits"], "left").withColumn(
        "slices", F.coalesce("slices", F.lit(1))).withColumn(
        "own", F.pmod(F.xxhash64("print"), "slices").cast("int")).select(
        "print", "band", "bits", "own", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
        .alias("other"))
    group = [F.col("band"), F.col("bits"), F.least("own", "other").alias("low"),
             F.greatest("own", "other").alias("high")]
    tiles = sliced.select("print", F.xxhash64(*group).alias("tile"))
    tiles = tiles.repartition("tile").sortWithinPartitions("tile")

    def compare(batches):
        kept_print, kept_tile = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            prints = np.concatenate([kept_print, batch.column("print").to_numpy()])
            tile = np.concatenate([kept_tile, batch.column("tile").to_numpy()])
            whole = int(np.searchsorted(tile, tile[-1], "left")) if len(tile) else 0
            yield from _linked(prints[:whole], tile[:whole], radius)
            kept_print, kept_tile = prints[whole:], tile[whole:]
        yield from _linked(kept_print, kept_tile, radius)

    return map_batches(tiles, compare, "a bigint, b bigint")


def _linked(prints: np.ndarray, tile: np.ndarray, radius: int):
    """Links within sorted tiles. Small tiles are compared together: what is
    found between two of them is a true link as well."""
    if len(prints) < 2:
        return
    starts = np.flatnonzero(np.diff(tile, prepend=tile[0] - 1))
    sizes = np.diff(starts, append=len(tile))
    several = np.repeat(sizes > 1, sizes)
    prints, sizes = prints[several], sizes[sizes > 1]
    pack = np.repeat((np.cumsum(sizes) - sizes) // _TILE, sizes)
    cuts = np.flatnonzero(np.diff(pack)) + 1
    for part in np.split(prints, cuts) if len(prints) else []:
        part = np.unique(part)
        i, j = close_pairs(part.view(np.uint64), radius)
        label = local_components(len(part), i, j)
        linked = np.flatnonzero(label != np.arange(len(part)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(part[linked]), pa.array(part[label[linked]])], names=["a", "b"])


def simhash_groups(docs: DataFrame, key: str = "doc_id", text: str = "text",
                   shingle: int = 3, radius: int = 2) -> DataFrame:
    """``key``, ``fingerprint`` (a long) and ``component_id`` of every row.

    ``component_id`` is the smallest key that links of at most ``radius`` bits
    reach, the row's own included. Texts with fewer words than ``shingle`` are
    hashed whole; null texts and texts without words have fingerprint 0 and are
    linked like any other. Null keys never name a group that has another key;
    repeated rows are kept; other columns are not read; an empty table gives an
    empty result.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text"))

    def prints(batches):
        for batch in even_batches(batches, "text"):
            values = [fingerprint(t or b"", shingle) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(np.array(values, np.uint64).view(np.int64))],
                names=["key", "print"])

    kind = rows.schema["key"].dataType.simpleString()
    marked = materialize(map_batches(rows, prints, f"key {kind}, print bigint"), "fingerprints")
    distinct = materialize(marked.groupBy("print").agg(F.min("key").alias("first")),
                           "distinct-fingerprints")
    roots = connected_components(fingerprint_links(distinct, radius))
    rooted = distinct.join(roots, distinct["print"] == roots["node"], "left").select(
        "print", "first", F.coalesce("root", "print").alias("root"))
    groups = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(groups, "root").select("print", "component_id")
    return marked.join(named, "print").select(
        F.col("key").alias(key), F.col("print").alias("fingerprint"), "component_id")


def hex_digits(value: Column) -> Column:
    """A long as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(value), 16, "0"))


def keep_one_per_group(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """``docs`` without near-duplicates: of each group the row whose ``doc_id``
    names it stays (one of them, if the id is repeated; rows without an id stay
    if their group has no id: one of them)."""
    numbered = materialize(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    ids = numbered.select(F.struct("doc_id", "_row").alias("id"), "text")
    groups = simhash_groups(ids.select(F.struct(
        F.col("id.doc_id").isNull().alias("none"), "id.doc_id", "id._row").alias("id"), "text"),
        "id", "text", shingle, radius)
    first = groups.where(F.col("id") == F.col("component_id")).select(F.col("id._row").alias("_row"))
    return numbered.join(first, "_row", "left_semi").select(*docs.columns)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash_groups(read_table(spark, folder, "documents"), shingle=3, radius=2)
    return groups.withColumn("fingerprint", hex_digits(F.col("fingerprint")))
