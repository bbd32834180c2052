"""Arrange a wide table in sorted ranges of its project and row id.

Database tables have many columns with few different values. Sorted column by
column and compressed, such rows take a fraction of the room they need one by
one, so they travel to their range in compressed blocks.
"""

from __future__ import annotations

import io
import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, functions as F

# Functions of this module run inside executor tasks: ship them by value, so
# executors need not have this package on their Python path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RANGE_ROWS = 250_000
# A task holds this many bytes of rows before it packs them.
BLOCK_BYTES = 128 * 1024 * 1024
_PICKS = 200  # rows looked at for each range, to place its bounds
_FIRST = -2**63  # rows without a project come first


def _bounds(table: DataFrame, project: Column, range_rows: int) -> list[tuple[int, int]]:
    """First (project, id) of each range but the first; ranges have about equally many rows."""
    rows = table.count()
    ranges = -(-rows // range_rows)
    if ranges < 2:
        return []
    keys = table.select(F.coalesce(project, F.lit(_FIRST)), "id")
    picked = sorted(map(tuple, keys.sample(min(1.0, _PICKS * ranges / rows), seed=1).collect()))
    return sorted({picked[len(picked) * i // ranges] for i in range(1, ranges)}) if picked else []


def _pack(bounds: list[tuple[int, int]], block_bytes: int,
          batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sort rows by their last column (the project) and id; one compressed block a range."""
    def packed(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(held)
        projects, ids = (rows[name].to_numpy() for name in (rows.column_names[-1], "id"))
        order = np.lexsort((ids, projects))
        rows, projects, ids = rows.take(order).drop_columns(rows.column_names[-1]), \
            projects[order], ids[order]
        cuts = [0]
        for project, row_id in bounds:
            low, high = np.searchsorted(projects, project), np.searchsorted(
                projects, project, "right")
            cuts.append(int(low + np.searchsorted(ids[low:high], row_id)))
        for number, (start, stop) in enumerate(zip(cuts, [*cuts[1:], len(ids)])):
            if start < stop:
                sink = io.BytesIO()
                pq.write_table(rows.slice(start, stop - start), sink, compression="zstd")
                yield pa.RecordBatch.from_pydict({
                    "range": pa.array([number], pa.int32()),
                    "block": pa.array([sink.getvalue()], pa.binary())})

    held, size = [], 0
    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            size += batch.nbytes
        if size >= block_bytes:
            yield from packed(held)
            held, size = [], 0
    if held:
        yield from packed(held)


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in batch["block"]:
            yield from pq.read_table(io.BytesIO(block.as_py())).to_batches(max_chunksize=10_000)


def sorted_ranges(table: DataFrame, project: Column, range_rows: int = RANGE_ROWS,
                  block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The rows of ``table``, one partition a range of (``project``, ``id``), sorted.

    Both are whole numbers, and every row has an id. A project with a large share
    of all rows spreads over several ranges.
    """
    bounds = _bounds(table, project, range_rows)
    keyed = table.withColumn("_range_project", F.coalesce(project, F.lit(_FIRST)))
    blocks = keyed.mapInArrow(partial(_pack, bounds, block_bytes), "range int, block binary")
    return (blocks.repartitionById(len(bounds) + 1, F.col("range"))
            .mapInArrow(_unpack, table.schema).sortWithinPartitions(project, "id"))
