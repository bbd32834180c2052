"""Reading corpus tables, Arrow functions with bounded batches, and joins and
rankings that withstand very common keys."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

BATCH_BYTES = "16m"  # most bytes of one Arrow batch sent to a Python worker


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def map_batches(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]],
                                                  Iterator[pa.RecordBatch]],
                schema: str) -> DataFrame:
    """``mapInArrow`` with batches bounded by bytes, so long texts fit in memory."""
    spark = df.sparkSession
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return df.mapInArrow(function, schema)


def join_counts(rows: DataFrame, counts: DataFrame, key: str, n: str = "n") -> DataFrame:
    """``rows`` with the row of ``counts`` that has their ``key``, whatever the skew.

    ``counts`` holds every key once, with the number of its rows in ``n``. Keys
    with over a thousandth of all rows can't be more than a thousand: these are
    broadcast, so their rows stay where they are. All others meet by a shuffle.
    """
    total = counts.agg(F.sum(n)).first()[0] or 0
    common = F.broadcast(counts.where(F.col(n) * 1000 > total))
    rest = rows.join(common.select(key), key, "left_anti")
    return rows.join(common, key).unionByName(rest.join(counts, key))


def best_rows(rows: DataFrame, group: str, order: list[Column], k: int,
              spread: str) -> DataFrame:
    """The first ``k`` rows of each group by ``order``, with their ``rank`` from 1.

    A group is first thinned out in slots (rows dealt by a hash of the column
    ``spread``), so a large one never meets in a single task.
    """
    slotted = rows.withColumn("_slot", F.pmod(F.xxhash64(spread), F.lit(256)))
    for parts in ([group, "_slot"], [group]):
        window = Window.partitionBy(*parts).orderBy(*order)
        slotted = slotted.withColumn("rank", F.row_number().over(window)).where(
            F.col("rank") <= k)
    return slotted.drop("_slot")
