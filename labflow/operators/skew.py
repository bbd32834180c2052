"""Join and numbering patterns that stay balanced when one key is hot.

One project may hold a large share of all samples and libraries. A plain
left outer join ``project LEFT JOIN sample`` puts that project's samples on
the build side of one task; a window partitioned by project key sorts all of
its rows in one task. The helpers here keep every task bounded instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from labflow.session import materialize

_ROW_BITS = 33  # monotonically_increasing_id: partition id above bit 33


def attach_many(one: DataFrame, one_key: str, many: DataFrame, many_key: str) -> DataFrame:
    """``one LEFT JOIN many`` computed as an inner join plus the unmatched rows.

    The large ``many`` side is the streamed side of the inner join, so adaptive
    execution may split a hot key's partition; the rows of ``one`` without a
    match come from an anti join against distinct keys (aggregated map-side).
    The result equals the left outer join: ``many``'s columns are NULL for
    unmatched rows of ``one``.
    """
    matched = many.join(one, many[many_key] == one[one_key], "inner")
    keys = many.where(F.col(many_key).isNotNull()).select(
        F.col(many_key).alias("_matched_key")).distinct()
    unmatched = one.join(keys, one[one_key] == keys["_matched_key"], "left_anti")
    for field in many.schema.fields:
        if field.name not in unmatched.columns:
            unmatched = unmatched.withColumn(field.name, F.lit(None).cast(field.dataType))
    return matched.select(*[F.col(c) for c in unmatched.columns]).unionByName(unmatched)


def number_within_groups(df: DataFrame, key: str, order: list[Column],
                         line: str = "line") -> DataFrame:
    """Add ``line``: 1-based position of each row within its ``key`` group.

    NULL keys form one group.
    ``order`` must be a total order of the rows (no ties). Rows are range-
    partitioned on (key, order), so a hot group spans many tasks; each row's
    index inside its task comes from ``monotonically_increasing_id`` after
    sorting, and per-task group offsets are summed over a small table with one
    row per (task, group). No task ever holds more than its range.
    """
    spec = [F.col(key).asc_nulls_first()] + order
    ranged = (df.repartitionByRange(*spec).sortWithinPartitions(*spec)
              .withColumn("_mid", F.monotonically_increasing_id()))
    ranged = materialize(ranged, "numbered-rows")
    mask = (1 << _ROW_BITS) - 1
    ranged = (ranged.withColumn("_part", F.shiftright(F.col("_mid"), _ROW_BITS))
              .withColumn("_idx", F.col("_mid").bitwiseAND(F.lit(mask))))
    per_part = ranged.groupBy("_part", key).agg(
        F.min("_idx").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(key).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = per_part.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    offsets = offsets.withColumnRenamed("_part", "_o_part").withColumnRenamed(key, "_o_key")
    cond = (F.col("_part") == F.col("_o_part")) & F.col(key).eqNullSafe(F.col("_o_key"))
    joined = ranged.join(offsets, cond, "inner")
    return (joined.withColumn(line, F.col("_idx") - F.col("_first") + F.col("_offset") + 1)
            .drop("_mid", "_part", "_idx", "_first", "_offset", "_o_part", "_o_key"))
