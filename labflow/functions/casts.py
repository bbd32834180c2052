"""Casts that fail loudly on values that do not fit."""

from __future__ import annotations

from pyspark.sql import Column, functions as F
from pyspark.sql import types as T


def blank_to_null(col: Column, source: T.DataType) -> Column:
    """NULL for what a spreadsheet gives for a blank cell: NaN, or blank text
    where the target is not text."""
    if isinstance(source, (T.FloatType, T.DoubleType)):
        return F.when(~F.isnan(col), col)
    if isinstance(source, T.StringType):
        return F.when(col.rlike(r"[^\s\p{Z}\x{85}]"), col)
    return col


def strict_cast(col: Column, target: T.DataType, label: str) -> Column:
    """Cast ``col`` to ``target``; NULL stays NULL, a value that does not fit fails.

    Works the same with ANSI mode on or off. Floating-point NaN becomes NULL
    (a blank spreadsheet cell arrives as NaN).
    """
    if isinstance(target, (T.FloatType, T.DoubleType)):
        as_double = col.try_cast("double")
        checked = F.when(col.isNull(), F.lit(None).cast("double")).otherwise(
            F.coalesce(as_double, F.raise_error(F.concat(
                F.lit(f"{label}: not a number: "), col.cast("string"))).cast("double")))
        return F.when(F.isnan(checked), F.lit(None)).otherwise(checked).cast(target)
    if isinstance(target, T.StringType):
        return col.cast(target)
    converted = col.try_cast(target)
    return F.when(col.isNull(), F.lit(None).cast(target)).otherwise(
        F.coalesce(converted, F.raise_error(F.concat(
            F.lit(f"{label}: does not fit {target.simpleString()}: "),
            col.cast("string"))).cast(target)))
