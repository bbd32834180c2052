"""Creation-date parsing."""

from __future__ import annotations

from pyspark.sql import Column, functions as F
from pyspark.sql import types as T

# Text forms accepted for a creation time: a date with an optional time of day
# and optional fractional seconds (1 to 9 digits).
CREATED_TEXT_FORMAT = "yyyy-MM-dd[ HH:mm:ss[.SSSSSSSSS]]"


def parse_created_date(col: Column, source_type: T.DataType) -> Column:
    """Turn a stored creation time into the DATE of its day.

    Timestamps without a time zone and dates keep their calendar day; a zoned
    timestamp takes its day in the session time zone. Text is
    parsed as ``yyyy-MM-dd HH:mm:ss`` (a bare date and fractional seconds are
    accepted too); NULL and empty text give NULL, and any other text fails the
    job with the offending value in the message, whatever the ANSI setting.
    """
    if isinstance(source_type, (T.DateType, T.TimestampNTZType)):
        return F.to_date(col)
    if isinstance(source_type, T.TimestampType):
        # A zoned instant: its day in the session time zone, as Spark reads it.
        return F.to_date(col)
    if isinstance(source_type, T.StringType):
        text = F.nullif(col, F.lit(""))
        parsed = F.to_date(F.try_to_timestamp(text, F.lit(CREATED_TEXT_FORMAT)))
        return F.when(text.isNull(), F.lit(None).cast("date")).otherwise(
            F.coalesce(parsed, F.raise_error(
                F.concat(F.lit("date_created is not a date: "), text)).cast("date")))
    raise TypeError(f"date_created cannot be read from {source_type.simpleString()}")
