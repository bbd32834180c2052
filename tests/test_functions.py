"""Column functions: keys, prefixes, stems, names, dates, CSV text, casts."""

from __future__ import annotations

import csv
import datetime as dt
import io

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labflow.functions import (
     file_stem, parse_created_date, project_key,
    quote_prefix, strict_cast,
)


def _one(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_project_key_is_null_when_a_part_is_null(spark):
    got = _one(spark, [("Q1", "rna seq"), ("Q1", None), (None, "x"), ("Q1", "")],
               "q string, t string", project_key(F.col("q"), F.col("t")))
    assert got == ["Q1_rna seq", None, None, "Q1_"]


@pytest.mark.parametrize("entry,prefix", [
    ("QT1_rnaseq", "QT1"), ("QT1-chip seq", "QT1"), ("QT1", "QT1"), ("_x", ""),
    ("-x", ""), ("q2_edge", "q2"), ("A-B_C", "A"), (None, None), ("", ""),
])
def test_quote_prefix(spark, entry, prefix):
    assert _one(spark, [(entry,)], "e string", quote_prefix(F.col("e"))) == [prefix]


def test_file_stem_replaces_only_spaces(spark):
    got = _one(spark, [("a b/c-d\tx",), (None,)], "k string", file_stem(F.col("k")))
    assert got == ["a_b/c-d\tx", None]


def test_parse_created_date_from_text(spark):
    rows = [("2020-03-05 10:00:00",), (None,), ("",), ("2020-03-05",),
            ("2020-03-05 23:59:59.123456",)]
    got = _one(spark, rows, "d string", parse_created_date(F.col("d"), T.StringType()))
    assert got == [dt.date(2020, 3, 5), None, None, dt.date(2020, 3, 5), dt.date(2020, 3, 5)]


def test_parse_created_date_fails_on_junk(spark):
    with pytest.raises(Exception, match="not a date"):
        _one(spark, [("junk",)], "d string", parse_created_date(F.col("d"), T.StringType()))


def test_parse_created_date_keeps_the_stored_day(spark):
    ts = dt.datetime(2021, 3, 15, 23, 30)
    df = spark.createDataFrame([(ts,)], "t timestamp_ntz")
    got = df.select(parse_created_date(F.col("t"), T.TimestampNTZType())).first()[0]
    assert got == dt.date(2021, 3, 15)


def _python_csv(values):
    buf = io.StringIO()
    csv.writer(buf, lineterminator="\n").writerow(["" if v is None else v for v in values])
    return buf.getvalue().rstrip("\n")


ODD_VALUES = ["plain", "a,b", 'say "hi"', "two\nlines", "carriage\rreturn", "  outer  ",
              "back\\slash", "µ micro", "", None, 'mixed, "all"\n']


def test_strict_cast_fails_on_values_that_do_not_fit(spark):
    df = spark.createDataFrame([("1.5",), (None,), ("two",)], "x string")
    with pytest.raises(Exception, match="not a number"):
        df.select(strict_cast(F.col("x"), T.FloatType(), "lanes")).collect()
    ok = spark.createDataFrame([("1.5",), (None,), ("NaN",)], "x string")
    assert [r[0] for r in ok.select(strict_cast(F.col("x"), T.FloatType(), "l")).collect()] \
        == [1.5, None, None]
