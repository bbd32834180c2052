"""Blank spreadsheet cells, long numbers and fractional seconds."""

import datetime

import numpy as np
from pyspark.sql import functions as F, types as T
from labflow.functions.dates import parse_created_date
from labflow.operators.audits import sample_counts_by_quote
from labflow.sources.conform import conform
from labflow.sources.workbooks import _number_text


def test_whole_numbers_keep_all_digits():
    assert _number_text("9007199254740993") == "9007199254740993"
    assert _number_text("12345678901234567890") == "12345678901234567890"
    assert _number_text("3.0") == "3"
    assert _number_text("0.25") == "0.25"


def test_blank_cells_become_null(spark):
    schema = T.StructType([T.StructField("text", T.StringType()),
                           T.StructField("lanes", T.FloatType())])
    rows = spark.createDataFrame([(float("nan"), ""), (2.5, " "), (1.5, "0.25"), (0.5, "\t\u00a0\n")],
                                 "a double, b string")
    got = [tuple(r) for r in conform(rows, schema, "sheet").collect()]
    assert got == [(None, None), ("2.5", None), ("1.5", 0.25), ("0.5", None)]


def test_nine_fractional_digits(spark):
    rows = spark.createDataFrame([("2020-03-05 10:00:00.000000001",), ("2020-03-05 10:00:00.5",),
                                  ("2020-03-05",)], "t string")
    days = {r[0] for r in rows.select(parse_created_date(F.col("t"), T.StringType())).collect()}
    assert days == {datetime.date(2020, 3, 5)}


def test_estimates_of_many_small_groups_stay_within_five_percent(spark):
    # Made up: 3000 quotes of 1 to 30 samples each.
    project = spark.range(3000).selectExpr(
        "id", "concat('QT', id) quote_id", "'t' project_tag", "date'2021-01-01' date_created")
    sample = project.selectExpr("id project_id", "explode(sequence(1, 1 + id % 30)) k").selectExpr(
        "project_id", "concat('SX', project_id, '-', k) sample_id")
    registry = spark.createDataFrame([], "project_igf_id string")
    exact, close = (sample_counts_by_quote(project, sample, registry, approximate=a)
                    for a in (False, True))
    both = exact.join(close.withColumnRenamed("n", "estimate"), "quote_id")
    assert both.count() == 3000
    assert both.where("abs(estimate - n) > 0.05 * n").count() == 0
