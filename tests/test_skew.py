"""Skew-safe helpers equal their plain formulations, whatever the partitioning."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window, functions as F

from labflow.operators.skew import attach_many, number_within_groups
from tests.conftest import normalized

KEYS = st.one_of(st.none(), st.sampled_from(["hot", "a", "b", "c"]))


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(KEYS, st.integers(0, 50)), min_size=0, max_size=60,
                unique=True),
       st.integers(1, 6))
def test_number_within_groups_equals_row_number(spark, rows, parts):
    df = spark.createDataFrame(rows, "k string, v long").repartition(parts)
    order = [F.col("v").asc()]
    got = normalized(number_within_groups(df, "k", order).collect())
    window = Window.partitionBy("k").orderBy("v")
    want = normalized(df.withColumn("line", F.row_number().over(window)).collect())
    assert got == want


def test_attach_many_equals_left_outer_join(spark):
    rng = random.Random(7)
    one = spark.createDataFrame([(i, f"p{i}") for i in range(30)] + [(None, "none")],
                                "id long, name string")
    many_rows = [(rng.choice([0, 0, 0, 1, 2, 5, 40, None]), j) for j in range(200)]
    many = spark.createDataFrame(many_rows, "pid long, j long").repartition(5)
    got = normalized(attach_many(one, "id", many, "pid").collect())
    want = normalized(one.join(many, one["id"] == many["pid"], "left").collect())
    assert got == want
