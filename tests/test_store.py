"""The stored copy of the database: exact, logged, and never half new."""

from __future__ import annotations

import datetime as dt
from functools import partial

import pytest
from pyspark.sql import functions as F

from labflow.operators.ranges import BLOCK_BYTES, _pack, sorted_ranges
from labflow.plans.store import read_store, refresh_store

PROJECTS = "id bigint, quote_id string, note string"
SAMPLES = "id bigint, project_id bigint, name string"


def extract(spark, projects, samples):
    return {"projects": spark.createDataFrame(projects, PROJECTS),
            "samples": spark.createDataFrame(samples, SAMPLES)}


def content(spark, root):
    return [sorted(map(tuple, read_store(spark, root, name).collect()))
            for name in ("projects", "samples")]


def test_refresh(spark, tmp_path):
    root = str(tmp_path / "store")
    with pytest.raises(FileNotFoundError):
        read_store(spark, root, "projects")
    first = ([(1, "Q1", None), (2, "Q2", ""), (3, None, "x")],
             [(1, 1, "a"), (2, 1, "b"), (3, None, "c"), (4, 2, "d")])
    log = refresh_store(spark, root, extract(spark, *first))
    assert {r.change for r in log.collect()} == {"insert"} and log.count() == 7

    second = ([(1, "Q1", ""), (2, "Q2", ""), (4, "Q4", "y")],
              [(1, 2, "a"), (3, None, "c "), (4, 2, "d"), (5, 1, None)])
    tables = extract(spark, *second)
    broken = {**tables, "samples": tables["samples"].withColumn(
        "name", F.when(F.col("id") == 4, F.raise_error(F.lit("stopped"))).otherwise("z"))}
    with pytest.raises(Exception, match="stopped"):
        refresh_store(spark, root, broken)
    assert content(spark, root) == [sorted(t, key=lambda r: r[0]) for t in first]

    log = refresh_store(spark, root, tables)
    assert sorted(map(tuple, log.collect())) == [
        ("projects", 1, "update", 1), ("projects", 3, "delete", 3),
        ("projects", 4, "insert", 4), ("samples", 1, "update", 2), ("samples", 2, "delete", 1),
        ("samples", 3, "update", None), ("samples", 5, "insert", 1)]
    assert content(spark, root) == [sorted(t, key=lambda r: r[0]) for t in second]
    assert refresh_store(spark, root, tables).count() == 0


def test_rows_lie_in_sorted_ranges_and_travel_compressed(spark):
    kinds = ["blood", "tissue", None, ""]
    # Project 7 has most of the rows; some have no project.
    rows = [(i, 7 if i % 4 else None if i % 3 else i % 50, kinds[i % 4], 0.5 * i,
             dt.date(2024, 1, 1), dt.datetime(2024, 1, 1, 5, i % 60)) for i in range(20_000)]
    table = spark.createDataFrame(
        rows, "id bigint, project_id bigint, kind string, size double, day date, at timestamp")
    table = table.repartition(5)
    arranged = sorted_ranges(table, F.col("project_id"), range_rows=2_000, block_bytes=100_000)
    parts = [part for part in arranged.rdd.glom().collect() if part]
    assert sorted(map(tuple, (r for part in parts for r in part))) == sorted(rows)
    keys = [(r.project_id is not None, r.project_id or 0, r.id) for part in parts for r in part]
    assert keys == sorted(keys)
    assert len(parts) == 10 and max(map(len, parts)) < 4_000

    packed = b"".join(r.block for r in table.withColumn("p", F.lit(1).cast("bigint")).mapInArrow(
        partial(_pack, [], BLOCK_BYTES), "range int, block binary").collect())
    assert len(packed) < 20 * len(rows)
