"""Updating an export in place, and the questions around it."""

from __future__ import annotations

import csv
import io
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F
from labflow.operators.status import quote_sheet_conflicts
from labflow.plans import status
from labflow.plans.reconciliation import new_quotes, samples_of_new_quotes
from tests.conftest import data_dir, duck, normalized


def _state(folder):
    return {name: (os.stat(folder / name).st_ino, (folder / name).read_bytes())
            for name in os.listdir(folder)}


def _records(data: bytes) -> Counter:
    return Counter(map(tuple, list(csv.reader(io.StringIO(data.decode(), newline="")))[1:]))


@pytest.mark.parametrize("name", ["sf0.001", "odd", "sf0.01"])
def test_status_of_every_sample(spark, data_root, name):
    folder = data_dir(data_root, name)
    got = status.sample_export_status(spark, folder).collect()
    want = duck(folder).execute(status.SAMPLE_EXPORT_STATUS_SQL).fetchall()
    assert normalized(got) == normalized(want)
    delivered = [r for r in got if r.status in ("bad_key", "sheet_only", "exported")]
    assert len(delivered) == samples_of_new_quotes(spark, folder).count()


@pytest.mark.parametrize("name", ["sf0.001", "odd", "sf0.01"])
def test_conflicts_with_the_quote_sheet(spark, data_root, name):
    folder = data_dir(data_root, name)
    got = status.quote_sheet_conflicts(spark, folder).collect()
    want = duck(folder).execute(status.QUOTE_SHEET_CONFLICTS_SQL).fetchall()
    assert normalized(got) == normalized(want)


def test_only_lines_of_new_quotes_are_compared(spark, data_root, monkeypatch):
    folder = data_dir(data_root, "sf0.001")
    monkeypatch.setattr(status.status, "quote_sheet_conflicts", lambda projects, lines: lines)
    lines = status.quote_sheet_conflicts(spark, folder)
    new = {r.quote_id for r in new_quotes(spark, folder).collect()}
    assert {r.quote_id for r in lines.select("quote_id").collect()} <= new


def test_conflicts_by_hand(spark):
    schema = ("id long, quote_id string, main_contact string, main_contact_email string, "
              "sequencing_type string, number_of_lanes ")
    # Made-up contacts.
    projects = spark.createDataFrame([
        (1, "Q1", " Ann ", "ANN@lab", "X", "1"), (2, "Q1", "Bob", " \t", None, "one"),
        (3, "Q2", "Cy", "c@lab", "", "2"), (4, None, "Di", "d@lab", "X", "1")], schema + "string")
    lines = spark.createDataFrame([
        (0, "Q1", "ann", "ann@lab", "", 1.0), (0, "Q1", "Eve", None, None, None),
        (0, "Q1", "ann", "ann@lab", "", 1.0), (0, None, "x", "x", "x", 9.0)], schema + "float")
    got = quote_sheet_conflicts(projects, lines).where(F.col("sheet_value").isNotNull())
    assert sorted(tuple(r)[:4] for r in got.collect()) == [
        (2, "Q1", "main_contact", "Bob"), (2, "Q1", "number_of_lanes", "one")]
