"""The reconciliation and the export on the hand-made edge-case data set."""

from __future__ import annotations

import csv
import io
import os

import pandas as pd
import pytest

from labflow import schemas
from labflow.operators import audits, reconcile
from labflow.operators.outputs import metadata_rows, order_samplesheet, samplesheet_rows
from tests.conftest import normalized
from tests.edge_fixture import (
    EXPECTED_METADATA_DISTINCT, EXPECTED_SAMPLESHEET_DISTINCT, NEW_QUOTES, edge_tables,
)


@pytest.fixture(scope="module")
def core(spark):
    return edge_tables(spark)


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_new_quotes(core):
    got = reconcile.new_quotes(core.project, core.sample, core.registry)
    assert sorted(r.quote_id for r in got.collect()) == sorted(NEW_QUOTES)


def test_cutoff_day_is_inclusive_and_movable(core):
    later = reconcile.new_quotes(core.project, core.sample, core.registry, "2020-01-02")
    assert "Q2" not in {r.quote_id for r in later.collect()}


def test_metadata_rows_and_distinct_rows(core):
    rows = reconcile.export_rows(core)
    meta = metadata_rows(rows, core.quotes)
    assert meta.columns == schemas.METADATA_COLUMNS
    assert meta.count() == 9
    assert normalized(_rows(meta.distinct())) == normalized(EXPECTED_METADATA_DISTINCT)


def test_samplesheet_rows_and_order(core):
    sheet = samplesheet_rows(reconcile.export_rows(core))
    assert sheet.columns == schemas.SAMPLESHEET_COLUMNS
    assert sheet.count() == 10
    ordered = _rows(order_samplesheet(sheet.distinct()))
    assert normalized(ordered) == normalized(EXPECTED_SAMPLESHEET_DISTINCT)
    pools = [r[-1] for r in ordered]
    nulls = [p for p in pools if p is None]
    assert pools[:len(nulls)] == nulls
    assert pools[len(nulls):] == sorted(pools[len(nulls):])  # text order: "1" < "10" < "2"


def _pandas_csv(rows, columns):
    frame = pd.DataFrame(rows, columns=columns)
    return frame.to_csv(index=False, lineterminator="\n")


def test_projects_with_optional_samples_keeps_sampleless_projects(core):
    rows = _rows(audits.projects_with_optional_samples(core.project, core.sample))
    by_project = {}
    for r in rows:
        by_project.setdefault(r[0], []).append(r[4])
    assert by_project[7] == [None]
    assert sorted(by_project[1]) == [101, 102, 103]
    assert 99 not in by_project
    assert len(rows) == 16  # 15 samples of known projects, plus project 7 alone
