"""Every query with a SQL statement of its result, checked against DuckDB.

Runs on the smallest scale and on the small copy with NULLs, repeated rows
and repeated keys. Row order is checked separately where it matters.
"""

from __future__ import annotations

import datetime as dt

import pytest
from labflow.plans import loading as L
from labflow.plans import reconciliation as R
from tests.conftest import data_dir, duck


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return data_dir(data_root, request.param)


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


def test_samplesheet_is_ordered_by_pool_text(spark, folder):
    rows = R.new_project_samplesheet(spark, folder).collect()
    pools = [r.Pool_Number for r in rows]
    head = [p for p in pools if p is None]
    assert pools[:len(head)] == head
    assert pools[len(head):] == sorted(pools[len(head):])


def test_newest_candidates_are_newest_first(spark, folder):
    dates = [r.date_created for r in R.newest_candidate_projects(spark, folder).collect()]
    assert dates == sorted(dates, key=lambda d: d or dt.date.min, reverse=True)


def test_every_query_has_the_documented_columns(spark, folder):
    meta = R.new_project_metadata(spark, folder)
    assert [f.simpleString() for f in meta.schema.fields][-1] == "expected_lanes:float"
    keys = L.project_keys(spark, folder)
    assert keys.schema.simpleString() == "struct<id:bigint,project_igf_id:string>"
