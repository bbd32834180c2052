"""Queries without an exact SQL statement, checked against brute force."""

from __future__ import annotations

import bisect

import pytest

from labflow import schemas
from labflow.plans import loading, reconciliation
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return data_dir(data_root, request.param)


def test_approx_sample_counts_are_within_five_percent(spark, folder):
    exact = {r.quote_id: r.n_samples
             for r in reconciliation.sample_counts_by_quote(spark, folder).collect()}
    approx = {r.quote_id: r.est_samples
              for r in reconciliation.approx_sample_counts_by_quote(spark, folder).collect()}
    assert approx.keys() == exact.keys()
    for quote, n in exact.items():
        if n == 0:
            assert approx[quote] == 0
        else:
            assert abs(approx[quote] - n) <= 0.05 * n, quote


def test_clean_library_column_names(spark, data_root):
    rows = loading.clean_library_column_names(spark, data_dir(data_root, "sf0.001")).collect()
    assert [r.position for r in rows] == list(range(1, 36))
    assert [r.source_name for r in rows] == schemas.LIBRARY_DATABASE_COLUMNS
    assert sum(r.changed for r in rows) == 16
    by_name = {r.source_name: r.clean_name for r in rows}
    assert by_name["Library_Concentration_(ng/µl)"] == "Library_Concentration_ng/ul"
    assert by_name["Spike-in_PhiX_(%)"] == "Spike-in_PhiX_PCT"
    assert by_name["LIbraryID"] == "LIbraryID"
