"""Plan shape: no Python in the queries' hot paths, no Cartesian products,
narrow scans, and results that do not depend on partitioning."""

from __future__ import annotations

import pytest

from labflow.operators import reconcile
from labflow.operators.core import to_core
from labflow.plans import reconciliation
from labflow.sources.tables import load_sources
from tests.conftest import data_dir, normalized

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF")
CARTESIAN = ("CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_root):
    return data_dir(data_root, "sf0.001")


@pytest.mark.parametrize("query", [
    reconciliation.new_quotes, reconciliation.new_project_metadata,
    reconciliation.new_project_samplesheet, reconciliation.export_file_plan,
    reconciliation.sample_counts_by_quote,
    reconciliation.export_summary_by_quote,
])
def test_queries_stay_in_the_jvm_without_cartesian_products(spark, folder, query):
    plan = _plan(query(spark, folder))
    assert not any(node in plan for node in PYTHON_NODES)
    assert not any(node in plan for node in CARTESIAN)


def test_core_scans_read_only_their_columns(spark, folder):
    df = reconciliation.new_quotes(spark, folder)
    plan = df._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans
    assert all("project_summary" not in s and "comments" not in s for s in scans)
    sample_scans = [s for s in scans if "lims_samples" in s]
    assert sample_scans and all("sample_description" not in s for s in sample_scans)


def test_results_do_not_depend_on_partitioning(spark, folder):
    core = to_core(load_sources(spark, folder))
    base = normalized(reconcile.new_quotes(core.project, core.sample, core.registry).collect())
    shuffled = core._replace(sample=core.sample.repartition(7).orderBy("sample_name"),
                             project=core.project.repartition(3))
    again = reconcile.new_quotes(shuffled.project, shuffled.sample, shuffled.registry)
    assert normalized(again.collect()) == base


def test_registering_a_quote_only_removes_rows(spark, folder):
    core = to_core(load_sources(spark, folder))
    quotes = [r.quote_id for r in reconcile.new_quotes(core.project, core.sample,
                                                       core.registry).collect()]
    plain = [q for q in quotes if "-" not in q and "_" not in q]
    assert plain
    extra = spark.createDataFrame([(plain[0] + "_newly registered",)], "project_igf_id string")
    fewer = reconcile.new_quotes(core.project, core.sample, core.registry.unionByName(extra))
    assert sorted(r.quote_id for r in fewer.collect()) == sorted(
        q for q in quotes if q != plain[0])
