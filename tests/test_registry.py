"""The next registry: its law, exact values, and versions that are whole or unseen."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from labflow.operators import reconcile
from labflow.plans import registry
from labflow.plans.reconciliation import load_core
from labflow.sinks.versions import latest_version
from labflow.sources.registry import read_registry_lines, read_registry_text, write_registry
from tests.conftest import data_dir, duck, normalized

SCHEMA = "registered_on string, project_igf_id string, owner string, note string"


# Made-up registry values that a text file could lose.
ODD_LINES = [(None, "", " outer ", "tab\there"), ("", None, 'say "hi"', "two\nlines"),
             ("\\", '"', '""', "back\\slash"), ("a", "b", "c\r\nd", "e\rf"),
             (None, None, None, None), ("x", "y", "z", "µ é 😀"), ("x", "y", "z", "µ é 😀"),
             ("#comment", "'", ",", "\\N")]


def test_values_come_back_exactly(spark, tmp_path):
    lines = spark.createDataFrame(ODD_LINES, SCHEMA)
    got = write_registry(lines, str(tmp_path))
    assert got.columns == lines.columns
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, ODD_LINES))
    text = "".join(p.read_text(newline="") for p in tmp_path.glob("version-*/*.csv"))
    assert text.startswith("registered_on\tproject_igf_id\towner\tnote\n")


def test_a_stopped_run_leaves_the_old_registry(spark, tmp_path):
    root = str(tmp_path)
    write_registry(spark.createDataFrame([("d", "old", None, None)], SCHEMA), root)
    first = latest_version(spark, root)
    failing = spark.range(4, numPartitions=4).select(
        F.lit("d").alias("registered_on"), F.when(F.col("id") < 3, "new").otherwise(
            F.raise_error(F.lit("stopped"))).alias("project_igf_id"),
        F.lit("o").alias("owner"), F.lit("n").alias("note"))
    with pytest.raises(Exception, match="stopped"):
        write_registry(failing, root)
    assert latest_version(spark, root) == first
    assert [r[0] for r in read_registry_text(spark, root).collect()] == ["old"]
    again = write_registry(failing.where("id < 3"), root)
    assert latest_version(spark, root) != first and again.count() == 3
    assert spark.read.text(first).where("value = 'd\told\t\t'").count() == 1  # still there


def test_plain_text_is_read_as_before(spark, tmp_path):
    (tmp_path / "known.csv").write_text("owner\tproject_igf_id\nme\tQ1_a \nme\t\nyou\tQ2_b\n")
    rows = read_registry_lines(spark, str(tmp_path / "known.csv")).collect()
    assert [tuple(r) for r in rows] == [("me", "Q1_a "), ("me", None), ("you", "Q2_b")]
