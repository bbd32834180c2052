"""Shared fixtures: one local Spark session and the test data folders.

TEST_DATA_DIR names the folder holding sf0.001, sf0.01 and sf0.1 (and the
small "odd" copy with NULLs and repeated keys, when present).
"""

from __future__ import annotations

import os

import duckdb
import pytest
from pyspark.sql import SparkSession

SOURCE_NAMES = ["lims_projects", "lims_samples", "premade_libraries", "quote_sheet",
                "known_projects"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (SparkSession.builder.master("local[8]").appName("labflow-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(root: str, name: str) -> str:
    path = os.path.join(root, name)
    if not os.path.isdir(path):
        pytest.skip(f"no test data folder {name}")
    return path


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with the five sources of ``folder`` as views under their names."""
    con = duckdb.connect()
    for name in SOURCE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def normalized(rows) -> list[tuple]:
    """Rows as sortable tuples: NULL as a marker, floats rounded."""
    out = []
    for row in rows:
        out.append(tuple("<NULL>" if v is None else round(v, 5) if isinstance(v, float) else v
                         for v in row))
    return sorted(out, key=repr)
