"""A stored copy of the laboratory database, refreshed from whole extracts.

Each refresh writes a new version beside the old one, with a log of every row
that came, changed or went. Tables lie sorted by project, in ranges of about
equal size: reading some projects touches few files, and a project with a large
share of all rows spreads over several.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from labflow.operators.ranges import sorted_ranges
from labflow.sinks.versions import finish_version, latest_version, next_version

_LOG = "changes"


def _project(table: DataFrame) -> Column:
    """Project rows belong to themselves; the other tables name their project."""
    return F.col("id") if "quote_id" in table.columns else F.col("project_id")


def read_store(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` as of the last finished refresh."""
    version = latest_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"No finished version of the store in {root}")
    return spark.read.parquet(f"{version}/{name}")


def row_changes(old: DataFrame | None, new: DataFrame) -> DataFrame:
    """``id``, ``change`` ('insert', 'update' or 'delete') and ``lims_project_id`` of
    every row that differs between two versions of a table.

    Rows are the same if all columns are: NULL equals NULL, but not empty text,
    and columns that only one version has count too. Only ids and digests of
    rows are shuffled. Ids are unique in both versions.
    """
    def digests(table: DataFrame) -> DataFrame:
        whole = F.to_json(F.struct(*sorted(table.columns)), {"ignoreNullFields": "false"})
        return table.select("id", _project(table).alias("project"), F.unhex(
            F.sha2(whole, 256)).alias("digest"))

    after = digests(new)
    before = after.limit(0) if old is None else digests(old)
    both = before.alias("b").join(after.alias("a"), "id", "full")
    gone = F.col("a.digest").isNull()
    change = F.when(F.col("b.digest").isNull(), "insert").when(gone, "delete").otherwise("update")
    return both.where(~F.col("a.digest").eqNullSafe(F.col("b.digest"))).select(
        "id", change.alias("change"), F.when(gone, F.col("b.project")).otherwise(
            F.col("a.project")).alias("lims_project_id"))


def refresh_store(spark: SparkSession, root: str, extract: dict[str, DataFrame]) -> DataFrame:
    """Store ``extract`` (tables by name) as the next version in ``root``.

    Returns the log: ``table_name`` and ``row_changes`` against the version
    before. That one stays readable until the new one is whole; a run that
    stopped is repeated with the same store and log. Nothing is deleted.
    """
    old, version = latest_version(spark, root), next_version(spark, root)
    logs = []
    for name, table in extract.items():
        sorted_ranges(table, _project(table)).write.parquet(f"{version}/{name}")
        before = spark.read.parquet(f"{old}/{name}") if old else None
        changes = row_changes(before, spark.read.parquet(f"{version}/{name}"))
        logs.append(changes.select(F.lit(name).alias("table_name"), "*"))
    reduce(DataFrame.unionByName, logs).write.parquet(f"{version}/{_LOG}")
    finish_version(spark, version)
    return spark.read.parquet(f"{version}/{_LOG}")
