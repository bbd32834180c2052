"""Load the five sources from a folder of Parquet exports."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from labflow import schemas
from labflow.sources.conform import (
    read_libraries, read_projects, read_quotes, read_registry, read_samples, select_by_name,
)
from labflow.sources.jdbc import jdbc_scan
from labflow.sources.registry import read_registry_text
from labflow.sources.workbooks import read_quote_workbooks

# File names (without .parquet) of the five sources in an export folder.
SOURCE_TABLES = {
    "project": "lims_projects",
    "sample": "lims_samples",
    "library": "premade_libraries",
    "quotes": "quote_sheet",
    "registry": "known_projects",
}


class SourceTables(NamedTuple):
    """The five sources, typed by their fixed schemas (full width)."""

    project: DataFrame
    sample: DataFrame
    library: DataFrame
    quotes: DataFrame | None
    registry: DataFrame


def read_parquet_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def load_sources(spark: SparkSession, folder: str, quotes: bool = True) -> SourceTables:
    """Read and type the sources in ``folder``; nothing is filtered. Jobs that need
    no quote sheet can do without it (``quotes=False``: the field is None)."""
    raw = {k: read_parquet_table(spark, folder, v) for k, v in SOURCE_TABLES.items()
           if quotes or k != "quotes"}
    return SourceTables(
        project=read_projects(raw["project"]),
        sample=read_samples(raw["sample"]),
        library=read_libraries(raw["library"]),
        quotes=read_quotes(raw["quotes"]) if quotes else None,
        registry=read_registry(raw["registry"]),
    )


# Table names of the three sources in the laboratory database.
DATABASE_TABLES = {"project": "projects", "sample": "samples", "library": "premadelibs2"}


def load_database(spark: SparkSession, jdbc_url: str, partitions: int = 1,
                  id_column: str = "id", properties: dict[str, str] | None = None,
                  tables: dict[str, str] | None = None) -> dict[str, DataFrame]:
    """The three database tables by kind, typed by their fixed schemas.

    Each is scanned over JDBC in ``partitions`` parallel id ranges. Columns are
    chosen by name, in any order and beside others; a missing one fails at once,
    by its name. ``tables`` names the tables if they differ from ``DATABASE_TABLES``.
    """
    names = {**DATABASE_TABLES, **(tables or {})}
    # Database timestamps are wall-clock times: read them without a time zone.
    properties = {"preferTimestampNTZ": "true", **(properties or {})}

    def scan(kind: str, columns: list[str]) -> DataFrame:
        table = jdbc_scan(spark, jdbc_url, names[kind], None, partitions=partitions,
                          id_column=id_column, properties=properties)
        return select_by_name(table, columns, names[kind])

    return {
        "project": read_projects(scan("project", schemas.PROJECT_COLUMNS)),
        "sample": read_samples(scan("sample", schemas.SAMPLE_COLUMNS)),
        "library": read_libraries(scan("library", schemas.LIBRARY_COLUMNS)),
    }


def load_tables(spark: SparkSession, jdbc_url: str, quotes_path: str, registry_path: str,
                partitions: int = 1, id_column: str = "id",
                properties: dict[str, str] | None = None,
                tables: dict[str, str] | None = None) -> SourceTables:
    """Read all five sources from where the laboratory keeps them.

    Database tables are read as ``load_database`` does; the quote workbooks (a
    folder or file of .xlsx) are decoded on the executors, their columns bound by
    position; the registry is tab-separated text. Nothing but the boundaries of
    the id ranges is read until a query runs.
    """
    return SourceTables(
        **load_database(spark, jdbc_url, partitions, id_column, properties, tables),
        quotes=read_quote_workbooks(spark, quotes_path),
        registry=read_registry_text(spark, registry_path),
    )


def register_views(tables: NamedTuple, prefix: str = "") -> list[str]:
    """Expose each table to Spark SQL under its field name (``project``, ...).

    Works for full-width sources and core tables alike; returns the view names.
    """
    names = []
    for name, df in zip(tables._fields, tables):
        view = f"{prefix}{name}"
        df.createOrReplaceTempView(view)
        names.append(view)
    return names
