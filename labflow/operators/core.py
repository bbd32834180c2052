"""Narrow the full source tables to the columns the export uses.

Every later operator works on these core tables, so scans read only these
columns (the Parquet ``ReadSchema`` and JDBC ``SELECT`` list shrink to them).
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, functions as F

from labflow.sources.tables import SourceTables


class CoreTables(NamedTuple):
    """Narrow tables under short names."""

    project: DataFrame   # id, quote_id, project_tag, date_created, library_preparation
    sample: DataFrame    # id, project_id, sample_id, sample_name, species, sample_type, sample_description
    library: DataFrame   # id, project_id, library_name, library_type, plate, well, i7_id, i7_seq, i5_id, i5_seq, pool_no
    quotes: DataFrame | None  # quote_id, contact, contact_email, sequencing_type, lanes
    registry: DataFrame  # project_igf_id


def core_projects(project: DataFrame) -> DataFrame:
    return project.select("id", "quote_id", "project_tag", "date_created",
                          "library_preparation")


def core_samples(sample: DataFrame) -> DataFrame:
    return sample.select("id", "project_id", F.col("igfid").alias("sample_id"),
                         "sample_name", "species", "sample_type", "sample_description")


def core_libraries(library: DataFrame) -> DataFrame:
    return library.select(
        "id", "project_id", "library_name", "library_type",
        F.col("container_id").alias("plate"), F.col("well_position").alias("well"),
        F.col("index_1_id").alias("i7_id"), F.col("index1_sequence").alias("i7_seq"),
        F.col("index_2_id").alias("i5_id"), F.col("index2_sequence").alias("i5_seq"),
        "pool_no")


def core_quotes(quotes: DataFrame) -> DataFrame:
    return quotes.select("quote_id", F.col("main_contact").alias("contact"),
                         F.col("main_contact_email").alias("contact_email"),
                         "sequencing_type",
                         F.col("number_of_lanes").cast("float").alias("lanes"))


def core_registry(registry: DataFrame) -> DataFrame:
    return registry.select("project_igf_id")


def to_core(sources: SourceTables) -> CoreTables:
    return CoreTables(
        project=core_projects(sources.project),
        sample=core_samples(sources.sample),
        library=core_libraries(sources.library),
        quotes=None if sources.quotes is None else core_quotes(sources.quotes),
        registry=core_registry(sources.registry),
    )


def source_row_counts(sources: SourceTables) -> DataFrame:
    """One row per source: its row count, with every typed value checked.

    Counting a typed column forces its cast or date parse to run, so a value
    that does not fit its type fails here instead of later in the export.
    """
    typed = {
        "project": ["id", "date_created"],
        "sample": ["id", "project_id"],
        "library": ["id", "project_id"],
        "quotes": ["number_of_lanes"],
        "registry": ["project_igf_id"],
    }
    parts = []
    for name, df in zip(SourceTables._fields, sources):
        # No column count exceeds the row count, so this is the row count; using
        # the typed counts in the result keeps the optimizer from pruning them.
        rows = F.greatest(F.count(F.lit(1)), *[F.count(F.col(c)) for c in typed[name]])
        parts.append(df.agg(rows.alias("rows")).select(F.lit(name).alias("table"), "rows"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
