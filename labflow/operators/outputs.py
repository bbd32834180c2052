"""The two exports' rows: sample metadata and sample sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from labflow import schemas
from labflow.functions.keys import project_key


def metadata_rows(rows: DataFrame, quotes: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Metadata rows: export rows joined to every quote sheet line of their quote.

    A quote without a line drops its rows; repeated lines multiply them. No
    de-duplication. ``quotes`` are core quote lines; ``keep`` names columns of
    ``rows`` carried along after the output columns.
    """
    lines = quotes.where(F.col("quote_id").isNotNull())
    joined = rows.join(lines, "quote_id", "inner")
    return joined.select(
        project_key(F.col("quote_id"), F.col("project_tag")).alias("project_igf_id"),
        F.col("sample_id").alias("sample_igf_id"),
        F.col("species").alias("species_text"),
        F.col("sample_name").alias("sample_submitter_id"),
        "library_preparation", "sample_type", "sample_description",
        "library_name", "library_type",
        F.col("contact").alias("name"),
        F.col("contact_email").alias("email_id"),
        "sequencing_type",
        F.col("lanes").cast("float").alias("expected_lanes"),
        *keep,
    )


def samplesheet_rows(rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Sample sheet rows, one per export row, unordered, not de-duplicated.

    ``keep`` names columns of ``rows`` carried along after the output columns.
    """
    return rows.select(
        F.col("sample_id").alias("Sample_ID"),
        F.col("library_name").alias("Sample_Name"),
        F.col("plate").alias("Sample_Plate"),
        F.col("well").alias("Sample_Well"),
        F.col("i7_id").alias("I7_Index_ID"),
        F.col("i7_seq").alias("index"),
        F.col("i5_id").alias("I5_Index_ID"),
        F.col("i5_seq").alias("index2"),
        project_key(F.col("quote_id"), F.col("project_tag")).alias("Sample_Project"),
        F.lit("").alias("Description"),
        F.col("pool_no").alias("Pool_Number"),
        *keep,
    )


def samplesheet_order(columns: list[str] | None = None) -> list:
    """Pool number as text, NULL first, then every other column (NULL first).

    The tie-breakers make the order total (so files are byte-stable) and let a
    range shuffle split one pool value over many tasks.
    """
    cols = columns or schemas.SAMPLESHEET_COLUMNS
    rest = [c for c in cols if c != schemas.SAMPLESHEET_ORDER]
    return [F.col(schemas.SAMPLESHEET_ORDER).asc_nulls_first()] + [
        F.col(c).asc_nulls_first() for c in rest]


def order_samplesheet(df: DataFrame) -> DataFrame:
    """A globally ordered sample sheet (range-partitioned sort)."""
    return df.orderBy(*samplesheet_order(df.columns))
