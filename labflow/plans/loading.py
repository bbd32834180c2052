"""Loading and typing the sources, and the keys derived from them.

Each function takes a session and the folder holding the five sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from labflow import schemas
from labflow.functions.keys import file_stem, project_key, quote_prefix
from labflow.functions.names import clean_column_name
from labflow.operators import core as core_ops
from labflow.sources.conform import read_quotes
from labflow.sources.tables import SOURCE_TABLES, load_sources, read_parquet_table


def load_core_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count per core table, after typing and checking every source."""
    return core_ops.source_row_counts(load_sources(spark, source_dir))


LOAD_CORE_TABLES_SQL = """
SELECT 'project' AS "table", count(*) AS rows FROM lims_projects
UNION ALL SELECT 'sample', count(*) FROM lims_samples
UNION ALL SELECT 'library', count(*) FROM premade_libraries
UNION ALL SELECT 'quotes', count(*) FROM quote_sheet
UNION ALL SELECT 'registry', count(*) FROM known_projects
"""


def read_lims_projects(spark: SparkSession, source_dir: str) -> DataFrame:
    """All 49 project columns; the creation time becomes the DATE of its day."""
    return load_sources(spark, source_dir).project


READ_LIMS_PROJECTS_SQL = "SELECT * REPLACE (CAST(date_created AS DATE) AS date_created) " \
                         "FROM lims_projects"


def read_lims_samples(spark: SparkSession, source_dir: str) -> DataFrame:
    """All 24 sample columns under their fixed names and types."""
    return load_sources(spark, source_dir).sample


READ_LIMS_SAMPLES_SQL = "SELECT * FROM lims_samples"


def read_premade_libraries(spark: SparkSession, source_dir: str) -> DataFrame:
    """All 35 library columns under their cleaned names."""
    return load_sources(spark, source_dir).library


READ_PREMADE_LIBRARIES_SQL = "SELECT * FROM premade_libraries"


def conform_quote_sheet(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quote sheet bound by position to the fixed 45-column schema."""
    return read_quotes(read_parquet_table(spark, source_dir, SOURCE_TABLES["quotes"]))


CONFORM_QUOTE_SHEET_SQL = """
SELECT * REPLACE (CAST(CASE WHEN isnan(number_of_lanes) THEN NULL ELSE number_of_lanes END
                       AS FLOAT) AS number_of_lanes)
FROM quote_sheet
"""


def parse_created_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each project's creation day (NULL kept)."""
    return load_sources(spark, source_dir).project.select("id", "date_created")


PARSE_CREATED_DATE_SQL = "SELECT id, CAST(date_created AS DATE) AS date_created " \
                         "FROM lims_projects"


def core_projects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Projects narrowed to the five columns the export uses."""
    return core_ops.core_projects(load_sources(spark, source_dir).project)


CORE_PROJECTS_SQL = """
SELECT id, quote_id, project_tag, CAST(date_created AS DATE) AS date_created,
       library_preparation
FROM lims_projects
"""


def core_samples(spark: SparkSession, source_dir: str) -> DataFrame:
    """Samples narrowed to the columns the export uses."""
    return core_ops.core_samples(load_sources(spark, source_dir).sample)


CORE_SAMPLES_SQL = """
SELECT id, project_id, igfid AS sample_id, sample_name, species, sample_type,
       sample_description
FROM lims_samples
"""


def core_libraries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Libraries narrowed to the columns the export uses."""
    return core_ops.core_libraries(load_sources(spark, source_dir).library)


CORE_LIBRARIES_SQL = """
SELECT id, project_id, library_name, library_type, container_id AS plate,
       well_position AS well, index_1_id AS i7_id, index1_sequence AS i7_seq,
       index_2_id AS i5_id, index2_sequence AS i5_seq, pool_no
FROM premade_libraries
"""


def core_quotes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quote sheet lines narrowed to quote id, contact, e-mail, sequencing type, lanes."""
    return core_ops.core_quotes(load_sources(spark, source_dir).quotes)


CORE_QUOTES_SQL = """
SELECT quote_id, main_contact AS contact, main_contact_email AS contact_email,
       sequencing_type,
       CAST(CASE WHEN isnan(number_of_lanes) THEN NULL ELSE number_of_lanes END AS FLOAT)
           AS lanes
FROM quote_sheet
"""


def core_registry(spark: SparkSession, source_dir: str) -> DataFrame:
    """The registry's project id column."""
    return core_ops.core_registry(load_sources(spark, source_dir).registry)


CORE_REGISTRY_SQL = "SELECT project_igf_id FROM known_projects"


def registry_quote_prefix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each registry entry with the quote code it stands for."""
    registry = load_sources(spark, source_dir).registry
    return registry.select("project_igf_id",
                           quote_prefix(F.col("project_igf_id")).alias("quote_prefix"))


REGISTRY_QUOTE_PREFIX_SQL = """
SELECT project_igf_id, split_part(replace(project_igf_id, '-', '_'), '_', 1) AS quote_prefix
FROM known_projects
"""


def project_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each project's export key (NULL when quote id or tag is NULL)."""
    project = load_sources(spark, source_dir).project
    return project.select("id", project_key(F.col("quote_id"), F.col("project_tag"))
                          .alias("project_igf_id"))


PROJECT_KEYS_SQL = "SELECT id, quote_id || '_' || project_tag AS project_igf_id " \
                   "FROM lims_projects"


def file_stems(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct project key with the stem and names of its output files."""
    project = load_sources(spark, source_dir).project
    keys = (project.select(project_key(F.col("quote_id"), F.col("project_tag"))
                           .alias("project_igf_id"))
            .where(F.col("project_igf_id").isNotNull()).distinct())
    stem = file_stem(F.col("project_igf_id"))
    return keys.select("project_igf_id", stem.alias("file_stem"),
                       F.concat(stem, F.lit(".csv")).alias("metadata_file"),
                       F.concat(stem, F.lit("_SampleSheet.csv")).alias("samplesheet_file"))


FILE_STEMS_SQL = """
SELECT k AS project_igf_id, replace(k, ' ', '_') AS file_stem,
       replace(k, ' ', '_') || '.csv' AS metadata_file,
       replace(k, ' ', '_') || '_SampleSheet.csv' AS samplesheet_file
FROM (SELECT DISTINCT quote_id || '_' || project_tag AS k FROM lims_projects) t
WHERE k IS NOT NULL
"""


def library_column_names(library_source: DataFrame,
                         database_names: list[str] | None = None) -> DataFrame:
    """Map each stored library column name to its cleaned schema name.

    ``database_names`` are the names as the database stores them, one per
    column of ``library_source`` in order (by default, the laboratory
    database's own names); a source whose width differs fails.
    """
    names = database_names or schemas.LIBRARY_DATABASE_COLUMNS
    if len(names) != len(library_source.columns):
        raise ValueError(f"library: {len(library_source.columns)} columns, "
                         f"but {len(names)} stored names")
    spark = library_source.sparkSession
    listing = spark.createDataFrame(
        [(i + 1, n) for i, n in enumerate(names)],
        T.StructType([T.StructField("position", T.IntegerType(), False),
                      T.StructField("source_name", T.StringType(), False)]))
    clean = clean_column_name(F.col("source_name"))
    return listing.select("position", "source_name", clean.alias("clean_name"),
                          (clean != F.col("source_name")).alias("changed"))


def clean_library_column_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored and cleaned names of the library table's columns, in order."""
    library = read_parquet_table(spark, source_dir, SOURCE_TABLES["library"])
    return library_column_names(library)
