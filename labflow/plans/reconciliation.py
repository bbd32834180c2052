"""The reconciliation: new quotes, their projects and samples, and the rows of
both exports. Each function takes a session and the folder holding the five
sources, and returns a lazy DataFrame."""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F

from labflow import schemas
from labflow.operators import audits, reconcile
from labflow.operators.core import CoreTables, to_core
from labflow.operators.export_keys import dedup_with_counts, file_plan
from labflow.operators.outputs import (
    metadata_rows, order_samplesheet, samplesheet_order, samplesheet_rows,
)
from labflow.operators.skew import number_within_groups
from labflow.plans.sql import CANDIDATES_PREFIX, EXPORT_PREFIX, NEW_QUOTES_PREFIX
from labflow.sources.tables import load_sources

log = logging.getLogger(__name__)


def load_core(spark: SparkSession, source_dir: str) -> CoreTables:
    return to_core(load_sources(spark, source_dir))


def export_outputs(core: CoreTables, cutoff=None) -> tuple[DataFrame, DataFrame]:
    """Metadata rows and sample sheet rows (neither de-duplicated)."""
    rows = reconcile.export_rows(core, cutoff, reconcile.materialized_new_quotes(core, cutoff))
    return metadata_rows(rows, core.quotes), samplesheet_rows(rows)


# -- new quotes --------------------------------------------------------------

def new_quotes(spark: SparkSession, source_dir: str, cutoff=None) -> DataFrame:
    """Quotes with a recent project that has identified samples, not yet registered."""
    core = load_core(spark, source_dir)
    return reconcile.new_quotes(core.project, core.sample, core.registry, cutoff)


NEW_QUOTES_SQL = NEW_QUOTES_PREFIX + "SELECT quote_id FROM new_quote"


def recent_projects(spark: SparkSession, source_dir: str, cutoff=None) -> DataFrame:
    """Projects created on or after the cutoff day."""
    core = load_core(spark, source_dir)
    return reconcile.recent_projects(core.project, cutoff).select(
        "id", "quote_id", "project_tag", "date_created")


RECENT_PROJECTS_SQL = """
SELECT id, quote_id, project_tag, CAST(date_created AS DATE) AS date_created
FROM lims_projects WHERE CAST(date_created AS DATE) >= DATE '2020-01-01'
"""


def unregistered_projects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Projects whose quote id equals no registry prefix."""
    core = load_core(spark, source_dir)
    return reconcile.unregistered_projects(core.project, core.registry).select(
        "id", "quote_id", "project_tag")


UNREGISTERED_PROJECTS_SQL = """
WITH registry_prefix AS (
    SELECT DISTINCT split_part(replace(project_igf_id, '-', '_'), '_', 1) AS quote_prefix
    FROM known_projects WHERE project_igf_id IS NOT NULL)
SELECT id, quote_id, project_tag FROM lims_projects p
WHERE NOT EXISTS (SELECT 1 FROM registry_prefix r WHERE r.quote_prefix = p.quote_id)
"""


def projects_with_optional_samples(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each project with each of its samples; projects without samples once."""
    core = load_core(spark, source_dir)
    return audits.projects_with_optional_samples(core.project, core.sample)


PROJECTS_WITH_OPTIONAL_SAMPLES_SQL = """
SELECT p.id, p.quote_id, p.project_tag, CAST(p.date_created AS DATE) AS date_created,
       s.id AS sample_row_id, s.igfid AS sample_id
FROM lims_projects p LEFT JOIN lims_samples s ON s.project_id = p.id
"""


def projects_of_new_quotes(spark: SparkSession, source_dir: str, cutoff=None) -> DataFrame:
    """Every project of every new quote, whatever its date."""
    core = load_core(spark, source_dir)
    nq = reconcile.new_quotes(core.project, core.sample, core.registry, cutoff)
    return reconcile.projects_of_quotes(core.project, nq).select(
        "id", "quote_id", "project_tag", "date_created", "library_preparation")


PROJECTS_OF_NEW_QUOTES_SQL = NEW_QUOTES_PREFIX + """
SELECT p.id, p.quote_id, p.project_tag, CAST(p.date_created AS DATE) AS date_created,
       p.library_preparation
FROM lims_projects p WHERE p.quote_id IN (SELECT quote_id FROM new_quote)
"""


def samples_of_new_quotes(spark: SparkSession, source_dir: str, cutoff=None) -> DataFrame:
    """Every sample of every project of a new quote, identified or not."""
    core = load_core(spark, source_dir)
    nq = reconcile.new_quotes(core.project, core.sample, core.registry, cutoff)
    return audits.samples_of_quotes(core.project, core.sample, nq)


SAMPLES_OF_NEW_QUOTES_SQL = NEW_QUOTES_PREFIX + """
SELECT s.id AS sample_row_id, s.project_id, p.quote_id, p.project_tag,
       s.igfid AS sample_id, s.sample_name
FROM lims_samples s JOIN lims_projects p ON s.project_id = p.id
WHERE p.quote_id IN (SELECT quote_id FROM new_quote)
"""


def sample_library_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each sample with the libraries of its project carrying exactly its name."""
    core = load_core(spark, source_dir)
    return audits.sample_library_matches(core.sample, core.library)


SAMPLE_LIBRARY_MATCHES_SQL = """
SELECT s.id AS sample_row_id, s.project_id, s.sample_name, l.id AS library_row_id,
       l.library_name, l.pool_no
FROM lims_samples s
LEFT JOIN premade_libraries l
  ON l.project_id = s.project_id AND l.library_name = s.sample_name
WHERE s.project_id IS NOT NULL
"""


def sample_counts_by_quote(spark: SparkSession, source_dir: str, cutoff=None) -> DataFrame:
    """Distinct identified samples per recent, unregistered quote (0 when none)."""
    core = load_core(spark, source_dir)
    return audits.sample_counts_by_quote(core.project, core.sample, core.registry,
                                         cutoff).withColumnRenamed("n", "n_samples")


SAMPLE_COUNTS_BY_QUOTE_SQL = CANDIDATES_PREFIX + """
SELECT c.quote_id, count(DISTINCT s.igfid) AS n_samples
FROM candidate c LEFT JOIN lims_samples s ON s.project_id = c.id
WHERE c.quote_id IS NOT NULL
GROUP BY c.quote_id
"""


def approx_sample_counts_by_quote(spark: SparkSession, source_dir: str,
                                  cutoff=None) -> DataFrame:
    """Estimated distinct identified samples per candidate quote."""
    core = load_core(spark, source_dir)
    return audits.sample_counts_by_quote(
        core.project, core.sample, core.registry, cutoff,
        approximate=True).withColumnRenamed("n", "est_samples")


def newest_candidate_projects(spark: SparkSession, source_dir: str,
                              cutoff=None) -> DataFrame:
    """Recent, unregistered projects with their samples, newest first."""
    core = load_core(spark, source_dir)
    return audits.newest_candidate_projects(core.project, core.sample, core.registry,
                                            cutoff)


NEWEST_CANDIDATE_PROJECTS_SQL = CANDIDATES_PREFIX + """
SELECT c.id, c.quote_id, c.project_tag, CAST(c.date_created AS DATE) AS date_created,
       s.igfid AS sample_id
FROM candidate c LEFT JOIN lims_samples s ON s.project_id = c.id
ORDER BY date_created DESC
"""


# -- the two exports' rows ---------------------------------------------------

def new_project_metadata(spark: SparkSession, source_dir: str, cutoff=None) -> DataFrame:
    """Sample metadata rows for every project of every new quote (no de-duplication)."""
    meta, _ = export_outputs(load_core(spark, source_dir), cutoff)
    return meta


NEW_PROJECT_METADATA_SQL = EXPORT_PREFIX + "SELECT * FROM metadata_row"


def new_project_samplesheet(spark: SparkSession, source_dir: str, cutoff=None) -> DataFrame:
    """Sample sheet rows for every project of every new quote, ordered by pool."""
    _, sheet = export_outputs(load_core(spark, source_dir), cutoff)
    return order_samplesheet(sheet)


NEW_PROJECT_SAMPLESHEET_SQL = EXPORT_PREFIX + """
SELECT * FROM samplesheet_row ORDER BY "Pool_Number" NULLS FIRST
"""


def distinct_metadata_rows(spark: SparkSession, source_dir: str, cutoff=None) -> DataFrame:
    """Metadata rows as they end up in files: whole-row duplicates removed."""
    meta, _ = export_outputs(load_core(spark, source_dir), cutoff)
    return meta.distinct()


DISTINCT_METADATA_ROWS_SQL = EXPORT_PREFIX + "SELECT DISTINCT * FROM metadata_row"


def distinct_samplesheet_rows(spark: SparkSession, source_dir: str,
                              cutoff=None) -> DataFrame:
    """Sample sheet rows as they end up in files, ordered by pool."""
    _, sheet = export_outputs(load_core(spark, source_dir), cutoff)
    return order_samplesheet(sheet.distinct())


DISTINCT_SAMPLESHEET_ROWS_SQL = EXPORT_PREFIX + """
SELECT DISTINCT * FROM samplesheet_row ORDER BY "Pool_Number" NULLS FIRST
"""


def samplesheet_pool_order(spark: SparkSession, source_dir: str, cutoff=None) -> DataFrame:
    """Distinct sample sheet rows of each key with their line number in the file."""
    _, sheet = export_outputs(load_core(spark, source_dir), cutoff)
    keyed = sheet.where(F.col(schemas.SAMPLESHEET_KEY).isNotNull()).distinct()
    order = [c for c in samplesheet_order(keyed.columns)]
    return number_within_groups(keyed, schemas.SAMPLESHEET_KEY, order, "line")


SAMPLESHEET_POOL_ORDER_SQL = EXPORT_PREFIX + """
SELECT *, row_number() OVER (
    PARTITION BY "Sample_Project"
    ORDER BY "Pool_Number" NULLS FIRST, "Sample_ID" NULLS FIRST, "Sample_Name" NULLS FIRST,
             "Sample_Plate" NULLS FIRST, "Sample_Well" NULLS FIRST,
             "I7_Index_ID" NULLS FIRST, "index" NULLS FIRST, "I5_Index_ID" NULLS FIRST,
             "index2" NULLS FIRST, "Description" NULLS FIRST) AS line
FROM (SELECT DISTINCT * FROM samplesheet_row WHERE "Sample_Project" IS NOT NULL)
"""


def export_record_counts(spark: SparkSession, source_dir: str, cutoff=None) -> DataFrame:
    """Both outputs' row counts before and after de-duplication (also logged).

    The counts are computed at once (they are logged), in one job; the export
    rows both outputs share are kept for that job only.
    """
    core = load_core(spark, source_dir)
    rows = reconcile.export_rows(core, cutoff, reconcile.materialized_new_quotes(core, cutoff))
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return record_counts(spark, dedup_with_counts(metadata_rows(rows, core.quotes)),
                             dedup_with_counts(samplesheet_rows(rows)))
    finally:
        rows.unpersist()


def record_counts(spark: SparkSession, meta_counted: DataFrame,
                  sheet_counted: DataFrame) -> DataFrame:
    """Count, log and return the four record counts (one small row, one job)."""
    def totals(df: DataFrame, kind: str) -> DataFrame:
        return df.agg(F.lit(kind).alias("kind"),
                      F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"),
                      F.count(F.lit(1)).alias("distinct"))

    both = totals(meta_counted, "metadata").unionByName(totals(sheet_counted, "samplesheet"))
    got = {r["kind"]: r for r in both.collect()}
    m, s = got["metadata"], got["samplesheet"]
    log.info("new project metadata count: %d (%d distinct)", m["rows"], m["distinct"])
    log.info("new project samplesheet count: %d (%d distinct)", s["rows"], s["distinct"])
    return spark.createDataFrame(
        [(m["rows"], m["distinct"], s["rows"], s["distinct"])],
        "metadata_rows long, metadata_distinct long, samplesheet_rows long, "
        "samplesheet_distinct long")


EXPORT_RECORD_COUNTS_SQL = EXPORT_PREFIX + """
SELECT (SELECT count(*) FROM metadata_row) AS metadata_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM metadata_row)) AS metadata_distinct,
       (SELECT count(*) FROM samplesheet_row) AS samplesheet_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM samplesheet_row))
           AS samplesheet_distinct
"""


def export_file_plan(spark: SparkSession, source_dir: str, cutoff=None) -> DataFrame:
    """The output groups of both exports with their row counts; nothing is written."""
    meta, sheet = export_outputs(load_core(spark, source_dir), cutoff)
    return file_plan(dedup_with_counts(meta), schemas.METADATA_KEY, "metadata").unionByName(
        file_plan(dedup_with_counts(sheet), schemas.SAMPLESHEET_KEY, "samplesheet"))


EXPORT_FILE_PLAN_SQL = EXPORT_PREFIX + """
SELECT 'metadata' AS kind, project_igf_id, replace(project_igf_id, ' ', '_') AS file_stem,
       count(*) AS rows, count(DISTINCT m) AS distinct_rows
FROM (SELECT project_igf_id, metadata_row AS m FROM metadata_row) GROUP BY project_igf_id
UNION ALL
SELECT 'samplesheet', "Sample_Project", replace("Sample_Project", ' ', '_'),
       count(*), count(DISTINCT r)
FROM (SELECT "Sample_Project", samplesheet_row AS r FROM samplesheet_row)
GROUP BY "Sample_Project"
"""


def metadata_quote_fanout(spark: SparkSession, source_dir: str, cutoff=None) -> DataFrame:
    """Per new quote: export rows, quote sheet lines, and their product."""
    core = load_core(spark, source_dir)
    rows = reconcile.export_rows(core, cutoff, reconcile.materialized_new_quotes(core, cutoff))
    per_quote = rows.groupBy("quote_id").agg(F.count(F.lit(1)).alias("export_rows"))
    lines = (core.quotes.where(F.col("quote_id").isNotNull()).groupBy("quote_id")
             .agg(F.count(F.lit(1)).alias("quote_lines")))
    return (per_quote.join(lines, "quote_id", "left")
            .select("quote_id", "export_rows",
                    F.coalesce("quote_lines", F.lit(0)).cast("long").alias("quote_lines"))
            .withColumn("metadata_rows", F.col("export_rows") * F.col("quote_lines")))


METADATA_QUOTE_FANOUT_SQL = EXPORT_PREFIX + """
SELECT e.quote_id, e.export_rows, coalesce(q.n, 0) AS quote_lines,
       e.export_rows * coalesce(q.n, 0) AS metadata_rows
FROM (SELECT quote_id, count(*) AS export_rows FROM export_row GROUP BY quote_id) e
LEFT JOIN (SELECT quote_id, count(*) AS n FROM quote_sheet GROUP BY quote_id) q
  ON q.quote_id = e.quote_id
"""


def export_summary_by_quote(spark: SparkSession, source_dir: str, cutoff=None) -> DataFrame:
    """Per new quote: projects, samples, keys, and rows of both exports."""
    core = load_core(spark, source_dir)
    nq = reconcile.materialized_new_quotes(core, cutoff)
    rows = reconcile.export_rows(core, cutoff, nq)
    projects = (reconcile.projects_of_quotes(core.project, nq).groupBy("quote_id")
                .agg(F.count(F.lit(1)).alias("n_projects")))
    samples = (audits.samples_of_quotes(core.project, core.sample, nq).groupBy("quote_id")
               .agg(F.count(F.lit(1)).alias("n_samples"),
                    F.count_distinct(audits.export_key_of()).alias("n_keys")))
    per_quote = rows.groupBy("quote_id").agg(F.count(F.lit(1)).alias("samplesheet_rows"))
    lines = (core.quotes.where(F.col("quote_id").isNotNull()).groupBy("quote_id")
             .agg(F.count(F.lit(1)).alias("quote_lines")))
    return (projects.join(samples, "quote_id", "left").join(per_quote, "quote_id", "left")
            .join(lines, "quote_id", "left")
            .select("quote_id", "n_projects",
                    F.coalesce("n_samples", F.lit(0)).cast("long").alias("n_samples"),
                    F.coalesce("n_keys", F.lit(0)).cast("long").alias("n_keys"),
                    (F.coalesce("samplesheet_rows", F.lit(0))
                     * F.coalesce("quote_lines", F.lit(0))).cast("long")
                    .alias("metadata_rows"),
                    F.coalesce("samplesheet_rows", F.lit(0)).cast("long")
                    .alias("samplesheet_rows")))


EXPORT_SUMMARY_BY_QUOTE_SQL = EXPORT_PREFIX + """
SELECT n.quote_id,
       (SELECT count(*) FROM lims_projects p WHERE p.quote_id = n.quote_id) AS n_projects,
       (SELECT count(*) FROM lims_samples s JOIN lims_projects p ON s.project_id = p.id
        WHERE p.quote_id = n.quote_id) AS n_samples,
       (SELECT count(DISTINCT p.quote_id || '_' || p.project_tag)
        FROM lims_samples s JOIN lims_projects p ON s.project_id = p.id
        WHERE p.quote_id = n.quote_id) AS n_keys,
       (SELECT count(*) FROM export_row e JOIN quote_sheet q ON q.quote_id = e.quote_id
        WHERE e.quote_id = n.quote_id) AS metadata_rows,
       (SELECT count(*) FROM export_row e WHERE e.quote_id = n.quote_id) AS samplesheet_rows
FROM new_quote n
"""
