"""Questions asked around an export: where is my sample, and is the sheet right?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from labflow.operators import reconcile, status
from labflow.operators.core import to_core
from labflow.plans.reconciliation import load_core
from labflow.plans.sql import EXPORT_PREFIX, NEW_QUOTES_PREFIX
from labflow.sources.tables import load_sources


def sample_export_status(spark: SparkSession, source_dir: str, cutoff=None) -> DataFrame:
    """For every sample, whether the export delivers it, or what holds it back."""
    return status.sample_export_status(load_core(spark, source_dir), cutoff)


SAMPLE_EXPORT_STATUS_SQL = EXPORT_PREFIX + """,
entry AS (
    SELECT DISTINCT split_part(replace(project_igf_id, '-', '_'), '_', 1) AS quote_id,
           translate(project_igf_id, '- ', '__') AS entry
    FROM known_projects WHERE project_igf_id IS NOT NULL),
recent AS (
    SELECT p.quote_id, bool_or(EXISTS (
        SELECT 1 FROM lims_samples s WHERE s.project_id = p.id AND s.igfid IS NOT NULL)) AS sampled
    FROM lims_projects p WHERE CAST(p.date_created AS DATE) >= DATE '2020-01-01' GROUP BY 1),
keyed AS (SELECT *, quote_id || '_' || project_tag AS k FROM lims_projects)
SELECT s.id AS sample_row_id, p.k AS project_igf_id, CASE
    WHEN p.id IS NULL THEN 'no_project'
    WHEN p.quote_id IS NULL THEN 'no_quote'
    WHEN EXISTS (SELECT 1 FROM entry e WHERE e.quote_id = p.quote_id
                 AND e.entry = translate(p.k, '- ', '__')) THEN 'registered'
    WHEN p.quote_id IN (SELECT quote_id FROM entry) THEN 'quote_registered'
    WHEN r.quote_id IS NULL THEN 'too_old'
    WHEN NOT r.sampled THEN 'no_sample_id'
    WHEN p.k IS NULL OR p.k IN (SELECT k FROM bad_key WHERE k IS NOT NULL) THEN 'bad_key'
    WHEN p.quote_id NOT IN (SELECT quote_id FROM quote_sheet WHERE quote_id IS NOT NULL)
        THEN 'sheet_only'
    ELSE 'exported' END AS status
FROM lims_samples s LEFT JOIN keyed p ON p.id = s.project_id
LEFT JOIN recent r ON r.quote_id = p.quote_id
"""


def quote_sheet_conflicts(spark: SparkSession, source_dir: str, cutoff=None) -> DataFrame:
    """Contacts, sequencing types and lanes of new projects that the quote sheet contradicts."""
    sources = load_sources(spark, source_dir)
    core = to_core(sources)
    quotes = reconcile.materialized_new_quotes(core, cutoff)
    return status.quote_sheet_conflicts(
        reconcile.projects_of_quotes(sources.project, quotes),
        sources.quotes.join(quotes, "quote_id", "left_semi"))


# One of several sheet values may be shown; this takes the least as text.
QUOTE_SHEET_CONFLICTS_SQL = NEW_QUOTES_PREFIX + """,
line AS (
    SELECT quote_id, main_contact, main_contact_email, sequencing_type,
           CAST(CASE WHEN isnan(number_of_lanes) THEN NULL ELSE number_of_lanes END AS FLOAT)
               AS number_of_lanes
    FROM quote_sheet),
on_sheet AS (
    SELECT quote_id, field, value, CASE WHEN field = 'number_of_lanes' THEN value
           ELSE lower(trim(value, E' \\t\\n\\r')) END AS same
    FROM (SELECT quote_id, unnest(['main_contact', 'main_contact_email', 'sequencing_type',
                                   'number_of_lanes']) AS field,
                 unnest([main_contact, main_contact_email, sequencing_type,
                         CAST(number_of_lanes AS VARCHAR)]) AS value FROM line)
    WHERE trim(value, E' \\t\\n\\r') <> ''),
ours AS (
    SELECT id, quote_id, field, value, CASE WHEN field = 'number_of_lanes'
           THEN CAST(TRY_CAST(value AS FLOAT) AS VARCHAR)
           ELSE lower(trim(value, E' \\t\\n\\r')) END AS same
    FROM (SELECT id, quote_id, unnest(['main_contact', 'main_contact_email', 'sequencing_type',
                                       'number_of_lanes']) AS field,
                 unnest([main_contact, main_contact_email, sequencing_type,
                         number_of_lanes]) AS value
          FROM lims_projects WHERE quote_id IN (SELECT quote_id FROM new_quote))
    WHERE trim(value, E' \\t\\n\\r') <> '')
SELECT o.id AS project_row_id, o.quote_id, o.field, o.value AS project_value,
       min(s.value) AS sheet_value
FROM ours o JOIN on_sheet s ON s.quote_id = o.quote_id AND s.field = o.field
GROUP BY o.id, o.quote_id, o.field, o.value HAVING NOT coalesce(bool_or(s.same = o.same), false)
"""
