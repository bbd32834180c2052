"""Shared pieces of the SQL (DuckDB dialect) that states each query's result, for tests.

The statements run over the five sources registered as views under their
file names (``lims_projects``, ``lims_samples``, ``premade_libraries``,
``quote_sheet``, ``known_projects``) and state independently, with plain
joins and ``EXISTS``, what each Spark plan must return at the default cutoff.
"""

REGISTRY_PREFIX_CTE = """registry_prefix AS (
    SELECT DISTINCT split_part(replace(project_igf_id, '-', '_'), '_', 1) AS quote_prefix
    FROM known_projects
    WHERE project_igf_id IS NOT NULL
)"""

CANDIDATE_CTE = """candidate AS (
    SELECT p.*
    FROM lims_projects p
    WHERE CAST(p.date_created AS DATE) >= DATE '2020-01-01'
      AND NOT EXISTS (SELECT 1 FROM registry_prefix r WHERE r.quote_prefix = p.quote_id)
)"""

NEW_QUOTE_CTE = """new_quote AS (
    SELECT DISTINCT c.quote_id
    FROM candidate c
    WHERE c.quote_id IS NOT NULL
      AND EXISTS (SELECT 1 FROM lims_samples s
                  WHERE s.project_id = c.id AND s.igfid IS NOT NULL)
)"""

EXPORT_ROW_CTE = """export_row AS (
    SELECT p.id AS project_row_id, p.quote_id, p.project_tag, p.library_preparation,
           s.id AS sample_row_id, s.igfid, s.sample_name, s.species, s.sample_type,
           s.sample_description, l.id AS library_row_id, l.library_name, l.library_type,
           l.container_id, l.well_position, l.index_1_id, l.index1_sequence,
           l.index_2_id, l.index2_sequence, l.pool_no
    FROM lims_projects p
    JOIN new_quote n ON n.quote_id = p.quote_id
    JOIN lims_samples s ON s.project_id = p.id
    LEFT JOIN premade_libraries l
      ON l.project_id = p.id AND l.library_name = s.sample_name
)"""

METADATA_ROW_CTE = """metadata_row AS (
    SELECT e.quote_id || '_' || e.project_tag AS project_igf_id,
           e.igfid AS sample_igf_id, e.species AS species_text,
           e.sample_name AS sample_submitter_id, e.library_preparation,
           e.sample_type, e.sample_description, e.library_name, e.library_type,
           q.main_contact AS name, q.main_contact_email AS email_id,
           q.sequencing_type,
           CAST(CASE WHEN isnan(q.number_of_lanes) THEN NULL ELSE q.number_of_lanes END
                AS FLOAT) AS expected_lanes
    FROM export_row e
    JOIN quote_sheet q ON q.quote_id = e.quote_id
)"""

SAMPLESHEET_ROW_CTE = """samplesheet_row AS (
    SELECT e.igfid AS "Sample_ID", e.library_name AS "Sample_Name",
           e.container_id AS "Sample_Plate", e.well_position AS "Sample_Well",
           e.index_1_id AS "I7_Index_ID", e.index1_sequence AS "index",
           e.index_2_id AS "I5_Index_ID", e.index2_sequence AS "index2",
           e.quote_id || '_' || e.project_tag AS "Sample_Project",
           '' AS "Description", e.pool_no AS "Pool_Number"
    FROM export_row e
)"""

# Keys of all export rows with their row counts and bad-key reasons.
EXPORT_KEY_CTE = """export_key AS (
    SELECT quote_id || '_' || project_tag AS k, count(*) AS n,
           replace(quote_id || '_' || project_tag, ' ', '_') AS stem
    FROM export_row
    GROUP BY 1
),
bad_key AS (
    SELECT k, 'null' AS reason, n FROM export_key WHERE k IS NULL
    UNION ALL
    SELECT k, 'slash', n FROM export_key WHERE k LIKE '%/%'
    UNION ALL
    SELECT k, 'collision', n FROM export_key a
    WHERE a.k IS NOT NULL AND (
        EXISTS (SELECT 1 FROM export_key b
                WHERE b.k IS NOT NULL AND b.k <> a.k AND b.stem = a.stem)
        OR EXISTS (SELECT 1 FROM export_key b
                   WHERE b.k IS NOT NULL AND a.stem = b.stem || '_SampleSheet'))
)"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


CANDIDATES_PREFIX = with_ctes(REGISTRY_PREFIX_CTE, CANDIDATE_CTE)
NEW_QUOTES_PREFIX = with_ctes(REGISTRY_PREFIX_CTE, CANDIDATE_CTE, NEW_QUOTE_CTE)
EXPORT_PREFIX = with_ctes(REGISTRY_PREFIX_CTE, CANDIDATE_CTE, NEW_QUOTE_CTE,
                          EXPORT_ROW_CTE, METADATA_ROW_CTE, SAMPLESHEET_ROW_CTE,
                          EXPORT_KEY_CTE)
