"""The registry for the next run: what an export delivered counts as known.

Only quotes that were exported whole are added. A quote with a project whose
key can't be written, or without a quote sheet line (its metadata files are
missing), stays new, so the next export takes it up again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from labflow.operators import reconcile
from labflow.operators.core import CoreTables
from labflow.plans.reconciliation import load_core
from labflow.plans.sql import EXPORT_PREFIX
from labflow.session import materialize, scratch_path
from labflow.sources.registry import write_registry
from labflow.sources.tables import SOURCE_TABLES, read_parquet_table

REGISTRY_COLUMNS = ["registered_on", "project_igf_id", "owner", "note"]
DEFAULT_RUN_DATE = dt.date(2025, 7, 1)


REGISTRY_AFTER_EXPORT_SQL = EXPORT_PREFIX + """,
quote_key AS (
    SELECT DISTINCT quote_id, quote_id || '_' || project_tag AS k FROM export_row)
SELECT registered_on, project_igf_id, owner, note FROM known_projects
UNION ALL
SELECT '01/07/2025', k, NULL, NULL FROM quote_key a
WHERE quote_id NOT LIKE '%-%' AND quote_id NOT LIKE '%\\_%' ESCAPE '\\'
  AND EXISTS (SELECT 1 FROM quote_sheet q WHERE q.quote_id = a.quote_id)
  AND NOT EXISTS (SELECT 1 FROM quote_key b JOIN bad_key x ON x.k IS NOT DISTINCT FROM b.k
                  WHERE b.quote_id = a.quote_id)
"""
