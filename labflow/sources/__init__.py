"""Readers for the five sources: laboratory database tables (JDBC or Parquet
exports), quote workbooks, and the tab-separated registry of known projects."""

from labflow.sources.conform import (
    SchemaMismatch, clean_column_names, conform, read_libraries, read_projects, read_quotes,
    read_registry, read_samples,
)
from labflow.sources.tables import SOURCE_TABLES, SourceTables, load_sources, register_views

__all__ = [
    "SOURCE_TABLES", "SchemaMismatch", "SourceTables", "clean_column_names", "conform",
    "load_sources", "register_views",
    "read_libraries", "read_projects", "read_quotes", "read_registry", "read_samples",
]
