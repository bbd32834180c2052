"""Project keys, registry prefixes and file stems."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def project_key(quote_id: Column, project_tag: Column) -> Column:
    """``quote_id || '_' || project_tag``; NULL when either part is NULL.

    ``concat`` (not ``concat_ws``) keeps the NULL: a project without a tag has
    no key, and the sinks treat that key as bad.
    """
    return F.concat(quote_id, F.lit("_"), project_tag)


def quote_prefix(project_igf_id: Column) -> Column:
    """The quote code a registry entry stands for.

    The text before the first '-' or '_' (all of it if it has neither, empty
    text if it starts with one, NULL for NULL). Case is kept, so the match
    against quote ids is case-sensitive.
    """
    return F.substring_index(F.translate(project_igf_id, "-", "_"), "_", 1)


def file_stem(key: Column) -> Column:
    """The file name stem of a project key: every space becomes '_'."""
    return F.translate(key, " ", "_")
