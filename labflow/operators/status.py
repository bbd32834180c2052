"""What becomes of each sample, and where database and quote sheet disagree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from labflow.functions.keys import project_key, quote_prefix
from labflow.operators import export_keys, reconcile
from labflow.operators.core import CoreTables

# Fields that both the project table and the quote sheet hold.
SHARED_FIELDS = ["main_contact", "main_contact_email", "sequencing_type", "number_of_lanes"]
_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def _flagged(rows: DataFrame, on: list[str], keys: DataFrame, flag: str) -> DataFrame:
    """``rows`` with a column that tells whether ``keys`` (distinct) holds their key."""
    return rows.join(keys.withColumn(flag, F.lit(True)), on, "left").withColumn(
        flag, F.coalesce(flag, F.lit(False)))


def sample_export_status(core: CoreTables, cutoff=None) -> DataFrame:
    """``sample_row_id``, ``project_igf_id`` and ``status`` of every sample.

    Everything that decides is settled for each project first; the samples are
    then joined to their projects once. The status is the first reason that
    holds a sample back, or ``exported``.
    """
    def comparable(key: Column) -> Column:  # registries spell separators in any way
        return F.translate(key, "- ", "__")

    key = project_key(F.col("quote_id"), F.col("project_tag"))
    projects = core.project.select("id", "quote_id", "date_created", key.alias("project_igf_id"))
    identified = reconcile.projects_with_identified_samples(core.sample).select(
        F.col("identified_project_id").alias("id"))
    recent = _flagged(projects, ["id"], identified, "identified").where(
        F.col("quote_id").isNotNull()).groupBy("quote_id").agg(
        F.max(F.coalesce(reconcile.created_since(cutoff), F.lit(False))).alias("recent"),
        F.max(F.coalesce(reconcile.created_since(cutoff), F.lit(False)) & F.col("identified"))
        .alias("sampled"))
    entries = core.registry.where("project_igf_id is not null").select(
        quote_prefix(F.col("project_igf_id")).alias("quote_id"),
        comparable(F.col("project_igf_id")).alias("entry")).distinct()
    bad = export_keys.bad_keys(reconcile.exported_project_keys(
        core.project, core.sample, reconcile.materialized_new_quotes(core, cutoff)).select(
        "project_igf_id").distinct().withColumn("rows", F.lit(0)))
    listed = core.quotes.where("quote_id is not null").select("quote_id").distinct()

    judged = projects.withColumn("entry", comparable(F.col("project_igf_id"))).join(
        recent, "quote_id", "left")
    judged = _flagged(judged, ["quote_id", "entry"], entries, "registered")
    judged = _flagged(judged, ["quote_id"], entries.select("quote_id").distinct(), "known")
    judged = _flagged(judged, ["project_igf_id"], bad.where("project_igf_id is not null").select(
        "project_igf_id").distinct(), "bad")
    judged = _flagged(judged, ["quote_id"], listed, "listed")
    status = (F.when(F.col("quote_id").isNull(), "no_quote")
              .when(F.col("registered"), "registered").when(F.col("known"), "quote_registered")
              .when(~F.col("recent"), "too_old").when(~F.col("sampled"), "no_sample_id")
              .when(F.col("project_igf_id").isNull() | F.col("bad"), "bad_key")
              .when(~F.col("listed"), "sheet_only").otherwise("exported"))
    judged = judged.select(F.col("id").alias("project_id"), "project_igf_id",
                           status.alias("status"))
    # Samples are the streamed side: a hot project's partition can be split.
    return core.sample.select(F.col("id").alias("sample_row_id"), "project_id").join(
        judged, "project_id", "left").select(
        "sample_row_id", "project_igf_id", F.coalesce("status", F.lit("no_project")).alias(
            "status"))


def quote_sheet_conflicts(projects: DataFrame, lines: DataFrame) -> DataFrame:
    """Fields in which no quote sheet line agrees with a project of its quote.

    ``projects`` and ``lines`` have all their columns. Blank values on either
    side are no conflict; case and outer white space don't matter; lanes are
    compared as numbers. ``sheet_value`` is the value of one of the lines.
    """
    def fields(rows: DataFrame, *keep: str) -> DataFrame:
        values = F.array(*[F.struct(F.lit(name).alias("field"), F.col(name).cast("string").alias(
            "value")) for name in SHARED_FIELDS])
        text = F.lower(F.regexp_replace("value", r"^[\s\p{Z}]+|[\s\p{Z}]+$", ""))
        number = F.when(F.col("value").rlike(_NUMBER), F.trim("value").try_cast("float") + 0)
        return rows.where("quote_id is not null").select(
            *keep, "quote_id", F.inline(values)).where(
            F.col("value").rlike(r"[^\s\p{Z}]")).withColumn("same", F.when(
                F.col("field") == "number_of_lanes", number.cast("float").cast("string"))
                .otherwise(text))

    # A null number of lanes stands for NaN as well, so what is left are values.
    on_sheet = fields(lines).groupBy("quote_id", "field", "same").agg(
        F.min("value").alias("sheet_value"))
    any_line = on_sheet.groupBy("quote_id", "field").agg(F.min("sheet_value").alias("sheet_value"))
    ours = fields(projects, "id")
    return ours.join(on_sheet, ["quote_id", "field", "same"], "left_anti").join(
        any_line, ["quote_id", "field"]).select(
        F.col("id").alias("project_row_id"), "quote_id", "field",
        F.col("value").alias("project_value"), "sheet_value")
