"""Find the new quotes and assemble the rows every export is built from.

A quote is *new* when one of its projects was created on or after the cutoff
day, has a sample with a facility id, and no registry entry names the quote.
Once a quote is new, *all* of its projects are exported, whatever their dates,
with every sample and each library of the same project carrying exactly the
sample's name.

Scale notes: one project may hold a large share of all samples and libraries.
The qualifying test therefore reduces samples to distinct project ids before
any shuffle (map-side partial aggregation collapses the hot project), and the
big joins put the large, possibly skewed table on the streamed side so that
adaptive execution can split a hot partition or broadcast a measured-small side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, functions as F

from labflow.functions.keys import project_key, quote_prefix
from labflow.session import materialize

DEFAULT_CUTOFF = dt.date(2020, 1, 1)


def cutoff_date(cutoff: str | dt.date | None) -> dt.date:
    if cutoff is None:
        return DEFAULT_CUTOFF
    if isinstance(cutoff, dt.datetime):
        return cutoff.date()
    if isinstance(cutoff, dt.date):
        return cutoff
    return dt.date.fromisoformat(str(cutoff))


def created_since(cutoff: str | dt.date | None) -> Column:
    """``date_created`` on or after the cutoff day; NULL dates never pass."""
    return F.col("date_created") >= F.lit(cutoff_date(cutoff))


def recent_projects(project: DataFrame, cutoff=None) -> DataFrame:
    return project.where(created_since(cutoff))


def registry_prefixes(registry: DataFrame) -> DataFrame:
    """Distinct non-NULL quote codes named by the registry (``quote_prefix``)."""
    return (registry.select(quote_prefix(F.col("project_igf_id")).alias("quote_prefix"))
            .where(F.col("quote_prefix").isNotNull()).distinct())


def unregistered_projects(project: DataFrame, registry: DataFrame) -> DataFrame:
    """Projects whose quote id equals no registry prefix (case-sensitive).

    A NULL quote id equals nothing and is kept; a quote id containing '-' or
    '_' can never equal a prefix and is always kept.
    """
    prefixes = registry_prefixes(registry)
    return project.join(prefixes, project["quote_id"] == prefixes["quote_prefix"],
                        "left_anti")


def candidate_projects(project: DataFrame, registry: DataFrame, cutoff=None) -> DataFrame:
    """Recent, unregistered projects."""
    return unregistered_projects(recent_projects(project, cutoff), registry)


def projects_with_identified_samples(sample: DataFrame) -> DataFrame:
    """Distinct project ids having a sample with a facility id.

    The distinct is aggregated partially before the shuffle, so a project with
    millions of samples sends one row per map task, not millions.
    """
    return (sample.where(F.col("sample_id").isNotNull() & F.col("project_id").isNotNull())
            .select(F.col("project_id").alias("identified_project_id")).distinct())


def new_quotes(project: DataFrame, sample: DataFrame, registry: DataFrame,
               cutoff=None) -> DataFrame:
    """One row per new quote id."""
    return new_quotes_of(project, projects_with_identified_samples(sample), registry, cutoff)


def new_quotes_of(project: DataFrame, identified: DataFrame, registry: DataFrame,
                  cutoff=None) -> DataFrame:
    """New quote ids, given the distinct ``identified_project_id`` values."""
    candidates = (candidate_projects(project, registry, cutoff)
                  .where(F.col("quote_id").isNotNull()).select("id", "quote_id"))
    return (candidates.join(identified, candidates["id"] == identified["identified_project_id"],
                            "left_semi")
            .select("quote_id").distinct())


def projects_of_quotes(project: DataFrame, quotes: DataFrame) -> DataFrame:
    """All projects whose quote id is in ``quotes`` (no date filter)."""
    return project.join(quotes.select("quote_id"), "quote_id", "left_semi")


def exported_project_keys(project: DataFrame, sample: DataFrame,
                          quotes: DataFrame) -> DataFrame:
    """``quote_id`` and ``project_igf_id`` of the projects of ``quotes`` that have
    samples, once each: the keys the export rows will have."""
    sampled = sample.where(F.col("project_id").isNotNull()).select(
        F.col("project_id").alias("sampled_id")).distinct()
    projects = projects_of_quotes(project, quotes)
    return (projects.join(sampled, projects["id"] == sampled["sampled_id"], "left_semi")
            .select("quote_id", project_key(F.col("quote_id"), F.col("project_tag"))
                    .alias("project_igf_id")).distinct())


def sample_library_pairs(sample: DataFrame, library: DataFrame) -> DataFrame:
    """Every sample with each library of its project carrying exactly its name.

    A sample without such a library keeps one row with NULL library columns;
    a library entered twice gives two rows; NULL names never match. Library
    columns come out prefixed ``lib_``; ``library_row_id`` is the library id.

    Libraries without a project id or name can never match and are dropped
    before the shuffle. Samples are the streamed side, so adaptive execution
    may split an oversized partition (a hot project name, or NULL keys).
    """
    lib = (library.where(F.col("project_id").isNotNull() & F.col("library_name").isNotNull())
           .select(F.col("id").alias("library_row_id"),
                   F.col("project_id").alias("lib_project_id"), "library_name",
                   "library_type", "plate", "well", "i7_id", "i7_seq", "i5_id", "i5_seq",
                   "pool_no"))
    cond = ((sample["project_id"] == lib["lib_project_id"])
            & (sample["sample_name"] == lib["library_name"]))
    return sample.join(lib, cond, "left")


def materialized_new_quotes(core, cutoff=None) -> DataFrame:
    """The new quotes, computed once and written to the checkpoint folder.

    Several plans use the new quotes more than once (to pick projects, to
    narrow libraries and quote lines); reading a small table written to the
    checkpoint folder instead of re-deriving them saves a scan of the sample
    table per use.
    """
    return materialize(new_quotes(core.project, core.sample, core.registry, cutoff), "new-quotes")


def export_rows(core, cutoff=None, quotes: DataFrame | None = None) -> DataFrame:
    """Rows shared by both exports: project x sample x matching library.

    ``quotes`` are the new quotes (computed when not given). Columns: the
    project's ``quote_id``, ``project_tag``, ``library_preparation``, the
    sample's core columns (``sample_row_id`` for its id) and the library's.
    """
    nq = quotes if quotes is not None else new_quotes(
        core.project, core.sample, core.registry, cutoff)
    projects = projects_of_quotes(core.project, nq).select(
        F.col("id").alias("pid"), "quote_id", "project_tag", "library_preparation")
    samples = core.sample.withColumnRenamed("id", "sample_row_id")
    # Samples stream, projects build: a measured-small project side is
    # broadcast; otherwise the hot project's partition is split by AQE.
    with_projects = samples.join(projects, samples["project_id"] == projects["pid"],
                                 "inner").drop("pid")
    libraries = core.library.join(projects.select("pid"),
                                  core.library["project_id"] == projects["pid"],
                                  "left_semi")
    return sample_library_pairs(with_projects, libraries)
