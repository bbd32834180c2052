"""Audits of the sources and of the export: what the joins drop, multiply or
can never match. All inputs are core tables (see labflow.operators.core)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from labflow.functions.keys import project_key, quote_prefix
from labflow.operators.reconcile import (
    candidate_projects, projects_of_quotes, sample_library_pairs,
)
from labflow.operators.skew import attach_many
from labflow.session import materialize


def _exact_name_match(sample: DataFrame, library: DataFrame) -> Column:
    return ((sample["project_id"] == library["lib_project_id"])
            & (sample["sample_name"] == library["lib_name"]))


def _library_keys(library: DataFrame) -> DataFrame:
    return library.select(F.col("project_id").alias("lib_project_id"),
                          F.col("library_name").alias("lib_name")).distinct()


def projects_with_optional_samples(project: DataFrame, sample: DataFrame) -> DataFrame:
    """Each (project, sample) pair, plus one row with NULL sample columns per
    project without samples; samples of unknown or NULL projects are left out."""
    projects = project.select("id", "quote_id", "project_tag", "date_created")
    samples = sample.select(F.col("id").alias("sample_row_id"),
                            F.col("project_id").alias("sample_project_id"), "sample_id")
    return attach_many(projects, "id", samples, "sample_project_id").select(
        "id", "quote_id", "project_tag", "date_created", "sample_row_id", "sample_id")


def newest_candidate_projects(project: DataFrame, sample: DataFrame,
                              registry: DataFrame, cutoff=None) -> DataFrame:
    """Recent, unregistered projects with their samples, newest first."""
    candidates = candidate_projects(project, registry, cutoff).select(
        "id", "quote_id", "project_tag", "date_created")
    samples = sample.select(F.col("project_id").alias("sample_project_id"), "sample_id")
    rows = attach_many(candidates, "id", samples, "sample_project_id").select(
        "id", "quote_id", "project_tag", "date_created", "sample_id")
    return rows.orderBy(F.col("date_created").desc_nulls_last(), F.col("id").asc(),
                        F.col("sample_id").asc_nulls_first())


def sample_counts_by_quote(project: DataFrame, sample: DataFrame, registry: DataFrame,
                           cutoff=None, approximate: bool = False) -> DataFrame:
    """Distinct identified samples per candidate quote (0 when none).

    With ``approximate`` the count is an estimate merged from per-task sketches,
    for inputs too large for an exact distinct. A sketch grows with its content:
    small counts are exact, large ones lie within about 1%.
    """
    candidates = (candidate_projects(project, registry, cutoff)
                  .where(F.col("quote_id").isNotNull()).select("id", "quote_id"))
    ids = sample.where(F.col("sample_id").isNotNull() & F.col("project_id").isNotNull()) \
        .select("project_id", "sample_id")
    pairs = ids.join(candidates, ids["project_id"] == candidates["id"], "inner")
    if approximate:
        counts = pairs.groupBy("quote_id").agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("sample_id", 14)).cast("double").alias("n"))
        zero = F.lit(0.0)
    else:
        counts = pairs.select("quote_id", "sample_id").distinct() \
            .groupBy("quote_id").agg(F.count(F.lit(1)).alias("n"))
        zero = F.lit(0).cast("long")
    quotes = candidates.select("quote_id").distinct()
    return quotes.join(counts, "quote_id", "left").select(
        "quote_id", F.coalesce(F.col("n"), zero).alias("n"))


def samples_of_quotes(project: DataFrame, sample: DataFrame, quotes: DataFrame) -> DataFrame:
    """Every sample of every project whose quote is in ``quotes``."""
    projects = projects_of_quotes(project, quotes).select(
        F.col("id").alias("pid"), "quote_id", "project_tag")
    return sample.join(projects, sample["project_id"] == projects["pid"], "inner").select(
        F.col("id").alias("sample_row_id"), "project_id", "quote_id", "project_tag",
        "sample_id", "sample_name")


def sample_library_matches(sample: DataFrame, library: DataFrame) -> DataFrame:
    """Each sample (with a project id) and each library carrying exactly its name."""
    samples = sample.where(F.col("project_id").isNotNull()).withColumnRenamed(
        "id", "sample_row_id")
    return sample_library_pairs(samples, library).select(
        "sample_row_id", "project_id", "sample_name", "library_row_id", "library_name",
        "pool_no")


def unmatched_samples(samples: DataFrame, library: DataFrame) -> DataFrame:
    """Rows of ``samples`` (with ``project_id``, ``sample_name``) that no library
    names exactly within their project."""
    keys = _library_keys(library)
    return samples.join(keys, _exact_name_match(samples, keys), "left_anti")


def orphan_libraries(sample: DataFrame, library: DataFrame) -> DataFrame:
    """Libraries no sample of their project names exactly.

    ``near_match`` tells whether a sample of the same project has the name once
    outer white space is trimmed and case is ignored.
    """
    names = sample.select(F.col("project_id").alias("s_project_id"),
                          F.col("sample_name").alias("s_name")).distinct()
    exact = ((library["project_id"] == names["s_project_id"])
             & (library["library_name"] == names["s_name"]))
    orphans = library.join(names, exact, "left_anti")
    loose = names.select(F.col("s_project_id").alias("n_project_id"),
                         _loose(F.col("s_name")).alias("n_name")).distinct() \
        .where(F.col("n_name").isNotNull())
    near = ((orphans["project_id"] == loose["n_project_id"])
            & (_loose(orphans["library_name"]) == loose["n_name"]))
    with_near = orphans.join(loose, near, "left")
    return with_near.select(
        F.col("id").alias("library_row_id"), "project_id", "library_name",
        F.col("n_name").isNotNull().alias("near_match"))


def _loose(name: Column) -> Column:
    return F.lower(F.regexp_replace(name, r"^\s+|\s+$", ""))


def multi_library_samples(sample: DataFrame, library: DataFrame) -> DataFrame:
    """Samples matching two or more libraries, with how many are distinct."""
    lib = library.select(
        F.col("project_id").alias("lib_project_id"), F.col("library_name").alias("lib_name"),
        F.struct("library_type", "plate", "well", "i7_id", "i7_seq", "i5_id", "i5_seq",
                 "pool_no").alias("fields"))
    samples = sample.select(F.col("id").alias("sample_row_id"), "project_id", "sample_name")
    matches = samples.join(lib, _exact_name_match(samples, lib), "inner")
    return (matches.groupBy("sample_row_id", "project_id", "sample_name")
            .agg(F.count(F.lit(1)).alias("n_libraries"),
                 F.count_distinct("fields").alias("n_distinct"))
            .where(F.col("n_libraries") >= 2))


def quotes_missing_from_sheet(project: DataFrame, quotes: DataFrame,
                              new: DataFrame) -> DataFrame:
    """New quotes without a quote sheet line, with their project counts."""
    lines = quotes.where(F.col("quote_id").isNotNull()).select("quote_id").distinct()
    missing = new.join(lines, "quote_id", "left_anti")
    counts = project.join(missing, "quote_id", "left_semi").groupBy("quote_id").agg(
        F.count(F.lit(1)).alias("n_projects"))
    return missing.join(counts, "quote_id", "left").select(
        "quote_id", F.coalesce("n_projects", F.lit(0)).cast("long").alias("n_projects"))


def repeated_quote_lines(quotes_full: DataFrame) -> DataFrame:
    """Quote ids with two or more lines: exact repeats versus conflicting lines."""
    whole = F.struct(*[F.col(c) for c in quotes_full.columns])
    variant = F.struct("main_contact", "main_contact_email", "sequencing_type",
                       "number_of_lanes")
    return (quotes_full.where(F.col("quote_id").isNotNull())
            .groupBy("quote_id")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.count_distinct(whole).alias("n_distinct"),
                 F.count_distinct(variant).alias("n_variants"))
            .where(F.col("n_lines") >= 2))


def orphan_samples(project: DataFrame, sample: DataFrame) -> DataFrame:
    """Samples whose project id is NULL ('null') or names no project ('unknown')."""
    ids = project.select(F.col("id").alias("known_id")).distinct()
    null = sample.where(F.col("project_id").isNull()).withColumn("reason", F.lit("null"))
    unknown = (sample.where(F.col("project_id").isNotNull())
               .join(ids, F.col("project_id") == F.col("known_id"), "left_anti")
               .withColumn("reason", F.lit("unknown")))
    cols = [F.col("id").alias("sample_row_id"), "project_id", "sample_id", "reason"]
    return null.select(*cols).unionByName(unknown.select(*cols))


def registry_entries_without_projects(project: DataFrame, registry: DataFrame) -> DataFrame:
    """Distinct registry entries whose quote prefix is no project's quote id."""
    entries = (registry.where(F.col("project_igf_id").isNotNull())
               .select("project_igf_id").distinct()
               .withColumn("quote_prefix", quote_prefix(F.col("project_igf_id"))))
    quote_ids = project.where(F.col("quote_id").isNotNull()).select("quote_id").distinct()
    unmatched = entries.join(quote_ids, entries["quote_prefix"] == quote_ids["quote_id"],
                             "left_anti")
    lowered = quote_ids.select(F.lower("quote_id").alias("lower_quote_id")).distinct()
    return (unmatched.join(lowered, F.lower(unmatched["quote_prefix"]) == lowered["lower_quote_id"],
                           "left")
            .select("project_igf_id", "quote_prefix",
                    F.col("lower_quote_id").isNotNull().alias("case_match")))


def unregistrable_quote_ids(project: DataFrame) -> DataFrame:
    """Quote ids containing '-' or '_', which no registry prefix can equal."""
    return (project.where(F.col("quote_id").rlike("[-_]"))
            .groupBy("quote_id").agg(F.count(F.lit(1)).alias("n_projects")))


def duplicate_sample_ids(sample: DataFrame) -> DataFrame:
    """Facility sample ids on two or more sample rows."""
    return (sample.where(F.col("sample_id").isNotNull())
            .groupBy("sample_id")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct("project_id").alias("n_projects"))
            .where(F.col("n_rows") >= 2))


def samples_per_project(sample: DataFrame) -> DataFrame:
    """Sample rows per non-NULL project id (projects without samples absent)."""
    return (sample.where(F.col("project_id").isNotNull())
            .groupBy("project_id").agg(F.count(F.lit(1)).alias("n_samples")))


def samples_per_project_quantiles(sample: DataFrame, probabilities: list[float],
                                  accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of samples per project; p = 1.0 is the exact maximum.

    ``percentile_approx`` merges per-task Greenwald-Khanna summaries; its rank
    error is at most 1/accuracy of the number of projects.
    """
    counts = samples_per_project(sample)
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    summary = counts.agg(
        F.percentile_approx("n_samples", probs, accuracy).alias("values"),
        F.max("n_samples").alias("max_n"))
    exploded = summary.select(F.posexplode("values").alias("i", "v"), "max_n")
    p = F.element_at(probs, F.col("i") + 1)
    return exploded.select(
        p.alias("p"),
        F.when(p >= 1.0, F.col("max_n")).otherwise(F.col("v")).cast("long").alias("n_samples"))


def samplesheet_index_clashes(sheet: DataFrame) -> DataFrame:
    """Index pairs used by more than one sample in the same sheet and pool.

    ``sheet`` holds sample sheet rows; a sample is its (id, library name) pair,
    so repeated rows of one library are no clash. Sequences are compared
    ignoring case; a missing second index counts as a value (single-indexed
    libraries). Rows without a key, a pool or a first index are not checked.
    """
    rows = (sheet.where(F.col("Sample_Project").isNotNull() & F.col("Pool_Number").isNotNull()
                        & F.col("index").isNotNull())
            .select("Sample_Project", "Pool_Number", "Sample_ID", "Sample_Name",
                    F.upper("index").alias("index"), F.upper("index2").alias("index2")))
    return (rows.groupBy("Sample_Project", "Pool_Number", "index", "index2")
            .agg(F.count_distinct(F.struct("Sample_ID", "Sample_Name")).alias("n_samples"),
                 F.count(F.lit(1)).alias("n_rows"))
            .where(F.col("n_samples") >= 2))


def export_key_of(quote_col: str = "quote_id", tag_col: str = "project_tag") -> Column:
    return project_key(F.col(quote_col), F.col(tag_col))


def _blank(name: str) -> Column:
    return F.col(name).isNull() | ~F.col(name).rlike(r"\S")


def samplesheet_pool_check(sheet: DataFrame) -> DataFrame:
    """What would stop each pool of ``sheet`` (distinct sample sheet rows) in
    sequencing: rows without a sample id or a first index, index sequences with
    other letters than A, C, G, T and N, and more than one layout of index
    lengths. NULL keys and pools are groups of their own; case and outer white
    space of sequences do not matter."""
    def sequence(name: str) -> Column:
        return F.when(_blank(name), "").otherwise(_loose(F.col(name)))

    def many(condition: Column) -> Column:
        return F.count(F.when(condition, 1))

    rows = sheet.select("Sample_Project", "Pool_Number", _blank("Sample_ID").alias("no_id"),
                        sequence("index").alias("first"), sequence("index2").alias("second"))
    layout = F.struct(F.char_length("first").alias("first"), F.char_length("second").alias("second"))
    return rows.groupBy("Sample_Project", "Pool_Number").agg(
        F.count(F.lit(1)).alias("n_rows"), many(F.col("no_id")).alias("no_sample_id"),
        many(F.col("first") == "").alias("no_index"),
        many(F.concat("first", "second").rlike("[^acgtn]")).alias("bad_index"),
        F.count_distinct(F.when(F.col("first") != "", layout)).alias("n_layouts"))


def export_rows_by_project(rows: DataFrame, quotes: DataFrame) -> DataFrame:
    """Rows that each project adds to both outputs, largest share first.

    ``rows`` are export rows. Every one of them gives a sample sheet row, and a
    metadata row for each quote sheet line of its quote, so counts per project
    and per quote are enough. ``key_share`` adds up the projects that share files.
    """
    lines = quotes.where(F.col("quote_id").isNotNull()).groupBy("quote_id").agg(
        F.count(F.lit(1)).alias("lines"))
    sized = rows.groupBy("project_id", "quote_id", "project_tag").agg(
        F.count(F.lit(1)).alias("samplesheet_rows")).join(lines, "quote_id", "left").select(
        F.col("project_id").alias("project_row_id"),
        project_key(F.col("quote_id"), F.col("project_tag")).alias("project_igf_id"),
        (F.col("samplesheet_rows") * F.coalesce("lines", F.lit(0))).alias("metadata_rows"),
        "samplesheet_rows").withColumn("both", F.col("metadata_rows") + F.col("samplesheet_rows"))
    sized = materialize(sized, "rows-by-project")
    total = F.lit(sized.agg(F.sum("both")).first()[0])
    keys = sized.where(F.col("project_igf_id").isNotNull()).groupBy("project_igf_id").agg(
        F.sum("both").alias("of_key"))
    return sized.join(keys, "project_igf_id", "left").select(
        "project_row_id", "project_igf_id", "metadata_rows", "samplesheet_rows",
        (F.col("both") / total).alias("share"), (F.col("of_key") / total).alias("key_share")
    ).orderBy(F.desc("share"), "project_row_id")


def library_name_repairs(sample: DataFrame, library: DataFrame) -> DataFrame:
    """The sample name that each library misses by case or outer white space only.

    ``new_name`` is given if just one name of the project comes near;
    ``fills_gap`` tells whether no other library has that name yet.
    """
    names = sample.where(F.col("project_id").isNotNull() & F.col("sample_name").isNotNull()) \
        .select(F.col("project_id").alias("name_project"), "sample_name").distinct()
    exact = ((library["project_id"] == names["name_project"])
             & (library["library_name"] == names["sample_name"]))
    missed = library.join(names, exact, "left_anti").select(
        F.col("id").alias("library_row_id"), "project_id", "library_name",
        _loose(F.col("library_name")).alias("loose"))
    near = names.groupBy(F.col("name_project").alias("project_id"),
                         _loose(F.col("sample_name")).alias("loose")).agg(
        F.count(F.lit(1)).alias("n_names"), F.min("sample_name").alias("one_name"))
    taken = _library_keys(library)
    found = missed.join(near, ["project_id", "loose"]).withColumn(
        "new_name", F.when(F.col("n_names") == 1, F.col("one_name")))
    return found.join(taken, (found["project_id"] == taken["lib_project_id"])
                      & (found["new_name"] == taken["lib_name"]), "left").select(
        "library_row_id", "project_id", "library_name", "n_names", "new_name",
        F.when(F.col("new_name").isNotNull(), F.col("lib_name").isNull()).alias("fills_gap"))
