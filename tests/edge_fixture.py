"""A small hand-made data set covering the reconciliation's edge cases.

The rows are made up for the tests. Core column names; the cutoff is
2020-01-01 (inclusive). Each project row notes what it exercises.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from labflow.operators.core import CoreTables

D = dt.date

PROJECTS = [
    # id, quote_id, project_tag, date_created, library_preparation   -- why
    (1, "Q1", "rna seq", D(2020, 3, 5), "PolyA"),     # key with a space
    (2, "Q1", "old", D(2019, 6, 1), "Total"),         # old project of a new quote
    (3, "Q2", "edge", D(2020, 1, 1), "WGS"),          # on the cutoff day
    (4, "Q3", "early", D(2019, 12, 31), "WGS"),       # before the cutoff
    (5, "Q4", "dash", D(2021, 1, 1), "WGS"),          # registered with a hyphen
    (6, "Q5", "under", D(2021, 1, 1), "WGS"),         # registered twice
    (7, "Q6", "empty", D(2021, 1, 1), "WGS"),         # no samples
    (8, "Q7", "noid", D(2021, 1, 1), "WGS"),          # only sample has no id
    (9, "Q8", "noquote", D(2021, 1, 1), "WGS"),       # no quote line
    (10, "Q9", None, D(2021, 1, 1), "WGS"),           # NULL tag, NULL key
    (11, "Q-10", "hyph", D(2021, 1, 1), "WGS"),       # hyphenated quote id
    (12, "Q11", "nodate", None, "WGS"),               # NULL date
    (13, None, "noq", D(2021, 1, 1), "WGS"),          # NULL quote id
    (14, "Q6", "past", D(2019, 1, 1), "WGS"),         # old project's sample
]

SAMPLES = [
    # id, project_id, sample_id, sample_name, species, sample_type, sample_description
    (101, 1, "S1", "a", "human", "RNA", 'liver, "left"'),
    (102, 1, "S2", "b", "human", "RNA", None),
    (103, 1, None, "c", "mouse", "RNA", None),
    (104, 2, "S4", "a", "human", "RNA", None),
    (105, 3, "S5", "a", "yeast", "DNA", None),
    (106, 4, "S6", "a", "yeast", "DNA", None),
    (107, 5, "S7", "a", "yeast", "DNA", None),
    (108, 6, "S8", "a", "yeast", "DNA", None),
    (109, 8, None, "a", "yeast", "DNA", None),
    (110, 9, "S10", "a", "yeast", "DNA", None),
    (111, 10, "S11", "a", "yeast", "DNA", None),
    (112, 11, "S12", "a", "yeast", "DNA", None),
    (113, 12, "S13", "a", "yeast", "DNA", None),
    (114, 13, "S14", "a", "yeast", "DNA", None),
    (115, 14, "S15", "a", "yeast", "DNA", None),
    (116, 99, "S16", "a", "yeast", "DNA", None),
]

LIBRARIES = [
    # id, project_id, library_name, library_type, plate, well, i7_id, i7_seq, i5_id, i5_seq, pool_no
    (201, 1, "a", "mRNA", "P1", "A01", "i701", "ACGT", "i501", "TTGA", "2"),
    (202, 1, "a", "mRNA", "P1", "A01", "i701", "ACGT", "i501", "TTGA", "2"),   # entered twice
    (203, 1, "a", "mRNA", "P1", "B01", "i702", "CCGT", "i502", "TTGC", "10"),  # second library
    (204, 1, "B", "mRNA", "P1", "C01", "i703", "GCGT", "i503", "TTGG", "2"),   # case differs
    (205, 3, "a", "gDNA", "P2", "A01", "i701", "ACGT", None, None, "1"),
]

QUOTES = [
    # quote_id, contact, contact_email, sequencing_type, lanes
    ("Q1", "C1", "c1@example.org", "PE75", 1.0),
    ("Q2", "C2", "c2@example.org", "PE150", 0.5),
    ("Q3", "C3", "c3@example.org", "PE75", 1.0),
    ("Q4", "C4", "c4@example.org", "PE75", 1.0),
    ("Q5", "C5", "c5@example.org", "PE75", 1.0),
    ("Q6", "C6", "c6@example.org", "PE75", 1.0),
    ("Q7", "C7", "c7@example.org", "PE75", 1.0),
    ("Q9", "C9", "c9@example.org", "PE75", 2.0),
    ("Q-10", "C10", None, "SR50", None),
    ("Q11", "C11", "c11@example.org", "PE75", 1.0),
]

REGISTRY = [
    ("Q4-other",),    # hyphen separator
    ("Q5_under",),    # underscore separator
    ("Q5_again",),    # repeated prefix
    ("Q-10_hyph",),   # prefix is Q, not Q-10
    ("q2_edge",),     # case differs
    (None,),          # NULL must not empty the anti join
]

NEW_QUOTES = ["Q-10", "Q1", "Q2", "Q8", "Q9"]

EXPECTED_METADATA_DISTINCT = [
    (None, "S11", "yeast", "a", "WGS", "DNA", None, None, None, "C9", "c9@example.org", "PE75", 2.0),
    ("Q-10_hyph", "S12", "yeast", "a", "WGS", "DNA", None, None, None, "C10", None, "SR50", None),
    ("Q1_old", "S4", "human", "a", "Total", "RNA", None, None, None, "C1", "c1@example.org", "PE75", 1.0),
    ("Q1_rna seq", None, "mouse", "c", "PolyA", "RNA", None, None, None, "C1", "c1@example.org", "PE75", 1.0),
    ("Q1_rna seq", "S1", "human", "a", "PolyA", "RNA", 'liver, "left"', "a", "mRNA", "C1", "c1@example.org", "PE75", 1.0),
    ("Q1_rna seq", "S2", "human", "b", "PolyA", "RNA", None, None, None, "C1", "c1@example.org", "PE75", 1.0),
    ("Q2_edge", "S5", "yeast", "a", "WGS", "DNA", None, "a", "gDNA", "C2", "c2@example.org", "PE150", 0.5),
]

EXPECTED_SAMPLESHEET_DISTINCT = [
    ("S11", None, None, None, None, None, None, None, None, "", None),
    ("S12", None, None, None, None, None, None, None, "Q-10_hyph", "", None),
    ("S4", None, None, None, None, None, None, None, "Q1_old", "", None),
    (None, None, None, None, None, None, None, None, "Q1_rna seq", "", None),
    ("S2", None, None, None, None, None, None, None, "Q1_rna seq", "", None),
    ("S1", "a", "P1", "B01", "i702", "CCGT", "i502", "TTGC", "Q1_rna seq", "", "10"),
    ("S1", "a", "P1", "A01", "i701", "ACGT", "i501", "TTGA", "Q1_rna seq", "", "2"),
    ("S5", "a", "P2", "A01", "i701", "ACGT", None, None, "Q2_edge", "", "1"),
    ("S10", None, None, None, None, None, None, None, "Q8_noquote", "", None),
]


def edge_tables(spark: SparkSession) -> CoreTables:
    return CoreTables(
        project=spark.createDataFrame(
            PROJECTS, "id long, quote_id string, project_tag string, date_created date, "
                      "library_preparation string"),
        sample=spark.createDataFrame(
            SAMPLES, "id long, project_id long, sample_id string, sample_name string, "
                     "species string, sample_type string, sample_description string"),
        library=spark.createDataFrame(
            LIBRARIES, "id long, project_id long, library_name string, library_type string, "
                       "plate string, well string, i7_id string, i7_seq string, i5_id string, "
                       "i5_seq string, pool_no string"),
        quotes=spark.createDataFrame(
            QUOTES, "quote_id string, contact string, contact_email string, "
                    "sequencing_type string, lanes float"),
        registry=spark.createDataFrame(REGISTRY, "project_igf_id string"),
    )
