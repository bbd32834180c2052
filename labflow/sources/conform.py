"""Apply the fixed schemas by position."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F
from pyspark.sql import types as T

from labflow import schemas
from labflow.functions.casts import blank_to_null, strict_cast
from labflow.functions.dates import parse_created_date
from labflow.functions.names import clean_name, matching_name


class SchemaMismatch(ValueError):
    """A source does not have the shape its fixed schema needs."""


def conform(df: DataFrame, schema: T.StructType, table: str) -> DataFrame:
    """Bind ``df``'s columns by position to ``schema``'s names and types.

    The source's own column names are ignored (they may even repeat). A source
    with another number of columns fails at once; a value that does not fit
    its type fails the job when it is read. Text columns keep their values.
    """
    width = len(schema.fields)
    if len(df.columns) != width:
        raise SchemaMismatch(
            f"{table}: expected {width} columns, found {len(df.columns)}")
    positional = df.toDF(*[f"_c{i}" for i in range(width)])
    out = []
    for i, (field, source) in enumerate(zip(schema.fields, positional.schema.fields)):
        col = F.col(f"_c{i}")
        target = field.dataType
        if isinstance(target, T.DateType):
            expr = parse_created_date(col, source.dataType)
        elif source.dataType == target and not isinstance(target, (T.FloatType, T.DoubleType)):
            expr = col
        else:
            expr = strict_cast(blank_to_null(col, source.dataType), target,
                               f"{table}.{field.name}")
        out.append(expr.alias(field.name))
    return positional.select(*out)


def select_by_name(df: DataFrame, columns: list[str], table: str) -> DataFrame:
    """The listed ``columns`` of ``df`` in their order, whatever their order there.

    Names match by letters and digits alone (``Well position`` is
    ``well_position``). Other columns are left out and never read; a listed
    column that is missing or there twice fails at once, by its name.
    """
    found: dict[str, list[str]] = {}
    for name in df.columns:
        found.setdefault(matching_name(name), []).append(name)
    own = [found.get(matching_name(c), []) for c in columns]
    wrong = [c for c, names in zip(columns, own) if len(names) != 1]
    if wrong:
        raise SchemaMismatch(f"{table}: columns missing or ambiguous: {', '.join(wrong)}")
    return df.select(*[F.col("`" + names[0].replace("`", "``") + "`") for names in own])


def clean_column_names(df: DataFrame) -> DataFrame:
    """Rename columns as the library schema does: no parentheses, µ as u, % as PCT."""
    return df.toDF(*[clean_name(c) for c in df.columns])


def read_projects(df: DataFrame) -> DataFrame:
    """All 49 project columns; ``date_created`` becomes the DATE of its day."""
    return conform(df, schemas.PROJECT_SCHEMA, "project")


def read_samples(df: DataFrame) -> DataFrame:
    """All 24 sample columns; ``id`` and ``project_id`` are BIGINT."""
    return conform(df, schemas.SAMPLE_SCHEMA, "sample")


def read_libraries(df: DataFrame) -> DataFrame:
    """All 35 library columns under their cleaned names."""
    return conform(df, schemas.LIBRARY_SCHEMA, "library")


def read_quotes(df: DataFrame) -> DataFrame:
    """All 45 quote sheet columns; ``number_of_lanes`` is FLOAT, NaN is NULL."""
    return conform(df, schemas.QUOTE_SCHEMA, "quotes")


def read_registry(df: DataFrame) -> DataFrame:
    """The registry's project id column, selected by its header name."""
    key = schemas.REGISTRY_KEY_COLUMN
    if key not in df.columns:
        raise SchemaMismatch(
            f"registry: no column named {key!r} (found {', '.join(df.columns)})")
    return df.select(F.col(key).cast("string").alias(key))
