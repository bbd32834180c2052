"""The registry of known projects as tab-separated text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from labflow.sinks.versions import latest_version, write_version
from labflow.sources.conform import read_registry

# A quote inside a value is doubled. An empty field is NULL, a quoted one is empty text.
_DIALECT = {"sep": "\t", "header": "true", "escape": '"', "nullValue": "", "emptyValue": '""'}
_LINES_PER_FILE = 1_000_000


def read_registry_lines(spark: SparkSession, path: str) -> DataFrame:
    """All columns of a registry with a header line, as text.

    ``path`` holds a text file, a folder of them, or the versions that
    ``write_registry`` wrote there; of these the newest finished one is read, and
    its values come back exactly. In other text an empty field is NULL.
    """
    version = latest_version(spark, path)
    reader = spark.read.option("inferSchema", "false").option("mode", "FAILFAST")
    if version is None:
        return (reader.option("header", "true").option("sep", "\t")
                .option("multiLine", "false").csv(path))
    # What no field holds stands for NULL, so quoted empty text stays text.
    return reader.options(**{**_DIALECT, "nullValue": "\0", "emptyValue": ""}).option(
        "multiLine", "true").option("lineSep", "\n").csv(version)


def read_registry_text(spark: SparkSession, path: str) -> DataFrame:
    """The project ids of a tab-separated registry (see ``read_registry_lines``).

    The project id column is found by its header name, wherever it stands.
    Repeated lines stay repeated; a header-only file gives no rows; a file
    without the column fails with an error naming it.
    """
    return read_registry(read_registry_lines(spark, path))


def write_registry(lines: DataFrame, root: str) -> DataFrame:
    """Write ``lines`` as the next version of the registry in ``root``; read it back.

    Earlier versions stay as they are, and readers keep seeing the last one until
    the new one is whole.
    """
    writer = lines.write.options(**_DIALECT).option("lineSep", "\n").option(
        "ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").option(
        "maxRecordsPerFile", _LINES_PER_FILE)
    write_version(lines.sparkSession, root, writer, "csv")
    return read_registry_lines(lines.sparkSession, root)
