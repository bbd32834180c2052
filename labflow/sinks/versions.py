"""Versions of a data set: a new one is written beside the old ones.

A data set is a folder with one subfolder for each version. Spark marks a
version as finished with its last step, so readers see the old version until
the new one is whole. A stopped run leaves an unfinished version that nobody
reads; the next run takes the next number. Nothing is deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrameWriter, SparkSession

_MARK = "_SUCCESS"
_ALWAYS_MARK = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def _found(spark: SparkSession, root: str, pattern: str) -> list[str]:
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{pattern}")
    file_system = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return sorted(status.getPath().toString() for status in file_system.globStatus(path) or [])


def latest_version(spark: SparkSession, root: str) -> str | None:
    """The newest finished version below ``root``; None if there is none."""
    marks = _found(spark, root, f"version-*/{_MARK}")
    return marks[-1].rsplit("/", 1)[0] if marks else None


def next_version(spark: SparkSession, root: str) -> str:
    """The folder that the next version below ``root`` is to be written to."""
    taken = _found(spark, root, "version-*")
    number = int(taken[-1].rsplit("-", 1)[1]) + 1 if taken else 1
    return f"{root.rstrip('/')}/version-{number:08d}"


def finish_version(spark: SparkSession, version: str) -> None:
    """Let readers see a version that holds several data sets, once all are written."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{version}/{_MARK}")
    path.getFileSystem(spark._jsc.hadoopConfiguration()).create(path, False).close()


def write_version(spark: SparkSession, root: str, writer: DataFrameWriter,
                  file_format: str) -> str:
    """Write a new version below ``root`` and return its folder.

    Two runs that start at once ask for the same number; the second fails
    without touching the first one's files.
    """
    path = next_version(spark, root)
    writer.option(_ALWAYS_MARK, "true").format(file_format).mode("errorifexists").save(path)
    return path
