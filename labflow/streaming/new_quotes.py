"""Keep the set of new quotes current as sample rows stream in.

A stream-static inner join attaches each identified sample to its candidate
project (recent and unregistered: a static table), and a streaming
``dropDuplicates`` on the quote id emits each quote the first time it
qualifies. The de-duplication state (one entry per quote ever emitted) and
the file sink's commit log both live in the checkpoint folder, so a restart
neither loses nor repeats a quote. A quote once new stays new: samples only
add evidence, and projects and registry are static.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.streaming import StreamingQuery

from labflow.operators.reconcile import candidate_projects


def new_quote_events(samples: DataFrame, project: DataFrame, registry: DataFrame,
                     cutoff=None) -> DataFrame:
    """Streaming quote ids, each emitted once, as their first qualifying sample arrives.

    ``samples`` is a streaming DataFrame of core sample rows; ``project`` and
    ``registry`` are static core tables.
    """
    candidates = (candidate_projects(project, registry, cutoff)
                  .where(F.col("quote_id").isNotNull())
                  .select(F.col("id").alias("candidate_id"), "quote_id"))
    identified = samples.where(F.col("sample_id").isNotNull()
                               & F.col("project_id").isNotNull()).select("project_id")
    joined = identified.join(candidates, identified["project_id"] == candidates["candidate_id"],
                             "inner")
    return joined.select("quote_id").dropDuplicates(["quote_id"])


def start_new_quotes_stream(samples: DataFrame, project: DataFrame, registry: DataFrame,
                            sink_path: str, checkpoint_path: str, cutoff=None,
                            available_now: bool = True,
                            query_name: str | None = None) -> StreamingQuery:
    """Start appending new quote ids to a Parquet folder (exactly once).

    Read the result with ``spark.read.parquet(sink_path)``: the file sink's
    log lists only committed files.
    """
    writer = (new_quote_events(samples, project, registry, cutoff).writeStream
              .format("parquet").outputMode("append")
              .option("path", sink_path).option("checkpointLocation", checkpoint_path))
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
