"""Token ids of a corpus as Parquet files that can be read selectively.

One row per document: its id, its place in the corpus and its token ids as a
list column. Ids are dictionary-encoded (about two bytes each), the number
columns delta-encoded; small pages and a page index let a reader fetch the
metadata alone, or the tokens of a range of documents, without the rest.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from labflow.llm.encoding import BatchEncoder, even_batches, read_tokenizer, worker_cache
from labflow.llm.tables import map_batches, read_table
from labflow.session import scratch_path

FILE_OPTIONS = {
    "parquet.writer.version": "PARQUET_2_0",  # delta encoding for numbers
    "parquet.enable.dictionary": "true",
    "parquet.enable.dictionary#doc_id": "false",
    "parquet.enable.dictionary#start_in_part": "false",
    "parquet.enable.dictionary#n_tokens": "false",
    "parquet.block.size": str(64 << 20),  # one row group: 64 MB
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "5000",
}


def encode_with_end(encoder: BatchEncoder, texts: pa.Array,
                    end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts with ``end_id`` after each, and the offsets between texts."""
    ids, offsets = encoder.encode(texts)
    return (np.insert(ids, offsets[1:], end_id).astype(np.uint32),
            offsets + np.arange(len(offsets)))


def write_token_files(docs: DataFrame, path: str, tokenizer: bytes, end_id: int = 1,
                      key: str = "doc_id", text: str = "text") -> None:
    """Encode every document and write the token files below ``path``.

    Rows are range-partitioned and sorted by ``key``: part numbers and the order
    inside a part follow it. A null text is an empty one (only ``end_id``); null
    keys come first; rows with equal keys are ordered by text, and each is kept;
    an empty table gives files without rows; other columns are not read.
    """
    rows = (docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
            .repartitionByRange(F.col("doc_id").asc_nulls_first())
            .sortWithinPartitions(F.col("doc_id").asc_nulls_first(), "text"))

    def encode(batches):
        encoder = worker_cache(("encoder", hash(tokenizer)), lambda: BatchEncoder(tokenizer))
        part, before = TaskContext.get().partitionId(), 0
        for batch in even_batches(batches, "text"):
            ids, offsets = encode_with_end(encoder, batch.column("text"), end_id)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.full(batch.num_rows, part), pa.int32()),
                 pa.array(offsets[:-1] + before, pa.int64()),
                 pa.array(np.diff(offsets), pa.int64()),
                 pa.ListArray.from_arrays(pa.array(offsets, pa.int32()),
                                          pa.array(ids.view(np.int32)))],
                names=["doc_id", "part", "start_in_part", "n_tokens", "token_ids"])
            before += int(offsets[-1])

    kind = rows.schema["doc_id"].dataType.simpleString()
    map_batches(rows, encode, f"doc_id {kind}, part int, start_in_part bigint, n_tokens bigint, "
                              "token_ids array<int>").write.options(**FILE_OPTIONS).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of ``path``: ``doc_id``, ``start`` (ids of all documents
    before it), ``n_tokens`` and ``token_ids``. Columns not asked for are not
    read; ``start`` needs the number columns only."""
    files = spark.read.parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = files.groupBy("part").agg(F.sum("n_tokens").alias("in_part"))  # one row per task
    parts = parts.select("part", F.coalesce(F.sum("in_part").over(before), F.lit(0)).alias("first"))
    return files.join(F.broadcast(parts), "part").select(
        "doc_id", (F.col("first") + F.col("start_in_part")).alias("start"), "n_tokens",
        "token_ids")


def with_checksums(tokens: DataFrame) -> DataFrame:
    """Replace ``token_ids`` by ``ids_crc32``, the CRC-32 of the ids as
    little-endian unsigned 32-bit integers."""
    def check(batches):
        for batch in batches:
            lists = batch.column("token_ids")
            offsets = lists.offsets.to_numpy()
            ids = lists.values.to_numpy(zero_copy_only=False).astype("<u4")
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
            yield pa.RecordBatch.from_arrays(
                [*batch.select(["doc_id", "start", "n_tokens"]).columns,
                 pa.array(sums, pa.int64())],
                names=["doc_id", "start", "n_tokens", "ids_crc32"])

    kind = tokens.schema["doc_id"].dataType.simpleString()
    return map_batches(tokens, check,
                       f"doc_id {kind}, start bigint, n_tokens bigint, ids_crc32 bigint")


def document_token_files(spark: SparkSession, folder: str,
                         tokenizers: str | None = None) -> DataFrame:
    """Write the documents' token files to the checkpoint folder, read them
    back, and return place, length and checksum of every document's ids."""
    path = scratch_path(spark, "token-files")
    write_token_files(read_table(spark, folder, "documents"), path,
                      read_tokenizer(tokenizers, "word_bpe_49k.json"))
    return with_checksums(read_token_files(spark, path))
