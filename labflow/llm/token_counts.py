"""Token counts of whole texts, without keeping the tokens."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from labflow.llm.encoding import BatchEncoder, even_batches, read_tokenizer, worker_cache
from labflow.llm.tables import map_batches, read_table


def count_tokens(docs: DataFrame, tokenizer: bytes, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """``key``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row of ``docs``.

    Texts reach the tokenizer in batches of even size in bytes, and long texts
    are cut at spaces where no token can span the cut, so the counts equal
    those of the whole text. A null text counts as an empty one (0 bytes, 0
    tokens); null and repeated keys keep one row each; an empty table gives an
    empty result; other columns are not read.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))

    def count(batches):
        encoder = worker_cache(("encoder", hash(tokenizer)), lambda: BatchEncoder(tokenizer))
        for batch in even_batches(batches, "text"):
            texts = batch.column("text")
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pc.binary_length(texts).fill_null(0).cast(pa.int64()),
                 pa.array(encoder.counts(texts), pa.int64())],
                names=[key, "n_bytes", "n_tokens"])

    kind = rows.schema["key"].dataType.simpleString()
    return map_batches(rows, count, f"`{key}` {kind}, n_bytes bigint, n_tokens bigint")


def document_token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None,
                          limit: int = 1024) -> DataFrame:
    """Bytes and byte-level BPE tokens of every document, and whether it
    exceeds a context of ``limit`` tokens."""
    counted = count_tokens(read_table(spark, folder, "documents"),
                           read_tokenizer(tokenizers, "byte_bpe_50k.json"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
