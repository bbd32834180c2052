"""Credentials in texts, told apart by how many owners share them.

Every text is scanned for strings that look like credentials. The whole corpus
then tells what each one is: a hash of its value is counted by the distinct
repositories and owners that hold it. A value that many owners hold is an
example copied from some manual; one that only few hold looks live.

Strings with a telling form (``password = ...``, access keys, long hexadecimal
numbers) are always reported, with these counts. Long mixes of letters and
digits without such a form are reported only where they look live.
"""

from __future__ import annotations

import re
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from labflow.llm.tables import join_counts, map_batches, read_table
from labflow.session import materialize

# The kinds of findings, in the order in which those of one place are listed.
KINDS = ["assign", "access", "hex", "mixed"]
_ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_MIXED = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
_MIXED_LEAST = 4  # digits, and letters, that a mixed string has at least
_SPAN = pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("stop", pa.int32()),
                   ("value", pa.int64())])


def _is_mixed(value: str) -> bool:
    digits = sum(map(str.isdigit, value))
    return digits >= _MIXED_LEAST and sum(map(str.isalpha, value)) >= _MIXED_LEAST


def candidates(text: str) -> list[tuple[int, int, int, str]]:
    """(kind, start, stop, value) of all strings in ``text`` that look like credentials.

    Places are code points, ``stop`` is exclusive. Mixed strings inside another
    finding are left out.
    """
    found = [(0, *m.span(), m[2]) for m in _ASSIGNED.finditer(text) if len(m[2]) >= 12]
    found += [(1, *m.span(), m[0]) for m in _ACCESS.finditer(text)]
    found += [(2, *m.span(), m[0]) for m in _HEX.finditer(text)]
    mixed = [(3, *m.span(), m[0]) for m in _MIXED.finditer(text) if _is_mixed(m[0])]
    if found and mixed:
        taken = sorted((start, stop) for _, start, stop, _ in found)
        kept, reach, i = [], 0, 0
        for finding in mixed:  # both lists run by start, so one sweep suffices
            while i < len(taken) and taken[i][0] <= finding[1]:
                reach = max(reach, taken[i][1])
                i += 1
            if reach < finding[2]:
                kept.append(finding)
        mixed = kept
    return sorted(found + mixed, key=lambda f: (f[1], f[0]))


def _scan(batches):
    from pyspark import TaskContext

    row = TaskContext.get().partitionId() << 40
    for batch in batches:
        texts = batch.column(batch.num_columns - 1)
        found = [[{"kind": kind, "start": start, "stop": stop, "value": int.from_bytes(
            blake2b(value.encode(), digest_size=8).digest(), "little", signed=True)}
            for kind, start, stop, value in candidates(text.as_py() or "")] for text in texts]
        rows = pa.array(range(row, row + len(found)), pa.int64())
        row += len(found)
        yield pa.RecordBatch.from_arrays(
            [rows, *batch.columns[:-1], pa.array(found, pa.list_(_SPAN))],
            ["row", *batch.schema.names[:-1], "found"])


def find_credentials(docs: DataFrame, key: str = "doc_id", text: str = "text",
                     repository: str = "source", owner: str = "source",
                     most_owners: int = 2) -> DataFrame:
    """``key`` and ``findings`` of every row of ``docs``.

    A finding has its ``kind`` (see ``KINDS``), ``start`` and ``stop`` (code
    points, exclusive), how many ``repositories`` and ``owners`` hold the same
    value anywhere, and ``live``: whether at most ``most_owners`` owners do.
    Findings are sorted by start, then by kind.

    A null or empty text has no findings. Rows with a null repository or owner
    count as those of one unnamed repository or owner. Repeated rows each get
    their result, an empty table gives an empty one, other columns are not read.
    """
    def name(column: str) -> Column:
        return F.coalesce(F.col(column).cast("string"), F.lit(""))

    rows = docs.select(F.col(key).alias("id"), name(repository).alias("repository"),
                       name(owner).alias("owner"), F.col(text).cast("string").alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    scanned = materialize(map_batches(
        rows, _scan, f"row bigint, id {id_type}, repository string, owner string, "
        "found array<struct<kind: int, start: int, stop: int, value: bigint>>"), "credentials")
    spans = scanned.select("row", "repository", "owner", F.explode("found").alias("x")).select(
        "row", "repository", "owner", "x.*")
    holders = spans.groupBy("value", "repository", "owner").agg(F.count(F.lit(1)).alias("n"))
    holders = materialize(holders.groupBy("value").agg(
        F.sum("n").alias("n"), F.count_distinct("repository").alias("repositories"),
        F.count_distinct("owner").alias("owners")), "credential-owners")
    judged = join_counts(spans.drop("repository", "owner"), holders, "value").withColumn(
        "live", F.col("owners") <= most_owners)
    reported = judged.where(F.col("live") | (F.col("kind") < KINDS.index("mixed")))
    findings = reported.groupBy("row").agg(F.array_sort(F.collect_list(F.struct(
        "start", "kind", "stop", "repositories", "owners", "live"))).alias("findings"))
    names = F.array(*map(F.lit, KINDS))
    none = F.array().cast(findings.schema["findings"].dataType)
    return scanned.select("row", "id").join(findings, "row", "left").select(
        F.col("id").alias(key), F.transform(F.coalesce("findings", none), lambda f: F.struct(
            F.get(names, f["kind"]).alias("kind"), f["start"].alias("start"),
            f["stop"].alias("stop"), f["repositories"].alias("repositories"),
            f["owners"].alias("owners"), f["live"].alias("live"))).alias("findings"))


def _listed(findings: Column) -> Column:
    return F.array_join(F.transform(findings, lambda f: F.concat_ws(
        ":", f["kind"], f["start"], f["stop"])), ",")


def document_credentials(spark: SparkSession, folder: str) -> DataFrame:
    """What every document holds of credentials: counts by form, a digest of these
    findings, all places, and how many look live."""
    found = find_credentials(read_table(spark, folder, "documents"))

    def count(test) -> Column:
        return F.size(F.filter("findings", test)).cast("bigint")

    formed = F.filter("findings", lambda f: f["kind"] != "mixed")
    return found.select(
        "doc_id",
        count(lambda f: f["kind"] == "assign").alias("n_assign"),
        count(lambda f: f["kind"] == "access").alias("n_access"),
        count(lambda f: f["kind"] == "hex").alias("n_hex"),
        F.sha2(_listed(formed), 256).alias("base_sha256"),
        _listed(F.col("findings")).alias("spans"),
        count(lambda f: f["live"]).alias("n_live"))
