"""Streams stopped part way and restarted end where one batch run ends."""

from __future__ import annotations

import os
import time

import pytest

from labflow.operators import reconcile
from labflow.operators.core import core_samples, to_core
from labflow.sources.conform import read_samples
from labflow.sources.tables import SOURCE_TABLES, load_sources, read_parquet_table
from labflow.streaming import  start_new_quotes_stream
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def folder(data_root):
    return data_dir(data_root, "sf0.001")


@pytest.fixture(scope="module")
def core(spark, folder):
    return to_core(load_sources(spark, folder))


def _stream_files(spark, folder, target, files=5):
    samples = read_parquet_table(spark, folder, SOURCE_TABLES["sample"])
    samples.repartition(files).write.parquet(str(target))
    return samples.schema


def _stream(spark, path, schema):
    raw = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(str(path))
    return core_samples(read_samples(raw))


def _stop_after_first_batch(query):
    deadline = time.time() + 300
    while time.time() < deadline:
        progress = query.lastProgress
        if progress and progress.get("batchId", -1) >= 0 and progress["numInputRows"] > 0:
            break
        time.sleep(0.2)
    query.stop()


def test_new_quotes_stream_resumes_without_loss_or_repeats(spark, folder, core, tmp_path):
    schema = _stream_files(spark, folder, tmp_path / "in")
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    first = start_new_quotes_stream(_stream(spark, tmp_path / "in", schema), core.project,
                                    core.registry, sink, ckpt, available_now=False)
    _stop_after_first_batch(first)
    second = start_new_quotes_stream(_stream(spark, tmp_path / "in", schema), core.project,
                                     core.registry, sink, ckpt)
    second.awaitTermination()
    got = [r.quote_id for r in spark.read.parquet(sink).collect()]
    want = [r.quote_id for r in reconcile.new_quotes(core.project, core.sample,
                                                     core.registry).collect()]
    assert len(got) == len(set(got))
    assert sorted(got) == sorted(want)
