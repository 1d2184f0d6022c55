"""A log of batches stays whole while it is compacted, whoever reads it and wherever a compaction stops."""

from __future__ import annotations

import datetime
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelgrid.sources import batch_log
from reelgrid.sources.batch_log import BatchLog
from reelgrid.streaming.ingest import FirstSeenStore

SCHEMA = T.StructType([T.StructField("part_of", T.StringType()), T.StructField("value", T.LongType())])


def batch(spark, n):
    """Rows made up for the test: a null part, repeats, and a part of its own every fifth batch."""
    return spark.createDataFrame([("a", n), ("a", n), (None, n), (f"b{n // 5}", n)], SCHEMA)


def contents(frame):
    return sorted((r.part_of or "", r.value) for r in frame.collect())


def want(*numbers):
    return sorted(row for n in numbers for row in [("a", n), ("a", n), ("", n), (f"b{n // 5}", n)])


@pytest.fixture
def log(spark, tmp_path):
    return BatchLog(spark, str(tmp_path / "log"), SCHEMA, F.col("part_of"))


def test_readers_go_on_while_the_log_is_compacted(spark, log):
    assert log.read().count() == 0
    log.compact()
    for n in range(7):
        log.append(batch(spark, n), n)
    before = log.read()
    log.compact()
    assert contents(before) == contents(log.read()) == want(*range(7))
    assert len(log.read().inputFiles()) == 4
    log.compact()
    log.append(batch(spark, 3), 3)  # sent again
    log.append(batch(spark, 10), 10)
    middle = log.read()
    assert contents(middle) == want(*range(7), 10)
    log.compact()
    assert contents(middle) == contents(log.read()) == want(*range(7), 10)
    files = log.read().inputFiles()
    assert len(files) == 5 and sum("/merged/000000000006/" in f for f in files) == 2  # parts b0 and b1 were left alone


def test_a_compaction_that_stops_halfway_changes_nothing(spark, log):
    for n in range(3):
        log.append(batch(spark, n), n)
    log.compact()
    log.append(batch(spark, 4), 4)
    log.compact()
    os.remove(f"{log.root}/merged/{4:012d}/_SUCCESS")  # as if the job had not ended
    assert contents(log.read()) == want(0, 1, 2, 4)
    log.compact()
    assert contents(log.read()) == want(0, 1, 2, 4) and len(log.read().inputFiles()) == 3


def test_large_parts_get_several_files(spark, log, monkeypatch):
    monkeypatch.setattr(batch_log, "FILE_BYTES", 4000)
    log.append(spark.range(5000).select(F.lit("a").alias("part_of"), F.col("id").alias("value")), 0)
    log.compact()
    assert len(log.read().inputFiles()) > 2 and log.read().distinct().count() == 5000


def test_compacted_stream_state_reads_few_files(spark, tmp_path):
    store = FirstSeenStore(spark, str(tmp_path / "store"))
    at = datetime.datetime(2026, 3, 1)
    for n in range(12):
        store.commit(spark.createDataFrame([("u", at, n + 1), (f"u{n}", at, 1)], "url string, first_submitted_at timestamp, n_rows long"), n)
        store.append_new(spark.createDataFrame([(f"u{n}",)], "url string"), n)
    before = sorted(store.state().collect())
    store.compact()
    assert sorted(store.state().collect()) == before and {r.url: r.n_rows for r in before}["u"] == 12
    assert len(store.state().inputFiles()) == len(store.assets().inputFiles()) == 1 and store.assets().count() == 12
