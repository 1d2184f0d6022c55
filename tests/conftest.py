"""Shared fixtures: one local Spark session and the test data folders."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from reelgrid.session import build_session

PROJECT_TABLES = ("creatives", "media_blobs", "video_probes", "ocr_lines", "speech_segments",
                  "stage_runs", "provider_subtypes", "events", "embeddings")


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Some tests collect whole conditioned tracks (millions of samples) to compare them.
    session = build_session("local[4]", "reelgrid-tests", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": work, "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with the folder's tables registered as views under their names."""
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for name in PROJECT_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
    return con
