"""Streaming jobs over a data folder: incremental ingestion and monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelgrid.plans import sql as Q
from reelgrid.session import work_path
from reelgrid.sources.tables import CREATIVES, STAGE_RUNS, table_pattern
from reelgrid.streaming.ingest import ingest_stream
from reelgrid.streaming.monitor import monitor_stage_outcomes


def stream_new_creatives(spark: SparkSession, data_dir: str, store_root: str | None = None,
                         checkpoint: str | None = None) -> DataFrame:
    """Ingest the manifest as a stream; each new URL is emitted once.

    Returns the ingested state: per URL its earliest submission and row
    count.  Re-running with the same store and checkpoint resumes.
    """
    store = ingest_stream(spark, table_pattern(data_dir, CREATIVES), store_root or work_path(spark, "first-seen"),
                          checkpoint or work_path(spark, "first-seen-checkpoint"))
    return store.state()


STREAM_NEW_CREATIVES_SQL = f"""
SELECT Url AS url, min(submitted_at) AS first_submitted_at, count(*) AS n_rows
FROM creatives WHERE Url IS NOT NULL AND {Q.strip('Url')} <> ''
GROUP BY Url
"""


def stream_stage_failures(spark: SparkSession, data_dir: str, output: str | None = None,
                          checkpoint: str | None = None) -> DataFrame:
    """Outcome counts per stage and UTC hour, kept current as the log streams in."""
    return monitor_stage_outcomes(spark, table_pattern(data_dir, STAGE_RUNS), output or work_path(spark, "stage-outcomes"),
                                  checkpoint or work_path(spark, "stage-outcomes-checkpoint"))


STREAM_STAGE_FAILURES_SQL = """
SELECT stage, to_timestamp(floor(epoch(started_at) / 3600) * 3600) AS hour,
       count(*) FILTER (WHERE status = 'ok') AS n_ok,
       count(*) FILTER (WHERE status = 'error') AS n_error,
       count(*) FILTER (WHERE status = 'killed') AS n_killed,
       count(*) FILTER (WHERE status = 'running') AS n_running,
       count(*) AS n_total
FROM stage_runs GROUP BY 1, 2
"""
