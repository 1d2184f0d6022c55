"""Stage-log jobs: per-asset timings, latency, retries, load and restarts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from reelgrid.operators import stages as ST
from reelgrid.plans import sql as Q
from reelgrid.sources.media_facts import stored_durations
from reelgrid.sources.tables import STAGE_RUNS, read_table


def runs_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, STAGE_RUNS)


ELAPSED = "(epoch_us(ended_at) - epoch_us(started_at)) / 1e6"

STAGE_TIMINGS_SQL = "SELECT path, " + ", ".join(
    f"""max_by({ELAPSED}, [attempt, epoch_us(started_at), run_id])
        FILTER (WHERE status = 'ok' AND stage = '{s}') AS {s}_s"""
    for s in ST.STAGES) + " FROM stage_runs GROUP BY path"


def stage_timings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven per-stage elapsed times per asset, one column per stage."""
    return ST.stage_timings(runs_of(spark, data_dir))


def stage_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 of successful try times per stage."""
    return ST.stage_latency_percentiles(runs_of(spark, data_dir))


LAST_TRY = "arg_max(status, [attempt, epoch_us(started_at), run_id])"

STAGE_RETRY_REPORT_SQL = f"""
WITH p AS (
  SELECT stage, path, count(*) AS attempts, count(*) FILTER (WHERE ended_at IS NULL) AS unfinished,
         {LAST_TRY} AS last_status
  FROM stage_runs GROUP BY stage, path
)
SELECT stage, count(*) AS n_paths, sum(attempts) AS n_tries,
       count(*) FILTER (WHERE attempts > 1) AS n_retried, sum(unfinished) AS n_unfinished,
       count(*) FILTER (WHERE last_status <> 'ok') AS n_failed
FROM p GROUP BY stage
"""


def stage_retry_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tries, retries, unfinished tries and final failures per stage."""
    return ST.stage_retry_report(runs_of(spark, data_dir))


WORKER_DAILY_LOAD_SQL = f"""
SELECT worker, {Q.utc_day('started_at')} AS day, count(*) AS n_tries, sum({ELAPSED}) AS busy_s,
       count(*) FILTER (WHERE status <> 'ok') AS n_errors
FROM stage_runs GROUP BY worker, day
"""


def worker_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Busy seconds, tries and failures per worker and UTC day."""
    return ST.worker_daily_load(runs_of(spark, data_dir))


RESUME_AFTER_STOP_SQL = """
SELECT path, stage, count(*) AS attempts,
       arg_max(status, [attempt, epoch_us(started_at), run_id]) AS last_status,
       arg_max(started_at, [attempt, epoch_us(started_at), run_id]) AS last_started_at
FROM stage_runs GROUP BY path, stage
HAVING NOT bool_or(status = 'ok')
"""


def resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """(path, stage) pairs that never succeeded and must be rerun."""
    return ST.resume_after_stop(runs_of(spark, data_dir))


def rerun_after_stop(spark: SparkSession, data_dir: str, runner_factory, log_dir: str) -> DataFrame:
    """Rerun the unfinished stages and return what is still unfinished.

    New log rows are appended under ``log_dir`` (the input log is left as
    it is); the result is ``resume_after_stop`` over the input log plus
    every row appended there so far.
    """
    runs = runs_of(spark, data_dir)
    try:
        appended = spark.read.schema(ST.RUN_LOG_SCHEMA).parquet(log_dir)
        runs = runs.unionByName(appended)
    except AnalysisException:
        pass
    ST.rerun_stages(runs, runner_factory).write.mode("append").parquet(log_dir)
    return ST.resume_after_stop(runs_of(spark, data_dir).unionByName(
        spark.read.schema(ST.RUN_LOG_SCHEMA).parquet(log_dir)))


def stage_cost_by_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful stage time per stage and audio-duration bucket, for sizing work on long captures."""
    return ST.stage_cost_by_duration(runs_of(spark, data_dir), stored_durations(spark, data_dir))
