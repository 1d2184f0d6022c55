"""Stage-log operators: timings, retries, worker load and restart plans.

Every asset passes through the stages below; each try of a stage writes
one log row ``run_id, path, stage, attempt, started_at, ended_at, worker,
status``.  A try's elapsed time is defined only once it has ended.
All operators are grouped aggregates with map-side combining.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelgrid.operators.assets import unix_day

STAGES = ("download", "crypto_hash", "audio_extract", "audio_hash", "transcribe", "translate", "ocr")
STATUSES = ("ok", "error", "killed", "running")


def elapsed_s() -> Column:
    """Seconds between start and end of a try; null while unfinished."""
    return (F.unix_micros(F.col("ended_at")) - F.unix_micros(F.col("started_at"))) / F.lit(1e6)


def latest_try(*payload: Column) -> Column:
    """Order key whose maximum is a path's last try of a stage.

    Highest attempt wins, then the latest start, then the largest run id.
    """
    return F.struct(F.col("attempt"), F.unix_micros(F.col("started_at")).alias("_start"),
                    F.col("run_id"), *payload)


def stage_timings(stage_runs: DataFrame) -> DataFrame:
    """Elapsed seconds of each stage's last successful try, one column per stage."""
    ok = F.col("status") == "ok"
    picks = [F.max(F.when(ok & (F.col("stage") == s), latest_try(elapsed_s().alias("e"))))["e"].alias(f"{s}_s")
             for s in STAGES]
    return stage_runs.groupBy("path").agg(*picks)


def stage_latency_percentiles(stage_runs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of successful try times."""
    done = stage_runs.select("stage", "status", elapsed_s().alias("elapsed_s")).filter(
        (F.col("status") == "ok") & F.col("elapsed_s").isNotNull())
    q = F.percentile_approx("elapsed_s", [0.5, 0.9, 0.99], accuracy)
    agg = done.groupBy("stage").agg(F.count(F.lit(1)).alias("n_tries"), q.alias("_q"),
                                    F.max("elapsed_s").alias("max_s"))
    return agg.select("stage", "n_tries", F.col("_q")[0].alias("p50_s"), F.col("_q")[1].alias("p90_s"),
                      F.col("_q")[2].alias("p99_s"), "max_s")


def _per_path_stage(stage_runs: DataFrame) -> DataFrame:
    return stage_runs.groupBy("path", "stage").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(F.col("ended_at").isNull(), 1)).alias("unfinished"),
        F.bool_or(F.col("status") == "ok").alias("any_ok"),
        F.max(latest_try(F.col("status"), F.col("started_at"))).alias("last"))


def stage_retry_report(stage_runs: DataFrame) -> DataFrame:
    """Tries, retries, unfinished tries and final failures per stage."""
    per = _per_path_stage(stage_runs)
    return per.groupBy("stage").agg(
        F.count(F.lit(1)).alias("n_paths"),
        F.sum("attempts").alias("n_tries"),
        F.count(F.when(F.col("attempts") > 1, 1)).alias("n_retried"),
        F.sum("unfinished").alias("n_unfinished"),
        F.count(F.when(F.col("last.status") != "ok", 1)).alias("n_failed"))


def worker_daily_load(stage_runs: DataFrame) -> DataFrame:
    """Busy seconds, tries and failed tries per worker and UTC day."""
    return stage_runs.groupBy("worker", unix_day("started_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_tries"),
        F.sum(elapsed_s()).alias("busy_s"),
        F.count(F.when(F.col("status") != "ok", 1)).alias("n_errors"))


def resume_after_stop(stage_runs: DataFrame) -> DataFrame:
    """(path, stage) pairs with no successful try: the work to rerun."""
    per = _per_path_stage(stage_runs).filter(~F.col("any_ok"))
    return per.select("path", "stage", "attempts", F.col("last.status").alias("last_status"),
                      F.col("last.started_at").alias("last_started_at"))


def stage_outcomes_by_hour(stage_runs: DataFrame) -> DataFrame:
    """Outcome counts per stage and UTC hour of start."""
    hour = F.timestamp_micros(F.floor(F.unix_micros(F.col("started_at")) / F.lit(3_600_000_000))
                              * F.lit(3_600_000_000))
    counts = [F.count(F.when(F.col("status") == s, 1)).alias(f"n_{s}") for s in STATUSES]
    return stage_runs.groupBy("stage", hour.alias("hour")).agg(*counts, F.count(F.lit(1)).alias("n_total"))


RUN_LOG_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()), T.StructField("path", T.StringType()),
    T.StructField("stage", T.StringType()), T.StructField("attempt", T.IntegerType()),
    T.StructField("started_at", T.TimestampType()), T.StructField("ended_at", T.TimestampType()),
    T.StructField("worker", T.StringType()), T.StructField("status", T.StringType())])


def rerun_stages(stage_runs: DataFrame, runner_factory, worker: str = "rerun", retries: int = 5,
                 delay_s: float = 10.0) -> DataFrame:
    """Run the stages again for every (path, stage) that has no successful try.

    Exactly the pairs ``resume_after_stop`` lists are run; a pair with any
    successful try is never touched.  ``runner_factory()`` gives a
    ``runner(path, stage)`` (loaded once per worker) that does the stage's
    work and raises on failure.  The result is the new log rows - attempt
    one above the pair's highest, run ids above the log's largest, status
    ``ok`` or ``error`` - for the caller to append to the log, after which
    ``resume_after_stop`` lists only what failed again.
    """
    import datetime

    import pyarrow as pa
    from pyspark.sql.pandas.types import to_arrow_schema

    from reelgrid.operators.inference import load_model, model_key
    from reelgrid.session import ship_package

    pending = stage_runs.groupBy("path", "stage").agg(
        F.bool_or(F.col("status") == "ok").alias("_done"), F.max("attempt").alias("_last")).filter(~F.col("_done"))
    schema = T.StructType([f for f in RUN_LOG_SCHEMA.fields if f.name != "run_id"])
    arrow_schema = to_arrow_schema(schema)

    key = model_key(runner_factory)

    def run(batches):
        runner = load_model(runner_factory, retries, delay_s, key=key)
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                started = datetime.datetime.now(datetime.timezone.utc)
                try:
                    runner(row["path"], row["stage"])
                    status = "ok"
                except Exception:
                    status = "error"
                rows.append({"path": row["path"], "stage": row["stage"], "attempt": row["_last"] + 1,
                             "started_at": started, "ended_at": datetime.datetime.now(datetime.timezone.utc),
                             "worker": worker, "status": status})
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema=arrow_schema)

    ship_package(stage_runs.sparkSession)
    # A short list of long jobs: without an explicit count they would all run in one task.
    spark = stage_runs.sparkSession
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    done = pending.select("path", "stage", "_last").repartition(n).mapInArrow(run, schema)
    first_id = (stage_runs.agg(F.max("run_id")).first()[0] or 0) + 1
    return done.select((F.lit(first_id) + F.monotonically_increasing_id()).alias("run_id"), *schema.fieldNames())


# Upper bounds, in seconds of audio, of the duration buckets of a staged file.
DURATION_BUCKETS_S = (10, 30, 60, 300)


def duration_bucket(audio_s: Column, has_audio: Column, bounds: tuple[int, ...] = DURATION_BUCKETS_S) -> Column:
    """Label of an audio duration: ``<10s``, ``10-30s``, ``30-60s``, ``60-300s``, ``>300s`` or ``no audio``.

    The last bound is inclusive, as in the speech duration gate.
    """
    label = F.when(~has_audio, F.lit("no audio"))
    lower = 0
    for upper in bounds:
        inside = audio_s <= upper if upper == bounds[-1] else audio_s < upper
        label = label.when(inside, F.lit(f"<{upper}s" if lower == 0 else f"{lower}-{upper}s"))
        lower = upper
    return label.otherwise(F.lit(f">{bounds[-1]}s"))


def stage_cost_by_duration(stage_runs: DataFrame, durations: DataFrame) -> DataFrame:
    """Successful stage time per stage and audio-duration bucket of the staged file.

    ``durations`` has ``path, has_audio, audio_s`` per staged file.  Tries
    are first summed per (path, stage), so the join to durations sees one
    small row per pair however many retries a file had; files without a
    duration fall in ``no file``.
    """
    ok = stage_runs.filter((F.col("status") == "ok") & F.col("ended_at").isNotNull())
    per_pair = ok.groupBy("path", "stage").agg(
        F.count(F.lit(1)).alias("n"), F.sum(elapsed_s()).alias("busy"), F.max(elapsed_s()).alias("longest"))
    buckets = durations.select("path", duration_bucket(F.col("audio_s"), F.col("has_audio")).alias("_bucket"))
    joined = per_pair.join(buckets, "path", "left")
    bucket = F.coalesce(F.col("_bucket"), F.lit("no file"))
    return joined.groupBy("stage", bucket.alias("duration_bucket")).agg(
        F.countDistinct("path").alias("n_files"), F.sum("n").alias("n_tries"), F.sum("busy").alias("busy_s"),
        (F.sum("busy") / F.sum("n")).alias("mean_s"), F.max("longest").alias("max_s"))
