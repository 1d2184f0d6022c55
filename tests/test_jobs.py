"""Whole jobs: streaming restarts, merges, the result envelope, inference and plans."""

from __future__ import annotations

import datetime
import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelgrid.operators import fingerprint as FP
from reelgrid.operators import inference as INF
from reelgrid.plans import manifest as PM
from reelgrid.plans import streams as PSt
from reelgrid.sources.asset_store import AssetStore
from reelgrid.sources.tables import read_table
from reelgrid.streaming.ingest import ingest_stream
from reelgrid.streaming.monitor import monitor_stage_outcomes


def split_table(source: str, parts: int) -> str:
    """Copy a table into ``parts`` files, rows in reverse file order, in a new folder."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table = pq.read_table(source)
    n = table.num_rows
    bounds = [n * i // parts for i in range(parts + 1)]
    for i in range(parts):
        chunk = table.slice(bounds[parts - 1 - i], bounds[parts - i] - bounds[parts - 1 - i])
        pq.write_table(chunk, os.path.join(folder, f"part-{i:03d}.parquet"))
    return folder


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_stream_result_is_independent_of_split_and_restart(spark, sf001):
    expected = rows(PSt.stream_new_creatives(spark, sf001))
    folder = split_table(os.path.join(sf001, "creatives.parquet"), 4)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    staging = os.path.join(work, "incoming")
    os.makedirs(staging)
    files = sorted(os.listdir(folder))
    store_root, checkpoint = os.path.join(work, "store"), os.path.join(work, "checkpoint")
    for name in files[:2]:
        shutil.copyfile(os.path.join(folder, name), os.path.join(staging, name))
    ingest_stream(spark, staging, store_root, checkpoint, max_files_per_trigger=1)
    for name in files[2:]:
        shutil.copyfile(os.path.join(folder, name), os.path.join(staging, name))
    store = ingest_stream(spark, staging, store_root, checkpoint, max_files_per_trigger=1)
    assert rows(store.state()) == expected
    emitted = store.assets().groupBy("url").count()
    assert emitted.filter("count > 1").count() == 0
    assert emitted.count() == len(expected)


def test_stage_monitor_survives_restart(spark, sf001):
    whole = rows(PSt.stream_stage_failures(spark, sf001))
    folder = split_table(os.path.join(sf001, "stage_runs.parquet"), 3)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    staging = os.path.join(work, "incoming")
    os.makedirs(staging)
    files = sorted(os.listdir(folder))
    out, checkpoint = os.path.join(work, "out"), os.path.join(work, "checkpoint")
    shutil.copyfile(os.path.join(folder, files[0]), os.path.join(staging, files[0]))
    monitor_stage_outcomes(spark, staging, out, checkpoint)
    for name in files[1:]:
        shutil.copyfile(os.path.join(folder, name), os.path.join(staging, name))
    assert rows(monitor_stage_outcomes(spark, staging, out, checkpoint, max_files_per_trigger=1)) == whole


def test_streams_read_tables_stored_as_folders(spark, sf001):
    stored = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("creatives", "stage_runs"):
        shutil.copytree(split_table(os.path.join(sf001, f"{name}.parquet"), 3), os.path.join(stored, f"{name}.parquet"))
    for job in (PSt.stream_new_creatives, PSt.stream_stage_failures):
        assert rows(job(spark, stored)) == rows(job(spark, sf001)) != []


def test_merging_a_batch_twice_changes_nothing(spark, sf001):
    store = AssetStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    creatives = PM.creatives_of(spark, sf001)
    assert store.merge(creatives.filter("submitted_at < timestamp'2026-05-01 00:00:00Z'"))
    assert store.merge(creatives)
    before = rows(store.read())
    version = store.head()[0]
    assert not store.merge(creatives)
    assert store.head()[0] == version
    assert rows(store.read()) == before


def test_write_results_replaces_rows_and_schema(spark, sf001):
    table = "assets_overwrite_check"
    result = PM.write_results(spark, sf001, table)
    assert result.columns == ["url", "n_submissions", "run_no"]
    assert result.filter(F.col("run_no") != 2).count() == 0
    assert result.count() == result.select("url").distinct().count() == PM.assets_of(spark, sf001).count()


def test_apply_model_isolates_row_errors_and_retries_loading(spark):
    # Made-up rows: one decodable header, one body that is not audio.
    import struct

    header = struct.pack("<4sI4s4sIHHIIHH4sI", b"RIFF", 40, b"WAVE", b"fmt ", 16, 1, 1, 8000, 16000, 2, 16,
                         b"data", 4) + b"\x01\x00\x02\x00"
    df = spark.createDataFrame([("good", bytearray(header)), ("bad", bytearray(b"<html>"))],
                               "path string, content binary")
    attempts = []

    def flaky_sleep(_seconds):
        attempts.append(1)

    def factory():
        def model(row):
            if not bytes(row["content"]).startswith(b"RIFF"):
                raise ValueError("not audio")
            return {"n_bytes": len(row["content"])}
        return model

    out = INF.apply_model(df, factory, T.StructType([T.StructField("n_bytes", T.LongType())]), keep=["path"])
    got = {r.path: (r.n_bytes, r.error) for r in out.collect()}
    assert got["good"] == (len(header), None)
    assert got["bad"][0] is None and "not audio" in got["bad"][1]

    calls = []

    def failing_twice():
        calls.append(1)
        if len(calls) < 3:
            raise OSError("weights not ready")
        return "model"

    assert INF.load_model(failing_twice, retries=5, delay_s=10.0, sleep=flaky_sleep) == "model"
    assert len(calls) == 3 and len(attempts) == 2
    with pytest.raises(OSError):
        INF.load_model(lambda: (_ for _ in ()).throw(OSError("down")), retries=2, delay_s=0, sleep=flaky_sleep)


def test_fetch_media_downloads_each_url_once_and_keeps_failures(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, size in (("small.mp4", 10), ("large.mp4", (16 << 20) + 5)):
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(b"x" * size)
    urls = [f"file://{folder}/{n}" for n in ("small.mp4", "small.mp4", "large.mp4", "missing.mp4")]
    made_up = [(u, "US", "edo", "video/mp4", datetime.datetime(2026, 3, 1)) for u in [*urls, None]]
    spark.createDataFrame(made_up, "Url string, CountryISO2Code string, Provider string, MimeType string, "
                                   "submitted_at timestamp").write.parquet(f"{folder}/creatives.parquet")
    got = {r.url.rsplit("/", 1)[1]: r for r in PM.fetch_media(spark, folder, schemes=("file",)).collect()}
    assert {n: (r.found, r.length) for n, r in got.items()} == {
        "small.mp4": (True, 10), "large.mp4": (True, (16 << 20) + 5), "missing.mp4": (False, None)}
    assert bytes(got["small.mp4"].content) == b"x" * 10 and got["missing.mp4"].error
    stored = got["large.mp4"]
    assert stored.content is None
    assert os.path.getsize(stored.location.removeprefix("file://").removeprefix("file:")) == stored.length


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_band_join_is_an_equi_join(spark, sf001):
    peaks = FP.rank_peaks(spark.createDataFrame([(1, t, f, 1.0) for t in range(30) for f in (10, 300)],
                                                "key long, t_idx int, f_idx int, power double"))
    plan = plan_text(FP.pair_peaks(peaks))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "SortMergeJoin" in plan or "BroadcastHashJoin" in plan or "ShuffledHashJoin" in plan


def _frame_store(n_frames: int) -> bytes:
    """A made-up frame store for the test: frame i is a 2x2 image of values (i, i+1, i+2) mod 256."""
    import numpy as np

    idx = np.arange(n_frames)[:, None, None, None]
    rgb = (idx + np.arange(3)[None, None, None, :]) % 256 * np.ones((1, 2, 2, 1))
    return rgb.astype(np.uint8).tobytes()


def _store_reader_factory():
    import numpy as np

    def reader(source):
        body = open(source, "rb").read() if isinstance(source, str) else bytes(source)
        frames = np.frombuffer(body, dtype=np.uint8).reshape(-1, 2, 2, 3)
        return frames.__getitem__
    return reader


def _failing_frame_factory():
    import numpy as np

    def reader(source):
        def read(index):
            if index == 10:
                raise OSError("bad frame")
            return np.zeros((2, 2, 3), np.uint8)
        return read
    return reader


def test_a_bad_frame_does_not_cost_the_frames_after_it(spark):
    blobs = spark.createDataFrame([("v", bytearray(b"x"))], "path string, content binary")
    steps = spark.createDataFrame([("v", 1, 300, 300)], "path string, step int, frame_count int, n_planned int")
    rows = INF.extract_frames(blobs, steps, _failing_frame_factory).collect()
    assert sorted(r.frame_index for r in rows) == list(range(300))
    assert [(r.frame_index, r.rgb) for r in rows if r.error] == [(10, None)]


def test_equal_factories_share_one_model():
    import pickle

    from pyspark import cloudpickle

    def closure():
        return object()
    again = pickle.loads(cloudpickle.dumps(closure))
    key = INF.model_key(closure)
    assert again is not closure
    assert INF.load_model(closure, key=key) is INF.load_model(again, key=key)


def _mean_text_engine_factory():
    def engine(bgr):
        return [([[0, 0], [1, 0], [1, 1], [0, 1]], f"{int(bgr[0, 0, 0])}-{int(bgr[0, 0, 2])}", 0.9)]
    return engine


@pytest.mark.parametrize("by_path", [False, True])
def test_frames_are_read_once_per_plan_and_converted_to_bgr(spark, by_path):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    stores = {"long": 900, "short": 40, "broken": 10}
    files = {}
    for name, n in stores.items():
        files[name] = os.path.join(folder, f"{name}.bin")
        with open(files[name], "wb") as fh:
            fh.write(_frame_store(n) if name != "broken" else b"xx")
    path_of = (lambda name: files[name]) if by_path else (lambda name: name)
    blobs = spark.createDataFrame([(path_of(k), bytearray(open(files[k], "rb").read())) for k in stores],
                                  "path string, content binary")
    steps = spark.createDataFrame([(path_of(k), 3, n, (n - 1) // 3 + 1) for k, n in stores.items()],
                                  "path string, step int, frame_count int, n_planned int")
    frames = INF.extract_frames(blobs, steps, _store_reader_factory, block_frames=50, body_copies=4,
                                by_path=by_path)
    ok = frames.filter(F.col("error").isNull())
    got = {path: sorted(r.frame_index for r in ok.filter(F.col("path") == path_of(path)).collect())
           for path in ("long", "short")}
    assert got == {"long": list(range(0, 900, 3)), "short": list(range(0, 40, 3))}
    broken = frames.filter(F.col("path") == path_of("broken")).collect()
    assert sorted(r.frame_index for r in broken) == [0, 3, 6, 9] and all(r.error and r.rgb is None for r in broken)
    lines = INF.ocr_frames(ok, _mean_text_engine_factory).filter(F.col("frame_index") == 30).collect()
    assert {r.text for r in lines} == {"32-30"}


def _one_segment_factory():
    def model(samples, rate, task):
        return "xx", [(0.0, samples.size / rate, f" {task} {samples.size}")]
    return model


def test_duration_gate_keeps_long_audio_from_the_model(spark):
    import numpy as np

    from tests.test_signal import wav_body

    rate = 1000
    made = {  # made-up clips: exactly at the limit, just over it, short, and not audio
        "file:/m/at-limit.mp4": wav_body(np.ones(300 * rate, dtype=np.int16) * 1000, rate),
        "file:/m/over.mp4": wav_body(np.ones(300 * rate + 500, dtype=np.int16) * 1000, rate),
        "file:/m/short.mp4": wav_body(np.ones(2 * rate, dtype=np.int16) * 1000, rate),
        "file:/m/page.mp4": b"<html>",
    }
    blobs = spark.createDataFrame([(k, bytearray(v)) for k, v in made.items()], "path string, content binary")
    out = INF.transcribe_audio(blobs, None, _one_segment_factory)
    got = {r.path: (r.task, r.language, r.error) for r in out.collect()}
    assert got == {"file:/m/at-limit.wav": ("transcribe", "xx", None),
                   "file:/m/short.wav": ("transcribe", "xx", None)}
    gate = spark.createDataFrame([("file:/m/short.wav",)], "path string")
    translated = INF.translate_audio(blobs, gate, _one_segment_factory).collect()
    assert [(r.path, r.task) for r in translated] == [("file:/m/short.wav", "translate")]


def _stage_runner_failing_ocr():
    def runner(path, stage):
        if stage == "ocr":
            raise RuntimeError("made-up failure for the test")
    return runner


def test_rerun_touches_only_unfinished_stages(spark):
    import datetime

    from reelgrid.operators import stages as ST

    t0 = datetime.datetime(2026, 3, 1, tzinfo=datetime.timezone.utc)
    at = [t0 + datetime.timedelta(minutes=i) for i in range(12)]
    # Made-up stage log: (run_id, path, stage, attempt, started_at, ended_at, worker, status).
    log = [
        (1, "a", "download", 1, at[0], at[1], "w1", "ok"),
        (2, "a", "ocr", 1, at[1], at[2], "w1", "error"),
        (3, "a", "ocr", 2, at[2], None, "w2", "running"),
        (4, "b", "transcribe", 1, at[3], at[4], "w1", "error"),
        (5, "b", "transcribe", 2, at[4], at[5], "w2", "ok"),
        (6, "b", "translate", 1, at[5], None, "w1", "killed"),
        (7, "b", "translate", 1, at[6], at[7], "w3", "error"),
        (9, "c", "audio_hash", 3, at[8], at[9], "w1", "error"),
    ]
    runs = spark.createDataFrame(log, ST.RUN_LOG_SCHEMA)
    new = ST.rerun_stages(runs, _stage_runner_failing_ocr).collect()
    got = {(r.path, r.stage): (r.attempt, r.status) for r in new}
    assert got == {("a", "ocr"): (3, "error"), ("b", "translate"): (2, "ok"), ("c", "audio_hash"): (4, "ok")}
    ids = [r.run_id for r in new]
    assert len(set(ids)) == len(ids) and min(ids) > 9
    assert all(r.ended_at >= r.started_at and r.worker == "rerun" for r in new)
    after = runs.unionByName(spark.createDataFrame(new, ST.RUN_LOG_SCHEMA))
    assert [(r.path, r.stage) for r in ST.resume_after_stop(after).collect()] == [("a", "ocr")]


def test_rerun_after_stop_leaves_the_input_log_alone(spark, data_root):
    from reelgrid.plans import stages as PT

    sf01 = os.path.join(data_root, "sf0.1")
    before = {(r.path, r.stage) for r in PT.resume_after_stop(spark, sf01).collect()}
    log_dir = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "reruns")
    left = {(r.path, r.stage) for r in PT.rerun_after_stop(spark, sf01, _stage_runner_failing_ocr, log_dir).collect()}
    appended = spark.read.parquet(log_dir).collect()
    assert {(r.path, r.stage) for r in appended} == before and len(appended) == len(before)
    assert left == {p for p in before if p[1] == "ocr"}
    assert {(r.path, r.stage) for r in PT.resume_after_stop(spark, sf01).collect()} == before


def test_text_spans_join_across_blocks(spark):
    # A made-up video of 100 frames, planned at every second frame: one text stands from 4 to 20, then at 24.
    from reelgrid.operators import video as V

    probes = spark.createDataFrame([("v", 4.0, 100, 8, 8, "", 25.0, None)], "path string, fps double, frame_count int, "
                                   "width int, height int, audio_codec string, container_s double, error string")
    lines = spark.createDataFrame([("v", i, " Sale ") for i in [*range(4, 21), 24, 98, 98]], "path string, frame_index int, text string")
    for block in (1, 3, 1000):
        assert rows(V.screen_text_spans(probes, lines, block)) == [
            ("v", "Sale", 4, 20, 9, 1.0, 5.5), ("v", "Sale", 24, 24, 1, 6.0, 6.5), ("v", "Sale", 98, 98, 1, 24.5, 25.0)]
