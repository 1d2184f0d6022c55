"""Headers read from stored files, durations kept between jobs, peaks ranked in many tasks, and batched recognition."""

from __future__ import annotations

import os
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelgrid.functions import quicktime as Q
from reelgrid.functions import signal as S
from reelgrid.operators import deliveries as D
from reelgrid.operators import fingerprint as FP
from reelgrid.operators import inference as INF
from reelgrid.plans import deliveries as PD
from reelgrid.sources.media_facts import stored_durations
from reelgrid.sources.ranges import StoredBody

GB = 1 << 30


def tone(seconds: float, rate: int = 8000, level: int = 9000) -> np.ndarray:
    return (level * np.sin(np.arange(int(seconds * rate)) * 0.3)).astype(np.int16)


def test_stored_bodies_slice_like_bytes(tmp_path):
    body = np.random.default_rng(1).bytes(5000)
    (tmp_path / "a b%20c.bin").write_bytes(body)
    with StoredBody(f"file:{tmp_path}/a b%20c.bin", block=64) as stored:
        assert len(stored) == 5000 and stored[4999] == body[4999]
        for a, b in [(0, 4), (2, 70), (60, 64), (4990, 6000), (5000, 5004), (7, 7), (9, 3), (100, 3000)]:
            assert stored[a:b] == body[a:b]
        with pytest.raises(IndexError):
            stored[5000]
    with pytest.raises(OSError):
        StoredBody(f"file:{tmp_path}/gone.bin")


def test_pictures_read_from_stored_films(spark, data_root, tmp_path):
    films = PD.files_of(spark, os.path.join(data_root, "sf0.1")).select("content").toLocalIterator()
    body = next(b for b in (bytes(r.content or b"") for r in films) if b"moov" in b)
    (tmp_path / "film.mov").write_bytes(body)
    inside, stored = Q.frame_reader()(body), D.stored_frame_reader()(f"file:{tmp_path}/film.mov")
    for i in range(Q.probe(body)["frame_count"]):
        assert (inside(i) == stored(i)).all()


def test_durations_are_read_once_per_file(spark, tmp_path):
    """Bodies of files whose length and time stay the same are swapped, so reading them again would show."""
    day = datetime(2026, 3, 1)

    def durations(*files: tuple[str, bytes, datetime]) -> dict:
        rows = [(path, at, len(body), bytearray(body)) for path, body, at in files]
        spark.createDataFrame(rows, "path string, modificationTime timestamp, length long, content binary") \
            .write.mode("overwrite").parquet(f"{tmp_path}/media_blobs.parquet")
        got = stored_durations(spark, str(tmp_path)).collect()
        assert len({r.path for r in got}) == len(got)
        return {r.path: r.audio_s for r in got}

    one, two, page = S.encode_wav(tone(1), 8000), S.encode_wav(tone(2), 8000), b"<html>"
    assert durations(("a", one, day), ("b", two, day), ("c", page, day)) == {"a": 1, "b": 2, "c": 0}
    unseen = b"x" * len(one)
    later = day.replace(day=2)
    assert durations(("a", unseen, day), ("b", one, later), ("d", two, day), ("d", two, day)) == {"a": 1, "b": 1, "d": 2}
    assert durations(("a", unseen, later)) == {"a": 0}


def test_peaks_of_a_long_capture_are_ranked_in_many_tasks(spark):
    """One asset with 200,000 peaks beside small ones, one of them without a key; powers repeat."""
    peaks = spark.range(200_400, numPartitions=4).select(
        F.when(F.col("id") < 200_000, "long").when(F.col("id") % 2 == 0, "short").alias("key"),
        (F.col("id") % 5000).cast("int").alias("t_idx"), (F.col("id") / 5000).cast("int").alias("f_idx"),
        F.exp((F.hash("id") % 5000) / 400).alias("power")).cache()
    budget = F.when(F.col("key") == "long", 150_000).otherwise(70)
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")  # so few bytes would be put together in one task
    try:
        ranked = FP.keep_strongest(peaks, budget).withColumn("task", F.spark_partition_id()).toPandas()
    finally:
        spark.conf.unset(setting)
    every = peaks.toPandas().fillna({"key": ""}).sort_values(["key", "power", "f_idx", "t_idx"], ascending=[True, False, True, True])
    every["rank"] = every.groupby("key").cumcount() + 1
    want = every[every["rank"] <= every["key"].map(lambda k: 150_000 if k == "long" else 70)]
    got = ranked.fillna({"key": ""}).sort_values(["key", "rank"])
    columns = ["key", "rank", "t_idx", "f_idx", "power"]
    assert got[columns].values.tolist() == want[columns].values.tolist()
    shares = ranked[ranked["key"] == "long"].groupby("task").size()
    assert len(shares) > 1 and shares.max() < 100_000


def loudness(samples: np.ndarray) -> tuple[str, list]:
    """A made-up recogniser: it says how long and loud the audio is, and fails on silence."""
    if not samples.any():
        raise ValueError("silence")
    return "en", [(0.0, samples.size / 44100, f"{samples.size} {np.abs(samples.astype(int)).sum()}")]


def single_model():
    return lambda samples, rate, task: loudness(samples)


def batch_model():
    def hear(samples, lengths, rate, task):
        assert len(samples) <= 3 and (len(samples) == 1 or samples.size <= 300_000)
        assert all(not line[n:].any() for line, n in zip(samples, lengths)) and samples.shape[1] == lengths.max()
        return [loudness(line[:n]) for line, n in zip(samples, lengths)]
    return hear


def test_batched_recognition_equals_single(spark):
    seconds = [0.5, 3, 1, 9, 0.7, 2.9, 1.1, 0.2, 4, 1]
    rows = [(f"{i}.mp4", bytearray(S.encode_wav(tone(s, level=0 if i in (2, 5) else 9000), 8000))) for i, s in enumerate(seconds)]
    blobs = spark.createDataFrame([*rows, ("page.mp4", bytearray(b"<html>")), ("null.mp4", None)], "path string, content binary").coalesce(1)
    limits = INF.Batching(max_assets=3, max_samples=300_000, gathered_samples=700_000)
    one = INF.transcribe_audio(blobs, None, single_model).collect()
    many = INF.transcribe_audio(blobs, None, batch_model, batching=limits).collect()
    assert len(one) == 10 and sum(r.error == "ValueError: silence" for r in one) == 2
    assert sorted(map(str, one)) == sorted(map(str, many))


def test_batches_hold_similar_lengths():
    sizes = np.random.default_rng(3).integers(1, 1000, 200)
    heard = [INF.Heard({"i": i}, np.zeros(n, np.int16), 8000 + i % 2) for i, n in enumerate(sizes)] + [INF.Heard({"i": 200}, np.zeros(9000, np.int16), 8000)]
    batches = list(INF.similar_lengths(heard, INF.Batching(max_assets=8, max_samples=4000, gathered_samples=10**6)))
    assert sorted(h.row["i"] for b in batches for h in b) == list(range(201))
    for batch in batches:
        longest = max(h.samples.size for h in batch)
        assert len({h.rate for h in batch}) == 1 and len(batch) <= 8 and (len(batch) == 1 or len(batch) * longest <= 4000)
    padding = sum(len(b) * max(h.samples.size for h in b) for b in batches) / sum(h.samples.size for h in heard)
    assert padding < 1.1


def test_a_worker_lets_go_of_models_it_no_longer_uses():
    loaded = []
    load = lambda key: INF.load_model(lambda: loaded.append(key) or object(), key=key)
    first = load("a")
    for key in "bcadea":
        load(key)
    assert load("a") is first and loaded == ["a", "b", "c", "d", "e"]
    load("b")
    assert loaded[-1] == "b" and len(INF._MODELS) == INF.MAX_MODELS
