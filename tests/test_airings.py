"""Adverts in a long recording; all sounds are made up for the test."""

from __future__ import annotations

import numpy as np

from reelgrid.functions import signal as S
from reelgrid.functions import soundtracks as M
from reelgrid.operators.airings import CHUNK, find_airings
from reelgrid.operators.deliveries import landmark_rows, soundtrack_signals


def tune(seed: int, seconds: int) -> np.ndarray:
    """Half-second tones of random pitch."""
    pitch = np.random.default_rng(seed).uniform(200, 2000, 2 * seconds).repeat(M.RATE // 2)
    return (6000 * np.sin(2 * np.pi * np.cumsum(pitch) / M.RATE)).astype(np.int16)


def test_airings_in_a_recording_of_several_chunks(spark, tmp_path):
    adverts = {"late": np.concatenate([np.zeros(M.RATE, np.int16), tune(1, 6)]), "long": tune(2, 40), "never": tune(3, 8), "silent": np.zeros(9000, np.int16)}
    heard = np.random.default_rng(0).normal(0, 40, 3 * CHUNK + 5000)
    due = {("late", 27.0), ("late", 80.2), ("long", 35.5)}  # the first two chunks' border is at second 30
    for name, start in due:
        at = int(start * M.RATE)
        heard[at:at + len(adverts[name])] += adverts[name] / 2
    heard = heard.astype(np.int16)
    chunks = [("tv", n, heard[i:i + CHUNK].tolist()) for n, i in enumerate(range(0, len(heard), CHUNK))]
    chunks = spark.createDataFrame(chunks, "recording string, chunk long, samples array<smallint>")
    files = spark.createDataFrame([(name, bytearray(S.encode_wav(x, M.RATE))) for name, x in adverts.items()], "path string, content binary")
    soundtrack_signals(files, S.decode_wav).write.parquet(str(tmp_path / "signals"))
    signals = spark.read.parquet(str(tmp_path / "signals"))
    got = find_airings(chunks, signals, landmark_rows(signals)).collect()
    assert {(r.path, round(r.start_s, 1)) for r in got} == due and len(got) == len(due)
    assert find_airings(chunks.limit(0), signals, landmark_rows(signals)).count() == 0


def test_an_advert_aired_far_more_often_than_once(spark, tmp_path):
    """Its stretches hold many times its own samples, so they are compared in several rounds."""
    advert, starts = tune(4, 5), [3.0 + 8 * k for k in range(12)]
    heard = np.random.default_rng(1).normal(0, 40, 100 * M.RATE)
    for start in starts:
        heard[int(start * M.RATE):][:len(advert)] += advert / 2
    chunks = [("tv", n, heard[i:i + CHUNK].astype(np.int16).tolist()) for n, i in enumerate(range(0, len(heard), CHUNK))]
    chunks = spark.createDataFrame(chunks, "recording string, chunk long, samples array<smallint>")
    files = spark.createDataFrame([("often", bytearray(S.encode_wav(advert, M.RATE)))], "path string, content binary")
    soundtrack_signals(files, S.decode_wav).write.parquet(str(tmp_path / "signals"))
    signals = spark.read.parquet(str(tmp_path / "signals"))
    assert sorted(round(r.start_s, 1) for r in find_airings(chunks, signals, landmark_rows(signals)).collect()) == starts
