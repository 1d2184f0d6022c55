"""Block-by-block fingerprint peaks equal the fused per-asset pass exactly."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelgrid.functions import signal as S
from reelgrid.operators import audio_blocks as AB
from reelgrid.operators import fingerprint as FP
from reelgrid.operators.audio import Conditioning
from tests.test_signal import wav_body


@pytest.mark.parametrize("n,lo,hi", [(44100, 0, 44100), (300_000, 0, 1), (300_000, 70_000, 140_000),
                                     (300_000, 299_990, 300_000), (3000, 100, 2000), (200_000, 61_904, 61_906)])
def test_convolution_range_equals_whole_signal_bit_for_bit(n, lo, hi):
    rng = np.random.default_rng(n + lo)
    x = rng.normal(size=n) * 1000
    h = S.band_impulse(44100, 8000.0, 200.0, "butterworth")
    whole = S.fft_convolve(x, h)
    a, b = S.convolve_input_range(n, h.size, lo, hi)
    part = S.convolve_range(x[a:b], a, n, h, lo, hi)
    assert np.array_equal(part, whole[lo:hi])


@pytest.mark.parametrize("rate,lo,hi", [(4000, 0, 10), (8000, 1234, 5678), (48000, 100, 40_000),
                                        (22050, 43_000, 44_100)])
def test_resample_range_equals_whole_signal(rate, lo, hi):
    rng = np.random.default_rng(rate)
    x = rng.integers(-30000, 30000, size=rate, dtype=np.int16)
    whole = S.resample_linear(x, rate, 44100)
    hi = min(hi, whole.size)
    a, b = S.resample_input_range(x.size, rate, 44100, lo, hi)
    assert np.array_equal(S.resample_range(x[a:b], a, x.size, rate, 44100, lo, hi), whole[lo:hi])


def _bodies() -> list[tuple[str, bytes]]:
    """Staged bodies built for the test, including odd ones."""
    rng = np.random.default_rng(7)
    rate = 8000
    t = np.arange(rate * 9) / rate
    tones = sum(np.sin(2 * np.pi * hz * t) for hz in (440.0, 1250.0, 2600.0))
    long_mono = np.rint(8000 * tones + rng.normal(size=t.size) * 300).astype(np.int16)
    short_stereo = rng.integers(-20000, 20000, size=44100 * 2 * 2, dtype=np.int16)
    quiet = (rng.normal(size=16000 * 4) * 20).astype(np.int16)
    return [
        ("file:/m/long-8k.wav", wav_body(long_mono, rate)),
        ("file:/m/short-stereo.wav", wav_body(short_stereo, 44100, channels=2)),
        ("file:/m/quiet-16k.wav", wav_body(quiet, 16000)),
        ("file:/m/silence.wav", wav_body(np.zeros(44100 * 3, dtype=np.int16), 44100)),
        ("file:/m/tiny.wav", wav_body(np.arange(100, dtype=np.int16), 44100)),
        ("file:/m/empty.mp4", b""),
        ("file:/m/error-page.mp4", b"<html>404</html>"),
    ]


@pytest.mark.parametrize("conditioning", [Conditioning(), None, Conditioning(normalize=False)])
def test_blocked_peaks_equal_fused_pass(spark, conditioning):
    blobs = spark.createDataFrame(_bodies(), "path string, content binary")
    location = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "blocks")
    facts, peaks = AB.fingerprint_tables(blobs, location, conditioning, block_frames=5)
    whole = FP.audio_summary(blobs, conditioning)
    expected = FP.summary_peaks(whole)
    assert peaks.count() == expected.count() > 0
    assert peaks.exceptAll(expected).count() == 0
    assert expected.exceptAll(peaks).count() == 0
    cols = ["path", "content_hash", "has_audio", "sample_rate", "channels", "n_frames", "audio_s", "dbfs",
            "spectrum_frames"]
    assert facts.select(cols).exceptAll(whole.select(cols)).count() == 0
    assert facts.count() == len(_bodies())
    split = spark.read.parquet(location).filter(F.col("block_idx").isNotNull()).select("path").distinct()
    long_assets = facts.filter(F.col("spectrum_frames") > 5).select("path")
    assert sorted(r.path for r in split.collect()) == sorted(r.path for r in long_assets.collect())
    assert split.count() == 4


def test_block_plan_covers_every_sample_once():
    grid = S.SpectrumGrid()
    n_final = 44100 * 7 + 123
    n_frames = grid.n_frames(n_final)
    n_blocks = AB.block_count(n_frames, 6)
    plans = [AB.plan_block(k, n_blocks, 6, n_final, n_frames, grid, 30) for k in range(n_blocks)]
    owned = [p.own for p in plans]
    assert owned[0][0] == 0 and owned[-1][1] == n_final
    assert all(a[1] == b[0] for a, b in zip(owned, owned[1:]))
    frames = [p.frames for p in plans]
    assert frames[0][0] == 0 and frames[-1][1] == n_frames
    assert all(a[1] == b[0] for a, b in zip(frames, frames[1:]))


def test_blocked_spectra_equal_whole_asset_spectra(spark):
    from reelgrid.operators import audio as AU

    blobs = spark.createDataFrame(_bodies(), "path string, content binary")
    location = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "spectra")
    got = AB.spectrogram_table(blobs, location, block_frames=4)
    want = AU.spectrograms(blobs)
    assert got.count() == want.count() > 0
    assert got.exceptAll(want).count() == 0


def test_blocked_conditioning_equals_the_per_asset_chain(spark):
    from reelgrid.operators import audio as AU

    blobs = spark.createDataFrame(_bodies(), "path string, content binary")
    location = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "conditioned")
    got = AB.conditioned_audio(blobs, location, block_frames=4)
    want = AU.condition_audio(blobs)
    assert got.count() == want.count() == 5
    assert got.exceptAll(want).count() == 0
    resampled = AB.conditioned_audio(blobs, location + "-r", block_frames=4, until="resample")
    assert resampled.select("path", "sample_rate", "samples").exceptAll(AU.resample_audio(blobs)).count() == 0
    assert resampled.count() == 5


def test_short_assets_are_conditioned_without_a_shuffle(spark):
    # Every body here fits in one block, so its signal must come straight from the written table.
    blobs = spark.createDataFrame(_bodies(), "path string, content binary")
    location = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "short")
    stored, long = AB.store_split(AB.split_audio(blobs, block_frames=200, condition_steps=2), location)
    assert long.count() == 0
    short = stored.where("samples IS NOT NULL")
    assert short.count() == 5
    assert "Exchange" not in short._jdf.queryExecution().executedPlan().toString()
    # Of the conditioned result only the branch of long assets has an exchange.
    result = AB.conditioned_audio(blobs, location + "-all", block_frames=200)
    plan = result._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Union") < plan.index("Aggregate") and result.count() == 5


def test_landmark_pairs_equal_brute_force(spark):
    from pyspark.sql import Row

    rng = np.random.default_rng(3)
    peaks = [(int(k), int(t), int(f)) for k, t, f in
             {(k, t, f) for k, t, f in zip(rng.integers(0, 2, 300), rng.integers(0, 60, 300), rng.integers(0, 2000, 300))}]
    peaks += [(5, 0, 0), (5, 10, 400), (5, 10, 401), (5, 11, 0), (5, 0, 3)]  # at and just outside the zone's edges
    got = FP.pair_peaks(spark.createDataFrame([Row(key=k, t_idx=t, f_idx=f) for k, t, f in peaks]))
    want = sorted((k, t, f, u, g) for k, t, f in peaks for m, u, g in peaks
                  if k == m and 1 <= u - t <= 10 and abs(g - f) <= 400)
    assert sorted(tuple(r)[:5] for r in got.collect()) == want and len(want) > 100
