"""Fingerprints against planted tones, a hand-computed order and brute force."""

from __future__ import annotations

import numpy as np
import pytest

from reelgrid.functions import signal as S
from reelgrid.operators import fingerprint as FP
from reelgrid.operators import video as V

GRID = S.SpectrumGrid()


@pytest.fixture(scope="module")
def bursts(spark):
    """Ten seconds of faint noise with five tones, each as long as a spectrum's window, at known frames and bins."""
    planted = {(3, 80), (14, 400), (25, 900), (36, 81), (47, 1700)}
    sound = np.random.default_rng(5).normal(0, 3, 10 * GRID.rate)
    for frame, bin_ in planted:
        n = np.arange(GRID.nperseg)
        sound[frame * GRID.hop + n] += 15000 * np.sin(2 * np.pi * bin_ * n / GRID.nperseg)
    body = S.encode_wav(np.rint(sound).astype(np.int16), GRID.rate)
    return planted, spark.createDataFrame([("tones.wav", bytearray(body)), ("page.wav", bytearray(b"<html>"))], "path string, content binary")


def test_planted_tones_are_the_strongest_peaks(bursts):
    planted, blobs = bursts
    peaks = FP.audio_peaks(blobs).orderBy("rank").collect()
    assert {(r.t_idx, r.f_idx) for r in peaks[:5]} == planted and {r.path for r in peaks} == {"tones.wav"}
    assert len(peaks) <= peaks[0].n_frames * GRID.n_bins // 1125


def test_planted_tones_give_the_landmarks_of_their_zone(bursts, spark):
    """Tones eleven frames apart are too far to pair; a sixth, near the first, pairs with it alone."""
    planted, _ = bursts
    peaks = spark.createDataFrame([("k", t, f) for t, f in sorted(planted | {(5, 300)})], "key string, t_idx int, f_idx int")
    assert [tuple(r)[1:5] for r in FP.pair_peaks(peaks).collect()] == [(3, 80, 5, 300), (5, 300, 14, 400)]


def test_fingerprints_are_listed_by_anchor_then_target_rank(spark):
    peaks = spark.createDataFrame([("a", 0, 10, 2), ("a", 1, 12, 1), ("a", 3, 11, 3), ("b", 7, 5, 1)], "key string, t_idx int, f_idx int, rank int")
    got = {r.key: r for r in FP.collect_fingerprints(FP.landmark_hashes(FP.pair_peaks(peaks)), peaks).collect()}
    # Anchor bin * 2^17 + target bin * 2^4 + frames between them.
    assert [x.hash for x in got["a"].fingerprints] == [12 * 131072 + 11 * 16 + 2, 10 * 131072 + 12 * 16 + 1, 10 * 131072 + 11 * 16 + 3]
    assert got["a"].n_landmarks == 3 and (got["b"].fingerprints, got["b"].n_landmarks) == ([], 0)
    assert got["a"].fingerprints[0].offset_s > got["a"].fingerprints[1].offset_s == got["a"].fingerprints[2].offset_s


@pytest.mark.parametrize("zone", [FP.DEFAULT_ZONE, FP.ZoneParams(max_dt=3, max_df=0), FP.ZoneParams(min_dt=2, max_dt=7, max_df=33)])
def test_pairs_equal_brute_force(spark, zone):
    rng = np.random.default_rng(7)
    cells = sorted({(int(k), int(t), int(f)) for k, t, f in zip(rng.integers(0, 2, 500), rng.integers(0, 60, 500), rng.integers(0, 1500, 500) // 7 * 7)})
    got = FP.pair_peaks(spark.createDataFrame(cells, "key int, t_idx int, f_idx int"), zone=zone).select("key", "t1", "f1", "t2", "f2").collect()
    want = [(k, t, f, u, g) for k, t, f in cells for j, u, g in cells
            if j == k and zone.min_dt <= u - t <= zone.max_dt and abs(g - f) <= zone.max_df]
    assert want and sorted(map(tuple, got)) == want


def test_gaps_do_not_depend_on_the_size_of_a_block(spark, monkeypatch, odd_dir):
    probes, lines = (spark.read.parquet(f"{odd_dir}/{name}.parquet") for name in ("video_probes", "ocr_lines"))
    whole = sorted(map(str, V.ocr_gaps(probes, lines).collect()))
    monkeypatch.setattr(V, "GAP_BLOCK_FRAMES", 1 << 14)
    assert sorted(map(str, V.ocr_gaps(probes, lines).collect())) == whole
