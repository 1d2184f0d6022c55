"""Signal kernels against closed forms and brute force."""

from __future__ import annotations

import hashlib
import math
import struct

import numpy as np
import pytest

from reelgrid.functions import signal as S
from reelgrid.functions.hashing import blake2b_hex_bytes


def wav_body(samples: np.ndarray, rate: int, channels: int = 1, bits: int = 16,
             declared_frames: int | None = None) -> bytes:
    if bits == 8:
        pcm = samples.astype(np.uint8).tobytes()
    else:
        pcm = samples.astype("<i2").tobytes()
    frame = channels * bits // 8
    data_size = (declared_frames * frame) if declared_frames is not None else len(pcm)
    header = struct.pack("<4sI4s4sIHHIIHH4sI", b"RIFF", 36 + data_size, b"WAVE", b"fmt ", 16, 1, channels,
                         rate, rate * frame, frame, bits, b"data", data_size)
    return header + pcm


def sine(amplitude: float, seconds: float = 1.0, rate: int = 44100, hz: float = 440.0) -> np.ndarray:
    t = np.arange(int(rate * seconds)) / rate
    return np.rint(amplitude * 32767 * np.sin(2 * np.pi * hz * t)).astype(np.int16)


def test_decode_sixteen_bit_round_trip():
    x = np.array([0, 1, -1, 32767, -32768], dtype=np.int16)
    h, samples = S.decode_wav(wav_body(x, 8000))
    assert (h.sample_rate, h.channels, h.sample_bits, h.n_frames) == (8000, 1, 16, 5)
    assert samples.tolist() == x.tolist()


def test_decode_eight_bit_is_offset_and_scaled():
    raw = np.array([0, 128, 255], dtype=np.uint8)
    _, samples = S.decode_wav(wav_body(raw, 4000, bits=8))
    assert samples.tolist() == [-32768, 0, 32512]


def test_truncated_body_keeps_whole_frames():
    x = np.arange(10, dtype=np.int16)
    body = wav_body(x, 8000, channels=2, declared_frames=50)[:-3]
    h, samples = S.decode_wav(body)
    assert h.n_frames == 4
    assert samples.tolist() == list(range(8))


@pytest.mark.parametrize("body", [b"", b"<html><body>403 Forbidden</body></html>", b"RIFF\x00\x00"])
def test_undecodable_bodies_raise_no_audio(body):
    with pytest.raises(S.NoAudio):
        S.decode_wav(body)


def test_encode_then_decode_is_exact():
    x = np.array([5, -7, 32767, -32768], dtype=np.int16)
    body = S.encode_wav(x, 44100)
    assert len(body) == 44 + 2 * x.size
    _, back = S.decode_wav(body)
    assert back.tolist() == x.tolist()


@pytest.mark.parametrize("amplitude,dbfs,gain", [(0.5, -9.03, -16.97), (0.07, -26.11, None),
                                                 (0.01, -43.01, 17.01)])
def test_loudness_of_sines(amplitude, dbfs, gain):
    level = S.level_dbfs(sine(amplitude))
    assert level == pytest.approx(dbfs, abs=0.01)
    g = S.loudness_gain(level)
    assert (g is None) if gain is None else g == pytest.approx(gain, abs=0.01)


def test_gain_exactly_one_db_away_is_not_applied():
    assert S.loudness_gain(-27.0) is None
    assert S.loudness_gain(-25.0) is None
    assert S.loudness_gain(None) is None


def test_silence_has_no_level_and_no_normalisation():
    z = np.zeros(100, dtype=np.int16)
    assert S.level_dbfs(z) is None
    assert S.normalize_factor(z) is None
    assert S.apply_factor(z, None).tolist() == z.tolist()


def test_downmix_rounds_half_to_even():
    stereo = np.array([1, 2, 3, 4, -1, -2], dtype=np.int16)
    assert S.downmix(stereo, 2).tolist() == [2, 4, -2]


def test_normalise_puts_peak_just_below_full_scale():
    x = np.array([0, 1000, -2000], dtype=np.int16)
    y = S.apply_factor(x, S.normalize_factor(x))
    assert int(np.abs(y.astype(int)).max()) == round(32768 * 10 ** (-0.1 / 20))


def test_resample_length_and_identity():
    x = np.arange(1000, dtype=np.int16)
    assert S.resample_linear(x, 44100).tolist() == x.tolist()
    y = S.resample_linear(x, 8000)
    assert y.size == math.ceil(1000 * 44100 / 8000)
    assert y[0] == 0 and y[-1] == 999


def test_resample_matches_brute_force():
    rng = np.random.default_rng(3)
    x = rng.integers(-30000, 30000, 300).astype(np.int16)
    y = S.resample_linear(x, 11025)
    for j in (0, 1, 7, 100, y.size - 1):
        p = j * 11025 / 44100
        i0 = int(math.floor(p))
        x0 = float(x[min(i0, x.size - 1)])
        x1 = float(x[min(i0 + 1, x.size - 1)])
        assert y[j] == np.clip(np.rint(x0 + (x1 - x0) * (p - i0)), -32768, 32767)


def test_butterworth_is_three_db_down_at_cutoff():
    for kind, cutoff in (("low", 8000.0), ("high", 200.0)):
        b, a = S.butterworth_ba(5, cutoff, 44100, kind)
        w = 2 * np.pi * cutoff / 44100
        z = np.exp(1j * w)
        response = np.polyval(b, z) / np.polyval(a, z)
        assert 20 * np.log10(abs(response)) == pytest.approx(-3.0103, abs=0.01)


def test_cutoff_at_or_above_nyquist_is_skipped():
    assert S.butterworth_ba(5, 8000, 16000, "low") is None
    x = np.array([100, -100, 50], dtype=np.int16)
    out = S.band_limit(x, 8000, low_pass_hz=8000, high_pass_hz=5000)
    assert out.tolist() == x.tolist()


def test_band_limit_matches_direct_recursion():
    rng = np.random.default_rng(1)
    x = rng.integers(-20000, 20000, 5000).astype(np.int16)
    out = S.band_limit(x, 44100)
    y = x.astype(np.float64)
    for cutoff, kind in ((8000.0, "low"), (200.0, "high")):
        b, a = S.butterworth_ba(5, cutoff, 44100, kind)
        z = np.zeros_like(y)
        for n in range(y.size):
            acc = sum(b[k] * y[n - k] for k in range(len(b)) if n - k >= 0)
            acc -= sum(a[k] * z[n - k] for k in range(1, len(a)) if n - k >= 0)
            z[n] = acc / a[0]
        y = z
    expected = np.clip(np.rint(y), -32768, 32767)
    assert np.max(np.abs(out.astype(np.float64) - expected)) <= 1


def test_spectrum_of_a_tone_peaks_at_its_bin_and_keeps_energy():
    grid = S.SpectrumGrid()
    x = sine(0.5, seconds=1.0, hz=1000.0)
    spec = S.power_frames(x, 0, grid.n_frames(x.size), grid)
    assert spec.shape == (grid.n_frames(x.size), 4411)
    assert int(np.argmax(spec[0])) == 200
    # Parseval: summed density times bin width equals the windowed mean square.
    w = S.tukey(grid.nperseg, 0.25)
    seg = x[: grid.nperseg].astype(np.float64)
    seg = seg - seg.mean()
    power = np.sum((seg * w) ** 2) / np.sum(w * w)
    assert spec[0].sum() * 5.0 == pytest.approx(power, rel=1e-3)


def test_frame_counts_and_budgets_of_the_grid():
    grid = S.SpectrumGrid()
    for seconds, frames, budget in ((0.2, 1, 3), (1, 5, 19), (30, 171, 670), (300, 1714, 6720)):
        n = int(round(seconds * 44100))
        assert grid.n_frames(n) == frames
        assert S.peak_budget(frames, grid.n_bins) == budget
    assert grid.n_frames(8819) == 0


def test_sliding_max_equals_brute_force():
    rng = np.random.default_rng(5)
    a = rng.random((40, 37))
    fast = S.sliding_max(S.sliding_max(a, 1, 15, 14), 0, 15, 14)
    slow = np.zeros_like(a)
    for i in range(a.shape[0]):
        for j in range(a.shape[1]):
            slow[i, j] = a[max(0, i - 15): i + 15, max(0, j - 15): j + 15].max()
    assert np.array_equal(fast, slow)


def test_blocked_peak_search_does_not_depend_on_block_size():
    rng = np.random.default_rng(9)
    x = (rng.standard_normal(44100 * 3) * 3000).astype(np.int16)
    whole = S.strongest_local_peaks(x, block_frames=10_000)
    for block in (1, 7, 16):
        part = S.strongest_local_peaks(x, block_frames=block)
        assert part[0] == whole[0]
        for got, want in zip(part[1:], whole[1:]):
            assert np.array_equal(got, want)


def test_digest_of_abc():
    digest = blake2b_hex_bytes(b"abc")
    assert len(digest) == 128
    assert digest.startswith("ba80a53f981c4d0d6a2797b69f12f6e9")
    assert digest == hashlib.blake2b(b"abc").hexdigest()
