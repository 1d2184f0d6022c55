"""Comparing soundtracks: landmarks that find candidates, and the exact correlation that decides."""

from __future__ import annotations

import numpy as np

from reelgrid.functions import signal as S

# Samples a second at which soundtracks are compared.
RATE = 8000
WINDOW, HOP = 1024, 256
# Frames between the three moments that make up a tone sequence: 0.4 s each.
APART = 12
# The next sequence belongs to a landmark if it begins at most so many frames later: 3 s.
LATEST = 94
# Bands per octave of the strongest frequency, and the lowest one told apart.
BANDS, LOWEST_HZ = 12, 60.0


def comparable(samples: np.ndarray, channels: int, rate: int) -> tuple[np.ndarray, float]:
    """The soundtrack in mono at ``RATE`` without its leading silence, and how many seconds that took."""
    mono = S.resample_linear(S.downmix(samples, channels), rate, RATE)
    heard = np.flatnonzero(mono)
    start = int(heard[0]) if len(heard) else len(mono)
    return mono[start:], start / RATE


def tone_sequences(x: np.ndarray, block: int = 1 << 12) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the strongest tone at three moments in a row, and the frame at which each begins.

    Only the relative strength counts, so a change of level changes nothing.  A
    sequence is listed once for as long as it lasts.
    """
    n = max(0, (len(x) - WINDOW) // HOP + 1)
    taper, hz = np.hanning(WINDOW), np.fft.rfftfreq(WINDOW, 1 / RATE)
    band_of_bin = np.floor(BANDS * np.log2(np.maximum(hz, LOWEST_HZ) / LOWEST_HZ)).astype(np.int64)
    band = np.full(n, -1)
    frames = np.lib.stride_tricks.sliding_window_view(x, WINDOW)[::HOP] if n else np.zeros((0, WINDOW))
    for at in range(0, n, block):
        power = np.abs(np.fft.rfft(frames[at:at + block] * taper))
        power[:, hz < LOWEST_HZ] = 0
        band[at:at + block] = np.where(power.max(axis=1) > 0, band_of_bin[power.argmax(axis=1)], -1)
    if n <= 2 * APART:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    a, b, c = band[:-2 * APART], band[APART:-APART], band[2 * APART:]
    hashes = (a << 16) + (b << 8) + c
    begins = (np.diff(hashes, prepend=-1) != 0) & (a >= 0) & (b >= 0) & (c >= 0)
    at = np.flatnonzero(begins)
    return hashes[at], at


def landmarks(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every two tone sequences in a row, and the second at which the first begins.

    Music has few different tone sequences, so any two of many soundtracks
    share some by chance, but seldom one with the same successor.
    """
    hashes, at = tone_sequences(x)
    near = np.flatnonzero(np.diff(at) <= LATEST)
    return (hashes[near] << 24) + hashes[near + 1], at[near] * HOP / RATE


def correlation(a: np.ndarray, b: np.ndarray, least_s: float = 2.0) -> tuple[float, float]:
    """The greatest absolute normalised correlation over all shifts, and the shift: seconds in ``b`` minus seconds in ``a``.

    At least ``least_s`` seconds and half of the shorter signal must overlap.
    """
    a, b = a.astype(np.float64), b.astype(np.float64)
    if not len(a) or not len(b):
        return 0.0, 0.0
    size = 1 << (len(a) + len(b)).bit_length()
    lags = np.arange(1 - len(a), len(b))
    product = np.fft.irfft(np.fft.rfft(b, size) * np.conj(np.fft.rfft(a, size)), size)[lags % size]
    first, last = np.maximum(0, -lags), np.minimum(len(a), len(b) - lags)
    energy_a, energy_b = (np.concatenate([[0.0], np.cumsum(v * v)]) for v in (a, b))
    energy = (energy_a[last] - energy_a[first]) * (energy_b[last + lags] - energy_b[first + lags])
    allowed = (last - first >= max(least_s * RATE, min(len(a), len(b)) / 2)) & (energy > 0.5)
    score = np.where(allowed, np.abs(product) / np.sqrt(np.maximum(energy, 0.5)), 0.0)
    best = int(score.argmax())
    return float(score[best]), float(lags[best] / RATE)
