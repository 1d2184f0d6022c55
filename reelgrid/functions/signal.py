"""NumPy kernels for PCM audio, run inside Arrow batches on executors.

Each kernel works on one asset's samples.  Spark decides where assets go
and moves them as Arrow batches; these functions only do arithmetic.

Conventions: 16-bit signed samples, interleaved by channel; levels in dBFS
relative to 32768; every conversion back to 16 bits rounds half to even and
saturates at -32768..32767.
"""

from __future__ import annotations

import math
import struct
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

FULL_SCALE = 32768.0
INT16_MIN, INT16_MAX = -32768, 32767
TARGET_RATE = 44100


class NoAudio(ValueError):
    """The body holds no decodable PCM audio."""


@dataclass
class WavHeader:
    sample_rate: int
    channels: int
    sample_bits: int
    data_start: int
    n_frames: int

    @property
    def frame_bytes(self) -> int:
        return self.channels * ((self.sample_bits + 7) // 8)


_PCM = 1
_EXTENSIBLE = 0xFFFE


def read_fields(layout: str, body: bytes, at: int) -> tuple:
    """The numbers that ``body``, or anything sliced like it, holds from ``at`` on."""
    return struct.unpack(layout, body[at:at + struct.calcsize(layout)])


def read_wav_header(body: bytes | None) -> WavHeader:
    """Parse a RIFF/WAVE PCM header; a truncated data chunk keeps its whole frames."""
    if body is None or len(body) == 0:
        raise NoAudio("empty body")
    if len(body) < 12 or body[0:4] != b"RIFF" or body[8:12] != b"WAVE":
        raise NoAudio("not a RIFF WAVE body")
    n = len(body)
    pos = 12
    fmt = None
    data = None
    while pos + 8 <= n and (fmt is None or data is None):
        chunk_id = body[pos:pos + 4]
        size = int.from_bytes(body[pos + 4:pos + 8], "little")
        start = pos + 8
        if chunk_id == b"fmt ":
            if size < 16 or start + 16 > n:
                raise NoAudio("short fmt chunk")
            tag, channels, rate, _, _, bits = read_fields("<HHIIHH", body, start)
            if tag == _EXTENSIBLE and size >= 40 and start + 26 <= n:
                tag = read_fields("<H", body, start + 24)[0]
            fmt = (tag, channels, rate, bits)
        elif chunk_id == b"data":
            data = (start, min(start + size, n))
        pos = start + size + (size & 1)
    if fmt is None:
        raise NoAudio("no fmt chunk")
    if data is None:
        raise NoAudio("no data chunk")
    tag, channels, rate, bits = fmt
    if tag != _PCM:
        raise NoAudio(f"not PCM (format tag {tag})")
    if channels < 1 or rate < 1 or bits not in (8, 16, 24, 32):
        raise NoAudio(f"unsupported layout: {channels} ch, {rate} Hz, {bits} bit")
    header = WavHeader(rate, channels, bits, data[0], 0)
    header.n_frames = (data[1] - data[0]) // header.frame_bytes
    if header.n_frames == 0:
        raise NoAudio("no whole sample frame")
    return header


def decode_wav(body: bytes) -> tuple[WavHeader, np.ndarray]:
    """Decode a PCM WAV body into interleaved int16 samples.

    8-bit samples (unsigned) become ``(x - 128) * 256``; 24- and 32-bit
    samples keep their top 16 bits.
    """
    h = read_wav_header(body)
    raw = np.frombuffer(body, dtype=np.uint8, count=h.n_frames * h.frame_bytes, offset=h.data_start)
    if h.sample_bits == 8:
        samples = ((raw.astype(np.int16) - 128) * 256).astype(np.int16)
    elif h.sample_bits == 16:
        samples = raw.view("<i2").astype(np.int16)
    elif h.sample_bits == 24:
        trip = raw.reshape(-1, 3)
        samples = (trip[:, 1].astype(np.uint16) | (trip[:, 2].astype(np.uint16) << 8)).view(np.int16)
    else:
        samples = (raw.view("<i4") >> 16).astype(np.int16)
    return h, samples


def encode_wav(samples: np.ndarray, sample_rate: int, channels: int = 1) -> bytes:
    """A standard 44-byte-header 16-bit PCM WAV body."""
    pcm = np.ascontiguousarray(samples, dtype="<i2").tobytes()
    header = struct.pack("<4sI4s4sIHHIIHH4sI", b"RIFF", 36 + len(pcm), b"WAVE", b"fmt ", 16,
                         _PCM, channels, sample_rate, sample_rate * channels * 2, channels * 2, 16,
                         b"data", len(pcm))
    return header + pcm


def to_int16(x: np.ndarray) -> np.ndarray:
    """Round half to even and saturate to 16 bits."""
    return np.clip(np.rint(x), INT16_MIN, INT16_MAX).astype(np.int16)


def level_dbfs(samples: np.ndarray) -> float | None:
    """RMS level over all samples in dBFS; None for silence or no samples."""
    if samples.size == 0:
        return None
    x = samples.astype(np.float64)
    rms = math.sqrt(float(np.dot(x, x)) / x.size)
    return None if rms == 0 else 20.0 * math.log10(rms / FULL_SCALE)


def peak_abs(samples: np.ndarray) -> int:
    return int(np.max(np.abs(samples.astype(np.int32)))) if samples.size else 0


def downmix(samples: np.ndarray, channels: int) -> np.ndarray:
    """Mean of each frame's channel samples, rounded half to even."""
    if channels == 1:
        return samples.astype(np.int16, copy=False)
    frames = samples[: (samples.size // channels) * channels].reshape(-1, channels)
    return to_int16(frames.astype(np.float64).mean(axis=1))


def loudness_gain(dbfs: float | None, target: float = -26.0, tolerance: float = 1.0) -> float | None:
    """Gain in dB towards ``target`` when the level is more than ``tolerance`` away."""
    if dbfs is None or not abs(dbfs - target) > tolerance:
        return None
    return target - dbfs


def apply_gain(samples: np.ndarray, gain_db: float | None) -> np.ndarray:
    if gain_db is None:
        return samples.astype(np.int16, copy=False)
    return to_int16(samples.astype(np.float64) * (10.0 ** (gain_db / 20.0)))


def normalize_factor(samples: np.ndarray, headroom_db: float = 0.1) -> float | None:
    """Factor that puts the peak ``headroom_db`` below full scale; None for silence."""
    peak = peak_abs(samples)
    if peak == 0:
        return None
    return FULL_SCALE * 10.0 ** (-headroom_db / 20.0) / peak


def apply_factor(samples: np.ndarray, factor: float | None) -> np.ndarray:
    if factor is None:
        return samples.astype(np.int16, copy=False)
    return to_int16(samples.astype(np.float64) * factor)


def resample_linear(samples: np.ndarray, rate: int, target: int = TARGET_RATE) -> np.ndarray:
    """Linear interpolation to ``target`` Hz: ``ceil(n * target / rate)`` values.

    Value ``j`` interpolates at ``p = j * rate / target``; positions use exact
    integer arithmetic, and the last sample stands in past the end.
    """
    n = samples.size
    if rate == target or n == 0:
        return samples.astype(np.int16, copy=False)
    m = -(-n * target // rate)
    j = np.arange(m, dtype=np.int64)
    num = j * rate
    i0 = num // target
    frac = (num - i0 * target).astype(np.float64) / target
    i1 = np.minimum(i0 + 1, n - 1)
    x = samples.astype(np.float64)
    x0 = x[np.minimum(i0, n - 1)]
    return to_int16(x0 + (x[i1] - x0) * frac)


# ---------------------------------------------------------------- filters

def butterworth_ba(order: int, cutoff_hz: float, rate: float, kind: str) -> tuple[np.ndarray, np.ndarray] | None:
    """Digital Butterworth coefficients by the bilinear transform, with prewarping.

    Returns None when the cutoff is not strictly between 0 and half the rate,
    in which case the filter is skipped.
    """
    wn = cutoff_hz / (rate / 2.0)
    if not 0.0 < wn < 1.0:
        return None
    fs = 2.0
    warped = 2.0 * fs * math.tan(math.pi * wn / fs)
    poles = -np.exp(1j * np.pi * np.arange(-order + 1, order, 2) / (2 * order))
    if kind == "low":
        zeros = np.array([], dtype=complex)
        p = warped * poles
        gain = warped ** order
    elif kind == "high":
        zeros = np.zeros(order, dtype=complex)
        p = warped / poles
        gain = float(np.real(1.0 / np.prod(-poles)))
    else:
        raise ValueError(f"unknown filter kind {kind!r}")
    fs2 = 2.0 * fs
    degree = len(p) - len(zeros)
    z_d = np.append((fs2 + zeros) / (fs2 - zeros), -np.ones(degree))
    p_d = (fs2 + p) / (fs2 - p)
    k_d = gain * np.real(np.prod(fs2 - zeros) / np.prod(fs2 - p))
    return np.real(k_d * np.poly(z_d)), np.real(np.poly(p_d))


def one_pole_ba(cutoff_hz: float, rate: float, kind: str) -> tuple[np.ndarray, np.ndarray] | None:
    """A one-pole RC low- or high-pass, the lighter alternative filter family."""
    if not 0.0 < cutoff_hz < rate / 2.0:
        return None
    rc = 1.0 / (2.0 * math.pi * cutoff_hz)
    dt = 1.0 / rate
    if kind == "low":
        alpha = dt / (rc + dt)
        return np.array([alpha]), np.array([1.0, -(1.0 - alpha)])
    alpha = rc / (rc + dt)
    return np.array([alpha, -alpha]), np.array([1.0, -alpha])


def _iir_impulse(b: np.ndarray, a: np.ndarray, length: int) -> np.ndarray:
    """Impulse response of a direct-form IIR filter, zero initial state."""
    b = list(b / a[0])
    a = list(a / a[0])
    h = [0.0] * length
    nb, na = len(b), len(a)
    for i in range(length):
        acc = b[i] if i < nb else 0.0
        for k in range(1, min(na, i + 1)):
            acc -= a[k] * h[i - k]
        h[i] = acc
    return np.asarray(h)


def _decay_length(a: np.ndarray, tail: float = 1e-13) -> int:
    radius = float(np.max(np.abs(np.roots(a)))) if len(a) > 1 else 0.0
    if radius <= 0.0:
        return 64
    if radius >= 1.0:
        raise ValueError("unstable filter")
    return int(math.ceil(math.log(tail) / math.log(radius))) + 64


@lru_cache(maxsize=64)
def band_impulse(rate: int, low_pass_hz: float, high_pass_hz: float, family: str = "butterworth",
                 order: int = 5) -> np.ndarray | None:
    """Impulse response of low-pass then high-pass, truncated where it has decayed.

    A cutoff the rate cannot carry is skipped; None when both are skipped.
    """
    stages = []
    for cutoff, kind in ((low_pass_hz, "low"), (high_pass_hz, "high")):
        ba = (butterworth_ba(order, cutoff, rate, kind) if family == "butterworth"
              else one_pole_ba(cutoff, rate, kind))
        if ba is not None:
            stages.append(ba)
    if not stages:
        return None
    length = sum(_decay_length(a) for _, a in stages)
    h = np.zeros(length)
    h[0] = 1.0
    for b, a in stages:
        h = np.convolve(h, _iir_impulse(b, a, length))[:length]
    return h


def overlap_add_size(n: int, m: int, max_nfft: int = 1 << 16) -> int:
    """FFT length for overlap-add of ``n`` samples with ``m`` taps.

    The smallest power of two holding the whole linear convolution when
    that is short; otherwise ``max_nfft`` (at least four times the taps),
    where the cost per output sample is near its minimum.
    """
    whole = 1 << max(1, (n + m - 2).bit_length())
    return min(whole, max(max_nfft, 1 << (4 * m).bit_length()))


def fft_convolve(x: np.ndarray, h: np.ndarray, max_nfft: int = 1 << 16,
                 hf: np.ndarray | None = None) -> np.ndarray:
    """``convolve(x, h)[:len(x)]`` by overlap-add, memory bounded by ``max_nfft``.

    ``hf`` may pass ``rfft(h, overlap_add_size(len(x), len(h), max_nfft))``
    precomputed.
    """
    n, m = x.size, h.size
    if n == 0:
        return np.zeros(0)
    nfft = overlap_add_size(n, m, max_nfft)
    block = nfft - m + 1
    if hf is None:
        hf = np.fft.rfft(h, nfft)
    out = np.zeros(n + m - 1)
    for start in range(0, n, block):
        seg = x[start:start + block]
        y = np.fft.irfft(np.fft.rfft(seg, nfft) * hf, nfft)[: seg.size + m - 1]
        out[start:start + y.size] += y
    return out[:n]


def convolve_input_range(n: int, m: int, lo: int, hi: int, max_nfft: int = 1 << 16) -> tuple[int, int]:
    """Input samples that ``convolve_range`` needs for outputs ``lo .. hi-1``.

    Overlap-add pieces are aligned to absolute positions, so a range is
    computed from exactly the pieces the whole-signal pass uses.
    """
    if hi <= lo:
        return lo, lo
    block = overlap_add_size(n, m, max_nfft) - m + 1
    first = max(0, lo - m + 1) // block * block
    last = (min(hi, n) - 1) // block * block
    return first, min(n, last + block)


def convolve_range(x: np.ndarray, x_start: int, n: int, h: np.ndarray, lo: int, hi: int,
                   max_nfft: int = 1 << 16, hf: np.ndarray | None = None) -> np.ndarray:
    """Outputs ``lo .. hi-1`` of ``fft_convolve`` over a signal of ``n`` samples.

    ``x`` (float) holds that signal from sample ``x_start`` and covers
    ``convolve_input_range(n, len(h), lo, hi)``.  The values equal the
    whole-signal pass bit for bit: the same pieces, FFT length and order
    of accumulation.
    """
    m = h.size
    nfft = overlap_add_size(n, m, max_nfft)
    block = nfft - m + 1
    if hf is None:
        hf = np.fft.rfft(h, nfft)
    out = np.zeros(max(0, hi - lo))
    if hi <= lo:
        return out
    first = max(0, lo - m + 1) // block * block
    for start in range(first, min(hi, n), block):
        piece = x[start - x_start: min(start + block, n) - x_start]
        y = np.fft.irfft(np.fft.rfft(piece, nfft) * hf, nfft)[: piece.size + m - 1]
        a, b = max(lo, start), min(hi, start + y.size)
        if a < b:
            out[a - lo: b - lo] += y[a - start: b - start]
    return out


def resample_input_range(n: int, rate: int, target: int, lo: int, hi: int) -> tuple[int, int]:
    """Input samples that ``resample_range`` needs for outputs ``lo .. hi-1``."""
    if rate == target or hi <= lo:
        return lo, hi
    return min(lo * rate // target, n - 1), min(n, (hi - 1) * rate // target + 2)


def resample_range(x: np.ndarray, x_start: int, n: int, rate: int, target: int, lo: int, hi: int) -> np.ndarray:
    """Outputs ``lo .. hi-1`` of ``resample_linear`` over a signal of ``n`` samples.

    ``x`` holds that signal from sample ``x_start`` and covers
    ``resample_input_range(n, rate, target, lo, hi)``.
    """
    if rate == target:
        return x[lo - x_start: hi - x_start].astype(np.int16, copy=False)
    j = np.arange(lo, hi, dtype=np.int64)
    num = j * rate
    i0 = num // target
    frac = (num - i0 * target).astype(np.float64) / target
    i1 = np.minimum(i0 + 1, n - 1)
    xf = x.astype(np.float64)
    x0 = xf[np.minimum(i0, n - 1) - x_start]
    return to_int16(x0 + (xf[i1 - x_start] - x0) * frac)


@lru_cache(maxsize=256)
def band_spectrum(rate: int, low_pass_hz: float, high_pass_hz: float, family: str,
                   nfft: int) -> np.ndarray | None:
    h = band_impulse(rate, low_pass_hz, high_pass_hz, family)
    return None if h is None else np.fft.rfft(h, nfft)


def band_limit(samples: np.ndarray, rate: int, low_pass_hz: float = 8000.0, high_pass_hz: float = 200.0,
               family: str = "butterworth") -> np.ndarray:
    """Low-pass at ``low_pass_hz``, then high-pass at ``high_pass_hz``, from rest."""
    key = (int(rate), float(low_pass_hz), float(high_pass_hz), family)
    h = band_impulse(*key)
    if h is None:
        return samples.astype(np.int16, copy=False)
    hf = band_spectrum(*key, overlap_add_size(samples.size, h.size)) if samples.size else None
    return to_int16(fft_convolve(samples.astype(np.float64), h, hf=hf))


# ------------------------------------------------------------ spectrogram

@dataclass(frozen=True)
class SpectrumGrid:
    """Short-time power spectrum layout (defaults: 0.2 s windows at 44.1 kHz)."""

    rate: int = TARGET_RATE
    window_s: float = 0.2
    taper: float = 0.25

    @property
    def nperseg(self) -> int:
        return int(self.rate * self.window_s)

    @property
    def overlap(self) -> int:
        return self.nperseg // 8

    @property
    def hop(self) -> int:
        return self.nperseg - self.overlap

    @property
    def n_bins(self) -> int:
        return self.nperseg // 2 + 1

    def n_frames(self, n_samples: int) -> int:
        return max(0, (n_samples - self.overlap) // self.hop)

    def frame_time(self, t_idx):
        return (self.nperseg / 2 + self.hop * t_idx) / self.rate

    def bin_hz(self, f_idx):
        return f_idx * self.rate / self.nperseg


def tukey(m: int, alpha: float, periodic: bool = True) -> np.ndarray:
    """Tukey (tapered cosine) window."""
    if periodic:
        return tukey(m + 1, alpha, periodic=False)[:-1]
    if m == 1:
        return np.ones(1)
    n = np.arange(m)
    width = int(np.floor(alpha * (m - 1) / 2.0))
    n1, n2, n3 = n[: width + 1], n[width + 1: m - width - 1], n[m - width - 1:]
    w1 = 0.5 * (1 + np.cos(np.pi * (-1 + 2.0 * n1 / alpha / (m - 1))))
    w3 = 0.5 * (1 + np.cos(np.pi * (-2.0 / alpha + 1 + 2.0 * n3 / alpha / (m - 1))))
    return np.concatenate((w1, np.ones(n2.shape), w3))


@lru_cache(maxsize=8)
def _window(grid: SpectrumGrid) -> tuple[np.ndarray, float]:
    w = tukey(grid.nperseg, grid.taper)
    return w, 1.0 / (grid.rate * float(np.dot(w, w)))


def power_frames(x: np.ndarray, t0: int, t1: int, grid: SpectrumGrid = SpectrumGrid()) -> np.ndarray:
    """Power spectra of frames ``t0 .. t1-1``: shape ``(t1 - t0, n_bins)``.

    Each window has its mean removed and is tapered; power is
    ``|rfft|^2 / (rate * sum(w^2))`` with every bin but DC and Nyquist doubled.
    """
    if t1 <= t0:
        return np.zeros((0, grid.n_bins))
    w, scale = _window(grid)
    span = x[t0 * grid.hop: (t1 - 1) * grid.hop + grid.nperseg].astype(np.float64)
    segs = np.lib.stride_tricks.sliding_window_view(span, grid.nperseg)[:: grid.hop]
    segs = segs - segs.mean(axis=1, keepdims=True)
    spec = np.abs(np.fft.rfft(segs * w, axis=1)) ** 2 * scale
    if grid.nperseg % 2 == 0:
        spec[:, 1:-1] *= 2.0
    else:
        spec[:, 1:] *= 2.0
    return spec


def sliding_max(a: np.ndarray, axis: int, before: int, after: int) -> np.ndarray:
    """Max over offsets ``-before .. +after`` along ``axis``, zero outside.

    Inputs are non-negative, so zero padding equals a constant-zero border.
    Uses log-step doubling: a handful of vectorised maxima per axis.
    """
    width = before + after + 1
    pad = [(0, 0)] * a.ndim
    pad[axis] = (before, after)
    out = np.pad(a, pad)
    span = 1

    def shifted(arr, k, lo):
        idx = [slice(None)] * arr.ndim
        idx[axis] = slice(k, None) if not lo else slice(None, arr.shape[axis] - k)
        return arr[tuple(idx)]

    while span * 2 <= width:
        out = np.maximum(shifted(out, span, True), shifted(out, span, False))
        span *= 2
    rest = width - span
    if rest:
        out = np.maximum(shifted(out, rest, True), shifted(out, rest, False))
    return out


def peak_budget(n_frames: int, n_bins: int, box: int = 30, efficiency: float = 0.8) -> int:
    """Number of peaks kept per asset: ``int(cells / box^2 * efficiency)``."""
    cells = n_frames * n_bins
    if box == 30 and efficiency == 0.8:
        return cells // 1125
    return int(cells / box ** 2 * efficiency)


def top_peaks(t: np.ndarray, f: np.ndarray, p: np.ndarray, k: int) -> np.ndarray:
    """Indexes of the ``k`` strongest peaks: power descending, then f, then t."""
    order = np.lexsort((t, f, -p))
    return order[:k]


def context_frames(a: int, b: int, n_frames: int, box: int = 30) -> tuple[int, int]:
    """Frames whose spectra decide which cells of frames ``a .. b-1`` are peaks."""
    return max(0, a - box // 2), min(n_frames, b + box - box // 2 - 1)


def frame_samples(t0: int, t1: int, grid: SpectrumGrid = SpectrumGrid()) -> tuple[int, int]:
    """Sample range ``[start, end)`` that frames ``t0 .. t1-1`` are computed from."""
    if t1 <= t0:
        return t0 * grid.hop, t0 * grid.hop
    return t0 * grid.hop, (t1 - 1) * grid.hop + grid.nperseg


def block_local_peaks(x: np.ndarray, x_start: int, a: int, b: int, n_frames: int,
                      grid: SpectrumGrid = SpectrumGrid(), box: int = 30, budget: int | None = None):
    """Local maxima among frames ``a .. b-1`` of a grid with ``n_frames`` frames.

    ``x`` holds the signal from absolute sample ``x_start`` and must cover
    ``frame_samples(*context_frames(a, b, n_frames, box))``.  Cells outside
    the grid count as zero.  With ``budget`` only the block's ``budget``
    strongest peaks are kept, a superset of its share of any global top
    ``budget``.  Returns ``(t_idx, f_idx, power)``.
    """
    before, after = box // 2, box - box // 2 - 1
    lo, hi = context_frames(a, b, n_frames, box)
    offset = lo * grid.hop - x_start
    spec = power_frames(x[offset:], 0, hi - lo, grid)
    fmax = sliding_max(spec, 1, before, after)
    pad_lo, pad_hi = before - (a - lo), after - (hi - b)
    fmax = np.pad(fmax, ((pad_lo, pad_hi), (0, 0)))
    tmax = sliding_max(fmax, 0, before, after)[before: before + (b - a)]
    core = spec[a - lo: a - lo + (b - a)]
    tt, ff = np.nonzero((core > 0) & (core == tmax))
    pp = core[tt, ff]
    tt = tt + a
    if budget is not None and tt.size > budget:
        keep = top_peaks(tt, ff, pp, budget)
        tt, ff, pp = tt[keep], ff[keep], pp[keep]
    return tt, ff, pp


def strongest_local_peaks(x: np.ndarray, grid: SpectrumGrid = SpectrumGrid(), box: int = 30,
                          efficiency: float = 0.8, block_frames: int = 256):
    """Spectra, 2-D local maxima and the peak budget in one bounded-memory pass.

    Frames are processed in blocks, each with ``box // 2`` frames of context
    before and ``box // 2 - 1`` after, so the result equals the whole-grid
    maximum filter.  Each block keeps only its own ``budget`` strongest
    peaks, a superset of its share of the global top ``budget``.

    Returns ``(n_frames, t_idx, f_idx, power, rank)`` of the kept peaks.
    """
    n_frames = grid.n_frames(x.size)
    empty = np.zeros(0, dtype=np.int64)
    if n_frames == 0:
        return 0, empty, empty, np.zeros(0), empty
    budget = peak_budget(n_frames, grid.n_bins, box, efficiency)
    ts, fs, ps = [], [], []
    for a in range(0, n_frames, block_frames):
        b = min(a + block_frames, n_frames)
        tt, ff, pp = block_local_peaks(x, 0, a, b, n_frames, grid, box, budget)
        ts.append(tt)
        fs.append(ff)
        ps.append(pp)
    t = np.concatenate(ts)
    f = np.concatenate(fs)
    p = np.concatenate(ps)
    keep = top_peaks(t, f, p, budget)
    rank = np.arange(1, keep.size + 1)
    return n_frames, t[keep], f[keep], p[keep], rank
