"""Staged-media jobs against brute-force computations over the same files."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from reelgrid.functions import signal as S
from reelgrid.plans import audio as PA
from reelgrid.plans import manifest as PM
from reelgrid.plans import speech as PS

from .conftest import duck


def bodies(folder: str) -> list[tuple[str, bytes, int]]:
    table = pq.read_table(f"{folder}/media_blobs.parquet", columns=["path", "content", "length"])
    return list(zip(table.column("path").to_pylist(), table.column("content").to_pylist(),
                    table.column("length").to_pylist()))


def blake(body: bytes) -> str:
    return hashlib.blake2b(body, digest_size=64).hexdigest()


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_content_hashes_equal_hashlib(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = {r.path: r.content_hash for r in PM.content_hashes(spark, data_dir).collect()}
    assert got == {path: blake(body) for path, body, _ in bodies(data_dir)}


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_duplicate_groups_equal_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    groups = defaultdict(list)
    lengths = {}
    for path, body, length in bodies(data_dir):
        if length > 0:
            groups[blake(body)].append(path)
            lengths[blake(body)] = length
    want = {h: (sorted(p), len(p), lengths[h]) for h, p in groups.items() if len(p) >= 2}
    got = {r.content_hash: (list(r.paths), r.n_paths, r.length)
           for r in PM.duplicate_creatives(spark, data_dir).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_fingerprint_creatives_facts(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = {r.path: r for r in PA.fingerprint_creatives(spark, data_dir).collect()}
    files = bodies(data_dir)
    assert set(got) == {path for path, _, _ in files}
    by_body = defaultdict(set)
    for path, body, _ in files:
        row = got[path]
        assert row.content_hash == blake(body)
        try:
            h, _ = S.decode_wav(body)
            seconds, resampled = h.n_frames / h.sample_rate, -(-h.n_frames * 44100 // h.sample_rate)
        except S.NoAudio:
            seconds, resampled = None, 0
        assert row.has_audio == (seconds is not None)
        assert row.audio_s == pytest.approx(seconds or 0.0)
        if resampled < 8820:
            assert row.n_landmarks == 0
        by_body[row.content_hash].add((row.has_audio, row.audio_s, row.n_landmarks))
    assert all(len(v) == 1 for v in by_body.values())
    assert any(r.n_landmarks > 0 for r in got.values())


def speech_path(path: str) -> str:
    return re.sub(r"\.[^./]*$", ".wav", path) if re.search(r"\.[^./]*$", path) else path + ".wav"


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_transcript_defaults_follow_audio_and_recognition(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    speech = {r[0]: r[1:] for r in duck(data_dir).sql(PS.TRANSCRIBE_CREATIVES_SQL).fetchall()}
    want = {}
    for path, body, _ in bodies(data_dir):
        if "/reup/" in path:
            continue
        try:
            h, _ = S.decode_wav(body)
            seconds = h.n_frames / h.sample_rate
        except S.NoAudio:
            seconds = None
        if seconds is None:
            want[path] = ("no_audio", None, None, None)
        elif seconds > 300:
            want[path] = ("too_long", None, None, None)
        elif speech_path(path) not in speech:
            want[path] = ("error", None, None, None)
        else:
            status, language, text, english = speech[speech_path(path)]
            if status in ("ok", "music"):
                want[path] = (status, language or "en", text, english if english is not None else "")
            else:
                want[path] = (status, None, None, None)
    got = {r.path: (r.status, r.language, r.transcription, r.transcription_en)
           for r in PS.transcript_defaults(spark, data_dir).collect()}
    assert got == want
    assert {s for s, *_ in want.values()} >= {"no_audio", "ok"}


def audio_seconds(folder: str) -> dict[str, float]:
    """Decoded audio duration per staged path; 0 without audio."""
    out = {}
    for path, body, _ in bodies(folder):
        try:
            h, _ = S.decode_wav(body)
            out[path] = h.n_frames / h.sample_rate
        except S.NoAudio:
            out[path] = 0.0
    return out


def stdlib_decode(body: bytes):
    """Decode with the standard library's ``wave`` module: (rate, channels, bits, int16 samples) or None."""
    import io
    import wave

    import numpy as np

    try:
        with wave.open(io.BytesIO(body)) as w:
            rate, channels, width = w.getframerate(), w.getnchannels(), w.getsampwidth()
            raw = w.readframes(w.getnframes())
    except (wave.Error, EOFError, ValueError):
        return None
    raw = raw[: len(raw) // (width * channels) * width * channels]
    if not raw:
        return None
    if width == 1:
        x = (np.frombuffer(raw, np.uint8).astype(np.int32) - 128) * 256
    elif width == 2:
        x = np.frombuffer(raw, "<i2").astype(np.int32)
    elif width == 3:
        b = np.frombuffer(raw, np.uint8).reshape(-1, 3).astype(np.int32)
        x = (b[:, 1] | (b[:, 2] << 8)).astype(np.uint16).view(np.int16).astype(np.int32)
    else:
        x = np.frombuffer(raw, "<i4").astype(np.int64) >> 16
    return rate, channels, width * 8, x.astype(np.int16)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_audio_jobs_agree_with_the_standard_library_decoder(spark, request, folder):
    import math

    import numpy as np

    data_dir = request.getfixturevalue(folder)
    decoded = {path: stdlib_decode(body) for path, body, _ in bodies(data_dir)}
    tracks = {r.path: r for r in PA.extract_audio_tracks(spark, data_dir).collect()}
    assert set(tracks) == set(decoded)
    for path, d in decoded.items():
        t = tracks[path]
        if d is None:
            assert (t.n_frames, list(t.samples), t.sample_rate) == (0, [], None) and t.error is not None
        else:
            assert (t.sample_rate, t.channels, t.sample_bits, t.error) == (d[0], d[1], d[2], None)
            assert t.n_frames == d[3].size // d[1] and np.array_equal(np.asarray(t.samples, np.int16), d[3])
    levels = {r.path: r for r in PA.audio_levels(spark, data_dir).collect()}
    gate = {r.path: r for r in PA.duration_gate(spark, data_dir).collect()}
    quality = {r.path: r for r in PA.audio_quality_report(spark, data_dir).collect()}
    with_audio = {p for p, d in decoded.items() if d is not None}
    assert set(levels) == set(gate) == set(quality) == with_audio
    for path in with_audio:
        rate, channels, _, x = decoded[path]
        seconds = x.size / channels / rate
        rms = math.sqrt(float(np.dot(x.astype(np.float64), x.astype(np.float64))) / x.size)
        dbfs = None if rms == 0 else 20 * math.log10(rms / 32768)
        peak = int(np.abs(x.astype(np.int32)).max())
        assert levels[path].audio_s == pytest.approx(seconds) and levels[path].peak == peak
        assert levels[path].dbfs == (None if dbfs is None else pytest.approx(dbfs))
        assert gate[path].eligible == (seconds <= 300)
        q = quality[path]
        assert (q.silent, q.too_short, q.n_clipped) == (peak == 0, seconds < 0.2,
                                                         int(np.sum((x == -32768) | (x == 32767))))
        assert q.quiet == (dbfs is not None and dbfs < -40)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_stage_percentiles_are_within_the_rank_tolerance(spark, request, folder):
    import numpy as np

    from reelgrid.plans import stages as PT

    data_dir = request.getfixturevalue(folder)
    rows = duck(data_dir).sql(
        "SELECT stage, epoch_us(ended_at) - epoch_us(started_at) FROM stage_runs "
        "WHERE status = 'ok' AND ended_at IS NOT NULL").fetchall()
    times = defaultdict(list)
    for stage, micros in rows:
        times[stage].append(micros / 1e6)
    got = {r.stage: r for r in PT.stage_latency_percentiles(spark, data_dir).collect()}
    assert set(got) == set(times)
    for stage, values in times.items():
        v = np.sort(np.array(values))
        n = v.size
        r = got[stage]
        assert r.n_tries == n and r.max_s == pytest.approx(v[-1])
        for q, est in ((0.5, r.p50_s), (0.9, r.p90_s), (0.99, r.p99_s)):
            lo, hi = np.searchsorted(v, est, "left"), np.searchsorted(v, est, "right")
            # Some rank of the estimate lies within 1 % of n from q * n.
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_exported_wav_bodies_decode_to_the_conditioned_samples(spark, sf001):
    import numpy as np

    conditioned = {r.path: (r.sample_rate, np.asarray(r.samples, np.int16))
                   for r in PA.condition_audio(spark, sf001).collect()}
    exported = PA.export_audio(spark, sf001).collect()
    assert {r.path for r in exported} == set(conditioned)
    for r in exported:
        rate, samples = conditioned[r.path]
        h, decoded = S.decode_wav(bytes(r.wav))
        assert (h.sample_rate, h.channels, h.sample_bits) == (rate, 1, 16)
        assert np.array_equal(decoded, samples) and r.n_bytes == 44 + 2 * samples.size
        assert r.wav_path == speech_path(r.path)


def bucket_of(seconds: float | None) -> str:
    if seconds is None:
        return "no audio"
    for lower, upper in ((0, 10), (10, 30), (30, 60)):
        if seconds < upper:
            return f"<{upper}s" if lower == 0 else f"{lower}-{upper}s"
    return "60-300s" if seconds <= 300 else ">300s"


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_stage_cost_by_duration_equals_brute_force(spark, request, folder):
    from reelgrid.plans import stages as PT

    data_dir = request.getfixturevalue(folder)
    buckets = {}
    for path, body, _ in bodies(data_dir):
        try:
            h, _ = S.decode_wav(body)
            buckets[path] = bucket_of(h.n_frames / h.sample_rate)
        except S.NoAudio:
            buckets[path] = bucket_of(None)
    tries = duck(data_dir).sql(
        "SELECT path, stage, (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 FROM stage_runs "
        "WHERE status = 'ok' AND ended_at IS NOT NULL").fetchall()
    want = defaultdict(lambda: [set(), 0, 0.0, 0.0])
    for path, stage, seconds in tries:
        w = want[(stage, buckets.get(path, "no file"))]
        w[0].add(path)
        w[1] += 1
        w[2] += seconds
        w[3] = max(w[3], seconds)
    got = {(r.stage, r.duration_bucket): r for r in PT.stage_cost_by_duration(spark, data_dir).collect()}
    assert set(got) == set(want)
    for key, (paths, n, busy, longest) in want.items():
        r = got[key]
        assert (r.n_files, r.n_tries) == (len(paths), n)
        assert r.busy_s == pytest.approx(busy) and r.max_s == pytest.approx(longest)
        assert r.mean_s == pytest.approx(busy / n)
