"""Delivered video files against plain computations over the same files, and over films made up for the tests."""

from __future__ import annotations

import itertools
import os
import random
import struct
import zlib
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelgrid.functions import quicktime as Q
from reelgrid.functions import signal as S
from reelgrid.functions import soundtracks as M
from reelgrid.operators import audio as AU
from reelgrid.operators import deliveries as D
from reelgrid.plans import deliveries as P
from reelgrid.session import work_root
from reelgrid.sources.soundtrack_store import SoundtrackStore


@pytest.fixture(scope="module")
def films(data_root) -> str:
    return os.path.join(data_root, "sf0.1")


@pytest.fixture(scope="module")
def bodies(spark, films):
    return {r["path"]: bytes(r["content"]) for r in P.files_of(spark, films).select("path", "content").collect()}


def png(picture: np.ndarray, row_filter: int) -> bytes:
    rows = picture.astype(np.uint8).copy()
    if row_filter == 1:
        rows[:, 1:] -= picture[:, :-1]
    elif row_filter == 2:
        rows[1:] -= picture[:-1]
    packed = zlib.compress(b"".join(bytes([row_filter]) + r.tobytes() for r in rows))
    chunk = lambda kind, data: struct.pack(">I", len(data)) + kind + data + struct.pack(">I", zlib.crc32(kind + data))
    head = struct.pack(">IIBBBBB", picture.shape[1], picture.shape[0], 8, 2, 0, 0, 0)
    return Q.PNG_START + chunk(b"IHDR", head) + chunk(b"IDAT", packed) + chunk(b"IEND", b"")


@pytest.mark.parametrize("row_filter", [0, 1, 2])
def test_png_pictures(row_filter):
    picture = np.random.default_rng(row_filter).integers(0, 256, (11, 7, 3), dtype=np.uint8)
    assert (Q.decode_png(png(picture, row_filter)) == picture).all()
    with pytest.raises(ValueError):
        Q.decode_png(b"GIF89a" + bytes(50))


def test_probes_feed_the_frame_plan(spark, films, bodies):
    probes = P.probe_video_files(spark, films).collect()
    assert {r.path for r in probes} == bodies.keys()
    for r in probes:
        readable = r.error is None
        assert readable == (b"moov" in bodies[r.path])
        assert all((r[c] is not None) == readable for c in ("fps", "frame_count", "width", "height", "audio_codec", "container_s"))
        if readable:
            read = Q.frame_reader()(bodies[r.path])
            assert read(0).shape == read(r.frame_count - 1).shape == (r.height, r.width, 3)
            assert abs(r.frame_count / r.fps - r.container_s) < 0.2 and r.audio_codec in ("", "aac", "sowt", "twos", "raw")
            with pytest.raises(IndexError):
                read(r.frame_count)


def test_cut_off_files_cost_only_their_own_row(spark, bodies):
    body = next(b for b in bodies.values() if b[20:].find(b"moov") in (4, 67))  # the index comes first
    cuts = [(f"{n}", body[:n]) for n in range(0, 3000, 61)] + [("null", None), ("page", b"<html>not found</html>")]
    probes = D.probe_files(spark.createDataFrame(cuts, "path string, content binary")).collect()
    assert len(probes) == len(cuts) and sum(r.error is None for r in probes) > 1
    assert AU.extract_audio_tracks(spark.createDataFrame(cuts, "path string, content binary"), Q.decode_sound).count() == len(cuts)


def test_soundtracks_take_the_conditioning_chain(spark, films, bodies):
    for r in P.export_soundtracks(spark, films).collect():
        assert r.wav_path == r.path.replace(".mov", ".wav")
        try:
            header, samples = Q.decode_sound(bodies[r.path])
        except S.NoAudio:
            assert r.error and (r.n_frames, r.n_samples, r.source_rate, r.channels, r.wav) == (0, 0, None, None, None)
            continue
        chain = AU.run_chain(AU.Audio(header.sample_rate, header.channels, header.sample_bits, samples), "band")
        _, got = S.decode_wav(bytes(r.wav))
        assert (r.error, r.source_rate, r.channels, r.n_frames) == (None, header.sample_rate, header.channels, header.n_frames)
        assert r.n_samples == len(got) == -(-r.n_frames * 44100 // r.source_rate) and (got == chain.samples).all()


def test_exported_soundtracks_leave_no_second_copy_of_the_sound(spark, films, tmp_path):
    tables = lambda: {f.name for f in Path(work_root(spark)).iterdir() if f.is_dir()}
    before = tables()
    P.export_soundtracks(spark, films, str(tmp_path / "tracks"))
    assert tables() == before and [f.name for f in tmp_path.iterdir()] == ["tracks"]


def test_a_callers_decoder(spark, tmp_path):
    """A format made up for the test: two bytes of sample rate, then signed 8-bit samples."""
    def decode(body):
        if not body or len(body) < 3:
            raise S.NoAudio("too short")
        samples = np.frombuffer(body, np.int8, offset=2).astype(np.int16) * 256
        return S.WavHeader(int.from_bytes(body[:2], "big"), 1, 8, 2, len(samples)), samples

    rows = [("a.snd", bytearray((8000).to_bytes(2, "big") + bytes(range(100)) * 80)), ("b.snd", bytearray(b"x"))]
    spark.createDataFrame(rows, "path string, content binary").write.parquet(str(tmp_path / "video_files.parquet"))
    got = {r.path: r for r in P.export_soundtracks(spark, str(tmp_path), decoder=decode).collect()}
    assert (got["a.snd"].n_frames, got["a.snd"].n_samples, got["b.snd"].error) == (8000, 44100, "too short")
    tracks = AU.extract_audio_tracks(spark.createDataFrame(rows, "path string, content binary"), decode).collect()
    assert {r.path: r.n_frames for r in tracks} == {"a.snd": 8000, "b.snd": 0}


def near_hash(value: int, bits: int) -> int:
    for b in random.sample(range(64), bits):
        value ^= 1 << b
    return value


def shared(frames, bits=4):
    """Pairs of files and how many frames of each match the other, one by one."""
    result = {}
    for a, b in itertools.combinations(sorted(frames), 2):
        meets = [[(x ^ y).bit_count() <= bits for y in frames[b]] for x in frames[a]]
        if any(map(any, meets)):
            result[a, b] = sum(map(any, meets)), sum(map(any, zip(*meets)))
    return result


def hash_table(spark, tmp_path, frames):
    signed = lambda h: h - (1 << 64) if h >> 63 else h
    rows = [(path, signed(h)) for path, hashes in frames.items() for h in hashes]
    table = spark.createDataFrame(rows, "path string, hash long").groupBy("path", "hash").agg(F.count("*").alias("n"))
    table.write.parquet(str(tmp_path / "hashes"))
    return spark.read.parquet(str(tmp_path / "hashes"))


def test_shared_footage_equals_brute_force(spark, tmp_path):
    random.seed(2)
    base, card = [random.getrandbits(64) for _ in range(12)], random.getrandbits(64)
    frames = {f"f{i:02}": [near_hash(random.choice(base), random.randint(0, 5)) for _ in range(random.randint(1, 6))] for i in range(40)}
    for path in list(frames)[::3]:  # one picture in a third of all files
        frames[path] += [card, card]
    got = {(r.path_a, r.path_b): (r.n_a, r.n_b) for r in D.shared_footage(hash_table(spark, tmp_path, frames)).collect()}
    assert got == shared(frames)


def test_a_chain_of_versions_is_one_group(spark, tmp_path):
    random.seed(3)
    scenes = [random.getrandbits(64) for _ in range(41)]
    frames = {f"c{i:02}": scenes[i:i + 2] for i in range(40)} | {"copy": scenes[:2], "other": [random.getrandbits(64)] * 3}
    paths = spark.createDataFrame([(p,) for p in [*frames, "unreadable"]], "path string")
    got = {r.path: (r.n_hashed, r.ad_id, r.n_versions) for r in D.ad_versions(paths, hash_table(spark, tmp_path, frames)).collect()}
    assert got == {p: (2, "c00", 41) for p in frames if p != "other"} | {"other": (3, "other", 1), "unreadable": (0, "unreadable", 1)}


def test_picture_hashes(bodies):
    picture = np.random.default_rng(1).integers(0, 200, (50, 37, 3), dtype=np.uint8)
    assert D.picture_hash(picture) == D.picture_hash(picture + np.uint8(55))
    assert D.picture_hash(np.full((40, 40, 3), 9, np.uint8)) is None and D.picture_hash(picture[:7]) is None
    rows, columns = ([i * n // 8 for i in range(9)] for n in (50, 37))
    means = np.array([[picture[a:b, c:d].sum(axis=2).mean() for c, d in zip(columns, columns[1:])] for a, b in zip(rows, rows[1:])])
    want = sum(1 << int(i) for i in np.flatnonzero(means.ravel() > means.mean()))
    assert D.picture_hash(picture) % (1 << 64) == want


def test_footage_of_delivered_files(spark, films, bodies):
    frames = {}
    for r in P.frame_hashes(spark, films).collect():
        frames.setdefault(r.path, []).extend([r.hash % (1 << 64)] * r.n)
    assert len(frames) > 20
    assert {(r.path_a, r.path_b): (r.n_a, r.n_b) for r in P.match_footage(spark, films).collect()} == shared(frames)
    groups = P.group_ad_versions(spark, films).collect()
    assert {r.path for r in groups} == bodies.keys() and max(r.n_versions for r in groups) > 1


def test_soundtrack_matches_equal_brute_force_correlation(spark, films, bodies):
    signals = {}
    for path, body in bodies.items():
        try:
            header, samples = Q.decode_sound(body)
        except S.NoAudio:
            continue
        signals[path] = M.comparable(samples, header.channels, header.sample_rate)
    want = {}
    for a, b in itertools.combinations(sorted(signals), 2):
        score, shift = M.correlation(signals[a][0], signals[b][0])
        want[a, b] = score, shift + signals[b][1] - signals[a][1]
    got = {(r.path_a, r.path_b): (r.n_common, r.offset_s) for r in P.match_soundtracks(spark, films).collect()}
    same = {pair for pair, (score, _) in want.items() if score >= 0.9}
    assert same and len(same & got.keys()) >= 0.8 * len(same)
    assert all(want[pair][0] >= 0.5 and n >= 1 and abs(want[pair][1] - offset) < 0.3 for pair, (n, offset) in got.items())


def test_shots_equal_a_frame_by_frame_comparison(spark, films, bodies, monkeypatch):
    want = {}
    for path, body in bodies.items():
        try:
            probe, read = Q.probe(body), Q.frame_reader()(body)
        except ValueError:
            continue
        last, cuts = None, []
        for i in range(probe["frame_count"]):
            light = read(i).sum(axis=2).astype(float)
            rows, columns = (np.arange(9) * n // 8 for n in light.shape)
            means = np.array([[light[a:b, c:d].mean() for c, d in zip(columns, columns[1:])] for a, b in zip(rows, rows[1:])])
            if last is None or np.abs(means - last).mean() > 30:
                cuts.append(i)
            last = means
        ends = [*cuts[1:], probe["frame_count"]]
        for shot, (a, b) in enumerate(zip(cuts, ends)):
            want[path, shot] = a, b - 1, round(a / probe["fps"], 6), round(b / probe["fps"], 6)
    assert max(shot for _, shot in want) > 0
    for block in (4096, 7):
        monkeypatch.setattr(D, "FRAMES_PER_BLOCK", block)
        got = P.list_shots(spark, films).collect()
        assert {(r.path, r.shot): (r.first_frame, r.last_frame, round(r.start_s, 6), round(r.end_s, 6)) for r in got} == want


def test_shots_pass_over_frames_that_cannot_be_decoded(spark, tmp_path):
    light = [("a", i, [float(v)] * 64) for i, v in ((2, 0), (3, 30), (5, 61), (9, 61))]  # frames 0, 1, 4 and 6 to 8 are missing
    spark.createDataFrame(light, "path string, frame_index int, light array<double>").write.parquet(str(tmp_path / "light"))
    probes = spark.createDataFrame([("a", 2.0, 12), ("b", 2.0, 3)], "path string, fps double, frame_count int")
    assert sorted(map(tuple, D.shots(spark.read.parquet(str(tmp_path / "light")), probes).collect())) == [("a", 0, 2, 3, 1.0, 2.5), ("a", 1, 5, 9, 2.5, 6.0)]


def test_different_tunes_are_seldom_candidates(spark):
    """Made-up tunes of the same 12 notes, the first and last of which are one tune at two levels."""
    def tune(seed):
        notes = 220 * 2 ** (np.random.default_rng(seed).integers(0, 12, 24) / 12)
        return 9000 * np.sin(2 * np.pi * np.cumsum(notes.repeat(M.RATE // 4)) / M.RATE)

    tunes = [tune(seed) for seed in range(150)]
    files = [(f"{i:03d}", bytearray(S.encode_wav(x.astype(np.int16), M.RATE))) for i, x in enumerate([*tunes, tunes[0] / 3])]
    marks = D.landmark_rows(D.soundtrack_signals(spark.createDataFrame(files, "path string, content binary"), S.decode_wav))
    pairs = {(r.path_a, r.path_b) for r in D.common_landmarks(marks, marks).where("path_a < path_b").collect()}
    assert ("000", "150") in pairs and len(pairs) < len(files)


def test_later_deliveries_are_recognised(spark, films, bodies, tmp_path):
    store = str(tmp_path / "store")
    got = {r.path: r for r in P.recognize_deliveries(spark, films, store).collect()}
    assert got.keys() == bodies.keys()
    late = {r.path for r in P.files_of(spark, films).where("modificationTime >= '2026-05-01T00:00:00Z'").select("path").collect()}
    signals = {}
    for path, body in bodies.items():
        assert got[path].batch == 1 + (path in late)
        try:
            header, samples = Q.decode_sound(body)
        except S.NoAudio:
            samples = np.zeros(0)
        assert (got[path].status == "no_sound") == (not samples.any())
        if samples.any():
            signals[path] = M.comparable(samples, header.channels, header.sample_rate)

    def compare(a, b):
        score, shift = M.correlation(signals[a][0], signals[b][0])
        return score, shift + signals[b][1] - signals[a][1]

    due = [b for b in late & signals.keys() if any(compare(a, b)[0] >= 0.9 for a in signals.keys() - late)]
    assert due and sum(got[b].status == "known" for b in due) >= 0.8 * len(due)
    for path, r in got.items():
        assert (r.status == "known") == (r.known_path is not None) == (r.offset_s is not None)
        if r.status == "known":
            score, offset = compare(r.known_path, path)
            assert path in late and r.known_path not in late and score >= 0.5 and abs(offset - r.offset_s) < 0.3
    again = SoundtrackStore(spark, store, buckets=8)  # opened anew; the second batch is sent again
    n = again.landmarks().count()
    again.add(P.files_of(spark, films).where(F.col("path").isin(*late)), 2)
    assert n and again.landmarks().count() == n
    assert {r.path: r for r in again.recognize(2).collect()} == {p: got[p] for p in late}


def test_stored_landmarks_are_not_shuffled(spark, tmp_path):
    store = SoundtrackStore(spark, str(tmp_path / "store"), buckets=8, table="landmarks_for_plan")
    tone = lambda hz: (8000 * np.sin(np.arange(24000) * 2 * np.pi * hz / 8000 * (1 + np.arange(24000) / 24000))).astype(np.int16)
    film = lambda hz: bytearray(S.encode_wav(tone(hz), 8000))
    for batch, hz in ((1, 300), (2, 500)):
        store.add(spark.createDataFrame([(f"{batch}", film(hz))], "path string, content binary"), batch, S.decode_wav)
    limit = "spark.sql.autoBroadcastJoinThreshold"
    spark.conf.set(limit, "-1")
    try:
        plan = store.candidates(2)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset(limit)
    join = plan[plan.index("SortMergeJoin"):]
    assert "Exchange" not in join and join.count("Bucketed: true") == 2
