"""Boundary rules of the manifest, speech, video and fingerprint operators.

Every table here is small and built by the test; URLs and texts are made up.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelgrid.functions import text as X
from reelgrid.operators import assets as A
from reelgrid.operators import fingerprint as FP
from reelgrid.operators import speech as SP
from reelgrid.operators import video as V

UTC = dt.timezone.utc
CREATIVE_SCHEMA = ("Url string, CountryISO2Code string, Provider string, MimeType string, "
                   "submitted_at timestamp")
SUBTYPES = [("deeplisten", "TV"), ("mediawatch", "TV"), ("edo", "AVOD")]


def test_url_stem_and_asset_id(spark):
    urls = ["https://h/a/p-US-42.mp4?v=2024-01-01", "https://h/a/a-b-US-42.mp4", "https://h/a/clip.mp4",
            "https://h/a/p-US-7.mp4?x=/y/z-Q-9.mp4#frag", "https://h/a/p-US-.mp4", ""]
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    got = {r.url: (r.stem, r.id) for r in df.select("url", X.url_stem("url").alias("stem"),
                                                   X.asset_id("url").alias("id")).collect()}
    assert got[urls[0]] == ("p-US-42", "42")
    assert got[urls[1]] == ("a-b-US-42", "US")
    assert got[urls[2]] == ("clip", None)
    assert got[urls[3]] == ("p-US-7", "7")
    assert got[urls[4]][1] is None
    assert got[""] == ("", None)


def test_media_type_strips_unicode_space_and_title_cases(spark):
    values = ["VIDEO/webm", " video/mp4 ", " audio/mpeg　", "image", "x-foo/bar", "", None]
    df = spark.createDataFrame([(v,) for v in values], "m string")
    got = [r.t for r in df.select(X.media_type("m").alias("t")).collect()]
    assert got == ["Video", "Video", "Audio", "Image", "X-Foo", "", None]


def test_subtype_ignores_case_but_not_spaces(spark):
    rows = [("https://h/a/p-US-1.mp4", "US", p, "video/mp4", dt.datetime(2026, 3, 1, tzinfo=UTC))
            for p in ("MediaWatch", "EDO", " edo ", "other", None)]
    creatives = spark.createDataFrame(rows, CREATIVE_SCHEMA)
    subtypes = spark.createDataFrame(SUBTYPES, "provider string, subtype string")
    got = {r.provider: r.media_subtype for r in A.media_subtypes(creatives, subtypes).collect()}
    assert got == {"MediaWatch": "TV", "EDO": "AVOD", " edo ": None, "other": None, None: None}


def test_ingest_keeps_latest_submission_and_counts_repeats(spark):
    t1, t2 = dt.datetime(2026, 3, 1, tzinfo=UTC), dt.datetime(2026, 4, 1, tzinfo=UTC)
    u = "https://h/a/mediawatch-us-1000000001.mp4?sig=x"
    rows = [(u, "us ", "MediaWatch", "video/mp4", t1), (u, "us ", "MediaWatch", "video/mp4", t1),
            (u, "CA", "edo", " Video/MP4", t2), (u, "BR", "edo", "video/mp4", t2),
            ("  ", "US", "edo", "video/mp4", t1), (None, "US", "edo", "video/mp4", t1)]
    creatives = spark.createDataFrame(rows, CREATIVE_SCHEMA)
    subtypes = spark.createDataFrame(SUBTYPES, "provider string, subtype string")
    (row,) = A.ingest_manifest(creatives, subtypes).collect()
    assert (row.country, row.provider, row.mime_type, row.media_type, row.media_subtype) == \
        ("BR", "edo", "video/mp4", "Video", "AVOD")
    assert row.n_submissions == 4 and row.asset_id == "1000000001"
    assert (row.first_submitted_at, row.submitted_at) == (t1.replace(tzinfo=None), t2.replace(tzinfo=None))
    quarantined = A.quarantine_rows(creatives).select("reason").collect()
    assert sorted(r.reason for r in quarantined) == ["blank_url", "null_url"]


def segments(spark, rows):
    schema = ("path string, task string, language string, seg_idx int, start_s double, end_s double, "
              "text string, error string, audio_s double")
    return spark.createDataFrame(rows, schema)


def test_transcript_is_joined_stripped_and_music_marked(spark):
    rows = [("a.wav", "transcribe", "fr", 0, 0.0, 2.0, " Hello", None, 30.0),
            ("a.wav", "transcribe", "fr", 1, 2.0, 4.0, " world ", None, 30.0),
            ("a.wav", "transcribe", "fr", 1, 2.0, 4.0, " world ", None, 30.0),
            ("a.wav", "translate", "fr", 0, 0.0, 2.0, " Hello", None, 30.0),
            ("a.wav", "translate", "fr", 1, 2.0, 4.0, " world ", None, 30.0),
            ("m.wav", "transcribe", "en", 0, 0.0, 29.5, " la la", None, 30.0),
            ("n.wav", "transcribe", "en", 0, 0.0, 29.4, " la la", None, 30.0),
            ("o.wav", "transcribe", "en", 0, 0.1, 30.0, " la la", None, 30.0),
            ("k.wav", "transcribe", "de", None, None, None, None, None, 3.0),
            ("e.wav", "transcribe", None, None, None, None, None, "model failed", None),
            ("t.wav", "translate", "de", 0, 0.0, 1.0, "x", None, 3.0)]
    df = SP.transcribe_creatives(segments(spark, rows))
    got = {r.path: (r.status, r.language, r.transcription, r.transcription_en) for r in df.collect()}
    assert got["a.wav"] == ("ok", "fr", "Hello world", " Hello world ")
    assert got["m.wav"] == ("music", "en", "(MUSIC)", "")
    assert got["n.wav"][0] == "ok" and got["o.wav"][0] == "ok"
    assert got["k.wav"] == ("ok", "de", "", None)
    assert got["e.wav"] == ("error", None, None, None)
    assert got["t.wav"] == ("error", None, None, None)
    gate = {r.path for r in SP.translation_gate(df).collect()}
    assert gate == {"a.wav", "k.wav"}


def test_speech_coverage_counts_overlaps_once(spark):
    rows = [("a.wav", "transcribe", "en", 0, 0.0, 2.0, "x", None, 10.0),
            ("a.wav", "transcribe", "en", 1, 1.0, 3.0, "y", None, 10.0),
            ("a.wav", "transcribe", "en", 2, 5.0, 6.0, "z", None, 10.0)]
    (row,) = SP.speech_coverage(segments(spark, rows)).collect()
    assert (row.n_segments, row.speech_s, row.coverage) == (3, 4.0, 0.4)


def probes(spark, rows):
    schema = ("path string, fps double, frame_count int, width int, height int, audio_codec string, "
              "container_s double, error string")
    return spark.createDataFrame(rows, schema)


FRAME_CASES = [(25.0, 750, 12, 63, 744), (29.97, 899, 15, 60, 885), (25.0, 125, 2, 63, 124),
               (15.0, 75, 2, 38, 74), (4.0, 20, 1, 20, 19), (30.0, 285, 15, 19, 270), (30.0, 284, 3, 95, 282)]


def test_frame_plans(spark):
    rows = [(f"v{i}.mp4", fps, n, 640, 360, "opus", None, None) for i, (fps, n, *_rest) in enumerate(FRAME_CASES)]
    rows += [("bad.mp4", None, None, None, None, None, None, "moov atom not found"),
             ("empty.mp4", 50.0, 0, 640, 360, "aac", 0.0, None)]
    plan = V.plan_frames(probes(spark, rows), block_frames=16)
    got = {}
    for r in plan.groupBy("path", "step", "n_planned").agg(F.count(F.lit(1)).alias("n"),
                                                           F.max("frame_index").alias("last")).collect():
        got[r.path] = (r.step, r.n_planned, r.n, r.last)
    for i, (_, _, step, count, last) in enumerate(FRAME_CASES):
        assert got[f"v{i}.mp4"] == (step, count, count, last)
    assert "bad.mp4" not in got and "empty.mp4" not in got


def ocr(spark, rows):
    schema = ("path string, frame_index int, line_idx int, box array<array<double>>, text string, "
              "confidence double, error string")
    return spark.createDataFrame(rows, schema)


def test_collect_ocr_is_null_without_text_and_keeps_order(spark):
    rows = [("a", 12, 1, None, "second", 0.9, None), ("a", 12, 0, None, "first", 0.9, None),
            ("a", 0, 0, None, "zero", 0.9, None), ("a", 0, 0, None, "zero", 0.9, None),
            ("a", 6, None, None, None, None, "boom"), ("a", 3, 0, None, "", 0.9, None),
            ("b", 0, None, None, None, None, None), ("b", 2, None, None, None, None, "boom")]
    got = {r.path: (r.ocr_texts, r.n_frames) for r in V.collect_ocr(ocr(spark, rows)).collect()}
    texts, n = got["a"]
    assert n == 2 and [(t.frame_index, t.lines) for t in texts] == [(0, ["zero"]), (12, ["first", "second"])]
    assert got["b"] == (None, 0)


def test_ocr_gaps_match_an_expanded_plan(spark):
    probe_rows = [("v.mp4", 25.0, 750, 640, 360, "opus", None, None)]
    line_rows = [("v.mp4", 0, 0, None, "a", 0.9, None), ("v.mp4", 12, None, None, None, None, "boom"),
                 ("v.mp4", 13, 0, None, "b", 0.9, None), ("w.mp4", 5, 0, None, "c", 0.9, None)]
    got = {r.path: tuple(r)[1:] for r in V.ocr_gaps(probes(spark, probe_rows), ocr(spark, line_rows)).collect()}
    assert got["v.mp4"] == (63, 3, 61, 1, 1)
    assert got["w.mp4"] == (0, 1, 0, 1, 0)


def test_target_zone_pairs(spark):
    peaks = spark.createDataFrame(
        [(1, 0, 500, 1.0), (1, 0, 600, 1.0), (1, 1, 900, 1.0), (1, 1, 901, 1.0), (1, 10, 100, 1.0),
         (1, 11, 500, 1.0)], "key long, t_idx int, f_idx int, power double")
    names = {(0, 500): "a", (0, 600): "b", (1, 900): "c", (1, 901): "d", (10, 100): "e", (11, 500): "g"}
    pairs = {names[(r.t1, r.f1)] + names[(r.t2, r.f2)] for r in FP.pair_peaks(peaks).collect()}
    assert pairs == {"ac", "ae", "bc", "bd", "cg", "eg"}


def test_landmark_hash_and_time_shift_invariance(spark):
    pairs = spark.createDataFrame([(1, 0, 200, 4, 300), (1, 50, 200, 54, 300)],
                                  "key long, t1 int, f1 int, t2 int, f2 int").withColumn(
        "anchor_rank", F.lit(1)).withColumn("target_rank", F.lit(2))
    rows = FP.landmark_hashes(pairs).orderBy("t1").collect()
    assert [r.hash for r in rows] == [26219204, 26219204]
    assert rows[0].offset_s == 4410 / 44100


def test_window_peaks_equal_fused_numpy_peaks(spark):
    import numpy as np

    from reelgrid.functions import signal as S

    rng = np.random.default_rng(2)
    grid = rng.random((45, 70)) ** 4
    grid[10] = 0.0
    rows = [(7, t, [float(v) for v in grid[t]]) for t in range(grid.shape[0]) if t != 20]
    dense = grid.copy()
    dense[20] = 0.0
    spectra = spark.createDataFrame(rows, "key long, t_idx int, power array<double>")
    got = {(r.t_idx, r.f_idx) for r in FP.local_peaks(spectra).collect()}
    mx = S.sliding_max(S.sliding_max(dense, 1, 15, 14), 0, 15, 14)
    want = {(int(t), int(f)) for t, f in zip(*np.nonzero((dense > 0) & (dense == mx)))}
    assert got == want


def test_duration_gate_boundary(spark):
    durations = spark.createDataFrame([("a", True, 300.0), ("b", True, 300.01), ("c", False, 0.0)],
                                      "path string, has_audio boolean, audio_s double")
    from reelgrid.operators.audio import duration_gate

    got = {r.path: r.eligible for r in duration_gate(durations).collect()}
    assert got == {"a": True, "b": False}


def test_resolve_duration_falls_back_to_video(spark):
    p = probes(spark, [("x.mp4", 25.0, 375, 10, 10, "opus", None, None),
                       ("y.mp4", 25.0, 375, 10, 10, "opus", None, None)])
    durations = spark.createDataFrame([("x.mp4", 0.0), ("y.mp4", 14.8)], "path string, audio_s double")
    got = {r.path: r.duration_s for r in V.resolve_duration(p, durations).collect()}
    assert got == {"x.mp4": 15.0, "y.mp4": 14.8}


def test_schema_types_of_transcripts(spark):
    df = SP.transcribe_creatives(segments(spark, [("a.wav", "transcribe", "en", 0, 0.0, 1.0, "x", None, 3.0)]))
    assert df.schema["status"].dataType == T.StringType()
