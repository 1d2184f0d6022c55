"""Advertising claims in speech and on screen, on texts made up for the test."""

from __future__ import annotations

from reelgrid.operators.speech import recognised_speech
from reelgrid.operators.text_index import find_claims


def test_claims_across_segments_and_frames(spark):
    said = [("a.wav", 0, 0.0, " Save"), ("a.wav", 1, 1.0, " more, sa"), ("a.wav", 2, 2.0, ""), ("a.wav", 3, 3.0, "ve... MORE! save"),
            ("a.wav", 3, 3.0, "ve... MORE! save"), ("b.wav", 0, 0.0, "save mores"), ("m.wav", 0, 0.0, "save more")]
    segments = spark.createDataFrame(
        [(p, "transcribe", "en", i, s, s + 1, t, None, 1.2 if p == "m.wav" else 9.0) for p, i, s, t in said],
        "path string, task string, language string, seg_idx int, start_s double, end_s double, text string, error string, audio_s double")
    lines = spark.createDataFrame([("a.mp4", 30, "now: save-more"), ("a.mp4", 30, "save more"), ("a.mp4", 12, "SAVE MORE save more"),
                                   ("a.mp4", 1, "save"), ("a.mp4", 1, "more"), ("c.mp4", 5, "save more"), ("c.mp4", 6, None)],
                                  "path string, frame_index int, text string")
    probes = spark.createDataFrame([("a.mp4", 24.0), ("c.mp4", 0.0)], "path string, fps double")
    got = sorted(tuple(r) for r in find_claims(recognised_speech(segments), lines, probes, ["save more", "Save more", "", "free"]).collect())
    # The second occurrence begins in the word that two segments share, so at second 1.
    assert got == sorted((c, *rest) for c in ("save more", "Save more") for rest in [("a", 2, 0.0, 2, 0.5), ("c", 0, None, 1, None)])
