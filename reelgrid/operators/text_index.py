"""A word index over what creatives say and show, and a watch list of claims."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelgrid.functions.joins import bounded_broadcast

COUNTS = ("n_spoken", "n_translated", "n_frames")


def words(text: Column | str) -> Column:
    """The longest runs of Unicode letters, marks and numbers, in lower case."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{M}\p{N}]+"), F.lit(0)), F.lower)


def creative_of(path: str = "path") -> Column:
    """A path without its extension, which a creative's audio and video files share."""
    return F.regexp_replace(path, r"\.[^./]*$", "")


def index_text(transcripts: DataFrame, ocr_lines: DataFrame) -> DataFrame:
    """One row per (word, creative) with how often it is said, said in translation, and shown.

    ``transcripts`` is the result of ``transcribe_creatives``; music and failed
    speech count nothing.  On-screen words are counted once per frame.  Every
    source is counted per word before the three are brought together.
    """
    def spoken(column: str, name: str) -> DataFrame:
        said = transcripts.where("status = 'ok'").select(creative_of().alias("creative"), F.explode(words(column)).alias("word"))
        return said.groupBy("word", "creative").agg(F.count("*").alias(name))

    shown = (ocr_lines.select("path", "frame_index", F.explode(words("text")).alias("word"))
             .groupBy("word", "path").agg(F.count_distinct("frame_index").alias("n_frames"))
             .select("word", creative_of().alias("creative"), "n_frames"))
    counts = (spoken("transcription", "n_spoken")
              .unionByName(spoken("transcription_en", "n_translated"), allowMissingColumns=True)
              .unionByName(shown, allowMissingColumns=True))
    return counts.groupBy("word", "creative").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in COUNTS])


def _phrase_starts(rows: DataFrame, claims: list[str], keep: list[str]) -> DataFrame:
    """``claim`` and ``at``, the number of words before it, for every place where the words of a row hold a claim.

    Only words that begin a claim leave their row, each with the few that
    follow it; the claims are then found by a join, however many there are.
    """
    watched = rows.sparkSession.createDataFrame([(c,) for c in dict.fromkeys(claims)], "claim string").select("claim", words("claim").alias("phrase"))
    watched = watched.where(F.size("phrase") > 0)
    first = [r[0] for r in watched.select(F.col("phrase")[0]).distinct().collect()]  # the caller's own list, not data
    longest = watched.agg(F.max(F.size("phrase"))).first()[0] or 1
    starts = F.transform("words", lambda w, i: F.when(w.isin(first), F.struct(i.alias("at"), F.slice("words", i + 1, longest).alias("next"))))
    found = rows.select(*keep, F.explode(F.filter(starts, lambda s: s.isNotNull())).alias("start"))
    begins = (F.col("start.next")[0] == F.col("phrase")[0]) & (F.slice("start.next", 1, F.size("phrase")) == F.col("phrase"))
    return found.join(bounded_broadcast(watched), begins).select("claim", *keep, "start.at")


def find_claims(speech: DataFrame, ocr_lines: DataFrame, probes: DataFrame, claims: list[str]) -> DataFrame:
    """One row per (claim, creative) that says or shows it: how often, and the first second of each.

    ``speech`` is the result of ``recognised_speech``.  A claim occurs where its
    words follow each other, whatever stands between them, in speech also across
    segments.  On screen the frames that show it in one text are counted.
    """
    text = lambda n: F.array_join(F.slice(F.transform("segments", lambda s: s["text"]), 1, n), "")
    said = _phrase_starts(speech.select("path", "segments", words(text(F.size("segments"))).alias("words")), claims, ["path", "segments"])
    # A word begins in the last segment before which no more words begin than before the word itself.
    begun = F.filter("segments", lambda s, i: F.size(words(text(i))) <= F.col("at"))
    spoken = (said.select("claim", "path", F.element_at(begun, -1)["start_s"].alias("start_s"))
              .groupBy("claim", "path").agg(F.count("*").alias("n_spoken"), F.min("start_s").alias("first_spoken_s")))
    lines = ocr_lines.select("path", "frame_index", words("text").alias("words"))
    shown = (_phrase_starts(lines, claims, ["path", "frame_index"]).groupBy("claim", "path")
             .agg(F.count_distinct("frame_index").alias("n_frames"), F.min("frame_index").alias("first_frame")))
    rates = probes.where("fps > 0").groupBy("path").agg(F.max("fps").alias("fps"))
    shown = shown.join(rates, "path", "left").select("claim", "path", "n_frames", (F.col("first_frame") / F.col("fps")).alias("first_shown_s"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).alias(c)
    return (spoken.unionByName(shown, allowMissingColumns=True).groupBy("claim", creative_of().alias("creative"))
            .agg(total("n_spoken"), F.min("first_spoken_s").alias("first_spoken_s"), total("n_frames"), F.min("first_shown_s").alias("first_shown_s")))
