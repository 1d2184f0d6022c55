"""Speech operators: fold raw recognition output into per-asset transcripts.

Input rows are speech-recognition segments as the recogniser emits them:
``path, task ('transcribe' | 'translate'), language, seg_idx, start_s,
end_s, text, error, audio_s``.  A row with null ``seg_idx`` and no error is
a marker meaning "no segment found"; it keeps the asset and its language
alive through grouping.  Retries may repeat rows exactly; those count once.

Everything is one grouped aggregate per path.  A path's segment list is
bounded by its audio, which the duration gate caps at 300 s, so the
ordered set of segments per path stays small whatever the table size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelgrid.functions.text import ustrip

MUSIC_MARKER = "(MUSIC)"
DEFAULT_LANGUAGE = "en"
MUSIC_TAIL_S = 0.5

TRANSCRIBE = "transcribe"
TRANSLATE = "translate"


def distinct_segments(segments: DataFrame) -> DataFrame:
    """Drop exact repeats (retried blocks) so each row counts once."""
    return segments.select("path", "task", "language", "seg_idx", "start_s", "end_s",
                           "text", "error", "audio_s").distinct()


def _is(task: str) -> Column:
    return F.col("task") == task


def _ordered_segments(task: str) -> Column:
    """The segments of ``task`` in ``seg_idx`` order.

    The segments are collected as a set of whole rows, so a row repeated by
    a retry counts once while distinct segments with equal text are kept.
    """
    return F.array_sort(F.collect_set(F.when(
        _is(task) & F.col("seg_idx").isNotNull(),
        F.struct(F.col("seg_idx"), F.coalesce(F.col("text"), F.lit("")).alias("text"), F.col("text").alias("raw"),
                 "start_s", "end_s", "language", "error", "audio_s"))))


def _ordered_text(task: str) -> Column:
    """Segment texts of ``task`` joined in ``seg_idx`` order with no separator."""
    return F.array_join(F.transform(_ordered_segments(task), lambda s: s["text"]), "")


def _music_segment() -> Column:
    return (_is(TRANSCRIBE) & F.col("seg_idx").isNotNull() & (F.col("start_s") == 0)
            & (F.col("end_s") >= F.col("audio_s") - MUSIC_TAIL_S))


def fold_segments(segments: DataFrame) -> DataFrame:
    """One row per path with everything the speech results are built from.

    One grouped aggregate with no prior ``distinct``: counts are only
    tested against zero and texts are collected as sets of whole rows, so
    exact repeats from retries change nothing.
    """
    return segments.groupBy("path").agg(
        F.count(F.when(_is(TRANSCRIBE), 1)).alias("n_transcribe"),
        F.count(F.when(_is(TRANSCRIBE) & F.col("error").isNotNull(), 1)).alias("n_transcribe_errors"),
        F.coalesce(F.bool_or(_music_segment()), F.lit(False)).alias("is_music"),
        F.max(F.when(_is(TRANSCRIBE), F.col("language"))).alias("detected_language"),
        _ordered_text(TRANSCRIBE).alias("transcript_raw"),
        F.count(F.when(_is(TRANSLATE), 1)).alias("n_translate"),
        F.count(F.when(_is(TRANSLATE) & F.col("error").isNotNull(), 1)).alias("n_translate_errors"),
        _ordered_text(TRANSLATE).alias("translation_raw"),
        F.max("audio_s").alias("audio_s"))


def recognised_speech(segments: DataFrame) -> DataFrame:
    """``path`` and its ordered ``segments`` where transcription succeeded and heard more than music."""
    rows = segments.where(_is(TRANSCRIBE)).groupBy("path").agg(
        F.count("error").alias("n_errors"), F.coalesce(F.bool_or(_music_segment()), F.lit(False)).alias("is_music"),
        _ordered_segments(TRANSCRIBE).alias("segments"))
    return rows.where("n_errors = 0 AND NOT is_music").select("path", "segments")


def transcribe_creatives(segments: DataFrame) -> DataFrame:
    """Language, transcript and English translation per audio file.

    ``status`` is ``error`` when transcription failed or never ran,
    ``music`` when one segment spans the clip, else ``ok``.  Failed assets
    keep null text; defaults (``en``, ``''``) fill only successful ones.
    """
    f = fold_segments(segments)
    failed = (F.col("n_transcribe") == 0) | (F.col("n_transcribe_errors") > 0)
    status = (F.when(failed, F.lit("error"))
              .when(F.col("is_music"), F.lit("music")).otherwise(F.lit("ok")))
    language = F.when(~failed, F.coalesce(F.col("detected_language"), F.lit(DEFAULT_LANGUAGE)))
    transcription = (F.when(failed, F.lit(None).cast("string"))
                     .when(F.col("is_music"), F.lit(MUSIC_MARKER))
                     .otherwise(ustrip("transcript_raw")))
    needs_translation = (status == "ok") & (language != DEFAULT_LANGUAGE)
    translation_ok = (F.col("n_translate") > 0) & (F.col("n_translate_errors") == 0)
    transcription_en = (F.when(failed, F.lit(None).cast("string"))
                        .when(needs_translation,
                              F.when(translation_ok, F.col("translation_raw")))
                        .otherwise(F.lit("")))
    return f.select("path", status.alias("status"), language.alias("language"),
                    transcription.alias("transcription"), transcription_en.alias("transcription_en"),
                    "audio_s")


def detect_music(segments: DataFrame) -> DataFrame:
    """Music flag for assets whose transcription ran without error."""
    f = fold_segments(segments)
    ok = (F.col("n_transcribe") > 0) & (F.col("n_transcribe_errors") == 0)
    return f.filter(ok).select("path", "is_music")


def assemble_transcripts(segments: DataFrame) -> DataFrame:
    """Stripped transcript, or the music marker, per path with transcribe rows."""
    f = fold_segments(segments).filter(F.col("n_transcribe") > 0)
    text = (F.when(F.col("n_transcribe_errors") > 0, F.lit(None).cast("string"))
            .when(F.col("is_music"), F.lit(MUSIC_MARKER)).otherwise(ustrip("transcript_raw")))
    return f.select("path", text.alias("transcription"))


def assemble_translations(segments: DataFrame) -> DataFrame:
    """Unstripped English translation per path with translate rows."""
    f = fold_segments(segments).filter(F.col("n_translate") > 0)
    text = F.when(F.col("n_translate_errors") == 0, F.col("translation_raw"))
    return f.select("path", text.alias("transcription_en"))


def translation_gate(transcripts: DataFrame) -> DataFrame:
    """Assets whose successful, non-music transcript is not in English."""
    return (transcripts.filter((F.col("status") == "ok") & (F.col("language") != DEFAULT_LANGUAGE)
                               & (F.col("transcription") != MUSIC_MARKER))
            .select("path", "language"))


def transcript_defaults(durations: DataFrame, transcripts: DataFrame, max_seconds: float = 300.0,
                        exclude_pattern: str = "/reup/") -> DataFrame:
    """A speech status for every staged asset.

    ``durations`` has ``path, has_audio, audio_s`` per staged file; the
    asset's speech results live under its ``.wav`` path.  Status is
    ``no_audio``, ``too_long`` (over ``max_seconds``), or the transcript
    status (``error`` when recognition left no rows).  Text fields are
    filled only for ``ok`` and ``music``.
    """
    from reelgrid.operators.audio import wav_path_of

    staged = durations.filter(~F.col("path").contains(exclude_pattern))
    keyed = staged.select("path", "has_audio", "audio_s", wav_path_of("path").alias("_speech_path"))
    t = transcripts.select(F.col("path").alias("_speech_path"), F.col("status").alias("_t_status"),
                           "language", "transcription", "transcription_en")
    joined = keyed.join(t, "_speech_path", "left")
    status = (F.when(~F.col("has_audio"), F.lit("no_audio"))
              .when(F.col("audio_s") > max_seconds, F.lit("too_long"))
              .otherwise(F.coalesce(F.col("_t_status"), F.lit("error"))))
    keep = status.isin("ok", "music")
    return joined.select(
        "path", status.alias("status"),
        F.when(keep, F.col("language")).alias("language"),
        F.when(keep, F.col("transcription")).alias("transcription"),
        F.when(keep, F.coalesce("transcription_en", F.lit(""))).alias("transcription_en"))


def speech_coverage(segments: DataFrame) -> DataFrame:
    """Share of each asset's audio covered by recognised speech.

    The union of segment intervals is found by gaps-and-islands: a
    segment starts a new island when it begins after every earlier
    segment has ended.  Windows are per path and bounded by its duration.
    """
    rows = distinct_segments(segments)
    segs = rows.filter(_is(TRANSCRIBE) & F.col("seg_idx").isNotNull() & F.col("error").isNull())
    audio = segs.groupBy("path").agg(F.count_distinct("seg_idx").cast("int").alias("n_segments"),
                                     F.max("audio_s").alias("audio_s"))
    spans = segs.filter(F.col("end_s") >= F.col("start_s"))
    order = Window.partitionBy("path").orderBy("start_s", "end_s")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reach = F.max("end_s").over(before)
    islands = (spans.withColumn("_new", (reach.isNull() | (F.col("start_s") > reach)).cast("int"))
               .withColumn("_island", F.sum("_new").over(upto)))
    lengths = (islands.groupBy("path", "_island")
               .agg((F.max("end_s") - F.min("start_s")).alias("_len"))
               .groupBy("path").agg(F.sum("_len").alias("speech_s")))
    joined = audio.join(lengths, "path", "left")
    speech_s = F.coalesce(F.col("speech_s"), F.lit(0.0))
    coverage = F.when(F.col("audio_s") > 0, speech_s / F.col("audio_s"))
    return joined.select("path", "n_segments", speech_s.alias("speech_s"), "audio_s",
                         coverage.alias("coverage"))


def speech_language_mix(transcripts: DataFrame) -> DataFrame:
    """Assets, audio seconds and translations per (language, status)."""
    translated = F.col("transcription_en").isNotNull() & (F.col("transcription_en") != "")
    return transcripts.groupBy("language", "status").agg(
        F.count(F.lit(1)).alias("n_assets"),
        F.sum("audio_s").alias("audio_s_total"),
        F.count(F.when(translated, 1)).alias("n_translated"))


def speech_language_by_market(assets: DataFrame, scanned: DataFrame, transcripts: DataFrame) -> DataFrame:
    """Speech results per market, media subtype and detected language.

    ``assets`` are cleaned manifest assets (``url, country,
    media_subtype``), ``scanned`` ties URLs to staged files (``url,
    found, path``) and ``transcripts`` is ``transcribe_creatives``, keyed by
    the ``.wav`` path of a staged file.  Counts assets with a recognition
    result, and of those the music beds, failures and English translations.
    """
    from reelgrid.operators.audio import wav_path_of

    staged = assets.select("url", "country", "media_subtype").join(
        scanned.filter(F.col("found")).select("url", "path"), "url")
    speech = transcripts.select(F.col("path").alias("_speech_path"), "status", "language", "transcription_en")
    joined = staged.join(speech, wav_path_of("path") == F.col("_speech_path"))
    return joined.groupBy("country", "media_subtype", "language").agg(
        F.count(F.lit(1)).alias("n_assets"),
        F.count(F.when(F.col("status") == "music", 1)).alias("n_music"),
        F.count(F.when(F.col("status") == "error", 1)).alias("n_failed"),
        F.count(F.when(F.coalesce(F.col("transcription_en"), F.lit("")) != "", 1)).alias("n_translated"))
