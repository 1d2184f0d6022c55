"""Speech jobs: fold recognition output into transcripts and summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelgrid.operators import speech as SP
from reelgrid.plans import manifest as PM
from reelgrid.plans import sql as Q
from reelgrid.sources import media as M
from reelgrid.sources.media_facts import stored_durations
from reelgrid.sources.tables import SPEECH_SEGMENTS, read_table


def segments_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SPEECH_SEGMENTS)


# The per-path fold every speech result is built from.
SEGMENT_FOLD_SQL = f"""
SELECT path,
  count(*) FILTER (WHERE task = 'transcribe') AS n_t,
  count(*) FILTER (WHERE task = 'transcribe' AND error IS NOT NULL) AS n_te,
  coalesce(bool_or(task = 'transcribe' AND seg_idx IS NOT NULL AND start_s = 0
                   AND end_s >= audio_s - 0.5), false) AS is_music,
  max(language) FILTER (WHERE task = 'transcribe') AS lang,
  coalesce(string_agg(coalesce(text, ''), '' ORDER BY seg_idx, coalesce(text, ''))
           FILTER (WHERE task = 'transcribe' AND seg_idx IS NOT NULL), '') AS t_raw,
  count(*) FILTER (WHERE task = 'translate') AS n_tr,
  count(*) FILTER (WHERE task = 'translate' AND error IS NOT NULL) AS n_tre,
  coalesce(string_agg(coalesce(text, ''), '' ORDER BY seg_idx, coalesce(text, ''))
           FILTER (WHERE task = 'translate' AND seg_idx IS NOT NULL), '') AS tr_raw,
  max(audio_s) AS audio_s
FROM (SELECT DISTINCT path, task, language, seg_idx, start_s, end_s, text, error, audio_s
      FROM speech_segments)
GROUP BY path
"""

TRANSCRIPTS_SQL = f"""
WITH g AS ({SEGMENT_FOLD_SQL}),
s AS (
  SELECT *, (n_t = 0 OR n_te > 0) AS failed FROM g
), r AS (
  SELECT path, audio_s, n_tr, n_tre, tr_raw,
    CASE WHEN failed THEN 'error' WHEN is_music THEN 'music' ELSE 'ok' END AS status,
    CASE WHEN failed THEN NULL ELSE coalesce(lang, 'en') END AS language,
    CASE WHEN failed THEN NULL WHEN is_music THEN '(MUSIC)' ELSE {Q.strip('t_raw')} END AS transcription
  FROM s
)
SELECT path, status, language, transcription,
  CASE WHEN status = 'error' THEN NULL
       WHEN status = 'ok' AND language <> 'en' THEN CASE WHEN n_tr > 0 AND n_tre = 0 THEN tr_raw END
       ELSE '' END AS transcription_en,
  audio_s
FROM r
"""

TRANSCRIBE_CREATIVES_SQL = f"""
SELECT path, status, language, transcription, transcription_en FROM ({TRANSCRIPTS_SQL})
"""


def transcribe_creatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status, language, transcript and English translation per audio file."""
    return SP.transcribe_creatives(segments_of(spark, data_dir)).drop("audio_s")


DETECT_MUSIC_SQL = f"""
SELECT path, is_music FROM ({SEGMENT_FOLD_SQL}) WHERE n_t > 0 AND n_te = 0
"""


def detect_music(spark: SparkSession, data_dir: str) -> DataFrame:
    """Music flag per successfully transcribed asset."""
    return SP.detect_music(segments_of(spark, data_dir))


ASSEMBLE_TRANSCRIPTS_SQL = f"""
SELECT path, CASE WHEN n_te > 0 THEN NULL WHEN is_music THEN '(MUSIC)' ELSE {Q.strip('t_raw')} END
       AS transcription
FROM ({SEGMENT_FOLD_SQL}) WHERE n_t > 0
"""


def assemble_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stripped transcript or music marker per transcribed asset."""
    return SP.assemble_transcripts(segments_of(spark, data_dir))


ASSEMBLE_TRANSLATIONS_SQL = f"""
SELECT path, CASE WHEN n_tre = 0 THEN tr_raw END AS transcription_en
FROM ({SEGMENT_FOLD_SQL}) WHERE n_tr > 0
"""


def assemble_translations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unstripped English translation per translated asset."""
    return SP.assemble_translations(segments_of(spark, data_dir))


TRANSLATION_GATE_SQL = f"""
SELECT path, language FROM ({TRANSCRIPTS_SQL})
WHERE status = 'ok' AND language <> 'en' AND transcription <> '(MUSIC)'
"""


def translation_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assets whose speech needs an English translation."""
    return SP.translation_gate(SP.transcribe_creatives(segments_of(spark, data_dir)))


def transcript_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """A speech status for every staged asset, defaults only where recognition succeeded."""
    return SP.transcript_defaults(stored_durations(spark, data_dir), SP.transcribe_creatives(segments_of(spark, data_dir)))


SPEECH_COVERAGE_SQL = """
WITH t AS (
  SELECT DISTINCT path, task, language, seg_idx, start_s, end_s, text, error, audio_s FROM speech_segments
), s AS (
  SELECT * FROM t WHERE task = 'transcribe' AND seg_idx IS NOT NULL AND error IS NULL
), a AS (
  SELECT path, CAST(count(DISTINCT seg_idx) AS INTEGER) AS n_segments, max(audio_s) AS audio_s
  FROM s GROUP BY path
), r AS (
  SELECT *, max(end_s) OVER (PARTITION BY path ORDER BY start_s, end_s
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
  FROM s WHERE end_s >= start_s
), i AS (
  SELECT *, sum(CASE WHEN reach IS NULL OR start_s > reach THEN 1 ELSE 0 END)
            OVER (PARTITION BY path ORDER BY start_s, end_s
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS island
  FROM r
), l AS (
  SELECT path, sum(len) AS speech_s
  FROM (SELECT path, island, max(end_s) - min(start_s) AS len FROM i GROUP BY path, island)
  GROUP BY path
)
SELECT a.path, a.n_segments, coalesce(l.speech_s, 0.0) AS speech_s, a.audio_s,
       CASE WHEN a.audio_s > 0 THEN coalesce(l.speech_s, 0.0) / a.audio_s END AS coverage
FROM a LEFT JOIN l USING (path)
"""


def speech_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds and share of each asset's audio covered by speech."""
    return SP.speech_coverage(segments_of(spark, data_dir))


SPEECH_LANGUAGE_MIX_SQL = f"""
SELECT language, status, count(*) AS n_assets, sum(audio_s) AS audio_s_total,
       count(*) FILTER (WHERE transcription_en IS NOT NULL AND transcription_en <> '') AS n_translated
FROM ({TRANSCRIPTS_SQL})
GROUP BY language, status
"""


def speech_language_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assets, audio seconds and translations per (language, status)."""
    return SP.speech_language_mix(SP.transcribe_creatives(segments_of(spark, data_dir)))


def speech_language_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recognised speech per market, media subtype and language, with music, failures and translations."""
    creatives = PM.creatives_of(spark, data_dir)
    assets = PM.assets_of(spark, data_dir)
    scanned = M.scan_media(creatives, PM.blobs_of(spark, data_dir))
    return SP.speech_language_by_market(assets, scanned, SP.transcribe_creatives(segments_of(spark, data_dir)))


SPEECH_LANGUAGE_BY_MARKET_SQL = f"""
WITH a AS ({PM.INGEST_MANIFEST_SQL}), s AS ({PM.SCAN_MEDIA_SQL}), t AS ({TRANSCRIBE_CREATIVES_SQL})
SELECT a.country, a.media_subtype, t.language, count(*) AS n_assets,
       count(*) FILTER (WHERE t.status = 'music') AS n_music,
       count(*) FILTER (WHERE t.status = 'error') AS n_failed,
       count(*) FILTER (WHERE coalesce(t.transcription_en, '') <> '') AS n_translated
FROM a JOIN s ON a.url = s.url AND s.found
JOIN t ON t.path = {Q.wav_path('s.path')}
GROUP BY a.country, a.media_subtype, t.language
"""
