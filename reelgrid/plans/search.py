"""Looking creatives up by what they say and show."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelgrid.operators import text_index
from reelgrid.operators.speech import recognised_speech, transcribe_creatives
from reelgrid.operators.text_index import index_text
from reelgrid.plans.speech import TRANSCRIBE_CREATIVES_SQL
from reelgrid.sources.tables import OCR_LINES, SPEECH_SEGMENTS, VIDEO_PROBES, read_table, save_table

# Catalog table that holds the latest index.
INDEX_TABLE = "creative_text_index"

_CREATIVE = r"regexp_replace(path, '\.[^./]*$', '')"
_WORDS = r"unnest(regexp_extract_all({}, '[\p{{L}}\p{{M}}\p{{N}}]+'))"

INDEX_CREATIVE_TEXT_SQL = f"""
WITH t AS (SELECT * FROM ({TRANSCRIBE_CREATIVES_SQL}) WHERE status = 'ok'),
w AS (
  SELECT {_CREATIVE} AS creative, lower({_WORDS.format('transcription')}) AS word, 1 AS said, 0 AS translated, 0 AS shown FROM t
  UNION ALL
  SELECT {_CREATIVE}, lower({_WORDS.format('transcription_en')}), 0, 1, 0 FROM t
  UNION ALL
  SELECT {_CREATIVE}, word, 0, 0, 1
  FROM (SELECT DISTINCT path, frame_index, lower({_WORDS.format('text')}) AS word FROM ocr_lines)
)
SELECT word, creative, CAST(sum(said) AS BIGINT) AS n_spoken, CAST(sum(translated) AS BIGINT) AS n_translated,
       CAST(sum(shown) AS BIGINT) AS n_frames
FROM w GROUP BY word, creative
"""


def index_creative_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The word index of all creatives, saved as the catalog table ``creative_text_index``."""
    transcripts = transcribe_creatives(read_table(spark, data_dir, SPEECH_SEGMENTS))
    return save_table(index_text(transcripts, read_table(spark, data_dir, OCR_LINES)), INDEX_TABLE)


# Advertising claims that are watched unless the caller names others.
CLAIMS = ("limited time", "free shipping", "best price", "save more", "terms apply", "envío gratis", "livraison gratuite", "限定")


def find_claims(spark: SparkSession, data_dir: str, claims: tuple[str, ...] = CLAIMS) -> DataFrame:
    """Every creative that says or shows one of ``claims``, how often and when first."""
    speech = recognised_speech(read_table(spark, data_dir, SPEECH_SEGMENTS))
    return text_index.find_claims(speech, read_table(spark, data_dir, OCR_LINES), read_table(spark, data_dir, VIDEO_PROBES), list(claims))


_LIST = r"regexp_extract_all({}, '[\p{{L}}\p{{M}}\p{{N}}]+')"
_PLACES = "list_filter(range(1, len({0}) + 1), lambda i: {0}[i:i + len(phrase) - 1] = phrase)"

FIND_CLAIMS_SQL = f"""
WITH c AS (SELECT claim, {_LIST.format('lower(claim)')} AS phrase FROM (SELECT unnest({list(CLAIMS)}) AS claim)),
t AS (SELECT path, {_LIST.format('lower(transcription)')} AS w FROM ({TRANSCRIBE_CREATIVES_SQL}) WHERE status = 'ok'),
said AS (SELECT claim, path, unnest({_PLACES.format('w')}) AS place FROM t, c),
s AS (SELECT DISTINCT path, seg_idx, text, start_s, end_s FROM speech_segments WHERE task = 'transcribe' AND seg_idx IS NOT NULL),
p AS (
  SELECT path, start_s, len({_LIST.format("coalesce(string_agg(text, '') OVER (before ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), '')")}) AS first,
         len({_LIST.format("coalesce(string_agg(text, '') OVER (before ROWS UNBOUNDED PRECEDING), '')")}) AS last
  FROM s WINDOW before AS (PARTITION BY path ORDER BY seg_idx, text, start_s, end_s)
),
shown AS (
  SELECT DISTINCT claim, path, frame_index FROM (SELECT path, frame_index, {_LIST.format('lower(text)')} AS w FROM ocr_lines), c
  WHERE len({_PLACES.format('w')}) > 0
),
both_kinds AS (
  SELECT claim, {_CREATIVE} AS creative, 1 AS spoken, p.start_s AS spoken_s, 0 AS frame, NULL AS shown_s
  FROM said LEFT JOIN p USING (path) WHERE place > p.first AND place <= p.last
  UNION ALL
  SELECT claim, {_CREATIVE}, 0, NULL, 1, frame_index / fps
  FROM shown LEFT JOIN (SELECT path, max(fps) AS fps FROM video_probes WHERE fps > 0 GROUP BY path) USING (path)
)
SELECT claim, creative, CAST(sum(spoken) AS BIGINT) AS n_spoken, min(spoken_s) AS first_spoken_s,
       CAST(sum(frame) AS BIGINT) AS n_frames, min(shown_s) AS first_shown_s
FROM both_kinds GROUP BY claim, creative
"""
