"""Manifest and staged-media jobs over a data folder.

Each job takes ``(spark, data_dir)``, reads the tables it needs from
``<data_dir>/<table>.parquet`` and returns a DataFrame.  Where a result can
be stated in SQL, the statement sits beside the job as a constant, for
DuckDB over the same tables registered as views under their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgrid.operators import assets as A
from reelgrid.operators import media as MO
from reelgrid.plans import sql as Q
from reelgrid.session import work_path
from reelgrid.sources import manifest as MS
from reelgrid.sources import media as M
from reelgrid.sources.asset_store import AssetStore
from reelgrid.sources.batch_log import BatchLog
from reelgrid.sources.media_facts import MediaFacts, media_results
from reelgrid.sources.tables import (CREATIVES, MEDIA_BLOBS, PROVIDER_SUBTYPES, read_table,
                                     save_table, table_path, write_large_rows)

# Catalog tables that hold the latest run.
ASSETS_TABLE = "creative_assets"
QUARANTINE_TABLE = "creative_quarantine"


def creatives_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest with its submission time, under the fixed schema."""
    return MS.read_manifest(spark, table_path(data_dir, CREATIVES), with_submission_time=True)


def subtypes_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PROVIDER_SUBTYPES)


def blobs_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, MEDIA_BLOBS)


# ------------------------------------------------------------------ reads

def read_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every manifest record's four fields, exactly as given."""
    return MS.manifest_fields(MS.read_manifest(spark, table_path(data_dir, CREATIVES)))


READ_MANIFEST_SQL = """
SELECT Url AS url, CountryISO2Code AS country_iso2_code, Provider AS provider, MimeType AS mime_type
FROM creatives
"""


def project_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four fields and the tab-joined ``combo`` per manifest row."""
    return A.project_assets(creatives_of(spark, data_dir))


PROJECT_ASSETS_SQL = """
SELECT Url AS url, CountryISO2Code AS country_iso2_code, Provider AS provider, MimeType AS mime_type,
       CountryISO2Code || chr(9) || Provider || chr(9) || MimeType || chr(9) || Url AS combo
FROM creatives
"""


def count_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest rows and distinct URLs."""
    return A.count_assets(creatives_of(spark, data_dir))


COUNT_ASSETS_SQL = "SELECT count(*) AS n_rows, count(DISTINCT Url) AS n_urls FROM creatives"


def asset_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stem and creative id per distinct URL."""
    return A.asset_ids(creatives_of(spark, data_dir))


ASSET_IDS_SQL = f"""
SELECT url, {Q.url_stem('url')} AS stem, {Q.asset_id('url')} AS asset_id
FROM (SELECT DISTINCT Url AS url FROM creatives WHERE Url IS NOT NULL)
"""


def media_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Media type per distinct MIME type."""
    return A.media_types(creatives_of(spark, data_dir))


MEDIA_TYPES_SQL = f"""
SELECT mime_type, {Q.media_type('mime_type')} AS media_type
FROM (SELECT DISTINCT MimeType AS mime_type FROM creatives)
"""


def media_subtypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Media subtype per distinct provider value."""
    return A.media_subtypes(creatives_of(spark, data_dir), subtypes_of(spark, data_dir))


MEDIA_SUBTYPES_SQL = """
SELECT p.provider, s.subtype AS media_subtype
FROM (SELECT DISTINCT Provider AS provider FROM creatives) p
LEFT JOIN provider_subtypes s ON lower(p.provider) = s.provider
"""

# ------------------------------------------------------------ ingestion

INGEST_MANIFEST_SQL = f"""
WITH c AS (
  SELECT * FROM creatives WHERE Url IS NOT NULL AND {Q.strip('Url')} <> ''
), ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY Url ORDER BY submitted_at DESC, CountryISO2Code ASC NULLS LAST,
                            Provider ASC NULLS LAST, MimeType ASC NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY Url) AS n_submissions,
         min(submitted_at) OVER (PARTITION BY Url) AS first_submitted_at,
         max(submitted_at) OVER (PARTITION BY Url) AS last_submitted_at
  FROM c
), w AS (
  SELECT Url AS url,
         nullif(upper({Q.strip('CountryISO2Code')}), '') AS country,
         nullif(lower({Q.strip('Provider')}), '') AS provider,
         nullif({Q.strip('MimeType')}, '') AS mime_type,
         {Q.asset_id('Url')} AS asset_id,
         Provider AS raw_provider, n_submissions, first_submitted_at, last_submitted_at
  FROM ranked WHERE rn = 1
)
SELECT w.url, w.country, w.provider, w.mime_type, w.asset_id, {Q.media_type('w.mime_type')} AS media_type,
       s.subtype AS media_subtype, w.n_submissions, w.first_submitted_at,
       w.last_submitted_at AS submitted_at
FROM w LEFT JOIN provider_subtypes s ON lower(w.raw_provider) = s.provider
"""


def ingest_manifest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate the manifest and keep one cleaned asset row per URL.

    Rows with a null or blank URL go to the catalog table
    ``creative_quarantine`` with their reason, the assets to
    ``creative_assets``; each run replaces both.
    """
    out = out_dir or work_path(spark, "ingest")
    creatives = creatives_of(spark, data_dir)
    save_table(A.quarantine_rows(creatives), QUARANTINE_TABLE, f"{out}/quarantine")
    return save_table(A.ingest_manifest(creatives, subtypes_of(spark, data_dir)), ASSETS_TABLE, f"{out}/assets")


def assets_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned assets, computed lazily (no table written)."""
    return A.ingest_manifest(creatives_of(spark, data_dir), subtypes_of(spark, data_dir))


VALIDATE_MANIFEST_SQL = f"""
WITH t AS (
  SELECT c.Url AS url,
         [CASE WHEN c.Url IS NULL OR {Q.strip('c.Url')} = '' THEN 'null_url' END,
          CASE WHEN NOT coalesce(starts_with(c.Url, 'https://'), false) THEN 'bad_scheme' END,
          CASE WHEN NOT coalesce(regexp_matches({Q.asset_id('c.Url')}, '^[0-9]{{10}}$'), false)
               THEN 'no_asset_id' END,
          CASE WHEN NOT coalesce(regexp_matches(upper({Q.strip('c.CountryISO2Code')}), '^[A-Z]{{2}}$'), false)
               THEN 'bad_country' END,
          CASE WHEN s.subtype IS NULL THEN 'unknown_provider' END,
          CASE WHEN NOT coalesce(contains(c.MimeType, '/'), false) THEN 'bad_mime' END] AS reasons
  FROM creatives c LEFT JOIN provider_subtypes s ON lower(c.Provider) = s.provider
)
SELECT url, reason, count(*) AS n_rows
FROM (SELECT url, unnest(reasons) AS reason FROM t)
WHERE reason IS NOT NULL
GROUP BY url, reason
"""


def validate_manifest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Manifest rows that break an asset rule, written to a quarantine table."""
    out = out_dir or work_path(spark, "quarantine")
    failing = A.validate_manifest(creatives_of(spark, data_dir), subtypes_of(spark, data_dir))
    failing.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def resubmitted_creatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """URLs submitted more than once and how many metadata versions they had."""
    return A.resubmitted_creatives(creatives_of(spark, data_dir))


RESUBMITTED_CREATIVES_SQL = """
SELECT Url AS url, count(*) AS n_rows,
       count(DISTINCT row(CountryISO2Code, Provider, MimeType)) AS n_versions,
       min(submitted_at) AS first_at, max(submitted_at) AS last_at
FROM creatives WHERE Url IS NOT NULL
GROUP BY Url HAVING count(*) >= 2
"""


def daily_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submissions, new URLs and repeat submissions per UTC day."""
    return A.daily_submissions(creatives_of(spark, data_dir))


DAILY_SUBMISSIONS_SQL = f"""
WITH d AS (
  SELECT {Q.utc_day('submitted_at')} AS day, count(*) AS n_rows, count(Url) AS n_with_url
  FROM creatives GROUP BY 1
), f AS (
  SELECT {Q.utc_day('first_at')} AS day, count(*) AS n_new
  FROM (SELECT Url, min(submitted_at) AS first_at FROM creatives WHERE Url IS NOT NULL GROUP BY Url)
  GROUP BY 1
)
SELECT d.day, d.n_rows, coalesce(f.n_new, 0) AS n_new, d.n_with_url - coalesce(f.n_new, 0) AS n_repeat
FROM d LEFT JOIN f USING (day)
"""

# ------------------------------------------------------------ staged media

SCAN_MEDIA_SQL = f"""
WITH u AS (
  SELECT DISTINCT Url AS url FROM creatives WHERE Url IS NOT NULL AND {Q.strip('Url')} <> ''
), n AS (SELECT url, {Q.url_name('url')} AS name FROM u)
SELECT n.url, n.name, b.path, b.path IS NOT NULL AS found, b.length
FROM n LEFT JOIN media_blobs b ON b.path = '{M.STAGING_ROOT}' || n.name
"""


def scan_media(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct URL tied to its staged file, with whether it was found."""
    return M.scan_media(creatives_of(spark, data_dir), blobs_of(spark, data_dir))


def fetch_media(spark: SparkSession, data_dir: str, schemes: tuple[str, ...] = ("https",),
                timeout_s: float = 10.0) -> DataFrame:
    """Download each distinct creative URL once into a table and return it.

    URLs that cannot be had are kept with ``found = false`` and a reason.
    Large bodies are stored as files of their own and reported by location.
    """
    out = work_path(spark, "media")
    fetcher = M.UrlFetcher(schemes, timeout_s, folder=f"{out}-files")
    urls = creatives_of(spark, data_dir).select(F.col("Url").alias("url"))
    write_large_rows(M.fetch_urls(urls, fetcher), out)
    return spark.read.parquet(out)


ROUTE_MISSING_SQL = f"""
WITH a AS ({INGEST_MANIFEST_SQL}), s AS ({SCAN_MEDIA_SQL})
SELECT a.url, a.country, a.provider, a.media_type, a.media_subtype, a.asset_id,
       'creative not found!' AS error
FROM a JOIN s ON a.url = s.url WHERE NOT s.found
"""


def route_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assets with no staged file, sent to the not-found branch."""
    creatives = creatives_of(spark, data_dir)
    assets = A.ingest_manifest(creatives, subtypes_of(spark, data_dir))
    return A.route_missing(assets, M.scan_media(creatives, blobs_of(spark, data_dir)))


PROVIDER_MARKET_SUMMARY_SQL = f"""
WITH a AS ({INGEST_MANIFEST_SQL}), s AS ({SCAN_MEDIA_SQL})
SELECT a.media_subtype, a.country, count(*) AS n_assets,
       count(*) FILTER (WHERE s.found) AS n_found,
       count(*) FILTER (WHERE a.media_type = 'Video') AS n_video
FROM a LEFT JOIN s ON a.url = s.url
GROUP BY a.media_subtype, a.country
"""


def provider_market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assets, found assets and videos per (media subtype, market)."""
    creatives = creatives_of(spark, data_dir)
    assets = A.ingest_manifest(creatives, subtypes_of(spark, data_dir))
    return A.provider_market_summary(assets, M.scan_media(creatives, blobs_of(spark, data_dir)))


def content_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """BLAKE2b-512 digest of every staged body."""
    return MO.content_hashes(blobs_of(spark, data_dir))


def duplicate_creatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of byte-identical non-empty staged files."""
    return MO.duplicate_creatives(blobs_of(spark, data_dir))


# ------------------------------------------------------------ result tables

def write_results(spark: SparkSession, data_dir: str, table: str = ASSETS_TABLE,
                  location: str | None = None) -> DataFrame:
    """Store the assets as a catalog table in overwrite mode, twice.

    The second run adds ``run_no = 2``; overwrite replaces both the rows
    and the schema, so the table holds exactly the second run.
    """
    location = location or work_path(spark, table)
    assets = assets_of(spark, data_dir)
    assets.write.mode("overwrite").option("path", location).saveAsTable(table)
    assets.withColumn("run_no", F.lit(2)).write.mode("overwrite").option("path", location).saveAsTable(table)
    return spark.table(table).select("url", "n_submissions", "run_no")


READ_RESULTS_SQL = f"""
WITH a AS ({INGEST_MANIFEST_SQL})
SELECT media_type, count(*) AS n_assets, sum(n_submissions) AS n_submissions
FROM a GROUP BY media_type
"""

# The stored-table scan, in Spark SQL; {table} is the stored table's name.
STORED_MEDIA_TYPE_COUNTS = """
SELECT media_type, count(url) AS n_assets, sum(n_submissions) AS n_submissions
FROM {table} GROUP BY media_type
"""


def read_results(spark: SparkSession, data_dir: str, table: str = ASSETS_TABLE) -> DataFrame:
    """Store the assets table, then scan it with SQL: assets per media type."""
    write_results(spark, data_dir, table)
    return spark.sql(STORED_MEDIA_TYPE_COUNTS.format(table=table))


def upsert_assets(spark: SparkSession, data_dir: str, store_dir: str | None = None,
                  split_at: str = "2026-05-01 00:00:00") -> DataFrame:
    """Merge the manifest into a URL-keyed store in two batches split by time."""
    store = AssetStore(spark, store_dir or work_path(spark, "asset-store"))
    creatives = creatives_of(spark, data_dir)
    cut = F.to_timestamp(F.lit(split_at + "Z"), "yyyy-MM-dd HH:mm:ssX")
    store.merge(creatives.filter(F.col("submitted_at") < cut))
    store.merge(creatives.filter(F.col("submitted_at") >= cut))
    return store.read()


UPSERT_ASSETS_SQL = f"""
SELECT Url AS url, CountryISO2Code AS country_iso2_code, Provider AS provider, MimeType AS mime_type,
       submitted_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY Url ORDER BY submitted_at DESC, CountryISO2Code ASC NULLS LAST,
                               Provider ASC NULLS LAST, MimeType ASC NULLS LAST) AS rn
  FROM creatives WHERE Url IS NOT NULL AND {Q.strip('Url')} <> ''
) WHERE rn = 1
"""


def manifest_log(spark: SparkSession, root: str) -> BatchLog:
    """The stored log of manifest rows, compacted by UTC month of submission."""
    return BatchLog(spark, root, MS.SUBMISSION_SCHEMA, F.substring(A.unix_day("submitted_at").cast("string"), 1, 7))


def compact_manifest_log(spark: SparkSession, data_dir: str, log_dir: str | None = None) -> DataFrame:
    """Log the manifest as one batch per UTC day, compact the log, and report what each month takes to read.

    A day is logged whole: once it is in the log, sending it again changes nothing.
    """
    log = manifest_log(spark, log_dir or work_path(spark, "manifest-log"))
    by_day = work_path(spark, "manifest-days")  # so that a batch reads its own day only
    creatives_of(spark, data_dir).withColumn("day", A.unix_day("submitted_at")).write.partitionBy("day").parquet(by_day)
    days = spark.read.parquet(by_day)
    for (number,) in days.select(F.unix_date("day").alias("n")).distinct().orderBy("n").collect():
        log.append(days.where(F.unix_date("day") == number), number)
    log.compact()
    return monthly_log_report(log.read())


def monthly_log_report(rows: DataFrame) -> DataFrame:
    """Rows, distinct URLs, days and data files of each UTC month in a log."""
    rows = rows.select("Url", A.unix_day("submitted_at").alias("day"), F.col("_metadata.file_path").alias("file"))
    return rows.groupBy(F.trunc("day", "month").alias("month")).agg(
        F.count("*").alias("n_rows"), F.count_distinct("Url").alias("n_urls"),
        F.count_distinct("day").alias("n_batches"), F.count_distinct("file").alias("n_files"))


COMPACT_MANIFEST_LOG_SQL = f"""
SELECT CAST(date_trunc('month', {Q.utc_day('submitted_at')}) AS DATE) AS month, count(*) AS n_rows, count(DISTINCT Url) AS n_urls,
       count(DISTINCT {Q.utc_day('submitted_at')}) AS n_batches, 1 AS n_files
FROM creatives GROUP BY 1
"""


# Catalog table with one row per creative, kept current by ``refresh_results``.
MEDIA_RESULTS_TABLE = "creative_media_results"


def refresh_results(spark: SparkSession, data_dir: str, facts_dir: str | None = None,
                    second_run: str = "2026-05-01T00:00:00Z") -> DataFrame:
    """Keep one stored result per creative current in two runs, the first over what had come before ``second_run``.

    Metadata always follows the latest submission; a file's body is read by
    the first run that has both the file and a creative that names it.
    """
    facts = MediaFacts(spark, facts_dir or work_path(spark, "media-facts"))
    creatives, blobs, before = creatives_of(spark, data_dir), blobs_of(spark, data_dir), F.lit(second_run).cast("timestamp")
    seen = [(creatives.where(F.col("submitted_at") < before), blobs.where(F.col("modificationTime") < before)), (creatives, blobs)]
    for run, (rows, files) in enumerate(seen, 1):
        facts.refresh(rows, files, run)
        assets = A.ingest_manifest(rows, subtypes_of(spark, data_dir))
        results = save_table(media_results(assets, M.scan_media(rows, files), facts.read()), MEDIA_RESULTS_TABLE)
    return results
