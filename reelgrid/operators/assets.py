"""Manifest operators: identity, validation and submission history of creatives.

Inputs are manifest DataFrames with the raw fields ``Url``,
``CountryISO2Code``, ``Provider``, ``MimeType`` and, where needed,
``submitted_at``.  Every operator is a plain aggregate, join or projection,
so Catalyst prunes columns and pushes filters into the scan, and grouping by
URL uses partial (map-side) aggregation: a URL submitted millions of times
is folded per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelgrid.functions.joins import bounded_broadcast
from reelgrid.functions.text import (asset_id, empty_to_null, is_blank,
                                     media_type, url_stem, ustrip)
from reelgrid.sources.manifest import manifest_fields

NOT_FOUND_ERROR = "creative not found!"


def unix_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def latest_version_key(ts: str = "submitted_at") -> Column:
    """Order key whose minimum is the winning submission of a URL.

    The latest submission wins; among equal times the row whose
    (CountryISO2Code, Provider, MimeType) sorts first, nulls last.  The
    order is total, so merging by it is associative and idempotent.
    """
    fields = []
    for name in ("CountryISO2Code", "Provider", "MimeType"):
        fields += [F.col(name).isNull().alias(f"{name}_null"), F.col(name)]
    return F.struct((-F.unix_micros(F.col(ts))).alias("neg_ts"), *fields, F.col(ts))


def project_assets(creatives: DataFrame) -> DataFrame:
    """Carry the four manifest fields through, with the tab-joined ``combo``.

    ``combo`` is null when any field is null (string ``concat`` semantics).
    """
    fields = manifest_fields(creatives)
    tab = F.lit("\t")
    return fields.withColumn("combo", F.concat(
        F.col("country_iso2_code"), tab, F.col("provider"), tab,
        F.col("mime_type"), tab, F.col("url")))


def count_assets(creatives: DataFrame) -> DataFrame:
    """Manifest row count and number of distinct non-null URLs."""
    return creatives.agg(F.count(F.lit(1)).alias("n_rows"),
                         F.count_distinct("Url").alias("n_urls"))


def asset_ids(creatives: DataFrame) -> DataFrame:
    """Stem and creative id of each distinct URL."""
    urls = creatives.select(F.col("Url").alias("url")).filter(F.col("url").isNotNull()).distinct()
    return urls.select("url", url_stem("url").alias("stem"), asset_id("url").alias("asset_id"))


def media_types(creatives: DataFrame) -> DataFrame:
    """Media type of each distinct declared MIME type (null is one value)."""
    mimes = creatives.select(F.col("MimeType").alias("mime_type")).distinct()
    return mimes.select("mime_type", media_type("mime_type").alias("media_type"))


def subtype_lookup(provider_subtypes: DataFrame) -> DataFrame:
    """The provider to subtype mapping, broadcast after a size check."""
    return bounded_broadcast(provider_subtypes.select(
        F.col("provider").alias("_lookup_provider"), F.col("subtype").alias("media_subtype")))


def with_media_subtype(df: DataFrame, provider_col: str, provider_subtypes: DataFrame) -> DataFrame:
    """Attach ``media_subtype``: the subtype of the provider lower-cased, unstripped."""
    lookup = subtype_lookup(provider_subtypes)
    joined = df.join(lookup, F.lower(F.col(provider_col)) == F.col("_lookup_provider"), "left")
    return joined.drop("_lookup_provider")


def media_subtypes(creatives: DataFrame, provider_subtypes: DataFrame) -> DataFrame:
    """Media subtype of each distinct provider value (null is one value)."""
    providers = creatives.select(F.col("Provider").alias("provider")).distinct()
    return with_media_subtype(providers, "provider", provider_subtypes).select("provider", "media_subtype")


def ingest_manifest(creatives: DataFrame, provider_subtypes: DataFrame) -> DataFrame:
    """One cleaned asset row per distinct non-blank URL.

    The fields come from the URL's winning submission (see
    ``latest_version_key``); submission counts and first and last times are
    kept.  Rows with a null or blank URL are left out; ``quarantine_rows``
    lists them.
    """
    rows = creatives.filter(~is_blank("Url"))
    per_url = rows.groupBy("Url").agg(
        F.min(latest_version_key()).alias("w"),
        F.count(F.lit(1)).alias("n_submissions"),
        F.min("submitted_at").alias("first_submitted_at"),
        F.max("submitted_at").alias("submitted_at"))
    cleaned = per_url.select(
        F.col("Url").alias("url"),
        empty_to_null(F.upper(ustrip("w.CountryISO2Code"))).alias("country"),
        empty_to_null(F.lower(ustrip("w.Provider"))).alias("provider"),
        empty_to_null(ustrip("w.MimeType")).alias("mime_type"),
        asset_id("Url").alias("asset_id"),
        F.col("w.Provider").alias("_raw_provider"),
        "n_submissions", "first_submitted_at", "submitted_at")
    cleaned = cleaned.withColumn("media_type", media_type("mime_type"))
    typed = with_media_subtype(cleaned, "_raw_provider", provider_subtypes)
    return typed.select("url", "country", "provider", "mime_type", "asset_id", "media_type",
                        "media_subtype", "n_submissions", "first_submitted_at", "submitted_at")


def quarantine_rows(creatives: DataFrame) -> DataFrame:
    """Manifest rows that cannot become assets, each with its reason."""
    bad = creatives.filter(is_blank("Url"))
    return bad.withColumn("reason", F.when(F.col("Url").isNull(), F.lit("null_url"))
                          .otherwise(F.lit("blank_url")))


def validate_manifest(creatives: DataFrame, provider_subtypes: DataFrame) -> DataFrame:
    """Manifest rows that break an asset rule, one row per (url, reason).

    Rules: ``null_url`` (null or blank), ``bad_scheme`` (not https),
    ``no_asset_id`` (no ten-digit id), ``bad_country`` (not two letters),
    ``unknown_provider`` (no subtype) and ``bad_mime`` (null or no ``/``).
    A null value fails every rule that reads it.
    """
    typed = with_media_subtype(creatives, "Provider", provider_subtypes)
    country = F.upper(ustrip("CountryISO2Code"))
    rules = [
        ("null_url", is_blank("Url")),
        ("bad_scheme", ~F.coalesce(F.col("Url").startswith("https://"), F.lit(False))),
        ("no_asset_id", ~F.coalesce(asset_id("Url").rlike("^[0-9]{10}$"), F.lit(False))),
        ("bad_country", ~F.coalesce(country.rlike("^[A-Z]{2}$"), F.lit(False))),
        ("unknown_provider", F.col("media_subtype").isNull()),
        ("bad_mime", ~F.coalesce(F.col("MimeType").contains("/"), F.lit(False))),
    ]
    reasons = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]),
                       lambda r: r.isNotNull())
    failing = typed.select(F.col("Url").alias("url"), F.explode(reasons).alias("reason"))
    return failing.groupBy("url", "reason").agg(F.count(F.lit(1)).alias("n_rows"))


def resubmitted_creatives(creatives: DataFrame) -> DataFrame:
    """URLs submitted more than once, with how many metadata versions they had.

    Two aggregation levels (URL and version, then URL) keep a hot URL's
    rows partially aggregated in every task.
    """
    rows = creatives.filter(F.col("Url").isNotNull())
    versions = rows.groupBy("Url", "CountryISO2Code", "Provider", "MimeType").agg(
        F.count(F.lit(1)).alias("n"), F.min("submitted_at").alias("first_at"),
        F.max("submitted_at").alias("last_at"))
    per_url = versions.groupBy(F.col("Url").alias("url")).agg(
        F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"),
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
    return per_url.filter(F.col("n_rows") >= 2)


def daily_submissions(creatives: DataFrame) -> DataFrame:
    """Submissions, first-time URLs and repeat submissions per UTC day."""
    rows = creatives.select("Url", unix_day("submitted_at").alias("day"))
    per_day = rows.groupBy("day").agg(F.count(F.lit(1)).alias("n_rows"),
                                      F.count("Url").alias("n_with_url"))
    first_seen = (creatives.filter(F.col("Url").isNotNull())
                  .groupBy("Url").agg(F.min("submitted_at").alias("first_at"))
                  .groupBy(unix_day("first_at").alias("day")).agg(F.count(F.lit(1)).alias("n_new")))
    joined = per_day.join(first_seen, "day", "left")
    n_new = F.coalesce(F.col("n_new"), F.lit(0)).cast("bigint")
    return joined.select("day", "n_rows", n_new.alias("n_new"),
                         (F.col("n_with_url") - n_new).alias("n_repeat"))


def provider_market_summary(assets: DataFrame, scanned: DataFrame) -> DataFrame:
    """Assets, found assets and video assets per (media subtype, market)."""
    found = scanned.select("url", "found")
    joined = assets.join(found, "url", "left")
    return joined.groupBy("media_subtype", "country").agg(
        F.count(F.lit(1)).alias("n_assets"),
        F.count(F.when(F.col("found"), 1)).alias("n_found"),
        F.count(F.when(F.col("media_type") == "Video", 1)).alias("n_video"))


def route_missing(assets: DataFrame, scanned: DataFrame) -> DataFrame:
    """Assets with no staged file, with their metadata and the fixed error text."""
    missing = scanned.filter(~F.col("found")).select("url")
    return (assets.join(missing, "url", "left_semi")
            .select("url", "country", "provider", "media_type", "media_subtype", "asset_id",
                    F.lit(NOT_FOUND_ERROR).alias("error")))
