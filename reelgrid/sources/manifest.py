"""The creative manifest: a table of ad URLs with market, provider and MIME type.

The manifest is always read under a fixed schema, so unknown fields are
ignored and a missing field reads as null rather than failing or being
inferred from the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The four manifest fields as submitted.
MANIFEST_FIELDS = ["Url", "CountryISO2Code", "Provider", "MimeType"]

MANIFEST_SCHEMA = T.StructType([T.StructField(name, T.StringType(), True)
                                for name in MANIFEST_FIELDS])

# The manifest as an ingestion job receives it, with its submission time.
SUBMISSION_SCHEMA = T.StructType(MANIFEST_SCHEMA.fields + [
    T.StructField("submitted_at", T.TimestampType(), True)])

# Output names of the four fields.
FIELD_NAMES = {"Url": "url", "CountryISO2Code": "country_iso2_code",
               "Provider": "provider", "MimeType": "mime_type"}


def read_manifest(spark: SparkSession, path: str, fmt: str = "parquet",
                  with_submission_time: bool = False) -> DataFrame:
    """Read manifest records from Parquet or JSON lines under the fixed schema."""
    schema = SUBMISSION_SCHEMA if with_submission_time else MANIFEST_SCHEMA
    return spark.read.schema(schema).format(fmt).load(path)


def parse_manifest_json(records: DataFrame, column: str = "value") -> DataFrame:
    """Parse a column of JSON manifest records (one object per value)."""
    parsed = F.from_json(F.col(column), MANIFEST_SCHEMA)
    return records.select(parsed.alias("r")).select("r.*")


def manifest_fields(creatives: DataFrame) -> DataFrame:
    """The four manifest fields under their output names, values untouched."""
    return creatives.select([F.col(src).alias(dst) for src, dst in FIELD_NAMES.items()])
