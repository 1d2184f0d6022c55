"""A URL-keyed asset table that manifest batches are merged into.

The table is a series of Parquet snapshots under one root plus a small
commit log (``<root>/_log``), one row per committed snapshot.  A merge
writes a new snapshot and then appends its log row, so a crash between the
two leaves the previous snapshot current.  Readers take the snapshot with
the highest committed version.  Everything goes through Spark, so the
root can be any shared file system the cluster uses.

Merging uses the manifest's winning-row rule (latest submission, then
the smallest metadata tuple), which is a total order: merges are
associative and idempotent, and a batch merged twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from reelgrid.functions.text import is_blank
from reelgrid.operators.assets import latest_version_key

LOG_SCHEMA = T.StructType([T.StructField("version", T.LongType()), T.StructField("snapshot", T.StringType()),
                           T.StructField("batch_id", T.LongType())])

STORE_COLUMNS = ["url", "country_iso2_code", "provider", "mime_type", "submitted_at"]


class AssetStore:
    """Versioned asset table keyed by ``url``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.root}/_log")
        except AnalysisException:
            return None

    def head(self) -> tuple[int, str | None, int | None]:
        """Current version, its snapshot path and the last batch id merged."""
        log = self._log()
        if log is None:
            return 0, None, None
        row = log.orderBy(F.col("version").desc()).limit(1).collect()
        if not row:
            return 0, None, None
        return row[0]["version"], row[0]["snapshot"], row[0]["batch_id"]

    def read(self) -> DataFrame:
        _, snapshot, _ = self.head()
        if snapshot is None:
            schema = T.StructType([T.StructField(c, T.TimestampType() if c == "submitted_at" else T.StringType())
                                   for c in STORE_COLUMNS])
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(snapshot)

    def merge(self, batch: DataFrame, batch_id: int | None = None) -> bool:
        """Merge manifest rows (raw field names); returns False when nothing changed."""
        version, snapshot, last_batch = self.head()
        if batch_id is not None and last_batch is not None and batch_id <= last_batch:
            return False
        incoming = batch.filter(~is_blank("Url")).select("Url", "CountryISO2Code", "Provider", "MimeType",
                                                          "submitted_at")
        if snapshot is not None:
            stored = self.spark.read.parquet(snapshot).select(
                F.col("url").alias("Url"), F.col("country_iso2_code").alias("CountryISO2Code"),
                F.col("provider").alias("Provider"), F.col("mime_type").alias("MimeType"), "submitted_at")
            union = stored.unionByName(incoming)
        else:
            stored = None
            union = incoming
        winners = union.groupBy("Url").agg(F.min(latest_version_key()).alias("w")).select(
            F.col("Url").alias("url"), F.col("w.CountryISO2Code").alias("country_iso2_code"),
            F.col("w.Provider").alias("provider"), F.col("w.MimeType").alias("mime_type"),
            F.col("w.submitted_at").alias("submitted_at"))
        if stored is not None:
            current = self.spark.read.parquet(snapshot)
            changed = winners.exceptAll(current).limit(1).count() > 0
            if not changed:
                return False
        new_version = version + 1
        target = f"{self.root}/v{new_version:06d}"
        winners.write.mode("overwrite").parquet(target)
        self.spark.createDataFrame([(new_version, target, batch_id)], LOG_SCHEMA).write.mode("append").parquet(
            f"{self.root}/_log")
        return True
