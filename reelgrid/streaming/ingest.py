"""Incremental manifest ingestion: each new creative URL is emitted once.

The manifest arrives as files in a folder, in any split and in an order
that is not time order.  A Structured Streaming query reads them under the
fixed schema and keeps, per URL, the earliest submission and the row count
as a streaming aggregation: the running values live in Spark's state store
and are restored from the checkpoint after a stop, so the work per
micro-batch is proportional to the batch, not to every URL ever seen.

In update mode each micro-batch yields only the URLs it touched, with their
current totals.  ``FirstSeenStore.commit`` appends them to a log under the
batch id, so a replayed batch changes nothing.  ``state()`` merges that log:
per URL, the row of its latest batch (current totals), one grouped aggregate.
``compact()`` keeps only these rows, while readers go on.

A second query over the same files drops repeated URLs with the state
store (``dropDuplicates``) and appends each URL the first time it is seen
to the assets log (``assets()``), again under its batch id.  Both results are the same for any split of the input into
batches and across restarts: no URL is lost or appended twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelgrid.functions.text import is_blank
from reelgrid.sources.batch_log import BatchLog
from reelgrid.sources.manifest import SUBMISSION_SCHEMA

STATE_SCHEMA = T.StructType([T.StructField("url", T.StringType()),
                             T.StructField("first_submitted_at", T.TimestampType()),
                             T.StructField("n_rows", T.LongType())])
ASSET_SCHEMA = T.StructType(STATE_SCHEMA.fields + [T.StructField("batch_id", T.LongType())])
NEW_URL_SCHEMA = T.StructType([T.StructField("url", T.StringType()), T.StructField("batch_id", T.LongType())])


# Batches of new URLs that are compacted into one part of their log.
BATCHES_PER_PART = 1000


def latest_totals(changes: DataFrame) -> DataFrame:
    """Per URL, the totals of the latest batch that changed them."""
    latest = F.max_by(F.struct("first_submitted_at", "n_rows", "batch_id"), "batch_id")
    return changes.groupBy("url").agg(latest.alias("p")).select("url", "p.*")


class FirstSeenStore:
    """Per-URL first submission time and row count, as a log of batch changes."""

    def __init__(self, spark: SparkSession, root: str):
        root = root.rstrip("/")
        self.changes = BatchLog(spark, f"{root}/changes", ASSET_SCHEMA, F.lit("all"), latest_totals)
        self.new_urls = BatchLog(spark, f"{root}/assets", NEW_URL_SCHEMA,
                                 F.floor(F.col("batch_id") / BATCHES_PER_PART).cast("string"))

    def commit(self, updates: DataFrame, batch_id: int) -> None:
        """Store one micro-batch's changed URLs."""
        self.changes.append(updates.withColumn("batch_id", F.lit(batch_id).cast("long")), batch_id)

    def state(self) -> DataFrame:
        """Current totals per URL."""
        return latest_totals(self.changes.read()).drop("batch_id")

    def append_new(self, new_urls: DataFrame, batch_id: int) -> None:
        """Append one micro-batch's first-seen URLs."""
        self.new_urls.append(new_urls.withColumn("batch_id", F.lit(batch_id).cast("long")), batch_id)

    def assets(self) -> DataFrame:
        """Each URL once, with the batch that first saw it."""
        return self.new_urls.read()

    def compact(self) -> None:
        """Merge the small files of past batches; frames that were read before stay valid."""
        self.changes.compact()
        self.new_urls.compact()


def first_seen_totals(manifest: DataFrame) -> DataFrame:
    """Per non-blank URL: earliest submission and row count (streaming or batch)."""
    return (manifest.filter(~is_blank("Url")).groupBy(F.col("Url").alias("url"))
            .agg(F.min("submitted_at").alias("first_submitted_at"), F.count(F.lit(1)).alias("n_rows")))


def ingest_stream(spark: SparkSession, source_dir: str, store_root: str, checkpoint: str,
                  glob: str | None = None, max_files_per_trigger: int | None = None) -> FirstSeenStore:
    """Run the ingestion stream over everything available now, then stop.

    Re-running with the same ``checkpoint`` and ``store_root`` resumes: new
    files are ingested and nothing already committed is repeated.  For
    millions of URLs, a RocksDB state store
    (``spark.sql.streaming.stateStore.providerClass``) keeps the running
    totals off the executor heap.
    """
    store = FirstSeenStore(spark, store_root)
    reader = spark.readStream.schema(SUBMISSION_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    manifest = reader.parquet(source_dir)
    totals = first_seen_totals(manifest)
    query = (totals.writeStream.outputMode("update").foreachBatch(store.commit)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    new_urls = manifest.filter(~is_blank("Url")).select(F.col("Url").alias("url")).dropDuplicates(["url"])
    appended = (new_urls.writeStream.outputMode("append").foreachBatch(store.append_new)
                .option("checkpointLocation", f"{checkpoint.rstrip('/')}-new-urls")
                .trigger(availableNow=True).start())
    appended.awaitTermination()
    return store
