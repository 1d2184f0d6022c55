"""Live monitoring of stage outcomes from the streaming timing log.

The stage log is read as a stream and counted per stage and UTC hour of
start.  There is no watermark on purpose: every row counts however late it
arrives.  State stays small (stages x hours), and the streaming checkpoint
restores it after a restart, so the result does not depend on how rows
were split into batches.  Each micro-batch writes the complete table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from reelgrid.operators.stages import stage_outcomes_by_hour

STAGE_RUNS_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()), T.StructField("path", T.StringType()),
    T.StructField("stage", T.StringType()), T.StructField("attempt", T.IntegerType()),
    T.StructField("started_at", T.TimestampType()), T.StructField("ended_at", T.TimestampType()),
    T.StructField("worker", T.StringType()), T.StructField("status", T.StringType())])


def monitor_stage_outcomes(spark: SparkSession, source_dir: str, output: str, checkpoint: str,
                           glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the monitoring stream over everything available now; return the table."""
    reader = spark.readStream.schema(STAGE_RUNS_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    counts = stage_outcomes_by_hour(reader.parquet(source_dir))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output)

    query = (counts.writeStream.outputMode("complete").foreachBatch(publish)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(output)
