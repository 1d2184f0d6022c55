"""Reading the job's input tables from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelgrid.session import work_path

# Input tables of the creative-analysis job.
CREATIVES = "creatives"
MEDIA_BLOBS = "media_blobs"
VIDEO_PROBES = "video_probes"
OCR_LINES = "ocr_lines"
SPEECH_SEGMENTS = "speech_segments"
STAGE_RUNS = "stage_runs"
PROVIDER_SUBTYPES = "provider_subtypes"
VIDEO_FILES = "video_files"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def table_pattern(data_dir: str, name: str) -> str:
    """A path pattern that only this table matches, for streaming reads.

    Spark streams from folders and patterns, not from the path of one file; the
    pattern serves a table stored as one file as well as one stored as a folder.
    """
    return f"{table_path(data_dir, name)[:-1]}[t]"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def save_table(df: DataFrame, name: str, location: str | None = None) -> DataFrame:
    """Replace the catalog table ``name``, rows and schema, by ``df`` and return the stored table.

    The rows go to ``location``, by default a new folder under the shared work
    folder, so frames that read the table as it was keep working.
    """
    spark = df.sparkSession
    df.write.mode("overwrite").option("path", location or work_path(spark, name)).saveAsTable(name)
    return spark.table(name)


# Row-group size for tables whose rows hold whole signal blocks (megabytes
# each).  Parquet's vectorized reader never spans a row group, so small
# groups bound the memory of a read batch however many rows a file holds.
LARGE_ROW_GROUP_BYTES = 16 << 20


def write_large_rows(df: DataFrame, location: str, row_group_bytes: int = LARGE_ROW_GROUP_BYTES) -> None:
    """Overwrite ``location`` with ``df`` in row groups of about ``row_group_bytes``.

    The writer checks the group size after every row, since a default
    check after 100 rows would already hold hundreds of megabytes.
    """
    (df.write.mode("overwrite")
     .option("parquet.block.size", str(row_group_bytes))
     .option("parquet.page.size.row.check.min", "1")
     .option("parquet.page.size.row.check.max", "1")
     .parquet(location))
