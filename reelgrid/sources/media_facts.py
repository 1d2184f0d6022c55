"""What is known of staged files, kept so that no body is read in two runs."""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from reelgrid.functions import signal as S
from reelgrid.functions.hashing import blake2b_hex_bytes
from reelgrid.functions.joins import bounded_broadcast
from reelgrid.operators.audio import DURATION_SCHEMA, ensure_parallelism, map_audio
from reelgrid.session import ship_package, work_root
from reelgrid.sources.media import scan_media
from reelgrid.sources.tables import MEDIA_BLOBS, read_table, table_path

FACTS_SCHEMA = T.StructType([T.StructField("path", T.StringType()), T.StructField("content_hash", T.StringType()),
                             T.StructField("has_audio", T.BooleanType()), T.StructField("audio_s", T.DoubleType())])
# Up to so many new paths are sent to the files; the bodies travel to the paths only beyond.
MAX_SENT_PATHS = 1_000_000


def read_facts(blobs: DataFrame) -> DataFrame:
    """Digest and audio duration of every body, from one pass that decodes no sample."""
    def kernel(path, audio, error, body):
        seconds = audio.n_frames / audio.sample_rate if audio else 0.0
        yield {"path": path, "content_hash": blake2b_hex_bytes(body), "has_audio": audio is not None, "audio_s": seconds}
    return map_audio(blobs, kernel, FACTS_SCHEMA, header_only=True, with_body=True)


class MediaFacts:
    """A table of file facts under ``root``, partitioned by the run that read the file's body."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        empty = spark.createDataFrame([], T.StructType([*FACTS_SCHEMA, T.StructField("run", T.IntegerType())]))
        empty.write.mode("ignore").partitionBy("run").parquet(self.root)  # makes the folder of a new table

    def read(self) -> DataFrame:
        """``path``, ``content_hash``, ``has_audio``, ``audio_s`` and ``run``."""
        return self.spark.read.schema(f"{FACTS_SCHEMA.toDDL()}, run INT").parquet(self.root)

    def refresh(self, creatives: DataFrame, blobs: DataFrame, run: int) -> None:
        """Read the files that a creative names and no earlier run has read; a run repeated replaces itself."""
        named = scan_media(creatives, blobs).where("found").select("path").distinct()
        new = named.join(self.read().where(F.col("run") < run), "path", "left_anti")
        bodies = blobs.join(bounded_broadcast(new, MAX_SENT_PATHS), "path", "left_semi")
        read_facts(bodies).write.mode("overwrite").parquet(f"{self.root}/run={run}")


def media_results(assets: DataFrame, scanned: DataFrame, facts: DataFrame) -> DataFrame:
    """One row per asset with its staged file and what is known of it; null without a file."""
    files = scanned.where("found").select("url", "path").join(facts.withColumnRenamed("run", "analyzed_run"), "path", "left")
    return (assets.select("url", "country", "provider", "mime_type", "submitted_at").join(files, "url", "left")
            .select("url", "country", "provider", "mime_type", "submitted_at", "path", "content_hash", "has_audio", "audio_s", "analyzed_run"))


# ------------------------------------------------------ durations by table

# What tells one state of a staged file from another without its body.
FILE_STATE = ("path", "length", "modificationTime")
DURATION_FIELDS = T.StructType(DURATION_SCHEMA.fields[1:])


def wav_duration(body: Column) -> Column:
    """``has_audio, sample_rate, n_frames, audio_s`` from the header of a WAV body; no audio lasts 0 s."""
    arrow_type = to_arrow_type(DURATION_FIELDS)

    def read(bodies: pa.Array) -> pa.Array:
        rows = []
        for body in bodies:
            try:
                h = S.read_wav_header(memoryview(body.as_buffer()) if body.is_valid else None)
                rows.append({"has_audio": True, "sample_rate": h.sample_rate, "n_frames": h.n_frames, "audio_s": h.n_frames / h.sample_rate})
            except S.NoAudio:
                rows.append({"has_audio": False, "n_frames": 0, "audio_s": 0.0})
        return pa.array(rows, arrow_type)
    return F.arrow_udf(read, DURATION_FIELDS)(body)


def stored_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """``path, has_audio, sample_rate, n_frames, audio_s`` of every staged file, one row per file.

    They are kept in a table under the shared work folder, which all jobs over ``data_dir`` read.  A call
    reads the bodies only of files that are new or changed since the last one, by length and
    modification time; files that are gone are left out.
    """
    blobs = read_table(spark, data_dir, MEDIA_BLOBS)
    listed = blobs.select(F.struct(*FILE_STATE).alias("file")).distinct()
    schema = T.StructType([*listed.schema, *DURATION_FIELDS])
    root = f"{work_root(spark)}/audio-durations-{sha256(table_path(data_dir, MEDIA_BLOBS).encode()).hexdigest()[:16]}"
    spark.createDataFrame([], schema).write.mode("ignore").parquet(root)  # makes the folder of a new table
    known = spark.read.schema(schema).parquet(root)
    bodies = ensure_parallelism(blobs.select(F.struct(*FILE_STATE).alias("file"), "content"), "file")
    if not known.isEmpty():
        new = listed.join(known, "file", "left_anti")
        bodies = None if new.isEmpty() else bodies.join(bounded_broadcast(new, MAX_SENT_PATHS), "file", "left_semi")
    if bodies is not None:
        ship_package(spark)
        read = bodies.select("file", wav_duration(F.col("content")).alias("audio"))
        read.select("file", "audio.*").write.mode("append").parquet(root)
        known = spark.read.schema(schema).parquet(root)
    # Two jobs may have read the same new file.
    return known.join(listed, "file", "left_semi").distinct().select("file.path", *DURATION_FIELDS.names)
