"""Jobs over delivered video files: probing, soundtracks, shared pictures and shared sound."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgrid.functions import quicktime
from reelgrid.operators import audio_blocks as AB
from reelgrid.operators import deliveries as D
from reelgrid.operators.audio import Decoder, ensure_parallelism, wav_path_of
from reelgrid.session import scratch_folder, work_path
from reelgrid.sources.soundtrack_store import SoundtrackStore
from reelgrid.sources.tables import VIDEO_FILES, read_table, write_large_rows


def files_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, data_dir, VIDEO_FILES))


def probe_video_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frame rate, frame count, size, audio codec and duration of every delivered file, from its own index."""
    return D.probe_files(files_of(spark, data_dir))


def export_soundtracks(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       decoder: Decoder = quicktime.decode_sound) -> DataFrame:
    """The conditioned soundtrack of every delivered file as a WAV body, written to a table and read back.

    ``decoder`` takes a file body and returns its layout and samples; a file
    that it can't read keeps its row, with the reason.
    """
    out = out_dir or work_path(spark, "soundtracks")
    with scratch_folder(spark, "soundtrack-blocks") as blocks:
        tracks = AB.conditioned_audio(files_of(spark, data_dir).select("path", "content"), f"{blocks}/audio", decoder=decoder)
        tracks = tracks.select("path", wav_path_of("path").alias("wav_path"), "source_rate", "channels", "n_frames", "n_samples",
                               AB.wav_body(F.col("samples"), F.col("sample_rate")).alias("wav"), "error")
        write_large_rows(tracks, out)
    return spark.read.parquet(out)


def list_shots(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The shots of every delivered file, so that text recognition can read one picture of each."""
    out, files = out_dir or work_path(spark, "frame-light"), read_table(spark, data_dir, VIDEO_FILES)
    D.probe_files(ensure_parallelism(files)).write.mode("overwrite").parquet(f"{out}-probes")
    probes = spark.read.parquet(f"{out}-probes")
    D.frame_light(files, probes).write.mode("overwrite").parquet(out)
    return D.shots(spark.read.parquet(out), probes)


def frame_hashes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hashes of the planned frames of every delivered file, written to a table and read back."""
    out, files = out_dir or work_path(spark, "frame-hashes"), read_table(spark, data_dir, VIDEO_FILES)
    D.probe_files(ensure_parallelism(files)).write.mode("overwrite").parquet(f"{out}-probes")
    D.hash_frames(files, spark.read.parquet(f"{out}-probes")).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def match_footage(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every two delivered files that share a picture, and how many frames of each do."""
    return D.shared_footage(frame_hashes(spark, data_dir, out_dir))


def group_ad_versions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Delivered files grouped into versions of one advert by the pictures they share."""
    return D.ad_versions(read_table(spark, data_dir, VIDEO_FILES), frame_hashes(spark, data_dir, out_dir))


def match_soundtracks(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every two delivered files that carry the same sound, and the time between its places in them.

    The signals and landmarks are written to tables, ``<out_dir>`` and
    ``<out_dir>-landmarks``, with which later deliveries can be matched.
    """
    out = out_dir or work_path(spark, "signals")
    write_large_rows(D.soundtrack_signals(files_of(spark, data_dir)), out)
    signals = spark.read.parquet(out)
    D.landmark_rows(signals).write.mode("overwrite").parquet(f"{out}-landmarks")
    landmarks = spark.read.parquet(f"{out}-landmarks")
    pairs = D.common_landmarks(landmarks, landmarks).where("path_a < path_b")
    return D.correlated(pairs, signals, signals)


def recognize_deliveries(spark: SparkSession, data_dir: str, store_dir: str | None = None,
                         second_batch: str = "2026-05-01T00:00:00Z") -> DataFrame:
    """Which delivered files carry a soundtrack that an earlier delivery had.

    Files up to ``second_batch`` are the first delivery, the rest the second.
    Speech recognition needs to run on those with status ``new`` only.
    """
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    store = SoundtrackStore(spark, store_dir or work_path(spark, "soundtrack-store"), buckets)
    late = F.col("modificationTime") >= F.lit(second_batch).cast("timestamp")
    files = read_table(spark, data_dir, VIDEO_FILES)
    found = f"{store.root}/recognized"
    for batch, delivered in ((1, files.where(~late)), (2, files.where(late))):
        store.add(delivered, batch)
        store.recognize(batch).write.mode("overwrite").parquet(f"{found}/{batch}")
    return spark.read.parquet(f"{found}/1", f"{found}/2")
