"""Audio and fingerprint jobs over a data folder's staged media."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgrid.operators import audio as AU
from reelgrid.operators import audio_blocks as AB
from reelgrid.operators import fingerprint as FP
from reelgrid.session import work_path
from reelgrid.sources.media_facts import stored_durations
from reelgrid.sources.tables import MEDIA_BLOBS, read_table, write_large_rows


def blobs_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, MEDIA_BLOBS)


def extract_audio_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded PCM audio of every staged body (empty audio when undecodable)."""
    return AU.extract_audio_tracks(blobs_of(spark, data_dir))


def audio_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duration, RMS dBFS and absolute peak of every decodable body."""
    return AU.audio_levels(blobs_of(spark, data_dir))


def downmix_audio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mono signal of every decodable body."""
    return AU.downmix_audio(blobs_of(spark, data_dir))


def level_loudness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mono signal with the gain towards -26 dBFS applied."""
    return AU.level_loudness(blobs_of(spark, data_dir))


def normalize_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gained signal with its peak 0.1 dB below full scale."""
    return AU.normalize_peaks(blobs_of(spark, data_dir))


def resample_audio(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Normalised signal at 44.1 kHz, long assets block by block."""
    resampled = AB.conditioned_audio(blobs_of(spark, data_dir), out_dir or work_path(spark, "resample-blocks"),
                                     until="resample")
    return resampled.select("path", "sample_rate", "samples")


def band_limit_audio(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Resampled signal band-limited to 200 Hz .. 8 kHz, long assets block by block."""
    conditioned = AB.conditioned_audio(blobs_of(spark, data_dir), out_dir or work_path(spark, "band-blocks"))
    return conditioned.select("path", "samples")


def condition_audio(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole conditioning chain per decodable body, long assets block by block."""
    return AB.conditioned_audio(blobs_of(spark, data_dir), out_dir or work_path(spark, "condition-blocks"))


def export_audio(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Conditioned audio as WAV bodies, written to a table and read back."""
    out = out_dir or work_path(spark, "conditioned-wav")
    conditioned = AB.conditioned_audio(blobs_of(spark, data_dir), f"{out}-blocks")
    write_large_rows(AB.export_wavs(conditioned), out)
    return spark.read.parquet(out)


def audio_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header duration of every staged body."""
    return stored_durations(spark, data_dir)


def duration_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which decodable assets are short enough for speech recognition."""
    return AU.duration_gate(stored_durations(spark, data_dir))


def audio_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silent, quiet, clipped and too-short flags per decodable body."""
    return AU.audio_quality_report(blobs_of(spark, data_dir))


def spectrograms(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Power spectra per (path, frame) of the fingerprint input signal.

    Computed block by block, so a long capture's frames spread over tasks.
    """
    return AB.spectrogram_table(blobs_of(spark, data_dir), out_dir or work_path(spark, "spectra-blocks"))


def fingerprint_audio(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per staged file: its landmark list ``(hash, offset_s)`` and count.

    Fingerprints are taken from the conditioned audio, as in
    ``fingerprint_creatives`` and the whole analysis, so lists and counts of
    one file agree; files without audio get an empty list.  Long files are
    fingerprinted block by block across tasks.
    """
    out = out_dir or work_path(spark, "fingerprint-blocks")
    facts, peaks = AB.fingerprint_tables(blobs_of(spark, data_dir), out)
    landmarks = FP.landmark_hashes(FP.pair_peaks(peaks, "path"), "path")
    return FP.collect_fingerprints(landmarks, facts.select("path"), "path")


def fingerprint_creatives(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per staged file: content hash, audio duration and landmark count.

    One pass reads each body once for its digest, duration and signal
    blocks (after conditioning, as the whole analysis does); the block table and
    the per-asset landmark table are written to the work folder, which cuts
    the lineage so nothing is decoded twice.  Peaks are found block by
    block, so a long capture spreads over many tasks.
    """
    out = out_dir or work_path(spark, "fingerprints")
    facts, peaks = AB.fingerprint_tables(blobs_of(spark, data_dir), f"{out}/blocks")
    landmarks = FP.landmark_hashes(FP.pair_peaks(peaks, "path"), "path")
    landmarks.write.mode("overwrite").parquet(f"{out}/landmarks")
    counts = spark.read.parquet(f"{out}/landmarks").groupBy("path").agg(F.count(F.lit(1)).alias("n"))
    joined = facts.select("path", "content_hash", "has_audio", "audio_s").join(counts, "path", "left")
    return joined.select("path", "content_hash", "has_audio", "audio_s",
                         F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n_landmarks"))
