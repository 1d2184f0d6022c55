"""Audio operators: decode, measure and condition PCM audio of staged files.

Each operator is one ``mapInArrow`` pass over ``(path, content)``: the
body is decoded and carried through the conditioning chain up to the
requested stage inside the Python worker, so sample arrays cross the
JVM boundary once, as output.  The chain is the one used before speech
recognition and fingerprinting:

    decode -> measure level -> downmix -> gain towards -26 dBFS
           -> normalise to -0.1 dBFS -> resample to 44.1 kHz
           -> low-pass 8 kHz -> high-pass 200 Hz

Memory is bounded per asset: outputs are yielded as one Arrow batch per
asset, and inputs arrive in the small batches Arrow delivers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from reelgrid.functions import signal as S
from reelgrid.session import ship_package
from reelgrid.sources.ranges import StoredBody

# ----------------------------------------------------------- plumbing


def ensure_parallelism(df: DataFrame, *keys: str) -> DataFrame:
    """Spread rows over tasks when the input has fewer partitions than cores.

    A large input already has many partitions and is left alone, so file
    bodies are not shuffled; a small one (a single row group, say) is
    hash-partitioned by ``keys`` (default ``path``) so heavy per-asset work
    runs in parallel.  Meant for scans: counting the partitions of a plan
    that ends in a shuffle runs the stages before that shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores, *(keys or ("path",)))
    return df


def spread_paths(paths: DataFrame) -> DataFrame:
    """Deal paths whose files tasks open themselves over an explicit count of partitions.

    Paths are few bytes, so a listing of many files would otherwise sit in few tasks.
    """
    spark = paths.sparkSession
    return paths.repartition(max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism))


def _arrow_column(values: list, arrow_type: pa.DataType) -> pa.Array:
    if pa.types.is_list(arrow_type) and not pa.types.is_nested(arrow_type.value_type):
        value_type = arrow_type.value_type
        lengths = np.fromiter((0 if v is None else len(v) for v in values), dtype=np.int64, count=len(values))
        offsets = np.zeros(len(values) + 1, dtype=np.int32)
        np.cumsum(lengths, out=offsets[1:])
        parts = [np.asarray(v) for v in values if v is not None and len(v)]
        dtype = value_type.to_pandas_dtype()
        flat = np.concatenate(parts).astype(dtype, copy=False) if parts else np.zeros(0, dtype=dtype)
        mask = pa.array([v is None for v in values]) if any(v is None for v in values) else None
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat, type=value_type), mask=mask)
    return pa.array(values, type=arrow_type)


def rows_to_batch(rows: list[dict], schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch; list fields may hold NumPy arrays."""
    columns = [_arrow_column([r.get(f.name) for r in rows], f.type) for f in schema]
    return pa.RecordBatch.from_arrays(columns, schema=schema)


@dataclass
class Audio:
    """One asset's decoded audio: interleaved int16 samples and their layout."""

    sample_rate: int
    channels: int
    sample_bits: int
    samples: np.ndarray

    @property
    def n_frames(self) -> int:
        return self.samples.size // self.channels

    @property
    def seconds(self) -> float:
        return self.n_frames / self.sample_rate


Kernel = Callable[[str, "Audio | None", "str | None"], Iterable[dict]]
# Takes a file body, returns its layout and interleaved 16-bit samples, or raises NoAudio.
Decoder = Callable[[bytes], "tuple[S.WavHeader, np.ndarray]"]


def map_audio(blobs: DataFrame, kernel: Kernel, schema: T.StructType, header_only: bool = False,
              with_body: bool = False, rows_per_batch: int | None = None, decoder: Decoder = S.decode_wav,
              by_path: bool = False) -> DataFrame:
    """Run ``kernel(path, audio_or_None, error)`` over each staged body.

    ``decoder`` reads the bodies' format.
    With ``header_only`` the samples of a WAV body are not decoded: ``audio.samples`` is
    an empty array and only the header fields and ``n_frames`` are real.
    With ``by_path`` too, ``blobs`` needs no ``content``: the header is read from the file at ``path``.
    With ``with_body`` the kernel also receives the raw body.  An asset's
    rows leave as one Arrow batch, or in batches of ``rows_per_batch``
    rows when each row is large.
    """
    if by_path and not header_only:
        raise ValueError("only headers are read by path")
    arrow_schema = to_arrow_schema(schema)
    header_fields = header_only

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = batch.column("path")
            bodies = None if by_path else batch.column("content")
            for i in range(batch.num_rows):
                path = paths[i].as_py()
                body = None
                if bodies is not None and bodies[i].is_valid:
                    body = memoryview(bodies[i].as_buffer())
                audio, error = None, None
                try:
                    if by_path:
                        with StoredBody(path) as stored:
                            h = S.read_wav_header(stored)
                        audio = _HeaderAudio(h.sample_rate, h.channels, h.sample_bits,
                                             np.zeros(0, np.int16), h.n_frames)
                    elif header_fields:
                        h = S.read_wav_header(body)
                        audio = _HeaderAudio(h.sample_rate, h.channels, h.sample_bits,
                                             np.zeros(0, np.int16), h.n_frames)
                    else:
                        h, samples = decoder(body)
                        audio = Audio(h.sample_rate, h.channels, h.sample_bits, samples)
                except S.NoAudio as exc:
                    error = str(exc)
                rows = []
                for row in (kernel(path, audio, error, body) if with_body else kernel(path, audio, error)):
                    rows.append(row)
                    if rows_per_batch and len(rows) >= rows_per_batch:
                        yield rows_to_batch(rows, arrow_schema)
                        rows = []
                if rows:
                    yield rows_to_batch(rows, arrow_schema)

    ship_package(blobs.sparkSession)
    if by_path:
        return spread_paths(blobs.select("path")).mapInArrow(run, schema)
    return ensure_parallelism(blobs.select("path", "content")).mapInArrow(run, schema)


@dataclass
class _HeaderAudio(Audio):
    frames: int = 0

    @property
    def n_frames(self) -> int:
        return self.frames


# ----------------------------------------------------- the chain


@dataclass(frozen=True)
class Conditioning:
    """Parameters of the conditioning chain."""

    target_dbfs: float = -26.0
    tolerance_db: float = 1.0
    headroom_db: float = 0.1
    normalize: bool = True
    target_rate: int = S.TARGET_RATE
    low_pass_hz: float = 8000.0
    high_pass_hz: float = 200.0
    filter_family: str = "butterworth"


@dataclass
class ChainState:
    dbfs: float | None = None
    gain_db: float | None = None
    factor: float | None = None
    rate: int = 0
    samples: np.ndarray | None = None


STAGES = ("downmix", "loudness", "normalize", "resample", "band")


def run_chain(audio: Audio, until: str, p: Conditioning = Conditioning()) -> ChainState:
    """Carry one asset's audio through the chain, stopping after ``until``."""
    st = ChainState(dbfs=S.level_dbfs(audio.samples), rate=audio.sample_rate)
    st.samples = S.downmix(audio.samples, audio.channels)
    if until == "downmix":
        return st
    st.gain_db = S.loudness_gain(st.dbfs, p.target_dbfs, p.tolerance_db)
    st.samples = S.apply_gain(st.samples, st.gain_db)
    if until == "loudness":
        return st
    if p.normalize:
        st.factor = S.normalize_factor(st.samples, p.headroom_db)
        st.samples = S.apply_factor(st.samples, st.factor)
    if until == "normalize":
        return st
    if p.normalize:
        st.samples = S.resample_linear(st.samples, st.rate, p.target_rate)
        st.rate = p.target_rate
    if until == "resample":
        return st
    st.samples = S.band_limit(st.samples, st.rate, p.low_pass_hz, p.high_pass_hz, p.filter_family)
    return st


def fingerprint_input(samples: np.ndarray, channels: int, rate: int, headroom_db: float = 0.1,
                      target_rate: int = S.TARGET_RATE) -> np.ndarray:
    """Mono, 44.1 kHz, peak-normalised signal that spectra are taken from."""
    mono = S.downmix(samples, channels)
    mono = S.resample_linear(mono, rate, target_rate)
    return S.apply_factor(mono, S.normalize_factor(mono, headroom_db))


# ------------------------------------------------------------ schemas

def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SAMPLES = T.ArrayType(T.ShortType(), True)

TRACK_SCHEMA = _schema(("path", T.StringType()), ("sample_rate", T.IntegerType()),
                       ("channels", T.IntegerType()), ("sample_bits", T.IntegerType()),
                       ("n_frames", T.LongType()), ("samples", SAMPLES), ("error", T.StringType()))
LEVEL_SCHEMA = _schema(("path", T.StringType()), ("audio_s", T.DoubleType()),
                       ("dbfs", T.DoubleType()), ("peak", T.IntegerType()))
DOWNMIX_SCHEMA = _schema(("path", T.StringType()), ("mono", SAMPLES))
LOUDNESS_SCHEMA = _schema(("path", T.StringType()), ("gain_db", T.DoubleType()), ("samples", SAMPLES))
NORMALIZE_SCHEMA = _schema(("path", T.StringType()), ("factor", T.DoubleType()), ("samples", SAMPLES))
RESAMPLE_SCHEMA = _schema(("path", T.StringType()), ("sample_rate", T.IntegerType()), ("samples", SAMPLES))
BAND_SCHEMA = _schema(("path", T.StringType()), ("samples", SAMPLES))
CONDITION_SCHEMA = _schema(("path", T.StringType()), ("sample_rate", T.IntegerType()),
                           ("n_samples", T.LongType()), ("samples", SAMPLES))
EXPORT_SCHEMA = _schema(("path", T.StringType()), ("wav_path", T.StringType()),
                        ("n_bytes", T.LongType()), ("wav", T.BinaryType()))
DURATION_SCHEMA = _schema(("path", T.StringType()), ("has_audio", T.BooleanType()),
                          ("sample_rate", T.IntegerType()), ("n_frames", T.LongType()),
                          ("audio_s", T.DoubleType()))
QUALITY_SCHEMA = _schema(("path", T.StringType()), ("dbfs", T.DoubleType()), ("peak", T.IntegerType()),
                         ("silent", T.BooleanType()), ("quiet", T.BooleanType()),
                         ("n_clipped", T.LongType()), ("too_short", T.BooleanType()))
SPECTRA_SCHEMA = _schema(("path", T.StringType()), ("t_idx", T.IntegerType()),
                         ("n_frames", T.IntegerType()), ("power", T.ArrayType(T.DoubleType(), True)))


# ---------------------------------------------------------- operators


def extract_audio_tracks(blobs: DataFrame, decoder: Decoder = S.decode_wav) -> DataFrame:
    """Decode every staged body with ``decoder``; undecodable bodies give a row with empty audio."""
    def kernel(path, audio, error):
        if audio is None:
            yield {"path": path, "n_frames": 0, "samples": np.zeros(0, np.int16), "error": error}
        else:
            yield {"path": path, "sample_rate": audio.sample_rate, "channels": audio.channels,
                   "sample_bits": audio.sample_bits, "n_frames": audio.n_frames,
                   "samples": audio.samples, "error": None}
    return map_audio(blobs, kernel, TRACK_SCHEMA, decoder=decoder)


def audio_durations(blobs: DataFrame, by_path: bool = False) -> DataFrame:
    """Duration of every staged body from its WAV header alone (0 without audio).

    With ``by_path`` only the headers are read, from the files at ``path``, as ``read_staged_files``
    lists them; that is the form for large media.
    """
    def kernel(path, audio, error):
        if audio is None:
            yield {"path": path, "has_audio": False, "n_frames": 0, "audio_s": 0.0}
        else:
            yield {"path": path, "has_audio": True, "sample_rate": audio.sample_rate,
                   "n_frames": audio.n_frames, "audio_s": audio.n_frames / audio.sample_rate}
    return map_audio(blobs, kernel, DURATION_SCHEMA, header_only=True, by_path=by_path)


def audio_levels(blobs: DataFrame) -> DataFrame:
    """Duration, RMS level (dBFS, null for silence) and absolute peak per asset."""
    def kernel(path, audio, error):
        if audio is not None:
            yield {"path": path, "audio_s": audio.seconds, "dbfs": S.level_dbfs(audio.samples),
                   "peak": S.peak_abs(audio.samples)}
    return map_audio(blobs, kernel, LEVEL_SCHEMA)


def audio_quality_report(blobs: DataFrame, quiet_dbfs: float = -40.0,
                         min_seconds: float = 0.2) -> DataFrame:
    """Flags for silent, very quiet, clipped and too-short audio."""
    def kernel(path, audio, error):
        if audio is None:
            return
        dbfs = S.level_dbfs(audio.samples)
        peak = S.peak_abs(audio.samples)
        clipped = int(np.count_nonzero((audio.samples == S.INT16_MIN) | (audio.samples == S.INT16_MAX)))
        yield {"path": path, "dbfs": dbfs, "peak": peak, "silent": peak == 0,
               "quiet": dbfs is not None and dbfs < quiet_dbfs, "n_clipped": clipped,
               "too_short": audio.seconds < min_seconds}
    return map_audio(blobs, kernel, QUALITY_SCHEMA)


def _chain_operator(until: str, schema: T.StructType, build: Callable[[str, ChainState], dict],
                    params: Conditioning) -> Callable[[DataFrame], DataFrame]:
    def operator(blobs: DataFrame) -> DataFrame:
        def kernel(path, audio, error):
            if audio is not None:
                yield build(path, run_chain(audio, until, params))
        return map_audio(blobs, kernel, schema)
    return operator


def downmix_audio(blobs: DataFrame, params: Conditioning = Conditioning()) -> DataFrame:
    """Mono signal: the rounded mean of each frame's channels."""
    return _chain_operator("downmix", DOWNMIX_SCHEMA,
                           lambda p, st: {"path": p, "mono": st.samples}, params)(blobs)


def level_loudness(blobs: DataFrame, params: Conditioning = Conditioning()) -> DataFrame:
    """Mono signal with a gain towards -26 dBFS when more than 1 dB away."""
    return _chain_operator("loudness", LOUDNESS_SCHEMA,
                           lambda p, st: {"path": p, "gain_db": st.gain_db, "samples": st.samples},
                           params)(blobs)


def normalize_peaks(blobs: DataFrame, params: Conditioning = Conditioning()) -> DataFrame:
    """Gained signal scaled so its peak sits 0.1 dB below full scale."""
    return _chain_operator("normalize", NORMALIZE_SCHEMA,
                           lambda p, st: {"path": p, "factor": st.factor, "samples": st.samples},
                           params)(blobs)


def resample_audio(blobs: DataFrame, params: Conditioning = Conditioning()) -> DataFrame:
    """Normalised signal at 44,100 samples per second (linear interpolation)."""
    return _chain_operator("resample", RESAMPLE_SCHEMA,
                           lambda p, st: {"path": p, "sample_rate": st.rate, "samples": st.samples},
                           params)(blobs)


def band_limit_audio(blobs: DataFrame, params: Conditioning = Conditioning()) -> DataFrame:
    """Resampled signal low-passed at 8 kHz, then high-passed at 200 Hz."""
    return _chain_operator("band", BAND_SCHEMA,
                           lambda p, st: {"path": p, "samples": st.samples}, params)(blobs)


def condition_audio(blobs: DataFrame, params: Conditioning = Conditioning()) -> DataFrame:
    """The whole chain; with ``normalize=False`` the source rate is kept."""
    return _chain_operator(
        "band", CONDITION_SCHEMA,
        lambda p, st: {"path": p, "sample_rate": st.rate, "n_samples": st.samples.size,
                       "samples": st.samples}, params)(blobs)


def wav_path_of(path: F.Column | str) -> F.Column:
    """The path with its file extension replaced by ``.wav``."""
    c = F.col(path) if isinstance(path, str) else path
    return F.when(c.rlike(r"\.[^./]*$"), F.regexp_replace(c, r"\.[^./]*$", ".wav")).otherwise(
        F.concat(c, F.lit(".wav")))


def export_audio(blobs: DataFrame, params: Conditioning = Conditioning()) -> DataFrame:
    """Conditioned audio as 16-bit mono WAV bodies keyed by their ``.wav`` path."""
    def build(path: str, st: ChainState) -> dict:
        body = S.encode_wav(st.samples, st.rate)
        return {"path": path, "wav_path": None, "n_bytes": len(body), "wav": body}

    exported = _chain_operator("band", EXPORT_SCHEMA, build, params)(blobs)
    return exported.withColumn("wav_path", wav_path_of("path"))


def duration_gate(durations: DataFrame, max_seconds: float = 300.0) -> DataFrame:
    """Assets short enough for speech recognition (exactly ``max_seconds`` passes)."""
    return (durations.filter(F.col("has_audio"))
            .select("path", "audio_s", (F.col("audio_s") <= max_seconds).alias("eligible")))


def spectrograms(blobs: DataFrame, grid: S.SpectrumGrid = S.SpectrumGrid(),
                 block_frames: int = 64) -> DataFrame:
    """Short-time power spectra, one row per (path, frame), of the fingerprint input.

    The input is each asset's audio downmixed, resampled to 44.1 kHz and
    peak-normalised.  Frames are computed and emitted in blocks.
    """
    def kernel(path, audio, error):
        if audio is None:
            return
        x = fingerprint_input(audio.samples, audio.channels, audio.sample_rate)
        n = grid.n_frames(x.size)
        for a in range(0, n, block_frames):
            spec = S.power_frames(x, a, min(n, a + block_frames), grid)
            for k in range(spec.shape[0]):
                yield {"path": path, "t_idx": a + k, "n_frames": n, "power": spec[k]}
    return map_audio(blobs, kernel, SPECTRA_SCHEMA)
