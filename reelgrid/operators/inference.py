"""Model inference over DataFrames: speech recognition, frame decoding and OCR.

Models are supplied by the caller as picklable factories.  A factory runs
once per Python worker process (workers are reused across tasks) and is
retried when loading fails, e.g. while weights download.  A row whose
inference raises becomes an output row carrying the error; the task and
the other rows go on.

Backend contracts:

* recogniser: ``model(samples: int16 ndarray, rate: int, task: str)`` returns
  ``(language, [(start_s, end_s, text), ...])``; ``task`` is ``transcribe``
  or ``translate`` (to English).  With ``batching`` it gets assets of similar
  length together: ``model(samples: int16 ndarray n x longest, padded with
  zeros, lengths: int ndarray, rate: int, task: str)`` returns n such results.
* frame reader: ``reader(body: bytes)`` opens a file and returns
  ``read(frame_index) -> rgb ndarray HxWx3 uint8``; either may raise.
  With ``extract_frames(..., by_path=True)`` it gets the file's path instead.
* OCR engine: ``engine(bgr ndarray HxWx3 uint8)`` returns a list of
  ``(box [[x, y] x 4], text, confidence)``; an empty list for no text.
"""

from __future__ import annotations

import hashlib
import threading
import time
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.resource import ResourceProfile
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from reelgrid.functions import signal as S
from reelgrid.functions.joins import bounded_broadcast
from reelgrid.operators.audio import Audio, Conditioning, ensure_parallelism, rows_to_batch, run_chain
from reelgrid.session import ship_package

# A worker's models, the last used one at the end; those beyond the limit are let go.
_MODELS: dict[Any, Any] = {}
MAX_MODELS = 3
_LOCK = threading.Lock()


def model_key(factory: Callable[[], Any]) -> str:
    """Names a factory by its content.

    Every task unpickles a factory of its own, so operators make the key where
    the plan is built and tasks of one worker find the same model by it.
    """
    return hashlib.sha256(cloudpickle.dumps(factory)).hexdigest()


def load_model(factory: Callable[[], Any], retries: int = 5, delay_s: float = 10.0,
               sleep: Callable[[float], None] = time.sleep, key: str | None = None) -> Any:
    """The worker's instance of ``factory()``, loading it on first use of ``key``.

    Loading is tried ``retries`` times, ``delay_s`` seconds apart; the
    last failure is raised and fails the task, so Spark retries it.
    """
    key = key or model_key(factory)
    with _LOCK:
        if key in _MODELS:
            _MODELS[key] = _MODELS.pop(key)
            return _MODELS[key]
        for attempt in range(1, retries + 1):
            try:
                model = factory()
                break
            except Exception:
                if attempt == retries:
                    raise
                sleep(delay_s)
        _MODELS[key] = model
        while len(_MODELS) > MAX_MODELS:
            del _MODELS[next(iter(_MODELS))]
        return model


def apply_model(df: DataFrame, factory: Callable[[], Callable[[dict], dict]], output: T.StructType,
                keep: list[str], retries: int = 5, delay_s: float = 10.0,
                profile: ResourceProfile | None = None) -> DataFrame:
    """Map each row through a caller's model, isolating row errors.

    ``model(row_dict)`` returns a dict with the fields of ``output``.  The
    result has the ``keep`` columns, the ``output`` fields and ``error``
    (null on success; on failure the outputs are null).  ``profile`` asks
    the cluster for per-task resources (a GPU share, say) for this stage.
    """
    keep_fields = [f for f in df.schema.fields if f.name in keep]
    schema = T.StructType(keep_fields + list(output.fields) + [T.StructField("error", T.StringType())])
    arrow_schema = to_arrow_schema(schema)
    out_names = [f.name for f in output.fields]

    key = model_key(factory)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_model(factory, retries, delay_s, key=key)
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                out = {k: row[k] for k in keep}
                try:
                    result = model(row)
                    out.update({k: result.get(k) for k in out_names})
                    out["error"] = None
                except Exception as exc:
                    out.update({k: None for k in out_names})
                    out["error"] = f"{type(exc).__name__}: {exc}"
                rows.append(out)
            yield pa.RecordBatch.from_pylist(rows, schema=arrow_schema)

    ship_package(df.sparkSession)
    return df.mapInArrow(run, schema, profile=profile)


SEGMENT_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("task", T.StringType()),
    T.StructField("language", T.StringType()), T.StructField("seg_idx", T.IntegerType()),
    T.StructField("start_s", T.DoubleType()), T.StructField("end_s", T.DoubleType()),
    T.StructField("text", T.StringType()), T.StructField("error", T.StringType()),
    T.StructField("audio_s", T.DoubleType())])


@dataclass(frozen=True)
class Batching:
    """How many assets a recogniser hears at once, and how many samples they may fill, padding included.

    A task gathers ``gathered_samples`` before it sorts them by length, which bounds its memory.
    """

    max_assets: int = 16
    max_samples: int = 32 << 20
    gathered_samples: int = 64 << 20


@dataclass(frozen=True)
class Heard:
    """One asset's conditioned audio and the fields that all its output rows share."""

    row: dict
    samples: np.ndarray
    rate: int


def similar_lengths(heard: Iterable[Heard], limits: Batching) -> Iterator[list[Heard]]:
    """Batches of one sample rate and similar length within the limits; an asset beyond them comes alone."""
    def cut(gathered: list[Heard]) -> Iterator[list[Heard]]:
        batch: list[Heard] = []
        for asset in sorted(gathered, key=lambda h: (h.rate, h.samples.size)):  # the longest of a batch comes last
            full = len(batch) == limits.max_assets or (len(batch) + 1) * asset.samples.size > limits.max_samples
            if batch and (full or asset.rate != batch[0].rate):
                yield batch
                batch = []
            batch.append(asset)
        if batch:
            yield batch

    gathered, size = [], 0
    for asset in heard:
        gathered.append(asset)
        size += asset.samples.size
        if size >= limits.gathered_samples:
            yield from cut(gathered)
            gathered, size = [], 0
    yield from cut(gathered)


def _segment_rows(asset: Heard, recognise: Callable[[], tuple]) -> list[dict]:
    """A row per segment, a marker row without segments, or an error row if ``recognise`` raises."""
    try:
        language, segments = recognise()
        rows = [dict(asset.row, language=language, seg_idx=i, start_s=float(s), end_s=float(e), text=t)
                for i, (s, e, t) in enumerate(segments)]
    except Exception as exc:
        return [dict(asset.row, error=f"{type(exc).__name__}: {exc}")]
    return rows or [dict(asset.row, language=language)]


def _hear_together(model: Callable, batch: list[Heard], task: str) -> list[list[dict]]:
    """The rows of each asset of a batch; if the batch fails, each asset is tried alone."""
    lengths = np.array([h.samples.size for h in batch])
    padded = np.zeros((len(batch), lengths.max()), np.int16)
    for line, asset in zip(padded, batch):
        line[:asset.samples.size] = asset.samples
    try:
        results = list(model(padded, lengths, batch[0].rate, task))
        if len(results) != len(batch):
            raise ValueError(f"{len(results)} results for {len(batch)} assets")
    except Exception as exc:
        if len(batch) > 1:
            return [rows for asset in batch for rows in _hear_together(model, [asset], task)]
        return [[dict(batch[0].row, error=f"{type(exc).__name__}: {exc}")]]
    return [_segment_rows(asset, lambda: result) for asset, result in zip(batch, results)]


def _recognise(df: DataFrame, factory, task: str, conditioning: Conditioning, retries: int, delay_s: float,
               max_seconds: float | None, profile: ResourceProfile | None, batching: Batching | None) -> DataFrame:
    arrow_schema = to_arrow_schema(SEGMENT_SCHEMA)

    key = model_key(factory)

    def hear(batches: Iterator[pa.RecordBatch]) -> Iterator[Heard]:
        for batch in batches:
            for path, body in zip(batch.column("speech_path").to_pylist(), batch.column("content").to_pylist()):
                try:
                    header = S.read_wav_header(body)
                    if max_seconds is not None and header.n_frames / header.sample_rate > max_seconds:
                        continue
                    h, samples = S.decode_wav(body)
                except S.NoAudio:
                    continue
                audio = Audio(h.sample_rate, h.channels, h.sample_bits, samples)
                st = run_chain(audio, "band", conditioning)
                yield Heard({"path": path, "task": task, "audio_s": st.samples.size / st.rate}, st.samples, st.rate)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_model(factory, retries, delay_s, key=key)
        if batching is None:
            for asset in hear(batches):
                yield rows_to_batch(_segment_rows(asset, lambda: model(asset.samples, asset.rate, task)), arrow_schema)
        else:
            for group in similar_lengths(hear(batches), batching):
                for rows in _hear_together(model, group, task):
                    yield rows_to_batch(rows, arrow_schema)

    ship_package(df.sparkSession)
    return df.mapInArrow(run, SEGMENT_SCHEMA, profile=profile)


def transcribe_audio(blobs: DataFrame, durations: DataFrame | None, factory, max_seconds: float = 300.0,
                     conditioning: Conditioning = Conditioning(), retries: int = 5,
                     delay_s: float = 10.0, profile: ResourceProfile | None = None,
                     batching: Batching | None = None) -> DataFrame:
    """Speech recognition on conditioned audio of assets up to ``max_seconds``.

    The duration gate is read from each body's WAV header inside the task,
    before the samples are decoded, so an over-long asset never reaches
    the model and no body is joined or shuffled for it.  ``durations``
    (``path, has_audio, audio_s``) may narrow the assets further; its
    eligible paths are broadcast when a size check allows, else joined.
    Output rows have the raw segment shape (one per segment, a marker row
    when none, an error row on failure), keyed by the asset's ``.wav`` path.
    ``batching`` hands the model several assets at once.
    """
    from reelgrid.operators.audio import wav_path_of

    bodies = blobs.select("path", "content")
    if durations is not None:
        eligible = durations.filter(F.col("has_audio") & (F.col("audio_s") <= max_seconds)).select("path")
        bodies = bodies.join(bounded_broadcast(eligible), "path", "left_semi")
    keyed = ensure_parallelism(bodies.select(wav_path_of("path").alias("speech_path"), "content"),
                               "speech_path")
    return _recognise(keyed, factory, "transcribe", conditioning, retries, delay_s, max_seconds, profile, batching)


def translate_audio(blobs: DataFrame, gate: DataFrame, factory,
                    conditioning: Conditioning = Conditioning(), retries: int = 5,
                    delay_s: float = 10.0, profile: ResourceProfile | None = None,
                    batching: Batching | None = None) -> DataFrame:
    """Run the recogniser again with ``task='translate'`` on gated assets' audio.

    ``gate`` lists speech paths (``path``) whose transcript needs English;
    it is broadcast when a size check allows, so bodies are not shuffled.
    """
    from reelgrid.operators.audio import wav_path_of

    keyed = blobs.select(wav_path_of("path").alias("speech_path"), "content")
    wanted = bounded_broadcast(gate.select(F.col("path").alias("speech_path")).distinct())
    chosen = keyed.join(wanted, "speech_path", "left_semi")
    return _recognise(ensure_parallelism(chosen, "speech_path"), factory, "translate", conditioning,
                      retries, delay_s, None, profile, batching)


FRAME_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("frame_index", T.IntegerType()),
    T.StructField("width", T.IntegerType()), T.StructField("height", T.IntegerType()),
    T.StructField("rgb", T.BinaryType()), T.StructField("error", T.StringType())])


# Image bytes and rows that are handed on together.
FLUSH_BYTES = 32 << 20
FLUSH_ROWS = 4096


def extract_frames(blobs: DataFrame, steps: DataFrame, reader_factory, block_frames: int = 4096,
                   body_copies: int = 64, retries: int = 5, delay_s: float = 10.0,
                   by_path: bool = False, profile: ResourceProfile | None = None,
                   measure: Callable[[np.ndarray], object] | None = None,
                   measured: T.DataType = T.LongType()) -> DataFrame:
    """Decode the planned frames of each video as raw RGB images: one row per planned frame.

    ``steps`` holds ``path, step, frame_count, n_planned`` per video.  The
    plan is cut into blocks of ``block_frames`` frames; each block opens the
    file once, and blocks of one long video run in different tasks.  A frame
    that cannot be read, or any frame of a file that cannot be opened, gives a
    row with a null image and the error; the frames after it are still read.
    Images are handed on as they come, so a block may exceed any memory.

    The reader gets the file body, which travels with at most ``body_copies``
    (then longer) blocks of a video, or with ``by_path`` the file's path on
    storage every executor reaches; that is the form to use for large media.
    With ``measure`` the rows have its result for each image, of the type
    ``measured``, in a column of that name instead of the image.
    """
    per_block = F.lit(block_frames)
    if not by_path:
        per_block = F.greatest(per_block, F.ceil(F.col("n_planned") / F.lit(body_copies)))
    per_block = per_block.cast("bigint")
    n_blocks = F.ceil(F.col("n_planned") / per_block).cast("int")
    blocks = steps.where("n_planned > 0").select("path", "step", "frame_count", per_block.alias("per_block"),
                                                 F.explode(F.sequence(F.lit(0), n_blocks - 1)).alias("block"))
    spark = steps.sparkSession
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    if by_path:
        work = blocks.join(blobs.select("path"), "path", "left_semi").repartition(n, "path", "block")
    else:
        # The explicit count keeps adaptive execution from coalescing the
        # blocks of a long video back into one task.
        work = blocks.join(blobs.select("path", "content"), "path").repartition(n, "path", "block")
    schema = FRAME_SCHEMA
    if measure is not None:
        schema = T.StructType([T.StructField("measured", measured) if f.name == "rgb" else f for f in FRAME_SCHEMA])
    arrow_schema = to_arrow_schema(schema)
    key = model_key(reader_factory)

    def frames(reader, row: dict) -> Iterator[dict]:
        first = row["block"] * row["per_block"] * row["step"]
        stop = min(row["frame_count"], first + row["per_block"] * row["step"])
        read, unopened = None, None
        try:
            read = reader(row["path"] if by_path else row["content"])
        except Exception as exc:
            unopened = f"{type(exc).__name__}: {exc}"
        for index in range(first, stop, row["step"]):
            out = {"path": row["path"], "frame_index": index, "error": unopened}
            if read is not None:
                try:
                    rgb = np.ascontiguousarray(read(index), dtype=np.uint8)
                    out.update(height=rgb.shape[0], width=rgb.shape[1])
                    out.update(rgb=rgb.tobytes()) if measure is None else out.update(measured=measure(rgb))
                except Exception as exc:
                    out["error"] = f"{type(exc).__name__}: {exc}"
            yield out

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = load_model(reader_factory, retries, delay_s, key=key)
        rows, size = [], 0
        for batch in batches:
            for row in batch.to_pylist():
                for frame in frames(reader, row):
                    rows.append(frame)
                    size += len(frame.get("rgb") or b"")
                    if size >= FLUSH_BYTES or len(rows) >= FLUSH_ROWS:
                        yield pa.RecordBatch.from_pylist(rows, schema=arrow_schema)
                        rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema=arrow_schema)

    ship_package(work.sparkSession)
    return work.mapInArrow(run, schema, profile=profile)


OCR_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("frame_index", T.IntegerType()),
    T.StructField("line_idx", T.IntegerType()),
    T.StructField("box", T.ArrayType(T.ArrayType(T.DoubleType()))),
    T.StructField("text", T.StringType()), T.StructField("confidence", T.DoubleType()),
    T.StructField("error", T.StringType())])


def ocr_frames(frames: DataFrame, engine_factory, retries: int = 5, delay_s: float = 10.0,
               profile: ResourceProfile | None = None) -> DataFrame:
    """Text recognition on each frame after converting RGB to BGR.

    Output has the raw ``ocr_lines`` shape: a row per line, one row with
    null line fields for a frame without text, and an error row for a
    frame that failed to decode or to recognise.  Frames are processed in
    the partitions they arrive in; ``extract_frames`` already spreads them
    by block with an explicit count, and checking the count here would run
    the extraction twice.
    """
    arrow_schema = to_arrow_schema(OCR_SCHEMA)

    key = model_key(engine_factory)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        engine = load_model(engine_factory, retries, delay_s, key=key)
        for batch in batches:
            rows = []
            for fr in batch.to_pylist():
                base = {"path": fr["path"], "frame_index": fr["frame_index"]}
                if fr.get("error") is not None or fr["rgb"] is None:
                    rows.append(dict(base, error=fr.get("error") or "no frame"))
                    continue
                rgb = np.frombuffer(fr["rgb"], dtype=np.uint8).reshape(fr["height"], fr["width"], 3)
                bgr = np.ascontiguousarray(rgb[:, :, ::-1])
                try:
                    lines = list(engine(bgr))
                except Exception as exc:
                    rows.append(dict(base, error=f"{type(exc).__name__}: {exc}"))
                    continue
                if not lines:
                    rows.append(dict(base))
                for i, (box, text, conf) in enumerate(lines):
                    rows.append(dict(base, line_idx=i, box=[[float(v) for v in pt] for pt in box],
                                     text=text, confidence=float(conf)))
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema=arrow_schema)

    ship_package(frames.sparkSession)
    return frames.mapInArrow(run, OCR_SCHEMA, profile=profile)
