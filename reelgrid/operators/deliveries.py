"""Delivered videos: what a file holds, and which files share pictures or sound.

Pictures are compared by 64-bit hashes of sampled frames, sound by landmarks
and then by its exact correlation.  Both kinds of marks are plain tables that
later deliveries can be joined with.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from math import gcd

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from reelgrid.functions import quicktime
from reelgrid.functions import soundtracks as S
from reelgrid.functions.graphs import connected_components
from reelgrid.functions.joins import bounded_broadcast
from reelgrid.operators.audio import Decoder, map_audio, spread_paths
from reelgrid.operators.inference import extract_frames
from reelgrid.operators.video import frame_steps
from reelgrid.session import ship_package, work_path
from reelgrid.sources.ranges import StoredBody

# ------------------------------------------------------------------ probing

PROBE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("fps", T.DoubleType()), T.StructField("frame_count", T.IntegerType()),
    T.StructField("width", T.IntegerType()), T.StructField("height", T.IntegerType()), T.StructField("audio_codec", T.StringType()),
    T.StructField("container_s", T.DoubleType()), T.StructField("error", T.StringType())])


def probe_files(files: DataFrame, probe: Callable[[bytes], dict] = quicktime.probe, by_path: bool = False) -> DataFrame:
    """One row per file with the columns that frame plans read; an unreadable file has an error and nothing else.

    ``probe`` reads the format: it returns these columns for a file body or raises ValueError.
    With ``by_path`` it gets a ``StoredBody`` of the file at ``path``, of which it reads the slices it takes.
    """
    schema = to_arrow_schema(PROBE_SCHEMA)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for i, path in enumerate(batch.column("path").to_pylist()):
                row = {"path": path}
                try:
                    if by_path:
                        with StoredBody(path) as stored:
                            row |= probe(stored)
                    else:
                        body = batch.column("content")[i]
                        row |= probe(memoryview(body.as_buffer()) if body.is_valid else None)
                except ValueError as fault:
                    row["error"] = str(fault)
                rows.append(row)
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    ship_package(files.sparkSession)
    if by_path:
        return spread_paths(files.select("path")).mapInArrow(run, PROBE_SCHEMA)
    return files.select("path", "content").mapInArrow(run, PROBE_SCHEMA)


# ----------------------------------------------------------------- pictures


def stored_frame_reader() -> Callable[[str], Callable[[int], np.ndarray]]:
    """For ``extract_frames(..., by_path=True)``: reads a movie's index and the asked pictures, not its body."""
    open_movie = quicktime.frame_reader()
    return lambda path: open_movie(StoredBody(path))


GRID = 8
# Frames match when their hashes differ in at most this many bits; with one band more, a pair shares a band.
DIFFERING_BITS = 4


def block_sums(rgb: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """R + G + B summed over each of 8 by 8 blocks, and the blocks' areas; None under 8 pixels a side."""
    height, width = rgb.shape[:2]
    if min(height, width) < GRID:
        return None
    rows, columns = ([i * side // GRID for i in range(GRID + 1)] for side in (height, width))
    light = rgb.sum(axis=2, dtype=np.int64)
    sums = np.add.reduceat(np.add.reduceat(light, rows[:-1], axis=0), columns[:-1], axis=1)
    return sums, np.outer(np.diff(rows), np.diff(columns))


def picture_hash(rgb: np.ndarray) -> int | None:
    """One bit for each of 8 by 8 blocks: whether it is brighter than the blocks are on average.

    Block means are compared as whole numbers over a common denominator, so a
    brighter copy has the same hash.  A picture of equal blocks, or of under 8
    pixels a side, has none.
    """
    if (summed := block_sums(rgb)) is None:
        return None
    sums, areas = summed
    common = 1
    for area in set(areas.ravel().tolist()):
        common = common * area // gcd(common, area)
    blocks = [s * (common // a) for s, a in zip(sums.ravel().tolist(), areas.ravel().tolist())]
    if min(blocks) == max(blocks):
        return None
    total = sum(blocks)
    bits = sum(1 << i for i, b in enumerate(blocks) if GRID * GRID * b > total)
    return bits - (1 << 64) if bits >> 63 else bits


def hash_frames(files: DataFrame, probes: DataFrame, reader: Callable = quicktime.frame_reader) -> DataFrame:
    """``path``, ``hash`` and ``n``, the planned frames of the file that have this hash."""
    frames = extract_frames(files, frame_steps(probes), reader, measure=picture_hash)
    return frames.where("measured IS NOT NULL").groupBy("path", F.col("measured").alias("hash")).agg(F.count("*").alias("n"))


def _bands(value: Column, n: int) -> Column:
    """The 64 bits of a hash in ``n`` numbered bands."""
    edges = [i * 64 // n for i in range(n + 1)]
    mask = lambda a, b: F.shiftrightunsigned(value, a).bitwiseAND(F.lit((1 << b - a) - 1))
    return F.array(*[F.struct(F.lit(i).alias("number"), mask(a, b).alias("bits")) for i, (a, b) in enumerate(zip(edges, edges[1:]))])


def similar_hashes(hashes: DataFrame, bits: int = DIFFERING_BITS) -> DataFrame:
    """All ordered pairs ``hash``, ``other`` of the distinct hashes that differ in at most ``bits`` bits, equal ones included.

    A pair that differs in so few bits has one of ``bits + 1`` bands in common.
    Every hash is compared once, however many frames and files have it.
    """
    banded = hashes.select("hash").distinct().select("hash", F.explode(_bands(F.col("hash"), bits + 1)).alias("band"))
    other = banded.select(F.col("hash").alias("other"), "band")
    near = F.bit_count(F.col("hash").bitwiseXOR(F.col("other"))) <= bits
    return banded.join(other, "band").where(near).select("hash", "other").distinct()


def shared_footage(frames: DataFrame) -> DataFrame:
    """``path_a``, ``path_b``, ``n_a`` and ``n_b`` for every two files with a matching frame.

    ``frames`` is a stored table of ``hash_frames``.  ``n_a`` counts the frames
    of ``path_a`` that match any of ``path_b``, ``n_b`` the reverse.
    """
    store = work_path(frames.sparkSession, "similar-hashes")
    similar_hashes(frames).write.parquet(store)
    near = frames.sparkSession.read.parquet(store)
    others = frames.select(F.col("hash").alias("other"), F.col("path").alias("other_path"))
    matched = (frames.join(near, "hash").join(others, "other").where("path != other_path")
               .select("path", "other_path", "hash", "n").distinct())
    count = lambda mine: F.sum(F.when(mine, F.col("n")).otherwise(0))
    return (matched.groupBy(F.least("path", "other_path").alias("path_a"), F.greatest("path", "other_path").alias("path_b"))
            .agg(count(F.col("path") < F.col("other_path")).alias("n_a"), count(F.col("path") > F.col("other_path")).alias("n_b")))


def ad_versions(files: DataFrame, frames: DataFrame, share: float = 0.5) -> DataFrame:
    """One row per file: ``path``, ``n_hashed``, ``ad_id`` (the group's smallest path) and ``n_versions``.

    Files are versions of one advert when at least ``share`` of the frames of
    either match the other, or when such links join them through others.
    Files with the same frames, such as copies, are compared as one.
    """
    spark = files.sparkSession
    marks = F.array_sort(F.collect_list(F.struct("hash", "n")))
    store = work_path(spark, "film-classes")
    frames.groupBy("path").agg(F.sum("n").alias("n_hashed"), F.sha2(marks.cast("string"), 256).alias("film")).write.parquet(store)
    hashed = spark.read.parquet(store)
    store = work_path(spark, "films")
    hashed.groupBy("film").agg(F.min("path").alias("path"), F.first("n_hashed").alias("n_hashed")).write.parquet(store)
    films = spark.read.parquet(store)
    pairs = shared_footage(frames.join(films.select("path"), "path", "left_semi"))
    size = lambda side: films.select(F.col("path").alias(f"path_{side}"), F.col("n_hashed").alias(f"size_{side}"))
    links = (pairs.join(size("a"), "path_a").join(size("b"), "path_b")
             .where((F.col("n_a") >= share * F.col("size_a")) | (F.col("n_b") >= share * F.col("size_b"))))
    groups = connected_components(links.select(F.col("path_a").alias("a"), F.col("path_b").alias("b")))
    named = films.join(groups, F.col("path") == F.col("id"), "left").select("film", F.coalesce("component", "path").alias("ad_id"))
    store = work_path(spark, "versions")
    (files.select("path").join(hashed, "path", "left").join(bounded_broadcast(named), "film", "left")
     .select("path", F.coalesce("n_hashed", F.lit(0)).cast("long").alias("n_hashed"), F.coalesce("ad_id", "path").alias("ad_id")).write.parquet(store))
    versions = spark.read.parquet(store)
    return (versions.join(bounded_broadcast(versions.groupBy("ad_id").agg(F.count("*").alias("n_versions"))), "ad_id")
            .select("path", "n_hashed", "ad_id", "n_versions"))


# -------------------------------------------------------------------- shots

# A shot begins where the blocks' light changes by more than this on average, of at most 765.
SHOT_DISTANCE = 30.0
# Frames of one film that are compared in one task.
FRAMES_PER_BLOCK = 4096


def block_means(rgb: np.ndarray) -> list[float] | None:
    summed = block_sums(rgb)
    return None if summed is None else (summed[0] / summed[1]).ravel().tolist()


def frame_light(files: DataFrame, probes: DataFrame, reader: Callable = quicktime.frame_reader) -> DataFrame:
    """``path``, ``frame_index`` and ``light``, the mean light of 8 by 8 blocks, of every frame that can be decoded."""
    every = probes.where("error IS NULL AND frame_count > 0").select("path", F.lit(1).alias("step"), "frame_count", F.col("frame_count").alias("n_planned"))
    frames = extract_frames(files, every, reader, measure=block_means, measured=T.ArrayType(T.DoubleType()))
    return frames.where("measured IS NOT NULL").select("path", "frame_index", F.col("measured").alias("light"))


def shots(light: DataFrame, probes: DataFrame) -> DataFrame:
    """The shots of every film, from a stored table of ``frame_light``.

    A long film is compared in blocks of frames.  The first frame of a block
    is compared with the last one of the block before, of which only that
    frame is kept.
    """
    frames = light.select("path", F.floor(F.col("frame_index") / FRAMES_PER_BLOCK).alias("block"), F.struct("frame_index", "light").alias("frame"))
    ends = frames.groupBy("path", "block").agg(F.max_by("frame", "frame.frame_index").alias("last"))
    by_path = Window.partitionBy("path")
    ends = ends.select("path", "block", "last", F.lag("last").over(by_path.orderBy("block")).alias("carried"))
    within = F.lag("frame").over(Window.partitionBy("path", "block").orderBy("frame.frame_index"))
    steps = frames.withColumn("within", within).join(ends.drop("last"), ["path", "block"]).withColumn("before", F.coalesce("within", "carried"))
    changes = F.zip_with("frame.light", "before.light", lambda a, b: F.abs(a - b))
    distance = F.aggregate(changes, F.lit(0.0), lambda total, x: total + x) / GRID ** 2
    begins = (steps.where(F.col("before").isNull() | (distance > SHOT_DISTANCE))
              .select("path", F.col("frame.frame_index").alias("first_frame"), F.col("before.frame_index").alias("before")))
    order = by_path.orderBy("first_frame")
    films = (ends.groupBy("path").agg(F.max("last.frame_index").alias("final"))
             .join(probes.select("path", "fps", "frame_count"), "path"))
    cut = begins.select("path", (F.row_number().over(order) - 1).alias("shot"), "first_frame",
                        F.lead("before").over(order).alias("last_frame"), F.lead("first_frame").over(order).alias("next"))
    return cut.join(films, "path").select(
        "path", "shot", "first_frame", F.coalesce("last_frame", "final").alias("last_frame"),
        (F.col("first_frame") / F.col("fps")).alias("start_s"), (F.coalesce("next", "frame_count") / F.col("fps")).alias("end_s"))


# -------------------------------------------------------------------- sound

SIGNAL_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("start_s", T.DoubleType()), T.StructField("samples", T.ArrayType(T.ShortType())),
    T.StructField("hashes", T.ArrayType(T.LongType())), T.StructField("times", T.ArrayType(T.DoubleType()))])
# Landmarks that must agree on the shift between two soundtracks, which is told apart in steps of half a second.
LEAST_COMMON = 2
SHIFT_S = 0.5


def soundtrack_signals(files: DataFrame, decoder: Decoder = quicktime.decode_sound, every_file: bool = False) -> DataFrame:
    """The comparable signal and the landmarks of every soundtrack that is not silent.

    With ``every_file`` the others have a row too, with nothing but their path.
    """
    def kernel(path, audio, error):
        if audio is None or not audio.samples.any():
            if every_file:
                yield {"path": path}
            return
        x, start_s = S.comparable(audio.samples, audio.channels, audio.sample_rate)
        if len(x) or every_file:
            hashes, times = S.landmarks(x)
            yield {"path": path, "start_s": start_s, "samples": x, "hashes": hashes, "times": times}
    return map_audio(files, kernel, SIGNAL_SCHEMA, decoder=decoder)


def landmark_rows(signals: DataFrame) -> DataFrame:
    """``path``, ``hash`` and ``at_s`` (without leading silence) of every landmark."""
    return signals.select("path", F.explode(F.arrays_zip("hashes", "times")).alias("x")).select(
        "path", F.col("x.hashes").alias("hash"), F.col("x.times").alias("at_s"))


def common_landmarks(landmarks: DataFrame, stored: DataFrame) -> DataFrame:
    """``path_a`` (in ``stored``), ``path_b`` (in ``landmarks``) and ``n_common``: landmarks that agree on one shift."""
    a = stored.select(F.col("path").alias("path_a"), "hash", F.col("at_s").alias("at_a"))
    b = landmarks.select(F.col("path").alias("path_b"), "hash", F.col("at_s").alias("at_b"))
    shift = F.floor((F.col("at_b") - F.col("at_a")) / SHIFT_S + 0.5)
    votes = a.join(b, "hash").where("path_a != path_b").groupBy("path_a", "path_b", shift.alias("shift")).agg(F.count("*").alias("n"))
    return votes.groupBy("path_a", "path_b").agg(F.max("n").alias("n_common")).where(F.col("n_common") >= LEAST_COMMON)


def correlated(pairs: DataFrame, signals_a: DataFrame, signals_b: DataFrame, least: float = 0.7) -> DataFrame:
    """Those of ``pairs`` whose sounds correlate by at least ``least``, with ``offset_s``: time in b minus time in a."""
    side = lambda signals, s: signals.select(*[F.col(c).alias(f"{c}_{s}") for c in ("path", "start_s", "samples")])
    both = pairs.join(side(signals_a, "a"), "path_a").join(side(signals_b, "b"), "path_b")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for i in range(batch.num_rows):
                row = {c: batch.column(c)[i].as_py() for c in ("path_a", "path_b", "n_common", "start_s_a", "start_s_b")}
                a, b = (batch.column(c)[i].values.to_numpy(zero_copy_only=False) for c in ("samples_a", "samples_b"))
                score, shift = S.correlation(a, b)
                if score >= least:
                    offset = shift + row["start_s_b"] - row["start_s_a"]
                    rows.append({k: row[k] for k in ("path_a", "path_b", "n_common")} | {"offset_s": offset})
            yield pa.RecordBatch.from_pylist(rows, schema=_MATCHES)

    ship_package(pairs.sparkSession)
    return both.mapInArrow(run, "path_a string, path_b string, n_common long, offset_s double")


_MATCHES = pa.schema([("path_a", pa.string()), ("path_b", pa.string()), ("n_common", pa.int64()), ("offset_s", pa.float64())])
