"""When adverts were aired: finding soundtracks inside recordings of any length.

A recording is a table of numbered chunks, so no task holds it whole.
Landmarks of the chunks vote for places where an advert may begin; the exact
correlation with the stretch around such a place decides.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelgrid.functions import soundtracks as S
from reelgrid.functions.joins import bounded_broadcast
from reelgrid.operators.deliveries import LEAST_COMMON, SHIFT_S
from reelgrid.session import ship_package, shuffles_removed, work_path

# Samples of a chunk, all but the last of a recording: 30 seconds.
CHUNK = 30 * S.RATE
# A landmark spans this many samples; each chunk is read on by as many, so that none is lost between two.
SPAN = (2 * S.APART + S.LATEST) * S.HOP + S.WINDOW


def chunk_landmarks(chunks: DataFrame) -> DataFrame:
    """``recording``, ``hash`` and ``at_s`` of every landmark of the recordings."""
    next_start = chunks.select("recording", (F.col("chunk") - 1).alias("chunk"), F.slice("samples", 1, SPAN).alias("after"))
    whole = chunks.join(next_start, ["recording", "chunk"], "left")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                hashes, times = S.landmarks(batch.column("samples")[i].values.to_numpy(zero_copy_only=False))
                hashes, times = hashes[times < CHUNK / S.RATE], times[times < CHUNK / S.RATE]  # the rest are the next chunk's
                fixed = [pa.repeat(batch.column(c)[i], len(hashes)) for c in ("recording", "start_s")]
                yield pa.RecordBatch.from_arrays([fixed[0], pa.array(hashes, pa.int64()), pa.array(times + batch.column("start_s")[i].as_py(), pa.float64())],
                                                 ["recording", "hash", "at_s"])

    ship_package(chunks.sparkSession)
    rows = whole.select("recording", (F.col("chunk") * (CHUNK / S.RATE)).alias("start_s"),
                        F.concat("samples", F.coalesce("after", F.array().cast("array<smallint>"))).alias("samples"))
    return rows.mapInArrow(run, f"recording {chunks.schema['recording'].dataType.simpleString()}, hash long, at_s double")


def find_airings(chunks: DataFrame, signals: DataFrame, landmarks: DataFrame, least: float = 0.7) -> DataFrame:
    """``recording``, ``path`` and ``start_s``, the recording's second on which the advert's own second 0 falls.

    ``chunks`` has ``recording``, ``chunk`` (from 0) and ``samples``, ``CHUNK``
    mono samples at ``soundtracks.RATE``; ``signals`` and ``landmarks`` are
    stored tables of the adverts.  Airings correlate by at least ``least``; those
    of one advert are over a second apart.
    """
    spark = chunks.sparkSession
    heard = chunk_landmarks(chunks).withColumnRenamed("at_s", "heard_s")
    place = F.floor((F.col("heard_s") - F.col("at_s")) / SHIFT_S + 0.5).alias("place")
    votes = heard.join(landmarks, "hash").groupBy("recording", "path", place).count().where(F.col("count") >= LEAST_COMMON)
    store = work_path(spark, "airing-places")
    # The stretch reaches a step beyond the advert on both sides.
    first = F.greatest(F.lit(0), ((F.col("place") - 1) * SHIFT_S * S.RATE).cast("long"))
    last = (F.col("place") + 1) * SHIFT_S * S.RATE + F.col("n")
    sizes = signals.select("path", F.size("samples").alias("n"))
    with shuffles_removed(spark):
        (votes.select("recording", "path", "place").join(sizes, "path").withColumn("first", first).withColumn("last", last)
         .where("last > first").write.parquet(store))
    places = spark.read.parquet(store)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, starts = np.zeros(batch.num_rows), np.zeros(batch.num_rows)
            for i in range(batch.num_rows):
                advert, stretch = (batch.column(c)[i].values.to_numpy(zero_copy_only=False) for c in ("samples", "stretch"))
                scores[i], shift = S.correlation(advert, stretch)
                starts[i] = batch.column("first")[i].as_py() / S.RATE + shift - batch.column("silence_s")[i].as_py()
            found = pa.RecordBatch.from_arrays([batch.column("recording"), batch.column("path"), pa.array(starts), pa.array(scores)],
                                               ["recording", "path", "start_s", "score"])
            yield found.filter(pa.array(scores >= least))

    def compared(places: DataFrame) -> DataFrame:
        """Those of ``places`` where the advert is heard, after cutting the stretch around each out of the chunks."""
        needed = bounded_broadcast(places.withColumn("chunk", F.explode(F.sequence(F.floor(F.col("first") / CHUNK), F.floor(F.col("last") / CHUNK)))))
        start = F.greatest(F.lit(0), F.col("first") - F.col("chunk") * CHUNK)
        length = F.greatest(F.lit(0), F.col("last") - F.col("chunk") * CHUNK - start)
        parts = (chunks.join(needed, ["recording", "chunk"])
                 .select("recording", "path", "place", "first", "chunk", F.slice("samples", (start + 1).cast("int"), length.cast("int")).alias("part")))
        stretches = parts.groupBy("recording", "path", "place", "first").agg(F.array_sort(F.collect_list(F.struct("chunk", "part"))).alias("parts"))
        both = (stretches.select("recording", "path", "first", F.flatten("parts.part").alias("stretch"))
                .join(signals.select("path", "samples", F.col("start_s").alias("silence_s")), "path"))
        return both.mapInArrow(run, f"recording {chunks.schema['recording'].dataType.simpleString()}, path string, start_s double, score double")

    # Popular adverts have many places, whose stretches hold far more sound than the recordings.  They are cut
    # in rounds, each of about as many samples as the adverts have, and a round's shuffle files go before the next.
    n_rounds = max(1, ceil((places.agg(F.sum("n")).first()[0] or 0) / max(1, sizes.agg(F.sum("n")).first()[0] or 0)))
    store = work_path(spark, "airing-matches")
    for k in range(n_rounds):
        with shuffles_removed(spark):
            compared(places.where(F.pmod(F.xxhash64("recording", "path", "place"), F.lit(n_rounds)) == k)).write.mode("append").parquet(store)
    matches = spark.read.parquet(store)
    order = Window.partitionBy("recording", "path").orderBy("start_s")
    apart = F.coalesce(F.col("start_s") - F.lag("start_s").over(order) > 1, F.lit(True)).cast("int")
    airing = F.sum("apart").over(order.rowsBetween(Window.unboundedPreceding, 0))
    return (matches.withColumn("apart", apart).withColumn("airing", airing).groupBy("recording", "path", "airing")
            .agg(F.max_by("start_s", F.struct("score", "start_s")).alias("start_s")).drop("airing"))
