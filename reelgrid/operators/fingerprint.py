"""Audio fingerprints: spectral peaks paired into landmark hashes.

The scheme is the peak-pair method of A. Wang, "An Industrial-Strength
Audio Search Algorithm" (ISMIR 2003), expressed relationally:

* spectra       - one row per (asset, frame) of short-time power spectra
* local peaks   - cells equal to the max of their 30 x 30 neighbourhood
* top-k         - each asset keeps ``cells // 1125`` strongest peaks
* pairs         - every anchor with every peak 1..10 frames later and
                  within +-400 bins: a band self-join on (asset, bucket)
* landmarks     - integer hash of (anchor bin, target bin, frame gap)
                  with the anchor's time in seconds

Dense spectra are 4,411 cells per 0.175 s, far too many rows to explode,
so ``fingerprint_audio`` computes spectra and peaks in one Arrow pass and
only peaks enter Spark.  The window form of ``local_peaks`` serves callers
that already hold a grid, and cross-checks the fused pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelgrid.functions import signal as S
from reelgrid.operators.audio import Conditioning, fingerprint_input, map_audio, run_chain


class ZoneParams:
    """Target zone and neighbourhood on the frame/bin grid (defaults: 44.1 kHz)."""

    def __init__(self, box: int = 30, min_dt: int = 1, max_dt: int = 10, max_df: int = 400,
                 grid: S.SpectrumGrid = S.SpectrumGrid()):
        self.box, self.min_dt, self.max_dt, self.max_df, self.grid = box, min_dt, max_dt, max_df, grid

    @property
    def dt_bits(self) -> int:
        return max(1, self.max_dt.bit_length())

    @property
    def f_bits(self) -> int:
        return max(1, (self.grid.n_bins - 1).bit_length())


DEFAULT_ZONE = ZoneParams()


def local_peaks(spectra: DataFrame, key: str = "key", box: int = 30) -> DataFrame:
    """Cells equal to the maximum of their ``box`` x ``box`` neighbourhood.

    ``spectra`` has ``key, t_idx, power array<double>`` (a frame's bins);
    frames with no row count as zeros.  The neighbourhood spans offsets
    ``-box//2 .. box//2 - 1`` on both axes, outside cells counting as 0,
    and every tied cell with positive power qualifies.  The bin pass runs
    inside each frame's array; the frame pass is a range window over each
    (key, bin) column, so the grid spreads over ``n_bins`` partitions keys.
    """
    before, after = box // 2, box - box // 2 - 1
    n = F.size("power")

    def bin_max(_x: Column, i: Column) -> Column:
        lo = F.greatest(i - before, F.lit(0))
        hi = F.least(i + after, n - 1)
        return F.array_max(F.slice("power", lo + 1, hi - lo + 1))

    with_fmax = spectra.select(key, "t_idx", F.arrays_zip(
        F.col("power").alias("power"), F.transform("power", bin_max).alias("fmax")).alias("cells"))
    cells = with_fmax.select(key, "t_idx", F.posexplode("cells").alias("f_idx", "cell")).select(
        key, "t_idx", F.col("f_idx").cast("int"), F.col("cell.power").alias("power"),
        F.col("cell.fmax").alias("fmax"))
    w = Window.partitionBy(key, "f_idx").orderBy("t_idx").rangeBetween(-before, after)
    with_max = cells.withColumn("_max2d", F.max("fmax").over(w))
    return with_max.filter((F.col("power") > 0) & (F.col("power") == F.col("_max2d"))).select(
        key, "t_idx", "f_idx", "power")


def rank_peaks(peaks: DataFrame, key: str = "key") -> DataFrame:
    """Rank peaks within their key: power descending, then f_idx, then t_idx."""
    w = Window.partitionBy(key).orderBy(F.col("power").desc(), F.col("f_idx"), F.col("t_idx"))
    return peaks.withColumn("rank", F.row_number().over(w))


# Slices of peak power to each doubling, for ranking a long asset's peaks in many tasks.
POWER_SLICES = 64


def keep_strongest(peaks: DataFrame, budget: Column, key: str = "key") -> DataFrame:
    """The ``budget`` strongest peaks of each key with their ``rank``, ordered as by ``rank_peaks``.

    ``budget`` is the same for all peaks of a key.  Peaks are counted by slices of power; a slice begins
    at the rank that the stronger ones leave, and those beyond the budget are dropped before any
    sort.  So an asset with millions of peaks is ranked slice by slice in many tasks; only peaks of
    nearly equal power share one.  ``peaks`` is read twice: store it first where it is costly to make.
    """
    power_slice = F.coalesce(F.floor(F.log2("power") * POWER_SLICES), F.lit(-1 << 40))  # no power: last
    sliced = peaks.withColumn("_slice", F.struct(F.col(key).alias("key"), power_slice.alias("level")))
    sizes = sliced.groupBy("_slice").agg(F.count("*").alias("n"), F.first(budget).alias("_budget"))
    stronger = Window.partitionBy("_slice.key").orderBy(F.desc("_slice.level")).rowsBetween(Window.unboundedPreceding, -1)
    begins = sizes.select("_slice", "_budget", F.coalesce(F.sum("n").over(stronger), F.lit(0)).alias("_before"))
    kept = sliced.join(begins.where("_before < _budget"), "_slice")
    order = Window.partitionBy("_slice").orderBy(F.desc("power"), "f_idx", "t_idx")
    ranked = kept.withColumn("rank", (F.col("_before") + F.row_number().over(order)).cast("int"))
    return ranked.where("rank <= _budget").drop("_slice", "_budget", "_before")


def strongest_peaks(peaks: DataFrame, n_cells: Column, key: str = "key", box: int = 30,
                    efficiency: float = 0.8) -> DataFrame:
    """Each key's strongest peaks, up to ``int(n_cells / box^2 * efficiency)``."""
    if box == 30 and efficiency == 0.8:
        budget = F.floor(n_cells / F.lit(1125))
    else:
        budget = F.floor(n_cells / F.lit(box * box) * F.lit(efficiency))
    return keep_strongest(peaks, budget, key).select(key, "rank", "t_idx", "f_idx", "power")


# Width of a join bucket in target zones: wide ones copy an anchor into fewer buckets, narrow ones meet fewer peaks.
ZONES_PER_BUCKET = {"time": 2, "band": 4}


def pair_peaks(peaks: DataFrame, key: str = "key", zone: ZoneParams = DEFAULT_ZONE) -> DataFrame:
    """Every (anchor, target) pair of one key's peaks inside the target zone.

    A band join: targets sit in one bucket of frames and bins; an anchor probes
    those that its zone touches, 1 to 4.  The equi-join on (key, buckets) finds
    every pair exactly once and spreads a long asset over many join keys.
    Fan-out is not capped.
    Carries ``rank`` as anchor and target rank when the input has it.
    """
    frames, bins = zone.max_dt * ZONES_PER_BUCKET["time"], max(1, zone.max_df * ZONES_PER_BUCKET["band"])

    def touched(first: Column, last: Column, width: int) -> Column:
        return F.explode(F.sequence(F.floor(first / width), F.floor(last / width)))

    has_rank = "rank" in peaks.columns
    rank = F.col("rank") if has_rank else F.lit(None).cast("int")
    t, f = F.col("t_idx"), F.col("f_idx")
    anchors = peaks.select(F.col(key).alias("_k"), t.alias("t1"), f.alias("f1"), rank.alias("anchor_rank"),
                           touched(t + zone.min_dt, t + zone.max_dt, frames).alias("_time"))
    anchors = anchors.select("*", touched(F.col("f1") - zone.max_df, F.col("f1") + zone.max_df, bins).alias("_band"))
    targets = peaks.select(F.col(key).alias("_k"), t.alias("t2"), f.alias("f2"), rank.alias("target_rank"),
                           F.floor(t / frames).alias("_time"), F.floor(f / bins).alias("_band"))
    dt = F.col("t2") - F.col("t1")
    joined = anchors.join(targets, ["_k", "_time", "_band"]).filter(
        dt.between(zone.min_dt, zone.max_dt) & (F.abs(F.col("f2") - F.col("f1")) <= zone.max_df))
    return joined.select(F.col("_k").alias(key), "t1", "f1", "t2", "f2", "anchor_rank", "target_rank")


def landmark_hashes(pairs: DataFrame, key: str = "key", zone: ZoneParams = DEFAULT_ZONE) -> DataFrame:
    """Integer landmark hash and anchor time of each pair.

    ``hash = f1 << (f_bits + dt_bits) | f2 << dt_bits | dt`` — 30 bits at
    the defaults and collision-free; it depends on bins and the frame gap
    only, so shifting an asset in time leaves its hashes unchanged.
    """
    g = zone.grid
    dt = (F.col("t2") - F.col("t1")).cast("int")
    h = (F.shiftleft(F.col("f1").cast("bigint"), zone.f_bits + zone.dt_bits)
         + F.shiftleft(F.col("f2").cast("bigint"), zone.dt_bits) + dt.cast("bigint"))
    offset = (F.lit(g.nperseg / 2) + F.lit(g.hop) * F.col("t1")) / F.lit(float(g.rate))
    return pairs.select(key, "t1", "f1", "t2", "f2", dt.alias("dt"), h.alias("hash"),
                        offset.alias("offset_s"), "anchor_rank", "target_rank")


def collect_fingerprints(landmarks: DataFrame, keys: DataFrame, key: str = "key") -> DataFrame:
    """Each key's landmarks as ``(hash, offset_s)``, by anchor then target rank.

    ``keys`` lists every key that has peaks; one without pairs gets ``[]``.
    A key's list is bounded by its duration (peak budget times zone size).
    """
    per_key = landmarks.groupBy(key).agg(F.array_sort(F.collect_list(F.struct(
        "anchor_rank", "target_rank", "hash", "offset_s"))).alias("_l"))
    listed = keys.select(key).distinct().join(per_key, key, "left")
    empty = F.array().cast("array<struct<hash:bigint,offset_s:double>>")
    fps = F.coalesce(F.transform("_l", lambda x: F.struct(x["hash"].alias("hash"),
                                                          x["offset_s"].alias("offset_s"))), empty)
    return listed.select(key, fps.alias("fingerprints"), F.size(fps).cast("int").alias("n_landmarks"))


PEAK_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("n_frames", T.IntegerType()),
    T.StructField("t_idx", T.IntegerType()), T.StructField("f_idx", T.IntegerType()),
    T.StructField("power", T.DoubleType()), T.StructField("rank", T.IntegerType())])


def audio_peaks(blobs: DataFrame, conditioning: Conditioning | None = None,
                zone: ZoneParams = DEFAULT_ZONE) -> DataFrame:
    """Ranked strongest spectral peaks of each staged file, in one Arrow pass.

    The audio is decoded (and conditioned, when ``conditioning`` is given),
    then downmixed, resampled to 44.1 kHz and peak-normalised; spectra and
    local maxima are computed block by block and only the asset's
    ``cells // 1125`` strongest peaks leave the worker.
    """
    grid = zone.grid

    def kernel(path, audio, error):
        if audio is None:
            return
        samples, channels, rate = audio.samples, audio.channels, audio.sample_rate
        if conditioning is not None:
            st = run_chain(audio, "band", conditioning)
            samples, channels, rate = st.samples, 1, st.rate
        x = fingerprint_input(samples, channels, rate, target_rate=grid.rate)
        n, t, f, p, rank = S.strongest_local_peaks(x, grid, zone.box)
        for i in range(t.size):
            yield {"path": path, "n_frames": n, "t_idx": int(t[i]), "f_idx": int(f[i]),
                   "power": float(p[i]), "rank": int(rank[i])}

    return map_audio(blobs, kernel, PEAK_SCHEMA)


def fingerprint_audio(blobs: DataFrame, conditioning: Conditioning | None = None,
                      zone: ZoneParams = DEFAULT_ZONE) -> DataFrame:
    """Landmarks of every staged file: ``path, t1, f1, t2, f2, dt, hash, offset_s, ranks``."""
    peaks = audio_peaks(blobs, conditioning, zone)
    pairs = pair_peaks(peaks, "path", zone)
    return landmark_hashes(pairs, "path", zone)


PEAK_STRUCT = T.StructType([T.StructField("t_idx", T.IntegerType()), T.StructField("f_idx", T.IntegerType()),
                            T.StructField("power", T.DoubleType()), T.StructField("rank", T.IntegerType())])

SUMMARY_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("content_hash", T.StringType()),
    T.StructField("has_audio", T.BooleanType()), T.StructField("sample_rate", T.IntegerType()),
    T.StructField("channels", T.IntegerType()), T.StructField("n_frames", T.LongType()),
    T.StructField("audio_s", T.DoubleType()), T.StructField("dbfs", T.DoubleType()),
    T.StructField("spectrum_frames", T.IntegerType()),
    T.StructField("peaks", T.ArrayType(PEAK_STRUCT)), T.StructField("error", T.StringType())])


def audio_summary(blobs: DataFrame, conditioning: Conditioning | None = Conditioning(),
                  zone: ZoneParams = DEFAULT_ZONE) -> DataFrame:
    """One pass over each staged body: digest, audio facts and ranked peaks.

    Reading a body once for everything keeps large media from being
    scanned by several jobs.  ``peaks`` holds at most the asset's peak
    budget, so the per-row list is bounded by the asset's duration.
    """
    from reelgrid.functions.hashing import blake2b_hex_bytes

    grid = zone.grid

    def kernel(path, audio, error, body):
        row = {"path": path, "content_hash": blake2b_hex_bytes(bytes(body) if body is not None else None),
               "has_audio": audio is not None, "n_frames": 0, "audio_s": 0.0, "peaks": [], "error": error}
        if audio is not None:
            row.update(sample_rate=audio.sample_rate, channels=audio.channels, n_frames=audio.n_frames,
                       audio_s=audio.seconds, dbfs=S.level_dbfs(audio.samples))
            samples, channels, rate = audio.samples, audio.channels, audio.sample_rate
            if conditioning is not None:
                st = run_chain(audio, "band", conditioning)
                samples, channels, rate = st.samples, 1, st.rate
            x = fingerprint_input(samples, channels, rate, target_rate=grid.rate)
            n, t, f, p, rank = S.strongest_local_peaks(x, grid, zone.box)
            row["spectrum_frames"] = n
            row["peaks"] = [{"t_idx": int(t[i]), "f_idx": int(f[i]), "power": float(p[i]),
                             "rank": int(rank[i])} for i in range(t.size)]
        yield row

    return map_audio(blobs, kernel, SUMMARY_SCHEMA, with_body=True)


def summary_peaks(summary: DataFrame) -> DataFrame:
    """The ranked peaks of an ``audio_summary`` as rows."""
    return summary.select("path", F.explode("peaks").alias("p")).select(
        "path", "p.t_idx", "p.f_idx", "p.power", "p.rank")
