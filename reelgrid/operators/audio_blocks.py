"""Long audio computed block by block across tasks: fingerprints, spectra, conditioning.

The fused per-asset pass (``fingerprint.audio_summary``) keeps an asset in
one task, so one long capture becomes a straggler and its whole signal
sits in one Python worker.  Here an asset's signal is cut into blocks of
``block_frames`` spectrogram frames and the costly work (resampling, the
band filter, spectra and 2-D local maxima) runs per block, in parallel:

1. ``split_audio``: per staged body, decode and apply the cheap whole-asset
   steps (level, downmix, gain, normalise).  An asset that fits in one
   block - nearly every creative - is finished right there, in the same
   single pass as ``audio_summary``; a longer one emits one row per block
   holding the source samples that block needs, halo included.
2. ``block_levels``: per block, the later signal over the block's own
   samples and its absolute peak.  The asset's peak is a ``max`` over its
   blocks, which fixes the fingerprint normalisation factor.
3. ``block_candidates``: per block, the normalised spectra of its frames
   plus 15 frames of context before and 14 after, and the local maxima of
   its own frames, cut to the asset's peak budget.
4. ``rank_candidates``: each asset keeps its strongest ``cells // 1125``
   peaks, ranked by slices of power.

The same blocks serve ``spectrogram_table`` (spectra of each block's own
frames) and ``conditioned_audio`` (each block's own conditioned samples,
concatenated per asset only at the end, as its output requires).

Every range is computed with the pieces and arithmetic of the whole-asset
pass, so the results equal it exactly, whatever the block size.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from reelgrid.functions import signal as S
from reelgrid.functions.hashing import blake2b_hex_bytes
from reelgrid.operators.audio import (Conditioning, Decoder, ensure_parallelism, map_audio, rows_to_batch,
                                      run_chain)
from reelgrid.operators.fingerprint import DEFAULT_ZONE, ZoneParams, keep_strongest
from reelgrid.session import ship_package
from reelgrid.sources.tables import write_large_rows

# About 30 s of 44.1 kHz audio per block (a row of at most 1.5 million
# source samples at 48 kHz); the halo is 29 frames.
BLOCK_FRAMES = 171
# Level rows (path, block, peak: about 100 bytes each) broadcast up to this
# many; they exist only for assets longer than one block.
MAX_BROADCAST_LEVEL_ROWS = 500_000
FINGERPRINT_HEADROOM_DB = 0.1


# ------------------------------------------------------ local signal steps

@dataclass(frozen=True)
class Resample:
    """Linear resampling from ``rate`` to ``target``."""

    rate: int
    target: int

    def out_len(self, n: int) -> int:
        return n if self.rate == self.target or n == 0 else -(-n * self.target // self.rate)

    def need(self, n: int, lo: int, hi: int) -> tuple[int, int]:
        return S.resample_input_range(n, self.rate, self.target, lo, hi)

    def run(self, x: np.ndarray, x_start: int, n: int, lo: int, hi: int) -> np.ndarray:
        return S.resample_range(x, x_start, n, self.rate, self.target, lo, hi)


@dataclass(frozen=True)
class BandFilter:
    """Low-pass then high-pass at ``rate``, from rest at the asset's start."""

    rate: int
    low_pass_hz: float
    high_pass_hz: float
    family: str

    def _key(self) -> tuple:
        return (int(self.rate), float(self.low_pass_hz), float(self.high_pass_hz), self.family)

    def out_len(self, n: int) -> int:
        return n

    def need(self, n: int, lo: int, hi: int) -> tuple[int, int]:
        h = S.band_impulse(*self._key())
        return (lo, hi) if h is None else S.convolve_input_range(n, h.size, lo, hi)

    def run(self, x: np.ndarray, x_start: int, n: int, lo: int, hi: int) -> np.ndarray:
        h = S.band_impulse(*self._key())
        if h is None:
            return x[lo - x_start: hi - x_start].astype(np.int16, copy=False)
        hf = S.band_spectrum(*self._key(), S.overlap_add_size(n, h.size))
        return S.to_int16(S.convolve_range(x.astype(np.float64), x_start, n, h, lo, hi, hf=hf))


def fingerprint_steps(rate: int, conditioning: Conditioning | None, target_rate: int) -> list:
    """Local steps between the whole-asset signal and the fingerprint input.

    They mirror ``run_chain(..., "band")`` followed by ``fingerprint_input``
    (whose downmix is a no-op on mono audio).
    """
    c = conditioning
    if c is None:
        return [Resample(rate, target_rate)]
    if c.normalize:
        return [Resample(rate, c.target_rate),
                BandFilter(c.target_rate, c.low_pass_hz, c.high_pass_hz, c.filter_family),
                Resample(c.target_rate, target_rate)]
    return [BandFilter(rate, c.low_pass_hz, c.high_pass_hz, c.filter_family), Resample(rate, target_rate)]


def stage_lengths(steps: list, n0: int) -> list[int]:
    lengths = [n0]
    for step in steps:
        lengths.append(step.out_len(lengths[-1]))
    return lengths


def needed_ranges(steps: list, lengths: list[int], lo: int, hi: int) -> list[tuple[int, int]]:
    """Range of every stage's signal needed for final samples ``lo .. hi-1``."""
    ranges = [(lo, hi)]
    for step, n_in in zip(reversed(steps), reversed(lengths[:-1])):
        ranges.append(step.need(n_in, *ranges[-1]))
    return ranges[::-1]


def run_steps(steps: list, lengths: list[int], ranges: list[tuple[int, int]], x: np.ndarray) -> np.ndarray:
    """Carry ``x`` (stage 0 over ``ranges[0]``) through the steps."""
    for i, step in enumerate(steps):
        x = step.run(x, ranges[i][0], lengths[i], *ranges[i + 1])
    return x


# ------------------------------------------------------------- blocks

@dataclass(frozen=True)
class BlockPlan:
    """One block of an asset: its own samples, its frames and what it reads."""

    own: tuple[int, int]
    frames: tuple[int, int]
    final: tuple[int, int]


def plan_block(k: int, n_blocks: int, block_frames: int, n_final: int, n_frames: int,
               grid: S.SpectrumGrid, box: int) -> BlockPlan:
    a, b = min(n_frames, k * block_frames), min(n_frames, (k + 1) * block_frames)
    own_lo = 0 if k == 0 else k * block_frames * grid.hop
    own_hi = n_final if k == n_blocks - 1 else (k + 1) * block_frames * grid.hop
    f_lo, f_hi = S.frame_samples(*S.context_frames(a, b, n_frames, box), grid) if b > a else (own_lo, own_lo)
    return BlockPlan((own_lo, own_hi), (a, b), (min(own_lo, f_lo), max(own_hi, f_hi)))


def block_count(n_frames: int, block_frames: int) -> int:
    return max(1, -(-n_frames // block_frames))


PEAK_STRUCT = T.StructType([T.StructField("t_idx", T.IntegerType()), T.StructField("f_idx", T.IntegerType()),
                            T.StructField("power", T.DoubleType()), T.StructField("rank", T.IntegerType())])

BLOCK_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("content_hash", T.StringType()),
    T.StructField("has_audio", T.BooleanType()), T.StructField("sample_rate", T.IntegerType()),
    T.StructField("channels", T.IntegerType()), T.StructField("n_frames", T.LongType()),
    T.StructField("audio_s", T.DoubleType()), T.StructField("dbfs", T.DoubleType()),
    T.StructField("spectrum_frames", T.IntegerType()), T.StructField("error", T.StringType()),
    T.StructField("peaks", T.ArrayType(PEAK_STRUCT)),
    T.StructField("block_idx", T.IntegerType()), T.StructField("n_blocks", T.IntegerType()),
    T.StructField("seg_start", T.LongType()), T.StructField("samples", T.ArrayType(T.ShortType()))])


def fingerprint_normalize(z: np.ndarray, peak: int) -> np.ndarray:
    """The fingerprint input: ``z`` scaled so that ``peak`` sits 0.1 dB below full scale."""
    factor = None if peak == 0 else S.FULL_SCALE * 10.0 ** (-FINGERPRINT_HEADROOM_DB / 20.0) / peak
    return S.apply_factor(z, factor)


def split_audio(blobs: DataFrame, conditioning: Conditioning | None = Conditioning(),
                zone: ZoneParams = DEFAULT_ZONE, block_frames: int = BLOCK_FRAMES,
                finish_short: bool = True, condition_steps: int | None = None,
                decoder: Decoder = S.decode_wav) -> DataFrame:
    """Per staged body: a facts row, and block rows when the asset is long.

    The facts row (``block_idx`` null) has the digest and audio facts.  An
    asset of at most ``block_frames`` spectrogram frames is finished here:
    its facts row also lists its ranked peaks.  A longer asset instead
    gets one row per block with the source samples that block needs.
    With ``finish_short=False`` every asset with audio gets block rows.
    With ``condition_steps`` the facts row of a one-block asset holds, instead
    of peaks, its whole signal after so many of the local steps.
    """
    grid = zone.grid

    def kernel(path, audio, error, body):
        facts = {"path": path, "content_hash": blake2b_hex_bytes(bytes(body) if body is not None else None),
                 "has_audio": audio is not None, "n_frames": 0, "audio_s": 0.0, "error": error}
        if audio is None:
            yield facts
            return
        facts.update(sample_rate=audio.sample_rate, channels=audio.channels, n_frames=audio.n_frames,
                     audio_s=audio.seconds, dbfs=S.level_dbfs(audio.samples))
        if conditioning is None:
            y = S.downmix(audio.samples, audio.channels)
        else:
            y = run_chain(audio, "normalize", conditioning).samples
        steps = fingerprint_steps(audio.sample_rate, conditioning, grid.rate)
        lengths = stage_lengths(steps, y.size)
        n_frames = grid.n_frames(lengths[-1])
        n_blocks = block_count(n_frames, block_frames)
        facts["spectrum_frames"] = n_frames
        if n_blocks == 1 and condition_steps is not None:
            steps, lengths = steps[:condition_steps], lengths[:condition_steps + 1]
            facts["samples"] = run_steps(steps, lengths, needed_ranges(steps, lengths, 0, lengths[-1]), y)
            yield facts
            return
        if n_blocks == 1 and finish_short:
            z = run_steps(steps, lengths, needed_ranges(steps, lengths, 0, lengths[-1]), y)
            x = fingerprint_normalize(z, S.peak_abs(z))
            _, t, f, p, rank = S.strongest_local_peaks(x, grid, zone.box)
            facts["peaks"] = [{"t_idx": int(t[i]), "f_idx": int(f[i]), "power": float(p[i]),
                               "rank": int(rank[i])} for i in range(t.size)]
            yield facts
            return
        yield facts
        for k in range(n_blocks):
            plan = plan_block(k, n_blocks, block_frames, lengths[-1], n_frames, grid, zone.box)
            lo, hi = needed_ranges(steps, lengths, *plan.final)[0]
            yield {"path": path, "block_idx": k, "n_blocks": n_blocks, "seg_start": lo, "samples": y[lo:hi],
                   "sample_rate": audio.sample_rate, "n_frames": audio.n_frames, "spectrum_frames": n_frames}

    return map_audio(blobs, kernel, BLOCK_SCHEMA, with_body=True, rows_per_batch=1, decoder=decoder)


def _block_rows(blocks: DataFrame, *extra: str) -> DataFrame:
    rows = blocks.filter(F.col("block_idx").isNotNull()).select(
        "path", "block_idx", "n_blocks", "sample_rate", "n_frames", "spectrum_frames", "seg_start",
        "samples", *extra)
    return ensure_parallelism(rows, "path", "block_idx")


def _map_blocks(blocks: DataFrame, kernel, schema: T.StructType) -> DataFrame:
    """Run ``kernel(row_dict, samples) -> iterable of dicts`` per block row."""
    arrow_schema = to_arrow_schema(schema)

    def run(batches):
        for batch in batches:
            cols = {name: batch.column(name) for name in batch.schema.names}
            for i in range(batch.num_rows):
                row = {name: col[i].as_py() for name, col in cols.items() if name != "samples"}
                cell = cols["samples"][i]
                samples = cell.values.to_numpy(zero_copy_only=False).astype(np.int16, copy=False)
                out = list(kernel(row, samples))
                if out:
                    yield rows_to_batch(out, arrow_schema)

    ship_package(blocks.sparkSession)
    return blocks.mapInArrow(run, schema)


def _final_signal(row: dict, samples: np.ndarray, conditioning: Conditioning | None, zone: ZoneParams,
                  block_frames: int) -> tuple[BlockPlan, np.ndarray]:
    grid = zone.grid
    steps = fingerprint_steps(row["sample_rate"], conditioning, grid.rate)
    lengths = stage_lengths(steps, row["n_frames"])
    plan = plan_block(row["block_idx"], row["n_blocks"], block_frames, lengths[-1], row["spectrum_frames"],
                      grid, zone.box)
    ranges = needed_ranges(steps, lengths, *plan.final)
    return plan, run_steps(steps, lengths, ranges, samples)


LEVEL_SCHEMA = T.StructType([T.StructField("path", T.StringType()), T.StructField("block_idx", T.IntegerType()),
                             T.StructField("peak", T.IntegerType())])


def block_levels(blocks: DataFrame, conditioning: Conditioning | None = Conditioning(),
                 zone: ZoneParams = DEFAULT_ZONE, block_frames: int = BLOCK_FRAMES) -> DataFrame:
    """Absolute peak of each block's own samples of the fingerprint signal.

    Only assets of several blocks need this pass: a one-block asset finds
    its peak while its peaks are computed.
    """
    def kernel(row, samples):
        plan, z = _final_signal(row, samples, conditioning, zone, block_frames)
        own = z[plan.own[0] - plan.final[0]: plan.own[1] - plan.final[0]]
        yield {"path": row["path"], "block_idx": row["block_idx"], "peak": S.peak_abs(own)}

    return _map_blocks(_block_rows(blocks.filter(F.col("n_blocks") > 1)), kernel, LEVEL_SCHEMA)


CANDIDATE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("spectrum_frames", T.IntegerType()),
    T.StructField("t_idx", T.IntegerType()), T.StructField("f_idx", T.IntegerType()),
    T.StructField("power", T.DoubleType())])


def block_candidates(blocks: DataFrame, levels: DataFrame,
                     conditioning: Conditioning | None = Conditioning(), zone: ZoneParams = DEFAULT_ZONE,
                     block_frames: int = BLOCK_FRAMES) -> DataFrame:
    """Local maxima of each block's frames, cut to the asset's peak budget.

    ``levels`` is ``block_levels``.  Each level row learns its asset's
    peak from a window over the asset's few level rows, and blocks join it
    on ``(path, block_idx)``, so the blocks of one long asset are never
    gathered under a single join key.  A one-block asset has no level row
    and takes its peak from its own block.
    """
    grid = zone.grid

    def kernel(row, samples):
        plan, z = _final_signal(row, samples, conditioning, zone, block_frames)
        a, b = plan.frames
        if b <= a:
            return
        if row["n_blocks"] == 1:
            peak = S.peak_abs(z[plan.own[0] - plan.final[0]: plan.own[1] - plan.final[0]])
        else:
            peak = row["asset_peak"] or 0
        x = fingerprint_normalize(z, peak)
        n_frames = row["spectrum_frames"]
        budget = S.peak_budget(n_frames, grid.n_bins, zone.box)
        t, f, p = S.block_local_peaks(x, plan.final[0], a, b, n_frames, grid, zone.box, budget)
        for i in range(t.size):
            yield {"path": row["path"], "spectrum_frames": n_frames, "t_idx": int(t[i]), "f_idx": int(f[i]),
                   "power": float(p[i])}

    return _map_blocks(with_asset_peaks(blocks, levels), kernel, CANDIDATE_SCHEMA)


def with_asset_peaks(blocks: DataFrame, levels: DataFrame) -> DataFrame:
    """Block rows with ``asset_peak``, the peak of their asset's whole signal.

    The level rows are counted and broadcast under a row bound; above it
    the join shuffles, and its output is spread again, round-robin, over an
    explicit partition count, which adaptive execution leaves as it is, so
    the CPU-heavy pass that follows is not coalesced into a few tasks.
    """
    asset_peak = F.max("peak").over(Window.partitionBy("path"))
    peaks = levels.select("path", "block_idx", asset_peak.alias("asset_peak"))
    if levels.count() <= MAX_BROADCAST_LEVEL_ROWS:
        return _block_rows(blocks).join(F.broadcast(peaks), ["path", "block_idx"], "left")
    spark = blocks.sparkSession
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    # Round-robin: a repartition on the join's own keys would be folded into
    # the join's shuffle, which adaptive execution may coalesce.
    return _block_rows(blocks).join(peaks, ["path", "block_idx"], "left").repartition(n)


def peak_budget_col(spectrum_frames: Column | str, zone: ZoneParams = DEFAULT_ZONE) -> Column:
    cells = F.col(spectrum_frames).cast("bigint") * F.lit(zone.grid.n_bins) if isinstance(
        spectrum_frames, str) else spectrum_frames.cast("bigint") * F.lit(zone.grid.n_bins)
    if zone.box == 30:
        return F.floor(cells / F.lit(1125))
    return F.floor(cells / F.lit(zone.box * zone.box) * F.lit(0.8))


def rank_candidates(candidates: DataFrame, zone: ZoneParams = DEFAULT_ZONE) -> DataFrame:
    """Each asset's strongest peaks within its budget: power desc, then bin, then frame.

    Reads ``candidates`` twice, so a costly plan is stored first.
    """
    ranked = keep_strongest(candidates, peak_budget_col("spectrum_frames", zone), "path")
    return ranked.select("path", "t_idx", "f_idx", "power", "rank")


def audio_facts(blocks: DataFrame) -> DataFrame:
    """One row per staged body: digest and audio facts."""
    return blocks.filter(F.col("block_idx").isNull()).select(
        "path", "content_hash", "has_audio", "sample_rate", "channels", "n_frames", "audio_s", "dbfs",
        "spectrum_frames", "error")


def ranked_peaks(blocks: DataFrame, conditioning: Conditioning | None = Conditioning(),
                 zone: ZoneParams = DEFAULT_ZONE, block_frames: int = BLOCK_FRAMES,
                 levels_location: str | None = None) -> DataFrame:
    """Ranked strongest peaks of every asset, from its stored block table.

    With ``levels_location`` the small level table and, beside it, the long
    assets' candidate peaks are written and read back, so each pass runs once.
    """
    levels = block_levels(blocks, conditioning, zone, block_frames)
    if levels_location is not None:
        levels.write.mode("overwrite").parquet(levels_location)
        levels = blocks.sparkSession.read.parquet(levels_location)
    candidates = block_candidates(blocks, levels, conditioning, zone, block_frames)
    if levels_location is not None:
        candidates.write.mode("overwrite").parquet(f"{levels_location}-candidates")
        candidates = blocks.sparkSession.read.parquet(f"{levels_location}-candidates")
    inline = blocks.filter(F.col("block_idx").isNull()).select("path", F.explode("peaks").alias("p")).select(
        "path", "p.t_idx", "p.f_idx", "p.power", "p.rank")
    return inline.unionByName(rank_candidates(candidates, zone))


def fingerprint_tables(blobs: DataFrame, location: str, conditioning: Conditioning | None = Conditioning(),
                       zone: ZoneParams = DEFAULT_ZONE,
                       block_frames: int = BLOCK_FRAMES) -> tuple[DataFrame, DataFrame]:
    """Write the block table of ``blobs`` at ``location``; return its facts and ranked peaks.

    The written table cuts the lineage: bodies are read and decoded once,
    and the level and peak passes (and any task retry) read the blocks.
    It is stored hash-partitioned by ``(path, block_idx)``, one shuffle of
    the decoded signal, so one asset's blocks sit in many files.
    """
    blocks = store_blocks(blobs, location, conditioning, zone, block_frames)
    peaks = ranked_peaks(blocks, conditioning, zone, block_frames, levels_location=f"{location}-levels")
    return audio_facts(blocks), peaks


def store_blocks(blobs: DataFrame, location: str, conditioning: Conditioning | None = Conditioning(),
                 zone: ZoneParams = DEFAULT_ZONE, block_frames: int = BLOCK_FRAMES) -> DataFrame:
    """Write ``split_audio`` spread by ``(path, block_idx)`` at ``location`` and read it back.

    Blocks of one long asset leave the task that decoded it: stored spread
    by block, the block passes read them in parallel without a shuffle.
    """
    write_large_rows(_spread(split_audio(blobs, conditioning, zone, block_frames)), location)
    return blobs.sparkSession.read.parquet(location)


def _spread(blocks: DataFrame) -> DataFrame:
    spark = blocks.sparkSession
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    return blocks.repartition(n, "path", "block_idx")


def store_split(split: DataFrame, location: str) -> tuple[DataFrame, DataFrame]:
    """Write ``split_audio`` rows where they are made; return them and the blocks of long assets.

    Only the blocks of assets longer than one block are shuffled, into a table
    of their own: the signals of all others stay in the task that decoded them.
    """
    write_large_rows(split, location)
    stored = split.sparkSession.read.parquet(location)
    write_large_rows(_spread(stored.where("n_blocks > 1")), f"{location}-long")
    return stored, split.sparkSession.read.parquet(f"{location}-long")


SPECTRA_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("t_idx", T.IntegerType()),
    T.StructField("n_frames", T.IntegerType()), T.StructField("power", T.ArrayType(T.DoubleType()))])


def block_spectra(blocks: DataFrame, zone: ZoneParams = DEFAULT_ZONE,
                  block_frames: int = BLOCK_FRAMES, frames_per_batch: int = 32) -> DataFrame:
    """Power spectra of the fingerprint input, one row per (path, frame).

    ``blocks`` are block rows of ``split_audio(..., conditioning=None,
    finish_short=False)``, those of long assets with their ``asset_peak``.
    Each block emits its own frames in Arrow batches of
    ``frames_per_batch`` rows, so neither a long asset nor its output is
    held in one task.
    """
    grid = zone.grid
    arrow_schema = to_arrow_schema(SPECTRA_SCHEMA)

    def run(batches):
        for batch in batches:
            cols = {name: batch.column(name) for name in batch.schema.names}
            for i in range(batch.num_rows):
                row = {name: col[i].as_py() for name, col in cols.items() if name != "samples"}
                samples = cols["samples"][i].values.to_numpy(zero_copy_only=False).astype(np.int16, copy=False)
                plan, z = _final_signal(row, samples, None, zone, block_frames)
                a, b = plan.frames
                if row["n_blocks"] == 1:
                    peak = S.peak_abs(z[plan.own[0] - plan.final[0]: plan.own[1] - plan.final[0]])
                else:
                    peak = row["asset_peak"] or 0
                x = fingerprint_normalize(z, peak)
                for lo in range(a, b, frames_per_batch):
                    hi = min(b, lo + frames_per_batch)
                    spec = S.power_frames(x[lo * grid.hop - plan.final[0]:], 0, hi - lo, grid)
                    yield rows_to_batch([{"path": row["path"], "t_idx": lo + k, "n_frames": row["spectrum_frames"],
                                          "power": spec[k]} for k in range(hi - lo)], arrow_schema)

    ship_package(blocks.sparkSession)
    return blocks.mapInArrow(run, SPECTRA_SCHEMA)


def spectrogram_table(blobs: DataFrame, location: str, zone: ZoneParams = DEFAULT_ZONE,
                      block_frames: int = BLOCK_FRAMES) -> DataFrame:
    """Spectra of every staged body, block by block; work tables go under ``location``."""
    stored, long = store_split(split_audio(blobs, None, zone, block_frames, finish_short=False), location)
    block_levels(long, None, zone, block_frames).write.mode("overwrite").parquet(f"{location}-levels")
    levels = blobs.sparkSession.read.parquet(f"{location}-levels")
    return block_spectra(stored.where("n_blocks = 1"), zone, block_frames).unionByName(
        block_spectra(with_asset_peaks(long, levels), zone, block_frames))


OWN_SCHEMA = T.StructType([T.StructField("path", T.StringType()), T.StructField("block_idx", T.IntegerType()),
                           T.StructField("samples", T.ArrayType(T.ShortType()))])


def conditioned_audio(blobs: DataFrame, location: str, conditioning: Conditioning = Conditioning(),
                      zone: ZoneParams = DEFAULT_ZONE, block_frames: int = BLOCK_FRAMES,
                      until: str = "band", decoder: Decoder | None = None) -> DataFrame:
    """The conditioning chain per decodable body; long assets take its costly steps block by block.

    ``until`` is ``band`` (the whole chain) or ``resample`` (stop after
    resampling).  An asset of one block is finished in the task that decodes
    it and crosses no shuffle.  For longer ones those steps run per block over
    the block's own samples and what they need around them; the blocks' own
    samples partition the signal, so concatenating them in block order gives
    exactly the per-asset chain.  Only that final concatenation gathers an
    asset, because the result is one array per asset.  Output: ``path,
    sample_rate, n_samples, samples``.  Settings whose output is not at the
    grid's rate fall back to the per-asset pass.

    With a ``decoder`` of its own for other formats than WAV, the output has
    every body, also those without audio, and more columns: ``source_rate,
    channels, n_frames, error``.
    """
    from reelgrid.operators.audio import condition_audio, resample_audio

    if not conditioning.normalize or conditioning.target_rate != zone.grid.rate:
        if decoder is not None:
            raise ValueError("with a decoder of its own, audio is normalised and resampled to the grid's rate")
        if until == "band":
            return condition_audio(blobs, conditioning)
        resampled = resample_audio(blobs, conditioning)
        return resampled.select("path", "sample_rate", F.size("samples").cast("long").alias("n_samples"), "samples")
    n_steps = {"resample": 1, "band": 2}[until]
    split = split_audio(blobs, conditioning, zone, block_frames, condition_steps=n_steps, decoder=decoder or S.decode_wav)
    stored, long = store_split(split, location)
    grid = zone.grid

    def kernel(row, samples):
        steps = fingerprint_steps(row["sample_rate"], conditioning, grid.rate)
        lengths = stage_lengths(steps, row["n_frames"])
        plan = plan_block(row["block_idx"], row["n_blocks"], block_frames, lengths[-1], row["spectrum_frames"],
                          grid, zone.box)
        ranges = needed_ranges(steps[:n_steps], lengths[:n_steps + 1], *plan.own)
        lo, hi = ranges[0]
        x = samples[lo - row["seg_start"]: hi - row["seg_start"]]
        yield {"path": row["path"], "block_idx": row["block_idx"],
               "samples": run_steps(steps[:n_steps], lengths[:n_steps + 1], ranges, x)}

    own = _map_blocks(_block_rows(long), kernel, OWN_SCHEMA)
    parts = own.groupBy("path").agg(F.array_sort(F.collect_list(F.struct("block_idx", "samples"))).alias("_b"))
    whole = parts.select("path", F.flatten(F.transform("_b", lambda b: b["samples"])).alias("samples"))
    if decoder is not None:
        facts = stored.where("block_idx IS NULL").select(
            "path", F.col("sample_rate").alias("source_rate"), "channels", "n_frames", "error", "samples")
        # Only the facts of long assets meet their samples in a join.
        is_long = F.col("error").isNull() & F.col("samples").isNull()
        return (facts.where(~is_long).unionByName(facts.where(is_long).drop("samples").join(whole, "path"))
                .select("path", F.lit(conditioning.target_rate).alias("sample_rate"),
                        F.coalesce(F.size("samples"), F.lit(0)).cast("long").alias("n_samples"), "samples",
                        "source_rate", "channels", "n_frames", "error"))
    short = stored.where("block_idx IS NULL AND samples IS NOT NULL").select("path", "samples")
    return short.unionByName(whole).select("path", F.lit(conditioning.target_rate).alias("sample_rate"),
                                           F.size("samples").cast("long").alias("n_samples"), "samples")


def wav_body(samples: Column, rate: Column) -> Column:
    """A 16-bit mono WAV body of the samples; null where there are none."""
    def encode(samples: pa.Array, rates: pa.Array) -> pa.Array:
        return pa.array([S.encode_wav(x.values.to_numpy(zero_copy_only=False), r.as_py()) if x.is_valid else None
                         for x, r in zip(samples, rates)], pa.binary())
    return F.arrow_udf(encode, "binary")(samples, rate)


def export_wavs(conditioned: DataFrame) -> DataFrame:
    """16-bit mono WAV bodies of conditioned audio (``path, sample_rate, samples``), keyed by ``.wav`` path."""
    from reelgrid.operators.audio import EXPORT_SCHEMA, wav_path_of

    def kernel(row, samples):
        body = S.encode_wav(samples, row["sample_rate"])
        yield {"path": row["path"], "wav_path": None, "n_bytes": len(body), "wav": body}

    exported = _map_blocks(conditioned.select("path", "sample_rate", "samples"), kernel, EXPORT_SCHEMA)
    return exported.withColumn("wav_path", wav_path_of("path"))
