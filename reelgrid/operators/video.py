"""Video operators: probe metadata, frame plans and on-screen text.

``video_probes`` rows carry container metadata per staged video
(``fps, frame_count, width, height, audio_codec, container_s, error``).
``ocr_lines`` rows are raw text-recognition output per sampled frame: a
frame without text has one row with null ``line_idx``; a failed frame the
same plus ``error``.

Frame plans are arithmetic (``0, step, 2*step, ...``), so gap checks test
membership by arithmetic instead of materialising the plan: a 216-million
frame capture costs nothing extra.  Where the plan must exist as rows
(frame extraction) it is generated in blocks spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelgrid.functions.text import ustrip

NO_FRAMES = "no frames"
LONG_CLIP_S = 10
PLAN_BLOCK_FRAMES = 65_536


def rounded_video_seconds() -> Column:
    """Rounded duration: container time for ``aac`` audio, else frames / fps.

    Rounding is half to even; null for a failed probe or a zero/null rate
    or frame count.
    """
    valid = (F.col("error").isNull() & (F.col("fps") > 0) & (F.col("frame_count") > 0))
    seconds = F.when(F.col("audio_codec") == "aac", F.bround(F.col("container_s"), 0)).otherwise(
        F.bround(F.col("frame_count") / F.col("fps"), 0))
    return F.when(valid, seconds).cast("bigint")


def probe_videos(probes: DataFrame) -> DataFrame:
    """Frame rate, frame count, size and rounded duration per probed video."""
    error = F.when(F.col("error").isNull() & (F.col("frame_count") == 0), F.lit(NO_FRAMES)).otherwise(
        F.col("error"))
    return probes.select("path", "fps", "frame_count", "width", "height",
                         rounded_video_seconds().alias("video_s"), error.alias("error"))


def frame_steps(probes: DataFrame) -> DataFrame:
    """Sampling step and planned-frame count per plannable video.

    About two frames a second for clips of 10 s or more, ten a second
    otherwise; steps round half to even and are at least 1.
    """
    plannable = probes.filter(F.col("error").isNull() & (F.col("fps") > 0) & (F.col("frame_count") > 0))
    video_s = rounded_video_seconds()
    step = F.greatest(F.lit(1), F.when(video_s >= LONG_CLIP_S, F.bround(F.col("fps") / 2, 0))
                      .otherwise(F.bround(F.col("fps") / 10, 0)).cast("int"))
    with_step = plannable.select("path", "fps", "frame_count", step.alias("step"))
    n_planned = ((F.col("frame_count") - 1) / F.col("step")).cast("bigint") + 1
    return with_step.withColumn("n_planned", n_planned.cast("int"))


def plan_frames(probes: DataFrame, block_frames: int = PLAN_BLOCK_FRAMES) -> DataFrame:
    """One row per planned (path, frame_index).

    Long videos are first cut into blocks of ``block_frames`` planned
    frames, and the blocks are spread over tasks before the frames are
    generated, so one very long capture is expanded in parallel.
    """
    steps = frame_steps(probes)
    n_blocks = ((F.col("n_planned") - 1) / block_frames).cast("int") + 1
    blocks = steps.select("path", "step", "n_planned", "frame_count",
                          F.explode(F.sequence(F.lit(0), n_blocks - 1)).alias("_block"))
    # An explicit count: adaptive execution would coalesce the few, tiny
    # block rows into one partition and expand every frame in one task.
    spark = probes.sparkSession
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    blocks = blocks.repartition(n, "path", "_block")
    first = F.col("_block") * block_frames * F.col("step")
    last = F.least(F.col("frame_count") - 1, first + (block_frames - 1) * F.col("step"))
    frames = blocks.select("path", "step", "n_planned",
                           F.explode(F.sequence(first, last, F.col("step"))).alias("frame_index"))
    return frames.select("path", "frame_index", "step", "n_planned")


def recognised_lines(ocr_lines: DataFrame) -> DataFrame:
    """The lines that hold text; errors and frames without text have none."""
    return ocr_lines.filter(F.col("error").isNull() & F.col("line_idx").isNotNull()
                            & F.col("text").isNotNull() & (F.col("text") != ""))


def count_ocr_frames(probes: DataFrame, ocr_lines: DataFrame) -> DataFrame:
    """Per probed video: rounded duration and how many frames show text (0 for a failed probe)."""
    counts = recognised_lines(ocr_lines).groupBy("path").agg(F.count_distinct("frame_index").alias("_n"))
    probed = probes.select("path", rounded_video_seconds().alias("video_s"),
                           (F.col("error").isNull() & (F.col("frame_count") != 0)).alias("_ok"))
    shown = F.coalesce(F.when(F.col("_ok"), F.col("_n")), F.lit(0))
    return probed.join(counts, "path", "left").select("path", "video_s", shown.cast("int").alias("n_ocr_frames"))


def collect_ocr(ocr_lines: DataFrame) -> DataFrame:
    """Per path: recognised lines per frame, in frame and line order.

    A line counts when its text is neither null nor empty; errors and
    empty frames add nothing.  ``ocr_texts`` is null, not empty, when no
    frame counts.  Two aggregation levels (frame, then path) keep the
    per-path list to one small struct per frame.  Exact repeats left by
    retries count once: the per-frame aggregate collects a set of whole
    lines, so no separate ``distinct`` shuffles the table first.
    """
    paths = ocr_lines.select("path").distinct()
    per_frame = recognised_lines(ocr_lines).groupBy("path", "frame_index").agg(
        F.array_sort(F.collect_set(F.struct("line_idx", "text", "box", "confidence"))).alias("_lines"))
    per_path = per_frame.groupBy("path").agg(F.array_sort(F.collect_list(F.struct(
        F.col("frame_index"),
        F.transform("_lines", lambda ln: ln["text"]).alias("lines")))).alias("ocr_texts"))
    joined = paths.join(per_path, "path", "left")
    return joined.select("path", "ocr_texts",
                         F.coalesce(F.size("ocr_texts"), F.lit(0)).cast("int").alias("n_frames"))


def ocr_creatives(probes: DataFrame, ocr_lines: DataFrame) -> DataFrame:
    """Per probed video: rounded duration, frame size and on-screen text."""
    failed = F.col("error").isNotNull() | F.col("frame_count").isNull() | (F.col("frame_count") == 0)
    base = probes.select("path", failed.alias("_failed"), rounded_video_seconds().alias("_video_s"),
                         "width", "height",
                         F.when(failed, F.coalesce(F.col("error"), F.lit(NO_FRAMES))).alias("_error"))
    texts = collect_ocr(ocr_lines).select("path", "ocr_texts")
    joined = base.join(texts, "path", "left")
    ok = ~F.col("_failed")
    return joined.select("path", F.when(ok, F.col("_video_s")).alias("video_s"),
                         F.when(ok, F.col("width")).alias("width"),
                         F.when(ok, F.col("height")).alias("height"),
                         F.when(ok, F.col("ocr_texts")).alias("ocr_texts"),
                         F.col("_error").alias("error"))


def resolve_duration(probes: DataFrame, durations: DataFrame) -> DataFrame:
    """Audio duration, or the rounded video duration when the audio has none."""
    video = probes.select("path", rounded_video_seconds().alias("video_s"))
    audio = durations.select("path", "audio_s")
    joined = video.join(audio, "path", "left")
    audio_s = F.coalesce(F.col("audio_s"), F.lit(0.0))
    duration = F.when(audio_s != 0, audio_s).otherwise(F.col("video_s").cast("double"))
    return joined.select("path", audio_s.alias("audio_s"), "video_s", duration.alias("duration_s"))


def video_text(probes: DataFrame, ocr_lines: DataFrame, durations: DataFrame) -> DataFrame:
    """Per staged video: duration, frame size and text of its sampled frames."""
    ocr = ocr_creatives(probes, ocr_lines)
    dur = resolve_duration(probes, durations).select("path", "duration_s")
    joined = ocr.join(dur, "path", "left")
    return joined.select("path", "duration_s", "width", "height", "ocr_texts",
                         F.coalesce(F.size("ocr_texts"), F.lit(0)).cast("int").alias("n_frames"),
                         "error")


# Frames of a video that are checked against its plan together.
GAP_BLOCK_FRAMES = 1 << 20


def ocr_gaps(probes: DataFrame, ocr_lines: DataFrame) -> DataFrame:
    """Planned frames never read, and frames read outside the plan, per path.

    A frame ``i`` is planned when ``0 <= i < frame_count`` and
    ``i % step == 0``; the check needs only the per-path step, so the plan
    is never expanded into rows.
    """
    steps = frame_steps(probes).select("path", "step", "frame_count", "n_planned")
    frames = ocr_lines.groupBy("path", "frame_index").agg(
        F.bool_and(F.col("error").isNotNull()).alias("_all_failed"))
    # Frames meet their video's plan, and are counted, by block: one capture may hold a tenth of them.
    block = F.coalesce(F.floor(F.col("frame_index") / GAP_BLOCK_FRAMES), F.lit(0)).alias("_block")
    last_block = F.coalesce(F.floor(F.col("frame_count") / GAP_BLOCK_FRAMES), F.lit(0))
    blocks = steps.select("path", "step", "frame_count", F.explode(F.sequence(F.lit(0).cast("bigint"), last_block)).alias("_block"))
    with_steps = frames.select("*", block).join(blocks, ["path", "_block"], "left")
    planned = (F.col("step").isNotNull() & (F.col("frame_index") >= 0)
               & (F.col("frame_index") < F.col("frame_count"))
               & (F.col("frame_index") % F.col("step") == 0))
    per_block = with_steps.groupBy("path", "_block").agg(
        F.count(F.lit(1)).alias("n_read"),
        F.count(F.when(planned, 1)).alias("_n_read_planned"),
        F.count(F.when(~planned, 1)).alias("n_unplanned"),
        F.count(F.when(planned & F.col("_all_failed"), 1)).alias("n_failed"))
    read = per_block.groupBy("path").agg(*[F.sum(c).alias(c) for c in ("n_read", "_n_read_planned", "n_unplanned", "n_failed")])
    joined = steps.select("path", "n_planned").join(read, "path", "full")
    n_planned = F.coalesce(F.col("n_planned"), F.lit(0)).cast("bigint")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "path", n_planned.alias("n_planned"),
        F.coalesce(F.col("n_read"), zero).alias("n_read"),
        (n_planned - F.coalesce(F.col("_n_read_planned"), zero)).alias("n_missing"),
        F.coalesce(F.col("n_unplanned"), zero).alias("n_unplanned"),
        F.coalesce(F.col("n_failed"), zero).alias("n_failed"))


def screen_text_spans(probes: DataFrame, ocr_lines: DataFrame, block_frames: int = PLAN_BLOCK_FRAMES) -> DataFrame:
    """When each on-screen text appears and disappears: one row per unbroken run of planned frames showing it.

    Runs are first found within blocks of ``block_frames`` planned frames, so
    a text that stands through a long capture is not sorted in one task; runs
    that touch at a block's edge are then joined.
    """
    text = ustrip("text")
    shown = (ocr_lines.select("path", "frame_index", text.alias("text")).where("text != ''").distinct()
             .join(frame_steps(probes), "path")
             .where("frame_index >= 0 AND frame_index < frame_count AND frame_index % step = 0")
             .withColumn("at", (F.col("frame_index") / F.col("step")).cast("long")))
    video = ["path", "text", "fps", "frame_count", "step"]
    place = F.row_number().over(Window.partitionBy("path", "text", "_block").orderBy("at"))
    runs = (shown.withColumn("_block", F.floor(F.col("at") / block_frames)).withColumn("_run", F.col("at") - place)
            .groupBy(*video, "_block", "_run").agg(F.min("at").alias("first"), F.max("at").alias("last")))
    ordered = Window.partitionBy("path", "text").orderBy("first")
    begins = F.when(F.col("first") == F.lag("last").over(ordered) + 1, 0).otherwise(1)
    spans = (runs.withColumn("_begins", begins).withColumn("_span", F.sum("_begins").over(ordered))
             .groupBy(*video, "_span").agg(F.min("first").alias("first"), F.max("last").alias("last")))
    first_frame, last_frame = F.col("first") * F.col("step"), F.col("last") * F.col("step")
    return spans.select(
        "path", "text", first_frame.cast("int").alias("first_frame"), last_frame.cast("int").alias("last_frame"),
        (F.col("last") - F.col("first") + 1).alias("n_frames"), (first_frame / F.col("fps")).alias("start_s"),
        (F.least(last_frame + F.col("step"), F.col("frame_count")) / F.col("fps")).alias("end_s"))


def stripped_texts(ocr_lines: DataFrame) -> DataFrame:
    """Line texts without surrounding white space; empty and null dropped."""
    text = ustrip("text")
    return ocr_lines.select("path", text.alias("text")).filter(F.col("text").isNotNull() & (F.col("text") != ""))


def ocr_text_frequency(ocr_lines: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` texts shown in the most creatives, with their line counts.

    Counting is two partial aggregates (text and path, then text); the
    ranking is a top-k, which Spark runs per partition before merging.
    """
    per_path = stripped_texts(ocr_lines).groupBy("text", "path").agg(F.count(F.lit(1)).alias("n"))
    per_text = per_path.groupBy("text").agg(F.count(F.lit(1)).alias("n_assets"),
                                            F.sum("n").alias("n_lines"))
    order = [F.col("n_assets").desc(), F.col("n_lines").desc(), F.col("text").asc()]
    best = per_text.orderBy(*order).limit(top)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("rank", "text", "n_assets", "n_lines")


def approx_distinct_ocr_texts(ocr_lines: DataFrame, lg_config_k: int = 21) -> DataFrame:
    """Estimated distinct texts per path, plus an all-paths row with null path.

    HLL sketches (Apache DataSketches) merge across tasks and through the
    rollup, so neither a path nor the total is ever gathered in one place.
    A sketch stays in its sparse, near-exact form while a path has few
    texts, so memory follows each path's cardinality; ``lg_config_k = 21``
    gives a relative standard error of about 0.07 % once dense.
    """
    texts = stripped_texts(ocr_lines)
    return texts.rollup("path").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("text", lg_config_k)).alias("n_texts"),
        F.count(F.lit(1)).alias("n_lines"))


def ocr_text_by_provider(ocr_lines: DataFrame, staged_assets: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` on-screen texts per provider and market, by creatives showing them.

    ``staged_assets`` ties staged files to asset metadata (``path,
    provider, country``; a file may serve several assets).  Lines are
    first counted per (text, path), a partial aggregate that shrinks a
    long capture's many lines to one row per distinct text, and only then
    joined to the metadata; the ranking is a window per (provider,
    market) over distinct texts.
    """
    per_path = stripped_texts(ocr_lines).groupBy("text", "path").agg(F.count(F.lit(1)).alias("n"))
    meta = staged_assets.select("path", "provider", "country").distinct()
    joined = per_path.join(meta, "path")
    per_text = joined.groupBy("provider", "country", "text").agg(
        F.count_distinct("path").alias("n_assets"), F.sum("n").alias("n_lines"))
    order = [F.col("n_assets").desc(), F.col("n_lines").desc(), F.col("text").asc()]
    w = Window.partitionBy("provider", "country").orderBy(*order)
    ranked = per_text.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top)
    return ranked.select("provider", "country", F.col("rank").cast("int").alias("rank"), "text", "n_assets",
                         "n_lines")
