"""Frame timelines of input streams: timestamp repair, fixed-rate slots, HLS segments, playlists.

Frames are keyed by (run_id, stream_id, frame_idx).  Order-dependent steps
split each stream into fixed-width blocks of frame indices (or of slots and
segment-length buckets) so the row-level windows only ever see one block,
and a small per-block table carries running state between blocks.  A stream
of any length therefore spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadscope.functions.columns import DEFAULT_FPS, DEFAULT_SEGMENT_S
from loadscope.functions.ordering import DEFAULT_BLOCK, blocked_position, shuffled

STREAM = ["run_id", "stream_id"]
FRAME_COLUMNS = ["run_id", "stream_id", "frame_idx", "pts_us", "duration_us", "is_key", "size_bytes"]
US = 1_000_000
#: Frames that one task sorts at a time; a million of them take some 700 MB.
TASK_FRAMES = 250_000


def _unbounded_before(w):
    return w.rowsBetween(Window.unboundedPreceding, -1)


def fill_timestamps(frames: DataFrame, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Distinct frames with ``pts_us`` filled; streams without any known timestamp are dropped."""
    return timed_frames(frames, block).drop("start_us")


def timed_frames(frames: DataFrame, block: int = DEFAULT_BLOCK) -> DataFrame:
    """The frames of ``fill_timestamps``, with the earliest timestamp of their stream as ``start_us``.

    A missing timestamp is the nearest earlier known one plus the durations
    of the frames in between; frames before the first known one count back
    from it.  With C(i) the durations of all frames before i, every known
    frame j defines a base pts(j) - C(j), and a missing frame i takes
    base + C(i) from the last known frame at or before it (else the first).
    """
    # One exchange on (stream, block) serves both the deduplication (a frame's
    # block follows from its index) and the windows inside each block.
    blocked = frames.withColumn("_blk", F.floor(F.col("frame_idx") / F.lit(block)).cast("bigint"))
    d = (shuffled(blocked, frames.count(), TASK_FRAMES, *STREAM, "_blk")
         .dropDuplicates([*STREAM, "_blk", "frame_idx"]))
    w_in = Window.partitionBy(*STREAM, "_blk").orderBy("frame_idx")
    d = (
        d.withColumn("_ci", F.coalesce(F.sum("duration_us").over(_unbounded_before(w_in)), F.lit(0)))
        .withColumn("_bi", F.col("pts_us") - F.col("_ci"))
        .withColumn("_lbi", F.last("_bi", ignorenulls=True).over(
            w_in.rowsBetween(Window.unboundedPreceding, 0)))
    )
    known_at = F.when(F.col("_bi").isNotNull(), F.col("frame_idx"))
    blocks = d.groupBy(*STREAM, "_blk").agg(
        F.sum("duration_us").alias("_s"),
        F.max_by("_bi", known_at).alias("_lastb"),
        F.min_by("_bi", known_at).alias("_firstb"),
        # Earliest timestamps from the block's first known one on, and before it.
        F.min(F.col("_lbi") + F.col("_ci")).alias("_from_known"),
        F.min(F.when(F.col("_lbi").isNull(), F.col("_ci"))).alias("_before_known"),
    )
    w_b = Window.partitionBy(*STREAM).orderBy("_blk")
    blocks = (
        blocks.withColumn("_off", F.coalesce(F.sum("_s").over(_unbounded_before(w_b)), F.lit(0)))
        .withColumn("_prior", F.last(F.col("_lastb") - F.col("_off"), ignorenulls=True)
                    .over(_unbounded_before(w_b)))
        .withColumn("_firstg", F.first(F.col("_firstb") - F.col("_off"), ignorenulls=True)
                    .over(w_b.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
        .withColumn("start_us", F.min(F.least(
            "_from_known", F.coalesce("_prior", "_firstg") + F.col("_off") + F.col("_before_known"))).over(Window.partitionBy(*STREAM)))
        .select(*STREAM, "_blk", "_off", "_prior", "_firstg", "start_us")
    )
    j = d.join(blocks, [*STREAM, "_blk"]).where(F.col("_firstg").isNotNull())
    base = F.coalesce(F.col("_lbi") - F.col("_off"), F.col("_prior"), F.col("_firstg"))
    filled = F.coalesce(F.col("pts_us"), base + F.col("_off") + F.col("_ci"))
    return j.select(*STREAM, "frame_idx", filled.cast("bigint").alias("pts_us"), "duration_us", "is_key",
                    "size_bytes", F.col("start_us").cast("bigint"))


def normalize_timeline(frames: DataFrame, runs: DataFrame) -> DataFrame:
    """Fill missing timestamps, shift each stream to start at 0 and trim to the run's test duration."""
    dur = runs.select("run_id", F.col("duration_s").alias("_dur"))
    shifted = timed_frames(frames).withColumn("pts_us", (F.col("pts_us") - F.col("start_us")).cast("bigint"))
    keep = (F.col("_dur").isNull() | (F.col("_dur") <= 0)) | (F.col("pts_us") < F.col("_dur") * F.lit(US))
    return shifted.join(dur, "run_id", "left").where(keep).select(*FRAME_COLUMNS)


def resample_frames(normalized: DataFrame, runs: DataFrame, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Map frames onto fixed-rate slots; the last frame in a slot wins and repeats through empty slots.

    Long gaps are cut into blocks before they are filled, so no row holds all their slots.
    """
    fps = runs.select("run_id", F.coalesce("fps", F.lit(DEFAULT_FPS)).cast("bigint").alias("_fps"))
    slot = F.expr(f"(2 * pts_us * _fps + {US}) div {2 * US}")
    slots = (
        normalized.join(fps, "run_id", "left")
        .withColumn("_fps", F.coalesce("_fps", F.lit(DEFAULT_FPS)))
        .select(*STREAM, slot.alias("slot"), "pts_us", "frame_idx")
        .withColumn("_blk", F.floor(F.col("slot") / F.lit(block)).cast("bigint"))
    )
    occupied = (
        shuffled(slots, normalized.count(), TASK_FRAMES, *STREAM, "_blk")
        .groupBy(*STREAM, "_blk", "slot")
        .agg(F.max(F.struct("pts_us", "frame_idx")).frame_idx.alias("frame_idx"))
    )
    w_in = Window.partitionBy(*STREAM, "_blk").orderBy("slot")
    with_next = occupied.withColumn("_next_in", F.lead("slot").over(w_in))
    firsts = occupied.groupBy(*STREAM, "_blk").agg(F.min("slot").alias("_first"))
    w_b = Window.partitionBy(*STREAM).orderBy("_blk")
    firsts = firsts.withColumn("_next_blk", F.lead("_first").over(w_b)).select(*STREAM, "_blk", "_next_blk")
    nxt = F.coalesce(F.col("_next_in"), F.col("_next_blk"))
    last = F.when(nxt.isNotNull(), nxt - 1).otherwise(F.col("slot"))
    part = lambda slot: F.floor(slot / F.lit(block)).cast("bigint")
    parts = with_next.join(firsts, [*STREAM, "_blk"]).select(
        *STREAM, F.col("slot").alias("_own"), last.alias("_last"), "frame_idx", F.explode(F.sequence(part(F.col("slot")), part(last))).alias("_part"))
    spans = parts.select(*STREAM, "_own", "frame_idx", F.explode(F.sequence(
        F.greatest("_own", F.col("_part") * block), F.least("_last", (F.col("_part") + 1) * block - 1))).alias("slot"))
    return spans.select(*STREAM, "slot", "frame_idx", (F.col("slot") > F.col("_own")).alias("repeated"))


def segment_frames(normalized: DataFrame, runs: DataFrame) -> DataFrame:
    """Cut streams into segments starting at the first keyframe at or after each multiple of the length.

    The start for multiple k is the smallest keyframe in bucket
    floor(pts / L) = k or, when that bucket is empty, in the next non-empty
    one, so the distinct starts are exactly the smallest keyframe of each
    non-empty bucket.  Frames then join to segments on the bucket (each
    bucket overlaps at most two segments), never to all segments of a stream.
    """
    seg_len = runs.select("run_id", (F.coalesce("segment_s", F.lit(DEFAULT_SEGMENT_S)) * F.lit(US))
                          .cast("bigint").alias("_L"))
    f = normalized.join(seg_len, "run_id", "left").withColumn(
        "_L", F.coalesce("_L", F.lit(DEFAULT_SEGMENT_S * US)))
    f = f.withColumn("_b", F.floor(F.col("pts_us") / F.col("_L")).cast("bigint"))
    f = shuffled(f.drop("frame_idx"), normalized.count(), TASK_FRAMES, *STREAM, "_b")
    ends = f.groupBy(*STREAM).agg(
        F.max(F.struct("pts_us", (F.col("pts_us") + F.col("duration_us")).alias("end")))["end"].alias("_end"),
        F.max("_b").alias("_bmax"),
    )
    starts = (
        f.where(F.col("is_key")).groupBy(*STREAM, "_b", "_L").agg(F.min("pts_us").alias("start_us"))
        .join(ends, STREAM)
        # The first multiple that this keyframe serves must lie before the stream's end.
        .withColumn("_k", F.coalesce(F.lag("_b").over(Window.partitionBy(*STREAM).orderBy("_b")) + 1, F.lit(0)))
        .where(F.col("_k") * F.col("_L") < F.col("_end")).drop("_k")
    )
    starts = blocked_position(starts, STREAM, "_b", "seg_idx")
    nxt = starts.select(*STREAM, (F.col("seg_idx") - 1).alias("seg_idx"), F.col("start_us").alias("_next"),
                        F.col("_b").alias("_nb"))
    segs = starts.join(nxt, [*STREAM, "seg_idx"], "left")
    segs = segs.withColumn("duration_us", (F.coalesce("_next", "_end") - F.col("start_us")).cast("bigint"))
    last_bucket = F.when(F.col("_next").isNotNull(), F.floor((F.col("_next") - 1) / F.col("_L")).cast("bigint")) \
        .otherwise(F.col("_bmax"))
    cover = segs.select(*STREAM, "seg_idx", "start_us", "_next",
                        F.explode(F.sequence("_b", F.greatest(last_bucket, F.col("_b")))).alias("_b"))
    hits = f.select(*STREAM, "_b", "pts_us", "size_bytes").join(cover, [*STREAM, "_b"]).where(
        (F.col("pts_us") >= F.col("start_us")) & (F.col("_next").isNull() | (F.col("pts_us") < F.col("_next")))
    ).groupBy(*STREAM, "seg_idx").agg(F.count(F.lit(1)).alias("frames"), F.sum("size_bytes").alias("bytes"))
    return segs.join(hits, [*STREAM, "seg_idx"], "left").select(
        *STREAM,
        F.col("seg_idx").cast("bigint"),
        F.col("start_us").cast("bigint"),
        "duration_us",
        F.coalesce("frames", F.lit(0)).cast("bigint").alias("frames"),
        F.coalesce("bytes", F.lit(0)).cast("bigint").alias("bytes"),
    )


def _seconds6(us: Column) -> Column:
    """Non-negative microseconds as seconds text with six decimals, exactly (integer arithmetic)."""
    whole = F.floor(us / F.lit(US)).cast("bigint").cast("string")
    frac = F.lpad(F.pmod(us, F.lit(US)).cast("string"), 6, "0")
    return F.concat(whole, F.lit("."), frac)


HLS_HEADER = ["#EXTM3U", "#EXT-X-VERSION:3"]


def build_playlists(segments: DataFrame) -> DataFrame:
    """One event-type HLS playlist text per stream listing its segments in order (no end-list tag)."""
    entry = F.concat(F.lit("#EXTINF:"), _seconds6(F.col("duration_us")), F.lit(",\n"),
                     F.lit("segment_"), F.format_string("%03d", F.col("seg_idx")), F.lit(".ts"))
    per = segments.groupBy(*STREAM).agg(
        F.count(F.lit(1)).alias("segments"),
        F.max("duration_us").alias("_dmax"),
        F.array_sort(F.collect_list(F.struct("seg_idx", entry.alias("_line")))).alias("_entries"),
    )
    target = F.ceil(F.col("_dmax") / F.lit(float(US))).cast("bigint").cast("string")
    header = F.concat_ws("\n", *[F.lit(x) for x in HLS_HEADER],
                         F.concat(F.lit("#EXT-X-TARGETDURATION:"), target),
                         F.lit("#EXT-X-MEDIA-SEQUENCE:0"), F.lit("#EXT-X-PLAYLIST-TYPE:EVENT"))
    body = F.array_join(F.transform("_entries", lambda e: e["_line"]), "\n")
    text = F.concat(header, F.lit("\n"), body, F.lit("\n"))
    return per.select(*STREAM, F.col("segments").cast("bigint"), text.alias("playlist"))
