"""Before a test: configuration rules, the expected stream manifest, job sheet, inputs and capacity.

Runs are a dimension table (one row per test run).  Expanding a run into its
streams is an ``explode(sequence(...))`` whose output is bounded by the
run's own configuration, and checks against the input probes are equi-joins
on (run_id, path) -- existence loops become anti- and left joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadscope.functions.columns import (
    DEFAULT_BITRATE, DEFAULT_FPS, DEFAULT_PRESET, DEFAULT_RESOLUTION, DEFAULT_SEGMENT_S, is_named_mode, pad3,
    resolved_streams,
)

# Configuration rules: (code, failing condition), checked in this order.
MAX_STREAMS_PER_ENCODER = 100


def validate_runs(runs: DataFrame) -> DataFrame:
    """Resolve the mode to streams per encoder and list each configuration rule the run breaks."""
    n = resolved_streams()
    c = F.col
    rules = [
        ("streams", ~is_named_mode() & ~c("streams_per_encoder").between(1, MAX_STREAMS_PER_ENCODER)),
        ("duration", c("duration_s") < 0),
        ("stream_range", (c("start_stream") < 1) | (c("end_stream") < 1) | (c("start_stream") > c("end_stream"))),
        ("videos", ~c("video_count").between(1, 1000)),
        ("video_length", ~c("video_duration_s").between(10, 3600)),
        ("prepared", ~c("max_streams").between(10, 1000)),
    ]
    violations = F.array_compact(F.array(*[F.when(cond, F.lit(code)) for code, cond in rules]))
    return runs.select(
        "run_id",
        n.alias("streams_per_encoder"),
        violations.alias("violations"),
    ).withColumn("valid", F.size("violations") == 0)


def stream_manifest(runs: DataFrame) -> DataFrame:
    """Expected streams per run with the owning encoder and zero-padded input/playlist/segment paths."""
    n = resolved_streams()
    eligible = runs.select("run_id", "encoders", "video_duration_s", n.alias("_n")).where(
        F.col("_n").between(1, MAX_STREAMS_PER_ENCODER) & (F.col("encoders") >= 1)
    )
    s = F.col("stream_id")
    e = F.col("encoder_id")
    return (
        eligible.select("run_id", "video_duration_s", "_n",
                        F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_n") * F.col("encoders")))
                        .alias("stream_id"))
        .withColumn("encoder_id", (F.expr("(stream_id - 1) div _n") + 1).cast("bigint"))
        .select(
            "run_id",
            "stream_id",
            "encoder_id",
            F.col("video_duration_s").cast("bigint"),
            F.concat(F.lit("input/test_video_"), pad3(s), F.lit(".mp4")).alias("input_path"),
            F.format_string("output/nvenc%d/stream%03d/playlist.m3u8", e, s).alias("playlist_path"),
            F.format_string("output/nvenc%d/stream%03d/segment_%%03d.ts", e, s).alias("segment_pattern"),
            "_n",
        )
    )


def _kbps(bitrate):
    b = F.trim(bitrate)
    m = r"^([0-9]+(\.[0-9]+)?)([kKmM])$"
    num = F.regexp_extract(b, m, 1).try_cast("double")
    unit = F.lower(F.regexp_extract(b, m, 3))
    return F.when(b.rlike(m), F.when(unit == "m", num * 1000).otherwise(num)).cast("bigint")


def job_parameters(runs: DataFrame) -> DataFrame:
    """The per-stream encoding job sheet: input index, target size, rate, preset and rate control."""
    manifest = stream_manifest(runs)
    cfg = runs.select(
        "run_id",
        F.coalesce(F.trim("resolution"), F.lit(DEFAULT_RESOLUTION)).alias("_res"),
        F.coalesce("fps", F.lit(DEFAULT_FPS)).cast("bigint").alias("fps"),
        F.coalesce("preset", F.lit(DEFAULT_PRESET)).alias("preset"),
        F.coalesce("bitrate", F.lit(DEFAULT_BITRATE)).alias("_bitrate"),
        F.coalesce("segment_s", F.lit(DEFAULT_SEGMENT_S)).cast("bigint").alias("segment_s"),
    )
    parts = F.split(F.col("_res"), "[xX]")
    two = F.size(parts) == 2

    def digits(i):
        return F.trim(F.get(parts, i))

    two = two & F.coalesce(digits(0).rlike(r"^[0-9]+$") & digits(1).rlike(r"^[0-9]+$"), F.lit(False))

    def dim(i):
        return F.when(two, digits(i).try_cast("bigint"))

    kbps = _kbps(F.col("_bitrate"))
    return manifest.join(cfg, "run_id").select(
        "run_id",
        "stream_id",
        "encoder_id",
        (F.col("stream_id") - 1 - (F.col("encoder_id") - 1) * F.col("_n")).cast("bigint").alias("input_index"),
        dim(0).alias("width"),
        dim(1).alias("height"),
        "fps",
        "preset",
        kbps.alias("bitrate_kbps"),
        kbps.alias("maxrate_kbps"),
        (kbps * 4).cast("bigint").alias("bufsize_kbps"),
        "segment_s",
    )


def missing_inputs(runs: DataFrame, input_videos: DataFrame) -> DataFrame:
    """Expected stream inputs with no probed file of exactly that path (case-sensitive)."""
    have = input_videos.select("run_id", F.col("path").alias("input_path")).distinct()
    return (
        stream_manifest(runs)
        .join(have, ["run_id", "input_path"], "left_anti")
        .select("run_id", "stream_id", "encoder_id", "input_path")
    )


def missing_preview(missing: DataFrame, k: int = 5) -> DataFrame:
    """Per run: the first ``k`` missing stream ids, the total missing and how many more there are.

    The top-k is a ``row_number() <= k`` group limit, so no run's full list is
    ever collected; the total is a separate grouped count.
    """
    w = Window.partitionBy("run_id").orderBy("stream_id")
    first = (
        missing.select("run_id", "stream_id")
        .withColumn("_r", F.row_number().over(w))
        .where(F.col("_r") <= k)
        .groupBy("run_id")
        .agg(F.array_sort(F.collect_list("stream_id")).alias("first_missing"))
    )
    total = missing.groupBy("run_id").agg(F.count(F.lit(1)).alias("missing_total"))
    return first.join(total, "run_id").select(
        "run_id",
        "first_missing",
        F.col("missing_total").cast("bigint"),
        F.greatest(F.col("missing_total") - k, F.lit(0)).cast("bigint").alias("more"),
    )


def latest_probe_by(input_videos: DataFrame, key: list[str]) -> DataFrame:
    """The latest probe per key: largest probed_at, then larger duration (NULL lowest), then larger size."""
    cols = [c for c in input_videos.columns if c not in key]
    best = F.max(F.struct(
        F.col("probed_at").alias("_p"),
        F.col("duration_s").isNotNull().alias("_d0"),
        F.col("duration_s").alias("_d"),
        F.col("size_bytes").alias("_s"),
        *[F.col(c) for c in cols],
    )).alias("_b")
    return input_videos.groupBy(*key).agg(best).select(*key, *[F.col(f"_b.{c}").alias(c) for c in cols])


def verify_inputs(runs: DataFrame, input_videos: DataFrame) -> DataFrame:
    """Per prepared test video: valid, bad duration or missing, by truncated duration against the plan."""
    wanted = runs.where(F.col("video_count").between(1, 1000)).select(
        "run_id",
        "video_duration_s",
        F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("video_count").cast("bigint"))).alias("video_num"),
    ).withColumn("path", F.concat(F.lit("input/test_video_"), pad3(F.col("video_num")), F.lit(".mp4")))
    probes = latest_probe_by(input_videos.select("run_id", "path", "probed_at", "duration_s", "size_bytes"),
                             ["run_id", "path"])
    joined = wanted.join(probes.withColumn("_found", F.lit(True)), ["run_id", "path"], "left")
    whole = F.col("duration_s").try_cast("bigint")
    status = (
        F.when(F.col("_found").isNull(), F.lit("missing"))
        .when(F.coalesce(whole == F.col("video_duration_s"), F.lit(False)), F.lit("valid"))
        .otherwise(F.lit("bad_duration"))
    )
    return joined.select("run_id", "video_num", "path", "duration_s", status.alias("status"))


def pending_inputs(verified: DataFrame) -> DataFrame:
    """Incremental work list: recreate bad videos, create missing ones, with batch of ten and tone."""
    todo = verified.where(F.col("status") != "valid")
    v = F.col("video_num")
    return todo.select(
        "run_id",
        "video_num",
        "path",
        F.when(F.col("status") == "bad_duration", F.lit("recreate")).otherwise(F.lit("create")).alias("action"),
        (F.expr("(video_num - 1) div 10") + 1).cast("bigint").alias("batch"),
        (F.lit(1000) + F.lit(50) * (v - 1)).cast("bigint").alias("tone_hz"),
    )


# Capacity rules: VRAM per stream, disk per video and per prepared stream, host warnings.
VRAM_MB_PER_STREAM = 170
DISK_KB_PER_VIDEO = 20480
DISK_KB_PER_PREPARED_STREAM = 25600
MIN_RAM_KB = 16777216
MIN_VRAM_TOTAL_MB = 20000
EXPECTED_GPU_MODEL_TEXT = "K90"


def capacity_check(runs: DataFrame, hosts: DataFrame, model_text: str = EXPECTED_GPU_MODEL_TEXT) -> DataFrame:
    """Per run: enough free VRAM and disk on its host, plus warnings on RAM, VRAM size and GPU model."""
    h = hosts.select("host_id", "vram_free_mb", "vram_total_mb", "disk_free_kb", "ram_kb", "gpu_name",
                     F.lit(True).alias("_known"))
    joined = runs.select("run_id", "host_id", "encoders", "video_count", "max_streams",
                         (resolved_streams() * F.col("encoders")).cast("bigint").alias("streams")) \
        .join(h, "host_id", "left")
    known = F.coalesce(F.col("_known"), F.lit(False))
    vram_ok = F.col("vram_free_mb") >= VRAM_MB_PER_STREAM * F.col("streams")
    disk_ok = (F.col("disk_free_kb") >= DISK_KB_PER_VIDEO * F.col("video_count")) & (
        F.col("disk_free_kb") > DISK_KB_PER_PREPARED_STREAM * F.col("max_streams"))
    warnings = F.array_compact(F.array(
        F.when(F.col("ram_kb") < MIN_RAM_KB, F.lit("ram")),
        F.when(F.col("vram_total_mb") < MIN_VRAM_TOTAL_MB, F.lit("vram_total")),
        F.when(F.col("gpu_name").isNull() | ~F.col("gpu_name").contains(model_text), F.lit("gpu_model")),
    ))
    out = joined.select(
        "run_id",
        "host_id",
        "streams",
        F.when(known, vram_ok).otherwise(F.lit(False)).alias("vram_ok"),
        F.when(known, disk_ok).otherwise(F.lit(False)).alias("disk_ok"),
        F.when(known, warnings).otherwise(F.array().cast("array<string>")).alias("warnings"),
    )
    return out.select("run_id", "host_id", "streams", "vram_ok", "disk_ok",
                      (F.col("vram_ok") & F.col("disk_ok")).alias("passes"), "warnings")


def preflight_check(runs: DataFrame, hosts: DataFrame, input_videos: DataFrame) -> DataFrame:
    """Per run: rule violations, host capacity and missing inputs, and whether the run is ready."""
    v = validate_runs(runs).select("run_id", F.size("violations").cast("bigint").alias("violation_count"))
    cap = capacity_check(runs, hosts).select("run_id", F.col("passes").alias("capacity_pass"))
    miss = missing_inputs(runs, input_videos).groupBy("run_id").agg(F.count(F.lit(1)).alias("_m"))
    out = v.join(cap, "run_id").join(miss, "run_id", "left").select(
        "run_id", "violation_count", "capacity_pass",
        F.coalesce("_m", F.lit(0)).cast("bigint").alias("missing_inputs"),
    )
    return out.withColumn(
        "ready",
        (F.col("violation_count") == 0) & F.col("capacity_pass") & (F.col("missing_inputs") == 0),
    )


def fit_dimensions(runs: DataFrame, input_videos: DataFrame) -> DataFrame:
    """Per stream: the largest output inside the job's target box keeping the input's aspect ratio."""
    jobs = job_parameters(runs).where(F.col("width").isNotNull() & F.col("height").isNotNull()).select(
        "run_id", "stream_id", F.col("width").alias("tw"), F.col("height").alias("th"))
    latest = latest_probe_by(input_videos.select("run_id", "stream_id", "probed_at", "duration_s", "size_bytes",
                                                 "width", "height"), ["run_id", "stream_id"])
    src = latest.where((F.col("width") > 0) & (F.col("height") > 0)).select(
        "run_id", "stream_id", F.col("width").alias("iw"), F.col("height").alias("ih"))
    wide = F.col("iw") * F.col("th") <= F.col("ih") * F.col("tw")
    return jobs.join(src, ["run_id", "stream_id"]).select(
        "run_id",
        "stream_id",
        F.col("iw").cast("bigint").alias("in_width"),
        F.col("ih").cast("bigint").alias("in_height"),
        F.when(wide, F.expr("(iw * th) div ih")).otherwise(F.col("tw")).cast("bigint").alias("out_width"),
        F.when(wide, F.col("th")).otherwise(F.expr("(ih * tw) div iw")).cast("bigint").alias("out_height"),
    )


PLANNED_CODEC = "h264"
FRACTION_RE = r"^([0-9]+)/([0-9]+)$"


def source_rate_check(input_tracks: DataFrame, runs: DataFrame) -> DataFrame:
    """Per input: codec and frame rate of its first video track, and whether the encoder keeps, drops or repeats frames.

    Only the latest probe counts.  Rates are compared as fractions, so 30000/1001 is slower than 30.
    """
    key = ["run_id", "stream_id"]
    first_video = F.min(F.when(F.col("kind") == "video", F.struct("track_no", "codec", "frame_rate")))
    video = input_tracks.groupBy(*key, "probed_at").agg(first_video.alias("video")).groupBy(*key).agg(
        F.max(F.struct("probed_at", "video")).alias("latest")).select(*key, "latest.video.*")
    part = lambda i: F.nullif(F.regexp_extract("frame_rate", FRACTION_RE, i).try_cast("decimal(18,0)"), F.lit(0))
    rated = video.join(runs.select("run_id", F.coalesce("fps", F.lit(DEFAULT_FPS)).cast("bigint").alias("target_fps")),
                       "run_id").withColumn("_a", part(1)).withColumn("_b", part(2))
    wanted = F.col("target_fps") * F.col("_b")
    codec = F.lower(F.trim("codec"))
    return rated.select(
        *key, codec.alias("codec"), (F.col("_a").cast("double") / F.col("_b").cast("double")).alias("source_fps"),
        "target_fps", F.when(F.col("_a") == wanted, "keep").when(F.col("_a") > wanted, "drop")
        .when(F.col("_a") < wanted, "repeat").alias("action"),
        F.coalesce(codec == PLANNED_CODEC, F.lit(False)).alias("codec_ok"))
