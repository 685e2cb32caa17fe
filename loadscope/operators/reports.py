"""One report row per run, assembled from the per-run and per-encoder aggregates.

Each section is already reduced to a handful of rows per run before the
joins, so assembling the report never moves raw telemetry, listings or log
lines more than once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadscope.functions.columns import (
    DEFAULT_BITRATE, DEFAULT_FPS, DEFAULT_RESOLUTION, distinct_samples, resolved_streams,
)
from loadscope.operators.logs import log_findings
from loadscope.operators.outputs import log_file_sizes, output_bytes, output_findings
from loadscope.operators.scoring import expected_success, with_grade

TELEMETRY_SECTION = [
    "samples", "util_mean", "util_max", "util_min", "util_std", "vram_mean_mb", "vram_max_mb", "temp_mean",
    "temp_max", "power_mean", "power_max", "streams_mean", "streams_max",
]


def telemetry_section(telemetry: DataFrame) -> DataFrame:
    """All telemetry statistics of the report in one aggregate over distinct samples."""
    return distinct_samples(telemetry).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("samples"),
        F.avg("gpu_util_pct").alias("util_mean"),
        F.max("gpu_util_pct").alias("util_max"),
        F.min("gpu_util_pct").alias("util_min"),
        F.stddev_samp("gpu_util_pct").alias("util_std"),
        F.avg("vram_used_mb").alias("vram_mean_mb"),
        F.max("vram_used_mb").alias("vram_max_mb"),
        F.avg("temp_c").alias("temp_mean"),
        F.max("temp_c").alias("temp_max"),
        F.avg("power_w").alias("power_mean"),
        F.max("power_w").alias("power_max"),
        F.avg("total_streams").alias("streams_mean"),
        F.max("total_streams").alias("streams_max"),
    )


def _per_encoder(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.groupBy("run_id").agg(
        *[F.max(F.when(F.col("encoder_id") == e, F.col(c))).alias(f"enc{e}_{c}") for e in (1, 2) for c in cols]
    )


REPORT_COLUMNS = [
    "run_id", *TELEMETRY_SECTION,
    "enc1_ok", "enc1_failed", "enc1_rate", "enc2_ok", "enc2_failed", "enc2_rate",
    "enc1_has_errors", "enc2_has_errors", "enc1_warnings", "enc2_warnings",
    "enc1_speed_mean", "enc2_speed_mean", "enc1_drop_max", "enc2_drop_max",
    "output_mb", "total_score", "grade",
]


def run_analysis_report(runs: DataFrame, telemetry: DataFrame, output_files: DataFrame,
                        log_lines: DataFrame) -> DataFrame:
    """The post-run analysis for every run: telemetry statistics, output audit, log findings, grade.

    Each table is read once and reduced to a row per run before the joins.
    """
    logs = _per_encoder(log_findings(log_lines), ["has_errors", "warnings", "speed_mean", "drop_max"])
    j = runs.select("run_id")
    for section in (telemetry_section(telemetry), output_findings(output_files), logs):
        j = j.join(section, "run_id", "left")
    counts = ["samples", *[f"enc{e}_{c}" for e in (1, 2) for c in ("ok", "failed")]]
    return with_grade(j).withColumns({
        **{c: F.coalesce(c, F.lit(0)).cast("bigint") for c in counts},
        **{f"enc{e}_rate": F.coalesce(f"enc{e}_rate", F.lit(0.0)) for e in (1, 2)},
        "output_mb": F.coalesce("output_bytes", F.lit(0)) / F.lit(1048576.0),
    }).select(*REPORT_COLUMNS)


def nested_report(flat: DataFrame) -> DataFrame:
    """The report as nested sections (telemetry, encoders, logs, grade), as written to JSON."""
    def enc(e):
        return F.struct(*[F.col(f"enc{e}_{c}").alias(c) for c in ("ok", "failed", "rate")])

    def log(e):
        return F.struct(*[F.col(f"enc{e}_{c}").alias(c) for c in ("has_errors", "warnings", "speed_mean", "drop_max")])

    return flat.select(
        "run_id",
        F.struct(*[F.col(c) for c in TELEMETRY_SECTION]).alias("telemetry"),
        F.struct(enc(1).alias("nvenc1"), enc(2).alias("nvenc2"), F.col("output_mb")).alias("output_quality"),
        F.struct(log(1).alias("nvenc1"), log(2).alias("nvenc2")).alias("ffmpeg_logs"),
        F.struct("total_score", "grade").alias("performance_grade"),
    )


def flatten_report(nested: DataFrame) -> DataFrame:
    """Inverse of ``nested_report``: back to the flat report columns."""
    cols = [F.col("run_id")] + [F.col(f"telemetry.{c}").alias(c) for c in TELEMETRY_SECTION]
    for e in (1, 2):
        cols += [F.col(f"output_quality.nvenc{e}.{c}").alias(f"enc{e}_{c}") for c in ("ok", "failed", "rate")]
    for c in ("has_errors", "warnings", "speed_mean", "drop_max"):
        cols += [F.col(f"ffmpeg_logs.nvenc{e}.{c}").alias(f"enc{e}_{c}") for e in (1, 2)]
    cols += [F.col("output_quality.output_mb").alias("output_mb"),
             F.col("performance_grade.total_score").alias("total_score"),
             F.col("performance_grade.grade").alias("grade")]
    return nested.select(*cols).select(*REPORT_COLUMNS)


SUMMARY_COLUMNS = [
    "run_id", "streams_per_encoder", "total_streams", "duration_s", "resolution", "fps", "bitrate", "ok",
    "expected", "rate_pct", "output_bytes", "nvenc1_log_bytes", "nvenc2_log_bytes", "gpu_data_points",
]


def run_summary(runs: DataFrame, output_files: DataFrame, runner_samples: DataFrame) -> DataFrame:
    """The runner's written test summary per run: configuration, success, output and log sizes."""
    audit = expected_success(runs, output_files).select("run_id", "ok", "expected", "rate_pct")
    points = runner_samples.groupBy("run_id").agg(F.count(F.lit(1)).alias("_points"))
    cfg = runs.select(
        "run_id",
        resolved_streams().alias("streams_per_encoder"),
        (resolved_streams() * F.col("encoders")).cast("bigint").alias("total_streams"),
        "duration_s",
        F.coalesce(F.trim("resolution"), F.lit(DEFAULT_RESOLUTION)).alias("resolution"),
        F.coalesce("fps", F.lit(DEFAULT_FPS)).cast("bigint").alias("fps"),
        F.coalesce("bitrate", F.lit(DEFAULT_BITRATE)).alias("bitrate"),
    )
    j = (
        cfg.join(audit, "run_id", "left")
        .join(output_bytes(output_files), "run_id", "left")
        .join(log_file_sizes(output_files), "run_id", "left")
        .join(points, "run_id", "left")
    )
    return j.select(
        *SUMMARY_COLUMNS[:7], "ok", "expected", "rate_pct",
        F.coalesce("output_bytes", F.lit(0)).cast("bigint").alias("output_bytes"),
        "nvenc1_log_bytes", "nvenc2_log_bytes",
        F.coalesce("_points", F.lit(0)).cast("bigint").alias("gpu_data_points"),
    )


def summary_text(summary: DataFrame) -> DataFrame:
    """The human-readable summary file content per run, one text value per run."""
    lines = [
        F.lit("NVENC dual-encoder load test summary"),
        F.format_string("Run: %d", "run_id"),
        F.format_string("Streams per encoder: %d", "streams_per_encoder"),
        F.format_string("Total streams: %d", "total_streams"),
        F.format_string("Duration: %ds", "duration_s"),
        F.format_string("Resolution: %s", "resolution"),
        F.format_string("Frame rate: %d", "fps"),
        F.format_string("Bitrate: %s", "bitrate"),
        F.format_string("Successful streams: %d/%d", "ok", "expected"),
        F.concat(F.lit("Success rate: "), F.coalesce(F.col("rate_pct").cast("string"), F.lit("n/a")), F.lit("%")),
        F.format_string("Output size: %d bytes", "output_bytes"),
        F.concat(F.lit("NVENC1 log: "), F.coalesce(F.col("nvenc1_log_bytes").cast("string"), F.lit("absent"))),
        F.concat(F.lit("NVENC2 log: "), F.coalesce(F.col("nvenc2_log_bytes").cast("string"), F.lit("absent"))),
        F.format_string("GPU data points: %d", "gpu_data_points"),
    ]
    return summary.select("run_id", F.concat_ws("\n", *lines).alias("text"))
