"""Statistics over monitor telemetry: utilisation, memory, heat, concurrency, output growth.

Every per-run statistic is a ``groupBy(run_id).agg(...)``, which Spark plans
as a map-side partial aggregate plus a final one, so a long soak run never
lands whole in one task.  Statistics that copies can change (counts, means,
deviations) first collapse re-delivered samples with ``distinct_samples``;
those that copies cannot change (max, min, max_by on the sample key) skip
that shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadscope.functions.columns import SAMPLE_KEY, distinct_samples, seconds_between, vram_pct
from loadscope.functions.ordering import blocked_count_before, blocked_position


#: Readings that the monitor counts as 0 in its own summary when a probe failed.
READINGS = ("gpu_util_pct", "vram_used_mb", "temp_c", "power_w")


def counted_samples(telemetry: DataFrame, missing: str = "skip") -> DataFrame:
    """Each sample once; ``missing`` readings stay NULL, which statistics ``skip``, or count as ``zero``."""
    if missing not in ("skip", "zero"):
        raise ValueError(f"missing is 'skip' or 'zero', not {missing!r}")
    samples = distinct_samples(telemetry)
    return samples if missing == "skip" else samples.fillna(0, [c for c in READINGS if c in samples.columns])


def util_aggs() -> list[Column]:
    return [
        F.count("gpu_util_pct").alias("util_n"),
        F.avg("gpu_util_pct").alias("util_mean"),
        F.max("gpu_util_pct").alias("util_max"),
        F.min("gpu_util_pct").alias("util_min"),
        F.stddev_samp("gpu_util_pct").alias("util_std"),
    ]


def memory_aggs() -> list[Column]:
    pct = vram_pct()
    return [
        F.avg("vram_used_mb").alias("vram_mean_mb"),
        F.max("vram_used_mb").alias("vram_max_mb"),
        F.avg(pct).alias("vram_pct_mean"),
        F.max(pct).alias("vram_pct_max"),
    ]


def thermal_aggs() -> list[Column]:
    return [
        F.avg("temp_c").alias("temp_mean"),
        F.max("temp_c").alias("temp_max"),
        F.avg("power_w").alias("power_mean"),
        F.max("power_w").alias("power_max"),
    ]


def concurrency_aggs() -> list[Column]:
    return [
        F.avg("total_streams").alias("streams_mean"),
        F.max("total_streams").alias("streams_max"),
        F.max("enc1_load").alias("enc1_max"),
        F.max("enc2_load").alias("enc2_max"),
    ]


def ratio_aggs() -> list[Column]:
    n = F.count(F.lit(1))
    return [
        n.alias("samples"),
        (F.count_if(F.col("gpu_util_pct") > 50) / n).alias("high_util_ratio"),
        (F.count_if((F.col("enc1_load") > 0) & (F.col("enc2_load") > 0)) / n).alias("both_loaded_ratio"),
    ]


def growth_aggs() -> list[Column]:
    return [
        F.max("playlists").alias("playlists_max"),
        F.max("segments").alias("segments_max"),
        F.max_by("output_mb", "sample_seq").alias("final_output_mb"),
    ]


def gpu_util_stats(telemetry: DataFrame, missing: str = "skip") -> DataFrame:
    """Per run: count, mean, max, min and sample standard deviation of GPU utilisation."""
    return counted_samples(telemetry, missing).groupBy("run_id").agg(*util_aggs())


def memory_stats(telemetry: DataFrame, missing: str = "skip") -> DataFrame:
    """Per run: mean and peak VRAM in MB and in percent of total VRAM (never host RAM)."""
    return counted_samples(telemetry, missing).groupBy("run_id").agg(*memory_aggs())


def thermal_power_stats(telemetry: DataFrame, missing: str = "skip") -> DataFrame:
    """Per run: mean and peak GPU temperature and power draw."""
    return counted_samples(telemetry, missing).groupBy("run_id").agg(*thermal_aggs())


def concurrency_stats(telemetry: DataFrame) -> DataFrame:
    """Per run: mean and peak concurrent streams and each encoder's peak load."""
    return distinct_samples(telemetry).groupBy("run_id").agg(*concurrency_aggs())


def load_ratios(telemetry: DataFrame, missing: str = "skip") -> DataFrame:
    """Per run: share of samples above 50 % utilisation and share with both encoders loaded."""
    return counted_samples(telemetry, missing).groupBy("run_id").agg(*ratio_aggs())


def output_growth(telemetry: DataFrame) -> DataFrame:
    """Per run: peak playlist and segment counts and the output size at the last sample.

    Copies of a sample are identical, so max and max_by are exact without
    deduplication and the plan needs a single shuffle.
    """
    return telemetry.groupBy("run_id").agg(*growth_aggs())


def util_by_load(telemetry: DataFrame, missing: str = "skip") -> DataFrame:
    """Per run and concurrent-stream count: samples and mean/min/max utilisation."""
    return (
        counted_samples(telemetry, missing)
        .groupBy("run_id", "total_streams")
        .agg(
            F.count(F.lit(1)).alias("samples"),
            F.avg("gpu_util_pct").alias("util_mean"),
            F.min("gpu_util_pct").alias("util_min"),
            F.max("gpu_util_pct").alias("util_max"),
        )
    )


def encoder_balance_by_load(telemetry: DataFrame) -> DataFrame:
    """Per run and concurrent-stream count: encoder 1's share of both encoders' load, and its distance from half."""
    both = F.sum(F.col("enc1_load") + F.col("enc2_load"))
    share = F.lit(100.0) * F.sum("enc1_load") / F.nullif(both, F.lit(0))
    return distinct_samples(telemetry).groupBy("run_id", "total_streams").agg(
        F.count(F.lit(1)).alias("samples"), share.alias("enc1_share_pct"), F.abs(share - 50).alias("imbalance_pct"))


def with_sample_index(samples: DataFrame) -> DataFrame:
    """Add ``sample_idx`` (0-based by sample_seq) and ``elapsed_s`` from the run's first ts.

    ``samples`` must already be distinct on (run_id, sample_seq).  The run's
    first ts is a grouped aggregate joined back; the position uses blocked
    ranking so a very long run is split across tasks.
    """
    start = samples.groupBy("run_id").agg(F.min("ts").alias("_t0"))
    return (
        blocked_position(samples, ["run_id"], "sample_seq", "sample_idx")
        .join(start, "run_id")
        .withColumn("elapsed_s", seconds_between(F.col("_t0"), F.col("ts")))
        .drop("_t0")
    )


IMPORT_COLUMNS = [
    "run_id", "sample_seq", "ts", "sample_idx", "elapsed_s", "gpu_util_pct", "vram_used_mb",
    "vram_total_mb", "vram_pct", "temp_c", "power_w", "enc1_load", "enc2_load", "total_streams",
    "host_mem_pct", "process_count",
]


def telemetry_import(telemetry: DataFrame) -> DataFrame:
    """Clean telemetry: one row per sample, recomputed VRAM percent, index and elapsed time."""
    samples = distinct_samples(telemetry).withColumn("vram_pct", vram_pct())
    return with_sample_index(samples).select(*IMPORT_COLUMNS)


SERIES_METRICS = ["vram_used_mb", "temp_c", "power_w", "enc1_load", "enc2_load"]


def metric_series(telemetry: DataFrame) -> DataFrame:
    """Long series for plotting: one row per sample and non-NULL metric, by index and true elapsed time."""
    samples = distinct_samples(telemetry).select("run_id", "sample_seq", "ts", *SERIES_METRICS)
    indexed = with_sample_index(samples)
    stacked = indexed.select(
        "run_id", "sample_idx", "elapsed_s",
        F.explode(F.array(*[
            F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in SERIES_METRICS
        ])).alias("_m"),
    )
    return stacked.select("run_id", "sample_idx", "elapsed_s", "_m.metric", "_m.value").where(
        F.col("value").isNotNull()
    )


def host_metrics(telemetry: DataFrame) -> DataFrame:
    """Per sample host load: busiest core, three load averages, memory in GiB, with defaults."""
    la = F.col("load_average")
    return distinct_samples(telemetry).select(
        "run_id",
        "sample_seq",
        F.coalesce(F.array_max(F.col("cpu_cores_usage")), F.lit(0.0)).cast("double").alias("busiest_core_pct"),
        F.coalesce(F.get(la, 0), F.lit(0.0)).cast("double").alias("load_1m"),
        F.coalesce(F.get(la, 1), F.lit(0.0)).cast("double").alias("load_5m"),
        F.coalesce(F.get(la, 2), F.lit(0.0)).cast("double").alias("load_15m"),
        "cpu_pct",
        "host_total_gb",
        "host_used_gb",
        "host_available_gb",
        "host_mem_pct",
    )


def _samples_with_hosts(telemetry: DataFrame, runs: DataFrame, hosts: DataFrame | None = None) -> DataFrame:
    joined = distinct_samples(telemetry).join(runs.select("run_id", "host_id"), "run_id")
    if hosts is not None:
        joined = joined.join(hosts.select("host_id", F.col("gpu_name").alias("host_gpu_name")),
                             "host_id")
    return joined


def host_daily_load(telemetry: DataFrame, runs: DataFrame) -> DataFrame:
    """Fleet view per host and UTC day: samples, runs, mean utilisation, peak streams and temperature."""
    return (
        _samples_with_hosts(telemetry, runs)
        .groupBy("host_id", F.to_date("ts").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("samples"),
            F.count_distinct("run_id").alias("runs"),
            F.avg("gpu_util_pct").alias("util_mean"),
            F.max("total_streams").alias("streams_max"),
            F.max("temp_c").alias("temp_max"),
        )
    )


def gpu_model(c: Column) -> Column:
    return F.lower(F.trim(c))


def util_quantiles_approx(telemetry: DataFrame, runs: DataFrame, hosts: DataFrame,
                          accuracy: int = 10000) -> DataFrame:
    """Per GPU model: exact sample count and approximate 50/90/99th percentiles of utilisation.

    ``percentile_approx`` keeps a bounded sketch per group and merges them, so
    the work stays distributed whatever the group size.
    """
    q = F.percentile_approx("gpu_util_pct", [0.5, 0.9, 0.99], accuracy)
    return (
        _samples_with_hosts(telemetry.where(F.col("gpu_util_pct").isNotNull()), runs, hosts)
        .groupBy(gpu_model(F.col("host_gpu_name")).alias("gpu_model"))
        .agg(F.count(F.lit(1)).alias("samples"), q.alias("_q"))
        .select("gpu_model", "samples",
                F.get("_q", 0).alias("p50"), F.get("_q", 1).alias("p90"), F.get("_q", 2).alias("p99"))
    )


VRAM_BUDGET_MB_PER_STREAM = 170


def vram_per_stream_fit(telemetry: DataFrame, runs: DataFrame, hosts: DataFrame) -> DataFrame:
    """Per GPU model: least-squares slope and intercept of VRAM used against concurrent streams."""
    x, y = F.col("total_streams").cast("double"), F.col("vram_used_mb").cast("double")
    fit = (
        _samples_with_hosts(telemetry.where(F.col("vram_used_mb").isNotNull()), runs, hosts)
        .groupBy(gpu_model(F.col("host_gpu_name")).alias("gpu_model"))
        .agg(
            F.count(F.lit(1)).alias("samples"),
            F.covar_pop(x, y).alias("_cov"),
            F.var_pop(x).alias("_var"),
            F.avg(x).alias("_mx"),
            F.avg(y).alias("_my"),
        )
    )
    slope = F.when(F.col("_var") != 0, F.col("_cov") / F.col("_var"))
    return fit.select(
        "gpu_model",
        "samples",
        slope.alias("slope_mb"),
        (F.col("_my") - slope * F.col("_mx")).alias("intercept_mb"),
        (slope > VRAM_BUDGET_MB_PER_STREAM).alias("over_budget"),
    )


# Alert levels from the test plan: metric, its column, warning level or None, critical level.
# VRAM levels are 18 GB and 20 GB with 1 GB = 1024 MB.
ALERT_LEVELS = [
    ("vram", "vram_used_mb", 18432.0, 20480.0),
    ("cpu", "cpu_pct", 80.0, 95.0),
    ("temp", "temp_c", 80.0, 85.0),
    ("host_mem", "host_mem_pct", None, 90.0),
]
ALERT_METRICS = {metric: column for metric, column, *_ in ALERT_LEVELS}


def alert_levels(spark: SparkSession) -> DataFrame:
    """The test plan's alert levels as a table (metric, warning, critical); users may pass one of their own."""
    rows = [F.struct(F.lit(metric).alias("metric"), F.lit(warning).cast("double").alias("warning"), F.lit(critical).alias("critical"))
            for metric, _, warning, critical in ALERT_LEVELS]
    return spark.range(1).select(F.inline(F.array(*rows)))


def readings(samples: DataFrame, *columns: str) -> DataFrame:
    """One row per sample and alert metric with its value; NULL values too."""
    values = [F.struct(F.lit(metric).alias("metric"), F.col(column).cast("double").alias("value"))
              for metric, column in ALERT_METRICS.items()]
    return samples.select(*SAMPLE_KEY, "ts", *columns, F.inline(F.array(*values)))


def with_level(values: DataFrame, levels: DataFrame) -> DataFrame:
    """``values`` with the highest level that each reaches, 'warning', 'critical' or NULL.

    A level that is NULL, or a metric without a row in ``levels``, raises nothing.
    """
    level = F.when(F.col("value") >= F.col("critical"), "critical").when(F.col("value") >= F.col("warning"), "warning")
    return values.join(levels.select("metric", "warning", "critical"), "metric", "left").withColumn("level", level).drop(
        "warning", "critical")


def alert_rows(samples: DataFrame, levels: DataFrame) -> DataFrame:
    """Alerts of samples that are given once each."""
    return with_level(readings(samples), levels).where("level IS NOT NULL").select(
        *SAMPLE_KEY, "ts", "metric", "value", "level")


def threshold_alerts(telemetry: DataFrame, levels: DataFrame | None = None) -> DataFrame:
    """Warning and critical alerts per sample and metric, at the plan's alert levels or others."""
    return alert_rows(distinct_samples(telemetry), levels or alert_levels(telemetry.sparkSession))


def alert_incidents(telemetry: DataFrame, levels: DataFrame | None = None) -> DataFrame:
    """Unbroken series of a run's alert samples per metric, and whether the test would have been aborted there.

    Samples without a reading neither belong to an incident nor end it.  A test
    is aborted at its first critical sample of any metric.
    """
    samples = distinct_samples(telemetry)
    read = with_level(readings(samples, "total_streams"), levels or alert_levels(telemetry.sparkSession)).where("value IS NOT NULL")
    # Alerts with the same number of quiet readings before them belong together.
    counted = blocked_count_before(read, ["run_id", "metric"], "sample_seq", F.col("level").isNull(), "quiet")
    critical = F.when(F.col("level") == "critical", F.col("sample_seq"))
    incidents = counted.where("level IS NOT NULL").groupBy("run_id", "metric", "quiet").agg(
        F.min(F.struct("sample_seq", "ts", "total_streams")).alias("first"), F.max(F.struct("sample_seq", "ts")).alias("last"),
        F.count(F.lit(1)).alias("samples"), F.max("value").alias("peak"), F.min(critical).alias("critical_seq"))
    aborted = F.min("critical_seq").over(Window.partitionBy("run_id"))
    return incidents.select(
        "run_id", "metric", F.col("first.sample_seq").alias("first_seq"), F.col("last.sample_seq").alias("last_seq"),
        F.col("first.ts").alias("started_at"), F.col("last.ts").alias("ended_at"), "samples", "peak",
        F.when(F.col("critical_seq").isNull(), "warning").otherwise("critical").alias("level"),
        F.col("first.total_streams").alias("streams"), F.coalesce(F.col("critical_seq") == aborted, F.lit(False)).alias("aborts"))


def endurance_trend(telemetry: DataFrame) -> DataFrame:
    """Per run and minute: load, temperature, GPU clock, memory and latency, and the clock lost since the best minute so far."""
    samples = distinct_samples(telemetry)
    start = samples.groupBy("run_id").agg(F.min("ts").alias("_start"))
    minute = F.floor((F.unix_micros("ts") - F.unix_micros("_start")) / 60_000_000).cast("bigint")
    minutes = samples.join(start, "run_id").groupBy("run_id", minute.alias("minute")).agg(
        F.count(F.lit(1)).alias("samples"), F.avg("total_streams").alias("streams_mean"), F.avg("gpu_util_pct").alias("util_mean"),
        F.avg("gpu_clock_mhz").alias("clock_mean"), F.max("temp_c").alias("temp_max"), F.max("vram_used_mb").alias("vram_max_mb"),
        F.avg("host_mem_pct").alias("host_mem_mean"),
        # The encoder reports 0 while it does not know its latency.
        F.avg(F.nullif("encoder_avg_latency_ms", F.lit(0.0))).alias("latency_mean"))
    best = F.max("clock_mean").over(Window.partitionBy("run_id").orderBy("minute"))
    return minutes.withColumn("clock_loss_pct", F.lit(100.0) * (best - F.col("clock_mean")) / F.nullif(best, F.lit(0.0))).select(
        "run_id", "minute", "samples", "streams_mean", "util_mean", "clock_mean", "clock_loss_pct", "temp_max", "vram_max_mb",
        "host_mem_mean", "latency_mean")


def runner_readings(rows: DataFrame) -> DataFrame:
    """Rows of the runner's own GPU log under the names of telemetry."""
    return rows.select("run_id", "ts", F.col("gpu_util_percent").alias("gpu_util_pct"), F.col("mem_used_mb").alias("vram_used_mb"),
                       F.col("mem_total_mb").alias("vram_total_mb"), "mem_percent", "temp_c", "power_w")


RUNNER_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
FAILED_TOTAL_MB = 1


def merged_gpu_series(telemetry: DataFrame, runner_samples: DataFrame, gap_s: int = 5) -> DataFrame:
    """Every GPU reading of the monitor, and those of the runner that have none of the monitor within ``gap_s`` seconds.

    Time is cut into slots of that length.  The monitor's first and last reading
    of a slot and of those beside it decide, so readings are never paired one by one.
    """
    columns = ["run_id", "source", "sample_seq", "ts", "gpu_util_pct", "vram_used_mb", "vram_total_mb", "temp_c", "power_w"]
    monitor = distinct_samples(telemetry).where("vram_used_mb IS NOT NULL")
    time = F.try_to_timestamp("sample_time", F.lit(RUNNER_TIME_FORMAT))
    runner = runner_readings(runner_samples.distinct().withColumn("ts", time).where("ts IS NOT NULL")).where(
        F.col("vram_total_mb") != FAILED_TOTAL_MB)
    width = gap_s * 1_000_000
    at = F.unix_micros("ts")
    slot = F.floor(at / width).cast("bigint")
    slots = monitor.groupBy("run_id", slot.alias("_own")).agg(F.min(at).alias("_first"), F.max(at).alias("_last"))
    near = slots.select("run_id", "_first", "_last", "_own", F.explode(F.array(*[F.col("_own") + k for k in (-1, 0, 1)])).alias("_slot")).groupBy(
        "run_id", "_slot").agg(F.max(F.when(F.col("_own") <= F.col("_slot"), F.col("_last"))).alias("_before"),
                               F.min(F.when(F.col("_own") >= F.col("_slot"), F.col("_first"))).alias("_after"))
    covered = (F.abs(at - F.col("_before")) < width) | (F.abs(at - F.col("_after")) < width)
    alone = runner.withColumn("_slot", slot).join(near, ["run_id", "_slot"], "left").where(~F.coalesce(covered, F.lit(False)))
    return monitor.withColumn("source", F.lit("monitor")).select(*columns).unionByName(
        alone.withColumns({"source": F.lit("runner"), "sample_seq": F.lit(None).cast("bigint")}).select(*columns))


EXPORT_LIST_COLUMNS = ("compute_apps", "processes", "cpu_cores_usage")


def flat_export(telemetry: DataFrame) -> DataFrame:
    """Each sample once as the monitor's flat CSV row."""
    return flat_rows(distinct_samples(telemetry))


def flat_rows(samples: DataFrame) -> DataFrame:
    """The monitor's flat CSV row: atomic columns, load-average text, load aliases, process counts."""
    la = F.col("load_average")
    keep = [c for c in samples.columns if c not in EXPORT_LIST_COLUMNS and c != "load_average"]
    return samples.select(
        *keep,
        F.when(la.isNotNull(), F.concat(F.lit("("), F.array_join(la.cast("array<string>"), ", "), F.lit(")")))
        .alias("load_average"),
        F.col("enc1_load").alias("nvenc1_load"),
        F.col("enc2_load").alias("nvenc2_load"),
        F.col("total_streams").alias("total_concurrent_streams"),
        F.size("processes").cast("bigint").alias("ffmpeg_process_count"),
        F.size("compute_apps").cast("bigint").alias("compute_process_count"),
    )


COMPACT_COLUMNS = ["run_id", "sample_seq", "ts", "gpu_util_pct", "vram_used_mb", "temp_c", "total_streams"]

INGEST_COLUMNS = [
    "run_id", "sample_seq", "ts", "gpu_util_pct", "vram_used_mb", "vram_total_mb", "vram_pct", "temp_c",
    "power_w", "enc1_load", "enc2_load", "total_streams", "host_mem_pct", "process_count",
]


def ingest_projection(telemetry: DataFrame) -> DataFrame:
    """Row-level cleaning used by streaming ingest: recomputed VRAM percent, fixed columns."""
    return telemetry.withColumn("vram_pct", vram_pct()).select(*INGEST_COLUMNS)
