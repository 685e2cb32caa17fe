"""End-to-end jobs: each reads a folder of load-test tables and runs one analysis.

Every job takes ``(spark, base_dir)`` where ``base_dir`` holds the tables as
``<name>.parquet``, and returns a DataFrame.  Jobs that persist results
(reports, summaries, exports, merged tables, streaming sinks) write under a
fresh folder of the shared ``spark.checkpoint.dir`` and return what they
wrote, read back, so the returned plan starts from durable files.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loadscope.functions.columns import SAMPLE_KEY
from loadscope.operators import logs as lg
from loadscope.operators import monitor_files as mf
from loadscope.operators import outputs as out
from loadscope.operators import planning as pl
from loadscope.operators import probes as pr
from loadscope.operators import reports as rp
from loadscope.operators import scoring as sc
from loadscope.operators import streams as st
from loadscope.operators import telemetry as tel
from loadscope.operators import timeline as tl
from loadscope.session import work_dir
from loadscope.sources import files, keyed_table
from loadscope.sources.tables import Tables, few_listing_tasks, read_table
from loadscope.streaming import live

# ---------------------------------------------------------------- telemetry


def gpu_util_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return tel.gpu_util_stats(Tables(spark, base_dir).telemetry)


def memory_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return tel.memory_stats(Tables(spark, base_dir).telemetry)


def thermal_power_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return tel.thermal_power_stats(Tables(spark, base_dir).telemetry)


def concurrency_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return tel.concurrency_stats(Tables(spark, base_dir).telemetry)


def load_ratios(spark: SparkSession, base_dir: str) -> DataFrame:
    return tel.load_ratios(Tables(spark, base_dir).telemetry)


def output_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    return tel.output_growth(Tables(spark, base_dir).telemetry)


def util_by_load(spark: SparkSession, base_dir: str) -> DataFrame:
    return tel.util_by_load(Tables(spark, base_dir).telemetry)


def encoder_balance_by_load(spark: SparkSession, base_dir: str) -> DataFrame:
    return tel.encoder_balance_by_load(Tables(spark, base_dir).telemetry)


def metric_series(spark: SparkSession, base_dir: str) -> DataFrame:
    return tel.metric_series(Tables(spark, base_dir).telemetry)


def host_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return tel.host_metrics(Tables(spark, base_dir).telemetry)


def host_daily_load(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return tel.host_daily_load(t.telemetry, t.runs)


def util_quantiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return tel.util_quantiles_approx(t.telemetry, t.runs, t.hosts)


def vram_per_stream_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return tel.vram_per_stream_fit(t.telemetry, t.runs, t.hosts)


def threshold_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    return tel.threshold_alerts(Tables(spark, base_dir).telemetry)


def alert_incidents(spark: SparkSession, base_dir: str, levels: str | None = None) -> DataFrame:
    """Alerts joined into incidents; ``levels`` may name a table of alert levels other than the test plan's."""
    return tel.alert_incidents(Tables(spark, base_dir).telemetry, spark.read.parquet(levels) if levels else None)


def endurance_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return tel.endurance_trend(Tables(spark, base_dir).telemetry)


def merged_gpu_series(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return tel.merged_gpu_series(t.telemetry, t.runner_samples)


def telemetry_export_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write one header CSV folder per run and return the exported rows read back."""
    target = work_dir(spark, "telemetry_export_csv")
    files.write_telemetry_csv(Tables(spark, base_dir).telemetry, target)
    kept = ("run_id", "sample_seq", "ts", "gpu_util_pct", "vram_used_mb", "temp_c", "power_w")
    added = ("nvenc1_load", "nvenc2_load", "total_concurrent_streams", "ffmpeg_process_count", "compute_process_count")
    return files.read_telemetry_csv(spark, [target], {
        **{c: files.FLAT_TYPES[c] for c in kept}, "load_average": "string", **dict.fromkeys(added, "bigint")})


def telemetry_export_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write JSON Lines partitioned by run and return the records read back with the table's schema."""
    telemetry = Tables(spark, base_dir).telemetry
    target = work_dir(spark, "telemetry_export_json")
    files.write_telemetry_json(telemetry, target)
    back = files.read_telemetry_json(spark, [target], telemetry.schema)
    return back.select("run_id", "sample_seq", "ts", "processes", "compute_apps", "gpu_util_pct", "total_streams")


def import_monitor_exports(spark: SparkSession, csv_paths: list[str], json_paths: list[str],
                           table: str | None = None) -> DataFrame:
    """Load monitor CSV and JSON exports into the clean telemetry table (partitioned by run).

    The parsed samples are stored first, as the clean table needs them more than once.
    """
    parts = []
    if csv_paths:
        parts.append(files.read_telemetry_csv(spark, csv_paths))
    if json_paths:
        parts.append(files.read_flat_json(spark, json_paths))
    raw = parts[0]
    for p in parts[1:]:
        raw = raw.unionByName(p, allowMissingColumns=True)
    clean = tel.telemetry_import(_written(spark, raw, "parsed_samples"))
    if table is None:
        return clean
    clean.repartition("run_id", files.export_part()).write.mode("overwrite").partitionBy("run_id").parquet(table)
    with few_listing_tasks(spark):
        stored = spark.read.schema(clean.schema).parquet(table)
    return stored.select(*tel.IMPORT_COLUMNS)


def telemetry_compaction(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge all delivered samples into the stored telemetry table keyed by run and sample."""
    root = work_dir(spark, "telemetry_compaction")
    batch = Tables(spark, base_dir).telemetry.select(*tel.COMPACT_COLUMNS)
    keyed_table.merge(spark, root, batch, SAMPLE_KEY, [F.col("ts")])
    return keyed_table.read_current(spark, root).select(*tel.COMPACT_COLUMNS)


def input_catalog_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge probed inputs into the catalogue so each run and stream holds its latest probe."""
    root = work_dir(spark, "input_catalog")
    batch = Tables(spark, base_dir).input_videos
    keyed_table.merge(spark, root, batch, ["run_id", "stream_id"], catalog_preference())
    return keyed_table.read_current(spark, root).select(*batch.columns)


def catalog_preference():
    """Latest probe wins; ties go to the larger duration (NULL lowest), then the larger file."""
    return [F.col("probed_at"), F.col("duration_s").isNotNull(), F.col("duration_s"), F.col("size_bytes")]


# ------------------------------------------------------------------ outputs


def stream_status(spark: SparkSession, base_dir: str) -> DataFrame:
    return out.stream_status(Tables(spark, base_dir).output_files)


def encoder_success(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return out.encoder_success(out.stream_status(t.output_files), t.runs)


def output_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    return out.output_inventory(Tables(spark, base_dir).output_files)


def storage_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    return out.storage_usage(Tables(spark, base_dir).output_files)


def retention_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    return out.retention_plan(Tables(spark, base_dir).output_files)


def latest_artifacts(spark: SparkSession, base_dir: str) -> DataFrame:
    return out.latest_artifacts(Tables(spark, base_dir).output_files)


def sample_inputs(spark: SparkSession, base_dir: str) -> DataFrame:
    return out.sample_inputs(Tables(spark, base_dir).output_files)


# --------------------------------------------------------------------- logs


def log_health(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return lg.log_health(t.log_lines, t.output_files)


def encoding_speed(spark: SparkSession, base_dir: str) -> DataFrame:
    return lg.encoding_speed(Tables(spark, base_dir).log_lines)


def dropped_frames(spark: SparkSession, base_dir: str) -> DataFrame:
    return lg.dropped_frames(Tables(spark, base_dir).log_lines)


def process_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    return lg.process_outcomes(Tables(spark, base_dir).log_lines)


# ----------------------------------------------------------------- planning


def validate_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    return pl.validate_runs(Tables(spark, base_dir).runs)


def stream_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    return pl.stream_manifest(Tables(spark, base_dir).runs).drop("_n")


def job_parameters(spark: SparkSession, base_dir: str) -> DataFrame:
    return pl.job_parameters(Tables(spark, base_dir).runs)


def missing_inputs(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return pl.missing_inputs(t.runs, t.input_videos)


def missing_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return pl.missing_preview(pl.missing_inputs(t.runs, t.input_videos))


def verify_inputs(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return pl.verify_inputs(t.runs, t.input_videos)


def pending_inputs(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return pl.pending_inputs(pl.verify_inputs(t.runs, t.input_videos))


def capacity_check(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return pl.capacity_check(t.runs, t.hosts)


def preflight_check(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return pl.preflight_check(t.runs, t.hosts, t.input_videos)


def fit_dimensions(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return pl.fit_dimensions(t.runs, t.input_videos)


# ------------------------------------------------------------------- probes


def parse_gpu_probe(spark: SparkSession, base_dir: str) -> DataFrame:
    return pr.parse_gpu_probe(Tables(spark, base_dir).gpu_probes)


def parse_encoder_probe(spark: SparkSession, base_dir: str) -> DataFrame:
    return pr.parse_encoder_probe(Tables(spark, base_dir).gpu_probes)


def parse_compute_apps(spark: SparkSession, base_dir: str) -> DataFrame:
    return pr.parse_compute_apps(Tables(spark, base_dir).gpu_probes)


def encoder_processes(spark: SparkSession, base_dir: str) -> DataFrame:
    return pr.encoder_processes(Tables(spark, base_dir).process_samples)


def encoder_load(spark: SparkSession, base_dir: str) -> DataFrame:
    return pr.encoder_load(Tables(spark, base_dir).process_samples)


def probe_assembly(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return pr.probe_assembly(t.gpu_probes, t.process_samples)


def probe_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return pr.probe_quality_report(Tables(spark, base_dir).gpu_probes)


def encoder_session_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    return pr.encoder_session_timeline(Tables(spark, base_dir).process_samples)


def distinct_encoder_pids_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return pr.distinct_encoder_pids_approx(t.process_samples, t.runs)


# ------------------------------------------------------------------ scoring


def performance_grade(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return sc.performance_grade(t.runs, t.telemetry, t.output_files)


def missing_reading_effect(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return sc.missing_reading_effect(t.runs, t.telemetry, t.output_files)


def load_test_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """The after-test audit, written as a per-run summary table and read back."""
    t = Tables(spark, base_dir)
    target = work_dir(spark, "load_test_audit")
    sc.load_test_audit(t.runs, t.output_files, t.telemetry).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def acceptance_check(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return sc.acceptance_check(t.runs, t.telemetry, t.output_files, t.log_lines)


def compare_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return sc.compare_runs(sc.performance_grade(t.runs, t.telemetry, t.output_files), t.runs)


def stable_capacity(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return sc.stable_capacity(sc.expected_success(t.runs, t.output_files), t.runs)


def weekly_grade_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return sc.weekly_grade_trend(sc.performance_grade(t.runs, t.telemetry, t.output_files), t.runs)


def score_regressions(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return sc.score_regressions(sc.performance_grade(t.runs, t.telemetry, t.output_files), t.runs)


def manifest_grade(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return st.manifest_grade(t.runs, t.telemetry, t.output_files)


def segment_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return st.segment_audit(Tables(spark, base_dir).output_files)


def stream_delivery_check(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return st.stream_delivery_check(t.runs, t.output_files)


def failed_stream_diagnosis(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return st.failed_stream_diagnosis(t.runs, t.hosts, t.output_files, t.input_videos, t.log_lines)


def log_problem_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return lg.log_problem_catalog(t.log_lines, t.runs)


def source_rate_check(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return pl.source_rate_check(t.input_tracks, t.runs)


def final_capacity_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the report per host as JSON and return it read back."""
    t = Tables(spark, base_dir)
    report = sc.final_capacity_report(t.runs, t.telemetry, t.output_files, t.log_lines)
    target = work_dir(spark, "final_capacity_report")
    report.write.json(target)
    return spark.read.schema(report.schema).json(target)


def monitor_archive_import(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all monitor sessions' samples as a table, and beside it the list of empty and damaged files."""
    monitor_files = Tables(spark, base_dir).monitor_files
    mf.problem_files(monitor_files).write.parquet(work_dir(spark, "monitor_problem_files"))
    return _written(spark, mf.monitor_samples(monitor_files), "monitor_archive")


def analyze_run_folders(spark: SparkSession, base_dir: str, stamp: str | None = None) -> DataFrame:
    """Analyse each run folder's newest monitor file, outputs and logs; write one JSON report per run."""
    t = Tables(spark, base_dir)
    report = _written(spark, mf.analyze_run_folders(t.runs, t.monitor_files, t.output_files, t.log_lines),
                      "run_folder_analysis")
    files.write_report_json(report, work_dir(spark, "run_folder_reports"), stamp or _stamp())
    return report


def _stamp() -> str:
    return _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%d_%H%M%S")


def run_analysis_report(spark: SparkSession, base_dir: str, stamp: str | None = None) -> DataFrame:
    """Write one JSON report per run (file name carries run and time stamp) and return them flattened."""
    t = Tables(spark, base_dir)
    flat = rp.run_analysis_report(t.runs, t.telemetry, t.output_files, t.log_lines)
    nested = rp.nested_report(flat)
    target = work_dir(spark, "run_analysis_report")
    files.write_report_json(nested, target, stamp or _stamp())
    back = spark.read.schema(nested.schema).json(target)
    return rp.flatten_report(back)


def run_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the summary text file per run and return the summary table."""
    t = Tables(spark, base_dir)
    summary = rp.run_summary(t.runs, t.output_files, t.runner_samples)
    target = work_dir(spark, "run_summary")
    summary.write.mode("overwrite").parquet(f"{target}/table")
    stored = spark.read.parquet(f"{target}/table")
    files.write_summary_text(rp.summary_text(stored), f"{target}/text")
    return stored


def runner_log_import(spark: SparkSession, csv_root: str, quarantine: str | None = None) -> DataFrame:
    """Normalise runner GPU logs to telemetry names; rows whose time does not parse are quarantined."""
    rows = files.read_runner_csv(spark, csv_root).dropDuplicates()
    bad = rows.where(F.col("ts").isNull())
    if quarantine:
        bad.write.mode("overwrite").parquet(quarantine)
    good = rows.where(F.col("ts").isNotNull())
    return tel.runner_readings(good)


# ------------------------------------------------------------------ timeline


def _written(spark: SparkSession, df: DataFrame, job: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` once under the shared work folder and continue from the written table.

    Later steps read the table instead of recomputing its lineage in every
    branch of their plan, and a lost executor costs a re-read, not a rerun.
    """
    target = work_dir(spark, job)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(target)
    stored = spark.read.parquet(target)
    if partition_by:
        stored = stored.withColumn(partition_by, F.col(partition_by).cast("bigint"))
    return stored.select(*df.columns)


def _normalized_frames(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    t = Tables(spark, base_dir)
    return _written(spark, tl.normalize_timeline(t.video_frames, t.runs), "normalized_frames"), t.runs


def normalize_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return tl.normalize_timeline(t.video_frames, t.runs)


def resample_frames(spark: SparkSession, base_dir: str) -> DataFrame:
    frames, runs = _normalized_frames(spark, base_dir)
    return tl.resample_frames(frames, runs)


def segment_frames(spark: SparkSession, base_dir: str) -> DataFrame:
    frames, runs = _normalized_frames(spark, base_dir)
    return tl.segment_frames(frames, runs)


def build_playlists(spark: SparkSession, base_dir: str) -> DataFrame:
    frames, runs = _normalized_frames(spark, base_dir)
    return tl.build_playlists(tl.segment_frames(frames, runs))


# ----------------------------------------------------------------- streaming
#
# Streaming jobs read a landing folder into which collectors drop telemetry
# files (Parquet, the telemetry table's schema).  ``max_files`` bounds each
# micro-batch; ``duration_s`` stops a continuous run, otherwise the job
# processes what is available and stops.


def _stream(spark: SparkSession, source_dir: str, max_files: int | None) -> DataFrame:
    schema = spark.read.parquet(source_dir).schema
    return live.read_stream(spark, source_dir, schema, max_files)


def _start(spark: SparkSession, job: str, source_dir: str, max_files: int | None, root: str,
           interval_s: float | None = None) -> StreamingQuery:
    """Start a streaming job on its folder ``root``, or resume it from the progress stored there."""
    samples = _stream(spark, source_dir, max_files)
    if job == "live_status":
        return live.start_append(live.live_status(samples), f"{root}/out", f"{root}/checkpoint", interval_s)
    start = {"telemetry_stream_ingest": live.start_ingest, "running_summary": live.start_summary,
             "progress_windows": live.start_progress, "threshold_alerts": live.start_alerts}[job]
    return start(samples, root, interval_s=interval_s)


def telemetry_stream_ingest(spark: SparkSession, source_dir: str, max_files: int | None = None,
                            duration_s: float | None = None, root: str | None = None) -> DataFrame:
    """Ingest telemetry files as they land into a checkpointed table holding each sample once.

    Passing the same ``root`` again resumes from its checkpoint: files already
    processed are skipped and no sample is lost or stored twice.
    """
    root = root or work_dir(spark, "telemetry_stream_ingest")
    q = _start(spark, "telemetry_stream_ingest", source_dir, max_files, root, None if duration_s is None else 1.0)
    live.run_until_done(q, duration_s)
    return live.read_ingested(spark, root).select(*tel.INGEST_COLUMNS)


def _run_stream(spark: SparkSession, job: str, source_dir: str, max_files: int | None, root: str | None) -> DataFrame:
    root = root or work_dir(spark, job)
    live.run_until_done(_start(spark, job, source_dir, max_files, root))
    read = {"running_summary": live.read_summary, "progress_windows": live.read_progress, "threshold_alerts": live.read_alerts}
    return read[job](spark, root) if job in read else spark.read.parquet(f"{root}/out")


def live_status(spark: SparkSession, source_dir: str, max_files: int | None = None,
                root: str | None = None) -> DataFrame:
    """Append the monitor's status line for every incoming sample; returns the appended rows."""
    return _run_stream(spark, "live_status", source_dir, max_files, root)


def running_summary(spark: SparkSession, source_dir: str, max_files: int | None = None,
                    root: str | None = None) -> DataFrame:
    """Keep the whole-run summary up to date over the sample stream; returns the latest result."""
    return _run_stream(spark, "running_summary", source_dir, max_files, root)


def progress_windows(spark: SparkSession, source_dir: str, max_files: int | None = None,
                     root: str | None = None) -> DataFrame:
    """Ten-second progress windows per run over the sample stream; returns the latest result."""
    return _run_stream(spark, "progress_windows", source_dir, max_files, root)


def threshold_alerts_stream(spark: SparkSession, source_dir: str, max_files: int | None = None,
                            root: str | None = None, levels: str | None = None) -> DataFrame:
    """Alerts over the sample stream, stored as samples arrive; returns the stored rows.

    ``levels`` may name a table of alert levels other than the test plan's.
    """
    root = root or work_dir(spark, "threshold_alerts")
    live.run_until_done(live.start_alerts(_stream(spark, source_dir, max_files), root, levels))
    return live.read_alerts(spark, root)


def live_collection(spark: SparkSession, gpu_probes: str, process_samples: str, telemetry: str, max_files: int | None = None,
                    duration_s: float | None = None, root: str | None = None) -> DataFrame:
    """Assemble raw readings that land in three folders into one nested sample per tick; returns the stored samples.

    Runs until all that landed is taken, or for ``duration_s`` seconds.  With the
    same ``root`` it resumes where it stopped.
    """
    root = root or work_dir(spark, "live_collection")
    readings = pr.tick_readings(*(_stream(spark, folder, max_files) for folder in (gpu_probes, process_samples, telemetry)))
    live.run_until_done(live.start_collection(readings, root, None if duration_s is None else 1.0), duration_s)
    return live.read_collection(spark, root)


def live_monitor(spark: SparkSession, source_dir: str, max_files: int | None = None, duration_s: float | None = None,
                 root: str | None = None) -> DataFrame:
    """Watch samples as they arrive; when the watch ends, write CSV, JSON and summary files and return the summary.

    Meanwhile status lines and progress windows are kept below ``root``.
    Without a duration the watch takes what is there and ends; an interrupted
    watch writes its files too, over the samples recorded until then.
    """
    root = root or work_dir(spark, "live_monitor")
    samples = _stream(spark, source_dir, max_files)
    recorded = f"{root}/samples"
    # A watch that ends before its first sample still has tables to report on.
    none = spark.createDataFrame([], samples.schema)
    none.write.mode("ignore").parquet(recorded)
    live.live_status(none).write.mode("ignore").parquet(f"{root}/live_status/out")
    live.progress_windows(none).write.mode("ignore").parquet(f"{root}/progress_windows/out/{live.BATCH_COLUMN}=-1")
    often, seldom = (None, None) if duration_s is None else (1.0, 10.0)
    watch = [live.start_append(samples, recorded, f"{root}/checkpoint", often)]
    try:
        watch.append(_start(spark, "live_status", source_dir, max_files, f"{root}/live_status", often))
        watch.append(_start(spark, "progress_windows", source_dir, max_files, f"{root}/progress_windows", seldom))
        live.run_until_done(watch[0], duration_s)
        if duration_s is None:
            for query in watch[1:]:
                query.awaitTermination()
    finally:
        for query in watch:
            query.stop()
        report = _monitor_files(spark, spark.read.schema(samples.schema).parquet(recorded), root)
    return report


def _monitor_files(spark: SparkSession, samples: DataFrame, root: str) -> DataFrame:
    """Write the recorded samples as CSV and JSON, and per run a summary that counts what streams and files hold."""
    files.write_telemetry_csv(samples, f"{root}/csv")
    files.write_telemetry_json(samples, f"{root}/json")
    keys = {"run_id": "bigint", "sample_seq": "bigint"}
    counted = {
        "status_rows": spark.read.parquet(f"{root}/live_status/out"),
        "windows": live.read_progress(spark, f"{root}/progress_windows"),
        "csv_rows": files.read_telemetry_csv(spark, [f"{root}/csv"], keys),
        "json_rows": files.read_telemetry_json(spark, [f"{root}/json"], samples.select(*keys).schema),
    }
    summary = with_counts(live.running_summary(samples), counted).select(
        "run_id", "status_rows", "samples", "windows", "csv_rows", "json_rows", "util_mean", "high_util_ratio",
        "vram_max_mb", "streams_mean", "streams_max", "both_loaded_ratio", "temp_max", "power_mean", "final_output_mb")
    summary.write.mode("overwrite").json(f"{root}/summary")
    return spark.read.schema(summary.schema).json(f"{root}/summary")


def with_counts(summary: DataFrame, counted: dict[str, DataFrame]) -> DataFrame:
    """``summary`` with the number of rows that its runs have in other tables.

    The join is null-safe, as a plain one makes Spark look for null runs among
    the lines of a CSV export first, which parses each line once per cell.
    """
    for name, rows in counted.items():
        count = rows.groupBy(F.col("run_id").alias("_run")).agg(F.count(F.lit(1)).alias(name))
        summary = summary.join(count, F.col("run_id").eqNullSafe(F.col("_run")), "left").drop("_run")
    return summary


def stream_restart_result(spark: SparkSession, source_dir: str, max_files: int | None = None) -> DataFrame:
    """Stop each streaming job in mid-input, resume it, and total what it produced per run."""
    streams = F.sum("total_streams")
    jobs = {
        "telemetry_stream_ingest": (telemetry_stream_ingest, streams),
        "live_status": (live_status, streams),
        "running_summary": (running_summary, F.sum("samples")),
        "progress_windows": (progress_windows, F.sum("samples")),
        "threshold_alerts": (threshold_alerts_stream, F.count_if(F.col("level") == "critical")),
    }
    runs = spark.read.parquet(source_dir).select("run_id").distinct()
    found = None
    for name, (job, total) in jobs.items():
        root = work_dir(spark, name)
        live.stop_in_mid_input(_start(spark, name, source_dir, max_files, root))
        rows = job(spark, source_dir, max_files, root=root).groupBy("run_id").agg(
            F.count(F.lit(1)).alias("rows"), total.alias("total"))
        part = runs.join(rows, "run_id", "left").select(
            "run_id", F.lit(name).alias("query"), *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("rows", "total")])
        found = part if found is None else found.unionByName(part)
    return found
