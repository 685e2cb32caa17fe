"""Samples from the files that monitors leave in run folders, and the analysis of such folders.

The monitor writes a session twice: as CSV with a header and as one JSON array.
Its columns carry its own names, in an order that differs between versions, and
no run id, so the run comes from the folder.  Files arrive as rows (run_id, path,
mtime, content); rows with equal run_id and path are copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadscope.functions.columns import vram_pct
from loadscope.operators.logs import log_health
from loadscope.operators.outputs import encoder_success, stream_status
from loadscope.operators.scoring import performance_grade_from, success_by_run

# Our columns, their types and the monitor's names for them.
MONITOR_COLUMNS = {
    "gpu_util_pct": ("double", "gpu_utilization_%"),
    "vram_used_mb": ("bigint", "memory_used_mb"),
    "vram_total_mb": ("bigint", "memory_total_mb"),
    "temp_c": ("bigint", "temperature_c"),
    "power_w": ("double", "power_draw_w"),
    "host_mem_pct": ("double", "memory_percent"),
    "enc1_load": ("bigint", "nvenc1_estimated_load"),
    "enc2_load": ("bigint", "nvenc2_estimated_load"),
    "total_streams": ("bigint", "total_concurrent_streams"),
}
CSV_CELL = r'("(?:[^"]++|"")*+"|[^,]*)(?:,|$)'
MONITOR_CSV_RE = r"^logs/concurrent_monitor[^/]*\.csv$"
OBJECTS = "array<map<string,string>>"


def csv_cells(line: Column) -> Column:
    """Cells of one CSV line; quoted cells keep their quotes."""
    return F.regexp_extract_all(line, F.lit(CSV_CELL), 1)


def csv_lines(content: Column) -> Column:
    """Lines of a CSV file that are not blank, the header first; no cell holds a line end."""
    return F.filter(F.split(content, r"\r?\n"), lambda line: F.trim(line) != "")


def json_objects(content: Column) -> Column:
    """Objects of a complete JSON array with their values as text; NULL when it is cut off or holds anything else."""
    text = F.trim(F.regexp_replace(content, r"^\s+|\s+$", ""))
    objects = F.when(text.startswith("[") & text.endswith("]"), F.from_json(text, OBJECTS))
    return F.when(~F.exists(objects, lambda o: o.isNull()), objects)


def _samples(tables: DataFrame, keys: list[str]) -> DataFrame:
    """One row per sample of ``tables`` (keys, objects, lines), typed and under our column names.

    Samples come from ``objects``, or from ``lines`` behind a header where there
    are none.  A column that a file lacks is 0 throughout; an empty or absent cell
    is NULL.  Which columns a file has is worked out once, before its samples
    become rows, so time and memory per sample do not grow with the session.
    """
    names = ["unix_timestamp", *(name for _, name in MONITOR_COLUMNS.values())]
    sample = "struct<object:map<string,string>,line:string>"
    listed = tables.select(*keys, "objects", "lines", csv_cells(F.get("lines", F.lit(0))).alias("header"))
    # The place of each column in the header; for objects, 1 if any of them has it.
    places = F.array(*[
        F.when(F.col("objects").isNull(), F.array_position("header", F.lit(name)))
        .when(F.exists("objects", lambda o: F.map_contains_key(o, name)), F.lit(1)).otherwise(F.lit(0)).cast("int")
        for name in names])
    samples = F.when(F.col("objects").isNotNull(), F.transform(
        "objects", lambda o: F.struct(o.alias("object"), F.lit(None).cast("string").alias("line")).cast(sample))).otherwise(
        F.transform(F.slice("lines", 2, 1 << 30), lambda line: F.struct(
            F.lit(None).cast("map<string,string>").alias("object"), line.alias("line")).cast(sample)))
    # Expressions beside an explode run per sample, so places come in a step of their own.
    listed = listed.select(*keys, places.alias("places"), samples.alias("samples"))
    rows = listed.select(*keys, "places", F.posexplode("samples").alias("sample_idx", "sample")).select(
        *keys, "places", "sample_idx", "sample.object", csv_cells(F.col("sample.line")).alias("cells"))

    def value(name: str) -> Column:
        place = F.get("places", F.lit(names.index(name)))
        return F.when(place == 0, F.lit("0")).when(F.col("object").isNotNull(), F.try_element_at("object", F.lit(name))).otherwise(
            F.get("cells", place - 1))

    micros = F.round(value("unix_timestamp").try_cast("decimal(30,9)") * 1_000_000)
    return rows.select(
        *keys, F.col("sample_idx").cast("bigint").alias("sample_idx"),
        F.timestamp_micros(micros.cast("bigint")).alias("ts"),
        *[value(name).try_cast("double").try_cast(kind).alias(column)
          for column, (kind, name) in MONITOR_COLUMNS.items()])


def session_files(monitor_files: DataFrame) -> DataFrame:
    """Per monitoring session (run_id and path without its ending): the text of its CSV and its JSON file."""
    path = F.col("path")
    return (monitor_files.where(path.endswith(".csv") | path.endswith(".json"))
            .groupBy("run_id", F.regexp_replace("path", r"\.(csv|json)$", "").alias("session"))
            .agg(F.max(F.when(path.endswith(".csv"), F.col("content"))).alias("csv"),
                 F.max(F.when(path.endswith(".json"), F.col("content"))).alias("json")))


def monitor_samples(monitor_files: DataFrame) -> DataFrame:
    """Every session's samples once: from its JSON file when that is complete, else from its CSV file."""
    parsed = session_files(monitor_files).select(
        "run_id", "session", json_objects(F.col("json")).alias("objects"), csv_lines(F.col("csv")).alias("lines"))
    samples = _samples(parsed, ["run_id", "session"])
    return samples.select("run_id", "session", "sample_idx", "ts", "gpu_util_pct", "vram_used_mb", "vram_total_mb",
                          vram_pct().alias("vram_pct"), "temp_c", "power_w", "host_mem_pct", "enc1_load", "enc2_load",
                          "total_streams")


def problem_files(monitor_files: DataFrame) -> DataFrame:
    """Monitor files without samples: 'empty' (no data row), or 'damaged' (JSON that is cut off or invalid)."""
    content = F.col("content")
    problem = F.when(F.coalesce(F.trim(content), F.lit("")) == "", "empty") \
        .when(F.col("path").endswith(".json"), F.when(json_objects(content).isNull(), "damaged")) \
        .when(F.col("path").endswith(".csv") & (F.size(csv_lines(content)) < 2), "empty")
    return monitor_files.select("run_id", "path", problem.alias("problem")).where("problem is not null").distinct()


def analyze_run_folders(runs: DataFrame, monitor_files: DataFrame, output_files: DataFrame,
                        log_lines: DataFrame) -> DataFrame:
    """Per run: its newest monitor CSV, statistics over it, encoder success, log errors and the grade.

    The file with the latest mtime counts (then the largest path), even when it is empty.
    """
    newest = monitor_files.where(F.col("path").rlike(MONITOR_CSV_RE)).groupBy("run_id").agg(
        F.max(F.struct("mtime", "path", "content")).alias("file")).select(
        "run_id", F.col("file.path").alias("monitor_file"), csv_lines(F.col("file.content")).alias("lines"))
    stats = _samples(newest.select("run_id", "lines", F.lit(None).cast(OBJECTS).alias("objects")), ["run_id"]).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("samples"), F.avg("gpu_util_pct").alias("util_mean"),
        F.max("gpu_util_pct").alias("util_max"), F.max("vram_used_mb").alias("vram_max_mb"),
        F.max("temp_c").alias("temp_max"), F.avg("power_w").alias("power_mean"),
        F.max("total_streams").alias("streams_max"))
    success = encoder_success(stream_status(output_files), runs)
    grades = performance_grade_from(stats, success, runs).select("run_id", "total_score", "grade")
    errors = log_health(log_lines, output_files).groupBy("run_id").agg(
        *[F.bool_or(F.when(F.col("encoder_id") == e, F.col("has_errors"))).alias(f"enc{e}_has_errors") for e in (1, 2)])
    return (grades.join(newest.select("run_id", "monitor_file"), "run_id", "left").join(stats, "run_id", "left")
            .join(success_by_run(success), "run_id", "left").join(errors, "run_id", "left")
            .select("run_id", "monitor_file", F.coalesce("samples", F.lit(0)).cast("bigint").alias("samples"),
                    "util_mean", "util_max", "vram_max_mb", "temp_max", "power_mean", "streams_max",
                    "enc1_rate", "enc2_rate", "enc1_has_errors", "enc2_has_errors", "total_score", "grade"))
