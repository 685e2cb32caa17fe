"""Audits of a run's working tree: stream directories, encoder success, storage and retention.

The tree arrives as a listing (``output_files``: run, relative path, directory
flag, size, mtime) in which prepared-but-unused stream directories appear as
directory rows without files.  Absence is the signal for a failed stream,
so every audit starts from the directory rows or from a run x encoder spine
and left-joins the file facts onto it.  A listing holds each (run_id, path)
once, so no audit spends a shuffle on deduplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadscope.functions.columns import MIB

ENCODERS = (1, 2)

STREAM_DIR_RE = r"^output/nvenc([12])/(stream[^/]*)$"
UNDER_STREAM_DIR_RE = r"^(output/nvenc[12]/stream[^/]*)/"
PLAYLIST = "playlist.m3u8"


def _per_directory(output_files: DataFrame) -> DataFrame:
    """One row per run and stream directory, and one per run for all other files (``_dir`` NULL).

    A directory's own row and those of the files below it share its path, so one
    aggregate brings them together; ``listed`` tells whether it has a row of its own.
    """
    path, is_file = F.col("path"), ~F.col("is_dir")
    own = F.when(F.col("is_dir") & path.rlike(STREAM_DIR_RE), path)
    holder = F.when(is_file & path.rlike(UNDER_STREAM_DIR_RE), F.regexp_extract(path, UNDER_STREAM_DIR_RE, 1))
    size = F.when(is_file, F.col("size_bytes"))
    return output_files.select(
        "run_id", F.coalesce(own, holder).alias("_dir"), own.isNotNull().alias("_own"), size.alias("_size"),
        F.when(path.startswith("output/"), size).alias("_output"),
        F.when(path == F.concat(holder, F.lit("/" + PLAYLIST)), size).alias("_playlist"),
    ).groupBy("run_id", "_dir").agg(
        F.bool_or("_own").alias("listed"), F.coalesce(F.sum("_size"), F.lit(0)).cast("bigint").alias("dir_bytes"),
        F.max("_playlist").alias("playlist_bytes"), F.sum("_output").alias("_output_bytes"))


def stream_status(output_files: DataFrame) -> DataFrame:
    """Per stream directory of encoders 1 and 2: non-empty playlist present, and bytes below it."""
    name = F.regexp_extract("_dir", STREAM_DIR_RE, 2)
    number = F.substring(name, 7, 1 << 30)
    return _per_directory(output_files).where("listed AND _dir IS NOT NULL").select(
        "run_id",
        F.regexp_extract("_dir", STREAM_DIR_RE, 1).cast("bigint").alias("encoder_id"),
        name.alias("dir_name"),
        F.when(number.rlike(r"^[0-9]+$"), number.try_cast("bigint")).alias("stream_id"),
        "playlist_bytes",
        F.coalesce(F.col("playlist_bytes") > 0, F.lit(False)).alias("ok"),
        "dir_bytes",
    )


def output_findings(output_files: DataFrame) -> DataFrame:
    """Per run, from one pass over the listing: each encoder's ok and failed directories and success rate, and all output bytes."""
    ok = F.coalesce(F.col("playlist_bytes") > 0, F.lit(False))
    columns = []
    for e in ENCODERS:
        mine = F.col("listed") & F.col("_dir").startswith(f"output/nvenc{e}/")
        columns += [F.count_if(mine & ok).alias(f"enc{e}_ok"), F.count_if(mine & ~ok).alias(f"enc{e}_failed")]
    rates = [F.coalesce(F.lit(100.0) * F.col(f"enc{e}_ok") / F.nullif(F.col(f"enc{e}_ok") + F.col(f"enc{e}_failed"), F.lit(0)), F.lit(0.0))
             .alias(f"enc{e}_rate") for e in ENCODERS]
    return _per_directory(output_files).groupBy("run_id").agg(
        *columns, F.sum("_output_bytes").alias("output_bytes")).select("*", *rates)


def encoder_spine(runs: DataFrame) -> DataFrame:
    """Every run with encoders 1 and 2, so an encoder without directories still reports."""
    encoders = F.array(*[F.lit(e).cast("bigint") for e in ENCODERS])
    return runs.select("run_id", F.explode(encoders).alias("encoder_id"))


def encoder_success(status: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run and encoder: ok and failed directories, MiB of ok output, success rate in percent."""
    per = status.groupBy("run_id", "encoder_id").agg(
        F.count_if("ok").alias("ok"),
        F.count_if(~F.col("ok")).alias("failed"),
        F.sum(F.when(F.col("ok"), F.col("dir_bytes"))).alias("_ok_bytes"),
    )
    ok, failed = F.coalesce(F.col("ok"), F.lit(0)), F.coalesce(F.col("failed"), F.lit(0))
    return encoder_spine(runs).join(per, ["run_id", "encoder_id"], "left").select(
        "run_id",
        "encoder_id",
        ok.cast("bigint").alias("ok"),
        failed.cast("bigint").alias("failed"),
        (F.coalesce(F.col("_ok_bytes"), F.lit(0)) / F.lit(MIB)).cast("double").alias("mb"),
        F.when(ok + failed > 0, F.lit(100.0) * ok / (ok + failed)).otherwise(F.lit(0.0)).alias("rate"),
    )


def output_inventory(output_files: DataFrame) -> DataFrame:
    """Per run: playlists and segments on disk below output/, total MiB, segments per playlist."""
    files = output_files
    under = ~F.col("is_dir") & F.col("path").startswith("output/")
    per = files.groupBy("run_id").agg(
        F.count_if(under & F.col("path").endswith(".m3u8")).alias("playlists"),
        F.count_if(under & F.col("path").endswith(".ts")).alias("segments"),
        F.coalesce(F.sum(F.when(under, F.col("size_bytes"))), F.lit(0)).alias("_bytes"),
    )
    return per.select(
        "run_id",
        F.col("playlists").cast("bigint"),
        F.col("segments").cast("bigint"),
        (F.col("_bytes") / F.lit(MIB)).cast("double").alias("total_mb"),
        F.when(F.col("playlists") > 0, F.col("segments") / F.col("playlists")).otherwise(F.lit(0.0))
        .alias("segments_per_playlist"),
    )


TEST_VIDEO_RE = r"^input/(.*/)?test_video_[^/]*\.mp4$"
STREAM_DIR_ANY_RE = r"^output/nvenc[^/]*/stream[^/]*$"


def storage_usage(output_files: DataFrame) -> DataFrame:
    """Housekeeping summary per run and category: files, whole MiB and stream directories."""
    files = output_files
    f = ~F.col("is_dir")
    p = F.col("path")
    per = files.groupBy("run_id").agg(
        F.count_if(f & p.startswith("output/")).alias("o_files"),
        F.coalesce(F.sum(F.when(f & p.startswith("output/"), F.col("size_bytes"))), F.lit(0)).alias("o_bytes"),
        F.count_if(F.col("is_dir") & p.rlike(STREAM_DIR_ANY_RE)).alias("o_dirs"),
        F.count_if(f & p.startswith("logs/")).alias("l_files"),
        F.coalesce(F.sum(F.when(f & p.startswith("logs/"), F.col("size_bytes"))), F.lit(0)).alias("l_bytes"),
        F.count_if(f & p.rlike(TEST_VIDEO_RE)).alias("i_files"),
        F.coalesce(F.sum(F.when(f & p.startswith("input/"), F.col("size_bytes"))), F.lit(0)).alias("i_bytes"),
    )
    def entry(category, files_, bytes_, dirs):
        return F.struct(F.lit(category).alias("category"), F.col(files_).cast("bigint").alias("files"),
                        F.col(bytes_).cast("bigint").alias("bytes"), dirs.cast("bigint").alias("stream_dirs"))

    rows = F.array(
        entry("output", "o_files", "o_bytes", F.col("o_dirs")),
        entry("log", "l_files", "l_bytes", F.lit(0)),
        entry("input", "i_files", "i_bytes", F.lit(0)),
    )
    return per.select("run_id", F.inline(rows)).select(
        "run_id",
        "category",
        F.col("files").cast("bigint"),
        F.floor(F.col("bytes") / F.lit(MIB)).cast("bigint").alias("mib"),
        F.col("stream_dirs").cast("bigint"),
    )


# Top-level scratch names housekeeping treats as temporary, as shell globs:
# core.*, *.tmp, *.temp, ffmpeg*.log, stream_*.log and .DS_Store.
TEMP_PATTERNS_RE = r"^(core\..*|.*\.tmp|.*\.temp|ffmpeg.*\.log|stream_.*\.log|\.DS_Store)$"


def retention_plan(output_files: DataFrame, keep_outputs: bool = False, keep_logs: bool = False,
                   keep_inputs: bool = False) -> DataFrame:
    """Mark each file for deletion or keeping per housekeeping rules. Lists only; deletes nothing."""
    p = F.col("path")
    category = (
        F.when(p.startswith("output/"), F.lit("output"))
        .when(p.startswith("logs/"), F.lit("log"))
        .when(p.rlike(TEST_VIDEO_RE), F.lit("input"))
        .when(~p.contains("/") & p.rlike(TEMP_PATTERNS_RE), F.lit("temp"))
        .otherwise(F.lit("other"))
    )
    c = F.col("category")
    action = (
        F.when(c == "output", F.lit("keep" if keep_outputs else "delete"))
        .when(c == "log", F.lit("keep" if keep_logs else "delete"))
        .when(c == "input", F.lit("keep" if keep_inputs else "delete"))
        .when(c == "temp", F.lit("delete"))
        .otherwise(F.lit("keep"))
    )
    return (
        output_files
        .where(~F.col("is_dir"))
        .select("run_id", "path", "size_bytes", category.alias("category"))
        .withColumn("action", action)
    )


LOG_DIR_FILE_RE = r"^logs/([^/]+)$"
ARTIFACT_FIXED = {
    "test_summary": "logs/test_summary.txt",
    "nvenc1_log": "logs/nvenc1_process.log",
    "nvenc2_log": "logs/nvenc2_process.log",
}


def latest_artifacts(output_files: DataFrame) -> DataFrame:
    """Per run: the newest monitoring CSVs and the fixed-name summary and encoder logs, NULL when absent.

    Each role is one conditional ``max(struct(mtime, path))``; copies of a
    listing row do not change a maximum, so no deduplication is needed.
    """
    name = F.regexp_extract("path", LOG_DIR_FILE_RE, 1)
    cand = (~F.col("is_dir")) & F.col("path").rlike(LOG_DIR_FILE_RE)

    def newest(cond):
        return F.max(F.when(cand & cond, F.struct("mtime", "path")))

    aggs = [
        newest(name.rlike(r"^.*monitor.*\.csv$")).path.alias("gpu_monitoring"),
        newest(name.rlike(r"^concurrent_monitor.*\.csv$")).path.alias("concurrent_monitoring"),
    ]
    for role, path in ARTIFACT_FIXED.items():
        aggs.append(F.max(F.when(cand & (F.col("path") == path), F.col("path"))).alias(role))
    return output_files.groupBy("run_id").agg(*aggs)


INPUT_DIR_FILE_RE = r"^input/[^/]+$"


def sample_inputs(output_files: DataFrame, k: int = 4) -> DataFrame:
    """Per run: the first ``k`` files directly in input/ by binary path order, with sizes.

    ``row_number() <= k`` is planned as a group limit that runs before the
    shuffle, so each task forwards at most ``k`` rows per run.
    """
    files = output_files.where(~F.col("is_dir") & F.col("path").rlike(INPUT_DIR_FILE_RE))
    w = Window.partitionBy("run_id").orderBy("path")
    return (
        files.select("run_id", "path", "size_bytes")
        .withColumn("rank", F.row_number().over(w).cast("bigint"))
        .where(F.col("rank") <= k)
        .select("run_id", "rank", "path", "size_bytes")
    )


def output_bytes(output_files: DataFrame) -> DataFrame:
    """Per run with any listing row: bytes of non-directory files under output/ (0 if none)."""
    files = output_files
    return files.groupBy("run_id").agg(
        F.coalesce(F.sum(F.when(~F.col("is_dir") & F.col("path").startswith("output/"), F.col("size_bytes"))),
                   F.lit(0)).cast("bigint").alias("output_bytes")
    )


def log_file_sizes(output_files: DataFrame) -> DataFrame:
    """Per run: listed sizes of the two encoder logs, NULL when not listed."""
    return output_files.where(~F.col("is_dir")).groupBy("run_id").agg(
        F.max(F.when(F.col("path") == "logs/nvenc1_process.log", F.col("size_bytes"))).alias("nvenc1_log_bytes"),
        F.max(F.when(F.col("path") == "logs/nvenc2_process.log", F.col("size_bytes"))).alias("nvenc2_log_bytes"),
    )
