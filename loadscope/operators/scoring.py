"""Grades, audits and acceptance checks per run, and comparisons across runs.

Inputs are already reduced to a few rows per run (telemetry statistics,
encoder success, log findings), so the joins here are between small
per-run tables.  Cross-run rankings avoid windows over a whole mode: scores
are small integers, so the rank comes from a tiny (mode, score) table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadscope.functions.columns import band, distinct_samples, mode_group, pad3, resolved_streams
from loadscope.operators.logs import encoding_speed
from loadscope.operators.outputs import encoder_success, output_bytes, stream_status

# Score bands, first match wins: (threshold, points).
UTIL_BANDS = [(80, 25), (60, 20), (40, 15), (20, 10)]
SUCCESS_BANDS = [(95, 35), (90, 30), (80, 25), (70, 20)]
STREAMS_BANDS = [(100, 25), (75, 20), (50, 15), (25, 10)]
TEMP_BANDS = [(75, 15), (80, 12), (85, 8)]  # at most this temperature
# Letter grades by total score, first match wins.
GRADE_BANDS = [(90, "A+"), (80, "A"), (70, "B+"), (60, "B"), (50, "C")]
LOWEST_GRADE = "D"


def grade_letter(total):
    expr = None
    for threshold, letter in GRADE_BANDS:
        expr = F.when(total >= threshold, F.lit(letter)) if expr is None else expr.when(total >= threshold,
                                                                                         F.lit(letter))
    return expr.otherwise(F.lit(LOWEST_GRADE))


def grade_inputs(telemetry: DataFrame) -> DataFrame:
    """Per run: mean utilisation, peak streams and peak temperature over distinct samples."""
    return distinct_samples(telemetry).groupBy("run_id").agg(
        F.avg("gpu_util_pct").alias("util_mean"),
        F.max("total_streams").alias("streams_max"),
        F.max("temp_c").alias("temp_max"),
    )


def success_by_run(success: DataFrame) -> DataFrame:
    """Encoder success rows pivoted to one row per run (encoders 1 and 2)."""
    return success.groupBy("run_id").agg(
        *[F.max(F.when(F.col("encoder_id") == e, F.col(c))).alias(f"enc{e}_{c}")
          for e in (1, 2) for c in ("ok", "failed", "rate")]
    )


SCORES = ("util_score", "success_score", "streams_score", "temp_score")


def with_grade(measured: DataFrame) -> DataFrame:
    """Add the mean success rate, the four scores, their total and the letter to rows of measures per run."""
    rate = lambda e: F.coalesce(f"enc{e}_rate", F.lit(0.0))
    return measured.withColumn("success_mean", (rate(1) + rate(2)) / 2).withColumns({
        "util_score": band(F.col("util_mean"), UTIL_BANDS),
        "success_score": band(F.col("success_mean"), SUCCESS_BANDS),
        "streams_score": band(F.col("streams_max"), STREAMS_BANDS),
        "temp_score": band(F.col("temp_max"), TEMP_BANDS, at_least=False),
    }).withColumn("total_score", sum(F.col(c) for c in SCORES).cast("bigint")).withColumn("grade", grade_letter(F.col("total_score")))


def performance_grade_from(stats: DataFrame, success: DataFrame, runs: DataFrame) -> DataFrame:
    joined = runs.select("run_id").join(stats, "run_id", "left").join(success_by_run(success), "run_id", "left")
    return with_grade(joined).select(
        "run_id", F.col("util_mean").cast("double"), "success_mean", F.col("streams_max").cast("bigint"),
        F.col("temp_max").cast("bigint"), *SCORES, "total_score", "grade")


def performance_grade(runs: DataFrame, telemetry: DataFrame, output_files: DataFrame) -> DataFrame:
    """Grade each run 0-100 from utilisation, encoder success, peak concurrency and peak temperature."""
    success = encoder_success(stream_status(output_files), runs)
    return performance_grade_from(grade_inputs(telemetry), success, runs)


def missing_reading_effect(runs: DataFrame, telemetry: DataFrame, output_files: DataFrame) -> DataFrame:
    """Each run's grade with missing readings skipped and with them counted as 0, and how many are missing."""
    util, temp = F.col("gpu_util_pct"), F.col("temp_c")
    stats = distinct_samples(telemetry).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("samples"), F.count_if(util.isNull()).alias("util_missing"), F.count_if(temp.isNull()).alias("temp_missing"),
        F.avg(util).alias("util_mean"), F.max("total_streams").alias("streams_max"), F.max(temp).alias("temp_max"),
        F.avg(F.coalesce(util, F.lit(0.0))).alias("zero_util_mean"), F.max(F.coalesce(temp, F.lit(0))).cast("bigint").alias("zero_temp_max"))
    graded = performance_grade_from(stats, encoder_success(stream_status(output_files), runs), runs)
    joined = graded.join(stats.drop("util_mean", "streams_max", "temp_max"), "run_id", "left")
    # Only utilisation and temperature change, so the other points stay.
    score = (F.col("success_score") + F.col("streams_score") + band(F.col("zero_util_mean"), UTIL_BANDS)
             + band(F.col("zero_temp_max"), TEMP_BANDS, at_least=False)).cast("bigint")
    count = lambda name: F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
    return joined.withColumn("zero_score", score).select(
        "run_id", count("samples"), count("util_missing"), count("temp_missing"), "util_mean", "zero_util_mean", "temp_max",
        "zero_temp_max", "total_score", "zero_score", "grade", grade_letter(F.col("zero_score")).alias("zero_grade"))


OWNED_PLAYLIST_RE = r"^output/nvenc([1-9][0-9]*)/stream([0-9]+)/playlist\.m3u8$"
PASS_RATE = 95
GOOD_RATE = 85


def expected_success(runs: DataFrame, output_files: DataFrame) -> DataFrame:
    """Per run: expected streams, those whose own encoder left a non-empty playlist, integer rate.

    Ownership is checked arithmetically on the playlist path (encoder E owns
    streams (E-1)*n+1 .. E*n), so no per-stream manifest is materialised and
    the listing is only filtered and joined to the run dimension.
    """
    cfg = runs.select("run_id", resolved_streams().alias("_n"), "encoders")
    cfg = cfg.withColumn("expected", (F.col("_n") * F.col("encoders")).cast("bigint"))
    play = output_files.where(
        ~F.col("is_dir") & (F.col("size_bytes") > 0) & F.col("path").rlike(OWNED_PLAYLIST_RE)
    ).select(
        "run_id",
        F.regexp_extract("path", OWNED_PLAYLIST_RE, 1).try_cast("bigint").alias("_e"),
        F.regexp_extract("path", OWNED_PLAYLIST_RE, 2).alias("_digits"),
    ).withColumn("_s", F.col("_digits").try_cast("bigint"))
    play = play.where(F.col("_digits") == pad3(F.col("_s"))).select("run_id", "_e", "_s").distinct()
    owned = (
        play.join(cfg.select("run_id", "_n", "expected"), "run_id")
        .where((F.col("_n") >= 1) & (F.col("_s") >= 1) & (F.col("_s") <= F.col("expected"))
               & (F.expr("(_s - 1) div _n") + 1 == F.col("_e")))
        .groupBy("run_id").agg(F.count(F.lit(1)).alias("_ok"))
    )
    rate = F.when(F.col("expected") != 0, F.expr("(coalesce(_ok, 0) * 100) div expected")).cast("bigint")
    return cfg.join(owned, "run_id", "left").select(
        "run_id",
        "expected",
        F.coalesce("_ok", F.lit(0)).cast("bigint").alias("ok"),
        rate.alias("rate_pct"),
    )


def load_test_audit(runs: DataFrame, output_files: DataFrame, telemetry: DataFrame) -> DataFrame:
    """The runner's after-test audit per run: expected streams with output, integer rate, verdict, tier."""
    samples = distinct_samples(telemetry.select("run_id", "sample_seq")).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("_samples"))
    j = expected_success(runs, output_files).join(samples, "run_id", "left").join(
        output_bytes(output_files), "run_id", "left")
    r = F.col("rate_pct")
    return j.select(
        "run_id", "expected", "ok", "rate_pct",
        F.when(r >= PASS_RATE, F.lit("PASSED")).when(r.isNotNull(), F.lit("MARGINAL")).alias("verdict"),
        F.when(r >= PASS_RATE, F.lit("Excellent")).when(r >= GOOD_RATE, F.lit("Good"))
        .when(r.isNotNull(), F.lit("Poor")).alias("tier"),
        (F.coalesce("output_bytes", F.lit(0)) / F.lit(1048576.0)).alias("output_mb"),
        F.coalesce("_samples", F.lit(0)).cast("bigint").alias("samples"),
    )


# Acceptance criteria of the test plan: success >= 95 %, speed >= 1x, VRAM < 20 GB,
# temperature < 85 C, errors < 1 %, encoder balance within 45..55 % of the load.
VRAM_LIMIT_MB = 20480
TEMP_LIMIT_C = 85
BALANCE_RANGE = (45.0, 55.0)


def acceptance_check(runs: DataFrame, telemetry: DataFrame, output_files: DataFrame,
                     log_lines: DataFrame) -> DataFrame:
    """One row per run and acceptance criterion with the measured value and whether it passed."""
    audit = expected_success(runs, output_files)
    speed = encoding_speed(log_lines).groupBy("run_id").agg(F.min("speed_mean").alias("_speed"))
    tel = distinct_samples(telemetry).groupBy("run_id").agg(
        F.max("vram_used_mb").alias("_vram"),
        F.max("temp_c").alias("_temp"),
        F.sum("enc1_load").alias("_e1"),
        F.sum(F.col("enc1_load") + F.col("enc2_load")).alias("_both"),
    )
    j = runs.select("run_id").join(audit, "run_id", "left").join(speed, "run_id", "left").join(tel, "run_id", "left")
    errors = F.when(F.col("expected") != 0, F.lit(100.0) * (F.col("expected") - F.col("ok")) / F.col("expected"))
    balance = F.when(F.col("_both") != 0, F.lit(100.0) * F.col("_e1") / F.col("_both"))

    def crit(name, value, passed):
        v = value.cast("double")
        return F.struct(F.lit(name).alias("criterion"), v.alias("value"),
                        F.coalesce(passed(v), F.lit(False)).alias("passed"))

    rows = F.array(
        crit("success", F.col("rate_pct"), lambda v: v >= PASS_RATE),
        crit("speed", F.col("_speed"), lambda v: v >= 1),
        crit("vram", F.col("_vram"), lambda v: v < VRAM_LIMIT_MB),
        crit("temperature", F.col("_temp"), lambda v: v < TEMP_LIMIT_C),
        crit("errors", errors, lambda v: v < 1),
        crit("balance", balance, lambda v: v.between(*BALANCE_RANGE)),
    )
    return j.select("run_id", F.inline(rows))


def compare_runs(grades: DataFrame, runs: DataFrame) -> DataFrame:
    """Rank graded runs by score within their mode and give the gap to the mode's best.

    Scores are integers 0..100, so the dense rank is computed on the small
    (mode, score) table and joined back; no window spans a whole mode.
    """
    g = grades.select("run_id", "total_score").join(runs.select("run_id", mode_group().alias("mode_group")), "run_id")
    levels = g.groupBy("mode_group", "total_score").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy("mode_group").orderBy(F.desc("total_score"))
    whole = Window.partitionBy("mode_group")
    ranked = levels.select(
        F.col("mode_group").alias("_mg"), F.col("total_score").alias("_ts"),
        F.dense_rank().over(w).cast("bigint").alias("rank"),
        F.max("total_score").over(whole).alias("_best"),
        F.sum("_c").over(whole).cast("bigint").alias("runs_in_mode"),
    )
    joined = g.join(ranked, F.col("mode_group").eqNullSafe(F.col("_mg")) & (F.col("total_score") == F.col("_ts")))
    return joined.select(
        "run_id", "mode_group", "total_score", "rank",
        (F.col("_best") - F.col("total_score")).cast("bigint").alias("gap"), "runs_in_mode",
    )


def stable_capacity(audit: DataFrame, runs: DataFrame) -> DataFrame:
    """Per host: the first stream count under 95 % success and the largest passing count below it."""
    a = audit.where(F.col("rate_pct").isNotNull()).join(runs.select("run_id", "host_id"), "run_id")
    levels = a.groupBy("host_id", "expected").agg(F.min("rate_pct").alias("level_rate"))
    fail = levels.groupBy("host_id").agg(
        F.min(F.when(F.col("level_rate") < PASS_RATE, F.col("expected"))).alias("failure_streams"),
        F.count(F.lit(1)).alias("levels"),
    )
    j = levels.join(fail, "host_id")
    passing = (F.col("level_rate") >= PASS_RATE) & (
        F.col("failure_streams").isNull() | (F.col("expected") < F.col("failure_streams")))
    return j.groupBy("host_id").agg(
        F.first("levels").cast("bigint").alias("levels"),
        F.first("failure_streams").cast("bigint").alias("failure_streams"),
        F.max(F.when(passing, F.col("expected"))).cast("bigint").alias("stable_streams"),
    )


def weekly_grade_trend(grades: DataFrame, runs: DataFrame) -> DataFrame:
    """Per ISO week of run start (Monday, UTC) and mode: graded runs, mean score, A and D shares."""
    g = grades.select("run_id", "total_score", "grade").join(
        runs.select("run_id", "started_at", "mode"), "run_id")
    n = F.count(F.lit(1))
    return g.groupBy(
        F.to_date(F.date_trunc("week", "started_at")).alias("week_start"),
        mode_group().alias("mode_group"),
    ).agg(
        n.alias("runs"),
        F.avg("total_score").alias("score_mean"),
        (F.count_if(F.col("grade").isin("A+", "A")) / n).alias("a_share"),
        (F.count_if(F.col("grade") == LOWEST_GRADE) / n).alias("d_share"),
    )


REGRESSION_POINTS = 10


def score_regressions(grades: DataFrame, runs: DataFrame, points: int = REGRESSION_POINTS) -> DataFrame:
    """Per graded run: the previous run on the same host and mode, the score change, and a regression flag.

    Runs are ordered by start time (then run_id) within (host_id, mode_group);
    the window runs over the run dimension, one row per run, never over samples.
    ``regressed`` is true when the score fell by at least ``points``.
    """
    g = grades.select("run_id", "total_score").join(
        runs.select("run_id", "host_id", "started_at", mode_group().alias("mode_group")), "run_id")
    w = Window.partitionBy("host_id", "mode_group").orderBy("started_at", "run_id")
    prev = g.select(
        "run_id", "host_id", "mode_group", "started_at", "total_score",
        F.lag("run_id").over(w).alias("prev_run_id"),
        F.lag("total_score").over(w).alias("prev_score"),
    )
    delta = (F.col("total_score") - F.col("prev_score")).cast("bigint")
    return prev.select("run_id", "host_id", "mode_group", "started_at", "total_score", "prev_run_id", "prev_score",
                       delta.alias("delta"), F.coalesce(delta <= -points, F.lit(False)).alias("regressed"))


def final_capacity_report(runs: DataFrame, telemetry: DataFrame, output_files: DataFrame,
                          log_lines: DataFrame) -> DataFrame:
    """Per host, over all its runs: stable streams, encoding speed, error rate and CPU, GPU and memory use.

    Samples are summed per run before runs meet their hosts, so no sample is shuffled by host.
    """
    of_run = runs.select("run_id", "host_id")
    audit = expected_success(runs, output_files)
    listed = audit.join(output_files.select("run_id").distinct(), "run_id", "left_semi").join(of_run, "run_id")
    errors = listed.groupBy("host_id").agg(
        (F.lit(100.0) * (F.sum("expected") - F.sum("ok")) / F.nullif(F.sum("expected"), F.lit(0))).alias("error_pct"))
    speed = encoding_speed(log_lines).where("speed_n > 0").join(of_run, "run_id").groupBy("host_id").agg(
        F.avg("speed_mean").alias("speed_mean"))
    use = distinct_samples(telemetry).groupBy("run_id").agg(
        *[f(c).alias(f"{f.__name__}_{c}") for c in ("cpu_pct", "gpu_util_pct") for f in (F.sum, F.count)],
        F.max("host_mem_pct").alias("host_mem_max"), F.max("vram_used_mb").alias("vram_max_mb"))
    mean = lambda c: F.sum(f"sum_{c}") / F.nullif(F.sum(f"count_{c}"), F.lit(0))
    use = use.join(of_run, "run_id").groupBy("host_id").agg(
        mean("cpu_pct").alias("cpu_mean"), mean("gpu_util_pct").alias("gpu_mean"),
        F.max("host_mem_max").alias("host_mem_max"), F.max("vram_max_mb").alias("vram_max_mb"))
    report = runs.groupBy("host_id").agg(F.count(F.lit(1)).alias("runs"))
    for part in (stable_capacity(audit, runs).select("host_id", "stable_streams"), speed, errors, use):
        report = report.join(part, "host_id", "left")
    return report.select("host_id", "runs", "stable_streams", "speed_mean", "error_pct", "cpu_mean", "gpu_mean",
                         "host_mem_max", "vram_max_mb")
