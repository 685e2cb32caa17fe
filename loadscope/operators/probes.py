"""Parsing raw GPU probe text and process tables into typed monitor readings.

Probe payloads are comma-separated text exactly as the GPU query tool prints
them.  Parsing is ``split`` plus validity checks with regular expressions and
``try_cast``, so a bad field never raises; the reading is voided instead.
Per-tick work (choosing encoder slots by PID) groups on (run_id,
sample_seq), a key with a handful of rows per value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadscope.functions.columns import is_int_text, is_num_text, strip_ws

NA = "[N/A]"
GPU_FIELDS = 11
TICK = ["run_id", "sample_seq"]


def _fields(payload: Column) -> Column:
    return F.transform(F.split(payload, ","), strip_ws)


def with_fields(probes: DataFrame, name: str = "_f") -> DataFrame:
    """Add the payload's trimmed comma-separated fields once, so readings reference one array."""
    return probes.withColumn(name, _fields(F.col("payload")))


def gpu_reading(payload: Column, f: Column) -> Column:
    """Struct of typed GPU readings from one ``gpu`` payload and its fields, with a ``valid`` flag.

    Invalid when the payload is NULL, has fewer than 11 fields, total/used/
    free are not integers, total is 0, or one of the last six fields is
    neither a number nor ``[N/A]``; then every reading is NULL.  ``[N/A]``
    in the last six reads as 0.
    """

    def g(i):
        return F.get(f, i)

    int_ok = [is_int_text(g(i)) for i in (2, 3, 4)]
    tail_int = {7, 9, 10}
    tail_ok = []
    for i in range(5, 11):
        test = is_int_text(g(i)) if i in tail_int else is_num_text(g(i))
        tail_ok.append(test | (g(i) == NA))
    valid = payload.isNotNull() & (F.size(f) >= GPU_FIELDS)
    for cond in int_ok + tail_ok:
        valid = valid & F.coalesce(cond, F.lit(False))
    valid = valid & F.coalesce(g(2).try_cast("bigint") != 0, F.lit(False))

    def tail(i, typ):
        return F.when(valid, F.when(g(i) == NA, F.lit(0).cast(typ)).otherwise(g(i).try_cast(typ)))

    total = F.when(valid, g(2).try_cast("bigint"))
    used = F.when(valid, g(3).try_cast("bigint"))
    return F.struct(
        F.coalesce(valid, F.lit(False)).alias("valid"),
        F.when(valid, g(1)).alias("gpu_name"),
        total.alias("vram_total_mb"),
        used.alias("vram_used_mb"),
        F.when(valid, g(4).try_cast("bigint")).alias("vram_free_mb"),
        tail(5, "double").alias("gpu_util_pct"),
        tail(6, "double").alias("mem_util_pct"),
        tail(7, "bigint").alias("temp_c"),
        tail(8, "double").alias("power_w"),
        tail(9, "bigint").alias("gpu_clock_mhz"),
        tail(10, "bigint").alias("memory_clock_mhz"),
        (F.lit(100.0) * used / total).alias("vram_pct"),
        F.coalesce(valid & (g(5) == NA), F.lit(False)).alias("util_was_na"),
    )


GPU_COLUMNS = ["valid", "gpu_name", "vram_total_mb", "vram_used_mb", "vram_free_mb", "gpu_util_pct",
               "mem_util_pct", "temp_c", "power_w", "gpu_clock_mhz", "memory_clock_mhz", "vram_pct"]


def parse_gpu_probe(gpu_probes: DataFrame) -> DataFrame:
    """One typed GPU reading per ``gpu`` probe row; untrustworthy readings are voided, not dropped."""
    gpu = with_fields(gpu_probes.where(F.col("kind") == "gpu"))
    parsed = gpu.select("run_id", "sample_seq", "ts", gpu_reading(F.col("payload"), F.col("_f")).alias("_r"))
    return parsed.select("run_id", "sample_seq", "ts", *[F.col(f"_r.{c}").alias(c) for c in GPU_COLUMNS])


def encoder_reading(payload: Column, f: Column) -> Column:
    """Struct (sessions, fps, latency, ok) from a payload and its fields; zeros when it does not parse."""
    ok = payload.isNotNull() & (F.size(f) >= 3)
    ok = ok & F.coalesce(is_int_text(F.get(f, 0)) & is_num_text(F.get(f, 1)) & is_num_text(F.get(f, 2)),
                         F.lit(False))
    ok = F.coalesce(ok, F.lit(False))
    return F.struct(
        F.when(ok, F.get(f, 0).try_cast("bigint")).otherwise(F.lit(0).cast("bigint")).alias("encoder_sessions"),
        F.when(ok, F.get(f, 1).try_cast("double")).otherwise(F.lit(0.0)).alias("encoder_avg_fps"),
        F.when(ok, F.get(f, 2).try_cast("double")).otherwise(F.lit(0.0)).alias("encoder_avg_latency_ms"),
        ok.alias("ok"),
    )


ENCODER_COLUMNS = ["encoder_sessions", "encoder_avg_fps", "encoder_avg_latency_ms"]


def parse_encoder_probe(gpu_probes: DataFrame) -> DataFrame:
    """Session count, average fps and latency per ``encoder`` probe row; zeros when it does not parse."""
    enc = with_fields(gpu_probes.where(F.col("kind") == "encoder"))
    parsed = enc.select("run_id", "sample_seq", "ts", encoder_reading(F.col("payload"), F.col("_f")).alias("_r"))
    return parsed.select("run_id", "sample_seq", "ts", *[F.col(f"_r.{c}").alias(c) for c in ENCODER_COLUMNS])


def apps_lines(payload: Column) -> Column:
    """Kept lines of an ``apps`` payload as an array of structs, or an empty array when any is bad.

    Lines split on line feed, lose a trailing carriage return and outer white
    space; blank lines and lines with fewer than three fields are skipped.
    """
    lines = F.filter(F.transform(F.split(payload, "\n"), strip_ws), lambda s: s != "")
    parts = F.transform(lines, lambda s: F.split(s, ","))
    kept = F.filter(parts, lambda p: F.size(p) >= 3)
    rows = F.transform(kept, lambda p: F.struct(
        F.when(is_int_text(strip_ws(F.get(p, 0))), strip_ws(F.get(p, 0)).try_cast("bigint")).alias("pid"),
        strip_ws(F.get(p, 1)).alias("process_name"),
        F.when(is_int_text(strip_ws(F.get(p, 2))), strip_ws(F.get(p, 2)).try_cast("bigint")).alias("gpu_memory_mb"),
    ))
    good = F.forall(rows, lambda r: r["pid"].isNotNull() & r["gpu_memory_mb"].isNotNull())
    return F.struct(
        F.when(good, rows).otherwise(F.array().cast(rows_type())).alias("rows"),
        F.size(kept).alias("kept"),
    )


def rows_type() -> str:
    return "array<struct<pid:bigint,process_name:string,gpu_memory_mb:bigint>>"


def parse_compute_apps(gpu_probes: DataFrame) -> DataFrame:
    """One row per GPU compute process in each ``apps`` probe; one bad number voids that payload."""
    parsed = gpu_probes.where((F.col("kind") == "apps") & F.col("payload").isNotNull()).select(
        "run_id", "sample_seq", "ts", apps_lines(F.col("payload")).rows.alias("_rows")
    )
    return parsed.select("run_id", "sample_seq", "ts", F.inline("_rows"))


ENCODER_NAME = "ffmpeg"
HW_ENCODER_TEXT = "h264_nvenc"
INPUT_FLAG = " -i "
CMDLINE_CHARS = 200


def _is_encoder(cmd: Column) -> Column:
    """A hardware encoder process: named exactly ffmpeg with the hardware encoder in its command."""
    return F.coalesce((F.col("name") == ENCODER_NAME) & F.col("cmdline").isNotNull() & cmd.contains(HW_ENCODER_TEXT),
                      F.lit(False))


def _count_text(c: Column, text: str) -> Column:
    """Non-overlapping occurrences of ``text`` in ``c``."""
    return ((F.length(c) - F.length(F.replace(c, F.lit(text), F.lit("")))) / F.lit(len(text))).cast("bigint")


def encoder_processes(process_samples: DataFrame) -> DataFrame:
    """Hardware encoder processes per tick with stream count, memory, runtime and a shortened command."""
    kept = process_samples.withColumn("_cmd", F.array_join(F.col("cmdline"), " ")).where(_is_encoder(F.col("_cmd")))
    c = F.col("_cmd")
    return kept.select(
        "run_id",
        "sample_seq",
        "ts",
        "pid",
        _count_text(c, INPUT_FLAG).alias("input_streams"),
        "cpu_pct",
        (F.col("rss_bytes") / F.lit(1048576.0)).alias("memory_mb"),
        ((F.unix_micros("ts") - F.unix_micros("created_at")) / F.lit(1_000_000.0)).alias("runtime_s"),
        F.when(F.length(c) <= CMDLINE_CHARS, c)
        .otherwise(F.concat(F.substring(c, 1, CMDLINE_CHARS), F.lit("...")))
        .alias("cmdline_sample"),
    )


def slot_loads(processes: Column, slots: int) -> list[Column]:
    """Streams of the first ``slots`` encoder processes of a list in pid order; 0 for a free slot."""
    return [F.coalesce(F.get(processes, F.lit(i))["input_streams"], F.lit(0)).cast("bigint").alias(f"enc{i + 1}_load") for i in range(slots)]


def stream_sum(processes: Column) -> Column:
    """Streams of all encoder processes of a list."""
    return F.reduce(processes, F.lit(0).cast("bigint"), lambda total, p: total + F.coalesce(p["input_streams"], F.lit(0)))


def encoder_load(process_samples: DataFrame, slots: int = 2) -> DataFrame:
    """Per tick: streams of each encoder slot, by ascending pid, then of all encoder processes, and their number.

    Processes of a tick gather in one sorted list, which is only as long as its
    host's process table.  It needs no window, so streams can use it too.  Ticks
    without encoder processes give zeros.
    """
    cmd = F.array_join(F.col("cmdline"), " ")
    process = F.when(_is_encoder(cmd), F.struct("pid", _count_text(cmd, INPUT_FLAG).alias("input_streams")))
    ticks = process_samples.select(*TICK, process.alias("_p")).groupBy(*TICK).agg(F.array_sort(F.collect_list("_p")).alias("_all"))
    return ticks.select(*TICK, *slot_loads(F.col("_all"), slots), stream_sum(F.col("_all")).alias("total_streams"),
                        F.size("_all").cast("bigint").alias("process_count"))


def probe_assembly(gpu_probes: DataFrame, process_samples: DataFrame) -> DataFrame:
    """One monitor sample per (run_id, sample_seq) of the probes; failed probes keep the tick.

    All three probe kinds are parsed in one scan and reduced in one grouped
    aggregate: the earliest valid GPU reading (then the smallest payload),
    the earliest encoder reading, and the number of compute-app rows.  The
    process side is reduced per tick the same way and left-joined on the
    tick key, so both sides arrive hash-partitioned on it.
    """
    kind = F.col("kind")
    parsed = with_fields(gpu_probes).select(
        *TICK, "ts", "kind", "payload",
        gpu_reading(F.col("payload"), F.col("_f")).alias("_g"),
        encoder_reading(F.col("payload"), F.col("_f")).alias("_e"),
        F.when((kind == "apps") & F.col("payload").isNotNull(), F.size(apps_lines(F.col("payload")).rows))
        .alias("_n"),
    )
    per_tick = parsed.groupBy(*TICK).agg(
        F.min("ts").alias("ts"),
        F.min(F.when((kind == "gpu") & F.col("_g.valid"), F.struct("ts", "payload", "_g"))).alias("_gp"),
        F.min(F.when(kind == "encoder", F.struct("ts", F.coalesce("payload", F.lit("")).alias("p"), "_e")))
        .alias("_ep"),
        F.sum("_n").alias("compute_app_count"),
    )
    out = per_tick.join(encoder_load(process_samples), TICK, "left")

    def zero(c, t="bigint"):
        return F.coalesce(F.col(c), F.lit(0).cast(t)).cast(t).alias(c.split(".")[-1])

    return out.select(
        *TICK,
        "ts",
        *[F.col(f"_gp._g.{c}").alias(c) for c in ("gpu_name", "vram_total_mb", "vram_used_mb", "gpu_util_pct",
                                                   "vram_pct", "temp_c", "power_w")],
        zero("_ep._e.encoder_sessions"),
        zero("_ep._e.encoder_avg_fps", "double"),
        zero("_ep._e.encoder_avg_latency_ms", "double"),
        zero("compute_app_count"),
        zero("process_count"),
        zero("enc1_load"),
        zero("enc2_load"),
        zero("total_streams"),
    )


def probe_quality_report(gpu_probes: DataFrame) -> DataFrame:
    """Per run: how many raw probes were valid, voided, zeroed or empty."""
    kind = F.col("kind")
    g = gpu_reading(F.col("payload"), F.col("_f"))
    e = encoder_reading(F.col("payload"), F.col("_f"))
    a = apps_lines(F.col("payload"))
    flags = with_fields(gpu_probes).select(
        "run_id", "kind", "payload",
        F.when(kind == "gpu", g.valid).alias("_gv"), F.when(kind == "gpu", g.util_was_na).alias("_gna"),
        F.when(kind == "encoder", ~e.ok).alias("_ez"),
        F.when(kind == "apps", (a.kept > 0) & (F.size(a.rows) == 0)).alias("_av"),
    )
    return flags.groupBy("run_id").agg(
        F.count_if(kind == "gpu").cast("bigint").alias("gpu_total"),
        F.count_if(F.col("_gv")).cast("bigint").alias("gpu_valid"),
        F.count_if(F.col("_gna")).cast("bigint").alias("gpu_na_util"),
        F.count_if(F.col("_ez")).cast("bigint").alias("encoder_zeroed"),
        F.count_if(F.col("payload").isNotNull() & F.col("_av")).cast("bigint").alias("apps_voided"),
        F.count_if(F.col("payload").isNull()).cast("bigint").alias("null_payloads"),
    )


def encoder_session_timeline(process_samples: DataFrame) -> DataFrame:
    """Per run and encoder PID: first and last seen, ticks, peak streams, memory and runtime."""
    return encoder_processes(process_samples).groupBy("run_id", "pid").agg(
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
        F.count_distinct("sample_seq").alias("ticks"),
        F.max("input_streams").alias("streams_max"),
        F.max("memory_mb").alias("memory_max_mb"),
        F.max("runtime_s").alias("runtime_max_s"),
    )


def distinct_encoder_pids_approx(process_samples: DataFrame, runs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per host: kept encoder rows and an approximate count of distinct (run_id, pid) pairs.

    HyperLogLog++ sketches merge across partitions, so the count never
    gathers the distinct values in one place.
    """
    kept = encoder_processes(process_samples).select("run_id", "pid")
    return kept.join(runs.select("run_id", "host_id"), "run_id").groupBy("host_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(F.xxhash64("run_id", "pid"), rsd).cast("bigint").alias("pids_approx"),
    )


HOST_COLUMNS = ("cpu_pct", "host_mem_pct", "load_average", "playlists", "segments", "output_mb")


def tick_readings(gpu_probes: DataFrame, process_samples: DataFrame, telemetry: DataFrame) -> DataFrame:
    """What each raw reading says about its tick, in the columns of ``merged_ticks``; works on streams too."""
    kind, payload, fields = F.col("kind"), F.col("payload"), F.col("_f")
    gpu, encoder = gpu_reading(payload, fields), encoder_reading(payload, fields)
    probes = with_fields(gpu_probes).select(
        *TICK, "ts", F.when((kind == "gpu") & gpu.valid, F.struct("ts", "payload", gpu.alias("reading"))).alias("gpu"),
        F.when((kind == "encoder") & encoder.ok, F.struct("ts", "payload", encoder.encoder_sessions.alias("sessions"))).alias("encoder"),
        F.when((kind == "apps") & payload.isNotNull(), apps_lines(payload).rows).alias("compute_apps"))
    columns = ("pid", "input_streams", "cpu_pct", "memory_mb", "runtime_s", "cmdline_sample")
    processes = encoder_processes(process_samples).select(*TICK, F.array(F.struct(*columns)).alias("processes"))
    host = telemetry.select(*TICK, F.struct(*HOST_COLUMNS).alias("host"))
    return probes.unionByName(processes, allowMissingColumns=True).unionByName(host, allowMissingColumns=True)


def merged_ticks(readings: DataFrame) -> DataFrame:
    """One row per tick from its readings, or from rows that this function made of parts of them.

    Every column is a minimum or a set, so parts merge to the same row whatever
    their order, and repeated readings change nothing.
    """
    union = lambda name: F.array_sort(F.array_distinct(F.flatten(F.collect_list(name)))).alias(name)
    return readings.groupBy(*TICK).agg(F.min("ts").alias("ts"), F.min("gpu").alias("gpu"), F.min("encoder").alias("encoder"),
                                       union("compute_apps"), union("processes"), F.min("host").alias("host"))


def collected_samples(ticks: DataFrame) -> DataFrame:
    """Full, nested monitor samples of the merged ticks that have a GPU, encoder or compute probe.

    A failed GPU probe leaves NULLs, a failed encoder probe 0 sessions.
    ``slot_loads`` has one entry per encoder process, however many there are.
    """
    return ticks.where("ts IS NOT NULL").select(
        *TICK, "ts", *[F.col(f"gpu.reading.{c}").alias(c) for c in (
            "gpu_name", "vram_total_mb", "vram_used_mb", "gpu_util_pct", "temp_c", "power_w")],
        F.coalesce("encoder.sessions", F.lit(0)).cast("bigint").alias("encoder_sessions"), "compute_apps", "processes",
        F.col("processes.input_streams").alias("slot_loads"), stream_sum(F.col("processes")).alias("total_streams"), "host.*")
