"""Cases worked out by hand for streams, logs, inputs and monitor files; all input is made up for the tests."""

from __future__ import annotations

import csv
import datetime as dt
import io
import json

import pytest
from pyspark.sql import functions as F

from loadscope.operators import monitor_files, planning, scoring, telemetry, timeline
from loadscope.plans import jobs
from loadscope.sources.tables import read_table

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)
MONITOR_FILES = "run_id bigint, path string, mtime timestamp, content string"


def listing(spark, rows):
    return spark.createDataFrame([(r, p, size is None, size or 0, T0) for r, p, size in rows],
                                 "run_id bigint, path string, is_dir boolean, size_bytes bigint, mtime timestamp")


def runs_of(spark, rows):
    """Runs (run_id, streams_per_encoder, encoders) on host 7, with two planned videos of 60 s."""
    return spark.createDataFrame(
        [(r, 7, "custom", n, e, 30, 2, 60, 10) for r, n, e in rows],
        "run_id bigint, host_id bigint, mode string, streams_per_encoder bigint, encoders bigint, fps bigint, "
        "video_count bigint, video_duration_s bigint, max_streams bigint")


def samples_of(spark, rows):
    return spark.createDataFrame(
        rows, "run_id bigint, sample_seq bigint, gpu_util_pct double, total_streams bigint, temp_c bigint, enc1_load bigint, "
        "enc2_load bigint, cpu_pct double, host_mem_pct double, vram_used_mb bigint")


def tree(spark):
    out = "output/nvenc"
    return listing(spark, [
        (1, f"{out}1/stream001", None), (1, f"{out}1/stream001/playlist.m3u8", 9), (1, f"{out}1/stream001/segment_000.ts", 5),
        (1, f"{out}1/stream001/segment_1.ts", 0), (1, f"{out}1/stream001/segment_003.ts", 5),
        (1, f"{out}1/stream002", None), (1, f"{out}1/stream002/playlist.m3u8", 0), (1, f"{out}1/stream002/a.ts", 5),
        (1, f"{out}2/stream003", None), (1, f"{out}1/stream004", None), (1, f"{out}1/stream004/playlist.m3u8", 9)])


def test_source_rates_compare_as_fractions(spark):
    later = T0 + dt.timedelta(1)
    tracks = [(1, 1, T0, 0, "video", "hevc", "60/1"), (1, 1, later, 0, "audio", "aac", "0/0"),
              (1, 1, later, 1, "video", " H264", "30000/1001"), (1, 2, T0, 0, "video", None, "30/1"),
              (1, 3, T0, 0, "video", "h264", "30/0"), (1, 4, T0, 0, "audio", "aac", None), (5, 1, T0, 0, "video", "h264", "30/1")]
    df = spark.createDataFrame(tracks, "run_id bigint, stream_id bigint, probed_at timestamp, track_no bigint, kind string, "
                               "codec string, frame_rate string")
    assert sorted(map(tuple, planning.source_rate_check(df, runs_of(spark, [(1, 1, 1)])).collect())) == [
        (1, 1, "h264", pytest.approx(29.97, abs=0.001), 30, "repeat", True), (1, 2, None, 30.0, 30, "keep", False),
        (1, 3, "h264", None, 30, None, True), (1, 4, None, None, 30, None, False)]


def test_balance_and_capacity_of_a_host(spark):
    rows = [(1, 1, 50.0, 4, 60, 3, 1, 10.0, 40.0, 900), (1, 1, 50.0, 4, 60, 3, 1, 10.0, 40.0, 900),
            (1, 2, None, 0, None, 0, 0, 30.0, 50.0, None)]
    df = samples_of(spark, rows)
    assert sorted(map(tuple, telemetry.encoder_balance_by_load(df).collect())) == [(1, 0, 1, None, None), (1, 4, 1, 75.0, 25.0)]
    lines = spark.createDataFrame([(1, 1, 1, "speed=2x speed=4x"), (1, 2, 1, "none")],
                                  "run_id bigint, encoder_id bigint, line_no bigint, line string")
    got = scoring.final_capacity_report(runs_of(spark, [(1, 2, 2), (2, 2, 2)]), df, tree(spark), lines)
    # One of four expected streams of run 1 has a playlist; run 2 left no listing.
    assert [tuple(r) for r in got.collect()] == [(7, 2, None, 3.0, 75.0, 20.0, 50.0, 50.0, 900)]


def test_monitor_sessions_come_from_json_unless_it_is_damaged(spark):
    whole = json.dumps([{"unix_timestamp": 1772825759.572929, "memory_used_mb": 5, "memory_total_mb": 10, "list": [1, {"a": 2}]},
                        {"unix_timestamp": 1772825760.5, "memory_used_mb": None, "temperature_c": 40}], indent=2)
    table = 'load_average,memory_used_mb,unix_timestamp\r\n"(1.0, 2.0)",7,1772825759.5\r\n"(1.0, 2.0)",,1772825760.5\r\n'
    rows = [(1, "logs/a.json", whole), (1, "logs/a.csv", table), (1, "logs/b.json", whole[:-3]), (1, "logs/b.csv", table),
            (2, "logs/c.csv", ""), (2, "logs/d.json", whole[:90])]
    df = spark.createDataFrame([(r, p, T0, c) for r, p, c in rows], MONITOR_FILES)
    got = sorted((r.session[-1], r.sample_idx, r.vram_used_mb, r.vram_pct, r.temp_c, r.power_w, r.ts.microsecond)
                 for r in monitor_files.monitor_samples(df).collect())
    assert got == [("a", 0, 5, 50.0, None, 0.0, 572929), ("a", 1, None, None, 40, 0.0, 500000),
                   ("b", 0, 7, None, 0, 0.0, 500000), ("b", 1, None, None, 0, 0.0, 500000)]
    assert sorted(map(tuple, monitor_files.problem_files(df).collect())) == [
        (1, "logs/b.json", "damaged"), (2, "logs/c.csv", "empty"), (2, "logs/d.json", "damaged")]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_monitor_samples_equal_those_of_plain_parsers(spark, data_root, folder):
    source = read_table(spark, f"{data_root}/{folder}", "monitor_files")
    found = {(r.run_id, r.path): r.content for r in source.collect()}
    want = []
    for run, session in {(run, path.rsplit(".", 1)[0]) for run, path in found}:
        try:
            rows = json.loads(found.get((run, f"{session}.json"), ""))
            names = {name for row in rows for name in row}
        except ValueError:
            reader = csv.DictReader(io.StringIO(found.get((run, f"{session}.csv"), "")))
            rows, names = list(reader), set(reader.fieldnames or ())
        for i, row in enumerate(rows):
            values = [row.get(n) if n in names else 0 for n in ("gpu_utilization_%", "temperature_c", "total_concurrent_streams")]
            want.append((run, session, i, *[None if v in (None, "") else float(v) for v in values]))
    got = monitor_files.monitor_samples(source).select("run_id", "session", "sample_idx", "gpu_util_pct", "temp_c", "total_streams")
    assert sorted(map(str, want)) == sorted(str((*r[:4], *[None if v is None else float(v) for v in r[4:]])) for r in got.collect())


def test_long_monitor_sessions_take_time_in_proportion(spark):
    """100,000 samples a session; reading all others again for each of them would take days."""
    n, at = 100_000, 1_772_825_759
    lines = "".join(f'"(1.0, 2.0)",{i % 100},{at + i}.5\r\n' for i in range(n))
    objects = ",\n".join(f'  {{"unix_timestamp": {at + i}.5, "gpu_utilization_%": {i % 100}, "list": [1]}}' for i in range(n))
    df = spark.createDataFrame([(1, "logs/a.csv", T0, "load_average,gpu_utilization_%,unix_timestamp\r\n" + lines),
                                (2, "logs/a.json", T0, f"[\n{objects}\n]")], MONITOR_FILES)
    got = monitor_files.monitor_samples(df).groupBy("run_id").agg(
        F.count("ts"), F.sum("gpu_util_pct"), F.max("sample_idx"), F.max("temp_c"), F.countDistinct("ts")).collect()
    assert sorted(map(tuple, got)) == [(run, n, n * 49.5, n - 1, 0, n) for run in (1, 2)]


def test_run_folder_analysis_takes_the_newest_csv(spark):
    table = "gpu_utilization_%,total_concurrent_streams\r\n90.0,100\r\n,50\r\n"
    name = "logs/concurrent_monitor_{}.csv"
    df = spark.createDataFrame([(1, name.format(1), T0 + dt.timedelta(1), table), (1, name.format(2), T0, "x\r\n1\r\n"),
                                (2, name.format(1), T0, "")], MONITOR_FILES)
    lines = spark.createDataFrame([(1, 1, 1, "failed")], "run_id bigint, encoder_id bigint, line_no bigint, line string")
    got = monitor_files.analyze_run_folders(runs_of(spark, [(1, 2, 2), (2, 1, 1), (3, 1, 1)]), df, tree(spark), lines)
    one, two, three = map(tuple, sorted(got.collect()))
    assert one == (1, name.format(1), 2, 90.0, 90.0, 0, 0, 0.0, 100, pytest.approx(200 / 3), 0.0, True, None, 65, "B")
    assert two == (2, name.format(1), 0, *[None] * 6, 0.0, 0.0, None, None, 0, "D")
    assert three[1:3] == (None, 0)


def test_last_keyframe_without_duration_starts_a_segment_if_due(spark):
    def starts(frames):
        df = spark.createDataFrame([(1, 1, i, pts, 0 if pts == frames[-1] else 1_000_000, True, 1) for i, pts in enumerate(frames)],
                                   "run_id bigint, stream_id bigint, frame_idx bigint, pts_us bigint, duration_us bigint, "
                                   "is_key boolean, size_bytes bigint")
        runs = spark.createDataFrame([(1, 6)], "run_id bigint, segment_s bigint")
        return sorted(r.start_us for r in timeline.segment_frames(df, runs).collect())
    assert starts([0, 7_000_000]) == [0, 7_000_000]
    assert starts([0, 6_000_000]) == [0]
    assert starts([0, 12_000_000]) == [0, 12_000_000]


def test_streams_restarted_in_mid_input_lose_and_repeat_nothing(spark, data_root, tmp_path):
    telemetry_rows = read_table(spark, f"{data_root}/odd", "telemetry")
    landing = str(tmp_path / "landing")
    telemetry_rows.repartition(4).write.parquet(landing)
    got = {(r.run_id, r.query): (r.rows, r.total) for r in jobs.stream_restart_result(spark, landing, 2).collect()}
    once = telemetry_rows.dropDuplicates(["run_id", "sample_seq"])
    for query, df in (("telemetry_stream_ingest", once), ("live_status", telemetry_rows)):
        for r in df.groupBy("run_id").agg({"*": "count", "total_streams": "sum"}).collect():
            assert got[r.run_id, query] == (r["count(1)"], r["sum(total_streams)"])
    for r in once.groupBy("run_id").count().collect():
        assert got[r.run_id, "running_summary"] == (1, r["count"])
        assert got[r.run_id, "progress_windows"][1] == r["count"]


def test_ingest_restarts_after_a_crash_in_its_first_batch(spark, data_root, tmp_path):
    landing, root = str(tmp_path / "landing"), tmp_path / "root"
    rows = read_table(spark, f"{data_root}/odd", "telemetry")
    rows.repartition(2).write.parquet(landing)
    (root / "out" / "batch_id=0" / "_temporary").mkdir(parents=True)
    got = jobs.telemetry_stream_ingest(spark, landing, max_files=1, root=str(root))
    assert got.count() == rows.select("run_id", "sample_seq").distinct().count()
