"""Streaming jobs equal their batch counterparts, over many micro-batches and across a restart.

Telemetry lands as several files; the second half arrives after the first
run stopped, and re-delivers samples already ingested plus late ones.
"""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

from pyspark.sql import functions as F

from loadscope.operators import probes
from loadscope.operators import telemetry as tel
from loadscope.plans import jobs
from loadscope.sources.tables import read_table

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)
SCHEMA = ("run_id bigint, sample_seq bigint, ts timestamp, gpu_util_pct double, vram_used_mb bigint, "
          "vram_total_mb bigint, temp_c bigint, power_w double, enc1_load bigint, enc2_load bigint, "
          "total_streams bigint, host_mem_pct double, process_count bigint, playlists bigint, segments bigint, "
          "output_mb double, cpu_pct double")


def _sample(run, seq):
    util = None if seq % 7 == 0 else float((seq * 13) % 100)
    return (run, seq, T0 + dt.timedelta(seconds=2 * seq + run), util, 1000 * seq % 24000, 0 if seq == 3 else 24564,
            70 + seq % 20, 100.0 + seq, seq % 3, (seq + 1) % 3, seq % 5, 50.0, 2, seq, 6 * seq, 1.5 * seq, 90.0)


def _land(spark, folder, rows, files):
    spark.createDataFrame(rows, SCHEMA).repartition(files).write.mode("append").parquet(folder)


def test_stored_files_do_not_grow_with_the_runs(spark, tmp_path):
    landing, root = str(tmp_path / "landing"), tmp_path / "ingest"
    _land(spark, landing, [_sample(r, s) for r in range(60) for s in range(3)], 2)
    assert jobs.telemetry_stream_ingest(spark, landing, root=str(root)).count() == 180
    assert len(list((root / "out").rglob("*.parquet"))) < 60


def test_alerts_stream_equals_batch(spark, tmp_path):
    landing = str(tmp_path / "landing")
    rows = [_sample(1, s) for s in range(1, 40)]
    _land(spark, landing, rows + rows[:5], 5)
    got = jobs.threshold_alerts_stream(spark, landing, max_files=2, root=str(tmp_path / "alerts"))
    want = tel.threshold_alerts(spark.read.parquet(landing))
    assert sorted(got.collect()) == sorted(want.collect())
    assert got.where(F.col("metric") == "cpu").count() == 39


def test_live_monitor_leaves_files_that_hold_every_sample(spark, tmp_path):
    landing, root = str(tmp_path / "landing"), str(tmp_path / "watch")
    rows = [_sample(r, s) for r in (1, 2) for s in range(1, 20)]
    (spark.createDataFrame(rows + rows[:4], SCHEMA).withColumns({
        "load_average": F.array(F.lit(1.5)), "processes": F.array(F.lit(7)), "compute_apps": F.array(F.lit(7))})
     .repartition(3).write.parquet(landing))
    got = {r.run_id: r for r in jobs.live_monitor(spark, landing, max_files=2, root=root).collect()}
    assert {run: (r.status_rows, r.samples, r.csv_rows, r.json_rows) for run, r in got.items()} == {
        1: (23, 19, 19, 19), 2: (19, 19, 19, 19)}
    # Samples of run 1 come every two seconds, from 12:00:03 to 12:00:39.
    assert (got[1].windows, got[1].streams_max, got[1].temp_max, got[1].final_output_mb) == (4, 4, 89, 28.5)
    assert spark.read.parquet(f"{root}/live_status/out").count() == len(rows) + 4


def test_replayed_batch_changes_nothing(spark, tmp_path):
    """A stop after a batch was stored, but before its progress was, makes Spark run it again."""
    landing, root = str(tmp_path / "landing"), str(tmp_path / "summary")
    for rows in ([_sample(1, s) for s in range(20)], [_sample(1, s) for s in range(10, 30)]):
        _land(spark, landing, rows, 1)
        want = jobs.running_summary(spark, landing, root=root).collect()
    os.remove(f"{root}/checkpoint/commits/1")
    os.remove(f"{root}/checkpoint/commits/.1.crc")
    assert jobs.running_summary(spark, landing, root=root).collect() == want
    assert want[0].samples == 30


def test_changed_alert_levels_hold_from_the_next_trigger(spark, tmp_path):
    landing, root, levels = (str(tmp_path / name) for name in ("landing", "alerts", "levels"))
    cpu = lambda warning, critical: spark.createDataFrame(
        [("cpu", warning, critical)], "metric string, warning double, critical double").write.mode("overwrite").parquet(levels)
    for seq, warning, critical in ((1, 80.0, 95.0), (2, None, 90.0), (3, None, None)):
        cpu(warning, critical)
        _land(spark, landing, [_sample(1, seq)], 1)
        got = jobs.threshold_alerts_stream(spark, landing, root=root, levels=levels)
    assert sorted((r.sample_seq, r.metric, r.level) for r in got.collect()) == [(1, "cpu", "warning"), (2, "cpu", "critical")]


def test_incidents_pass_over_missing_readings(spark):
    # cpu_pct by sample; None is a failed reading, 50 is quiet.
    loads = [85, None, 96, 50, 81, 82, None, None, 97]
    rows = [(1, i * 3000, T0, float(v) if v else None, 7, 99 if i == 2 else None) for i, v in enumerate(loads)] * 2
    df = spark.createDataFrame(rows, "run_id bigint, sample_seq bigint, ts timestamp, cpu_pct double, total_streams bigint, temp_c bigint")
    df = df.withColumns({"vram_used_mb": F.lit(None).cast("bigint"), "host_mem_pct": F.lit(None).cast("double")})
    got = sorted((r.metric, r.first_seq, r.last_seq, r.samples, r.peak, r.level, r.aborts) for r in tel.alert_incidents(df).collect())
    assert got == [("cpu", 0, 6000, 2, 96.0, "critical", True), ("cpu", 12000, 24000, 3, 97.0, "critical", False),
                   ("temp", 6000, 6000, 1, 99.0, "critical", True)]


def test_collection_completes_ticks_in_any_order(spark, data_root, tmp_path):
    """Readings that land late, twice or in another order give the samples of the batch queries."""
    tables = {name: read_table(spark, f"{data_root}/odd", name) for name in ("gpu_probes", "process_samples", "telemetry")}
    folders, root = [], str(tmp_path / "collection")
    for landing in range(2):
        for name, table in tables.items():
            part = table.where(F.pmod(F.xxhash64(*table.columns), F.lit(2)) == landing).unionByName(table.limit(9 * landing))
            part.repartition(3).write.mode("append").parquet(f"{tmp_path}/{name}")
        folders = [f"{tmp_path}/{name}" for name in tables]
        got = jobs.live_collection(spark, *folders, max_files=2, root=root)
    got = {(r.run_id, r.sample_seq): r for r in got.collect()}
    want = probes.probe_assembly(tables["gpu_probes"], tables["process_samples"]).collect()
    assert len(got) == len(want) > 0
    same = ("ts", "gpu_name", "vram_total_mb", "vram_used_mb", "gpu_util_pct", "temp_c", "power_w", "total_streams")
    apps, processes = defaultdict(set), defaultdict(dict)
    for r in probes.parse_compute_apps(tables["gpu_probes"]).collect():
        apps[r.run_id, r.sample_seq].add((r.pid, r.process_name, r.gpu_memory_mb))
    for r in probes.encoder_processes(tables["process_samples"]).collect():
        processes[r.run_id, r.sample_seq][r.pid] = r.input_streams
    host = {(r.run_id, r.sample_seq): (r.cpu_pct, r.load_average, r.output_mb) for r in tables["telemetry"].collect()}
    for r in want:
        key = r.run_id, r.sample_seq
        assert [got[key][c] for c in same] == [r[c] for c in same]
        assert list(map(tuple, got[key].compute_apps)) == sorted(apps[key])
        assert got[key].slot_loads == [n for _, n in sorted(processes[key].items())]
        assert (got[key].cpu_pct, got[key].load_average, got[key].output_mb) == host.get(key, (None, None, None))


def test_any_number_of_encoder_slots(spark):
    command = ["ffmpeg", "-c:v", "h264_nvenc"]
    rows = [(1, 1, T0, pid, "ffmpeg", command + ["-i", "a"] * streams + ["x"], 1.0, 1, T0) for pid, streams in ((9, 3), (5, 1), (7, 2))]
    df = spark.createDataFrame(rows + [(1, 2, T0, 5, "bash", None, 1.0, 1, T0)], "run_id bigint, sample_seq bigint, ts timestamp, "
                               "pid bigint, name string, cmdline array<string>, cpu_pct double, rss_bytes bigint, created_at timestamp")
    assert sorted(map(tuple, probes.encoder_load(df, slots=4).collect())) == [(1, 1, 1, 2, 3, 0, 6, 3), (1, 2, 0, 0, 0, 0, 0, 0)]
    assert sorted(map(tuple, probes.encoder_load(df).collect())) == [(1, 1, 1, 2, 6, 3), (1, 2, 0, 0, 0, 0)]
