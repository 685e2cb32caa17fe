"""Sources and sinks on real files written to a fresh folder: read back and compare."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from loadscope.plans import jobs
from loadscope.sources import  keyed_table

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def test_runner_csv_quarantines_unparsable_times(spark, tmp_path):
    folder = tmp_path / "csv" / "run_id=3"
    folder.mkdir(parents=True)
    (folder / "gpu_monitoring.csv").write_text(
        "timestamp,gpu_util_percent,mem_used_mb,mem_total_mb,mem_percent,temp_c,power_w\n"
        "2026-03-01 12:00:00,50.5,1000,24564,4,60,120.5\n"
        "2026-03-01 12:00:00,50.5,1000,24564,4,60,120.5\n"
        "not a time,1,0,1,0,0,0\n"
        "2026-03-01 12:00:05,,0,1,0,55,\n")
    got = jobs.runner_log_import(spark, str(tmp_path / "csv"), quarantine=str(tmp_path / "bad")).collect()
    assert sorted((r.run_id, r.ts, r.gpu_util_pct, r.vram_total_mb, r.power_w) for r in got) == [
        (3, T0, 50.5, 24564, 120.5), (3, T0 + dt.timedelta(seconds=5), None, 1, None)]
    assert spark.read.parquet(str(tmp_path / "bad")).count() == 1


def test_keyed_merge_is_order_free_and_idempotent(spark, tmp_path):
    rows = [(1, 1, T0, 10.0), (1, 1, T0 + dt.timedelta(seconds=1), 11.0), (1, 2, T0, None), (2, 1, T0, 5.0),
            (1, 2, T0, 7.0)]
    df = spark.createDataFrame(rows, "run_id bigint, stream_id bigint, probed_at timestamp, duration_s double")
    prefer = [F.col("probed_at"), F.col("duration_s").isNotNull(), F.col("duration_s")]
    one = str(tmp_path / "one")
    keyed_table.merge(spark, one, df, ["run_id", "stream_id"], prefer)
    split = str(tmp_path / "split")
    keyed_table.merge(spark, split, df.where("duration_s > 9"), ["run_id", "stream_id"], prefer)
    keyed_table.merge(spark, split, df.where("not (duration_s > 9) or duration_s is null"),
                      ["run_id", "stream_id"], prefer)
    keyed_table.merge(spark, split, df, ["run_id", "stream_id"], prefer)   # replay
    a = sorted(keyed_table.read_current(spark, one).collect())
    b = sorted(keyed_table.read_current(spark, split).collect())
    assert a == b
    assert [(r.run_id, r.stream_id, r.duration_s) for r in a] == [(1, 1, 11.0), (1, 2, 7.0), (2, 1, 5.0)]
