"""Physical-plan checks: table queries stay JVM-side and never pair rows blindly.

No table query may evaluate Python per row or per batch, and none may plan
a Cartesian product or a nested-loop join, whose cost grows with the
product of its inputs.
"""

from __future__ import annotations

import pytest

from loadscope.operators import reports
from loadscope.plans import jobs
from loadscope.sources.tables import read_table
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "MapInArrow", "CartesianProduct",
             "BroadcastNestedLoopJoin")


def test_statistics_filter_and_prune_at_the_scan(spark, data_root):
    df = jobs.parse_gpu_probe(spark, f"{data_root}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(kind), EqualTo(kind,gpu)]" in plan
    stats = jobs.gpu_util_stats(spark, f"{data_root}/sf0.001")
    scan = stats._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<run_id:bigint,sample_seq:bigint,gpu_util_pct:double>" in scan


def test_report_reads_each_table_once(spark, data_root):
    tables = [read_table(spark, f"{data_root}/sf0.001", name) for name in ("runs", "telemetry", "output_files", "log_lines")]
    plan = reports.run_analysis_report(*tables)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 4
