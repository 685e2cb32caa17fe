"""Readers for the load-test tables stored as Parquet, one file or folder per table."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "hosts",
    "runs",
    "telemetry",
    "gpu_probes",
    "process_samples",
    "log_lines",
    "output_files",
    "input_videos",
    "video_frames",
    "runner_samples",
    "monitor_files",
    "input_tracks",
)

LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """While it lasts, Spark lists the folders below a path in a few tasks per core.

    By default each folder is a task of its own, which takes far longer to
    start than to run where every run has a folder.
    """
    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, str(min(int(before), 4 * spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(LISTING_TASKS, before)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy accessor: ``Tables(spark, base).telemetry`` reads that table once per access."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLE_NAMES:
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)
