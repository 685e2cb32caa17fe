"""Keyed Parquet tables with merge (upsert) semantics, for when no lakehouse format is installed.

A table is a folder of numbered versions, ``<root>/v=<n>/``.  A merge reads
the current version, unions the incoming batch, keeps one row per key by a
deterministic preference, and writes version n+1; readers always take the
highest complete version (Spark's ``_SUCCESS`` marker).  Keeping the winner
per key is an ``max(struct(order..., row))`` aggregate, which combines
map-side, so a key with very many incoming copies never piles up in one
task.  Merging the same batch again leaves the content unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SUCCESS = "_SUCCESS"


def _hadoop_fs(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path, jvm


def versions(spark: SparkSession, root: str) -> list[int]:
    """Complete versions of the table at ``root``, ascending."""
    fs, path, jvm = _hadoop_fs(spark, root)
    if not fs.exists(path):
        return []
    out = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), SUCCESS)):
            out.append(int(name[2:]))
    return sorted(out)


def read_current(spark: SparkSession, root: str) -> DataFrame | None:
    v = versions(spark, root)
    return spark.read.parquet(f"{root}/v={v[-1]}") if v else None


def keep_one_per_key(rows: DataFrame, keys: list[str], prefer: list[Column]) -> DataFrame:
    """One row per key: the one that is largest in ``prefer`` order, then in all columns."""
    others = [c for c in rows.columns if c not in keys]
    best = F.max(F.struct(*[p.alias(f"_p{i}") for i, p in enumerate(prefer)], *[F.col(c) for c in others]))
    return rows.groupBy(*keys).agg(best.alias("_b")).select(*keys, *[F.col(f"_b.{c}").alias(c) for c in others])


def merge(spark: SparkSession, root: str, batch: DataFrame, keys: list[str], prefer: list[Column]) -> int:
    """Upsert ``batch`` into the table at ``root``: update existing keys, insert new ones.

    Returns the new version number.
    """
    current = read_current(spark, root)
    rows = batch if current is None else current.unionByName(batch.select(*current.columns))
    merged = keep_one_per_key(rows, keys, prefer)
    v = versions(spark, root)
    new = (v[-1] + 1) if v else 1
    merged.write.mode("overwrite").parquet(f"{root}/v={new}")
    return new
