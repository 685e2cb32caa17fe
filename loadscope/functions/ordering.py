"""Order-dependent computations that stay parallel when one key is huge.

A window ``partitionBy(run_id).orderBy(sample_seq)`` sends every sample of a
run to one task; a long soak run can hold a large share of all samples, so
that task would dominate the job.  The helpers here split the order column
into fixed-width blocks: a small per-block table carries the running totals
between blocks, and the row-level window only runs inside one block, which
holds at most ``block`` consecutive order values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 4096


def shuffled(df: DataFrame, rows: int, most: int, *keys: str | Column) -> DataFrame:
    """``df``, which has ``rows`` rows, dealt by ``keys`` to as many tasks as it takes for about ``most`` rows each.

    Spark merges small partitions by their compressed size, which says little
    about the memory that sorting their rows takes.
    """
    parts = -(-rows // most)
    return df.repartition(parts, *keys) if parts > df.sparkSession.sparkContext.defaultParallelism else df.repartition(*keys)


def _block(order_col: str, block: int) -> Column:
    return F.floor(F.col(order_col) / F.lit(block)).cast("bigint")


def blocked_position(df: DataFrame, keys: list[str], order_col: str, name: str,
                     block: int = DEFAULT_BLOCK) -> DataFrame:
    """Add ``name``: the 0-based position of each row by ``order_col`` within ``keys``.

    ``order_col`` must be integer valued and unique within ``keys`` (deduplicate
    first).  Equivalent to ``row_number() - 1`` over ``partitionBy(keys)``.
    """
    d = df.withColumn("_blk", _block(order_col, block))
    counts = d.groupBy(*keys, "_blk").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, "_blk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    inner = Window.partitionBy(*keys, "_blk").orderBy(order_col)
    return (
        d.join(offsets, [*keys, "_blk"])
        .withColumn(name, (F.col("_off") + F.row_number().over(inner) - 1).cast("bigint"))
        .drop("_blk", "_off")
    )


def blocked_count_before(df: DataFrame, keys: list[str], order_col: str, flag: Column, name: str,
                         block: int = DEFAULT_BLOCK) -> DataFrame:
    """Add ``name``: how many earlier rows of the same ``keys``, by ``order_col``, hold ``flag``.

    ``order_col`` must be integer valued and unique within ``keys``.
    """
    d = df.withColumns({"_blk": _block(order_col, block), "_flag": F.coalesce(flag, F.lit(False)).cast("int")})
    before = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = d.groupBy(*keys, "_blk").agg(F.sum("_flag").alias("_n")).select(
        *keys, "_blk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    inner = Window.partitionBy(*keys, "_blk").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    return (d.join(offsets, [*keys, "_blk"])
            .withColumn(name, F.col("_off") + F.coalesce(F.sum("_flag").over(inner), F.lit(0)))
            .drop("_blk", "_off", "_flag"))
