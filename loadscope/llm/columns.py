"""Small helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadscope.session import work_dir

#: The six ASCII characters that separate words.
SPACES = " \t\n\r\x0b\x0c"


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table of a folder of tables."""
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back, which cuts its lineage."""
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def strings(column: pa.Array) -> Iterator[str]:
    """Texts of an Arrow column, one at a time to spare memory; null counts as empty."""
    return (t.as_py() or "" for t in column)


def pieces(texts: list[str], most: int) -> Iterator[tuple[int, int]]:
    """Consecutive slices of ``texts`` of about ``most`` characters; a longer text is a slice of its own."""
    start = total = 0
    for i, text in enumerate(texts):
        if i > start and total + len(text) > most:
            yield start, i
            start, total = i, 0
        total += len(text)
    if start < len(texts):
        yield start, len(texts)


def hex64(column: str) -> F.Column:
    """A signed 64-bit number as 16 lower-case hex digits."""
    return F.lower(F.lpad(F.hex(column), 16, "0"))


def fold(values: np.ndarray, width: int, multiplier: int) -> np.ndarray:
    """Hash of each run of ``width`` consecutive values, modulo 2**64; ``multiplier`` is odd."""
    values = values.astype(np.uint64)
    if len(values) < width:
        return values[:0]
    out, done, step, power = None, 0, 1, np.uint64(multiplier)
    with np.errstate(over="ignore"):
        while step <= width:
            # values: hashes of runs of length step; power: multiplier ** step.
            if width & step:
                tail = values[done:]
                out = values if out is None else out[:len(tail)] * power + tail
                done += step
            values = values[:-step] * power + values[step:] if len(values) > step else values[:0]
            power, step = power * power, step * 2
    return out
