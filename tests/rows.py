"""Row comparison for query results: exact multiset equality with a float tolerance.

Spark rows, DuckDB tuples, nested structs (Row or dict), arrays and
timestamps (naive UTC or zone-aware) are all normalised to plain Python
values before comparing, so the same check serves every query.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterable

import duckdb

from loadscope.sources.tables import TABLE_NAMES

REL_TOL = 1e-9
ABS_TOL = 1e-9


def normalise(value):
    """Plain comparable value: tuples for structs and arrays, naive UTC datetimes."""
    if value is None:
        return None
    if hasattr(value, "asDict"):
        return tuple(normalise(v) for v in value)
    if isinstance(value, dict):
        return tuple(normalise(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        return value.item()
    return value


def _sort_key(value):
    if value is None:
        return (0, "")
    if isinstance(value, bool):
        return (1, str(value))
    if isinstance(value, (int, float)):
        if isinstance(value, float) and math.isnan(value):
            return (2, "nan")
        return (2, f"{round(float(value), 6):.6f}")
    if isinstance(value, tuple):
        return (3, tuple(_sort_key(v) for v in value))
    return (4, str(value))


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if isinstance(a, float) or isinstance(b, float):
            if math.isnan(a) or math.isnan(b):
                return math.isnan(a) and math.isnan(b)
            return math.isclose(a, b, rel_tol=REL_TOL, abs_tol=ABS_TOL)
        return a == b
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def differences(got: Iterable, want: Iterable, limit: int = 5) -> list[str]:
    """Describe how two row collections differ as multisets; empty when they match."""
    g = sorted((normalise(r) for r in got), key=_sort_key)
    w = sorted((normalise(r) for r in want), key=_sort_key)
    out = []
    if len(g) != len(w):
        out.append(f"row count {len(g)} != {len(w)}")
    for a, b in zip(g, w):
        if not _same(a, b):
            out.append(f"got  {a}\nwant {b}")
            if len(out) >= limit:
                break
    return out


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every load-test table of ``folder`` as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def compare_with_sql(df, con, sql: str) -> list[str]:
    """Differences between a Spark DataFrame and reference SQL, columns included."""
    rel = con.sql(sql)
    if list(df.columns) != list(rel.columns):
        return [f"columns {df.columns} != {rel.columns}"]
    return differences(df.collect(), rel.fetchall())
