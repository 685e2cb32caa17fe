"""Column expressions shared by the operators.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIB = 1048576

# Named test modes and the streams per encoder each one stands for.
MODE_STREAMS = {"conservative": 25, "standard": 50, "aggressive": 75, "maximum": 100}

# Default job settings used when a run leaves a value unset.
DEFAULT_RESOLUTION = "1280x720"
DEFAULT_FPS = 30
DEFAULT_PRESET = "p4"
DEFAULT_BITRATE = "2M"
DEFAULT_SEGMENT_S = 6

SAMPLE_KEY = ["run_id", "sample_seq"]

_INT_RE = r"^[+-]?[0-9]+$"
_NUM_RE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space of any kind (spaces, tabs, CR, LF)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def parse_int(c: Column) -> Column:
    """Text to BIGINT when it is a plain integer, else NULL (never raises)."""
    return F.when(c.rlike(_INT_RE), c.try_cast("bigint"))


def parse_num(c: Column) -> Column:
    """Text to DOUBLE when it is a plain decimal number, else NULL."""
    return F.when(c.rlike(_NUM_RE), c.try_cast("double"))


def is_int_text(c: Column) -> Column:
    return F.coalesce(c.rlike(_INT_RE), F.lit(False))


def is_num_text(c: Column) -> Column:
    return F.coalesce(c.rlike(_NUM_RE), F.lit(False))


def resolved_streams(mode: Column | str = "mode", given: Column | str = "streams_per_encoder") -> Column:
    """Streams per encoder: the named mode's count (exact, case-sensitive) or the given value."""
    mode = F.col(mode) if isinstance(mode, str) else mode
    given = F.col(given) if isinstance(given, str) else given
    expr = None
    for name, n in MODE_STREAMS.items():
        expr = (F.when(mode == name, F.lit(n)) if expr is None else expr.when(mode == name, F.lit(n)))
    return expr.otherwise(given).cast("bigint")


def is_named_mode(mode: Column | str = "mode") -> Column:
    mode = F.col(mode) if isinstance(mode, str) else mode
    return F.coalesce(mode.isin(*MODE_STREAMS), F.lit(False))


def pad3(c: Column) -> Column:
    """Zero-pad an integer to at least three digits (1000 stays 1000)."""
    return F.format_string("%03d", c)


def mode_group(mode: Column | str = "mode") -> Column:
    mode = F.col(mode) if isinstance(mode, str) else mode
    return F.lower(F.trim(mode))


def distinct_samples(telemetry: DataFrame) -> DataFrame:
    """One row per (run_id, sample_seq).

    Re-delivered samples are identical rows, so keeping any copy is exact.
    Spark plans this as a hash aggregate with a map-side partial step, so
    copies collapse before the shuffle and a hot run spreads over many
    tasks because the key includes ``sample_seq``.
    """
    return telemetry.dropDuplicates(SAMPLE_KEY)


def vram_pct(used: Column | str = "vram_used_mb", total: Column | str = "vram_total_mb") -> Column:
    """100 * used / total; NULL when either is NULL or the total is 0."""
    used = F.col(used) if isinstance(used, str) else used
    total = F.col(total) if isinstance(total, str) else total
    return (F.lit(100) * used).cast("double") / F.when(total != 0, total)


def seconds_between(start: Column, end: Column) -> Column:
    """Fractional seconds from ``start`` to ``end`` (timestamps)."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000.0)


def band(value: Column, bands: list[tuple[float, int]], at_least: bool = True) -> Column:
    """First matching band wins; NULL or no match scores 0.

    ``bands`` is ``[(threshold, points), ...]`` tested in order with ``>=``
    (or ``<=`` when ``at_least`` is false).
    """
    expr = None
    for threshold, points in bands:
        cond = value >= threshold if at_least else value <= threshold
        expr = F.when(cond, F.lit(points)) if expr is None else expr.when(cond, F.lit(points))
    return expr.otherwise(F.lit(0)).cast("bigint")
