"""Interval parsing and epoch time conversions, all independent of the session time zone."""

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    date_from_unix_date,
    expr,
    lit,
    pmod,
    timestamp_add,
)

MILLISECOND = 1_000
SECOND = 1_000 * MILLISECOND
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Interval units and their durations in microseconds.
_MICROS_PER_UNIT = {"ms": MILLISECOND, "s": SECOND, "m": MINUTE, "h": HOUR, "d": DAY}


def parse_interval_micros(interval: str) -> int:
    """Parse an interval such as ``500ms``, ``1s``, ``5m``, ``1h`` or ``3d`` into microseconds."""
    match = re.fullmatch(r"([0-9]+)([a-z]+)", interval.strip())
    micros = int(match[1]) * _MICROS_PER_UNIT.get(match[2], 0) if match else 0
    if not 0 < micros < 2**63:
        units = ", ".join(_MICROS_PER_UNIT)
        raise ValueError(
            f"Invalid interval {interval!r}: give a positive whole number and one of {units}"
        )
    return micros


def day_start_micros(day: dt.date) -> int:
    """Return midnight UTC of the given day in epoch microseconds."""
    return (day - dt.date(1970, 1, 1)).days * DAY


def bucket_start(micros: Column | str, width: int) -> Column:
    """Floor a timestamp to the start of its epoch-aligned bucket. Also correct before 1970."""
    micros = col(micros) if isinstance(micros, str) else micros
    return micros - pmod(micros, lit(width))


def bucket_index(value: Column | str, width: int) -> Column:
    """Return ``floor(value / width)`` using exact integer arithmetic."""
    return call_function("div", bucket_start(value, width), lit(width))


def to_utc_date(micros: Column | str) -> Column:
    """Convert epoch microseconds to a UTC date."""
    return date_from_unix_date(bucket_index(micros, DAY).cast("int"))


def to_timestamp_ntz(micros: Column | str) -> Column:
    """Convert epoch microseconds to a ``timestamp_ntz`` in UTC."""
    return timestamp_add("MICROSECOND", micros, _epoch())


def to_epoch_micros(timestamp: Column | str) -> Column:
    """Convert a ``timestamp_ntz`` in UTC to epoch microseconds."""
    # Avoid timestamp_diff: it converts through the session time zone and shifts times in a DST gap.
    elapsed = (col(timestamp) if isinstance(timestamp, str) else timestamp) - _epoch()
    return call_function("div", elapsed, expr("INTERVAL 1 MICROSECOND"))


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
