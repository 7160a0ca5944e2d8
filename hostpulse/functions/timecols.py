"""Time expressions on epoch milliseconds, exact in integer arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_MS = 3_600_000
LOAD_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def window_start(ms: Column, size_ms: int) -> Column:
    """Largest multiple of ``size_ms`` not above ``ms``; windows align to epoch 0."""
    return ms - F.pmod(ms, F.lit(size_ms).cast("bigint"))


def hour_of(ms: Column) -> Column:
    """The UTC hour containing ``ms``, as a timestamp, whatever the session zone."""
    return F.timestamp_millis(window_start(ms, HOUR_MS))


def load_time(clock: Column | None = None) -> Column:
    """Load time text ``yyyy-MM-dd HH:mm:ss`` of ``clock`` (default: now)."""
    return F.date_format(clock if clock is not None else F.current_timestamp(), LOAD_TIME_FORMAT)


def clock_ms(clock: Column | None = None) -> Column:
    """Processing clock in epoch milliseconds."""
    return F.unix_millis(clock if clock is not None else F.current_timestamp())
