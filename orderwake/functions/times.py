"""UTC timestamp arithmetic. Uses epoch microseconds, so results are independent of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)

MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // MICROSECOND


def int_div(dividend: Column, divisor: int | Column) -> Column:
    """Return the integer quotient, truncated toward zero."""
    return call_function("div", dividend, lit(divisor))


def elapsed(
    start: Column | str, end: Column | str, unit: timedelta = MICROSECOND
) -> Column:
    """Return the number of whole ``unit``s from ``start`` to ``end``, truncated toward zero."""
    diff_micros = unix_micros(end) - unix_micros(start)
    return diff_micros if unit == MICROSECOND else int_div(diff_micros, to_micros(unit))


def shift_time(timestamp: Column | str, delta: Column | timedelta) -> Column:
    """Shift ``timestamp`` by a fixed duration or by a column of microseconds."""
    return timestamp_micros(
        unix_micros(timestamp)
        + (to_micros(delta) if isinstance(delta, timedelta) else delta)
    )


def floor_time(timestamp: Column | str, unit: timedelta) -> Column:
    """Round ``timestamp`` down to the start of its epoch-aligned interval of length ``unit``."""
    return shift_time(timestamp, -pmod(unix_micros(timestamp), lit(to_micros(unit))))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of ``timestamp``."""
    return date_from_unix_date(
        int_div(unix_micros(floor_time(timestamp, DAY)), to_micros(DAY)).cast("int")
    )


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return elapsed(floor_time(timestamp, DAY), timestamp, HOUR).cast("int")


def timestamp_literal(epoch_micros: int | None) -> Column:
    """Return a timestamp literal for ``epoch_micros``, or null for ``None``."""
    return timestamp_micros(lit(epoch_micros).cast("long"))
