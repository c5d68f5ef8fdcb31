"""Exact time arithmetic on ``timestamp_ntz`` columns.

Offsets are computed from whole microseconds with integer floor division, so
-30 minutes is hour -1 and 59 minutes is hour 0, independent of time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def floor_div(x, n: int) -> Column:
    """Integer division rounding toward minus infinity (exact for longs)."""
    x = _c(x)
    return ((x - F.pmod(x, F.lit(n))) / F.lit(n)).cast("long")


def micros_between(start, end) -> Column:
    """``end - start`` in whole microseconds; null if either side is null."""
    return F.timestamp_diff("MICROSECOND", _c(start), _c(end))


def hours_between(start, end) -> Column:
    """Whole hours from ``start`` to ``end``, rounded down."""
    return floor_div(micros_between(start, end), MICROS_PER_HOUR)


def days_between(start, end) -> Column:
    """Whole days from ``start`` to ``end``, rounded down."""
    return floor_div(micros_between(start, end), MICROS_PER_DAY)


def fractional_days(start, end) -> Column:
    return micros_between(start, end) / F.lit(float(MICROS_PER_DAY))


def epoch_micros(ts) -> Column:
    """Microseconds since 1970-01-01 00:00 of a ``timestamp_ntz``."""
    return micros_between(F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)


def as_midnight(date_col) -> Column:
    """A ``date`` as the ``timestamp_ntz`` of its midnight."""
    return _c(date_col).cast("timestamp_ntz")


def plus_days(ts, days: int) -> Column:
    return _c(ts) + F.make_dt_interval(F.lit(days))
