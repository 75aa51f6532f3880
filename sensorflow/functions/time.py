"""Event-time arithmetic on epoch microseconds.

Windows, hours and dates are computed from the instant itself rather than
through the session time zone, so results are in UTC whatever the session is
set to, and timestamps before 1970 are aligned the same way as later ones.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_to_micros(ts: Column | str, size_micros: int | Column) -> Column:
    """The timestamp truncated down to a multiple of ``size_micros`` since 1970-01-01 UTC."""
    us = F.unix_micros(_col(ts))
    size = size_micros if isinstance(size_micros, Column) else F.lit(int(size_micros))
    return F.timestamp_micros(us - F.pmod(us, size))


def window_bounds(ts: Column | str, size_micros: int | Column) -> tuple[Column, Column]:
    """Start and exclusive end of the epoch-aligned tumbling window holding ``ts``."""
    start = floor_to_micros(ts, size_micros)
    size = size_micros if isinstance(size_micros, Column) else F.lit(int(size_micros))
    end = F.timestamp_micros(F.unix_micros(start) + size)
    return start, end


def utc_hour(ts: Column | str) -> Column:
    """The timestamp truncated to its UTC hour."""
    return floor_to_micros(ts, MICROS_PER_HOUR)


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    us = F.unix_micros(_col(ts))
    day = F.lit(MICROS_PER_DAY)
    return F.date_from_unix_date(F.call_function("div", us - F.pmod(us, day), day).cast("int"))


def utc_instant(text: str) -> Column:
    """A timestamp literal read as UTC, such as ``utc_instant("2000-01-01 00:00:00")``."""
    parsed = dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    micros = (parsed - epoch) // dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


def micros_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in microseconds."""
    return F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))
