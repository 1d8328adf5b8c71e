"""Time arithmetic on exchange wall-clock bars (TIMESTAMP_NTZ)."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch() -> Column:
    """1970-01-01 00:00:00 as a TIMESTAMP_NTZ literal."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end`` (negative when end is earlier)."""
    return F.timestamp_diff("SECOND", start, end)


def wall_clock(value: str | _dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal for a wall-clock time such as '2024-04-25 09:30:00'."""
    if isinstance(value, _dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S")
    return F.lit(value).cast("timestamp_ntz")


def epoch_seconds_in_zone(ts: Column, zone: str) -> Column:
    """Epoch seconds of a wall-clock time read in ``zone`` (an IANA name)."""
    utc_wall = F.convert_timezone(F.lit(zone), F.lit("UTC"), ts.cast("timestamp_ntz"))
    return F.timestamp_diff("SECOND", epoch(), utc_wall)


def day_number(dt: Column) -> Column:
    """Days since 1970-01-01: an integer order key for calendar-day frames."""
    return F.unix_date(dt)
