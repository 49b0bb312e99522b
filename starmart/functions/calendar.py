"""Calendar parts of epoch-millisecond review times, in UTC.

The session time zone must be UTC for the date and hour parts; jobs set it with
:func:`starmart.session.configure`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# Years 1 to 9999, the range of calendar dates.
FIRST_MS = -62_135_596_800_000
LAST_MS = 253_402_300_799_999


def in_calendar(ms: Column) -> Column:
    """`ms` when it lies within years 1 to 9999, else NULL (such as a time given in nanoseconds)."""
    return F.when(ms.between(FIRST_MS, LAST_MS), ms)


def ms_to_timestamp(ms: Column) -> Column:
    """The instant of `ms`, truncated toward zero to whole seconds; NULL outside the calendar."""
    ms = in_calendar(ms)
    seconds = F.when(ms >= 0, F.floor(ms / 1000)).otherwise(F.ceil(ms / 1000))
    return F.timestamp_seconds(seconds)


def ms_instant(ms: Column) -> Column:
    """The exact instant of `ms`, millisecond precision; NULL outside the calendar."""
    return F.timestamp_millis(in_calendar(ms))


def epoch_ms(ts: Column) -> Column:
    """Epoch milliseconds of a timestamp."""
    return F.unix_millis(ts)


def weekday_name(ts: Column) -> Column:
    """Full English weekday name, such as 'Friday'."""
    return F.date_format(ts, "EEEE")
