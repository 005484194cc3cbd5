"""Bucket release years into decades and timestamps into UTC periods.

Periods are counted from the epoch, so results are independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Durations in seconds.
MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

# Microseconds per second.
MICROSECONDS = 1_000_000


def decade_index(year: Column) -> Column:
    """Return the number of whole decades since 1900: 0 for 1909 and 9 for 1990."""
    return F.call_function("div", year.cast("long") - 1900, F.lit(10)).cast("int")


def decade_start(year: Column) -> Column:
    """Round the year down to a multiple of ten."""
    return year - F.pmod(year, 10)


def period_no(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the number of whole periods between the epoch and ``timestamp``."""
    return F.floor(F.unix_seconds(timestamp) / period_seconds)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return F.date_from_unix_date(period_no(timestamp, DAY).cast("int"))


def week_start(timestamp: Column | str) -> Column:
    """Return the date of the Monday that starts the UTC week containing ``timestamp``."""
    return F.date_sub(F.next_day(utc_date(timestamp), "Monday"), 7)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROSECONDS
