"""Format values for display. Exact values are rounded half to even, regardless of locale."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_count(count: Column | str) -> Column:
    return F.format_number(count, 0)


def format_percent(percent: Column | str) -> Column:
    return F.concat(F.format_number(percent, 2), F.lit("%"))


def format_correlation(correlation: Column | str) -> Column:
    return F.format_number(correlation, 6)


def format_clock(minute_of_day: Column) -> Column:
    """Format minutes since midnight as ``HH:MM``."""
    hours = F.floor(minute_of_day / 60)
    minutes = minute_of_day % 60
    return F.format_string("%02d:%02d", hours, minutes)


def format_utc(timestamp: Column | str) -> Column:
    """``2023-11-20 16:31:00+00:00``, with a fraction of a second only if there is one."""
    since_epoch = F.unix_millis(timestamp) * F.expr("INTERVAL '0.001' SECOND")
    timestamp_ntz = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + since_epoch
    return F.concat(timestamp_ntz.cast("string"), F.lit("+00:00"))
