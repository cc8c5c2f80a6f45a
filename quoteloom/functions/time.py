"""UTC time utilities based on epoch milliseconds."""

from __future__ import annotations

import datetime as dt

from pandas.tseries.frequencies import to_offset
from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

TIME = "datetime_utc"

Frequency = str | dt.timedelta
Day = str | dt.date


def frequency_ms(frequency: Frequency) -> int:
    """Convert a fixed frequency such as ``"1s"``, ``"7min"`` or ``"1h30min"`` to milliseconds."""
    try:
        nanoseconds = to_offset(frequency).nanos
    except ValueError as error:
        raise ValueError(f"{frequency!r} is not a frequency of fixed length") from error
    milliseconds, remainder = divmod(nanoseconds, 1_000_000)
    if milliseconds <= 0 or remainder:
        raise ValueError(
            f"{frequency!r} is not a positive, whole number of milliseconds"
        )
    return milliseconds


def as_date(day: Day) -> dt.date:
    return dt.date.fromisoformat(day) if isinstance(day, str) else day


def midnight_ms(day: Day) -> int:
    """Return the start of ``day`` (midnight UTC) in epoch milliseconds."""
    return (as_date(day) - dt.date(1970, 1, 1)).days * DAY_MS


def bucket_number(step_ms: int, time: Column | str = TIME) -> Column:
    """Return the index of the ``step_ms`` bucket containing ``time``, counted from the epoch."""
    return F.floor(F.unix_millis(time) / step_ms)


def epoch_hour() -> Column:
    """Return hours since the epoch, the bucket used to partition and sort ticks."""
    return bucket_number(HOUR_MS)


def bucket_start(
    step_ms: Column | int, time: Column | str = TIME, origin_ms: Column | int = 0
) -> Column:
    """Floor ``time`` to the start of its bucket, with buckets aligned to ``origin_ms``."""
    millis = F.unix_millis(time)
    return F.timestamp_millis(millis - F.pmod(millis - origin_ms, F.lit(step_ms)))


def date_of_millis(millis_col: str = "time_msc") -> Column:
    """Convert a column of epoch milliseconds to a UTC date."""
    return F.date_from_unix_date(F.floor(F.col(millis_col) / DAY_MS).cast("int"))


def utc_date(time: Column | str = TIME) -> Column:
    return F.date_from_unix_date(bucket_number(DAY_MS, time).cast("int"))


def day_start_ms(date: Column | str) -> Column:
    return F.unix_date(date).cast("long") * DAY_MS


def hour_of_day(time: Column | str = TIME) -> Column:
    return F.pmod(bucket_number(HOUR_MS, time), F.lit(24)).cast("int")


def minute_of_day(time: Column | str = TIME) -> Column:
    return F.pmod(bucket_number(MINUTE_MS, time), F.lit(24 * 60)).cast("int")


def week_start(date: Column | str) -> Column:
    """Return the Monday on or before ``date``."""
    return F.trunc(date, "week")


def naive_as_utc(timestamp_col: str) -> Column:
    """Interpret a ``timestamp_ntz`` column with whole-second precision as UTC."""
    since_epoch = F.col(timestamp_col) - F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.timestamp_seconds(since_epoch.cast("long"))


def parse_iso_date(text: Column) -> Column:
    """Parse a strict ``YYYY-MM-DD`` string, returning null for malformed or invalid dates."""
    return F.when(text.rlike(r"\A(?!0000)\d{4}-\d\d-\d\d\z"), text.try_cast("date"))


def dates_between(start: Column, end: Column) -> Column:
    """Return an array of dates from ``start`` to ``end`` inclusive, or null if reversed."""
    return F.when(start <= end, F.sequence(start, end))


def date_within(date: Column, start: Day | None, end: Day | None) -> Column:
    """Check that ``date`` is non-null and within the optional, inclusive bounds."""
    in_range = date.isNotNull()
    if start is not None:
        in_range &= date >= F.lit(as_date(start).isoformat()).cast("date")
    if end is not None:
        in_range &= date <= F.lit(as_date(end).isoformat()).cast("date")
    return in_range


def millis_within(start: Day, end: Day, millis_col: str = "time_msc") -> Column:
    """Build an inclusive date range predicate on epoch milliseconds, allowing Parquet pushdown."""
    return F.col(millis_col).between(midnight_ms(start), midnight_ms(end) + DAY_MS - 1)
