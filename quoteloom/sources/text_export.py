"""Parse text exports of ticks, with one ``YYYY-MM-DD HH:MM:SS.mmm,bid,ask,flags`` per line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteloom.functions.time import (
    HOUR_MS,
    MINUTE_MS,
    SECOND_MS,
    day_start_ms,
    parse_iso_date,
)

HEADER = "time,bid,ask,flags"
_FIELDS = HEADER.split(",")
_TIME_PATTERN = r"\A ([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3}\z"
_OPTIONAL_PRICE_PATTERN = r"\A(-?\d++(\.\d++)?)?\z"
_FLAGS_PATTERN = r"\A\d{1,9}\z"


def _parse_epoch_millis(text: Column) -> Column:
    """Parse a UTC timestamp to epoch milliseconds; null if invalid or not in the exact format."""
    date_str = F.substring(text, 1, 10)
    time_str = F.substr(text, F.lit(11))
    time_parts = ((2, 2, HOUR_MS), (5, 2, MINUTE_MS), (8, 2, SECOND_MS), (11, 3, 1))
    ms_since_midnight = sum(
        F.substring(time_str, pos, width).try_cast("int") * unit_ms
        for pos, width, unit_ms in time_parts
    )
    return F.when(
        time_str.rlike(_TIME_PATTERN),
        day_start_ms(parse_iso_date(date_str)) + ms_since_midnight,
    )


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each ``line``, adding ``status`` and, for ``ok`` rows, ``time_msc, bid, ask, flags``.

    Malformed lines never fail the job. Prices are only parsed here and validated during cleaning.
    """
    text, fields = F.col("text"), F.col("fields")
    time, bid, ask, flags = (F.get(fields, index) for index in range(len(_FIELDS)))
    has_valid_numbers = (
        bid.rlike(_OPTIONAL_PRICE_PATTERN)
        & ask.rlike(_OPTIONAL_PRICE_PATTERN)
        & flags.rlike(_FLAGS_PATTERN)
    )
    status = (
        F.when(text.isNull() | (text == ""), "blank")
        .when(text == HEADER, "header")
        .when(F.size(fields) != len(_FIELDS), "field_count")
        .when(F.col("time_msc").isNull(), "bad_time")
        .when(~has_valid_numbers, "bad_number")
        .otherwise("ok")
    )
    is_valid = F.col("status") == "ok"
    return (
        lines_df.withColumn("text", F.btrim("line", F.lit(" \r")))
        .withColumn("fields", F.split(text, ",", len(_FIELDS) + 1))
        .withColumn("time_msc", _parse_epoch_millis(time))
        .withColumn("status", status)
        .select(
            *lines_df.columns,
            "status",
            F.when(is_valid, F.col("time_msc")).alias("time_msc"),
            F.when(is_valid, bid.try_cast("double")).alias("bid"),
            F.when(is_valid, ask.try_cast("double")).alias("ask"),
            F.when(is_valid, flags.try_cast("int")).alias("flags"),
        )
    )
