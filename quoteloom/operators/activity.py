"""Feed activity and coverage metrics. Every row counts as activity, regardless of its prices.

Ticks are pre-aggregated to days or minutes before the shuffle, so window sizes are bounded by the
time range rather than by tick volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteloom.functions.formatting import format_clock
from quoteloom.functions.time import MINUTE_MS, SECOND_MS, date_of_millis, minute_of_day


def quoted_days(feed: DataFrame, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Return ``tick_rows``, ``first_msc`` and ``last_msc`` for each key and ``date``.

    An existing ``date`` column, as in stored data, is used instead of being derived again.
    """
    dated_feed = (
        feed if "date" in feed.columns else feed.withColumn("date", date_of_millis())
    )
    return dated_feed.groupBy(*keys, "date").agg(
        F.count("*").alias("tick_rows"),
        F.min("time_msc").alias("first_msc"),
        F.max("time_msc").alias("last_msc"),
    )


def time_coverage(feed: DataFrame, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Return each key's time range, days spanned and quoted, and longest gap (earliest if tied)."""
    previous_date = F.lag("date").over(Window.partitionBy(*keys).orderBy("date"))
    days = quoted_days(feed, keys).withColumns(
        {
            "gap_days": F.coalesce(F.datediff("date", previous_date) - 1, F.lit(0)),
            "gap_start": F.date_add(previous_date, 1),
        }
    )
    longest_gap = F.max("gap_days")
    longest_gap_start = F.min_by("gap_start", F.struct(-F.col("gap_days"), "date"))
    return days.groupBy(*keys).agg(
        F.timestamp_millis(F.min("first_msc")).alias("first_tick"),
        F.timestamp_millis(F.max("last_msc")).alias("last_tick"),
        (F.datediff(F.max("date"), F.min("date")) + 1).alias("span_days"),
        F.count("*").cast("int").alias("quoted_days"),
        longest_gap.alias("longest_gap_days"),
        F.when(longest_gap > 0, longest_gap_start).alias("gap_start"),
    )


def find_active_intervals(
    feed: DataFrame, keys: Sequence[str] = ("symbol",), max_gap_minutes: int = 60
) -> DataFrame:
    """Sessionize each day's quoted minutes, splitting where they are over the maximum gap apart."""
    minutes = feed.select(
        *keys,
        date_of_millis().alias("date"),
        F.floor(F.col("time_msc") / MINUTE_MS).alias("minute"),
    ).distinct()
    day_window = Window.partitionBy("date", *keys).orderBy("minute")
    return (
        minutes.withColumn("pause", F.col("minute") - F.lag("minute").over(day_window))
        .withColumn(
            "stretch", F.count_if(F.col("pause") > max_gap_minutes).over(day_window)
        )
        .groupBy(*keys, "date", "stretch")
        .agg(
            F.timestamp_millis(F.min("minute") * MINUTE_MS).alias("first_minute"),
            F.timestamp_millis(F.max("minute") * MINUTE_MS).alias("last_minute"),
            F.count("*").cast("int").alias("quoted_minutes"),
        )
        .drop("date", "stretch")
    )


def find_schedule_regimes(
    feed: DataFrame,
    keys: Sequence[str] = ("symbol",),
    resolution_minutes: int = 15,
    max_gap_days: int = 4,
) -> DataFrame:
    """Group quoted days into periods with the same open and close times and no long gaps."""

    def format_time_bucket(millis_col: str) -> Column:
        minute = minute_of_day(F.timestamp_millis(millis_col))
        return format_clock(minute - minute % resolution_minutes)

    window = Window.partitionBy(*keys).orderBy("date")
    trading_hours = F.struct("opens", "closes")
    starts_period = (trading_hours != F.lag(trading_hours).over(window)) | (
        F.datediff("date", F.lag("date").over(window)) > max_gap_days
    )
    return (
        quoted_days(feed, keys)
        .withColumns(
            {
                "opens": format_time_bucket("first_msc"),
                "closes": format_time_bucket("last_msc"),
            }
        )
        .withColumn("starts_period", starts_period)
        .withColumn("period", F.count_if("starts_period").over(window))
        .groupBy(*keys, "period", "opens", "closes")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count("*").cast("int").alias("quoted_days"),
        )
        .select(*keys, "first_date", "last_date", "quoted_days", "opens", "closes")
    )


def quote_coverage(feed: DataFrame) -> DataFrame:
    """Count rows and quoted seconds and minutes per symbol and ``period`` (each month and ``all``).

    Each minute's quoted seconds fit in a 64-bit bitmap, which is mergeable like a sketch but exact.
    """
    second_bit = F.expr(
        f"shiftleft(1L, int(pmod(time_msc, {MINUTE_MS}) div {SECOND_MS}))"
    )
    minute_ms = F.col("time_msc") - F.pmod("time_msc", F.lit(MINUTE_MS))
    month = F.date_format(date_of_millis("minute_ms"), "yyyy-MM")
    return (
        feed.groupBy("symbol", minute_ms.alias("minute_ms"))
        .agg(F.count("*").alias("rows"), F.bit_or(second_bit).alias("seconds"))
        .withColumn("period", F.explode(F.array(month, F.lit("all"))))
        .groupBy("symbol", "period")
        .agg(
            F.sum("rows").alias("tick_rows"),
            F.sum(F.bit_count("seconds")).alias("quoted_seconds"),
            F.count("*").alias("quoted_minutes"),
        )
    )
