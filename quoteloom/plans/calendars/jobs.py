"""Jobs that build the trading calendar and align individual symbols to it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.functions.time import Day, millis_within
from quoteloom.operators import calendars, filling
from quoteloom.operators.activity import quoted_days
from quoteloom.operators.bars import bar_spans
from quoteloom.plans.inputs import (
    HISTORY_END,
    HISTORY_START,
    load_clean_ticks,
    build_feed_bars,
)
from quoteloom.sources.tables import read_table


def market_holidays(
    spark: SparkSession,
    data_dir: str,
    *,
    start: Day = HISTORY_START,
    end: Day = HISTORY_END,
) -> DataFrame:
    """List US federal holidays, each with a market-closed flag and its feed row count."""
    feed = read_table(spark, data_dir, "ticks").where(millis_within(start, end))
    return (
        calendars.federal_holidays(spark, start, end)
        .join(quoted_days(feed, keys=[]), "date", "left")
        .select(
            "date",
            "name",
            "closed",
            F.coalesce("tick_rows", F.lit(0)).alias("tick_rows"),
        )
    )


def calendar_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every date spanned by any symbol's clean ticks, including weekends and holidays."""
    return calendars.calendar_days(bar_spans(load_clean_ticks(spark, data_dir)))


def session_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numbered session minutes for every day the data spans, excluding holidays."""
    return calendars.session_grid(bar_spans(load_clean_ticks(spark, data_dir))).slots()


def forward_fill(
    spark: SparkSession, data_dir: str, *, limit: int = filling.DEFAULT_FILL.limit
) -> DataFrame:
    """Forward-fill each symbol on its session grid, flagging rows as real, filled or missing."""
    bars = build_feed_bars(spark, data_dir)
    grid = calendars.session_grid(bar_spans(bars), ["symbol"])
    return filling.forward_fill(bars, grid, filling.Fill(limit)).drop("date")


def reindex_to_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reindex each symbol to its session grid, dropping off-grid bars and leaving gaps null."""
    return forward_fill(spark, data_dir, limit=0).drop("state", "source_utc")


def session_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each symbol's gaps in the session grid and how much of each is forward-filled."""
    bar_times = build_feed_bars(spark, data_dir, fields=[])
    return filling.find_grid_gaps(
        bar_times, calendars.session_grid(bar_spans(bar_times), ["symbol"])
    )
