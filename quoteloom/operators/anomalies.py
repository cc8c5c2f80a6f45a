"""Detect anomalies that cleaning does not remove: price spikes, frozen quotes and feed mismatches.

Clean ticks are unique per millisecond, so each symbol-hour block has a bounded size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteloom.functions.quotes import BASIS_POINTS, mid_price
from quoteloom.functions.time import MINUTE_MS, TIME, epoch_hour, utc_date
from quoteloom.operators.sequences import find_runs, with_neighbours


def price_jumps(
    clean_ticks: DataFrame, above: float = 1.005, below: float = 0.995
) -> DataFrame:
    """Find ticks whose mid price ratio to both neighbours is over ``above`` or under ``below``."""
    mid = F.col("mid")
    previous_mid = F.col("previous")
    next_mid = F.col("next")
    is_up_jump = (mid > above * previous_mid) & (mid > above * next_mid)
    is_down_jump = (mid < below * previous_mid) & (mid < below * next_mid)
    mids = clean_ticks.select("symbol", TIME, mid_price().alias("mid"))
    return with_neighbours(
        mids, ["symbol"], epoch_hour(), "mid", wanted=is_up_jump | is_down_jump
    ).select(
        "symbol",
        TIME,
        F.when(is_up_jump, "up").otherwise("down").alias("direction"),
        "mid",
        previous_mid.alias("previous_mid"),
        next_mid.alias("next_mid"),
    )


def frozen_quotes(
    clean_ticks: DataFrame, min_ticks: int = 3, min_duration_ms: int = 10 * MINUTE_MS
) -> DataFrame:
    """Find runs of ticks with unchanged bid and ask that meet the minimum count and duration."""
    duration_ms = F.unix_millis("last_utc") - F.unix_millis("first_utc")
    runs = find_runs(
        clean_ticks,
        ["symbol"],
        block=epoch_hour(),
        state=F.struct("bid", "ask"),
        measures={"tick_count": (F.sum, F.lit(1))},
        wanted=(F.col("tick_count") >= min_ticks) & (duration_ms >= min_duration_ms),
    )
    return runs.select(
        "symbol",
        F.col("first_utc").alias("run_start"),
        F.col("last_utc").alias("run_end"),
        "tick_count",
        "state.bid",
        "state.ask",
    )


def compare_accounts(
    demo_bars: DataFrame, live_bars: DataFrame, symbol_mapping: DataFrame
) -> DataFrame:
    """Compare demo and live bar coverage, closes and spreads for each demo symbol and day.

    ``symbol_mapping`` maps each compared ``symbol`` to its ``live_symbol``.
    """
    symbol_mapping = symbol_mapping.select("symbol", "live_symbol")
    demo = demo_bars.join(symbol_mapping, "symbol", "left_semi").select(
        "symbol",
        TIME,
        F.col("close").alias("demo_close"),
        F.col("spread").alias("demo_spread"),
    )
    live = live_bars.select("symbol", TIME, "close", "spread").toDF(
        "live_symbol", TIME, "live_close", "live_spread"
    )
    demo_close = F.col("demo_close")
    live_close = F.col("live_close")
    is_matched = demo_close.isNotNull() & live_close.isNotNull()
    gap_bp = BASIS_POINTS * F.abs(live_close - demo_close) / demo_close
    return (
        demo.join(live.join(symbol_mapping, "live_symbol"), [TIME, "symbol"], "full")
        .groupBy("symbol", utc_date().alias("date"))
        .agg(
            F.count_if(live_close.isNull()).alias("demo_only"),
            F.count_if(demo_close.isNull()).alias("live_only"),
            F.count_if(is_matched).alias("shared_minutes"),
            F.avg(gap_bp).alias("mean_gap_bp"),
            F.max(gap_bp).alias("max_gap_bp"),
            F.avg(F.when(is_matched, F.col("demo_spread"))).alias("demo_spread"),
            F.avg(F.when(is_matched, F.col("live_spread"))).alias("live_spread"),
        )
    )
