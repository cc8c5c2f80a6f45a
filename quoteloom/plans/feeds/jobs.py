"""Jobs that profile the broker's feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.operators import activity, anomalies, arrival, costs
from quoteloom.operators.bars import resample
from quoteloom.operators.cleaning import keep_valid_quotes
from quoteloom.plans.inputs import load_clean_ticks, read_feed_ticks
from quoteloom.sources.tables import read_table

_BY_ACCOUNT = ("account", "symbol")


def _read_both_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    demo = read_table(spark, data_dir, "ticks").withColumn("account", F.lit("demo"))
    live = read_table(spark, data_dir, "live_ticks").withColumn(
        "account", F.lit("live")
    )
    return demo.union(live)


def sort_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each symbol's ticks in event-time order across its full history."""
    return arrival.number_in_time_order(read_feed_ticks(spark, data_dir))


def duplicate_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate timestamps per symbol, separating resent rows from conflicting quotes."""
    return arrival.count_duplicates(read_feed_ticks(spark, data_dir))


def late_tick_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the lateness of out-of-order ticks, to decide when a day is safe to store."""
    return arrival.daily_lateness(read_feed_ticks(spark, data_dir))


def time_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the time range and the longest run of days without ticks per account and symbol."""
    return activity.time_coverage(_read_both_accounts(spark, data_dir), _BY_ACCOUNT)


def feed_stretches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the start and end minute of each active interval per account, symbol and day."""
    return activity.find_active_intervals(
        _read_both_accounts(spark, data_dir), _BY_ACCOUNT
    )


def feed_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each feed into periods with the same daily hours, to identify atypical periods."""
    return activity.find_schedule_regimes(
        _read_both_accounts(spark, data_dir), _BY_ACCOUNT
    )


def quoted_seconds_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many seconds and minutes have a valid quote, to help choose a bar frequency."""
    return activity.quote_coverage(
        keep_valid_quotes(read_table(spark, data_dir, "ticks"))
    )


def price_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find isolated price outliers that pass cleaning because their spread is normal."""
    return anomalies.price_jumps(load_clean_ticks(spark, data_dir))


def stale_quote_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of repeated stale quotes, which the fidelity metric counts as real."""
    return anomalies.frozen_quotes(load_clean_ticks(spark, data_dir))


def account_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the demo and live accounts' bars per instrument and day."""
    symbol_map = read_table(spark, data_dir, "instruments").where(
        F.col("live_symbol").isNotNull()
    )
    live_symbols = symbol_map.select(F.col("live_symbol").alias("symbol"))
    demo = load_clean_ticks(spark, data_dir, "ticks", only=symbol_map)
    live = load_clean_ticks(spark, data_dir, "live_ticks", only=live_symbols)
    return anomalies.compare_accounts(resample(demo), resample(live), symbol_map)


def spread_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile trading cost by symbol and hour of day: typical, relative, time-weighted spread."""
    return costs.hourly_profile(load_clean_ticks(spark, data_dir))


def spread_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the relative spread per asset class, by day, month and overall."""
    ticks = arrival.deduplicate_ticks(
        keep_valid_quotes(read_feed_ticks(spark, data_dir))
    )
    return costs.quantiles_by_asset_class(
        ticks, read_table(spark, data_dir, "instruments")
    )
