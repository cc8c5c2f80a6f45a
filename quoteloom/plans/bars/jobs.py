"""Jobs that resample clean ticks."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.functions.time import TIME, Frequency
from quoteloom.operators import cleaning, wide
from quoteloom.operators.bars import (
    BAR_FIELDS,
    densify,
    downsample_to_width,
    resample,
    roll_up,
)
from quoteloom.operators.pairs import validate_tickers
from quoteloom.operators.sync import sync_unfilled
from quoteloom.plans.inputs import (
    load_clean_ticks,
    build_feed_bars,
    read_feed_ticks,
    resolve_output_dir,
    build_pair_bars,
)
from quoteloom.runtime import materialize
from quoteloom.sources.sinks import write_parquet


def ohlc_bars(
    spark: SparkSession, data_dir: str, *, frequency: Frequency = "1min"
) -> DataFrame:
    """Build mid-price OHLC bars per symbol, with the last quote and the maximum spread."""
    return resample(load_clean_ticks(spark, data_dir), frequency)


def ohlc_bars_anchored(
    spark: SparkSession, data_dir: str, *, frequency: Frequency = "7min"
) -> DataFrame:
    """Build bars that don't divide a day evenly, anchored at each symbol's first midnight."""
    return ohlc_bars(spark, data_dir, frequency=frequency).drop("tick_count")


def densify_buckets(
    spark: SparkSession, data_dir: str, *, frequency: Frequency = "1min"
) -> DataFrame:
    """Return each symbol's bars as a regular time series, with nulls for empty buckets."""
    return densify(build_feed_bars(spark, data_dir, frequency), frequency)


def bars_multi_frequency(
    spark: SparkSession,
    data_dir: str,
    *,
    seconds: Sequence[int] = (1, 60, 300, 3600, 86400),
    output_dir: str | None = None,
) -> DataFrame:
    """Publish bars at several frequencies, rolling each up from a finer one where possible."""
    output_path = f"{resolve_output_dir(spark, output_dir)}/bars_by_frequency"
    published: dict[int, DataFrame] = {}
    for interval in sorted(set(seconds)):
        divisors = [candidate for candidate in published if interval % candidate == 0]
        if divisors:
            bars = roll_up(published[max(divisors)], f"{interval}s")
        else:
            bars = ohlc_bars(spark, data_dir, frequency=f"{interval}s")
        published[interval] = write_parquet(
            bars, f"{output_path}/freq_seconds={interval}"
        )
    partitions = (
        bars.select(F.lit(n).alias("freq_seconds"), "*")
        for n, bars in published.items()
    )
    return reduce(DataFrame.union, partitions)


def chart_bars(spark: SparkSession, data_dir: str, *, width: int = 1000) -> DataFrame:
    """Downsample each symbol's full history to fit the chart width, preserving highs and lows."""
    return downsample_to_width(
        build_feed_bars(spark, data_dir, fields=[*BAR_FIELDS, "tick_count"]), width
    )


def _ticker_bars(
    spark: SparkSession, data_dir: str, tickers: Sequence[str], frequency: Frequency
) -> DataFrame:
    ticks = read_feed_ticks(spark, data_dir).where(
        F.col("symbol").isin(validate_tickers(tickers))
    )
    return resample(cleaning.clean(ticks), frequency)


def align_wide(
    spark: SparkSession,
    data_dir: str,
    *,
    tickers: Sequence[str] = ("ETF.US", "IDX500", "FUT_X"),
    frequency: Frequency = "1min",
) -> DataFrame:
    """Align the tickers' bars in one wide table, keeping every bucket of every ticker."""
    bars = materialize(_ticker_bars(spark, data_dir, tickers, frequency), "bars")
    return wide.sanitize_column_names(wide.align(bars, tickers, frequency))


def raw_baseline(
    spark: SparkSession, data_dir: str, *, frequency: Frequency = "1min"
) -> DataFrame:
    """Return each pair's unfilled closing mid prices, with nulls for feed gaps."""
    pair_bars = build_pair_bars(spark, data_dir, frequency, fields=["close"])
    return sync_unfilled(pair_bars.bars, pair_bars.quoted_pairs(), frequency)


def raw_baseline_wide(
    spark: SparkSession,
    data_dir: str,
    *,
    tickers: Sequence[str] = ("ETF.US", "IDX500", "FUT_X"),
    frequency: Frequency = "1s",
) -> DataFrame:
    """Return unfilled closing mid prices, one column per ticker, with nulls for feed gaps."""
    closes = _ticker_bars(spark, data_dir, tickers, frequency).select(
        "symbol", TIME, "close"
    )
    return wide.sanitize_column_names(
        wide.baseline(materialize(closes, "bars"), tickers, frequency)
    )
