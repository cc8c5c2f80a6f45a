"""Input loading and preprocessing shared across jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from quoteloom.functions.time import TIME, Frequency
from quoteloom.operators import cleaning
from quoteloom.operators.bars import BAR_FIELDS, resample
from quoteloom.operators.lookup import filter_by_symbols
from quoteloom.operators.pairs import basket_legs, pair_legs, filter_valid_pairs
from quoteloom.operators.sync import PairBars
from quoteloom.runtime import materialize, scratch_folder
from quoteloom.sources.daily_files import daily_file_rows
from quoteloom.sources.feed_files import read_feed
from quoteloom.sources.tables import read_table, table_path

# Default date range for jobs.
HISTORY_START = "2021-01-01"
HISTORY_END = "2025-12-31"

# Origin labels in the store's manifest: days imported from earlier downloads, or added by jobs.
ORIGIN_STORED = "stored"
ORIGIN_ADDED = "added"


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    return (
        scratch_folder(spark, "output")
        if output_dir is None
        else str(output_dir).rstrip("/")
    )


def read_raw_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed with all source columns, for jobs that store it."""
    return read_feed(spark, table_path(data_dir, "ticks"))


def read_feed_ticks(
    spark: SparkSession, data_dir: str, table: str = "ticks"
) -> DataFrame:
    """Read a feed and convert it to the standard tick schema."""
    return cleaning.standardize(read_table(spark, data_dir, table))


def load_clean_ticks(
    spark: SparkSession,
    data_dir: str,
    table: str = "ticks",
    only: DataFrame | None = None,
) -> DataFrame:
    """Read and clean a feed's ticks, optionally restricted to the symbols in ``only``.

    Symbols are cleaned independently, so it is safe to filter before cleaning.
    """
    ticks = read_feed_ticks(spark, data_dir, table)
    return cleaning.clean(ticks if only is None else filter_by_symbols(ticks, only))


def build_feed_bars(
    spark: SparkSession,
    data_dir: str,
    frequency: Frequency = "1min",
    fields: Sequence[str] = BAR_FIELDS,
    only: DataFrame | None = None,
) -> DataFrame:
    """Build and materialize the feed's bars so that downstream steps don't rescan the ticks."""
    bars = resample(load_clean_ticks(spark, data_dir, only=only), frequency)
    return materialize(bars.select("symbol", TIME, *fields), "bars")


def read_watch_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_pairs(read_table(spark, data_dir, "symbol_pairs"))


def build_pair_bars(
    spark: SparkSession,
    data_dir: str,
    frequency: Frequency = "1min",
    fields: Sequence[str] = BAR_FIELDS,
    extra_symbols: bool = False,
) -> PairBars:
    """Load the watch list and build bars for its legs, computing only ``fields``."""
    pairs = read_watch_list(spark, data_dir)
    legs = basket_legs(pairs) if extra_symbols else pair_legs(pairs)
    return PairBars(
        pairs,
        legs,
        build_feed_bars(spark, data_dir, frequency, fields, legs),
        frequency,
    )


def read_archived_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read previously downloaded daily files into the tick store's schema."""
    return daily_file_rows(read_table(spark, data_dir, "stored_ticks"))
