"""Jobs that publish and incrementally update research tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom import filesystem
from quoteloom.datasets.bars import bar_table, merge_bars
from quoteloom.datasets.daily import with_date_and_hour
from quoteloom.datasets.preparation import (
    Broker,
    Settings,
    prepare,
    prepare_folder,
    prepare_watch_list,
)
from quoteloom.datasets.session_dataset import SessionDataset
from quoteloom.functions.time import TIME, Day, Frequency, midnight_ms
from quoteloom.operators import cleaning, wide
from quoteloom.operators.bars import BAR_FIELDS, resample
from quoteloom.operators.calendars import Session
from quoteloom.operators.filling import DEFAULT_FILL, Fill
from quoteloom.operators.pairs import validate_tickers
from quoteloom.plans.inputs import (
    ORIGIN_STORED,
    HISTORY_END,
    HISTORY_START,
    read_archived_ticks,
    load_clean_ticks,
    resolve_output_dir,
    read_watch_list,
    build_pair_bars,
    read_raw_feed,
)
from quoteloom.plans.reporting import log_report
from quoteloom.runtime import short_lived_scratch
from quoteloom.sources.pair_csv import summarize_pair_csv, write_pair_csv
from quoteloom.sources.tables import read_table, table_path
from quoteloom.sources.tick_store import TickStore


def _create_broker(spark: SparkSession, data_dir: str) -> Broker:
    return Broker(
        read_raw_feed(spark, data_dir), read_table(spark, data_dir, "instruments")
    )


def prepare_dataset(
    spark: SparkSession,
    data_dir: str,
    *,
    symbols: Sequence[str] = ("ETF.US", "IDX500"),
    start: Day = HISTORY_START,
    end: Day = HISTORY_END,
    frequency: Frequency = "1min",
    fill_limit: int = DEFAULT_FILL.limit,
    name: str = "master",
    output_dir: str | None = None,
) -> DataFrame:
    """Ingest and clean the symbols' ticks, run strict and session sync, and write the results.

    Publishes ``<name>.parquet``, two CSV copies and the validation reports, and returns the
    Parquet table with sanitized column names.
    """
    symbols = validate_tickers(symbols, at_least=2)
    settings = Settings(session=Session(frequency), fill=Fill(fill_limit))
    base_dir = resolve_output_dir(spark, output_dir)
    archived_ticks = read_archived_ticks(spark, data_dir).where(
        F.col("symbol").isin(symbols)
    )
    broker = _create_broker(spark, data_dir)
    store_dir = f"{base_dir}/store"
    TickStore(spark, store_dir).adopt(archived_ticks, ORIGIN_STORED)
    prepared = prepare(
        broker, symbols, start, end, store_dir, f"{base_dir}/{name}", settings
    )
    for title, report in prepared.reports.items():
        log_report(title, report)
    return wide.sanitize_column_names(prepared.session)


def prepare_all_pairs(
    spark: SparkSession,
    data_dir: str,
    *,
    start: Day = HISTORY_START,
    end: Day = HISTORY_END,
    frequency: Frequency = "1min",
    fill_limit: int = DEFAULT_FILL.limit,
    output_dir: str | None = None,
) -> DataFrame:
    """Prepare and publish every watch list entry, and return a manifest with one row per entry."""
    settings = Settings(session=Session(frequency), fill=Fill(fill_limit))
    base_dir = resolve_output_dir(spark, output_dir)
    broker = _create_broker(spark, data_dir)
    store_dir = f"{base_dir}/store"
    TickStore(spark, store_dir).adopt(
        read_archived_ticks(spark, data_dir), ORIGIN_STORED
    )
    entries = read_table(spark, data_dir, "symbol_pairs")
    pairs_dir = f"{base_dir}/pairs"
    return prepare_watch_list(
        broker, entries, start, end, store_dir, pairs_dir, settings
    ).manifest


def prepare_from_folder(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    start: Day = HISTORY_START,
    end: Day = HISTORY_END,
    name: str = "pairs",
    output_dir: str | None = None,
) -> DataFrame:
    """Prepare the watch list from a folder of daily files, backfilling missing days from the feed.

    ``folder`` defaults to ``<data_dir>/daily_files``. If there is no ticks table, only the
    existing files are used. Returns the published session tables.
    """
    has_feed = filesystem.exists(spark, table_path(data_dir, "ticks"))
    published = prepare_folder(
        folder or f"{data_dir}/daily_files",
        read_table(spark, data_dir, "symbol_pairs"),
        start,
        end,
        f"{resolve_output_dir(spark, output_dir)}/{name}",
        _create_broker(spark, data_dir) if has_feed else None,
    )
    log_report("unusable entries", published.manifest.where("status <> 'written'"))
    for title, report in published.reports.items():
        log_report(title, report)
    return published.session


def export_csv(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write each pair's strict and session tables as CSV, then read back and summarize them."""
    path = f"{resolve_output_dir(spark, output_dir)}/pair_csv"
    with short_lived_scratch(spark):
        pair_bars = build_pair_bars(spark, data_dir)
        tables = {"strict": pair_bars.strict(), "session": pair_bars.session()}
        write_pair_csv(tables, pair_bars.quoted_pairs(), path)
    return summarize_pair_csv(spark, path)


def upsert_bars(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed's bars into the published table, seeding it from archived ticks if needed."""
    table = bar_table(spark, f"{resolve_output_dir(spark, output_dir)}/bars")
    if not filesystem.is_complete(spark, table.path):
        archived_ticks = cleaning.clean(
            cleaning.standardize(read_archived_ticks(spark, data_dir))
        )
        table.overwrite(with_date_and_hour(resample(archived_ticks)))
        filesystem.mark_complete(spark, table.path)
    merged = merge_bars(table, resample(load_clean_ticks(spark, data_dir)))
    return merged.select("symbol", TIME, *BAR_FIELDS, "action")


def extend_dataset(
    spark: SparkSession,
    data_dir: str,
    *,
    cut: Day = "2023-11-22",
    output_dir: str | None = None,
) -> DataFrame:
    """Extend the published session tables with data from ``cut`` onward, and return them.

    Data before the cutoff is published first, unless a previous run completed that initial load.
    """
    dataset_dir = f"{resolve_output_dir(spark, output_dir)}/session_dataset"
    dataset = SessionDataset(spark, dataset_dir, read_watch_list(spark, data_dir))
    feed = read_table(spark, data_dir, "ticks")
    is_new = F.col("time_msc") >= midnight_ms(cut)
    if not filesystem.is_complete(spark, dataset_dir):
        dataset.extend(cleaning.standardize(feed.where(~is_new)))
        filesystem.mark_complete(spark, dataset_dir)
    dataset.extend(cleaning.standardize(feed.where(is_new)))
    return dataset.read()
