"""End-to-end data preparation: ingest the broker feed into the tick store and publish outputs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteloom.functions.names import leg_name
from quoteloom.functions.time import TIME, Day, millis_within
from quoteloom.operators import cleaning, quality, wide
from quoteloom.operators.bars import resample
from quoteloom.operators.calendars import DEFAULT_SESSION, Session, session_grid
from quoteloom.operators.cleaning import DEFAULT_SPIKE_RULE, SpikeRule
from quoteloom.operators.filling import DEFAULT_FILL, Fill
from quoteloom.operators.lookup import join_lookup, filter_by_symbols
from quoteloom.operators.pairs import (
    basket_legs,
    validate_tickers,
    pair_legs,
    single_entry_watch_list,
    filter_valid_pairs,
)
from quoteloom.operators.sync import PAIR_TABLE_COLUMNS, PairBars, sync_session
from quoteloom.runtime import run_concurrently, materialize
from quoteloom.sources.daily_files import (
    list_archived_days,
    read_daily_files,
    write_daily_files,
)
from quoteloom.sources.pair_csv import write_pair_csv
from quoteloom.sources.sinks import write_csv, write_parquet
from quoteloom.sources.tick_store import (
    DAY_KEYS,
    TickStore,
    to_store_schema,
    served_days,
)

PREVIEW_ROWS = 5
LOST_SAMPLE_ROWS = 10


@dataclass(frozen=True)
class Settings:
    """Configuration for a ticker list's tables. ``holidays`` requires a ``date`` column."""

    spikes: SpikeRule = DEFAULT_SPIKE_RULE
    session: Session = DEFAULT_SESSION
    fill: Fill = DEFAULT_FILL
    holidays: DataFrame | None = None


DEFAULT_SETTINGS = Settings()


@dataclass(frozen=True)
class Broker:
    """A tick data source: the ``feed`` and the ``instruments`` available for download."""

    feed: DataFrame
    instruments: DataFrame | None = None

    def download(
        self, store: TickStore, symbols: DataFrame, start: Day, end: Day
    ) -> DataFrame:
        """Ingest days missing from the store for the ``symbols`` that the broker lists."""
        return store.ingest(self.feed, self._listed(symbols), start, end)

    def download_files(
        self, folder: str, symbols: DataFrame, start: Day, end: Day
    ) -> int:
        """Write missing daily files for listed symbols to ``folder`` and return the file count."""
        feed = self.feed.where(millis_within(start, end))
        available_days = served_days(feed).join(
            self._listed(symbols), "symbol", "left_semi"
        )
        archived_days = list_archived_days(feed.sparkSession, folder)
        row_counts = available_days.select(*DAY_KEYS, F.col("tick_rows").alias("count"))
        missing_days = materialize(
            row_counts.join(archived_days, DAY_KEYS, "left_anti"), "missing-days"
        )
        ticks = join_lookup(
            to_store_schema(feed),
            missing_days,
            DAY_KEYS,
            how="left_semi",
            salt_by="seq",
        )
        return write_daily_files(ticks, folder, keep_seq=False, sizes=missing_days)

    def _listed(self, symbols: DataFrame) -> DataFrame:
        if self.instruments is None:
            return symbols
        return symbols.join(self.instruments, "symbol", "left_semi")


@dataclass(frozen=True)
class PreparedDataset:
    """A ticker list's strict and session wide tables, with summary ``reports`` keyed by name."""

    strict: DataFrame
    session: DataFrame
    reports: dict[str, DataFrame]


@dataclass(frozen=True)
class PublishedDataset:
    """A watch list's ``session`` tables, ``reports`` and ``manifest``, read back from storage."""

    session: DataFrame
    reports: dict[str, DataFrame]
    manifest: DataFrame


def _build_bars(ticks: DataFrame, settings: Settings) -> DataFrame:
    bars = resample(cleaning.clean(ticks, settings.spikes), settings.session.frequency)
    return materialize(bars.drop("tick_count"), "bars")


def _drop_flag_columns(df: DataFrame, symbols: Sequence[str]) -> DataFrame:
    return df.drop(*(leg_name(symbol, "real") for symbol in symbols))


def _build_reports(
    strict: DataFrame, flagged_session: DataFrame, symbols: Sequence[str]
) -> dict[str, DataFrame]:
    def compute_fidelity(name: str, table: DataFrame) -> DataFrame:
        return wide.flagged_fidelity(table, symbols).select(
            F.lit(name).alias("sync"), "*"
        )

    session = _drop_flag_columns(flagged_session, symbols)
    unmatched_timestamps = quality.find_unmatched_timestamps(strict, session, keys=[])
    return {
        "fidelity": compute_fidelity("strict", strict).union(
            compute_fidelity("session", flagged_session)
        ),
        "head": session.orderBy(TIME).limit(PREVIEW_ROWS),
        "tail": session.orderBy(F.desc(TIME)).limit(PREVIEW_ROWS).orderBy(TIME),
        "coverage": quality.coverage(session, keys=[]),
        "reconciliation": quality.reconcile(strict, session, keys=[]),
        "first_lost": unmatched_timestamps.orderBy(TIME).limit(LOST_SAMPLE_ROWS),
    }


def publish(
    ticks: DataFrame,
    symbols: Sequence[str],
    output_name: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> PreparedDataset:
    """Clean, synchronize, quality-check and publish standardized ticks for two or more symbols.

    ``output_name`` is a path without an extension. Overwrites ``<output_name>.parquet`` (the
    master table), ``<output_name>.csv`` and ``<output_name>_strict.csv`` (for inspection), and one
    table per report under ``<output_name>_reports``.
    """
    spark = ticks.sparkSession
    symbols = validate_tickers(symbols, at_least=2)
    bars = _build_bars(ticks.where(F.col("symbol").isin(symbols)), settings)
    fields = wide.FLAGGED_FIELDS
    flagged_session = wide.session_table(
        bars, symbols, settings.session, settings.fill, settings.holidays, fields=fields
    )
    flagged_tables = run_concurrently(
        spark,
        partial(materialize, wide.strict_table(bars, symbols, fields=fields), "strict"),
        partial(materialize, flagged_session, "session"),
    )

    reports = _build_reports(*flagged_tables, symbols)
    strict, session = (_drop_flag_columns(table, symbols) for table in flagged_tables)
    master_table, _, _, *written_reports = run_concurrently(
        spark,
        partial(write_parquet, session.orderBy(TIME), f"{output_name}.parquet"),
        partial(write_csv, strict, f"{output_name}_strict.csv"),
        partial(write_csv, session, f"{output_name}.csv"),
        *(
            partial(write_parquet, report, f"{output_name}_reports/{name}")
            for name, report in reports.items()
        ),
    )
    return PreparedDataset(
        strict, master_table, dict(zip(reports, written_reports, strict=True))
    )


def prepare(
    broker: Broker,
    symbols: Sequence[str],
    start: Day,
    end: Day,
    store_dir: str,
    output_name: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> PreparedDataset:
    """Backfill the symbols' missing days in the store, then ``publish`` the date range."""
    spark = broker.feed.sparkSession
    store = TickStore(spark, store_dir)
    broker.download(
        store, basket_legs(single_entry_watch_list(spark, symbols)), start, end
    )
    ticks = cleaning.standardize(store.read(symbols, start, end))
    return publish(ticks, symbols, output_name, settings)


def prepare_watch_list(
    broker: Broker,
    watch_list: DataFrame,
    start: Day,
    end: Day,
    store_dir: str,
    output_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> PublishedDataset:
    """Backfill the legs' missing days in the store, then run ``publish_watch_list``."""
    legs = pair_legs(filter_valid_pairs(watch_list))
    store = TickStore(watch_list.sparkSession, store_dir)
    broker.download(store, legs, start, end)
    ticks = filter_by_symbols(
        cleaning.standardize(store.read(start=start, end=end)), legs
    )
    return publish_watch_list(ticks, watch_list, output_dir, settings)


def prepare_folder(
    folder: str,
    watch_list: DataFrame,
    start: Day,
    end: Day,
    output_dir: str,
    broker: Broker | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> PublishedDataset:
    """Run ``publish_watch_list`` on daily files, first backfilling from ``broker`` if given.

    Existing files are never modified. A pair produces no rows if either leg has no files.
    """
    spark = watch_list.sparkSession
    legs = pair_legs(filter_valid_pairs(watch_list))
    if broker is not None:
        broker.download_files(folder, legs, start, end)
    # Safe to collect: these symbols are directory names that were just listed.
    archived_symbols = list_archived_days(spark, folder).select("symbol").distinct()
    available_symbols = legs.select("symbol").intersect(archived_symbols)
    ticks = read_daily_files(
        spark, folder, [row.symbol for row in available_symbols.collect()], start, end
    )
    return publish_watch_list(ticks, watch_list, output_dir, settings)


def publish_watch_list(
    ticks: DataFrame,
    watch_list: DataFrame,
    output_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> PublishedDataset:
    """Publish all watch list entries in one batch from their legs' standardized ticks.

    Each symbol is cleaned once, even if several pairs share it. Overwrites ``csv``, ``session``,
    ``reports`` and finally ``manifest`` under ``output_dir``, so a rerun replaces any partial
    output.
    """
    spark = watch_list.sparkSession
    pairs = filter_valid_pairs(watch_list)
    bars = _build_bars(ticks, settings)
    pair_bars = PairBars(
        pairs, pair_legs(pairs), bars, settings.session.frequency
    ).summarized()
    grid = session_grid(
        pair_bars.spans(), ["pair_id"], settings.session, settings.holidays
    )
    quoted_pairs, strict, session = run_concurrently(
        spark,
        partial(materialize, pair_bars.quoted_pairs(), "pairs"),
        partial(materialize, pair_bars.strict(), "strict"),
        lambda: materialize(
            sync_session(bars, pairs, grid, settings.fill, pair_bars.summary), "session"
        ),
    )
    tables = {"strict": strict, "session": session}
    reports = {
        f"{name}_quality": quality.pair_quality(tables[name], quoted_pairs)
        for name in tables
    }
    reports["reconciliation"] = quality.reconcile_pairs(strict, session, quoted_pairs)
    session_with_year = session.select(
        *PAIR_TABLE_COLUMNS, F.year("date").alias("year")
    )
    written_session, _, *written_reports = run_concurrently(
        spark,
        partial(
            write_parquet,
            session_with_year,
            f"{output_dir}/session",
            ["pair_id", "year"],
            [TIME],
        ),
        partial(write_pair_csv, tables, quoted_pairs, f"{output_dir}/csv"),
        *(
            partial(write_parquet, report, f"{output_dir}/reports/{name}")
            for name, report in reports.items()
        ),
    )

    reports = dict(zip(reports, written_reports, strict=True))
    pair_stats = (
        reports["strict_quality"]
        .select("pair_id", F.col("total_rows").alias("strict_rows"))
        .join(quality.coverage(session), "pair_id", "left")
        .withColumnRenamed("total_rows", "session_rows")
        .fillna(0)
    )
    status = (
        F.when(F.col("session_rows").isNotNull(), "written")
        .when(F.col("symbol_a") != F.col("symbol_b"), "no_data")
        .otherwise("invalid")
    )
    manifest = watch_list.join(pair_stats, "pair_id", "left").select(
        "pair_id", status.alias("status"), *pair_stats.columns[1:]
    )
    return PublishedDataset(
        written_session.select(*PAIR_TABLE_COLUMNS),
        reports,
        write_parquet(manifest, f"{output_dir}/manifest"),
    )
