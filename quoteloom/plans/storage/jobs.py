"""Jobs that ingest into, read from and repair the tick store.

``stored_ticks`` is a snapshot of previously downloaded daily files. Jobs that need an existing
store first import those files into ``<output_dir>/store``, unless they are already present.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.functions.time import Day, date_of_millis, millis_within
from quoteloom.operators import cleaning, requests
from quoteloom.operators.activity import quoted_days
from quoteloom.operators.load import repartition_by_size
from quoteloom.operators.sequences import number_rows
from quoteloom.plans.inputs import (
    ORIGIN_ADDED,
    ORIGIN_STORED,
    HISTORY_END,
    HISTORY_START,
    read_archived_ticks,
    resolve_output_dir,
    read_raw_feed,
)
from quoteloom.runtime import run_concurrently, materialize
from quoteloom.sources import daily_files
from quoteloom.sources.sinks import write_parquet
from quoteloom.sources.tables import read_table
from quoteloom.sources.text_export import parse_lines
from quoteloom.sources.tick_store import DAY_KEYS, TICK_KEYS, TickStore, served_days

_ARRIVALS_PER_BLOCK = 1 << 20


def _open_store(spark: SparkSession, data_dir: str, output_root: str) -> TickStore:
    store = TickStore(spark, f"{output_root}/store")
    store.adopt(read_archived_ticks(spark, data_dir), ORIGIN_STORED)
    return store


def ingest_daily(
    spark: SparkSession,
    data_dir: str,
    *,
    start: Day = HISTORY_START,
    end: Day = HISTORY_END,
    output_dir: str | None = None,
) -> DataFrame:
    """Ingest raw ticks for all listed symbols, partitioned by symbol and day; return the store.

    Symbols that the broker doesn't list are skipped and reported in ``unlisted_symbols``.
    """
    output_root = resolve_output_dir(spark, output_dir)
    feed = read_raw_feed(spark, data_dir)
    instruments = read_table(spark, data_dir, "instruments")
    feed_days = served_days(feed.where(millis_within(start, end)))
    unlisted = feed_days.join(instruments, "symbol", "left_anti").groupBy("symbol")
    unlisted = unlisted.agg(F.sum("tick_rows").alias("skipped_rows"))
    store = TickStore(spark, f"{output_root}/store")
    run_concurrently(
        spark,
        lambda: store.ingest_days(
            feed, feed_days.join(instruments, "symbol", "left_semi"), ORIGIN_ADDED
        ),
        lambda: write_parquet(unlisted, f"{output_root}/unlisted_symbols"),
    )
    return store.read()


def ingest_native_feed(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Ingest every row and column of a feed without sequence numbers, and flag the clean rows.

    Returns the stored rows, with ``arrival`` numbering each symbol-day's rows in file order.
    """
    feed = read_raw_feed(spark, data_dir)
    store = TickStore(spark, f"{resolve_output_dir(spark, output_dir)}/store")
    store.ingest_days(feed, served_days(feed), ORIGIN_ADDED)
    # Materialize so that the four passes below don't each reopen every symbol-day file.
    stored = materialize(store.read(), "stored")
    clean_keys = cleaning.clean(cleaning.standardize(stored), columns=TICK_KEYS)
    packed = stored.select(
        *DAY_KEYS, "seq", F.struct("*").dropFields(*DAY_KEYS, "seq").alias("fields")
    )
    numbered = number_rows(
        packed, DAY_KEYS, F.floor(F.col("seq") / _ARRIVALS_PER_BLOCK), ["seq"]
    )
    row_count = stored.count()
    flags = repartition_by_size(
        clean_keys.withColumn("kept", F.lit(True)), row_count, *TICK_KEYS
    )
    return (
        repartition_by_size(numbered, row_count, *TICK_KEYS)
        .join(flags.hint("shuffle_hash"), TICK_KEYS, "left")
        .selectExpr(
            *DAY_KEYS, "row + 1 AS arrival", "fields.*", "kept IS NOT NULL AS clean"
        )
    )


def ingest_incremental(
    spark: SparkSession,
    data_dir: str,
    *,
    start: Day = HISTORY_START,
    end: Day = HISTORY_END,
    output_dir: str | None = None,
) -> DataFrame:
    """Ingest only the missing symbol-days; return all stored days with their origin."""
    store = _open_store(spark, data_dir, resolve_output_dir(spark, output_dir))
    feed = read_raw_feed(spark, data_dir)
    instruments = read_table(spark, data_dir, "instruments")
    store.ingest(feed, instruments, start, end, ORIGIN_ADDED)
    return store.inventory().withColumnRenamed("written_by", "origin")


def ingest_report(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Process the download requests and report each requested day as skipped, empty or saved.

    Invalid requests are written to ``unusable_requests`` with the rejection reason.
    """
    output_root = resolve_output_dir(spark, output_dir)
    checked_requests = requests.check_requests(
        read_table(spark, data_dir, "download_requests"),
        read_table(spark, data_dir, "instruments"),
    )
    invalid_requests = checked_requests.where(F.col("problem").isNotNull())
    store, requested_days, _ = run_concurrently(
        spark,
        lambda: _open_store(spark, data_dir, output_root),
        lambda: materialize(
            requests.requested_days(checked_requests), "requested-days"
        ),
        lambda: write_parquet(invalid_requests, f"{output_root}/unusable_requests"),
    )
    existing_days = store.stored_days()
    feed = read_raw_feed(spark, data_dir)
    saved_days = store.ingest_days(
        feed,
        served_days(feed).join(requested_days, DAY_KEYS, "left_semi"),
        ORIGIN_ADDED,
    )
    return requests.report_days(requested_days, existing_days, saved_days)


def scan_ticks(
    spark: SparkSession,
    data_dir: str,
    *,
    symbols: Sequence[str] | None = None,
    start: Day | None = "2023-11-10",
    end: Day | None = "2023-11-27",
    output_dir: str | None = None,
) -> DataFrame:
    """Restore the snapshot to per-symbol directories and read standardized ticks by date range."""
    archive_dir = f"{resolve_output_dir(spark, output_dir)}/daily_files"
    daily_files.write_daily_files(
        read_table(spark, data_dir, "stored_ticks"), archive_dir
    )
    return daily_files.read_daily_files(spark, archive_dir, symbols, start, end)


def store_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog the stored files: their dates, unrecognized files and rows with mismatched dates."""
    return daily_files.build_file_catalog(read_table(spark, data_dir, "stored_ticks"))


def parse_tick_export(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the valid lines of text exports as typed ticks, and quarantine the malformed ones."""
    output_root = resolve_output_dir(spark, output_dir)
    is_malformed = ~F.col("status").isin("ok", "blank", "header")
    parsed = materialize(
        parse_lines(read_table(spark, data_dir, "tick_lines")).withColumn(
            "line", F.when(is_malformed, F.col("line"))
        ),
        "parsed-lines",
    )
    valid_ticks = parsed.where(F.col("status") == "ok").drop("line", "status")
    ticks_with_date = valid_ticks.withColumn("date", date_of_millis())
    malformed_lines = parsed.where(is_malformed).select(
        "line_id", "symbol", "line", "status"
    )
    run_concurrently(
        spark,
        lambda: write_parquet(
            ticks_with_date, f"{output_root}/exported_ticks", DAY_KEYS
        ),
        lambda: write_parquet(malformed_lines, f"{output_root}/quarantined_lines"),
    )
    return parsed.drop("line")


def refresh_partial_days(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the stored days that were written before all their ticks had arrived."""
    store = _open_store(spark, data_dir, resolve_output_dir(spark, output_dir))
    counts_before = materialize(
        store.read().groupBy(*DAY_KEYS).agg(F.count("*").alias("rows_before"))
    )
    replaced_days = store.refresh_partial_days(read_raw_feed(spark, data_dir))
    counts_after = store.read().groupBy(*DAY_KEYS).agg(F.count("*").alias("rows_after"))
    return (
        counts_after.join(counts_before, DAY_KEYS, "left")
        .join(replaced_days.withColumn("action", F.lit("replaced")), DAY_KEYS, "left")
        .fillna({"action": "kept", "rows_before": 0})
        .select(*DAY_KEYS, "action", "rows_before", "rows_after")
    )


def merge_late_ticks(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed into the store: insert late ticks, update revised ones and keep the rest."""
    store = TickStore(spark, f"{resolve_output_dir(spark, output_dir)}/merged_store")
    snapshot = read_table(spark, data_dir, "stored_ticks")
    latest_ticks = materialize(
        daily_files.latest_versions(snapshot).drop("file_date"), "latest-versions"
    )
    store.adopt(latest_ticks, ORIGIN_STORED)
    actions = ["inserted", "updated", "unchanged"]
    merge_stats = store.merge(read_raw_feed(spark, data_dir))
    action_counts = merge_stats.groupBy(*DAY_KEYS).pivot("action", actions).sum("ticks")
    return (
        quoted_days(store.read())
        .join(action_counts, DAY_KEYS, "left")
        .fillna(0, actions)
        .selectExpr(
            *DAY_KEYS,
            *actions,
            f"tick_rows - {' - '.join(actions)} AS retained",
            "tick_rows",
        )
    )


def compact_store(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Compact the small daily files into one deduplicated table partitioned by symbol and month."""
    path = f"{resolve_output_dir(spark, output_dir)}/compacted_ticks"
    compacted = daily_files.compact(read_table(spark, data_dir, "stored_ticks"), path)
    return compacted.groupBy("symbol", "month").agg(
        F.count("*").alias("tick_rows"),
        F.count_distinct("file_date").alias("source_files"),
        F.min("time_msc").alias("first_msc"),
        F.max("time_msc").alias("last_msc"),
    )
