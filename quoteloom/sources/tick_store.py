"""The tick store: raw ticks as Parquet under ``<root>/symbol=<symbol>/date=<UTC date>``.

A day is committed by adding it to the manifest, which happens only after its files are fully
written. Partial output from an interrupted run is therefore invisible to readers, and the next run
overwrites it. The manifest also tracks feed columns beyond the base schema.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom import filesystem
from quoteloom.functions.time import Day, date_of_millis, date_within, millis_within
from quoteloom.operators.activity import quoted_days
from quoteloom.operators.arrival import deduplicate_ticks
from quoteloom.operators.changes import is_insert_or_update
from quoteloom.operators.load import repartition_by_size, max_rows_per_task
from quoteloom.operators.lookup import join_lookup
from quoteloom.runtime import materialize
from quoteloom.sources.partitioned import PartitionedTable
from quoteloom.sources.tables import QUOTE_COLUMNS, QUOTE_FIELDS

DAY_KEYS = ["symbol", "date"]
TICK_KEYS = ["seq", "symbol"]
STORE_SCHEMA = f"symbol string, date date, seq long, time timestamp, {QUOTE_FIELDS}"
MANIFEST_SCHEMA = "symbol string, date date, written_by string, year int"
# Roughly a terabyte of ticks.
COMMIT_ROWS = 50_000_000_000
# Target number of files per task when reading files smaller than TINY_FILE_BYTES.
TINY_FILES_PER_TASK = 256
TINY_FILE_BYTES = 128 << 10


def to_store_schema(feed_df: DataFrame) -> DataFrame:
    """Convert feed rows to the store schema, with ``time`` as a timestamp and a UTC ``date``.

    Base columns come first and are null if missing from the feed. Extra columns follow unchanged.
    """
    empty_df = feed_df.sparkSession.read.schema(STORE_SCHEMA).parquet().limit(0)
    converted_df = feed_df.withColumns(
        {"date": date_of_millis(), "time": F.timestamp_seconds("time")}
    )
    return empty_df.unionByName(converted_df, allowMissingColumns=True)


def served_days(feed_df: DataFrame) -> DataFrame:
    """Return the row count (``tick_rows``) and ``seq`` range for each symbol and date in a feed."""
    day_stats_df = feed_df.groupBy("symbol", date_of_millis().alias("date")).agg(
        F.count("*").alias("tick_rows"),
        F.min("seq").alias("first"),
        F.max("seq").alias("last"),
    )
    return materialize(day_stats_df, "served-days")


def _seq_range_predicate(day_stats_df: DataFrame) -> Column:
    """Build a ``seq`` range predicate so Parquet pushdown skips files from other arrival times."""
    return F.col("seq").between(
        *day_stats_df.agg(F.min("first"), F.max("last")).fillna(0).first()
    )


def _filter_by_days(
    files: DataFrame, days: DataFrame, day_count: int | None = None
) -> DataFrame:
    # Partition directory names do not distinguish an empty symbol from null.
    normalized_df = files.fillna("", ["symbol"])
    return join_lookup(
        normalized_df,
        days.select(*DAY_KEYS),
        DAY_KEYS,
        day_count,
        "left_semi",
        salt_by="seq",
    )


def _pack_small_files(files: DataFrame, day_count: int) -> DataFrame:
    """Coalesce reads of a large store's tiny files, since Spark costs each one as megabytes.

    Larger files keep their splits. Spark sorts files by size, so coalescing them would put the
    largest in the same task.
    """
    num_tasks = math.ceil(day_count / TINY_FILES_PER_TASK)
    if num_tasks <= 1:
        return files
    num_tasks = max(num_tasks, files.sparkSession.sparkContext.defaultParallelism)
    is_tiny_file = files.metadataColumn("_metadata")["file_size"] < TINY_FILE_BYTES
    return files.where(~is_tiny_file).union(
        files.where(is_tiny_file).coalesce(num_tasks)
    )


def _deduplicate_arrivals(incoming_df: DataFrame, day_stats_df: DataFrame) -> DataFrame:
    """Deduplicate ticks in fixed-size tasks, or before the shuffle if duplicates may cause skew."""
    total_rows, max_day_rows = (
        day_stats_df.agg(F.sum("tick_rows"), F.max("tick_rows")).fillna(0).first()
    )
    is_skewed = max_day_rows > max_rows_per_task(incoming_df.sparkSession, total_rows)
    return deduplicate_ticks(
        incoming_df
        if is_skewed
        else repartition_by_size(incoming_df, total_rows, *TICK_KEYS)
    )


def _quote_hash() -> Column:
    """Hash the quote columns, including null indicators because ``xxhash64`` skips nulls."""
    return F.xxhash64(*QUOTE_COLUMNS, *map(F.isnull, QUOTE_COLUMNS))


class TickStore:
    """Reads and maintains the store at ``root``. Concurrent writers are not supported."""

    def __init__(
        self, spark: SparkSession, root: str, commit_rows: int = COMMIT_ROWS
    ) -> None:
        self.spark = spark
        self.commit_rows = commit_rows
        self.manifest = PartitionedTable(
            spark, f"{root}/_manifest/days", MANIFEST_SCHEMA, ("year",), "written_by"
        )
        self._usual_files = PartitionedTable(
            spark,
            str(root),
            STORE_SCHEMA,
            tuple(DAY_KEYS),
            "time_msc",
            many_partitions=True,
        )
        self._further_columns = f"{root}/_manifest/columns"

    @property
    def files(self) -> PartitionedTable:
        """The underlying tick table with its evolved schema, including uncommitted days."""
        if not filesystem.is_complete(self.spark, self._further_columns):
            return self._usual_files
        extra_schema = self.spark.read.parquet(
            self._further_columns, mergeSchema=True
        ).schema
        return replace(
            self._usual_files, schema=f"{STORE_SCHEMA}, {extra_schema.toDDL()}"
        )

    def stored_days(self) -> DataFrame:
        """Return a snapshot of committed days: ``symbol``, ``date`` and the run that added them."""
        return self.manifest.read().drop("year")

    def read(
        self,
        symbols: Sequence[str] | None = None,
        start: Day | None = None,
        end: Day | None = None,
    ) -> DataFrame:
        """Read committed days, pruning partitions by symbol and inclusive date bounds."""
        ticks_df = (
            self.files.read() if symbols is None else self.files.read_named(symbols)
        )
        ticks_df = ticks_df.where(date_within(F.col("date"), start, end))
        days_df = self.stored_days()
        day_count = days_df.count()
        return _filter_by_days(
            _pack_small_files(ticks_df, day_count), days_df, day_count
        )

    def inventory(self) -> DataFrame:
        """Return each stored day's row count and time range, and the run that added it."""
        return self.stored_days().join(quoted_days(self.read()), DAY_KEYS)

    def ingest(
        self,
        feed_df: DataFrame,
        symbols: DataFrame,
        start: Day,
        end: Day,
        run: str = "ingest",
    ) -> DataFrame:
        """Ingest the days missing from the store for ``symbols``, from ``start`` to ``end``.

        Rows are stored as is, including duplicates and invalid quotes. Stored days are never
        modified. Days without rows are not recorded, so the next run checks them again.
        Returns the added days with their ``tick_rows``.
        """
        day_stats_df = served_days(feed_df.where(millis_within(start, end)))
        return self.ingest_days(
            feed_df, day_stats_df.join(symbols, "symbol", "left_semi"), run
        )

    def ingest_days(
        self, feed_df: DataFrame, days: DataFrame, run: str = "ingest"
    ) -> DataFrame:
        """Like ``ingest``, but for a subset of ``served_days(feed_df)``."""
        incoming_df = to_store_schema(feed_df)
        missing_days_df = self._begin_adding(incoming_df, days)
        for start_date, end_date in self._commit_ranges(missing_days_df):
            batch_days_df = missing_days_df.where(
                date_within(F.col("date"), start_date, end_date)
            )
            self.files.overwrite(
                incoming_df.where(millis_within(start_date, end_date)),
                sizes=batch_days_df,
            )
            self._mark_finished(batch_days_df, run)
        return missing_days_df

    def adopt(self, rows: DataFrame, run: str = "adopt") -> DataFrame:
        """Like ``ingest``, but for rows already in the store schema, preserving their ``date``.

        Uses a single commit because filters on that date may not push down to the source files.
        """
        missing_days_df = self._begin_adding(
            rows, rows.groupBy(*DAY_KEYS).agg(F.count("*").alias("tick_rows"))
        )
        if not missing_days_df.isEmpty():
            self.files.overwrite(rows, sizes=missing_days_df)
            self._mark_finished(missing_days_df, run)
        return missing_days_df

    def _begin(self, rows: DataFrame) -> None:
        """Recover interrupted writes and evolve the schema with any new columns in ``rows``."""
        tick_table = self.files
        self.manifest.recover()
        tick_table.recover()
        if new_columns := [
            name for name in rows.columns if name not in tick_table.columns
        ]:
            schema_df = rows.drop(*set(rows.columns).difference(new_columns)).limit(0)
            schema_df.write.mode("append").parquet(self._further_columns)

    def _begin_adding(self, rows: DataFrame, days: DataFrame) -> DataFrame:
        self._begin(rows)
        missing_days_df = days.select(*DAY_KEYS, "tick_rows").join(
            self.stored_days(), DAY_KEYS, "left_anti"
        )
        return materialize(missing_days_df, "missing-days")

    def _commit_ranges(self, missing_days_df: DataFrame) -> Iterator[tuple[Day, Day]]:
        """Yield date ranges of about ``commit_rows`` rows to limit the work lost on failure."""
        daily_counts = sorted(
            missing_days_df.groupBy("date").sum("tick_rows").collect()
        )
        start_date, row_count = None, 0
        for date, daily_count in daily_counts:
            start_date = start_date or date
            row_count = row_count + daily_count
            if row_count >= self.commit_rows or date == daily_counts[-1].date:
                yield start_date, date
                start_date, row_count = None, 0

    def add_new_ticks(self, feed_df: DataFrame, run: str = "stream") -> None:
        """Deduplicate and append ticks missing from the store, even for already committed days."""
        incoming_df = to_store_schema(feed_df)
        day_stats_df = served_days(feed_df)
        self._begin(incoming_df)
        existing_df = _filter_by_days(
            self.files.read(periods_of=day_stats_df).where(
                _seq_range_predicate(day_stats_df)
            ),
            day_stats_df,
        )
        self.files.append(
            _deduplicate_arrivals(incoming_df, day_stats_df).join(
                existing_df, TICK_KEYS, "left_anti"
            )
        )
        self._mark_new(day_stats_df, run)

    def refresh_partial_days(self, feed_df: DataFrame) -> DataFrame:
        """Overwrite and return the stored days that are missing ticks present in the feed.

        Days absent from the feed are not read.
        """
        incoming_df = to_store_schema(feed_df)
        self._begin(incoming_df)
        days_df = served_days(feed_df).join(self.stored_days(), DAY_KEYS, "left_semi")
        existing_df = _filter_by_days(self.files.read(periods_of=days_df), days_df)
        stale_days_df = materialize(
            _filter_by_days(incoming_df, days_df)
            .select("seq", *DAY_KEYS, F.lit(True).alias("served"))
            .union(existing_df.select("seq", *DAY_KEYS, F.lit(False)))
            .groupBy("seq", *DAY_KEYS)
            .agg(
                F.count_if("served").alias("copies"), F.every("served").alias("lacking")
            )
            .groupBy(*DAY_KEYS)
            .agg(F.sum("copies").alias("tick_rows"), F.some("lacking").alias("stale"))
            .where("stale"),
            "stale-days",
        )
        if not stale_days_df.isEmpty():
            self.files.overwrite(incoming_df, sizes=stale_days_df)
        return stale_days_df.select(*DAY_KEYS)

    def merge(self, feed_df: DataFrame, run: str = "merge") -> DataFrame:
        """Upsert the feed into a deduplicated store, rewriting only changed days.

        Change detection uses only the key and hash of stored ticks in the feed's ``seq`` range.
        An update that moves a tick across midnight changes both its old and new day. Returns the
        number of ``ticks`` for each day in the feed and each ``action``: inserted, updated or
        unchanged.
        """
        day_stats_df = served_days(feed_df)
        incoming_df = _deduplicate_arrivals(to_store_schema(feed_df), day_stats_df)
        self._begin(incoming_df)
        existing_df = self.read().where(_seq_range_predicate(day_stats_df))
        existing_df = existing_df.select(*TICK_KEYS, "date", _quote_hash()).toDF(
            *TICK_KEYS, "old_date", "old_hash"
        )
        action = (
            F.when(F.col("old_hash").isNull(), "inserted")
            .when(F.col("old_hash") == F.col("hash"), "unchanged")
            .otherwise("updated")
        )
        diff_df = materialize(
            incoming_df.select(
                *TICK_KEYS,
                "date",
                _quote_hash().alias("hash"),
                F.struct("*").alias("tick"),
            )
            .join(existing_df, TICK_KEYS, "left")
            .withColumn("action", action)
            .select(
                *DAY_KEYS,
                "old_date",
                "action",
                F.when(is_insert_or_update(), F.col("tick")).alias("change"),
            ),
            "changes",
        )
        # Count the actions and extract one row per updated tick in a single pass.
        # Ticks duplicated in the store matched once per duplicate in the join above.
        revision = F.when(F.col("action") == "updated", F.col("change")).alias(
            "revision"
        )
        action_counts_df = materialize(
            diff_df.groupBy(*DAY_KEYS, "old_date", "action", revision).count(), "tally"
        )
        if not (changes_df := action_counts_df.where(is_insert_or_update())).isEmpty():
            self._apply(
                changes_df, diff_df.where("action = 'inserted'").select("change.*"), run
            )
        return action_counts_df.groupBy(*DAY_KEYS, "action").agg(
            F.sum("count").alias("ticks")
        )

    def _apply(
        self, changes_df: DataFrame, inserted_ticks_df: DataFrame, run: str
    ) -> None:
        """Rewrite changed days. New days skip staging because they have no data to lose.

        ``changes_df`` has one row per ``revision``, plus each day's ``count`` of inserted ticks.
        """
        updates_df = changes_df.where("action = 'updated'")
        updated_ticks_df = updates_df.select("revision.*")
        upserts_df = inserted_ticks_df.union(updated_ticks_df)
        upserts_df = self.files.read_named([]).unionByName(
            upserts_df, allowMissingColumns=True
        )

        target_days_df = changes_df.selectExpr(
            *DAY_KEYS, "if(action = 'inserted', count, 1) AS tick_rows"
        )
        affected_days_df = target_days_df.union(
            updates_df.select("symbol", "old_date", F.lit(0))
        )
        days_df = affected_days_df.groupBy(*DAY_KEYS).agg(
            F.sum("tick_rows").alias("tick_rows")
        )
        days_df = materialize(
            days_df.join(self.stored_days(), DAY_KEYS, "left"), "changed-days"
        )
        new_days_df = days_df.where("written_by IS NULL").drop("written_by")
        committed_days_df = days_df.where("written_by IS NOT NULL").select(*DAY_KEYS)
        # List files before writing the new days, so that their files are not scanned.
        existing_df = self.files.read(periods_of=committed_days_df)
        if not new_days_df.isEmpty():
            self.files.overwrite(upserts_df, sizes=new_days_df)
        if day_count := committed_days_df.count():
            retained_df = _filter_by_days(
                existing_df, committed_days_df, day_count
            ).join(updated_ticks_df, TICK_KEYS, "left_anti")
            self.files.rewrite(
                committed_days_df,
                retained_df.unionByName(
                    _filter_by_days(upserts_df, committed_days_df, day_count)
                ),
            )
        self._mark_new(new_days_df.select(*DAY_KEYS), run)

    def _mark_new(self, days: DataFrame, run: str) -> None:
        if not (
            new_days_df := days.join(self.stored_days(), DAY_KEYS, "left_anti")
        ).isEmpty():
            self._mark_finished(new_days_df, run)

    def _mark_finished(self, new_days_df: DataFrame, run: str) -> None:
        entries_df = new_days_df.withColumns(
            {"written_by": F.lit(run), "year": F.year("date")}
        )
        self.manifest.append(entries_df)
