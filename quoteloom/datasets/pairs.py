"""Synchronized watch list tables, updated incrementally from a bar table.

Each ``refresh`` takes the days that changed upstream and recomputes the affected rows using only
the upstream table's current state, so it is idempotent and safe to retry after an interruption.
Each table uses the same partitioning as its source bar table.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteloom.datasets.daily import (
    DayIndex,
    double_columns_ddl,
    time_partitioned_table,
    with_date_and_hour,
)
from quoteloom.functions.time import TIME, dates_between, day_start_ms
from quoteloom.operators import sync
from quoteloom.operators.bars import bar_spans
from quoteloom.operators.calendars import DEFAULT_SESSION, session_grid
from quoteloom.operators.pairs import pair_legs
from quoteloom.operators.signals import ZSCORE_ROWS, rolling_zscore
from quoteloom.runtime import materialize
from quoteloom.sources.partitioned import PartitionedTable

PAIR_DAY_KEYS = ["pair_id", "date"]
PAIR_HOUR_KEYS = [*PAIR_DAY_KEYS, "hour"]


def _pair_table(
    path: str, source: PartitionedTable, fields: list[str]
) -> PartitionedTable:
    schema = f"pair_id long, {TIME} timestamp, {double_columns_ddl(fields)}"
    return time_partitioned_table(
        source.spark, path, schema, hourly="hour" in source.partition_by
    )


def _explode_hours(days: DataFrame, hours: set[int]) -> DataFrame:
    return days.withColumn("hour", F.explode(F.lit(sorted(hours))))


def _get_affected_hours(changed_periods: DataFrame) -> tuple[set[int], set[int]]:
    """Return the hours to recompute on a stale day and the hours of input bars they require.

    Fills can carry into the next hour, and from a day's last hour into the next day's first.
    """
    open_hour = DEFAULT_SESSION.open_minute // 60
    close_hour = DEFAULT_SESSION.close_minute // 60
    session_hours = changed_hours = set(range(open_hour, close_hour + 1))
    if "hour" in changed_periods.columns:
        changed_hours = session_hours & {
            row.hour for row in changed_periods.select("hour").distinct().collect()
        }
    stale_hours = session_hours & {
        open_hour,
        *changed_hours,
        *(hour + 1 for hour in changed_hours),
    }
    return stale_hours, session_hours & {
        close_hour,
        *stale_hours,
        *(hour - 1 for hour in stale_hours),
    }


class StrictTable:
    """One row per pair for each minute in which both legs have a bar."""

    def __init__(self, path: str, bars: PartitionedTable, pairs: DataFrame) -> None:
        self.table = _pair_table(path, bars, sync.pair_fields())
        self.bars = bars
        self.pairs = pairs

    def read(self) -> DataFrame:
        return self.table.read().drop("date", "hour")

    def refresh(self, changed_hours: DataFrame) -> None:
        """Recompute rows affected by bar changes for the given symbols, dates and hours."""
        affected_hours = (
            changed_hours.join(pair_legs(self.pairs), "symbol")
            .select(*PAIR_HOUR_KEYS)
            .distinct()
        )
        stale_hours = materialize(affected_hours, "stale-hours")
        synced_bars = with_date_and_hour(
            sync.sync_strict(self.bars.read(periods_of=stale_hours), self.pairs)
        )
        self.table.upsert(
            synced_bars.join(stale_hours, PAIR_HOUR_KEYS, "left_semi"), stale_hours
        )


def find_affected_days(changed_days: DataFrame, bar_days: DataFrame) -> DataFrame:
    """Return changed symbol-days, plus days that may have entered or left a symbol's date range.

    Days between a symbol's unchanged bars were already within its range and remain so.
    """
    day_keys = ["symbol", "date"]
    date, is_changed = F.col("date"), F.col("touched")
    first_changed = F.min(F.when(is_changed, date))
    last_changed = F.max(F.when(is_changed, date))
    first_unchanged = F.min(F.when(~is_changed, date))
    last_unchanged = F.max(F.when(~is_changed, date))
    date_ranges = F.array(
        F.collect_list(F.when(is_changed, date)),
        dates_between(first_changed, F.coalesce(first_unchanged - 1, last_changed)),
        dates_between(last_unchanged + 1, last_changed),
    )
    return (
        changed_days.select(*day_keys, F.lit(True).alias("touched"))
        .union(bar_days.select(*day_keys, F.lit(False)))
        .repartition("symbol")
        .groupBy(*day_keys)
        .agg(F.max("touched").alias("touched"))
        .groupBy("symbol")
        .agg(F.array_distinct(F.flatten(F.array_compact(date_ranges))).alias("dates"))
        .select("symbol", F.explode("dates").alias("date"))
    )


class SessionTable:
    """Gap-filled rows for each pair on the one-minute session grid."""

    def __init__(self, path: str, bars: PartitionedTable, pairs: DataFrame) -> None:
        self.table = _pair_table(path, bars, sync.pair_fields())
        self.bars = bars
        self.bar_days = DayIndex(bars, "symbol", "string")
        self.pairs = pairs

    def read(self) -> DataFrame:
        return self.table.read().drop("date", "hour")

    def refresh(self, changed_periods: DataFrame) -> DataFrame:
        """Recompute rows affected by bar changes for the given symbols and dates.

        The fill limit is under a day, so a day's rows depend on its own bars and those of the
        previous grid day. Returns the recomputed pairs and dates.
        """
        self.bar_days.refresh(changed_periods)
        bar_days = self.bar_days.read()
        legs = pair_legs(self.pairs)
        spans = bar_spans(
            bar_days.withColumn(TIME, F.timestamp_millis(day_start_ms("date")))
        )
        grid = session_grid(spans.join(legs, "symbol"), ["pair_id"])
        affected_days = (
            find_affected_days(changed_periods, bar_days)
            .join(legs, "symbol")
            .select(*PAIR_DAY_KEYS)
        )

        date_window = Window.partitionBy("pair_id").orderBy("date")
        is_on_grid = F.col("slots").isNotNull()
        next_is_stale = F.lead("stale").over(date_window)
        flagged_days = materialize(
            grid.days.join(
                affected_days.distinct().withColumn("stale", F.lit(True)),
                PAIR_DAY_KEYS,
                "full",
            )
            .withColumn("stale", F.col("stale") | F.lag("stale").over(date_window))
            .withColumn("needed", is_on_grid & (F.col("stale") | next_is_stale))
            .where(F.col("stale") | F.col("needed")),
            "stale-days",
        )
        stale_days = flagged_days.where("stale").select(*PAIR_DAY_KEYS)
        input_grid = replace(
            grid, days=flagged_days.where("needed").select(*grid.days.columns)
        )
        stale_hours, input_hours = _get_affected_hours(changed_periods)
        bars = self.bars.read(periods_of=_explode_hours(input_grid.days, input_hours))
        synced_bars = with_date_and_hour(
            sync.sync_session(bars, self.pairs, input_grid)
        )
        upsert_scope = _explode_hours(stale_days, stale_hours)
        self.table.upsert_changes(
            synced_bars.join(upsert_scope, PAIR_HOUR_KEYS, "left_semi"), upsert_scope
        )
        return stale_days


class AlertTable:
    """Session minutes in which a pair's log price ratio is an outlier by rolling z-score."""

    def __init__(
        self, path: str, session: SessionTable, threshold: float = 3.0
    ) -> None:
        self.table = _pair_table(path, session.table, ["log_ratio", "zscore"])
        self.session = session.table
        self.session_days = DayIndex(session.table, "pair_id", "long")
        self.threshold = threshold

    def read(self) -> DataFrame:
        return self.table.read().drop("date", "hour")

    def refresh(self, changed_days: DataFrame) -> None:
        """Recompute alerts affected by session table changes for the given pairs and dates.

        The z-score has a fixed lookback in rows. Daily row counts determine which later days a
        change affects and which earlier days are needed to rescore them.
        """
        self.session_days.refresh(changed_days)
        date_window = Window.partitionBy("pair_id").orderBy("date")
        date_desc_window = Window.partitionBy("pair_id").orderBy(F.desc("date"))
        end_offset = F.col("end")
        start_offset = F.col("end") - F.col("day_rows")
        rows_since_change = start_offset - F.max(
            F.when(F.col("changed"), end_offset)
        ).over(date_window)
        rows_until_stale = (
            F.min(F.when(F.col("stale"), start_offset)).over(date_desc_window)
            - end_offset
        )
        input_days = materialize(
            self.session_days.read()
            .join(
                changed_days.withColumn("changed", F.lit(True)), PAIR_DAY_KEYS, "full"
            )
            .fillna(0, ["day_rows"])
            .withColumn("end", F.sum("day_rows").over(date_window))
            .withColumn("stale", rows_since_change < ZSCORE_ROWS)
            .withColumn("needed", rows_until_stale < ZSCORE_ROWS)
            .where("needed")
            .select(*PAIR_DAY_KEYS, "stale"),
            "stale-days",
        )
        stale_days = input_days.where("stale").drop("stale")
        session_rows = self.session.read(periods_of=input_days).join(
            input_days, PAIR_DAY_KEYS, "left_semi"
        )
        alerts = rolling_zscore(session_rows).where(F.abs("zscore") >= self.threshold)
        alerts = with_date_and_hour(alerts.join(stale_days, PAIR_DAY_KEYS, "left_semi"))
        self.table.upsert_changes(alerts, stale_days)
