"""Consumers that clean the feed and derive ticks, bars, synchronized pairs or alerts from it.

A late quote can supersede an earlier one in the same millisecond, which a running aggregate cannot
retract. Valid quotes are therefore appended to a log, and the symbol-hours affected by each batch
are recomputed from it. Replaying a batch only adds duplicates, which cleaning removes. All tables
are partitioned by hour, so a batch does not rewrite the earlier hours of its day.
"""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.datasets.bars import SYMBOL_HOUR_KEYS, bar_table
from quoteloom.datasets.daily import time_partitioned_table, with_date_and_hour
from quoteloom.datasets.pairs import AlertTable, SessionTable, StrictTable
from quoteloom.datasets.thresholds import SavedThresholds
from quoteloom.functions.time import TIME
from quoteloom.operators.bars import resample
from quoteloom.operators.cleaning import keep_valid_quotes, standardize
from quoteloom.runtime import materialize
from quoteloom.sources.partitioned import PartitionedTable
from quoteloom.streaming.consumer import Consumer


def _tick_table(spark: SparkSession, path: str, extra_field: str) -> PartitionedTable:
    quote_fields = f"symbol string, {TIME} timestamp, bid double, ask double"
    return time_partitioned_table(
        spark, path, f"{quote_fields}, {extra_field}", hourly=True
    )


class CleaningConsumer(Consumer):
    """Cleans ticks using thresholds computed once from ``history_df`` on the first start."""

    def __init__(self, spark: SparkSession, folder: str, history_df: DataFrame) -> None:
        super().__init__(spark, folder)
        self.log = _tick_table(spark, f"{folder}/quotes", "seq long")
        self.thresholds = SavedThresholds(spark, f"{folder}/thresholds")
        if not self.thresholds.exist():
            self.thresholds.learn_missing(history_df)

    def transform(self, feed_df: DataFrame) -> DataFrame:
        return with_date_and_hour(keep_valid_quotes(standardize(feed_df)))

    def process(self, batch_df: DataFrame) -> None:
        hourly_counts_df = materialize(
            batch_df.groupBy(*SYMBOL_HOUR_KEYS).count(), "touched-hours"
        )
        partition_sizes_df = hourly_counts_df.groupBy("date", "hour").agg(
            F.sum("count").alias("tick_rows")
        )
        self.log.append(batch_df, partition_sizes_df)
        affected_hours_df = hourly_counts_df.drop("count")
        quotes_df = self.log.read(periods_of=partition_sizes_df).join(
            affected_hours_df, SYMBOL_HOUR_KEYS, "left_semi"
        )
        self.publish(self.thresholds.clean(quotes_df), affected_hours_df)

    def logs(self) -> Sequence[PartitionedTable]:
        return [self.log]

    @abstractmethod
    def publish(self, clean_ticks_df: DataFrame, affected_hours_df: DataFrame) -> None:
        """Replace the output for the affected symbol-hours, given all of their clean ticks."""


class CleanTickConsumer(CleaningConsumer):
    """Maintains the ``clean_ticks`` table."""

    def __init__(self, spark: SparkSession, folder: str, history_df: DataFrame) -> None:
        super().__init__(spark, folder, history_df)
        self.ticks = _tick_table(spark, f"{folder}/clean_ticks", "spread double")

    def publish(self, clean_ticks_df: DataFrame, affected_hours_df: DataFrame) -> None:
        self.ticks.upsert(with_date_and_hour(clean_ticks_df), affected_hours_df)

    def read(self) -> DataFrame:
        return self.ticks.read().drop("date", "hour")


class BarConsumer(CleaningConsumer):
    """Maintains the one-minute ``bars`` table."""

    def __init__(self, spark: SparkSession, folder: str, history_df: DataFrame) -> None:
        super().__init__(spark, folder, history_df)
        self.bars = bar_table(spark, f"{folder}/bars", hourly=True)

    def publish(self, clean_ticks_df: DataFrame, affected_hours_df: DataFrame) -> None:
        self.bars.upsert(
            with_date_and_hour(resample(clean_ticks_df)), affected_hours_df
        )
        self.follow_bars(affected_hours_df)

    def follow_bars(self, affected_hours_df: DataFrame) -> None:
        """Refresh any downstream tables derived from the bars."""

    def read(self) -> DataFrame:
        return self.bars.read().drop("date", "hour")


class StrictConsumer(BarConsumer):
    """Maintains the bars and the ``strict`` table for a fixed set of pairs."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        history_df: DataFrame,
        pairs_df: DataFrame,
    ):
        super().__init__(spark, folder, history_df)
        self.strict = StrictTable(f"{folder}/strict", self.bars, pairs_df)

    def follow_bars(self, affected_hours_df: DataFrame) -> None:
        self.strict.refresh(affected_hours_df)

    def read(self) -> DataFrame:
        return self.strict.read()


class SessionConsumer(BarConsumer):
    """Maintains the bars and the ``session`` table for a fixed set of pairs."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        history_df: DataFrame,
        pairs_df: DataFrame,
    ):
        super().__init__(spark, folder, history_df)
        self.session = SessionTable(f"{folder}/session", self.bars, pairs_df)

    def follow_bars(self, affected_hours_df: DataFrame) -> None:
        self.session.refresh(affected_hours_df)

    def read(self) -> DataFrame:
        return self.session.read()


class AlertConsumer(SessionConsumer):
    """Maintains the session and ``alerts`` tables. Late ticks can add, update or retract alerts."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        history_df: DataFrame,
        pairs_df: DataFrame,
    ):
        super().__init__(spark, folder, history_df, pairs_df)
        self.alerts = AlertTable(f"{folder}/alerts", self.session)

    def follow_bars(self, affected_hours_df: DataFrame) -> None:
        self.alerts.refresh(self.session.refresh(affected_hours_df))

    def read(self) -> DataFrame:
        return self.alerts.read()
