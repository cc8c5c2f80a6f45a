"""The published table of gaps in the tick feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quoteloom.datasets.daily import DayIndex, daily_table
from quoteloom.functions.time import MINUTE_MS, date_of_millis
from quoteloom.runtime import materialize

_SYMBOL_DAY_KEYS = ["symbol", "date"]


class GapTable:
    """Gaps longer than ``longest_pause_ms`` between a symbol's ticks, partitioned by end date.

    Such a gap cannot fit inside a time bucket of that length, so the state only stores the first
    and last timestamp of each bucket.
    """

    def __init__(
        self, spark: SparkSession, path: str, longest_pause_ms: int = 5 * MINUTE_MS
    ) -> None:
        self.longest_pause_ms = longest_pause_ms
        schema = "symbol string, gap_start timestamp, gap_end timestamp, gap_ms long"
        self.table = daily_table(spark, path, schema, never_null="gap_ms")
        self.alive = daily_table(
            spark,
            f"{path}/_state/alive",
            "symbol string, first_ms long, last_ms long",
            "first_ms",
        )
        self._alive_days = DayIndex(self.alive, "symbol", "string")

    def read(self) -> DataFrame:
        return self.table.read().drop("date")

    def _by_bucket(self, spans: DataFrame) -> DataFrame:
        bucket = F.floor(F.col("first_ms") / self.longest_pause_ms).alias("bucket")
        return spans.groupBy(bucket, *_SYMBOL_DAY_KEYS).agg(
            F.min("first_ms").alias("first_ms"), F.max("last_ms").alias("last_ms")
        )

    def add(self, feed: DataFrame) -> None:
        """Update the gap table from feed rows. Reprocessing a row is idempotent."""
        tick_spans = feed.select(
            "symbol", date_of_millis(), "time_msc", "time_msc"
        ).toDF(*_SYMBOL_DAY_KEYS, "first_ms", "last_ms")
        new_buckets = materialize(self._by_bucket(tick_spans), "alive")
        self.alive.append(new_buckets)
        changed_days = new_buckets.select(*_SYMBOL_DAY_KEYS).distinct()
        self._alive_days.refresh(changed_days)

        # A day's first gap starts on the previous day with quotes, which may be arbitrarily old.
        date_window = Window.partitionBy("symbol").orderBy("date")
        stale_days = materialize(
            self._alive_days.read()
            .join(
                changed_days.withColumn("touched", F.lit(True)),
                _SYMBOL_DAY_KEYS,
                "left",
            )
            .select(
                *_SYMBOL_DAY_KEYS,
                F.lag("date").over(date_window).alias("day_before"),
                (F.col("touched") | F.lag("touched").over(date_window)).alias("stale"),
            )
            .where("stale"),
            "stale-days",
        )
        self.table.upsert(
            self._gaps_ending_on(stale_days), stale_days.select(*_SYMBOL_DAY_KEYS)
        )

    def _gaps_ending_on(self, days: DataFrame) -> DataFrame:
        input_days = days.select(
            "symbol",
            F.col("date").alias("ends_on"),
            F.explode(F.array_compact(F.array("day_before", "date"))).alias("date"),
        )
        time_window = Window.partitionBy("symbol", "ends_on").orderBy("first_ms")
        gap_ms = F.col("first_ms") - F.col("silent_since")
        return (
            self._by_bucket(self.alive.read(periods_of=input_days))
            .join(input_days, _SYMBOL_DAY_KEYS)
            .withColumn("silent_since", F.lag("last_ms").over(time_window))
            .where(
                (F.col("date") == F.col("ends_on")) & (gap_ms > self.longest_pause_ms)
            )
            .select(
                *_SYMBOL_DAY_KEYS,
                F.timestamp_millis("silent_since").alias("gap_start"),
                F.timestamp_millis("first_ms").alias("gap_end"),
                gap_ms.alias("gap_ms"),
            )
        )
