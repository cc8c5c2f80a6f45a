"""Shared layout for incrementally updated tables: partitioned by UTC date and optionally hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.functions.time import TIME, hour_of_day, utc_date
from quoteloom.sources.partitioned import PartitionedTable


def daily_table(
    spark: SparkSession, path: str, schema: str, never_null: str = TIME
) -> PartitionedTable:
    return PartitionedTable(spark, path, f"{schema}, date date", ("date",), never_null)


def time_partitioned_table(
    spark: SparkSession, path: str, schema: str, hourly: bool
) -> PartitionedTable:
    """Define a table for ``with_date_and_hour`` output. Use ``hourly`` for intraday updates."""
    partition_by = ("date", "hour") if hourly else ("date",)
    return PartitionedTable(
        spark, path, f"{schema}, hour int, date date", partition_by, TIME
    )


def with_date_and_hour(df: DataFrame) -> DataFrame:
    """Add ``date`` and ``hour`` for change tracking. New ticks affect only their hour's bars."""
    return df.withColumns({"date": utc_date(), "hour": hour_of_day()})


def double_columns_ddl(names: list[str] | tuple[str, ...]) -> str:
    return ", ".join(f"{name} double" for name in names)


class DayIndex:
    """Row counts per key and date for a date-partitioned table.

    Used to find which other days a change affects without scanning the table's history.
    """

    def __init__(self, table: PartitionedTable, key: str, key_type: str) -> None:
        self.table = table
        self.key = key
        schema = f"{key} {key_type}, date date, day_rows long, year int"
        self._counts = PartitionedTable(
            table.spark, f"{table.path}/_index/days", schema, ("year",), "day_rows"
        )

    def read(self) -> DataFrame:
        return self._counts.read().drop("year")

    def refresh(self, changed_days: DataFrame) -> None:
        """Recompute row counts for the keys and dates in ``changed_days``."""
        day_keys = [self.key, "date"]
        counts = (
            self.table.read(periods_of=changed_days.select("date"))
            .groupBy(*day_keys)
            .agg(F.count("*").alias("day_rows"))
            .join(changed_days, day_keys, "left_semi")
        )
        year = F.year("date").alias("year")
        self._counts.upsert(
            counts.select("*", year), changed_days.select(*day_keys, year)
        )
