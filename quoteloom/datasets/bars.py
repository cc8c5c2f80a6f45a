"""The published table of one-minute bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quoteloom.datasets.daily import (
    double_columns_ddl,
    time_partitioned_table,
    with_date_and_hour,
)
from quoteloom.functions.time import TIME
from quoteloom.operators.bars import BAR_FIELDS
from quoteloom.operators.changes import classify_changes, is_insert_or_update
from quoteloom.runtime import materialize
from quoteloom.sources.partitioned import PartitionedTable

SYMBOL_HOUR_KEYS = ["symbol", "date", "hour"]


def bar_table(spark: SparkSession, path: str, hourly: bool = False) -> PartitionedTable:
    schema = f"symbol string, {TIME} timestamp, {double_columns_ddl(BAR_FIELDS)}, tick_count long"
    return time_partitioned_table(spark, path, schema, hourly)


def merge_bars(table: PartitionedTable, bars: DataFrame) -> DataFrame:
    """Upsert ``bars``, rewriting only the date partitions with inserted or updated bars.

    Returns the merged table, read back from storage, with each bar's merge ``action``.
    """
    table.recover()
    merge_keys = [TIME, "symbol"]
    incoming = with_date_and_hour(materialize(bars, "bars"))
    diff = materialize(
        classify_changes(
            table.read(periods_of=incoming), incoming, merge_keys, BAR_FIELDS
        )
    )
    changed_days = materialize(
        diff.where(is_insert_or_update()).select("date").distinct()
    )
    if not changed_days.isEmpty():
        table.rewrite(
            changed_days, diff.drop("action").join(changed_days, "date", "left_semi")
        )
    actions = diff.select(*merge_keys, "action")
    return table.read().join(actions, merge_keys, "left").fillna("retained", ["action"])
