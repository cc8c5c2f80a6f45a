"""Measure tick volume and skew to choose a partitioning strategy."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.functions.time import epoch_hour
from quoteloom.runtime import task_count

# Skew can be ignored for tasks with fewer rows than this.
HARMLESS_ROWS = 100_000
# A task sorts or aggregates this many rows in a few hundred MB.
TASK_ROWS = 400_000


@dataclass(frozen=True)
class LoadStats:
    """A feed's row count (``rows``) and approximate distinct symbol count (``symbols``).

    ``crowded`` indicates skew: at least one symbol-hour has too many rows for a single task.
    """

    rows: int
    symbols: int
    crowded: bool

    def by_symbol_hour(self, ticks: DataFrame) -> DataFrame:
        """Repartition by symbol and hour so downstream operations within an hour need no shuffle.

        A skewed feed is returned unchanged, and those operations shuffle on their own finer keys.
        """
        return (
            ticks
            if self.crowded
            else repartition_by_size(ticks, self.rows, epoch_hour(), "symbol")
        )


def repartition_by_size(rows: DataFrame, count: int, *keys: Column | str) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with the estimated row ``count``.

    Adaptive query execution only coalesces the configured shuffle partitions, based on compressed
    size. Defer to it as long as the available cores can process all rows in one wave of tasks.
    """
    spark = rows.sparkSession
    target_partitions = math.ceil(count / TASK_ROWS)
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if target_partitions <= min(
        shuffle_partitions, spark.sparkContext.defaultParallelism
    ):
        return rows.repartition(*keys)
    return rows.repartition(target_partitions, *keys)


def size_aware_join(rows: DataFrame, lookup: DataFrame, *keys: str) -> DataFrame:
    """Join a materialized ``lookup`` on ``keys``, which must not be heavily skewed in ``rows``.

    Broadcast the lookup if it fits in one task. Otherwise, size both sides' partitions by row
    count and use a sort-merge join.
    """
    if (count := lookup.count()) <= TASK_ROWS:
        return rows.join(F.broadcast(lookup), list(keys))
    count += rows.count()
    return repartition_by_size(rows, count, *keys).join(
        repartition_by_size(lookup, count, *keys).hint("merge"), list(keys)
    )


def count_joined_rows(
    rows: DataFrame,
    other: DataFrame,
    symbol: str = "symbol",
    sizes: DataFrame | None = None,
) -> int:
    """Return the row count of ``rows`` joined to ``other``, whose join key is named by ``symbol``.

    If ``sizes`` provides a ``count`` per symbol, ``rows`` is not scanned.
    """
    other_counts = other.groupBy(F.col(symbol).alias("symbol")).agg(
        F.count("*").alias("uses")
    )
    counts = (rows.groupBy("symbol").count() if sizes is None else sizes).join(
        other_counts, "symbol"
    )
    return counts.agg(F.sum(F.col("count") * F.col("uses"))).first()[0] or 0


def max_rows_per_task(spark: SparkSession, rows: int) -> float:
    """Return the per-task row limit: an even split of ``rows``, but at least ``HARMLESS_ROWS``."""
    return max(HARMLESS_ROWS, rows / task_count(spark))


def measure_load(ticks: DataFrame) -> LoadStats:
    """Compute load statistics in one scan of symbol and time, shuffling only symbol-hour counts."""
    symbol_count, rows, max_hourly_rows = (
        ticks.groupBy(F.xxhash64("symbol").alias("symbol"), epoch_hour())
        .count()
        .selectExpr("approx_count_distinct(symbol, 0.15)", "sum(count)", "max(count)")
        .first()
    )
    if not rows:
        return LoadStats(rows=0, symbols=0, crowded=False)
    return LoadStats(
        rows,
        symbol_count,
        crowded=max_hourly_rows > max_rows_per_task(ticks.sparkSession, rows),
    )
