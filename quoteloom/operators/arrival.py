"""The order in which ticks were quoted, against the order in which they arrived.

In a feed, ``symbol`` and ``seq`` name a tick, and rows that share them are copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from quoteloom.functions.quotes import is_valid_quote
from quoteloom.functions.statistics import is_non_constant
from quoteloom.functions.time import HOUR_MS, MINUTE_MS, TIME, epoch_hour, utc_date
from quoteloom.operators.load import LoadStats, measure_load
from quoteloom.operators.sequences import (
    assign_balanced_blocks,
    preceding_blocks_window,
    fit_block_bucketizer,
    block_window,
)
from quoteloom.runtime import materialize


def deduplicate_ticks(ticks: DataFrame) -> DataFrame:
    """Each tick once, however often it was sent."""
    return ticks.dropDuplicates(["seq", "symbol"])


def _is_duplicate(in_order: WindowSpec) -> Column:
    """Whether a row repeats the one before, in an order that keeps copies together."""
    return F.col("seq").eqNullSafe(F.lag("seq").over(in_order))


def _number_by_hours(ticks: DataFrame, load: LoadStats) -> DataFrame:
    # Prices never decide the order. Naming them gives both sides of the join the same columns,
    # so that they read one shuffle.
    in_hour = block_window(["symbol"], TIME, "seq", "bid", "ask")
    ranked = (
        load.by_symbol_hour(ticks.where(F.col("symbol").isNotNull()))
        .withColumn("block", epoch_hour())
        .withColumns(
            {"rank": F.dense_rank().over(in_hour), "resent": _is_duplicate(in_hour)}
        )
        .where(~F.col("resent"))
    )
    earlier = F.zeroifnull(F.sum("ticks").over(preceding_blocks_window(["symbol"])))
    shifts = (
        ranked.groupBy("block", "symbol")
        .agg(F.count("*").alias("ticks"))
        .select("block", "symbol", earlier.alias("shift"))
    )
    shifted = ranked.join(shifts.hint("shuffle_hash"), ["block", "symbol"], "left")
    return shifted.withColumn("position", F.col("rank") + F.col("shift"))


def _number_by_ranges(ticks: DataFrame) -> DataFrame:
    blocks = assign_balanced_blocks(deduplicate_ticks(ticks), ["symbol"], TIME, "seq")
    earlier = F.coalesce(
        F.sum("ticks").over(preceding_blocks_window(["symbol"])), F.lit(0)
    )
    shifts = (
        blocks.groupBy("symbol", "block")
        .agg(F.count("*").alias("ticks"), F.min("ordinal").alias("first_ordinal"))
        .select(
            "symbol", "block", (earlier + 1 - F.col("first_ordinal")).alias("shift")
        )
    )
    shifted = blocks.join(materialize(shifts), ["symbol", "block"])
    return shifted.withColumn("position", F.col("ordinal") + F.col("shift"))


def number_in_time_order(ticks: DataFrame) -> DataFrame:
    """Standard ticks with their ``position`` in the symbol's history, by time and then ``seq``.

    Hours are sorted one by one. If one is too full for that, blocks are cut by size instead.
    """
    load = measure_load(ticks)
    numbered = (
        _number_by_ranges(ticks) if load.crowded else _number_by_hours(ticks, load)
    )
    return numbered.select("symbol", "position", "seq", TIME, "bid", "ask")


def count_duplicates(ticks: DataFrame) -> DataFrame:
    """Per symbol: rows, surplus rows per millisecond and per tick, and disputed milliseconds."""
    prices = {side: F.when(is_valid_quote(), F.col(side)) for side in ("bid", "ask")}
    return (
        measure_load(ticks)
        .by_symbol_hour(ticks.withColumns(prices))
        .groupBy(TIME, epoch_hour(), "symbol")
        .agg(
            F.count("*").alias("rows"),
            F.count_distinct("seq").alias("ticks"),
            (is_non_constant("bid") | is_non_constant("ask")).alias("conflict"),
        )
        .groupBy("symbol")
        .agg(
            F.sum("rows").alias("tick_rows"),
            F.sum(F.col("rows") - 1).alias("duplicates"),
            F.sum(F.col("rows") - F.col("ticks")).alias("resent_rows"),
            F.count_if("conflict").alias("conflicts"),
        )
    )


def with_lateness(ticks: DataFrame) -> DataFrame:
    """Each standard tick once, with ``late_ms``: how far the symbol's clock had run past it.

    Ticks are shuffled once, into blocks of arrival numbers, and each block learns how far the
    earlier ones got. Only in a crowded feed are copies collapsed by a shuffle of their own.
    """
    load = measure_load(ticks)
    blocks = fit_block_bucketizer(ticks, "seq", load.rows).transform(
        ticks.select("symbol", "seq", TIME)
    )
    millis = F.unix_millis(TIME)
    in_order = block_window(["symbol"], "seq")
    reached = (
        blocks.groupBy("block", "symbol")
        .agg(F.max(millis).alias("reached"))
        .withColumn(
            "reached", F.max("reached").over(preceding_blocks_window(["symbol"]))
        )
    )
    clock = F.greatest("reached", F.max(millis).over(in_order))
    return (
        (deduplicate_ticks(blocks) if load.crowded else blocks)
        .join(reached.hint("shuffle_hash"), ["block", "symbol"])
        .withColumns({"late_ms": clock - millis, "resent": _is_duplicate(in_order)})
        .where(~F.col("resent"))
        .select("symbol", "seq", TIME, "late_ms")
    )


def daily_lateness(ticks: DataFrame) -> DataFrame:
    """Per symbol and quote date, how many ticks came late and by how much."""
    late_ms = F.col("late_ms")
    return (
        with_lateness(ticks)
        .groupBy("symbol", utc_date().alias("date"))
        .agg(
            F.count("*").alias("tick_count"),
            F.count_if(late_ms > 0).alias("late"),
            F.count_if(late_ms > MINUTE_MS).alias("over_minute"),
            F.count_if(late_ms > HOUR_MS).alias("over_hour"),
            F.max(late_ms).alias("max_late_ms"),
        )
    )
