"""Tick-level return correlation between a pair's legs, without resampling or gap filling.

The legs are quoted asynchronously, so bar returns understate their correlation, and the bias grows
as bars get shorter. Hayashi and Yoshida ("On covariance estimation of non-synchronously observed
diffusion processes", 2005) instead sum the products of all returns whose intervals overlap.

This implementation avoids an interval join. Each product is counted when the later interval ends,
and the other leg's returns that ended within an interval are the difference of two running sums.
The running sums reset every hour, and one summary row per hour handles overlaps across hours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteloom.functions.quotes import mid_price
from quoteloom.functions.time import TIME, epoch_hour, utc_date
from quoteloom.operators.lookup import join_lookup
from quoteloom.operators.pairs import pair_legs
from quoteloom.operators.sequences import preceding_blocks_window, block_window
from quoteloom.operators.sync import SIDES

_LEG_ORDERINGS = ("ab", "ba")


def _log_returns(clean_ticks: DataFrame) -> DataFrame:
    """Compute tick-to-tick log returns as ``change``, with zero for each day's first tick."""
    block = epoch_hour().alias("block")
    mid = mid_price().alias("mid")
    mids = clean_ticks.select("symbol", TIME, block, mid)
    previous_block_mid = F.lag("last_mid").over(
        Window.partitionBy("symbol", "date").orderBy("block")
    )
    hourly = (
        mids.groupBy("block", "symbol")
        .agg(
            F.max_by("mid", TIME).alias("last_mid"), utc_date(F.max(TIME)).alias("date")
        )
        .select("block", "symbol", previous_block_mid.alias("carried"))
    )
    previous_mid = F.coalesce(
        F.lag("mid").over(block_window(["symbol"], TIME)), "carried", "mid"
    )
    return mids.join(hourly.hint("shuffle_hash"), ["block", "symbol"], "left").select(
        "symbol", "block", TIME, F.ln(F.col("mid") / previous_mid).alias("change")
    )


def _align_pair_returns(clean_ticks: DataFrame, pairs: DataFrame) -> DataFrame:
    """Align log returns ``a`` and ``b`` by pair and millisecond, with null if a leg has no tick."""
    over_clause = f"OVER (PARTITION BY block, pair_id ORDER BY {TIME}, leg)"
    simultaneous_return = (
        f"if(lag({TIME}) {over_clause} = {TIME}, lag(change) {over_clause}, NULL)"
    )
    return (
        join_lookup(_log_returns(clean_ticks), pair_legs(pairs))
        .selectExpr(
            "block",
            "pair_id",
            TIME,
            f"if(leg = {SIDES['a']}, change, {simultaneous_return}) AS a",
            f"if(leg = {SIDES['b']}, change, NULL) AS b",
            f"lead({TIME}) {over_clause} <=> {TIME} AS handed_on",
        )
        .where(~F.col("handed_on"))
    )


def _hourly_sums(returns: DataFrame) -> DataFrame:
    """Aggregate return products and per-leg statistics by pair and hour.

    ``products`` covers overlapping returns that both end within the hour. ``<leg>_seen`` is the
    other leg's cumulative return within the hour, as of this leg's last tick.
    """
    window = block_window(["pair_id"], TIME)
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, 0)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    a, b = F.zeroifnull("a"), F.zeroifnull("b")

    def sum_since_last_tick(side: str, running_sum: str) -> Column:
        sum_at_tick = F.when(F.col(side).isNotNull(), F.col(running_sum))
        return F.col(running_sum) - F.zeroifnull(
            F.last(sum_at_tick, ignorenulls=True).over(preceding_window)
        )

    # Returns ending in the same millisecond appear only in the first term to avoid double counting.
    products = a * sum_since_last_tick("a", "b_sum") + b * (
        sum_since_last_tick("b", "a_sum") - a
    )
    agg_exprs = (
        expr
        for leg, other_leg in _LEG_ORDERINGS
        for expr in (
            f"count({leg}) AS {leg}_ticks",
            f"sum({leg} * {leg}) AS {leg}_squares",
            f"zeroifnull(sum({leg})) AS {leg}_total",
            f"min_by({leg}, if({leg} IS NULL, NULL, {TIME})) AS {leg}_first",
            f"max_by({other_leg}_sum, if({leg} IS NULL, NULL, {TIME})) AS {leg}_seen",
        )
    )
    return (
        returns.withColumns(
            {
                "a_sum": F.sum(a).over(cumulative_window),
                "b_sum": F.sum(b).over(cumulative_window),
            }
        )
        .withColumn("products", products)
        .groupBy("block", "pair_id", utc_date().alias("date"))
        .agg(F.sum("products").alias("products"), *map(F.expr, agg_exprs))
    )


def daily_tick_correlations(clean_ticks: DataFrame, pairs: DataFrame) -> DataFrame:
    """Estimate the Hayashi-Yoshida correlation per pair and UTC day where both legs have returns.

    The estimate is null if either leg's price is constant, and can exceed one with few ticks.
    """
    hourly = _hourly_sums(_align_pair_returns(clean_ticks, pairs))
    preceding_window = preceding_blocks_window(["pair_id", "date"])
    for leg, other_leg in _LEG_ORDERINGS:
        # A leg's first return of the hour also overlaps the other leg's returns in earlier hours.
        hourly = hourly.withColumn(
            "moved", F.zeroifnull(F.sum(f"{other_leg}_total").over(preceding_window))
        )
        sum_at_last_tick = F.last(
            F.col("moved") + F.col(f"{leg}_seen"), ignorenulls=True
        ).over(preceding_window)
        boundary_product = F.zeroifnull(
            F.col(f"{leg}_first") * (F.col("moved") - sum_at_last_tick)
        )
        hourly = hourly.withColumn("products", F.col("products") + boundary_product)
    denominator = F.sqrt(F.sum("a_squares") * F.sum("b_squares"))
    return (
        hourly.groupBy("pair_id", "date")
        .agg(
            *((F.sum(f"{side}_ticks") - 1).alias(f"{side}_returns") for side in SIDES),
            F.try_divide(F.sum("products"), denominator).alias("correlation"),
        )
        .where(F.least("a_returns", "b_returns") > 0)
    )
