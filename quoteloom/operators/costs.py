"""Trading cost metrics: spread distributions by hour and by asset class."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteloom.functions.quotes import spread_bp
from quoteloom.functions.time import MINUTE_MS, TIME, epoch_hour, hour_of_day, utc_date
from quoteloom.operators.lookup import join_lookup
from quoteloom.operators.quantiles import exact_quantiles
from quoteloom.operators.sequences import block_window
from quoteloom.runtime import materialize

REPORTED_QUANTILES = {"p50_bp": 0.5, "p90_bp": 0.9, "p99_bp": 0.99}
# A KLL sketch of this size has a normalized rank error of about 0.05 percent.
SKETCH_SIZE = 2048


def _durations_by_spread(clean_ticks: DataFrame, max_duration_ms: int) -> DataFrame:
    """Pre-aggregate tick counts, relative spreads and durations by symbol, hour of day and spread.

    Durations are computed within each hour to reuse the partitioning from cleaning. Each hour's
    first and last ticks remain separate rows, used to compute durations across hour boundaries.
    """

    def cap_duration(duration_ms: Column) -> Column:
        return F.least(duration_ms, F.lit(max_duration_ms))

    event_ms = F.unix_millis(TIME)
    hour_window = block_window(["symbol"], TIME)
    is_first = F.col("previous").isNull()
    is_last = F.col("next").isNull()
    partial_sums = materialize(
        clean_ticks.withColumn("block", epoch_hour())
        .withColumns(
            {
                "previous": F.lag(TIME).over(hour_window),
                "next": F.lead(TIME).over(hour_window),
            }
        )
        .groupBy(
            "symbol",
            hour_of_day().alias("hour_utc"),
            F.col("spread").alias("value"),
            F.when(is_first | is_last, event_ms).alias("edge_ms"),
        )
        .agg(
            F.count("*").alias("weight"),
            F.sum(spread_bp()).alias("summed_bp"),
            F.sum(
                F.when(~is_last, cap_duration(F.unix_millis("next") - event_ms))
            ).alias("wait_ms"),
        ),
        "spreads",
    )
    boundary_ms = F.col("edge_ms")
    gap_ms = (
        F.lead(boundary_ms).over(Window.partitionBy("symbol").orderBy(boundary_ms))
        - boundary_ms
    )
    boundary_rows = partial_sums.where(boundary_ms.isNotNull()).withColumn(
        "wait_ms", F.coalesce("wait_ms", cap_duration(gap_ms))
    )
    return partial_sums.where(boundary_ms.isNull()).union(boundary_rows).drop("edge_ms")


def hourly_profile(
    clean_ticks: DataFrame, max_duration_ms: int = MINUTE_MS
) -> DataFrame:
    """Compute the median, mean relative and time-weighted spread per symbol and hour of day.

    Each spread is weighted by the time until the next tick, capped at ``max_duration_ms``.
    """
    keys = ["symbol", "hour_utc"]
    spreads = _durations_by_spread(clean_ticks, max_duration_ms)
    means = spreads.groupBy(*keys).agg(
        F.sum("weight").alias("tick_count"),
        (F.sum("summed_bp") / F.sum("weight")).alias("mean_spread_bp"),
        (F.sum(F.col("value") * F.col("wait_ms")) / F.sum("wait_ms")).alias(
            "weighted_spread"
        ),
    )
    counts = spreads.groupBy(*keys, "value").agg(F.sum("weight").alias("weight"))
    return means.join(
        exact_quantiles(counts, keys, {"median_spread": 0.5}), keys
    ).select(*keys, "tick_count", "median_spread", "mean_spread_bp", "weighted_spread")


def quantiles_by_asset_class(
    valid_ticks: DataFrame, instruments: DataFrame
) -> DataFrame:
    """Estimate relative spread quantiles per asset class by day, by month and overall (``all``).

    Each tick is added only to its daily KLL sketch. Longer periods merge the daily sketches.
    """
    day = F.col("date").cast("string")
    asset_class = F.coalesce("asset_class", F.lit("unknown")).alias("asset_class")
    return (
        join_lookup(
            valid_ticks, instruments.select("symbol", "asset_class"), how="left"
        )
        .groupBy(utc_date().alias("date"), asset_class)
        .agg(F.kll_sketch_agg_double(spread_bp(), SKETCH_SIZE).alias("sketch"))
        .withColumn(
            "period",
            F.explode(F.array(day, F.substring_index(day, "-", 2), F.lit("all"))),
        )
        .groupBy("asset_class", "period")
        .agg(F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))
        .select(
            "asset_class",
            "period",
            F.kll_sketch_get_n_double("sketch").alias("tick_count"),
            *(
                F.kll_sketch_get_quantile_double("sketch", F.lit(quantile)).alias(name)
                for name, quantile in REPORTED_QUANTILES.items()
            ),
        )
    )
