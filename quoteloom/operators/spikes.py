"""Spike filter variants: parameter sweep, trailing (no look-ahead), approximate and iterative."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteloom.functions.time import utc_date
from quoteloom.operators.cleaning import (
    CLEAN_COLUMNS,
    DEFAULT_SPIKE_RULE,
    SpikeRule,
    keep_valid_quotes,
    unique_ticks,
)
from quoteloom.operators.load import measure_load
from quoteloom.operators.lookup import join_lookup
from quoteloom.operators.quantiles import (
    adjoins_quantile,
    exact_quantiles,
    histogram,
    interpolated_quantile,
    rank_values,
)
from quoteloom.runtime import materialize


def _count_kept(
    spreads: DataFrame, thresholds: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col`` to each threshold: the total weight of the symbol's spreads below it."""
    retained_weight = F.when(
        F.col("value") < F.col("threshold"), F.col("weight")
    ).otherwise(0)
    thresholds = materialize(thresholds, "thresholds")
    return (
        join_lookup(
            spreads.select("symbol", "value", "weight"), thresholds, salt_by="value"
        )
        .groupBy(*thresholds.columns)
        .agg(F.sum(retained_weight).alias(output_col))
    )


def sweep_thresholds(
    deduped_ticks: DataFrame, permilles: Sequence[int], multiplier_pcts: Sequence[int]
) -> DataFrame:
    """Count kept and dropped ticks for every parameter combination, reusing one histogram."""
    spreads = materialize(histogram(deduped_ticks, ["symbol"], "spread"), "spreads")
    quantiles = {str(permille): permille / 1000 for permille in permilles}
    thresholds = (
        exact_quantiles(spreads, ["symbol"], quantiles)
        .unpivot(["symbol", "total"], list(quantiles), "permille", "quantile_spread")
        .withColumn("multiplier_pct", F.explode(F.lit(list(multiplier_pcts))))
        .withColumn(
            "threshold", F.col("multiplier_pct") / 100 * F.col("quantile_spread")
        )
    )
    return _count_kept(spreads, thresholds, "kept").select(
        "symbol",
        F.col("permille").cast("int"),
        "multiplier_pct",
        "threshold",
        "kept",
        (F.col("total") - F.col("kept")).alias("dropped"),
    )


def clean_by_trailing_days(
    ticks: DataFrame, look_back_days: int = 5, rule: SpikeRule = DEFAULT_SPIKE_RULE
) -> DataFrame:
    """Clean ticks using a ``threshold`` computed from the symbol's preceding quoted days.

    Each day's histogram, rather than its ticks, is replicated to the days that depend on it.
    A symbol's first day has no threshold, so no spikes are removed from it.
    """
    following_window = (
        Window.partitionBy("symbol").orderBy("date").rowsBetween(1, look_back_days)
    )
    quoted_days = materialize(
        keep_valid_quotes(ticks)
        .select("symbol", utc_date().alias("date"))
        .distinct()
        .withColumn("judges", F.collect_list("date").over(following_window)),
        "quoted-days",
    )
    keys = ["symbol", "date"]
    deduped_ticks = unique_ticks(ticks, measure_load(ticks)).withColumn(
        "date", utc_date()
    )
    trailing_histogram = (
        histogram(deduped_ticks, keys, "spread")
        .join(quoted_days, keys)
        .select("symbol", F.explode("judges").alias("date"), "value", "weight")
        .groupBy(*keys, "value")
        .agg(F.sum("weight").alias("weight"))
    )
    thresholds = exact_quantiles(
        trailing_histogram, keys, {"spread": rule.quantile}
    ).select(*keys, (F.col("spread") * rule.multiplier).alias("threshold"))
    return (
        join_lookup(deduped_ticks, thresholds, keys, quoted_days.count(), "left")
        .where(F.col("threshold").isNull() | (F.col("spread") < F.col("threshold")))
        .select(*CLEAN_COLUMNS, "threshold")
    )


def approximate_thresholds(
    deduped_ticks: DataFrame,
    rule: SpikeRule = DEFAULT_SPIKE_RULE,
    relative_error: float = 1e-4,
) -> DataFrame:
    """Return ``unique_ticks`` and a ``threshold`` per symbol using a fixed-size quantile sketch."""
    approx_quantile = F.percentile_approx(
        "spread", rule.quantile, round(1 / relative_error)
    )
    return deduped_ticks.groupBy("symbol").agg(
        F.count("*").alias("unique_ticks"),
        (approx_quantile * rule.multiplier).alias("threshold"),
    )


def filter_spikes_until_stable(
    deduped_ticks: DataFrame, rule: SpikeRule = DEFAULT_SPIKE_RULE
) -> DataFrame:
    """Apply the spike filter repeatedly until it converges and return a summary per symbol.

    Each pass removes only the widest spreads, so the remaining ranks are unchanged. The histogram
    is ranked once, and only the remaining tick count changes between passes.
    """
    spreads = materialize(
        rank_values(histogram(deduped_ticks, ["symbol"], "spread"), ["symbol"])
    )
    state_df = spreads.where(F.col("below") == 0).select(
        "symbol",
        F.col("total").alias("unique_ticks"),
        F.col("total").alias("kept_ticks"),
        F.lit(0).alias("passes"),
        F.lit(None).cast("double").alias("threshold"),
        F.lit(True).alias("shrinking"),
    )
    while True:
        active_df = state_df.where("shrinking").select(
            "symbol", "unique_ticks", "passes", F.col("kept_ticks").alias("total")
        )
        thresholds = (
            join_lookup(spreads.drop("total"), active_df, salt_by="value")
            .where(adjoins_quantile(rule.quantile))
            .groupBy(*active_df.columns)
            .agg(
                (interpolated_quantile(rule.quantile) * rule.multiplier).alias(
                    "threshold"
                )
            )
        )
        has_dropped_ticks = F.col("kept_ticks") < F.col("total")
        updated_df = _count_kept(spreads, thresholds, "kept_ticks").withColumns(
            {
                "passes": F.col("passes") + has_dropped_ticks.cast("int"),
                "shrinking": has_dropped_ticks & (F.col("kept_ticks") > 0),
            }
        )
        converged_df = state_df.where(~F.col("shrinking"))
        state_df = materialize(
            converged_df.unionByName(updated_df.drop("total")), "pass"
        )
        if state_df.where("shrinking").isEmpty():
            return state_df.drop("shrinking")
