"""Audit the raw rows rejected during cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteloom.functions import quotes
from quoteloom.functions.time import TIME, date_of_millis
from quoteloom.operators.cleaning import (
    DEFAULT_SPIKE_RULE,
    SpikeRule,
    keep_valid_quotes,
    spike_thresholds,
    standardize,
)
from quoteloom.operators.load import measure_load
from quoteloom.operators.lookup import join_lookup
from quoteloom.runtime import materialize

REJECTION_REASONS = ("missing", "invalid", "duplicate", "spike")


def find_rejected_rows(
    feed: DataFrame, rule: SpikeRule = DEFAULT_SPIKE_RULE
) -> DataFrame:
    """Return the feed rows that cleaning rejects, with the first matching reason in ``class``.

    Identical rows rejected for the same reason appear once, with their count in ``copies``.
    """
    invalid = (
        feed.where(~quotes.is_valid_quote().eqNullSafe(True))
        .withColumn(
            "class", F.when(quotes.has_finite_prices(), "invalid").otherwise("missing")
        )
        .groupBy(*feed.columns, "class")
        .agg(F.count("*").alias("copies"))
    )

    load = measure_load(standardize(feed))
    valid = keep_valid_quotes(feed).withColumn(TIME, F.timestamp_millis("time_msc"))
    # The no-op filter prevents the three aggregates from being pruned in the threshold branch,
    # so threshold calculation and row classification can reuse the same shuffle.
    timestamp_stats = (
        valid.groupBy(TIME, "symbol")
        .agg(
            F.count("*").alias("quotes"),
            F.max("seq").alias("winner"),
            F.max_by(quotes.spread(), "seq").alias("spread"),
        )
        .where("quotes > 0 AND winner IS NOT NULL")
    )
    thresholds = spike_thresholds(timestamp_stats, rule).select("symbol", "threshold")
    flagged_timestamps = (
        join_lookup(timestamp_stats, thresholds, ["symbol"], load.symbols)
        .withColumn("spikes", F.col("spread") >= F.col("threshold"))
        .where((F.col("quotes") > 1) | F.col("spikes"))
        .select(TIME, "symbol", "winner", "spikes")
    )

    is_latest = F.col("seq") == F.col("winner")
    counts_by_reason = F.create_map(
        F.lit("duplicate"),
        F.col("count") - is_latest.cast("long"),
        F.lit("spike"),
        (is_latest & F.col("spikes")).cast("long"),
    )
    # Pre-aggregate skewed feeds so the join does not send all duplicates to one task.
    unaggregated = valid.withColumn("count", F.lit(1))
    counted = valid.groupBy(*valid.columns).count() if load.crowded else unaggregated
    duplicates_and_spikes = (
        counted.join(materialize(flagged_timestamps), [TIME, "symbol"])
        .groupBy(*feed.columns, "winner", "spikes")
        .agg(F.sum("count").alias("count"))
        .select(*feed.columns, F.explode(counts_by_reason).alias("class", "copies"))
        .where(F.col("copies") > 0)
    )
    return invalid.unionByName(duplicates_and_spikes)


def reconcile_daily_counts(feed: DataFrame, rejected: DataFrame) -> DataFrame:
    """Count ``raw_rows``, rejected rows by reason and ``kept`` rows per symbol and day."""
    day = date_of_millis().alias("date")
    raw_rows = feed.select(
        "symbol", day, F.lit("raw_rows").alias("class"), F.lit(1).alias("copies")
    )
    retained_count = F.col("raw_rows") - sum(map(F.col, REJECTION_REASONS))
    return (
        raw_rows.union(rejected.select("symbol", day, "class", "copies"))
        .groupBy("symbol", "date")
        .agg(
            *(
                F.sum(
                    F.when(F.col("class") == name, F.col("copies")).otherwise(0)
                ).alias(name)
                for name in ("raw_rows", *REJECTION_REASONS)
            )
        )
        .withColumn("kept", retained_count)
    )
