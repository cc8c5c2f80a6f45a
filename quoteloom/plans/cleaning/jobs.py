"""Jobs that clean the feed or audit the cleaning steps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.operators import audit, cleaning, spikes
from quoteloom.operators.load import measure_load
from quoteloom.plans.inputs import load_clean_ticks, read_feed_ticks, resolve_output_dir
from quoteloom.runtime import materialize
from quoteloom.sources.sinks import write_parquet
from quoteloom.sources.tables import read_table


def standardize_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the feed to the standard schema: UTC time, bid, ask, symbol and arrival sequence."""
    return read_feed_ticks(spark, data_dir)


def filter_valid_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep ticks with a tradable quote: both prices present, positive and uncrossed."""
    return cleaning.keep_valid_quotes(read_feed_ticks(spark, data_dir))


def dedup_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the last valid quote to arrive per symbol and millisecond, without removing spikes."""
    ticks = read_feed_ticks(spark, data_dir)
    return cleaning.unique_ticks(ticks, measure_load(ticks))


def spread_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's spike threshold: five times the 99th percentile of its spreads."""
    thresholds = cleaning.spike_thresholds(dedup_ticks(spark, data_dir))
    return thresholds.withColumnRenamed("quantile_spread", "p99_spread")


def clean_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove missing, invalid and duplicate quotes and spread spikes from the feed."""
    return load_clean_ticks(spark, data_dir)


def cleaning_audit(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the rows that cleaning rejects, and count them by rule, symbol and day."""
    feed = read_table(spark, data_dir, "ticks")
    quarantine_dir = f"{resolve_output_dir(spark, output_dir)}/quarantined_ticks"
    rejected = write_parquet(
        audit.find_rejected_rows(feed), quarantine_dir, partition_by=["class"]
    )
    return audit.reconcile_daily_counts(feed, rejected)


def spike_threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    permilles: Sequence[int] = (950, 990, 999),
    multiplier_pcts: Sequence[int] = (250, 500, 1000),
) -> DataFrame:
    """Count the ticks each percentile and multiplier would remove, to tune the spike filter."""
    return spikes.sweep_thresholds(
        dedup_ticks(spark, data_dir), permilles, multiplier_pcts
    )


def clean_ticks_trailing(
    spark: SparkSession, data_dir: str, *, days: int = 5
) -> DataFrame:
    """Clean ticks using thresholds from prior quoted days only, to avoid look-ahead bias."""
    return spikes.clean_by_trailing_days(read_feed_ticks(spark, data_dir), days)


def clean_ticks_approx(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write ticks cleaned with approximate thresholds, and return per-symbol counts."""
    deduped_ticks = dedup_ticks(spark, data_dir)
    # Quantile sketches depend on input order, so materialize the thresholds before using them.
    thresholds = materialize(spikes.approximate_thresholds(deduped_ticks), "thresholds")
    cleaned_ticks = write_parquet(
        cleaning.drop_spikes(deduped_ticks, thresholds, thresholds.count()),
        f"{resolve_output_dir(spark, output_dir)}/approximately_clean_ticks",
    )
    counts = cleaned_ticks.groupBy("symbol").agg(F.count("*").alias("kept_ticks"))
    return thresholds.join(counts, "symbol", "left").fillna(0, ["kept_ticks"])


def spike_filter_fixpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat the spike filter until it converges, since spikes inflate the threshold."""
    return spikes.filter_spikes_until_stable(dedup_ticks(spark, data_dir))
