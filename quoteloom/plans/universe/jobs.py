"""Jobs that analyze the full symbol universe, including unlisted symbols."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.functions.time import Frequency, bucket_number, frequency_ms
from quoteloom.models import correlations, day_shapes, factors, screen, unit_root
from quoteloom.operators.components import connected_components
from quoteloom.operators.signals import bucket_returns
from quoteloom.plans.inputs import load_clean_ticks, build_feed_bars


def return_correlations(
    spark: SparkSession, data_dir: str, *, frequency: Frequency = "5min"
) -> DataFrame:
    """Compute pairwise return correlations to find candidates for the watch list."""
    bars = build_feed_bars(spark, data_dir, frequency, ["close"])
    return correlations.return_correlations(
        bucket_returns(bars, frequency_ms(frequency))
    )


def correlation_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    frequency: Frequency = "5min",
    linked_at: float = 0.6,
) -> DataFrame:
    """Cluster symbols into the connected components of the return correlation graph."""
    bars = build_feed_bars(spark, data_dir, frequency, ["close"])
    returns = bucket_returns(bars, frequency_ms(frequency))
    edges = correlations.return_correlations(returns, at_least=linked_at)
    edges = edges.select("symbol_x", "symbol_y")
    return connected_components(bars.select("symbol").distinct(), edges)


def return_factors(
    spark: SparkSession, data_dir: str, *, frequency: Frequency = "5min", count: int = 3
) -> DataFrame:
    """Compute the top PCA factors of all symbols' returns, with each symbol's loading."""
    bars = build_feed_bars(spark, data_dir, frequency, ["close"])
    return factors.compute_pca_factors(
        bucket_returns(bars, frequency_ms(frequency)), count
    )


def unit_root_test(
    spark: SparkSession, data_dir: str, *, frequency: Frequency = "1min"
) -> DataFrame:
    """Run Dickey-Fuller tests to check that each symbol is I(1), as cointegration requires."""
    bars = build_feed_bars(spark, data_dir, frequency, ["close"])
    return unit_root.dickey_fuller(bars, frequency_ms(frequency))


def cointegration_screen(
    spark: SparkSession,
    data_dir: str,
    *,
    frequency: Frequency = "30min",
    partners: int = 3,
) -> DataFrame:
    """Find each symbol's most strongly cointegrated partners across the universe."""
    bucket = bucket_number(frequency_ms(frequency)).alias("bucket")
    bars = build_feed_bars(spark, data_dir, frequency, ["close"])
    log_prices = bars.select("symbol", bucket, F.ln("close").alias("value"))
    return screen.find_best_partners(log_prices, partners)


def feed_day_clusters(
    spark: SparkSession, data_dir: str, *, clusters: int = 6
) -> DataFrame:
    """Cluster symbol-days by hourly activity, with centroid distances for outlier detection."""
    profiles = day_shapes.hourly_profiles(load_clean_ticks(spark, data_dir))
    return day_shapes.cluster_profiles(profiles, clusters)
