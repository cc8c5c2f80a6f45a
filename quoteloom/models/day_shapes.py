"""K-means clustering of intraday tick activity profiles."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteloom.functions.time import hour_of_day, utc_date
from quoteloom.runtime import materialize

MAX_ATTEMPTS = 10


def hourly_profiles(clean_ticks: DataFrame, min_ticks: int = 20) -> DataFrame:
    """Return a ``profile`` of 24 hourly tick fractions for each symbol-day with enough ticks."""
    hourly_counts = (f"count_if(hour = {hour})" for hour in range(24))
    return (
        clean_ticks.select(
            "symbol", utc_date().alias("date"), hour_of_day().alias("hour")
        )
        .groupBy("symbol", "date")
        .agg(
            F.count("*").alias("tick_count"),
            F.expr(f"array({', '.join(hourly_counts)}) AS counts"),
        )
        .where(F.col("tick_count") >= min_ticks)
        .withColumn(
            "profile", F.transform("counts", lambda count: count / F.col("tick_count"))
        )
        .drop("counts")
    )


def _centroid_distances(centroids: list[list[float]]) -> Column:
    return F.transform(
        F.lit(centroids).cast("array<array<double>>"),
        lambda centroid: F.aggregate(
            F.zip_with("profile", centroid, lambda a, b: (a - b) * (a - b)),
            F.lit(0.0),
            lambda acc, x: acc + x,
            F.sqrt,
        ),
    )


def _assign_clusters(profiles: DataFrame, centroids: list[list[float]]) -> DataFrame:
    nearest = F.array_position("distances", F.array_min("distances")) - 1
    with_distances = profiles.withColumn("distances", _centroid_distances(centroids))
    return with_distances.withColumn("cluster", nearest.cast("int"))


def _run_kmeans(
    profiles: DataFrame, centroids: list[list[float]], slack: float
) -> tuple[DataFrame, list[list[float]]] | None:
    """Run Lloyd's algorithm and return the assignments and means, or None if a cluster is empty.

    Stops once no centroid moves by more than ``slack / 2``. This guarantees that no centroid is
    closer to a profile than its assigned one by more than ``slack``.
    """
    hourly_means = [F.avg(F.col("profile")[hour]) for hour in range(len(centroids[0]))]
    while True:
        assigned = _assign_clusters(profiles, centroids)
        by_cluster = sorted(assigned.groupBy("cluster").agg(*hourly_means).collect())
        means = [list(row[1:]) for row in by_cluster]
        if len(means) < len(centroids):
            return None
        if max(map(math.dist, centroids, means)) <= slack / 2:
            return assigned, means
        centroids = means


def _run_kmeans_with_restarts(
    profiles: DataFrame, num_clusters: int, slack: float, seed: int
) -> tuple[DataFrame, list[list[float]]]:
    distinct = sorted(
        row.profile
        for row in profiles.select("profile").distinct().take(num_clusters + 1)
    )
    if len(distinct) <= num_clusters:
        return _assign_clusters(profiles, distinct), distinct
    vectors = profiles.select(array_to_vector("profile").alias("features"))
    for attempt in range(MAX_ATTEMPTS):
        initial_centroids = (
            KMeans(k=num_clusters, seed=seed + attempt, tol=slack / 2)
            .fit(vectors)
            .clusterCenters()
        )
        centroids = [centroid.tolist() for centroid in initial_centroids]
        if len(centroids) == num_clusters and (
            result := _run_kmeans(profiles, centroids, slack)
        ):
            return result
    raise RuntimeError(f"No start out of {MAX_ATTEMPTS} led to {num_clusters} clusters")


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 6, slack: float = 0.01, seed: int = 0
) -> DataFrame:
    """Return each symbol-day's ``cluster`` and its ``distance`` to that cluster's centroid.

    No other centroid is closer by more than ``slack``. A run that produces an empty cluster is
    restarted with a different seed.
    """
    if slack <= 0:
        raise ValueError(f"The slack must be positive, not {slack}")
    assigned, centroids = _run_kmeans_with_restarts(
        materialize(profiles, "profiles"), num_clusters, slack, seed
    )
    distance = _centroid_distances(centroids)[F.col("cluster")].alias("distance")
    return assigned.select("symbol", "date", "tick_count", "cluster", distance)
