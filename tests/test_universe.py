"""Compare cross-symbol jobs against reference implementations."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark import TaskContext

from quoteloom.models import correlations, day_shapes, factors, screen, tiles
from quoteloom.operators.components import connected_components
from quoteloom.plans.inputs import load_clean_ticks
from quoteloom.plans.universe import jobs
from tests.comparison import assert_rows, assert_same_rows, collect_sorted_rows, stated
from tests.markets import parametrize_job


@pytest.mark.parametrize("name", ["return_correlations", "cointegration_screen"])
def test_results_are_independent_of_tile_size(spark, data_dirs, monkeypatch, name):
    monkeypatch.setattr(tiles, "GROUP_SYMBOLS", 6)
    monkeypatch.setattr(tiles, "CHUNK_BUCKETS", 200)
    result = getattr(jobs, name)(spark, data_dirs["medium"])
    assert_same_rows(result, stated(name, data_dirs["medium"]), rtol=1e-8)


def make_series_df(spark, series: dict[str, np.ndarray]):
    wide_pdf = pd.DataFrame(series).rename_axis("bucket").reset_index()
    long_pdf = wide_pdf.melt("bucket", var_name="symbol")
    return spark.createDataFrame(long_pdf.dropna())


def test_correlation_is_accurate_for_near_constant_returns_and_null_for_constant(
    spark, monkeypatch
):
    monkeypatch.setattr(tiles, "CHUNK_BUCKETS", 40)
    noise = (
        np.random.default_rng(0)
        .multivariate_normal([0, 0], [[1, 0.6], [0.6, 1]], 100)
        .T
    )
    series = dict(zip("ABC", [*(1e-3 + 1e-10 * noise), np.full(100, 0.1)], strict=True))
    series["A"][0], series["B"][0], series["C"][0] = np.nan, 0.5, 0.3
    actual_df = correlations.return_correlations(make_series_df(spark, series)).where(
        "symbol_x = 'A'"
    )
    expected = pytest.approx(np.corrcoef(noise[:, 1:])[0, 1], rel=1e-6)
    assert collect_sorted_rows(actual_df) == [
        ("A", "B", 99, expected),
        ("A", "C", 99, None),
    ]


def reference_cointegration_screen(
    y: np.ndarray, x: np.ndarray
) -> tuple[int, float, float]:
    y, x = (
        series[~np.isnan(x + y)] - series[~np.isnan(x + y)].mean() for series in (y, x)
    )
    residuals = y - (x @ y) / (x @ x) * x
    (gamma,), (rss,), *_ = np.linalg.lstsq(residuals[:-1, None], np.diff(residuals))
    std_error = np.sqrt(rss / (len(y) - 2)) / np.linalg.norm(residuals[:-1])
    return len(y), (x @ y) / (x @ x), gamma / std_error


def test_cointegration_screen_matches_least_squares_and_ranks_near_ties_by_value(
    spark, monkeypatch
):
    monkeypatch.setattr(tiles, "CHUNK_BUCKETS", 64)
    monkeypatch.setattr(tiles, "GROUP_SYMBOLS", 4)
    rng = np.random.default_rng(1)
    level = 1e-2 * rng.normal(size=200).cumsum()
    noise = 1e-6 * rng.normal(size=200)
    series = {name: level + noise + 2e-11 * rng.normal(size=200) for name in "ABC"} | {
        "Y": level
    }
    for name in "DEFG":
        series[name] = np.where(
            rng.random(200) < 0.2, np.nan, level + 1e-2 * rng.normal(size=200)
        )
    ranked = sorted(
        (reference_cointegration_screen(level, series[name])[::-1], name)
        for name in series
        if name != "Y"
    )
    assert [name for _, name in ranked[:3]] != ["A", "B", "C"]
    assert ranked[2][0][0] - ranked[0][0][0] < 1e-4
    actual_df = screen.find_best_partners(
        make_series_df(spark, series), partners=5
    ).where("symbol = 'Y'")
    expected = [
        ("Y", rank, name, *fit[::-1])
        for rank, (fit, name) in enumerate(ranked[:5], start=1)
    ]
    assert_rows(actual_df.toArrow(), expected, rtol=1e-8)


@parametrize_job("correlation_clusters")
def test_clusters_match_transitive_closure_of_correlated_pairs(result, data_dir):
    clusters = {
        symbol: {symbol}
        for symbol in stated("clean_ticks", data_dir)["symbol"].to_pylist()
    }
    for x, y, _, correlation in collect_sorted_rows(
        stated("return_correlations", data_dir)
    ):
        if correlation is not None and correlation >= 0.6:
            clusters.update(
                dict.fromkeys(clusters[x] | clusters[y], clusters[x] | clusters[y])
            )
    assert_rows(
        result,
        [(symbol, min(members), len(members)) for symbol, members in clusters.items()],
    )


def test_long_chain_forms_single_connected_component(spark):
    symbols_df = spark.range(100, 162).selectExpr("string(id) AS symbol")
    edges_df = spark.range(100, 160).selectExpr("string(id)", "string(id + 1)")
    components_df = connected_components(symbols_df, edges_df)
    assert collect_sorted_rows(
        components_df.groupBy("cluster", "cluster_size").count()
    ) == [
        ("100", 61, 61),
        ("161", 1, 1),
    ]


def expected_top_factors(data_dir: str) -> list[tuple]:
    returns = stated("five_minute_returns", data_dir).to_pandas()
    vectors = returns.pivot(index="bucket", columns="symbol", values="value")
    vectors = vectors.loc[
        :, (vectors.count() >= 30) & (vectors.abs().sum() > 0)
    ].fillna(0)
    _, singular_values, loadings = np.linalg.svd(
        vectors / np.sqrt((vectors**2).sum()), False
    )
    return [
        (
            factor + 1,
            symbol,
            singular_values[factor] ** 2,
            loading * np.sign(max(row, key=abs)),
        )
        for factor, row in enumerate(loadings[:3])
        for symbol, loading in zip(vectors.columns, row, strict=True)
    ]


@parametrize_job("return_factors")
def test_factors_match_svd(result, data_dir):
    assert_rows(result, expected_top_factors(data_dir), atol=1e-9)


def test_factors_converge_with_far_more_symbols_than_vectors(
    spark, data_dirs, monkeypatch
):
    monkeypatch.setattr(factors, "SPARE_VECTORS", 2)
    monkeypatch.setattr(factors, "GROUP_SYMBOLS", 6)
    monkeypatch.setattr(factors, "CHUNK_BUCKETS", 1000)
    result = jobs.return_factors(spark, data_dirs["medium"]).toArrow()
    assert_rows(result, expected_top_factors(data_dirs["medium"]), atol=1e-8)


def test_inner_products_are_computed_in_multiple_tasks(spark, monkeypatch, tmp_path):
    inner_products = factors._inner_products
    materialize = factors.materialize

    def inner_products_spy(row):
        (tmp_path / str(TaskContext.get().partitionId())).touch()
        return inner_products(row)

    monkeypatch.setattr(factors, "GROUP_SYMBOLS", 2)
    monkeypatch.setattr(factors, "_inner_products", inner_products_spy)
    monkeypatch.setattr(
        factors, "materialize", lambda *args: materialize(*args).repartition(9)
    )
    values = np.random.default_rng(0).normal(size=(12, 200))
    rows = [
        (str(symbol), bucket, float(value))
        for (symbol, bucket), value in np.ndenumerate(values)
    ]
    returns_df = spark.createDataFrame(rows, "symbol string, bucket long, value double")
    eigenvalues = sorted(
        {row.eigenvalue for row in factors.compute_pca_factors(returns_df).collect()}
    )
    normalized = values / np.linalg.norm(values, axis=1, keepdims=True)
    assert eigenvalues == pytest.approx(
        np.linalg.eigvalsh(normalized @ normalized.T)[-3:]
    )
    assert len(list(tmp_path.iterdir())) > 1


def assert_day_cluster_quality(result, data_dir: str, slack: float) -> None:
    ticks = stated("clean_ticks", data_dir).to_pandas()
    times = ticks["datetime_utc"].dt
    counts = pd.crosstab([ticks["symbol"], times.date.rename("date")], times.hour)
    counts = counts[counts.sum(axis=1) >= 20]
    profiles = counts.div(counts.sum(axis=1), axis=0)
    assert result.num_rows == len(profiles)
    assignments = result.to_pandas().set_index(["symbol", "date"]).loc[profiles.index]

    centroids = profiles.groupby(assignments["cluster"]).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == list(range(6))
    assert list(assignments["tick_count"]) == list(counts.sum(axis=1))
    np.testing.assert_allclose(
        assignments["distance"],
        distances[range(len(assignments)), assignments["cluster"]],
        atol=1e-12,
    )
    assert (assignments["distance"] <= distances.min(axis=1) + slack).all()
    assert (assignments["distance"] ** 2).sum() <= 0.6 * (
        (profiles - profiles.mean()) ** 2
    ).sum().sum()


@parametrize_job("feed_day_clusters", "small", "medium")
def test_day_cluster_quality_is_within_tolerance(result, data_dir):
    assert_day_cluster_quality(result, data_dir, slack=0.01)


def test_day_clusters_reach_k_means_fixed_point_with_near_zero_tolerance(
    spark, data_dirs
):
    profiles_df = day_shapes.hourly_profiles(
        load_clean_ticks(spark, data_dirs["medium"])
    )
    result = day_shapes.cluster_profiles(profiles_df, slack=1e-12).toArrow()
    assert_day_cluster_quality(result, data_dirs["medium"], slack=1e-12)


def test_fewer_than_k_distinct_profiles_form_one_cluster_each(spark):
    profiles_df = spark.range(10).selectExpr(
        "'A' AS symbol",
        "id AS date",
        "20 AS tick_count",
        "array(id % 3 / 2, 1 - id % 3 / 2) AS profile",
    )
    clustered_df = day_shapes.cluster_profiles(profiles_df)
    assert collect_sorted_rows(
        clustered_df.select("cluster", "distance").distinct()
    ) == [(0, 0), (1, 0), (2, 0)]


@parametrize_job("spread_quantiles_approx")
def test_approx_spread_quantiles_are_within_rank_error(result, data_dir):
    ticks = (
        stated("filter_valid_quotes", data_dir)
        .to_pandas()
        .drop_duplicates(["symbol", "seq"])
    )
    classes = pd.read_parquet(f"{data_dir}/instruments.parquet").set_index("symbol")[
        "asset_class"
    ]
    spreads_bp = (
        10000 * (ticks["ask"] - ticks["bid"]) / ((ticks["bid"] + ticks["ask"]) / 2)
    )
    asset_class = ticks["symbol"].map(classes).fillna("unknown")
    groups = {
        key: np.sort(group)
        for period_format in ("%Y-%m-%d", "%Y-%m", "all")
        for key, group in spreads_bp.groupby(
            [asset_class, ticks["datetime_utc"].dt.strftime(period_format)]
        )
    }
    assert result.num_rows == len(groups)
    for *key, count, p50, p90, p99 in collect_sorted_rows(result):
        sorted_spreads = groups[tuple(key)]
        assert count == len(sorted_spreads)
        for q, estimate in ((0.5, p50), (0.9, p90), (0.99, p99)):
            low = math.floor((q - 0.005) * (count - 1))
            high = math.ceil((q + 0.005) * (count - 1))
            assert sorted_spreads[low] <= estimate <= sorted_spreads[high]
