"""Compare the pair models with reference computations on each pair's full session table."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quoteloom.models import direction, error_correction
from quoteloom.models.tick_correlation import daily_tick_correlations
from quoteloom.operators.pairs import single_entry_watch_list
from tests.comparison import assert_same_rows, collect_sorted_rows, stated
from tests.markets import millis, parametrize_job, tick, make_ticks_df

MINUTE = pd.Timedelta(minutes=1)


def load_pair_log_closes(data_dir: str):
    """Yield each pair's time-indexed log closes, with 1- and 2-minute lags where available."""
    for pair_id, pdf in stated("sync_session", data_dir).to_pandas().groupby("pair_id"):
        pdf = pdf.set_index("datetime_utc").sort_index()
        levels = pd.DataFrame(
            {"y": np.log(pdf["a_close"]), "x": np.log(pdf["b_close"])}
        )
        lags = [levels.shift(n, freq=MINUTE).add_suffix(str(n)) for n in (1, 2)]
        yield pair_id, levels.join(lags).assign(date=levels.index.date)


def fit_ols_line(pdf: pd.DataFrame) -> tuple[float, float, np.ndarray] | None:
    if len(pdf) < 30 or pdf["y"].nunique() == 1 or pdf["x"].nunique() == 1:
        return None
    x = pdf["x"] - pdf["x"].mean()
    y = pdf["y"] - pdf["y"].mean()
    beta = (x @ y) / (x @ x)
    return pdf["y"].mean() - beta * pdf["x"].mean(), beta, (y - beta * x).to_numpy()


def build_design_matrix(pdf: pd.DataFrame, alpha: float, beta: float) -> np.ndarray:
    lagged_residual = pdf["y1"] - alpha - beta * pdf["x1"]
    lagged_diffs = pdf["y1"] - pdf["y2"], pdf["x1"] - pdf["x2"]
    return np.column_stack([np.ones(len(pdf)), lagged_residual, *lagged_diffs])


def fit_error_correction(pdf: pd.DataFrame, leg: str):
    ols_fit = fit_ols_line(pdf)
    observations = pdf.dropna()
    if ols_fit is None or len(observations) < 30 or np.abs(ols_fit[2]).max() <= 1e-9:
        return None
    design = build_design_matrix(observations, *ols_fit[:2])
    coefficients, rss, rank, _ = np.linalg.lstsq(
        design, observations[leg] - observations[f"{leg}1"]
    )
    return (ols_fit[:2], len(observations), coefficients, rss[0]) if rank == 4 else None


@parametrize_job("basket_error_correction", "awkward")
def test_basket_model_tolerates_unquoted_symbols_and_skips_degenerate_baskets(result):
    legs = set(collect_sorted_rows(result, "pair_id", "leg", "symbol"))
    assert {leg[1:] for leg in legs if leg[0] == 3} == {
        (1, "FUT_X"),
        (2, "IDX500"),
        (4, "ETF.US"),
    }
    assert not {"TWIN", "FLAT"} & {symbol for *_, symbol in legs}


@pytest.fixture(scope="module")
def random_session(spark):
    rng, count = np.random.default_rng(6), 3000
    times = pa.array(
        millis("2023-11-26") + 60_000 * np.arange(count), pa.timestamp("ms", "UTC")
    )
    closes = {f"{side}_close": 100 + rng.normal(size=count) for side in "ab"}
    table = pa.table({"datetime_utc": times, "date": times.cast(pa.date32()), **closes})
    return spark.createDataFrame(table).withColumns(
        dict.fromkeys(["pair_id", "a_age", "b_age"], F.lit(0))
    )


def test_probabilities_have_no_lookahead_bias(random_session):
    cutoff_ms = millis("2023-11-27 12:00")
    all_scores_df = direction.score_holdout_days(random_session, "2023-11-27")
    time_ms = F.unix_millis("datetime_utc")
    assert_same_rows(
        direction.score_holdout_days(
            random_session.where(time_ms < cutoff_ms), "2023-11-27"
        ),
        all_scores_df.where(time_ms < cutoff_ms - 5 * 60_000),
    )


def test_probability_is_one_half_without_training_data(random_session):
    scores_df = direction.score_holdout_days(random_session, "2020-01-01")
    assert collect_sorted_rows(scores_df.select("probability").distinct()) == [(0.5,)]


def test_tick_correlation_recovers_true_value_from_asynchronous_quotes(spark):
    rng, seconds = np.random.default_rng(5), 6 * 3600
    returns = rng.multivariate_normal([0, 0], [[1, 0.8], [0.8, 1]], seconds)
    prices = 1000 * np.exp(1e-4 * returns.cumsum(axis=0))
    feed = [
        tick(
            symbol,
            millis("2024-01-03 12:00") + 1000 * second,
            second,
            prices[second, leg],
        )
        for leg, (symbol, sample_rate) in enumerate({"A": 0.3, "B": 0.1}.items())
        for second in np.flatnonzero(rng.random(seconds) < sample_rate).tolist()
    ]
    correlations_df = daily_tick_correlations(
        make_ticks_df(spark, feed), single_entry_watch_list(spark, ["A", "B"])
    )
    assert collect_sorted_rows(correlations_df, "correlation") == [
        (pytest.approx(0.8, abs=0.06),)
    ]


def test_tick_correlation_uses_all_returns_on_sparse_day(spark):
    rng, feed, legs = np.random.default_rng(8), [], []
    for symbol, count in (("A", 30), ("B", 9)):
        offsets = np.sort(rng.choice(96, count, replace=False)) * 900_000
        mids = 100 + rng.normal(size=count)
        legs.append((offsets[:-1], offsets[1:], np.diff(np.log(mids))))
        quotes = zip([-1, *offsets.tolist()], [55.0, *mids.tolist()], strict=True)
        feed += [
            tick(symbol, millis("2024-01-03") + offset, 0, mid - 0.125)
            for offset, mid in quotes
        ]
    (a_start, a_end, a_returns), (b_start, b_end, b_returns) = legs
    overlap = (a_start[:, None] < b_end) & (b_start < a_end[:, None])
    expected = pytest.approx(
        a_returns
        @ overlap
        @ b_returns
        / np.sqrt((a_returns @ a_returns) * (b_returns @ b_returns))
    )
    correlations_df = daily_tick_correlations(
        make_ticks_df(spark, feed), single_entry_watch_list(spark, ["A", "B"])
    )
    assert collect_sorted_rows(correlations_df) == [(0, "2024-01-03", 29, 8, expected)]


def test_convex_hull_vertices_preserve_max_residual_for_any_line():
    rng = np.random.default_rng(9)
    points = rng.integers(-9, 9, 300) * 1e-3 + 1e-9j * rng.normal(size=300)
    vertices = np.array(error_correction._convex_hull(points.tolist()))
    assert len(vertices) < 20
    for intercept, slope in rng.normal(size=(50, 2)) * [1e-9, 1e-6]:
        max_residuals = [
            np.abs(coords.imag - intercept - slope * coords.real).max()
            for coords in (points, vertices)
        ]
        assert max_residuals[0] == max_residuals[1]


def run_residual_unit_root_test(
    pdf: pd.DataFrame,
) -> tuple[int, float, float, float] | None:
    """Return the observation count, ``beta``, ``gamma`` and the t-statistic of ``gamma``."""
    ols_fit = fit_ols_line(pdf)
    observations = pdf.dropna()
    if ols_fit is None or len(observations) < 30 or np.abs(ols_fit[2]).max() <= 1e-9:
        return None
    e, e1, e2 = (
        observations[f"y{n}"] - ols_fit[0] - ols_fit[1] * observations[f"x{n}"]
        for n in ("", 1, 2)
    )
    design = np.column_stack([e1, e1 - e2])
    (gamma, _), (rss,), *_ = np.linalg.lstsq(design, e - e1)
    variance = rss / (len(e) - 2) * np.linalg.inv(design.T @ design)[0, 0]
    return len(e), ols_fit[1], gamma, gamma / np.sqrt(variance)
