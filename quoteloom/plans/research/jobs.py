"""Jobs that analyze each watch list pair, mostly using its session table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from quoteloom.functions.time import TIME, Day, week_start
from quoteloom.models import (
    backtest,
    direction,
    error_correction,
    hedge,
    huber,
    johansen,
    kalman,
)
from quoteloom.models.cointegration import engle_granger
from quoteloom.models.tick_correlation import daily_tick_correlations
from quoteloom.operators import signals
from quoteloom.operators.filling import forward_fill
from quoteloom.operators.pairs import pair_legs
from quoteloom.plans.inputs import load_clean_ticks, read_watch_list, build_pair_bars
from quoteloom.runtime import materialize


def _session_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_pair_bars(spark, data_dir, fields=["close"]).session()


def lead_lag(spark: SparkSession, data_dir: str, *, max_lag: int = 5) -> DataFrame:
    """Measure lead-lag for each pair. A peak at a positive lag means the first leg leads."""
    pair_bars = build_pair_bars(spark, data_dir, fields=["close"])
    return signals.lead_lag(pair_bars.bars, pair_bars.quoted_pairs(), max_lag)


def tick_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pair's daily return correlation from ticks, free of resampling or fill bias."""
    pairs = read_watch_list(spark, data_dir)
    return daily_tick_correlations(
        load_clean_ticks(spark, data_dir, only=pair_legs(pairs)), pairs
    )


def rolling_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling z-score of each pair's log price ratio for every session minute."""
    zscores = signals.rolling_zscore(_session_closes(spark, data_dir))
    return zscores.select("pair_id", TIME, "log_ratio", "zscore")


def divergence_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find episodes where a pair's legs diverged, with the magnitude and end of each."""
    return signals.divergence_episodes(
        signals.rolling_zscore(_session_closes(spark, data_dir))
    )


def hedge_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each pair's long-run hedge ratio on the log prices of its legs."""
    return hedge.fit_hedge_ratios(_session_closes(spark, data_dir))


def robust_hedge_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each pair's hedge ratio with Huber regression to downweight stale bars and jumps."""
    return huber.fit_robust_hedge_ratios(_session_closes(spark, data_dir))


def dynamic_hedge_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair's end-of-day hedge ratio from a Kalman filter updated every minute."""
    return kalman.track_hedge_ratios(_session_closes(spark, data_dir))


def deviation_versus_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often per day a pair's deviation exceeds the spread cost of trading it."""
    session = build_pair_bars(spark, data_dir, fields=["close", "spread"]).session()
    return hedge.deviation_versus_cost(session)


def cointegration_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Engle-Granger test on each pair and estimate its mean-reversion speed."""
    return engle_granger(hedge.lagged_levels(_session_closes(spark, data_dir))).drop(
        "beta"
    )


def cointegration_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Engle-Granger test per pair and week to check that the relationship is stable."""
    levels = hedge.lagged_levels(_session_closes(spark, data_dir))
    with_week = levels.withColumn("week_start", week_start("date"))
    return engle_granger(with_week, ["pair_id", "week_start"]).drop(
        "gamma", "half_life_minutes"
    )


def error_correction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each pair's error-correction model, which shows which leg adjusts to a deviation."""
    levels = hedge.lagged_levels(_session_closes(spark, data_dir))
    return error_correction.fit_error_correction(levels)


def ecm_daily_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the error-correction model before each day and compare it to a no-change forecast."""
    return error_correction.walk_forward(
        hedge.lagged_levels(_session_closes(spark, data_dir))
    )


def basket_cointegration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each basket's cointegration rank with the Johansen trace test on all its legs."""
    pair_bars = build_pair_bars(spark, data_dir, fields=["close"], extra_symbols=True)
    legs = johansen.with_members(pair_bars.legs)
    return johansen.trace_test(
        forward_fill(pair_bars.bars, pair_bars.grid(), legs=legs)
    )


def basket_error_correction(
    spark: SparkSession, data_dir: str, *, max_lags: int = 4
) -> DataFrame:
    """Fit a vector error-correction model (VECM) for each basket.

    Returns the lag order, cointegrating relations, weights and adjustment speeds. Extra tickers
    with no quotes are excluded so that the rest of the basket can still be modelled.
    """
    pair_bars = build_pair_bars(spark, data_dir, fields=["close"], extra_symbols=True)
    quoted_legs = pair_bars.quoted_legs().join(
        pair_bars.bars.select("symbol").distinct(), "symbol"
    )
    legs = materialize(johansen.with_members(quoted_legs), "legs")
    filled = forward_fill(pair_bars.bars, pair_bars.grid(), legs=legs)
    models = johansen.fit_vector_error_correction(filled, max_lags)
    return models.join(legs, ["pair_id", "member"]).select(
        "pair_id", "relation", "leg", "symbol", *models.columns[3:]
    )


def direction_classifier(
    spark: SparkSession, data_dir: str, *, first_unseen_day: Day = "2023-11-27"
) -> DataFrame:
    """Predict the probability that a pair's ratio is higher five minutes later, on holdout days."""
    return direction.score_holdout_days(
        _session_closes(spark, data_dir), first_unseen_day
    )


def backtest_trades(
    spark: SparkSession, data_dir: str, *, entry_z: float = 2.0, exit_z: float = 0.5
) -> DataFrame:
    """Backtest each pair's mean-reversion trades out of sample, gross and net of spread costs."""
    session = build_pair_bars(spark, data_dir, fields=backtest.PRICE_FIELDS).session()
    return backtest.backtest(session, entry_z, exit_z)


def walk_forward_optimization(
    spark: SparkSession,
    data_dir: str,
    *,
    entry_zs: Sequence[float] = (1.5, 2.0, 2.5, 3.0),
    exit_zs: Sequence[float] = (0.0, 0.5, 1.0),
) -> DataFrame:
    """For each pair and day, select the best thresholds on prior days and test them on that day."""
    session = build_pair_bars(spark, data_dir, fields=backtest.PRICE_FIELDS).session()
    return backtest.optimize_walk_forward(session, entry_zs, exit_zs)
