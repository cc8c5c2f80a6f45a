"""Predict whether a pair's price ratio will be higher a few minutes later."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quoteloom.functions.time import MINUTE_MS, TIME, Day, midnight_ms
from quoteloom.operators.filling import DEFAULT_FILL
from quoteloom.operators.signals import MIN_STDDEV, log_ratios, with_trailing_windows
from quoteloom.runtime import materialize

HORIZON_MINUTES = 5
LOOKBACK_WINDOWS = (5, 15, 60, 240)
REGULARIZATION = 0.02

_FEATURES = [
    *(f"deviation_{lookback}" for lookback in LOOKBACK_WINDOWS),
    "a_move",
    "b_move",
    "catch_up",
]


def _trailing_features(in_order: WindowSpec) -> dict[str, Column]:
    """Build features without lookahead, scaled by the log ratio's recent mean absolute change."""

    def trailing_mean(name: str, lookback: int) -> Column:
        # Unlike a sliding frame, differencing cumulative sums costs the same for any window size.
        cumulative = F.sum(name).over(
            in_order.rowsBetween(Window.unboundedPreceding, 0)
        )
        lagged = F.sum(name).over(
            in_order.rowsBetween(Window.unboundedPreceding, -lookback)
        )
        return (cumulative - F.coalesce(lagged, F.lit(0.0))) / F.least(
            F.col("row") + 1, F.lit(lookback)
        )

    mean_abs_change = trailing_mean("step_size", max(LOOKBACK_WINDOWS)) + MIN_STDDEV
    raw_features = {
        **{
            f"deviation_{lookback}": F.col("log_ratio")
            - trailing_mean("log_ratio", lookback)
            for lookback in LOOKBACK_WINDOWS
        },
        **{name: F.col(name) for name in ("a_move", "b_move", "catch_up")},
    }
    return {
        name: F.tanh(value / (4 * mean_abs_change))
        for name, value in raw_features.items()
    }


def examples(session: DataFrame) -> DataFrame:
    """Return a ``label`` and features for each row whose ratio differs at the forecast horizon.

    The features are the ratio's deviations from its trailing means, each leg's latest log return,
    and one leg's return over the period in which the other leg's bar has been stale.
    """
    day_window = Window.partitionBy("pair_id", "date").orderBy(F.unix_millis(TIME))
    horizon_ms = HORIZON_MINUTES * MINUTE_MS
    ratio = F.col("a_close") / F.col("b_close")
    future_ratio = F.max(ratio).over(day_window.rangeBetween(horizon_ms, horizon_ms))

    def log_return(leg: str, lag: Column) -> Column:
        close = F.col(f"{leg}_close")
        closes = F.array(
            *(F.lag(close, n).over(day_window) for n in range(DEFAULT_FILL.limit + 1))
        )
        return F.coalesce(F.ln(close / F.get(closes, lag)), F.lit(0.0))

    columns = {
        "label": F.when(future_ratio != ratio, future_ratio > ratio),
        "a_move": log_return("a", F.lit(1)),
        "b_move": log_return("b", F.lit(1)),
        "catch_up": log_return("b", F.col("a_age")) - log_return("a", F.col("b_age")),
    }
    abs_change = F.abs(F.col("a_move") - F.col("b_move"))
    ratios = log_ratios(session.withColumns(columns), *columns).withColumn(
        "step_size", abs_change
    )
    return (
        with_trailing_windows(ratios, max(LOOKBACK_WINDOWS), _trailing_features)
        .where(F.col("label").isNotNull())
        .select("pair_id", TIME, "label", *_FEATURES)
    )


def fit_probability_model(train_df: DataFrame) -> Column:
    """Fit a logistic regression and return its probability as an expression over the features."""
    count, positives = train_df.agg(F.count("*"), F.count_if("label")).first()
    if positives in (0, count):
        return F.lit((positives + 1) / (count + 2))
    vectors = VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(
        train_df
    )
    # Swapping a pair's legs flips all feature signs and labels, so there is no intercept to learn.
    estimator = LogisticRegression(
        regParam=REGULARIZATION, fitIntercept=False, tol=1e-4
    )
    model = estimator.fit(vectors.withColumn("label", F.col("label").cast("double")))
    terms = zip(model.coefficients.toArray().tolist(), _FEATURES, strict=True)
    return 1 / (1 + F.exp(-sum(weight * F.col(name) for weight, name in terms)))


def score_holdout_days(session: DataFrame, holdout_start: Day) -> DataFrame:
    """Train on all pairs before ``holdout_start`` and predict a ``probability`` from then on."""
    labelled = materialize(examples(session), "examples")
    is_holdout = F.col(TIME) >= F.timestamp_millis(F.lit(midnight_ms(holdout_start)))
    probability = fit_probability_model(labelled.where(~is_holdout))
    return labelled.where(is_holdout).select(
        "pair_id", TIME, "label", probability.alias("probability")
    )
