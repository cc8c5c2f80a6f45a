"""Engle-Granger cointegration test for mean reversion in a pair's residuals."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteloom.models.hedge import (
    EXACT_FIT_TOLERANCE,
    MIN_OBSERVATIONS,
    residual,
    fit_with_residuals,
)
from quoteloom.models.moments import Moments, determinant, is_independent, solve

# The five percent critical value for two series and a constant.
CRITICAL_T = -3.34


def engle_granger(levels: DataFrame, keys: Sequence[str] = ("pair_id",)) -> DataFrame:
    """Run an augmented Dickey-Fuller regression on the residuals of each group of lagged levels.

    ``gamma`` is the next minute's change in the residual as a fraction of its level, so it is
    negative under mean reversion. Groups with too few observations, an exact fit or collinear
    regressors are dropped.
    """
    beta, gamma = F.col("beta"), F.col("gamma")
    moments = Moments("de", "e1", "de1")
    regressors = ("e1", "de1")
    gram = [[moments.raw(a, b) for b in regressors] for a in regressors]
    cross = [moments.raw(name, "de") for name in regressors]
    level_coef, lag_coef = solve(gram, cross)
    squared_error = (
        moments.raw("de", "de") - gamma * cross[0] - F.col("lag_effect") * cross[1]
    )
    gamma_variance = (
        squared_error / (F.col("observations") - 2) * gram[1][1] / determinant(gram)
    )
    t_stat = F.try_divide(gamma, F.sqrt(F.greatest(gamma_variance, F.lit(0.0))))
    half_life = F.when((gamma > -1) & (gamma < 0), -math.log(2) / F.log1p(gamma))
    return (
        fit_with_residuals(levels, keys)
        .withColumns(
            {
                "de": F.col("dy") - beta * F.col("dx"),
                "e1": residual("y1", "x1"),
                "de1": F.col("dy1") - beta * F.col("dx1"),
            }
        )
        .groupBy(*keys, "beta")
        .agg(*moments.aggregates(), F.max(F.abs("e")).alias("largest_residual"))
        .where(
            (F.col("observations") >= MIN_OBSERVATIONS)
            & (F.col("largest_residual") > EXACT_FIT_TOLERANCE)
            & is_independent(gram, [gram[0][0], gram[1][1]])
        )
        .withColumns({"gamma": level_coef, "lag_effect": lag_coef})
        .select(*keys, "observations", "beta", "gamma", t_stat.alias("t_stat"))
        .withColumns(
            {
                "cointegrated": F.col("t_stat") < CRITICAL_T,
                "half_life_minutes": half_life,
            }
        )
    )
