"""Error-correction model: regress each leg's change on the lagged residual and lagged changes."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteloom.models.hedge import (
    EXACT_FIT_TOLERANCE,
    MIN_OBSERVATIONS,
    residual,
    fit_with_residuals,
)
from quoteloom.models.moments import (
    COLLINEARITY_TOLERANCE,
    Moments,
    is_independent,
    solve,
)
from quoteloom.operators.lookup import join_lookup
from quoteloom.runtime import materialize, pickle_module_by_value

pickle_module_by_value(__name__)

_REGRESSORS = {"adjustment": "e1", "lag_a": "dy1", "lag_b": "dx1"}
_RESPONSES = {"a": "dy", "b": "dx"}


def _gram_matrix(moments: Moments) -> list[list[Column]]:
    return [
        [moments.centred(a, b) for b in _REGRESSORS.values()]
        for a in _REGRESSORS.values()
    ]


def _can_be_fitted(moments: Moments) -> Column:
    squared_norms = [moments.raw(name, name) for name in _REGRESSORS.values()]
    return (F.col("observations") >= MIN_OBSERVATIONS) & is_independent(
        _gram_matrix(moments), squared_norms
    )


def _with_coefficients(
    aggregated: DataFrame, moments: Moments, response: str
) -> DataFrame:
    """Add ``intercept``, the three slopes and ``residual_sd`` to rows of aggregated moments."""
    cross = [moments.centred(name, response) for name in _REGRESSORS.values()]
    slopes = dict(zip(_REGRESSORS, solve(_gram_matrix(moments), cross), strict=True))
    effect_at_means = sum(
        F.col(slope) * moments.mean(name) for slope, name in _REGRESSORS.items()
    )
    explained = sum(
        F.col(slope) * moment for slope, moment in zip(slopes, cross, strict=True)
    )
    squared_error = F.greatest(
        moments.centred(response, response) - explained, F.lit(0.0)
    )
    return aggregated.withColumns(slopes).withColumns(
        {
            "intercept": moments.mean(response) - effect_at_means,
            "residual_sd": F.sqrt(
                squared_error / (F.col("observations") - len(slopes) - 1)
            ),
        }
    )


def fit_error_correction(levels: DataFrame) -> DataFrame:
    """Fit the error-correction model on lagged levels, returning one row per pair and leg.

    The leg with the larger ``adjustment`` drives the reversion to equilibrium.
    """
    moments = Moments("change", *_REGRESSORS.values())
    response_by_leg = F.create_map(
        *(x for leg, name in _RESPONSES.items() for x in (F.lit(leg), name))
    )
    aggregated = (
        fit_with_residuals(levels)
        .withColumn("e1", residual("y1", "x1"))
        .select("*", F.explode(response_by_leg).alias("leg", "change"))
        .groupBy("pair_id", "leg")
        .agg(*moments.aggregates(), F.max(F.abs("e")).alias("largest_residual"))
        .where(
            (F.col("largest_residual") > EXACT_FIT_TOLERANCE) & _can_be_fitted(moments)
        )
    )
    return _with_coefficients(aggregated, moments, "change").select(
        "pair_id", "leg", "observations", "intercept", *_REGRESSORS, "residual_sd"
    )


def _accumulate_prior_sums(
    df: DataFrame, hedge_moments: Moments, ecm_moments: Moments
) -> DataFrame:
    """Accumulate both sets of moments over all prior dates, per pair and date.

    The ``rows`` column holds the observation count of the hedge regression.
    """
    sum_columns = ["rows", *hedge_moments.columns[1:], *ecm_moments.columns]
    bounds = {f"{f.__name__}_{v}": (f, v) for f in (F.min, F.max) for v in "yx"}
    by_date = Window.partitionBy("pair_id").orderBy("date")
    train_window = by_date.rowsBetween(Window.unboundedPreceding, -1)
    return (
        df.groupBy("pair_id", "date")
        .agg(
            F.count("*").alias("rows"),
            *hedge_moments.aggregates()[1:],
            *ecm_moments.aggregates(),
            *(f(v).alias(name) for name, (f, v) in bounds.items()),
        )
        .select(
            "pair_id",
            "date",
            *(F.sum(name).over(train_window).alias(name) for name in sum_columns),
            *(
                f(name).over(train_window).alias(name)
                for name, (f, _) in bounds.items()
            ),
        )
        .where("min_y < max_y AND min_x < max_x")
    )


def _refit_line(prior_sums: DataFrame) -> DataFrame:
    """Fit ``e = shift + tilt * w`` on prior days and adjust the ``e1`` sums to the new residual."""
    refitted = prior_sums.selectExpr(
        "*",
        "try_divide(sum_e_w - sum_e * sum_w / rows, sum_w_w - sum_w * sum_w / rows) AS tilt",
    ).selectExpr("*", "(sum_e - tilt * sum_w) / rows AS shift")
    adjusted_sums = {
        "squared_residuals": "sum_e_e - shift * sum_e - tilt * sum_e_w",
        "sum_e1": "sum_e1 - shift * observations - tilt * sum_w1",
        "sum_e1_e1": (
            "sum_e1_e1 + shift * shift * observations + tilt * tilt * sum_w1_w1"
            " + 2 * (shift * tilt * sum_w1 - shift * sum_e1 - tilt * sum_e1_w1)"
        ),
        **{
            f"sum_{v}_e1": f"sum_{v}_e1 - shift * sum_{v} - tilt * sum_{v}_w1"
            for v in ("dy", "dy1", "dx1")
        },
    }
    return refitted.withColumns(
        {name: F.expr(sql) for name, sql in adjusted_sums.items()}
    )


def _convex_hull(points: list[complex]) -> list[complex]:
    """Return the vertices of the convex hull, using Andrew's monotone chain algorithm."""
    sorted_points = np.unique(points).tolist()
    vertices = set()
    for sweep in (sorted_points, sorted_points[::-1]):
        chain = []
        for point in sweep:
            while (
                len(chain) > 1
                and ((point - chain[-2]) / (chain[-1] - chain[-2])).imag <= 0
            ):
                chain.pop()
            chain.append(point)
        vertices.update(chain)
    return list(vertices)


def _outline(day: pd.DataFrame) -> pd.DataFrame:
    points = day["w"] + 1j * day["e"]
    return day[points.isin(_convex_hull(points.tolist())) & ~points.duplicated()]


def _exactly_fitted(models: pd.DataFrame, outlines: pd.DataFrame) -> pd.DataFrame:
    """Find a pair's ``models`` that fit all prior hull vertices within ``EXACT_FIT_TOLERANCE``."""
    daily_hulls = sorted(outlines.groupby("date"), reverse=True)
    vertices = []
    exact_indices = []
    for model in models.sort_values("date").itertuples():
        while daily_hulls and daily_hulls[-1][0] < model.date:
            _, hull = daily_hulls.pop()
            vertices = _convex_hull([*vertices, *(hull["w"] + 1j * hull["e"])])
        residuals = np.imag(vertices) - model.shift - model.tilt * np.real(vertices)
        if np.abs(residuals).max() <= EXACT_FIT_TOLERANCE:
            exact_indices.append(model.Index)
    return models.loc[exact_indices, ["pair_id", "date"]]


def _drop_exact_fits(models: DataFrame, residuals: DataFrame) -> DataFrame:
    """Drop the days for which no prior residual exceeds ``EXACT_FIT_TOLERANCE``.

    The residual sum of squares is conclusive for nearly all days. For the rest, only the vertices
    of each prior day's convex hull are checked, since any line's largest residual is at a vertex.
    """
    rss = F.col("squared_residuals")
    rounding_error = COLLINEARITY_TOLERANCE * F.col("sum_e_e")
    candidates = models.where(rss + rounding_error > EXACT_FIT_TOLERANCE**2)
    ambiguous = candidates.where(
        rss - rounding_error <= F.col("rows") * EXACT_FIT_TOLERANCE**2
    )
    if ambiguous.isEmpty():
        return candidates
    points = residuals.select("pair_id", "date", "w", "e")
    pairs = ambiguous.select("pair_id").distinct()
    points = join_lookup(points, pairs, ["pair_id"], how="left_semi", salt_by="date")
    hulls = points.groupBy("pair_id", "date").applyInPandas(_outline, points.schema)
    exact_fits = (
        ambiguous.select("pair_id", "date", "shift", "tilt")
        .groupBy("pair_id")
        .cogroup(materialize(hulls, "outlines").groupBy("pair_id"))
        .applyInPandas(_exactly_fitted, "pair_id long, date date")
    )
    return candidates.join(exact_fits, ["pair_id", "date"], "left_anti")


def walk_forward(levels: DataFrame) -> DataFrame:
    """Compute the first leg's one-minute forecast error per pair and day, training on prior days.

    Daily refitting takes a single pass because the sufficient statistics accumulate over days.
    They are computed from ``e``, the residual of the full-sample fit, and ``w``, the centred ``x``.
    This is only a change of coordinates, undone by each day's own fit, but it preserves precision.
    """
    residuals = fit_with_residuals(levels).withColumns(
        {
            "w": F.col("x") - F.col("mean_x"),
            "e1": residual("y1", "x1"),
            "w1": F.col("x1") - F.col("mean_x"),
        }
    )
    hedge_moments = Moments("e", "w")
    ecm_moments = Moments("dy", "w1", *_REGRESSORS.values())
    prior_sums = materialize(
        _refit_line(_accumulate_prior_sums(residuals, hedge_moments, ecm_moments)),
        "daily-sums",
    )
    valid_sums = _drop_exact_fits(prior_sums, residuals).where(
        _can_be_fitted(ecm_moments)
    )
    models = _with_coefficients(valid_sums, ecm_moments, "dy").select(
        "pair_id", "date", "observations", "shift", "tilt", "intercept", *_REGRESSORS
    )
    error = F.expr(
        "dy - intercept - adjustment * (e1 - shift - tilt * w1) - lag_a * dy1 - lag_b * dx1"
    )
    return (
        residuals.where(F.col("dy").isNotNull())
        .join(models, ["pair_id", "date"])
        .groupBy("pair_id", "date", F.col("observations").alias("train_rows"))
        .agg(
            F.count("*").alias("test_rows"),
            F.sqrt(F.avg(error * error)).alias("rmse"),
            F.sqrt(F.avg(F.col("dy") * F.col("dy"))).alias("naive_rmse"),
        )
    )
