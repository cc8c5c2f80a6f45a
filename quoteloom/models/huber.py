"""Outlier-robust hedge ratio estimation by minimizing the Huber loss.

All pairs are fitted together, with one aggregation per iteration, and converged pairs are excluded
from later iterations. The loss is piecewise quadratic, so Newton's method converges in a few steps.
Each iteration also evaluates an iteratively reweighted least squares (IRLS) step, which converges
slowly but never increases the loss, and keeps the better of the two. A pair also stops once its
loss no longer decreases, which guarantees termination.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteloom.models.hedge import EXACT_FIT_TOLERANCE, log_levels, fit_with_residuals
from quoteloom.models.moments import is_independent, solve
from quoteloom.operators.quantiles import exact_quantiles, histogram
from quoteloom.runtime import materialize

# A pair has converged when no fitted value would change by more than this fraction of its cutoff.
TOLERANCE = 1e-9
# Losses within this relative tolerance are treated as tied, and the Newton step is preferred.
_LOSS_TOLERANCE = 1e-12

_FIT_COLUMNS = ("pair_id", "cutoff", "alpha", "beta", "mean_x")


def _candidate_update(
    level_delta: Column, slope_delta: Column, is_newton: bool
) -> Column:
    """Build an update to the OLS fit: ``shift`` (level at the mean of x) and ``tilt`` (slope)."""
    return F.struct(
        level_delta.alias("shift"),
        slope_delta.alias("tilt"),
        F.lit(is_newton).alias("is_newton"),
    )


def _run_iteration(residuals: DataFrame, active_pairs: DataFrame) -> DataFrame:
    """Select the lowest-loss update from each pair's ``candidates`` and generate the next ones."""
    r = F.col("r")
    w = F.col("w")
    cutoff = F.col("cutoff")
    clipped_residual = F.greatest(-cutoff, F.least(cutoff, r))
    gradient = [F.sum(clipped_residual), F.sum(clipped_residual * w)]

    def solve_step(weight: Column) -> Column:
        gram = [
            [F.sum(weight), F.sum(weight * w)],
            [F.sum(weight * w), F.sum(weight * w * w)],
        ]
        is_solvable = is_independent(gram, [gram[0][0], gram[1][1]])
        return F.when(is_solvable, F.array(*solve(gram, gradient)))

    candidates = active_pairs.selectExpr(
        "pair_id", "cutoff", "loss AS before", "inline(candidates)"
    )
    evaluated = (
        residuals.join(candidates, "pair_id")
        .withColumn("r", F.col("e") - F.col("shift") - F.col("tilt") * w)
        .groupBy(*_FIT_COLUMNS, "before", "shift", "tilt", "is_newton")
        .agg(
            F.count("*").alias("observations"),
            F.max(F.abs(w)).alias("reach"),
            F.sum(clipped_residual * (r - clipped_residual / 2)).alias("loss"),
            solve_step((F.abs(r) <= cutoff).cast("double")).alias("newton"),
            solve_step(cutoff / F.greatest(F.abs(r), cutoff)).alias("reweighted"),
        )
    )
    loss = F.col("loss") * F.when(F.col("is_newton"), 1.0).otherwise(
        1 + _LOSS_TOLERANCE
    )
    best = evaluated.groupBy("pair_id").agg(
        F.min_by(F.struct(*evaluated.columns), loss).alias("best")
    )

    def build_candidate(method: str) -> Column:
        step = F.col(method)
        candidate = _candidate_update(
            F.col("shift") + step[0], F.col("tilt") + step[1], method == "newton"
        )
        return F.when(step.isNotNull(), candidate)

    next_candidates = F.array_compact(
        F.array(build_candidate("newton"), build_candidate("reweighted"))
    )
    step = F.coalesce("newton", "reweighted")
    exceeds_tolerance = (
        F.abs(step[0]) + F.abs(step[1]) * F.col("reach") > TOLERANCE * cutoff
    )
    return best.select("best.*").select(
        "pair_id",
        "observations",
        "cutoff",
        (F.col("alpha") + F.col("shift") - F.col("tilt") * F.col("mean_x")).alias(
            "alpha"
        ),
        (F.col("beta") + F.col("tilt")).alias("beta"),
        "loss",
        F.when(
            exceeds_tolerance & (F.col("loss") < F.col("before")), next_candidates
        ).alias("candidates"),
    )


def fit_robust_hedge_ratios(session: DataFrame) -> DataFrame:
    """Fit a Huber regression per pair, with ``cutoff`` twice the median absolute OLS residual."""
    residuals = fit_with_residuals(log_levels(session)).withColumn(
        "w", F.col("x") - F.col("mean_x")
    )
    residual_histogram = histogram(residuals, ["pair_id"], F.abs("e"))
    medians = exact_quantiles(residual_histogram, ["pair_id"], {"median": 0.5})
    initial_candidates = F.array(
        _candidate_update(F.lit(0.0), F.lit(0.0), is_newton=True)
    )
    active_pairs = materialize(
        medians.select(
            "pair_id",
            (2 * F.col("median")).alias("cutoff"),
            F.lit(math.inf).alias("loss"),
            initial_candidates.alias("candidates"),
        ).where(F.col("cutoff") >= EXACT_FIT_TOLERANCE)
    )
    converged = None
    while True:
        updated = _run_iteration(residuals, active_pairs)
        fits = materialize(
            updated if converged is None else updated.union(converged), "huber"
        )
        active_pairs = fits.where(F.col("candidates").isNotNull())
        converged = fits.where(F.col("candidates").isNull())
        if active_pairs.isEmpty():
            return fits.drop("candidates", "loss")
