"""Hedge ratio estimation: fit ``y = alpha + beta * x`` to the log closes of a pair's legs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteloom.functions.quotes import BASIS_POINTS
from quoteloom.functions.statistics import is_non_constant
from quoteloom.functions.time import MINUTE_MS, TIME
from quoteloom.runtime import materialize

MIN_OBSERVATIONS = 30
# A fit is exact up to floating-point error if all residuals are within this tolerance.
EXACT_FIT_TOLERANCE = 1e-9


def _with_log_levels(session: DataFrame) -> DataFrame:
    return session.withColumns({"y": F.ln("a_close"), "x": F.ln("b_close")})


def log_levels(session: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Return ``pair_id, date, y, x`` per row, materialized because every model reads it twice."""
    levels = _with_log_levels(session).select("pair_id", "date", "y", "x", *extra_cols)
    return materialize(levels, "levels")


def lagged_levels(session: DataFrame) -> DataFrame:
    """Return log levels with lags (``y1, x1``) and the last two differences (``dy, dx, dy1, dx1``).

    A row counts as an observation only if the same session has rows exactly one and two minutes
    earlier. Otherwise, these six columns are null.
    """
    window = Window.partitionBy("pair_id", "date").orderBy(TIME)
    millis = F.unix_millis(TIME)
    lags = {f"{name}{n}": F.lag(name, n).over(window) for name in "yx" for n in (1, 2)}
    lagged = _with_log_levels(session).withColumns(
        {**lags, "observed": millis - F.lag(millis, 2).over(window) == 2 * MINUTE_MS}
    )
    lag_exprs = (
        f"CASE WHEN observed THEN {sql} END AS {name}"
        for v in "yx"
        for name, sql in (
            (f"{v}1", f"{v}1"),
            (f"d{v}", f"{v} - {v}1"),
            (f"d{v}1", f"{v}1 - {v}2"),
        )
    )
    return materialize(
        lagged.selectExpr("pair_id", "date", "y", "x", *lag_exprs), "levels"
    )


def fit_levels(levels: DataFrame, keys: Sequence[str] = ("pair_id",)) -> DataFrame:
    """Return OLS ``alpha`` and ``beta``, plus ``mean_x``, skipping small or constant groups."""
    return (
        levels.groupBy(*keys)
        .agg(
            F.regr_intercept("y", "x").alias("alpha"),
            F.regr_slope("y", "x").alias("beta"),
            F.avg("x").alias("mean_x"),
            (
                (F.count("*") >= MIN_OBSERVATIONS)
                & is_non_constant("y")
                & is_non_constant("x")
            ).alias("usable"),
        )
        .where("usable")
        .drop("usable")
    )


def residual(y: str = "y", x: str = "x") -> Column:
    return F.col(y) - F.col("alpha") - F.col("beta") * F.col(x)


def fit_with_residuals(
    levels: DataFrame, keys: Sequence[str] = ("pair_id",)
) -> DataFrame:
    """Add the group's OLS fit and the residual ``e`` to each row, dropping groups with no fit."""
    fits = materialize(fit_levels(levels, keys), "fits")
    return levels.join(fits, list(keys)).withColumn("e", residual())


def fit_hedge_ratios(session: DataFrame) -> DataFrame:
    """Return the OLS coefficients, R-squared and residual standard deviation for each pair."""
    row_count = F.count("*")
    squared_error = F.sum(F.col("e") * F.col("e"))
    return (
        fit_with_residuals(log_levels(session))
        .groupBy("pair_id")
        .agg(
            row_count.alias("observations"),
            F.first("alpha").alias("alpha"),
            F.first("beta").alias("beta"),
            (1 - squared_error / (row_count * F.var_pop("y"))).alias("r_squared"),
            F.sqrt(squared_error / (row_count - 2)).alias("residual_sd"),
        )
    )


def deviation_versus_cost(session: DataFrame, tolerance: float = 1e-12) -> DataFrame:
    """Count rows per pair and day whose residual exceeds the hedged trade's relative spreads."""
    levels = log_levels(
        session,
        (F.col("a_spread") / F.col("a_close")).alias("a_cost"),
        (F.col("b_spread") / F.col("b_close")).alias("b_cost"),
    )
    deviation = F.abs("e")
    cost = F.col("a_cost") + F.abs("beta") * F.col("b_cost")
    return (
        fit_with_residuals(levels)
        .groupBy("pair_id", "date")
        .agg(
            F.count("*").alias("day_rows"),
            F.count_if(deviation - cost > tolerance).alias("above_cost"),
            F.avg(BASIS_POINTS * deviation).alias("mean_deviation_bp"),
            F.avg(BASIS_POINTS * cost).alias("mean_cost_bp"),
        )
    )
