"""Augmented Dickey-Fuller (ADF) unit root test for individual symbols.

Cointegration assumes that each leg is non-stationary in levels and stationary in first differences.
A leg that is already mean-reverting passes a cointegration test with any partner.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteloom.functions.time import MINUTE_MS, bucket_number
from quoteloom.models.hedge import MIN_OBSERVATIONS
from quoteloom.models.moments import (
    COLLINEARITY_TOLERANCE,
    determinant,
    is_independent,
    solve,
)
from quoteloom.operators.sequences import assign_overlapping_blocks, block_window
from quoteloom.operators.signals import BLOCK_ROWS

# The 5% critical value for a single series with a constant term.
CRITICAL_T = -2.86
_LAGS = 3


def _build_regression_inputs(bars: DataFrame, step_ms: int) -> DataFrame:
    """Build difference ``z``, lagged value ``u`` and lagged difference ``v`` per ``series``."""
    levels = bars.select(
        "symbol", bucket_number(step_ms).alias("bucket"), F.ln("close").alias("y")
    )
    window = block_window(["symbol"], "bucket")
    return (
        assign_overlapping_blocks(levels, F.col("bucket"), BLOCK_ROWS, look_back=_LAGS)
        .withColumns({f"y{n}": F.lag("y", n).over(window) for n in range(1, _LAGS + 1)})
        .withColumn("reach", F.col("bucket") - F.lag("bucket", _LAGS).over(window))
        .where(F.col("reach") == _LAGS)
        .selectExpr("symbol", "y1", "y - y1 AS dy", "y1 - y2 AS dy1", "y2 - y3 AS dy2")
        .selectExpr(
            "symbol",
            "stack(2, 'level', dy, y1, dy1, 'change', dy - dy1, dy1, dy1 - dy2)"
            " AS (series, z, u, v)",
        )
    )


def dickey_fuller(bars: DataFrame, step_ms: int = MINUTE_MS) -> DataFrame:
    """Test whether the ``level`` and ``change`` of each symbol's log close are ``stationary``.

    The regression includes a constant and one lagged difference. Gaps are not filled: a bar counts
    as an observation only if it directly follows three consecutive bars. Short or collinear series
    are excluded.
    """
    gram = [[F.col("uu"), F.col("uv")], [F.col("uv"), F.col("vv")]]
    gamma, lag_coefficient = solve(gram, [F.col("uz"), F.col("vz")])
    residual_var = (
        F.col("zz") - F.col("gamma") * F.col("uz") - lag_coefficient * F.col("vz")
    )
    gamma_var = (
        residual_var / (F.col("observations") - 3) * F.col("vv") / determinant(gram)
    )
    t_stat = F.when(
        residual_var > COLLINEARITY_TOLERANCE * F.col("zz"),
        F.col("gamma") / F.sqrt(gamma_var),
    )
    return (
        _build_regression_inputs(bars, step_ms)
        .groupBy("symbol", "series")
        .agg(
            F.count("*").alias("observations"),
            *(
                F.covar_pop(a, b).alias(a + b)
                for a, b in combinations_with_replacement("uvz", 2)
            ),
        )
        .where(F.col("observations") >= MIN_OBSERVATIONS)
        .where(is_independent(gram, [F.col("uu"), F.col("vv")]))
        .withColumn("gamma", gamma)
        .select("symbol", "series", "observations", "gamma", t_stat.alias("t_stat"))
        .withColumn("stationary", F.col("t_stat") < CRITICAL_T)
    )
