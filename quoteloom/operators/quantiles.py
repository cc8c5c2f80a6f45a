"""Exact quantiles of non-negative values, per key, without sorting a key's values in one task.

Values are aggregated into a histogram and binned into narrow logarithmic bands. Only the band
totals are sorted per key, and values are ranked only in the bands that contain a target rank.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BANDS_PER_DOUBLING = 1024
_ZERO_BAND = -(2**31)
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def histogram(df: DataFrame, keys: Sequence[str], value: Column | str) -> DataFrame:
    """Count rows per key and value, returning ``keys``, ``value`` and the count as ``weight``."""
    value = F.col(value) if isinstance(value, str) else value
    return df.groupBy(*keys, value.alias("value")).agg(F.count("*").alias("weight"))


def _rank_per_key(counts: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    window_sql = f"PARTITION BY {', '.join(keys)} ORDER BY {order_col}"
    return counts.selectExpr(
        *keys,
        order_col,
        "weight",
        f"sum(weight) OVER ({window_sql}) - weight AS below",
        f"sum(weight) OVER ({window_sql} {_UNBOUNDED_FRAME}) AS total",
    )


def rank_values(
    counts: DataFrame, keys: Sequence[str], around: Sequence[float] = ()
) -> DataFrame:
    """Add ``below``, the weight of all smaller values, and the key's ``total`` to a histogram.

    If ``around`` lists quantiles, only values in the bands needed for them are ranked and returned.
    """
    band_sql = (
        f"coalesce(floor(log2(value) * {BANDS_PER_DOUBLING}), {_ZERO_BAND}) AS band"
    )
    banded_df = counts.selectExpr(*keys, "value", "weight", band_sql)
    band_totals = banded_df.groupBy(*keys, "band").agg(F.expr("sum(weight) AS weight"))
    ranked_bands = _rank_per_key(band_totals, keys, "band")
    if around:
        ranked_bands = ranked_bands.where(" OR ".join(map(adjoins_quantile, around)))

    window_sql = f"PARTITION BY {', '.join(keys)}, band ORDER BY value"
    return banded_df.join(
        ranked_bands.drop("weight").hint("merge"), [*keys, "band"]
    ).selectExpr(
        *keys,
        "value",
        "weight",
        f"below + sum(weight) OVER ({window_sql}) - weight AS below",
        "total",
    )


def _quantile_rank_expr(quantile: float) -> str:
    return f"((total - 1) * {float(quantile)!r}D)"


def adjoins_quantile(quantile: float) -> str:
    """Build a SQL predicate for ranked rows that cover either rank bracketing ``quantile``."""
    return f"(below <= ceil({_quantile_rank_expr(quantile)}) AND below + weight > floor({_quantile_rank_expr(quantile)}))"


def interpolated_quantile(quantile: float) -> Column:
    """Aggregate ranked rows to interpolate the value at 0-based rank ``quantile * (total - 1)``."""
    rank = _quantile_rank_expr(quantile)
    lower, upper = (
        f"max(if(below <= {func}({rank}), value, NULL))" for func in ("floor", "ceil")
    )
    return F.expr(f"{lower} + ({upper} - {lower}) * max({rank} - floor({rank}))")


def exact_quantiles(
    counts: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return one row per histogram key, with its ``total`` and a column per named quantile."""
    ranked_df = rank_values(counts, keys, around=list(quantiles.values()))
    return ranked_df.groupBy(*keys).agg(
        F.max("total").alias("total"),
        *(
            interpolated_quantile(quantile).alias(name)
            for name, quantile in quantiles.items()
        ),
    )
