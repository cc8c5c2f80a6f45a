"""Column expressions for ``bid`` and ``ask`` prices."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

BASIS_POINTS = 10_000


def has_finite_prices() -> Column:
    """Check that both prices are finite. NaN also fails, as Spark orders it above infinity."""
    return F.coalesce(
        (F.abs("bid") < math.inf) & (F.abs("ask") < math.inf), F.lit(False)
    )


def is_valid_quote() -> Column:
    """Check that the quote is finite, positive and not crossed. Null prices can yield null."""
    bid, ask = F.col("bid"), F.col("ask")
    return (bid > 0) & (ask >= bid) & (ask < math.inf)


def spread() -> Column:
    return F.col("ask") - F.col("bid")


def mid_price() -> Column:
    return (F.col("bid") + F.col("ask")) / 2


def spread_bp() -> Column:
    """Return the spread in basis points of the mid price."""
    return BASIS_POINTS * spread() / mid_price()
