"""Aggregates that return null instead of an error or NaN on empty or constant input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percentage(numerator: Column | str, denominator: Column | str) -> Column:
    return F.try_divide(numerator, denominator) * 100


def is_non_constant(column: Column | str) -> Column:
    """Check whether a group's values differ. Min/max avoids the rounding error of variance."""
    return F.min(column) < F.max(column)


def pearson(x: Column | str, y: Column | str) -> Column:
    """Return the Pearson correlation of two non-null columns, or null if either is constant."""
    correlation = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    clipped = F.when(F.abs(correlation) > 1, F.signum(correlation)).otherwise(
        correlation
    )
    return F.when(is_non_constant(x) & is_non_constant(y), clipped)
