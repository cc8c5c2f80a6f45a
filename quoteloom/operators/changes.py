"""Detect changes between a target table and incoming rows before an upsert."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def classify_changes(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    compare_columns: Sequence[str],
) -> DataFrame:
    """Merge two tables that are unique on ``keys`` and label each row with its ``action``.

    A source row fully replaces the matching target row. Comparison is null-safe; NaN equals NaN.
    """
    value_columns = [name for name in source.columns if name not in keys]
    before, after = F.col("old"), F.col("new")
    is_unchanged = reduce(
        operator.and_,
        (before[name].eqNullSafe(after[name]) for name in compare_columns),
    )
    action = (
        F.when(before.isNull(), "inserted")
        .when(after.isNull(), "retained")
        .when(is_unchanged, "unchanged")
        .otherwise("updated")
    )
    return (
        target.select(*keys, F.struct(*value_columns).alias("old"))
        .join(
            source.select(*keys, F.struct(*value_columns).alias("new")),
            list(keys),
            "full",
        )
        .select(
            *keys,
            *(F.coalesce(after, before)[name].alias(name) for name in value_columns),
            action.alias("action"),
        )
    )


def is_insert_or_update() -> Column:
    return F.col("action").isin("inserted", "updated")
