"""Order-dependent operations on long series, split into blocks that are processed in parallel.

A window partitioned only by symbol would put its entire history in one task. These windows are
also partitioned by block, using replicated rows or one-row summaries for cross-block context.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quoteloom.functions.time import TIME
from quoteloom.runtime import materialize, task_count

Merge = Callable[[Column | str], Column]

BLOCKS_PER_TASK = 8
SAMPLED_ROWS_PER_BLOCK = 50


def block_window(keys: Sequence[str], *order: Column | str) -> WindowSpec:
    return Window.partitionBy("block", *keys).orderBy(*order)


def preceding_blocks_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window over all of a key's preceding blocks, given one summary row per block."""
    return (
        Window.partitionBy(*keys)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def assign_overlapping_blocks(
    df: DataFrame, position: Column, size: int, look_back: int = 0, look_ahead: int = 0
) -> DataFrame:
    """Assign each row to a ``block`` of ``size`` positions and replicate it to overlapping blocks.

    A block also includes the rows up to ``look_back`` positions before it and ``look_ahead`` after
    it. These copies are flagged ``borrowed`` and should be dropped once the windows are computed.
    """
    block_ids = F.sequence(
        F.floor((position - look_ahead) / size), F.floor((position + look_back) / size)
    )
    return df.withColumn("block", F.explode(block_ids)).withColumn(
        "borrowed", F.col("block") != F.floor(position / size)
    )


def fit_block_bucketizer(df: DataFrame, order: str, row_count: int) -> Bucketizer:
    """Fit a ``Bucketizer`` that maps the numeric column ``order`` to an increasing ``block`` ID.

    The splits are quantiles of a sample of ``df``, so blocks are similar in size even when the
    values are unevenly spaced. Sampling affects only how the work is partitioned.
    """
    num_blocks = BLOCKS_PER_TASK * task_count(df.sparkSession)
    fraction = min(1.0, SAMPLED_ROWS_PER_BLOCK * num_blocks / max(row_count, 1))
    sample = df.select(order).sample(fraction, seed=0)
    bounds = sample.approxQuantile(
        order, [n / num_blocks for n in range(1, num_blocks)], 0.25 / num_blocks
    )
    splits = [-math.inf, *sorted(set(bounds) or {0.0}), math.inf]
    return Bucketizer(splits=splits, inputCol=order, outputCol="block")


def assign_balanced_blocks(
    df: DataFrame, keys: Sequence[str], *order: str
) -> DataFrame:
    """Range-partition rows that are unique on ``keys`` and ``order`` into similarly sized blocks.

    Adds ``block``, which increases with the sort order, and ``ordinal``, which is consecutive
    within a key and block. The boundaries are sampled, so the result is materialized to keep
    them stable.
    """
    sorted_df = df.repartitionByRange(*order, *keys).sortWithinPartitions(*keys, *order)
    numbered_df = sorted_df.withColumns(
        {"block": F.spark_partition_id(), "ordinal": F.monotonically_increasing_id()}
    )
    return materialize(numbered_df, "blocks")


def number_rows(
    df: DataFrame, keys: Sequence[str], block: Column, order: Sequence[str] = (TIME,)
) -> DataFrame:
    """Add a 0-based ``row`` number per key by ``order``; ``block`` must increase with ``order``."""
    blocked_df = df.withColumn("block", block)
    offsets = (
        blocked_df.groupBy(*keys, "block")
        .count()
        .select(
            *keys,
            "block",
            F.sum("count").over(preceding_blocks_window(keys)).alias("offset"),
        )
    )
    row_index = (
        F.coalesce("offset", F.lit(0))
        + F.row_number().over(block_window(keys, *order))
        - 1
    )
    return (
        blocked_df.join(offsets.hint("shuffle_hash"), [*keys, "block"])
        .withColumn("row", row_index)
        .drop("block", "offset")
    )


def with_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    block: Column,
    value_col: str,
    order: str = TIME,
    wanted: Column | None = None,
) -> DataFrame:
    """Add ``previous`` and ``next``, the lag and lead of ``value_col`` per key, across any gap.

    The result is filtered by the ``wanted`` predicate. Lag and lead are computed per block, and
    only the first and last row of each block are compared across blocks.
    """
    wanted = F.lit(True) if wanted is None else wanted
    local_window = block_window(keys, order)
    is_boundary = F.col("previous").isNull() | F.col("next").isNull()
    boundary_window = Window.partitionBy(
        *keys, F.when(~is_boundary, F.col("block"))
    ).orderBy(order)
    return (
        df.withColumn("block", block)
        .withColumn("previous", F.lag(value_col).over(local_window))
        .withColumn("next", F.lead(value_col).over(local_window))
        .where(is_boundary | wanted)
        .withColumns(
            {
                "previous": F.coalesce(
                    "previous", F.lag(value_col).over(boundary_window)
                ),
                "next": F.coalesce("next", F.lead(value_col).over(boundary_window)),
            }
        )
        .where(wanted)
        .drop("block")
    )


def find_runs(
    df: DataFrame,
    keys: Sequence[str],
    block: Column,
    state: Column,
    measures: Mapping[str, tuple[Merge, Column]],
    wanted: Column,
) -> DataFrame:
    """Aggregate each key's consecutive rows with the same ``state`` into runs (gaps and islands).

    A run has ``state``, ``first_utc``, ``last_utc``, ``next_utc`` (the time of the following row,
    or null) and its ``measures``, each a mergeable aggregate such as ``F.sum`` with its input.
    Only runs matching the ``wanted`` predicate are returned. Runs are computed per block, and only
    the first and last run of each block are merged across blocks. Most rows form single-row runs,
    which are filtered before the aggregation so that discarded ones use no memory there.
    """

    def merge_runs(
        segments: DataFrame,
        partition_cols: list[str],
        starts_run: Column,
        predicate: Column,
    ) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy("first_utc")
        differs_from_prev = ~F.col("state").eqNullSafe(F.lag("state").over(window))
        differs_from_next = ~F.col("state").eqNullSafe(F.lead("state").over(window))
        return (
            segments.withColumns(
                {
                    "starts_run": differs_from_prev | starts_run,
                    "alone": differs_from_prev & differs_from_next,
                    "leads": F.lag("first_utc").over(window).isNull(),
                    "next_utc": F.coalesce(
                        "next_utc", F.lead("first_utc").over(window)
                    ),
                }
            )
            .where(~F.col("alone") | predicate)
            .withColumn("run", F.count_if("starts_run").over(window))
            .groupBy(*partition_cols, "run", "state")
            .agg(
                F.min("first_utc").alias("first_utc"),
                F.max("last_utc").alias("last_utc"),
                F.max_by("next_utc", "first_utc").alias("next_utc"),
                F.bool_or("leads").alias("leads"),
                *(
                    agg_func(name).alias(name)
                    for name, (agg_func, _) in measures.items()
                ),
            )
            .where(predicate)
        )

    row_segments = df.select(
        *keys,
        block.alias("block"),
        state.alias("state"),
        F.col(TIME).alias("first_utc"),
        F.col(TIME).alias("last_utc"),
        F.lit(None).cast("timestamp").alias("next_utc"),
        *(value.alias(name) for name, (_, value) in measures.items()),
    )
    is_block_start = F.col("leads")
    is_boundary = is_block_start | F.col("next_utc").isNull()
    block_runs = merge_runs(
        row_segments, ["block", *keys], F.lit(False), is_boundary | wanted
    )
    block_runs = block_runs.withColumn(
        "inside_block", F.when(~is_boundary, F.col("block"))
    )
    runs = merge_runs(block_runs, [*keys, "inside_block"], ~is_block_start, wanted)
    return runs.drop("inside_block", "run", "leads")
