"""Pairwise statistics across all symbols, computed with tiled matrix operations.

A self-join on time would produce one row per symbol pair and bucket. Instead, symbols are
hash-partitioned into groups, and each pair of groups forms a tile. A task streams the tile's
history in time chunks, as two dense matrices of bounded size, and merges each chunk into an
accumulator. Each symbol pair is processed in exactly one tile, and only the accumulator's final
results are emitted as rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from typing import Protocol

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteloom.runtime import (
    materialize,
    pickle_module_by_value,
    repartition_across_cores,
    task_count,
)

pickle_module_by_value(__name__)

GROUP_SYMBOLS = 128
CHUNK_BUCKETS = 4096
_MIN_GROUP_SIZE = 32


class TileAccumulator(Protocol):
    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        """Accumulate the next chunk: symbol-by-bucket matrices with NaN for missing values."""

    def report(self, i: np.ndarray, j: np.ndarray, pairs: pd.DataFrame) -> pd.DataFrame:
        """Return results for the ``pairs`` (``left``, ``right``) at matrix rows ``i`` and ``j``."""


def products(pair_values: np.ndarray) -> np.ndarray:
    """Return the elementwise products ``left * left``, ``left * right`` and ``right * right``."""
    return pair_values[[0, 0, 1]] * pair_values[[0, 1, 1]]


@dataclass(frozen=True)
class Comoments:
    """Mergeable pairwise moments: ``shared`` bucket counts, ``means`` and centred ``products``."""

    shared: np.ndarray | float = 0.0
    means: np.ndarray | float = 0.0
    products: np.ndarray | float = 0.0

    def __add__(self, other: Comoments) -> Comoments:
        count = self.shared + other.shared
        weight = other.shared / np.maximum(count, 1)
        delta = other.means - self.means
        correction = products(delta) * self.shared * weight
        means = self.means + delta * weight
        return Comoments(count, means, self.products + other.products + correction)


def presence_mask(values: np.ndarray) -> np.ndarray:
    """Return a multiplicative mask with 1 for present values and 0 for NaN."""
    return (~np.isnan(values)).astype(float)


def assign_groups(symbols: DataFrame, num_groups: int) -> DataFrame:
    """Assign each symbol a hash-based ``group`` and a zero-based ``member`` index within it."""
    member_index = (
        F.row_number().over(Window.partitionBy("group").orderBy("symbol")) - 1
    )
    assigned = symbols.withColumn("group", F.pmod(F.hash("symbol"), F.lit(num_groups)))
    return materialize(assigned.withColumn("member", member_index), "groups")


def _aggregate_tile(
    tile: tuple[int, int], rows: Iterable, summary: TileAccumulator
) -> pd.DataFrame:
    symbols_by_group = {}
    for _, chunk in groupby(rows, lambda row: row.chunk):
        chunk = list(chunk)
        buckets = np.unique(np.concatenate([row.bucket for row in chunk]))
        values = {
            group: np.full((chunk[0].members, len(buckets)), np.nan) for group in tile
        }
        symbols_by_group = symbols_by_group or {
            group: np.full(chunk[0].members, None) for group in tile
        }
        for row in chunk:
            values[row.group][row.member, buckets.searchsorted(row.bucket)] = row.value
            symbols_by_group[row.group][row.member] = row.symbol
        summary.add(*(values[group] for group in tile))
    left, right = (symbols_by_group[group] for group in tile)
    pair_mask = np.outer(pd.notna(left), pd.notna(right))
    i, j = np.nonzero(np.triu(pair_mask, 1) if left is right else pair_mask)
    return summary.report(i, j, pd.DataFrame({"left": left[i], "right": right[j]}))


def aggregate_pairwise(
    series: DataFrame, accumulator_factory: Callable[[], TileAccumulator], schema: str
) -> DataFrame:
    """Aggregate a long-format ``symbol, bucket, value`` table with one accumulator per tile."""
    symbol_chunks = materialize(
        series.groupBy(
            "symbol", F.floor(F.col("bucket") / CHUNK_BUCKETS).alias("chunk")
        )
        .agg(F.collect_list(F.struct("bucket", "value")).alias("points"))
        .select("symbol", "chunk", "points.bucket", "points.value"),
        "strips",
    )
    symbols = symbol_chunks.select("symbol").distinct()
    num_symbols = symbols.count()
    # Use smaller groups when there are few symbols, so that there is a tile for every task.
    groups_for_parallelism = min(
        math.isqrt(2 * task_count(series.sparkSession)), num_symbols // _MIN_GROUP_SIZE
    )
    num_groups = max(1, math.ceil(num_symbols / GROUP_SYMBOLS), groups_for_parallelism)
    assignments = assign_groups(symbols, num_groups)
    max_group_size = (assignments.agg(F.max("member")).first()[0] or 0) + 1

    def aggregate_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in batch.itertuples())
        for tile, tile_rows in groupby(rows, lambda row: (row.low, row.high)):
            if len(result := _aggregate_tile(tile, tile_rows, accumulator_factory())):
                yield result

    tiles = (
        symbol_chunks.join(assignments, "symbol")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(num_groups - 1))))
        .withColumns(
            {"low": F.least("group", "other"), "high": F.greatest("group", "other")}
        )
    )
    sorted_tiles = repartition_across_cores(tiles, "low", "high").sortWithinPartitions(
        "low", "high", "chunk"
    )
    return sorted_tiles.withColumn("members", F.lit(max_group_size)).mapInPandas(
        aggregate_partition, schema
    )
