"""A bounded-size Bloom filter for pruning non-matching hashes before a join."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteloom.llm.relational import store

_FILTER_BITS = (40, 46, 52)


def build_bloom_filter(df: DataFrame, key: str, max_cells: int) -> np.ndarray:
    """Build a Bloom filter of 64-bit cells from the hashes in column ``key``.

    ``max_cells`` must be a power of two.
    """
    n_cells = min(max_cells, 1 << (2 * df.count()).bit_length())
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright({key}, {shift}) & 63))" for shift in _FILTER_BITS
    )
    cells_df = df.groupBy(F.col(key).bitwiseAND(n_cells - 1)).agg(
        F.expr(f"bit_or({bitmask_sql})")
    )
    indices, values = store(cells_df.toDF("cell", "bits"), "filter").toArrow().columns
    cells = np.zeros(n_cells, np.int64)
    cells[indices.to_numpy()] = values.to_numpy()
    return cells


def probe_bloom_filter(hashes: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """Return the indices of ``hashes`` found in the filter, possibly including false positives."""
    cell_bits = cells[hashes & (len(cells) - 1)]
    maybe_present = np.ones_like(cell_bits)
    for shift in _FILTER_BITS:
        maybe_present &= cell_bits >> ((hashes >> shift) & 63)
    return np.flatnonzero(maybe_present)
