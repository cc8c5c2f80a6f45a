"""Pairwise correlations of symbol returns, computed over the time buckets each pair shares."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from quoteloom.models.tiles import (
    Comoments,
    aggregate_pairwise,
    presence_mask,
    products,
)
from quoteloom.operators.signals import MIN_SHARED_RETURNS
from quoteloom.runtime import pickle_module_by_value

pickle_module_by_value(__name__)

# A centred sum of squares below this fraction of the raw sum indicates catastrophic cancellation.
_CANCELLATION_THRESHOLD = 1e-4


def _two_pass_comoments(
    series: np.ndarray, others: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute means and co-moments of one series against several others.

    Co-moments involving a constant series are exactly zero.
    """
    paired = np.stack(np.broadcast_arrays(series, others))
    overlap = ~np.isnan(paired).any(axis=0)
    origins = paired[:, np.arange(len(others)), overlap.argmax(axis=1)]
    shifted = np.where(overlap, paired - origins[..., None], 0)
    offsets = shifted.sum(axis=2) / overlap.sum(axis=1)
    return origins + offsets, products((shifted - offsets[..., None]) * overlap).sum(
        axis=2
    )


def _compute_comoments(left: np.ndarray, right: np.ndarray) -> Comoments:
    """Compute co-moments by matrix multiplication, shifting each series by its first value.

    Falls back to the two-pass algorithm for pairs affected by catastrophic cancellation.
    """
    has_x = presence_mask(left)
    has_y = presence_mask(right)
    x0, y0 = (
        np.nan_to_num(
            np.take_along_axis(values, mask.argmax(axis=1, keepdims=True), axis=1)
        )
        for values, mask in ((left, has_x), (right, has_y))
    )
    x = np.nan_to_num(left - x0)
    y = np.nan_to_num(right - y0)
    counts = has_x @ has_y.T
    offsets = np.stack([x @ has_y.T, has_x @ y.T]) / np.maximum(counts, 1)
    raw = np.stack([(x * x) @ has_y.T, x @ y.T, has_x @ (y * y).T])
    means = offsets + np.broadcast_arrays(x0, y0.T)
    centred = raw - counts * products(offsets)
    lost_precision = (centred[::2] < _CANCELLATION_THRESHOLD * raw[::2]).any(axis=0)
    for row in np.flatnonzero(lost_precision.any(axis=1)):
        cols = lost_precision[row]
        means[:, row, cols], centred[:, row, cols] = _two_pass_comoments(
            left[row], right[cols]
        )
    return Comoments(counts, means, centred)


@dataclass
class _Correlations:
    min_shared: int
    at_least: float | None
    moments: Comoments = Comoments()

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        self.moments += _compute_comoments(left, right)

    def report(self, i: np.ndarray, j: np.ndarray, pairs: pd.DataFrame) -> pd.DataFrame:
        counts, (xx, xy, yy) = self.moments.shared[i, j], self.moments.products[:, i, j]
        correlation = (xy / np.sqrt(np.where(xx * yy > 0, xx * yy, np.nan))).clip(-1, 1)
        mask = counts >= self.min_shared
        if self.at_least is not None:
            mask &= correlation >= self.at_least
        return pairs.assign(
            shared_returns=counts.astype(np.int64), correlation=correlation
        )[mask]


def return_correlations(
    returns: DataFrame,
    min_shared: int = MIN_SHARED_RETURNS,
    at_least: float | None = None,
) -> DataFrame:
    """Compute the correlation of each symbol pair with at least ``min_shared`` overlapping returns.

    The correlation is null if either series is constant over the overlap. If ``at_least`` is set,
    lower correlations are filtered out within each tile, before any rows are emitted.
    """
    return aggregate_pairwise(
        returns,
        partial(_Correlations, min_shared, at_least),
        "left string, right string, shared_returns long, correlation double",
    ).selectExpr(
        "least(left, right) AS symbol_x",
        "greatest(left, right) AS symbol_y",
        "shared_returns",
        "correlation",
    )
