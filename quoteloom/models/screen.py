"""Cointegration screening across all symbol pairs.

The Dickey-Fuller regression on a fit's residuals ``e`` needs only four statistics: the sums of
squares of ``e`` and of its differences, and the first and last ``e``. All four can be derived from
sums that are independent of the fit and mergeable across time chunks, so a single pass covers both
regression directions of every pair. Each tile emits only its top partners for each symbol.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteloom.models.hedge import EXACT_FIT_TOLERANCE
from quoteloom.models.tiles import (
    CHUNK_BUCKETS,
    Comoments,
    aggregate_pairwise,
    products,
)
from quoteloom.operators.sequences import with_neighbours
from quoteloom.runtime import materialize, pickle_module_by_value

pickle_module_by_value(__name__)

MIN_SHARED_BUCKETS = 50
# Below this fraction of unexplained variance, sums of products lose too much precision to be used.
_PRECISION_THRESHOLD = 1e-8
# Round off floating-point error so that partners that are rescaled copies of each other tie.
_DECIMALS = 9

_FIT_COLUMNS = ["symbol", "partner", "shared_buckets", "mean_y", "mean_x", "beta"]


def _t_stat_terms(fits: DataFrame | pd.DataFrame) -> tuple:
    """Return the two terms of ``t = numerator / sqrt(variance)``, defined for positive variance."""
    lagged_squares = fits["squares"] - fits["last_e"] ** 2
    numerator = (
        fits["last_e"] ** 2 - fits["first_e"] ** 2 - fits["change_squares"]
    ) / 2
    return numerator, (fits["change_squares"] * lagged_squares - numerator**2) / (
        fits["shared_buckets"] - 2
    )


def _summed_products(pair_values: np.ndarray) -> np.ndarray:
    return np.einsum("aij,bij->abi", pair_values, pair_values)[[0, 0, 1], [0, 1, 1]]


@dataclass
class _CointegrationAccumulator:
    """Level co-moments, difference products and endpoint values over each pair's shared buckets."""

    partners: int
    levels: Comoments = Comoments()
    changes: np.ndarray | float = 0.0
    first: np.ndarray | float = 0.0
    last: np.ndarray | float = 0.0

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        counts = np.zeros((len(left), len(right)))
        means, first, last = np.zeros((3, 2, *counts.shape))
        level_products, diff_products = np.zeros((2, 3, *counts.shape))
        for row in np.flatnonzero(~np.isnan(left).all(axis=1)):
            left_mask = ~np.isnan(left[row])
            shared_mask = ~np.isnan(right[:, left_mask])
            pair_values = np.where(
                shared_mask,
                np.broadcast_arrays(left[row, left_mask], right[:, left_mask]),
                0.0,
            )
            counts[row] = shared_mask.sum(axis=1)
            means[:, row] = pair_values.sum(axis=2) / np.maximum(counts[row], 1)
            level_products[:, row] = _summed_products(
                (pair_values - means[:, row, :, None]) * shared_mask
            )
            # Forward-fill the shared values so that differencing captures changes across gaps.
            index = np.where(
                shared_mask,
                np.arange(left_mask.sum()),
                shared_mask.argmax(axis=1, keepdims=True),
            )
            filled = np.take_along_axis(
                pair_values, np.maximum.accumulate(index, axis=1)[None], axis=2
            )
            diff_products[:, row] = _summed_products(np.diff(filled))
            first[:, row], last[:, row] = filled[..., 0], filled[..., -1]

        has_history = self.levels.shared > 0
        has_new_data = counts > 0
        self.changes += diff_products + products(first - self.last) * (
            has_history & has_new_data
        )
        self.first, self.last = np.where(has_history, self.first, first), np.where(
            has_new_data, last, self.last
        )
        self.levels += Comoments(counts, means, level_products)

    def _fit(
        self, i: np.ndarray, j: np.ndarray, pairs: pd.DataFrame, direction: slice
    ) -> pd.DataFrame:
        """Regress left on right, or right on left if ``direction`` is a reversing slice."""
        mean_y, mean_x = self.levels.means[direction, i, j]
        yy, xy, xx = self.levels.products[direction, i, j]
        dyy, dxy, dxx = self.changes[direction, i, j]
        count = self.levels.shared[i, j].astype(np.int64)
        beta = xy / xx
        columns = (*pairs.to_numpy().T[direction], count, mean_y, mean_x, beta)
        fits = pd.DataFrame(dict(zip(_FIT_COLUMNS, columns, strict=True)))
        endpoints = (self.first[direction, i, j], self.last[direction, i, j])
        first_e, last_e = (y - mean_y - beta * (x - mean_x) for y, x in endpoints)
        residual_stats = fits.assign(
            squares=yy - beta * xy,
            change_squares=dyy - 2 * beta * dxy + beta * beta * dxx,
            first_e=first_e,
            last_e=last_e,
        )
        numerator, variance = _t_stat_terms(residual_stats)
        is_precise = (
            residual_stats["squares"]
            > _PRECISION_THRESHOLD * yy + EXACT_FIT_TOLERANCE**2 * count
        )
        t_stat = numerator / variance.where(is_precise & (variance > 0)) ** 0.5
        return fits.assign(resolved=is_precise, t_stat=t_stat)

    def report(self, i: np.ndarray, j: np.ndarray, pairs: pd.DataFrame) -> pd.DataFrame:
        non_constant = (self.changes[::2, i, j] > 0).all(axis=0)
        is_valid = non_constant & (self.levels.shared[i, j] >= MIN_SHARED_BUCKETS)
        fit = partial(self._fit, i[is_valid], j[is_valid], pairs[is_valid])
        fits = pd.concat([fit(np.s_[:]), fit(np.s_[::-1])], ignore_index=True)
        ranks = fits.groupby("symbol")["t_stat"].rank(method="min")
        cutoff = (
            fits["t_stat"]
            .where(ranks <= self.partners)
            .groupby(fits["symbol"])
            .transform("max")
        )
        return fits[~fits["resolved"] | (fits["t_stat"] <= cutoff + 10.0**-_DECIMALS)]


def _recompute_from_residuals(fits: DataFrame, levels: DataFrame) -> DataFrame:
    """Recompute the statistics of near-perfect fits from their residuals, dropping exact fits."""
    points = levels.select("symbol", "bucket", "value")
    residuals = (
        fits.join(points.toDF("symbol", "bucket", "y"), "symbol")
        .join(points.toDF("partner", "bucket", "x"), ["partner", "bucket"])
        .selectExpr(*_FIT_COLUMNS, "bucket", "y - mean_y - beta * (x - mean_x) AS e")
    )
    chunk = F.floor(F.col("bucket") / CHUNK_BUCKETS)
    return (
        with_neighbours(residuals, ["symbol", "partner"], chunk, "e", order="bucket")
        .groupBy(*_FIT_COLUMNS)
        .agg(
            F.expr("sum(e * e) AS squares"),
            F.expr("sum((e - previous) * (e - previous)) AS change_squares"),
            F.expr("min_by(e, bucket) AS first_e"),
            F.expr("max_by(e, bucket) AS last_e"),
            F.expr("max(abs(e)) AS largest_residual"),
        )
        .where(F.col("largest_residual") > EXACT_FIT_TOLERANCE)
        .drop("largest_residual")
    )


def find_best_partners(levels: DataFrame, partners: int = 3) -> DataFrame:
    """Find each symbol's lowest-``t_stat`` partners from log levels (``symbol, bucket, value``)."""
    schema = (
        "symbol string, partner string, shared_buckets long, mean_y double, mean_x double, "
        "beta double, resolved boolean, t_stat double"
    )
    fits = materialize(
        aggregate_pairwise(
            levels, partial(_CointegrationAccumulator, partners), schema
        ),
        "fits",
    )
    scored = fits.select(*_FIT_COLUMNS, "t_stat")
    near_perfect = fits.where("NOT resolved")
    if not near_perfect.isEmpty():
        recomputed = _recompute_from_residuals(near_perfect, levels)
        numerator, variance = _t_stat_terms(recomputed)
        scored = scored.union(
            recomputed.select(
                *_FIT_COLUMNS, F.when(variance > 0, numerator / F.sqrt(variance))
            )
        )
    rank_window = Window.partitionBy("symbol").orderBy(
        F.round("t_stat", _DECIMALS), "partner"
    )
    return (
        scored.where(F.col("t_stat").isNotNull())
        .withColumn("position", F.row_number().over(rank_window))
        .where(F.col("position") <= partners)
        .select("symbol", "position", "partner", "shared_buckets", "beta", "t_stat")
    )
