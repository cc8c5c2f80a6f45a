"""Time-varying hedge ratio estimation with a Kalman filter whose state persists across days.

Filtering is sequential, but a block of rows can be filtered before its initial state is known,
because the result is affine in that state (Särkkä and García-Fernández, "Temporal Parallelization
of Bayesian Smoothers", 2021). All days are reduced to such summaries in parallel. Only the daily
summaries are then combined sequentially for each pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteloom.functions.time import TIME
from quoteloom.runtime import materialize, pickle_module_by_value

pickle_module_by_value(__name__)

_DAY_COLUMNS = ["pair_id", "date", "day_rows"]
_DAY_SCHEMA = "pair_id long, date date, day_rows long"


@dataclass(frozen=True)
class DriftModel:
    """Random-walk model of ``(alpha, beta)``, with ``drift_variance`` added before each row."""

    start: tuple[float, float] = (0.0, 1.0)
    start_variance: tuple[float, float] = (1e-4, 1.0)
    drift_variance: tuple[float, float] = (1e-9, 1e-5)
    noise_variance: float = 1e-6


DEFAULT_DRIFT = DriftModel()


def _compute_filter_summaries(model: DriftModel, days: pd.DataFrame) -> np.ndarray:
    """Run the filter vectorized across days, each from an unknown initial state ``s``.

    Returns a 2 x 8 matrix per day: the final state as a function of ``(s, 1)``, its covariance, and
    the day's information about ``s`` as the upper rows of a quadratic form in ``(s, 1)``.
    """
    lengths = days["day_rows"].to_numpy()
    offsets = np.cumsum(lengths) - lengths
    ys = np.concatenate(days["ys"].tolist())
    xs = np.concatenate(days["xs"].tolist())
    state = np.tile(np.eye(2, 3), (len(days), 1, 1))
    covariance = np.zeros((len(days), 2, 2))
    information = np.zeros((len(days), 2, 3))
    for step in range(lengths.max()):
        active = np.flatnonzero(lengths > step)
        row_indices = offsets[active] + step
        design = np.stack([np.ones(len(active)), xs[row_indices]], axis=1)[:, None, :]
        predicted_cov = covariance[active] + np.diag(model.drift_variance)
        cross_cov = predicted_cov @ design.mT
        innovation_var = design @ cross_cov + model.noise_variance
        innovation = -design @ state[active]
        innovation[:, 0, 2] += ys[row_indices]
        state[active] += cross_cov @ innovation / innovation_var
        covariance[active] = predicted_cov - cross_cov @ cross_cov.mT / innovation_var
        information[active] += innovation[:, :, :2].mT @ innovation / innovation_var
    return np.concatenate([state, covariance, information], axis=2)


def _summarize_days(
    model: DriftModel, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    for batch in batches:
        if len(batch):
            summaries = _compute_filter_summaries(model, batch).reshape(len(batch), -1)
            yield batch[_DAY_COLUMNS].assign(summary=list(summaries))


def _propagate_daily_states(model: DriftModel, days: pd.DataFrame) -> pd.DataFrame:
    days = days.sort_values("date")
    mean = np.array(model.start)
    covariance = np.diag(model.start_variance)
    end_of_day_states = []
    for summary in days["summary"]:
        transition, offset, noise_cov, precision, gradient = np.hsplit(
            summary.reshape(2, 8), [2, 3, 5, 7]
        )
        update = transition @ np.linalg.inv(np.eye(2) + covariance @ precision)
        mean = update @ (mean - covariance @ gradient[:, 0]) + offset[:, 0]
        covariance = update @ covariance @ transition.T + noise_cov
        end_of_day_states.append(mean)
    alphas, betas = np.transpose(end_of_day_states)
    return days[_DAY_COLUMNS].assign(alpha=alphas, beta=betas)


def track_hedge_ratios(
    session: DataFrame, model: DriftModel = DEFAULT_DRIFT
) -> DataFrame:
    """Return each pair's end-of-day states, using log levels relative to the pair's first row."""
    sorted_rows = F.sort_array(F.collect_list(F.struct(TIME, "a_close", "b_close")))
    days = materialize(
        session.groupBy("pair_id", "date")
        .agg(F.count("*").alias("day_rows"), sorted_rows.alias("rows"))
        .select(
            *_DAY_COLUMNS,
            "rows.a_close",
            "rows.b_close",
            F.col("rows")[0].alias("opening"),
        ),
        "days",
    )
    base_prices = days.groupBy("pair_id").agg(F.min("opening").alias("origin"))
    levels = days.join(materialize(base_prices), "pair_id").selectExpr(
        *_DAY_COLUMNS,
        "transform(a_close, close -> ln(close / origin.a_close)) AS ys",
        "transform(b_close, close -> ln(close / origin.b_close)) AS xs",
    )
    return (
        levels.mapInPandas(
            partial(_summarize_days, model), f"{_DAY_SCHEMA}, summary array<double>"
        )
        .groupBy("pair_id")
        .applyInPandas(
            lambda summaries: _propagate_daily_states(model, summaries),
            f"{_DAY_SCHEMA}, alpha double, beta double",
        )
    )
