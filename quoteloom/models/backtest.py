"""Out-of-sample backtest of a mean-reversion strategy per pair, fitted on prior days only.

No position is held overnight, so pair-days are simulated independently and in parallel. Windows
over a pair's history only sort one summary row per day.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteloom.functions.time import TIME
from quoteloom.models.hedge import EXACT_FIT_TOLERANCE, MIN_OBSERVATIONS, log_levels
from quoteloom.operators.sync import pair_fields
from quoteloom.runtime import materialize

PRICE_FIELDS = ("close", "bid", "ask")
# Cumulative returns within this tolerance are treated as tied.
TIE_TOLERANCE = 1e-9

_PAIR_DAY_KEYS = ["pair_id", "date"]
_PARAMETER_COLUMNS = ["entry_z", "exit_z"]

# Reduces a day's ``rows`` to an array of alternating trade entry and exit indices.
_POSITION_CHANGES_SQL = """
aggregate(
  sequence(0, size(rows) - 1),
  cast(array() AS array<int>),
  (turns, n) -> if(
    if(size(turns) % 2 = 0,
       abs(rows[n].z) >= entry_z AND n < size(rows) - 1,
       sign(rows[element_at(turns, -1)].z) * rows[n].z <= exit_z OR n = size(rows) - 1),
    array_append(turns, n),
    turns))
"""


def fit_expanding_window(levels: DataFrame) -> DataFrame:
    """Fit ``alpha``, ``beta`` and ``residual_sd`` per pair and date, using all prior dates.

    Running sums are taken over ``x`` and the spread ``y - x``, both shifted by the first day's
    means. This preserves numerical precision when the legs are nearly identical.
    """
    daily_stats = (
        levels.withColumn("gap", F.col("y") - F.col("x"))
        .groupBy(*_PAIR_DAY_KEYS)
        .agg(
            F.count("*").alias("rows"),
            *(F.avg(name).alias(name) for name in ("x", "gap")),
            *(
                F.expr(f"regr_{name}(gap, x) AS {name}")
                for name in ("sxx", "sxy", "syy")
            ),
            *(
                F.expr(f"{agg}({name}) AS {agg}_{name}")
                for agg in ("min", "max")
                for name in "xy"
            ),
        )
    )
    by_date = "PARTITION BY pair_id ORDER BY date"
    over_prior_days = (
        f"OVER ({by_date} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    terms = {"n": "rows", "u": "rows * u", "v": "rows * v"}
    terms |= {
        "uu": "sxx + rows * u * u",
        "uv": "sxy + rows * u * v",
        "vv": "syy + rows * v * v",
    }
    return (
        daily_stats.selectExpr(
            "*", *(f"first({v}) OVER ({by_date}) AS {v}0" for v in ("x", "gap"))
        )
        .selectExpr("*", "x - x0 AS u", "gap - gap0 AS v")
        .selectExpr(
            *_PAIR_DAY_KEYS,
            "x0",
            "gap0",
            *(
                f"sum({term}) {over_prior_days} AS {name}"
                for name, term in terms.items()
            ),
            *(
                f"min(min_{v}) {over_prior_days} < max(max_{v}) {over_prior_days} AS {v}_varies"
                for v in "xy"
            ),
        )
        .where(f"n >= {MIN_OBSERVATIONS} AND x_varies AND y_varies")
        .selectExpr("*", "try_divide(uv - u * v / n, uu - u * u / n) AS tilt")
        .selectExpr(
            *_PAIR_DAY_KEYS,
            "gap0 + v / n - tilt * (x0 + u / n) AS alpha",
            "1 + tilt AS beta",
            "sqrt(try_divide(greatest(vv - v * v / n - tilt * (uv - u * v / n), 0), n - 2))"
            " AS residual_sd",
        )
        .where(F.col("residual_sd") >= EXACT_FIT_TOLERANCE)
    )


def _build_test_days(session: DataFrame) -> DataFrame:
    """Return ``beta`` and the time-sorted unfilled ``rows`` with z-scores per fitted pair-day."""
    is_observed = (F.greatest("a_age", "b_age") == 0).alias("real")
    levels = log_levels(session, TIME, *pair_fields(PRICE_FIELDS), is_observed)
    row = F.struct(
        TIME,
        F.expr("(y - alpha - beta * x) / residual_sd AS z"),
        *pair_fields(PRICE_FIELDS),
    )
    return (
        levels.where("real")
        .join(materialize(fit_expanding_window(levels), "fits"), _PAIR_DAY_KEYS)
        .groupBy(*_PAIR_DAY_KEYS, "beta")
        .agg(F.sort_array(F.collect_list(row)).alias("rows"))
    )


def _trade_return_sql(buy_field: str, sell_field: str) -> str:
    """Build SQL for the return of trade ``t``, using the given buy and sell price fields."""
    weights = {"a": "t.side / (1 + abs(beta))", "b": "-beta * t.side / (1 + abs(beta))"}
    return " + ".join(
        f"{weight} * (if({weight} > 0, t.exit.{leg}_{sell_field} / t.entry.{leg}_{buy_field},"
        f" t.exit.{leg}_{buy_field} / t.entry.{leg}_{sell_field}) - 1)"
        for leg, weight in weights.items()
    )


def _with_trades(
    pair_days: DataFrame, param_grid: Sequence[tuple[float, float]]
) -> DataFrame:
    """Return one row per pair-day and parameter combination, with an array of its ``trades``."""
    if not param_grid or any(entry_z <= 0 for entry_z, _ in param_grid):
        raise ValueError(f"Need settings with positive entry scores, got {param_grid}")
    params_sql = ", ".join(
        f"struct({a:.17e}D AS entry_z, {b:.17e}D AS exit_z)" for a, b in param_grid
    )
    round_trips_sql = """transform(
        filter(turns, (turn, n) -> n % 2 = 0),
        (turn, n) -> struct(
          int(-sign(rows[turn].z)) AS side, rows[turn] AS entry, rows[turns[2 * n + 1]] AS exit))"""
    trade_sql = f"""struct(
        t.entry.{TIME} AS opened_utc, t.exit.{TIME} AS closed_utc, t.side AS side, beta,
        {_trade_return_sql("close", "close")} AS gross_return, {_trade_return_sql("ask", "bid")} AS net_return)"""
    return (
        pair_days.selectExpr("*", f"inline(array({params_sql}))")
        .selectExpr("*", f"{_POSITION_CHANGES_SQL} AS turns")
        .selectExpr(
            *_PAIR_DAY_KEYS,
            *_PARAMETER_COLUMNS,
            f"transform({round_trips_sql}, t -> {trade_sql}) AS trades",
        )
    )


def backtest(
    session: DataFrame, entry_z: float = 2.0, exit_z: float = 0.5
) -> DataFrame:
    """Return one row per trade, with gross (close price) and net (bid/ask) returns.

    A trade opens against the deviation when the residual's absolute z-score reaches ``entry_z``.
    It closes when the z-score reverts to ``exit_z``, or at the day's last row. Filled rows are
    never traded. The legs are weighted 1 to ``-beta``, normalized to a gross exposure of one.
    """
    daily_trades = _with_trades(_build_test_days(session), [(entry_z, exit_z)])
    return daily_trades.select("pair_id", F.inline_outer("trades")).where(
        "side IS NOT NULL"
    )


def optimize_walk_forward(
    session: DataFrame,
    entry_thresholds: Sequence[float],
    exit_thresholds: Sequence[float],
) -> DataFrame:
    """For each pair-day, select the thresholds most profitable on prior days and evaluate them.

    Ties are broken by the highest entry threshold, then the lowest exit threshold.
    """
    param_grid = sorted(set(product(entry_thresholds, exit_thresholds)))
    train_window = Window.partitionBy("pair_id", *_PARAMETER_COLUMNS).orderBy("date")
    train_window = train_window.rowsBetween(Window.unboundedPreceding, -1)
    day_window = Window.partitionBy(*_PAIR_DAY_KEYS)
    is_best = F.col("train_return") >= F.col("best") - TIE_TOLERANCE
    rank_window = day_window.orderBy(is_best.desc(), F.desc("entry_z"), "exit_z")
    return (
        _with_trades(_build_test_days(session), param_grid)
        .selectExpr(
            *_PAIR_DAY_KEYS,
            *_PARAMETER_COLUMNS,
            "bigint(size(trades)) AS test_trades",
            "aggregate(trades, 0D, (total, t) -> total + t.net_return) AS test_return",
        )
        .withColumn("train_return", F.sum("test_return").over(train_window))
        .withColumn("best", F.max("train_return").over(day_window))
        .withColumn("choice", F.row_number().over(rank_window))
        .where("choice = 1 AND best IS NOT NULL")
        .select(
            *_PAIR_DAY_KEYS,
            *_PARAMETER_COLUMNS,
            "train_return",
            "test_trades",
            "test_return",
        )
    )
