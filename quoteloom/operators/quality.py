"""Data quality checks for synchronized tables: fidelity, leg correlation and reconciliation.

``keys`` are the grouping columns: ``pair_id`` for multiple pairs, or empty for a single table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteloom.functions.holidays import is_market_holiday
from quoteloom.functions.quotes import BASIS_POINTS
from quoteloom.functions.statistics import pearson, percentage
from quoteloom.functions.time import TIME, minute_of_day, utc_date
from quoteloom.operators.calendars import DEFAULT_SESSION, Grid, Session
from quoteloom.operators.filling import DEFAULT_FILL, Fill, place_on_grid
from quoteloom.operators.pairs import PAIR_COLUMNS
from quoteloom.operators.sync import SIDES

BY_PAIR = ("pair_id",)
_STATES = ("real", "filled", "missing")


def _real_counts() -> list[Column]:
    return [
        F.count_if(F.col(f"{side}_age") == 0).alias(f"{side}_real") for side in SIDES
    ]


def _fidelity_percentages() -> dict[str, Column]:
    return {
        f"{side}_fidelity_pct": percentage(f"{side}_real", "total_rows")
        for side in SIDES
    }


def pair_quality(synced_df: DataFrame, pairs: DataFrame) -> DataFrame:
    """Compute row counts, leg fidelity and close correlation per pair, including empty pairs."""
    metrics = synced_df.groupBy("pair_id").agg(
        F.count("*").alias("total_rows"),
        *_real_counts(),
        pearson("a_close", "b_close").alias("correlation"),
    )
    return (
        pairs.select(*PAIR_COLUMNS)
        .join(metrics, "pair_id", "left")
        .fillna(0, ["total_rows", "a_real", "b_real"])
        .withColumns(_fidelity_percentages())
    )


def fidelity_by_leg(quality_df: DataFrame, keys: Sequence[str] = BY_PAIR) -> DataFrame:
    """Unpivot the output of ``pair_quality`` to one row per leg."""
    leg_structs = (
        F.struct(
            F.lit(side).alias("leg"),
            F.col(f"symbol_{side}").alias("symbol"),
            "total_rows",
            F.col(f"{side}_real").alias("real_rows"),
            F.col(f"{side}_fidelity_pct").alias("fidelity_pct"),
        )
        for side in SIDES
    )
    return quality_df.select(*keys, F.inline(F.array(*leg_structs)))


def basket_fidelity(baskets: DataFrame, legs: DataFrame) -> DataFrame:
    """Count real, filled and missing rows per leg, including legs absent from ``baskets``."""
    counts = baskets.groupBy("pair_id", "leg").agg(
        F.count("*").alias("total_rows"),
        *(
            F.count_if(F.col("state") == state).alias(f"{state}_rows")
            for state in _STATES
        ),
    )
    return (
        legs.join(counts, ["pair_id", "leg"], "left")
        .fillna(0)
        .withColumn("fidelity_pct", percentage("real_rows", "total_rows"))
    )


def daily_coverage(session_df: DataFrame, grid: Grid) -> DataFrame:
    """Count the retained slots, and those with real bars, per pair and grid day."""
    daily_counts = session_df.groupBy("pair_id", "date").agg(
        F.count("*").alias("kept_rows"),
        *_real_counts(),
        F.count_if(F.greatest("a_age", "b_age") == 0).alias("both_real"),
    )
    return (
        grid.days.join(daily_counts, ["pair_id", "date"], "left")
        .fillna(0)
        .select(
            *daily_counts.columns,
            percentage("kept_rows", "slots").alias("coverage_pct"),
        )
    )


def fill_limit_effects(
    session_df: DataFrame, pairs: DataFrame, limits: Sequence[int]
) -> DataFrame:
    """Compute row counts and fidelity per pair for each fill limit.

    ``session_df`` must be filled using the largest limit. A row counts toward a limit if and
    only if the age of its older bar is within that limit.
    """
    fill_limit_col = F.explode(F.lit(sorted(set(limits)))).alias("fill_limit")
    metrics = (
        session_df.groupBy("pair_id", F.greatest("a_age", "b_age").alias("age"))
        .agg(F.count("*").alias("total_rows"), *_real_counts())
        .select("*", fill_limit_col)
        .where(F.col("age") <= F.col("fill_limit"))
        .groupBy("pair_id", "fill_limit")
        .agg(*(F.sum(name).alias(name) for name in ("total_rows", "a_real", "b_real")))
    )
    return (
        pairs.select("pair_id", fill_limit_col)
        .join(metrics, ["pair_id", "fill_limit"], "left")
        .fillna(0)
        .withColumns(_fidelity_percentages())
        .drop("a_real", "b_real")
    )


def fill_errors(bars: DataFrame, grid: Grid, fill: Fill = DEFAULT_FILL) -> DataFrame:
    """Estimate the error of forward-filled closes by symbol, ``age`` and ``overnight`` flag.

    The true close of an empty slot is unknown, so each real bar is compared with the earlier
    bars that would have filled its slot had it and the bars in between been missing.
    """
    fill_window = (
        Window.partitionBy("symbol", "date")
        .orderBy("position")
        .rangeBetween(-fill.limit, 0)
    )
    age = (F.col("position") - F.col("source.position")).cast("int")
    error = F.abs(F.col("source.close") - F.col("close"))
    error_bp = BASIS_POINTS * error / F.col("close")
    return (
        place_on_grid(bars, grid, fill)
        .withColumn(
            "sources", F.collect_list(F.struct("position", "close")).over(fill_window)
        )
        .where(F.col("position") >= 0)
        .withColumn("source", F.explode("sources"))
        .where(age > 0)
        .groupBy(
            "symbol",
            age.alias("age"),
            (F.col("source.position") < 0).alias("overnight"),
        )
        .agg(
            F.count("*").alias("comparisons"),
            F.avg(error_bp).alias("mean_error_bp"),
            F.max(error_bp).alias("max_error_bp"),
            F.count_if(error > F.col("spread")).alias("beyond_spread"),
        )
    )


def reconcile(
    strict_df: DataFrame, session_df: DataFrame, keys: Sequence[str] = BY_PAIR
) -> DataFrame:
    """Count rows and unmatched timestamps in both tables, and duplicates in the strict table."""
    tagged_df = strict_df.select(
        *keys, TIME, F.lit(True).alias("is_strict")
    ).unionByName(session_df.select(*keys, TIME, F.lit(False).alias("is_strict")))
    strict_count = F.col("in_strict")
    session_count = F.col("in_session")
    return (
        tagged_df.groupBy(*keys, TIME)
        .agg(
            F.count_if("is_strict").alias("in_strict"),
            F.count_if(~F.col("is_strict")).alias("in_session"),
        )
        .groupBy(*keys)
        .agg(
            F.sum(strict_count).alias("strict_rows"),
            F.sum(session_count).alias("session_rows"),
            F.sum(strict_count - session_count).alias("row_diff"),
            F.count_if(session_count == 0).alias("lost"),
            F.count_if(strict_count == 0).alias("added"),
            F.sum(F.greatest(strict_count - 1, F.lit(0))).alias("duplicates"),
        )
        .fillna(0)
    )


def reconcile_pairs(
    strict_df: DataFrame, session_df: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Run ``reconcile`` for every pair, reporting zeros for pairs with no rows."""
    return (
        pairs.select("pair_id")
        .join(reconcile(strict_df, session_df), "pair_id", "left")
        .fillna(0)
    )


def find_unmatched_timestamps(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str] = BY_PAIR
) -> DataFrame:
    return df.select(*keys, TIME).join(other_df, [*keys, TIME], "left_anti")


def off_grid_rows(
    strict_df: DataFrame, session: Session = DEFAULT_SESSION
) -> DataFrame:
    """Return the strict rows excluded from the session table, each with a ``reason``.

    A strict row on the grid is always in the session table, so only the calendar is checked.
    """
    reason = (
        F.when(is_market_holiday(), "holiday")
        .when(minute_of_day() < session.open_minute, "before_open")
        .when(minute_of_day() > session.close_minute, "after_close")
    )
    return (
        strict_df.withColumn("date", utc_date())
        .withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
    )


def first_or_last_rows(
    df: DataFrame, num_rows: int, keys: Sequence[str] = BY_PAIR, latest: bool = False
) -> DataFrame:
    """Return the earliest or latest ``num_rows`` rows per key.

    ``position`` numbers them from 1 in time order. Each task shuffles only its local top
    ``num_rows`` rows per key.
    """
    key_window = Window.partitionBy(*keys)
    rank = F.row_number().over(key_window.orderBy(F.desc(TIME) if latest else TIME))
    top_rows = df.withColumn("position", rank).where(F.col("position") <= num_rows)
    if latest:
        top_rows = top_rows.withColumn(
            "position", F.row_number().over(key_window.orderBy(TIME))
        )
    return top_rows


def head_and_tail(
    df: DataFrame, num_rows: int = 5, keys: Sequence[str] = BY_PAIR
) -> DataFrame:
    """Return the first and last rows per key, labeled with ``side`` and ``position``."""
    head = first_or_last_rows(df, num_rows, keys).withColumn("side", F.lit("head"))
    tail = first_or_last_rows(df, num_rows, keys, latest=True).withColumn(
        "side", F.lit("tail")
    )
    return head.union(tail)


def coverage(df: DataFrame, keys: Sequence[str] = BY_PAIR) -> DataFrame:
    """Return ``total_rows``, ``first_slot`` and ``last_slot`` per key."""
    return df.groupBy(*keys).agg(
        F.count("*").alias("total_rows"),
        F.min(TIME).alias("first_slot"),
        F.max(TIME).alias("last_slot"),
    )
