"""Align bars to a grid and forward-fill short gaps using windows partitioned by day.

A fill can cross days without a window over the symbol's full history: the few bars that can
fill slots on a later day are replicated to that day at negative positions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteloom.functions.time import TIME, utc_date
from quoteloom.operators.bars import bar_fields
from quoteloom.operators.calendars import Grid
from quoteloom.operators.load import repartition_by_size, size_aware_join
from quoteloom.runtime import materialize


@dataclass(frozen=True)
class Fill:
    """Forward-fill policy: fill up to ``limit`` slots after a bar, across days if ``overnight``."""

    limit: int = 5
    overnight: bool = True

    def __post_init__(self) -> None:
        if self.limit < 0:
            raise ValueError(f"The fill limit cannot be negative: {self.limit}")


DEFAULT_FILL = Fill()
NO_FILL = Fill(limit=0)


def _series_days(days: DataFrame, grid: Grid, legs: DataFrame | None) -> DataFrame:
    return days if legs is None else days.join(legs, list(grid.keys))


def _series_columns(grid: Grid, legs: DataFrame | None) -> list[str]:
    return list(grid.keys) if legs is None else legs.columns


def place_on_grid(
    bars: DataFrame, grid: Grid, fill: Fill, legs: DataFrame | None = None
) -> DataFrame:
    """Replicate each on-grid bar to every day whose slots it can fill, and drop off-grid bars.

    ``legs`` maps symbols to grid keys when the grid is not keyed by symbol. Each row contains the
    series columns, the target day's ``date``, ``opens_ms`` and ``slots``, the bar's ``position``
    relative to that day's first slot, ``source_utc`` and the bar fields.
    """
    lookahead_days = math.ceil(fill.limit / grid.fewest_slots) if fill.overnight else 0
    lookahead_window = (
        Window.partitionBy(*grid.keys).orderBy("date").rowsBetween(0, lookahead_days)
    )
    target_days = F.expr(
        "collect_list(struct(date, opens_ms, slots, first_slot))"
    ).over(lookahead_window)
    day_mapping = grid.days.withColumn("served", target_days).withColumn(
        "served", F.explode("served")
    )
    day_mapping = materialize(_series_days(day_mapping, grid, legs), "routes")

    source_position = f"floor((unix_millis({TIME}) - opens_ms) / {grid.step_ms})"
    target_position = f"{source_position} + first_slot - served.first_slot"
    return (
        size_aware_join(
            bars.withColumn("date", utc_date()), day_mapping, "symbol", "date"
        )
        .where(
            f"{source_position} BETWEEN 0 AND slots - 1 AND {target_position} >= -{fill.limit}"
        )
        .selectExpr(
            *_series_columns(grid, legs),
            "served.date",
            "served.opens_ms",
            "served.slots",
            f"{target_position} AS position",
            f"{TIME} AS source_utc",
            *bar_fields(bars),
        )
    )


def expand_runs(runs: DataFrame, end_expr: str, step_ms: int) -> DataFrame:
    """Explode runs into the day's slots from ``position`` through SQL expression ``end_expr``."""
    return (
        runs.where(f"greatest(position, 0) <= {end_expr}")
        .selectExpr(
            "*", f"explode(sequence(greatest(position, 0), {end_expr}, 1)) AS slot"
        )
        .selectExpr("*", f"timestamp_millis(opens_ms + slot * {step_ms}) AS {TIME}")
    )


def forward_fill(
    bars: DataFrame,
    grid: Grid,
    fill: Fill = DEFAULT_FILL,
    legs: DataFrame | None = None,
) -> DataFrame:
    """Return one row per series and slot with a ``state`` of ``real``, ``filled`` or ``missing``.

    A filled row copies all fields from the bar at ``source_utc``. Only bars are shuffled; each
    is then exploded into the slots up to the next bar.
    """
    series_columns = _series_columns(grid, legs)
    # Start each day with a sentinel bar beyond the fill limit, so that slots before the first
    # real bar also get rows.
    sentinels = _series_days(grid.days, grid, legs).select(
        *series_columns,
        "date",
        "opens_ms",
        "slots",
        F.lit(-fill.limit - 1).alias("position"),
    )
    sentinels = materialize(sentinels, "series-days")
    day_window = Window.partitionBy(*series_columns, "date").orderBy("position")
    aligned = place_on_grid(bars, grid, fill, legs).unionByName(
        sentinels, allowMissingColumns=True
    )
    # Size partitions by the output slot count, which can far exceed the number of input bars.
    slot_count = sentinels.agg(F.sum("slots")).first()[0] or 0
    runs = repartition_by_size(aligned, slot_count, *grid.keys, "date").withColumn(
        "until", F.coalesce(F.lead("position").over(day_window), "slots")
    )
    within_limit = f"slot - position <= {fill.limit}"
    return expand_runs(runs, "until - 1", grid.step_ms).selectExpr(
        *series_columns,
        "date",
        TIME,
        f"if(slot = position, 'real', if({within_limit}, 'filled', 'missing')) AS state",
        *(
            f"if({within_limit}, {name}, NULL) AS {name}"
            for name in ("source_utc", *bar_fields(bars))
        ),
    )


def find_grid_gaps(
    bars: DataFrame, grid: Grid, fill_limit: int = DEFAULT_FILL.limit
) -> DataFrame:
    """Find the maximal runs of consecutive empty slots on a grid keyed by symbol.

    Gaps are detected per day. Only those at a session boundary are then merged across days.
    """
    sentinels = grid.days.select(
        "symbol", "date", "opens_ms", "slots", F.lit(-1).alias("position"), "first_slot"
    )
    aligned = place_on_grid(bars.select("symbol", TIME), grid, NO_FILL)
    day_window = Window.partitionBy("symbol", "date").orderBy("position")
    gap_start = F.col("position") + 1
    gap_end = F.col("until")
    segments = (
        aligned.unionByName(sentinels, allowMissingColumns=True)
        .withColumns(
            {
                "until": F.coalesce(F.lead("position").over(day_window), "slots"),
                "first_slot": F.first("first_slot").over(day_window),
            }
        )
        .where(gap_start < gap_end)
        .select(
            "symbol",
            F.when((gap_start > 0) & (gap_end < F.col("slots")), F.col("date")).alias(
                "inside_day"
            ),
            (F.col("first_slot") + gap_start).alias("start"),
            (gap_end - gap_start).alias("length"),
            (F.col("opens_ms") + gap_start * grid.step_ms).alias("first_ms"),
            (F.col("opens_ms") + (gap_end - 1) * grid.step_ms).alias("last_ms"),
        )
    )
    # Gaps and islands: segments of one gap share the same end slot minus cumulative gap length.
    segment_window = Window.partitionBy("symbol", "inside_day").orderBy("start")
    gap_id = F.col("start") + F.col("length") - F.sum("length").over(segment_window)
    filled_slots = F.when(F.min("start") == 0, 0).otherwise(
        F.least(F.sum("length"), F.lit(fill_limit))
    )
    return (
        segments.withColumn("gap", gap_id)
        .groupBy("symbol", "inside_day", "gap")
        .agg(
            F.timestamp_millis(F.min("first_ms")).alias("first_slot"),
            F.timestamp_millis(F.max("last_ms")).alias("last_slot"),
            F.sum("length").alias("slots"),
            filled_slots.cast("int").alias("filled_slots"),
        )
        .drop("inside_day", "gap")
    )
