"""Time alignment of pair legs: by exact timestamp, on a session grid, or by as-of join on ticks.

Synchronized rows have ``pair_id``, ``date``, ``datetime_utc``, each leg's bar fields prefixed with
``a_`` or ``b_``, and ``a_age`` and ``b_age``: the bar's age in slots, or 0 if it was not filled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteloom.functions.time import HOUR_MS, MINUTE_MS, TIME, Frequency, utc_date
from quoteloom.operators.bars import (
    BAR_FIELDS,
    add_empty_buckets,
    bar_fields,
    bar_spans,
)
from quoteloom.operators.calendars import Grid, Session, session_grid
from quoteloom.operators.filling import (
    DEFAULT_FILL,
    Fill,
    expand_runs,
    forward_fill,
    place_on_grid,
)
from quoteloom.operators.load import count_joined_rows, repartition_by_size
from quoteloom.operators.lookup import join_lookup
from quoteloom.operators.pairs import PAIR_COLUMNS, pair_legs, filter_pairs_with_data
from quoteloom.operators.sequences import assign_overlapping_blocks, block_window
from quoteloom.runtime import materialize

SIDES = {"a": 1, "b": 2}


def pair_fields(fields: Sequence[str] = BAR_FIELDS) -> list[str]:
    return [f"{side}_{field}" for side in SIDES for field in fields]


PAIR_TABLE_COLUMNS = ("pair_id", TIME, *pair_fields())


def sync_strict(
    bars: DataFrame, pairs: DataFrame, bar_counts: DataFrame | None = None
) -> DataFrame:
    """Inner-join both legs' bars on timestamp, without session hours, holidays or filling.

    The bars are counted to size partitions, unless ``bar_counts`` has a ``count`` per ``symbol``.
    """
    fields = bar_fields(bars)

    def select_leg(side: str) -> DataFrame:
        return bars.select("symbol", TIME, *fields).toDF(
            f"symbol_{side}", TIME, *(f"{side}_{field}" for field in fields)
        )

    total_bars = (
        bars.count()
        if bar_counts is None
        else (bar_counts.agg(F.sum("count")).first()[0] or 0)
    )
    join_keys = [TIME, "symbol_b"]
    row_count = max(count_joined_rows(bars, pairs, "symbol_a", bar_counts), total_bars)
    return (
        repartition_by_size(
            select_leg("a").join(pairs.select(*PAIR_COLUMNS), "symbol_a"),
            row_count,
            *join_keys,
        )
        .join(
            repartition_by_size(select_leg("b"), row_count, *join_keys).hint("merge"),
            join_keys,
        )
        .select("pair_id", TIME, *pair_fields(fields))
        .withColumns({"date": utc_date(), "a_age": F.lit(0), "b_age": F.lit(0)})
    )


def sync_unfilled(
    bars: DataFrame, pairs: DataFrame, frequency: Frequency = "1min"
) -> DataFrame:
    """Return the unfilled closes ``a_raw`` and ``b_raw`` for every bucket in either leg's span."""
    legs = materialize(pair_legs(pairs), "legs")
    close_exprs = (
        f"if(leg = {leg}, close, NULL) AS {side}_raw" for side, leg in SIDES.items()
    )
    leg_closes = bars.join(legs, "symbol").selectExpr("pair_id", TIME, *close_exprs)
    return add_empty_buckets(
        leg_closes, bar_spans(bars).join(legs, "symbol"), ["pair_id"], frequency
    )


def sync_session(
    bars: DataFrame,
    pairs: DataFrame,
    grid: Grid,
    fill: Fill = DEFAULT_FILL,
    bar_counts: DataFrame | None = None,
) -> DataFrame:
    """Return the slots of a grid keyed by ``pair_id`` where both legs have a bar after filling.

    Forward-fills and aligns in a single pass per pair and day. Each bar of either leg starts a run
    of slots with the same two bars, which ends at the next bar or when the older bar exceeds the
    fill limit. See ``sync_strict`` for ``bar_counts``.
    """
    fields = bar_fields(bars)
    window_sql = "PARTITION BY pair_id, date ORDER BY position, leg"
    running_window_sql = f"{window_sql} ROWS UNBOUNDED PRECEDING"
    bar_struct = f"struct({', '.join(['position', *fields])})"
    latest_bar_exprs = (
        f"last(if(leg = {leg}, {bar_struct}, NULL), true) OVER ({running_window_sql}) AS {side}"
        for side, leg in SIDES.items()
    )
    legs = pair_legs(pairs)
    row_count = count_joined_rows(bars, legs, sizes=bar_counts)
    runs = (
        repartition_by_size(
            place_on_grid(bars, grid, fill, legs), row_count, "pair_id", "date"
        )
        .selectExpr(
            "*",
            f"coalesce(lead(position) OVER ({window_sql}), slots) AS until",
            *latest_bar_exprs,
        )
        .where("a IS NOT NULL AND b IS NOT NULL")
    )
    last_slot_sql = f"least(until - 1, least(a.position, b.position) + {fill.limit})"
    return expand_runs(runs, last_slot_sql, grid.step_ms).selectExpr(
        "pair_id",
        TIME,
        *(f"{side}.{field} AS {side}_{field}" for side in SIDES for field in fields),
        "date",
        *(f"int(slot - {side}.position) AS {side}_age" for side in SIDES),
    )


def sync_baskets(
    bars: DataFrame,
    legs: DataFrame,
    grid: Grid,
    fill: Fill = DEFAULT_FILL,
    required_legs: int = 2,
) -> DataFrame:
    """Return one row per leg for each slot where the first ``required_legs`` legs have values.

    Optional legs are null where they have no data and never cause a slot to be dropped.
    """
    is_required_present = (F.col("leg") <= required_legs) & (
        F.col("state") != "missing"
    )
    slot_window = Window.partitionBy(TIME, "pair_id", "date")
    return (
        forward_fill(bars, grid, fill, legs)
        .withColumn("present", F.count_if(is_required_present).over(slot_window))
        .where(F.col("present") == required_legs)
        .drop("present")
    )


def sync_strict_baskets(
    bars: DataFrame, pairs: DataFrame, legs: DataFrame
) -> DataFrame:
    """Return one row per leg for each bucket where the first two legs have a bar.

    An optional leg with no bar has null values and its ``state`` is ``missing``.
    """
    matched_buckets = sync_strict(bars.select("symbol", TIME), pairs).select(
        "pair_id", TIME
    )
    first_legs = pairs.select("pair_id", "symbol_a").join(
        legs.select("pair_id"), "pair_id"
    )
    join_keys = [TIME, "symbol"]
    row_count = max(count_joined_rows(bars, first_legs, "symbol_a"), bars.count())
    real_bars = repartition_by_size(
        bars.withColumn("state", F.lit("real")), row_count, *join_keys
    )
    return (
        repartition_by_size(
            join_lookup(matched_buckets, legs, ["pair_id"]), row_count, *join_keys
        )
        .join(real_bars.hint("merge"), join_keys, "left")
        .fillna("missing", ["state"])
    )


def sync_asof(
    clean_ticks: DataFrame, pairs: DataFrame, tolerance_ms: int = 5 * MINUTE_MS
) -> DataFrame:
    """As-of join each first-leg tick to the latest second-leg quote at or before it.

    The legs are merged into one sequence per pair and time block (an hour by default), so each tick
    is compared with at most one quote. Quotes older than ``tolerance_ms`` produce nulls.
    """
    epoch_ms = F.unix_millis(TIME)
    blocked_df = assign_overlapping_blocks(
        join_lookup(clean_ticks, pair_legs(pairs)).select(
            "pair_id", "leg", TIME, "bid", "ask"
        ),
        epoch_ms,
        size=max(HOUR_MS, 12 * tolerance_ms),
        look_back=tolerance_ms,
    ).where((F.col("leg") == SIDES["b"]) | ~F.col("borrowed"))

    running_window = block_window(["pair_id"], TIME, F.desc("leg")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    latest_quote_cols = {
        name: F.last(F.when(F.col("leg") == SIDES["b"], value), ignorenulls=True).over(
            running_window
        )
        for name, value in {
            "b_bid": F.col("bid"),
            "b_ask": F.col("ask"),
            "b_ms": epoch_ms,
        }.items()
    }
    within_tolerance = F.col("age_ms") <= tolerance_ms
    return (
        blocked_df.withColumns(latest_quote_cols)
        .where(F.col("leg") == SIDES["a"])
        .withColumn("age_ms", epoch_ms - F.col("b_ms"))
        .select(
            "pair_id",
            TIME,
            F.col("bid").alias("a_bid"),
            F.col("ask").alias("a_ask"),
            *(
                F.when(within_tolerance, F.col(name)).alias(name)
                for name in ("b_bid", "b_ask", "age_ms")
            ),
        )
    )


@dataclass(frozen=True)
class PairBars:
    """Pairs and the bars of their legs, used to derive all synchronized tables."""

    pairs: DataFrame
    legs: DataFrame
    bars: DataFrame
    frequency: Frequency = "1min"
    summary: DataFrame | None = None

    def summarized(self) -> PairBars:
        """Return a copy with per-symbol spans and counts materialized for reuse across tables."""
        summary = bar_spans(self.bars, F.count("*").alias("count"))
        return replace(self, summary=materialize(summary, "bar-summary"))

    def quoted_pairs(self) -> DataFrame:
        """Return the pairs whose legs both have bars, even if their timestamps never overlap."""
        return filter_pairs_with_data(
            self.pairs, self.bars if self.summary is None else self.summary
        )

    def spans(self) -> DataFrame:
        spans = (
            bar_spans(self.bars) if self.summary is None else self.summary.drop("count")
        )
        return spans.join(self.legs, "symbol")

    def grid(self) -> Grid:
        return session_grid(self.spans(), ["pair_id"], Session(self.frequency))

    def strict(self) -> DataFrame:
        return sync_strict(self.bars, self.pairs, self.summary)

    def session(self, fill: Fill = DEFAULT_FILL) -> DataFrame:
        return sync_session(self.bars, self.pairs, self.grid(), fill, self.summary)

    def baskets(self) -> DataFrame:
        return sync_baskets(self.bars, self.legs, self.grid())

    def strict_baskets(self) -> DataFrame:
        return sync_strict_baskets(self.bars, self.pairs, self.legs)

    def quoted_legs(self) -> DataFrame:
        """Return all legs of the quoted pairs, including optional legs with no bars."""
        return self.legs.join(self.quoted_pairs(), "pair_id", "left_semi")
