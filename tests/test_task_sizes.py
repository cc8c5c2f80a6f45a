"""Task counts must scale with row counts, not session shuffle partitions, without changing results."""

import math
import re
from dataclasses import replace
from functools import partial

import pytest
from pyspark.sql import functions as F

from quoteloom.operators import anomalies, arrival, bars, cleaning, load
from quoteloom.operators.calendars import Session
from quoteloom.operators.filling import DEFAULT_FILL, forward_fill, place_on_grid
from quoteloom.operators.pairs import pair_legs
from quoteloom.operators.sync import PairBars
from quoteloom.runtime import materialize
from quoteloom.sources.partitioned import PartitionedTable
from quoteloom.sources.tick_store import TickStore
from tests.comparison import assert_same_rows
from tests.markets import make_df
from tests.test_query_plans import get_final_plan_nodes, find_shuffle_nodes

TICKS, TASK_ROWS = 1200, 100


@pytest.fixture
def ticks(spark):
    """Two symbols, each quoted every ten minutes from 2024-01-02 to 2024-01-06."""
    return spark.range(TICKS).select(
        F.expr("timestamp_seconds(1704153600 + id div 2 * 600) AS datetime_utc"),
        F.expr("double(1 + id div 50) AS bid"),
        F.expr("double(2 + id div 50) AS ask"),
        F.expr("if(id % 2 = 0, 'A', 'B') AS symbol"),
        F.col("id").alias("seq"),
    )


@pytest.fixture
def tasks(monkeypatch):
    """Return a helper that gets the partition counts of shuffles on ``key`` with a small task size.

    The helper also asserts that lowering ``TASK_ROWS`` does not change the result.
    """

    def get_partition_counts(build_df, key: str) -> set[int]:
        expected = build_df().toArrow()
        monkeypatch.setattr(load, "TASK_ROWS", TASK_ROWS)
        df = build_df()
        shuffle_nodes = [
            node for node in find_shuffle_nodes(get_final_plan_nodes(df)) if key in node
        ]
        assert expected.num_rows
        assert_same_rows(df, expected)
        return {
            int(re.search(r", (\d+)\), [A-Z_]+, ", node)[1]) for node in shuffle_nodes
        }

    return get_partition_counts


def test_duplicate_count_uses_fixed_size_tasks(ticks, tasks):
    assert tasks(lambda: arrival.count_duplicates(ticks), "datetime_utc") == {
        TICKS // TASK_ROWS
    }


def test_frozen_quote_detection_uses_fixed_size_tasks(ticks, tasks):
    partition_counts = tasks(
        lambda: anomalies.frozen_quotes(cleaning.clean(ticks)), "datetime_utc"
    )
    assert partition_counts == {TICKS // TASK_ROWS}


@pytest.fixture
def watched(spark, ticks):
    """Two pairs that share both symbols, so that every bar is used twice."""
    rows = [
        {"pair_id": n, "symbol_a": a, "symbol_b": b}
        for n, (a, b) in enumerate(["AB", "BA"])
    ]
    pairs_df = make_df(spark, "symbol_pairs", rows)
    minute_bars_df = materialize(bars.resample(ticks.withColumn("spread", F.lit(1.0))))
    return PairBars(pairs_df, pair_legs(pairs_df), minute_bars_df)


def test_session_sync_tasks_scale_with_bar_count_across_pairs(watched, tasks):
    assert tasks(watched.session, "pair_id") == {2 * TICKS // TASK_ROWS}


def test_strict_sync_tasks_scale_with_first_leg_bar_count(watched, tasks):
    assert tasks(watched.strict, "datetime_utc") == {TICKS // TASK_ROWS}


@pytest.mark.parametrize("frequency", ["3600s", "86400s"])
def test_bar_rollup_uses_fixed_size_tasks(watched, tasks, frequency):
    assert tasks(lambda: bars.roll_up(watched.bars, frequency), "symbol") == {
        TICKS // TASK_ROWS
    }


def test_batch_deduplication_uses_fixed_size_tasks(
    spark, ticks, tasks, tmp_path, monkeypatch
):
    time_exprs = (
        "unix_seconds(datetime_utc) AS time",
        "unix_millis(datetime_utc) AS time_msc",
    )
    feed_df = ticks.selectExpr("symbol", "seq", "bid", "ask", *time_exprs)
    appended_dfs = []
    monkeypatch.setattr(
        PartitionedTable, "append", lambda _, df: appended_dfs.append(df)
    )

    def capture_appended_ticks():
        appended_dfs.clear()
        TickStore(spark, tmp_path).add_new_ticks(feed_df.union(feed_df))
        return appended_dfs[0]

    assert tasks(capture_appended_ticks, "seq") == {2 * TICKS // TASK_ROWS}
    assert appended_dfs[0].count() == TICKS


def test_strict_basket_tasks_scale_with_row_count_across_legs(watched, tasks):
    assert tasks(watched.strict_baskets, ", symbol#") == {2 * TICKS // TASK_ROWS}


def test_forward_fill_tasks_scale_with_output_slot_count(watched, tasks):
    first_day = replace(
        watched, bars=watched.bars.where("unix_seconds(datetime_utc) < 1704240000")
    )
    fill = partial(forward_fill, first_day.bars, first_day.grid(), legs=watched.legs)
    assert tasks(fill, "pair_id") == {
        math.ceil(4 * Session().slots_per_day / TASK_ROWS)
    }


def test_session_baskets_reuse_forward_fill_partitioning(watched, tasks):
    first_day = replace(
        watched, bars=watched.bars.where("unix_seconds(datetime_utc) < 1704240000")
    )
    slot_count = 4 * Session().slots_per_day
    assert tasks(first_day.baskets, "pair_id") == {math.ceil(slot_count / TASK_ROWS)}


def test_grid_join_for_many_baskets_uses_fixed_size_tasks(spark, watched, tasks):
    rows = [{"pair_id": n, "symbol_a": "A", "symbol_b": "B"} for n in range(10)]
    pairs_df = make_df(spark, "symbol_pairs", rows)
    pair_bars = PairBars(pairs_df, pair_legs(pairs_df), watched.bars)
    join_to_grid = partial(
        place_on_grid, pair_bars.bars, pair_bars.grid(), DEFAULT_FILL, pair_bars.legs
    )
    # Each leg's five source days map to the same grid day; four also map to the next day.
    day_mapping_count = 20 * (5 + 4)
    assert tasks(join_to_grid, "symbol") == {
        math.ceil((TICKS + day_mapping_count) / TASK_ROWS)
    }
