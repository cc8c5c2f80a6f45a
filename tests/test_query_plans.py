"""Tests for physical plan properties that determine performance at scale."""

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from quoteloom.operators import anomalies, cleaning, lookup
from quoteloom.operators.bars import resample
from quoteloom.operators.load import measure_load
from quoteloom.plans.calendars.jobs import market_holidays
from quoteloom.plans.catalog import all_jobs
from quoteloom.plans.inputs import load_clean_ticks, build_pair_bars
from quoteloom.sources.daily_files import daily_file_rows
from quoteloom.sources.tables import QUOTE_COLUMNS, read_table
from quoteloom.sources.tick_store import TickStore, to_store_schema
from tests.comparison import assert_same_rows, parquet_mtimes, collect_sorted_rows
from tests.markets import make_df, stored, tick, write_tables


def get_executed_plan(df) -> str:
    df.collect()
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def get_final_plan_nodes(df) -> list[str]:
    return get_executed_plan(df).partition("== Initial Plan ==")[0].splitlines()


def find_shuffle_nodes(nodes: list[str]) -> list[str]:
    return [
        node
        for node in nodes
        if re.search(r"(?<!\w)Exchange ", node) and "Reused" not in node
    ]


@pytest.mark.parametrize("frequency", ["1s", "1min", "30min"])
def test_resample_scans_once_and_adds_no_shuffle_after_cleaning(
    spark, data_dirs, frequency
):
    ticks_df = load_clean_ticks(spark, data_dirs["small"])
    nodes = get_final_plan_nodes(resample(ticks_df, frequency))
    (scan,) = (node for node in nodes if "FileScan" in node)
    assert "GreaterThan(bid,0.0)" in scan and "volume" not in scan
    assert len(find_shuffle_nodes(nodes)) == len(
        find_shuffle_nodes(get_final_plan_nodes(ticks_df))
    )
    assert sum("datetime_utc" in shuffle for shuffle in find_shuffle_nodes(nodes)) == 1


@pytest.mark.parametrize("step", [anomalies.price_jumps, anomalies.frozen_quotes])
def test_hourly_windows_reuse_partitioning_from_cleaning(spark, data_dirs, step):
    nodes = get_final_plan_nodes(step(load_clean_ticks(spark, data_dirs["small"])))
    assert sum("FileScan" in node for node in nodes) == 1
    window_index = max(
        i for i, node in enumerate(nodes) if "windowspecdefinition(block" in node
    )
    assert "datetime_utc" in find_shuffle_nodes(nodes[window_index:])[0]


def test_session_sync_shuffles_once_and_uses_no_python_udfs(spark, data_dirs):
    nodes = get_final_plan_nodes(build_pair_bars(spark, data_dirs["small"]).session())
    (shuffle,) = find_shuffle_nodes(nodes)
    assert re.search(r"hashpartitioning\(pair_id#\w+, \w+#\w+, 8\)", shuffle)
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", "".join(nodes))


@pytest.mark.parametrize(
    "name",
    [
        "pair_asof_quotes",
        "tick_correlation",
        "spread_quantiles_approx",
        "spike_threshold_sweep",
    ],
)
def test_symbol_is_never_sole_join_key_when_broadcast_is_disabled(
    spark, data_dirs, monkeypatch, name
):
    monkeypatch.setattr(lookup, "BROADCAST_ROW_LIMIT", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = (
        all_jobs()[name](session, data_dirs["tiny"])
        ._jdf.queryExecution()
        .sparkPlan()
        .toString()
    )
    join_keys = re.findall(r"Join \[(symbol#.*?)\]", plan)
    assert join_keys and all("," in keys for keys in join_keys), join_keys


def test_skewed_duplicates_are_partially_aggregated_before_shuffle(spark):
    time_ms = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") * 1000)
    ticks_df = spark.range(360_000).select(
        F.timestamp_millis(time_ms).alias("datetime_utc"),
        (1 + F.col("id") % 7 / 10).alias("bid"),
        F.lit(2.0).alias("ask"),
        F.lit("A").alias("symbol"),
        F.col("id").alias("seq"),
    )
    skewed_load = measure_load(ticks_df)
    uniform_load = measure_load(ticks_df.where("seq % 3 > 0"))
    assert (skewed_load.crowded, uniform_load.crowded) == (True, False)
    deduplicated_df = cleaning.unique_ticks(ticks_df, skewed_load)
    nodes = get_final_plan_nodes(deduplicated_df.where("bid < 0"))
    assert "partial_max" in nodes[nodes.index(find_shuffle_nodes(nodes)[0]) + 1]
    assert_same_rows(deduplicated_df, cleaning.unique_ticks(ticks_df, uniform_load))


def test_skewed_partition_is_written_by_multiple_tasks_and_keeps_duplicates(
    spark, tmp_path
):
    is_hot_key = F.col("id") % 3 == 0
    feed_df = spark.range(360_000, numPartitions=4).select(
        F.when(is_hot_key, 0).otherwise(F.col("id")).alias("seq"),
        F.when(is_hot_key, "HOT")
        .otherwise((F.col("id") % 8).cast("string"))
        .alias("symbol"),
        *(F.lit(1).alias(name) for name in ("time", *QUOTE_COLUMNS)),
    )
    store = TickStore(spark, tmp_path)
    store.adopt(to_store_schema(feed_df))
    counts_df = store.read().groupBy("symbol").count()
    assert collect_sorted_rows(counts_df) == collect_sorted_rows(
        feed_df.groupBy("symbol").count()
    )
    assert [
        len(parquet_mtimes(tmp_path / f"symbol={name}")) for name in ("HOT", "7")
    ] == [4, 1]


def test_date_filters_are_pushed_down_and_prune_partitions(spark, data_dirs, tmp_path):
    assert "GreaterThanOrEqual(time_msc" in get_executed_plan(
        market_holidays(spark, data_dirs["small"])
    )

    store = TickStore(spark, tmp_path)
    store.adopt(
        to_store_schema(
            make_df(
                spark,
                "ticks",
                [tick(s, f"2024-01-0{d}", d) for s in "AB" for d in (2, 3)],
            )
        )
    )
    for path in tmp_path.glob("symbol=*/date=*/*.parquet"):
        if "symbol=A/date=2024-01-03" not in str(path):
            # Invalid Parquet content, so the read fails unless this partition is pruned.
            path.write_text("not Parquet")
    assert len(store.read(["A"], start="2024-01-03").collect()) == 1


@pytest.mark.parametrize("broadcast_rows", [0, 10])
def test_stored_file_names_are_not_parsed_for_every_tick(
    spark, tmp_path, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(lookup, "BROADCAST_ROW_LIMIT", broadcast_rows)
    valid_rows = [stored(tick("A", "2024-01-02", seq)) for seq in (1, 2, 2)]
    invalid_rows = [
        {**valid_rows[0], "file_name": name}
        for name in ("A_2024-02-30.parquet", "A.tmp", None)
    ]
    data_dir = write_tables(tmp_path, stored_ticks=valid_rows + invalid_rows)
    df = daily_file_rows(read_table(spark, data_dir, "stored_ticks"))
    (scan,) = (
        node
        for node in get_final_plan_nodes(df)
        if "FileScan" in node and "seq#" in node
    )
    file_name_attr = re.search(r"file_name#\d+,", scan)[0]
    assert not any(
        "RLIKE" in node and file_name_attr in node for node in get_final_plan_nodes(df)
    )
    assert collect_sorted_rows(df, "date", "seq") == [
        ("2024-01-02", seq) for seq in (1, 2, 2)
    ]
