import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quoteloom.plans.storage import jobs
from quoteloom.sources import tick_store
from quoteloom.sources.feed_files import read_feed
from quoteloom.sources.partitioned import PartitionedTable
from quoteloom.sources.tick_store import TickStore, to_store_schema
from tests.comparison import assert_same_rows, parquet_mtimes, collect_sorted_rows
from tests.markets import EDGE_CASE_SYMBOLS, make_df, stored, tick, write_tables

SYMBOLS = ["0700", "ETF.US", "FUT_X"]
DATE_RANGE = ("2024-01-02", "2024-01-04")


def make_day_ticks(day: int, count: int, symbols=SYMBOLS) -> list[dict]:
    return [
        tick(symbol, f"2024-01-0{day} 17:0{n}", 10 * day + n)
        for symbol in symbols
        for n in range(count)
    ]


def changed_days(before: dict, after: dict) -> set[str]:
    changed_paths = {
        path for path, _ in before.items() ^ after.items() if path.startswith("symbol=")
    }
    return {path.rpartition("/")[0] for path in changed_paths}


@pytest.fixture
def ingest(spark):
    def run_ingest(store: TickStore, rows: list[dict], label: str = "ingest"):
        instruments_df = make_df(
            spark, "instruments", [{"symbol": symbol} for symbol in SYMBOLS]
        )
        return store.ingest(
            make_df(spark, "ticks", rows), instruments_df, *DATE_RANGE, run=label
        )

    return run_ingest


def test_requested_days_are_skipped_empty_or_saved(spark, tmp_path):
    requests = [(symbol, *DATE_RANGE) for symbol in SYMBOLS] + [
        ("700", *DATE_RANGE),
        ("0700", *DATE_RANGE[::-1]),
    ]
    data_dir = write_tables(
        tmp_path / "in",
        ticks=make_day_ticks(2, 3) + make_day_ticks(4, 4),
        stored_ticks=map(stored, make_day_ticks(2, 2)),
        instruments=[{"symbol": symbol} for symbol in SYMBOLS],
        download_requests=[
            {"request_id": n, "symbol": symbol, "start_date": start, "end_date": end}
            for n, (symbol, start, end) in enumerate(requests)
        ],
    )
    for expected_last_day in (("saved", 4), ("skipped", 0)):
        report = collect_sorted_rows(
            jobs.ingest_report(spark, data_dir, output_dir=tmp_path)
        )
        assert [row[2:] for row in report] == [
            ("skipped", 0),
            ("empty", 0),
            expected_last_day,
        ] * 3

    invalid_requests_df = spark.read.parquet(f"{tmp_path}/unusable_requests")
    assert collect_sorted_rows(invalid_requests_df, "request_id", "problem") == [
        (3, "unlisted_symbol"),
        (4, "reversed_range"),
    ]
    store = TickStore(spark, f"{tmp_path}/store")
    assert collect_sorted_rows(store.read().groupBy("symbol").count()) == [
        (symbol, 6) for symbol in SYMBOLS
    ]
    assert store.read(["0700"], start="2024-01-04").count() == 4
    assert store.read(start="2024-01-03", end="2024-01-03").isEmpty()
    assert not list(tmp_path.glob("store/*/date=2024-01-03"))


def test_unlisted_symbols_are_reported(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in", ticks=make_day_ticks(2, 3), instruments=[{"symbol": "0700"}]
    )
    assert jobs.ingest_daily(spark, data_dir, output_dir=tmp_path).count() == 3
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/unlisted_symbols")) == [
        ("ETF.US", 3),
        ("FUT_X", 3),
    ]


def test_ingest_does_not_rewrite_existing_partitions(spark, tmp_path, ingest):
    store = TickStore(spark, tmp_path)
    ingest(store, make_day_ticks(2, 2))
    before = parquet_mtimes(tmp_path)
    feed = make_day_ticks(2, 3) + make_day_ticks(4, 1, ["0700"]) + make_day_ticks(5, 1)
    assert collect_sorted_rows(ingest(store, feed)) == [("0700", "2024-01-04", 1)]
    after = parquet_mtimes(tmp_path)
    assert changed_days(before, after) == {"symbol=0700/date=2024-01-04"}
    assert ingest(store, feed).isEmpty()
    assert parquet_mtimes(tmp_path) == after


def test_interrupted_ingest_resumes_after_last_commit(
    spark, tmp_path, ingest, monkeypatch
):
    feed = make_day_ticks(2, 2) + make_day_ticks(3, 4) + make_day_ticks(4, 2)
    store = TickStore(spark, tmp_path, commit_rows=1)
    overwrite = PartitionedTable.overwrite

    def fail_during_second_day(table, df, sizes):
        if df.where("date = '2024-01-03'").isEmpty():
            return overwrite(table, df, sizes)
        overwrite(table, df.where("seq < 32"), sizes)
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(PartitionedTable, "overwrite", fail_during_second_day)
        ingest(store, feed, "first")
    assert collect_sorted_rows(store.read().select("date").distinct()) == [
        ("2024-01-02",)
    ]

    before = parquet_mtimes(tmp_path)
    ingest(store, feed, "restart")
    assert not any(
        "2024-01-02" in day for day in changed_days(before, parquet_mtimes(tmp_path))
    )
    assert_same_rows(store.read(), to_store_schema(make_df(spark, "ticks", feed)))
    assert [row[2] for row in collect_sorted_rows(store.inventory())] == [
        "first",
        "restart",
        "restart",
    ] * 3


def test_refresh_rewrites_only_partitions_with_missing_ticks(spark, tmp_path, ingest):
    store = TickStore(spark, tmp_path)
    ingest(store, make_day_ticks(2, 2) + make_day_ticks(3, 2))
    before = parquet_mtimes(tmp_path)
    updated_ticks = [{**row, "bid": 1.0} for row in make_day_ticks(3, 2)]
    feed_df = make_df(
        spark,
        "ticks",
        make_day_ticks(2, 3, ["FUT_X"]) + updated_ticks + make_day_ticks(4, 1),
    )
    assert collect_sorted_rows(store.refresh_partial_days(feed_df)) == [
        ("FUT_X", "2024-01-02")
    ]
    assert store.refresh_partial_days(feed_df).isEmpty()
    assert changed_days(before, parquet_mtimes(tmp_path)) == {
        "symbol=FUT_X/date=2024-01-02"
    }


def test_merge_rewrites_only_changed_partitions_and_clears_emptied_ones(
    spark, tmp_path, ingest
):
    store = TickStore(spark, tmp_path)
    ingest(store, make_day_ticks(2, 1))
    before = parquet_mtimes(tmp_path)
    feed_df = make_df(
        spark,
        "ticks",
        [tick("0700", "2024-01-03", 20), *make_day_ticks(2, 1, ["FUT_X"])],
    )
    assert collect_sorted_rows(store.merge(feed_df)) == [
        ("0700", "2024-01-03", "updated", 1),
        ("FUT_X", "2024-01-02", "unchanged", 1),
    ]
    assert collect_sorted_rows(store.read(), "symbol") == [
        (symbol,) for symbol in SYMBOLS
    ]
    after = parquet_mtimes(tmp_path)
    assert changed_days(before, after) == {
        f"symbol=0700/date=2024-01-0{day}" for day in (2, 3)
    }
    assert collect_sorted_rows(store.read(["0700"]), "date") == [("2024-01-03",)]
    store.merge(feed_df)
    assert parquet_mtimes(tmp_path) == after


def test_upsert_recovers_from_failed_partition_replace_without_data_loss(
    spark, tmp_path, monkeypatch
):
    table = PartitionedTable(
        spark, str(tmp_path), "id long, value int, part int", ("part",), "id"
    )
    table.append(spark.range(3).withColumns({"value": F.lit(0), "part": F.lit(7)}))
    updates_df = spark.range(1).withColumns({"value": F.lit(1), "part": F.lit(7)})

    def fail_after_deleting_partition(*_):
        shutil.rmtree(tmp_path / "part=7")
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(PartitionedTable, "_replace", fail_after_deleting_partition)
        table.upsert(updates_df, updates_df.select("part", "id"))
    for value in (1, 2):
        table.upsert(
            updates_df.withColumn("value", F.lit(value)),
            updates_df.select("part", "id"),
        )
        assert collect_sorted_rows(table.read()) == [
            (0, value, 7),
            (1, 0, 7),
            (2, 0, 7),
        ]


def test_read_lists_only_files_of_requested_symbols(spark, tmp_path):
    store = TickStore(spark, tmp_path)
    symbols = [*EDGE_CASE_SYMBOLS, "x=1", "700"]
    store.adopt(to_store_schema(make_df(spark, "ticks", make_day_ticks(2, 1, symbols))))
    for requested_symbols in (symbols[::2], symbols[1::2], []):
        df = store.read([*requested_symbols, "NEVER STORED"])
        assert collect_sorted_rows(df, "symbol") == sorted(
            (symbol,) for symbol in requested_symbols
        )
        assert sum("/symbol=" in path for path in df.inputFiles()) == len(
            requested_symbols
        )


def test_compaction_rewrites_only_fragmented_partitions(spark, tmp_path):
    store = TickStore(spark, tmp_path)
    store.adopt(
        to_store_schema(
            make_df(spark, "ticks", make_day_ticks(2, 1, ["0700", "FUT_X", ""]))
        )
    )
    for seq in (1, 2):
        late_ticks = [tick(symbol, "2024-01-02 18:00", seq) for symbol in ("0700", "")]
        store.add_new_ticks(make_df(spark, "ticks", late_ticks))
    expected = store.read().toArrow()
    before = parquet_mtimes(tmp_path)

    store.files.compact(max_small_files=2)
    assert changed_days(before, parquet_mtimes(tmp_path)) == {
        "symbol=0700/date=2024-01-02"
    }
    assert len(parquet_mtimes(tmp_path / "symbol=0700")) == 1
    assert_same_rows(store.read(), expected)


def test_interrupted_merge_does_not_revert_later_writes(
    spark, tmp_path, ingest, monkeypatch
):
    store = TickStore(spark, tmp_path)
    ingest(store, make_day_ticks(2, 1, ["0700"]))

    def fail_publish(*_):
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(PartitionedTable, "_publish", fail_publish)
        store.merge(make_df(spark, "ticks", make_day_ticks(2, 2, ["0700"])))
    store.refresh_partial_days(make_df(spark, "ticks", make_day_ticks(2, 5, ["0700"])))
    store.add_new_ticks(make_df(spark, "ticks", make_day_ticks(3, 1, ["FUT_X"])))
    assert collect_sorted_rows(store.read().groupBy("symbol").count()) == [
        ("0700", 5),
        ("FUT_X", 1),
    ]


def test_adopt_scans_input_twice_regardless_of_day_count(spark, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    feed = [row for day in range(2, 8) for row in make_day_ticks(day, 2)]
    df = to_store_schema(make_df(spark, "ticks", feed))
    TickStore(spark, tmp_path, commit_rows=1).adopt(
        df.mapInArrow(count_rows, df.schema)
    )
    assert rows_read.value == 2 * len(feed)


def test_single_tick_merge_rewrites_one_partition_without_copying_others(
    spark, tmp_path, ingest, monkeypatch
):
    store = TickStore(spark, tmp_path)
    materialized_dfs = []
    materialize = tick_store.materialize
    ingest(store, make_day_ticks(2, 5) + make_day_ticks(3, 5))
    before = parquet_mtimes(tmp_path)

    def materialize_spy(df, label):
        materialized_dfs.append(materialize(df, label))
        return materialized_dfs[-1]

    monkeypatch.setattr(tick_store, "materialize", materialize_spy)
    store.merge(make_df(spark, "ticks", [tick("FUT_X", "2024-01-02 12:00", 99)]))
    assert changed_days(before, parquet_mtimes(tmp_path)) == {
        "symbol=FUT_X/date=2024-01-02"
    }
    assert {df.count() for df in materialized_dfs} == {1} and store.read().count() == 31


def test_native_feed_generates_arrival_order_and_preserves_extra_columns(
    spark, tmp_path
):
    def write_feed_file(
        name: str, seconds: list[int], bids: list[float], **extra_columns
    ):
        columns = {"symbol": ["A"] * len(bids), "time": seconds, "bid": bids}
        columns |= {
            "time_msc": [1000 * second for second in seconds],
            "ask": [bid + 1 for bid in bids],
        }
        pq.write_table(
            pa.table(columns | extra_columns), tmp_path / "ticks.parquet" / name
        )

    (tmp_path / "ticks.parquet").mkdir()
    write_feed_file("b", [5, 86_400], [3.0, 4.0], **{"venue.name": ["WEST", "EAST"]})
    write_feed_file("a", [9, 5, 7], [1.0, 2.0, -1.0])
    stored_df = jobs.ingest_native_feed(spark, tmp_path, output_dir=tmp_path)
    assert collect_sorted_rows(
        stored_df, "date", "arrival", "bid", "venue.name", "volume", "clean"
    ) == [
        ("1970-01-01", 1, 1, None, None, True),
        ("1970-01-01", 2, 2, None, None, False),
        ("1970-01-01", 3, -1, None, None, False),
        ("1970-01-01", 4, 3, "WEST", None, True),
        ("1970-01-02", 1, 4, "EAST", None, True),
    ]
    reopened_store = TickStore(spark, f"{tmp_path}/store")
    reopened_store.merge(make_df(spark, "ticks", [tick("A", "1970-01-02 12:00", 50)]))
    assert collect_sorted_rows(
        reopened_store.read(start="1970-01-02"), "venue.name"
    ) == [("EAST",), (None,)]

    pq.write_table(
        pa.table({"symbol": ["A"], "time": [1], "bid": [1.0]}), tmp_path / "poor"
    )
    with pytest.raises(ValueError, match="time_msc, ask"):
        read_feed(spark, tmp_path / "poor")


def test_read_applies_partition_pruning(spark, tmp_path, capsys):
    schema = "id long, symbol string, part int"
    table = PartitionedTable(spark, str(tmp_path), schema, ("symbol", "part"), "id")
    rows = [
        (n, symbol, n % 2)
        for n, symbol in enumerate(["a/b#1", "", "a*", "ab", "0700"] * 2)
    ]
    rows = spark.createDataFrame(rows, schema)
    table.append(rows)
    pruned_df = table.read(periods_of=rows.where("id IN (0, 1, 2, 9)"))
    assert sorted(row.id for row in pruned_df.collect()) == [0, 1, 2, 9]
    assert table.read(periods_of=rows.limit(0)).isEmpty()
    pruned_df.explain("formatted")
    assert (
        "a/b#1"
        in capsys.readouterr().out.partition("PartitionFilters")[2].split("\n")[0]
    )


def test_flagging_clean_rows_does_not_rescan_stored_partitions(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", ticks=make_day_ticks(2, 2))
    flagged_df = jobs.ingest_native_feed(spark, data_dir, output_dir=tmp_path)
    assert (
        collect_sorted_rows(flagged_df, "arrival", "clean")
        == [(1, True)] * 3 + [(2, True)] * 3
    )
    assert not any("/symbol=" in path for path in flagged_df.inputFiles())


def test_merge_stages_only_existing_partitions(spark, tmp_path, ingest, monkeypatch):
    store = TickStore(spark, tmp_path)
    staged_dates = []
    publish = PartitionedTable._publish
    ingest(store, make_day_ticks(2, 1, ["0700"]) * 2)

    def publish_spy(table, staging_path):
        staged_dates.extend(
            collect_sorted_rows(
                spark.read.parquet(staging_path).select("date").distinct()
            )
        )
        publish(table, staging_path)

    monkeypatch.setattr(PartitionedTable, "_publish", publish_spy)
    updated_ticks = [{**row, "bid": 1.0} for row in make_day_ticks(2, 2, ["0700"])]
    feed_df = make_df(spark, "ticks", updated_ticks + make_day_ticks(3, 2))
    store.merge(feed_df)
    assert staged_dates == [("2024-01-02",)]
    assert_same_rows(store.read(), to_store_schema(feed_df))


def test_read_coalesces_small_files_and_scans_large_file_in_separate_task(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4m")
    seconds_expr = "least(id, 299) * 86400"
    time_exprs = (f"{seconds_expr} AS time", f"{seconds_expr} * 1000 AS time_msc")
    feed_df = session.range(50_000).selectExpr(
        "xxhash64(id) AS seq", "'A' AS symbol", *time_exprs
    )
    store = TickStore(session, tmp_path)
    store.adopt(to_store_schema(feed_df))
    assert_same_rows(store.read(), to_store_schema(feed_df))
    assert (
        store.read().rdd.getNumPartitions()
        == max(spark.sparkContext.defaultParallelism, 2) + 1
    )
    assert (
        store.read(["A"], end="1970-01-02").count() == 2 and store.read(["B"]).isEmpty()
    )


def test_merge_of_edge_case_ticks_scans_change_set_three_times(
    spark, tmp_path, monkeypatch
):
    rows_read = spark.sparkContext.accumulator(0)
    materialize = tick_store.materialize

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def materialize_spy(df, label):
        result_df = materialize(df, label)
        return (
            result_df.mapInArrow(count_rows, result_df.schema)
            if label == "changes"
            else result_df
        )

    retained, duplicate, moved = (tick("A", "2024-01-02", seq) for seq in (1, 2, 3))
    unpriced = {**tick("", "2024-01-02", 4), "bid": None, "ask": float("nan")}
    store = TickStore(spark, tmp_path)
    store.adopt(
        to_store_schema(
            make_df(spark, "ticks", [retained, duplicate, duplicate, moved, unpriced])
        )
    )
    updated_ticks = [{**duplicate, "bid": None}, tick("A", "2024-01-03", 3)]
    feed = [
        *updated_ticks,
        unpriced,
        tick("A", "2024-01-02", 5),
        tick("A", "2024-01-03", 6),
    ]
    null_symbol_tick = {**tick("A", "2024-01-04", 7), "symbol": None}

    monkeypatch.setattr(tick_store, "materialize", materialize_spy)
    actions_df = store.merge(make_df(spark, "ticks", [*feed, null_symbol_tick] * 2))
    assert {
        (row.symbol, row.date.day, row.action): row.ticks
        for row in actions_df.collect()
    } == {
        ("", 2, "unchanged"): 1,
        ("A", 2, "inserted"): 1,
        ("A", 2, "updated"): 2,
        ("A", 3, "inserted"): 1,
        ("A", 3, "updated"): 1,
        (None, 4, "inserted"): 1,
    }
    assert store.merge(make_df(spark, "ticks", [])).isEmpty()
    assert_same_rows(
        store.read(), to_store_schema(make_df(spark, "ticks", [retained, *feed]))
    )
    # The seven-row change set is scanned once to count actions, once to write new partitions,
    # and once to rewrite existing partitions.
    assert rows_read.value == 3 * 7
