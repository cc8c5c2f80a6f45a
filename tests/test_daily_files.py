import re
import shutil

import pandas as pd
import pytest

from quoteloom.datasets.preparation import Broker
from quoteloom.operators import load
from quoteloom.operators.cleaning import standardize, unique_ticks
from quoteloom.sources import daily_files
from quoteloom.sources.daily_files import (
    list_archived_days,
    read_daily_files,
    write_daily_files,
)
from quoteloom.sources.tick_store import to_store_schema
from tests.comparison import assert_same_rows, parquet_mtimes, collect_sorted_rows
from tests.markets import make_df, millis, tick


@pytest.fixture
def archive(tmp_path):
    """Daily files written by pandas, with nanosecond timestamps and no sequence numbers."""
    for symbol in ("FUT_X", "0700"):
        (tmp_path / symbol).mkdir()
        for day in (2, 4):
            time_ms = millis(f"2024-01-0{day} 17:00")
            pdf = pd.DataFrame(
                {"time_msc": time_ms, "bid": [3.0, 1.0, 2.0], "ask": 4.0}
            )
            pdf["time"] = pd.to_datetime(pdf["time_msc"], unit="ms")
            pdf.to_parquet(tmp_path / symbol / f"{symbol}_2024-01-0{day}.parquet")
    return tmp_path


def test_start_and_end_dates_are_optional(spark, archive):
    assert read_daily_files(spark, archive).count() == 12
    assert read_daily_files(spark, archive, ["FUT_X"], start="2024-01-04").count() == 3
    first_day_df = read_daily_files(spark, archive, ["0700"], end="2024-01-02")
    assert collect_sorted_rows(first_day_df, "symbol") == [("0700",)] * 3


def test_missing_seq_falls_back_to_row_order(spark, archive):
    assert (
        collect_sorted_rows(unique_ticks(read_daily_files(spark, archive)), "bid")
        == [(2.0,)] * 4
    )


def test_files_outside_date_range_are_not_opened(spark, archive):
    for name in (
        "0700_2024-01-09.parquet",
        "0700_backup.parquet",
        "0700_2024-01-02.parquet.tmp",
    ):
        # Invalid Parquet content, so the read fails if this file is opened.
        (archive / "0700" / name).write_text("not Parquet")
    assert read_daily_files(spark, archive, end="2024-01-08").toArrow().num_rows == 12


def test_date_range_without_files_returns_empty_df_with_schema(spark, archive):
    empty_df = read_daily_files(spark, archive, ["0700"], "2024-01-03", "2024-01-03")
    assert empty_df.isEmpty()
    assert empty_df.dtypes == read_daily_files(spark, archive).dtypes


def test_missing_symbol_directory_raises(spark, archive):
    with pytest.raises(FileNotFoundError, match="fut_x"):
        read_daily_files(spark, archive, ["0700", "fut_x"])


def test_store_rows_round_trip_through_daily_files(spark, tmp_path):
    rows = [
        tick(s, f"2024-01-0{day}", day) for s in ("#A.B", "../up") for day in (2, 3)
    ]
    feed_df = make_df(spark, "ticks", rows)
    root = tmp_path / "an archive"
    assert write_daily_files(to_store_schema(feed_df.where("seq = 2")), root) == 2
    mtimes_before = parquet_mtimes(root)
    assert write_daily_files(to_store_schema(feed_df), root) == 2
    assert mtimes_before.items() < parquet_mtimes(root).items()
    assert (root / "#A.B" / "#A.B_2024-01-03.parquet").is_file()
    assert list(tmp_path.iterdir()) == [root]
    assert_same_rows(
        read_daily_files(spark, root, ["#A.B", "../up"]), standardize(feed_df)
    )


def test_nested_backup_directory_is_ignored(spark, archive):
    shutil.copytree(archive / "0700", archive / "backup" / "0700")
    assert read_daily_files(spark, archive).count() == 12
    assert list_archived_days(spark, archive).count() == 4


def test_skewed_day_is_split_into_ordered_part_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(load, "HARMLESS_ROWS", 10)
    rows = [tick("HOT", "2024-01-02", seq, seq + 1) for seq in [*range(50), *[7] * 300]]
    feed_df = to_store_schema(
        make_df(spark, "ticks", [*rows, tick("CALM", "2024-01-02", 0)])
    )
    assert [write_daily_files(feed_df, tmp_path, keep_seq=False) for _ in range(2)] == [
        2,
        0,
    ]
    parts = sorted((tmp_path / "HOT" / "HOT_2024-01-02.parquet").glob("part-*"))
    assert max(len(pd.read_parquet(part)) for part in parts) < 100
    actual = collect_sorted_rows(
        read_daily_files(spark, tmp_path, ["HOT"]), "seq", "bid"
    )
    assert [bid for _, bid in actual] == sorted(row["bid"] for row in rows)
    days = collect_sorted_rows(list_archived_days(spark, tmp_path))
    assert days == [("CALM", "2024-01-02"), ("HOT", "2024-01-02")]


@pytest.mark.parametrize("end, count", [("2024-01-02", 6), (None, 12)])
def test_file_names_are_not_parsed_for_every_tick(spark, archive, capsys, end, count):
    ticks_df = read_daily_files(spark, archive, end=end)
    ticks_df.explain("formatted")
    assert not re.search("regexp|RLIKE|split", capsys.readouterr().out, re.IGNORECASE)
    assert ticks_df.select("symbol", "seq").distinct().count() == count


def test_file_listing_uses_one_partition_per_directory(spark, archive):
    files_df = daily_files._list_files(
        spark, archive, [f"{archive}/FUT_X", f"{archive}/0700"]
    )
    assert (files_df.count(), files_df.rdd.getNumPartitions()) == (4, 2)
    assert list_archived_days(spark, archive / "nothing").isEmpty()


def test_backfill_counts_feed_once_and_keeps_null_bid_duplicates(
    spark, archive, monkeypatch
):
    monkeypatch.setattr(load, "HARMLESS_ROWS", 10)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    null_bid = {**tick("0700", "2024-01-03", 1), "bid": None}
    rows = [
        null_bid,
        null_bid,
        {**null_bid, "symbol": None},
        {**null_bid, "time_msc": None},
    ]
    rows += [tick("0700", "2024-01-02", 0), tick("UNWANTED", "2024-01-03", 0)]
    rows += [tick("FUT_X", "2024-01-03", seq) for seq in range(40)]
    feed_df = make_df(spark, "ticks", rows)
    broker = Broker(feed_df.mapInArrow(count_rows, feed_df.schema))
    mtimes_before = parquet_mtimes(archive)
    symbols_df = spark.createDataFrame(
        [("0700",), ("0700",), ("FUT_X",), (None,)], "symbol string"
    )

    assert broker.download_files(archive, symbols_df, "2024-01-02", "2024-01-04") == 2
    assert mtimes_before.items() < parquet_mtimes(archive).items()
    added_pdf = pd.read_parquet(archive / "0700" / "0700_2024-01-03.parquet")
    assert added_pdf["bid"].isna().tolist() == [True, True]
    parts = list((archive / "FUT_X" / "FUT_X_2024-01-03.parquet").glob("part-*"))
    assert len(parts) > 1 and sum(len(pd.read_parquet(part)) for part in parts) == 40
    # Three scans: count rows per day, write the non-skewed days, and write the skewed day.
    assert rows_read.value == 3 * len(rows)
