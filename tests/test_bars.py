import pandas as pd
import pytest

from quoteloom.operators import wide
from quoteloom.operators.bars import densify, downsample_to_width, resample, roll_up
from quoteloom.operators.cleaning import unique_ticks
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.markets import make_bars_df, millis, tick, make_ticks_df


@pytest.fixture(scope="module")
def quotes(spark):
    rows = [
        ("16:31:00", 100, 100.5),
        ("16:31:20", 101, 102),
        ("16:31:40", 99, 99.5),
        ("16:31:59.999", 100, 100.25),
        ("16:33:00", 102, 102.5),
    ]
    feed = [
        tick("A.US", f"2024-01-02 {time}", 0, bid, ask=ask) for time, bid, ask in rows
    ]
    return unique_ticks(make_ticks_df(spark, feed))


def test_bars_have_mid_ohlc_last_quote_and_max_spread(quotes):
    assert collect_sorted_rows(resample(quotes)) == [
        (
            "A.US",
            "2024-01-02 16:31:00",
            100.25,
            101.5,
            99.25,
            100.125,
            100,
            100.25,
            1,
            4,
        ),
        (
            "A.US",
            "2024-01-02 16:33:00",
            102.25,
            102.25,
            102.25,
            102.25,
            102,
            102.5,
            0.5,
            1,
        ),
    ]


def test_gaps_are_null_in_dense_bars_and_baseline(quotes):
    expected = [
        ("2024-01-02 16:31:00", 100.125),
        ("2024-01-02 16:32:00", None),
        ("2024-01-02 16:33:00", 102.25),
    ]
    assert (
        collect_sorted_rows(densify(resample(quotes)), "datetime_utc", "close")
        == expected
    )
    assert (
        collect_sorted_rows(
            wide.baseline(resample(quotes), ["A.US"]), "datetime_utc", "A.US_raw"
        )
        == expected
    )


def test_roll_up_matches_direct_resampling(quotes):
    assert_same_rows(roll_up(resample(quotes, "10s"), "5min"), resample(quotes, "5min"))


@pytest.mark.parametrize("frequency", ["7min", "13s", "5h", "2D"])
def test_buckets_match_pandas_start_day_origin(spark, frequency):
    timestamps = [millis("2024-01-03 00:01") + n * n * 100_003 for n in range(60)]
    feed = [tick("A", timestamp, n, 100 + n) for n, timestamp in enumerate(timestamps)]
    mids = pd.Series(
        [100.125 + n for n in range(60)], pd.to_datetime(timestamps, unit="ms")
    )
    bars = densify(
        resample(unique_ticks(make_ticks_df(spark, feed)), frequency), frequency
    )
    assert collect_sorted_rows(bars, "datetime_utc", "close") == [
        (str(timestamp), None if pd.isna(close) else close)
        for timestamp, close in mids.resample(frequency).last().items()
    ]


def test_alignment_skips_gaps_between_disjoint_time_ranges(spark):
    bars = make_bars_df(
        spark,
        {
            "A": {"2024-01-02 10:00": 1, "2024-01-02 10:02": 2},
            "B`": {"2024-03-01 10:00": 3},
        },
    )
    assert collect_sorted_rows(wide.baseline(bars, ["A", "B`", "never quoted"])) == [
        ("2024-01-02 10:00:00", 1, None, None),
        ("2024-01-02 10:01:00", None, None, None),
        ("2024-01-02 10:02:00", 2, None, None),
        ("2024-03-01 10:00:00", None, 3, None),
    ]


def test_pivot_rejects_tickers_with_colliding_column_names(quotes):
    with pytest.raises(ValueError, match="differ only in case"):
        wide.pivot(resample(quotes), ["A.US", "a.us"])


def test_downsampling_preserves_highs_and_lows(spark):
    closes = {f"2024-01-02 17:{minute:02}": 100 for minute in range(1, 11)}
    bars = make_bars_df(
        spark, {"A": {**closes, "2024-01-02 17:03": 130, "2024-01-02 17:06": 70}}
    )
    assert collect_sorted_rows(
        downsample_to_width(bars, 3), "datetime_utc", "high", "low", "tick_count"
    ) == [
        ("2024-01-02 17:01:00", 130, 100, 4),
        ("2024-01-02 17:05:00", 100, 70, 4),
        ("2024-01-02 17:09:00", 100, 100, 2),
    ]
