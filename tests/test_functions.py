import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pandas.tseries.holiday import USFederalHolidayCalendar
from pyspark.sql import functions as F

from quoteloom.functions import formatting, names, time
from quoteloom.operators.calendars import date_range, exclude_holidays, federal_holidays
from tests.comparison import collect_sorted_rows
from tests.markets import millis


def apply_to_values(spark, column_fn, values: list) -> list:
    return (
        spark.range(1)
        .select(F.transform(F.lit(values), lambda v: column_fn(v)))
        .first()[0]
    )


@pytest.mark.parametrize(
    "frequency, length",
    [
        ("250ms", 250),
        ("1s", 1000),
        ("1h30min", 5_400_000),
        (dt.timedelta(days=2), 172_800_000),
    ],
)
def test_frequency_ms_converts_fixed_frequencies(frequency, length):
    assert time.frequency_ms(frequency) == length


@pytest.mark.parametrize(
    "frequency", ["1ME", "1W", "YS", "1B", "0s", "-1min", "10us", "often"]
)
def test_frequency_ms_rejects_unsupported_frequencies(frequency):
    with pytest.raises(ValueError):
        time.frequency_ms(frequency)


def test_parse_iso_date_returns_null_for_invalid_or_malformed_dates(spark):
    invalid = [
        "2023-02-29",
        "2024-2-09",
        "2024/02/09",
        " 2024-02-09",
        "2024-02-09\n",
        "2024",
        "",
    ]
    parsed = apply_to_values(spark, time.parse_iso_date, ["2024-02-29", *invalid])
    assert parsed == [dt.date(2024, 2, 29), *[None] * len(invalid)]


def test_daily_file_date_handles_underscores_in_symbol(spark):
    files = [
        "F_X_2024-01-02.parquet",
        "X_2024-01-02.parquet",
        "F_X_2024-01-02.parquet.tmp",
        "F",
    ]
    dates = apply_to_values(
        spark, lambda name: names.daily_file_date(F.lit("F_X"), name), files
    )
    assert dates == [dt.date(2024, 1, 2), None, None, None]


def test_timestamps_are_formatted_in_utc(spark):
    timestamps = [
        "2023-09-24 02:50:00",
        "2023-11-20 16:31:00.25",
        "1969-12-31 23:59:59",
    ]
    formatted = apply_to_values(
        spark,
        lambda ms: formatting.format_utc(F.timestamp_millis(ms)),
        list(map(millis, timestamps)),
    )
    assert formatted == [f"{timestamp}+00:00" for timestamp in timestamps]


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(
        st.floats(0, 100) | st.integers(0, 20_000).map(lambda n: n / 200), max_size=40
    )
)
def test_format_percent_matches_python_rounding(spark, values):
    values = [3.125, 0.005, 0.015, 2.675, 100.0, *values]
    assert apply_to_values(spark, formatting.format_percent, values) == [
        f"{v:.2f}%" for v in values
    ]


def test_counts_have_thousands_separators(spark):
    assert apply_to_values(spark, formatting.format_count, [0, 1823, -1539]) == [
        "0",
        "1,823",
        "-1,539",
    ]


def test_federal_holidays_match_pandas(spark):
    expected = USFederalHolidayCalendar().holidays(
        "1975-01-01", "2060-12-31", return_name=True
    )
    assert collect_sorted_rows(
        federal_holidays(spark, "1975-01-01", "2060-12-31"), "date", "name"
    ) == [(str(day.date()), name) for day, name in expected.items()]


def test_exclude_holidays_removes_nine_days_in_2024(spark):
    dates_df = date_range(spark, "2024-01-01", "2024-12-31")
    holidays = [
        day[5:]
        for (day,) in collect_sorted_rows(dates_df.subtract(exclude_holidays(dates_df)))
    ]
    assert holidays == "01-01 01-15 02-19 05-27 06-19 07-04 09-02 11-28 12-25".split()


def test_reversed_date_range_is_empty(spark):
    assert date_range(spark, "2024-01-02", "2024-01-01").isEmpty()
