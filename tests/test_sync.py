import pytest

from quoteloom.operators import quality, wide
from quoteloom.operators.calendars import Session, date_range
from quoteloom.operators.cleaning import unique_ticks
from quoteloom.operators.filling import Fill
from quoteloom.operators.pairs import pair_legs, single_entry_watch_list
from quoteloom.operators.sync import PairBars, sync_asof
from quoteloom.plans.sync.jobs import sync_session, sync_strict
from tests.comparison import collect_sorted_rows
from tests.markets import make_bars_df, tick, make_ticks_df

FRIDAY = "2024-01-05"
SATURDAY = "2024-01-06"
MONDAY = "2024-01-08"
CLOSES = {
    "A.US": {
        f"{FRIDAY} 16:30": 10,
        f"{FRIDAY} 16:40": 11,
        f"{FRIDAY} 22:58": 12,
        f"{MONDAY} 16:31": 13,
    },
    "B": {
        f"{FRIDAY} 16:30": 20,
        f"{FRIDAY} 16:43": 21,
        f"{FRIDAY} 22:58": 22,
        f"{MONDAY} 16:31": 23,
    },
    "C": {f"{MONDAY} 16:35": 30},
}
TICKERS = ["A.US", "B"]


def slots(day: str, hour: int, minutes: range, *closes) -> list[tuple]:
    return [(f"{day} {hour}:{minute}:00", *closes) for minute in minutes]


SESSION_ROWS = [
    *slots(FRIDAY, 16, range(43, 46), 11, 21),
    *slots(FRIDAY, 22, range(58, 60), 12, 22),
    *slots(SATURDAY, 16, range(31, 35), 12, 22),
    *slots(MONDAY, 16, range(31, 37), 13, 23),
]


def make_pair_bars(spark, closes) -> PairBars:
    pairs_df = single_entry_watch_list(spark, TICKERS)
    return PairBars(pairs_df, pair_legs(pairs_df), make_bars_df(spark, closes))


def collect_closes(synced_df) -> list[tuple]:
    return collect_sorted_rows(synced_df, "datetime_utc", "a_close", "b_close")


@pytest.fixture(scope="module")
def watched(spark) -> PairBars:
    return make_pair_bars(spark, CLOSES)


def test_strict_sync_ignores_session_hours(watched):
    assert collect_closes(watched.strict()) == [
        (f"{FRIDAY} 16:30:00", 10, 20),
        (f"{FRIDAY} 22:58:00", 12, 22),
        (f"{MONDAY} 16:31:00", 13, 23),
    ]


def test_forward_fill_counts_slots_across_days_and_ignores_off_grid_bars(watched):
    assert collect_closes(watched.session()) == SESSION_ROWS


def test_overnight_fill_can_be_disabled(watched):
    same_day_rows = [row for row in SESSION_ROWS if SATURDAY not in row[0]]
    assert collect_closes(watched.session(Fill(overnight=False))) == same_day_rows


def test_large_fill_limit_spans_multiple_days(spark):
    closes = {
        symbol: {f"{FRIDAY} 22:59": 1, "2024-01-12 03:00": 2} for symbol in TICKERS
    }
    rows = collect_closes(make_pair_bars(spark, closes).session(Fill(2 * 389 + 1)))
    assert (len(rows), rows[-1][0]) == (2 * 389 + 2, f"{MONDAY} 16:31:00")


def test_multi_year_gap_is_filled_for_only_five_slots(spark):
    closes = {
        symbol: {"2021-10-29 17:00": 1, "2025-01-02 22:59": 2} for symbol in TICKERS
    }
    assert [
        row[1] for row in collect_closes(make_pair_bars(spark, closes).session())
    ] == [1] * 6 + [2]


def test_quality_and_reconciliation(watched):
    report = quality.pair_quality(watched.session(), watched.pairs).first()
    assert (report.total_rows, report.a_real, report.b_real) == (15, 2, 3)
    assert (report.b_fidelity_pct, report.correlation) == pytest.approx((20, 1))
    assert collect_sorted_rows(
        quality.reconcile(watched.strict(), watched.session())
    ) == [(0, 3, 15, -12, 1, 13, 0)]


def test_reconciliation_detects_duplicate_timestamps(watched):
    duplicated_df = watched.strict().union(watched.strict())
    assert quality.reconcile(duplicated_df, watched.session()).first().duplicates == 3


def test_third_ticker_does_not_drop_rows_from_wide_table(watched):
    tickers = [*TICKERS, "C"]
    wide_df = wide.session_table(watched.bars, tickers)
    assert wide_df.columns[:3] == ["datetime_utc", "A.US_open", "A.US_high"]
    assert collect_sorted_rows(
        wide_df, "datetime_utc", "A.US_close", "B_close", "C_close"
    ) == [(*row, 30 if row[0] >= f"{MONDAY} 16:35" else None) for row in SESSION_ROWS]
    report_df = wide.fidelity(wide_df, watched.bars, tickers)
    assert collect_sorted_rows(report_df, "symbol", "total_rows", "real_rows") == [
        ("A.US", 15, 2),
        ("B", 15, 3),
        ("C", 15, 1),
    ]
    assert wide.strict_table(watched.bars, tickers).count() == 3
    assert wide.session_table(watched.bars, tickers, required_legs=3).count() == 2


def test_custom_session_hours_and_holidays(spark, watched):
    wide_df = wide.session_table(
        watched.bars,
        TICKERS,
        Session(open_minute=16 * 60 + 30, close_minute=22 * 60 + 58),
        Fill(1),
        holidays=date_range(spark, SATURDAY, "2024-01-07"),
    )
    assert collect_sorted_rows(wide_df, "datetime_utc", "A.US_close") == [
        *slots(FRIDAY, 16, range(30, 32), 10),
        (f"{FRIDAY} 22:58:00", 12),
        (f"{MONDAY} 16:30:00", 12),
        *slots(MONDAY, 16, range(31, 33), 13),
    ]


def test_fidelity_is_null_for_non_overlapping_legs(spark):
    bars_df = make_bars_df(
        spark, {"A.US": {f"{FRIDAY} 17:00": 1}, "B": {f"{FRIDAY} 18:00": 2}}
    )
    report_df = wide.fidelity(wide.session_table(bars_df, TICKERS), bars_df, TICKERS)
    assert collect_sorted_rows(report_df) == [
        ("A.US", 0, 0, None, None),
        ("B", 0, 0, None, None),
    ]


@pytest.mark.parametrize("tickers", [["A"], ["A", "A"], "AB", ["A", None]])
def test_wide_table_requires_two_distinct_tickers(watched, tickers):
    with pytest.raises(ValueError, match="at least 2"):
        wide.strict_table(watched.bars, tickers)


@pytest.mark.parametrize("frequency", ["5min", "1h", "991min"])
def test_frequency_misaligned_with_session_open_fails_fast(spark, frequency):
    with pytest.raises(ValueError, match="miss the opening"):
        sync_session(spark, "/no/such/folder", frequency=frequency)


def test_asof_join_matches_within_tolerance_across_midnight_without_lookahead(spark):
    first_leg_times = ["01 23:57:59.999", "01 23:58", "02 00:03", "02 00:03:00.001"]
    feed = [tick("A.US", f"2024-02-{time}", 0) for time in first_leg_times] + [
        tick("B", "2024-02-01 23:58", 0)
    ]
    matched_df = sync_asof(
        unique_ticks(make_ticks_df(spark, feed)),
        single_entry_watch_list(spark, TICKERS),
    )
    assert [
        age for _, age in collect_sorted_rows(matched_df, "datetime_utc", "age_ms")
    ] == [None, 0, 300_000, None]
