"""Check job outputs against hand-computed values on a tiny synthetic market dataset."""

import pytest

from tests.comparison import collect_sorted_rows
from tests.markets import FRIDAY, HOLIDAY, SATURDAY, SUNDAY, TUESDAY, millis


def at(day: str, time: str) -> str:
    return f"{day} {time}:00"


def minute_range(day: str, hour: int, first_minute: int, last_minute: int) -> list[str]:
    return [
        at(day, f"{hour}:{minute:02}")
        for minute in range(first_minute, last_minute + 1)
    ]


# Expected session rows for pair A/B: timestamp, both closes, and the age of each leg's bar.
SESSION_ROWS = [
    *(
        (time, 11, 21, 3 + n, n)
        for n, time in enumerate(minute_range(FRIDAY, 16, 43, 45))
    ),
    *((time, 12, 22, n, n) for n, time in enumerate(minute_range(FRIDAY, 22, 58, 59))),
    *(
        (time, 12, 22, 2 + n, 2 + n)
        for n, time in enumerate(minute_range(SATURDAY, 16, 31, 34))
    ),
    *((time, 15, 25, n, n) for n, time in enumerate(minute_range(TUESDAY, 16, 31, 36))),
]
STRICT_ROWS = [
    (at(FRIDAY, "16:30"), 10, 20),
    (at(FRIDAY, "22:58"), 12, 22),
    (at(HOLIDAY, "17:00"), 13, 23),
    (at(TUESDAY, "16:31"), 15, 25),
]
CLOSE_COLUMNS = "datetime_utc a_close b_close"

# Job name -> (equality filters, columns to compare, expected rows).
EXPECTED = {
    "store_catalog": (
        {},
        "file_name file_date tick_rows off_day_rows",
        [
            ("A_2023-12-31.parquet", "2023-12-31", 3, 1),
            ("A_2024-01-01.parquet", "2024-01-01", 1, 0),
            ("A_copy.parquet", None, 1, None),
        ],
    ),
    "compact_store": (
        {},
        "month tick_rows source_files last_msc",
        [
            ("2023-12-01", 1, 1, millis("2023-12-31 23:00")),
            ("2024-01-01", 1, 1, millis("2024-01-01")),
        ],
    ),
    "spike_threshold_sweep": (
        {"symbol": "SPIKY", "permille": 950},
        "multiplier_pct threshold kept dropped",
        [(250, 2.5, 20, 1), (500, 5, 20, 1), (1000, 10, 21, 0)],
    ),
    "raw_baseline": (
        {"pair_id": 5},
        "datetime_utc a_raw b_raw",
        [
            (at(FRIDAY, "09:00"), 101.25, None),
            (at(FRIDAY, "09:01"), None, None),
            (at(FRIDAY, "09:02"), 102.5, None),
            (at(TUESDAY, "16:35"), None, 30),
        ],
    ),
    "session_grid": (
        {"date": TUESDAY},
        "slot",
        [(slot,) for slot in range(3 * 389, 4 * 389)],
    ),
    "reindex_to_grid": (
        {"symbol": "C"},
        "close",
        [(30,), *[(None,)] * 388],
    ),
    "session_gaps": (
        {"symbol": "A"},
        "first_slot last_slot slots filled_slots",
        [
            (at(FRIDAY, "16:31"), at(FRIDAY, "16:39"), 9, 0),
            (at(FRIDAY, "16:41"), at(FRIDAY, "22:57"), 377, 5),
            (at(FRIDAY, "22:59"), at(SUNDAY, "22:59"), 779, 5),
            (at(TUESDAY, "16:32"), at(TUESDAY, "22:59"), 388, 5),
        ],
    ),
    "sync_strict_second": ({}, CLOSE_COLUMNS, STRICT_ROWS),
    "sync_session_second": (
        {},
        CLOSE_COLUMNS,
        [
            (f"{time[:-1]}{second}", a, b)
            for time, a, b in STRICT_ROWS[1::2]
            for second in range(6)
        ],
    ),
    "sync_session_baskets": (
        {"leg": 3},
        "datetime_utc symbol close",
        [
            (time, "C", 30 if time >= at(TUESDAY, "16:35") else None)
            for time, *_ in SESSION_ROWS
        ],
    ),
    "sync_strict_baskets": (
        {},
        "datetime_utc leg close",
        [
            (time, *leg)
            for time, a, b in STRICT_ROWS
            for leg in enumerate([a, b, None, None], start=1)
        ],
    ),
    "basket_fidelity": (
        {"pair_id": 1},
        "sync symbol total_rows real_rows filled_rows missing_rows",
        [
            ("session", "A", 15, 2, 13, 0),
            ("session", "B", 15, 3, 12, 0),
            ("session", "C", 15, 1, 1, 13),
            ("session", "SILENT", 15, 0, 0, 15),
            *(("strict", symbol, 4, 4, 0, 0) for symbol in "AB"),
            *(("strict", symbol, 4, 0, 0, 4) for symbol in ("C", "SILENT")),
        ],
    ),
    "sync_session_venue_calendar": (
        {},
        CLOSE_COLUMNS,
        [
            *(
                (time, 10, 20)
                for time in minute_range(FRIDAY, 16, 30, 32)
                + minute_range(SUNDAY, 16, 30, 32)
            ),
            (at(HOLIDAY, "17:00"), 13, 23),
            (at(TUESDAY, "16:30"), 13, 23),
            *((time, 15, 25) for time in minute_range(TUESDAY, 16, 31, 36)),
        ],
    ),
    "validate_pairs": (
        {},
        "pair_id status shared_days",
        [
            (1, "ok", 3),
            (2, "missing_leg", None),
            (3, "same_leg", None),
            (4, "no_ticks", None),
            (5, "no_overlap", 0),
            (6, "unlisted", None),
        ],
    ),
    "flag_real_rows": (
        {},
        f"{CLOSE_COLUMNS} a_real b_real",
        [
            (time, a, b, a_age == 0, b_age == 0)
            for time, a, b, a_age, b_age in SESSION_ROWS
        ],
    ),
    "lost_timestamps": (
        {},
        "datetime_utc reason",
        [(at(FRIDAY, "16:30"), "before_open"), (at(HOLIDAY, "17:00"), "holiday")],
    ),
    "sample_lost_timestamps": (
        {},
        "position datetime_utc",
        [(1, at(FRIDAY, "16:30")), (2, at(HOLIDAY, "17:00"))],
    ),
    "added_timestamps": (
        {},
        "datetime_utc a_age b_age",
        [(time, a_age, b_age) for time, _, _, a_age, b_age in SESSION_ROWS if a_age],
    ),
    "preview_head_tail": (
        {},
        f"side position {CLOSE_COLUMNS}",
        [
            (side, position, *row[:3])
            for side, rows in (("head", SESSION_ROWS[:5]), ("tail", SESSION_ROWS[-5:]))
            for position, row in enumerate(rows, start=1)
        ],
    ),
    "daily_fidelity": (
        {"pair_id": 1},
        "date kept_rows a_real b_real both_real coverage_pct",
        [
            (FRIDAY, 5, 1, 2, 1, 500 / 389),
            (SATURDAY, 4, 0, 0, 0, 400 / 389),
            (SUNDAY, 0, 0, 0, 0, 0),
            (TUESDAY, 6, 1, 1, 1, 600 / 389),
        ],
    ),
    "fill_limit_sweep": (
        {"pair_id": 1},
        "fill_limit total_rows a_fidelity_pct b_fidelity_pct",
        [
            *(
                (limit, rows, 200 / rows, 200 / rows)
                for limit, rows in ((0, 2), (1, 4), (2, 6))
            ),
            *(
                (limit, 3 * limit, 200 / (3 * limit), 100 / limit)
                for limit in (5, 15, 60)
            ),
        ],
    ),
    "fill_error": (
        {},
        "symbol age overnight comparisons max_error_bp beyond_spread",
        [
            ("NIGHTLY", 1, False, 1, 2000, 1),
            ("NIGHTLY", 2, True, 1, 0, 0),
            ("NIGHTLY", 3, True, 1, 2000, 1),
        ],
    ),
    "sort_ticks": (
        {"symbol": "JUMBLED"},
        "position seq",
        [(1, 5), (2, 4), (3, 1), (4, 2), (5, 3)],
    ),
    "duplicate_timestamps": (
        {"symbol": "JUMBLED"},
        "tick_rows duplicates resent_rows conflicts",
        [(6, 3, 1, 1)],
    ),
    "late_tick_report": (
        {"symbol": "JUMBLED"},
        "tick_count late over_minute over_hour max_late_ms",
        [(5, 2, 1, 1, 7_200_000)],
    ),
    "time_coverage": (
        {"symbol": "A"},
        "last_tick span_days quoted_days longest_gap_days gap_start",
        [(at(TUESDAY, "16:31"), 5, 3, 2, SATURDAY)],
    ),
    "feed_stretches": (
        {"symbol": "JUMBLED"},
        "first_minute last_minute quoted_minutes",
        [
            (at(FRIDAY, "10:00"), at(FRIDAY, "10:00"), 1),
            (at(FRIDAY, "11:59"), at(FRIDAY, "12:00"), 2),
        ],
    ),
    "feed_regimes": (
        {"account": "live"},
        "first_date last_date quoted_days opens closes",
        [
            ("2024-01-01", "2024-01-05", 2, "16:30", "16:30"),
            ("2024-01-10", "2024-01-10", 1, "16:30", "16:30"),
            (FRIDAY, FRIDAY, 1, "16:30", "18:00"),
        ],
    ),
    "quoted_seconds_approx": (
        {"symbol": "SPIKY"},
        "period tick_rows quoted_seconds quoted_minutes",
        [("2024-01", 21, 11, 2), ("all", 21, 11, 2)],
    ),
    "account_comparison": (
        {"date": FRIDAY},
        "demo_only live_only shared_minutes mean_gap_bp max_gap_bp demo_spread live_spread",
        [(1, 1, 2, 250, 500, 0.25, 1)],
    ),
    "spread_profile": (
        {"symbol": "SPIKY"},
        "hour_utc tick_count median_spread mean_spread_bp weighted_spread",
        [(9, 21, 1, 1e4 * (20 / 101.25 + 5 / 102.5) / 21, (69.5 + 5 * 60) / 129.5)],
    ),
    "raw_baseline_wide": (
        {},
        "datetime_utc etf_us_raw idx500_raw fut_x_raw",
        [
            (f"{FRIDAY} 08:00:00", 2, None, None),
            (f"{FRIDAY} 08:00:01", None, None, None),
            (f"{FRIDAY} 08:00:02", 3, None, None),
            (f"{FRIDAY} 08:00:09", None, None, 4),
        ],
    ),
}


@pytest.mark.parametrize("data", ["tiny"])
@pytest.mark.parametrize("job", EXPECTED)
def test_job_output_matches_hand_computed_values(job, result):
    filters, columns, expected = EXPECTED[job]
    rows = collect_sorted_rows(result, *filters, *columns.split())
    rows = [
        row[len(filters) :]
        for row in rows
        if row[: len(filters)] == (*filters.values(),)
    ]
    assert rows == [pytest.approx(row) for row in expected]
