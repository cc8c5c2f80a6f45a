"""Builders for test input tables. All symbols, quotes and malformed records are synthetic."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections.abc import Iterable, Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from quoteloom.operators.bars import resample
from quoteloom.operators.cleaning import standardize, unique_ticks
from quoteloom.sources.tables import SCHEMAS

MINUTE = 60_000
DAY = 24 * 60 * MINUTE

_ARROW_TYPES = {
    "long": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def parametrize_job(job: str, *datasets: str):
    """Parametrize a test to receive the ``result`` of running ``job`` on each dataset."""
    return pytest.mark.parametrize(
        "job, data", [(job, dataset) for dataset in datasets or ("medium", "awkward")]
    )


def millis(time: str) -> int:
    return round(
        dt.datetime.fromisoformat(time).replace(tzinfo=dt.UTC).timestamp() * 1000
    )


def millis_to_date(time_msc: int) -> dt.date:
    return dt.date(1970, 1, 1) + dt.timedelta(days=time_msc // DAY)


def tick(
    symbol: str, time: str | int, seq: int, bid: float | None = 100, **overrides
) -> dict:
    time_msc = millis(time) if isinstance(time, str) else time
    row = {
        "seq": seq,
        "symbol": symbol,
        "time": time_msc // 1000,
        "time_msc": time_msc,
        "bid": bid,
    }
    return {**row, "ask": (bid or 100) + 0.25, "volume": 0, "flags": 6, **overrides}


def stored(row: dict, file_name: str | None = None) -> dict:
    """Convert a feed row to the format stored in daily files."""
    default_file_name = f"{row['symbol']}_{millis_to_date(row['time_msc'])}.parquet"
    return {
        **row,
        "time": row["time"] * 1_000_000,
        "file_name": file_name or default_file_name,
    }


def table(name: str, rows: Iterable[dict]) -> pa.Table:
    fields = (field.split() for field in SCHEMAS[name].split(", "))
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields])
    return pa.Table.from_pylist(list(rows), schema)


def make_df(spark: SparkSession, table_name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(table(table_name, rows), SCHEMAS[table_name])


def make_ticks_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return standardize(make_df(spark, "ticks", rows))


def make_bars_df(
    spark: SparkSession, closes: Mapping[str, Mapping[str, float]]
) -> DataFrame:
    """Build single-tick bars from ``{symbol: {time: close}}``."""
    rows = (
        tick(symbol, time, 0, close - 0.125)
        for symbol, series in closes.items()
        for time, close in series.items()
    )
    return resample(unique_ticks(make_ticks_df(spark, rows)))


def make_pair(
    pair_id: int, symbol_a: str | None, symbol_b: str | None, extras: list | None = None
) -> dict:
    return {
        "pair_id": pair_id,
        "symbol_a": symbol_a,
        "symbol_b": symbol_b,
        "extra_symbols": extras,
    }


def write_tables(data_dir: Path, **rows: Iterable[dict]) -> str:
    """Write all input tables as Parquet. Unspecified tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(table(name, rows.get(name, [])), data_dir / f"{name}.parquet")
    return str(data_dir)


EDGE_CASE_SYMBOLS = [
    "0700",
    "etf.us",
    " PAD ",
    "_HID.DEN",
    "a+b %20#[1]",
    "A/B:C",
    'Q"uo,te',
    "Ünï",
    "",
]
_BAD_QUOTES = [
    (None, 5.0),
    (5.0, None),
    (math.nan, 5.0),
    (5.0, math.nan),
    (5.0, math.inf),
    (-math.inf, 5.0),
    (0.0, 5.0),
    (-2.0, -1.0),
    (6.0, 5.0),
]


def _make_edge_case_quotes(
    rng: random.Random,
) -> list[tuple[str, int, float | None, float | None]]:
    quotes = []

    def add_quote(
        symbol: str, time: str | int, price: float, spread: float = 0.25
    ) -> None:
        quotes.append(
            (
                symbol,
                millis(time) if isinstance(time, str) else time,
                price,
                price + spread,
            )
        )

    log_return = 0.0
    deviations = dict.fromkeys(["ETF.US", "FUT_X", *EDGE_CASE_SYMBOLS], 0.0)
    for day in (17, 20, 21, 22, 23, 24, 27, 28):
        minutes = [*range(4), *range(980, 1130), *range(1330, 1386), *range(1436, 1440)]
        for start in (millis(f"2023-11-{day}") + minute * MINUTE for minute in minutes):
            log_return += rng.gauss(0, 5e-4)
            for offset in rng.sample(
                [0, 1, 999, 1000, 4000, 31_000, 59_999], rng.choice([0, 1, 2, 3])
            ):
                price = round(
                    4000 * math.exp(log_return) * rng.choice([1] * 400 + [1.01, 0.99]),
                    2,
                )
                add_quote("IDX500", start + offset, price, 0.5)
                add_quote("TWIN", start + offset, 2 * price, 1.0)
                add_quote(
                    "NEAR", start + offset, 3 * price * (1 + rng.gauss(0, 1e-7)), 1.5
                )
                drifted_price = (
                    price * math.exp(deviations["FUT_X"]) if day > 21 else price
                )
                add_quote("SPLIT", start + offset, 4 * drifted_price, 2.0)
            for symbol in deviations:
                deviations[symbol] = 0.85 * deviations[symbol] + rng.gauss(0, 3e-4)
                if rng.random() < (0.8 if symbol in ("ETF.US", "FUT_X") else 0.12):
                    price = round(400 * math.exp(log_return + deviations[symbol]), 2)
                    spread = rng.choice([0.0, 0.01, 0.02, 0.03] * 60 + [0.2, 0.9, 7.0])
                    add_quote(
                        symbol,
                        start + rng.choice([0, 1000, 2500, 45_000]),
                        price,
                        spread,
                    )
            if rng.random() < 0.5:
                add_quote("FLAT", start, 50.0)
                add_quote("LOCKED", start, 70.0 + rng.random(), 0.0)

    for time in ("2023-11-17 22:50", "2023-11-20 22:58"):
        add_quote("EARLY", time, 10.0 + rng.random())
    for time in ("2023-11-28 16:31", "2023-11-29 16:30"):
        add_quote("LATE", time, 20.0 + rng.random())
    for time in ("2023-11-23 16:31", "2023-11-23 22:59"):
        add_quote("HOLIDAY", time, 30.0 + rng.random())
    for time in (
        "2023-12-29 22:57",
        "2023-12-31 22:59",
        "2024-01-01 17:00",
        "2024-01-02 18:00",
    ):
        add_quote("YEAR1", time, 40.0 + rng.random())
        add_quote("YEAR2", time, 41.0 + rng.random())
    for time in (
        "1969-12-31 22:58:30.5",
        "1969-12-31 23:59:59.999",
        "1970-01-02 16:40",
    ):
        add_quote("OLD", time, 1.0 + rng.random())
    add_quote("FUTURE", "2026-01-01", 2.0)
    for symbol, time, _, _ in rng.sample(quotes, 150):
        quotes.append((symbol, time + rng.choice([0, 7]), *rng.choice(_BAD_QUOTES)))
    for symbol, time, bid, _ in rng.sample(
        [q for q in quotes[:-150] if q[0] in deviations], 80
    ):
        add_quote(symbol, time, bid + 0.05, rng.choice([0.01] * 9 + [9.0]))
    quotes.append(("BROKEN", millis("2023-11-21 17:00"), None, None))
    return quotes


def make_edge_case_ticks() -> list[dict]:
    """Build a feed with every defect type, plus collinear, flat, locked and disjoint series."""
    rng = random.Random(7)
    delays = [0] * 50 + [1, 5 * MINUTE, 2 * DAY]
    quotes_by_arrival = sorted(
        _make_edge_case_quotes(rng), key=lambda quote: quote[1] + rng.choice(delays)
    )
    rows = [
        tick(symbol, time, 3 * i, bid, ask=ask, volume=rng.choice([None, 0, 5]))
        for i, (symbol, time, bid, ask) in enumerate(quotes_by_arrival)
    ]
    return rows + rng.sample(rows, 200) + [rows[900]] * 300


def _make_edge_case_archive(ticks: list[dict]) -> list[dict]:
    rng = random.Random(8)
    full_days = ("2023-11-17", "2023-11-20")
    partial_day = "2023-11-21"
    rows = [
        stored(
            {**row, "bid": row["bid"] - 0.01}
            if row["bid"] and rng.random() < 0.01
            else row
        )
        for row in {row["seq"]: row for row in ticks}.values()
        if row["symbol"] in ("IDX500", "ETF.US", "LOCKED", *EDGE_CASE_SYMBOLS)
        and (
            str(millis_to_date(row["time_msc"])) in full_days
            or (
                str(millis_to_date(row["time_msc"])) == partial_day
                and row["time_msc"] % DAY < DAY * 0.75
            )
        )
    ]
    midnight_tick = tick("IDX500", "2023-11-10", -5, 4000.0)
    retimed_tick = next(row for row in ticks if row["symbol"] == "LATE")
    invalid_file_tick = tick("FUT_X", "2023-11-20 17:00", -9, 1.0)
    invalid_file_names = [
        "FUT_X_2023-11-20.parquet.tmp",
        "FUT_X_2023-11-31.parquet",
        "FUT_X_2023-11-20 (1).parquet",
        "FUT_X_2023-11-2.parquet",
        "fut_x_2023-11-20.parquet",
        "X_2023-11-20.parquet",
        "../FUT_X_2023-11-20.parquet",
    ]
    return [
        *rows,
        *rng.sample(rows, 30),
        stored(midnight_tick, "IDX500_2023-11-09.parquet"),
        stored({**midnight_tick, "bid": 3999.9}),
        stored(tick("LATE", "2023-11-26 23:59:59", retimed_tick["seq"], 20.0)),
        *(stored(invalid_file_tick, name) for name in invalid_file_names),
    ]


def write_edge_case_market(data_dir: Path) -> str:
    ticks = make_edge_case_ticks()
    listed_symbols = sorted(
        {row["symbol"] for row in ticks} - {"EARLY", "NEAR"} | {"UNQUOTED"}
    )
    metadata = {
        "ETF.US": {
            "venue": "WEST",
            "session_open": 991,
            "session_close": 1379,
            "live_symbol": "E",
        },
        "IDX500": {
            "venue": "RING",
            "session_open": 0,
            "session_close": 1439,
            "live_symbol": "I",
        },
        "FUT_X": {
            "venue": "WEST",
            "session_open": 1200,
            "session_close": 900,
            "live_symbol": "E",
        },
        "TWIN": {
            "session_open": 1000,
            "asset_class": "index",
            "live_symbol": "nothing",
        },
    }
    pairs = [
        ("ETF.US", "IDX500", ["FUT_X", None, "IDX500", "FUT_X"]),
        ("ETF.US", "IDX500", None),
        ("IDX500", "ETF.US", []),
        ("FUT_X", "IDX500", ["UNQUOTED", "ETF.US"]),
        ("FUT_X", "ETF.US", ["FLAT", "LATE"]),
        *(
            (symbol, "IDX500")
            for symbol in ("TWIN", "SPLIT", "FLAT", "LOCKED", "HOLIDAY", "BROKEN")
        ),
        *((symbol, "FUT_X") for symbol in EDGE_CASE_SYMBOLS),
        ("EARLY", "LATE", ["HOLIDAY"]),
        ("LATE", "EARLY", ["IDX500"]),
        ("LATE", "YEAR1"),
        ("YEAR1", "YEAR2"),
        ("IDX500", "IDX500"),
        ("IDX500", None),
        (None, None),
        ("IDX500 ", "ETF.US"),
        ("UNQUOTED", "ETF.US"),
    ]
    closures = [
        ("WEST", "2023-11-18", 992),
        ("WEST", "2023-11-19", 991),
        ("WEST", "2023-11-21", 1100),
        ("WEST", "2023-11-21", 1050),
        ("WEST", "2023-11-22", None),
        ("WEST", "2023-11-22", 1300),
        ("WEST", "2023-11-24", 500),
        ("RING", "2023-11-27", 5000),
        ("RING", None, None),
        (None, "2023-11-20", None),
    ]
    date_ranges = [
        ("2023-11-16", "2023-11-22"),
        ("2023-11-16", "2023-11-18"),
        ("2023-11-21", "2023-11-25"),
        ("2023-11-28", "2023-11-27"),
        ("2023/11/27", "2023-11-28"),
        ("2023-11-27", "2023-11-31"),
        ("2023-11-27\n", "2023-11-28"),
        ("", None),
    ]
    requests = [
        (symbol, *dates)
        for symbol in ("IDX500", "0700", "idx500", None)
        for dates in date_ranges
    ]
    live_symbols = {"ETF.US": "E", "IDX500": "I", "FLAT": "unlinked"}
    return write_tables(
        data_dir,
        ticks=ticks,
        stored_ticks=_make_edge_case_archive(ticks),
        live_ticks=[
            {
                **row,
                "symbol": live_symbols[row["symbol"]],
                "time_msc": row["time_msc"] + 20_000,
            }
            for row in ticks[::3]
            if row["symbol"] in live_symbols
        ],
        instruments=[
            {"symbol": symbol, **metadata.get(symbol, {})} for symbol in listed_symbols
        ],
        symbol_pairs=[make_pair(pair_id, *pair) for pair_id, pair in enumerate(pairs)],
        venue_closures=[
            {
                "venue": venue,
                "closure_date": day and dt.date.fromisoformat(day),
                "last_minute": last_minute,
            }
            for venue, day, last_minute in closures
        ],
        download_requests=[
            {
                "request_id": request_id,
                "symbol": symbol,
                "start_date": start,
                "end_date": end,
            }
            for request_id, (symbol, start, end) in enumerate(requests)
        ],
    )


FRIDAY, SATURDAY, SUNDAY, HOLIDAY, TUESDAY = (f"2024-01-{day}" for day in range(12, 17))


def write_tiny_market(data_dir: Path) -> str:
    """Write a few dozen ticks around a long weekend, so results can be verified by hand."""

    def make_ticks(
        symbol: str, mids: Mapping[str | int, float], spread: float = 0.25
    ) -> list[dict]:
        return [
            tick(symbol, time, seq, mid - spread / 2, ask=mid + spread / 2)
            for seq, (time, mid) in enumerate(mids.items())
        ]

    base_mids = {f"{FRIDAY} 16:30": 10, f"{FRIDAY} 22:58": 12}
    base_mids |= {f"{HOLIDAY} 17:00": 13, f"{TUESDAY} 16:31": 15}
    overnight_mids = {
        f"{FRIDAY} 22:58": 8,
        f"{FRIDAY} 22:59": 10,
        f"{SATURDAY} 16:32": 10,
    }
    early_mids = {
        f"{FRIDAY} 08:00:00": 1,
        f"{FRIDAY} 08:00:00.999": 2,
        f"{FRIDAY} 08:00:02": 3,
    }
    out_of_order = [
        ("12:00", 1, 5),
        ("12:00", 2, 6),
        ("12:00", 3, None),
        ("11:59", 4, 5),
    ]
    out_of_order += [("10:00", 5, 5)] * 2
    live_times = [
        "2024-01-01 16:31",
        "2024-01-05 16:44",
        "2024-01-10 16:30",
        f"{FRIDAY} 18:14",
    ]
    evening_tick, midnight_tick = make_ticks(
        "A", {"2023-12-31 23:00": 9, "2024-01-01": 9}
    )
    return write_tables(
        data_dir,
        ticks=[
            *make_ticks("A", base_mids | {f"{FRIDAY} 16:40": 11}),
            *make_ticks(
                "B",
                {time: mid + 10 for time, mid in base_mids.items()}
                | {f"{FRIDAY} 16:43": 21},
            ),
            *make_ticks("C", {f"{TUESDAY} 16:35": 30}),
            *make_ticks("NIGHTLY", overnight_mids),
            *make_ticks(
                "SPIKY",
                {millis(f"{FRIDAY} 09:00") + 500 * n: 101.25 for n in range(20)},
                1,
            ),
            tick("SPIKY", f"{FRIDAY} 09:02", 20, 100, ask=105),
            *(
                tick("JUMBLED", f"{FRIDAY} {time}", seq, bid)
                for time, seq, bid in out_of_order
            ),
            *make_ticks("ETF.US", early_mids),
            *make_ticks("FUT_X", {f"{FRIDAY} 08:00:09": 4}),
        ],
        live_ticks=make_ticks(
            "a",
            dict.fromkeys(live_times, 10)
            | {f"{FRIDAY} 16:30": 10.5, f"{FRIDAY} 16:40": 11},
            1,
        ),
        stored_ticks=[
            *map(stored, [evening_tick, evening_tick, midnight_tick]),
            stored(midnight_tick, "A_2023-12-31.parquet"),
            stored({**evening_tick, "seq": 7}, "A_copy.parquet"),
        ],
        instruments=[
            dict(
                symbol="A",
                live_symbol="a",
                venue="V",
                session_open=990,
                session_close=1020,
            ),
            *({"symbol": symbol} for symbol in ("B", "C", "SPIKY", "SILENT")),
        ],
        symbol_pairs=[
            make_pair(1, "A", "B", ["C", None, "A", "SILENT"]),
            make_pair(2, "A", None),
            make_pair(3, "A", "A"),
            make_pair(4, "A", "SILENT"),
            make_pair(5, "SPIKY", "C"),
            make_pair(6, "a", "B"),
        ],
        venue_closures=[
            {
                "venue": "V",
                "closure_date": dt.date.fromisoformat(day),
                "last_minute": last_minute,
            }
            for day, last_minute in ((FRIDAY, 1000), (FRIDAY, 992), (SATURDAY, None))
        ],
    )
