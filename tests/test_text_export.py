import datetime as dt
import re

import pyarrow.parquet as pq

from quoteloom.plans.storage.jobs import parse_tick_export
from tests.comparison import assert_rows, collect_sorted_rows
from tests.markets import millis, parametrize_job, write_tables

TIME = "2023-11-20 16:31:07.250"

# Synthetic input lines and their expected statuses. Most are intentionally malformed.
LINES = [
    (f"{TIME},1.5,1.75,6", "ok"),
    (f"  {TIME},,-3,000000007 \r", "ok"),
    (None, "blank"),
    (" \r", "blank"),
    ("time,bid,ask,flags\r", "header"),
    (f"{TIME},1,5,1,75,6", "field_count"),
    (f"{TIME};1.5;1.75;6", "field_count"),
    (f"{TIME},1.5,1.75,6" * 500, "field_count"),
    ("Time,bid,ask,flags", "bad_time"),
    (f"\t{TIME},1,2,6", "bad_time"),
    ("2023-02-29 16:31:07.250,1,2,6", "bad_time"),
    ("2023-11-20 24:00:00.000,1,2,6", "bad_time"),
    ("2023-11-20 23:59:60.000,1,2,6", "bad_time"),
    ("2023-11-20 16:31:07,n/a,2,6", "bad_time"),
    *(
        (f"{TIME},{bid},2,6", "bad_number")
        for bid in ("n/a", "1.", ".5", "+1", "1e3", "NaN", "١", " 1")
    ),
    *(
        (f"{TIME},1,2,{flags}", "bad_number")
        for flags in ("", "-6", "1234567890", "6\n")
    ),
]


def reference_parse_line(line: str | None) -> tuple:
    text = (line or "").strip(" \r")
    null_fields = (None,) * 4
    if text in ("", "time,bid,ask,flags"):
        return "header" if text else "blank", *null_fields
    if text.count(",") != 3:
        return "field_count", *null_fields
    time, *prices, flags = text.split(",")
    try:
        is_valid_time = (
            dt.datetime.fromisoformat(time).isoformat(" ", "milliseconds") == time
        )
    except ValueError:
        is_valid_time = False
    if not is_valid_time:
        return "bad_time", *null_fields
    if not re.fullmatch(
        r"((-?[0-9]+(\.[0-9]+)?)?,){2}[0-9]{1,9}", ",".join([*prices, flags])
    ):
        return "bad_number", *null_fields
    return (
        "ok",
        millis(time),
        *(float(price) if price else None for price in prices),
        int(flags),
    )


def test_parser_assigns_statuses_and_quarantines_malformed_lines(spark, tmp_path):
    lines = [
        {"line_id": n, "symbol": "0700", "line": line}
        for n, (line, _) in enumerate(LINES)
    ]
    parsed_df = parse_tick_export(
        spark, write_tables(tmp_path / "in", tick_lines=lines), output_dir=tmp_path
    )
    assert collect_sorted_rows(parsed_df, "line_id", "status") == list(
        enumerate(status for _, status in LINES)
    )
    assert [row[3:] for row in collect_sorted_rows(parsed_df)[:3]] == [
        (millis(TIME), 1.5, 1.75, 6),
        (millis(TIME), None, -3, 7),
        (None, None, None, None),
    ]
    assert (
        spark.read.parquet(
            f"{tmp_path}/exported_ticks/symbol=0700/date=2023-11-20"
        ).count()
        == 2
    )
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantined_lines")
    assert [
        row[1:]
        for row in collect_sorted_rows(quarantined_df, "line_id", "line", "status")
    ] == LINES[5:]


@parametrize_job("parse_tick_export", "medium")
def test_parser_matches_python_reference(result, data_dir):
    lines = pq.read_table(f"{data_dir}/tick_lines.parquet").to_pylist()
    assert_rows(
        result,
        [
            (row["line_id"], row["symbol"], *reference_parse_line(row["line"]))
            for row in lines
        ],
    )
