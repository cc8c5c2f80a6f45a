"""Input tables, each read from ``<data_dir>/<name>.parquet`` with an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

QUOTE_FIELDS = (
    "time_msc long, bid double, ask double, last_price double, volume long, flags int"
)
QUOTE_COLUMNS = tuple(field.split()[0] for field in QUOTE_FIELDS.split(", "))
FEED_SCHEMA = f"seq long, symbol string, time long, {QUOTE_FIELDS}"

SCHEMAS = {
    "ticks": FEED_SCHEMA,
    "live_ticks": FEED_SCHEMA,
    "stored_ticks": (
        f"seq long, symbol string, file_name string, time timestamp_ntz, {QUOTE_FIELDS}"
    ),
    "tick_lines": "line_id long, symbol string, line string",
    "download_requests": (
        "request_id long, symbol string, start_date string, end_date string, requested_at timestamp"
    ),
    "instruments": (
        "symbol string, live_symbol string, asset_class string, venue string, "
        "session_open int, session_close int, digits int, description string"
    ),
    "symbol_pairs": (
        "pair_id long, symbol_a string, symbol_b string, extra_symbols array<string>, note string"
    ),
    "venue_closures": "venue string, closure_date date, last_minute int, reason string",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from a single Parquet file or a directory of files."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
