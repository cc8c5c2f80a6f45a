"""Naming conventions for per-symbol files and columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quoteloom.functions.time import parse_iso_date

_EXTENSION = ".parquet"
_DATE_WIDTH = len("YYYY-MM-DD")


def daily_file_name(symbol: Column, date: Column) -> Column:
    """Build a file name of the form ``<symbol>_<YYYY-MM-DD>.parquet``."""
    return F.concat(symbol, F.lit("_"), date.cast("string"), F.lit(_EXTENSION))


def daily_file_date(symbol: Column, file_name: Column) -> Column:
    """Parse the date from a daily file name for ``symbol``, or return null for any other name.

    The date is taken from the end of the name, so symbols may contain underscores and dots.
    """
    date_str = F.substring(file_name, -_DATE_WIDTH - len(_EXTENSION), _DATE_WIDTH)
    return F.when(
        file_name == daily_file_name(symbol, date_str), parse_iso_date(date_str)
    )


def leg_name(symbol: str, field: str) -> str:
    """Return the column name for a symbol's field in a wide table."""
    return f"{symbol}_{field}"


def leg_column(symbol: str, field: str) -> Column:
    """Return a symbol's wide-table column, quoted so dots are not parsed as struct access."""
    escaped = leg_name(symbol, field).replace("`", "``")
    return F.col(f"`{escaped}`")


def plain_name(name: str) -> str:
    """Normalize a column name for unquoted use in SQL: ``ETF.US_open`` becomes ``etf_us_open``."""
    return name.lower().replace(".", "_")
