"""Wide tables for one ticker list: ``datetime_utc``, then ``<symbol>_<field>`` in ticker order.

Transformations run in long format, where more symbols only add rows. Pivoting is the last step.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteloom.functions.names import leg_column, leg_name, plain_name
from quoteloom.functions.statistics import pearson, percentage
from quoteloom.functions.time import TIME, Frequency
from quoteloom.operators.bars import BAR_FIELDS, add_empty_buckets, bar_spans
from quoteloom.operators.calendars import DEFAULT_SESSION, Session, session_grid
from quoteloom.operators.filling import DEFAULT_FILL, Fill, forward_fill
from quoteloom.operators.pairs import (
    basket_legs,
    validate_tickers,
    single_entry_watch_list,
)

# The bar fields, plus a flag for whether the ticker has a tick in the row's own bucket.
FLAGGED_FIELDS = (*BAR_FIELDS, "real")


def _filter_by_tickers(bars: DataFrame, tickers: Sequence[str]) -> DataFrame:
    return bars.where(F.col("symbol").isin(validate_tickers(tickers)))


def _pivot_columns(
    df: DataFrame, tickers: Sequence[str], fields: Sequence[str]
) -> dict[str, Column]:
    """Map each wide column name to an expression that is null for other tickers' rows."""
    tickers = validate_tickers(tickers)
    case_sensitive = (
        df.sparkSession.conf.get("spark.sql.caseSensitive").lower() == "true"
    )
    if not case_sensitive and len({ticker.lower() for ticker in tickers}) < len(
        tickers
    ):
        raise ValueError(
            f"Columns for {tickers} differ only in case; set spark.sql.caseSensitive"
        )
    return {
        leg_name(ticker, field): F.when(F.col("symbol") == ticker, F.col(field))
        for ticker in tickers
        for field in fields
    }


def pivot(
    df: DataFrame, tickers: Sequence[str], fields: Sequence[str] = BAR_FIELDS
) -> DataFrame:
    """Pivot to one row per timestamp, like a full outer join of all tickers in one aggregation."""
    columns = _pivot_columns(df, tickers, fields)
    return df.groupBy(TIME).agg(
        *(F.max(column).alias(name) for name, column in columns.items())
    )


def align(
    bars: DataFrame,
    tickers: Sequence[str],
    frequency: Frequency = "1min",
    fields: Sequence[str] = BAR_FIELDS,
) -> DataFrame:
    """Return every bucket in any ticker's time range, with nulls where a ticker has no bar."""
    bars, columns = _filter_by_tickers(bars, tickers), _pivot_columns(
        bars, tickers, fields
    )
    aliased = (
        column.alias(f"cell_{index}") for index, column in enumerate(columns.values())
    )
    dense = add_empty_buckets(
        bars.select(TIME, *aliased), bar_spans(bars), [], frequency
    )
    return dense.toDF(TIME, *columns)


def baseline(
    bars: DataFrame, tickers: Sequence[str], frequency: Frequency = "1min"
) -> DataFrame:
    """Return unfilled closing mid prices as ``<symbol>_raw``, with nulls for feed gaps."""
    return align(
        bars.withColumn("raw", F.col("close")), tickers, frequency, fields=["raw"]
    )


def require_legs(table: DataFrame, required_tickers: Sequence[str]) -> DataFrame:
    """Drop rows where any required ticker has a null close."""
    for ticker in required_tickers:
        table = table.where(leg_column(ticker, "close").isNotNull())
    return table


def strict_table(
    bars: DataFrame,
    tickers: Sequence[str],
    required_legs: int = 2,
    fields: Sequence[str] = BAR_FIELDS,
) -> DataFrame:
    """Return buckets where the first ``required_legs`` tickers have bars; others may be null."""
    tickers = validate_tickers(tickers, at_least=2)
    real_bars = _filter_by_tickers(bars, tickers).withColumn("real", F.lit(True))
    return require_legs(pivot(real_bars, tickers, fields), tickers[:required_legs])


def session_table(
    bars: DataFrame,
    tickers: Sequence[str],
    session: Session = DEFAULT_SESSION,
    fill: Fill = DEFAULT_FILL,
    holidays: DataFrame | None = None,
    required_legs: int = 2,
    fields: Sequence[str] = BAR_FIELDS,
) -> DataFrame:
    """Forward-fill and keep session slots where the first ``required_legs`` tickers have values."""
    tickers = validate_tickers(tickers, at_least=2)
    legs = basket_legs(single_entry_watch_list(bars.sparkSession, tickers))
    grid = session_grid(
        bar_spans(bars).join(legs, "symbol"), ["pair_id"], session, holidays
    )
    filled = forward_fill(bars, grid, fill, legs).where(F.col("state") != "missing")
    filled = filled.withColumn("real", F.col("state") == "real")
    return require_legs(pivot(filled, tickers, fields), tickers[:required_legs])


def flag_real_rows(
    table: DataFrame, bars: DataFrame, tickers: Sequence[str]
) -> DataFrame:
    """Add ``<symbol>_real``, which is true if the ticker has a tick in the row's own bucket."""
    real_buckets = pivot(
        _filter_by_tickers(bars, tickers).withColumn("real", F.lit(True)),
        tickers,
        ["real"],
    )
    flags = {
        leg_name(ticker, "real"): leg_column(ticker, "real").isNotNull()
        for ticker in tickers
    }
    return table.join(real_buckets, TIME, "left").withColumns(flags)


def fidelity(table: DataFrame, bars: DataFrame, tickers: Sequence[str]) -> DataFrame:
    """Report real row counts per ticker and the correlation of the first two tickers' closes."""
    return flagged_fidelity(flag_real_rows(table, bars, tickers), tickers)


def flagged_fidelity(flagged_table: DataFrame, tickers: Sequence[str]) -> DataFrame:
    """Compute ``fidelity`` for a table built with ``FLAGGED_FIELDS``."""
    tickers = validate_tickers(tickers, at_least=2)
    a_close, b_close = (leg_column(ticker, "close") for ticker in tickers[:2])
    ticker_counts = (
        F.struct(
            F.lit(ticker).alias("symbol"),
            F.count_if(leg_column(ticker, "real")).alias("real_rows"),
        )
        for ticker in tickers
    )
    totals = flagged_table.agg(
        F.count("*").alias("total_rows"),
        F.array(*ticker_counts).alias("tickers"),
        pearson(
            F.when(b_close.isNotNull(), a_close), F.when(a_close.isNotNull(), b_close)
        ).alias("correlation"),
    )
    return totals.select(F.inline("tickers"), "total_rows", "correlation").select(
        "symbol",
        "total_rows",
        "real_rows",
        percentage("real_rows", "total_rows").alias("fidelity_pct"),
        "correlation",
    )


def sanitize_column_names(table: DataFrame) -> DataFrame:
    """Rename columns to SQL identifiers that need no quoting."""
    return table.toDF(*map(plain_name, table.columns))
