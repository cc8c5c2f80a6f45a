"""Operators for download requests: a symbol and an inclusive date range, as raw user input."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteloom.functions.time import dates_between, parse_iso_date


def check_requests(requests: DataFrame, instruments: DataFrame) -> DataFrame:
    """Add the parsed ``first_date`` and ``last_date``, and any validation error as ``problem``."""
    first_date = F.col("first_date")
    last_date = F.col("last_date")
    validation_error = (
        F.when(F.col("listed").isNull(), "unlisted_symbol")
        .when(first_date.isNull(), "bad_start_date")
        .when(last_date.isNull(), "bad_end_date")
        .when(first_date > last_date, "reversed_range")
    )
    return (
        requests.join(
            instruments.select("symbol", F.lit(True).alias("listed")), "symbol", "left"
        )
        .withColumns(
            {
                "first_date": parse_iso_date(F.col("start_date")),
                "last_date": parse_iso_date(F.col("end_date")),
            }
        )
        .withColumn("problem", validation_error)
        .drop("listed")
    )


def requested_days(checked_requests: DataFrame) -> DataFrame:
    """Return the distinct ``symbol`` and ``date`` combinations covered by valid requests.

    Only the longest range per symbol and start date is exploded, so the cost scales with the
    calendar span rather than the number of requests.
    """
    days = dates_between(F.col("first_date"), F.col("last_date"))
    return (
        checked_requests.where(F.col("problem").isNull())
        .groupBy("symbol", "first_date")
        .agg(F.max("last_date").alias("last_date"))
        .select("symbol", F.explode(days).alias("date"))
        .distinct()
    )


def report_days(
    requested_df: DataFrame, existing_df: DataFrame, saved_df: DataFrame
) -> DataFrame:
    """Label each requested day ``skipped``, ``saved`` or ``empty``, with its saved row count."""
    join_keys = ["symbol", "date"]
    outcomes = existing_df.select(
        *join_keys, F.lit("skipped").alias("status"), F.lit(0).alias("saved_rows")
    ).union(saved_df.select(*join_keys, F.lit("saved"), "tick_rows"))
    return requested_df.join(outcomes, join_keys, "left").fillna(
        {"status": "empty", "saved_rows": 0}
    )
