"""Calendar days, holidays and the session grid on which symbols are aligned.

A grid is stored as one row per day and exploded into slots only when needed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quoteloom.functions.holidays import federal_holiday_name, is_market_holiday
from quoteloom.functions.time import (
    DAY_MS,
    MINUTE_MS,
    TIME,
    Day,
    Frequency,
    day_start_ms,
    frequency_ms,
    midnight_ms,
    utc_date,
)
from quoteloom.runtime import repartition_across_cores

LAST_MINUTE_OF_DAY = 24 * 60 - 1


@dataclass(frozen=True)
class Session:
    """Daily trading hours in minutes after UTC midnight, inclusive. Defaults to 16:31-22:59."""

    frequency: Frequency = "1min"
    open_minute: int = 16 * 60 + 31
    close_minute: int = 22 * 60 + 59

    def __post_init__(self) -> None:
        if not 0 <= self.open_minute <= self.close_minute <= LAST_MINUTE_OF_DAY:
            raise ValueError(
                f"A session must open and then close within one day: {self}"
            )
        if DAY_MS % self.step_ms or self.open_minute * MINUTE_MS % self.step_ms:
            raise ValueError(
                f"The buckets miss the opening time, so no bar meets a slot: {self}"
            )

    @property
    def step_ms(self) -> int:
        return frequency_ms(self.frequency)

    @property
    def slots_per_day(self) -> int:
        return (self.close_minute - self.open_minute) * MINUTE_MS // self.step_ms + 1


DEFAULT_SESSION = Session()


@dataclass(frozen=True)
class Grid:
    """The trading days of each key, with slots numbered from 0 across days.

    ``days`` contains the ``keys``, ``date``, ``opens_ms`` (the day's first slot in epoch
    milliseconds), ``first_slot`` (that slot's index) and ``slots`` (the day's slot count, which
    is at least ``fewest_slots``).
    """

    days: DataFrame
    keys: tuple[str, ...]
    step_ms: int
    fewest_slots: int

    def slots(self) -> DataFrame:
        """Return one row per slot with the keys, ``datetime_utc``, ``date`` and ``slot``."""
        position = F.col("position")
        return (
            repartition_across_cores(self.days, *self.keys, "date")
            .withColumn("position", F.explode(F.sequence(F.lit(0), F.col("slots") - 1)))
            .select(
                *self.keys,
                F.timestamp_millis(F.col("opens_ms") + position * self.step_ms).alias(
                    TIME
                ),
                "date",
                (F.col("first_slot") + position).alias("slot"),
            )
        )


def date_range(spark: SparkSession, start: Day, end: Day) -> DataFrame:
    """Return each ``date`` from ``start`` to ``end`` inclusive, or no rows if ``start > end``."""
    days = spark.range(midnight_ms(start) // DAY_MS, midnight_ms(end) // DAY_MS + 1)
    return days.select(F.date_from_unix_date(F.col("id").cast("int")).alias("date"))


def federal_holidays(spark: SparkSession, start: Day, end: Day) -> DataFrame:
    """Return each observed federal holiday's ``date``, ``name`` and market ``closed`` flag."""
    return (
        date_range(spark, start, end)
        .select(
            "date",
            federal_holiday_name().alias("name"),
            is_market_holiday().alias("closed"),
        )
        .where(F.col("name").isNotNull())
    )


def calendar_days(spans: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return each distinct ``date`` in a key's spans, including weekends and days without data."""
    partitioned = spans.repartition(*keys) if keys else spans
    dates = F.sequence(utc_date("first_utc"), utc_date("last_utc"))
    return partitioned.select(*keys, F.explode(dates).alias("date")).distinct()


def exclude_holidays(days: DataFrame, holidays: DataFrame | None = None) -> DataFrame:
    """Drop the dates in ``holidays``, defaulting to the federal holidays that close the market."""
    if holidays is None:
        return days.where(~is_market_holiday())
    return days.join(holidays.select("date"), "date", "left_anti")


def _number_slots(sessions: DataFrame, keys: Sequence[str], step_ms: int) -> DataFrame:
    """Build ``Grid.days`` from rows with ``date``, ``open_minute`` and ``close_minute``."""
    duration_ms = (F.col("close_minute") - F.col("open_minute")) * MINUTE_MS
    days = sessions.select(
        *keys,
        "date",
        (day_start_ms("date") + F.col("open_minute") * MINUTE_MS).alias("opens_ms"),
        (F.floor(duration_ms / step_ms) + 1).alias("slots"),
    )
    cumulative_slots = F.sum("slots").over(Window.partitionBy(*keys).orderBy("date"))
    return days.withColumn("first_slot", cumulative_slots - F.col("slots"))


def session_grid(
    spans: DataFrame,
    keys: Sequence[str] = (),
    session: Session = DEFAULT_SESSION,
    holidays: DataFrame | None = None,
) -> Grid:
    """Build a grid with fixed session hours for every day in a key's spans, excluding holidays."""
    sessions = exclude_holidays(calendar_days(spans, keys), holidays).withColumns(
        {
            "open_minute": F.lit(session.open_minute),
            "close_minute": F.lit(session.close_minute),
        }
    )
    days = _number_slots(sessions, keys, session.step_ms)
    return Grid(days, tuple(keys), session.step_ms, session.slots_per_day)


def venue_grid(
    spans: DataFrame, keys: Sequence[str], listings: DataFrame, closures: DataFrame
) -> Grid:
    """Build a one-minute grid from each key's trading hours and its venue's closures.

    ``listings`` maps each key to ``venue``, ``session_open`` and ``session_close``; missing or
    invalid hours fall back to the default session. A closure with a null ``last_minute`` covers
    the whole day. If a day has several closures, the earliest applies.
    """
    session_open = F.col("session_open")
    session_close = F.col("session_close")
    is_valid = (
        (session_open >= 0)
        & (session_open <= session_close)
        & (session_close <= LAST_MINUTE_OF_DAY)
    )
    daily_closures = closures.groupBy("venue", F.col("closure_date").alias("date")).agg(
        F.min(F.coalesce("last_minute", F.lit(-1))).alias("last_minute")
    )
    regular_close = F.when(is_valid, session_close).otherwise(
        DEFAULT_SESSION.close_minute
    )
    sessions = (
        calendar_days(spans, keys)
        .join(listings, list(keys), "left")
        .join(daily_closures, ["venue", "date"], "left")
        .withColumns(
            {
                "open_minute": F.when(is_valid, session_open).otherwise(
                    DEFAULT_SESSION.open_minute
                ),
                "close_minute": F.least(regular_close, F.col("last_minute")),
            }
        )
        .where(F.col("open_minute") <= F.col("close_minute"))
    )
    return Grid(
        _number_slots(sessions, keys, MINUTE_MS), tuple(keys), MINUTE_MS, fewest_slots=1
    )
