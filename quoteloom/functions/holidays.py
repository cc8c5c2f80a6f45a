"""Rule-based column expressions for US federal holidays, valid for any year."""

from __future__ import annotations

import datetime as dt
from calendar import FRIDAY, MONDAY, THURSDAY
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class Holiday(NamedTuple):
    """A holiday on ``month`` and ``day``, or the first ``weekday`` (if set) on or after it."""

    name: str
    month: int
    day: int
    weekday: int | None = None
    since: int = 1
    market_closed: bool = True


# The federal holidays, and whether US stock markets close for them.
FEDERAL_HOLIDAYS = (
    Holiday("New Year's Day", 1, 1),
    Holiday("Birthday of Martin Luther King, Jr.", 1, 15, MONDAY, since=1986),
    Holiday("Washington's Birthday", 2, 15, MONDAY),
    Holiday("Memorial Day", 5, 25, MONDAY),
    Holiday("Juneteenth National Independence Day", 6, 19, since=2021),
    Holiday("Independence Day", 7, 4),
    Holiday("Labor Day", 9, 1, MONDAY),
    Holiday("Columbus Day", 10, 8, MONDAY, market_closed=False),
    Holiday("Veterans Day", 11, 11, market_closed=False),
    Holiday("Thanksgiving Day", 11, 22, THURSDAY),
    Holiday("Christmas Day", 12, 25),
)


def _get_observed_dates(holiday: Holiday) -> list[tuple[dt.date, int]]:
    """Return the holiday's possible observed (date, weekday) pairs, using a non-leap year.

    A fixed-date holiday is observed on Friday if it falls on Saturday, and on Monday if on Sunday.
    """
    nominal_date = dt.date(2001, holiday.month, holiday.day)
    one_day = dt.timedelta(days=1)
    if holiday.weekday is not None:
        return [
            (nominal_date + offset * one_day, holiday.weekday) for offset in range(7)
        ]
    unshifted_dates = [(nominal_date, weekday) for weekday in range(MONDAY, FRIDAY + 1)]
    return [
        *unshifted_dates,
        (nominal_date - one_day, FRIDAY),
        (nominal_date + one_day, MONDAY),
    ]


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("'", r"\'") + "'"


def _lookup_holiday_name(holidays: Iterable[Holiday], date: str) -> Column:
    """Look up the holiday name by month, day and weekday. A map keeps the query plan small."""
    map_entries = ", ".join(
        f"{observed_date.month * 1000 + observed_date.day * 10 + weekday}, "
        f"({holiday.since} AS since, {_quote_sql_string(holiday.name)} AS name)"
        for holiday in holidays
        for observed_date, weekday in _get_observed_dates(holiday)
    )
    lookup_key = f"month({date}) * 1000 + day({date}) * 10 + weekday({date})"
    matched_holiday = F.expr(f"try_element_at(map({map_entries}), {lookup_key})")
    return F.when(F.year(date) >= matched_holiday["since"], matched_holiday["name"])


def federal_holiday_name(date: str = "date") -> Column:
    """Return the name of the federal holiday observed on ``date``, or null if there is none."""
    return _lookup_holiday_name(FEDERAL_HOLIDAYS, date)


def is_market_holiday(date: str = "date") -> Column:
    """Check whether stock markets are closed for a federal holiday. Excludes weekends."""
    return _lookup_holiday_name(
        (holiday for holiday in FEDERAL_HOLIDAYS if holiday.market_closed), date
    ).isNotNull()
