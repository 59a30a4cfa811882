"""Calendar attributes of a date, independent of the session's time zone and locale."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def weekday_name(date: Column | str) -> Column:
    """Return the full English name of the date's weekday."""
    return F.lit(list(WEEKDAYS))[F.weekday(date)]


def week_start(date: Column | str) -> Column:
    """Return the Monday of the date's week."""
    return F.date_sub(date, F.weekday(date))


def iso_year(date: Column | str) -> Column:
    """Return the ISO week-numbering year, which is the calendar year of the week's Thursday."""
    return F.year(F.date_add(week_start(date), 3))


def year_and_month(date: Column | str = "sale_date") -> list[Column]:
    """Return the grouping columns ``year`` and ``month``."""
    return [F.year(date).alias("year"), F.month(date).alias("month")]


def calendar_attributes(date: Column | str) -> dict[str, Column]:
    """Return the date dimension attributes. ``week_of_year`` is the ISO week, but ``year`` is the calendar year."""
    return {
        "day": F.dayofmonth(date),
        "month": F.month(date),
        "year": F.year(date),
        "quarter": F.quarter(date),
        "day_of_week": weekday_name(date),
        "week_of_year": F.weekofyear(date),
    }
