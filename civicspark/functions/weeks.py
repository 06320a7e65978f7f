"""Conversions between dates and week numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import date_add, expr, unix_date

from civicspark.functions.sql_text import identifier
from civicspark.functions.timestamps import SECONDS_PER_DAY

# Valid year range for weekly rows. It limits every series to 5,270 weeks, regardless of input size.
MIN_YEAR = 2000
MAX_YEAR = 2100


def calendar_parts(date: str) -> dict[str, Column]:
    """Return a date's calendar year, ISO week and week-year, month, weekday (Monday is 0) and week start (Monday)."""
    date_col = identifier(date)
    return {
        "year": expr(f"year({date_col})"),
        "week": expr(f"weekofyear({date_col})"),
        "iso_year": expr(f"extract(YEAROFWEEK FROM {date_col})"),
        "month": expr(f"month({date_col})"),
        "dayofweek": expr(f"weekday({date_col})"),
        "week_start": expr(f"trunc({date_col}, 'week')"),
    }


def iso_week_start(year: str = "year", week: str = "week") -> Column:
    """Return the Monday of an ISO week. Week 53 of a 52-week year rolls over into the next year."""
    return _week_start_date(year, week, day_in_first_week=4)


def first_monday_week_start(year: str = "year", week: str = "week") -> Column:
    """Return the Monday of a week numbered from the year's first Monday, which is a week later than ISO in some years."""
    return _week_start_date(year, week, day_in_first_week=7)


def iso_week_bounds(year: str = "year", week: str = "week") -> dict[str, Column]:
    """Return an ISO week's first and last day, and its start in Unix epoch seconds."""
    monday = iso_week_start(year, week)
    return {
        "monday": monday,
        "sunday": date_add(monday, 6),
        "monday_epoch": unix_date(monday).cast("bigint") * SECONDS_PER_DAY,
    }


def _week_start_date(year: str, week: str, day_in_first_week: int) -> Column:
    year, week = identifier(year), identifier(week)
    return expr(f"""
        CASE WHEN {year} BETWEEN 1 AND 9999 AND {week} BETWEEN 1 AND 53
            THEN date_add(trunc(make_date({year}, 1, {day_in_first_week}), 'week'), 7 * ({week} - 1))
        END""")
