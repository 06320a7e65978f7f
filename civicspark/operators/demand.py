"""Aggregate individual requests into weekly demand.

Every job here partially aggregates before the shuffle, so data skew towards one neighbourhood or source
adds no extra cost.
"""

from __future__ import annotations

from datetime import date
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from civicspark.functions.reuse import compute_once
from civicspark.functions.timestamps import parse_timestamp, to_utc_date
from civicspark.functions.weeks import (
    MIN_YEAR,
    MAX_YEAR,
    calendar_parts,
    first_monday_week_start,
    iso_week_start,
)
from civicspark.operators.quality import REQUEST_RULES, filter_valid_rows
from civicspark.operators.taxonomy import ensure_category

YearBasis = Literal["calendar", "iso"]

WEEKLY_GRAIN = ("week_start", "category", "neighbourhood")

IN_VALID_YEAR_RANGE = (
    f"opened_at >= timestamp'{date.fromisocalendar(MIN_YEAR, 1, 1)} 00:00:00Z'"
    f" AND opened_at < timestamp'{date.fromisocalendar(MAX_YEAR + 1, 1, 1)} 00:00:00Z'"
)


def with_parsed_timestamp(
    requests: DataFrame, input_col: str, output_col: str
) -> DataFrame:
    """Parse the string column ``input_col`` into the timestamp ``output_col``, which is null if parsing fails."""
    return requests.withColumn(output_col, compute_once(parse_timestamp(input_col)))


def drop_invalid_dates(requests: DataFrame) -> DataFrame:
    """Add ``opened_at`` and drop requests whose ``opened_date`` cannot be parsed."""
    return with_parsed_timestamp(requests, "opened_date", "opened_at").filter(
        "opened_at IS NOT NULL"
    )


def with_calendar_columns(requests: DataFrame) -> DataFrame:
    """Add calendar columns derived from ``opened_at`` in UTC."""
    dated_df = requests.withColumn("_opened_on", to_utc_date("opened_at"))
    return dated_df.withColumns(calendar_parts("_opened_on")).drop("_opened_on")


def filter_demand_requests(requests: DataFrame) -> DataFrame:
    """Filter raw or normalized requests to those that count as demand, and add category and calendar columns.

    A request must have a service type, a neighbourhood and a parseable opening time in the valid year range.
    """
    valid_df = drop_invalid_dates(filter_valid_rows(requests, REQUEST_RULES)).filter(
        IN_VALID_YEAR_RANGE
    )
    return ensure_category(with_calendar_columns(valid_df))


def weekly_volume(requests: DataFrame, year_basis: YearBasis = "iso") -> DataFrame:
    """Count dated requests per ISO week, category and neighbourhood. Weeks without requests are omitted.

    With the ``calendar`` basis, weeks are keyed by each request's calendar year, so 2024-12-30 falls into
    week 1 of 2024. Such a key does not map to a unique Monday, so the result has no ``week_start``.
    """
    volume = expr("count(*) AS volume")
    if year_basis == "calendar":
        return requests.groupBy("year", "week", "category", "neighbourhood").agg(volume)
    if year_basis != "iso":
        raise ValueError(f"unknown year basis {year_basis!r}")
    parts = calendar_parts("week_start")
    counts = requests.groupBy(*WEEKLY_GRAIN).agg(volume)
    return counts.select(
        *WEEKLY_GRAIN,
        parts["iso_year"].alias("year"),
        parts["week"].alias("week"),
        "volume",
    )


def compute_month_weekday_profile(requests: DataFrame) -> DataFrame:
    """Count requests per category, month and weekday, with each count's share of the category total."""
    counts = requests.groupBy("category", "month", "dayofweek").agg(
        expr("count(*) AS volume")
    )
    return counts.withColumn(
        "share", expr("volume / sum(volume) OVER (PARTITION BY category)")
    )


def audit_week_keys(requests: DataFrame) -> DataFrame:
    """Count the requests that each (calendar year, ISO week) key assigns to the wrong week.

    ``shift_days`` shows where numbering weeks from the year's first Monday would date them one week late.
    """
    return (
        requests.groupBy("year", "week", "week_start")
        .count()
        .filter(f"year BETWEEN {MIN_YEAR} AND {MAX_YEAR}")
        .withColumns(
            {"iso_monday": iso_week_start(), "first_monday": first_monday_week_start()}
        )
        .groupBy("year", "week", "iso_monday", "first_monday")
        .agg(
            expr("sum(count) AS n_requests"),
            expr("sum(IF(week_start = iso_monday, 0, count)) AS n_misfiled"),
        )
        .selectExpr(
            "year",
            "week",
            "n_requests",
            "iso_monday",
            "first_monday",
            "datediff(first_monday, iso_monday) AS shift_days",
            "n_misfiled",
        )
    )
