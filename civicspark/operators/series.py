"""Slices, averages, lags and gap filling on weekly series."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_sub,
    explode,
    expr,
    lit,
    when,
)

from civicspark.functions.numbers import percent_change_sql
from civicspark.functions.windows import over
from civicspark.operators.hierarchy import LEAF_KEYS, NODE_KEYS
from civicspark.operators.ordering import with_global_row_number

MOVING_AVERAGE_ROWS = 4


def filter_series(
    weekly: DataFrame, category: str | None = None, neighbourhood: str | None = None
) -> DataFrame:
    """The rows of one category, one neighbourhood or both. A null or empty argument doesn't filter."""
    return weekly.filter(_slice_predicate(category, neighbourhood))


def extract_slices(
    weekly: DataFrame, slices: Sequence[tuple[str | None, str | None]]
) -> DataFrame:
    """Several slices of category and neighbourhood in one pass, told apart by ``slice_no`` from 1."""
    tests = [_slice_predicate(*names) for names in slices]
    numbers = array(*(when(test, number) for number, test in enumerate(tests, start=1)))
    wanted = weekly.filter(reduce(operator.or_, tests, lit(False)))
    return wanted.withColumn("slice_no", explode(numbers)).filter(
        "slice_no IS NOT NULL"
    )


def to_series_frame(weekly: DataFrame) -> DataFrame:
    """Give a weekly volume table the names of a series: ``ds`` and ``y``."""
    return weekly.withColumnsRenamed({"week_start": "ds", "volume": "y"})


def latest_week(series: DataFrame, week: str = "ds") -> Column:
    """The latest week of the whole table, as a value that any query can use."""
    return series.select(F.max(week)).scalar()


def with_moving_average(
    series: DataFrame,
    keys: Sequence[str] = LEAF_KEYS,
    order: Sequence[str] = ("ds",),
    value: str = "y",
    rows: int = MOVING_AVERAGE_ROWS,
) -> DataFrame:
    """Add ``moving_avg_<rows>w``, the mean of this row and those before it. Missing weeks are skipped."""
    trailing = over(keys, ", ".join(order), f"ROWS {rows - 1} PRECEDING")
    return series.withColumn(f"moving_avg_{rows}w", expr(f"avg({value}) {trailing}"))


def smooth_and_sort(series: DataFrame, keys: Sequence[str] = LEAF_KEYS) -> DataFrame:
    """The series with their moving average, sorted by keys and week and numbered as ``sort_position``.

    Each task gets a range of whole series, so the window and the table's order share one shuffle.
    """
    smoothed = with_moving_average(
        series.select(*keys, "ds", "y").repartitionByRange(*keys), keys
    )
    return with_global_row_number(
        smoothed.sortWithinPartitions(*keys, "ds"), "sort_position"
    )


def with_lag_mean(
    series: DataFrame, keys: Sequence[str] = NODE_KEYS, rows: int = MOVING_AVERAGE_ROWS
) -> DataFrame:
    """Add ``lag_mean``, the mean ``y`` of up to so many earlier rows; null in a series' first week."""
    earlier = over(keys, "ds", f"ROWS BETWEEN {rows} PRECEDING AND 1 PRECEDING")
    return series.withColumn("lag_mean", expr(f"avg(y) {earlier}"))


def build_regression_frame(
    series: DataFrame, keys: Sequence[str] = NODE_KEYS
) -> DataFrame:
    """Features and label for tree models. A week's features never contain its own label."""
    lagged = with_lag_mean(series, keys).filter("lag_mean IS NOT NULL")
    return lagged.select(*keys, "ds", "lag_mean", "rain_mm", "y")


def fill_missing_weeks(weekly: DataFrame, keys: Sequence[str] = LEAF_KEYS) -> DataFrame:
    """Give each series a row with volume 0 for every missing week from its first to the table's latest."""
    # Asking for a positive volume keeps the subquery's aggregation equal to the table's, so they share it.
    latest = weekly.selectExpr("max(week_start) FILTER (WHERE volume > 0)").scalar()
    following = expr(f"lead(week_start) {over(keys, 'week_start')}")
    return (
        weekly.withColumn("until", coalesce(date_sub(following, 7), latest))
        .selectExpr("*", "explode(sequence(0, datediff(until, week_start), 7)) AS days")
        .selectExpr(
            *keys,
            "date_add(week_start, days) AS week_start",
            "IF(days = 0, volume, 0) AS volume",
        )
    )


def compute_year_over_year(
    series: DataFrame, keys: Sequence[str] = NODE_KEYS
) -> DataFrame:
    """Each week's change against the week before, and against the same ISO week a year earlier."""

    def days_ago(days: int) -> str:
        frame = f"RANGE BETWEEN {days} PRECEDING AND {days} PRECEDING"
        return f"max(y) {over(keys, 'ds', frame)}"

    # The previous ISO year has 52 or 53 weeks, and may have no week of this number at all.
    same_number = " ".join(
        f"WHEN weekofyear(date_sub(ds, {days})) THEN {days_ago(days)}"
        for days in (52 * 7, 53 * 7)
    )
    return (
        series.select(*keys, "ds", "y")
        .selectExpr(
            "*",
            f"{days_ago(7)} AS prev_week_y",
            f"CASE weekofyear(ds) {same_number} END AS prev_year_y",
        )
        .selectExpr(
            "*",
            f"{percent_change_sql('y', 'prev_week_y')} AS week_change_pct",
            f"{percent_change_sql('y', 'prev_year_y')} AS year_change_pct",
        )
    )


def _slice_predicate(category: str | None, neighbourhood: str | None) -> Column:
    tests = [
        col(column) == name
        for column, name in zip(LEAF_KEYS, (category, neighbourhood), strict=True)
        if name
    ]
    return reduce(operator.and_, tests, lit(True))
