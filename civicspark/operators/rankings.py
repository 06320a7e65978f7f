"""Neighbourhood rankings, scorecards and budget-per-request metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr

from civicspark.functions.numbers import percent_change_sql
from civicspark.operators.ordering import with_global_row_number, get_top_n
from civicspark.operators.taxonomy import STANDARD_KEYWORDS, Keywords, map_categories
from civicspark.session import materialize

TOP_AREAS_LIMIT = 10


def compute_area_totals(weekly: DataFrame) -> DataFrame:
    """Sum each neighbourhood's volume across all weeks and categories."""
    return weekly.groupBy("neighbourhood").agg(expr("sum(volume) AS volume"))


def get_top_areas(totals: DataFrame, limit: int = TOP_AREAS_LIMIT) -> DataFrame:
    """Return the top neighbourhoods by volume with their ``area_rank``, breaking ties by ascending name."""
    return get_top_n(totals, "volume", "neighbourhood", limit, "area_rank")


def build_neighbourhood_scorecard(weekly: DataFrame) -> DataFrame:
    """Compute each neighbourhood's yearly volume, city share, rank, top category, peak week and percent change.

    Ranks come from a distributed sort, since a window partitioned by year would put the whole year into
    one task.
    """
    prev_volume_sql = "max(volume) OVER (PARTITION BY neighbourhood ORDER BY year RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)"
    scorecards = (
        weekly.repartition("neighbourhood")
        .selectExpr(
            "*",
            "sum(volume) OVER (PARTITION BY neighbourhood, week_start) AS week_volume",
            "sum(volume) OVER (PARTITION BY neighbourhood, year, category) AS category_volume",
        )
        .groupBy("neighbourhood", "year")
        .agg(
            expr("sum(volume) AS volume"),
            expr("min(struct(-category_volume, category)).category AS top_category"),
            expr("min(struct(-week_volume, week_start)).week_start AS peak_week"),
        )
        .withColumn("change_pct", expr(percent_change_sql("volume", prev_volume_sql)))
    )
    ranked = with_global_row_number(
        materialize(scorecards).orderBy("year", desc("volume"), "neighbourhood"),
        "position",
    )
    # One row per year, so safe to broadcast.
    year_stats = ranked.groupBy("year").agg(
        expr("min(position) AS first"), expr("sum(volume) AS city_volume")
    )
    return ranked.join(broadcast(year_stats), "year").selectExpr(
        "year",
        "neighbourhood",
        "volume",
        "volume / city_volume AS city_share",
        "int(position - first + 1) AS area_rank",
        "top_category",
        "peak_week",
        "change_pct",
    )


def compute_budget_per_request(
    budget: DataFrame, requests: DataFrame, keywords: Keywords = STANDARD_KEYWORDS
) -> DataFrame:
    """Compute the budget per request by fiscal year and category. Budget lines are categorized by program."""
    budget_totals = (
        map_categories(budget.filter("fiscal_year IS NOT NULL"), "program", keywords)
        .groupBy("fiscal_year", "category")
        .agg(expr("count(*) AS n_lines"), expr("sum(budget) AS budget"))
    )
    request_counts = requests.groupBy(expr("year AS fiscal_year"), "category").agg(
        expr("count(*) AS n_requests")
    )
    return budget_totals.join(
        request_counts, ["fiscal_year", "category"], "full"
    ).selectExpr(
        "fiscal_year",
        "category",
        "nvl(n_lines, 0) AS n_lines",
        "budget",
        "nvl(n_requests, 0) AS n_requests",
        "budget / n_requests AS per_request",
    )
