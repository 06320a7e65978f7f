"""Queries for public reports: rankings, heat maps, scorecards and budgets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civicspark.operators import maps, rankings
from civicspark.operators.hierarchy import LEAF_KEYS
from civicspark.plans.report import build_report, publish_scorecard
from civicspark.queries import inputs
from civicspark.queries.shared_sql import (
    ALERTS_CTE,
    DEMAND_REQUESTS_CTE,
    WEEKLY_VOLUME_CTE,
    map_category,
)
from civicspark.session import create_scratch_dir
from civicspark.sources.tables import read_table, table_path

_HAS_VALID_COORDINATES = "abs(latitude) <= 90 AND abs(longitude) <= 180 AND NOT (latitude = 0 AND longitude = 0)"


def build_report_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report tables; return the union of the top-ten ranking (with heat map points) and the insights."""
    report = build_report(
        spark,
        table_path(data_dir, "weekly_counts"),
        create_scratch_dir(spark, "report"),
    )
    ranking_columns = ("neighbourhood", "area_rank", "volume", "latitude", "longitude")
    ranking_df = report.heat_points.selectExpr(
        "'ranking' AS section", "string(NULL) AS category", *ranking_columns
    )
    insights_df = report.insights.selectExpr(
        "'insight' AS section", *LEAF_KEYS, "cur AS volume", "delta_pct", "message"
    )
    return ranking_df.unionByName(insights_df, allowMissingColumns=True)


REPORT_TABLES_SQL = f"""
WITH {ALERTS_CTE}
SELECT 'ranking' AS section, NULL::varchar AS category, neighbourhood,
    (row_number() OVER (ORDER BY sum(y) DESC, neighbourhood))::int AS area_rank, sum(y)::bigint AS volume,
    (49.246 + 0.01 * (area_rank - 6))::double AS latitude, (-123.116 + 0.01 * (area_rank - 6))::double AS longitude
FROM leaves GROUP BY neighbourhood QUALIFY area_rank <= 10
UNION ALL BY NAME
SELECT 'insight' AS section, category, neighbourhood, cur AS volume, delta_pct, message FROM insights"""


def top_neighbourhood_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten neighbourhoods by volume, each with the centroid of its request coordinates."""
    return maps.get_top_area_centroids(inputs.load_demand_requests(spark, data_dir))


TOP_CENTROIDS_SQL = f"""
WITH {DEMAND_REQUESTS_CTE}, placed AS (SELECT *, {_HAS_VALID_COORDINATES} AS located FROM counted)
SELECT (row_number() OVER (ORDER BY count(*) DESC, neighbourhood))::int AS area_rank, neighbourhood,
    count(*) AS volume, count(*) FILTER (located) AS n_located,
    avg(latitude) FILTER (located) AS latitude, avg(longitude) FILTER (located) AS longitude
FROM placed GROUP BY neighbourhood QUALIFY area_rank <= 10"""


def heatmap_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a heat map of requests per category on a 0.01-degree grid."""
    return maps.build_heatmap_grid(inputs.load_demand_requests(spark, data_dir))


HEATMAP_GRID_SQL = f"""
WITH {DEMAND_REQUESTS_CTE}
SELECT category, floor(latitude * 100)::int AS lat_cell, floor(longitude * 100)::int AS lon_cell,
    count(*) AS volume, count(*) / max(count(*)) OVER (PARTITION BY category) AS weight
FROM counted WHERE {_HAS_VALID_COORDINATES} GROUP BY 1, 2, 3"""


def neighbourhood_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each neighbourhood's yearly demand, share, rank, top category, peak week and YoY change."""
    output_path = f"{create_scratch_dir(spark, 'scorecard')}/scorecard"
    return publish_scorecard(spark, table_path(data_dir, "request_log"), output_path)


SCORECARD_SQL = f"""
WITH {WEEKLY_VOLUME_CTE}, by_category AS (
    SELECT year, neighbourhood, sum(v)::bigint AS volume, first(category ORDER BY v DESC, category) AS top_category
    FROM (SELECT year, neighbourhood, category, sum(volume) AS v FROM weekly GROUP BY ALL) GROUP BY ALL),
by_week AS (
    SELECT year, neighbourhood, first(week_start ORDER BY v DESC, week_start) AS peak_week
    FROM (SELECT year, neighbourhood, week_start, sum(volume) AS v FROM weekly GROUP BY ALL) GROUP BY ALL)
SELECT year, neighbourhood, volume, volume / sum(volume) OVER (PARTITION BY year) AS city_share,
    (row_number() OVER (PARTITION BY year ORDER BY volume DESC, neighbourhood))::int AS area_rank,
    top_category, peak_week, (volume - previous) / previous * 100 AS change_pct
FROM by_category JOIN by_week USING (year, neighbourhood)
LEFT JOIN (SELECT year + 1 AS year, neighbourhood, volume AS previous FROM by_category) USING (year, neighbourhood)"""


def budget_per_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the budget per request for each category and fiscal year."""
    budget_df = read_table(spark, data_dir, "budget_lines")
    return rankings.compute_budget_per_request(
        budget_df, inputs.load_demand_requests(spark, data_dir)
    )


BUDGET_PER_REQUEST_SQL = f"""
WITH {DEMAND_REQUESTS_CTE}, entries AS (
    SELECT fiscal_year, {map_category("program")} AS category, true AS is_line, budget
    FROM budget_lines WHERE fiscal_year IS NOT NULL
    UNION ALL SELECT year(opened_at)::int, category, false, NULL FROM counted)
SELECT fiscal_year, category, count(*) FILTER (is_line) AS n_lines, sum(budget)::bigint AS budget,
    count(*) FILTER (NOT is_line) AS n_requests, sum(budget) / nullif(n_requests, 0) AS per_request
FROM entries GROUP BY fiscal_year, category"""
