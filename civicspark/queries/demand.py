"""Queries for weekly demand and request-level statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from civicspark.operators import demand, series, sketches
from civicspark.operators.hierarchy import LEAF_KEYS
from civicspark.operators.weather import join_weather
from civicspark.plans.features import build_features
from civicspark.queries import inputs
from civicspark.queries.shared_sql import (
    DEMAND_REQUESTS_CTE,
    PARSED_DATES_CTE,
    IS_VALID_REQUEST,
    WEEKLY_WEATHER_CTE,
    WEEKLY_VOLUME_CTE,
    map_category,
    is_outlier,
)
from civicspark.session import create_scratch_dir
from civicspark.sources.tables import table_path

SLICES = (
    ("Road Repair", "Quillmere Centre"),
    ("Road Repair", ""),
    (None, "Quillmere Centre"),
)


def weekly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid requests per ISO week, category and neighbourhood."""
    return inputs.weekly_volume(spark, data_dir)


WEEKLY_VOLUME_SQL = f"WITH {WEEKLY_VOLUME_CTE} FROM weekly"


def build_weekly_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the weekly features: volume, four-row moving average, weather and outlier flag."""
    output_path = f"{create_scratch_dir(spark, 'features')}/features"
    weather_path = table_path(data_dir, "weather_responses")
    return build_features(
        spark,
        table_path(data_dir, "request_log"),
        output_path,
        weather_path,
        year_basis="calendar",
    )


WEEKLY_FEATURES_SQL = f"""
WITH {PARSED_DATES_CTE}, {WEEKLY_WEATHER_CTE}, cells AS (
    SELECT year(opened_at)::int AS year, week(opened_at)::int AS week,
        {map_category("service_type")} AS category, neighbourhood, count(*) AS volume
    FROM dated WHERE {IS_VALID_REQUEST} AND year(opened_at) BETWEEN 2000 AND 2100 GROUP BY ALL)
SELECT year, week, category, neighbourhood, volume,
    avg(volume) OVER (pair ORDER BY year, week ROWS 3 PRECEDING) AS moving_avg_4w,
    coalesce(rain_mm, 0) AS rain_mm, coalesce(temp_c, 0) AS temp_c,
    {is_outlier("volume", "pair")} AS is_outlier
FROM cells LEFT JOIN weather USING (year, week) WINDOW pair AS (PARTITION BY category, neighbourhood)"""


def dense_weekly_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly volumes with missing weeks zero-filled, so the moving average spans four calendar weeks."""
    dense_df = series.fill_missing_weeks(inputs.weekly_volume(spark, data_dir))
    return series.with_moving_average(dense_df, LEAF_KEYS, ["week_start"], "volume")


DENSE_PANEL_SQL = f"""
WITH {WEEKLY_VOLUME_CTE}, mondays AS (
    SELECT category, neighbourhood,
        unnest(generate_series(min(week_start), max(latest), INTERVAL 7 DAY))::date AS week_start
    FROM (SELECT *, max(week_start) OVER () AS latest FROM weekly) GROUP BY category, neighbourhood)
SELECT category, neighbourhood, week_start, coalesce(weekly.volume, 0) AS volume,
    avg(coalesce(weekly.volume, 0)) OVER (
        PARTITION BY category, neighbourhood ORDER BY week_start ROWS 3 PRECEDING) AS moving_avg_4w
FROM mondays LEFT JOIN weekly USING (category, neighbourhood, week_start)"""


def month_weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of each category's requests by the month and weekday they were opened."""
    return demand.compute_month_weekday_profile(
        inputs.load_demand_requests(spark, data_dir)
    )


MONTH_WEEKDAY_PROFILE_SQL = f"""
WITH {DEMAND_REQUESTS_CTE}
SELECT category, month(opened_at)::int AS month, (isodow(opened_at) - 1)::int AS dayofweek, count(*) AS volume,
    count(*) / sum(count(*)) OVER (PARTITION BY category) AS share
FROM counted GROUP BY 1, 2, 3"""


def slice_series(
    spark: SparkSession,
    data_dir: str,
    *,
    slices: Sequence[tuple[str | None, str | None]] = SLICES,
) -> DataFrame:
    """Return model-ready slices of the weekly volumes, each filtered by an optional category and neighbourhood."""
    slices_df = series.extract_slices(inputs.weekly_volume(spark, data_dir), slices)
    series_df = series.to_series_frame(
        join_weather(slices_df, inputs.weekly_weather(spark, data_dir))
    )
    return series_df.select("slice_no", *LEAF_KEYS, "ds", "y", "rain_mm")


SERIES_SLICES_SQL = f"""
WITH {WEEKLY_VOLUME_CTE}, {WEEKLY_WEATHER_CTE}, slices AS (
    SELECT 1 AS slice_no, * FROM weekly WHERE category = 'Road Repair' AND neighbourhood = 'Quillmere Centre'
    UNION ALL SELECT 2, * FROM weekly WHERE category = 'Road Repair'
    UNION ALL SELECT 3, * FROM weekly WHERE neighbourhood = 'Quillmere Centre')
SELECT slice_no, category, neighbourhood, week_start AS ds, volume AS y, coalesce(rain_mm, 0) AS rain_mm
FROM slices LEFT JOIN weather USING (year, week)"""


def approx_distinct_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct address count per node, to distinguish widespread from repeated complaints."""
    return sketches.estimate_distinct_addresses(
        inputs.load_demand_requests(spark, data_dir)
    )


def approx_closing_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and 90th percentile closing time in hours, per category and neighbourhood."""
    return sketches.estimate_closing_time_quantiles(
        inputs.load_demand_requests(spark, data_dir)
    )


def approx_frequent_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the heavy hitters: addresses that account for at least 0.1% of all requests."""
    return sketches.estimate_frequent_addresses(
        inputs.load_demand_requests(spark, data_dir)
    )
