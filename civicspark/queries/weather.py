"""Queries for stored weather responses and the relationship between weather and demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civicspark.operators import weather
from civicspark.queries import inputs
from civicspark.queries.shared_sql import (
    WEEKLY_WEATHER_CTE,
    HOURLY_WEATHER_CTE,
    WEEKLY_VOLUME_CTE,
)
from civicspark.sources.tables import read_table


def weather_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract hourly temperature and rainfall readings from the stored responses."""
    return weather.weather_hours(read_table(spark, data_dir, "weather_responses"))


WEATHER_HOURS_SQL = f"WITH {HOURLY_WEATHER_CTE} FROM hourly"


def weekly_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total rainfall and mean temperature per week."""
    return inputs.weekly_weather(spark, data_dir)


WEEKLY_WEATHER_SQL = f"WITH {WEEKLY_WEATHER_CTE} FROM weather"


def weather_fetch_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the weeks that have requests, with their date ranges and whether their weather still needs fetching."""
    return weather.weather_fetch_list(
        inputs.load_demand_requests(spark, data_dir), weekly_weather(spark, data_dir)
    )


WEATHER_FETCH_LIST_SQL = f"""
WITH {WEEKLY_VOLUME_CTE}, {WEEKLY_WEATHER_CTE}
SELECT year, week, week_start AS monday, week_start + 6 AS sunday, epoch(week_start)::bigint AS monday_epoch,
    sum(volume)::bigint AS n_requests, coalesce(n_hours, 0) = 0 AS needs_fetch
FROM weekly LEFT JOIN weather USING (year, week) GROUP BY ALL"""


def weather_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each category's weekly demand with rainfall and temperature, city-wide and per neighbourhood."""
    return weather.weather_sensitivity(
        inputs.weekly_volume(spark, data_dir), weekly_weather(spark, data_dir)
    )


WEATHER_SENSITIVITY_SQL = f"""
WITH {WEEKLY_VOLUME_CTE}, {WEEKLY_WEATHER_CTE}, both_levels AS (
    SELECT category, neighbourhood, year, week, volume FROM weekly
    UNION ALL SELECT category, NULL, year, week, sum(volume) FROM weekly GROUP BY category, year, week)
SELECT category, neighbourhood, count(*) AS n_weeks,
    IF(count(DISTINCT volume) > 1 AND count(DISTINCT rain_mm) > 1, corr(volume, rain_mm), NULL) AS rain_corr,
    IF(count(DISTINCT volume) > 1 AND count(DISTINCT temp_c) > 1, corr(volume, temp_c), NULL) AS temp_corr,
    IF(count(DISTINCT rain_mm) > 1, regr_slope(volume, rain_mm), NULL) AS rain_slope
FROM both_levels JOIN weather USING (year, week) WHERE n_hours > 0
GROUP BY category, neighbourhood HAVING count(*) > 100"""
