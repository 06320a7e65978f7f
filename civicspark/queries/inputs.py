"""Input DataFrames shared by multiple queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civicspark.operators import demand, hierarchy, weather
from civicspark.sources.tables import read_table


def load_demand_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.filter_demand_requests(read_table(spark, data_dir, "request_log"))


def weekly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.weekly_volume(load_demand_requests(spark, data_dir))


def weekly_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather.weekly_weather(read_table(spark, data_dir, "weather_responses"))


def load_weekly_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return hierarchy.build_weekly_panel(read_table(spark, data_dir, "weekly_counts"))


def load_leaf_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return hierarchy.build_leaf_series(load_weekly_panel(spark, data_dir))


def load_node_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return hierarchy.build_node_series(load_weekly_panel(spark, data_dir))
