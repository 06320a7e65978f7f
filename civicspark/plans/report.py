"""Report stage: build the source tables for charts, maps and bulletins."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from civicspark.operators.alerts import (
    DEFAULT_ALERT_RULE,
    DEFAULT_ALERT_TEMPLATE,
    AlertRule,
    AlertTemplate,
    alerts_or_default,
    get_recent_leaf_series,
    build_alert_messages,
)
from civicspark.operators.demand import filter_demand_requests, weekly_volume
from civicspark.operators.hierarchy import build_weekly_panel
from civicspark.operators.maps import (
    build_geolocated_heat_points,
    build_placeholder_heat_points,
)
from civicspark.operators.rankings import (
    compute_area_totals,
    build_neighbourhood_scorecard,
    get_top_areas,
)
from civicspark.session import run_concurrently
from civicspark.sources import files
from civicspark.sources.source_store import read_requests
from civicspark.sources.tables import overwrite_table

REPORT_TABLES = ("ranking", "heat_points", "insights")


@dataclass(frozen=True)
class Report:
    """The report tables as written."""

    ranking: DataFrame
    heat_points: DataFrame
    insights: DataFrame


def build_report(
    spark: SparkSession,
    features_path: str,
    output_path: str,
    *,
    metrics_path: str | None = None,
    model_path: str | None = None,
    centroids_path: str | None = None,
    as_of: date | None = None,
    rule: AlertRule = DEFAULT_ALERT_RULE,
    wording: AlertTemplate = DEFAULT_ALERT_TEMPLATE,
) -> Report:
    """Write the top neighbourhoods by volume, their heatmap points and the trend insights.

    Nothing is written unless every given input path exists, so passing ``metrics_path`` and ``model_path`` makes
    them prerequisites of the report. Without a table of neighbourhood centroids, heatmap points are placeholders.
    """
    files.require_paths(
        spark, features_path, *filter(None, (metrics_path, model_path, centroids_path))
    )
    panel = build_weekly_panel(spark.read.parquet(features_path))
    ranking_path, heat_path, insights_path = (
        f"{output_path}/{name}" for name in REPORT_TABLES
    )

    def write_ranking_tables() -> tuple[DataFrame, DataFrame]:
        ranking = overwrite_table(
            get_top_areas(compute_area_totals(panel)), ranking_path
        )
        if centroids_path:
            return ranking, overwrite_table(
                build_geolocated_heat_points(
                    ranking, spark.read.parquet(centroids_path)
                ),
                heat_path,
            )
        return ranking, overwrite_table(
            build_placeholder_heat_points(ranking), heat_path
        )

    def write_insights() -> DataFrame:
        series, as_of_week = get_recent_leaf_series(panel, rule.lookback_days, as_of)
        alerts = build_alert_messages(series, rule, wording, as_of_week)
        return overwrite_table(alerts_or_default(alerts, wording), insights_path)

    ranking_tables, insights = run_concurrently(
        spark, write_ranking_tables, write_insights
    )
    return Report(*ranking_tables, insights)


def publish_scorecard(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Overwrite the yearly neighbourhood scorecard from a table of requests, and return the written table."""
    weekly = weekly_volume(filter_demand_requests(read_requests(spark, input_path)))
    return overwrite_table(build_neighbourhood_scorecard(weekly), output_path)
