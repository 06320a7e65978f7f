"""Trend alert queries: current, per neighbourhood, historical, and computed directly from requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civicspark.operators import alerts
from civicspark.operators.series import to_series_frame
from civicspark.queries import inputs
from civicspark.queries.shared_sql import (
    ALERTS_CTE,
    CHANGE_COLUMNS_SQL,
    IS_SIGNIFICANT_CHANGE,
    NO_CHANGE_MESSAGE_SQL,
    SERIES_CTE,
    WEEKLY_VOLUME_CTE,
)
from civicspark.session import materialize


def trend_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the latest week's volume with the trailing five-week average, per category and neighbourhood."""
    series, latest_week = alerts.get_recent_leaf_series(
        inputs.load_weekly_panel(spark, data_dir),
        alerts.DEFAULT_ALERT_RULE.lookback_days,
    )
    return alerts.compute_trend_deltas(series, as_of=latest_week).drop("total")


TREND_DELTAS_SQL = f"""
WITH {ALERTS_CTE}
SELECT category, neighbourhood, as_of, n_weeks, cur, total / n_weeks AS baseline,
    (cur - baseline) / baseline * 100 AS delta_pct
FROM recent"""


def trend_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert message per series that changed significantly in the latest week, or one default row if none did."""
    series, latest_week = alerts.get_recent_leaf_series(
        inputs.load_weekly_panel(spark, data_dir),
        alerts.DEFAULT_ALERT_RULE.lookback_days,
    )
    return alerts.alerts_or_default(
        alerts.build_alert_messages(series, as_of=latest_week)
    )


TREND_ALERTS_SQL = f"WITH {ALERTS_CTE} FROM insights"


def neighbourhood_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each neighbourhood's alerts, or a no-change message if it has none."""
    return alerts.build_neighbourhood_insights(inputs.load_leaf_series(spark, data_dir))


NEIGHBOURHOOD_INSIGHTS_SQL = f"""
WITH {ALERTS_CTE}
SELECT neighbourhood,
    (row_number() OVER (PARTITION BY neighbourhood ORDER BY abs(delta_pct) DESC, category))::int AS insight_no,
    category, coalesce(direction, 'none') AS direction, coalesce(message, {NO_CHANGE_MESSAGE_SQL}) AS message
FROM (SELECT DISTINCT neighbourhood FROM leaves) LEFT JOIN alerts USING (neighbourhood)"""


def alert_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the historical weeks in which alerts would have fired, with the streak length in consecutive weeks."""
    return alerts.compute_alert_history(inputs.load_leaf_series(spark, data_dir))


ALERT_HISTORY_SQL = f"""
WITH RECURSIVE {SERIES_CTE}, fired AS (
    SELECT category, neighbourhood, ds, {CHANGE_COLUMNS_SQL}
    FROM (
        SELECT *, y AS cur, count(*) OVER lately AS n_weeks, sum(y) OVER lately AS total FROM leaves
        WINDOW lately AS (PARTITION BY category, neighbourhood ORDER BY ds RANGE INTERVAL 28 DAY PRECEDING))
    WHERE {IS_SIGNIFICANT_CHANGE}),
chains AS (
    SELECT *, 1 AS length FROM fired
    UNION ALL
    SELECT fired.*, length + 1 FROM chains JOIN fired USING (category, neighbourhood, direction)
    WHERE fired.ds = chains.ds + 7)
SELECT * EXCLUDE (length), max(length) AS streak FROM chains GROUP BY ALL"""


def alerts_last_full_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute alerts for the last complete week directly from requests, excluding that week from the baseline."""
    return alerts.compute_last_full_week_alerts(
        materialize(to_series_frame(inputs.weekly_volume(spark, data_dir)))
    )


LAST_FULL_WEEK_ALERTS_SQL = f"""
WITH {WEEKLY_VOLUME_CTE}, compared AS (
    SELECT category, neighbourhood, as_of, max(volume) FILTER (week_start = as_of) AS cur,
        count(*) FILTER (week_start < as_of) AS n_weeks, sum(volume) FILTER (week_start < as_of) AS total
    FROM (SELECT *, max(week_start) OVER () - 7 AS as_of FROM weekly)
    WHERE week_start BETWEEN as_of - 28 AND as_of GROUP BY ALL)
SELECT category, neighbourhood, as_of, {CHANGE_COLUMNS_SQL} FROM compared WHERE {IS_SIGNIFICANT_CHANGE}"""
