"""Baseline forecasts and trend-only models, used as benchmarks for more complex models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civicspark.forecast import baselines, trends
from civicspark.forecast.histories import build_node_histories, filter_trainable
from civicspark.queries import inputs
from civicspark.queries.shared_sql import (
    BASELINES_CTE,
    FOLDS_CTE,
    NODE_KEYS_SQL,
    NUMBERED_SERIES_CTE,
    SERIES_CTE,
)


def naive_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the naive and seasonal naive (same week last year) forecasts for every series."""
    return baselines.naive_baselines(_load_volume_histories(spark, data_dir))


NAIVE_BASELINES_SQL = f"WITH {SERIES_CTE}, {BASELINES_CTE} FROM baselines"


def backtest_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for the naive and seasonal baselines on the same folds used to backtest the models."""
    return baselines.backtest_baselines(inputs.load_node_series(spark, data_dir))


BASELINE_BACKTEST_SQL = f"""
WITH {FOLDS_CTE}, ended AS (
    SELECT *, max(ds) FILTER (NOT is_test) OVER (PARTITION BY {NODE_KEYS_SQL}, fold) AS train_end FROM folded WHERE n > 100),
predicted AS (
    SELECT *, avg(y) FILTER (NOT is_test AND ds >= train_end - 7) OVER (PARTITION BY {NODE_KEYS_SQL}, fold) AS naive,
        arg_max(y, ds) FILTER (NOT is_test) OVER (PARTITION BY {NODE_KEYS_SQL}, fold, week(ds)) AS seasonal
    FROM ended QUALIFY is_test),
per_fold AS (
    SELECT {NODE_KEYS_SQL}, fold, method, sqrt(avg((y - yhat) ** 2)) AS rmse, avg(abs(y - yhat) / y) AS mape
    FROM (
        SELECT *, 'naive' AS method, naive AS yhat FROM predicted
        UNION ALL SELECT *, 'seasonal', coalesce(seasonal, naive) FROM predicted)
    GROUP BY ALL)
SELECT {NODE_KEYS_SQL}, method, avg(rmse) AS rmse, avg(mape) AS mape FROM per_fold GROUP BY ALL"""


def fit_linear_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to every series with enough history."""
    return trends.fit_linear_trends(inputs.load_node_series(spark, data_dir))


LINEAR_TREND_SQL = f"""
WITH {NUMBERED_SERIES_CTE}, timed AS (SELECT *, (ds - min(ds) OVER (PARTITION BY {NODE_KEYS_SQL})) / 7 AS t FROM numbered WHERE n > 100),
fitted AS (
    SELECT *, regr_intercept(y, t) OVER node AS intercept, regr_slope(y, t) OVER node AS slope
    FROM timed WINDOW node AS (PARTITION BY {NODE_KEYS_SQL}))
SELECT {NODE_KEYS_SQL}, count(*) AS n_weeks, min(ds) AS first_ds, min(intercept) AS intercept, min(slope) AS slope,
    sqrt(avg((y - intercept - slope * t) ** 2)) AS rmse
FROM fitted GROUP BY {NODE_KEYS_SQL}"""


def backtest_linear_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics and prediction interval coverage for a linear trend over four expanding-window folds."""
    return trends.backtest_linear_trends(inputs.load_node_series(spark, data_dir))


LINEAR_TREND_BACKTEST_SQL = f"""
WITH {FOLDS_CTE}, timed AS (SELECT *, (ds - min(ds) OVER (PARTITION BY {NODE_KEYS_SQL})) / 7 AS t FROM folded WHERE n > 100),
fitted AS (
    SELECT *, y - regr_intercept(y, t) FILTER (NOT is_test) OVER cut
        - t * regr_slope(y, t) FILTER (NOT is_test) OVER cut AS miss
    FROM timed WINDOW cut AS (PARTITION BY {NODE_KEYS_SQL}, fold)),
tested AS (
    SELECT *, sqrt(avg(miss ** 2) FILTER (NOT is_test) OVER (PARTITION BY {NODE_KEYS_SQL}, fold)) AS sigma
    FROM fitted QUALIFY is_test),
per_fold AS (
    SELECT {NODE_KEYS_SQL}, fold, sqrt(avg(miss ** 2)) AS rmse, avg(abs(miss) / y) AS mape,
        avg((abs(miss) <= 1.2816 * sigma)::int) AS coverage
    FROM tested GROUP BY ALL)
SELECT {NODE_KEYS_SQL}, avg(rmse) AS rmse, avg(mape) AS mape, avg(coverage) AS coverage FROM per_fold GROUP BY ALL"""


def fit_changepoint_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a piecewise-linear trend with sparse changepoints to each trainable series, and return its weekly values."""
    return trends.evaluate_weekly_trends(_fit_piecewise_trends(spark, data_dir))


def trend_turning_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trend changepoints of each trainable series, with the yearly growth before and after each one."""
    return trends.extract_changepoints(_fit_piecewise_trends(spark, data_dir))


def _fit_piecewise_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.fit_piecewise_trends(
        filter_trainable(_load_volume_histories(spark, data_dir))
    )


def _load_volume_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_node_histories(
        inputs.load_node_series(spark, data_dir).drop("rain_mm")
    )
