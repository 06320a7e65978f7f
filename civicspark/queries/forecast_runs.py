"""Queries that evaluate predictions submitted by external forecasters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civicspark.operators import metrics
from civicspark.plans.evaluation import publish_run_metrics
from civicspark.queries.shared_sql import FORECAST_EVALUATION_CTE
from civicspark.session import create_scratch_dir
from civicspark.sources.tables import read_table, table_path


def forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE, MAPE and interval coverage per run, using a fallback interval where bounds are missing."""
    return metrics.forecast_metrics(
        read_table(spark, data_dir, "forecast_log"), ["run_id"]
    )


FORECAST_METRICS_SQL = f"WITH {FORECAST_EVALUATION_CTE} FROM run_metrics"


def publish_passing_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write metrics as JSON for runs that pass the quality gate; return every run's status and any saved metrics."""
    return publish_run_metrics(
        spark,
        table_path(data_dir, "forecast_log"),
        create_scratch_dir(spark, "published"),
    )


PUBLISHED_METRICS_SQL = f"""
WITH {FORECAST_EVALUATION_CTE}, saved AS (FROM run_metrics WHERE isfinite(rmse) AND mape < 1)
SELECT run_id,
    CASE WHEN mape IS NOT NULL THEN 'saved' WHEN run_id IN (SELECT run_id FROM run_metrics) THEN 'failed'
        ELSE 'no_data' END AS status,
    rmse, mape, coverage
FROM (SELECT DISTINCT run_id FROM forecast_log) LEFT JOIN saved USING (run_id)"""


def actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the evaluation chart data: actuals, predictions, prediction intervals and per-run error metrics."""
    chart_df = metrics.actual_vs_predicted(
        read_table(spark, data_dir, "forecast_log"), ["run_id"]
    )
    bound_exprs = ("yhat_lower AS lower_bound", "yhat_upper AS upper_bound")
    return chart_df.selectExpr(
        "run_id",
        "ds",
        "y",
        "yhat",
        *bound_exprs,
        "is_fallback",
        "covered",
        "rmse",
        "mape",
    )


ACTUAL_VS_PREDICTED_SQL = f"""
WITH {FORECAST_EVALUATION_CTE}
SELECT run_id, ds, y, yhat, lower_bound, upper_bound, is_fallback, covered, rmse, mape
FROM judged JOIN run_metrics USING (run_id)"""
