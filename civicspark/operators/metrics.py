"""Forecast evaluation metrics for any DataFrame with ``y``, ``yhat``, ``yhat_lower`` and ``yhat_upper``."""

from __future__ import annotations

import sys
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg

from civicspark.functions.numbers import finite
from civicspark.functions.windows import over
from civicspark.operators.joins import join_null_safe
from civicspark.session import materialize

# Z-scores for an 80% prediction interval. The first scales the standard deviation of a model's errors; the
# fallback scales the standard deviation of its predictions when the model provides no interval.
INTERVAL_Z_SCORE = 1.2816
FALLBACK_Z_SCORE = 1.28

# Metrics are only published when MAPE is below this threshold.
MAX_MAPE = 1.0

SQUARED_ERROR = "pow(y - yhat, 2)"
IS_WITHIN_INTERVAL = "(y >= yhat_lower AND y <= yhat_upper)"
HAS_BOUNDS = f"({finite('yhat_lower')} AND {finite('yhat_upper')})"


def relative_error_sql(y: str = "y", yhat: str = "yhat") -> str:
    return f"abs({y} - {yhat}) / greatest(abs({y}), {sys.float_info.epsilon}D)"


def error_metrics_sql(window: str = "", weight: str | None = None) -> Mapping[str, str]:
    """Return SQL for RMSE, MAPE (as a fraction) and interval coverage, as aggregates or over a ``window``."""

    def mean_sql(expr: str) -> str:
        return (
            f"sum({weight} * {expr}) {window} / sum({weight}) {window}"
            if weight
            else f"avg({expr}) {window}"
        )

    return {
        "rmse": f"sqrt({mean_sql(SQUARED_ERROR)})",
        "mape": mean_sql(relative_error_sql()),
        "coverage": mean_sql(f"double({IS_WITHIN_INTERVAL})"),
    }


def error_metric_columns(*metric_names: str, weight: str | None = None) -> list[Column]:
    """Return the requested error metrics as aggregate columns, defaulting to all three."""
    metric_exprs = error_metrics_sql(weight=weight)
    return [
        F.expr(f"{metric_exprs[name]} AS {name}")
        for name in metric_names or metric_exprs
    ]


def passes_quality_gate(max_mape: float = MAX_MAPE) -> Column:
    """Return the predicate for publishing metrics: all are finite and MAPE is strictly below ``max_mape``."""
    return F.expr(
        " AND ".join([*map(finite, error_metrics_sql()), f"mape < {max_mape}D"])
    )


def filter_scorable(predictions: DataFrame) -> DataFrame:
    """Return the rows where both the actual and the predicted value are finite."""
    return predictions.filter(f"{finite('y')} AND {finite('yhat')}")


def with_model_interval(predictions: DataFrame, sigma: str = "sigma") -> DataFrame:
    """Add an 80% prediction interval around ``yhat`` from the error standard deviation ``sigma``.

    The bounds are null if ``sigma`` is null, non-finite or negative.
    """
    half_width = (
        f"IF({finite(sigma)} AND {sigma} >= 0, {INTERVAL_Z_SCORE}D * {sigma}, NULL)"
    )
    return predictions.selectExpr(
        "*", f"yhat - {half_width} AS yhat_lower", f"yhat + {half_width} AS yhat_upper"
    )


def prediction_stddev() -> Column:
    """Return the population standard deviation of ``yhat`` as ``spread``, exactly 0 for constant predictions."""
    return F.expr("IF(min(yhat) = max(yhat), 0D, stddev_pop(yhat)) AS spread")


def with_fallback_interval(predictions: DataFrame) -> DataFrame:
    """Derive an interval from ``spread`` for rows without two finite bounds, and flag them with ``is_fallback``."""
    half_width = f"{FALLBACK_Z_SCORE}D * spread"
    return predictions.withColumns(
        {
            "yhat_lower": F.expr(f"IF({HAS_BOUNDS}, yhat_lower, yhat - {half_width})"),
            "yhat_upper": F.expr(f"IF({HAS_BOUNDS}, yhat_upper, yhat + {half_width})"),
            "is_fallback": F.expr(f"NOT {HAS_BOUNDS}"),
        }
    ).drop("spread")


def actual_vs_predicted(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return evaluation chart data: each scorable row with its interval and its group's RMSE and MAPE.

    Groups can be heavily skewed, so the metrics are aggregated and joined back. A window function would
    process an entire group in a single task.
    """
    scorable_df = filter_scorable(predictions)
    group_metrics = scorable_df.groupBy(*keys).agg(
        prediction_stddev(), *error_metric_columns("rmse", "mape")
    )
    return with_fallback_interval(
        join_null_safe(scorable_df, group_metrics, keys)
    ).withColumn("covered", F.expr(IS_WITHIN_INTERVAL))


def forecast_metrics(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute RMSE, MAPE and coverage over each group's scorable rows.

    Only rows without bounds are joined to their group's ``spread``. All others are aggregated before any shuffle.
    """
    scorable_df = filter_scorable(predictions)
    aggregates = (
        F.expr("count(*) AS n_scored"),
        F.expr(f"count_if(NOT {HAS_BOUNDS}) AS n_fallback"),
        *error_metric_columns("rmse", "mape"),
        F.expr(f"count_if({HAS_BOUNDS} AND {IS_WITHIN_INTERVAL}) AS in_own"),
        prediction_stddev(),
    )
    group_metrics = materialize(scorable_df.groupBy(*keys).agg(*aggregates))
    no_bounds_df = join_null_safe(
        scorable_df.filter(f"NOT {HAS_BOUNDS}"),
        group_metrics.select(*keys, "spread"),
        keys,
    )
    fallback_counts = (
        with_fallback_interval(no_bounds_df)
        .groupBy(*keys)
        .agg(F.expr(f"count_if({IS_WITHIN_INTERVAL}) AS in_fallback"))
    )
    return join_null_safe(group_metrics, fallback_counts, keys, "left").selectExpr(
        *keys,
        "n_scored",
        "n_fallback",
        "rmse",
        "mape",
        "(in_own + nvl(in_fallback, 0)) / n_scored AS coverage",
    )


def compute_backtest_scores(
    backtest: DataFrame, keys: Sequence[str], *metric_names: str
) -> DataFrame:
    """Compute error metrics per fold, then take their unweighted mean across each group's folds.

    Within a fold, weeks are weighted by ``n_cells`` if that column is present.
    """
    weight = "n_cells" if "n_cells" in backtest.columns else None
    fold_metrics = backtest.groupBy(*keys, "fold").agg(
        *error_metric_columns(*metric_names, weight=weight)
    )
    return fold_metrics.groupBy(*keys).agg(
        *(avg(name).alias(name) for name in metric_names or error_metrics_sql())
    )


def with_backtest_scores(backtest: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add each series' backtest scores to all of its test rows.

    A series' folds have equal length, so the mean over its rows equals the unweighted mean over its folds.
    """
    fold_metric_exprs = error_metrics_sql(over(["fold", *keys]))
    return backtest.withColumns(
        {name: F.expr(expr) for name, expr in fold_metric_exprs.items()}
    ).withColumns(
        {name: F.expr(f"avg({name}) {over(keys)}") for name in fold_metric_exprs}
    )
