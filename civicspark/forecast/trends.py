"""Trend-only models: linear, and piecewise linear with automatically selected changepoints."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.pandas.types import from_arrow_type

from civicspark.forecast.additive import (
    DAYS_PER_YEAR,
    TREND_FIELDS,
    WEEK_TIME_SQL,
    extract_trend_params,
    trend_sql,
)
from civicspark.forecast.hinges import HingeRegression
from civicspark.forecast.histories import explode_weeks, to_matrices
from civicspark.operators.hierarchy import MIN_WEEKS, NODE_KEYS
from civicspark.operators.metrics import compute_backtest_scores, with_model_interval
from civicspark.operators.splits import assign_folds, training_window_sql

CHANGEPOINT_PENALTY = 0.2

_WEEK_INDEX_SQL = "datediff(ds, date'2000-01-03') / 7 AS t"
_PIECEWISE_TREND_TYPE = pa.struct([*TREND_FIELDS, ("objective", pa.float64())])


def fit_linear_trends(series: DataFrame, min_weeks: int = MIN_WEEKS) -> DataFrame:
    """Fit a least-squares line per node and return its intercept at the first week, its weekly slope and its RMSE."""
    return (
        series.selectExpr("*", _WEEK_INDEX_SQL)
        .groupBy(*NODE_KEYS)
        .agg(
            expr("count(*) AS n_weeks"),
            expr("min(ds) AS first_ds"),
            expr("avg(y) - regr_slope(y, t) * (avg(t) - min(t)) AS intercept"),
            expr("regr_slope(y, t) AS slope"),
            expr(
                "sqrt(greatest(var_pop(y) - pow(regr_slope(y, t), 2) * var_pop(t), 0D)) AS rmse"
            ),
        )
        .where(f"n_weeks > {min_weeks}")
    )


def backtest_linear_trends(series: DataFrame, min_weeks: int = MIN_WEEKS) -> DataFrame:
    """Fit a line to each fold's training weeks and return each node's RMSE, MAPE and coverage on the test weeks."""
    moments = {
        "mean_t": "avg(t)",
        "mean_y": "avg(y)",
        "var_t": "var_pop(t)",
        "var_y": "var_pop(y)",
        "covariance": "covar_pop(y, t)",
    }
    predictions = (
        assign_folds(
            series.selectExpr(*NODE_KEYS, "ds", "y", _WEEK_INDEX_SQL),
            min_weeks=min_weeks,
        )
        .selectExpr(
            "*",
            *(
                f"{moment} {training_window_sql(NODE_KEYS)} AS {name}"
                for name, moment in moments.items()
            ),
        )
        .where("fold >= 0")
        .withColumn("slope", expr("nvl(try_divide(covariance, var_t), 0D)"))
        .selectExpr(
            "*",
            "mean_y + slope * (t - mean_t) AS yhat",
            "sqrt(greatest(var_y - slope * covariance, 0D)) AS sigma",
        )
    )
    return compute_backtest_scores(with_model_interval(predictions), NODE_KEYS)


def fit_piecewise_trends(
    nodes: DataFrame, penalty: float = CHANGEPOINT_PENALTY
) -> DataFrame:
    """Add a piecewise-linear trend with sparse changepoints to each history, solved to optimality.

    With time and volume both scaled to at most 1, the trend minimizes the ``objective``: half the squared
    error plus ``penalty`` times the L1 norm of the slope changes.
    """

    def fit_batch(weeks: pa.Array) -> pa.Array:
        trends = [
            _fit_piecewise_trend(*series.T, penalty)
            for series in to_matrices(weeks, "ds", "y")
        ]
        return pa.array(trends, _PIECEWISE_TREND_TYPE)

    fit_udf = arrow_udf(
        fit_batch, from_arrow_type(_PIECEWISE_TREND_TYPE)
    ).asNondeterministic()
    return nodes.withColumn("model", fit_udf("weeks")).select(*nodes.columns, "model.*")


def evaluate_weekly_trends(trends: DataFrame) -> DataFrame:
    """Evaluate each piecewise-linear trend at every week of its node's history."""
    return explode_weeks(trends).selectExpr(
        *NODE_KEYS,
        "week.ds",
        "week.y",
        f"{trend_sql(WEEK_TIME_SQL)} AS trend",
        "objective",
    )


def extract_changepoints(trends: DataFrame) -> DataFrame:
    """Return one row per changepoint of each piecewise-linear trend, with the annual slope before and after it."""
    slope_before_sql = "aggregate(slice(changepoints, 1, position), slope, (sum, earlier) -> sum + earlier.delta)"
    return (
        trends.selectExpr("*", "posexplode(changepoints) AS (position, change)")
        .withColumn("slope_before", expr(slope_before_sql))
        .selectExpr(
            *NODE_KEYS,
            f"date_add(origin, int(round(change.start_t * {DAYS_PER_YEAR}D))) AS ds",
            "slope_before",
            "slope_before + change.delta AS slope_after",
        )
    )


def _fit_piecewise_trend(days: np.ndarray, y: np.ndarray, penalty: float) -> dict:
    t = (days - days[0]) / (days[-1] - days[0])
    scale = np.abs(y).max() or 1.0
    regression = HingeRegression(np.column_stack([np.ones_like(t), t]), t, y / scale)
    regression.solve(penalty)
    objective = (
        np.sum(regression.residuals**2) / 2 + penalty * np.abs(regression.deltas).sum()
    )
    return extract_trend_params(regression, days, scale) | {"objective": objective}
