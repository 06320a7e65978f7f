"""Compare forecast methods on the same backtest folds."""

from __future__ import annotations

from pyspark.sql import DataFrame

from civicspark.forecast import additive
from civicspark.forecast.baselines import backtest_baselines
from civicspark.forecast.histories import filter_trainable
from civicspark.forecast.trends import backtest_linear_trends
from civicspark.functions.windows import over
from civicspark.operators.hierarchy import MIN_WEEKS, NODE_KEYS
from civicspark.operators.metrics import compute_backtest_scores


def compute_forecast_skill(
    series_df: DataFrame, min_weeks: int = MIN_WEEKS
) -> DataFrame:
    """Return the backtest errors, rank and ``skill`` score for each node and method.

    Skill is the relative reduction in RMSE over the naive forecast; a negative value is worse than naive. Boosted
    trees are excluded because they use the actuals preceding each test week, while these methods use only training
    weeks. ``series_df`` is read several times and should be materialized.
    """
    additive_predictions_df = additive.backtest(
        filter_trainable(additive.histories(series_df), min_weeks)
    )
    scores_df = backtest_baselines(series_df, min_weeks)
    for method, method_scores_df in (
        ("linear", backtest_linear_trends(series_df, min_weeks)),
        ("additive", compute_backtest_scores(additive_predictions_df, NODE_KEYS)),
    ):
        scores_df = scores_df.unionByName(
            method_scores_df.selectExpr(
                *NODE_KEYS, f"'{method}' AS method", "rmse", "mape"
            )
        )
    return scores_df.selectExpr(
        "*",
        f"1 - try_divide(rmse, max(IF(method = 'naive', rmse, NULL)) {over(NODE_KEYS)}) AS skill",
        f"row_number() {over(NODE_KEYS, 'rmse NULLS LAST, method')} AS method_rank",
    )
