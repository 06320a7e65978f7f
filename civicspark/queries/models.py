"""Queries that fit, tune, backtest and forecast with the additive and boosted models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civicspark.forecast import additive, boosted, comparison
from civicspark.forecast.histories import filter_trainable
from civicspark.operators.hierarchy import LEAF_KEYS, NODE_KEYS, Rollup
from civicspark.operators.metrics import with_backtest_scores
from civicspark.plans.evaluation import validate_models
from civicspark.plans.features import build_features
from civicspark.plans.training import (
    TrainingResult,
    train_models,
    train_on_feature_lists,
    train_pooled_model,
    write_forecasts,
)
from civicspark.queries import inputs
from civicspark.session import materialize, create_scratch_dir
from civicspark.sources.tables import table_path

FEATURES_WITHOUT_WEATHER = ("lag_mean",)
FEATURES_WITH_WEATHER = ("lag_mean", "rain_mm", "temp_c")

_PREDICTION_COLUMNS = ("yhat", "yhat_lower", "yhat_upper")


def fit_additive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an untuned additive model per trainable series; return trend, seasonality, rain effect and 80% intervals."""
    fitted_df = additive.fit(
        filter_trainable(additive.histories(inputs.load_node_series(spark, data_dir)))
    )
    return additive.predict_weeks(fitted_df, NODE_KEYS).select(
        *NODE_KEYS, "ds", "y", "trend", "season", "rain_effect", *_PREDICTION_COLUMNS
    )


def backtest_additive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the untuned additive model's predictions and errors on four expanding folds per trainable series."""
    backtest_df = additive.backtest(
        filter_trainable(additive.histories(inputs.load_node_series(spark, data_dir)))
    )
    return with_backtest_scores(
        backtest_df.select(*NODE_KEYS, "ds", "fold", "y", *_PREDICTION_COLUMNS),
        NODE_KEYS,
    )


def backtest_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the untuned boosted model's one-week-ahead predictions and errors on four folds per trainable series."""
    backtest_df = boosted.backtest(
        filter_trainable(boosted.histories(inputs.load_node_series(spark, data_dir)))
    )
    scored_df = with_backtest_scores(
        backtest_df.select(
            *NODE_KEYS, "ds", "fold", "y", "lag_mean", *_PREDICTION_COLUMNS
        ),
        NODE_KEYS,
    )
    return scored_df.drop("yhat_lower", "yhat_upper")


def forecast_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the baselines, a linear trend and the additive model on the same folds for each trainable series."""
    return comparison.compute_forecast_skill(
        materialize(inputs.load_node_series(spark, data_dir))
    )


def train_additive_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune and save an additive model per node; return holdout predictions and the reloaded models' predictions."""
    return _score_stored_additive_models(_train(spark, data_dir, "additive"), "y")


def train_typical_leaf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune and save additive models of the mean leaf volume for the city, each neighbourhood and each category."""
    training_result = _train(spark, data_dir, "additive", "mean")
    return _score_stored_additive_models(
        training_result, "y AS y_mean", "n_cells"
    ).filter("level != 'leaf'")


def train_chosen_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features, train and save tree models with and without weather, and validate each on its feature list."""
    scratch_dir = create_scratch_dir(spark, "chosen")
    features_path = f"{scratch_dir}/features"
    models_path = f"{scratch_dir}/models"
    build_features(
        spark,
        table_path(data_dir, "request_log"),
        features_path,
        table_path(data_dir, "weather_responses"),
    )
    train_on_feature_lists(
        spark,
        features_path,
        models_path,
        [FEATURES_WITHOUT_WEATHER, FEATURES_WITH_WEATHER],
    )
    return validate_models(
        spark, models_path, features_path, f"{scratch_dir}/validation"
    ).selectExpr(
        *NODE_KEYS,
        "array_join(features, ',') AS features",
        "ds",
        "split",
        "y",
        *FEATURES_WITH_WEATHER,
        "yhat",
        "rmse",
    )


def train_boosted_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune and save boosted trees per node; return out-of-fold predictions and the reloaded models' predictions."""
    training_result = _train(spark, data_dir, "boosted")
    scored_df = boosted.predict(
        training_result.models,
        training_result.histories,
        ["learning_rate", "n_trees", "cv_yhat"],
    )
    cv_yhat_expr = "try_element_at(cv_yhat, -weeks_left) AS cv_yhat"
    return scored_df.selectExpr(
        *NODE_KEYS, "ds", "y", "learning_rate", "n_trees", cv_yhat_expr, "yhat"
    )


def fit_boosted_pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save one pooled tree model across all leaf series, and score the most recent 20% of weeks."""
    output_path = f"{create_scratch_dir(spark, 'pooled')}/model"
    scored_df = train_pooled_model(
        spark, table_path(data_dir, "weekly_counts"), output_path
    )
    return scored_df.select(*LEAF_KEYS, "ds", "y", "lag_mean", "rain_mm", "yhat")


def forecast_next_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a twelve-week demand forecast for each trainable series."""
    output_path = f"{create_scratch_dir(spark, 'outlook')}/forecasts"
    return write_forecasts(spark, table_path(data_dir, "weekly_counts"), output_path)


def forecast_trend_uncertainty(
    spark: SparkSession, data_dir: str, *, horizon: int = 52
) -> DataFrame:
    """Forecast ``horizon`` weeks with 80% intervals that widen over time to allow for future trend changes."""
    output_path = f"{create_scratch_dir(spark, 'outlook')}/forecasts"
    return write_forecasts(
        spark,
        table_path(data_dir, "weekly_counts"),
        output_path,
        horizon,
        widening=True,
    )


def _train(
    spark: SparkSession, data_dir: str, family: str, rollup: Rollup = "sum"
) -> TrainingResult:
    output_path = f"{create_scratch_dir(spark, family)}/models"
    return train_models(
        spark, table_path(data_dir, "weekly_counts"), output_path, family, rollup=rollup
    )


def _score_stored_additive_models(
    training_result: TrainingResult, *target_exprs: str
) -> DataFrame:
    scored_df = additive.predict(
        training_result.models,
        training_result.histories,
        ["flexibility", "holdout_yhat"],
    )
    holdout_yhat_expr = "try_element_at(holdout_yhat, -weeks_left) AS holdout_yhat"
    return scored_df.selectExpr(
        *NODE_KEYS, "ds", *target_exprs, "flexibility", holdout_yhat_expr, "yhat"
    )
