"""Training stage and related jobs that persist models and weekly forecasts."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import explode, expr, lit

from civicspark.forecast import additive, boosted, pooled
from civicspark.forecast.families import (
    FIT_FAILED,
    family_named,
    fit_hierarchy,
    model_table,
)
from civicspark.forecast.histories import has_enough_history, filter_trainable
from civicspark.forecast.outlook import (
    HORIZON,
    forecast_ahead,
    forecast_with_trend_uncertainty,
)
from civicspark.forecast.selection import select_best_models
from civicspark.operators.hierarchy import (
    LEAF_KEYS,
    MIN_WEEKS,
    NODE_KEYS,
    Rollup,
    build_leaf_series,
    build_node_series,
    build_weekly_panel,
)
from civicspark.operators.metrics import compute_backtest_scores
from civicspark.operators.series import latest_week, build_regression_frame
from civicspark.session import materialize, run_concurrently
from civicspark.sources.tables import METRIC_COLUMNS, overwrite_table

log = logging.getLogger(__name__)

# Parquet readers decode thousands of rows per batch. Small row groups keep a batch of large tree ensembles in memory.
_MODEL_TABLE_OPTIONS = {"parquet.block.size": str(16 * 2**20)}


@dataclass(frozen=True)
class TrainingResult:
    """The persisted models, their training histories, and the global node's backtest metrics if it was trainable."""

    models: DataFrame
    histories: DataFrame
    global_backtest: dict[str, float | None] | None


def train_models(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    family: str = "additive",
    *,
    rollup: Rollup = "sum",
    min_weeks: int = MIN_WEEKS,
    features: Sequence[str] | None = None,
) -> TrainingResult:
    """Tune and persist one model per hierarchy node, from weekly counts or the feature table.

    With the ``mean`` rollup, a node is trained on the mean of its leaves and each week counts once per leaf. Boosted
    models accept custom ``features``: ``lag_mean``, ``rain_mm`` and any numeric column of the input.
    """
    model_family = family_named(family)
    if features and model_family is not boosted:
        raise ValueError("only the boosted family takes a list of features")
    fit_kwargs = {"features": features} if features else {}
    histories = model_family.histories(
        build_node_series(
            build_weekly_panel(spark.read.parquet(input_path)), rollup, features or ()
        )
    )
    observation = Observation()

    def fit_and_write_models() -> DataFrame:
        models = fit_hierarchy(histories, family, min_weeks, **fit_kwargs).withColumn(
            "rollup", lit(rollup)
        )
        observed = models.observe(
            observation, expr(f"count_if(status = '{FIT_FAILED}') AS n_failed")
        )
        return overwrite_table(observed, output_path, **_MODEL_TABLE_OPTIONS)

    def backtest_global_node() -> dict[str, float | None] | None:
        backtest_results = model_family.backtest(
            filter_trainable(histories, min_weeks).filter("level = 'global'"),
            **fit_kwargs,
        )
        scores = (
            compute_backtest_scores(backtest_results, NODE_KEYS)
            .select(*METRIC_COLUMNS)
            .collect()
        )
        return scores[0].asDict() if scores else None

    models, scores = run_concurrently(spark, fit_and_write_models, backtest_global_node)
    log.info(
        "Stored %s models in %s; backtest of the global node: %s",
        family,
        output_path,
        scores,
    )
    if n_failed := observation.get["n_failed"]:
        log.warning(
            "%d nodes have no model; their fit_error in %s says why",
            n_failed,
            output_path,
        )
    return TrainingResult(models, histories, scores)


def train_on_feature_lists(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    feature_lists: Sequence[Sequence[str]],
    *,
    min_weeks: int = MIN_WEEKS,
) -> DataFrame:
    """Train and persist an untuned tree model per node and feature list, holding out each node's last 20% of weeks.

    Nothing is trained if a listed feature is missing. Use ``validate_models`` afterwards to compare the feature lists.
    """
    unique_feature_lists = [
        list(names) for names in dict.fromkeys(map(tuple, feature_lists))
    ]
    if not unique_feature_lists or not all(unique_feature_lists):
        raise ValueError("every model needs at least one feature")
    panel = build_weekly_panel(spark.read.parquet(input_path))
    histories = boosted.histories(
        build_node_series(
            panel, inputs=[name for names in unique_feature_lists for name in names]
        )
    )
    is_trainable = has_enough_history(
        histories, max(min_weeks, boosted.MIN_REQUIRED_WEEKS - 1)
    )
    fitted = reduce(
        DataFrame.union,
        (
            boosted.fit_on_train_split(histories.filter(is_trainable), names)
            for names in unique_feature_lists
        ),
    )
    skipped_nodes = histories.filter(~is_trainable).select(
        *NODE_KEYS, "n_weeks", explode(lit(unique_feature_lists)).alias("features")
    )
    return overwrite_table(
        model_table(fitted, skipped_nodes, "boosted"),
        output_path,
        **_MODEL_TABLE_OPTIONS,
    )


def train_pooled_model(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Train and persist a single tree model for all leaf series, using the first 80% of weeks.

    Returns the persisted model's predictions for the held-out weeks.
    """
    series = build_leaf_series(build_weekly_panel(spark.read.parquet(input_path)))
    train_df, test_df = pooled.temporal_train_test_split(
        materialize(build_regression_frame(series, LEAF_KEYS))
    )
    return pooled.predict(overwrite_table(pooled.fit(train_df), output_path), test_df)


def select_models(
    spark: SparkSession, model_path: str, features_path: str, output_path: str
) -> DataFrame:
    """Select each node's best stored additive model by holdout error, and write the results to a separate table."""
    histories = additive.histories(
        build_node_series(build_weekly_panel(spark.read.parquet(features_path)))
    )
    return overwrite_table(
        select_best_models(spark.read.parquet(model_path), histories), output_path
    )


def write_forecasts(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    horizon: int = HORIZON,
    *,
    widening: bool = False,
) -> DataFrame:
    """Write forecasts for the ``horizon`` weeks after the input's latest week, for every node with enough history.

    With ``widening``, the prediction intervals also account for uncertainty from future trend changes.
    """
    panel = build_weekly_panel(spark.read.parquet(input_path))
    fitted = additive.fit(
        filter_trainable(additive.histories(build_node_series(panel)))
    )
    forecast_fn = forecast_with_trend_uncertainty if widening else forecast_ahead
    return overwrite_table(
        forecast_fn(fitted, latest_week(panel), horizon), output_path
    )
