"""Gradient-boosted tree model with one ensemble per node, predicting weekly volume from a list of features.

The default features are the lagged mean and rainfall. The lagged mean depends on the preceding weeks, so the model
forecasts one week ahead. Each model is stored with its feature list and provides no prediction interval.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr, get, lit, posexplode
from pyspark.sql.pandas.types import from_arrow_type

from civicspark.forecast.histories import (
    LAGGED_WEEKS_SQL,
    NODE_KEY_SQL,
    TEST_WEEKS_SQL,
    TRAINING_WEEKS_SQL,
    array_rmse_sql,
    join_sharded_histories,
    explode_weeks,
    estimate_fit_tasks,
    build_node_histories,
    to_input_arrays,
    to_matrices,
    week_weight_sql,
    explode_folds,
    join_copartitioned_histories,
    with_holdout_split,
)
from civicspark.forecast.trees import Forest, grow_forests
from civicspark.functions.reuse import compute_once
from civicspark.operators.hierarchy import LEAF_KEYS, NODE_KEYS
from civicspark.operators.ordering import select_best_candidate
from civicspark.operators.splits import N_FOLDS

FEATURES = ("lag_mean", "rain_mm")

# Default hyperparameters and the tuning grid.
MAX_DEPTH = 6
LEARNING_RATE = 0.3
N_TREES = 100
LEARNING_RATE_GRID = (0.01, 0.1)
N_TREES_GRID = (50, 100)

MIN_REQUIRED_WEEKS = N_FOLDS + 2
FITS_PER_TASK = 1000

FOREST_TYPE = pa.struct(
    {
        "base": pa.float64(),
        "n_trees": pa.int32(),
        "feature": pa.list_(pa.int8()),
        "value": pa.list_(pa.float32()),
    }
)

_FIT_COLUMNS = (
    *NODE_KEYS,
    "n_weeks",
    "fitted",
    "features",
    "learning_rate",
    "n_trees",
    "forest",
)
_PREDICTIONS_TYPE = pa.list_(pa.float64())
_NULL_INTERVAL_EXPRS = ("double(NULL) AS yhat_lower", "double(NULL) AS yhat_upper")
# Large enough to amortize NumPy call overhead, small enough to fit in the CPU cache.
_SERIES_PER_CHUNK = 128


def histories(series_df: DataFrame) -> DataFrame:
    """Build the node histories for this model family, including lag features."""
    return build_node_histories(series_df, lagged=True)


def get_input_columns(models: DataFrame) -> list[str]:
    """Return the distinct feature names used by the models. Each is a column of the training input."""
    return sorted(
        name for (name,) in models.selectExpr("explode(features)").distinct().collect()
    )


def tune(
    histories_df: DataFrame,
    learning_rates: Sequence[float] = LEARNING_RATE_GRID,
    tree_counts: Sequence[int] = N_TREES_GRID,
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Select each node's hyperparameters by mean time series cross-validation RMSE, then refit on all weeks.

    ``cv_yhat`` contains the best candidate's out-of-fold predictions. Folds are created and scored in the same
    partition as their history. Histories are dropped before the scores are shuffled and joined back for the refit.
    """
    num_partitions = estimate_fit_tasks(
        histories_df, N_FOLDS * len(learning_rates), FITS_PER_TASK
    )
    rate_grid = posexplode(lit([float(rate) for rate in learning_rates])).alias(
        "rate_no", "learning_rate"
    )
    folds_df = explode_folds(
        _with_lagged_weeks(histories_df).repartition(num_partitions)
    ).select("*", rate_grid)
    rmse_sql = f"{array_rmse_sql(TEST_WEEKS_SQL, 'test_yhat', week_weight_sql(histories_df))} AS rmse"
    candidates_df = (
        _predict_test_folds(folds_df, tree_counts, features)
        .selectExpr(
            NODE_KEY_SQL,
            "learning_rate",
            "n_trees",
            "rate_no",
            "count_no",
            "fold",
            "test_yhat",
            rmse_sql,
        )
        .repartition(num_partitions, "node")
        .groupBy(
            "node",
            "learning_rate",
            "n_trees",
            expr("struct(rate_no, count_no) AS candidate"),
        )
        .agg(
            expr("avg(rmse) AS cv_rmse"),
            expr(
                "flatten(sort_array(collect_list(struct(fold, test_yhat))).test_yhat) AS cv_yhat"
            ),
        )
    )
    best_candidates_df = join_copartitioned_histories(
        select_best_candidate(candidates_df, ["node"], "cv_rmse", "candidate"),
        _with_lagged_weeks(histories_df),
        num_partitions,
    )
    return _with_fitted_forest(best_candidates_df, "weeks", features).select(
        *_FIT_COLUMNS, "cv_rmse", "cv_yhat"
    )


def fit_on_train_split(
    histories_df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Fit one model per node with default hyperparameters on the first 80% of its weeks, ending at ``train_end``."""
    split_df = with_holdout_split(
        _with_lagged_weeks(histories_df).repartition(
            estimate_fit_tasks(histories_df, 1, FITS_PER_TASK)
        )
    ).selectExpr(
        "*",
        f"{LEARNING_RATE}D AS learning_rate",
        f"{N_TREES} AS n_trees",
        "weeks[n_train - 1].ds AS train_end",
    )
    return _with_fitted_forest(split_df, TRAINING_WEEKS_SQL, features).select(
        *_FIT_COLUMNS, "train_end"
    )


def backtest(
    histories_df: DataFrame,
    learning_rate: float = LEARNING_RATE,
    n_trees: int = N_TREES,
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Fit a forest on each fold's training weeks and predict its test weeks."""
    num_partitions = estimate_fit_tasks(histories_df, N_FOLDS, FITS_PER_TASK)
    folds_df = explode_folds(
        _with_lagged_weeks(histories_df).repartition(num_partitions)
    ).withColumn("learning_rate", lit(float(learning_rate)))
    return (
        _predict_test_folds(folds_df, [n_trees], features)
        .selectExpr(
            *NODE_KEYS, "fold", f"arrays_zip({TEST_WEEKS_SQL}, test_yhat) AS tested"
        )
        .repartition(num_partitions, *NODE_KEYS)
        .selectExpr(*NODE_KEYS, "fold", "inline(tested) AS (week, yhat)")
        .selectExpr(*NODE_KEYS, "fold", "week.*", "yhat", *_NULL_INTERVAL_EXPRS)
    )


def score(
    models: DataFrame, histories_df: DataFrame, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Join each model to its node's history and add ``all_yhat`` predictions, or a ``skip_reason`` if unfitted.

    Predictions cover every week except the first. Each model uses the inputs listed in its ``features`` column.
    """

    def predict_batch(
        forests: pa.Array, features: pa.Array, weeks: pa.Array
    ) -> pa.Array:
        rows = zip(forests, features.to_pylist(), to_input_arrays(weeks), strict=True)
        return pa.array(
            [_predict_with_forest(*row) if row[0].is_valid else None for row in rows],
            _PREDICTIONS_TYPE,
        )

    predictions = arrow_udf(predict_batch, "array<double>")(
        "forest", "features", expr(LAGGED_WEEKS_SQL)
    )
    return (
        join_sharded_histories(
            models.select("model_id", *LEAF_KEYS, "forest", "features", *keep_cols),
            histories_df,
        )
        .withColumn("skip_reason", expr("IF(forest IS NULL, 'no fit', NULL)"))
        .withColumn("all_yhat", compute_once(predictions))
    )


def predict(
    models: DataFrame, histories_df: DataFrame, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Predict each node's weeks with its stored forests, passing through the model columns in ``keep_cols``."""
    weekly_df = explode_weeks(
        score(models, histories_df, keep_cols).where("skip_reason IS NULL"),
        LAGGED_WEEKS_SQL,
    )
    yhat_sql = "element_at(all_yhat, -weeks_left) AS yhat"
    return weekly_df.selectExpr(
        "model_id",
        *NODE_KEYS,
        "features",
        *keep_cols,
        "week.*",
        "weeks_left",
        yhat_sql,
        *_NULL_INTERVAL_EXPRS,
    )


def _predict_with_forest(
    forest_struct: pa.StructScalar, features: list[str], inputs: dict[str, np.ndarray]
) -> np.ndarray:
    arrays = (forest_struct[name].values.to_numpy() for name in ("feature", "value"))
    forest = Forest(
        forest_struct["base"].as_py(), forest_struct["n_trees"].as_py(), *arrays
    )
    return forest.predict(np.column_stack([inputs[name] for name in features]))[
        :, -1
    ].copy()


def _with_lagged_weeks(histories_df: DataFrame) -> DataFrame:
    return histories_df.withColumn("weeks", expr(LAGGED_WEEKS_SQL))


def _with_fitted_forest(
    histories_df: DataFrame, weeks: str, features: Sequence[str]
) -> DataFrame:
    """Add a ``forest`` column fitted on ``weeks`` using each row's ``learning_rate`` and ``n_trees``."""

    def fit_forests(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for series, learning_rates, tree_counts in _iter_chunks(batches):
            yield pa.array(
                _fit_by_tree_count(
                    series, features, learning_rates.to_numpy(), tree_counts.to_numpy()
                ),
                FOREST_TYPE,
            )

    forest = arrow_udf(fit_forests, from_arrow_type(FOREST_TYPE))(
        expr(weeks), "learning_rate", "n_trees"
    )
    return histories_df.withColumns(
        {"fitted": lit(True), "features": lit(list(features)), "forest": forest}
    )


def _predict_test_folds(
    folds_df: DataFrame, tree_counts: Sequence[int], features: Sequence[str]
) -> DataFrame:
    """Return one row per fold and ``n_trees`` value, with the test predictions in ``test_yhat``.

    A smaller ensemble is a prefix of a larger one, so staged predictions from a single fit cover all tree counts.
    """
    stage_indices = [count - 1 for count in tree_counts]

    def fit_and_predict(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for train_weeks, test_weeks, learning_rates in _iter_chunks(batches):
            forests = _fit_batch(
                train_weeks, features, learning_rates.to_numpy(), max(stage_indices) + 1
            )
            pairs = zip(forests, to_matrices(test_weeks, *features), strict=True)
            predictions = [
                list(forest.predict(test_matrix).T[stage_indices])
                for forest, test_matrix in pairs
            ]
            yield pa.array(predictions, pa.list_(_PREDICTIONS_TYPE))

    # Marked nondeterministic only to stop Spark from re-evaluating the UDF for each reference to its result.
    staged_predict_udf = arrow_udf(
        fit_and_predict, "array<array<double>>"
    ).asNondeterministic()
    return (
        folds_df.withColumn(
            "staged",
            staged_predict_udf(
                expr(TRAINING_WEEKS_SQL), expr(TEST_WEEKS_SQL), "learning_rate"
            ),
        )
        .selectExpr(*folds_df.columns, "posexplode(staged) AS (count_no, test_yhat)")
        .withColumn("n_trees", get(lit(list(tree_counts)), "count_no"))
    )


def _iter_chunks(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[list[pa.Array]]:
    for columns in batches:
        for start in range(0, len(columns[0]), _SERIES_PER_CHUNK):
            yield [column.slice(start, _SERIES_PER_CHUNK) for column in columns]


def _fit_batch(
    series: pa.ListArray,
    features: Sequence[str],
    learning_rates: np.ndarray,
    n_trees: int,
) -> list[Forest]:
    has_weights = "n_cells" in series.type.value_type.names
    weights = series.flatten().field("n_cells").to_numpy() if has_weights else None
    return grow_forests(
        to_matrices(series, *features, "y"), learning_rates, n_trees, MAX_DEPTH, weights
    )


def _fit_by_tree_count(
    series: pa.ListArray,
    features: Sequence[str],
    learning_rates: np.ndarray,
    tree_counts: np.ndarray,
) -> list[Forest]:
    """Fit one forest per series, batching series with the same tree count."""
    forests = {}
    for count in np.unique(tree_counts).tolist():
        indices = np.flatnonzero(tree_counts == count)
        forests.update(
            zip(
                indices,
                _fit_batch(
                    series.take(indices), features, learning_rates[indices], count
                ),
                strict=True,
            )
        )
    return [forests[index] for index in range(len(series))]
