"""A single boosted-tree model pooled across all leaf series, including those too short for their own model.

MLlib trains it on all rows, with one distributed pass per tree and level. The result is exported as one row in the
``stored_trees`` format, so that it is stored and evaluated like any other model table.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import groupby

import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import array, arrow_udf, col, expr, lit, struct

from civicspark.forecast.boosted import MAX_DEPTH, FEATURES, LEARNING_RATE, N_TREES
from civicspark.forecast.histories import (
    LAGGED_WEEKS_SQL,
    build_node_histories,
    to_input_arrays,
)
from civicspark.forecast.stored_trees import MODEL_COLUMNS, Ensemble
from civicspark.functions.reuse import compute_once
from civicspark.operators.splits import training_size_sql
from civicspark.session import create_scratch_dir

MODEL_FAMILY = "pooled"
SEED = 42
# Number of quantile bins per feature for split finding, regardless of the number of features.
BINS_PER_FEATURE = 1024

_MODEL_SCHEMA = """
    model_id bigint, family string, features array<string>, base_score double, learning_rate double,
    trees array<array<struct<feature: int, threshold: double, left_child: int, right_child: int, value: double>>>"""


def temporal_train_test_split(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into a training set (the earliest 80 percent of distinct weeks) and a test set (the rest)."""
    weeks = df.selectExpr("sort_array(collect_set(ds)) AS weeks")
    first_test_week = weeks.selectExpr(
        f"get(weeks, {training_size_sql('size(weeks)')})"
    ).first()[0]
    is_training = col("ds") < lit(first_test_week)
    return df.filter(is_training), df.filter(~is_training)


def fit(
    train_df: DataFrame,
    features: Sequence[str] = FEATURES,
    learning_rate: float = LEARNING_RATE,
    n_trees: int = N_TREES,
) -> DataFrame:
    """Fit a model of ``y`` and return it as one row. ``trees`` is null if the training set is empty."""
    spark, trees = train_df.sparkSession, None
    # This also sets up the shared directory in which MLlib checkpoints its residuals.
    scratch_dir = create_scratch_dir(spark, MODEL_FAMILY)
    if not train_df.isEmpty():
        regressor = GBTRegressor(
            maxIter=n_trees,
            maxDepth=MAX_DEPTH,
            stepSize=learning_rate,
            maxBins=BINS_PER_FEATURE,
            seed=SEED,
            labelCol="y",
        )
        model = regressor.fit(
            train_df.select(array_to_vector(array(*features)).alias("features"), "y")
        )
        trees = _export_trees(spark, model, f"{scratch_dir}/model")
    return spark.createDataFrame(
        [(0, MODEL_FAMILY, list(features), 0.0, 1.0, trees)], _MODEL_SCHEMA
    ).coalesce(1)


def predict(model: DataFrame, df: DataFrame) -> DataFrame:
    """Add ``yhat``. The model is copied to every task, as its size is bounded by its depth and number of trees."""
    if (ensemble := _load_ensemble(model)) is None:
        return df.withColumn("yhat", expr("double(NULL)"))

    def predict_batch(*inputs: pa.Array) -> pa.Array:
        named_inputs = zip(ensemble.features, inputs, strict=True)
        return pa.array(
            ensemble.predict(
                {
                    name: values.to_numpy(zero_copy_only=False)
                    for name, values in named_inputs
                }
            )
        )

    return df.withColumn("yhat", arrow_udf(predict_batch, "double")(*ensemble.features))


def histories(series: DataFrame) -> DataFrame:
    """Build the input histories for this model family: leaf nodes only, with lagged means."""
    return build_node_histories(series.filter("level = 'leaf'"), lagged=True)


def get_input_columns(model: DataFrame) -> list[str]:
    return model.select("features").first()[0]


def score(model: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add ``all_yhat``, the predictions for every week but the first, or a ``skip_reason`` to each leaf's history."""
    df = nodes.withColumn("model_id", lit(0).cast("bigint"))
    ensemble = _load_ensemble(model)
    if ensemble is None:
        return df.selectExpr(
            "*", "'no fit' AS skip_reason", "CAST(NULL AS array<double>) AS all_yhat"
        )

    def predict_batch(weeks: pa.Array) -> pa.Array:
        return pa.array(
            [ensemble.predict(inputs) for inputs in to_input_arrays(weeks)],
            pa.list_(pa.float64()),
        )

    predictions = compute_once(
        arrow_udf(predict_batch, "array<double>")(expr(LAGGED_WEEKS_SQL))
    )
    return df.selectExpr("*", "string(NULL) AS skip_reason").withColumn(
        "all_yhat", predictions
    )


def _load_ensemble(model: DataFrame) -> Ensemble | None:
    record = model.select(struct(*MODEL_COLUMNS)).toArrow()[0][0]
    return Ensemble.of(record) if record["trees"].is_valid else None


def _export_trees(
    spark: SparkSession, model: GBTRegressionModel, path: str
) -> list[list[tuple]]:
    """Export each tree root first, with leaves scaled by the tree weight. MLlib only exposes nodes in a saved model."""
    model.save(path)
    nodes = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*").collect()
    weights = model.treeWeights

    def convert_node(node: Row) -> tuple:
        if node.leftChild < 0:
            return None, None, None, None, weights[node.treeID] * node.prediction
        # MLlib branches left on value <= threshold, whereas the stored format uses value < threshold.
        threshold = math.nextafter(node.split.leftCategoriesOrThreshold[0], math.inf)
        return node.split.featureIndex, threshold, node.leftChild, node.rightChild, None

    sorted_nodes = sorted(nodes, key=lambda node: (node.treeID, node.id))
    return [
        [*map(convert_node, tree)]
        for _, tree in groupby(sorted_nodes, lambda node: node.treeID)
    ]
