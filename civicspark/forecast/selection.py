"""Model selection among each node's stored models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from civicspark.forecast.additive import (
    MODEL_COLUMNS,
    filter_valid_models,
    with_holdout_error,
)
from civicspark.forecast.baselines import with_naive_holdout_error
from civicspark.forecast.histories import join_sharded_histories, with_holdout_split
from civicspark.operators.hierarchy import LEAF_KEYS, NODE_KEYS
from civicspark.operators.ordering import select_best_candidate

# Errors that are equal when rounded to this many decimals count as a tie.
COMPARISON_DECIMALS = 6


def select_best_models(models: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return each node's additive model with the lowest validation RMSE, including its coefficients as stored.

    Ties are broken by the lowest ``model_id``, and failed fits are excluded. ``naive_rmse`` is the error of
    a baseline that carries the last training weeks forward.
    """
    valid_models = filter_valid_models(
        models.select(
            "model_id",
            *LEAF_KEYS,
            *MODEL_COLUMNS,
            struct(*MODEL_COLUMNS).alias("stored"),
        )
    )
    candidates = (
        join_sharded_histories(
            valid_models, with_naive_holdout_error(with_holdout_split(nodes))
        )
        .transform(with_holdout_error)
        .selectExpr(
            *NODE_KEYS, "model_id", "holdout_rmse AS rmse", "naive_rmse", "stored"
        )
    )
    return select_best_candidate(
        candidates, NODE_KEYS, f"round(rmse, {COMPARISON_DECIMALS})", "model_id"
    ).selectExpr(
        *NODE_KEYS,
        "model_id",
        "n_candidates",
        "rmse",
        "naive_rmse",
        "rmse < naive_rmse AS beats_naive",
        "stored.*",
    )
