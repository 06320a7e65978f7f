"""Incremental retraining: update stored additive models only for the series that changed."""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from civicspark.forecast import additive
from civicspark.forecast.families import fit_nodes
from civicspark.operators.hierarchy import MIN_WEEKS, NODE_KEYS, aggregate_levels
from civicspark.operators.joins import join_null_safe
from civicspark.operators.series import to_series_frame
from civicspark.operators.weather import weekly_weather, with_week_weather
from civicspark.plans.incremental import get_weekly_feature_table
from civicspark.session import materialize
from civicspark.sources import files
from civicspark.sources.merge_table import MergeTable, upsert_by_key

log = logging.getLogger(__name__)

_TRAINING_STATE_SCHEMA = "level string, category string, neighbourhood string, history_hash bigint, bucket int"


def load_node_histories(
    spark: SparkSession, features_path: str, weather_path: str | None = None
) -> DataFrame:
    """Load each node's history from the feature table maintained by ``merge_requests``, joined with weekly rainfall."""
    files.require_paths(spark, features_path)
    volumes = aggregate_levels(
        to_series_frame(get_weekly_feature_table(spark, features_path).read()),
        ["ds"],
        "sum(y) AS y",
    )
    weather = weekly_weather(spark.read.parquet(weather_path)) if weather_path else None
    return additive.histories(with_week_weather(volumes, weather, "rain_mm"))


def retrain_models(
    spark: SparkSession,
    features_path: str,
    model_path: str,
    weather_path: str | None = None,
    *,
    min_weeks: int = MIN_WEEKS,
) -> DataFrame:
    """Tune and fit nodes that are new or whose volumes or rainfall changed, and upsert them into the model table.

    Each model stores a hash of its training history, so the job detects changes without a list of loaded data, is
    idempotent, and always produces the same result as a full retrain. Returns the updated model table.
    """
    table = MergeTable(spark, model_path, _TRAINING_STATE_SCHEMA, "bucket")
    histories = load_node_histories(spark, features_path, weather_path).withColumn(
        "history_hash", xxhash64("weeks")
    )
    changed_histories = materialize(
        join_null_safe(
            histories, table.read(), [*NODE_KEYS, "history_hash"], "left_anti"
        )
    )

    training_metadata = changed_histories.selectExpr(
        *NODE_KEYS,
        "history_hash",
        "aggregate(weeks.y, 0L, (sum, y) -> sum + y) AS volume",
    )
    models = join_null_safe(
        fit_nodes(changed_histories.drop("history_hash"), "additive", min_weeks),
        training_metadata,
        NODE_KEYS,
    )
    models = models.withColumn(
        "bucket", table.hash_bucket(["neighbourhood"], changed_histories)
    )
    table = replace(table, schema=models.schema)
    updated_buckets = table.upsert(models, upsert_by_key(["model_id"]))
    log.info("Updated the models in %d buckets of %s", len(updated_buckets), model_path)
    return table.read()
