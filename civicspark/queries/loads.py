"""Queries that demonstrate incremental loads by replaying a table's history in two batches."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from civicspark.forecast import additive
from civicspark.forecast.families import TRAINED
from civicspark.operators.hierarchy import NODE_KEYS
from civicspark.operators.joins import broadcast_if_small
from civicspark.operators.metrics import error_metric_columns
from civicspark.operators.versions import diff_snapshots
from civicspark.plans import incremental, retraining
from civicspark.queries.shared_sql import (
    DEMAND_REQUESTS_CTE,
    IS_VALID_REQUEST,
    to_utc,
    is_outlier,
)
from civicspark.session import materialize, create_scratch_dir
from civicspark.sources.tables import read_table, table_path

REDELIVERY_TIME = datetime(2025, 1, 15, tzinfo=UTC)
SECOND_FEED_LOAD_TIME = datetime(2025, 6, 1, tzinfo=UTC)
LATE_LOAD_TIME = datetime(2025, 6, 18, tzinfo=UTC)
RETRAINING_TIME = datetime(2025, 6, 29, tzinfo=UTC)


def refresh_source_outputs(
    spark: SparkSession, data_dir: str, *, cutoff: datetime = REDELIVERY_TIME
) -> DataFrame:
    """Write each source's rows received before ``cutoff``, then reload only the sources that have newer rows."""
    output_path = f"{create_scratch_dir(spark, 'sources')}/requests"
    log_df = read_table(spark, data_dir, "request_log")
    is_before_cutoff = col("received_at") < lit(cutoff)

    store = incremental.refresh_sources(
        log_df.filter(is_before_cutoff), output_path, load_id=1
    )
    initial_counts_df = materialize(
        store.requests().groupBy("source_file").agg(expr("count(*) AS first_rows"))
    )
    changed_sources_df = broadcast_if_small(
        incremental.count_rows_by_source(log_df.filter(~is_before_cutoff))
    )
    store = incremental.refresh_sources(
        log_df.join(changed_sources_df, "source_file", "left_semi"),
        output_path,
        load_id=2,
    )

    return (
        store.requests()
        .groupBy("source_file")
        .agg(expr("count(*) AS n_rows"), expr("max(load_id) AS last_load"))
        .join(initial_counts_df, "source_file", "left")
        .selectExpr(
            "source_file", "nvl(first_rows, 0) AS first_rows", "n_rows", "last_load"
        )
    )


SOURCE_OUTPUTS_SQL = f"""
WITH arrivals AS (
    SELECT source_file, {IS_VALID_REQUEST} AS is_valid, {to_utc("received_at")} < '2025-01-15' AS is_early
    FROM request_log)
SELECT source_file, count(*) FILTER (is_valid AND is_early) AS first_rows, count(*) FILTER (is_valid) AS n_rows,
    IF(bool_and(is_early), 1, 2) AS last_load
FROM arrivals GROUP BY source_file HAVING n_rows > 0"""


def upsert_request_snapshots(
    spark: SparkSession, data_dir: str, *, cutoff: datetime = SECOND_FEED_LOAD_TIME
) -> DataFrame:
    """Upsert downloads in two batches, split at ``cutoff``, into a table of each request's current version."""
    table = incremental.get_current_request_table(
        spark, f"{create_scratch_dir(spark, 'current')}/requests"
    )
    downloads_df = read_table(spark, data_dir, "request_snapshots")
    is_before_cutoff = col("fetched_at") < lit(cutoff)
    incremental.upsert_downloads(downloads_df.filter(is_before_cutoff), table)
    incremental.upsert_downloads(downloads_df.filter(~is_before_cutoff), table)
    return table.read().drop("fetched_at", table.partition)


CURRENT_REQUESTS_SQL = f"""
SELECT service_request_id, service_name, status, {to_utc("requested_datetime")} AS requested_datetime,
    {to_utc("updated_datetime")} AS updated_datetime, address, neighborhood, latitude, longitude,
    min({to_utc("fetched_at")}) OVER request AS first_seen, max({to_utc("fetched_at")}) OVER request AS last_seen
FROM request_snapshots WINDOW request AS (PARTITION BY service_request_id)
QUALIFY row_number() OVER (request ORDER BY updated_datetime DESC NULLS LAST, fetched_at DESC) = 1"""


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests added, changed or removed between consecutive snapshots of the feed."""
    return diff_snapshots(read_table(spark, data_dir, "request_snapshots"))


SNAPSHOT_CHANGES_SQL = f"""
WITH listed AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY fetched_at) AS download, fetched_at, service_request_id, status,
        (service_name, status, requested_datetime, updated_datetime, address, neighborhood, latitude,
            longitude) AS content
    FROM request_snapshots),
compared AS (
    SELECT download, service_request_id, earlier.status AS old_status, later.status AS new_status,
        CASE WHEN earlier.fetched_at IS NULL THEN 'added' WHEN later.fetched_at IS NULL THEN 'removed'
            WHEN earlier.content IS DISTINCT FROM later.content THEN 'changed' END AS change_type
    FROM listed later
    FULL JOIN (SELECT * REPLACE (download + 1 AS download) FROM listed) earlier USING (download, service_request_id))
SELECT {to_utc("fetched_at")} AS fetched_at, service_request_id, change_type, old_status, new_status
FROM compared JOIN (SELECT DISTINCT download, fetched_at FROM listed) USING (download)
WHERE change_type IS NOT NULL"""


def merge_late_requests(
    spark: SparkSession, data_dir: str, *, cutoff: datetime = LATE_LOAD_TIME
) -> DataFrame:
    """Build weekly features from rows received before ``cutoff``, merge late-arriving rows, and label the changes."""
    table = incremental.get_weekly_feature_table(
        spark, f"{create_scratch_dir(spark, 'merged')}/features"
    )
    log_df = read_table(spark, data_dir, "request_log")
    is_before_cutoff = col("received_at") < lit(cutoff)
    incremental.merge_requests(log_df.filter(is_before_cutoff), table, load_id=1)
    incremental.merge_requests(log_df.filter(~is_before_cutoff), table, load_id=2)
    return incremental.get_load_changes(table.read(), load_id=2)


MERGED_FEATURES_SQL = f"""
WITH {DEMAND_REQUESTS_CTE}, cells AS (
    SELECT week_start, category, neighbourhood, count(*) AS volume,
        count(*) FILTER ({to_utc("received_at")} < '2025-06-18') AS early
    FROM counted GROUP BY ALL)
SELECT week_start, category, neighbourhood, volume,
    avg(volume) OVER (pair ORDER BY week_start ROWS 3 PRECEDING) AS moving_avg_4w,
    {is_outlier("volume", "pair")} AS is_outlier,
    CASE early WHEN 0 THEN 'inserted' WHEN volume THEN 'same' ELSE 'updated' END AS change_type
FROM cells WINDOW pair AS (PARTITION BY category, neighbourhood)"""


def retrain_changed_nodes(
    spark: SparkSession, data_dir: str, *, cutoff: datetime = RETRAINING_TIME
) -> DataFrame:
    """Train on rows received before ``cutoff``, merge the remaining rows, and retrain only the changed series.

    Returns the action taken for each node, and the RMSE of its initial and final models on its updated history.
    """
    scratch_dir = create_scratch_dir(spark, "retrained")
    weather_path = table_path(data_dir, "weather_responses")
    feature_table = incremental.get_weekly_feature_table(
        spark, f"{scratch_dir}/features"
    )
    log_df = read_table(spark, data_dir, "request_log")
    is_before_cutoff = col("received_at") < lit(cutoff)

    def merge_and_retrain(batch_df: DataFrame, load_id: int) -> DataFrame:
        incremental.merge_requests(batch_df, feature_table, load_id)
        models_df = retraining.retrain_models(
            spark, feature_table.path, f"{scratch_dir}/models", weather_path
        )
        return models_df.withColumn("load_id", lit(load_id))

    initial_models_df = materialize(
        merge_and_retrain(log_df.filter(is_before_cutoff), 1)
    )
    all_models_df = initial_models_df.unionByName(
        merge_and_retrain(log_df.filter(~is_before_cutoff), 2)
    )
    predictions_df = additive.predict(
        all_models_df,
        retraining.load_node_histories(spark, feature_table.path, weather_path),
        ["load_id"],
    )
    metrics_df = predictions_df.groupBy("model_id", "load_id").agg(
        *error_metric_columns("rmse")
    )
    state_template = "first(struct(status, history_hash, n_weeks, volume, rmse)) FILTER (WHERE load_id = {}) AS {}"
    action_expr = f"""
        CASE
            WHEN new.status != '{TRAINED}' THEN new.status
            WHEN NOT old.status <=> '{TRAINED}' THEN 'added'
            WHEN old.history_hash = new.history_hash THEN 'kept'
            ELSE 'refitted'
        END"""
    return (
        all_models_df.join(metrics_df, ["model_id", "load_id"], "left")
        .groupBy(*NODE_KEYS)
        .agg(
            expr(state_template.format(1, "old")), expr(state_template.format(2, "new"))
        )
        .selectExpr(
            *NODE_KEYS,
            "new.n_weeks",
            "new.volume",
            "new.volume - nvl(old.volume, 0) AS n_new",
            f"{action_expr} AS action",
            "old.rmse AS old_rmse",
            "new.rmse",
        )
    )


# Covers every result column except the RMSEs. Returns the standard deviation instead, as their approximate upper bound.
NODE_CHANGES_SQL = f"""
WITH {DEMAND_REQUESTS_CTE}, weeks AS (
    SELECT ['leaf', 'category', 'neighbourhood', 'global'][1 + grouping(category, neighbourhood)] AS level,
        category, neighbourhood, count(*) AS y, count(*) FILTER ({to_utc("received_at")} >= '2025-06-29') AS late
    FROM counted GROUP BY week_start, CUBE (category, neighbourhood))
SELECT level, category, neighbourhood, count(*) AS n_weeks, sum(y)::bigint AS volume, sum(late)::bigint AS n_new,
    CASE WHEN n_weeks <= 100 THEN 'insufficient_history' WHEN count(*) FILTER (y > late) <= 100 THEN 'added'
        WHEN n_new = 0 THEN 'kept' ELSE 'refitted' END AS action,
    stddev_pop(y) AS sd
FROM weeks GROUP BY level, category, neighbourhood"""
