"""Idempotent incremental loads that update stored tables instead of rebuilding them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from civicspark.operators.demand import (
    WEEKLY_GRAIN,
    filter_demand_requests,
    weekly_volume,
)
from civicspark.operators.features import with_series_features
from civicspark.operators.hierarchy import LEAF_KEYS
from civicspark.operators.joins import broadcast_if_small
from civicspark.operators.normalize import normalize_requests
from civicspark.operators.quality import REQUEST_RULES, reasons
from civicspark.operators.versions import REQUEST_ID, to_versions, get_latest_versions
from civicspark.schemas import FEED_DOWNLOADS_SCHEMA
from civicspark.session import compute_num_partitions, materialize
from civicspark.sources.merge_table import MergeTable
from civicspark.sources.source_store import SourceStore

ROWS_PER_WRITER = 4_000_000
SPLITS_PER_TASK = 8
MIN_ROWS_PER_SPLIT = 25_000


def count_rows_by_source(requests: DataFrame) -> DataFrame:
    """Count the rows per ``source_file`` as ``n_rows``."""
    return materialize(requests.groupBy("source_file").agg(expr("count(*) AS n_rows")))


def refresh_sources(
    raw_requests: DataFrame, output_path: str, load_id: int
) -> SourceStore:
    """Replace the output of each source file, tagging rows with ``load_id``. The input must hold complete files."""
    source_counts = count_rows_by_source(raw_requests)
    audit_cols = {"load_id": lit(load_id), "reasons": reasons(REQUEST_RULES)}
    requests = normalize_requests(
        repartition_by_source(raw_requests, source_counts)
    ).withColumns(audit_cols)
    store = SourceStore(raw_requests.sparkSession, output_path, requests.schema)
    store.replace(
        requests, source_counts.selectExpr("source_file", "false AS withheld")
    )
    return store


def repartition_by_source(
    requests: DataFrame, source_counts: DataFrame, min_rows: int = MIN_ROWS_PER_SPLIT
) -> DataFrame:
    """Repartition by source file to limit the number of output files, salting large sources to avoid skew.

    Salted splits are several times smaller than a task, so hash partitioning distributes them evenly.
    """
    total_rows = source_counts.selectExpr("nvl(sum(n_rows), 0)").collect()[0][0]
    n_tasks = compute_num_partitions(
        requests.sparkSession, total_rows / ROWS_PER_WRITER
    )
    split_size = max(total_rows // (SPLITS_PER_TASK * n_tasks), min_rows)
    large_sources = source_counts.filter(f"n_rows > {split_size}").selectExpr(
        "source_file", f"ceil(n_rows / {split_size}) AS _shares"
    )
    salted = requests.join(
        broadcast_if_small(large_sources), "source_file", "left"
    ).withColumn(
        "_salt", expr("pmod(xxhash64(request_id, received_at), nvl(_shares, 1))")
    )
    return salted.hint("rebalance", "source_file", "_salt").drop("_salt", "_shares")


def get_current_request_table(spark: SparkSession, path: str) -> MergeTable:
    """Return the table that holds the current version of each request."""
    return MergeTable(
        spark,
        path,
        f"{FEED_DOWNLOADS_SCHEMA}, first_seen timestamp, last_seen timestamp, bucket int",
        "bucket",
    )


def upsert_downloads(downloads: DataFrame, table: MergeTable) -> list[str]:
    """Upsert feed downloads into the current requests table, and return the affected buckets.

    A stale version in a later download never replaces a newer one.
    """
    versions = to_versions(downloads).withColumn(
        "bucket", table.id_bucket(REQUEST_ID, downloads)
    )
    return table.upsert(
        versions,
        lambda existing, updates: get_latest_versions(existing.unionByName(updates)),
    )


def get_weekly_feature_table(spark: SparkSession, path: str) -> MergeTable:
    """Return the table of features by ISO week, in which ``loads`` lists the load ids applied to each row."""
    schema = """
        week_start date, category string, neighbourhood string, volume bigint, loads array<int>,
        moving_avg_4w double, is_outlier boolean, bucket int"""
    return MergeTable(spark, path, schema, "bucket")


def merge_requests(new_requests: DataFrame, table: MergeTable, load_id: int) -> None:
    """Merge new and late-arriving requests into the feature table, with the same result as a full rebuild.

    Earlier requests aren't reread. A late request changes its series' mean and standard deviation, so moving
    averages and outlier flags are recomputed from the stored volumes, for the affected series only.
    """
    volume_deltas = materialize(
        weekly_volume(filter_demand_requests(new_requests)).select(
            *WEEKLY_GRAIN, expr("volume AS added")
        )
    )
    affected_keys = broadcast_if_small(volume_deltas.select(*LEAF_KEYS).distinct())

    def apply_deltas(existing: DataFrame, updates: DataFrame) -> DataFrame:
        is_new = (
            f"added IS NOT NULL AND NOT nvl(array_contains(loads, {load_id}), false)"
        )
        affected, unaffected = (
            existing.join(affected_keys, list(LEAF_KEYS), how)
            for how in ("left_semi", "left_anti")
        )
        merged = affected.join(updates, [*WEEKLY_GRAIN, "bucket"], "full").selectExpr(
            *WEEKLY_GRAIN,
            "bucket",
            f"nvl(volume, 0) + IF({is_new}, added, 0) AS volume",
            f"IF({is_new}, array_append(nvl(loads, array()), {load_id}), loads) AS loads",
        )
        return with_series_features(merged, ["week_start"]).unionByName(unaffected)

    table.upsert(
        volume_deltas.withColumn(
            "bucket", table.hash_bucket(["neighbourhood"], volume_deltas)
        ),
        apply_deltas,
    )


def get_load_changes(features: DataFrame, load_id: int) -> DataFrame:
    """Return the features with the given load's ``change_type`` per row: ``inserted``, ``updated`` or ``same``."""
    change_type_sql = f"CASE array_position(loads, {load_id}) WHEN 0 THEN 'same' WHEN 1 THEN 'inserted' ELSE 'updated' END"
    return features.selectExpr(
        *WEEKLY_GRAIN,
        "volume",
        "moving_avg_4w",
        "is_outlier",
        f"{change_type_sql} AS change_type",
    )
