"""Deduplication and change detection for overlapping feed downloads, which can hold several versions of a request."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from civicspark.operators.hierarchy import LEAF_KEYS
from civicspark.operators.joins import broadcast_if_small
from civicspark.operators.normalize import fill_unknown
from civicspark.operators.ordering import with_global_row_number
from civicspark.operators.taxonomy import map_categories

REQUEST_ID = "service_request_id"


def to_versions(downloads: DataFrame) -> DataFrame:
    """Convert downloaded rows to versions, initializing ``first_seen`` and ``last_seen`` to ``fetched_at``."""
    return downloads.selectExpr(
        "*", "fetched_at AS first_seen", "fetched_at AS last_seen"
    )


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return each request's most recently updated version, breaking ties by the latest download.

    Applying this to its own output plus new versions gives the same result as processing all versions at once,
    so incremental loads are idempotent and order-independent.
    """
    payload_cols = ", ".join(
        name
        for name in versions.columns
        if name not in (REQUEST_ID, "first_seen", "last_seen")
    )
    return (
        versions.groupBy(REQUEST_ID)
        .agg(
            expr(
                f"max_by(struct({payload_cols}), struct(updated_datetime, fetched_at)) AS winner"
            ),
            expr("min(first_seen) AS first_seen"),
            expr("max(last_seen) AS last_seen"),
        )
        .select(REQUEST_ID, "winner.*", "first_seen", "last_seen")
    )


def diff_snapshots(downloads: DataFrame) -> DataFrame:
    """Return the requests that each download added, changed or removed relative to the previous download.

    Duplicates are dropped map-side before the single shuffle, leaving at most one row per request and download.
    """
    payload_cols = ", ".join(
        name for name in downloads.columns if name not in (REQUEST_ID, "fetched_at")
    )
    numbered = with_global_row_number(
        downloads.select("fetched_at").distinct().orderBy("fetched_at"), "download_no"
    )
    next_downloads = numbered.selectExpr(
        "download_no - 1 AS download_no", "fetched_at AS next_download"
    )
    timeline = numbered.join(next_downloads, "download_no", "left")

    window_sql = f"OVER (PARTITION BY {REQUEST_ID} ORDER BY download_no)"
    request_history = (
        downloads.groupBy(REQUEST_ID)
        .agg(
            expr(
                f"array_distinct(collect_set(struct(fetched_at, struct({payload_cols}) AS now))) AS listed"
            )
        )
        .selectExpr(REQUEST_ID, "inline(listed)")
        .join(broadcast_if_small(timeline), "fetched_at")
        .selectExpr(
            "*",
            f"IF(lag(download_no) {window_sql} = download_no - 1, lag(now) {window_sql}, NULL) AS before",
            f"next_download IS NOT NULL AND NOT (lead(download_no) {window_sql} <=> download_no + 1) AS leaves",
        )
    )
    # Each row emits up to two events: an add or change in its own download, and a removal if absent from the next.
    change_type_sql = "CASE WHEN before IS NULL THEN 'added' WHEN NOT (before <=> now) THEN 'changed' END"
    events_sql = f"""
        stack(2,
            fetched_at, {change_type_sql}, before.status, now.status,
            next_download, IF(leaves, 'removed', NULL), now.status, NULL
        ) AS (fetched_at, change_type, old_status, new_status)"""
    return (
        request_history.selectExpr(REQUEST_ID, events_sql)
        .filter("change_type IS NOT NULL")
        .select("fetched_at", REQUEST_ID, "change_type", "old_status", "new_status")
    )


def open_backlog(
    current_requests: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Return total and open counts and the oldest open request time per category, neighbourhood and ``extra_keys``."""
    is_open = "NOT (lower(trim(status)) <=> 'closed')"
    normalized = fill_unknown(
        current_requests.withColumnRenamed("neighborhood", "neighbourhood")
    )
    return (
        map_categories(normalized, "service_name")
        .groupBy(*LEAF_KEYS, *extra_keys)
        .agg(
            expr("count(*) AS n_requests"),
            expr(f"count_if({is_open}) AS n_open"),
            expr(f"min(requested_datetime) FILTER (WHERE {is_open}) AS oldest_open"),
        )
    )
