"""Maintain the open request backlog from a stream of feed downloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from civicspark.operators.hierarchy import LEAF_KEYS
from civicspark.operators.versions import open_backlog
from civicspark.plans.incremental import get_current_request_table, upsert_downloads
from civicspark.schemas import FEED_DOWNLOADS_SCHEMA
from civicspark.sources.tables import (
    read_table_or_empty,
    overwrite_partitions,
    overwrite_table,
)
from civicspark.streaming.watch import Watch

# Tables written under the stream's output path.
BACKLOG = "backlog"
BACKLOG_BY_BUCKET = "backlog_by_bucket"
CURRENT_REQUESTS = "current_requests"

_BACKLOG_SCHEMA = "category string, neighbourhood string, n_requests bigint, n_open bigint, oldest_open timestamp"


def read_backlog(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the backlog table maintained by ``stream_open_backlog``."""
    return read_table_or_empty(spark, f"{output_path}/{BACKLOG}", _BACKLOG_SCHEMA)


def stream_open_backlog(
    spark: SparkSession, watch: Watch, output_path: str
) -> StreamingQuery:
    """Upsert the latest version of each request and aggregate the backlog by category and neighbourhood.

    A request can close or change groups, and streaming aggregations can't retract rows, so the current-version table
    serves as the state. Each micro-batch recomputes subtotals for the affected buckets, then aggregates all buckets.
    """
    current_table = get_current_request_table(
        spark, f"{output_path}/{CURRENT_REQUESTS}"
    )
    subtotal_path = f"{output_path}/{BACKLOG_BY_BUCKET}"

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        affected_buckets = upsert_downloads(batch_df, current_table)
        overwrite_partitions(
            open_backlog(
                current_table.read(affected_buckets), [current_table.partition]
            ),
            subtotal_path,
            current_table.partition,
        )
        totals_df = (
            read_table_or_empty(spark, subtotal_path, _BACKLOG_SCHEMA)
            .groupBy(*LEAF_KEYS)
            .agg(
                expr("sum(n_requests) AS n_requests"),
                expr("sum(n_open) AS n_open"),
                expr("min(oldest_open) AS oldest_open"),
            )
        )
        overwrite_table(totals_df, f"{output_path}/{BACKLOG}")

    return watch.start(
        watch.parquet_rows(spark, FEED_DOWNLOADS_SCHEMA), process_batch, output_path
    )
