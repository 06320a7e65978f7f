"""Compute weekly volumes and trend alerts from a stream of requests."""

from __future__ import annotations

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, trunc
from pyspark.sql.streaming import StreamingQuery

from civicspark.functions.timestamps import SECONDS_PER_DAY
from civicspark.operators.alerts import (
    DEFAULT_ALERT_RULE,
    AlertRule,
    compute_weekly_alerts,
)
from civicspark.operators.deliveries import with_weeks_late
from civicspark.operators.demand import WEEKLY_GRAIN, filter_demand_requests
from civicspark.operators.series import to_series_frame
from civicspark.schemas import REQUEST_LOG_SCHEMA
from civicspark.session import cached
from civicspark.sources.merge_table import MergeTable, upsert_by_key
from civicspark.sources.tables import read_table_or_empty, overwrite_table
from civicspark.streaming.watch import Watch

# Tables written under the alert stream's output path.
ALERTS = "alerts"
RECENT_WEEKS = "recent_weeks"

_VOLUME_SCHEMA = "week_start date, category string, neighbourhood string, volume bigint"


def weekly_volume_table(spark: SparkSession, path: str) -> MergeTable:
    """Return the table maintained by ``stream_weekly_volume``."""
    schema = f"{_VOLUME_SCHEMA}, n_late bigint, last_received timestamp, last_batch bigint, quarter date"
    return MergeTable(spark, path, schema, "quarter")


def stream_weekly_volume(
    spark: SparkSession, watch: Watch, output_path: str
) -> StreamingQuery:
    """Incrementally update weekly volumes, including the count of requests that arrived after their week ended.

    Requests can arrive months late and must not be dropped, so no watermark could ever evict a week's state.
    The target table serves as the state instead, and each micro-batch rewrites only the affected quarter partitions.
    """
    table = weekly_volume_table(spark, output_path)
    return watch.start(
        watch.parquet_rows(spark, REQUEST_LOG_SCHEMA),
        partial(add_batch, table),
        output_path,
    )


def add_batch(table: MergeTable, arrivals: DataFrame, batch_no: int) -> None:
    """Merge a micro-batch into the weekly volumes. Each row stores its last batch ID, so replays are idempotent."""
    weekly_counts_df = (
        with_weeks_late(filter_demand_requests(arrivals))
        .groupBy(*WEEKLY_GRAIN)
        .agg(
            expr("count(*) AS added"),
            expr("count_if(weeks_late > 0) AS added_late"),
            expr("max(received_at) AS received_at"),
        )
        .withColumn("quarter", trunc("week_start", "quarter"))
    )

    def merge_counts(target_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        is_new = f"added IS NOT NULL AND nvl(last_batch < {batch_no}, true)"
        return target_df.join(
            updates_df, [*WEEKLY_GRAIN, "quarter"], "full"
        ).selectExpr(
            *WEEKLY_GRAIN,
            f"nvl(volume, 0) + IF({is_new}, added, 0) AS volume",
            f"nvl(n_late, 0) + IF({is_new}, added_late, 0) AS n_late",
            "greatest(last_received, received_at) AS last_received",
            f"IF({is_new}, {batch_no}, last_batch) AS last_batch",
            "quarter",
        )

    table.upsert(weekly_counts_df, merge_counts)


def read_alerts(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the alerts table maintained by ``stream_trend_alerts``."""
    schema = """
        category string, neighbourhood string, as_of date, direction string, cur bigint, baseline double,
        delta_pct double"""
    return read_table_or_empty(spark, f"{output_path}/{ALERTS}", schema)


def stream_trend_alerts(
    spark: SparkSession,
    watch: Watch,
    output_path: str,
    rule: AlertRule = DEFAULT_ALERT_RULE,
) -> StreamingQuery:
    """Maintain a table of the latest week's alerts, retracting any that later requests invalidate.

    The latest week only advances, so weeks before the rule's lookback window can never affect an alert again. A
    watermark drops exactly those weeks, which bounds the state to a few weeks without changing any alert.
    """
    weekly_counts_df = (
        filter_demand_requests(watch.parquet_rows(spark, REQUEST_LOG_SCHEMA))
        .selectExpr(
            *WEEKLY_GRAIN,
            f"timestamp_seconds(unix_date(week_start) * {SECONDS_PER_DAY}L) AS week_time",
        )
        .withWatermark("week_time", f"{rule.lookback_days + 1} days")
        .groupBy("week_time", *WEEKLY_GRAIN)
        .agg(expr("count(*) AS volume"))
        .drop("week_time")
    )
    recent_table = MergeTable(
        spark, f"{output_path}/{RECENT_WEEKS}", _VOLUME_SCHEMA, "week_start"
    )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with cached(batch_df):
            max_week_start = batch_df.selectExpr("max(week_start)").collect()[0][0]
            if max_week_start is None:
                return
            as_of = max(
                [max_week_start, *map(date.fromisoformat, recent_table.partitions())]
            )
            lookback_df = batch_df.filter(
                col("week_start") >= as_of - timedelta(days=rule.lookback_days)
            )
            recent_table.upsert(lookback_df, upsert_by_key(WEEKLY_GRAIN))
        overwrite_table(
            compute_weekly_alerts(to_series_frame(recent_table.read()), rule, as_of),
            f"{output_path}/{ALERTS}",
        )

    return watch.start(weekly_counts_df, process_batch, output_path)
