"""Compute running error metrics per forecast run from a stream of scored predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from civicspark.operators.metrics import (
    IS_WITHIN_INTERVAL,
    HAS_BOUNDS,
    MAX_MAPE,
    error_metric_columns,
    filter_scorable,
)
from civicspark.schemas import FORECAST_LOG_SCHEMA
from civicspark.session import cached
from civicspark.sources.merge_table import MergeTable, upsert_by_key
from civicspark.streaming.watch import Watch


def run_metrics_table(spark: SparkSession, path: str) -> MergeTable:
    """Return the table maintained by ``stream_run_metrics``."""
    schema = "run_id bigint, n_scored bigint, rmse double, mape double, own_coverage double, passed boolean"
    return MergeTable(spark, path, f"{schema}, bucket int", "bucket")


def stream_run_metrics(
    spark: SparkSession, watch: Watch, output_path: str
) -> StreamingQuery:
    """Incrementally update each run's RMSE, MAPE, coverage and pass/fail flag. The state is a few sums per run.

    Coverage uses only a run's own prediction intervals, since a fallback interval would change with every new row.
    """
    metrics_df = (
        filter_scorable(watch.parquet_rows(spark, FORECAST_LOG_SCHEMA))
        .groupBy("run_id")
        .agg(
            expr("count(*) AS n_scored"),
            *error_metric_columns("rmse", "mape"),
            expr(
                f"avg(double({IS_WITHIN_INTERVAL})) FILTER (WHERE {HAS_BOUNDS}) AS own_coverage"
            ),
        )
        .withColumn("passed", expr(f"mape < {MAX_MAPE}D"))
    )
    table = run_metrics_table(spark, output_path)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with cached(batch_df):
            table.upsert(
                batch_df.withColumn("bucket", table.id_bucket("run_id", batch_df)),
                upsert_by_key(["run_id"]),
            )

    return watch.start(metrics_df, process_batch, output_path)
