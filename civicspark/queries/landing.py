"""Queries that land published tables in the raw zone and read them back."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from civicspark.plans import landing
from civicspark.plans.normalization import normalize_snapshots
from civicspark.queries.shared_sql import (
    map_category,
    is_present,
    to_utc,
    coalesce_unknown,
)
from civicspark.schemas import BUDGET_SCHEMA, REQUEST_FEED_SCHEMA
from civicspark.session import create_scratch_dir
from civicspark.sources.raw_zone import read_snapshots
from civicspark.sources.tables import read_table, table_path

CITY = "quillmere"
BUDGET_RUN_TIME = datetime(2025, 6, 30, 6, tzinfo=UTC)


def land_requests(spark: SparkSession, data_dir: str, *, city: str = CITY) -> DataFrame:
    """Land each download of the request feed as a timestamped CSV snapshot, and read the snapshots back."""
    raw_dir = create_scratch_dir(spark, "raw")
    snapshot_names = landing.land_requests(
        spark, city, table_path(data_dir, "request_snapshots"), raw_dir
    )
    return read_snapshots(spark, raw_dir, snapshot_names, REQUEST_FEED_SCHEMA)


LANDED_REQUESTS_SQL = f"""
SELECT 'quillmere_311_' || strftime({to_utc("fetched_at")}, '%Y%m%dT%H%M%SZ') || '.csv' AS snapshot,
    service_request_id, nullif(service_name, '') AS service_name, nullif(status, '') AS status,
    {to_utc("requested_datetime")} AS requested_datetime, {to_utc("updated_datetime")} AS updated_datetime,
    nullif(address, '') AS address, nullif(neighborhood, '') AS neighborhood, latitude, longitude
FROM request_snapshots"""


def land_budget(
    spark: SparkSession,
    data_dir: str,
    *,
    city: str = CITY,
    run_time: datetime = BUDGET_RUN_TIME,
) -> DataFrame:
    """Land the budget as a single timestamped CSV snapshot, and read it back."""
    raw_dir = create_scratch_dir(spark, "raw")
    snapshot_name = landing.land_budget(
        spark, city, table_path(data_dir, "budget_lines"), raw_dir, run_time=run_time
    )
    return read_snapshots(spark, raw_dir, [snapshot_name], BUDGET_SCHEMA)


LANDED_BUDGET_SQL = """
SELECT 'quillmere_budget_20250630T060000Z.csv' AS snapshot, fiscal_year,
    nullif(department, '') AS department, nullif(program, '') AS program, budget
FROM budget_lines"""


def normalize_feed_snapshot(
    spark: SparkSession, data_dir: str, *, city: str = CITY
) -> DataFrame:
    """Land the latest download of the feed, normalize that snapshot, and return its valid requests."""
    scratch_dir = create_scratch_dir(spark, "feed")
    downloads_df = read_table(spark, data_dir, "request_snapshots")
    latest_df = downloads_df.filter(
        col("fetched_at") == downloads_df.select(F.max("fetched_at")).scalar()
    )
    snapshot_names = landing.land_downloads(latest_df, city, f"{scratch_dir}/raw")
    valid_df = normalize_snapshots(
        spark, f"{scratch_dir}/raw", snapshot_names, f"{scratch_dir}/requests"
    ).requests
    return valid_df.select(
        "service_request_id",
        "service_type",
        "neighbourhood",
        "opened_date",
        "address",
        "category",
    )


NORMALIZED_FEED_SQL = f"""
SELECT service_request_id, service_name AS service_type, neighborhood AS neighbourhood,
    strftime({to_utc("requested_datetime")}, '%Y-%m-%dT%H:%M:%SZ') AS opened_date,
    {coalesce_unknown("address")} AS address, {map_category("service_name")} AS category
FROM request_snapshots
WHERE fetched_at = (SELECT max(fetched_at) FROM request_snapshots)
    AND {is_present("service_name")} AND {is_present("neighborhood")} AND requested_datetime IS NOT NULL"""
