"""Land source tables in the raw zone as snapshots named ``<city>_<dataset>_<timestamp>.csv``."""

from __future__ import annotations

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit

from civicspark.functions.timestamps import parse_timestamp, format_utc_compact
from civicspark.operators.quality import assert_not_null
from civicspark.sources.raw_zone import (
    read_source_table,
    write_snapshot,
    write_snapshots,
)

log = logging.getLogger(__name__)

REQUEST_DATASET = "311"
BUDGET_DATASET = "budget"


def land_requests(
    spark: SparkSession,
    city: str,
    source: str,
    raw_dir: str,
    name: str | None = None,
    run_time: datetime | None = None,
) -> list[str]:
    """Land the request feed in the raw zone as timestamped CSV snapshots.

    A source with a ``fetched_at`` column holds several downloads, and each is written as its own snapshot.
    If that column is absent or ``name`` is given, a single snapshot is written. Returns the snapshot names.
    """
    df = read_source_table(spark, source)
    if "fetched_at" in df.columns and not name:
        return land_downloads(df, city, raw_dir)
    return [
        _write_snapshot(
            df.drop("fetched_at"),
            raw_dir,
            name or build_snapshot_name(city, REQUEST_DATASET, run_time),
        )
    ]


def land_downloads(downloads: DataFrame, city: str, raw_dir: str) -> list[str]:
    """Write one snapshot per feed download, timestamped with its ``fetched_at``, and return the snapshot names."""
    if dict(downloads.dtypes)["fetched_at"] == "string":
        downloads = downloads.withColumn("fetched_at", parse_timestamp("fetched_at"))
    name_expr = concat(
        lit(f"{city}_{REQUEST_DATASET}_"), format_utc_compact("fetched_at"), lit(".csv")
    )
    snapshots = assert_not_null(downloads, "fetched_at").withColumn(
        "snapshot", name_expr
    )
    snapshot_names = write_snapshots(snapshots.drop("fetched_at"), raw_dir)
    log.info("Landed %d snapshots in %s", len(snapshot_names), raw_dir)
    return snapshot_names


def land_budget(
    spark: SparkSession,
    city: str,
    source: str,
    raw_dir: str,
    name: str | None = None,
    run_time: datetime | None = None,
) -> str:
    """Land the budget in the raw zone as a timestamped CSV snapshot.

    No validation or aggregation is applied. Returns the snapshot name.
    """
    return _write_snapshot(
        read_source_table(spark, source),
        raw_dir,
        name or build_snapshot_name(city, BUDGET_DATASET, run_time),
    )


def build_snapshot_name(
    city: str, dataset: str, run_time: datetime | None = None
) -> str:
    """Build the file name of a snapshot taken at ``run_time``, which defaults to now."""
    return f"{city}_{dataset}_{(run_time or datetime.now(UTC)).astimezone(UTC):%Y%m%dT%H%M%SZ}.csv"


def _write_snapshot(df: DataFrame, raw_dir: str, name: str) -> str:
    write_snapshot(df, raw_dir, name)
    log.info("Landed %s in %s", name, raw_dir)
    return name
