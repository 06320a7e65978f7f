"""Feature stage: build the weekly feature table from normalized requests."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from civicspark.operators.demand import (
    YearBasis,
    drop_invalid_dates,
    weekly_volume,
    with_calendar_columns,
)
from civicspark.operators.features import compute_weekly_features
from civicspark.operators.hierarchy import (
    YEAR_BASIS,
    build_leaf_series,
    build_weekly_panel,
)
from civicspark.operators.quality import FEATURE_RULES, REQUEST_RULES, filter_valid_rows
from civicspark.operators.series import smooth_and_sort
from civicspark.operators.taxonomy import ensure_category
from civicspark.operators.weather import weekly_weather
from civicspark.plans.gates import write_with_quarantine
from civicspark.session import materialize
from civicspark.sources.source_store import read_requests
from civicspark.sources.tables import overwrite_table

log = logging.getLogger(__name__)


def build_features(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    weather_path: str | None = None,
    *,
    year_basis: YearBasis = "iso",
    strict: bool = False,
) -> DataFrame:
    """Build the table of weekly volumes, moving averages, weather and outlier flags from requests.

    Invalid weekly rows are quarantined next to the output table before any averages are computed; if ``strict``,
    they fail the job. Year and week uniquely identify a week only under the ``iso`` year basis. The basis is
    stored in column metadata, and training, evaluation and reporting reject ``calendar`` tables.
    """
    requests = ensure_category(
        filter_valid_rows(read_requests(spark, input_path), REQUEST_RULES)
    )
    if not weather_path:
        log.warning("No weather source given; rain and temperature will be 0")
    weather = weekly_weather(spark.read.parquet(weather_path)) if weather_path else None

    weekly = materialize(
        weekly_volume(with_calendar_columns(drop_invalid_dates(requests)), year_basis)
    )

    def add_features(volumes: DataFrame) -> DataFrame:
        return compute_weekly_features(volumes, weather).withMetadata(
            "year", {YEAR_BASIS: year_basis}
        )

    features, _ = write_with_quarantine(
        weekly, FEATURE_RULES, output_path, add_features, strict=strict
    )
    return features


def smooth_series(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Write each leaf series of weekly counts with its moving average, sorted by category, neighbourhood and week."""
    return overwrite_table(
        smooth_and_sort(
            build_leaf_series(build_weekly_panel(spark.read.parquet(input_path)))
        ),
        output_path,
    )
