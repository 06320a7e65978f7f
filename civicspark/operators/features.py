"""Build the weekly feature table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from civicspark.operators.hierarchy import LEAF_KEYS
from civicspark.operators.outliers import with_outlier_flag
from civicspark.operators.series import with_moving_average
from civicspark.operators.weather import WEEK, join_weather

FEATURE_COLUMNS = (
    *WEEK,
    *LEAF_KEYS,
    "volume",
    "moving_avg_4w",
    "rain_mm",
    "temp_c",
    "is_outlier",
)


def with_series_features(weekly: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add the moving average and outlier flag per series. Both windows share one shuffle and one sort."""
    return with_outlier_flag(
        with_moving_average(weekly, LEAF_KEYS, order_by, "volume"), LEAF_KEYS, "volume"
    )


def compute_weekly_features(
    weekly: DataFrame, weather: DataFrame | None = None
) -> DataFrame:
    """Return weekly volumes with their moving average, weather and outlier flag."""
    return join_weather(with_series_features(weekly, WEEK), weather).select(
        *FEATURE_COLUMNS
    )
