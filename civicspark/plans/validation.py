"""Standalone validation of input tables before downstream jobs consume them."""

from __future__ import annotations

from pyspark.sql import SparkSession

from civicspark.operators.hierarchy import conform_weekly_counts
from civicspark.operators.quality import REQUEST_RULES, TRAINING_RULES
from civicspark.plans.gates import QuarantineReport, quarantine


def validate_requests(
    spark: SparkSession, input_path: str, output_path: str, *, strict: bool = False
) -> QuarantineReport:
    """Quarantine requests missing a service type, neighbourhood or opening time, and report violations per rule."""
    return quarantine(
        spark.read.parquet(input_path), REQUEST_RULES, output_path, strict=strict
    )


def validate_counts(
    spark: SparkSession, input_path: str, output_path: str, *, strict: bool = False
) -> QuarantineReport:
    """Quarantine training input rows that fail validation, and report violations per rule.

    A required column that is missing or can't be cast to its expected type fails the job even without ``strict``.
    """
    return quarantine(
        conform_weekly_counts(spark.read.parquet(input_path)),
        TRAINING_RULES,
        output_path,
        strict=strict,
    )
