"""Ingestion audits for service requests: missing values, late arrivals and duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import datediff, expr, floor, greatest, lit

from civicspark.functions.timestamps import to_utc_date
from civicspark.functions.windows import over
from civicspark.operators.demand import IN_VALID_YEAR_RANGE, with_parsed_timestamp
from civicspark.operators.quality import REQUEST_RULES, is_present_sql, passes_rules_sql


def summarize_quality_by_source(requests: DataFrame) -> DataFrame:
    """Count missing values and row outcomes (rejected, invalid date, out-of-range year, counted) per source file."""
    missing_count_columns = {
        "missing_type": "service_type",
        "missing_area": "neighbourhood",
        "missing_opened": "opened_date",
        "missing_closed": "closed_date",
        "missing_address": "address",
    }
    is_valid = passes_rules_sql(REQUEST_RULES)
    return (
        with_parsed_timestamp(requests, "opened_date", "opened_at")
        .groupBy("source_file")
        .agg(
            expr("count(*) AS n_rows"),
            *(
                expr(f"count_if(NOT {is_present_sql(column)}) AS {name}")
                for name, column in missing_count_columns.items()
            ),
            expr(f"count_if(NOT ({is_valid})) AS n_rejected"),
            expr(f"count_if({is_valid} AND opened_at IS NULL) AS n_bad_date"),
            expr(f"count_if({is_valid} AND NOT ({IN_VALID_YEAR_RANGE})) AS n_bad_year"),
            expr(f"count_if({is_valid} AND {IN_VALID_YEAR_RANGE}) AS n_counted"),
        )
    )


def with_weeks_late(requests: DataFrame) -> DataFrame:
    """Add ``weeks_late``: the number of whole weeks from ``week_start`` to ``received_at``, with a minimum of 0."""
    delay_weeks = floor(datediff(to_utc_date("received_at"), "week_start") / 7)
    return requests.withColumn("weeks_late", greatest(delay_weeks, lit(0)).cast("int"))


def compute_reporting_delay(requests: DataFrame) -> DataFrame:
    """Count requests per category and ``weeks_late``, with the cumulative share received as ``completeness``.

    Use this to decide how long to wait before relying on a week's volume for alerts or training.
    """
    completeness_sql = f"sum(n_requests) {over(['category'], 'weeks_late')} / sum(n_requests) {over(['category'])}"
    delay_counts = (
        with_weeks_late(requests)
        .groupBy("category", "weeks_late")
        .agg(expr("count(*) AS n_requests"))
    )
    return delay_counts.withColumn("completeness", expr(completeness_sql))


def count_duplicate_tickets(requests: DataFrame) -> DataFrame:
    """Count first-seen tickets and duplicate rows per source file.

    When the input is filtered to demand requests, ``repeat_share`` is the duplicate fraction of a source's volume.
    """
    row_counts = requests.groupBy("source_file").agg(expr("count(*) AS n_rows"))
    first_seen_counts = (
        requests.groupBy("request_id")
        .agg(expr("min(struct(received_at, source_file)).source_file AS source_file"))
        .groupBy("source_file")
        .agg(expr("count(*) AS n_new"))
    )
    return (
        row_counts.join(first_seen_counts, "source_file", "left")
        .fillna(0, ["n_new"])
        .selectExpr(
            "*",
            "n_rows - n_new AS n_repeats",
            "(n_rows - n_new) / n_rows AS repeat_share",
        )
    )
