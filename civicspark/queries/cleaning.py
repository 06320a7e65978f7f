"""Queries for normalization, categorization, validation and data quality reporting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civicspark.operators import deliveries, demand, taxonomy
from civicspark.operators.quality import COUNT_RULES, REQUEST_RULES
from civicspark.plans.normalization import normalize_table
from civicspark.plans.validation import validate_counts, validate_requests
from civicspark.queries import inputs
from civicspark.queries.shared_sql import (
    DEMAND_REQUESTS_CTE,
    PARSED_DATES_CTE,
    IS_VALID_REQUEST,
    map_category,
    is_present,
    to_utc,
    coalesce_unknown,
)
from civicspark.session import create_scratch_dir
from civicspark.sources.tables import read_table, table_path


def normalize_request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing values, categorize and validate the request log, and return the valid rows as written."""
    output_path = f"{create_scratch_dir(spark, 'normalized')}/requests"
    return normalize_table(
        spark, table_path(data_dir, "request_log"), output_path
    ).requests


NORMALIZED_REQUESTS_SQL = f"""
SELECT request_id, service_type, neighbourhood, opened_date, {coalesce_unknown("closed_date")} AS closed_date,
    {coalesce_unknown("address")} AS address, IF(isnan(latitude), NULL, latitude) AS latitude,
    IF(isnan(longitude), NULL, longitude) AS longitude, channel, source_file,
    {to_utc("received_at")} AS received_at, {map_category("service_type")} AS category
FROM request_log WHERE {IS_VALID_REQUEST}"""


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all requests by the standard category of their service type."""
    return taxonomy.count_by_category(
        taxonomy.map_categories(read_table(spark, data_dir, "request_log"))
    )


CATEGORY_COUNTS_SQL = f"""
SELECT {map_category("service_type")} AS category, count(*) AS n_requests FROM request_log GROUP BY ALL"""


def map_categories_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorize every request using the city's ``taxonomy_rules`` table, recording the ID of the applied rule."""
    requests = read_table(spark, data_dir, "request_log").select(
        "request_id", "service_type"
    )
    return taxonomy.map_categories_by_rules(
        requests, read_table(spark, data_dir, "taxonomy_rules")
    )


CATEGORIES_BY_RULES_SQL = """
WITH winners AS (
    SELECT service_type, rule_id, category
    FROM (SELECT DISTINCT service_type FROM request_log)
    JOIN taxonomy_rules ON contains(lower(service_type), lower(keyword))
    WHERE keyword <> '' AND category IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY service_type ORDER BY priority NULLS LAST, rule_id) = 1)
SELECT request_id, service_type, rule_id, coalesce(category, 'Other') AS category
FROM request_log LEFT JOIN winners USING (service_type)"""


def unmapped_service_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent service types that match no keyword."""
    return taxonomy.find_unmapped_service_types(
        taxonomy.map_categories(read_table(spark, data_dir, "request_log"))
    )


UNMAPPED_SERVICE_TYPES_SQL = f"""
WITH texts AS (
    SELECT lower(service_type) AS service_text, count(*) AS n_requests FROM request_log
    WHERE {is_present("service_type")} AND {map_category("service_type")} = 'Other' GROUP BY ALL)
SELECT (row_number() OVER by_size)::int AS type_rank, service_text, n_requests,
    n_requests / sum(n_requests) OVER () AS share,
    sum(n_requests) OVER by_size / sum(n_requests) OVER () AS running_share
FROM texts WINDOW by_size AS (ORDER BY n_requests DESC, service_text) QUALIFY type_rank <= 20"""


def request_rejects(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Quarantine requests missing a required value, and return them with their rejection reasons."""
    quarantine_path = f"{create_scratch_dir(spark, 'rejects')}/quarantine"
    report = validate_requests(
        spark, table_path(data_dir, "request_log"), quarantine_path, strict=strict
    )
    return report.quarantined.select(
        "request_id", "source_file", *REQUEST_RULES, "reasons"
    )


REQUEST_REJECTS_SQL = f"""
SELECT request_id, source_file, service_type, neighbourhood, opened_date,
    concat_ws(',', IF({is_present("service_type")}, NULL, 'service_type'),
        IF({is_present("neighbourhood")}, NULL, 'neighbourhood'),
        IF({is_present("opened_date")}, NULL, 'opened_date')) AS reasons
FROM request_log WHERE NOT {IS_VALID_REQUEST}"""


def request_quality_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize data quality per source file: missing values, dropped rows and rows included in the weekly counts."""
    return deliveries.summarize_quality_by_source(
        read_table(spark, data_dir, "request_log")
    )


QUALITY_BY_SOURCE_SQL = f"""
WITH {PARSED_DATES_CTE}, fates AS (
    SELECT *, CASE WHEN NOT {IS_VALID_REQUEST} THEN 'rejected' WHEN opened_at IS NULL THEN 'bad date'
        WHEN isoyear(opened_at) NOT BETWEEN 2000 AND 2100 THEN 'bad year' ELSE 'counted' END AS fate
    FROM dated)
SELECT source_file, count(*) AS n_rows,
    count(*) FILTER (NOT {is_present("service_type")}) AS missing_type,
    count(*) FILTER (NOT {is_present("neighbourhood")}) AS missing_area,
    count(*) FILTER (NOT {is_present("opened_date")}) AS missing_opened,
    count(*) FILTER (NOT {is_present("closed_date")}) AS missing_closed,
    count(*) FILTER (NOT {is_present("address")}) AS missing_address,
    count(*) FILTER (fate = 'rejected') AS n_rejected, count(*) FILTER (fate = 'bad date') AS n_bad_date,
    count(*) FILTER (fate = 'bad year') AS n_bad_year, count(*) FILTER (fate = 'counted') AS n_counted
FROM fates GROUP BY source_file"""


def reporting_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative completeness of each category's weekly volumes by reporting delay in weeks."""
    return deliveries.compute_reporting_delay(
        inputs.load_demand_requests(spark, data_dir)
    )


REPORTING_DELAY_SQL = f"""
WITH {DEMAND_REQUESTS_CTE}, delays AS (
    SELECT category, greatest(({to_utc("received_at")}::date - week_start) // 7, 0)::int AS weeks_late,
        cume_dist() OVER (PARTITION BY category ORDER BY weeks_late) AS completeness
    FROM counted)
SELECT category, weeks_late, count(*) AS n_requests, completeness FROM delays GROUP BY ALL"""


def repeated_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new and duplicate tickets per source file among demand requests. Duplicates inflate the weekly volumes."""
    return deliveries.count_duplicate_tickets(
        inputs.load_demand_requests(spark, data_dir)
    )


REPEATED_TICKETS_SQL = f"""
WITH {DEMAND_REQUESTS_CTE}
SELECT source_file, count(*) AS n_rows, count(*) FILTER (delivery = 1) AS n_new,
    count(*) FILTER (delivery > 1) AS n_repeats, n_repeats / n_rows AS repeat_share
FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY received_at, source_file) AS delivery
    FROM counted)
GROUP BY source_file"""


def validate_weekly_counts(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Quarantine weekly counts that violate a training rule. Rows missing only rainfall are flagged ``usable``."""
    quarantine_path = f"{create_scratch_dir(spark, 'tallies')}/quarantine"
    report = validate_counts(
        spark, table_path(data_dir, "weekly_counts"), quarantine_path, strict=strict
    )
    return report.quarantined.selectExpr(
        *COUNT_RULES, "reasons", "reasons = 'rain' AS usable"
    )


INVALID_WEEKLY_COUNTS_SQL = """
SELECT year, week, service_category, neighborhood, volume,
    concat_ws(',', IF(year BETWEEN 2000 AND 2100, NULL, 'year'), IF(week BETWEEN 1 AND 53, NULL, 'week'),
        IF(service_category <> '', NULL, 'service_category'), IF(neighborhood <> '', NULL, 'neighborhood'),
        IF(volume > 0, NULL, 'volume'), IF(isfinite(rain), NULL, 'rain')) AS reasons,
    reasons = 'rain' AS usable
FROM weekly_counts WHERE reasons <> ''"""


def request_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the opening timestamp and calendar columns of every request with a parseable opening time."""
    parsed_requests = demand.drop_invalid_dates(
        read_table(spark, data_dir, "request_log")
    )
    return demand.with_calendar_columns(
        parsed_requests.select("request_id", "opened_at")
    )


REQUEST_CALENDAR_SQL = f"""
WITH {PARSED_DATES_CTE}
SELECT request_id, opened_at, year(opened_at)::int AS year, week(opened_at)::int AS week,
    isoyear(opened_at)::int AS iso_year, month(opened_at)::int AS month,
    (isodow(opened_at) - 1)::int AS dayofweek, date_trunc('week', opened_at)::date AS week_start
FROM dated WHERE opened_at IS NOT NULL"""


def week_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests misassigned by calendar-year week keys, and compare ISO and first-Monday week start dates."""
    return demand.audit_week_keys(request_calendar(spark, data_dir))


WEEK_KEY_AUDIT_SQL = f"""
WITH keyed AS (
    SELECT *, date_trunc('week', make_date(year, 1, 4))::date + 7 * (week - 1) AS iso_monday,
        make_date(year, 1, 1) + ((8 - isodow(make_date(year, 1, 1))) % 7)::int + 7 * (week - 1) AS first_monday
    FROM ({REQUEST_CALENDAR_SQL}) WHERE year BETWEEN 2000 AND 2100)
SELECT year, week, count(*) AS n_requests, iso_monday, first_monday,
    (first_monday - iso_monday)::int AS shift_days, count(*) FILTER (week_start <> iso_monday) AS n_misfiled
FROM keyed GROUP BY ALL"""
