"""Explicit input table schemas, for file formats and streaming sources that don't provide one."""

REQUEST_LOG_SCHEMA = """
    request_id bigint, service_type string, neighbourhood string, opened_date string, closed_date string,
    address string, latitude double, longitude double, channel string, source_file string,
    received_at timestamp"""

REQUEST_FEED_SCHEMA = """
    service_request_id bigint, service_name string, status string, requested_datetime timestamp,
    updated_datetime timestamp, address string, neighborhood string, latitude double, longitude double"""

FEED_DOWNLOADS_SCHEMA = f"{REQUEST_FEED_SCHEMA}, fetched_at timestamp"

BUDGET_SCHEMA = "fiscal_year int, department string, program string, budget bigint"

WEEKLY_COUNTS_SCHEMA = "year int, week int, service_category string, neighborhood string, volume bigint, rain double"

FORECAST_LOG_SCHEMA = "run_id bigint, ds date, y double, yhat double, yhat_lower double, yhat_upper double"
