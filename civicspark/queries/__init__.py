"""Predefined queries over a directory of Parquet tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that run a write job use a scratch directory and return the written data; ``civicspark.plans``
exposes the same jobs with configurable output paths. A constant ending in ``_SQL`` is an independent DuckDB
reference implementation of its query, and the tests compare the two results.
"""

TOPICS = (
    "landing",
    "cleaning",
    "loads",
    "demand",
    "weather",
    "series",
    "baselines",
    "models",
    "stored_models",
    "forecast_runs",
    "alerts",
    "reports",
)
