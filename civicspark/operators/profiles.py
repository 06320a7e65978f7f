"""Column profiling for raw files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, struct, xxhash64

from civicspark.operators.normalize import DECIMAL_PATTERN

_FIELD_KEYS = ("file_name", "field_no")
_INTEGER_PATTERN = r"^ *[+-]?\d++ *\z"


def column_profiles(records: DataFrame, fields: DataFrame) -> DataFrame:
    """Profile each file's header fields: ``inferred_type`` and non-null, missing, distinct and numeric value counts.

    ``records`` must have ``file_name`` and ``field_values``. Values are pre-aggregated before the shuffle and are
    part of the shuffle key, so parallelism for a large file scales with its number of distinct values. A compact
    field key reduces the shuffle size.
    """
    field_key = _field_key(fields).alias("field_key")
    counts = (
        records.filter("file_name IS NOT NULL")
        .selectExpr("file_name", "posexplode(field_values) AS (position, value)")
        .withColumn("field_no", expr("position + 1"))
        .groupBy("value", field_key)
        .count()
        .groupBy("field_key")
        .agg(
            expr("sum(count) FILTER (WHERE value IS NOT NULL) AS n_values"),
            expr("sum(count) FILTER (WHERE value IS NULL) AS n_missing"),
            expr("count(value) AS n_distinct"),
            expr(
                f"sum(count) FILTER (WHERE value RLIKE r'{DECIMAL_PATTERN}') AS n_numeric"
            ),
            expr(
                f"sum(count) FILTER (WHERE value RLIKE r'{_INTEGER_PATTERN}') AS n_whole"
            ),
        )
    )
    type_sql = "CASE n_values WHEN 0 THEN 'empty' WHEN n_whole THEN 'integer' WHEN n_numeric THEN 'decimal' ELSE 'text' END"
    field_stats = (
        fields.select("*", field_key).join(counts, "field_key", "left").fillna(0)
    )
    return field_stats.withColumn("inferred_type", expr(type_sql)).select(
        *_FIELD_KEYS,
        "header",
        "column_name",
        "inferred_type",
        "n_values",
        "n_missing",
        "n_distinct",
        "n_numeric",
    )


def _field_key(fields: DataFrame) -> Column:
    """Return a unique key per field: a 64-bit hash, or a struct of file name and field number if any hashes collide."""
    hash_key = xxhash64("file_name", col("field_no").cast("int"))
    collisions = fields.groupBy(hash_key).count().filter("count > 1")
    return hash_key if collisions.isEmpty() else struct(*_FIELD_KEYS)
