"""Data quality rules. A rule is a named SQL predicate that valid rows satisfy; a null result counts as a failure."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count_if, expr, raise_error
from pyspark.sql.types import (
    AtomicType,
    DataType,
    IntegralType,
    NumericType,
    StringType,
    StructType,
)

from civicspark.functions.numbers import finite
from civicspark.functions.sql_text import identifier, literal
from civicspark.functions.weeks import MIN_YEAR, MAX_YEAR

Rules = Mapping[str, str]

UNKNOWN = "Unknown"


class DataQualityError(ValueError):
    """Raised when data fails a mandatory quality check."""


def is_present_sql(column: str) -> str:
    """Return a SQL predicate that is true if a string column is not null, empty or the ``Unknown`` placeholder."""
    return f"({column} IS NOT NULL AND {column} NOT IN ('', '{UNKNOWN}'))"


REQUEST_RULES: Rules = {
    name: is_present_sql(name)
    for name in ("service_type", "neighbourhood", "opened_date")
}


def build_weekly_rules(
    category_col: str = "category", neighbourhood_col: str = "neighbourhood"
) -> Rules:
    """Build the validation rules for a weekly table, keyed by column name."""
    return {
        "year": f"year BETWEEN {MIN_YEAR} AND {MAX_YEAR}",
        "week": "week BETWEEN 1 AND 53",
        category_col: f"{category_col} != ''",
        neighbourhood_col: f"{neighbourhood_col} != ''",
        "volume": "volume > 0",
    }


FEATURE_RULES = build_weekly_rules()
COUNT_RULES = build_weekly_rules("service_category", "neighborhood")
TRAINING_RULES: Rules = {**COUNT_RULES, "rain": finite("rain")}


def passes_rules_sql(rules: Rules) -> str:
    """Return a SQL predicate that is true if a row passes all rules."""
    return " AND ".join(f"({predicate})" for predicate in rules.values())


def reasons(rules: Rules) -> Column:
    """Return the comma-separated names of the rules a row fails, in rule order, or an empty string if it is valid."""
    failed_rules = (
        f"IF({predicate}, NULL, {literal(name)})" for name, predicate in rules.items()
    )
    return expr(f"concat_ws(',', {', '.join(failed_rules)})")


def filter_valid_rows(df: DataFrame, rules: Rules) -> DataFrame:
    """Return the rows that pass all rules."""
    return df.filter(passes_rules_sql(rules))


def filter_invalid_rows(df: DataFrame, rules: Rules) -> DataFrame:
    """Return the rows that fail at least one rule, with the failed rules listed in ``reasons``."""
    return df.filter(f"({passes_rules_sql(rules)}) IS NOT TRUE").withColumn(
        "reasons", reasons(rules)
    )


def assert_not_null(df: DataFrame, column: str) -> DataFrame:
    """Add a lazy null check that fails any job reading a null from ``column``, without an extra scan."""
    return df.withColumn(
        column, coalesce(column, raise_error(f"null found in {column}"))
    )


def enforce_schema(df: DataFrame, schema: str) -> DataFrame:
    """Cast the columns in ``schema`` to their declared types, raising if one is missing or cannot be cast.

    The data is scanned only if a column's type differs from its declared type.
    """
    actual_types = {field.name: field.dataType for field in df.schema}
    expected_types = {
        field.name: field.dataType for field in StructType.fromDDL(schema)
    }
    missing_columns = [name for name in expected_types if name not in actual_types]
    if missing_columns:
        raise DataQualityError(
            f"required columns are absent: {', '.join(missing_columns)}"
        )

    casts = {
        name: dtype
        for name, dtype in expected_types.items()
        if actual_types[name] != dtype
    }
    if not casts:
        return df
    invalid_counts = df.select(
        [
            count_if(_is_invalid_cast(name, actual_types[name], dtype))
            for name, dtype in casts.items()
        ]
    )
    errors = [
        f"{count} values of {name} are not {dtype.simpleString()}"
        for (name, dtype), count in zip(
            casts.items(), invalid_counts.first(), strict=True
        )
        if count
    ]
    if errors:
        raise DataQualityError("; ".join(errors))
    return df.withColumns(
        {name: col(identifier(name)).cast(dtype) for name, dtype in casts.items()}
    )


def _is_invalid_cast(name: str, source_type: DataType, target_type: DataType) -> Column:
    value = col(identifier(name))
    castable_types = (
        (NumericType, StringType)
        if isinstance(target_type, NumericType)
        else AtomicType
    )
    if not isinstance(source_type, castable_types):
        return value.isNotNull()
    cast_failed = value.isNotNull() & value.try_cast(target_type).isNull()
    if isinstance(target_type, IntegralType) and isinstance(source_type, NumericType):
        return cast_failed | (value.try_cast(target_type) != value)
    return cast_failed
