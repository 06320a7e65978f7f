"""Parsing of delimited lines whose number of fields is not known in advance.

Spark's CSV reader needs one schema for all files, and can't distinguish an empty extra field from an absent one.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import expr

from civicspark.functions.sql_text import identifier, literal

# Placeholders that exported files use for missing values.
MISSING_MARKERS = ("", "NA", "N/A", "n/a", "#N/A", "<NA>", "NULL", "null", "NaN", "nan")


def split_fields(column: str, delimiter: str, multiline: bool = False) -> Column:
    """Split a record into fields. Double-quoted fields may contain delimiters, and escape a quote by doubling it.

    Records may contain newlines only if ``multiline`` is set, which uses a slower expression.
    """
    if len(delimiter) != 1:
        raise ValueError(f"the delimiter must be one character, not {delimiter!r}")
    line = identifier(column)
    delimiter_pattern = re.escape(delimiter)
    if multiline:
        field_pattern = rf'{delimiter_pattern}("(?:[^"]++|"")*+"(?={delimiter_pattern}|\z)|[^{delimiter_pattern}]*+)'
        return expr(
            f"""
            transform(
                regexp_extract_all({literal(delimiter)} || {line}, {literal(field_pattern)}),
                field -> IF(field LIKE '"%"', replace(substr(field, 2, length(field) - 2), '""', '"'), field))"""
        )
    # A single line can't contain a newline, so it is a safe replacement for each unquoted delimiter.
    field_start_pattern = (
        rf'{delimiter_pattern}(?:"((?:[^"]++|"")*+)"(?={delimiter_pattern}|\z))?'
    )
    newline_delimited = rf"substr(regexp_replace({literal(delimiter)} || {line}, {literal(field_start_pattern)}, '\n$1'), 2)"
    return expr(rf"""
        IF(contains({line}, '"'),
           split(replace({newline_delimited}, '""', '"'), '\n'),
           split({line}, {literal(delimiter_pattern)}))""")


def null_if_missing_sql(field: str) -> str:
    """Return SQL that replaces missing-value markers in a field with null."""
    markers = ", ".join(map(literal, MISSING_MARKERS))
    return f"IF({field} IN ({markers}), NULL, {field})"
