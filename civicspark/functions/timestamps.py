"""Timestamp parsing and formatting in UTC, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, translate

from civicspark.functions.sql_text import identifier

SECONDS_PER_DAY = 86_400

_YEAR_PATTERN = r"(?!0000)\d{4}"
_HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
ISO_PATTERN = rf"^{_YEAR_PATTERN}-\d\d-\d\d(?:[T ]{_HOUR_MINUTE_PATTERN}:[0-5]\d(?:\.\d{{1,6}})?(?:Z|[+-]{_HOUR_MINUTE_PATTERN})?)?\z"
US_PATTERN = rf"^(\d\d)/(\d\d)/({_YEAR_PATTERN})\z"


def parse_timestamp(column: str) -> Column:
    """Parse a string column as a timestamp, returning null for malformed or invalid values.

    Accepts ``MM/dd/yyyy`` and ``yyyy-MM-dd``, ignoring surrounding spaces. The latter may be followed by a time,
    fractional seconds and a UTC offset. The time defaults to midnight and the time zone to UTC.

    Once a pattern has matched, the fields are extracted by byte position. A cast would apply the session
    time zone and look up each row's offset, at twice the cost.
    """
    text = f"trim({identifier(column)})"

    def substring_sql(start: int, length: int) -> str:
        return f"string(substr(binary({text}), {start}, {length}))"

    def hhmm_seconds_sql(start: int) -> str:
        return f"(int({substring_sql(start, 2)}) * 3600 + int({substring_sql(start + 3, 2)}) * 60)"

    def midnight_epoch_sql(date_text: str) -> str:
        return f"unix_date(try_cast({date_text} AS date)) * {SECONDS_PER_DAY}L"

    utc_offset = f"CASE {substring_sql(-6, 1)} WHEN '-' THEN -{hhmm_seconds_sql(-5)} WHEN '+' THEN {hhmm_seconds_sql(-5)} ELSE 0 END"
    seconds = f"IF(octet_length({text}) > 10, {hhmm_seconds_sql(12)} + int({substring_sql(18, 2)}) - {utc_offset}, 0)"
    micros = rf"IF(contains({text}, '.'), int(rpad(regexp_extract({text}, r'\.(\d+)'), 6, '0')), 0)"
    us_date_as_iso = f"concat_ws('-', {substring_sql(7, 4)}, {substring_sql(1, 2)}, {substring_sql(4, 2)})"
    return expr(f"""
        CASE
            WHEN {text} RLIKE r'{ISO_PATTERN}'
                THEN timestamp_micros(({midnight_epoch_sql(text)} + {seconds}) * 1000000 + {micros})
            WHEN {text} RLIKE r'{US_PATTERN}' THEN timestamp_seconds({midnight_epoch_sql(us_date_as_iso)})
        END""")


def to_utc_date(column: str) -> Column:
    """Return the UTC date of a timestamp."""
    return expr(
        f"date_from_unix_date(int(floor(unix_seconds({identifier(column)}) / {SECONDS_PER_DAY})))"
    )


def format_utc_iso(column: str) -> Column:
    """Format a timestamp as ISO 8601, such as ``2025-06-03T10:15:00Z``, truncating fractional seconds."""
    utc_ntz = f"timestamp_ntz'1970-01-01' + unix_seconds({identifier(column)}) * INTERVAL 1 SECOND"
    return expr(f"replace(string({utc_ntz}), ' ', 'T') || 'Z'")


def format_utc_compact(column: str) -> Column:
    """Format a timestamp for use in file names, such as ``20250603T101500Z``."""
    return translate(format_utc_iso(column), "-:", "")
