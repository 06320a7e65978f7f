"""Normalize requests from any source to the canonical schema."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from civicspark.functions.delimited import null_if_missing_sql
from civicspark.functions.numbers import finite
from civicspark.functions.sql_text import identifier, literal
from civicspark.functions.timestamps import format_utc_iso
from civicspark.operators.joins import broadcast_if_small
from civicspark.operators.quality import REQUEST_RULES, UNKNOWN, assert_not_null
from civicspark.operators.taxonomy import map_categories, map_categories_by_rules

Aliases = Mapping[str, str]

# Export headers mapped to canonical columns. If a file has several for one column, earlier entries take precedence.
EXPORT_ALIASES: Aliases = {
    "service request type": "service_type",
    "neighborhood": "neighbourhood",
    "local area": "neighbourhood",
    "opened": "opened_date",
    "service request open timestamp": "opened_date",
    "closed": "closed_date",
    "service request close timestamp": "closed_date",
}
FEED_ALIASES: Aliases = {
    **EXPORT_ALIASES,
    "service_name": "service_type",
    "requested_datetime": "opened_date",
}

TEXT_COLUMNS = (
    "service_type",
    "neighbourhood",
    "opened_date",
    "closed_date",
    "address",
)
COORDINATE_COLUMNS = ("latitude", "longitude")
CANONICAL_COLUMNS = TEXT_COLUMNS + COORDINATE_COLUMNS

DECIMAL_PATTERN = r"^ *[+-]?(?:\d++\.?\d*|\.\d+)(?:[eE][+-]?\d+)? *\z"


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Trim and lower-case the column names."""
    return df.toDF(*(name.strip().lower() for name in df.columns))


def alias_columns(df: DataFrame, aliases: Aliases = EXPORT_ALIASES) -> DataFrame:
    """Rename aliases to their canonical names, and pass other columns through.

    Columns that map to the same name are coalesced. Those that needed no renaming take precedence,
    followed by the aliases in their listed order.
    """
    precedence = {alias: rank for rank, alias in enumerate(aliases, start=1)}
    sources_by_target: dict[str, list[tuple[int, int]]] = {}
    for position, name in enumerate(df.columns):
        sources_by_target.setdefault(aliases.get(name, name), []).append(
            (precedence.get(name, 0), position)
        )
    coalesce_exprs = (
        f"coalesce({', '.join(f'_{position}' for _, position in sorted(sources))}) AS {identifier(name)}"
        for name, sources in sources_by_target.items()
    )
    return df.toDF(*(f"_{position}" for position in range(len(df.columns)))).selectExpr(
        *coalesce_exprs
    )


def standardize_types(df: DataFrame) -> DataFrame:
    """Cast canonical text columns to string and coordinates to double. Add missing required columns as null."""
    dtypes = dict(df.dtypes)
    updates = {
        name: expr("string(NULL)") for name in REQUEST_RULES if name not in dtypes
    }
    for name, dtype in dtypes.items():
        if name in TEXT_COLUMNS and dtype != "string":
            updates[name] = (
                format_utc_iso(name)
                if dtype == "timestamp"
                else expr(f"string({name})")
            )
        elif name in COORDINATE_COLUMNS and dtype == "string":
            parsed = f"try_cast({name} AS double)"
            updates[name] = expr(
                f"IF({name} RLIKE r'{DECIMAL_PATTERN}' AND {finite(parsed)}, {parsed}, NULL)"
            )
        elif name in COORDINATE_COLUMNS:
            updates[name] = expr(f"nanvl(double({name}), NULL)")
    return df.withColumns(updates) if updates else df


def fill_unknown(df: DataFrame) -> DataFrame:
    """Replace nulls and empty strings with ``Unknown`` in the canonical text columns that are present."""
    text_columns = [name for name in df.columns if name in TEXT_COLUMNS]
    return df.withColumns(
        {name: expr(f"IF({name} != '', {name}, '{UNKNOWN}')") for name in text_columns}
    )


def normalize_requests(
    df: DataFrame, aliases: Aliases = EXPORT_ALIASES, rules: DataFrame | None = None
) -> DataFrame:
    """Map raw requests to the canonical columns and assign a category, without dropping rows or trimming values.

    Categories come from the standard keywords, or from a city-specific ``rules`` table if one is given.
    """
    renamed = alias_columns(normalize_column_names(df), aliases)
    filled = fill_unknown(standardize_types(renamed))
    categorized = (
        map_categories(filled)
        if rules is None
        else map_categories_by_rules(filled, rules).drop("rule_id")
    )
    return assert_not_null(categorized, "category")


def resolve_header_aliases(
    headers: DataFrame, aliases: Aliases = EXPORT_ALIASES
) -> DataFrame:
    """Return one row per header field, with its target column and its precedence among that column's fields."""
    return (
        _with_ranked_fields(headers, aliases)
        .selectExpr("file_name", "headers", "ranked", "inline(ranked)")
        .selectExpr(
            "file_name",
            "position + 1 AS field_no",
            "headers[position] AS header",
            "name AS column_name",
            f"int(array_position({_field_positions_sql('name')}, position)) AS precedence",
        )
    )


def align_records(
    lines: DataFrame, headers: DataFrame, aliases: Aliases = EXPORT_ALIASES
) -> DataFrame:
    """Map lines from files with different layouts to the canonical columns, using each file's own header.

    Unrecognized columns go into the ``other_columns`` map, so the output schema is the same for every delivery.
    ``overlong`` flags lines that have more fields than their header.
    """
    canonical_sql = ", ".join(map(literal, CANONICAL_COLUMNS))
    layouts = _with_ranked_fields(
        headers.filter("headers IS NOT NULL"), aliases
    ).selectExpr(
        "file_name",
        "size(headers) AS width",
        *(
            f"{_field_positions_sql(literal(name))} AS {name}_at"
            for name in CANONICAL_COLUMNS
        ),
        f"""map_from_entries(transform(
            array_except(ranked.name, array({canonical_sql})), other -> (other, {_field_positions_sql("other")})
        )) AS others_at""",
    )
    return lines.join(broadcast_if_small(layouts), "file_name").selectExpr(
        "file_name AS source_file",
        *(
            f"{_first_non_missing_sql(f'{name}_at')} AS {name}"
            for name in CANONICAL_COLUMNS
        ),
        f"transform_values(others_at, (name, positions) -> {_first_non_missing_sql('positions')}) AS other_columns",
        "size(fields) > width AS overlong",
    )


def _with_ranked_fields(headers: DataFrame, aliases: Aliases) -> DataFrame:
    """Add ``ranked``: each header field's target column name and position, sorted by name and then precedence."""
    alias_array = f"CAST(array({', '.join(map(literal, aliases))}) AS array<string>)"
    target_array = (
        f"CAST(array({', '.join(map(literal, aliases.values()))}) AS array<string>)"
    )
    ranked_sql = rf"""
        sort_array(transform(
            transform(headers, header -> lower(regexp_replace(header, r'(?U)^\s+|\s+\z', ''))),
            (cleaned, i) -> struct(
                coalesce(get({target_array}, int(array_position({alias_array}, cleaned)) - 1), cleaned) AS name,
                array_position({alias_array}, cleaned) AS alias_rank,
                i AS position)))"""
    return headers.withColumn("ranked", expr(ranked_sql))


def _field_positions_sql(name: str) -> str:
    return f"filter(ranked, field -> field.name = {name}).position"


def _first_non_missing_sql(positions: str) -> str:
    """Return SQL for the first non-missing field at ``positions``, with a fast path for the usual single position."""
    single_value = null_if_missing_sql(f"get(fields, get({positions}, 0))")
    all_values = f"transform({positions}, i -> {null_if_missing_sql('get(fields, i)')})"
    return f"IF(size({positions}) > 1, get(array_compact({all_values}), 0), {single_value})"
