"""Helpers for adding result columns to DataFrames with arbitrary column names and null or duplicate ids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, xxhash64

from civicspark.functions.reuse import compute_once
from civicspark.operators.joins import broadcast_if_small
from civicspark.session import materialize

# Join key for per-document results. The hash distinguishes different texts that share an id.
DOCUMENT_KEY = ("doc_id", "text_hash")

_LOOKUP_BYTES = 32 * 2**20


def text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column).cast("string"), lit(""))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select each row's ``DOCUMENT_KEY`` and text, replacing null texts with empty strings."""
    return docs.select(
        col("doc_id").cast("long"),
        xxhash64(text_or_empty()).alias("text_hash"),
        text_or_empty().alias("text"),
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(
    df: DataFrame, struct_col: Column, field_names: Sequence[str]
) -> DataFrame:
    """Evaluate a struct once per row and flatten it into columns, replacing any existing ones in ``field_names``."""
    temp_col = unique_column_name(df, "_record")
    return (
        df.withColumn(temp_col, compute_once(struct_col))
        .drop(*field_names)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )


def join_findings(docs: DataFrame, findings: DataFrame) -> tuple[DataFrame, str]:
    """Left-join a table of ``DOCUMENT_KEY`` plus one result column. Return the join and that column's new name."""
    id_col, hash_col, result_col = (
        unique_column_name(docs, name) for name in ("_doc_id", "_text_hash", "_found")
    )
    join_condition = col("doc_id").eqNullSafe(col(id_col)) & (
        xxhash64(text_or_empty()) == col(hash_col)
    )
    return (
        docs.join(
            findings.toDF(id_col, hash_col, result_col), join_condition, "left"
        ).drop(id_col, hash_col),
        result_col,
    )


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize a lookup table and mark it for broadcast if it is small, to avoid shuffling the texts in a join."""
    return small_side(materialize(df))


def small_side(materialized_df: DataFrame) -> DataFrame:
    """Mark a materialized DataFrame for broadcast if its measured size is within ``_LOOKUP_BYTES``."""
    return broadcast_if_small(materialized_df, _LOOKUP_BYTES)
