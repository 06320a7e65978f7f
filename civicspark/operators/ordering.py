"""Row numbering and top-N selection that avoid moving a whole table or group into a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, monotonically_increasing_id

from civicspark.session import materialize

# Number of low bits in which monotonically_increasing_id stores the row index within a partition.
_ROW_BITS = 33


def with_global_row_number(sorted_df: DataFrame, output_col: str) -> DataFrame:
    """Add consecutive row numbers, starting at 1, to a sorted DataFrame.

    A sort range-partitions the data, so each partition is numbered independently and only the partition sizes are
    collected to compute offsets. The data is materialized first because sorting again could change the boundaries.
    """
    indexed_df = materialize(sorted_df.withColumn("_id", monotonically_increasing_id()))
    partition_id = f"int(shiftright(_id, {_ROW_BITS}))"
    row_counts = dict(indexed_df.groupBy(expr(partition_id)).count().collect())
    offsets = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=1,
    )
    offset_sql = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_id}]"
    )
    return indexed_df.withColumn(
        output_col, expr(f"{offset_sql} + (_id & {2**_ROW_BITS - 1})")
    ).drop("_id")


def get_top_n(
    df: DataFrame, value_col: str, label_col: str, limit: int, rank_col: str
) -> DataFrame:
    """Return the top ``limit`` rows by ``value_col``, ranked from 1, breaking ties by ascending ``label_col``."""
    top_df = df.orderBy(desc(value_col), label_col).limit(limit)
    sorted_rows_sql = f"sort_array(collect_list(struct(-{value_col}, {label_col}, struct(*) AS row))).row AS leaders"
    return (
        top_df.selectExpr(sorted_rows_sql)
        .selectExpr("posexplode(leaders)")
        .selectExpr(f"pos + 1 AS {rank_col}", "col.*")
    )


def select_best_candidate(
    candidates: DataFrame, keys: Sequence[str], score: str, tie_break: str
) -> DataFrame:
    """Return the row with the lowest ``score`` in each group, breaking ties by the lowest ``tie_break``.

    A null score marks a failed candidate, which is selected only if all candidates failed. ``n_candidates``
    counts the non-null scores.
    """
    value_cols = ", ".join(name for name in candidates.columns if name not in keys)
    best_row_sql = f"min_by(struct({value_cols}), struct(isnull({score}), {score}, {tie_break})) AS winner"
    best_df = candidates.groupBy(*keys).agg(
        expr(best_row_sql), expr(f"count({score}) AS n_candidates")
    )
    return best_df.select(*keys, "winner.*", "n_candidates")
