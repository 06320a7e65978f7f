"""Join helpers that handle skewed keys and lookup tables too large to broadcast."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

BROADCAST_THRESHOLD_BYTES = 128 * 2**20


def broadcast_if_small(
    lookup: DataFrame, max_bytes: int = BROADCAST_THRESHOLD_BYTES
) -> DataFrame:
    """Add a broadcast hint to a lookup table if its estimated size is at most ``max_bytes``.

    Estimating the size runs a job, so the lookup should be materialized. Hinting up front avoids shuffling the
    large side. A larger lookup uses a shuffle join, where adaptive query execution splits skewed partitions.
    """
    size_bytes = lookup.selectExpr("sum(octet_length(to_json(struct(*))))").collect()[
        0
    ][0]
    return broadcast(lookup) if (size_bytes or 0) <= max_bytes else lookup


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns.

    A null-safe join does not share its shuffle with an upstream or downstream aggregation. This lets adaptive
    query execution split skewed partitions, which it will not do when the shuffle is shared.
    """
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"{key} <=> {right_key}" for key, right_key in right_keys.items())
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )
