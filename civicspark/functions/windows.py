"""SQL window clauses for time series."""

from __future__ import annotations

from collections.abc import Sequence

UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def over(keys: Sequence[str], order_by: str = "", frame: str = "") -> str:
    """Return a SQL ``OVER`` clause partitioned by ``keys``.

    Keys are conventionally listed from coarse to fine. They are reversed here, because Spark's sort is
    fastest when its first key has high cardinality.
    """
    order_clause = f"ORDER BY {order_by} {frame}" if order_by else ""
    return f"OVER (PARTITION BY {', '.join(reversed(keys))} {order_clause})"
