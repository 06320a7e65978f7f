"""Optimizer barrier that prevents Spark from re-evaluating an expensive expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def compute_once(expr: Column) -> Column:
    """Wrap a new column's expression so that it is evaluated once per row, however often the column is referenced.

    The optimizer inlines a plain expression into every filter and lambda that references it. It never inlines
    the output of a generator, so the expression is wrapped in a single-element ``explode``.
    """
    return explode(array(expr))
