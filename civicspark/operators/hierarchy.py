"""Hierarchical weekly time series at four levels: city, neighbourhood, category and category-neighbourhood pair.

A *node* is identified by ``level``, ``category`` and ``neighbourhood``, with null for any dimension it aggregates
over. A *series* has one row per node and week ``ds``, with the volume in ``y``. The valid date range limits a node
to a few thousand rows, so per-node windows and model fits are safe at any input size.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from civicspark.functions.numbers import finite
from civicspark.functions.sql_text import identifier
from civicspark.functions.weeks import iso_week_start
from civicspark.operators.joins import BROADCAST_THRESHOLD_BYTES
from civicspark.operators.quality import (
    COUNT_RULES,
    DataQualityError,
    filter_valid_rows,
    enforce_schema,
)
from civicspark.schemas import WEEKLY_COUNTS_SCHEMA

Rollup = Literal["sum", "mean"]

LEAF_KEYS = ("category", "neighbourhood")
NODE_KEYS = ("level", *LEAF_KEYS)

# A node needs strictly more than this many weeks of history to be trained.
MIN_WEEKS = 100
INSUFFICIENT_HISTORY = "insufficient_history"

# Metadata key on the ``year`` column that records whether it holds calendar or ISO years.
YEAR_BASIS = "year_basis"

_ALWAYS_AVAILABLE = ("lag_mean", "rain_mm")
_FEATURE_COLUMN_MAPPING = {
    "category": "service_category",
    "neighbourhood": "neighborhood",
    "rain_mm": "rain",
}
_WEEKLY_AGGREGATES = ("sum(volume) AS y", "nvl(avg(rain), 0D) AS rain_mm")
_CATEGORIES_PER_BLOCK = 256


def conform_weekly_counts(df: DataFrame) -> DataFrame:
    """Conform a training input (weekly counts or the feature table) to the weekly counts schema."""
    if (
        "year" in df.columns
        and df.schema["year"].metadata.get(YEAR_BASIS) == "calendar"
    ):
        raise DataQualityError(
            "weeks keyed by calendar year can't be dated; build the features on the iso basis"
        )
    renames = {
        source: target
        for source, target in _FEATURE_COLUMN_MAPPING.items()
        if target not in df.columns
    }
    return enforce_schema(df.withColumnsRenamed(renames), WEEKLY_COUNTS_SCHEMA)


def build_weekly_panel(df: DataFrame) -> DataFrame:
    """Return a training input's valid rows, with the week's Monday as ``ds`` and non-finite ``rain`` set to null."""
    return (
        filter_valid_rows(conform_weekly_counts(df), COUNT_RULES)
        .withColumnsRenamed(
            {"service_category": "category", "neighborhood": "neighbourhood"}
        )
        .withColumns(
            {
                "ds": iso_week_start(),
                "rain": F.expr(f"IF({finite('rain')}, rain, NULL)"),
            }
        )
    )


def aggregate_levels(
    df: DataFrame, group_by: Sequence[str], *agg_exprs: str
) -> DataFrame:
    """Aggregate leaf-level rows to all four hierarchy levels in one pass and one shuffle, using grouping sets."""
    grouping_sets = [
        [*group_by, *LEAF_KEYS],
        [*group_by, "category"],
        [*group_by, "neighbourhood"],
        [*group_by],
    ]
    level = F.expr(
        "array('leaf', 'category', 'neighbourhood', 'global')[int(grouping_id())] AS level"
    )
    nodes = df.groupingSets(grouping_sets, *group_by, *LEAF_KEYS).agg(
        level, *map(F.expr, agg_exprs)
    )
    return nodes.select(
        *NODE_KEYS, *(name for name in nodes.columns if name not in NODE_KEYS)
    )


def build_leaf_series(panel: DataFrame) -> DataFrame:
    """Build the series for each category-neighbourhood pair, summing the volumes of rows for the same week."""
    return panel.groupBy(*LEAF_KEYS, "ds").agg(*map(F.expr, _WEEKLY_AGGREGATES))


def build_node_series(
    panel: DataFrame, rollup: Rollup = "sum", inputs: Sequence[str] = ()
) -> DataFrame:
    """Build the series for every node, with its mean ``rain_mm``. This is the input to all models.

    ``y`` is the node's total volume or, with the ``mean`` rollup, the mean over its ``n_cells`` leaves. Additional
    model ``inputs`` must be numeric columns of the panel and are averaged in the same way as rain.
    """
    extra_inputs = [
        name for name in dict.fromkeys(inputs) if name not in _ALWAYS_AVAILABLE
    ]
    if extra_inputs:
        panel = enforce_schema(
            panel, ", ".join(f"{identifier(name)} double" for name in extra_inputs)
        )
    input_exprs = {
        name: f"IF({finite(identifier(name))}, {identifier(name)}, NULL)"
        for name in extra_inputs
    }
    if rollup == "mean":
        return (
            build_hierarchy_series(panel, input_exprs)
            .withColumn("y", col("y_mean"))
            .drop("y_mean")
        )
    if rollup != "sum":
        raise ValueError(f"unknown rollup {rollup!r}")
    mean_exprs = (
        f"nvl(avg({expr}), 0D) AS {identifier(name)}"
        for name, expr in input_exprs.items()
    )
    return aggregate_levels(panel, ["ds"], *_WEEKLY_AGGREGATES, *mean_exprs)


def build_hierarchy_series(
    panel: DataFrame, input_exprs: Mapping[str, str] | None = None
) -> DataFrame:
    """Build the series for every node, with each week's number of contributing leaves and their mean volume.

    ``input_exprs`` maps output column names to SQL expressions that are averaged in the same way as rain.
    """
    avg_inputs = {
        identifier(name): expr
        for name, expr in {"rain_mm": "rain", **(input_exprs or {})}.items()
    }
    leaf_totals = panel.groupBy(*LEAF_KEYS, "ds").agg(
        F.expr("sum(volume) AS volume"),
        *(
            F.expr(f"struct(sum({expr}) AS total, count({expr}) AS n) AS {name}")
            for name, expr in avg_inputs.items()
        ),
    )
    return aggregate_levels(
        leaf_totals,
        ["ds"],
        "sum(volume) AS y",
        "count(*) AS n_cells",
        "sum(volume) / count(*) AS y_mean",
        *(
            f"nvl(try_divide(sum({name}.total), sum({name}.n)), 0D) AS {name}"
            for name in avg_inputs
        ),
    )


def get_distinct_nodes(panel: DataFrame) -> DataFrame:
    """Return the distinct nodes that have data in the panel."""
    return aggregate_levels(panel, [])


def node_level() -> Column:
    """Derive a node's ``level`` from which of ``category`` and ``neighbourhood`` are null."""
    return F.expr("""
        CASE
            WHEN category IS NULL AND neighbourhood IS NULL THEN 'global'
            WHEN category IS NULL THEN 'neighbourhood'
            WHEN neighbourhood IS NULL THEN 'category'
            ELSE 'leaf'
        END AS level""")


def node_key() -> Column:
    """Return a human-readable node label. Labels can collide, so use ``NODE_KEYS`` as the join key instead."""
    return F.expr("""
        CASE level
            WHEN 'global' THEN 'global'
            WHEN 'neighbourhood' THEN 'neigh_' || neighbourhood
            WHEN 'category' THEN 'cat_' || category
            ELSE category || '_' || neighbourhood
        END""")


def build_leaf_grid(nodes: DataFrame) -> DataFrame:
    """Build a leaf node for every combination of category and neighbourhood in ``nodes``, with or without data.

    Categories are hashed into blocks of a few hundred, and each neighbourhood is joined to every block. The blocks
    are broadcast if their total size is small; otherwise the block ID spreads the shuffle join across tasks.
    Neither dimension has to fit in a single task.
    """
    categories = nodes.filter("level = 'category'")
    n_categories, n_bytes = categories.selectExpr(
        "count(*)", "nvl(sum(16 + octet_length(category)), 0)"
    ).collect()[0]
    n_blocks = max(1, math.ceil(n_categories / _CATEGORIES_PER_BLOCK))
    blocks = categories.groupBy(
        F.expr(f"pmod(hash(category), {n_blocks}) AS block")
    ).agg(F.expr("collect_list(category) AS categories"))
    return (
        nodes.filter("level = 'neighbourhood'")
        .selectExpr("neighbourhood", f"explode(sequence(0, {n_blocks - 1})) AS block")
        .join(
            broadcast(blocks) if n_bytes <= BROADCAST_THRESHOLD_BYTES else blocks,
            "block",
        )
        .selectExpr(
            "'leaf' AS level", "explode(categories) AS category", "neighbourhood"
        )
    )


def find_missing_leaves(nodes: DataFrame) -> DataFrame:
    """Return the category-neighbourhood pairs missing from ``nodes``, with ``n_weeks`` set to 0."""
    leaves = nodes.filter("level = 'leaf'")
    return (
        build_leaf_grid(nodes)
        .join(leaves, list(LEAF_KEYS), "left_anti")
        .selectExpr(*NODE_KEYS, "0L AS n_weeks")
    )


def compute_node_spans(series: DataFrame) -> DataFrame:
    """Return each node's week count and its first and last week."""
    return series.groupBy(*NODE_KEYS).agg(
        F.expr("count(*) AS n_weeks"),
        F.expr("min(ds) AS first_ds"),
        F.expr("max(ds) AS last_ds"),
    )


def check_min_history(spans: DataFrame, min_weeks: int = MIN_WEEKS) -> DataFrame:
    """Return all nodes, including empty leaves, with a ``status`` showing whether each has enough training history."""
    status = F.expr(
        f"IF(n_weeks > {min_weeks}, 'trainable', '{INSUFFICIENT_HISTORY}') AS status"
    )
    return spans.unionByName(
        find_missing_leaves(spans), allowMissingColumns=True
    ).select(
        *NODE_KEYS,
        node_key().alias("node_key"),
        "n_weeks",
        "first_ds",
        "last_ds",
        status,
    )
