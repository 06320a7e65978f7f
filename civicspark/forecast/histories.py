"""Node histories: one row per node, with its time series in a chronologically sorted ``weeks`` array.

This makes a model fit a function of one row, and a fold or holdout set an array slice. The supported date range
limits the array to a few thousand entries. Weeks with ``n_cells`` represent that many leaves and are weighted by it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import broadcast, collect_list, expr, sort_array, struct

from civicspark.operators.hierarchy import LEAF_KEYS, MIN_WEEKS, NODE_KEYS, node_level
from civicspark.operators.series import with_lag_mean
from civicspark.operators.splits import N_FOLDS, fold_size_sql, training_size_sql
from civicspark.session import compute_num_partitions, materialize

TRAINING_WEEKS_SQL = "slice(weeks, 1, n_train)"
TEST_WEEKS_SQL = "slice(weeks, n_train + 1, n_test)"
# All weeks but the first, which has no lagged mean.
LAGGED_WEEKS_SQL = "slice(weeks, 2, size(weeks))"

# Single-column join key for a node. Struct equality is null-safe, so a join can reuse a partitioning on this key.
NODE_KEY_SQL = f"struct({', '.join(LEAF_KEYS)}) AS node"

MODELS_PER_TASK = 5000

_SHARDS_PER_TASK = 8
# Grouping key for model counts. Colliding nodes are counted together, which at worst gives them unnecessary shards.
_NODE_HASH_SQL = "xxhash64(string(category), string(neighbourhood)) AS node_hash"


@dataclass(frozen=True)
class ShardPlan:
    """Salting plan that distributes models evenly over ``tasks`` partitions, even if one node has most of them.

    The models of each skewed node, listed in ``crowded``, are split into shards several times smaller than a
    partition. Every other node has a single shard.
    """

    tasks: int
    crowded: DataFrame | None

    @property
    def keys(self) -> list[str]:
        return ["node"] if self.crowded is None else ["node", "share_no"]

    def deal(self, models: DataFrame) -> DataFrame:
        """Assign each model to a shard and repartition by shard."""
        return self._partitioned(models, "pmod(hash(model_id), nvl(n_shares, 1))")

    def supply(self, df: DataFrame) -> DataFrame:
        """Replicate each node's rows to all of its shards and repartition by shard."""
        return self._partitioned(df, "explode(sequence(0, nvl(n_shares, 1) - 1))")

    def _partitioned(self, df: DataFrame, salt_sql: str) -> DataFrame:
        partition_cols = [struct(*LEAF_KEYS)]
        if self.crowded is not None:
            with_shard_counts = df.selectExpr("*", _NODE_HASH_SQL).join(
                self.crowded, "node_hash", "left"
            )
            df = with_shard_counts.selectExpr("*", f"{salt_sql} AS share_no").drop(
                *self.crowded.columns
            )
            partition_cols.append("share_no")
        # Build the key struct after the shuffle, because the separate key columns take less space.
        return (
            df.repartition(self.tasks, *partition_cols)
            .selectExpr("*", NODE_KEY_SQL)
            .drop(*LEAF_KEYS)
        )


def plan_model_shards(models: DataFrame, *, packing: bool = False) -> ShardPlan:
    """Count the models per node to choose the number of partitions and the shards per skewed node.

    With ``packing``, the same tasks also aggregate entire series into histories, so the partition count is at least
    ``spark.sql.shuffle.partitions``.
    """
    spark = models.sparkSession
    observation = Observation()
    metrics = expr("nvl(sum(count), 0) AS n_models"), expr("nvl(max(count), 0) AS most")
    model_counts = materialize(
        models.groupBy(expr(_NODE_HASH_SQL)).count().observe(observation, *metrics)
    )
    n_models = observation.get["n_models"]
    max_per_node = observation.get["most"]
    n_partitions = compute_num_partitions(spark, n_models / MODELS_PER_TASK)
    shard_size = 1 + n_models // (_SHARDS_PER_TASK * n_partitions)
    if packing:
        n_partitions = max(
            n_partitions, int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
    if max_per_node <= shard_size:
        return ShardPlan(n_partitions, None)
    # Safe to broadcast: the number of nodes exceeding the shard size is below the target shard count.
    skewed_nodes = model_counts.filter(f"count > {shard_size}").selectExpr(
        "node_hash", f"ceil(count / {shard_size}) AS n_shares"
    )
    return ShardPlan(n_partitions, broadcast(skewed_nodes))


def build_node_histories(
    series: DataFrame, *, lagged: bool = False, shares: ShardPlan | None = None
) -> DataFrame:
    """Aggregate each node's series into one materialized row. With ``lagged``, each week also includes ``lag_mean``.

    If ``shares`` is given, the series is aggregated once per shard instead and is not materialized. That result is
    meant for a single call to ``join_sharded_histories`` with the same shard plan.
    """
    weeks = with_lag_mean(series) if lagged else series
    value_cols = [name for name in weeks.columns if name not in (*NODE_KEYS, "ds")]
    agg_exprs = expr("count(*) AS n_weeks"), sort_array(
        collect_list(struct("ds", *value_cols))
    ).alias("weeks")
    # Repartition first, because map-side aggregation would not reduce the shuffle size.
    if shares:
        histories = (
            shares.supply(weeks)
            .groupBy(*shares.keys)
            .agg(*agg_exprs)
            .select("node.*", "*")
        )
        return histories.select(node_level(), "*")
    return materialize(
        (weeks if lagged else weeks.repartition(*NODE_KEYS))
        .groupBy(*NODE_KEYS)
        .agg(*agg_exprs)
    )


def get_week_fields(histories: DataFrame) -> list[str]:
    return histories.schema["weeks"].dataType.elementType.names


def week_weight_sql(histories: DataFrame) -> str:
    """Return SQL for the weight of a ``week`` in these histories."""
    return "week.n_cells" if "n_cells" in get_week_fields(histories) else "1"


def has_enough_history(histories: DataFrame, min_weeks: int = MIN_WEEKS) -> Column:
    """Return whether a node's weighted week count exceeds ``min_weeks``."""
    is_weighted = "n_cells" in get_week_fields(histories)
    return (
        expr(
            "aggregate(weeks.n_cells, 0L, (sum, n) -> sum + n)"
            if is_weighted
            else "n_weeks"
        )
        > min_weeks
    )


def filter_trainable(histories: DataFrame, min_weeks: int = MIN_WEEKS) -> DataFrame:
    return histories.filter(has_enough_history(histories, min_weeks))


def estimate_fit_tasks(nodes: DataFrame, fits_per_node: int, fits_per_task: int) -> int:
    """Estimate the number of tasks needed to fit these nodes. It scales with the node count, regardless of cluster size."""
    return compute_num_partitions(
        nodes.sparkSession, nodes.count() * fits_per_node / fits_per_task
    )


def join_copartitioned_histories(
    best_candidates: DataFrame, nodes: DataFrame, n_partitions: int
) -> DataFrame:
    """Join histories to rows already partitioned by ``node`` into ``n_partitions``, without reshuffling those rows."""
    return (
        nodes.selectExpr("*", NODE_KEY_SQL)
        .repartition(n_partitions, "node")
        .join(best_candidates.hint("merge"), "node")
        .drop("node")
    )


def with_holdout_split(histories: DataFrame) -> DataFrame:
    """Split each history into ``n_train`` training and ``n_test`` validation weeks."""
    n_train = training_size_sql("size(weeks)")
    return histories.selectExpr(
        "*", f"{n_train} AS n_train", f"size(weeks) - {n_train} AS n_test"
    )


def explode_folds(histories: DataFrame, n_folds: int = N_FOLDS) -> DataFrame:
    """Return one row per history and expanding-window ``fold``, with ``n_train`` training and ``n_test`` test weeks."""
    return (
        histories.filter(f"size(weeks) > {n_folds}")
        .withColumn("n_test", expr(f"int({fold_size_sql('size(weeks)', n_folds)})"))
        .selectExpr("*", f"explode(sequence(0, {n_folds - 1})) AS fold")
        .withColumn("n_train", expr(f"size(weeks) - ({n_folds} - fold) * n_test"))
    )


def explode_weeks(df: DataFrame, weeks: str = "weeks") -> DataFrame:
    """Explode an array into one row per ``week``, with ``weeks_left`` counting down to 1 for the last week."""
    with_size = df.selectExpr("*", f"size({weeks}) AS n_entries")
    exploded = with_size.selectExpr("*", f"posexplode({weeks}) AS (position, week)")
    return exploded.selectExpr(
        *df.columns, "week", "n_entries - position AS weeks_left"
    )


def join_sharded_histories(
    models: DataFrame, histories: DataFrame, shares: ShardPlan | None = None
) -> DataFrame:
    """Join each model to its node's history, salting the join key of skewed nodes to balance the partitions.

    Histories built with the ``shares`` plan are not reshuffled. A materialized history is shuffled once per shard of
    its node, so only those of skewed nodes are replicated.
    """
    if shares:
        # Keep the histories on the left so that each task finishes aggregating them before it sorts its models.
        return (
            histories.hint("merge")
            .join(shares.deal(models), shares.keys)
            .drop(*shares.keys)
        )
    shares = plan_model_shards(models)
    replicated = shares.supply(histories).select("*", "node.*")
    return (
        shares.deal(models)
        .join(replicated.hint("merge"), shares.keys)
        .drop(*shares.keys)
    )


def weighted_mean_sql(weeks: str, value: str, weight: str = "1") -> str:
    """Return SQL for the weighted mean of ``value`` over each ``week`` in an array, or null if the array is empty."""
    return f"""
        aggregate(
            {weeks},
            struct(0D AS total, 0D AS n),
            (sums, week) -> struct(sums.total + {weight} * {value} AS total, sums.n + {weight} AS n),
            sums -> try_divide(sums.total, sums.n))"""


def array_mean_sql(values: str) -> str:
    """Return SQL for the mean of an array, or null if it is empty."""
    return weighted_mean_sql(values, "week")


def array_rmse_sql(weeks: str, predictions: str, weight: str = "1") -> str:
    """Return SQL for the RMSE of an array of predictions against an array of weeks."""
    errors = f"zip_with({weeks}, {predictions}, (week, yhat) -> struct(week.y - yhat AS error, {weight} AS weight))"
    return f"sqrt({weighted_mean_sql(errors, 'pow(week.error, 2)', 'week.weight')})"


def to_matrices(weeks: pa.ListArray, *fields: str) -> list[np.ndarray]:
    """Convert each array of weeks to a matrix with one row per week and one column per field. Runs on executors."""
    flattened = weeks.flatten()
    columns = [
        flattened.field(name).to_numpy(zero_copy_only=False).astype(np.float64)
        for name in fields
    ]
    return np.split(
        np.column_stack(columns), np.cumsum(weeks.value_lengths().to_numpy())
    )[:-1]


def to_input_arrays(weeks: pa.ListArray) -> list[dict[str, np.ndarray]]:
    """Convert each array of weeks to a dict of NumPy arrays keyed by field name. Runs on executors."""
    field_names = weeks.type.value_type.names
    return [
        dict(zip(field_names, matrix.T, strict=True))
        for matrix in to_matrices(weeks, *field_names)
    ]
