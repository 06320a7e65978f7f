"""Gradient-boosted regression trees, vectorized across the many short series of an Arrow batch.

Follows Friedman (2001), with the regularized leaves of Chen and Guestrin (2016). A series of a few hundred
rows is too short to amortize NumPy's overhead, so many series are concatenated and their trees are grown
together, level by level. There is no subsampling and residuals are fixed-point integers, so a forest depends
neither on a random seed nor on the other series in its batch.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

_LEAF = -1
_LEAF_L2_PENALTY = 1
_RESIDUAL_FIXED_POINT_SCALE = 2.0**40


class Forest(NamedTuple):
    """A tree ensemble that predicts ``base`` plus the sum of the tree outputs.

    Nodes are stored breadth first: all roots, then the two children of each split in turn. A split sends a
    row right if its ``feature`` exceeds its ``value``. A leaf has feature -1 and stores its output in ``value``.
    """

    base: float
    n_trees: int
    feature: np.ndarray
    value: np.ndarray

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return staged predictions: a matrix whose column ``i`` holds each row's prediction after ``i + 1`` trees."""
        is_split = self.feature != _LEAF
        next_node = np.where(
            is_split,
            self.n_trees + 2 * np.cumsum(is_split) - 2,
            np.arange(len(is_split)),
        )
        threshold = np.where(is_split, self.value, np.inf)
        flat_features = _to_float32(features).ravel()
        row_offsets = features.shape[1] * np.arange(len(features))[:, None]
        node = np.tile(np.arange(self.n_trees), (len(features), 1))
        while is_split[node].any():
            node = next_node[node] + (
                flat_features[row_offsets + self.feature[node]] > threshold[node]
            )
        return self.base + np.cumsum(self.value[node], axis=1, dtype=np.float64)


def grow_forests(
    datasets: Sequence[np.ndarray],
    learning_rates: np.ndarray,
    n_trees: int,
    max_depth: int,
    weight: np.ndarray | None = None,
) -> list[Forest]:
    """Fit one forest per dataset, each with its own learning rate. A dataset is a feature matrix with the label last.

    ``weight`` is the number of observations that each row of the concatenated datasets represents.
    """
    data = np.concatenate(datasets)
    x, y = _to_float32(data[:, :-1].T), data[:, -1]
    root_sizes = np.array([len(dataset) for dataset in datasets])
    row_dataset_ids = np.repeat(np.arange(len(datasets)), root_sizes)
    root_sort_orders = [np.lexsort((column, row_dataset_ids)) for column in x]

    row_weight = np.ones(len(y)) if weight is None else weight
    base_scores = np.bincount(row_dataset_ids, row_weight * y) / np.bincount(
        row_dataset_ids, row_weight
    )
    error = row_weight * (y - base_scores[row_dataset_ids])
    scale = (
        np.maximum(np.bincount(row_dataset_ids, np.abs(error)), 1e-30)
        / _RESIDUAL_FIXED_POINT_SCALE
    )
    residual = np.rint(error / scale[row_dataset_ids]).astype(np.int64)

    nodes, update = [], np.empty(len(y))
    for tree in range(n_trees):
        # Each sort order holds row indices grouped by node and sorted within the node by one feature.
        sort_orders = root_sort_orders
        node_sizes = root_sizes
        dataset_ids = np.arange(len(datasets))
        path = np.full(len(datasets), tree)
        for level in range(max_depth + 1):
            mean, feature, threshold = _find_best_splits(
                x, residual, weight, sort_orders, node_sizes, level < max_depth
            )
            is_split = feature != _LEAF
            output = learning_rates[dataset_ids] * mean
            update[sort_orders[0]] = np.repeat(output, node_sizes)
            sort_key = (
                (dataset_ids * (max_depth + 1) + level) * n_trees << max_depth
            ) + path
            nodes.append(
                (
                    sort_key,
                    feature,
                    np.where(is_split, threshold, output * scale[dataset_ids]),
                )
            )
            if not is_split.any():
                break
            sort_orders, node_sizes = _partition_to_children(
                x,
                sort_orders if level + 1 < max_depth else sort_orders[:1],
                node_sizes,
                feature,
                threshold,
            )
            dataset_ids = np.tile(dataset_ids[is_split], 2)
            path = np.concatenate([2 * path[is_split], 2 * path[is_split] + 1])
        residual -= np.rint(row_weight * update).astype(np.int64)

    sort_key, feature, value = map(np.concatenate, zip(*nodes, strict=True))
    node_order = np.argsort(sort_key)
    forest_offsets = np.searchsorted(
        sort_key[node_order],
        np.arange(1, len(datasets)) * (max_depth + 1) * n_trees << max_depth,
    )
    return [
        Forest(
            base_score,
            n_trees,
            feature[node_indices].astype(np.int8),
            value[node_indices].astype(np.float32),
        )
        for base_score, node_indices in zip(
            base_scores, np.split(node_order, forest_offsets), strict=True
        )
    ]


def _find_best_splits(
    x: np.ndarray,
    residual: np.ndarray,
    weight: np.ndarray | None,
    sort_orders: Sequence[np.ndarray],
    node_sizes: np.ndarray,
    can_split: bool,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each node's regularized mean residual, and the feature and threshold that reduce its error most."""
    offsets = np.cumsum(node_sizes) - node_sizes
    residual_sum = np.add.reduceat(residual[sort_orders[0]], offsets)
    weight_sum = (
        node_sizes
        if weight is None
        else np.add.reduceat(weight[sort_orders[0]], offsets)
    )
    mean = residual_sum / (weight_sum + _LEAF_L2_PENALTY)
    best_score = residual_sum * mean
    feature = np.full(len(node_sizes), _LEAF)
    threshold = np.full(len(node_sizes), np.nan, np.float32)

    def compute_left_right_sums(
        values: np.ndarray, totals: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        values[offsets[1:]] -= totals[:-1]
        left_sum = np.cumsum(values).astype(np.float32)
        return left_sum, np.repeat(totals.astype(np.float32), node_sizes) - left_sum

    for feature_index, order in enumerate(sort_orders if can_split else ()):
        if feature_index == 0 or weight is not None:
            sorted_weights = (
                np.ones(len(order), np.int64) if weight is None else weight[order]
            )
            n_left, n_right = (
                side + _LEAF_L2_PENALTY
                for side in compute_left_right_sums(sorted_weights, weight_sum)
            )
        left_sum, right_sum = compute_left_right_sums(residual[order], residual_sum)
        values = x[feature_index][order]
        score = left_sum * left_sum / n_left + right_sum * right_sum / n_right
        score[:-1] *= values[:-1] < values[1:]
        score[offsets + node_sizes - 1] = 0

        max_score = np.maximum.reduceat(score, offsets)
        improved = max_score > best_score
        max_indices = np.flatnonzero(score == np.repeat(max_score, node_sizes))
        split_indices = max_indices[np.searchsorted(max_indices, offsets[improved])]
        lower = values[split_indices]
        upper = values[split_indices + 1]
        midpoint = lower / 2 + upper / 2
        best_score[improved], feature[improved], threshold[improved] = (
            max_score[improved],
            feature_index,
            np.where(midpoint < upper, midpoint, lower),
        )
    return mean, feature, threshold


def _partition_to_children(
    x: np.ndarray,
    sort_orders: Sequence[np.ndarray],
    node_sizes: np.ndarray,
    feature: np.ndarray,
    threshold: np.ndarray,
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the next level's sort orders and node sizes: all left children, then all right. Leaf rows are dropped."""
    values = x.ravel()[np.repeat(feature * x.shape[1], node_sizes) + sort_orders[0]]
    row_thresholds = np.repeat(threshold, node_sizes)
    goes_left = values <= row_thresholds
    side = np.empty(x.shape[1], np.int8)
    side[sort_orders[0]] = (values > row_thresholds).view(np.int8) - goes_left.view(
        np.int8
    )
    sides_by_feature = [side[order] for order in sort_orders]
    reorderings = [
        np.concatenate([np.flatnonzero(sides < 0), np.flatnonzero(sides > 0)])
        for sides in sides_by_feature
    ]
    is_split = feature != _LEAF
    n_left = np.add.reduceat(
        goes_left, np.cumsum(node_sizes) - node_sizes, dtype=np.int64
    )[is_split]
    return [
        order[indices] for order, indices in zip(sort_orders, reorderings, strict=True)
    ], np.append(n_left, node_sizes[is_split] - n_left)


def _to_float32(values: np.ndarray) -> np.ndarray:
    """Convert features to finite single-precision values, which also masks the rounding noise of distributed averages."""
    float32_max = np.finfo(np.float32).max
    return np.clip(np.nan_to_num(values), -float32_max, float32_max).astype(
        np.float32, order="C"
    )
