"""Chronological holdout and cross-validation splits, so that test weeks always follow training weeks.

Folds use an expanding training window: each trains on all weeks before its test window. The test windows are
equally sized, and the last one ends with the series. A series too short for one test week per fold gets no folds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from civicspark.functions.numbers import to_exact_ratio
from civicspark.functions.windows import UNBOUNDED_FRAME, over
from civicspark.operators.hierarchy import NODE_KEYS

TRAIN_FRACTION = 0.8
N_FOLDS = 4


def training_size_sql(n_weeks_sql: str, train_fraction: float = TRAIN_FRACTION) -> str:
    """Return SQL for the number of training weeks: ``train_fraction`` of the total, rounded down."""
    numerator, denominator = to_exact_ratio(train_fraction)
    return f"int({n_weeks_sql} * {numerator}L div {denominator})"


def fold_size_sql(n_weeks_sql: str, n_folds: int = N_FOLDS) -> str:
    """Return SQL for the number of test weeks per fold."""
    return f"({n_weeks_sql} div {n_folds + 1})"


def assign_holdout_split(
    series: DataFrame,
    keys: Sequence[str] = NODE_KEYS,
    train_fraction: float = TRAIN_FRACTION,
) -> DataFrame:
    """Number each series' weeks, and label the first ``train_fraction`` as ``train`` and the rest as ``validation``."""
    split = expr(
        f"IF(row_no <= {training_size_sql('n_weeks', train_fraction)}, 'train', 'validation')"
    )
    return _with_row_numbers(series, keys).withColumn("split", split).drop("n_weeks")


def assign_folds(
    series: DataFrame,
    keys: Sequence[str] = NODE_KEYS,
    n_folds: int = N_FOLDS,
    min_weeks: int = 0,
) -> DataFrame:
    """Assign each week its test ``fold``, or -1 if training-only, keeping only series longer than ``min_weeks``."""
    fold_sql = f"int(greatest({n_folds - 1} - (n_weeks - row_no) div {fold_size_sql('n_weeks', n_folds)}, -1))"
    return (
        _with_row_numbers(series, keys)
        .filter(f"n_weeks > {max(min_weeks, n_folds)}")
        .withColumn("fold", expr(fold_sql))
    )


def training_window_sql(keys: Sequence[str]) -> str:
    """Return the SQL window covering the training weeks of each row's fold. Use after ``assign_folds``."""
    return over(keys, "fold", "RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING")


def summarize_expanding_folds(
    series: DataFrame, keys: Sequence[str] = NODE_KEYS, n_folds: int = N_FOLDS
) -> DataFrame:
    """Return the train and test sizes and boundary dates of each series' folds."""
    weeks = series.selectExpr(*keys, "ds", f"lag(ds) {over(keys, 'ds')} AS previous_ds")
    return (
        assign_folds(weeks, keys, n_folds)
        .filter("fold >= 0")
        .groupBy(*keys, "fold")
        .agg(
            expr("min(row_no) - 1L AS n_train"),
            expr("count(*) AS n_test"),
            expr("min(previous_ds) AS train_end"),
            expr("min(ds) AS test_start"),
            expr("max(ds) AS test_end"),
        )
    )


def _with_row_numbers(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    row_no_sql = f"row_number() {over(keys, 'ds')}"
    n_weeks_sql = f"count(*) {over(keys, 'ds', UNBOUNDED_FRAME)}"
    return series.selectExpr(
        "*", f"{row_no_sql} AS row_no", f"{n_weeks_sql} AS n_weeks"
    )
