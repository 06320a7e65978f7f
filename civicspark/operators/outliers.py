"""Outlier detection: weeks strictly more than three population standard deviations from their series' mean."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from civicspark.functions.numbers import (
    is_outlier_sql,
    exact_square_sql,
    wide_decimal_sql,
)
from civicspark.functions.windows import over
from civicspark.operators.hierarchy import LEAF_KEYS, NODE_KEYS

ZSCORE_THRESHOLD = 3


def with_outlier_flag(
    series: DataFrame,
    keys: Sequence[str] = LEAF_KEYS,
    value_col: str = "y",
    threshold: float = ZSCORE_THRESHOLD,
) -> DataFrame:
    """Add ``is_outlier`` to integer-valued series. A constant series has no outliers."""
    window = over(keys)
    moments = {
        "_count": expr(f"count(*) {window}"),
        "_total": expr(f"sum({value_col}) {window}"),
        "_squares": expr(f"sum({exact_square_sql(value_col)}) {window}"),
    }
    is_outlier = expr(is_outlier_sql(value_col, *moments, threshold))
    return (
        series.withColumns(moments).withColumn("is_outlier", is_outlier).drop(*moments)
    )


def find_zscore_outliers(
    series: DataFrame,
    keys: Sequence[str] = NODE_KEYS,
    threshold: float = ZSCORE_THRESHOLD,
) -> DataFrame:
    """Return each series' outlier weeks, with their z-scores and the series' mean and standard deviation."""
    window = over(keys)
    stats_df = series.selectExpr(
        *keys,
        "ds",
        "y",
        f"avg(y) {window} AS mean_y",
        f"stddev_pop(y) {window} AS sd_y",
    )
    return (
        with_outlier_flag(stats_df, keys, "y", threshold)
        .filter("is_outlier")
        .selectExpr(
            *stats_df.columns, "(y - mean_y) / IF(sd_y > 0, sd_y, 1D) AS zscore"
        )
    )


def find_outliers_iteratively(
    series: DataFrame,
    keys: Sequence[str] = LEAF_KEYS,
    threshold: float = ZSCORE_THRESHOLD,
) -> DataFrame:
    """Find outliers by iterative sigma clipping, repeating on the remaining weeks until no more are flagged.

    This detects outliers masked by larger spikes. Each result includes the iteration that flagged it
    (``round_no``) and the mean of the remaining weeks (``clean_mean``). Each series is collected into a
    single row, so any number of iterations needs only one shuffle.
    """
    # Clipping only removes values from the tails, so a week passed every iteration whose retained range contains it.
    iterations_passed = (
        "size(filter(outcome.ranges, kept -> y >= kept.low AND y <= kept.high))"
    )
    return (
        series.groupBy(*keys)
        .agg(expr("collect_list(struct(ds, y)) AS weeks"))
        .withColumn("outcome", expr(_sigma_clip_sql("weeks.y", threshold)))
        .selectExpr(*keys, "outcome", "inline(weeks)")
        .filter(f"{iterations_passed} < size(outcome.ranges)")
        .selectExpr(
            *keys,
            "ds",
            "y",
            f"{iterations_passed} + 1 AS round_no",
            "outcome.clean_mean",
        )
    )


def _sigma_clip_sql(values: str, threshold: float) -> str:
    """Return SQL for the value ``ranges`` retained by each iteration and the ``clean_mean`` of the final values.

    Every iteration except the last removes at least one value, so folding over the array provides enough iterations.
    """
    empty_ranges = "CAST(array() AS array<struct<low: bigint, high: bigint>>)"
    initial_state = (
        f"struct({values} AS kept, {empty_ranges} AS ranges, false AS settled)"
    )
    # Transforming a one-element array binds the iteration's result to a name, so it is evaluated only once.
    next_state = f"""
        transform(array({_remove_outliers_sql("state.kept", threshold)}), kept -> struct(
            kept AS kept,
            array_append(state.ranges, struct(array_min(kept) AS low, array_max(kept) AS high)) AS ranges,
            size(kept) = size(state.kept) AS settled))[0]"""
    mean = (
        "try_divide(aggregate(state.kept, 0L, (sum, y) -> sum + y), size(state.kept))"
    )
    return f"""
        aggregate(
            {values},
            {initial_state},
            (state, unused) -> IF(state.settled, state, {next_state}),
            state -> struct(state.ranges AS ranges, {mean} AS clean_mean))"""


def _remove_outliers_sql(values: str, threshold: float) -> str:
    """Return SQL that removes the outliers from an integer array."""
    is_outlier = is_outlier_sql(
        "y", f"size({values})", "sums.total", "sums.squares", threshold
    )
    return f"""
        aggregate(
            {values},
            struct(0L AS total, {wide_decimal_sql("0")} AS squares),
            (sums, y) -> struct(sums.total + y AS total, sums.squares + {exact_square_sql("y")} AS squares),
            sums -> filter({values}, y -> NOT {is_outlier}))"""
