import random
from datetime import date
from fractions import Fraction

import pytest
from civicspark.forecast.histories import build_node_histories, explode_folds
from civicspark.operators import hierarchy
from civicspark.operators.outliers import (
    find_outliers_iteratively,
    find_zscore_outliers,
)
from civicspark.operators.series import (
    build_regression_frame,
    filter_series,
    smooth_and_sort,
    with_moving_average,
)
from civicspark.operators.splits import summarize_expanding_folds, assign_holdout_split
from civicspark.schemas import WEEKLY_COUNTS_SCHEMA
from tests.building import monday, make_series, tallies
from tests.comparing import collect_column, collect_rows


def test_moving_average_skips_missing_weeks(spark):
    series_df = make_series(spark, elm=[10, 20, 30, None, None, None, 40, 50])
    assert collect_column(with_moving_average(series_df), "moving_avg_4w", by="ds") == [
        10,
        15,
        20,
        25,
        35,
    ]


def test_lag_feature_has_no_label_leakage(spark):
    features_df = build_regression_frame(
        make_series(spark, elm=[10, 20, None, 30, 40, 50, 999])
    )
    assert collect_column(features_df, "lag_mean", by="ds") == [10, 15, 20, 25, 35]


def test_smoothed_series_is_sorted_across_partitions(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    smoothed_df = smooth_and_sort(
        make_series(spark, **{f"n{n}": range(n + 1) for n in range(30)})
    )
    rows = smoothed_df.collect()
    assert smoothed_df.rdd.getNumPartitions() > 1
    assert [row.sort_position for row in rows] == list(range(1, len(rows) + 1))
    assert rows == sorted(rows)


def test_zscore_of_exactly_three_is_not_an_outlier(spark):
    series_df = make_series(
        spark,
        over=[1] * 10 + [100],
        on=[1] * 9 + [100],
        large=[10**15] * 9 + [3 * 10**15 + 1],
        flat=[7] * 20,
        lone=[5],
    )
    assert collect_rows(find_zscore_outliers(series_df), "neighbourhood", "zscore") == [
        ("over", pytest.approx(10**0.5))
    ]


def test_iterative_sigma_clipping_matches_exact_arithmetic(spark):
    rng = random.Random(5)
    volumes = {
        f"n{n}": [int(rng.paretovariate(0.7)) for _ in range(rng.randint(1, 80))]
        for n in range(25)
    }
    volumes["ladder"] = [1] * 40 + [4**power for power in range(1, 26)]

    expected = []
    for name, values in volumes.items():
        inliers, outliers, iteration = dict(enumerate(values)), [], 0
        while True:
            mean = Fraction(sum(inliers.values()), len(inliers))
            variance = sum((y - mean) ** 2 for y in inliers.values()) / len(inliers)
            outlier_weeks, iteration = [
                week for week, y in inliers.items() if (y - mean) ** 2 > 9 * variance
            ], iteration + 1
            if not outlier_weeks:
                break
            outliers += [
                (name, monday(week), inliers.pop(week), iteration)
                for week in outlier_weeks
            ]
        expected += [(*row, float(mean)) for row in outliers]

    assert max(row[3] for row in expected) > 20
    assert collect_rows(
        find_outliers_iteratively(make_series(spark, **volumes)).drop("category")
    ) == sorted(expected)


def test_holdout_is_last_20_percent_rounded_up(spark):
    split_df = assign_holdout_split(make_series(spark, long=[1] * 103, lone=[1]))
    assert collect_rows(split_df.groupBy("neighbourhood", "split").min("row_no")) == [
        ("lone", "validation", 1),
        ("long", "train", 1),
        ("long", "validation", 83),
    ]


def test_row_based_and_history_based_folds_match(spark):
    series_df = make_series(spark, long=[1] * 103, five=[1] * 5, short=[1] * 4)
    expected = [("five", fold, fold + 1, 1) for fold in range(4)]
    expected += [("long", fold, 23 + 20 * fold, 20) for fold in range(4)]
    for folds_df in (
        summarize_expanding_folds(series_df),
        explode_folds(build_node_histories(series_df)),
    ):
        assert (
            collect_rows(folds_df, "neighbourhood", "fold", "n_train", "n_test")
            == expected
        )


@pytest.mark.parametrize(
    ("names", "count"), [((None, ""), 3), (("Other", "oak"), 2), (("other", None), 0)]
)
def test_filter_series_ignores_empty_arguments(spark, names, count):
    assert (
        filter_series(make_series(spark, elm=[1], oak=[1, 2]), *names).count() == count
    )


def test_parent_nodes_roll_up_leaves_by_sum_or_mean(spark):
    counts = tallies("a", "x", [1]) + tallies("a", "x", [3]) + tallies("b", "y", [10])
    panel_df = hierarchy.build_weekly_panel(
        spark.createDataFrame(counts, WEEKLY_COUNTS_SCHEMA)
    )
    for rollup, expected in (("sum", 14), ("mean", 7)):
        assert collect_rows(
            hierarchy.build_node_series(panel_df, rollup).filter("level = 'global'"),
            "y",
        ) == [(expected,)]


def test_leaf_grid_is_complete_for_high_cardinality_categories(spark):
    counts = [row for i in range(700) for row in tallies(f"c{i}", f"n{i % 3}", [1])]
    series_df = hierarchy.build_node_series(
        hierarchy.build_weekly_panel(
            spark.createDataFrame(counts, WEEKLY_COUNTS_SCHEMA)
        )
    )
    leaves_df = hierarchy.check_min_history(
        hierarchy.compute_node_spans(series_df)
    ).filter("level = 'leaf'")
    assert collect_rows(leaves_df, "category", "neighbourhood", "n_weeks") == sorted(
        (f"c{i}", f"n{area}", int(i % 3 == area))
        for i in range(700)
        for area in range(3)
    )
