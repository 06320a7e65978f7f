"""Queries for the weekly series hierarchy, outlier detection and training data preparation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civicspark.operators import hierarchy, outliers, series, splits
from civicspark.plans.features import smooth_series
from civicspark.queries import inputs
from civicspark.queries.shared_sql import (
    FOLDS_CTE,
    NODE_KEYS_SQL,
    NUMBERED_SERIES_CTE,
    SERIES_CTE,
    is_outlier,
    node_join_condition,
)
from civicspark.session import materialize, create_scratch_dir
from civicspark.sources.tables import table_path


def hierarchy_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build weekly series for the city, each neighbourhood, each category and each category-neighbourhood pair."""
    return hierarchy.build_hierarchy_series(inputs.load_weekly_panel(spark, data_dir))


HIERARCHY_SERIES_SQL = f"WITH {SERIES_CTE} FROM series"


def node_history_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each hierarchy node, including pairs with no data, has enough history for training."""
    return hierarchy.check_min_history(
        materialize(
            hierarchy.compute_node_spans(inputs.load_node_series(spark, data_dir))
        )
    )


NODE_HISTORY_SQL = f"""
WITH {SERIES_CTE}, areas AS (SELECT DISTINCT n FROM tallies),
pairs AS (SELECT n, unnest((SELECT list(DISTINCT c) FROM tallies)) AS c FROM areas),
nodes AS (
    SELECT 'leaf' AS level, c AS category, n AS neighbourhood, c || '_' || n AS node_key FROM pairs
    UNION SELECT 'category', c, NULL, 'cat_' || c FROM pairs
    UNION SELECT 'neighbourhood', NULL, n, 'neigh_' || n FROM pairs
    UNION SELECT 'global', NULL, NULL, 'global' FROM pairs)
SELECT nodes.*, count(ds) AS n_weeks, min(ds) AS first_ds, max(ds) AS last_ds,
    IF(count(ds) > 100, 'trainable', 'insufficient_history') AS status
FROM nodes LEFT JOIN series ON {node_join_condition("nodes", "series")} GROUP BY ALL"""


def series_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a four-row moving average per leaf series, and write the table sorted by series and week."""
    return smooth_series(
        spark,
        table_path(data_dir, "weekly_counts"),
        f"{create_scratch_dir(spark, 'smoothed')}/series",
    )


MOVING_AVERAGE_SQL = f"""
WITH {SERIES_CTE}
SELECT *, avg(y) OVER (PARTITION BY category, neighbourhood ORDER BY ds ROWS 3 PRECEDING) AS moving_avg_4w,
    row_number() OVER (ORDER BY category, neighbourhood, ds) AS sort_position
FROM leaves"""


def series_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outlier weeks of every series in the hierarchy, with their z-scores."""
    return outliers.find_zscore_outliers(inputs.load_node_series(spark, data_dir))


SERIES_OUTLIERS_SQL = f"""
WITH {SERIES_CTE}
SELECT {NODE_KEYS_SQL}, ds, y, avg(y) OVER node AS mean_y, stddev_pop(y) OVER node AS sd_y, (y - mean_y) / sd_y AS zscore
FROM series WINDOW node AS (PARTITION BY {NODE_KEYS_SQL})
QUALIFY {is_outlier("y", "node")}"""


def clip_outliers_repeatedly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each leaf series' outlier weeks by iterative sigma clipping, including those masked by larger spikes."""
    return outliers.find_outliers_iteratively(inputs.load_leaf_series(spark, data_dir))


REPEATED_CLIPPING_SQL = f"""
WITH RECURSIVE {SERIES_CTE}, passes AS (
    SELECT *, 0 AS round_no, false AS flagged, true AS goes_on FROM leaves
    UNION ALL
    SELECT *, bool_or(flagged) OVER (PARTITION BY category, neighbourhood) FROM (
        SELECT category, neighbourhood, ds, y, round_no + 1,
            {is_outlier("y", "leaf")} AS flagged
        FROM passes WHERE goes_on AND NOT passes.flagged WINDOW leaf AS (PARTITION BY category, neighbourhood)))
SELECT category, neighbourhood, ds, y, round_no,
    avg(y) FILTER (NOT goes_on) OVER (PARTITION BY category, neighbourhood) AS clean_mean
FROM passes QUALIFY flagged"""


def year_over_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the week-over-week and year-over-year change for every series."""
    return series.compute_year_over_year(inputs.load_node_series(spark, data_dir))


YEAR_OVER_YEAR_SQL = f"""
WITH {SERIES_CTE}
SELECT s.level, s.category, s.neighbourhood, s.ds, s.y, w.y AS prev_week_y, p.y AS prev_year_y,
    (s.y - w.y) / w.y * 100 AS week_change_pct, (s.y - p.y) / p.y * 100 AS year_change_pct
FROM series s
LEFT JOIN series w ON {node_join_condition("s", "w")} AND w.ds = s.ds - 7
LEFT JOIN series p ON {node_join_condition("s", "p")} AND week(p.ds) = week(s.ds) AND isoyear(p.ds) = isoyear(s.ds) - 1"""


def regression_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features and labels for tree models, excluding each week's label from its features to avoid leakage."""
    return series.build_regression_frame(inputs.load_node_series(spark, data_dir))


REGRESSION_FRAME_SQL = f"""
WITH {SERIES_CTE}
SELECT {NODE_KEYS_SQL}, ds,
    avg(y) OVER (PARTITION BY {NODE_KEYS_SQL} ORDER BY ds ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS lag_mean, rain_mm, y
FROM series QUALIFY lag_mean IS NOT NULL"""


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each series chronologically: the first 80% of weeks for training and the rest for validation."""
    return splits.assign_holdout_split(
        inputs.load_node_series(spark, data_dir).drop("rain_mm")
    )


HOLDOUT_SPLIT_SQL = f"""
WITH {NUMBERED_SERIES_CTE}
SELECT {NODE_KEYS_SQL}, ds, y, row_no::int AS row_no, IF(5 * row_no <= 4 * n, 'train', 'validation') AS split
FROM numbered"""


def expanding_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the four expanding-window folds of each series, as used for tuning and backtesting."""
    return splits.summarize_expanding_folds(inputs.load_node_series(spark, data_dir))


EXPANDING_FOLDS_SQL = f"""
WITH {FOLDS_CTE}
SELECT {NODE_KEYS_SQL}, fold, count(*) FILTER (NOT is_test) AS n_train, count(*) FILTER (is_test) AS n_test,
    max(ds) FILTER (NOT is_test) AS train_end, min(ds) FILTER (is_test) AS test_start, max(ds) AS test_end
FROM folded GROUP BY ALL"""
