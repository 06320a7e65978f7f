"""Query plan properties that determine whether a job scales to much larger inputs."""

import re

import pytest
from pyspark.sql.functions import count_distinct, desc, expr, spark_partition_id

from civicspark.forecast import additive, boosted
from civicspark.forecast.histories import join_sharded_histories, plan_model_shards
from civicspark.operators.features import compute_weekly_features
from civicspark.operators.joins import broadcast_if_small
from civicspark.operators.metrics import actual_vs_predicted, forecast_metrics
from civicspark.operators.ordering import (
    select_best_candidate,
    with_global_row_number,
    get_top_n,
)
from civicspark.plans.incremental import repartition_by_source, count_rows_by_source
from civicspark.queries import (
    alerts,
    baselines,
    cleaning,
    demand,
    inputs,
    loads,
    reports,
    series,
)
from civicspark.session import create_scratch_dir
from civicspark.sources.tables import read_table, overwrite_table
from tests.building import make_series
from tests.comparing import collect_rows


def get_final_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan")[0]
    )


def count_shuffles(plan):
    return len(re.findall(r"- Exchange hashpartitioning", plan))


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (cleaning.request_calendar, 0),
        (cleaning.map_categories_by_rules, 0),
        (demand.weekly_volume, 1),
        (series.year_over_year_change, 2),
        (baselines.backtest_baselines, 2),
        (baselines.backtest_linear_trend, 2),
        (alerts.alert_history, 2),
    ],
    ids=lambda value: getattr(value, "__name__", value),
)
def test_shuffle_count(spark, data_dir, query, expected):
    assert count_shuffles(get_final_plan(query(spark, data_dir))) == expected


def test_snapshot_changes_shuffles_once_by_request_id(spark, data_dir):
    assert (
        get_final_plan(loads.snapshot_changes(spark, data_dir)).count(
            "hashpartitioning(service_request_id"
        )
        == 1
    )


def test_weekly_volume_prunes_columns_and_parses_dates_once(spark, data_dir):
    plan = get_final_plan(demand.weekly_volume(spark, data_dir))
    assert (
        "ReadSchema: struct<service_type:string,neighbourhood:string,opened_date:string>"
        in plan
    )
    assert plan.count("timestamp_micros(") == 1


@pytest.mark.parametrize(
    "query",
    [demand.dense_weekly_panel, reports.heatmap_grid],
    ids=lambda query: query.__name__,
)
def test_shared_aggregate_reuses_exchange(spark, data_dir, query):
    assert "ReusedExchange" in get_final_plan(query(spark, data_dir))


def test_feature_windows_share_one_shuffle_and_weather_is_broadcast(
    spark, data_dir, setting
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    volume_df, weather_df = (
        query(spark, data_dir).checkpoint()
        for query in (inputs.weekly_volume, inputs.weekly_weather)
    )
    plan = get_final_plan(compute_weekly_features(volume_df, weather_df))
    assert count_shuffles(plan) == plan.count(" Sort [") == 1
    assert "BroadcastHashJoin" in plan


@pytest.mark.parametrize(
    "score", [forecast_metrics, actual_vs_predicted], ids=lambda score: score.__name__
)
def test_skewed_run_is_split_across_tasks(spark, setting, score):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.shuffle.partitions", "64")
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k")
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    log_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, -1, id div 30) AS run_id",
        "sin(id) AS y",
        "cos(id) AS yhat",
        "double(NULL) AS yhat_lower",
        "1D AS yhat_upper",
    )
    assert "skew=true" in get_final_plan(score(log_df, ["run_id"]))


@pytest.mark.parametrize(
    ("family", "fits_per_node"),
    [(additive, 3), (boosted, 8)],
    ids=["additive", "boosted"],
)
def test_tuning_scales_task_count_without_shuffling_history_per_fit(
    spark, monkeypatch, capsys, family, fits_per_node
):
    monkeypatch.setattr(family, "FITS_PER_TASK", fits_per_node)
    for n_nodes in (300, 600):
        histories_df = family.histories(
            make_series(spark, **{str(n): range(8) for n in range(n_nodes)})
        )
        family.tune(histories_df).explain("formatted")
        exchanges = re.findall(
            r"\) Exchange\nInput (.*)\nArguments: (.*)", capsys.readouterr().out
        )
        (n_tasks,) = {
            int(re.search(r"(\d+)\), ", partitioning)[1])
            for _, partitioning in exchanges
        }
        assert n_nodes <= n_tasks < n_nodes + spark.sparkContext.defaultParallelism
        assert sorted(
            ("weeks#" in columns, "_yhat#" in columns) for columns, _ in exchanges
        ) == [
            (False, True),
            *[(True, False)] * 2,
        ]


def test_models_of_skewed_node_are_balanced_across_partitions(spark):
    histories_df = additive.histories(make_series(spark, crowded=[1, 2], other=[3]))
    key_exprs = (
        "'Other' AS category",
        "IF(id < 990, 'crowded', 'other') AS neighbourhood",
    )
    joined_df = join_sharded_histories(
        spark.range(1000).selectExpr("id AS model_id", *key_exprs), histories_df
    )
    partition_sizes = [
        count for _, count in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 1000
    assert max(partition_sizes) < 3000 / spark.sparkContext.defaultParallelism


@pytest.mark.parametrize("n_crowded", [0, 990])
def test_presharded_histories_join_is_balanced_without_extra_shuffle(
    spark, tmp_path, n_crowded
):
    key_exprs = (
        "'Other' AS category",
        f"string(IF(id < {n_crowded}, 0, id % 500)) AS neighbourhood",
    )
    models_df = overwrite_table(
        spark.range(1000).selectExpr("id AS model_id", *key_exprs),
        str(tmp_path / "models"),
    )
    shard_plan = plan_model_shards(models_df, packing=True)
    histories_df = additive.histories(
        make_series(spark, **{str(n): [1, 2] for n in range(500)}), shard_plan
    )
    joined_df = join_sharded_histories(models_df, histories_df, shard_plan)
    assert count_shuffles(get_final_plan(joined_df)) == 2
    partition_sizes = [
        count for _, count in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 1000
    assert max(partition_sizes) < 3000 / spark.sparkContext.defaultParallelism


def test_shard_plan_tasks_scale_with_model_count_and_shuffle_partitions(
    spark, setting, monkeypatch
):
    models_df = spark.range(1000).selectExpr(
        "'Other' AS category", "string(id) AS neighbourhood"
    )
    setting("spark.sql.shuffle.partitions", "700")
    assert plan_model_shards(models_df, packing=True).tasks == 700
    monkeypatch.setattr("civicspark.forecast.histories.MODELS_PER_TASK", 1)
    assert plan_model_shards(models_df, packing=True).tasks >= 1000


def test_trend_deltas_pushes_down_year_filter(spark, data_dir, setting):
    setting("spark.sql.maxMetadataStringLength", "2000")
    assert "GreaterThanOrEqual(year,2025)" in get_final_plan(
        alerts.trend_deltas(spark, data_dir)
    )


def test_repartition_by_source_splits_only_large_sources(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    log_df = spark.range(3000).selectExpr("id AS request_id", "now() AS received_at")
    log_df = log_df.withColumn(
        "source_file", expr("IF(request_id < 1500, 'hot', string(request_id % 50))")
    )
    repartitioned_df = repartition_by_source(
        log_df, count_rows_by_source(log_df), min_rows=100
    ).withColumn("task", spark_partition_id())
    tasks_per_source = dict(
        repartitioned_df.groupBy("source_file").agg(count_distinct("task")).collect()
    )
    assert tasks_per_source.pop("hot") > 1
    assert set(tasks_per_source.values()) == {1}


def test_lookup_is_broadcast_only_below_size_limit(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    lookup_df = spark.range(100)
    assert "BroadcastHashJoin" in get_final_plan(
        spark.range(9).join(broadcast_if_small(lookup_df), "id")
    )
    assert "BroadcastHashJoin" not in get_final_plan(
        spark.range(9).join(broadcast_if_small(lookup_df, max_bytes=99), "id")
    )


def test_global_row_number_handles_multiple_and_empty_partitions(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    descending_df = with_global_row_number(
        spark.range(1000).orderBy(desc("id")), "position"
    )
    assert collect_rows(descending_df) == [(n, 1000 - n) for n in range(1000)]
    sparse_df = with_global_row_number(
        spark.range(0, 100, 1, 10).filter("id IN (25, 26, 71)"), "position"
    )
    assert collect_rows(sparse_df) == [(25, 1), (26, 2), (71, 3)]


def test_top_n_breaks_ties_by_ascending_code_point(spark):
    df = spark.createDataFrame(
        [("😀", 2), ("Ｚ", 2), ("a", 2), ("z", 3), ("b", 1)], "name string, n int"
    )
    assert collect_rows(get_top_n(df, "n", "name", 3, "place")) == [
        (1, "z", 3),
        (2, "a", 2),
        (3, "Ｚ", 2),
    ]


def test_select_best_candidate_ignores_null_scores(spark):
    candidates = [("a", 1, None), ("a", 3, 0.5), ("a", 2, 0.5), ("a", 0, 0.7)]
    df = spark.createDataFrame(candidates, "key string, i int, score double")
    assert collect_rows(select_best_candidate(df, ["key"], "score", "i")) == [
        ("a", 2, 0.5, 3)
    ]


def test_scratch_dirs_are_unique_and_under_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    first_dir = create_scratch_dir(spark, "test")
    second_dir = create_scratch_dir(spark, "test")
    assert first_dir != second_dir
    assert first_dir.startswith(checkpoint_dir)
