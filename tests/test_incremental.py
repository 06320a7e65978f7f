import numpy as np
import pytest

from civicspark.operators.demand import (
    WEEKLY_GRAIN,
    filter_demand_requests,
    weekly_volume,
)
from civicspark.operators.features import with_series_features
from civicspark.operators.versions import diff_snapshots
from civicspark.plans import incremental, retraining
from civicspark.queries import loads
from civicspark.schemas import FEED_DOWNLOADS_SCHEMA, REQUEST_LOG_SCHEMA
from civicspark.sources.merge_table import MergeTable, upsert_by_key
from civicspark.sources.tables import read_table
from tests.building import list_data_files, listing, monday, make_request, parse_utc
from tests.comparing import assert_same_rows, assert_same_table, collect_rows, run_sql


@pytest.fixture
def table(spark, tmp_path):
    merge_table = MergeTable(
        spark, str(tmp_path / "table"), "key int, value string, part int", "part"
    )
    upsert(merge_table, (1, "old", 1), (2, "old", 1), (3, "old", 2))
    return merge_table


def upsert(table, *rows):
    table.upsert(
        table.spark.createDataFrame(list(rows), table.schema), upsert_by_key(["key"])
    )


def test_upsert_rewrites_only_affected_partitions(table, tmp_path):
    unchanged_files = list_data_files(tmp_path / "table" / "part=2")
    upsert(table, (2, "new", 1), (4, "new", 3))
    upsert(table)
    assert collect_rows(table.read()) == [
        (1, "old", 1),
        (2, "new", 1),
        (3, "old", 2),
        (4, "new", 3),
    ]
    assert unchanged_files == list_data_files(tmp_path / "table" / "part=2")
    assert not list_data_files(tmp_path / "table" / "_pending")


def test_upsert_recovers_from_crash_during_partition_overwrite(table, monkeypatch):
    def truncate_partition_and_fail(self, df):
        df.limit(0).drop("part").write.mode("overwrite").parquet(f"{self.path}/part=1")
        raise OSError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up crash"):
        patch.setattr(MergeTable, "_publish", truncate_partition_and_fail)
        upsert(table, (2, "new", 1))

    upsert(table, (2, "new", 1))
    assert collect_rows(table.read()) == [(1, "old", 1), (2, "new", 1), (3, "old", 2)]
    upsert(table, (2, "newer", 1))
    upsert(table, (3, "new", 2))
    assert collect_rows(table.read()) == [(1, "old", 1), (2, "newer", 1), (3, "new", 2)]


def test_upsert_failure_during_merge_leaves_table_unchanged(table):
    def failing_merge(existing_df, updates_df):
        return existing_df.selectExpr(
            "key", "string(raise_error('made-up crash')) AS value", "part"
        )

    with pytest.raises(Exception, match="made-up crash"):
        table.upsert(table.read(), failing_merge)
    upsert(table, (3, "new", 2))
    assert collect_rows(table.read()) == [(1, "old", 1), (2, "old", 1), (3, "new", 2)]


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 0, 1, 0)])
def test_upsert_downloads_is_idempotent_and_order_independent(spark, tmp_path, order):
    downloads = [
        [
            listing(1, "open", None, "2025-05-01"),
            listing(2, "open", None, "2025-05-01", area=None),
        ],
        [
            listing(1, "closed", "2025-05-03", "2025-05-08"),
            listing(2, "open", None, "2025-05-08"),
        ],
        [listing(1, "stale", "2025-05-02", "2025-05-15")] * 2,
    ]
    current_table = incremental.get_current_request_table(spark, str(tmp_path))
    for index in order:
        incremental.upsert_downloads(
            spark.createDataFrame(downloads[index], FEED_DOWNLOADS_SCHEMA),
            current_table,
        )
    assert collect_rows(
        current_table.read(),
        "service_request_id",
        "status",
        "neighborhood",
        "first_seen",
        "last_seen",
    ) == [
        (1, "closed", "Elm", parse_utc("2025-05-01"), parse_utc("2025-05-15")),
        (2, "open", "Elm", parse_utc("2025-05-01"), parse_utc("2025-05-08")),
    ]


def test_request_missing_from_one_snapshot_is_removed_then_added(spark):
    days = ["2025-05-01", "2025-05-08", "2025-05-15"]
    rows = [listing(1, "open", None, days[0]), listing(1, "open", None, days[2])]
    rows += [
        listing(2, status, None, day)
        for status, day in zip([None, None, "x"], days, strict=True)
    ]
    changes_df = diff_snapshots(spark.createDataFrame(rows, FEED_DOWNLOADS_SCHEMA))
    assert collect_rows(changes_df) == [
        (parse_utc(days[0]), 1, "added", None, "open"),
        (parse_utc(days[0]), 2, "added", None, None),
        (parse_utc(days[1]), 1, "removed", "open", None),
        (parse_utc(days[2]), 1, "added", None, "open"),
        (parse_utc(days[2]), 2, "changed", None, "x"),
    ]


def test_incremental_loads_match_full_rebuild_despite_replayed_load(
    spark, data_root, tmp_path
):
    log_df = read_table(spark, str(data_root / "sf0.001"), "request_log")
    load_filters = {
        1: "year(received_at) < 2023",
        2: "year(received_at) = 2023",
        3: "year(received_at) > 2023",
    }
    feature_table = incremental.get_weekly_feature_table(spark, str(tmp_path))
    for load_id in (3, 1, 2, 1):
        incremental.merge_requests(
            log_df.where(load_filters[load_id]), feature_table, load_id
        )
    rebuilt_df = with_series_features(
        weekly_volume(filter_demand_requests(log_df)).select(*WEEKLY_GRAIN, "volume"),
        ["week_start"],
    )
    assert_same_rows(feature_table.read().select(*rebuilt_df.columns), rebuilt_df)


def test_redelivery_overwrites_source_even_without_valid_rows(spark, tmp_path):
    def run_load(load_id, *rows):
        return incremental.refresh_sources(
            spark.createDataFrame(list(rows), REQUEST_LOG_SCHEMA),
            str(tmp_path),
            load_id,
        )

    run_load(
        1,
        make_request(source="a.csv"),
        make_request(source="a"),
        make_request(source="b/c.csv"),
    )
    for _ in range(2):
        store = run_load(
            2,
            make_request(source="a.csv"),
            make_request(source="a.csv"),
            make_request(source="b/c.csv", area=None),
        )
        counts_df = store.counts("source_file", "load_id")
        assert collect_rows(counts_df) == [
            ("a", 1, 1, 0),
            ("a.csv", 2, 2, 0),
            ("b/c.csv", 2, 0, 1),
        ]


def test_small_load_of_dense_ids_rewrites_few_files(spark, tmp_path):
    def run_load(ids, fetched_at):
        df = spark.createDataFrame(
            [listing(n, fetched_at, fetched_at, fetched_at) for n in ids],
            FEED_DOWNLOADS_SCHEMA,
        )
        incremental.upsert_downloads(
            df, incremental.get_current_request_table(spark, str(tmp_path))
        )
        return list_data_files(tmp_path)

    files_before = run_load(range(7_000_000, 7_002_000), "2025-05-01")
    files_after = run_load([*range(7_001_950, 7_002_050), 2**62], "2025-05-08")
    assert len(files_before) > 10 and len(files_before - files_after) <= 2
    status_counts_df = spark.read.parquet(str(tmp_path)).groupBy("status").count()
    assert collect_rows(status_counts_df) == [("2025-05-01", 1950), ("2025-05-08", 101)]


def test_bucket_count_stays_bounded_after_small_initial_load(spark, tmp_path):
    table = incremental.get_current_request_table(spark, str(tmp_path))
    table.id_bucket("id", spark.range(2))
    next_load_df = spark.range(0, 10**9, 1000)
    assert (
        next_load_df.select(table.id_bucket("id", next_load_df)).distinct().count()
        < 1000
    )


def test_late_arriving_request_rewrites_only_its_series_bucket(spark, tmp_path):
    feature_table = incremental.get_weekly_feature_table(spark, str(tmp_path))
    initial_rows = [make_request(area=str(n)) for n in range(99)]
    incremental.merge_requests(
        spark.createDataFrame(initial_rows, REQUEST_LOG_SCHEMA), feature_table, 1
    )
    files_before = list_data_files(tmp_path)
    incremental.merge_requests(
        spark.createDataFrame([make_request("2024-01-01", "7")], REQUEST_LOG_SCHEMA),
        feature_table,
        2,
    )
    assert len(files_before) > 10 and len(files_before - list_data_files(tmp_path)) == 1
    assert feature_table.read().count() == 100


def test_retraining_matches_training_from_scratch_and_rerun_is_noop(spark, tmp_path):
    feature_table = incremental.get_weekly_feature_table(
        spark, str(tmp_path / "features")
    )

    def retrain(dir_name):
        return retraining.retrain_models(
            spark, feature_table.path, str(tmp_path / dir_name), min_weeks=9
        ).drop("bucket")

    weeks_by_area = {"Elm": range(12), "Oak": range(12), "Ash": range(9)}
    initial_rows = [
        make_request(str(monday(n)), area)
        for area, weeks in weeks_by_area.items()
        for n in weeks
        for _ in range(1 + n % 3)
    ]
    for load_id, rows in enumerate(
        [initial_rows, [make_request(str(monday(9)), area) for area in ("Elm", "Ash")]]
    ):
        incremental.merge_requests(
            spark.createDataFrame(rows, REQUEST_LOG_SCHEMA), feature_table, load_id
        )
        retrain("models")
    model_files = list_data_files(tmp_path / "models")
    assert_same_rows(retrain("models"), retrain("anew"))
    assert list_data_files(tmp_path / "models") == model_files


def test_refits_only_nodes_with_new_requests(spark, any_data_dir, data_dir):
    result = loads.retrain_changed_nodes(spark, any_data_dir).toArrow()
    expected = run_sql(loads.NODE_CHANGES_SQL, any_data_dir)
    assert_same_table(
        result.drop_columns(["old_rmse", "rmse"]), expected.drop_columns("sd")
    )
    nodes = result.to_pandas().merge(expected.to_pandas())
    unchanged = nodes[nodes.action == "kept"]
    refitted = nodes[nodes.action == "refitted"]
    np.testing.assert_array_equal(unchanged.rmse, unchanged.old_rmse)
    if any_data_dir == data_dir:
        assert len(unchanged) and (refitted.rmse != refitted.old_rmse).mean() > 0.9
    assert (
        (nodes.rmse <= 1.05 * nodes.sd) == (nodes.action != "insufficient_history")
    ).all()
