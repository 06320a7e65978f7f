"""End-to-end tests for the stage jobs, run individually and as a full pipeline."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from civicspark.operators.quality import DataQualityError
from civicspark.plans.features import build_features, smooth_series
from civicspark.plans.full_run import run_all, summarize_run
from civicspark.plans.report import build_report
from civicspark.plans.staged_run import read_attempts
from civicspark.plans.training import select_models, train_models, train_pooled_model
from tests.awkward_tables import write_table
from tests.building import list_data_files, monday, make_request, tallies, write_files
from tests.comparing import assert_same_rows, collect_column, collect_rows


@pytest.fixture
def counts(tmp_path):
    rows = tallies("a", "x", [50 + week % 7 for week in range(101)]) + tallies(
        "b", "y", [20] * 100
    )
    return write_table(tmp_path, "weekly_counts", rows)


def make_export_csv(volumes, area):
    lines = [
        f"Pothole;{area};{monday(week)}\n" * volume
        for week, volume in enumerate(volumes)
    ]
    return "Service request type;Local area;Opened\n" + "".join(lines)


def test_build_features_handles_missing_weather_and_quarantines_invalid_year(
    spark, tmp_path
):
    log_path = write_table(
        tmp_path,
        "request_log",
        [make_request(), *[make_request("1999-06-01")] * 9, make_request("never")],
    )
    features_df = build_features(spark, log_path, str(tmp_path / "features"))
    assert collect_rows(features_df) == [
        (2025, 2, "Road Repair", "Elm", 1, 1.0, 0.0, 0.0, False)
    ]
    assert collect_rows(
        spark.read.parquet(str(tmp_path / "features_quarantine")), "volume", "reasons"
    ) == [(9, "year")]
    with pytest.raises(DataQualityError):
        build_features(spark, log_path, str(tmp_path / "strict"), strict=True)
    assert not (tmp_path / "strict").exists()


def test_training_validates_input_before_writing(spark, counts, tmp_path):
    spark.read.parquet(counts).drop("rain").write.parquet(str(tmp_path / "dry"))
    with pytest.raises(DataQualityError, match="absent: rain"):
        train_models(spark, str(tmp_path / "dry"), str(tmp_path / "models"))
    with pytest.raises(ValueError, match="unknown model family"):
        train_models(spark, counts, str(tmp_path / "models"), "guesswork")
    assert not (tmp_path / "models").exists()


def test_select_models_preserves_coefficients(spark, counts, tmp_path):
    array_fields = ([(0.5, 0.25), None], [(1, 0.1, None)])
    intercepts = {1: None, 2: 900.0, 4: 53.0, 3: 53.0}
    rows = [
        (model_id, "a", "x", monday(0), intercept, 0.1, *array_fields, 0.0, None)
        for model_id, intercept in intercepts.items()
    ]
    models_path = write_table(tmp_path, "saved_models", rows)
    selected_df = select_models(spark, models_path, counts, str(tmp_path / "best"))
    expected_df = spark.read.parquet(models_path)
    assert_same_rows(
        selected_df.select(*expected_df.columns), expected_df.filter("model_id = 3")
    )
    assert collect_rows(selected_df, "n_candidates") == [(3,)]


def test_smoothed_table_is_sorted_across_files(spark, counts, tmp_path, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    smooth_series(spark, counts, str(tmp_path / "smooth"))
    positions_by_file = [
        pq.read_table(path)["sort_position"].to_pylist()
        for path in sorted(list_data_files(tmp_path / "smooth"))
    ]
    assert len(positions_by_file) > 1
    assert [
        position for positions in positions_by_file for position in positions
    ] == list(range(1, 202))


def test_report_fails_before_writing_when_input_is_missing(spark, counts, tmp_path):
    with pytest.raises(FileNotFoundError, match="no_metrics"):
        build_report(
            spark,
            counts,
            str(tmp_path / "report"),
            metrics_path=str(tmp_path / "no_metrics"),
        )
    assert not (tmp_path / "report").exists()


def test_heat_points_are_marked_synthetic_unless_centroids_are_given(
    spark, counts, tmp_path
):
    columns = ("neighbourhood", "latitude", "longitude", "synthetic")
    assert collect_rows(
        build_report(spark, counts, str(tmp_path / "report")).heat_points, *columns
    ) == [
        ("x", pytest.approx(49.196), pytest.approx(-123.166), True),
        ("y", pytest.approx(49.206), pytest.approx(-123.156), True),
    ]
    spark.sql(
        "SELECT 'x' AS neighbourhood, 1D AS latitude, 2D AS longitude"
    ).write.parquet(str(tmp_path / "centroids"))
    report = build_report(
        spark,
        counts,
        str(tmp_path / "report"),
        centroids_path=str(tmp_path / "centroids"),
    )
    assert collect_rows(report.heat_points, *columns) == [
        ("x", 1, 2, False),
        ("y", None, None, False),
    ]


def test_full_pipeline_from_exports_to_report(spark, tmp_path):
    csv_files = {
        "elm.csv": make_export_csv([10] * 119 + [30], "Elm"),
        "oak.csv": make_export_csv([1, 2], "Oak") + "Pothole;;2021-01-04\n",
    }
    payload = '{"hourly": [{"rain": {"1h": 6}}]}'
    weather_path = write_table(
        tmp_path, "weather_responses", [(1, 2021, 1, 200, payload)]
    )
    paths = run_all(
        spark,
        write_files(tmp_path / "raw", csv_files),
        str(tmp_path / "run"),
        weather_path,
    )

    summary_df = (
        summarize_run(spark, paths).filter("level IN ('leaf', 'neighbourhood')").cache()
    )
    assert collect_rows(summary_df.drop("category", "rmse", "mape", "coverage")) == [
        ("leaf", "Elm", 120, 1220, 1, 0.05, "trained", None, "up"),
        ("leaf", "Oak", 2, 3, 0, 3.0, "insufficient_history", None, None),
        ("neighbourhood", "Elm", 120, 1220, 1, 0.05, "trained", 1, None),
        ("neighbourhood", "Oak", 2, 3, 0, 3.0, "insufficient_history", 2, None),
    ]
    assert all(
        (row.rmse is not None and row.rmse < 1.82) == (row.status == "trained")
        for row in summary_df.collect()
    )
    stages = collect_column(
        read_attempts(spark, paths.attempts), "stage", by="started_at"
    )
    assert stages == ["normalize", "features", "train", "evaluate", "report"]


def test_pipeline_reports_no_change_when_all_records_are_invalid(spark, tmp_path):
    paths = run_all(
        spark,
        write_files(tmp_path / "raw", {"a.csv": make_export_csv([1], "")}),
        str(tmp_path / "run"),
    )
    assert summarize_run(spark, paths).isEmpty()
    assert collect_rows(
        spark.read.parquet(f"{paths.report}/insights"), "direction"
    ) == [("none",)]


def test_pipeline_aborts_before_report_when_global_model_fails_quality_gate(
    spark, tmp_path
):
    raw_dir = write_files(
        tmp_path / "raw", {"elm.csv": make_export_csv([1, 30] * 55, "Elm")}
    )
    with pytest.raises(DataQualityError, match="global model"):
        run_all(spark, raw_dir, str(tmp_path / "run"))
    assert not (tmp_path / "run" / "report").exists()
