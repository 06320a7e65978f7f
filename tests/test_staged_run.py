import pytest

from civicspark.plans.staged_run import (
    Stage,
    StageFailedError,
    read_attempts,
    run_stages,
)
from civicspark.sources.tables import overwrite_table
from tests.building import list_data_files
from tests.comparing import collect_rows


@pytest.fixture
def stage(spark, tmp_path):
    """Return a factory for stages that write 100 rows, failing on the last row for the first `failures` attempts."""

    def make_stage(name, failures=0):
        pending_failures = iter([True] * failures)

        def write():
            id_expr = (
                "IF(id = 99, raise_error('made-up crash'), id)"
                if next(pending_failures, False)
                else "id"
            )
            overwrite_table(
                spark.range(0, 100, 1, 20).selectExpr(f"{id_expr} AS id"),
                str(tmp_path / name),
            )

        return Stage(name, write, [str(tmp_path / name)])

    return make_stage


@pytest.fixture
def run(spark, tmp_path):
    return lambda *stages, **options: run_stages(
        spark, stages, str(tmp_path / "log"), pause_seconds=0, **options
    )


def attempts(spark, tmp_path):
    attempts_df = read_attempts(spark, str(tmp_path / "log"))
    return [
        row[1:]
        for row in collect_rows(
            attempts_df, "started_at", "stage", "attempt", "outcome"
        )
    ]


def test_failed_write_is_retried_and_leaves_no_partial_output(
    spark, tmp_path, stage, run
):
    run(stage("a"), stage("b", failures=2))
    assert attempts(spark, tmp_path) == [
        ("a", 1, "succeeded"),
        ("b", 1, "failed"),
        ("b", 2, "failed"),
        ("b", 3, "succeeded"),
    ]
    assert collect_rows(spark.read.parquet(str(tmp_path / "b"))) == [
        (n,) for n in range(100)
    ]


def test_run_fails_after_three_attempts_and_resumes_from_failed_stage(
    spark, tmp_path, stage, run
):
    stages = (stage("a"), stage("b", failures=3), stage("c"))
    with pytest.raises(StageFailedError, match="stage b failed 3 times"):
        run(*stages)
    assert not (tmp_path / "c").exists()
    files_before_resume = list_data_files(tmp_path / "a")

    run(*stages, resume=True)
    assert attempts(spark, tmp_path)[4:] == [
        ("b", 1, "succeeded"),
        ("c", 1, "succeeded"),
    ]
    assert list_data_files(tmp_path / "a") == files_before_resume


def test_stage_fails_when_output_is_missing(tmp_path, run):
    with pytest.raises(StageFailedError) as exc_info:
        run(Stage("idle", lambda: None, [str(tmp_path / "nothing")]))
    assert isinstance(exc_info.value.__cause__, FileNotFoundError)
