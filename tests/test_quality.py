import pytest
from pyspark.errors import SparkRuntimeException

from civicspark.operators.quality import (
    FEATURE_RULES,
    REQUEST_RULES,
    DataQualityError,
    filter_valid_rows,
    assert_not_null,
    enforce_schema,
    filter_invalid_rows,
)
from civicspark.plans.gates import quarantine
from civicspark.schemas import REQUEST_LOG_SCHEMA
from tests.building import make_request
from tests.comparing import collect_rows


@pytest.fixture
def log(spark):
    valid_rows = [
        make_request(area="unknown"),
        make_request(area=" "),
        make_request(opened="not a date"),
    ]
    invalid_rows = [
        make_request(area=None),
        make_request(area=""),
        make_request(area="Unknown", kind=None, opened=""),
    ]
    return spark.createDataFrame(valid_rows + invalid_rows, REQUEST_LOG_SCHEMA)


def test_splits_rows_into_valid_and_invalid_with_reasons(log):
    assert filter_valid_rows(log, REQUEST_RULES).count() == 3
    assert collect_rows(filter_invalid_rows(log, REQUEST_RULES), "reasons") == [
        ("neighbourhood",),
        ("neighbourhood",),
        ("service_type,neighbourhood,opened_date",),
    ]


def test_feature_rule_bounds_are_inclusive(spark):
    rows = [(2000, 1, 1), (2100, 53, 1), (1999, 1, 1), (2020, 54, 0), (None, 1, 1)]
    schema = "category string, neighbourhood string, year int, week int, volume int"
    weekly_df = spark.createDataFrame([("a", "b", *row) for row in rows], schema)
    assert collect_rows(filter_invalid_rows(weekly_df, FEATURE_RULES), "reasons") == [
        ("week,volume",),
        ("year",),
        ("year",),
    ]


def test_quarantine_reports_violations_per_rule(log, tmp_path):
    report = quarantine(log, REQUEST_RULES, str(tmp_path))
    assert report.n_rejected == report.quarantined.count() == 3
    assert report.violations == {
        "service_type": 1,
        "neighbourhood": 3,
        "opened_date": 1,
    }


def test_strict_quarantine_raises_with_invalid_row_count(log, tmp_path):
    with pytest.raises(DataQualityError, match="failed for 3 rows"):
        quarantine(log, REQUEST_RULES, str(tmp_path), strict=True)
    assert (
        quarantine(
            filter_valid_rows(log, REQUEST_RULES),
            REQUEST_RULES,
            str(tmp_path),
            strict=True,
        ).n_rejected
        == 0
    )


def test_assert_not_null_raises_when_null_is_evaluated(log):
    with pytest.raises(SparkRuntimeException, match="null found in neighbourhood"):
        assert_not_null(log, "neighbourhood").collect()


def test_enforce_schema_casts_columns_to_declared_types(spark):
    conformed_df = enforce_schema(
        spark.sql("SELECT '7' AS a, 2.0D AS b, NULL AS c, 'kept' AS d"),
        "a int, b bigint, c double",
    )
    assert conformed_df.dtypes == [
        ("a", "int"),
        ("b", "bigint"),
        ("c", "double"),
        ("d", "string"),
    ]
    assert collect_rows(conformed_df) == [(7, 2, None, "kept")]


@pytest.mark.parametrize(
    "value", ["'seven'", "2.5D", "5000000000L", "array(1)", "date'2025-01-01'"]
)
def test_enforce_schema_raises_on_invalid_or_lossy_cast(spark, value):
    with pytest.raises(DataQualityError, match="1 values of a are not int"):
        enforce_schema(spark.sql(f"SELECT {value} AS a"), "a int")


def test_enforce_schema_reports_missing_columns(spark):
    with pytest.raises(DataQualityError, match="absent: b, c"):
        enforce_schema(spark.sql("SELECT 1 AS a"), "a int, b int, c int")
