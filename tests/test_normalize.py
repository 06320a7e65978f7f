import math

import pytest

from civicspark.operators.normalize import (
    alias_columns,
    normalize_column_names,
    normalize_requests,
)
from civicspark.operators.quality import (
    REQUEST_RULES,
    DataQualityError,
    filter_invalid_rows,
)
from civicspark.plans.normalization import normalize_table
from tests.awkward_tables import write_table
from tests.building import make_request
from tests.comparing import collect_rows


def test_coalesces_column_aliases_by_precedence(spark):
    df = spark.createDataFrame(
        [("c", "b", "a", 1), ("c", "b", None, 2), ("c", None, None, 3)]
    )
    raw_df = df.toDF("Local Area", " NEIGHBORHOOD ", "neighbourhood", "Ticket.`no`")
    merged_df = alias_columns(normalize_column_names(raw_df))
    assert merged_df.columns == ["neighbourhood", "ticket.`no`"]
    assert sorted(map(tuple, merged_df.collect())) == [("a", 1), ("b", 2), ("c", 3)]


def test_missing_text_becomes_unknown_and_invalid_coordinates_become_null(spark):
    string_fields = (
        "service_type string, neighbourhood string, opened string, address string"
    )
    schema = f"{string_fields}, latitude double, longitude string"
    df = spark.createDataFrame([("", " Elm ", None, None, math.nan, "1d")], schema)
    assert collect_rows(normalize_requests(df)) == [
        ("Unknown", " Elm ", "Unknown", "Unknown", None, None, "Other")
    ]


def test_missing_required_column_invalidates_every_row(spark):
    normalized_df = normalize_requests(
        spark.createDataFrame([("Elm", "soon")], "neighborhood string, opened string")
    )
    assert collect_rows(
        filter_invalid_rows(normalized_df, REQUEST_RULES), "reasons"
    ) == [("service_type",)]


def test_normalize_table_overwrites_output_and_reconciles_row_counts(spark, tmp_path):
    source_path = write_table(
        tmp_path,
        "request_log",
        [
            make_request(),
            make_request(),
            make_request(kind="Noise"),
            make_request(area=""),
        ],
    )
    normalize_table(spark, source_path, str(tmp_path / "clean.parquet"))
    result = normalize_table(spark, source_path, str(tmp_path / "clean.parquet"))
    assert result.per_category == {"Road Repair": 2, "Other": 1}
    assert (
        result.gate.n_rejected
        == spark.read.parquet(str(tmp_path / "clean_quarantine")).count()
        == 1
    )


def test_strict_normalize_table_writes_no_output_on_invalid_row(spark, tmp_path):
    source_path = write_table(
        tmp_path, "request_log", [make_request(), make_request(area="")]
    )
    with pytest.raises(DataQualityError):
        normalize_table(spark, source_path, str(tmp_path / "clean"), strict=True)
    assert not (tmp_path / "clean").exists()
