"""Tests for column profiling of raw files. All records are synthetic."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from civicspark.operators.profiles import column_profiles
from tests.comparing import collect_rows

RECORDS = [
    *[("a.csv", ["1", "x"])] * 2,
    ("a.csv", ["2.5", None]),
    ("a.csv", [None, "1"]),
    ("a.csv", None),
    ("b.csv", ["1", "beyond the header"]),
    ("b.csv", []),
    ("unlisted.csv", ["1"]),
    (None, ["1"]),
]
FIELDS = [(None, 1), ("a.csv", 1), ("a.csv", 2), ("b.csv", 1), ("c.csv", 1)]
EXPECTED_PROFILES = [
    (None, 1, "empty", 0, 0, 0, 0),
    ("a.csv", 1, "decimal", 3, 1, 2, 3),
    ("a.csv", 2, "text", 3, 1, 2, 1),
    ("b.csv", 1, "integer", 1, 0, 1, 1),
    ("c.csv", 1, "empty", 0, 0, 0, 0),
]


def compute_profiles(spark, records, fields):
    fields_df = spark.createDataFrame(fields, "file_name string, field_no int")
    headers_df = fields_df.selectExpr("*", "'H' AS header", "'h' AS column_name")
    records_df = spark.createDataFrame(
        records, "file_name string, field_values array<string>"
    )
    return column_profiles(records_df, headers_df).drop("header", "column_name")


def test_values_are_shuffled_once_without_file_name(spark, capsys):
    compute_profiles(spark, RECORDS, FIELDS).explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput (.*)", capsys.readouterr().out)
    (columns,) = [columns for columns in exchange_inputs if "value#" in columns]
    assert re.fullmatch(r"\[3\]: \[value#\d+, \w+#\d+L, count#\d+L\]", columns)


def test_edge_case_records_count_only_toward_matching_fields(spark):
    assert collect_rows(compute_profiles(spark, RECORDS, FIELDS)) == EXPECTED_PROFILES
    assert (
        collect_rows(compute_profiles(spark, RECORDS, FIELDS[1:2] * 2))
        == EXPECTED_PROFILES[1:2] * 2
    )
    assert collect_rows(compute_profiles(spark, [], FIELDS)) == [
        (*field, "empty", 0, 0, 0, 0) for field in FIELDS
    ]
    assert collect_rows(compute_profiles(spark, RECORDS, [])) == []


def test_hash_collisions_do_not_merge_fields(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda *_: length("file_name"))
    assert collect_rows(compute_profiles(spark, RECORDS, FIELDS)) == EXPECTED_PROFILES
