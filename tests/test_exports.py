"""Tests for reading and normalizing CSV exports. All files are synthetic, including the corrupt ones."""

import csv
import io
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from civicspark.functions.delimited import split_fields
from civicspark.operators.normalize import resolve_header_aliases
from civicspark.plans.normalization import (
    get_export_store,
    normalize_exports,
    normalize_exports_strictly,
    profile_columns,
    profile_exports,
)
from civicspark.sources.exports import (
    ExportFiles,
    find_exports,
    profile_headers,
    read_headers,
    scan_records,
)
from tests.awkward_tables import write_table
from tests.building import list_data_files, write_files
from tests.comparing import collect_column, collect_rows

HEADER = "Service Request Type;Local Area;Opened\n"


def scan_exports(spark, folder, files, **options):
    return collect_rows(
        scan_records(find_exports(spark, write_files(folder, files), **options))
    )


FIELDS = st.lists(st.text(alphabet='ab;,|"\\ $1é', max_size=6), min_size=1, max_size=5)


@pytest.mark.parametrize("delimiter", [";", ",", "|", "\t"])
@settings(max_examples=3, deadline=None, database=None)
@given(records=st.lists(FIELDS, min_size=40, max_size=60))
def test_split_fields_round_trips_csv_writer_output(spark, delimiter, records):
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=delimiter).writerows(records)
    lines_df = spark.createDataFrame(
        list(enumerate(buffer.getvalue().splitlines())), "i int, line string"
    )
    assert (
        collect_column(
            lines_df.withColumn("fields", split_fields("line", delimiter)),
            "fields",
            by="i",
        )
        == records
    )


def test_pads_short_records_and_skips_long_records(spark, tmp_path):
    records = scan_exports(
        spark, tmp_path, {"a.csv": 'a;b;c\n1;2;3\n4;5\n6;7;8;9\n1;2;3;\nNA;"n/a"; NA\n'}
    )
    assert [values for _, values in records] == [
        [None, None, " NA"],
        ["1", "2", "3"],
        ["4", "5", None],
    ]


def test_header_is_first_non_blank_line_only(spark, tmp_path):
    files = {"a.csv": "\n  \n\ufeffa;b\n\na;b\n", "b.csv": "\ufeffa\r\n\r\n1\r\n2"}
    assert scan_exports(spark, tmp_path, files) == [
        ("a.csv", ["a", "b"]),
        ("b.csv", ["1"]),
        ("b.csv", ["2"]),
    ]


def test_reads_only_top_level_csv_files(spark, tmp_path):
    names = [
        "a [1] + %41.csv",
        "b.CSV",
        "c.csv.bak",
        "old/d.csv",
        "year=1/e.csv",
        "folder.csv/f.csv",
    ]
    assert scan_exports(spark, tmp_path / "in box", dict.fromkeys(names, "a\n1\n")) == [
        (names[0], ["1"])
    ]


def test_reads_files_with_hidden_or_special_names(spark, tmp_path):
    names = [".dot.csv", "_late.csv", "export_06:00.csv", "ok.csv"]
    assert scan_exports(spark, tmp_path, dict.fromkeys(names, "a\n1\n")) == [
        (name, ["1"]) for name in names
    ]
    assert collect_rows(
        scan_records(find_exports(spark, str(tmp_path / names[2])))
    ) == [(names[2], ["1"])]


def test_only_spaces_tabs_and_trailing_carriage_return_count_as_blank(spark, tmp_path):
    records = scan_exports(
        spark, tmp_path, {"a.csv": "\t\r\na\n \t \r\n\x0c\n\x00\n\r\r\n\r \nx\ry\r\n"}
    )
    assert [values for _, values in records] == [
        ["\x00"],
        ["\x0c"],
        ["\r"],
        ["\r "],
        ["x\ry"],
    ]


def test_quoted_newline_ends_record_unless_multiline(spark, tmp_path):
    files = {"a.csv": 'a;b\n1;"two\n\nlines"\r\n5" pipe;x\n'}
    assert [
        values for _, values in scan_exports(spark, tmp_path, files, multiline=True)
    ] == [
        ["1", "two\n\nlines"],
        ['5" pipe', "x"],
    ]
    assert len(scan_exports(spark, tmp_path, files)) == 3


def test_multiline_records_stay_intact_across_file_splits(spark, tmp_path, setting):
    setting("spark.sql.files.maxPartitionBytes", "400")
    rng = random.Random(0)
    records = [
        [f"{n:03}", "".join(rng.choices(['"', ";", "\n", "\n", "é", " "], k=20))]
        for n in range(200)
    ]
    records[77][1] *= 100
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=";").writerows([["no", "two\nlines"], *records])
    assert [
        values
        for _, values in scan_exports(
            spark, tmp_path, {"a.csv": buffer.getvalue()}, multiline=True
        )
    ] == records


def test_profiles_columns_of_files_matching_glob(spark, tmp_path, caplog):
    files = {
        "x_1.csv.bak": "N;Opened;t;e\n 1 ;1.;1;NA\n-2;3e5;1,5\n-2;4\n9;9;9;9;9\n",
        "x_2.csv": "only\n",
    }
    files |= {"x_blank.csv": "", "X_3.csv": "a\n", "x_/4.csv": "a\n"}
    assert collect_rows(
        profile_columns(spark, write_files(tmp_path, files), "x_*.csv*")
    ) == [
        ("x_1.csv.bak", 1, "N", "n", "integer", 3, 0, 2, 3),
        ("x_1.csv.bak", 2, "Opened", "opened_date", "decimal", 3, 0, 3, 3),
        ("x_1.csv.bak", 3, "t", "t", "text", 2, 1, 2, 1),
        ("x_1.csv.bak", 4, "e", "e", "empty", 0, 3, 0, 0),
        ("x_2.csv", 1, "only", "only", "empty", 0, 0, 0, 0),
    ]
    assert "Can't read x_blank.csv" in caplog.text


def test_long_quoted_field_is_not_truncated(spark, tmp_path):
    long_field = 'said ""no""; ' * 20_000
    assert scan_exports(spark, tmp_path, {"a.csv": f'a;b\n"{long_field}";end\n'}) == [
        ("a.csv", [long_field.replace('""', '"'), "end"])
    ]


def test_large_file_is_split_across_partitions(spark, tmp_path, setting):
    setting("spark.sql.files.maxPartitionBytes", "2000")
    folder = write_files(
        tmp_path, {"a.csv": "n;x\n" + "".join(f"{n};x\n" for n in range(2000))}
    )
    records_df = scan_records(find_exports(spark, folder))
    numbers, partition_ids = zip(
        *collect_rows(
            records_df.selectExpr("int(field_values[0])", "spark_partition_id()")
        ),
        strict=True,
    )
    assert list(numbers) == list(range(2000))
    assert len(set(partition_ids)) > 4


def test_profile_reports_unreadable_files_and_continues(spark, tmp_path, caplog):
    files = {"a.csv": 'x;"y;z"\n', "b.csv": '"x";"y;z"\n1\n', "c.csv": " x,y\n"}
    files |= {"d.csv": "\n \n", "e.csv": "", "_f.csv": "x"}
    assert collect_rows(
        profile_exports(spark, write_files(tmp_path, files)).drop("error")
    ) == [
        ("_f.csv", True, ",", ["x"], 1),
        ("a.csv", True, ";", ["x", "y;z"], 2),
        ("b.csv", True, ";", ["x", "y;z"], 2),
        ("c.csv", True, ",", [" x", "y"], 1),
        ("d.csv", False, None, None, None),
        ("e.csv", False, None, None, None),
    ]
    assert "Can't read d.csv" in caplog.text


def test_colliding_headers_are_ranked_by_alias_then_position(spark, tmp_path):
    folder = write_files(
        tmp_path,
        {"a.csv": "Local Area; NEIGHBORHOOD\t;neighbourhood;Ward;local area\n"},
    )
    resolved_df = resolve_header_aliases(read_headers(find_exports(spark, folder)))
    assert collect_column(resolved_df, "precedence", by="field_no") == [3, 2, 1, 1, 4]
    assert collect_column(resolved_df, "column_name", by="field_no") == [
        "neighbourhood"
    ] * 3 + ["ward", "neighbourhood"]


def test_normalizes_each_file_using_its_own_header(spark, tmp_path):
    files = {
        "a.csv": "Local area;Service request type;Opened;Neighbourhood;Ticket\nElm;Pothole;x;NA;T1\nElm;Noise;x;Oak\n",
        "b.csv": " OPENED ;latitude;service_type;neighborhood\ny;46,81;Graffiti;Ash\ny;4.5e1;Graffiti;Ash\ny;1;;Ash\n",
    }
    store = normalize_exports(
        spark, write_files(tmp_path / "raw", files), str(tmp_path / "out")
    )
    assert collect_rows(
        store.requests(),
        "output_name",
        "neighbourhood",
        "latitude",
        "category",
        "other_columns",
    ) == [
        ("a_normalized.parquet", "Elm", None, "Road Repair", [("ticket", "T1")]),
        ("a_normalized.parquet", "Oak", None, "Other", [("ticket", None)]),
        ("b_normalized.parquet", "Ash", None, "Urban Maintenance", []),
        ("b_normalized.parquet", "Ash", 45.0, "Urban Maintenance", []),
    ]
    assert collect_rows(store.quarantine(), "source_file", "address", "reasons") == [
        ("b.csv", "Unknown", "service_type")
    ]


def test_corrected_file_overwrites_only_its_own_output_and_quarantine(spark, tmp_path):
    raw_dir = tmp_path / "raw"
    output_dir = tmp_path / "out"
    normalize_exports(
        spark,
        write_files(
            raw_dir, {"a%.csv": HEADER + "x;;x\n", "b.csv": HEADER + "x;Oak;x\n"}
        ),
        str(output_dir),
    )
    unchanged_files = list_data_files(
        output_dir / "zone=requests" / "output_name=b_normalized.parquet"
    )

    write_files(raw_dir, {"a%.csv": HEADER + "x;Elm;x\n"})
    store = normalize_exports(spark, str(raw_dir / "a%.csv"), str(output_dir))
    assert collect_rows(store.counts("source_file")) == [
        ("a%.csv", 1, 0),
        ("b.csv", 1, 0),
    ]
    assert unchanged_files and unchanged_files <= list_data_files(output_dir)


def test_empty_redelivery_keeps_existing_rows_and_header_only_clears_them(
    spark, tmp_path
):
    raw_dir = tmp_path / "raw"
    output_dir = str(tmp_path / "out")
    normalize_exports(
        spark,
        write_files(raw_dir, dict.fromkeys(("_a.csv", "b:.csv"), HEADER + "x;Oak;x\n")),
        output_dir,
    )
    store = normalize_exports(
        spark, write_files(raw_dir, {"_a.csv": "", "b:.csv": HEADER}), output_dir
    )
    assert collect_rows(store.counts("source_file")) == [("_a.csv", 1, 0)]
    assert spark.read.parquet(
        f"{output_dir}/zone=requests/output_name=b%3A_normalized.parquet"
    ).isEmpty()


def test_supports_custom_delimiter_aliases_and_rules(spark, tmp_path):
    folder = write_files(
        tmp_path / "raw", {"a.csv": "What,Where,When\nPothole,Elm;Oak,soon\n"}
    )
    aliases = {"what": "service_type", "where": "neighbourhood", "when": "opened_date"}
    rules_path = write_table(tmp_path, "taxonomy_rules", [(1, 1, "hole", "Roads")])
    store = normalize_exports(
        spark,
        folder,
        str(tmp_path / "out"),
        delimiter=",",
        aliases=aliases,
        rules_path=rules_path,
    )
    assert collect_rows(store.requests(), "neighbourhood", "category") == [
        ("Elm;Oak", "Roads")
    ]


def test_logs_skipped_and_invalid_record_counts(spark, tmp_path, caplog):
    caplog.set_level("INFO", "civicspark")
    raw_dir = write_files(
        tmp_path / "raw", {"a.csv": HEADER + "x;Elm;x\nx;;x\nx;Elm;x;x\n"}
    )
    normalize_exports(spark, raw_dir, str(tmp_path / "out"))
    assert "{'n_records': 2, 'n_skipped': 1, 'n_invalid': 1}" in caplog.text


@pytest.mark.parametrize("name", ["blank.csv", "_hidden.csv"])
def test_returns_no_rows_when_all_files_are_unreadable(spark, tmp_path, name):
    store = normalize_exports(
        spark, write_files(tmp_path / "raw", {name: ""}), str(tmp_path / "out")
    )
    assert store.requests().isEmpty()


def test_read_error_fails_loading_but_not_profiling(spark, tmp_path):
    missing_files = ExportFiles(
        f"file:{tmp_path}", spark.sql("SELECT 'gone.csv' AS file_name, 9L AS n_bytes")
    )
    with pytest.raises(PythonException, match="FileNotFoundError"):
        read_headers(missing_files)
    assert collect_rows(profile_headers(missing_files), "readable") == [(False,)]


def test_empty_folder_is_logged_and_missing_folder_raises(spark, tmp_path, caplog):
    assert (
        normalize_exports(
            spark, write_files(tmp_path / "raw", {}), str(tmp_path / "out")
        )
        .requests()
        .isEmpty()
    )
    assert "No CSV files found" in caplog.text
    with pytest.raises(FileNotFoundError):
        normalize_exports(spark, str(tmp_path / "absent"), str(tmp_path / "out"))


def test_strict_mode_rejects_only_files_with_invalid_records(spark, tmp_path):
    raw_dir = tmp_path / "raw"
    output_dir = tmp_path / "out"
    files = {
        "bad.csv": HEADER + "x;Elm;x\nx;;x\n",
        "blank.csv": "\n",
        "good.csv": HEADER + "x;Elm;x\n;;;\n",
        "new.csv": HEADER,
    }
    assert collect_rows(
        normalize_exports_strictly(spark, write_files(raw_dir, files), str(output_dir))
    ) == [
        ("bad.csv", "failed", 2, 0, 1, None, 0),
        ("blank.csv", "unreadable", 0, 0, 0, None, 0),
        ("good.csv", "written", 1, 1, 0, "good_normalized.parquet", 1),
        ("new.csv", "written", 0, 0, 0, "new_normalized.parquet", 0),
    ]
    written_partitions = sorted(
        folder.name for folder in (output_dir / "zone=requests").iterdir()
    )
    assert written_partitions == [
        "output_name=good_normalized.parquet",
        "output_name=new_normalized.parquet",
    ]

    normalize_exports_strictly(
        spark, write_files(raw_dir, {"good.csv": files["bad.csv"]}), str(output_dir)
    )
    assert collect_rows(
        get_export_store(spark, str(output_dir)).counts("source_file")
    ) == [("bad.csv", 0, 1), ("good.csv", 0, 1)]
    assert [folder.name for folder in (output_dir / "zone=requests").iterdir()] == [
        "output_name=new_normalized.parquet"
    ]
    assert len(list_data_files(output_dir / "_superseded")) == 1
