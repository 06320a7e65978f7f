import re
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from civicspark.plans.landing import land_budget, land_requests
from civicspark.plans.normalization import normalize_snapshots
from civicspark.schemas import BUDGET_SCHEMA, REQUEST_FEED_SCHEMA
from civicspark.sources.raw_zone import read_snapshots, write_snapshot
from tests.awkward_tables import write_table
from tests.building import listing, write_files
from tests.comparing import collect_rows

TEXT = st.none() | st.text(alphabet="a,\"\\\n\r \t#'é😀\ufeff", max_size=5)


@settings(max_examples=5, deadline=None, database=None)
@given(pairs=st.lists(st.tuples(TEXT, TEXT), min_size=100, max_size=150))
def test_snapshot_round_trips_arbitrary_text(spark, tmp_path_factory, pairs):
    folder = str(tmp_path_factory.mktemp("raw"))
    schema = "first string, i int, last string"
    write_snapshot(
        spark.createDataFrame([(a, i, b) for i, (a, b) in enumerate(pairs)], schema),
        folder,
        "a b+[1].csv",
    )
    landed_df = read_snapshots(spark, folder, ["a b+[1].csv"], schema)
    expected = [
        (i, a or None, b or None, "a b+[1].csv") for i, (a, b) in enumerate(pairs)
    ]
    assert collect_rows(landed_df, "i", "first", "last", "snapshot") == expected


def test_landing_again_overwrites_only_matching_snapshots(spark, tmp_path):
    raw_dir = tmp_path / "raw"
    initial_rows = [
        listing(1, "open", None, "2025-06-23T06:00:00"),
        listing(1, "open", None, "2025-06-30T06:02:14.2"),
    ]
    names = land_requests(
        spark,
        "elm",
        write_table(tmp_path, "request_snapshots", initial_rows),
        str(raw_dir),
    )
    assert names == ["elm_311_20250623T060000Z.csv", "elm_311_20250630T060214Z.csv"]

    updated_rows = [
        listing(1, "closed", None, "2025-06-30T06:02:14.2"),
        listing(2, "open", None, "2025-06-30T06:02:14.9"),
    ]
    land_requests(
        spark,
        "elm",
        write_table(tmp_path, "request_snapshots", updated_rows),
        str(raw_dir),
    )
    landed_df = read_snapshots(spark, str(raw_dir), names, REQUEST_FEED_SCHEMA)
    assert collect_rows(landed_df, "snapshot", "status") == [
        (names[0], "open"),
        (names[1], "closed"),
        (names[1], "open"),
    ]
    assert (
        next((raw_dir / names[1]).glob("*.csv"))
        .read_text()
        .startswith("service_request_id,service_name,")
    )
    assert not list((raw_dir / "_staging").iterdir())


def test_csv_feed_lands_with_current_timestamp_and_normalizes(spark, tmp_path):
    header = ",".join(re.findall(r"(\w+) \w+", REQUEST_FEED_SCHEMA))
    write_files(
        tmp_path,
        {
            "feed.csv": f"{header}\r\n7,Mattress,open,2025-01-03T10:15:00+01:00,,,Elm,1.5,2.5\r\n"
        },
    )
    names = land_requests(
        spark, "elm", str(tmp_path / "feed.csv"), str(tmp_path / "raw")
    )
    assert re.fullmatch(r"elm_311_\d{8}T\d{6}Z\.csv", names[0])

    normalized_df = normalize_snapshots(
        spark, str(tmp_path / "raw"), names, str(tmp_path / "clean")
    ).requests
    assert collect_rows(
        normalized_df, "status", "opened_date", "address", "longitude", "category"
    ) == [("open", "2025-01-03T09:15:00Z", "Unknown", 2.5, "Waste Management")]


def test_budget_lands_with_timestamped_or_explicit_name(spark, tmp_path):
    source_path = write_table(
        tmp_path, "budget_lines", [(2024, "Parks", "Paths", 2**40)]
    )
    raw_dir = str(tmp_path / "raw")
    run_time = datetime.fromisoformat("2025-06-30T08:00:00+02:00")
    assert (
        land_budget(spark, "elm", source_path, raw_dir, run_time=run_time)
        == "elm_budget_20250630T060000Z.csv"
    )
    for _ in range(2):
        assert land_budget(spark, "elm", source_path, raw_dir, "plan.csv") == "plan.csv"
    assert collect_rows(
        read_snapshots(spark, raw_dir, ["plan.csv"], BUDGET_SCHEMA)
    ) == [("plan.csv", 2024, "Parks", "Paths", 2**40)]


@pytest.mark.parametrize("name", [".", "..", "../other"])
def test_write_snapshot_rejects_path_traversal(spark, tmp_path, name):
    with pytest.raises(ValueError, match="plain file name"):
        write_snapshot(spark.range(1), str(tmp_path / "zone" / "raw"), name)
