"""Streaming tests that stop the query after each input delivery and restart it from its checkpoint."""

import itertools
import os
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from civicspark.plans.normalization import get_export_store
from civicspark.sources.merge_table import MergeTable
from civicspark.streaming import backlog, demand, exports, forecast_runs
from civicspark.streaming.watch import Watch
from tests.awkward_tables import write_table
from tests.building import (
    list_data_files,
    listing,
    monday,
    make_request,
    parse_utc,
    write_files,
)
from tests.comparing import collect_rows


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def deliver(spark, tmp_path, out):
    """Return a helper that writes rows to a new source file and runs a stream until all available input is processed."""
    input_dir = tmp_path / "inbox"
    file_ids = itertools.count()
    input_dir.mkdir()

    def write_and_process(start_stream, table_name, rows):
        write_table(tmp_path, table_name, rows)
        (tmp_path / f"{table_name}.parquet").rename(
            input_dir / f"{next(file_ids)}.parquet"
        )
        query = start_stream(spark, Watch(str(input_dir), partitions=2), out)
        query.awaitTermination()
        return query

    return write_and_process


def test_replayed_uncommitted_batch_is_not_double_counted(
    spark, deliver, out, monkeypatch
):
    deliver(
        demand.stream_weekly_volume,
        "request_log",
        [make_request("2020-01-06", received="2020-01-12T23:59:59")],
    )

    def fail_after_upsert(table, *args, upsert=MergeTable.upsert):
        upsert(table, *args)
        raise OSError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patch.setattr(MergeTable, "upsert", fail_after_upsert)
        deliver(
            demand.stream_weekly_volume,
            "request_log",
            [make_request("2020-01-06", received="2020-01-13"), make_request()],
        )

    deliver(
        demand.stream_weekly_volume,
        "request_log",
        [make_request("2020-01-07", received="2025-06-01")],
    )
    volume_df = demand.weekly_volume_table(spark, out).read()
    assert collect_rows(
        volume_df, "week_start", "volume", "n_late", "last_received"
    ) == [
        (date(2020, 1, 6), 3, 2, parse_utc("2025-06-01")),
        (date(2025, 1, 6), 1, 0, parse_utc("2025-01-07")),
    ]


def test_alerts_update_on_late_data_and_new_weeks(spark, deliver, out):
    def process_volumes(volumes):
        rows = [
            make_request(str(monday(week)))
            for week, volume in volumes.items()
            for _ in range(volume)
        ]
        query = deliver(demand.stream_trend_alerts, "request_log", rows)
        return (
            collect_rows(
                demand.read_alerts(spark, out), "as_of", "direction", "cur", "baseline"
            ),
            query,
        )

    assert process_volumes({0: 99, 9: 10, 10: 20})[0] == [(monday(10), "up", 20, 15)]
    assert process_volumes({6: 30, 5: 99})[0] == []
    assert process_volumes({6: 30})[0] == [(monday(10), "down", 20, 30)]
    alerts, query = process_volumes({20: 1})
    assert alerts == []
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 1


def test_moved_or_closed_request_is_removed_from_previous_backlog(spark, deliver, out):
    first_snapshot = [
        listing(1, None, None, "2025-05-01", area=""),
        listing(2, "open", None, "2025-05-01"),
    ]
    deliver(backlog.stream_open_backlog, "request_snapshots", first_snapshot)
    assert collect_rows(
        backlog.read_backlog(spark, out), "neighbourhood", "n_open"
    ) == [("Elm", 1), ("Unknown", 1)]

    timestamps = ("2025-05-02", "2025-05-08")
    second_snapshot = [
        listing(1, "open", *timestamps, area="Oak"),
        listing(2, " Closed", *timestamps),
    ]
    deliver(
        backlog.stream_open_backlog,
        "request_snapshots",
        second_snapshot + first_snapshot,
    )
    backlog_df = backlog.read_backlog(spark, out).drop("category")
    assert collect_rows(backlog_df) == [
        ("Elm", 1, 0, None),
        ("Oak", 1, 1, parse_utc("2025-01-01")),
    ]


def test_passing_run_can_fail_quality_gate_after_new_data(spark, deliver, out):
    def process_forecasts(*rows):
        deliver(forecast_runs.stream_run_metrics, "forecast_log", list(rows))
        return collect_rows(
            forecast_runs.run_metrics_table(spark, out).read().drop("bucket")
        )

    unchanged_run = (2, 1, 0, 0, None, True)
    initial_metrics = process_forecasts(
        (1, monday(0), 10.0, 11.0, 9.0, 12.0), (2, monday(0), 5.0, 5.0, None, 9.0)
    )
    assert initial_metrics == [(1, 1, 1, 0.1, 1, True), unchanged_run]
    assert process_forecasts((1, monday(1), 2.0, 9.0, None, None)) == [
        (1, 2, 5, 1.8, 1, False),
        unchanged_run,
    ]


def test_exports_are_processed_exactly_once_regardless_of_file_age(
    spark, tmp_path, out
):
    def process_files(files):
        source = Watch(write_files(tmp_path / "raw files", files), files_per_batch=1)
        exports.stream_exports(spark, source, out).awaitTermination()
        return collect_rows(get_export_store(spark, out).counts("source_file"))

    first_csv = "opened;local area;service_type\nx;Elm;Pothole\nx;;Pothole\n"
    assert process_files(
        {"a [1].csv": first_csv, "year=2020/b.csv": first_csv, "c.txt": first_csv}
    ) == [("a [1].csv", 1, 1)]
    initial_files = list_data_files(tmp_path / "out")
    second_csv = "service_type;opened;neighborhood\nx;x;x\n"
    write_files(tmp_path / "raw files", {"b.csv": second_csv})
    os.utime(tmp_path / "raw files" / "b.csv", (1e9, 1e9))
    assert process_files({}) == [("a [1].csv", 1, 1), ("b.csv", 1, 0)]
    assert initial_files < list_data_files(tmp_path / "out")


def test_export_stream_replays_failed_batch_and_processes_new_files(
    spark, tmp_path, out, monkeypatch
):
    def fail_load(*args):
        raise OSError("made-up crash")

    csv_text = "service_type;opened;neighborhood\nx;x;x\n"
    source = Watch(write_files(tmp_path / "raw", {"_a.csv": csv_text}))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patch.setattr(exports, "load_exports", fail_load)
        exports.stream_exports(spark, source, out).awaitTermination()

    write_files(tmp_path / "raw", {".b.csv": csv_text, "c_06:00.csv": csv_text})
    exports.stream_exports(spark, source, out).awaitTermination()
    counts = collect_rows(get_export_store(spark, out).counts("source_file"))
    assert counts == [(".b.csv", 1, 0), ("_a.csv", 1, 0), ("c_06:00.csv", 1, 0)]


def test_stream_with_trigger_interval_keeps_running_and_preserves_session_config(
    spark, tmp_path, out
):
    source = Watch(
        write_files(tmp_path / "inbox", {}), interval="200 milliseconds", partitions=3
    )
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    query = demand.stream_weekly_volume(spark, source, out)
    try:
        assert spark.conf.get("spark.sql.shuffle.partitions") == original_partitions
        for n_files in (1, 2):
            os.rename(
                write_table(tmp_path, "request_log", [make_request()]),
                f"{source.folder}/{n_files}.parquet",
            )
            # The first call may return based on a directory listing that started just before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            assert collect_rows(
                demand.weekly_volume_table(spark, out).read(), "volume"
            ) == [(n_files,)]
    finally:
        query.stop()
