from datetime import UTC, date, datetime, timedelta, timezone

from hypothesis import given, settings
from hypothesis import strategies as st

from civicspark.functions.timestamps import (
    parse_timestamp,
    format_utc_compact,
    format_utc_iso,
)
from civicspark.functions.weeks import first_monday_week_start, iso_week_start
from civicspark.operators.demand import (
    filter_demand_requests,
    drop_invalid_dates,
    weekly_volume,
    with_calendar_columns,
)
from civicspark.schemas import REQUEST_LOG_SCHEMA
from tests.building import make_request, parse_utc
from tests.comparing import collect_column, collect_rows


def parse_timestamps(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    return collect_column(df.withColumn("at", parse_timestamp("text")), "at", by="i")


def test_parses_supported_timestamp_formats(spark):
    expected = {
        "2025-01-05": "2025-01-05",
        "01/03/2025": "2025-01-03",
        "02/29/2024": "2024-02-29",
        "  2025-01-05 09:02:03 ": "2025-01-05T09:02:03",
        "2025-01-05T09:02:03.5Z": "2025-01-05T09:02:03.5",
        "2025-01-05T17:30:00-08:00": "2025-01-06T01:30",
        "2025-01-01T00:10:00.000001+05:45": "2024-12-31T18:25:00.000001",
        "1969-12-31T23:59:59.25-00:30": "1970-01-01T00:29:59.25",
        # This time falls in a DST gap in the test session's time zone.
        "2024-09-29 03:00:00": "2024-09-29T03:00",
    }
    assert parse_timestamps(spark, expected) == [
        parse_utc(text) for text in expected.values()
    ]


def test_invalid_timestamps_parse_to_null(spark):
    # Synthetic malformed values.
    texts = [
        None,
        "",
        "Unknown",
        "today",
        "2025",
        "2025-1-5",
        "2025-02-29",
        "2025-13-01",
        "0000-01-01",
        "1/3/2025",
    ]
    texts += [
        "13/01/2025",
        "01/03/2025 10:00:00",
        "2025-01-05T",
        "2025-01-05Z",
        "2025-01-05T10:00",
        "2025-01-05\n",
    ]
    texts += [
        f"2025-01-05T{time}"
        for time in (
            "24:00:00",
            "10:60:00",
            "10:00:60",
            "10:00:00.",
            "10:00:00.1234567",
        )
    ]
    texts += [
        f"2025-01-05T10:00:00{zone}"
        for zone in ("z", " Z", "+0100", "+01", "+24:00", " UTC")
    ]
    assert parse_timestamps(spark, [*texts, "２０２５-01-05"]) == [None] * (
        len(texts) + 1
    )


TIMEZONES = st.integers(-1439, 1439).map(
    lambda minutes: timezone(timedelta(minutes=minutes))
)


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.datetimes(datetime(2, 1, 1), datetime(9998, 1, 1), timezones=TIMEZONES),
        min_size=50,
        max_size=100,
    )
)
def test_iso_timestamps_round_trip(spark, timestamps):
    assert parse_timestamps(spark, [ts.isoformat() for ts in timestamps]) == [
        ts.astimezone(UTC) for ts in timestamps
    ]


def test_formats_timestamps_in_utc_without_fractional_seconds(spark):
    df = spark.createDataFrame(
        [(parse_utc("2024-09-29T03:00:01.9"),), (parse_utc("1969-12-31T23:59:59.5"),)],
        "at timestamp",
    )
    assert collect_rows(
        df.select(
            format_utc_iso("at").alias("text"), format_utc_compact("at").alias("stamp")
        )
    ) == [
        ("1969-12-31T23:59:59Z", "19691231T235959Z"),
        ("2024-09-29T03:00:01Z", "20240929T030001Z"),
    ]


def test_week_start_dates_match_standard_library(spark):
    keys = [(year, week) for year in range(1999, 2030) for week in range(1, 53)]
    weeks_df = spark.createDataFrame(keys, "year int, week int")
    week_starts_df = weeks_df.withColumns(
        {"iso": iso_week_start(), "first": first_monday_week_start()}
    )
    assert collect_rows(week_starts_df) == [
        (
            year,
            week,
            date.fromisocalendar(year, week, 1),
            datetime.strptime(f"{year} {week} Mon", "%Y %W %a").date(),
        )
        for year, week in keys
    ]


def test_calendar_columns_at_year_boundary(spark):
    requests_df = spark.createDataFrame(
        [make_request("2021-01-01"), make_request("2024-12-30")], REQUEST_LOG_SCHEMA
    )
    assert collect_rows(
        with_calendar_columns(drop_invalid_dates(requests_df)),
        "year",
        "week",
        "iso_year",
        "dayofweek",
        "week_start",
    ) == [
        (2021, 53, 2020, 4, date(2020, 12, 28)),
        (2024, 1, 2025, 0, date(2024, 12, 30)),
    ]


def test_only_calendar_year_basis_merges_first_and_last_week_of_year(spark):
    demand_df = filter_demand_requests(
        spark.createDataFrame(
            [make_request("2024-01-02"), make_request("2024-12-30")], REQUEST_LOG_SCHEMA
        )
    )
    assert collect_rows(
        weekly_volume(demand_df, "calendar"), "year", "week", "volume"
    ) == [(2024, 1, 2)]
    assert collect_rows(weekly_volume(demand_df, "iso"), "year", "week", "volume") == [
        (2024, 1, 1),
        (2025, 1, 1),
    ]
