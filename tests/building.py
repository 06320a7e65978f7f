"""Helpers for building small test inputs."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame, SparkSession

FIRST_MONDAY = date(2021, 1, 4)


def monday(week: int) -> date:
    return FIRST_MONDAY + timedelta(weeks=int(week))


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_series(
    spark: SparkSession,
    rain: Sequence[float] | None = None,
    **volumes: Iterable[float | None],
) -> DataFrame:
    """Build one leaf series per neighbourhood keyword, on consecutive Mondays. A None value omits that week."""
    rows = [
        (
            "leaf",
            "Other",
            neighbourhood,
            monday(week),
            y,
            0.0 if rain is None else float(rain[week]),
        )
        for neighbourhood, values in volumes.items()
        for week, y in enumerate(
            values.tolist() if isinstance(values, np.ndarray) else values
        )
        if y is not None
    ]
    y_type = "double" if any(isinstance(row[4], float) for row in rows) else "bigint"
    schema = f"level string, category string, neighbourhood string, ds date, y {y_type}, rain_mm double"
    return spark.createDataFrame(rows, schema)


def tallies(category: str, neighbourhood: str, volumes: Iterable[int]) -> list[tuple]:
    """Build ``weekly_counts`` rows for consecutive weeks, with periodic rainfall values."""
    return [
        (
            *monday(week).isocalendar()[:2],
            category,
            neighbourhood,
            int(volume),
            float(7 * week % 23),
        )
        for week, volume in enumerate(volumes)
    ]


def make_request(
    opened: str | None = "2025-01-06",
    area: str | None = "Elm",
    kind: str | None = "Pothole",
    source: str = "a.csv",
    received: str = "2025-01-07",
) -> tuple:
    """Build a ``request_log`` row."""
    return (
        1,
        kind,
        area,
        opened,
        None,
        None,
        None,
        None,
        "web",
        source,
        parse_utc(received),
    )


def listing(
    request_id: int,
    status: str | None,
    updated_at: str | None,
    fetched_at: str,
    area: str | None = "Elm",
) -> tuple:
    """Build a request snapshot row as it appears in a feed download."""
    timestamps = (parse_utc("2025-01-01"), updated_at and parse_utc(updated_at))
    return (
        request_id,
        "Pothole",
        status,
        *timestamps,
        None,
        area,
        1.0,
        2.0,
        parse_utc(fetched_at),
    )


def write_files(directory: Path, contents: dict[str, str]) -> str:
    """Write text files to a directory and return its path."""
    directory.mkdir(parents=True, exist_ok=True)
    for name, text in contents.items():
        (directory / name).parent.mkdir(exist_ok=True)
        (directory / name).write_bytes(text.encode())
    return str(directory)


def list_data_files(directory: Path) -> set[Path]:
    """Return the Parquet part files under a directory. Every write generates new file names."""
    return set(directory.rglob("part-*.parquet"))
