"""Generate small edge-case input tables: nulls, duplicates, ties, boundary values, unusual text and key skew.

All data is synthetic, including the deliberately malformed dates and payloads.
"""

from __future__ import annotations

import json
import math
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

NAN, INF = math.nan, math.inf

SERVICE_TYPES = [
    *(
        "Pothole",
        "GRAFFITI on mattress",
        "Mattress with graffiti",
        "Streetlight over POTHOLE",
        "Street Light Out",
    ),
    *(
        "Large Item",
        "Noise",
        "noise",
        "CAFÉ patio",
        "路面の相談",
        "50% b_f (urgent)",
        "it's a \\ ${x}",
        " ",
        "unknown",
    ),
]
AREAS = ["Quillmere Centre"] * 6 + [
    "quillmere centre",
    "Café",
    "Cafe\u0301",
    " ",
    "a_b",
    "b",
    "Ｚ",
    "😀",
    "1:2",
]
ADDRESSES = ["1 Elm St"] * 4 + [
    '2, "Oak"',
    "3\\",
    " 4 ",
    "5\nb",
    "6\r\nb",
    '""',
    "#7",
    "NA",
    "null",
    "é",
    "\t",
]
MISSING_VALUES = [None, "", "Unknown"]
EDGE_CASE_TIMESTAMPS = [
    *(
        "2024-12-30",
        "2021-01-01",
        "01/03/2025",
        " 2025-01-05T17:30:00-08:00 ",
        "2025-03-09 02:30:00",
    ),
    *(
        "2025-01-05T09:02:00.5Z",
        "2025-01-06T00:10:00.123456+05:45",
        "2000-01-02",
        "2000-01-03",
        "1999-12-31",
    ),
    *(
        "2025-02-29",
        "13/01/2025",
        "2025-01-05T24:00:00",
        "2025-1-5",
        "2025-01-05T09:02",
        "2025-01-05Z",
        "soon",
    ),
    *(
        "2025-01-05T09:02:00.1234567",
        "2025-01-05\n",
        "0000-00-00 00:00:00",
        "2202-06-14",
        "1969-12-31T23:59:59.5Z",
    ),
]
COORDINATES = [46.81, 46.81, 46.8149, -0.005, 0.0, 90.0, -141.4, 180.5, NAN, None]
CATEGORIES = ["Road Repair", "Other", "a", "a_a"]

_TIMESTAMP = pa.timestamp("us", "UTC")
_TEXT = pa.string()
_INT = pa.int32()
_LONG = pa.int64()
_REAL = pa.float64()
_TREE_NODE = pa.struct(
    {
        "feature": _INT,
        "threshold": _REAL,
        "left_child": _INT,
        "right_child": _INT,
        "value": _REAL,
    }
)
SCHEMAS = {
    "request_log": {
        "request_id": _LONG,
        **dict.fromkeys(
            ("service_type", "neighbourhood", "opened_date", "closed_date", "address"),
            _TEXT,
        ),
        **dict.fromkeys(("latitude", "longitude"), _REAL),
        **dict.fromkeys(("channel", "source_file"), _TEXT),
        "received_at": _TIMESTAMP,
    },
    "export_lines": {"file_name": _TEXT, "line_no": _LONG, "line_text": _TEXT},
    "request_snapshots": {
        "service_request_id": _LONG,
        **dict.fromkeys(("service_name", "status"), _TEXT),
        **dict.fromkeys(("requested_datetime", "updated_datetime"), _TIMESTAMP),
        **dict.fromkeys(("address", "neighborhood"), _TEXT),
        **dict.fromkeys(("latitude", "longitude"), _REAL),
        "fetched_at": _TIMESTAMP,
    },
    "budget_lines": {
        "fiscal_year": _INT,
        "department": _TEXT,
        "program": _TEXT,
        "budget": _LONG,
    },
    "weekly_counts": {
        **dict.fromkeys(("year", "week"), _INT),
        **dict.fromkeys(("service_category", "neighborhood"), _TEXT),
        "volume": _LONG,
        "rain": _REAL,
    },
    "saved_models": {
        "model_id": _LONG,
        **dict.fromkeys(("category", "neighbourhood"), _TEXT),
        "origin": pa.date32(),
        **dict.fromkeys(("intercept", "slope"), _REAL),
        "changepoints": pa.list_(pa.struct({"start_t": _REAL, "delta": _REAL})),
        "season": pa.list_(
            pa.struct({"harmonic": _INT, "sin_coef": _REAL, "cos_coef": _REAL})
        ),
        **dict.fromkeys(("rain_coef", "sigma"), _REAL),
    },
    "saved_forests": {
        "model_id": _LONG,
        **dict.fromkeys(("category", "neighbourhood"), _TEXT),
        "features": pa.list_(_TEXT),
        **dict.fromkeys(("base_score", "learning_rate"), _REAL),
        "trees": pa.list_(pa.list_(_TREE_NODE)),
    },
    "forecast_log": {
        "run_id": _LONG,
        "ds": pa.date32(),
        **dict.fromkeys(("y", "yhat", "yhat_lower", "yhat_upper"), _REAL),
    },
    "weather_responses": {
        "response_id": _LONG,
        "year": _INT,
        "week": _INT,
        "status_code": _INT,
        "payload": _TEXT,
    },
    "taxonomy_rules": {
        "rule_id": _LONG,
        "priority": _INT,
        "keyword": _TEXT,
        "category": _TEXT,
    },
}


def write_table(folder: Path, name: str, rows: list[tuple]) -> str:
    """Write rows to Parquet using the named table's schema, and return the file path."""
    schema = pa.schema(SCHEMAS[name])
    path = folder / f"{name}.parquet"
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )
    return str(path)


def write_empty_tables(folder: Path) -> None:
    for name in SCHEMAS:
        write_table(folder, name, [])


def write_awkward_tables(folder: Path, seed: int = 1) -> None:
    generator = _TableGenerator(seed)
    for name in SCHEMAS:
        rows = getattr(generator, name)()
        generator.shuffle(rows)
        write_table(folder, name, rows)


class _TableGenerator(random.Random):
    """Random row generator with one method per table in ``SCHEMAS``."""

    def mostly(
        self, default: object, edge_cases: list, probability: float = 0.1
    ) -> object:
        return self.choice(edge_cases) if self.random() < probability else default

    def text(self, values: list[str]) -> str | None:
        return self.mostly(self.choice(values), MISSING_VALUES)

    def with_repeats(self, rows: list[tuple]) -> list[tuple]:
        return rows + self.choices(rows, k=len(rows) // 10) + rows[:1] * 40

    def request_log(self) -> list[tuple]:
        rows = []
        for _ in range(4000):
            opened = datetime(2025, 6, 28, tzinfo=UTC) - timedelta(
                days=self.choice([45, 1200]) * self.random()
            )
            closed = opened + timedelta(hours=self.randint(-20, 200))
            timestamps = (
                self.mostly(ts.isoformat(), EDGE_CASE_TIMESTAMPS + MISSING_VALUES)
                for ts in (opened, closed)
            )
            location = (self.text(ADDRESSES), *self.choices(COORDINATES, k=2))
            source = self.choice(
                [
                    "a.csv",
                    "a",
                    "x/y=%41:[*].csv",
                    "",
                    f"{opened:%Y}.csv",
                    f"_{opened:%Y} é.csv",
                ]
            )
            received = opened + timedelta(days=self.mostly(0, [7, 30, 200]))
            service_type = self.text(SERVICE_TYPES)
            area = self.text(AREAS)
            rows.append(
                (
                    self.randrange(3000),
                    service_type,
                    area,
                    *timestamps,
                    *location,
                    self.text(["web"]),
                    source,
                    received,
                )
            )
        return self.with_repeats(rows)

    def export_lines(self) -> list[tuple]:
        headers = {
            "a.csv": [
                "Service Request Type",
                "Neighbourhood",
                "Opened",
                "Latitude",
                "Longitude",
            ],
            "b [1] {2} + 100%41 é.csv": [
                "OPENED ",
                "Local area",
                '"x; y"',
                "neighborhood",
                "service_type",
                "Category",
            ],
            "twice.csv": [
                "opened",
                "Opened",
                "opened_date",
                "service_type",
                "neighbourhood",
                "",
                "",
                "source_file",
            ],
            "no_area.csv": ["service request type", "opened"],
            "same.csv": ["service request type", "opened"],
            "comma.csv": ['a,"b,c",d'],
            **dict.fromkeys(
                ("_late.csv", ".dot.csv"), ["service_type", "neighbourhood", "opened"]
            ),
            "export_06:00.csv": ["service_type", "neighbourhood", "opened", "Remarks"],
            "upper.CSV": ["service_type", "neighbourhood", "opened"],
            "year=2020/old.csv": ["service_type", "neighbourhood", "opened"],
        }
        fields = [
            "Pothole",
            "Elm",
            "2025-01-05",
            '"a;""b"""',
            "46.5",
            "-1e2",
            "46,81",
            " x ",
            "\\",
            "#1",
            "inf",
        ]
        fields += ['" large  item "', "x\r"]
        rows = [
            ("blank.csv", 1, "  "),
            ("header.csv", 7, "service_type;opened"),
            ("good.csv", 2, "Pothole;Elm;soon"),
        ]
        rows.append(("good.csv", 1, "\ufeffservice_type;neighbourhood;opened"))
        for file_name, header in headers.items():
            lines = [
                *self.choice([[], ["", "  "]]),
                self.choice(["", "\ufeff"]) + ";".join(header),
            ]
            for _ in range(60):
                n_fields = self.mostly(len(header), range(len(header) + 3), 0.3)
                values = (
                    self.mostly(
                        self.choice(fields), ["", "NA", '"null"', '""', "Unknown"]
                    )
                    for _ in range(n_fields)
                )
                lines.append(
                    self.mostly(
                        ";".join(values), [";".join(header), " ", " \t\r", "\x0c"]
                    )
                )
            rows += [
                (file_name, 2 * index + 1, line) for index, line in enumerate(lines)
            ]
        return rows

    def request_snapshots(self) -> list[tuple]:
        start = datetime(2025, 4, 5, 13, 59, 59, 250000, tzinfo=UTC)
        fetch_times = [
            start + timedelta(days=days) for days in (0, 0.000005, 30, 50, 60, 70, 80)
        ]
        rows = []
        for request_id in (*range(120), -5, 2**62):
            attributes = None
            for fetched_at in (ts for ts in fetch_times if self.random() < 0.7):
                if attributes is None or self.random() < 0.4:
                    status = self.text(["open", "closed", " CLOSED ", "closed\t"])
                    timestamps = (
                        self.mostly(self.choice(fetch_times), [None], 0.2)
                        for _ in range(2)
                    )
                    location = (
                        self.text(ADDRESSES),
                        self.text(AREAS),
                        *self.choices([*COORDINATES, INF, -INF], k=2),
                    )
                    attributes = (
                        self.text(SERVICE_TYPES),
                        status,
                        *timestamps,
                        *location,
                    )
                rows.append((request_id, *attributes, fetched_at))
        return self.with_repeats(rows)

    def budget_lines(self) -> list[tuple]:
        years = [2024, 2025, 1900, None]
        amounts = [0, -7, 1200, 2**40, None]
        rows = [
            (
                self.choice(years),
                self.text(ADDRESSES),
                self.text(SERVICE_TYPES),
                self.choice(amounts),
            )
            for _ in range(150)
        ]
        return self.with_repeats([*rows, (None,) * 4, (2030, "", "", None)])

    def weekly_counts(self) -> list[tuple]:
        mondays = [
            date(2025, 6, 23) - timedelta(weeks=weeks_ago) for weeks_ago in range(250)
        ]
        rows = []
        for category in CATEGORIES:
            for area in sorted(set(AREAS)):
                n_weeks = self.choice([0, 1, 4, 5, 100, 101, 250])
                baseline = self.choice([3, 12, 400])
                for monday in self.choice(
                    [mondays[:n_weeks], self.sample(mondays, n_weeks)]
                ):
                    volume = self.mostly(
                        baseline + self.randrange(baseline),
                        [baseline * 5, baseline * 40],
                        0.03,
                    )
                    rain = self.mostly(self.randrange(200) / 10, [None, NAN, INF])
                    rows.append(
                        (*monday.isocalendar()[:2], category, area, volume, rain)
                    )
        boundary_volumes = [*[5_000_000_001] * 9, 9_000_000_007]
        rows += [
            (2024, week, "Other", "limit", volume, 0.0)
            for week, volume in enumerate(boundary_volumes, start=1)
        ]
        rows += [
            (2025, week, "Other", "tie", volume, 0.0)
            for week, volume in enumerate([19] * 4 + [24], start=22)
        ]
        rows += [
            (2025, week, "a", "tie", volume, 0.0)
            for week, volume in enumerate([31, 49], start=25)
        ]
        for _ in range(200):
            year = self.choice([2021, 2022, 1999, 2101, 2**31 - 1, None])
            week = self.choice([1, 53, 0, 2**31 - 1, None])
            rows.append(
                (
                    year,
                    week,
                    self.text(CATEGORIES),
                    self.text(["x"]),
                    self.choice([5, 0, -1, None]),
                    1.0,
                )
            )
        return rows + [row for row in rows if row[3] == "b"]

    def saved_models(self) -> list[tuple]:
        def random_float(scale: float) -> float | None:
            return self.mostly(self.uniform(-scale / 4, scale), [None, NAN, INF], 0.05)

        def random_array(make_element) -> list | None:
            return self.mostly(
                [
                    self.mostly(make_element(), [None])
                    for _ in range(self.choice([0, 1, 3, 40]))
                ],
                [None],
            )

        models = [
            (
                self.choice([*CATEGORIES, None, None, ""]),
                self.choice([*AREAS, None, None, "nowhere"]),
                self.mostly(date(2021, 1, 4), [None, date(2030, 1, 1)]),
                *(random_float(scale) for scale in (60, 2)),
                random_array(lambda: (random_float(4), random_float(1))),
                random_array(
                    lambda: (
                        self.mostly(self.randint(-1, 12), [None]),
                        random_float(3),
                        random_float(3),
                    )
                ),
                *(random_float(scale) for scale in (1, 20)),
            )
            for _ in range(120)
        ]
        return [
            (model_id - 3, *model)
            for model_id, model in enumerate(self.with_repeats(models))
        ]

    def saved_forests(self) -> list[tuple]:
        def make_leaf() -> tuple | None:
            return self.mostly(
                (
                    None,
                    NAN,
                    -4,
                    None,
                    self.mostly(self.uniform(-9, 9), [None, INF], 0.01),
                ),
                [None],
                0.01,
            )

        def make_split(left: int, right: int) -> tuple:
            feature = self.mostly(self.randrange(2), [-1, 3], 0.02)
            threshold = self.choice([4.0, 4.5, 18.0, 600.0])
            left = self.mostly(left, [0, 5, None], 0.03)
            return feature, self.mostly(threshold, [None, NAN], 0.01), left, right, None

        def make_tree() -> list | None:
            candidates = [
                [make_leaf()],
                [
                    make_split(2, 1),
                    make_leaf(),
                    make_split(3, 4),
                    make_leaf(),
                    make_leaf(),
                ],
            ]
            return self.mostly(self.choice(candidates), [[], None], 0.02)

        features = ["lag_mean", "rain_mm", "temp_c"]
        return [
            (
                model_id,
                self.choice([*CATEGORIES, None, None, ""]),
                self.choice([*AREAS, None, None, "nowhere"]),
                self.mostly(
                    self.sample(features, 2),
                    [None, [], [*features, "wind"], ["lag_mean", None]],
                ),
                *(
                    self.mostly(default, [None, NAN], 0.03)
                    for default in (self.choice([4.0, 20.0]), 0.3)
                ),
                self.mostly(
                    [make_tree() for _ in range(self.choice([0, 1, 5]))], [None], 0.03
                ),
            )
            for model_id in range(-3, 300)
        ]

    def forecast_log(self) -> list[tuple]:
        rows = []
        for _ in range(900):
            run_id = self.choice([1, self.randrange(40), -(2**61)])
            monday = date(2022, 1, 3) + timedelta(weeks=self.randrange(170))
            y = self.mostly(float(self.randint(8, 12)), [None, NAN])
            yhat = self.mostly(self.uniform(5, 15), [None, INF])
            rows.append(
                (
                    run_id,
                    monday,
                    y,
                    yhat,
                    self.mostly(9.0, [None, -INF], 0.3),
                    self.mostly(11.0, [None, NAN]),
                )
            )
        day = date(2025, 1, 6)
        rows += [(101, day, 0.1, 0.1, None, None)] * 7
        rows += [
            (102, day, 5.0, 10.0, 9.0, 1.0),
            (103, day, 0.0, 1.0, None, None),
            (104, day, None, 1.0, 0.0, 2.0),
        ]
        return self.with_repeats(rows)

    def weather_responses(self) -> list[tuple]:
        invalid_payloads = [
            None,
            "",
            "<html>",
            '{"hourly": [{"temp": 1}, {"te',
            '{"hourly": []}',
            '{"hourly": null}',
            "{}",
            "[]",
        ]
        incomplete_readings = [{}, {"rain": None, "x": [1]}]
        rows = []
        for response_id in range(500):
            year, week, _ = (
                date(2025, 6, 23) - timedelta(weeks=self.randrange(180))
            ).isocalendar()
            readings = [
                self.mostly(
                    {"temp": self.randint(-5, 25), "rain": {"1h": self.random()}},
                    incomplete_readings,
                )
                for _ in range(self.randint(1, 4))
            ]
            payload = self.mostly(
                json.dumps({"lat": 1, "hourly": readings}), invalid_payloads
            )
            rows.append(
                (
                    response_id,
                    year,
                    self.mostly(week, [99], 0.01),
                    self.mostly(200, [429, None]),
                    payload,
                )
            )
        return rows

    def taxonomy_rules(self) -> list[tuple]:
        keywords = [
            "pothole",
            "POTHOLE",
            "café",
            "路面",
            "50%",
            "b_f",
            "(urgent)",
            "n.ise",
            "'s a \\ ${x}",
        ]
        keywords += [" ", "", None]
        return [
            (
                rule_id,
                self.choice([-1, 5, 5, None]),
                self.choice(keywords),
                self.choice(["A", "it's", "", None]),
            )
            for rule_id in range(-2, 30)
        ]
