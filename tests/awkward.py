"""Extend a dataset with synthetic edge-case rows concentrated in a few grid cells and hours."""

import json
import random
from datetime import date, datetime, timedelta
from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq

from tests.builders import DEFAULT_WEATHER_ROW, DEFAULT_ACCIDENT_ROW
from wetlane.schemas import MEASURES
from wetlane.sources.dataset import TABLE_SCHEMAS, table_path

SAMPLE_DATES = ["2025-12-31", "2026-01-01", "2026-01-02"]
ACCIDENT_VALUES = {
    "id": [*map(str, range(400)), "007", "7 ", "", "NA", "é", "～", "\U0001f600"],
    "data_inversa": [
        *SAMPLE_DATES * 8,
        " 2026-01-01 ",
        "2026-02-30",
        "2026-1-1",
        "9999-12-30",
        "1500-06-01",
        "NA",
    ],
    "horario": [
        f"{hour:02d}:{min_sec}"
        for hour in (0, 1, 2, 3, 21, 22, 23, 24)
        for min_sec in ("00:00", "00:01", "59:59")
    ],
    "uf": ["RJ"] * 8 + ["rj", "", "NA"],
    "br": ["101"] * 8 + ["101 ", "NA"],
    "km": [
        "-2",
        "-0,001",
        "0",
        "1,999",
        "2",
        "2,001",
        "3.9995",
        "4",
        "4,001",
        "6",
        "9999999,999",
        "1e9",
    ],
    "municipio": ["VILA", "Vila", "", "SÃO", "SÃO"],
    "causa_acidente": ["Sono", "sono", "", "a|b", "～", "\U0001f600"],
    "tracado_via": ["Reta", "Reta;Reta", " Curva ; Reta;", ";", "", "\tReta"],
    "mortos": ["0", "0", "1", "-1", "0.5", "100", "101", "2147483647", "1,0"],
    "feridos": ["0", "1", "2.5", "2147483647", "x"],
    "latitude": [
        "0",
        "-0,004",
        "0,005",
        "-0,005",
        "0.01",
        "0,02",
        "0,04",
        "-0,03",
        "-8,075",
        "1e-3",
        "12345,6",
        "1e999",
    ],
    "longitude": ["-48,29", "-48,295", "-48.3", "-48,26", " -48,33 ", "-4829e-2", "0"],
}
WEATHER_VALUES = {
    "latitude": ["0.0", "-0.0", "0.00", "0.01", "-0.01", "0.03", "-8.07", "0,0"],
    "longitude": ["-48.29", "-48.3", "-48.30"],
    "timestamp": [
        f"{day}T{hour:02d}:{minute}"
        for day in SAMPLE_DATES
        for hour in range(25)
        for minute in ("00", "30 ")
    ],
    **{
        name: ["0", "0.0", "1", "2.5", "-5", "9.5", "10", "86", "", "n/d", "1e1", " 3"]
        for name in MEASURES
    },
}


def _random_row(rng: random.Random, defaults: dict, choices: dict) -> dict:
    row = defaults | {name: rng.choice(values) for name, values in choices.items()}
    return {name: None if rng.random() < 0.02 else value for name, value in row.items()}


def _random_reply(rng: random.Random, index: int) -> dict:
    def random_location() -> dict:
        series = {
            name: rng.choices([0, 1.5, 61, None], k=rng.randint(0, 4))
            for name in MEASURES[:8]
        }
        times = rng.choices(
            [f"{SAMPLE_DATES[1]}T00:00", f"{SAMPLE_DATES[1]}T01:00", "cut"], k=3
        )
        return {
            "latitude": rng.choice([0.004, -0.006, None]),
            "longitude": -48.29,
            "hourly": {"time": times, **series},
        }

    return {
        "reply_id": -index,
        "request_id": rng.randrange(12),
        "attempt": rng.choice([1, 4, 5]),
        "fecha": rng.choice([*SAMPLE_DATES, ""]),
        "sent_at": datetime(2026, 9, 27, 2, 59, 59)
        + timedelta(seconds=rng.randrange(3)),
        "latitudes": rng.choices([0.0, -0.004, 0.01, None], k=rng.randint(1, 3)),
        "longitudes": [-48.29, -48.29],
        "http_status": rng.choice([200, 200, 429, 429, 500, None]),
        "body": json.dumps(
            rng.choice(
                [
                    random_location(),
                    [random_location(), None, random_location()],
                    [],
                    "text",
                ]
            )
        ),
    }


def _build_filter_rows() -> list[dict]:
    periods = product(
        [-1, 0, 1, 2, 2**31 - 1, None], ["day", "week", "month", "year", "Day"]
    )
    return [
        {
            "filter_id": -index,
            "last_n": last_n,
            "last_unit": unit,
            "as_of": date(2026, 1, 4 + index % 2),
        }
        for index, (last_n, unit) in enumerate(periods)
    ]


def write_edge_case_dataset(data_dir: str, output_dir: str) -> None:
    rng = random.Random(11)
    reports = [
        _random_row(rng, DEFAULT_ACCIDENT_ROW, ACCIDENT_VALUES) for _ in range(700)
    ]
    timestamps = [
        datetime(2026, 1, 1, 1),
        datetime(2026, 1, 1, 1, 0, 0, 500),
        datetime(2026, 3, 1),
    ]
    extra_rows = {
        "accidentes_raw": [
            *reports,
            *reports[:20],
            dict.fromkeys(DEFAULT_ACCIDENT_ROW),
        ],
        "clima_raw": [
            *(
                _random_row(rng, DEFAULT_WEATHER_ROW, WEATHER_VALUES)
                for _ in range(1200)
            ),
            *[dict.fromkeys(DEFAULT_WEATHER_ROW)] * 2,
        ],
        "accident_updates": [
            {
                "update_id": -index,
                "received_at": rng.choice(timestamps),
                **report,
                "id": (report["id"] or "")[:2],
            }
            for index, report in enumerate(rng.choices(reports[:100], k=250))
        ],
        "hourly_replies": [_random_reply(rng, index) for index in range(80)],
        "dashboard_filters": _build_filter_rows(),
    }
    for name in TABLE_SCHEMAS:
        table = pq.read_table(table_path(data_dir, name))
        extra_table = pa.Table.from_pylist(extra_rows.get(name, []), table.schema)
        pq.write_table(
            pa.concat_tables([table, extra_table]), table_path(output_dir, name)
        )
