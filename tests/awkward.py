"""Generate a small set of source tables with a high rate of edge cases.

All rows, including the malformed strings, are synthetic. They cover the rules' boundary values,
timestamps in daylight-saving gaps and before 1970, and months that span schema versions.
"""

import random
from datetime import date, datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.compare import TABLES

PICKUPS = [
    datetime(1969, 12, 31, 23, 59, 58, 500_000),
    datetime(2022, 12, 31, 23, 59, 59, 999_999),
    datetime(2023, 1, 1),
    datetime(2023, 3, 12, 1, 59, 59),
    datetime(2023, 3, 12, 2, 30),
    datetime(2023, 3, 12, 3, 30),
    datetime(2023, 5, 24, 23, 50),
    datetime(2023, 5, 25),
    datetime(2023, 5, 31, 23, 59, 59),
    datetime(2023, 6, 1),
    datetime(2023, 11, 5, 1, 30),
    datetime(2023, 12, 31),
    datetime(2023, 12, 31, 0, 0, 0, 1),
    datetime(2084, 2, 29, 12),
    None,
]
DURATIONS_SECONDS = [
    -600,
    0,
    0.25,
    1,
    59,
    60,
    600,
    10_800,
    10_801,
    86_400,
    86_400.5,
    86_401,
    None,
]
EDGE_CASE_AMOUNTS = [
    0.0,
    -0.0,
    0.125,
    -0.125,
    1.005,
    2.0,
    1e9,
    2e9,
    inf,
    -inf,
    nan,
    None,
]
LOCATION_IDS = [1, 2, 3, 4, 5, 6, 263]
EDGE_CASE_VALUES = {
    "vendorid": [6, 0, -1, None],
    "passenger_count": [0, -1, 6, 7, None],
    "trip_distance": [0.0, -1.0, 100.0, 100.5, 1e-3, inf, nan, None],
    "ratecodeid": [0, 2, 6, 7, 99, None],
    "store_and_fwd_flag": ["Y", "n", " N", "", "é", "é", "Ｎ", "\U0001f695", None],
    "pulocationid": [0, -1, 264, 265, 266, 2**40, None],
    "dolocationid": [0, 264, 265, 266, None],
    "payment_type": [0, 2, 3, 4, 5, 6, 7, None],
}
OLD_SCHEMA_EDGE_CASE_VALUES = {
    "vendorid": [2**31 - 1, 2**31, -(2**31), -(2**31) - 1],
    "passenger_count": [0.5, 1.5, 6.5, nan],
    "ratecodeid": [1.5, 2.0**63, -(2.0**63), inf, nan],
}
MALFORMED_NUMBERS = [
    *("", " ", " 7 ", "\t7", "7\n", "+7", "-0", "007", "1.0", "1.", ".5", "1e3", "12d"),
    *(
        "1,5",
        "--",
        "nan",
        "NaN",
        "-nan",
        "inf",
        "Infinity",
        "９",
        "0x1F",
        "1_000",
        "9" * 40,
    ),
    *(
        "9" * 400,
        "9223372036854775807",
        "9223372036854775808",
        "-9223372036854775808",
        None,
    ),
]
MALFORMED_TIMESTAMPS = [
    *(
        "",
        "2023",
        "2023-06-09",
        "2023-6-9 17:04:55",
        "2023-06-09T17:04:55",
        "06/14/2023 8:05 PM",
    ),
    *(" 2023-03-12 02:30:00 ", "2023-06-09 17:04:55\n", "2023-06-09 17:04:55.5"),
    *(
        "2023-02-29 10:00:00",
        "2024-02-29 10:00:00",
        "2023-06-09 24:00:00",
        "2023-06-09 23:59:60",
    ),
    *(
        "0000-01-01 00:00:00",
        "0001-01-01 00:00:00",
        "1582-10-10 00:00:00",
        "9999-12-31 23:59:59",
    ),
    None,
]
ZONES = [
    (1, "North", "Old Town", "core"),
    (2, "North", "Old Town", "outer"),
    (3, "north ", "O'Neil, Île", "airport"),
    (4, None, "Marsh", "outer"),
    (5, "", None, None),
    (263, "Vélgrave", "Quay", "harbour"),
    (264, "Unknown", None, None),
    (265, None, None, None),
]
DATASETS = [
    (
        "yellow",
        "{year}/{month}/trips",
        "yellow_taxi",
        [
            ("hourly_passengers", None),
            ("hourly_passengers", "again"),
            (None, "nameless"),
            None,
        ],
    ),
    (
        "green",
        "{month}_{year}.parquet",
        "yellow_taxi",
        [
            ("monthly_revenue", "default.no_trips"),
            ("Monthly_Revenue", "cased"),
            ("lateness", None),
        ],
    ),
    ("fhv", "{year}.parquet", "for_hire", [("monthly_revenue", "blocked")]),
    ("Yellow", None, "green", [("monthly_revenue", "no_file"), ("", "blank")]),
    ("night bus/é*", "{year}-{month}", "", None),
    ("pedicab", None, None, [("monthly_revenue", "no_rule")]),
]


def write_tables(output_dir: Path, template_dir: Path, with_rows: bool = True) -> str:
    """Write all tables to ``output_dir``, using the schemas of the tables in ``template_dir``."""
    tables = _generate_tables(random.Random(7), template_dir) if with_rows else {}
    for name in TABLES:
        schema = pq.read_schema(template_dir / f"{name}.parquet")
        rows = [
            (
                {column: row.get(column.lower()) for column in schema.names}
                if isinstance(row, dict)
                else dict(zip(schema.names, row))
            )
            for row in tables.get(name, [])
        ]
        table = pa.Table.from_pylist(rows, schema)
        pq.write_table(table, output_dir / f"{name}.parquet", row_group_size=97)
    return str(output_dir)


def _generate_tables(rng: random.Random, template_dir: Path) -> dict[str, list]:
    december, january, march, april, may = (
        date(2022, 12, 1),
        *(date(2023, month, 1) for month in (1, 3, 4, 5)),
    )
    current = _file(rng, january, 300) + _file(rng, march, 400) + _file(rng, may, 400)
    current += [{**row, "passenger_count": 0} for row in _file(rng, april, 20)]
    current += [{**row, "file_month": may} for row in current[:40]]
    early = _file(rng, december, 300, old_layout=True) + _file(
        rng, january, 100, old_layout=True
    )
    early += [{**row, "file_month": december} for row in current[30:60]]

    def build_resent_rows(
        rows: list[dict], landed_at: datetime, **overrides
    ) -> list[dict]:
        return [
            {**row, "landed_at": landed_at, "district_fee": 0.75, **overrides}
            for row in rows
        ]

    corrected = [row for row in current if row["file_month"] == march][25:] + _file(
        rng, march, 20
    )
    resent = [
        *build_resent_rows(corrected, datetime(2024, 3, 10, 3, 15)),
        *build_resent_rows(_file(rng, march, 30), datetime(2024, 3, 10, 2, 45, 0, 5)),
        *build_resent_rows(
            _file(rng, january, 30), datetime(2023, 7, 1), passenger_count=None
        ),
        *build_resent_rows(_file(rng, date(2023, 8, 1), 30), datetime(2023, 7, 1)),
    ]
    declared_columns = pq.read_table(
        template_dir / "declared_columns.parquet"
    ).to_pylist()
    return {
        "yellow_trips": current,
        "yellow_trips_early": early,
        "yellow_trips_resent": resent,
        "yellow_trips_text": [_stringify_row(rng, row) for row in current[200:500]],
        "green_trips": [
            _rename_time_columns(row, "lpep_") for row in early + _file(rng, may, 50)
        ],
        "fhv_trips": [
            {
                **_rename_time_columns(row, ""),
                "dispatching_base_num": rng.choice(
                    ["B1", " b1 ", "\tb2", "ßé1", "", "  ", None]
                ),
            }
            for row in current[::4]
        ],
        "taxi_zones": ZONES,
        "dataset_config": DATASETS,
        "declared_columns": [
            *declared_columns[2:],
            ("yellow", "Extra", "double"),
            ("bus", "seats", "bigint"),
        ],
    }


def _file(
    rng: random.Random, month: date, num_trips: int, old_layout: bool = False
) -> list[dict]:
    """Generate a month of trips, adding up to two duplicates and three refunds to some of them."""
    trips = [_generate_trip(rng, month, old_layout) for _ in range(num_trips)]
    for row in rng.sample(trips, num_trips // 8):
        refund = {**row, "total_amount": row["total_amount"] and -row["total_amount"]}
        trips += [row] * rng.randrange(3) + [refund] * rng.randrange(4)
    return trips


def _generate_trip(rng: random.Random, month: date, old_layout: bool) -> dict:
    def sample_value(edge_cases: list, default, probability: float = 0.08):
        return rng.choice(edge_cases) if rng.random() < probability else default

    start = datetime(month.year, month.month, 1) + timedelta(
        minutes=10 * rng.randrange(4000)
    )
    pickup = sample_value(PICKUPS, start, 0.2)
    seconds = sample_value(DURATIONS_SECONDS, 60 * rng.randrange(2, 50), 0.2)
    miles = rng.randrange(1, 900) / 100
    charges = {
        "fare_amount": round(3 + 2.5 * miles + rng.random(), 2),
        "extra": 1.0,
        "mta_tax": 0.5,
        "tip_amount": rng.choice([0.0, 2.0]),
        "tolls_amount": 0.0,
        "improvement_surcharge": 1.0,
        "congestion_surcharge": 2.5,
        "airport_fee": 0.0,
    }
    charges["total_amount"] = round(
        sum(charges.values()) + sample_value([-2.5, 2, 2.01], 0, 0.2), 2
    )
    defaults = {
        "vendorid": rng.choice([1, 2]),
        "passenger_count": rng.choice([1, 1, 2, 3]),
        "trip_distance": miles,
        "ratecodeid": 1,
        "store_and_fwd_flag": "N",
        "pulocationid": rng.choice(LOCATION_IDS),
        "dolocationid": rng.choice([*LOCATION_IDS, 7]),
        "payment_type": 1,
    }
    edge_cases = {
        name: EDGE_CASE_VALUES[name]
        + OLD_SCHEMA_EDGE_CASE_VALUES.get(name, []) * old_layout
        for name in EDGE_CASE_VALUES
    }
    return {
        **{
            name: sample_value(edge_cases[name], value, 0.12)
            for name, value in defaults.items()
        },
        **{
            name: sample_value(EDGE_CASE_AMOUNTS, value, 0.03)
            for name, value in charges.items()
        },
        "tpep_pickup_datetime": pickup,
        "tpep_dropoff_datetime": (
            None if seconds is None else (pickup or start) + timedelta(seconds=seconds)
        ),
        "file_month": month,
    }


def _rename_time_columns(row: dict, time_prefix: str) -> dict:
    return {name.replace("tpep_", time_prefix): value for name, value in row.items()}


def _stringify_row(rng: random.Random, row: dict) -> dict:
    def stringify_value(name: str, value):
        if name in ("file_month", "store_and_fwd_flag"):
            return value
        malformed_values = (
            MALFORMED_TIMESTAMPS if name.endswith("datetime") else MALFORMED_NUMBERS
        )
        return rng.choice(malformed_values) if rng.random() < 0.3 else str(value)

    return {name: stringify_value(name, value) for name, value in row.items()}
