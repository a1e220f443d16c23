"""Builders for small test tables. All data is synthetic."""

import random
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripstrata.schema import (
    CHARGE_COLUMNS,
    DELIVERED_TRIP_SCHEMA,
    DOUBLE,
    DROPOFF_TIME,
    INT,
    LONG,
    PICKUP_TIME,
    TEXT,
    TRIP_COLUMNS,
    TRIP_SCHEMA,
    schema_of,
)
from tripstrata.sources.tables import TABLE_SCHEMAS, table_path

NAN, INF = float("nan"), float("inf")
NOON = datetime(2024, 2, 10, 12)
LEGACY_SCHEMA = schema_of(
    **{
        field.name: field.dataType
        for field in TRIP_SCHEMA
        if field.name != "airport_fee"
    }
    | dict(vendorid=LONG, pulocationid=LONG, dolocationid=LONG, payment_type=INT)
    | dict(passenger_count=DOUBLE, ratecodeid=DOUBLE, dispatch_note=TEXT)
)


def trip(
    pickup: datetime | None = NOON, seconds: float | None = 600, **overrides
) -> dict:
    """Build a default card-paid trip from zone 1 to zone 2, with optional column overrides."""
    dropoff = None if seconds is None else (pickup or NOON) + timedelta(seconds=seconds)
    return {
        "delivery_id": 1,
        "vendorid": 1,
        PICKUP_TIME: pickup,
        DROPOFF_TIME: dropoff,
        "passenger_count": 1,
        "trip_distance": 2.0,
        "ratecodeid": 1,
        "store_and_fwd_flag": "N",
        "pulocationid": 1,
        "dolocationid": 2,
        "payment_type": 1,
        **dict.fromkeys(CHARGE_COLUMNS, 0.0),
        "fare_amount": 10.0,
        "tip_amount": 2.0,
        "total_amount": 12.0,
    } | overrides


def zone(
    locationid: int | None, name: str | None, borough: str | None = "North", **overrides
) -> dict:
    return {
        "locationid": locationid,
        "borough": borough,
        "zone": name,
        "service_zone": "Core",
    } | overrides


def delivery(
    delivery_id: int,
    file_name: str,
    day: int = 1,
    status: str | None = "ok",
    **overrides
) -> dict:
    fetched_at = datetime(2024, 3, day)
    return {
        "delivery_id": delivery_id,
        "file_name": file_name,
        "fetched_at": fetched_at,
        "status": status,
    } | overrides


ZONES = [
    zone(1, "Quay"),
    zone(2, "quay "),
    zone(3, None, None, service_zone=None),
    zone(4, 'Café "Hill", ' + "long " * 8000, "South", service_zone="Airfield"),
    zone(-5, "Quay", "South", service_zone="Airfield"),
    zone(6, "Unvisited", ""),
    zone(2**40, "Beyond the trips' ids"),
]


def frame(
    spark: SparkSession,
    rows: Iterable[dict],
    schema: StructType = DELIVERED_TRIP_SCHEMA,
) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def write_file(
    path: Path | str, rows: Iterable[dict], schema: StructType = DELIVERED_TRIP_SCHEMA
) -> str:
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, schema), path)
    return str(path)


def write_tables(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write the given tables to `data_dir` and return its path. Unspecified tables are written empty."""
    for name, schema in (TABLE_SCHEMAS | {"trips_legacy": LEGACY_SCHEMA}).items():
        write_file(table_path(str(data_dir), name), tables.get(name, []), schema)
    return str(data_dir)


def get_parquet_mtimes(root_dir: Path | str) -> dict[str, int]:
    """Return the modification time of each Parquet file under `root_dir`, to detect which files a job changed."""
    return {
        str(file.relative_to(root_dir)): file.stat().st_mtime_ns
        for file in Path(root_dir).rglob("*.parquet")
    }


def make_edge_case_tables(seed: int = 7, size: int = 2500) -> dict[str, list[dict]]:
    """Generate tables with a high proportion of edge cases.

    Timestamps cluster around boundaries at microsecond precision, including a DST gap and the
    Unix epoch. Every column has nulls, amounts include NaN and infinity, and a third of all trips
    are duplicates of one record.
    """
    rng = random.Random(seed)
    trips = [_make_edge_case_trip(rng) for _ in range(size)]
    for original in rng.choices(trips, k=size // 5):
        total = original["total_amount"]
        delivery_id = rng.randint(1, 9)
        trips.append(
            original
            | {
                "delivery_id": delivery_id,
                "total_amount": total and rng.choice([1, -1]) * total,
            }
        )
    trips += [trip(delivery_id=rng.randint(1, 3)) for _ in range(len(trips) // 2)]
    rng.shuffle(trips)

    revised = [
        row | {"tip_amount": 9.0} if rng.random() < 0.2 else row
        for row in rng.sample(trips, size // 2)
    ]
    edge_case_values = [
        1.0,
        0.0,
        -0.0,
        2.5,
        NAN,
        INF,
        None,
        1e19,
        2.0**63,
        -(2.0**63),
        2.0**53 + 2,
    ]
    legacy = [
        trip(
            passenger_count=value,
            ratecodeid=rng.choice(edge_case_values),
            vendorid=vendor,
            trip_distance=value,
        )
        for value in edge_case_values
        for vendor in (1, 2**31, None)
    ]
    updates = [
        zone(
            rng.choice([1, 2, 3, 7, 8, None]),
            rng.choice(["Quay", "quay ", None]),
            rng.choice(["North", None]),
            update_id=update_id,
            valid_from=rng.choice([*_BOUNDARY_TIMESTAMPS[2:], None]),
        )
        for update_id in rng.sample(range(100), 40)
    ]
    return {
        "trips": trips,
        "trips_revised": revised
        + [_make_edge_case_trip(rng) for _ in range(size // 10)],
        "trips_legacy": legacy,
        "deliveries": _DELIVERIES,
        "zones": ZONES,
        "zone_updates": updates,
        "zone_lines": [
            {
                "line_id": 1000 - index,
                "edition": index // 12,
                "line_no": index % 12 + 1,
                "line_text": text,
            }
            for index, text in enumerate(_LOOKUP_LINES * 2)
        ],
    }


_BOUNDARY_TIMESTAMPS = [
    datetime(1970, 1, 1),
    datetime(2024, 1, 1),
    datetime(2024, 2, 1),
    datetime(2024, 2, 23),
    datetime(2024, 3, 1),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 25),
    datetime(2033, 11, 6, 1, 30),
]
_DELIVERIES = [
    delivery(1, "a.parquet", day=5, file_month="2024-02"),
    delivery(2, "a.parquet", day=1, file_month="2024-02"),
    delivery(3, "A.parquet", file_month="2024-1"),
    delivery(4, "", day=4),
    delivery(5, "", day=4),
    delivery(6, "../é=%/*" * 60),
    delivery(7, "b.parquet", status=None),
    delivery(8, "b.parquet", status="OK"),
    delivery(20, "no rows"),
]
_LOOKUP_LINES = [
    "LocationID,Borough,Zone,service_zone",
    '1,"North","Quay, ""Old""",Core',
    "001,Other,Other,Other",
    '"2", N/A,N/A,"NULL"',
    "3",
    '4,,"",back\\slash',
    "7,a,b,c,d",
    "7,a,b,c,",
    '7,"unclosed,b,c',
    '7,a"b,c,d',
    '7,"a"b,c,d',
    "1234567890,a,b,c",
    " 7,a,b,c",
    "-5,a,b,c",
    "٧,a,b,c",
    ",a,b,c",
    "",
    None,
    '8,"' + 'x"",' * 20000 + '",""""," "',
]


def _make_edge_case_trip(rng: random.Random) -> dict:
    intervals = [0, 5, 10, 20, 300, 600, 900, 1800, 3600, 21600]
    offset = rng.choice([-1, 1]) * (
        rng.choice(intervals) + rng.choice([0, 0, 0, 1e-6, 0.5, rng.uniform(0, 30)])
    )
    seconds = rng.choice([*intervals, 600, 600, 600, -5, 0.5, 61, 90000]) + rng.choice(
        [0, 0, 1e-6, rng.randint(0, 25)]
    )
    amounts = [0.0, -0.0, 0.004, 0.125, 1.005, 2.0, 2.0, 10.0, 10.0, 10.0, -10.0, 55.55]
    row = trip(
        rng.choice(_BOUNDARY_TIMESTAMPS) + timedelta(seconds=offset),
        seconds,
        delivery_id=rng.randint(1, 9),
        vendorid=rng.choice([1, 1, 1, -2]),
        passenger_count=rng.choice([0, 1, 1, 6, 7, 2**60, 2**60 + 1]),
        trip_distance=rng.choice(
            [
                -1.0,
                0.0,
                0.99,
                1.0,
                3.0,
                6.0,
                10.0,
                100.0,
                100.01,
                NAN,
                INF,
                rng.uniform(0, 9),
            ]
        ),
        ratecodeid=rng.choice([0, 1, 1, 1, 1, 2, 6, 99, 2**32 + 1]),
        store_and_fwd_flag=rng.choice(["N", "Y", "y", "", "N "]),
        pulocationid=rng.choice([1, 1, 1, 1, 2, 2, 3, 4, -5, 7, 999]),
        dolocationid=rng.choice([1, 1, 2, 2, 2, 2, 3, 4, -5, 8, 999]),
        payment_type=rng.choice([0, 1, 1, 1, 2, 6, 7, 2**32 + 1]),
        total_amount=rng.choice(
            [12.0, 12.0, 12.0, -12.0, 0.0, 0.25, 1e6, round(rng.uniform(1, 99), 2)]
        ),
        **{charge: rng.choice(amounts) for charge in CHARGE_COLUMNS},
    )
    if rng.random() < 0.02:
        row[rng.choice([*CHARGE_COLUMNS, "total_amount"])] = rng.choice(
            [NAN, INF, -INF, 1e6 + 0.25]
        )
    return row | {name: None for name in TRIP_COLUMNS if rng.random() < 0.02}


def _to_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))
