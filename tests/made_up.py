"""Synthetic test data builders. None of this is real trip data."""

import random
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kerbside import schemas
from kerbside.plans import inputs

NAN, INF = float("nan"), float("inf")
SUNDAY_EVENING = datetime(2025, 7, 6, 18)

ARCHIVE_SCHEMA = pa.schema(
    [
        ("vendorid", pa.int64()),
        (schemas.PICKUP, pa.timestamp("us")),
        (schemas.DROPOFF, pa.timestamp("us")),
        *[
            (name, pa.float64())
            for name in ("passenger_count", "trip_distance", "ratecodeid")
        ],
        ("store_and_fwd_flag", pa.string()),
        *[(name, pa.int64()) for name in schemas.ROUTE],
        ("payment_type", pa.string()),
        *[(name, pa.float64()) for name in schemas.AMOUNT_COLUMNS[:-2]],
        ("meter_note", pa.string()),
    ]
)


def trip(start: datetime = SUNDAY_EVENING, seconds: float = 600, **changes) -> dict:
    """Build a valid metered trip: two miles, a fare of 10 and a total of 15, paid by card."""
    return {
        "vendor_id": 1,
        schemas.PICKUP: start,
        schemas.DROPOFF: start + timedelta(seconds=seconds),
        "passenger_count": 1,
        "trip_distance": 2.0,
        "pulocationid": 1,
        "dolocationid": 2,
        "rate_code_id": 1,
        "store_and_fwd_flag": "N",
        "payment_type": 1,
        "fare_amount": 10.0,
        "tip_amount": 5.0,
        "total_amount": 15.0,
    } | changes


def make_delivery(
    record_id: int, landed_at: datetime, record: dict, file_name: str = "a"
) -> dict:
    return {
        "record_id": record_id,
        "file_name": file_name,
        "landed_at": landed_at,
    } | record


def ride(start: datetime = SUNDAY_EVENING, seconds: int = 600, **changes) -> dict:
    """Build a valid solo ride: two miles, a fare of 20 and driver pay of 14."""
    return {
        "platform": "PF-A",
        "request_datetime": start - timedelta(minutes=3),
        "pickup_datetime": start,
        "dropoff_datetime": start + timedelta(seconds=seconds),
        "pulocationid": 1,
        "dolocationid": 2,
        "trip_miles": 2.0,
        "trip_seconds": seconds,
        "passenger_fare": 20.0,
        "tips": 1.0,
        "driver_pay": 14.0,
        "shared_request_flag": "N",
        "shared_flag": "N",
    } | changes


def _to_arrow_table(rows: Iterable[dict], schema: StructType | pa.Schema) -> pa.Table:
    arrow_schema = to_arrow_schema(schema) if isinstance(schema, StructType) else schema
    return pa.Table.from_pylist(list(rows), arrow_schema)


def frame(
    spark: SparkSession, rows: Iterable[dict], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from dicts, filling missing columns with null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def records(spark: SparkSession, *rows: dict) -> DataFrame:
    return frame(spark, rows, schemas.RAW_TRIPS)


def write_parquet_file(
    path: Path | str, rows: Iterable[dict], schema: StructType | pa.Schema
) -> None:
    """Write rows to a single Parquet file."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, schema), path)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables to a directory and return its path. Omitted tables are written empty."""
    schemas_by_table = {
        inputs.RECORDS: schemas.RAW_TRIPS,
        inputs.DELIVERIES: schemas.DELIVERIES,
        inputs.ARCHIVE: ARCHIVE_SCHEMA,
        inputs.RIDES: schemas.RIDES,
        inputs.ZONES: schemas.ZONES,
    }
    for table, schema in schemas_by_table.items():
        write_parquet_file(
            inputs.path(str(folder), table), tables.get(table, []), schema
        )
    return str(folder)


class EdgeCaseGenerator:
    """Generate records with ties, boundary values and corrupt values, deterministically for a given seed."""

    NUMBERS = (
        None,
        NAN,
        INF,
        -INF,
        0.0,
        -0.0,
        -3.5,
        0.004,
        0.005,
        1.005,
        -1.005,
        2.675,
        1e-300,
    )
    LARGE = (99_999_999.994, 99_999_999.995, -1e8, 1e300)
    IDS = (None, 0, -1, 999, 2**31 - 1, 2**31, -(2**31) - 1, 2**63 - 1, -(2**63))
    TEXTS = (None, "", "y", " Y", "Y ", "Y   ", "Ñ/É", "🚕🚕🚕", "long text")
    CODES = (
        None,
        "",
        " 1",
        "01",
        "+2 ",
        "-1",
        "1.0",
        "1\n",
        "\t1",
        "١",
        "cash",
        "2147483648",
    )
    SECONDS = (
        -60,
        0,
        0.2,
        1,
        300,
        301,
        359,
        360,
        599,
        600,
        900,
        901,
        960,
        1200,
        1800,
        1801,
        1860,
    )
    LONG_SECONDS = (3600, 3601, 17_999, 18_000, 200_000)
    MOMENTS = (
        datetime(1500, 2, 28, 23, 58),
        datetime(1969, 12, 31, 23, 55, 0, 900_000),
        datetime(2023, 12, 15, 9),
        datetime(2024, 11, 3, 0, 55),
        datetime(2025, 3, 9, 1, 55),
        datetime(2037, 5, 9, 23, 59, 59, 999_999),
        datetime(9000, 1, 1),
    )

    def __init__(self, seed: int = 0):
        self._random = random.Random(seed)

    def _mostly(
        self, default: object, edge_cases: tuple, edge_case_rate: float = 0.06
    ) -> object:
        return (
            self._random.choice(edge_cases)
            if self._random.random() < edge_case_rate
            else default
        )

    def _amount(self, max_amount: int) -> float | None:
        amount = self._random.randint(1, max_amount * 4) / 4
        return self._mostly(amount, self.NUMBERS + self.LARGE, 0.08)

    def _zone(self) -> int | None:
        return self._mostly(
            self._random.choice((1, 1, 1, 1, 2, 2, 3, 4, 5, 6)), self.IDS
        )

    def _moment(self) -> datetime:
        rng = self._random
        base_time = datetime(2024, 12, 20, 15) + timedelta(
            days=rng.choice((0, 7, 8, 11, 12, 14, 45, 60))
        )
        offset = timedelta(
            minutes=5 * rng.randrange(130), microseconds=rng.choice((0, 0, 1, 900_000))
        )
        return self._mostly(
            base_time + offset, tuple(ts + offset / 10 for ts in self.MOMENTS), 0.15
        )

    def _with_repeats(self, rows: list[dict]) -> list[dict]:
        rows = rows + self._random.choices(rows, k=len(rows) // 10) + rows[:1] * 40
        return self._random.sample(rows, len(rows))

    def _with_nulls(self, row: dict) -> dict:
        return {name: self._mostly(value, (None,), 0.01) for name, value in row.items()}

    def _trip(self) -> dict:
        rng = self._random
        seconds = self._mostly(
            rng.randint(60, 900), self.SECONDS + self.LONG_SECONDS, 0.4
        )
        row = trip(
            self._moment(),
            seconds,
            vendor_id=self._mostly(rng.randint(1, 2), self.IDS),
            passenger_count=self._mostly(rng.randint(1, 6), (0, 7, -1)),
            trip_distance=self._amount(8),
            pulocationid=self._zone(),
            dolocationid=self._zone(),
            rate_code_id=self._mostly(1, self.IDS),
            store_and_fwd_flag=self._mostly("N", self.TEXTS, 0.2),
            payment_type=self._mostly(rng.choice((1, 1, 1, 2, 3, 4)), self.IDS),
            **{name: self._amount(30) for name in schemas.AMOUNT_COLUMNS},
        )
        return self._with_nulls(row)

    def trips(self, count: int) -> list[dict]:
        rows = [self._trip() for _ in range(count)]
        refunds = [
            row | {"fare_amount": -9.0, "total_amount": self._amount(9)}
            for row in rows[:40]
        ]
        return self._with_repeats(rows + refunds)

    def deliveries(self, existing_trips: list[dict], count: int) -> list[dict]:
        rng = self._random
        new_trips = [self._trip() for _ in range(count)]
        resent = rng.choices(existing_trips + new_trips, k=count // 2)
        corrected = [
            row | {"tip_amount": self._amount(9)}
            for row in rng.choices(resent, k=count // 2)
        ]
        voided = [
            row | {"fare_amount": 0.0} for row in rng.choices(resent, k=count // 5)
        ]
        rows = [
            make_delivery(
                record_id,
                datetime(2025, 2, 20) + timedelta(hours=12 * rng.randrange(8)),
                row,
                rng.choice(
                    ("", "a/1", "a/2", "A/1", "é b=1", f"single/{record_id % 40}")
                ),
            )
            for record_id, row in enumerate(new_trips + resent + corrected + voided)
        ]
        return self._with_repeats(rows)

    def archive(self, count: int) -> list[dict]:
        rows = [
            self._trip()
            | {
                "vendorid": self._mostly(1, self.IDS, 0.3),
                "ratecodeid": self._mostly(
                    1.0, self.NUMBERS + self.LARGE + (2.0**31,), 0.3
                ),
                "passenger_count": self._mostly(2.0, (0.5, 1.5, 6.5, NAN, None), 0.3),
                "payment_type": self._mostly("1", self.CODES, 0.5),
                "meter_note": self._mostly(None, self.TEXTS),
            }
            for _ in range(count)
        ]
        return self._with_repeats(
            rows + [row | {"meter_note": "resent"} for row in rows[:20]]
        )

    def _ride(self) -> dict:
        rng, start = self._random, self._moment()
        row = ride(
            start,
            rng.choice((300, 600, 900)),
            platform=self._mostly(rng.choice(("PF-A", "PF-B")), ("pf-a", "PF-A ", "")),
            request_datetime=start
            - timedelta(seconds=self._mostly(rng.randrange(400), (-5, 10**7))),
            pulocationid=self._zone(),
            dolocationid=self._zone(),
            trip_miles=self._amount(8),
            trip_seconds=self._mostly(
                rng.randint(60, 900), (-30, 0, 599, 1200, 1801, 2**62), 0.2
            ),
            passenger_fare=self._amount(40),
            tips=self._amount(5),
            driver_pay=self._amount(30),
            shared_request_flag=self._mostly(rng.choice("YN"), self.TEXTS),
            shared_flag=self._mostly(rng.choice("YNNN"), self.TEXTS),
        )
        row["dropoff_datetime"] += timedelta(days=self._mostly(0, (-1, 2, 9)))
        return self._with_nulls(row)

    def rides(self, count: int) -> list[dict]:
        return self._with_repeats([self._ride() for _ in range(count)])

    @staticmethod
    def zones() -> list[dict]:
        districts = {
            1: "North",
            2: "North",
            3: "north ",
            4: None,
            5: None,
            7: "South",
            2**31: "Unknown",
        }
        return [
            {
                "location_id": zone,
                "zone_name": None if zone == 2 else f"Zone {zone}",
                "district": name,
            }
            for zone, name in districts.items()
        ]

    def tables(self) -> dict[str, list[dict]]:
        existing_trips = self.trips(2000)
        return {
            inputs.RECORDS: existing_trips,
            inputs.DELIVERIES: self.deliveries(existing_trips, 200),
            inputs.ARCHIVE: self.archive(300),
            inputs.RIDES: self.rides(1500),
            inputs.ZONES: self.zones(),
        }
