"""Tests for validation and enrichment against hand-computed expected values."""

import math
from datetime import date, datetime

import pytest

from kerbside.operators.cleaning import clean_rides, clean_trips
from kerbside.operators.enrichment import enrich_trips, process_trips
from kerbside.schemas import DELIVERIES, DROPOFF, PICKUP, RAW_TRIPS, RIDES, TRIP_COLUMNS
from tests.made_up import (
    NAN,
    make_delivery,
    frame,
    write_parquet_file,
    records,
    ride,
    trip,
)

VALID_TRIPS = [
    trip(),
    trip(passenger_count=6),
    trip(seconds=1),
    trip(seconds=17_999),
    trip(total_amount=-15.0),
    trip(total_amount=None),
    trip(trip_distance=NAN),
    trip(pulocationid=None),
    trip(datetime(2001, 1, 1)),
    trip(datetime(2025, 7, 6, 18, 0, 0, 900_000), seconds=0.2),
]
INVALID_TRIPS = [
    trip() | {PICKUP: None},
    trip() | {DROPOFF: None},
    *[trip(trip_distance=miles) for miles in (0.0, -1.0, None)],
    *[trip(fare_amount=fare) for fare in (0.0, -1.0, None)],
    *[trip(passenger_count=count) for count in (0, 7, None)],
    *[trip(seconds=seconds) for seconds in (-60, 0, 0.9, 18_000)],
]


def test_keeps_valid_trips_and_drops_invalid_trips(spark):
    rows = [
        row | {"vendor_id": index}
        for index, row in enumerate(VALID_TRIPS + INVALID_TRIPS)
    ]
    valid_rows = clean_trips(records(spark, *rows)).collect()
    assert sorted(row.vendor_id for row in valid_rows) == list(range(len(VALID_TRIPS)))


def test_removes_only_exact_duplicates(spark):
    null_tip = trip(tip_amount=None)
    nan_tip = trip(tip_amount=NAN)
    rows = [null_tip, null_tip, nan_tip, nan_tip, trip(), trip(store_and_fwd_flag="n")]
    assert clean_trips(records(spark, *rows)).count() == 4


def test_deduplicates_redelivered_trip(spark):
    deliveries = [make_delivery(day, datetime(2025, 8, day), trip()) for day in (1, 2)]
    cleaned_df = clean_trips(frame(spark, deliveries, DELIVERIES))
    assert (cleaned_df.count(), tuple(cleaned_df.columns)) == (1, TRIP_COLUMNS)


def test_cleaning_is_idempotent(spark):
    cleaned_df = clean_trips(records(spark, *VALID_TRIPS, *VALID_TRIPS, *INVALID_TRIPS))
    assert clean_trips(cleaned_df).count() == cleaned_df.count() == len(VALID_TRIPS)


def test_keeps_nan_when_parquet_statistics_exclude_positive_values(spark, tmp_path):
    write_parquet_file(
        tmp_path / "a.parquet",
        [trip(trip_distance=NAN), trip(trip_distance=0.0)],
        RAW_TRIPS,
    )
    assert clean_trips(spark.read.parquet(str(tmp_path))).count() == 1


def test_derived_columns_for_typical_trip(spark):
    derived = process_trips(records(spark, trip())).drop(*TRIP_COLUMNS).first().asDict()
    assert derived == {
        "trip_duration_minutes": 10.0,
        "pickup_hour": 18,
        "pickup_day": 1,
        "pickup_date": date(2025, 7, 6),
        "pickup_month": 7,
        "pickup_year": 2025,
        "revenue_per_mile": 7.5,
        "payment_type_desc": "Credit Card",
    }


@pytest.mark.parametrize(
    ("record", "column", "expected"),
    [
        (trip(total_amount=2.01), "revenue_per_mile", 1.01),
        (trip(total_amount=-2.01), "revenue_per_mile", -1.01),
        (trip(total_amount=None), "revenue_per_mile", None),
        (trip(trip_distance=0.0), "revenue_per_mile", 0.0),
        (trip(trip_distance=None, total_amount=None), "revenue_per_mile", 0.0),
        (trip(trip_distance=1e-320), "revenue_per_mile", math.inf),
        (trip(payment_type=4), "payment_type_desc", "Dispute"),
        (trip(payment_type=5), "payment_type_desc", "Unknown"),
        (trip(payment_type=None), "payment_type_desc", "Unknown"),
        # Trips that span or start in the spring DST gap of the session time zone.
        (
            trip(datetime(2025, 3, 9, 1, 50), seconds=4800),
            "trip_duration_minutes",
            80.0,
        ),
        (trip(datetime(2025, 3, 9, 2, 30)), "pickup_hour", 2),
        (
            trip(datetime(1969, 12, 31, 23, 59, 59, 500_000), 60),
            "trip_duration_minutes",
            1.0,
        ),
    ],
)
def test_derived_value(spark, record, column, expected):
    assert enrich_trips(records(spark, record)).first()[column] == expected


def test_validates_rides_by_reported_duration(spark):
    valid_rides = [
        ride(seconds=0) | {"trip_seconds": 60},
        ride(platform="pf-a"),
        ride(),
        ride(),
    ]
    invalid_rides = [
        ride(trip_seconds=18_000),
        ride(trip_miles=0.0),
        ride(passenger_fare=None),
    ]
    assert clean_rides(frame(spark, valid_rides + invalid_rides, RIDES)).count() == 3
