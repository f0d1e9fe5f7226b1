"""Tests for the combined metered and ride-hail table, and for drift detection on delivered data."""

from collections import Counter
from datetime import datetime
from decimal import Decimal

import pytest

from kerbside.analytics.drift import compute_ks_statistic, compute_value_drift
from kerbside.jobs.services import load_all_services
from kerbside.schemas import RIDES, ZONES
from tests.compare import collect_rows
from tests.made_up import NAN, EdgeCaseGenerator, frame, records, ride, trip


def test_load_all_services_partitions_by_service_and_reports_counts(spark, tmp_path):
    metered = records(
        spark, trip(extra=0.5), trip(extra=1.0), trip(extra=1.0), trip(fare_amount=0.0)
    )
    rides = frame(
        spark,
        [
            ride(datetime(2025, 1, 5), pulocationid=None, dolocationid=7),
            ride(trip_seconds=0),
        ],
        RIDES,
    )

    for _ in range(2):
        load = load_all_services(
            metered,
            rides,
            frame(spark, EdgeCaseGenerator.zones(), ZONES),
            str(tmp_path / "trips"),
        )

    assert (load.raw_records, load.clean_records) == (
        {"metered": 4, "ride_hail": 2},
        {"metered": 2, "ride_hail": 1},
    )
    assert sorted(
        str(path.relative_to(tmp_path / "trips"))
        for path in tmp_path.glob("trips/*/*/*")
    ) == [
        "service=metered/pickup_year=2025/pickup_month=7",
        "service=ride_hail/pickup_year=2025/pickup_month=1",
    ]
    actual_df = load.trips.select(
        "vendor_id",
        "platform",
        "pickup_zone_name",
        "dropoff_district",
        "tips",
        "driver_pay",
    )
    expected = {
        (1, None, "Zone 1", "North", 5, None): 2,
        (None, "PF-A", None, "South", 1, 14): 1,
    }
    assert Counter(collect_rows(actual_df)) == expected


def test_drift_reports_max_cdf_gap_and_smallest_value_where_it_occurs(spark):
    history = records(
        spark,
        *(trip(tip_amount=tip) for tip in (1.005, 2.0, 3000.0, 4000.0, NAN)),
        trip(vendor_id=None)
    )
    delivered = records(
        spark, *(trip(tip_amount=tip) for tip in (2.5, 2.5, 5000.0, None, 1e9))
    )

    drift_by_key = {
        row[:2]: row[2:]
        for row in collect_rows(compute_value_drift(history, delivered))
    }

    assert len(drift_by_key) == 8
    assert drift_by_key[1, "tip_amount"] == (4, 2, 0.5, Decimal("2.00"))
    assert drift_by_key[1, "trip_seconds"] == (5, 4, 0.0, 600)
    assert drift_by_key[None, "fare_amount"] == (1, 0, None, None)


def test_ks_statistic_compares_gaps_exactly_beyond_double_precision(spark):
    large_count = 10**17
    counts = [
        ("a", Decimal(1), large_count, 0),
        ("a", Decimal(2), 1, 0),
        ("a", Decimal(3), large_count, large_count),
    ]
    counts = spark.createDataFrame(
        counts, "key string, value decimal(10,2), history bigint, delivered bigint"
    )
    assert collect_rows(compute_ks_statistic(counts, ["key"])) == [
        ("a", 2 * large_count + 1, large_count, pytest.approx(0.5), 2)
    ]
