"""Tests that sketches, samples and statistics match exact results within their stated error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from kerbside.plans import estimates, quality, warehouse
from kerbside.plans.crosscheck import with_shared_sql
from kerbside.schemas import TRIP_COLUMNS
from tests.compare import connect, collect_rows


@pytest.fixture(params=["city_data", "awkward_data", "empty_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_exact_query(data_dir, query):
    return connect(data_dir).execute(with_shared_sql(query)).fetchall()


def test_fare_percentiles_are_within_rank_error(spark, data_dir):
    fares_by_hour = dict(
        run_exact_query(
            data_dir,
            "SELECT hour(pickup_datetime), list(passenger_fare ORDER BY passenger_fare)"
            " FROM ride_hail_trips WHERE pickup_datetime IS NOT NULL"
            " AND passenger_fare > 0 AND isfinite(passenger_fare) GROUP BY 1",
        )
    )

    actual_rows = collect_rows(estimates.approx_fare_percentiles(spark, data_dir))

    assert {row[0]: row[1] for row in actual_rows} == {
        hour: len(fares) for hour, fares in fares_by_hour.items()
    }
    for hour, count, *percentiles in actual_rows:
        for quantile, fare in zip((0.5, 0.9, 0.99), percentiles, strict=True):
            assert bisect_left(fares_by_hour[hour], fare) <= (quantile + 0.005) * count
            assert bisect_right(fares_by_hour[hour], fare) >= (quantile - 0.005) * count


def test_distinct_routes_are_within_five_percent(spark, data_dir):
    expected_rows = run_exact_query(
        data_dir,
        "SELECT kind, date_trunc(kind, pickup_date)::DATE, count(*),"
        " count(DISTINCT (pulocationid, dolocationid))"
        " FROM (SELECT *, unnest(['day', 'week', 'month']) AS kind FROM priced_rides)"
        " WHERE pickup_date IS NOT NULL AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL"
        " GROUP BY 1, 2",
    )

    actual_rows = collect_rows(estimates.approx_distinct_routes(spark, data_dir))

    for actual, expected in zip(
        sorted(actual_rows), sorted(expected_rows), strict=True
    ):
        assert actual[:3] == expected[:3]
        assert actual[3] == pytest.approx(expected[3], rel=0.05, abs=2)


def test_stratified_sample_covers_all_zones_and_weights_sum_to_zone_counts(
    spark, data_dir
):
    zone_counts = dict(
        run_exact_query(data_dir, "SELECT pulocationid, count(*) FROM trips GROUP BY 1")
    )
    valid_keys = set(
        map(
            repr,
            run_exact_query(
                data_dir, "SELECT vendor_id, tpep_pickup_datetime FROM trips"
            ),
        )
    )

    sample_df = estimates.trip_stratified_sample(spark, data_dir)

    assert sample_df.columns == [*TRIP_COLUMNS, "sample_weight"]
    assert sample_df.distinct().count() == sample_df.count()
    assert {repr(row[:2]) for row in collect_rows(sample_df)} <= valid_keys
    sample_counts = Counter(
        collect_rows(sample_df.select("pulocationid", "sample_weight"))
    )
    quotas = {zone: -(-count // 100) for zone, count in zone_counts.items()}
    assert sample_counts == {
        (zone, zone_counts[zone] / quota): quota for zone, quota in quotas.items()
    }


def test_column_statistics_are_exact_except_distinct_count(spark, data_dir):
    actual_rows = collect_rows(warehouse.warehouse_statistics(spark, data_dir))

    assert [row[0] for row in actual_rows] == list(warehouse.REPORT_COLUMNS)
    for name, *actual, approx_distinct in actual_rows:
        aggregates = f"count(*), count(*) - count({name}), min({name}), max({name})"
        [(*expected, exact_distinct)] = run_exact_query(
            data_dir, f"SELECT {aggregates}, count(DISTINCT {name}) FROM facts"
        )
        assert actual == expected
        assert approx_distinct == pytest.approx(exact_distinct, rel=0.2, abs=2)


def test_schema_drift_reports_each_column_change(spark, data_dir):
    drift = dict(
        collect_rows(
            quality.raw_schema_drift(spark, data_dir).select("column_name", "change")
        )
    )

    assert len(drift) == 20
    assert {
        name: change for name, change in drift.items() if change != "unchanged"
    } == {
        "vendor_id": "renamed",
        "rate_code_id": "retyped",
        "passenger_count": "retyped",
        "payment_type": "retyped",
        "congestion_surcharge": "added",
        "airport_fee": "added",
        "meter_note": "dropped",
    }
