"""Tests for the six reports and the dashboard panels against hand-computed results."""

from dataclasses import replace
from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from kerbside.analytics import panels, reports, revenue
from kerbside.functions.labels import label_rank
from kerbside.functions.money import rounded_mean
from kerbside.operators.conform import to_facts
from kerbside.operators.enrichment import process_trips
from kerbside.plans import inputs
from kerbside.schemas import RIDES
from tests.compare import collect_rows
from tests.made_up import SUNDAY_EVENING, frame, records, ride, trip


def make_facts(spark, *trips):
    return to_facts(process_trips(records(spark, *trips)))


def make_route_trips(origin, destination, count, total=15.0):
    pickup_times = (
        SUNDAY_EVENING + timedelta(seconds=offset) for offset in range(count)
    )
    return [
        trip(ts, pulocationid=origin, dolocationid=destination, total_amount=total)
        for ts in pickup_times
    ]


def test_gap_durations_fall_into_last_bucket_unless_buckets_are_contiguous(spark):
    durations = (300, 301, 360, 900, 930, 960, 1800, 1830, 1860, 3600, 3601)
    trips = make_facts(spark, *[trip(seconds=duration) for duration in durations])

    published_df = reports.trip_duration(trips).select("duration_bucket", "total_trips")
    contiguous_df = revenue.contiguous_duration_report(trips).select(
        "duration_bucket", "total_trips", "gap_trips"
    )

    assert collect_rows(published_df) == [
        ("0-5 min", 1),
        ("6-15 min", 2),
        ("16-30 min", 2),
        ("31-60 min", 2),
        ("60+ min", 4),
    ]
    assert set(collect_rows(contiguous_df)) == {
        ("0-5 min", 1, 0),
        ("6-15 min", 3, 1),
        ("16-30 min", 3, 1),
        ("31-60 min", 3, 1),
        ("60+ min", 1, 0),
    }


def test_top_routes_ranks_high_volume_directed_routes_and_breaks_ties_by_zone(spark):
    trips = make_facts(
        spark,
        *make_route_trips(1, 2, 101),
        *make_route_trips(2, 1, 100, total=99.0),
        *make_route_trips(1, None, 101),
        *make_route_trips(3, 3, 101, total=None),
        *make_route_trips(1, 1, 101),
        *make_route_trips(9, 9, 101, total=16.0),
    )
    columns = ("sort_position", "pickup_zone", "dropoff_zone")

    ranked = collect_rows(reports.top_routes(trips).select(*columns))

    assert ranked == [(1, 9, 9), (2, 1, 1), (3, 1, 2), (4, 3, 3)]
    assert (
        collect_rows(replace(reports.top_routes, top=2)(trips).select(*columns))
        == ranked[:2]
    )


def test_payment_shares_are_rounded_independently(spark):
    report = reports.payment_distribution(
        make_facts(spark, *[trip(payment_type=n) for n in (1, 2, 9)])
    )
    expected_share = Decimal("33.33")
    assert collect_rows(report.select("payment_type_desc", "percentage_share")) == [
        ("Cash", expected_share),
        ("Credit Card", expected_share),
        ("Unknown", expected_share),
    ]


def test_weeks_start_on_monday_and_are_sorted(spark):
    days = (datetime(2025, 7, 7), datetime(2025, 7, 6), datetime(2025, 1, 1))
    weeks = reports.weekly_revenue(make_facts(spark, *map(trip, days))).collect()
    assert [w.week_start for w in weeks] == [
        date(2024, 12, 30),
        date(2025, 6, 30),
        date(2025, 7, 7),
    ]


def test_mean_just_below_half_cent_rounds_down(spark):
    amounts_df = spark.range(20_001).select(
        F.expr("CAST(if(id < 10000, 0.01, 0) AS DECIMAL(10,2)) AS x")
    )
    assert amounts_df.agg(rounded_mean("x")).first()[0] == Decimal("0.00")


def test_unlisted_labels_sort_last(spark):
    labels = frame(
        spark, [{"label": label} for label in ("c", None, "a", "b")], "label string"
    )
    assert [
        row[0] for row in labels.select(label_rank("label", ["b", "a"])).collect()
    ] == [3, 3, 2, 1]


def test_all_reports_except_top_routes_reconcile_with_trip_and_revenue_totals(
    spark, city_data, workspace
):
    trips = workspace.store(inputs.facts(spark, city_data))
    expected_totals = tuple(trips.agg(F.count("*"), F.sum("total_amount")).first())
    for name, report in reports.DATASETS.items():
        if name != "top_routes":
            report_totals = (
                report(trips).agg(F.sum("total_trips"), F.sum("total_revenue")).first()
            )
            assert tuple(report_totals) == expected_totals, name


def test_ride_duration_bucket_boundaries_and_order(spark):
    rides = frame(
        spark,
        [ride(trip_seconds=s) for s in (1801, 1800, 1200, 600, 599, 0, None)],
        RIDES,
    )
    assert collect_rows(panels.duration_breakdown(rides)) == [
        ("Under 10min", 1, 20),
        ("10-20min", 1, 20),
        ("20-30min", 2, 40),
        ("Over 30min", 1, 20),
    ]


def test_take_rate_is_null_when_daily_fares_sum_to_zero(spark):
    rides = [ride(passenger_fare=5.0), ride(passenger_fare=-5.0), ride(driver_pay=None)]
    row = panels.driver_pay_vs_cut(frame(spark, rides, RIDES)).first()
    assert (row.total_trips, row.avg_platform_cut, row.take_rate_pct) == (2, -14, None)


def test_peak_hour_breaks_ties_by_earliest_hour_and_ignores_null_pickup_times(spark):
    valid_rides = [
        ride(datetime(2025, 7, 6, 9), shared_flag="Y"),
        ride(datetime(2025, 7, 7, 8)),
    ]
    null_pickup_rides = [ride(pickup_datetime=None, shared_flag=None)] * 2
    assert collect_rows(
        panels.headline_kpis(frame(spark, valid_rides + null_pickup_rides, RIDES))
    ) == [(4, 8, 1, 75, 25, 6)]
