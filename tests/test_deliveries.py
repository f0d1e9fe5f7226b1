"""Tests for delivery classification and refund matching against hand-computed expected values."""

import re
from datetime import date, datetime
from decimal import Decimal

import pytest

from kerbside.analytics.deliveries import classify_deliveries
from kerbside.analytics.quality import daily_net_revenue
from kerbside.plans import quality
from kerbside.schemas import DELIVERIES
from tests.compare import collect_rows
from tests.made_up import make_delivery, frame, records, trip
from tests.test_scaling import get_physical_plan

START = datetime(2025, 1, 5, 8)


def test_classifies_only_first_version_of_unseen_trip_as_new(spark):
    existing_trip, new_trip, repaired_trip = (
        trip(START, vendor_id=vendor) for vendor in (1, 2, 3)
    )
    trips_by_arrival = [
        existing_trip,
        existing_trip | {"tip_amount": 9.0},
        new_trip,
        new_trip,
        new_trip | {"tip_amount": 9.0},
        new_trip | {"fare_amount": 0.0},
        repaired_trip | {"passenger_count": None},
        repaired_trip,
    ]
    rows = [
        make_delivery(100 - n, datetime(2025, 3, 1, n), record)
        for n, record in enumerate(trips_by_arrival)
    ]

    [counts] = classify_deliveries(
        frame(spark, [*rows, rows[2]], DELIVERIES), records(spark, existing_trip)
    ).collect()

    assert counts.asDict() == {
        "month_start": date(2025, 1, 1),
        "new_trips": 1,
        "resent": 2,
        "corrections": 3,
        "voided": 1,
        "invalid": 1,
    }


def test_net_revenue_with_full_partial_and_unmatched_refunds(spark):
    def make_transaction(vendor, total):
        return trip(START, vendor_id=vendor, fare_amount=total, total_amount=total)

    rows = [
        make_transaction(1, 10.0),
        make_transaction(1, -10.0),
        make_transaction(1, -10.0),
        make_transaction(2, 20.0),
        make_transaction(2, -10.0),
    ]
    rows += [make_transaction(3, 5.5), make_transaction(4, -7.0)]

    [daily_totals] = collect_rows(daily_net_revenue(records(spark, *rows)))

    assert daily_totals == (START.date(), Decimal("35.5"), -20, Decimal("15.5"), -7)


@pytest.mark.parametrize("plan", [quality.delivery_kinds, quality.daily_net_revenue])
def test_broadcast_semi_join_filters_history_before_shuffle(spark, city_data, plan):
    physical_plan = get_physical_plan(plan(spark, city_data), "simple")
    assert re.search(
        r"BroadcastHashJoin .*LeftSemi.*\n(.*(Filter|Project).*\n)*.*FileScan .*metered_trips",
        physical_plan,
    )
