"""Tests that evaluate the models on holdout data or against brute-force reference implementations."""

import random
from collections import Counter
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from kerbside.functions.predicates import is_finite
from kerbside.models import anomalies, duration, forecast, pay_rates, segments, tipping
from kerbside.operators.cleaning import trip_seconds
from kerbside.operators.enrichment import process_trips
from kerbside.plans import estimates, inputs
from kerbside.schemas import PICKUP, RIDES, ZONES
from tests.compare import collect_rows
from tests.made_up import NAN, frame, records, ride, trip

BEFORE_CUTOFF_SQL = f"{PICKUP} < TIMESTAMP_NTZ '2025-02-01'"


def table(df):
    return df.toArrow().to_pandas(date_as_object=True, timestamp_as_object=True)


def test_duration_model_outperforms_median_baseline_on_holdout(spark, city_data):
    trips = inputs.trips(spark, city_data)
    median = trips.where(BEFORE_CUTOFF_SQL).agg(F.median(trip_seconds())).first()[0]

    predictions = table(estimates.trip_duration_model(spark, city_data))

    assert len(predictions) == trips.where(f"NOT {BEFORE_CUTOFF_SQL}").count()
    mae = (predictions.predicted_seconds - predictions.actual_seconds).abs().mean()
    assert mae <= 0.45 * (median - predictions.actual_seconds).abs().mean()


def test_tip_model_meets_auc_and_calibration_thresholds_on_holdout(spark, city_data):
    predictions = table(estimates.card_tip_model(spark, city_data))

    ranks = predictions.tip_probability.rank()
    positive_count = predictions.tipped.sum()
    auc = (ranks[predictions.tipped].mean() - (positive_count + 1) / 2) / (
        len(predictions) - positive_count
    )
    assert auc >= 0.75
    assert predictions.tip_probability.mean() == pytest.approx(
        predictions.tipped.mean(), abs=0.02
    )


def test_models_score_all_eligible_trips_in_edge_case_data(spark, awkward_data):
    holdout_df = inputs.trips(spark, awkward_data).where(f"NOT {BEFORE_CUTOFF_SQL}")

    durations = table(estimates.trip_duration_model(spark, awkward_data))
    tips = table(estimates.card_tip_model(spark, awkward_data))

    assert len(durations) == holdout_df.count()
    assert durations.predicted_seconds.between(1, 17_999).all()
    assert (
        len(tips)
        == holdout_df.where("payment_type = 1").where(is_finite("tip_amount")).count()
    )
    assert tips.tip_probability.between(0, 1).all()


@pytest.mark.parametrize("examples", [0, 1, 30])
def test_models_train_on_empty_or_tiny_datasets(spark, workspace, examples):
    train_df = process_trips(
        records(spark, *[trip(vendor_id=n) for n in range(examples)])
    )
    test_df = process_trips(records(spark, trip(pulocationid=7)))
    zones = frame(spark, [], ZONES)

    duration.train_duration_model(train_df, workspace.path("duration"))
    tipping.train_tip_model(train_df, zones, workspace.path("tips"))

    seconds = (
        duration.predict_durations(test_df, workspace.path("duration"))
        .first()
        .predicted_seconds
    )
    assert seconds == pytest.approx(600)
    assert (
        tipping.predict_tips(test_df, zones, workspace.path("tips"))
        .first()
        .tip_probability
        >= 0.5
    )


def test_forecast_outperforms_seasonal_naive_baseline(spark, city_data):
    hourly_df = forecast.count_hourly_pickups(
        inputs.rides(spark, city_data), inputs.zones(spark, city_data)
    )
    actual_counts = Counter(
        {(district, hour): trips for district, hour, trips in collect_rows(hourly_df)}
    )

    forecast_rows = collect_rows(estimates.district_demand_forecast(spark, city_data))

    assert (
        len({row[:2] for row in forecast_rows})
        == len(forecast_rows)
        == 336 * len({key[0] for key in actual_counts})
    )
    errors, naive_errors = [], []
    for district, hour, trips, predicted_trips in forecast_rows:
        assert trips == actual_counts[district, hour]
        lag_weeks = 1 if hour.date() < date(2025, 2, 22) else 2
        errors.append(trips - predicted_trips)
        naive_errors.append(
            trips - actual_counts[district, hour - timedelta(weeks=lag_weeks)]
        )
    assert np.linalg.norm(errors) < 0.85 * np.linalg.norm(naive_errors)


def test_forecast_ignores_holiday_outliers_and_future_data(spark):
    monday = datetime(2025, 3, 3, 8)
    trips_by_week = {-4: 1000, -3: 1000, -2: 1000, -1: 200, 0: 5000}
    hourly_df = frame(
        spark,
        [
            {
                "district": "North",
                "hour_start": monday + timedelta(weeks=week),
                "actual_trips": trips,
            }
            for week, trips in trips_by_week.items()
        ],
        "district string, hour_start timestamp_ntz, actual_trips long",
    )

    forecast_df = forecast.forecast_demand(hourly_df, monday.date(), days=7).where(
        "forecast_trips > 0"
    )

    assert collect_rows(forecast_df) == [("North", monday, 5000, pytest.approx(1000))]


@pytest.mark.parametrize("data", ["city_data", "awkward_data"])
def test_pay_rates_match_numpy_least_squares(spark, request, data):
    rides = inputs.rides(spark, request.getfixturevalue(data))
    valid_rides = table(
        rides.select("platform", "trip_miles", "trip_seconds", "driver_pay")
    ).query(
        "1 <= trip_seconds <= 17999 and 0 < trip_miles < 10000 and 0 < driver_pay < 10000"
    )
    expected = {}
    for platform, rows in valid_rides.groupby("platform"):
        if len(rows) >= 30:
            design_matrix = np.column_stack(
                [np.ones(len(rows)), rows.trip_miles, rows.trip_seconds / 60]
            )
            rates, [rss], *_ = np.linalg.lstsq(
                design_matrix, rows.driver_pay, rcond=None
            )
            expected[platform] = pytest.approx(
                [len(rows), *rates, (rss / len(rows)) ** 0.5], rel=1e-9
            )

    assert {
        name: values for name, *values in collect_rows(pay_rates.fit_pay_rates(rides))
    } == expected


def test_pay_rates_skip_platforms_with_collinear_features_or_too_few_rides(spark):
    steps = range(1, 41)
    rides = (
        [
            ride(platform="one speed", trip_miles=0.1 * n + 0.3, trip_seconds=37 * n)
            for n in steps
        ]
        + [
            ride(platform="one distance", trip_miles=0.7, trip_seconds=37 * n)
            for n in steps
        ]
        + [
            ride(platform="one duration", trip_miles=0.1 * n, trip_seconds=611)
            for n in steps
        ]
        + [
            ride(platform="too few", trip_miles=n % 7 + 1.0, trip_seconds=n)
            for n in steps[:29]
        ]
    )
    assert pay_rates.fit_pay_rates(frame(spark, rides, RIDES).repartition(3)).isEmpty()


def assert_segments_converged(rides, assignments):
    pickups = table(
        rides.select("pulocationid", F.hour("pickup_datetime").alias("hour")).dropna()
    )
    profiles = pd.crosstab(pickups.pulocationid, pickups.hour, normalize="index")
    assignments = assignments.set_index("location_id").loc[profiles.index]
    centroids = profiles.groupby(assignments.segment).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )

    assert list(centroids.index) == list(range(min(5, len(profiles.drop_duplicates()))))
    assert assignments.total_trips.sum() == len(pickups)
    assert assignments.centre_distance.to_numpy() == pytest.approx(
        distances.min(axis=1), abs=1e-9
    )
    assert distances[np.arange(len(assignments)), assignments.segment] == pytest.approx(
        distances.min(axis=1)
    )


@pytest.mark.parametrize("data", ["city_data", "awkward_data"])
def test_each_zone_is_assigned_to_nearest_centroid(spark, request, workspace, data):
    rides = inputs.rides(spark, request.getfixturevalue(data))
    assert_segments_converged(
        rides, table(segments.cluster_demand_segments(rides, workspace))
    )


@pytest.mark.parametrize("rhythms", [1, 3, 5])
def test_segment_count_matches_distinct_demand_profiles(spark, workspace, rhythms):
    hours = [zone % rhythms if zone < 10 else 0 for zone in range(200)]
    rows = [
        ride(datetime(2025, 1, 1, hour), pulocationid=zone)
        for zone, hour in enumerate(hours)
    ]
    rides = frame(spark, rows, RIDES)
    assert_segments_converged(
        rides, table(segments.cluster_demand_segments(rides, workspace))
    )


def make_metered_trip(rng, **faults):
    """Build a synthetic trip with consistent distance, duration, fare and total, unless `faults` distorts them."""
    destination = rng.randint(1, 4)
    miles = 2**destination * rng.uniform(0.8, 1.2)
    seconds = round(miles * 200 * rng.uniform(0.8, 1.2) * faults.get("duration", 1))
    fare = round((3 + 2.5 * miles + seconds / 200) * faults.get("fare", 1), 2)
    return trip(
        datetime(2025, 1, rng.randint(1, 28), 9),
        seconds,
        vendor_id=9 if faults else 1,
        dolocationid=rng.choice((1, 4)) if "distance" in faults else destination,
        trip_distance=miles * faults.get("distance", 1),
        fare_amount=fare,
        total_amount=fare + 5 + faults.get("total", 0),
    )


def test_injected_anomalies_score_highest_with_correct_reason(spark, workspace):
    rng = random.Random(5)
    faults = {"distance": 3000.0, "duration": 0.05, "fare": 8.0, "total": 500.0}
    anomalous_trips = [
        make_metered_trip(rng, **{name: magnitude})
        for name, magnitude in faults.items()
    ]
    trips = process_trips(
        records(spark, *[make_metered_trip(rng) for _ in range(1500)], *anomalous_trips)
    )

    scores = anomalies.score_anomalies(trips, workspace)

    ranked = table(scores).sort_values("anomaly_score", ascending=False)
    assert len(ranked) == 1504
    assert list(ranked.vendor_id[:4]) == [9] * 4
    assert ranked.anomaly_score.iloc[4] < 4
    health_by_vendor = {
        row.vendor_id: row for row in anomalies.summarize_meter_health(scores).collect()
    }
    assert (health_by_vendor[1].suspect_pct, health_by_vendor[9].suspect_pct) == (
        0,
        100,
    )
    assert [health_by_vendor[9][f"odd_{name}"] for name in faults] == [1, 1, 1, 1]


def test_every_clean_trip_gets_a_finite_anomaly_score(spark, awkward_data):
    scores = table(estimates.trip_anomaly_scores(spark, awkward_data))

    assert len(scores) == inputs.trips(spark, awkward_data).count()
    assert scores.anomaly_score.between(0, float("inf"), inclusive="left").all()
    assert (
        scores[scores.trip_distance.isin([NAN])].anomaly_score
        >= anomalies.NON_FINITE_DEVIATION
    ).all()


@pytest.mark.parametrize(
    "plan",
    [
        estimates.trip_duration_model,
        estimates.card_tip_model,
        estimates.district_demand_forecast,
        estimates.driver_pay_rate_fit,
        estimates.zone_demand_segments,
        estimates.vendor_meter_health,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_data, plan):
    assert plan(spark, empty_data).count() == 0
