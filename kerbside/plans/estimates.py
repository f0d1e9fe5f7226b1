"""Plans with approximate results: sketches, samples and models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.analytics import estimates
from kerbside.functions.clock import day_start
from kerbside.models import anomalies, duration, forecast, pay_rates, segments, tipping
from kerbside.operators.cleaning import clean_trips
from kerbside.operators.ranks import stratified_sample
from kerbside.plans import inputs
from kerbside.schemas import PICKUP
from kerbside.sources.workspace import Workspace

FIRST_SCORED_DAY = date(2025, 2, 1)
FIRST_FORECAST_DAY = date(2025, 2, 15)


def approx_fare_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of ride-hail fares by hour of day."""
    return estimates.estimate_fare_percentiles(inputs.rides(spark, data_dir))


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct routes per day, week and month from materialized daily sketches."""
    sketches = estimates.build_daily_route_sketches(inputs.rides(spark, data_dir))
    return estimates.estimate_distinct_routes(Workspace(spark).store(sketches))


def approx_busiest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the routes that account for at least 0.5% of raw meter records."""
    return estimates.find_frequent_routes(inputs.records(spark, data_dir))


def trip_stratified_sample(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Materialize a weighted 1% sample of cleaned trips, stratified to cover every pickup zone."""
    workspace = Workspace(spark)
    trips = workspace.store(clean_trips(inputs.records(spark, data_dir)))
    sample = workspace.store(
        stratified_sample(trips, "pulocationid", 100, seed, workspace)
    )
    workspace.free(trips)
    return sample


def _split_train_test(
    spark: SparkSession, data_dir: str, day: date
) -> tuple[DataFrame, DataFrame]:
    trips = inputs.trips(spark, data_dir)
    is_train = F.col(PICKUP) < day_start(F.lit(day))
    return trips.filter(is_train), trips.filter(~is_train)


def trip_duration_model(
    spark: SparkSession, data_dir: str, first_scored: date = FIRST_SCORED_DAY
) -> DataFrame:
    """Train and save a duration model on trips before ``first_scored``, then score the rest."""
    train_df, test_df = _split_train_test(spark, data_dir, first_scored)
    model_path = Workspace(spark).path("model")
    duration.train_duration_model(train_df, model_path)
    return duration.predict_durations(test_df, model_path)


def card_tip_model(
    spark: SparkSession, data_dir: str, first_scored: date = FIRST_SCORED_DAY
) -> DataFrame:
    """Train and save a tip classifier on card payments before ``first_scored``, then score the rest."""
    train_df, test_df = _split_train_test(spark, data_dir, first_scored)
    zones = inputs.zones(spark, data_dir)
    model_path = Workspace(spark).path("model")
    tipping.train_tip_model(train_df, zones, model_path)
    return tipping.predict_tips(test_df, zones, model_path)


def district_demand_forecast(
    spark: SparkSession, data_dir: str, first_day: date = FIRST_FORECAST_DAY
) -> DataFrame:
    """Forecast two weeks of hourly ride-hail pickups per district, alongside the actual counts."""
    hourly_pickups = forecast.count_hourly_pickups(
        inputs.rides(spark, data_dir), inputs.zones(spark, data_dir)
    )
    return forecast.forecast_demand(Workspace(spark).store(hourly_pickups), first_day)


def driver_pay_rate_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each platform's driver pay rates per ride, mile and minute from its rides."""
    return pay_rates.fit_pay_rates(inputs.rides(spark, data_dir))


def zone_demand_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster pickup zones into five segments by daily demand profile."""
    return segments.cluster_demand_segments(
        inputs.rides(spark, data_dir), Workspace(spark)
    )


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each cleaned trip from its distance, duration, fare and total."""
    return anomalies.score_anomalies(inputs.trips(spark, data_dir), Workspace(spark))


def vendor_meter_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize anomalous trips by meter vendor, month and fault type."""
    return anomalies.summarize_meter_health(trip_anomaly_scores(spark, data_dir))
