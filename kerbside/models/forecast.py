"""Forecast hourly ride-hail pickups per district from the weekly seasonality of historical demand."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions.clock import hour_start, day_start
from kerbside.functions.predicates import all_not_null
from kerbside.operators.joins import with_district

_HALF_LIFE_DAYS = 28

# A day is an outlier if citywide demand differs from the median for its day of week by more than
# this fraction plus this many standard deviations of Poisson noise.
_USUAL_SHARE = 0.1
_USUAL_DEVIATIONS = 3


def count_hourly_pickups(rides: DataFrame, zones: DataFrame) -> DataFrame:
    """Count rides per district and hour. Hours with no rides are omitted."""
    pickups = rides.filter(all_not_null("pickup_datetime")).select(
        "pulocationid", "pickup_datetime"
    )
    return (
        with_district(pickups, zones)
        .groupBy("district", hour_start("pickup_datetime").alias("hour_start"))
        .agg(F.count("*").alias("actual_trips"))
    )


def _compute_day_weights(history: DataFrame, first_day: date) -> DataFrame:
    """Return a weight for each historical day, normalized to sum to 1 per day of week."""
    weekday_window = Window.partitionBy(F.dayofweek("day"))
    median_trips = F.percentile_approx("trips", 0.5).over(weekday_window)
    is_inlier = F.abs(
        F.col("trips") - median_trips
    ) <= _USUAL_SHARE * median_trips + _USUAL_DEVIATIONS * F.sqrt(median_trips)
    recency_weight = F.pow(0.5, F.datediff(F.lit(first_day), "day") / _HALF_LIFE_DAYS)
    return (
        history.groupBy("day")
        .agg(F.sum("actual_trips").alias("trips"))
        .withColumn("weight", F.when(is_inlier, recency_weight).otherwise(0.0))
        .select(
            "day",
            F.try_divide("weight", F.sum("weight").over(weekday_window)).alias(
                "weight"
            ),
        )
    )


def forecast_demand(
    hourly_pickups: DataFrame, first_day: date, days: int = 14
) -> DataFrame:
    """Forecast the output of ``count_hourly_pickups`` from ``first_day`` onward, alongside the actuals.

    Each forecast is the district's weighted mean for that hour of the week, using only days before
    ``first_day``. Recent weeks get more weight, and outliers such as holidays and spikes are excluded.
    ``hourly_pickups`` is read several times, so it should be materialized first.
    """
    hour_of_week = (F.dayofweek("hour_start") * 24 + F.hour("hour_start")).alias(
        "hour_of_week"
    )
    history = hourly_pickups.withColumn("day", F.to_date("hour_start")).filter(
        F.col("day") < first_day
    )
    weekly_profile = (
        history.join(_compute_day_weights(history, first_day), "day")
        .groupBy("district", hour_of_week)
        .agg(F.sum(F.col("actual_trips") * F.col("weight")).alias("forecast_trips"))
    )
    forecast_hours = (
        history.select("district")
        .distinct()
        .withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(days * 24 - 1))))
        .withColumn(
            "hour_start", F.timestamp_add("HOUR", "ahead", day_start(F.lit(first_day)))
        )
        .select("district", "hour_start", hour_of_week)
    )
    return (
        forecast_hours.join(weekly_profile, ["district", "hour_of_week"], "left")
        .join(hourly_pickups, ["district", "hour_start"], "left")
        .select("district", "hour_start", "actual_trips", "forecast_trips")
        .fillna(0, ["actual_trips", "forecast_trips"])
    )
