"""Datasets for the ride-hail dashboard. Rides are not deduplicated."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.clock import day_start
from kerbside.functions.labels import (
    RIDE_BUCKET_ORDER,
    label_rank,
    ride_duration_bucket,
)
from kerbside.functions.money import (
    MONEY_DIFFERENCE_TYPE,
    to_money,
    percent,
    rounded_mean,
)
from kerbside.functions.predicates import is_flag_set, all_not_null
from kerbside.operators.summaries import share_of_total, total_trips
from kerbside.schemas import MONEY_SUM


def platform_commission() -> Column:
    """Return passenger fare minus driver pay: negative for a subsidized ride, null if either is null."""
    return to_money("passenger_fare") - to_money("driver_pay")


def filter_by_date_range(
    rides: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return rides picked up between ``start_date`` and ``end_date``, inclusive.

    The predicates are pushed down to the scan. If the input has a pickup date column, or the data
    lake's year and month partition columns, those are filtered too to enable partition pruning.
    """
    pickup = F.col("pickup_datetime")
    rides = rides.filter(
        (pickup >= day_start(F.lit(start_date)))
        & (pickup < day_start(F.date_add(F.lit(end_date), 1)))
    )
    if "pickup_date" in rides.columns:
        rides = rides.filter(F.col("pickup_date").between(start_date, end_date))
    if {"pickup_year", "pickup_month"} <= set(rides.columns):
        year_month = F.col("pickup_year") * 100 + F.col("pickup_month")
        rides = rides.filter(
            year_month.between(
                start_date.year * 100 + start_date.month,
                end_date.year * 100 + end_date.month,
            )
        )
    return rides


def hourly_demand(rides: DataFrame) -> DataFrame:
    """Count rides per hour of day across all dates."""
    rides_with_pickup = rides.filter(all_not_null("pickup_datetime"))
    return rides_with_pickup.groupBy(
        F.hour("pickup_datetime").alias("pickup_hour")
    ).agg(total_trips())


def daily_volume(rides: DataFrame) -> DataFrame:
    """Count rides per date. Rides that cross midnight count toward their pickup date."""
    rides_with_pickup = rides.filter(all_not_null("pickup_datetime"))
    return rides_with_pickup.groupBy(
        F.to_date("pickup_datetime").alias("pickup_date")
    ).agg(total_trips())


def duration_breakdown(rides: DataFrame) -> DataFrame:
    """Return the count and share of rides per duration bucket, shortest first, for positive durations only."""
    return (
        rides.filter(F.col("trip_seconds") > 0)
        .groupBy(ride_duration_bucket("trip_seconds").alias("duration_bucket"))
        .agg(total_trips())
        .withColumn("percentage_share", share_of_total("total_trips"))
        .orderBy(label_rank("duration_bucket", RIDE_BUCKET_ORDER))
    )


def shared_vs_solo(rides: DataFrame) -> DataFrame:
    """Return the count and share of shared and solo rides. A null or unrecognized flag counts as solo."""
    ride_type = F.when(is_flag_set("shared_flag"), "Shared").otherwise("Solo")
    return (
        rides.groupBy(ride_type.alias("ride_type"))
        .agg(total_trips())
        .withColumn("percentage_share", share_of_total("total_trips"))
    )


def driver_pay_vs_cut(rides: DataFrame) -> DataFrame:
    """Return mean driver pay, mean commission and take rate per date, for rides with both fare and pay."""
    amounts = rides.filter(all_not_null("pickup_datetime")).select(
        F.to_date("pickup_datetime").alias("pickup_date"),
        to_money("passenger_fare").alias("fare"),
        to_money("driver_pay").alias("pay"),
    )
    # Use conditional aggregation instead of a filter so that Spark does not cast each amount twice.
    commission = F.col("fare") - F.col("pay")
    return (
        amounts.groupBy("pickup_date")
        .agg(
            F.count(commission).alias("total_trips"),
            rounded_mean(F.when(all_not_null(commission), F.col("pay"))).alias(
                "avg_driver_pay"
            ),
            rounded_mean(commission, MONEY_DIFFERENCE_TYPE).alias("avg_platform_cut"),
            percent(
                F.sum(commission),
                F.sum(F.when(all_not_null(commission), F.col("fare"))),
                MONEY_SUM,
            ).alias("take_rate_pct"),
        )
        .filter(F.col("total_trips") > 0)
    )


def headline_kpis(rides: DataFrame) -> DataFrame:
    """Return one row with ride count, peak hour (earliest on a tie), solo and shared percentages, and mean commission."""
    hourly_totals = (
        rides.withColumn("cut", platform_commission())
        .groupBy(F.hour("pickup_datetime").alias("hour"))
        .agg(
            F.count("*").alias("rides"),
            F.count_if(is_flag_set("shared_flag")).alias("shared"),
            F.count("cut").alias("priced"),
            F.sum("cut").alias("cut"),
        )
    )
    peak = F.max(
        F.when(
            all_not_null("hour"), F.struct("rides", (-F.col("hour")).alias("earliness"))
        )
    )
    total_rides = F.sum("rides")
    shared_rides = F.sum("shared")
    return hourly_totals.agg(
        F.coalesce(total_rides, F.lit(0)).alias("total_trips"),
        (-peak["earliness"]).alias("peak_hour"),
        peak["rides"].alias("peak_hour_trips"),
        percent(total_rides - shared_rides, total_rides).alias("solo_pct"),
        percent(shared_rides, total_rides).alias("shared_pct"),
        F.try_divide(F.sum("cut"), F.sum("priced"))
        .cast(MONEY_DIFFERENCE_TYPE)
        .alias("avg_platform_cut"),
    )


# Dashboard panels, keyed by output dataset name.
PANELS = {
    "hourly_demand": hourly_demand,
    "daily_volume": daily_volume,
    "duration_breakdown": duration_breakdown,
    "shared_vs_solo": shared_vs_solo,
    "driver_pay_vs_cut": driver_pay_vs_cut,
}
