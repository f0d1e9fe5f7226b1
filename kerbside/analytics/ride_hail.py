"""Demand, service and earnings metrics for ride-hail platforms.

Rides are not deduplicated unless a function says otherwise.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.analytics.panels import platform_commission
from kerbside.functions.clock import (
    SECONDS_PER_HOUR,
    HOURS_PER_WEEK,
    hour_start,
    seconds_between,
    time_bucket_index,
    week_start,
)
from kerbside.functions.money import (
    MONEY_DIFFERENCE_TYPE,
    to_money,
    money_sum,
    money_sum_or_zero,
    percent,
    safe_divide,
    rounded_mean,
)
from kerbside.functions.predicates import is_finite, is_flag_set, is_true, all_not_null
from kerbside.operators.joins import with_district
from kerbside.operators.ranks import exact_percentiles
from kerbside.operators.summaries import stack_rows, total_trips
from kerbside.operators.timeline import count_events_with_neighbors, daily_peak_overlap
from kerbside.schemas import MONEY_SUM, ROUTE

DISTANCE_BUCKETS = (0, 1, 2, 5, 10, 20)


def platform_driver_earnings(rides_df: DataFrame) -> DataFrame:
    """Compute driver pay plus tips per on-trip hour, and the take rate, by platform and week."""
    paid_rides_df = (
        rides_df.filter(all_not_null("pickup_datetime") & (F.col("trip_seconds") > 0))
        .withColumns(
            {name: to_money(name) for name in ("passenger_fare", "tips", "driver_pay")}
        )
        .filter(all_not_null("driver_pay") & (F.col("passenger_fare") > 0))
    )
    total_pay = money_sum("driver_pay")
    total_tips = money_sum_or_zero("tips")
    total_fares = F.sum("passenger_fare")
    total_seconds = F.sum(F.col("trip_seconds").cast("double"))
    return paid_rides_df.groupBy(
        "platform", week_start("pickup_datetime").alias("week_start")
    ).agg(
        total_trips(),
        total_pay.alias("total_pay"),
        total_tips.alias("total_tips"),
        safe_divide((total_pay + total_tips) * SECONDS_PER_HOUR, total_seconds).alias(
            "earnings_per_hour"
        ),
        safe_divide((total_fares - total_pay) * 100, total_fares).alias(
            "take_rate_pct"
        ),
        F.count_if(F.col("driver_pay") > F.col("passenger_fare")).alias(
            "subsidized_trips"
        ),
    )


def platform_commission_by_distance(rides_df: DataFrame) -> DataFrame:
    """Compute commission by platform and distance bucket, since an overall mean hides the spread.

    Each bucket runs from ``from_miles`` (inclusive) to the start of the next bucket (exclusive).
    """
    valid_df = rides_df.withColumns(
        {"cut": platform_commission(), "fare": to_money("passenger_fare")}
    ).filter(
        all_not_null("cut")
        & (F.col("fare") > 0)
        & (F.col("trip_miles") > 0)
        & is_finite("trip_miles")
    )
    bucket = F.greatest(
        *[F.when(F.col("trip_miles") >= miles, miles) for miles in DISTANCE_BUCKETS]
    )
    return valid_df.groupBy("platform", bucket.alias("from_miles")).agg(
        total_trips(),
        rounded_mean("fare").alias("avg_fare"),
        rounded_mean("cut", MONEY_DIFFERENCE_TYPE).alias("avg_platform_cut"),
        percent(F.sum("cut"), F.sum("fare"), MONEY_SUM).alias("take_rate_pct"),
    )


def wait_time_percentiles(rides_df: DataFrame, zones_df: DataFrame) -> DataFrame:
    """Compute the exact median and 90th percentile pickup wait time by district and request hour.

    Pre-booked rides that start before their request time are excluded.
    """
    wait_times_df = rides_df.select(
        "pulocationid",
        F.hour("request_datetime").alias("request_hour"),
        seconds_between("request_datetime", "pickup_datetime").alias("wait"),
    ).filter(F.col("wait") >= 0)
    return exact_percentiles(
        with_district(wait_times_df, zones_df),
        ["district", "request_hour"],
        "wait",
        {"median_wait_seconds": 50, "p90_wait_seconds": 90},
    )


def shared_match_rate(rides_df: DataFrame) -> DataFrame:
    """Compute shared-ride requests, matches and match rate by platform and hour of day."""
    requested_count = F.count_if(is_flag_set("shared_request_flag"))
    matched_count = F.count_if(
        is_flag_set("shared_request_flag") & is_flag_set("shared_flag")
    )
    return (
        rides_df.filter(all_not_null("pickup_datetime"))
        .groupBy("platform", F.hour("pickup_datetime").alias("pickup_hour"))
        .agg(
            total_trips(),
            requested_count.alias("requested_trips"),
            matched_count.alias("matched_trips"),
            safe_divide(matched_count, requested_count).alias("match_rate"),
        )
    )


def shared_ride_potential(rides_df: DataFrame, within_seconds: int = 300) -> DataFrame:
    """Count solo rides per date, and those within ``within_seconds`` of another on the same route.

    Exact duplicates are dropped first.
    """
    if (24 * SECONDS_PER_HOUR) % within_seconds:
        raise ValueError(
            "within_seconds must divide a day, so that no slot spans midnight"
        )
    solo_rides_df = rides_df.filter(~is_flag_set("shared_flag")).distinct()
    return (
        count_events_with_neighbors(
            solo_rides_df, ROUTE, "pickup_datetime", within_seconds
        )
        .groupBy(F.to_date("first_at").alias("pickup_date"))
        .agg(
            F.sum("events").alias("solo_trips"),
            F.sum("accompanied").alias("poolable_trips"),
        )
    )


def zone_hourly_imbalance(rides_df: DataFrame) -> DataFrame:
    """Compute dropoffs minus pickups by zone and hour of day, with a running total from midnight."""

    def event_columns(
        zone_col: str, timestamp_col: str, is_pickup: bool
    ) -> dict[str, Column]:
        return {
            "location_id": F.col(zone_col),
            "hour_of_day": F.hour(timestamp_col),
            "leaves": F.lit(is_pickup),
        }

    stacked_events = stack_rows(
        event_columns("pulocationid", "pickup_datetime", True),
        event_columns("dolocationid", "dropoff_datetime", False),
    )
    cumulative_window = Window.partitionBy("location_id").orderBy("hour_of_day")
    return (
        rides_df.select(stacked_events)
        .filter(all_not_null("location_id", "hour_of_day"))
        .groupBy("location_id", "hour_of_day")
        .agg(
            F.count_if("leaves").alias("pickups"),
            F.count_if(~F.col("leaves")).alias("dropoffs"),
        )
        .withColumn("net_inflow", F.col("dropoffs") - F.col("pickups"))
        .withColumn("running_net_inflow", F.sum("net_inflow").over(cumulative_window))
    )


def peak_concurrent_rides(rides_df: DataFrame) -> DataFrame:
    """Return each day's peak number of concurrent distinct rides and the time it was reached."""
    valid_df = rides_df.filter(
        F.col("dropoff_datetime") > F.col("pickup_datetime")
    ).distinct()
    peaks_df = daily_peak_overlap(valid_df, "pickup_datetime", "dropoff_datetime")
    return peaks_df.toDF("pickup_date", "peak_rides", "peak_at")


def detect_demand_spikes(
    rides_df: DataFrame, lookback_weeks: int = 4, spike_factor: float = 2
) -> DataFrame:
    """Flag hours whose ride count exceeds ``spike_factor`` times the baseline.

    The baseline is the mean for the same hour of the week over the previous ``lookback_weeks``.
    Hours with no rides are treated as missing data and excluded from it.
    """
    hour_index = time_bucket_index("hour_start", SECONDS_PER_HOUR)
    baseline_window = (
        Window.partitionBy(F.pmod(hour_index, F.lit(HOURS_PER_WEEK)))
        .orderBy(hour_index)
        .rangeBetween(-lookback_weeks * HOURS_PER_WEEK, -1)
    )
    return (
        rides_df.filter(all_not_null("pickup_datetime"))
        .groupBy(hour_start("pickup_datetime").alias("hour_start"))
        .agg(total_trips())
        .withColumn("baseline_trips", F.avg("total_trips").over(baseline_window))
        .withColumn(
            "is_spike",
            is_true(F.col("total_trips") > spike_factor * F.col("baseline_trips")),
        )
    )
