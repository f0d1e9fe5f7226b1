"""Trip metrics by route, zone and district. A route is a directed pair of zones."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.analytics.revenue import total_revenue
from kerbside.functions.clock import SECONDS_PER_HOUR, month_start
from kerbside.functions.money import (
    to_money,
    money_sum,
    money_sum_or_zero,
    safe_divide,
    rounded_mean,
)
from kerbside.functions.predicates import is_finite, all_not_null
from kerbside.operators.cleaning import trip_seconds
from kerbside.operators.joins import join_lookup, with_district
from kerbside.operators.ranks import exact_percentiles
from kerbside.operators.summaries import total_trips
from kerbside.schemas import PICKUP, ROUTE
from kerbside.sources.workspace import Workspace

ROUTE_COLUMNS = ("pickup_zone", "dropoff_zone")


def select_route_columns(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``pickup_zone``, ``dropoff_zone`` and the given columns, dropping rows with a null zone."""
    zone_cols = [
        F.col(raw_name).alias(alias)
        for raw_name, alias in zip(ROUTE, ROUTE_COLUMNS, strict=True)
    ]
    return df.filter(all_not_null(*ROUTE)).select(*zone_cols, *columns)


def monthly_top_routes(
    trips_df: DataFrame, zones_df: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each month's top routes by revenue, with zone names and the previous month's rank."""
    rank_window = Window.partitionBy("month_start").orderBy(
        F.desc("total_revenue"), *ROUTE_COLUMNS
    )
    month_index = F.year("month_start") * 12 + F.month("month_start")
    prior_month_window = (
        Window.partitionBy(*ROUTE_COLUMNS).orderBy(month_index).rangeBetween(-1, -1)
    )
    top_routes_df = (
        select_route_columns(
            trips_df, month_start(PICKUP).alias("month_start"), "total_amount"
        )
        .groupBy("month_start", *ROUTE_COLUMNS)
        .agg(
            total_trips(),
            money_sum_or_zero(to_money("total_amount")).alias("total_revenue"),
        )
        .withColumn("route_rank", F.row_number().over(rank_window))
        .withColumn("previous_rank", F.max("route_rank").over(prior_month_window))
        .filter(F.col("route_rank") <= top_n)
    )
    zone_names_df = zones_df.select("location_id", "zone_name")
    return (
        top_routes_df.join(
            zone_names_df.toDF("pickup_zone", "pickup_name"), "pickup_zone", "left"
        )
        .join(
            zone_names_df.toDF("dropoff_zone", "dropoff_name"), "dropoff_zone", "left"
        )
        .select(
            "month_start",
            "route_rank",
            *ROUTE_COLUMNS,
            "pickup_name",
            "dropoff_name",
            "total_trips",
            "total_revenue",
            "previous_rank",
        )
    )


def district_flows(trips_df: DataFrame, zones_df: DataFrame) -> DataFrame:
    """Aggregate trip count and revenue by district pair, with each pair's share of its origin's trips."""
    routes_df = trips_df.groupBy(*ROUTE).agg(total_trips(), total_revenue())
    district_cols = ("pickup_district", "dropoff_district")
    for zone_col, district_col in zip(ROUTE, district_cols, strict=True):
        routes_df = with_district(routes_df, zones_df, zone_col, district_col)
    origin_total = F.sum("total_trips").over(Window.partitionBy("pickup_district"))
    return (
        routes_df.groupBy(*district_cols)
        .agg(
            F.sum("total_trips").alias("total_trips"),
            money_sum("total_revenue").alias("total_revenue"),
        )
        .withColumn("origin_share", safe_divide("total_trips", origin_total))
    )


def route_duration_percentiles(trips_df: DataFrame) -> DataFrame:
    """Compute the exact p50, p90 and p99 trip duration per route, without interpolation."""
    return exact_percentiles(
        select_route_columns(trips_df, trip_seconds().alias("seconds")),
        ROUTE_COLUMNS,
        "seconds",
        {"p50_seconds": 50, "p90_seconds": 90, "p99_seconds": 99},
        few_values=True,
    )


def route_fare_outliers(
    trips_df: DataFrame,
    workspace: Workspace,
    min_trips: int = 30,
    iqr_multiplier: int = 3,
) -> DataFrame:
    """Return trips whose fare exceeds their route's upper quartile by more than ``iqr_multiplier`` IQRs.

    Routes with fewer than ``min_trips`` fares are skipped.
    """
    fares_df = workspace.store(
        trips_df.filter(all_not_null(*ROUTE)).select(
            "vendor_id", PICKUP, *ROUTE, to_money("fare_amount").alias("fare_amount")
        )
    ).filter(all_not_null("fare_amount"))
    threshold = F.col("upper") + iqr_multiplier * (F.col("upper") - F.col("lower"))
    thresholds_df = (
        exact_percentiles(fares_df, ROUTE, "fare_amount", {"lower": 25, "upper": 75})
        .filter(F.col("total_trips") >= min_trips)
        .select(*ROUTE, threshold.cast("decimal(12,2)").alias("fare_limit"))
    )
    joined_df = join_lookup(fares_df, workspace.store(thresholds_df), ROUTE, "inner")
    return joined_df.filter(F.col("fare_amount") > F.col("fare_limit"))


def zone_revenue_per_mile(trips_df: DataFrame, zones_df: DataFrame) -> DataFrame:
    """Rank the pickup zones in the zone lookup by median revenue per mile within their district."""
    per_mile_df = trips_df.select(
        F.col("pulocationid").alias("location_id"),
        safe_divide("total_amount", "trip_distance").alias("per_mile"),
    ).filter(all_not_null("location_id") & is_finite("per_mile"))
    medians_df = exact_percentiles(
        per_mile_df, ["location_id"], "per_mile", {"median_revenue_per_mile": 50}
    )
    rank_window = Window.partitionBy("district").orderBy(
        F.desc("median_revenue_per_mile")
    )
    return zones_df.join(medians_df, "location_id").withColumn(
        "district_rank", F.rank().over(rank_window)
    )


def district_speeds(trips_df: DataFrame, zones_df: DataFrame) -> DataFrame:
    """Compute p10, median and p90 trip speed by pickup district and hour, to show congestion."""
    speeds_df = trips_df.select(
        "pulocationid",
        "pickup_hour",
        safe_divide(F.col("trip_distance") * SECONDS_PER_HOUR, trip_seconds()).alias(
            "mph"
        ),
    )
    return exact_percentiles(
        with_district(speeds_df.filter(is_finite("mph")), zones_df),
        ["district", "pickup_hour"],
        "mph",
        {"p10_mph": 10, "median_mph": 50, "p90_mph": 90},
    )


def _union_services(metered_df: DataFrame, ride_hail_df: DataFrame) -> DataFrame:
    """Union both services with a ``metered`` flag, so that a single aggregation can compare them."""
    return metered_df.withColumn("metered", F.lit(True)).unionByName(
        ride_hail_df.withColumn("metered", F.lit(False))
    )


def service_market_share(trips_df: DataFrame, rides_df: DataFrame) -> DataFrame:
    """Count metered and ride-hail trips by pickup zone and month. Rides are deduplicated first."""

    def select_pickups(df: DataFrame, timestamp_col: str) -> DataFrame:
        return df.filter(all_not_null("pulocationid", timestamp_col)).select(
            F.col("pulocationid").alias("pickup_zone"),
            month_start(timestamp_col).alias("month_start"),
        )

    ride_hail_count = F.count_if(~F.col("metered"))
    return (
        _union_services(
            select_pickups(trips_df, PICKUP),
            select_pickups(rides_df.distinct(), "pickup_datetime"),
        )
        .groupBy("pickup_zone", "month_start")
        .agg(
            F.count_if("metered").alias("metered_count"),
            ride_hail_count.alias("ride_hail_count"),
            safe_divide(ride_hail_count, F.count("*")).alias("ride_hail_share"),
        )
    )


def compare_route_prices(trips_df: DataFrame, rides_df: DataFrame) -> DataFrame:
    """Compare mean metered and ride-hail fares on routes served by both."""
    fares_df = _union_services(
        select_route_columns(trips_df, to_money("fare_amount").alias("fare")),
        select_route_columns(
            rides_df.distinct(), to_money("passenger_fare").alias("fare")
        ),
    )
    has_positive_fare = F.col("fare") > 0
    metered_fare = F.when(has_positive_fare & F.col("metered"), F.col("fare"))
    ride_hail_fare = F.when(has_positive_fare & ~F.col("metered"), F.col("fare"))
    return (
        fares_df.groupBy(*ROUTE_COLUMNS)
        .agg(
            F.count(metered_fare).alias("metered_count"),
            F.count(ride_hail_fare).alias("ride_hail_count"),
            rounded_mean(metered_fare).alias("metered_avg_fare"),
            rounded_mean(ride_hail_fare).alias("ride_hail_avg_fare"),
        )
        .withColumn("fare_gap", F.col("ride_hail_avg_fare") - F.col("metered_avg_fare"))
        .filter(all_not_null("fare_gap"))
    )
