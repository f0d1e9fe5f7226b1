"""Low-cost approximate aggregations on raw records, using sketches whose size is independent of trip count."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.analytics.routes import ROUTE_COLUMNS, select_route_columns
from kerbside.functions.clock import month_start, week_start
from kerbside.functions.predicates import is_finite, all_not_null
from kerbside.operators.summaries import stack_rows, total_trips
from kerbside.schemas import ROUTE

# 2**14 registers: at most 16 KB per day, with a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def estimate_fare_percentiles(rides: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate the median, 90th and 99th percentile fare per hour of day, to within ``rank_error``."""
    fare = F.col("passenger_fare")
    percentiles = F.percentile_approx(fare, [0.5, 0.9, 0.99], math.ceil(1 / rank_error))
    return (
        rides.filter(all_not_null("pickup_datetime") & (fare > 0) & is_finite(fare))
        .groupBy(F.hour("pickup_datetime").alias("pickup_hour"))
        .agg(
            total_trips(),
            percentiles[0].alias("p50_fare"),
            percentiles[1].alias("p90_fare"),
            percentiles[2].alias("p99_fare"),
        )
    )


def build_daily_route_sketches(rides: DataFrame) -> DataFrame:
    """Return the ride count and a HyperLogLog sketch of routes for each pickup date."""
    return (
        rides.filter(all_not_null("pickup_datetime", *ROUTE))
        .groupBy(F.to_date("pickup_datetime").alias("pickup_date"))
        .agg(
            total_trips(),
            F.hll_sketch_agg(F.xxhash64(*ROUTE), _HLL_LG_CONFIG_K).alias("routes"),
        )
    )


def estimate_distinct_routes(sketches: DataFrame) -> DataFrame:
    """Estimate distinct routes per day, week and month from the output of ``build_daily_route_sketches``."""
    pickup_date = F.col("pickup_date")
    period_starts = {
        "day": pickup_date,
        "week": week_start(pickup_date),
        "month": month_start(pickup_date),
    }
    periods = [
        {"period_type": F.lit(period_type), "period_start": start}
        for period_type, start in period_starts.items()
    ]
    return (
        sketches.select(stack_rows(*periods), "total_trips", "routes")
        .groupBy("period_type", "period_start")
        .agg(
            F.sum("total_trips").alias("total_trips"),
            F.hll_sketch_estimate(F.hll_union_agg("routes")).alias("routes_estimate"),
        )
    )


def find_frequent_routes(records: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return routes that account for at least ``min_share`` of the records with both zones set.

    The counts are exact: each task's partial aggregates are already as small as a sketch
    would be, so no approximation is needed.
    """
    route_counts = (
        select_route_columns(records)
        .groupBy(*ROUTE_COLUMNS)
        .agg(F.count("*").alias("trips_estimate"))
    )
    total_count = route_counts.agg(F.sum("trips_estimate")).scalar()
    return route_counts.filter(F.col("trips_estimate") / total_count >= min_share)
