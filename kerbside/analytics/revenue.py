"""Revenue of metered trips over time."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions.clock import month_start
from kerbside.functions.labels import CARD_PAYMENT, duration_bucket
from kerbside.functions.money import (
    to_money,
    money_sum,
    money_sum_or_zero,
    safe_divide,
    rounded_mean,
)
from kerbside.functions.predicates import all_not_null
from kerbside.operators.joins import with_district
from kerbside.operators.summaries import share_of_total, total_trips, union_all
from kerbside.schemas import MONEY_SUM, PICKUP

DAYS_PER_WEEK = 7


def total_revenue() -> Column:
    return money_sum(to_money("total_amount")).alias("total_revenue")


def monthly_totals(trips_df: DataFrame) -> DataFrame:
    """Aggregate trip count and revenue by pickup year and month. Also accepts fact table rows."""
    return trips_df.groupBy("pickup_year", "pickup_month").agg(
        total_trips(), total_revenue()
    )


def totals_in_range(
    facts_df: DataFrame,
    first_day: date,
    last_day: date,
    first_hour: int = 0,
    last_hour: int = 23,
) -> DataFrame:
    """Aggregate trip count and revenue by date and hour within the given inclusive ranges.

    Both filters are pushed down to the Parquet reader, which skips data where clustering allows.
    """
    return (
        facts_df.filter(F.col("pickup_date").between(first_day, last_day))
        .filter(F.col("pickup_hour").between(first_hour, last_hour))
        .groupBy("pickup_date", "pickup_hour")
        .agg(total_trips(), total_revenue())
    )


def contiguous_duration_report(facts_df: DataFrame) -> DataFrame:
    """Build the duration report with contiguous buckets.

    ``gap_trips`` counts the trips in each bucket that the standard report labels as over an hour.
    """
    bucket = duration_bucket("trip_duration_minutes", contiguous=True)
    return facts_df.groupBy(bucket.alias("duration_bucket")).agg(
        total_trips(),
        rounded_mean("total_amount").alias("avg_fare"),
        total_revenue(),
        F.count_if(bucket != duration_bucket("trip_duration_minutes")).alias(
            "gap_trips"
        ),
    )


def weekday_hour_heatmap(facts_df: DataFrame) -> DataFrame:
    """Return trip count, mean fare and share of the weekday's trips for all 168 hours of the week."""
    group_keys = ["pickup_day", "pickup_hour"]
    week_grid_df = facts_df.sparkSession.range(
        DAYS_PER_WEEK * 24, numPartitions=1
    ).select(
        (F.col("id") / 24 + 1).cast("int").alias("pickup_day"),
        (F.col("id") % 24).cast("int").alias("pickup_hour"),
    )
    hourly_df = facts_df.groupBy(*group_keys).agg(
        total_trips(), rounded_mean("total_amount").alias("avg_fare")
    )
    return (
        week_grid_df.join(hourly_df, group_keys, "left")
        .fillna({"total_trips": 0})
        .withColumn("day_share", share_of_total("total_trips", "pickup_day"))
    )


def revenue_rollup(facts_df: DataFrame) -> DataFrame:
    """Roll up revenue by year, month and payment type, with subtotals.

    ``detail`` is the number of columns that a row is grouped by, 0 for the grand total.
    """
    dimensions = ["pickup_year", "pickup_month", "payment_type_desc"]
    # Pre-aggregate so that the rollup does not expand every trip into four rows.
    aggregated_df = facts_df.groupBy(*dimensions).agg(
        total_trips(), total_revenue(), money_sum("tip_amount").alias("total_tips")
    )
    rollup_df = aggregated_df.rollup(*dimensions).agg(
        (len(dimensions) - F.bit_count(F.grouping_id())).alias("detail"),
        F.sum("total_trips").alias("total_trips"),
        money_sum("total_revenue").alias("total_revenue"),
        money_sum("total_tips").alias("total_tips"),
    )
    return rollup_df.select(
        "detail", *dimensions, "total_trips", "total_revenue", "total_tips"
    )


def daily_revenue_trend(facts_df: DataFrame) -> DataFrame:
    """Return daily revenue with its 7-day moving average, month-to-date total and week-over-week change.

    Days without trips have no row, and count as zero in the metrics of later days.
    """
    daily_df = facts_df.groupBy("pickup_date").agg(
        money_sum_or_zero("total_amount").alias("revenue")
    )
    lag_days = F.col("age")

    def sum_revenue_if(condition: Column) -> Column:
        return money_sum_or_zero(F.when(condition, F.col("revenue")))

    day_revenue = sum_revenue_if(lag_days == 0)
    month_window = Window.partitionBy(month_start("pickup_date")).orderBy("pickup_date")
    return (
        daily_df.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(DAYS_PER_WEEK)))
        )
        .groupBy(F.date_add("pickup_date", lag_days).alias("pickup_date"))
        .agg(
            F.min(lag_days).alias("newest"),
            day_revenue.alias("total_revenue"),
            (sum_revenue_if(lag_days < DAYS_PER_WEEK) / DAYS_PER_WEEK).alias(
                "week_mean"
            ),
            (day_revenue - sum_revenue_if(lag_days == DAYS_PER_WEEK)).alias("change"),
        )
        .filter(F.col("newest") == 0)
        .select(
            "pickup_date",
            "total_revenue",
            F.col("week_mean").cast(MONEY_SUM).alias("revenue_7d_avg"),
            F.sum("total_revenue")
            .over(month_window)
            .cast(MONEY_SUM)
            .alias("month_to_date"),
            F.col("change").cast(MONEY_SUM).alias("change_vs_week_before"),
        )
    )


def fare_year_over_year(*trip_dfs: DataFrame) -> DataFrame:
    """Compare each month's mean trip total with the same month of the previous year.

    ``trip_dfs`` hold cleaned trips in the current or legacy schema and are unioned before aggregation.
    """
    totals_df = union_all(
        trips_df.select(
            F.year(PICKUP).alias("pickup_year"),
            F.month(PICKUP).alias("pickup_month"),
            to_money("total_amount").alias("total"),
        )
        for trips_df in trip_dfs
    )
    prior_year_window = (
        Window.partitionBy("pickup_month").orderBy("pickup_year").rangeBetween(-1, -1)
    )
    return (
        totals_df.groupBy("pickup_year", "pickup_month")
        .agg(total_trips(), rounded_mean("total").alias("avg_fare"))
        .withColumn("prior_avg_fare", F.max("avg_fare").over(prior_year_window))
        .withColumn("fare_change", F.col("avg_fare") - F.col("prior_avg_fare"))
    )


def card_tip_rates(trips_df: DataFrame, zones_df: DataFrame) -> DataFrame:
    """Compute tip frequency and percentage for card trips by district and hour. Cash tips are not recorded."""
    card_trips_df = trips_df.filter(F.col("payment_type") == CARD_PAYMENT).select(
        "pulocationid",
        "pickup_hour",
        to_money("fare_amount").alias("fare"),
        to_money("tip_amount").alias("tip"),
    )
    return (
        with_district(card_trips_df.filter(all_not_null("fare", "tip")), zones_df)
        .groupBy("district", "pickup_hour")
        .agg(
            F.count("*").alias("card_trips"),
            F.count_if(F.col("tip") > 0).alias("tipped_trips"),
            safe_divide(F.sum("tip") * 100, F.sum("fare")).alias("tip_pct"),
        )
    )
