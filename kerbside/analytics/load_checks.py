"""Pre-load and post-load checks for the warehouse table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions.money import to_money, money_sum, money_sum_or_zero
from kerbside.functions.predicates import all_not_null
from kerbside.operators.conform import has_cast_error, cast_error_columns
from kerbside.schemas import FACT_RENAMES, FACT_TRIPS, MONEY


def run_sanity_checks(facts: DataFrame) -> DataFrame:
    """Return one row with the table's row count, date range and revenue, computed in a single scan."""
    daily_totals = facts.groupBy("pickup_date").agg(
        F.count("*").alias("records"),
        F.count("total_amount").alias("priced"),
        F.sum("total_amount").alias("revenue"),
        F.sum("trip_distance").alias("miles"),
    )
    return daily_totals.agg(
        F.coalesce(F.sum("records"), F.lit(0)).alias("total_records"),
        F.min("pickup_date").alias("earliest_trip"),
        F.max("pickup_date").alias("latest_trip"),
        F.count("pickup_date").alias("unique_days"),
        money_sum("revenue").alias("total_revenue"),
        F.try_divide(F.sum("revenue"), F.sum("priced")).cast(MONEY).alias("avg_fare"),
        money_sum("miles").alias("total_miles"),
    )


def find_out_of_range_trips(trips: DataFrame) -> DataFrame:
    """Return trips that cannot be cast to the table schema, listing the failing columns in ``misfits``."""
    out_of_range_trips = trips.filter(has_cast_error(trips, FACT_TRIPS, FACT_RENAMES))
    return out_of_range_trips.withColumn(
        "misfits", cast_error_columns(trips, FACT_TRIPS, FACT_RENAMES)
    )


def count_out_of_range_by_column(out_of_range_trips: DataFrame) -> DataFrame:
    """Count out-of-range values per column in the output of ``find_out_of_range_trips``."""
    failed_columns = out_of_range_trips.select(
        F.explode("misfits").alias("column_name")
    )
    return failed_columns.groupBy("column_name").agg(
        F.count("*").alias("misfit_values")
    )


def reconcile_daily_totals(trips: DataFrame, facts: DataFrame) -> DataFrame:
    """Compare trip counts and revenue between the data lake and the table for every date in either."""

    def tag_source(df: DataFrame, in_lake: bool) -> DataFrame:
        total = to_money("total_amount").alias("total")
        return df.select("pickup_date", total, F.lit(in_lake).alias("in_lake"))

    def sum_revenue(condition: Column) -> Column:
        return money_sum_or_zero(F.when(condition, F.col("total")))

    is_lake_row = F.col("in_lake")
    is_table_row = ~F.col("in_lake")
    return (
        tag_source(trips, True)
        .union(tag_source(facts, False))
        .groupBy("pickup_date")
        .agg(
            F.count_if(is_lake_row).alias("lake_trips"),
            F.count_if(is_table_row).alias("table_trips"),
            sum_revenue(is_lake_row).alias("lake_revenue"),
            sum_revenue(is_table_row).alias("table_revenue"),
        )
        .withColumn(
            "in_sync",
            F.expr("lake_trips = table_trips AND lake_revenue = table_revenue"),
        )
    )


def estimate_scan_costs(table: DataFrame) -> DataFrame:
    """Return each date's row count and the number of files and rows a query for that date must scan.

    A file can be skipped if the date is outside its min/max date range. If ``rows_to_scan`` is far
    above ``total_trips``, clustering has degraded and the table should be compacted.
    """
    dated_rows = table.filter(all_not_null("pickup_date"))
    file_date_counts = dated_rows.groupBy(
        F.col("_metadata.file_path").alias("file"), "pickup_date"
    ).count()
    file_window = Window.partitionBy("file")
    pickup_date = F.col("pickup_date")
    is_min_date = pickup_date == F.min(pickup_date).over(file_window)
    is_max_date = pickup_date == F.max(pickup_date).over(file_window)
    file_rows = F.sum("count").over(file_window)
    daily_stats = (
        file_date_counts.withColumns(
            {"opens": is_min_date, "closes": is_max_date, "file_rows": file_rows}
        )
        .groupBy("pickup_date")
        .agg(
            F.expr("sum(count) AS total_trips"),
            F.expr("count_if(opens) AS files_opened"),
            F.expr("count_if(closes) AS files_closed"),
            F.expr("sum(if(opens, file_rows, 0)) AS rows_opened"),
            F.expr("sum(if(closes, file_rows, 0)) AS rows_closed"),
        )
    )

    def count_to_scan(metric: str) -> Column:
        starting = F.col(f"{metric}_opened")
        ending = F.col(f"{metric}_closed")
        return (
            F.sum(starting - ending).over(Window.orderBy(pickup_date)) + ending
        ).alias(f"{metric}_to_scan")

    return daily_stats.select(
        "pickup_date", "total_trips", count_to_scan("files"), count_to_scan("rows")
    )


def find_days_with_trip_loss(
    before: DataFrame, after: DataFrame, max_percent: float = 0
) -> DataFrame:
    """Return pickup dates that lost over ``max_percent`` of their trips, with ``trips_before`` and ``trips_after``.

    Only the date column is read. Comparing per date catches missing files that growth on other dates would mask.
    """
    combined = before.selectExpr("pickup_date", "true AS earlier").union(
        after.selectExpr("pickup_date", "false")
    )
    daily_counts = combined.groupBy("pickup_date").agg(
        F.count_if("earlier").alias("trips_before"),
        F.count_if(~F.col("earlier")).alias("trips_after"),
    )
    return daily_counts.filter(
        100 * (F.col("trips_before") - F.col("trips_after"))
        > max_percent * F.col("trips_before")
    )
