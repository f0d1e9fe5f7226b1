"""Individual ETL and reporting steps, for debugging unexpected results."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.analytics import reports
from kerbside.analytics.load_checks import run_sanity_checks
from kerbside.analytics.routes import select_route_columns
from kerbside.functions.clock import week_start
from kerbside.functions.labels import TRIP_BUCKET_ORDER, duration_bucket, label_rank
from kerbside.functions.money import to_money
from kerbside.functions.predicates import all_not_null
from kerbside.operators.cleaning import deduplicate_records, trip_rules
from kerbside.operators.enrichment import enrich_trips
from kerbside.plans import inputs
from kerbside.schemas import DROPOFF, PICKUP, ROUTE


def _filter_by_rule(spark: SparkSession, data_dir: str, rule: str) -> DataFrame:
    predicates = {trip_rule.name: trip_rule.passes for trip_rule in trip_rules()}
    return inputs.records(spark, data_dir).filter(predicates[rule])


def _count_records_by(
    spark: SparkSession, data_dir: str, *columns: Column | str
) -> DataFrame:
    """Count raw records grouped by the given raw or derived columns."""
    enriched = enrich_trips(inputs.records(spark, data_dir))
    return enriched.groupBy(*columns).agg(F.count("*").alias("records"))


def filter_timestamps_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw records with non-null pickup and dropoff timestamps."""
    return _filter_by_rule(spark, data_dir, "timestamps")


def filter_positive_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw records with a positive distance."""
    return _filter_by_rule(spark, data_dir, "distance")


def filter_positive_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw records with a positive fare, regardless of the total amount."""
    return _filter_by_rule(spark, data_dir, "fare")


def filter_passenger_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw records with one to six passengers."""
    return _filter_by_rule(spark, data_dir, "passengers")


def filter_duration_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw records with a positive duration of less than five hours."""
    return _filter_by_rule(spark, data_dir, "duration")


def filter_zones_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw records with non-null pickup and dropoff zones, as route reports require."""
    return inputs.records(spark, data_dir).filter(all_not_null(*ROUTE))


def dedup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop exact duplicates from the raw records without applying validation rules."""
    return deduplicate_records(inputs.records(spark, data_dir))


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project cleaned trips to the route report inputs: the renamed zone columns and the total amount."""
    return select_route_columns(inputs.trips(spark, data_dir), "total_amount")


def derive_duration_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw record's pickup and dropoff timestamps and the derived duration."""
    enriched = enrich_trips(inputs.records(spark, data_dir))
    return enriched.select(PICKUP, DROPOFF, "trip_duration_minutes")


def derive_pickup_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw records by hour of day."""
    return _count_records_by(spark, data_dir, "pickup_hour")


def derive_pickup_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw records by day of week (1 = Sunday, 7 = Saturday)."""
    return _count_records_by(spark, data_dir, "pickup_day")


def derive_pickup_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw records by pickup date."""
    return _count_records_by(spark, data_dir, "pickup_date")


def derive_pickup_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw records by month, to show which partitions a load may write."""
    return _count_records_by(spark, data_dir, "pickup_year", "pickup_month")


def derive_pickup_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw records by year and vendor, to identify vendors with incorrect meter clocks."""
    return _count_records_by(spark, data_dir, "pickup_year", "vendor_id")


def derive_week_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw records by week, with weeks starting on Monday."""
    return _count_records_by(
        spark, data_dir, week_start("pickup_date").alias("week_start")
    )


def derive_payment_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw records by payment code and label, to show which codes map to ``Unknown``."""
    return _count_records_by(spark, data_dir, "payment_type", "payment_type_desc")


def derive_revenue_per_mile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw record's total amount, distance and derived revenue per mile."""
    enriched = enrich_trips(inputs.records(spark, data_dir))
    return enriched.select("total_amount", "trip_distance", "revenue_per_mile")


def derive_round_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw records by original total amount, alongside the rounded total used in reports."""
    return _count_records_by(
        spark, data_dir, "total_amount", to_money("total_amount").alias("rounded_total")
    )


def derive_duration_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cleaned trips by duration, with the published and contiguous bucket for each duration."""
    duration_col = "trip_duration_minutes"
    duration_counts = (
        inputs.facts(spark, data_dir)
        .groupBy(duration_col)
        .agg(F.count("*").alias("total_trips"))
    )
    return duration_counts.withColumns(
        {
            "duration_bucket": duration_bucket(duration_col),
            "contiguous_bucket": duration_bucket(duration_col, contiguous=True),
        }
    )


def agg_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that a load writes to the warehouse table."""
    return run_sanity_checks(inputs.facts(spark, data_dir)).select("total_records")


def agg_date_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest pickup dates of cleaned trips, and the distinct date count."""
    checks = run_sanity_checks(inputs.facts(spark, data_dir))
    return checks.select("earliest_trip", "latest_trip", "unique_days")


def agg_revenue_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip count, total revenue, average fare and total miles of all cleaned trips."""
    checks = run_sanity_checks(inputs.facts(spark, data_dir))
    trip_count = F.col("total_records").alias("total_trips")
    return checks.select(trip_count, "total_revenue", "avg_fare", "total_miles")


def agg_grouped_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the report measures by vendor and rate code."""
    group_cols = {"vendor_id": "vendor_id", "rate_code_id": "rate_code_id"}
    report = reports.Report(
        group_cols, ("total_trips", "total_revenue", "avg_fare", "avg_distance")
    )
    return report(inputs.facts(spark, data_dir))


def agg_having(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all routes with more than 100 trips, the candidates for the top routes report."""
    return replace(reports.top_routes, ranked_by=None, top=None)(
        inputs.facts(spark, data_dir)
    )


def window_share_of_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and share of trips by passenger count."""
    report = reports.Report(
        {"passenger_count": "passenger_count"}, ("total_trips", "percentage_share")
    )
    return report(inputs.facts(spark, data_dir))


def sort_by_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak hours report sorted by trip count, descending."""
    return replace(reports.peak_hours, ranked_by="total_trips")(
        inputs.facts(spark, data_dir)
    )


def sort_by_label_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cleaned trips by payment type and duration bucket, with buckets in their defined sort order."""
    bucket = duration_bucket("trip_duration_minutes").alias("duration_bucket")
    return (
        inputs.facts(spark, data_dir)
        .groupBy("payment_type_desc", bucket)
        .agg(F.count("*").alias("total_trips"))
        .withColumn("sort_position", label_rank("duration_bucket", TRIP_BUCKET_ORDER))
        .orderBy("payment_type_desc", "sort_position")
    )


def top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 days by revenue."""
    report = replace(reports.daily_revenue, ranked_by="total_revenue", top=50)
    return report(inputs.facts(spark, data_dir))
