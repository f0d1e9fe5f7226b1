"""Reports and analyses of metered trips."""

from pyspark.sql import DataFrame, SparkSession

from kerbside.analytics import reports, revenue, routes
from kerbside.operators.cleaning import clean_trips
from kerbside.plans import inputs
from kerbside.sources.workspace import Workspace


def report_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trips, revenue, tips and average distance by day."""
    return reports.daily_revenue(inputs.facts(spark, data_dir))


def report_weekly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trips, revenue and tips by week, with weeks starting on Monday."""
    return reports.weekly_revenue(inputs.facts(spark, data_dir))


def report_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trips, fares, distance and duration by hour of day."""
    return reports.peak_hours(inputs.facts(spark, data_dir))


def report_payment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trips, revenue and share of trips by payment type, most frequent first."""
    return reports.payment_distribution(inputs.facts(spark, data_dir))


def report_top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top 50 routes by revenue among those with more than 100 trips."""
    return reports.top_routes(inputs.facts(spark, data_dir))


def report_trip_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trips, fares and distance by duration bucket, using the published bucket boundaries."""
    return reports.trip_duration(inputs.facts(spark, data_dir))


def report_trip_duration_contiguous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report on contiguous duration buckets, with the trips that fall between the published buckets."""
    return revenue.contiguous_duration_report(inputs.facts(spark, data_dir))


def weekday_hour_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute demand and average fare for every hour of the week, including hours with no trips."""
    return revenue.weekday_hour_heatmap(inputs.facts(spark, data_dir))


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue by year, month and payment type, with subtotals and a grand total."""
    return revenue.revenue_rollup(inputs.facts(spark, data_dir))


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue with its 7-day moving average, month-to-date total and week-over-week change."""
    return revenue.daily_revenue_trend(inputs.facts(spark, data_dir))


def fare_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly average trip totals year over year, across the legacy and current schemas."""
    archived_trips = clean_trips(inputs.archive(spark, data_dir))
    return revenue.fare_year_over_year(archived_trips, inputs.trips(spark, data_dir))


def card_tip_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tip frequency and size for card payments by pickup district and hour."""
    return revenue.card_tip_rates(
        inputs.trips(spark, data_dir), inputs.zones(spark, data_dir)
    )


def zone_revenue_per_mile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank pickup zones within each district by median revenue per mile."""
    return routes.zone_revenue_per_mile(
        inputs.trips(spark, data_dir), inputs.zones(spark, data_dir)
    )


def monthly_top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top 10 routes by revenue, with zone names and the previous month's rank."""
    return routes.monthly_top_routes(
        inputs.trips(spark, data_dir), inputs.zones(spark, data_dir)
    )


def district_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute origin-destination trips and revenue, and each district's distribution of destinations."""
    return routes.district_flows(
        inputs.trips(spark, data_dir), inputs.zones(spark, data_dir)
    )


def route_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median, 90th and 99th percentile trip duration for each route."""
    return routes.route_duration_percentiles(inputs.trips(spark, data_dir))


def route_fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips whose fare is a high outlier for their route."""
    return routes.route_fare_outliers(inputs.trips(spark, data_dir), Workspace(spark))


def service_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare metered and ride-hail market share by pickup zone and month."""
    return routes.service_market_share(
        inputs.trips(spark, data_dir), inputs.rides(spark, data_dir)
    )


def route_price_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare metered and ride-hail prices on the same routes."""
    return routes.compare_route_prices(
        inputs.trips(spark, data_dir), inputs.rides(spark, data_dir)
    )


def district_speed_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trip speed percentiles by pickup district and hour."""
    return routes.district_speeds(
        inputs.trips(spark, data_dir), inputs.zones(spark, data_dir)
    )
