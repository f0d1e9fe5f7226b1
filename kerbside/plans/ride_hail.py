"""Dashboard panels and analyses of ride-hail trips."""

from pyspark.sql import DataFrame, SparkSession

from kerbside.analytics import network, panels, ride_hail
from kerbside.plans import inputs
from kerbside.sources.workspace import Workspace


def panel_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rides by hour of day."""
    return panels.hourly_demand(inputs.rides(spark, data_dir))


def panel_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rides by date."""
    return panels.daily_volume(inputs.rides(spark, data_dir))


def panel_duration_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and share of rides in each of four duration buckets."""
    return panels.duration_breakdown(inputs.rides(spark, data_dir))


def panel_shared_vs_solo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare shared and solo rides by count and share of total."""
    return panels.shared_vs_solo(inputs.rides(spark, data_dir))


def panel_driver_pay_vs_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average driver pay, average platform commission and take rate by day."""
    return panels.driver_pay_vs_cut(inputs.rides(spark, data_dir))


def panel_headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of KPIs: ride count, peak hour, solo and shared percentages, and average commission."""
    return panels.headline_kpis(inputs.rides(spark, data_dir))


def platform_driver_earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute driver earnings per on-trip hour and the take rate, by platform and week."""
    return ride_hail.platform_driver_earnings(inputs.rides(spark, data_dir))


def platform_cut_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each platform's commission by ride distance."""
    return ride_hail.platform_commission_by_distance(inputs.rides(spark, data_dir))


def ride_wait_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pickup wait time percentiles by district and hour."""
    return ride_hail.wait_time_percentiles(
        inputs.rides(spark, data_dir), inputs.zones(spark, data_dir)
    )


def shared_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare shared ride requests with actual matches, by platform and hour."""
    return ride_hail.shared_match_rate(inputs.rides(spark, data_dir))


def shared_ride_potential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the solo rides per day that had another solo ride on the same route within five minutes."""
    return ride_hail.shared_ride_potential(inputs.rides(spark, data_dir))


def zone_hourly_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the vehicle surplus or shortage by zone and hour."""
    return ride_hail.zone_hourly_imbalance(inputs.rides(spark, data_dir))


def peak_concurrent_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily peak of concurrent rides, which indicates the required fleet size."""
    return ride_hail.peak_concurrent_rides(inputs.rides(spark, data_dir))


def demand_spike_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly demand and flag hours that exceed twice the baseline from recent weeks."""
    return ride_hail.detect_demand_spikes(inputs.rides(spark, data_dir))


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank zones by PageRank: the probability that a vehicle taking consecutive rides is in each zone."""
    return network.compute_zone_pagerank(
        inputs.rides(spark, data_dir), Workspace(spark)
    )


def zone_fastest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shortest travel times between all connected zones, including pairs with no direct rides."""
    return network.compute_shortest_paths(
        inputs.rides(spark, data_dir), Workspace(spark)
    )


def zone_catchments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into catchment areas by linking each zone to its most frequent destination."""
    return network.compute_catchment_areas(
        inputs.rides(spark, data_dir), Workspace(spark)
    )
