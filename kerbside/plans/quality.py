"""Data quality checks on the raw records."""

from pyspark.sql import DataFrame, SparkSession

from kerbside.analytics import deliveries, drift, quality
from kerbside.jobs.quarantine import quarantine_trips
from kerbside.operators.cleaning import ride_rules, trip_rules
from kerbside.operators.conform import conform
from kerbside.operators.enrichment import enrich_trips
from kerbside.plans import inputs
from kerbside.schemas import FACT_RENAMES, FACT_RAW_COLUMNS
from kerbside.sources.raw import read_raw
from kerbside.sources.workspace import Workspace


def raw_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the columns, data types and missing values of the raw files."""
    return quality.profile_schema(
        read_raw(spark, inputs.path(data_dir, inputs.RECORDS))
    )


def trip_cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw records dropped at each cleaning stage."""
    return quality.compute_cleaning_funnel(
        inputs.records(spark, data_dir), trip_rules()
    )


def trip_features_unfiltered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the derived columns to all raw records, so that rejected records can be analyzed too."""
    return enrich_trips(inputs.records(spark, data_dir))


def archive_schema_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform legacy-schema records to the warehouse column names and types."""
    return conform(inputs.archive(spark, data_dir), FACT_RAW_COLUMNS, FACT_RENAMES)


def trip_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the raw records that cleaning drops, and return them with the rejection reason."""
    workspace = Workspace(spark)
    records = inputs.records(spark, data_dir)
    return quarantine_trips(
        records, workspace.path("kept"), workspace.path("quarantine")
    )


def trip_repeat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate raw records and count their occurrences."""
    return quality.find_duplicate_records(inputs.records(spark, data_dir))


def fare_total_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile trip totals against the sum of their charges, by vendor and month."""
    return quality.audit_total_amounts(inputs.trips(spark, data_dir))


def fare_reversal_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match refunds to their original charges."""
    return quality.match_refunds(inputs.records(spark, data_dir))


def vendor_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than six hours in each meter vendor's reporting."""
    return quality.find_reporting_gaps(inputs.records(spark, data_dir))


def zone_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find zone IDs in metered and ride-hail records that are null or not in the zone lookup table."""
    sources = {
        inputs.RECORDS: inputs.records(spark, data_dir),
        inputs.RIDES: inputs.rides(spark, data_dir),
    }
    return quality.find_unknown_zones(sources, inputs.zones(spark, data_dir))


def raw_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect columns added, dropped, renamed or retyped between the archived and current files."""
    current_records = read_raw(spark, inputs.path(data_dir, inputs.RECORDS))
    return quality.detect_schema_drift(
        inputs.archive(spark, data_dir), current_records, FACT_RENAMES
    )


def trip_rule_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each vendor's records that fail each cleaning rule, alone or together with other rules."""
    return quality.count_rule_failures(
        inputs.records(spark, data_dir), trip_rules(), "vendor_id"
    )


def ride_hail_cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw ride-hail records dropped at each cleaning stage."""
    return quality.compute_cleaning_funnel(inputs.rides(spark, data_dir), ride_rules())


def ride_duration_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit reported ride durations against the ride timestamps, by platform and date."""
    return quality.audit_ride_durations(inputs.rides(spark, data_dir))


def daily_net_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue, both gross and net of the refunds that cleaning drops."""
    return quality.daily_net_revenue(inputs.records(spark, data_dir))


def delivery_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of record arrival latency in days, with the cumulative share."""
    return deliveries.compute_arrival_latency(inputs.deliveries(spark, data_dir))


def delivery_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify delivered trips as new, resent, corrected or voided before merging them."""
    delivered_records = inputs.deliveries(spark, data_dir)
    return deliveries.classify_deliveries(
        delivered_records, inputs.records(spark, data_dir)
    )


def delivery_value_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-vendor drift in duration, distance, fare and tip between historical and delivered trips."""
    return drift.compute_value_drift(
        inputs.records(spark, data_dir), inputs.deliveries(spark, data_dir)
    )
