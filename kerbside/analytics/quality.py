"""Data quality checks on raw records: missing data, duplicates, refunds and inconsistent values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.clock import SECONDS_PER_HOUR, seconds_between
from kerbside.functions.money import to_money, money_sum, money_sum_or_zero, percent
from kerbside.functions.predicates import is_true, all_not_null
from kerbside.operators.cleaning import (
    Rule,
    clean_trips,
    is_valid_trip,
    passes_all,
    drop_envelope_columns,
)
from kerbside.operators.joins import prefilter_by_keys
from kerbside.operators.summaries import stack_rows, union_all
from kerbside.operators.timeline import find_event_gaps
from kerbside.schemas import CHARGE_COLUMNS, DROPOFF, MONEY_SUM, PICKUP, TRIP_KEY


def profile_schema(records: DataFrame) -> DataFrame:
    """Return one row per column with its data type and null count, computed in a single scan."""
    fields = records.schema.fields
    renamed = records.toDF(*[f"column_{position}" for position in range(len(fields))])
    non_null_counts = renamed.agg(
        F.count("*").alias("rows"), *[F.count(c).alias(c) for c in renamed.columns]
    )
    column_profiles = [
        {
            "column_name": F.lit(field.name),
            "ordinal_position": F.lit(position + 1),
            "data_type": F.lit(field.dataType.simpleString()),
            "row_count": F.col("rows"),
            "null_count": F.col("rows") - F.col(f"column_{position}"),
        }
        for position, field in enumerate(fields)
    ]
    return non_null_counts.select(stack_rows(*column_profiles))


def detect_schema_drift(
    old_records: DataFrame, new_records: DataFrame, renames: Mapping[str, str]
) -> DataFrame:
    """Compare two schemas column by column, reporting null percentages and the type of change."""

    def profile_columns(records: DataFrame, prefix: str) -> DataFrame:
        name = F.lower("column_name")
        rename_map = F.create_map(
            *[F.lit(part) for pair in renames.items() for part in pair]
        )
        return profile_schema(records).select(
            F.coalesce(F.try_element_at(rename_map, name), name).alias("column_name"),
            F.col("column_name").alias(f"{prefix}_name"),
            F.col("data_type").alias(f"{prefix}_type"),
            percent("null_count", "row_count").alias(f"{prefix}_null_pct"),
        )

    change_type = (
        F.when(F.isnull("old_name"), "added")
        .when(F.isnull("new_name"), "dropped")
        .when(F.col("old_type") != F.col("new_type"), "retyped")
        .when(F.col("old_name") != F.col("new_name"), "renamed")
        .otherwise("unchanged")
    )
    joined = profile_columns(old_records, "old").join(
        profile_columns(new_records, "new"), "column_name", "full"
    )
    return joined.withColumn("change", change_type)


def count_rule_failures(
    records: DataFrame, rules: Sequence[Rule], source_column: str
) -> DataFrame:
    """Count, per ``source_column`` and rule, the records that fail the rule and those that fail only that rule.

    The cleaning funnel attributes each record to its first failed rule only. ``only_failure`` is the
    number of additional records that would pass if the rule were removed.
    """
    failure_conditions = {rule.name: ~is_true(rule.passes) for rule in rules}
    pattern_counts = records.groupBy(
        source_column,
        *[condition.alias(name) for name, condition in failure_conditions.items()],
    ).count()
    failure_count = sum(F.col(name).cast("int") for name in failure_conditions)
    rule_rows = stack_rows(
        *[{"rule": F.lit(name), "broken": F.col(name)} for name in failure_conditions]
    )
    return (
        pattern_counts.select(
            source_column, "count", failure_count.alias("failures"), rule_rows
        )
        .groupBy(source_column, "rule")
        .agg(
            F.expr("sum(count) AS records"),
            F.expr("sum(if(broken, count, 0)) AS failing"),
            F.expr("sum(if(broken AND failures = 1, count, 0)) AS only_failure"),
        )
    )


def compute_cleaning_funnel(records: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Count the rows remaining and the rows removed at each stage of cleaning with ``rules``."""
    *field_rules, duration_rule = rules
    filter_counts = records.agg(
        F.count("*").alias("raw"),
        *[
            F.count_if(passes_all(rules[: i + 1])).alias(rule.name)
            for i, rule in enumerate(field_rules)
        ],
    )
    dedup_counts = (
        drop_envelope_columns(records)
        .filter(passes_all(field_rules))
        .distinct()
        .agg(
            F.count("*").alias("repeats"),
            F.count_if(duration_rule.passes).alias(duration_rule.name),
        )
    )
    stages = filter_counts.columns + dedup_counts.columns
    stage_counts = union_all([filter_counts, dedup_counts]).agg(
        *[F.max(stage).alias(stage) for stage in stages]
    )
    stage_rows = [
        {
            "stage_no": F.lit(i + 1),
            "stage": F.lit(stage),
            "rows_left": F.col(stage),
            "rows_removed": F.col(stages[max(i - 1, 0)]) - F.col(stage),
        }
        for i, stage in enumerate(stages)
    ]
    return stage_counts.select(stack_rows(*stage_rows))


def find_duplicate_records(records: DataFrame) -> DataFrame:
    """Return duplicated records, valid or not, with their occurrence count in ``copies``."""
    record_counts = records.groupBy(*records.columns).agg(F.count("*").alias("copies"))
    return record_counts.filter(F.col("copies") > 1)


def total_amount_discrepancy() -> Column:
    """Return a trip's total minus the sum of its charges, treating null charges as zero."""
    return to_money("total_amount") - sum(
        F.coalesce(to_money(name), F.lit(0)) for name in CHARGE_COLUMNS
    )


def audit_total_amounts(trips: DataFrame) -> DataFrame:
    """Count trips whose total differs from the sum of their charges, per vendor and month."""
    return (
        trips.withColumn("difference", total_amount_discrepancy())
        .groupBy("vendor_id", "pickup_year", "pickup_month")
        .agg(
            F.count("difference").alias("checked_trips"),
            F.count_if(F.col("difference") != 0).alias("mismatched_trips"),
            money_sum("difference").alias("net_difference"),
        )
        .filter(F.col("checked_trips") > 0)
    )


def match_refunds(records: DataFrame) -> DataFrame:
    """Return each refunded trip with the counts, totals and net amount of its charges and refunds.

    Cleaning drops refunds because of their negative fares but keeps the original charges, so the
    reports overstate revenue by the refunded amount.
    """
    timestamped = drop_envelope_columns(records).filter(all_not_null(PICKUP, DROPOFF))
    transactions = (
        prefilter_by_keys(
            timestamped, timestamped.filter(F.col("fare_amount") < 0), TRIP_KEY, PICKUP
        )
        .distinct()
        .select(
            *TRIP_KEY,
            to_money("fare_amount").alias("fare"),
            to_money("total_amount").alias("total"),
        )
    )
    is_charge = F.col("fare") > 0
    is_refund = F.col("fare") < 0
    return (
        transactions.groupBy(*TRIP_KEY)
        .agg(
            F.count_if(is_charge).alias("charges"),
            F.count_if(is_refund).alias("reversals"),
            money_sum_or_zero(F.when(is_charge, F.col("total"))).alias("charged_total"),
            money_sum_or_zero(F.when(is_refund, F.col("total"))).alias(
                "reversed_total"
            ),
        )
        .filter(F.col("reversals") > 0)
        .withColumn(
            "net_total",
            (F.col("charged_total") + F.col("reversed_total")).cast(MONEY_SUM),
        )
    )


def daily_net_revenue(records: DataFrame) -> DataFrame:
    """Return gross revenue as shown in the reports, matching refunds and net revenue per date.

    Refunds with no matching clean trip do not offset reported revenue, so they are listed separately.
    Only records that may share a trip key with a refund are shuffled by that key.
    """
    total = to_money("total_amount")
    pickup_date = F.to_date(PICKUP).alias("pickup_date")
    timestamped = drop_envelope_columns(records).filter(all_not_null(PICKUP, DROPOFF))
    refunded_trips = (
        prefilter_by_keys(
            timestamped, timestamped.filter(F.col("fare_amount") < 0), TRIP_KEY, PICKUP
        )
        .distinct()
        .groupBy(*TRIP_KEY)
        .agg(
            F.bool_or(is_true(is_valid_trip())).alias("reported"),
            F.sum(F.when(to_money("fare_amount") < 0, total)).alias("refunded"),
        )
        .filter(all_not_null("refunded"))
    )
    transaction_dfs = [
        clean_trips(records).select(pickup_date, total.alias("charged")),
        refunded_trips.select(pickup_date, "reported", "refunded"),
    ]
    gross_revenue = money_sum_or_zero("charged")
    matched_refunds = money_sum_or_zero(F.when(F.col("reported"), F.col("refunded")))
    unmatched_refunds = money_sum_or_zero(F.when(~F.col("reported"), F.col("refunded")))
    return (
        union_all(transaction_dfs)
        .groupBy("pickup_date")
        .agg(
            gross_revenue.alias("gross_revenue"),
            matched_refunds.alias("refunds"),
            (gross_revenue + matched_refunds).cast(MONEY_SUM).alias("net_revenue"),
            unmatched_refunds.alias("unmatched_refunds"),
        )
    )


def audit_ride_durations(rides: DataFrame, tolerance_seconds: int = 60) -> DataFrame:
    """Count rides whose reported duration disagrees with their timestamps, per platform and date.

    The duration panel and hourly pay metrics depend on the reported duration.
    """
    elapsed_seconds = seconds_between("pickup_datetime", "dropoff_datetime")
    reported_seconds = F.col("trip_seconds")
    return (
        rides.filter(
            all_not_null("pickup_datetime", "dropoff_datetime", "trip_seconds")
        )
        .groupBy("platform", F.to_date("pickup_datetime").alias("pickup_date"))
        .agg(
            F.count("*").alias("checked_trips"),
            F.count_if(reported_seconds > elapsed_seconds + tolerance_seconds).alias(
                "overstated_trips"
            ),
            F.count_if(reported_seconds < elapsed_seconds - tolerance_seconds).alias(
                "understated_trips"
            ),
        )
    )


def find_reporting_gaps(records: DataFrame, threshold_hours: int = 6) -> DataFrame:
    """Find periods in which a vendor reported no pickups, which may indicate an outage or a missing file."""
    return find_event_gaps(
        records, ["vendor_id"], PICKUP, threshold_hours * SECONDS_PER_HOUR
    )


def find_unknown_zones(sources: Mapping[str, DataFrame], zones: DataFrame) -> DataFrame:
    """Count pickup and dropoff zone ids that are null or missing from the zone lookup table, per source."""
    endpoints = stack_rows(
        {"trip_end": F.lit("pickup"), "location_id": F.col("pulocationid")},
        {"trip_end": F.lit("dropoff"), "location_id": F.col("dolocationid")},
    )
    group_keys = ["source_table", "trip_end", "location_id"]
    return (
        union_all(
            df.select(F.lit(name).alias("source_table"), endpoints)
            for name, df in sources.items()
        )
        .groupBy(*group_keys)
        .agg(F.count("*").alias("row_count"))
        .join(zones, "location_id", "anti")
        .select(*group_keys, "row_count")
    )
