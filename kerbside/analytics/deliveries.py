"""Latency and classification of late-arriving records. Redelivered records are counted once."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions.clock import month_start
from kerbside.functions.money import percent
from kerbside.functions.predicates import is_true, all_not_null
from kerbside.operators.cleaning import is_valid_trip
from kerbside.operators.joins import prefilter_by_keys
from kerbside.operators.summaries import union_all
from kerbside.schemas import DROPOFF, PICKUP, TRIP_COLUMNS, TRIP_KEY


def compute_arrival_latency(deliveries: DataFrame) -> DataFrame:
    """Return the record count and cumulative percentage by days from dropoff to landing.

    Use this to decide how long to wait before treating a day's metrics as final. Negative
    latencies come from meters whose clocks run ahead.
    """
    days_late = F.datediff(F.to_date("landed_at"), F.to_date(DROPOFF))
    cumulative_count = F.sum("records").over(Window.orderBy("days_late"))
    total_count = F.sum("records").over(Window.partitionBy())
    return (
        deliveries.filter(all_not_null(DROPOFF))
        .select("record_id", days_late.alias("days_late"))
        .distinct()
        .groupBy("days_late")
        .agg(F.count("*").alias("records"))
        .withColumn("landed_pct", percent(cumulative_count, total_count))
    )


def classify_deliveries(deliveries: DataFrame, records: DataFrame) -> DataFrame:
    """Classify deliveries against existing ``records`` and each other, and count them per pickup month.

    Deliveries are ordered by ``landed_at`` and ``record_id``. An exact duplicate of an existing or earlier
    record counts as ``resent``. Any other record with a known trip key counts under ``corrections``, or
    ``voided`` if it fails validation. The first record for a new key counts under ``new_trips``, or
    ``invalid`` if it fails validation. Existing records with unrelated keys are filtered out at the scan.
    """
    incoming = deliveries.select("landed_at", "record_id", *TRIP_COLUMNS)
    versions = (
        union_all(
            [
                incoming.distinct(),
                prefilter_by_keys(records, incoming, TRIP_KEY, PICKUP),
            ]
        )
        .groupBy(*TRIP_COLUMNS)
        .agg(
            F.count("record_id").alias("sent"),
            F.bool_or(F.isnull("record_id")).alias("held"),
            F.min(F.struct("landed_at", "record_id")).alias("arrival"),
        )
        .withColumn("valid", is_true(is_valid_trip()))
    )
    counts_by_trip = versions.groupBy(*TRIP_KEY).agg(
        F.expr("int(NOT bool_or(held) AND min_by(valid, arrival)) AS opens_valid"),
        F.expr(
            "int(NOT bool_or(held) AND NOT min_by(valid, arrival)) AS opens_invalid"
        ),
        F.expr("sum(if(held, sent, sent - 1)) AS resent"),
        F.expr("count_if(NOT held AND valid) AS valid"),
        F.expr("count_if(NOT held AND NOT valid) AS invalid"),
    )
    return (
        counts_by_trip.filter("resent + valid + invalid > 0")
        .groupBy(month_start(PICKUP).alias("month_start"))
        .agg(
            F.expr("sum(opens_valid) AS new_trips"),
            F.expr("sum(resent) AS resent"),
            F.expr("sum(valid - opens_valid) AS corrections"),
            F.expr("sum(invalid - opens_invalid) AS voided"),
            F.expr("sum(opens_invalid) AS invalid"),
        )
    )
