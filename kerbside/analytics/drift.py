"""Distribution drift between newly delivered trips and historical data.

A meter that starts reporting kilometres or omitting tips passes all row-level validation. Such changes show
up only in the distribution, so this module computes the exact two-sample Kolmogorov-Smirnov (KS) statistic.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions.money import to_money, safe_divide
from kerbside.operators.cleaning import clean_trips, trip_seconds
from kerbside.operators.joins import join_null_safe

MEASURES = ("trip_seconds", "trip_distance", "fare_amount", "tip_amount")

# This width splits the decimal(10,2) range into 200,000 buckets of at most 100,000 distinct values each.
_BUCKET_WIDTH = 1000
_DATASET_LABELS = ("history", "delivered")


def compute_value_drift(history: DataFrame, delivered: DataFrame) -> DataFrame:
    """Clean two sets of raw records and compute the KS statistic between them per vendor and measure.

    Values are first rounded to two decimal places; null and out-of-range values are skipped. A trip may
    appear in both datasets, and trips with a null vendor form their own group.
    """
    datasets = [
        clean_trips(df).withColumn("side", F.lit(label))
        for label, df in zip(_DATASET_LABELS, (history, delivered))
    ]
    trips = (
        datasets[0]
        .unionByName(datasets[1], allowMissingColumns=True)
        .withColumn("trip_seconds", trip_seconds())
    )
    unpivoted = trips.unpivot(["vendor_id", "side"], list(MEASURES), "measure", "value")
    # Casting to decimal is slow, so pre-aggregate by value before the cast.
    counts = unpivoted.groupBy("vendor_id", "measure", "value")
    counts = counts.agg(
        *(F.count_if(F.col("side") == label).alias(label) for label in _DATASET_LABELS)
    )
    counts = counts.groupBy("vendor_id", "measure", to_money("value").alias("value"))
    counts = counts.agg(*(F.sum(label).alias(label) for label in _DATASET_LABELS))
    return compute_ks_statistic(counts, ["vendor_id", "measure"])


def compute_ks_statistic(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the KS statistic per group from the ``history`` and ``delivered`` counts of each decimal ``value``.

    Returns the sample sizes as ``history_values`` and ``delivered_values``, the maximum absolute difference
    between the empirical CDFs as ``drift``, and the smallest value at which it occurs as ``drift_at``. The last
    two are null if either sample is empty. Null values are ignored, and differences are compared as integers.
    Each window sort is limited to one bucket of a group's values, or to one row per bucket.
    """
    non_null_counts = {
        label: F.when(F.col("value").isNotNull(), F.col(label)).otherwise(0)
        for label in _DATASET_LABELS
    }
    counts = counts.withColumns(
        {"band": F.floor(F.col("value") / _BUCKET_WIDTH), **non_null_counts}
    )
    bucket_keys = [*keys, "band"]
    group_window = Window.partitionBy(*keys)
    buckets = counts.groupBy(*bucket_keys).agg(
        *(F.sum(label).alias(label) for label in _DATASET_LABELS)
    )
    buckets = buckets.select(
        *bucket_keys,
        *(
            (F.sum(label).over(group_window.orderBy("band")) - F.col(label)).alias(
                f"{label}_before"
            )
            for label in _DATASET_LABELS
        ),
        *(
            F.sum(label).over(group_window).alias(f"{label}_values")
            for label in _DATASET_LABELS
        ),
    )

    def scaled_cdf(label: str, other_label: str) -> Column:
        cumulative_count = F.col(f"{label}_before") + F.sum(label).over(
            Window.partitionBy(*bucket_keys).orderBy("value")
        )
        return cumulative_count.cast("decimal(18,0)") * F.col(
            f"{other_label}_values"
        ).cast("decimal(18,0)")

    cdf_diff = F.abs(
        scaled_cdf(*_DATASET_LABELS) - scaled_cdf(*reversed(_DATASET_LABELS))
    )
    diffs = (
        join_null_safe(counts, buckets, bucket_keys, "inner")
        .withColumn("gap", cdf_diff)
        .filter("value IS NOT NULL")
    )
    max_diff = F.min(F.struct((-F.col("gap")).alias("narrowness"), "value")).alias(
        "widest"
    )
    scale_factor = F.col("history_values").cast("double") * F.col("delivered_values")
    return (
        diffs.groupBy(*keys, "history_values", "delivered_values")
        .agg(max_diff)
        .withColumn("drift", safe_divide(-F.col("widest.narrowness"), scale_factor))
        .withColumn("drift_at", F.when(scale_factor > 0, F.col("widest.value")))
        .drop("widest")
    )
