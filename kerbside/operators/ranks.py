"""Exact percentiles and exact-size samples of groups that are too large for one task.

Both need the k-th row of a group in some order. Instead of sorting the whole group, they build a
histogram of the ordering value, find the bucket that holds the k-th row, and sort only that bucket.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions.predicates import any_of
from kerbside.operators.joins import join_lookup, join_null_safe
from kerbside.sources.workspace import Workspace

_BUCKETS_PER_LOG_UNIT = 1024
_SAMPLE_HASH_BUCKETS = 1024


def _count_preceding_rows(keys: Sequence[str], order_col: str) -> Column:
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("_rows").over(running_window) - F.col("_rows")


def _with_offsets(counts: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Add the number of preceding rows in the group (``_before``) and the group size (``_size``)."""
    return counts.withColumns(
        {
            "_before": _count_preceding_rows(keys, order_col),
            "_size": F.sum("_rows").over(Window.partitionBy(*keys)),
        }
    )


def _contains_percentile(percent: int) -> Column:
    """Return whether the counted rows include the row at rank ceil(size * percent / 100)."""
    scaled_rank = F.col("_size") * percent
    return (F.col("_before") * 100 < scaled_rank) & (
        scaled_rank <= (F.col("_before") + F.col("_rows")) * 100
    )


def _offsets_near_percentiles(
    counts: DataFrame, keys: Sequence[str], value_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Like ``_with_offsets``, but only for values in buckets that contain a requested percentile."""
    log_scale = F.signum(value_col) * F.log1p(F.abs(F.col(value_col).cast("double")))
    counts = counts.withColumn("_band", F.floor(log_scale * _BUCKETS_PER_LOG_UNIT))
    bucket_keys = [*keys, "_band"]
    target_buckets = (
        _with_offsets(
            counts.groupBy(*bucket_keys).agg(F.sum("_rows").alias("_rows")),
            keys,
            "_band",
        )
        .filter(any_of(map(_contains_percentile, percentiles)))
        .drop("_rows")
    )
    return join_null_safe(counts, target_buckets, bucket_keys, "inner").withColumn(
        "_before", F.col("_before") + _count_preceding_rows(bucket_keys, value_col)
    )


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    *,
    weight: str | None = None,
    few_values: bool = False,
) -> DataFrame:
    """Return ``total_trips`` (n) per group, and each percentile p as the value at rank ceil(n * p / 100).

    ``percentiles`` maps output column names to integer percentages. Values must be finite numbers.
    The optional ``weight`` column gives the number of trips each row represents. Equal values are
    pre-aggregated before any shuffle. Set ``few_values`` to skip the bucketing pass if no group can
    have more than some tens of thousands of distinct values.
    """
    trip_count = F.sum(weight) if weight else F.count("*")
    counts = df.groupBy(*keys, value_col).agg(trip_count.alias("_rows"))
    if few_values:
        ranked = _with_offsets(counts, keys, value_col)
    else:
        ranked = _offsets_near_percentiles(
            counts, keys, value_col, list(percentiles.values())
        )
    return ranked.groupBy(*keys).agg(
        F.max("_size").alias("total_trips"),
        *[
            F.max(F.when(_contains_percentile(p), F.col(value_col))).alias(name)
            for name, p in percentiles.items()
        ],
    )


def stratified_sample(
    df: DataFrame, stratum: str, one_in: int, seed: int, workspace: Workspace
) -> DataFrame:
    """Sample exactly ceil(n / one_in) of each stratum's n rows, adding a ``sample_weight`` column.

    Each row is hashed with the seed and the lowest hashes are selected, so the sample is deterministic
    regardless of row order or task retries. ``df`` must not contain duplicates. It is read twice, and
    only rows up to the cutoff bucket are shuffled.
    """
    if one_in < 1:
        raise ValueError("one_in must be at least 1")
    # A large stratum's cutoff lies close to 1 / one_in of the hash range. The buckets cover twice
    # that, and all higher hashes share an overflow bucket that only a small stratum ever reaches.
    hash_fraction = F.col("_ticket") / 2.0**64 + 0.5
    bucket = F.least(
        F.floor(hash_fraction * one_in / 2 * _SAMPLE_HASH_BUCKETS),
        F.lit(_SAMPLE_HASH_BUCKETS),
    )
    row_hash = F.xxhash64(F.lit(seed), *df.columns)
    bucketed = df.withColumn("_ticket", row_hash).withColumn("_band", bucket)
    bucket_counts = bucketed.groupBy(stratum, "_band").agg(F.count("*").alias("_rows"))
    sample_size = F.ceil(F.col("_size") / one_in)
    remaining = sample_size - F.col("_before")
    cutoff_buckets = (
        _with_offsets(bucket_counts, [stratum], "_band")
        .filter(remaining.between(1, F.col("_rows")))
        .select(
            stratum,
            F.col("_band").alias("_last_band"),
            remaining.alias("_still_open"),
            (F.col("_size") / sample_size).alias("sample_weight"),
        )
    )
    bucket_window = Window.partitionBy(stratum, "_band").orderBy("_ticket", *df.columns)
    return (
        join_lookup(bucketed, workspace.store(cutoff_buckets), [stratum], "inner")
        .filter(F.col("_band") <= F.col("_last_band"))
        .withColumn("_place", F.row_number().over(bucket_window))
        .filter(
            (F.col("_band") < F.col("_last_band"))
            | (F.col("_place") <= F.col("_still_open"))
        )
        .select(*df.columns, "sample_weight")
    )
