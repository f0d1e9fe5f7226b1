"""Quarantine the records rejected by cleaning, so that every dropped row can be audited."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.predicates import is_true
from kerbside.operators.cleaning import (
    is_valid_trip,
    passes_all,
    trip_rules,
    drop_envelope_columns,
)
from kerbside.operators.summaries import union_all
from kerbside.sources.releases import Release
from kerbside.sources.swaps import read_dataset
from kerbside.sources.versions import Dataset

DUPLICATE_REASON = "repeat"

_COPIES_PER_CHUNK = 10_000


def _first_failure_reason() -> Column:
    return F.coalesce(
        *[F.when(~is_true(rule.passes), rule.reason) for rule in trip_rules()]
    )


def _count_copies(records: DataFrame) -> DataFrame:
    return records.groupBy(*records.columns).agg(F.count("*").alias("copies"))


def _explode_duplicates(counts_df: DataFrame) -> DataFrame:
    """Return one row per duplicate of each record, excluding the first occurrence.

    Duplicates are generated in chunks and repartitioned to avoid skew, so that a record with a billion
    copies is not written by a single task.
    """
    record_columns = counts_df.drop("copies").columns
    duplicate_count = F.col("copies") - 1
    chunk_size = F.least(F.lit(_COPIES_PER_CHUNK), duplicate_count - F.col("dealt"))
    return (
        counts_df.filter(duplicate_count > 0)
        .withColumn(
            "dealt",
            F.explode(
                F.sequence(F.lit(0), duplicate_count - 1, F.lit(_COPIES_PER_CHUNK))
            ),
        )
        .repartition(
            counts_df.sparkSession.sparkContext.defaultParallelism,
            *record_columns,
            "dealt",
        )
        .withColumn("copy", F.explode(F.sequence(F.lit(1), chunk_size)))
        .select(*record_columns)
    )


def quarantine_trips(
    records: DataFrame, valid_path: str, quarantine_path: str
) -> DataFrame:
    """Split raw records into valid and quarantined datasets, replace both atomically, and return the latter.

    ``valid_path`` gets the deduplicated valid trips, with the number of ``copies`` received. Every other
    row is quarantined with the ``reason`` of the first cleaning step that rejects it. Duplicates of
    valid trips are reconstructed from ``copies``, so most of the data is shuffled only once.
    """
    *field_rules, duration_rule = trip_rules()
    records = drop_envelope_columns(records)
    has_valid_fields = passes_all(field_rules)
    spark = records.sparkSession
    invalid_duration_df = _count_copies(
        records.filter(has_valid_fields & ~duration_rule.passes)
    )
    with Release(spark) as release:
        valid_df = release.stage(
            Dataset(spark, valid_path), _count_copies(records.filter(is_valid_trip()))
        ).rows
        rejected_dfs = [
            records.filter(~is_true(has_valid_fields)).withColumn(
                "reason", _first_failure_reason()
            ),
            _explode_duplicates(valid_df.unionByName(invalid_duration_df)).withColumn(
                "reason", F.lit(DUPLICATE_REASON)
            ),
            invalid_duration_df.drop("copies").withColumn(
                "reason", F.lit(duration_rule.reason)
            ),
        ]
        release.stage(Dataset(spark, quarantine_path), union_all(rejected_dfs))
    return read_dataset(Dataset(spark, quarantine_path))
