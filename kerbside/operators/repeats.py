"""Deduplication with bounded per-task memory.

Spark's ``distinct`` holds a whole file split in one task, and then a whole shuffle partition, and the session's
shuffle partition count is fixed. Large inputs are therefore repartitioned according to their size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions.sql import identifier
from kerbside.operators.layout import range_partition
from kerbside.session import MAX_SHUFFLE_PARTITIONS, estimate_partitions_from_files

# Deduplicating this many trips takes about 200 MB of task memory.
ROWS_PER_PART = 500_000

_SAMPLES_PER_PARTITION = 100
_HASH_COLUMN = "_row_hash"


def deduplicate_rows(rows: DataFrame, range_keys: Sequence[str] = ()) -> DataFrame:
    """Remove duplicate rows. Large inputs are sampled eagerly, which affects performance but not the result.

    The sample determines the partition count and identifies rows duplicated often enough to cause skew.
    Each task deduplicates those rows locally before the shuffle.

    With ``range_keys``, the result is range-partitioned by those columns. Duplicates fall into the same range,
    so a large input needs only one shuffle for both deduplication and partitioning.
    """
    if estimate_partitions_from_files(rows) <= 1:
        return (
            range_partition(rows.distinct(), range_keys)
            if range_keys
            else rows.distinct()
        )
    columns = list(map(identifier, rows.columns))
    row_hash = F.xxhash64(*columns)
    num_partitions, hot_hashes = _estimate_partitioning(
        rows.select(row_hash.alias(_HASH_COLUMN))
    )
    if hot_hashes:
        is_hot = row_hash.isin(hot_hashes)
        rows = rows.filter(~is_hot).union(rows.filter(is_hot).distinct())
    if range_keys:
        return rows.repartitionByRange(
            num_partitions, *dict.fromkeys([*map(identifier, range_keys), *columns])
        ).distinct()
    return rows.repartition(num_partitions, *columns).distinct()


def _estimate_partitioning(hashes: DataFrame) -> tuple[int, list[int]]:
    """Estimate the partition count, and find the hashes of rows whose duplicates exceed a quarter of a partition."""
    sample_counts = (
        hashes.sample(min(1.0, _SAMPLES_PER_PARTITION / ROWS_PER_PART), seed=0)
        .groupBy(_HASH_COLUMN)
        .count()
    )
    is_hot = 4 * F.col("count") > _SAMPLES_PER_PARTITION
    num_samples, hot_hashes = sample_counts.agg(
        F.sum(F.when(is_hot, 1).otherwise(F.col("count"))),
        F.collect_set(F.when(is_hot, F.col(_HASH_COLUMN))),
    ).first()
    num_partitions = max(
        -(-(num_samples or 0) // _SAMPLES_PER_PARTITION),
        hashes.sparkSession.sparkContext.defaultParallelism,
    )
    return min(num_partitions, MAX_SHUFFLE_PARTITIONS), hot_hashes
