"""Null-safe and skew-resistant joins."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType

from kerbside.functions.labels import UNKNOWN
from kerbside.functions.sql import identifier

MAX_BROADCAST_BYTES = 64 * 1024 * 1024
MAX_BROADCAST_HASHES = MAX_BROADCAST_BYTES // 16
NUM_SALTS = 64

_SALT_COLUMN = "_salt"
_HASH_COLUMN = "_hash"


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner, left, semi or anti join in which null keys match each other."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"{identifier(a)} <=> {identifier(b)}" for a, b in right_keys.items()
    )
    return left.join(right.withColumnsRenamed(right_keys), F.expr(condition), how).drop(
        *right_keys.values()
    )


def _estimate_row_bytes(rows: DataFrame) -> Column:
    """Return an upper bound on a row's in-memory size. Nested types are not supported."""
    size = F.lit(24 * (len(rows.columns) + 1))
    for field in rows.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            size += F.coalesce(F.octet_length(field.name), F.lit(0))
        elif not isinstance(field.dataType, AtomicType):
            raise TypeError(f"cannot bound the size of nested column {field.name}")
    return size


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a lookup table to a large DataFrame without concentrating a hot key in one task.

    The lookup's size is computed eagerly, so it should be materialized or cheap to compute. A small
    lookup is broadcast and ``rows`` is not shuffled. Otherwise the join is salted: each key's rows
    are spread over ``NUM_SALTS`` salt values, and the lookup is replicated for each.
    """
    lookup_bytes = lookup.agg(F.sum(_estimate_row_bytes(lookup))).first()[0] or 0
    if lookup_bytes <= MAX_BROADCAST_BYTES:
        return join_null_safe(rows, F.broadcast(lookup), keys, how)
    salted_rows = rows.withColumn(
        _SALT_COLUMN, F.pmod(F.xxhash64(*rows.columns), F.lit(NUM_SALTS))
    )
    salted_lookup = lookup.withColumn(
        _SALT_COLUMN, F.explode(F.sequence(F.lit(0), F.lit(NUM_SALTS - 1)))
    )
    return join_null_safe(salted_rows, salted_lookup, [*keys, _SALT_COLUMN], how).drop(
        _SALT_COLUMN
    )


def prefilter_by_keys(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Filter out most ``rows`` whose key is not in ``keys_df`` at the scan, never dropping a match.

    This reduces the shuffle in a subsequent exact join or aggregation. Key hashes are broadcast for as
    many of the lowest-volume days as fit in ``MAX_BROADCAST_HASHES``, and all rows from the remaining
    days pass through. ``time_col`` is the key column that determines the day. The keys must have the
    same types on both sides, and ``keys_df`` is read twice.
    """
    return build_key_prefilter(keys_df, keys, time_col)(rows)


def build_key_prefilter(
    keys_df: DataFrame, keys: Sequence[str], time_col: str
) -> Callable[[DataFrame], DataFrame]:
    """Build a reusable ``prefilter_by_keys`` function, so that several scans share the per-day counts."""
    day_hash = F.hash(F.to_date(time_col))
    overflow_days = (
        keys_df.groupBy(day_hash.alias("day"))
        .count()
        .withColumn("hashes", F.sum("count").over(Window.orderBy("count", "day")))
        .filter(F.col("hashes") > MAX_BROADCAST_HASHES)
    )
    is_overflow_day = day_hash.isin([row.day for row in overflow_days.collect()])
    # An extra sentinel hash, 0, matches every row from a day that exceeds the broadcast limit.
    hashes = keys_df.filter(~is_overflow_day).select(
        F.xxhash64(*keys).alias(_HASH_COLUMN)
    )
    hashes = hashes.union(keys_df.sparkSession.range(1, numPartitions=1))
    # Not added as a column: Spark would derive a constraint from it for every combination of key aliases.
    row_hash = F.when(is_overflow_day, 0).otherwise(F.xxhash64(*keys))
    return lambda rows: rows.join(
        F.broadcast(hashes), row_hash == F.col(_HASH_COLUMN), "semi"
    )


def with_district(
    rows: DataFrame,
    zones: DataFrame,
    zone_col: str = "pulocationid",
    name: str = "district",
) -> DataFrame:
    """Add the district for ``zone_col``, using ``Unknown`` for null, unmatched or unassigned zones."""
    districts = zones.select(
        F.col("location_id").alias(zone_col), F.col("district").alias(name)
    )
    return join_lookup(rows, districts, [zone_col]).fillna({name: UNKNOWN})
