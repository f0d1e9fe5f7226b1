"""Group-level and row-level diffs between two snapshots of a table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions.sql import identifier
from kerbside.operators.summaries import union_all

_SIDE_COLUMN = "_is_after"


def _union_snapshots(
    before: DataFrame, after: DataFrame
) -> tuple[DataFrame, list[str]]:
    """Return the union of both snapshots, tagged by side, and its data columns. Missing columns are null."""
    combined = union_all(
        [
            before.withColumn(_SIDE_COLUMN, F.lit(False)),
            after.withColumn(_SIDE_COLUMN, F.lit(True)),
        ]
    )
    return combined, [
        identifier(name) for name in combined.columns if name != _SIDE_COLUMN
    ]


def compare_groups(
    before: DataFrame, after: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return ``rows_before``, ``rows_after`` and a ``differs`` flag for each group of ``keys``.

    Only partial aggregates are shuffled: each task sums 64-bit row hashes into a checksum that is independent of
    row order and file layout. A change that preserves a group's row count is missed with probability about 2 ** -64.
    """
    combined, columns = _union_snapshots(before, after)
    # xxhash64 skips nulls, so without the null flags a value moving to a null column would go undetected.
    row_hash = f"CAST(xxhash64({', '.join(f'{name} IS NULL, {name}' for name in columns)}) AS DECIMAL(28, 0))"
    groups = combined.groupBy(*map(identifier, keys)).agg(
        F.count_if(~F.col(_SIDE_COLUMN)).alias("rows_before"),
        F.count_if(_SIDE_COLUMN).alias("rows_after"),
        F.expr(f"sum(if({_SIDE_COLUMN}, {row_hash}, -{row_hash})) != 0").alias(
            "differs"
        ),
    )
    return groups.withColumn("differs", F.expr("differs OR rows_before != rows_after"))


def row_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each distinct row whose count differs between the snapshots, with the difference as ``change``.

    The comparison is null-safe and covers all columns, so an update appears as one row with a negative change
    and one with a positive change. Partial aggregation keeps heavily duplicated rows from causing skew.
    """
    combined, columns = _union_snapshots(before, after)
    if "change" in map(str.lower, combined.columns):
        raise ValueError("rename the column change before comparing")
    return (
        combined.groupBy(*columns)
        .agg(F.expr(f"sum(if({_SIDE_COLUMN}, 1, -1))").alias("change"))
        .filter("change != 0")
    )
