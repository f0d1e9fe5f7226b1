"""Shared helpers for aggregate reports."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbside.functions.money import percent


def total_trips() -> Column:
    return F.count("*").alias("total_trips")


def share_of_total(count_col: str, *partition_cols: str) -> Column:
    """Return ``count_col`` as a rounded percentage of the total, overall or within ``partition_cols``.

    Each window partition is processed by a single task, so apply this to aggregated rows only.
    """
    return percent(
        count_col, F.sum(count_col).over(Window.partitionBy(*partition_cols))
    )


def stack_rows(*rows: dict[str, Column]) -> Column:
    """Build a ``select`` expression that explodes each input row into one row per name-to-value mapping."""
    return F.inline(
        F.array(
            *[
                F.struct(*[value.alias(name) for name, value in row.items()])
                for row in rows
            ]
        )
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from literals, such as job or catalog metrics, without starting Python workers."""
    fields = StructType.fromDDL(schema)
    literal_rows = [
        {
            field.name: F.lit(value).cast(field.dataType)
            for field, value in zip(fields, row, strict=True)
        }
        for row in rows
    ]
    return spark.range(1, numPartitions=1).select(stack_rows(*literal_rows))


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, without starting Python workers."""
    return (
        spark.range(0)
        .limit(0)
        .select(F.lit(None).cast(schema).alias("row"))
        .select("row.*")
    )
