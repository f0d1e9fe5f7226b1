"""Read raw Parquet files and query them in place."""

from collections.abc import Mapping
from datetime import date, datetime
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.functions.sql import identifier
from kerbside.sources import files, footers, history
from kerbside.sources.inventory import FileInventory
from kerbside.sources.layouts import read_with_type_widening, try_merge_schema_read
from kerbside.sources.listing import list_files, read_listed_parquet
from kerbside.sources.versions import Dataset


class DateRangeSource(NamedTuple):
    """A path or an inventory's directory, filtered to rows with ``column`` in an inclusive date range."""

    source: str | FileInventory
    column: str
    first: date
    last: date


class AsOfSource(NamedTuple):
    """The dataset release that was current at ``moment``, as returned by ``history.read_release``."""

    path: str
    moment: datetime


Location = str | DateRangeSource | AsOfSource


def read_raw(spark: SparkSession, *paths: str) -> DataFrame:
    """Recursively read all Parquet files under ``paths``, merging their schemas.

    Column types that differ between files are widened to a common type, such as double for bigint and double.
    If there is none, as with numeric and string types, a ``FileConflictError`` names the column and the files.
    """
    reader = spark.read.options(recursiveFileLookup=True, mergeSchema=True)
    return try_merge_schema_read(
        lambda: reader.parquet(*paths)
    ) or read_with_type_widening(list_files(spark, *paths))


def query_lake(
    spark: SparkSession,
    statement: str,
    locations: Mapping[str, Location],
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run a SQL query directly on files, without loading them or registering tables.

    ``locations`` maps the query's table names to Parquet files or directories, and ``parameters``
    supplies the values for its ``:name`` markers. The tables are bound as CTEs and the statement is
    wrapped as a subquery, so write statements are rejected. Types that differ between files are
    widened as in ``read_raw``.

    A ``DateRangeSource`` uses its inventory to prune files before opening them. The inventory is not
    updated here, so files it has not recorded yet are always read. Without an inventory, the executors
    read every file's footer and prune on its statistics.
    """
    if not locations:
        raise ValueError("name at least one location to query")
    source_dfs, ctes = {}, []
    for index, (name, location) in enumerate(locations.items()):
        source_dfs[f"files_{index}"] = _read_location(spark, location)
        ctes.append(
            f"{_escape_braces(identifier(name))} AS (SELECT * FROM {{files_{index}}})"
        )
    query = _escape_braces(statement.strip().rstrip(";"))
    return spark.sql(
        f"WITH {', '.join(ctes)} (\n{query}\n)", dict(parameters or {}), **source_dfs
    )


def _read_location(spark: SparkSession, location: Location) -> DataFrame:
    match location:
        case DateRangeSource(
            FileInventory() as inventory, column, start_date, end_date
        ):
            return inventory.rows_between(column, start_date, end_date)
        case DateRangeSource(path, column, start_date, end_date):
            folder = Dataset(spark, path).folder()
            selected_df = None
            if not files.is_file(spark, folder):
                selected_df = footers.files_between(
                    list_files(spark, folder), column, start_date, end_date
                )
            return _read_folder(spark, folder, selected_df).filter(
                F.to_date(identifier(column)).between(start_date, end_date)
            )
        case AsOfSource(path, timestamp):
            dataset = Dataset(spark, path)
            return history.read_release(
                dataset, history.get_release_as_of(dataset, timestamp)
            )
    return _read_folder(spark, Dataset(spark, location).folder())


def _read_folder(
    spark: SparkSession, folder: str, selected_df: DataFrame | None = None
) -> DataFrame:
    """Read all files, or only those in ``selected_df``, always using the merged schema of the whole directory."""
    df = try_merge_schema_read(
        lambda: spark.read.option("mergeSchema", True).parquet(folder)
    )
    if df is None:
        return read_with_type_widening(list_files(spark, folder), folder, selected_df)
    return (
        df
        if selected_df is None
        else read_listed_parquet(selected_df, df.schema, folder)
    )


def _escape_braces(sql: str) -> str:
    """Escape braces so that ``spark.sql`` does not treat them as DataFrame placeholders."""
    return sql.replace("{", "{{").replace("}", "}}")
