"""Warehouse setup and post-load table maintenance."""

import logging

from pyspark.sql import DataFrame, SparkSession

from kerbside.analytics.load_checks import (
    find_out_of_range_trips,
    count_out_of_range_by_column,
    run_sanity_checks,
)
from kerbside.schemas import FACT_SORT_KEYS, FACT_TRIPS
from kerbside.sources import catalog, warehouse
from kerbside.sources.compaction import compact_table
from kerbside.sources.releases import Release
from kerbside.sources.statistics import analyze_table
from kerbside.sources.swaps import read_dataset
from kerbside.sources.versions import Dataset

log = logging.getLogger(__name__)


def set_up_warehouse(
    spark: SparkSession, database: str, table: str, location: str | None = None
) -> str:
    """Create the database and table if missing, make ``database`` current, and return the qualified table name.

    Existing rows are preserved. If the table exists with a different schema or clustering, raise
    ``ValueError`` rather than altering it.
    """
    qualified_name = f"{database}.{table}"
    catalog.ensure_namespace(spark, database, location)
    warehouse.ensure_trip_table(spark, qualified_name)
    column_types = catalog.get_declared_types(spark, qualified_name)
    log.info("%s has columns %s", qualified_name, column_types)
    if list(column_types.items()) != [
        (f.name, f.dataType.simpleString()) for f in FACT_TRIPS
    ]:
        raise ValueError(
            f"{qualified_name} exists with other columns than the trip table's: {column_types}"
        )
    validate_table_layout(spark, qualified_name)
    return qualified_name


def validate_table_layout(spark: SparkSession, table: str) -> None:
    """Raise ``ValueError`` unless the catalog shows the table as clustered by date and hour."""
    cluster_keys = warehouse.get_cluster_keys(spark, table)
    if cluster_keys != list(FACT_SORT_KEYS):
        raise ValueError(
            f"{table} is clustered by {cluster_keys} instead of {list(FACT_SORT_KEYS)}"
        )


def maintain_table(spark: SparkSession, table: str) -> DataFrame:
    """Compact a loaded table, refresh its statistics, and return the result of ``run_sanity_checks``.

    Compaction also rewrites unsorted or overlapping files. It runs first because it invalidates
    the statistics. Both steps process only the files that need it.
    """
    log.info("%s: %s", table, compact_table(spark, table))
    log.info("%s: scanned %d files for statistics", table, analyze_table(spark, table))
    validate_table_layout(spark, table)
    return run_sanity_checks(warehouse.read_table(spark, table))


def quarantine_out_of_range_trips(trips: DataFrame, path: str) -> DataFrame:
    """Write the trips with out-of-range values that a load would lose, and return their count per column."""
    dataset = Dataset(trips.sparkSession, path)
    with Release(dataset.spark) as release:
        release.stage(dataset, find_out_of_range_trips(trips).hint("rebalance"))
    return count_out_of_range_by_column(read_dataset(dataset))
