"""Publish the small curated datasets used by reports and dashboards."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from kerbside.analytics.panels import PANELS, filter_by_date_range
from kerbside.analytics.reports import DATASETS
from kerbside.jobs.etl import LakeLoadResult, stage_trip_lake
from kerbside.operators.conform import to_facts
from kerbside.sources import files
from kerbside.sources.datasets import read_datasets, stage_datasets, write_datasets
from kerbside.sources.discovery import discover_table
from kerbside.sources.inventory import FileInventory
from kerbside.sources.lake import MONTH_PARTITION_COLUMNS, open_lake
from kerbside.sources.releases import Release


def refresh_lake(
    spark: SparkSession, raw_path: str, processed_path: str, curated_path: str
) -> tuple[LakeLoadResult, dict[str, DataFrame]]:
    """Rebuild the processed zone and the six curated reports from the raw zone in a single release."""
    with Release(spark) as release:
        result = stage_trip_lake(raw_path, processed_path, release)
        stage_datasets(to_facts(result.trips), DATASETS, curated_path, release)
    return result._replace(
        trips=open_lake(spark, processed_path).read()
    ), read_datasets(spark, DATASETS, curated_path)


def refresh_dashboard(
    spark: SparkSession,
    raw_path: str,
    table: str,
    output_path: str,
    date_range: tuple[date, date] | None = None,
) -> dict[str, DataFrame]:
    """Register raw ride-hail files as ``table`` and overwrite the five panel datasets.

    With an inclusive ``date_range``, the panels cover only those dates and are written to a subdirectory
    such as ``2025-01-01_2025-01-31``. Files outside the range are skipped by month partition pruning or,
    for unpartitioned data, by a file inventory under ``output_path`` that scans each file's pickup times once.
    """
    rides = discover_table(spark, raw_path, table).rows
    if date_range:
        if not set(MONTH_PARTITION_COLUMNS) <= set(rides.columns):
            pickup_schema = rides.select("pickup_datetime").schema
            inventory = FileInventory(
                spark, raw_path, files.join(output_path, "_inventory"), pickup_schema
            )
            inventory.update()
            rides = inventory.rows_between("pickup_datetime", *date_range, rides.schema)
        rides = filter_by_date_range(rides, *date_range)
        output_path = files.join(output_path, "_".join(map(str, date_range)))
    return write_datasets(rides, PANELS, output_path)
