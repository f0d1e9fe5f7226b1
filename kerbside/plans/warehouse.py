"""Plans that load, inspect and query the warehouse table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.analytics import load_checks, reports, revenue
from kerbside.jobs import upkeep
from kerbside.operators.enrichment import process_trips
from kerbside.operators.summaries import union_all
from kerbside.plans import inputs
from kerbside.plans.sandbox import TRIP_TABLE, create_trip_table
from kerbside.sources import catalog
from kerbside.sources.lake import write_lake
from kerbside.sources.statistics import analyze_table, read_stored_statistics
from kerbside.sources.warehouse import read_table, reload_table
from kerbside.sources.workspace import Workspace

REPORT_COLUMNS = (
    "pickup_hour",
    "passenger_count",
    "pu_location_id",
    "do_location_id",
    "trip_distance",
    "tip_amount",
    "total_amount",
)


def _create_and_load_table(workspace: Workspace, data_dir: str) -> str:
    table = create_trip_table(workspace)
    reload_table(inputs.trips(workspace.spark, data_dir), table)
    return table


def trip_warehouse_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully refresh the typed table with cleaned, enriched trips and return its contents."""
    return read_table(spark, _create_and_load_table(Workspace(spark), data_dir))


def warehouse_setup_and_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set up, load and maintain a warehouse, then check its row count, dates and revenue."""
    workspace = Workspace(spark)
    original_database = spark.catalog.currentDatabase()
    try:
        table = upkeep.set_up_warehouse(
            spark, workspace.name, TRIP_TABLE, workspace.path("tables")
        )
        reload_table(inputs.trips(spark, data_dir), table)
        return upkeep.maintain_table(spark, table)
    finally:
        spark.catalog.setCurrentDatabase(original_database)


def warehouse_column_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the loaded table's columns, types and maximum string lengths from the catalog."""
    return catalog.describe_columns(
        spark, _create_and_load_table(Workspace(spark), data_dir)
    )


def warehouse_clustered_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the table clustered by date and hour and return its layout metadata with row and day counts."""
    table = _create_and_load_table(Workspace(spark), data_dir)
    layout = catalog.describe_layout(spark, table).first().asDict()
    return load_checks.run_sanity_checks(read_table(spark, table)).select(
        *[F.lit(value).alias(name) for name, value in layout.items()],
        "total_records",
        "unique_days"
    )


def warehouse_time_range_query(
    spark: SparkSession,
    data_dir: str,
    days: tuple[date, date] = (date(2024, 12, 27), date(2025, 1, 3)),
    hours: tuple[int, int] = (16, 19),
) -> DataFrame:
    """Return trip and revenue totals for a date and hour range, scanning only that part of the table."""
    table = _create_and_load_table(Workspace(spark), data_dir)
    return revenue.totals_in_range(read_table(spark, table), *days, *hours)


def warehouse_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analyze the loaded table and return the stored statistics for the main report columns."""
    table = _create_and_load_table(Workspace(spark), data_dir)
    analyze_table(spark, table)
    return read_stored_statistics(spark, table, REPORT_COLUMNS)


def warehouse_load_misfits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values in each column that are out of range for the table's types, as a pre-load check."""
    return upkeep.quarantine_out_of_range_trips(
        inputs.trips(spark, data_dir), Workspace(spark).path("misfits")
    )


def report_views_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the six report views and count the trips each covers before and after a reload."""
    workspace = Workspace(spark)
    table = _create_and_load_table(workspace, data_dir)
    views = reports.publish_views(spark, workspace.name, TRIP_TABLE)

    def count_trips_per_view(load_no: int) -> DataFrame:
        return union_all(
            read_table(spark, view).agg(
                F.lit(load_no).alias("load_no"),
                F.lit(view.rpartition(".")[2]).alias("view_name"),
                F.coalesce(F.sum("total_trips"), F.lit(0)).alias("trips_covered"),
            )
            for view in views
        )

    initial_counts_df = workspace.store(count_trips_per_view(1))
    reload_table(process_trips(inputs.all_records(spark, data_dir)), table)
    return initial_counts_df.unionByName(count_trips_per_view(2))


def lake_warehouse_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily totals between a lake that includes the deliveries and a table loaded without them."""
    workspace = Workspace(spark)
    warehouse_df = read_table(spark, _create_and_load_table(workspace, data_dir))
    lake_df = write_lake(
        process_trips(inputs.all_records(spark, data_dir)), workspace.path("processed")
    )
    return load_checks.reconcile_daily_totals(lake_df, warehouse_df)


def warehouse_scan_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the files and rows scanned by a single-date query, for each date in the loaded table."""
    return load_checks.estimate_scan_costs(
        read_table(spark, _create_and_load_table(Workspace(spark), data_dir))
    )
