"""Full and incremental data lake loads, and queries over lake files."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.analytics.revenue import monthly_totals, total_revenue
from kerbside.jobs import etl, incremental, publishing, review, services
from kerbside.jobs.corrections import TripUpsertTable
from kerbside.operators.enrichment import process_trips
from kerbside.operators.summaries import total_trips, union_all
from kerbside.plans import inputs
from kerbside.plans.sandbox import new_database_name
from kerbside.sources.inventory import FileInventory
from kerbside.sources.lake import MONTH_PARTITION_COLUMNS, open_lake, write_lake
from kerbside.sources.raw import DateRangeSource, query_lake, read_raw
from kerbside.sources.workspace import Workspace

DELIVERY_BATCHES = 2

PLATFORM_TOTALS_SQL = """
    WITH chosen AS (
        SELECT to_date(pickup_datetime) AS pickup_date, platform,
               try_cast(passenger_fare AS DECIMAL(10,2)) AS fare,
               try_cast(trip_miles AS DECIMAL(10,2)) AS miles
        FROM rides
        WHERE pickup_datetime >= CAST(:from_date AS TIMESTAMP_NTZ)
          AND pickup_datetime < CAST(date_add(:to_date, 1) AS TIMESTAMP_NTZ)
    )
    SELECT pickup_date, platform, count(*) AS total_trips, sum(fare) AS total_fare,
           CAST(try_divide(sum(miles), count(miles)) AS DECIMAL(10,2)) AS avg_miles
    FROM chosen
    GROUP BY pickup_date, platform
"""


def trip_lake_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and enrich raw metered trips, write them to the processed zone, and read them back."""
    raw_path = inputs.path(data_dir, inputs.RECORDS)
    return etl.load_trip_lake(spark, raw_path, Workspace(spark).path("processed")).trips


def ride_hail_lake_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and enrich raw ride-hail trips, write them to the processed zone, and read them back."""
    raw_path = inputs.path(data_dir, inputs.RIDES)
    return etl.load_ride_lake(spark, raw_path, Workspace(spark).path("processed")).trips


def archive_lake_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load archived and current files into one lake, and aggregate by month and payment type."""
    raw_path = inputs.path(data_dir, inputs.RECORDS)
    archive_path = inputs.path(data_dir, inputs.ARCHIVE)
    trips = etl.load_trip_lake(
        spark, raw_path, Workspace(spark).path("processed"), archive_path
    ).trips
    return trips.groupBy(*MONTH_PARTITION_COLUMNS, "payment_type_desc").agg(
        total_trips(), total_revenue()
    )


def all_services_trip_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load cleaned metered and ride-hail trips into one table with zone names, and read it back."""
    sources = (
        reader(spark, data_dir)
        for reader in (inputs.records, inputs.rides, inputs.zones)
    )
    return services.load_all_services(
        *sources, Workspace(spark).path("services")
    ).trips.drop(*MONTH_PARTITION_COLUMNS)


def lake_three_zone_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the processed and curated zones from the raw zone, and return row counts per dataset."""
    workspace = Workspace(spark)
    raw_path = inputs.path(data_dir, inputs.RECORDS)
    load_result, reports = publishing.refresh_lake(
        spark, raw_path, workspace.path("processed"), workspace.path("curated")
    )
    datasets = {
        ("raw", "trips"): read_raw(spark, raw_path),
        ("processed", "trips"): load_result.trips,
        **{("curated", name): report for name, report in reports.items()},
    }
    return union_all(
        df.agg(
            F.lit(zone).alias("lake_zone"),
            F.lit(name).alias("dataset"),
            F.count("*").alias("row_count"),
        )
        for (zone, name), df in datasets.items()
    )


def ride_dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register raw ride-hail files, write the five panel datasets, and return their row and trip counts."""
    workspace = Workspace(spark)
    raw_path = inputs.path(data_dir, inputs.RIDES)
    table = f"{new_database_name(workspace)}.rides"
    panels = publishing.refresh_dashboard(
        spark, raw_path, table, workspace.path("panels")
    )
    return union_all(
        df.agg(
            F.lit(name).alias("panel"),
            F.count("*").alias("panel_rows"),
            F.coalesce(F.sum("total_trips"), F.lit(0)).alias("total_trips"),
        )
        for name, df in panels.items()
    )


def ride_dashboard_period(
    spark: SparkSession,
    data_dir: str,
    from_date: date = date(2025, 1, 1),
    to_date: date = date(2025, 1, 31),
) -> DataFrame:
    """Write the five panel datasets for a date range, and return one row per panel and group."""
    workspace = Workspace(spark)
    raw_path = inputs.path(data_dir, inputs.RIDES)
    table = f"{new_database_name(workspace)}.rides"
    panels = publishing.refresh_dashboard(
        spark, raw_path, table, workspace.path("panels"), (from_date, to_date)
    )

    def normalize_panel(name: str, df: DataFrame) -> DataFrame:
        group_col = df.columns[0]
        label = (
            F.format_string("%02d", group_col)
            if group_col == "pickup_hour"
            else F.col(group_col).cast("string")
        )
        avg_cols = [
            column
            for column in ("avg_driver_pay", "avg_platform_cut")
            if column in df.columns
        ]
        return df.select(
            F.lit(name).alias("panel"), label.alias("label"), "total_trips", *avg_cols
        )

    return union_all(normalize_panel(name, df) for name, df in panels.items())


def lake_sql_query(
    spark: SparkSession,
    data_dir: str,
    from_date: date = date(2024, 12, 20),
    to_date: date = date(2025, 1, 5),
    inventory: FileInventory | None = None,
) -> DataFrame:
    """Aggregate rides, fares and miles by date and platform with ad hoc SQL directly on the raw files.

    Files outside the date range are pruned using their Parquet footer statistics. If an
    ``inventory`` of the ride files is given, it is used instead, so pruned files are never opened.
    """
    ride_source = DateRangeSource(
        inventory or inputs.path(data_dir, inputs.RIDES),
        "pickup_datetime",
        from_date,
        to_date,
    )
    return query_lake(
        spark,
        PLATFORM_TOTALS_SQL,
        {"rides": ride_source},
        {"from_date": from_date, "to_date": to_date},
    )


def lake_release_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the lake with the deliveries included, and return the daily diff between the two releases."""
    workspace = Workspace(spark)
    lake_path = workspace.path("processed")
    for records in (
        inputs.records(spark, data_dir),
        inputs.all_records(spark, data_dir),
    ):
        write_lake(process_trips(records, placed=True), lake_path, placed=True)
    return review.diff_releases(workspace, lake_path).by_day()


def late_trips_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append late-arriving trips to a loaded lake in batches, and count the trips added per month."""
    workspace = Workspace(spark)
    lake_path = workspace.path("processed")
    initial_trips = write_lake(inputs.trips(spark, data_dir), lake_path)
    counts_before = workspace.store(
        initial_trips.groupBy(*MONTH_PARTITION_COLUMNS).agg(
            F.count("*").alias("trips_before")
        )
    )
    for batch in incremental.split_by_landing_date(
        inputs.deliveries(spark, data_dir), DELIVERY_BATCHES
    ):
        incremental.append_new_trips(batch, lake_path)
    counts_after = (
        open_lake(spark, lake_path)
        .read()
        .groupBy(*MONTH_PARTITION_COLUMNS)
        .agg(F.count("*").alias("trips_after"))
    )
    return (
        counts_after.join(counts_before, list(MONTH_PARTITION_COLUMNS), "left")
        .fillna({"trips_before": 0})
        .withColumn("trips_added", F.col("trips_after") - F.col("trips_before"))
        .select(*MONTH_PARTITION_COLUMNS, "trips_before", "trips_added", "trips_after")
    )


def lake_month_backfill(
    spark: SparkSession, data_dir: str, year: int = 2024, month: int = 12
) -> DataFrame:
    """Backfill one month of a loaded lake with its late-arriving files, and return totals for every month."""
    lake_path = Workspace(spark).path("processed")
    write_lake(inputs.trips(spark, data_dir), lake_path)
    incremental.backfill_month(
        inputs.all_records(spark, data_dir), lake_path, year, month
    )
    is_backfilled = (F.col("pickup_year") == year) & (F.col("pickup_month") == month)
    return monthly_totals(open_lake(spark, lake_path).read()).withColumn(
        "rebuilt", is_backfilled
    )


def trip_corrections_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert deliveries into the trip table, keeping the latest version and deleting voided trips."""
    trip_table = TripUpsertTable(spark, Workspace(spark).path("trips"))
    trip_table.start_from(inputs.records(spark, data_dir))
    trip_table.merge(inputs.deliveries(spark, data_dir))
    return trip_table.read()


def daily_revenue_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the daily revenue table with each batch of deliveries."""
    revenue_table = incremental.DailyRevenueTable(
        spark, Workspace(spark).path("daily_revenue")
    )
    revenue_table.start_from(inputs.records(spark, data_dir))
    for batch in incremental.split_by_landing_date(
        inputs.deliveries(spark, data_dir), DELIVERY_BATCHES
    ):
        revenue_table.apply(batch)
    return revenue_table.read().select(
        "pickup_date", "total_trips", "total_revenue", "last_changed_on"
    )
