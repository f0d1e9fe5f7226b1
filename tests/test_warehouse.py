"""Tests for the warehouse table and catalog: setup, loads, file layout, views and statistics."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import ParseException
from pyspark.sql import functions as F

from kerbside.analytics import load_checks, reports
from kerbside.jobs import upkeep
from kerbside.operators.conform import to_facts
from kerbside.operators.enrichment import process_trips
from kerbside.plans import inputs
from kerbside.plans.sandbox import TRIP_TABLE, new_database_name
from kerbside.schemas import FACT_TRIPS, RIDES
from kerbside.sources import catalog, files, warehouse
from kerbside.sources.lake import write_lake
from kerbside.sources.raw import query_lake
from kerbside.sources.statistics import analyze_table, read_stored_statistics
from tests.compare import collect_rows
from tests.made_up import write_parquet_file, records, ride, trip
from tests.stops import SimulatedCrash, simulate_catalog_restart, stop
from tests.stored import assert_files_sorted, list_data_files, unreadable


def test_setup_preserves_data_when_table_is_dropped_from_catalog(
    spark, workspace, tmp_path
):
    session = spark.newSession()
    setup_args = (workspace.name, "trips", str(tmp_path / "odd 'name' 100%"))
    table = upkeep.set_up_warehouse(session, *setup_args)
    warehouse.reload_table(process_trips(records(session, trip())), table)

    upkeep.set_up_warehouse(session, *setup_args)
    assert session.table("trips").count() == 1
    session.sql("DROP TABLE trips")
    upkeep.set_up_warehouse(session, *setup_args)

    assert session.catalog.currentDatabase() == workspace.name
    assert upkeep.maintain_table(session, table).first().total_records == 1
    assert all(
        file.is_relative_to(setup_args[2])
        for file in list_data_files(session.table(table))
    )


def test_setup_rejects_existing_table_with_different_schema(spark, workspace):
    database = new_database_name(workspace)
    spark.sql(f"CREATE TABLE {database}.trips (id INT) USING parquet")
    assert collect_rows(catalog.describe_layout(spark, f"{database}.trips")) == [
        ("trips", None, "NONE")
    ]
    with pytest.raises(ValueError, match="other columns"):
        upkeep.set_up_warehouse(spark.newSession(), database, "trips")


def test_load_matches_columns_by_name_and_keeps_duplicates_after_casting(spark, table):
    trips_df = process_trips(records(spark, trip(extra=0.501), trip(extra=0.502)))
    declared_types = catalog.get_declared_types(spark, table)

    loaded_df = warehouse.reload_table(
        trips_df.select(*reversed(trips_df.columns)), table
    )

    assert collect_rows(loaded_df) == collect_rows(to_facts(trips_df))
    assert (loaded_df.count(), loaded_df.distinct().count()) == (2, 1)
    assert catalog.get_declared_types(spark, table) == declared_types


def test_load_sorts_files_for_data_skipping_by_date(spark, table, city_data):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")

    loaded_df = warehouse.reload_table(inputs.trips(session, city_data), table)

    assert len(list_data_files(loaded_df)) == 8
    assert_files_sorted(loaded_df)
    dates_per_file = [
        pq.read_table(file)["pickup_date"].to_pylist()
        for file in list_data_files(loaded_df)
    ]
    for day, trip_count, files_to_scan, rows_to_scan in collect_rows(
        load_checks.estimate_scan_costs(loaded_df)
    ):
        scanned_row_counts = [
            len(dates) for dates in dates_per_file if dates[0] <= day <= dates[-1]
        ]
        assert (files_to_scan, rows_to_scan) == (
            len(scanned_row_counts),
            sum(scanned_row_counts),
        )
        assert trip_count <= rows_to_scan and files_to_scan <= 2


def test_skewed_date_is_split_across_files(spark, workspace, table):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_df = process_trips(
        records(session, *[trip(vendor_id=n) for n in range(4000)])
    )

    loaded_df = warehouse.reload_table(skewed_df, table)
    lake_df = write_lake(skewed_df, workspace.path("lake"))

    for file in list_data_files(loaded_df) + list_data_files(lake_df):
        assert pq.read_metadata(file).num_rows < 1000


def test_lake_files_are_sorted_and_load_preserves_sort_order(
    spark, workspace, table, city_data
):
    lake_df = write_lake(inputs.trips(spark, city_data), workspace.path("lake"))
    assert_files_sorted(lake_df)
    assert_files_sorted(warehouse.reload_table(lake_df, table, placed=True))


def test_load_from_many_lake_files_keeps_each_date_in_at_most_two_files(
    spark, workspace, table, city_data
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    lake_df = write_lake(inputs.trips(session, city_data), workspace.path("lake"))
    assert len(lake_df.inputFiles()) >= max(32, 2 * lake_df.rdd.getNumPartitions())

    loaded_df = warehouse.reload_table(lake_df, table, placed=True)

    assert (
        load_checks.estimate_scan_costs(loaded_df)
        .agg(F.max("files_to_scan"))
        .first()[0]
        <= 2
    )
    assert warehouse.is_clustered(session, table)


@pytest.mark.parametrize("earlier_loads", [1, 2])
def test_rejected_or_interrupted_load_preserves_last_successful_load(
    spark, table, monkeypatch, earlier_loads
):
    def read_vendor_ids():
        return sorted(
            row.vendor_id for row in spark.newSession().table(table).collect()
        )

    for vendor_id in range(earlier_loads, 0, -1):
        warehouse.reload_table(
            process_trips(records(spark, trip(vendor_id=vendor_id))), table
        )
    incoming_df = process_trips(
        records(spark, trip(vendor_id=7), trip(vendor_id=8, total_amount=1e9))
    )

    with pytest.raises(Exception, match="does not fit"):
        warehouse.reload_table(incoming_df, table, on_misfit="fail")
    assert read_vendor_ids() == [1]
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(files, "write_note", stop)
        warehouse.reload_table(incoming_df, table)
    simulate_catalog_restart(spark, table)
    assert read_vendor_ids() == [1]

    warehouse.reload_table(incoming_df, table)
    simulate_catalog_restart(spark, table)
    assert read_vendor_ids() == [7, 8]


def test_partitioned_table_preserves_rows_when_load_is_rejected(spark, workspace):
    table = f"{new_database_name(workspace)}.by_year"
    spark.sql(
        f"CREATE TABLE {table} (vendor_id INT, pickup_year INT) USING parquet PARTITIONED BY (pickup_year)"
    )
    warehouse.reload_table(process_trips(records(spark, trip(vendor_id=3))), table)
    with pytest.raises(Exception, match="does not fit"):
        warehouse.reload_table(
            process_trips(records(spark, trip(vendor_id=2**31))),
            table,
            on_misfit="fail",
        )
    assert [row.vendor_id for row in spark.table(table).collect()] == [3]


def test_views_are_not_materialized_and_reflect_later_loads(spark, workspace, table):
    reports.publish_views(spark, workspace.name, TRIP_TABLE)
    views = reports.publish_views(spark, workspace.name, TRIP_TABLE)

    trips = [
        trip(vendor_id=n, payment_type=n % 3, seconds=60 * n + 30) for n in range(101)
    ]
    loaded_df = warehouse.reload_table(process_trips(records(spark, *trips)), table)

    for view, build_report in zip(views, reports.VIEWS.values(), strict=True):
        assert spark.catalog.getTable(view).tableType == "VIEW"
        assert spark.table(view).schema == build_report(loaded_df).schema
        assert (
            collect_rows(spark.table(view))
            == collect_rows(build_report(loaded_df))
            != []
        )


def test_load_invalidates_statistics(spark, table):
    analyze_table(spark, table)
    warehouse.reload_table(process_trips(records(spark, trip())), table)
    with pytest.raises(ValueError, match="no statistics"):
        read_stored_statistics(spark, table, ["pickup_hour"])


def get_column_statistics(spark, table):
    """Return the catalog's exact statistics and estimated distinct counts, as seen by the optimizer."""
    catalog_stats = (
        spark._jsparkSession.sharedState()
        .externalCatalog()
        .getTable(*table.split("."))
        .stats()
        .get()
    )
    attributes = spark.table(table)._jdf.queryExecution().analyzed().output()
    attribute_stats = catalog_stats.toPlanStats(attributes, True).attributeStats()
    column_stats = {
        name: attribute_stats.apply(attributes.apply(i))
        for i, name in enumerate(FACT_TRIPS.names)
    }
    exact_stats = {
        name: list(map(str, (col.nullCount(), col.min(), col.max())))
        for name, col in column_stats.items()
    }
    for name, dtype in spark.table(table).dtypes:
        if dtype == "string":
            exact_stats[name] += [
                column_stats[name].avgLen().get(),
                column_stats[name].maxLen().get(),
            ]
    distinct_counts = {
        name: col.distinctCount().get() for name, col in column_stats.items()
    }
    return (
        catalog_stats.sizeInBytes(),
        catalog_stats.rowCount().get(),
        exact_stats,
    ), distinct_counts


def test_incremental_statistics_scan_only_appended_files_and_match_full_scan(
    spark, table, awkward_data, city_data
):
    session = spark.newSession()
    session.conf.set("spark.sql.cbo.enabled", "true")
    loaded_df = warehouse.reload_table(inputs.trips(session, city_data), table)
    assert analyze_table(session, table) == len(list_data_files(loaded_df))
    declared_types = catalog.get_declared_types(session, table)

    with unreadable(*list_data_files(loaded_df)):
        inputs.facts(session, awkward_data).repartition(2).write.insertInto(table)
        assert [analyze_table(session, table) for _ in range(2)] == [2, 0]

    assert catalog.get_declared_types(session, table) == declared_types
    exact_stats, ndv = get_column_statistics(session, table)
    session.sql(f"ANALYZE TABLE {table} COMPUTE STATISTICS FOR ALL COLUMNS")
    assert exact_stats == get_column_statistics(session, table)[0]
    arrow_table = session.table(table).toArrow()
    assert ndv == pytest.approx(
        {name: len(arrow_table[name].drop_null().unique()) for name in ndv}, rel=0.1
    )


def test_out_of_range_trips_are_quarantined_unchanged(spark, workspace):
    out_of_range_trip = trip(vendor_id=2**31, store_and_fwd_flag="Y   ")
    trips_df = process_trips(records(spark, trip(), out_of_range_trip))

    counts_df = upkeep.quarantine_out_of_range_trips(
        trips_df, workspace.path("misfits")
    )

    assert dict(collect_rows(counts_df)) == {"vendor_id": 1, "store_and_fwd_flag": 1}
    assert [
        row.vendor_id for row in spark.read.parquet(workspace.path("misfits")).collect()
    ] == [2**31]


def test_lake_queries_bind_parameters_and_have_no_side_effects(spark, tmp_path):
    write_parquet_file(
        tmp_path / "a.parquet",
        [ride(datetime(2025, 1, day)) for day in (1, 2, 3)],
        RIDES,
    )
    query = """
        WITH late AS (SELECT * FROM rides WHERE pickup_datetime > :after)
        SELECT day(pickup_datetime), '{braces}', :note FROM late ORDER BY 1 DESC -- newest first
    """
    parameters = {"after": date(2025, 1, 1), "note": "'; DROP TABLE rides"}

    result_df = query_lake(spark, query, {"rides": str(tmp_path)}, parameters)

    assert collect_rows(result_df) == [
        (day, "{braces}", parameters["note"]) for day in (3, 2)
    ]
    assert not spark.catalog.tableExists("rides")
    with pytest.raises(ParseException):
        query_lake(
            spark, "INSERT INTO rides SELECT * FROM rides", {"rides": str(tmp_path)}
        )


def test_reconciliation_flags_days_with_mismatched_totals(spark):
    days = [datetime(2025, 1, day) for day in (1, 2, 3, 4)]
    lake_df = process_trips(records(spark, *map(trip, days[:3])))
    warehouse_df = process_trips(
        records(spark, trip(days[0]), trip(days[1], total_amount=1.0), trip(days[3]))
    )

    mismatched_df = load_checks.reconcile_daily_totals(
        lake_df, to_facts(warehouse_df)
    ).filter(~F.col("in_sync"))

    assert sorted(row.pickup_date.day for row in mismatched_df.collect()) == [2, 3, 4]
