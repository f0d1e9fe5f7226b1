"""Tests for the full load, the dataset publishing jobs, and trip quarantine."""

from collections import Counter
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from kerbside.analytics.panels import PANELS, filter_by_date_range
from kerbside.analytics.reports import DATASETS
from kerbside.jobs import publishing
from kerbside.jobs.quarantine import quarantine_trips
from kerbside.operators.conform import to_facts
from kerbside.plans.sandbox import new_database_name
from kerbside.schemas import DELIVERIES, FACT_TRIPS, RAW_TRIPS, RIDES
from kerbside.sources.lake import open_lake
from tests.compare import collect_rows
from tests.made_up import make_delivery, write_parquet_file, records, ride, trip

JANUARY = datetime(2025, 1, 5, 8)
FEBRUARY = datetime(2025, 2, 5, 8)


def list_month_partitions(job):
    return sorted(
        str(p.relative_to(job.processed))
        for p in Path(job.processed).glob("*/pickup_m*")
    )


def test_full_load_overwrites_previous_load(spark, job, tmp_path):
    write_parquet_file(
        tmp_path / "earlier/raw/a.parquet", [trip(datetime(2020, 5, 1))], RAW_TRIPS
    )
    replace(job, source=str(tmp_path / "earlier")).run(spark)
    write_parquet_file(
        f"{job.raw}/a.parquet",
        [trip(JANUARY), trip(JANUARY), trip(fare_amount=0.0)],
        RAW_TRIPS,
    )
    late_deliveries = [
        make_delivery(1, FEBRUARY, trip(JANUARY)),
        make_delivery(2, FEBRUARY, trip(FEBRUARY)),
    ]
    write_parquet_file(
        f"{job.raw}/2025-02-05/late.parquet", late_deliveries, DELIVERIES
    )

    assert job.run(spark) == job.run(spark) == (5, 2, 2)

    assert list_month_partitions(job) == [
        f"pickup_year=2025/pickup_month={month}" for month in (1, 2)
    ]
    trips_df = spark.table(f"{job.database}.trips")
    assert trips_df.columns == FACT_TRIPS.names
    assert Counter(collect_rows(trips_df)) == Counter(
        collect_rows(to_facts(open_lake(spark, job.processed).read()))
    )


def test_loads_legacy_and_current_schemas_together(spark, job, tmp_path):
    legacy_schema = StructType.fromDDL(
        "VendorID long, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz,"
        " passenger_count double, trip_distance double, payment_type string, fare_amount double"
    )
    codes = ("2", "2", " 02", "cash")
    write_parquet_file(
        tmp_path / "old/a.parquet",
        [trip(JANUARY, payment_type=c, VendorID=7) for c in codes],
        legacy_schema,
    )
    write_parquet_file(f"{job.raw}/a.parquet", [trip(FEBRUARY)], RAW_TRIPS)

    assert replace(job, archive=str(tmp_path / "old")).run(spark) == (5, 4, 4)

    loaded = collect_rows(
        spark.table(f"{job.database}.trips").select("vendor_id", "payment_type_desc")
    )
    assert sorted(loaded) == [
        (1, "Credit Card"),
        (7, "Cash"),
        (7, "Cash"),
        (7, "Unknown"),
    ]


def test_full_load_replaces_all_partitions_in_dynamic_overwrite_mode(
    spark, job, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    for source, start in (("first", JANUARY), ("second", FEBRUARY)):
        write_parquet_file(
            tmp_path / source / "raw/a.parquet", [trip(start)], RAW_TRIPS
        )
        replace(job, source=str(tmp_path / source)).run(session)
    assert list_month_partitions(job) == ["pickup_year=2025/pickup_month=2"]


def test_failed_table_load_does_not_publish_lake_or_block_next_run(spark, job):
    write_parquet_file(
        f"{job.raw}/a.parquet",
        [trip(JANUARY), trip(JANUARY, total_amount=1e9)],
        RAW_TRIPS,
    )
    with pytest.raises(Exception, match="does not fit"):
        replace(job, on_misfit="fail").run(spark)
    assert open_lake(spark, job.processed).read().count() == 0
    # Simulate output from completed tasks left behind by a killed application.
    orphan_file = "_temporary/0/task_1_0001_m_000000/pickup_year=2020/pickup_month=1/part-0.parquet"
    write_parquet_file(f"{job.processed}/{orphan_file}", [trip()], RAW_TRIPS)
    write_parquet_file(f"{job.raw}/b.parquet", [trip(FEBRUARY)], RAW_TRIPS)

    assert job.run(spark) == (3, 3, 3)
    assert len(list_month_partitions(job)) == 2


def test_curated_zone_contains_all_reports_after_repeated_refresh(spark, tmp_path):
    write_parquet_file(
        tmp_path / "raw/a.parquet",
        [trip(JANUARY), trip(FEBRUARY, payment_type=2)],
        RAW_TRIPS,
    )
    raw_bytes = (tmp_path / "raw/a.parquet").read_bytes()
    zone_paths = [str(tmp_path / zone) for zone in ("raw", "processed", "curated")]

    publishing.refresh_lake(spark, *zone_paths)
    load, _ = publishing.refresh_lake(spark, *zone_paths)

    assert [file.read_bytes() for file in (tmp_path / "raw").iterdir()] == [raw_bytes]
    for name, report in DATASETS.items():
        report_df = spark.read.parquet(str(tmp_path / "curated" / name))
        assert sorted(collect_rows(report_df)) == sorted(
            collect_rows(report(to_facts(load.trips)))
        ), name


def test_dashboard_refresh_ingests_new_files_and_overwrites_panels(
    spark, tmp_path, workspace
):
    table = f"{new_database_name(workspace)}.rides"
    for file_count, start in enumerate((JANUARY, FEBRUARY), start=1):
        write_parquet_file(tmp_path / f"raw/{file_count}.parquet", [ride(start)], RIDES)

        panel_dfs = publishing.refresh_dashboard(
            spark, str(tmp_path / "raw"), table, str(tmp_path / "out")
        )

        assert list(panel_dfs) == list(PANELS)
        for panel_df in panel_dfs.values():
            assert sum(row.total_trips for row in panel_df.collect()) == file_count


def test_date_range_refresh_prunes_partitions_and_overwrites_output(
    spark, tmp_path, workspace
):
    raw_dir = tmp_path / "raw"
    table = f"{new_database_name(workspace)}.rides"
    boundary_times = [datetime(2025, 1, day, 23, 59, 59) for day in (4, 9)] + [
        datetime(2025, 1, day) for day in (5, 10)
    ]
    write_parquet_file(
        raw_dir / "pickup_year=2025/pickup_month=1/a.parquet",
        list(map(ride, boundary_times)),
        RIDES,
    )
    write_parquet_file(
        raw_dir / "pickup_year=2025/pickup_month=2/b.parquet", [ride(FEBRUARY)], RIDES
    )
    date_range = (date(2025, 1, 5), date(2025, 1, 9))

    for _ in range(2):
        publishing.refresh_dashboard(
            spark, str(raw_dir), table, str(tmp_path / "out"), date_range
        )

    daily_volume_df = spark.read.parquet(
        str(tmp_path / "out/2025-01-05_2025-01-09/daily_volume")
    )
    assert sorted(collect_rows(daily_volume_df)) == [(day, 1) for day in date_range]
    # Corrupt the February file so the query fails unless that partition is pruned.
    (raw_dir / "pickup_year=2025/pickup_month=2/b.parquet").write_bytes(b"not Parquet")
    assert filter_by_date_range(spark.table(table), *date_range).count() == 2


def test_valid_and_quarantined_rows_reconcile_with_input(spark, workspace):
    rows = (
        [trip()] * 25_001
        + [trip(seconds=0)] * 3
        + [trip(trip_distance=None, fare_amount=0.0)] * 2
    )
    raw_df = records(spark, *rows)
    paths = (workspace.path("kept"), workspace.path("dropped"))
    quarantine_trips(records(spark, trip(JANUARY), trip(JANUARY)), *paths)

    quarantined_df = quarantine_trips(raw_df, *paths)

    assert dict(collect_rows(quarantined_df.groupBy("reason").count())) == {
        "repeat": 25_002,
        "bad_duration": 1,
        "bad_distance": 2,
    }
    combined_df = (
        spark.read.parquet(paths[0])
        .drop("copies")
        .unionByName(quarantined_df.drop("reason"))
    )
    assert Counter(collect_rows(combined_df)) == Counter(collect_rows(raw_df))
