"""Tests that physical plans scale to large inputs: pushdown, pruning, shuffle count and partition sizing."""

import re
from datetime import date, datetime, timedelta
from functools import partial
from threading import Barrier

import pytest

from kerbside import session
from kerbside.analytics import load_checks, reports, revenue
from kerbside.jobs.etl import load_trip_lake
from kerbside.operators import joins, repeats
from kerbside.operators.cleaning import deduplicate_records
from kerbside.operators.enrichment import process_trips
from kerbside.operators.layout import files_are_sorted, files_overlap
from kerbside.plans import inputs, metered, quality, ride_hail, steps
from kerbside.plans.registry import PLANS
from kerbside.plans.sandbox import create_trip_table
from kerbside.schemas import FACT_SORT_KEYS, RAW_TRIPS
from kerbside.sources import releases
from kerbside.sources.datasets import write_datasets
from kerbside.sources.lake import build_pickup_hour_filter, open_lake, write_lake
from kerbside.sources.warehouse import reload_table
from kerbside.sources.workspace import (
    CHECKPOINT_DIR_KEY,
    Workspace,
    get_shared_checkpoint_dir,
)
from tests.compare import assert_rows_equal, collect_rows
from tests.made_up import write_parquet_file, records, trip

ANALYSIS_PLANS = [
    name
    for name, plan in PLANS.items()
    if plan.__module__
    in {module.__name__ for module in (metered, ride_hail, quality, steps)}
]


def get_physical_plan(df, mode="formatted"):
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), mode)


def get_plan_field(plan, label):
    return re.search(rf"{label}: (.*)", plan).group(1)


@pytest.mark.parametrize("name", ANALYSIS_PLANS)
def test_analysis_plans_avoid_python_udfs_cross_joins_and_collect_list(
    spark, empty_data, name
):
    plan = get_physical_plan(PLANS[name](spark, empty_data))
    assert not re.search(
        "Python|InPandas|InArrow|CartesianProduct|NestedLoop|collect_list", plan
    )


def test_cleaning_pushes_down_filters_and_deduplicates_before_single_shuffle(
    spark, city_data
):
    trips = inputs.trips(spark, city_data)

    pushed_filters = get_plan_field(get_physical_plan(trips), "PushedFilters")
    assert (
        "IsNotNull(tpep_pickup_datetime)" in pushed_filters
        and "LessThanOrEqual(passenger_count,6)" in pushed_filters
    )
    operators = re.findall(r"\+- (\w+)", get_physical_plan(trips, "simple"))
    assert operators[-5:] == [
        "HashAggregate",
        "Exchange",
        "HashAggregate",
        "Filter",
        "FileScan",
    ]
    assert operators.count("Exchange") == 1


def test_lake_load_scales_shuffle_partitions_and_restores_config(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(session, "ROWS_PER_PARTITION", 100)
    isolated_spark = spark.newSession()
    isolated_spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    write_parquet_file(
        tmp_path / "raw/a.parquet", [trip(vendor_id=i) for i in range(2000)], RAW_TRIPS
    )

    load = load_trip_lake(isolated_spark, str(tmp_path / "raw"), str(tmp_path / "lake"))

    assert (load.clean_records, len(load.trips.inputFiles())) == (2000, 20)
    assert isolated_spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_panel_prunes_unused_columns(spark, city_data):
    plan = get_physical_plan(ride_hail.panel_hourly_demand(spark, city_data))
    assert get_plan_field(plan, "ReadSchema") == "struct<pickup_datetime:timestamp_ntz>"


def test_table_queries_prune_columns_and_push_down_range_filters(spark, workspace):
    table = reload_table(
        process_trips(records(spark, trip())), create_trip_table(workspace)
    )

    top_routes_plan = get_physical_plan(reports.top_routes(table))
    range_plan = get_physical_plan(
        revenue.totals_in_range(table, date(2025, 7, 1), date(2025, 7, 7), 16, 19)
    )

    assert "TakeOrderedAndProject" in top_routes_plan
    assert get_plan_field(top_routes_plan, "ReadSchema").count(":") == 4
    for predicate in (
        "GreaterThanOrEqual(pickup_date,2025-07-01)",
        "LessThanOrEqual(pickup_hour,19)",
    ):
        assert predicate in get_plan_field(range_plan, "PushedFilters")


def test_append_scans_only_batch_dates_and_hours(spark, workspace):
    trips = process_trips(records(spark, trip()))
    write_lake(trips, workspace.path("lake"))
    lake = open_lake(spark, workspace.path("lake"))

    plan = get_physical_plan(lake.read().where(build_pickup_hour_filter(trips)))

    assert "202507" in get_plan_field(plan, "PartitionFilters")
    assert "EqualTo(pickup_date,2025-07-06)" in get_plan_field(plan, "PushedFilters")
    assert "EqualTo(pickup_hour," in get_plan_field(plan, "PushedFilters")


@pytest.mark.parametrize(
    "plan", [metered.zone_revenue_per_mile, ride_hail.ride_wait_times]
)
def test_banded_percentiles_scan_input_once(spark, city_data, plan):
    result = plan(spark, city_data)
    result.collect()
    final_plan = get_physical_plan(result, "simple").split("== Initial Plan ==")[0]
    assert (
        len(re.findall(r"FileScan parquet \[(vendor_id|request_datetime)", final_plan))
        == 1
    )


@pytest.mark.parametrize(
    "name",
    [
        "late_trips_append",
        "fare_reversal_matching",
        "route_fare_outliers",
        "district_flow_matrix",
        "stream_district_demand",
        "trip_stratified_sample",
        "trip_anomaly_scores",
    ],
)
def test_results_are_unchanged_with_broadcast_joins_disabled(
    spark, awkward_data, monkeypatch, name
):
    expected = collect_rows(PLANS[name](spark, awkward_data))
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "MAX_BROADCAST_HASHES", 0)
    no_broadcast_spark = spark.newSession()
    no_broadcast_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    assert expected
    assert_rows_equal(
        collect_rows(PLANS[name](no_broadcast_spark, awkward_data)), expected
    )


def test_workspace_uses_unique_path_under_configured_checkpoint_dir(spark, workspace):
    assert workspace.path().startswith(spark.conf.get(CHECKPOINT_DIR_KEY))
    assert Workspace(spark).path() != workspace.path()


def test_cluster_without_shared_checkpoint_dir_raises(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(type(spark.sparkContext), "getCheckpointDir", lambda _: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_checkpoint_dir(spark)


def test_table_load_scales_shuffle_partitions_by_input_file_size(
    spark, table, tmp_path, monkeypatch
):
    write_parquet_file(
        tmp_path / "a.parquet", [trip(vendor_id=i) for i in range(2000)], RAW_TRIPS
    )
    monkeypatch.setattr(
        session,
        "FILE_BYTES_PER_PARTITION",
        -(-(tmp_path / "a.parquet").stat().st_size // 20),
    )
    isolated_spark = spark.newSession()
    isolated_spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")

    loaded_df = reload_table(
        process_trips(isolated_spark.read.parquet(str(tmp_path / "a.parquet"))), table
    )

    assert (loaded_df.count(), len(loaded_df.inputFiles())) == (2000, 20)
    assert isolated_spark.conf.get("spark.sql.shuffle.partitions") == "8"


@pytest.fixture
def large_records(spark, tmp_path, monkeypatch):
    """Simulate a large input: 2,000 trips, some duplicated, plus edge-case rows repeated 1,000 times each."""
    monkeypatch.setattr(session, "FILE_BYTES_PER_PARTITION", 2000)
    monkeypatch.setattr(repeats, "ROWS_PER_PART", 100)
    rows = [trip(datetime(2025, 6, 25) + timedelta(minutes=7 * i)) for i in range(2000)]
    edge_cases = [
        trip(extra=0.0),
        trip(extra=-0.0),
        trip(extra=None),
        trip(extra=float("nan")),
    ]
    write_parquet_file(
        tmp_path / "raw/a.parquet",
        rows + rows[::50] + edge_cases * 1000 + [trip(tip_amount=-0.0)],
        RAW_TRIPS,
    )
    return spark.read.parquet(str(tmp_path / "raw"))


def test_large_input_is_deduplicated_in_bounded_partitions(large_records):
    deduped_df = deduplicate_records(large_records)

    assert (
        deduped_df.exceptAll(large_records.distinct()).isEmpty()
        and large_records.distinct().exceptAll(deduped_df).isEmpty()
    )
    assert deduped_df.rdd.glom().map(len).max() <= 150
    assert "Union" in get_physical_plan(deduped_df, "simple")


def test_single_shuffle_deduplicates_and_partitions_trips_for_lake(
    spark, large_records, tmp_path
):
    unskewed_df = large_records.where(
        "tpep_pickup_datetime < TIMESTAMP_NTZ '2025-07-05 00:00:00'"
    )
    assert (
        get_physical_plan(process_trips(unskewed_df, placed=True), "simple").count(
            "Exchange"
        )
        == 1
    )

    lake_df = write_lake(
        process_trips(large_records, placed=True), str(tmp_path / "lake"), placed=True
    )

    expected_df = process_trips(large_records).select(lake_df.columns)
    assert (
        lake_df.exceptAll(expected_df).isEmpty()
        and expected_df.exceptAll(lake_df).isEmpty()
    )
    stored_df = spark.read.parquet(str(tmp_path / "lake"))
    assert files_are_sorted(stored_df, FACT_SORT_KEYS) and not files_overlap(
        stored_df, FACT_SORT_KEYS
    )


def test_out_of_range_check_filters_before_building_column_list(spark, workspace):
    trips = workspace.store(
        process_trips(
            records(spark, trip(), trip(tip_amount=1e9), trip(vendor_id=2**40))
        )
    )

    out_of_range_df = load_checks.find_out_of_range_trips(trips)

    assert sorted(row.misfits for row in out_of_range_df.collect()) == [
        ["tip_amount"],
        ["vendor_id"],
    ]
    assert "concat_ws" not in get_plan_field(
        get_physical_plan(out_of_range_df), "Condition "
    )


def test_full_load_shuffles_trips_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(session, "FILE_BYTES_PER_PARTITION", 2000)
    write_parquet_file(
        tmp_path / "raw/a.parquet",
        [trip(vendor_id=i % 500) for i in range(1000)],
        RAW_TRIPS,
    )
    original_write, plans = releases.write_counted, []

    def capture_plan_and_write(df, *args):
        plans.append(get_physical_plan(df, "simple"))
        return original_write(df, *args)

    monkeypatch.setattr(releases, "write_counted", capture_plan_and_write)

    assert (
        load_trip_lake(
            spark, str(tmp_path / "raw"), str(tmp_path / "lake")
        ).clean_records
        == 500
    )
    assert [plan.count("Exchange") for plan in plans] == [1]


def test_concurrently_staged_datasets_have_isolated_local_properties(spark, tmp_path):
    sc = spark.sparkContext
    barrier = Barrier(2, timeout=60)
    observed = {}

    def record_local_property(name, df):
        sc.setLocalProperty("dataset", name)
        barrier.wait()
        observed[name] = sc.getLocalProperty("dataset")
        return df

    write_datasets(
        spark.range(1),
        {name: partial(record_local_property, name) for name in "ab"},
        str(tmp_path),
    )

    assert observed == {"a": "a", "b": "b"}
