"""Tests for the raw file inventory and file pruning in date range queries."""

import random
from collections import Counter
from datetime import date, datetime, timedelta
from itertools import count

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbside.analytics.panels import PANELS, filter_by_date_range
from kerbside.jobs import publishing
from kerbside.operators.summaries import create_literal_df
from kerbside.plans import inputs
from kerbside.plans.lake import lake_sql_query
from kerbside.plans.sandbox import new_database_name
from kerbside.schemas import RIDES
from kerbside.sources import footers, listing
from kerbside.sources.inventory import FileInventory
from kerbside.sources.listing import FILE_LISTING_SCHEMA, FileMetadataCache, list_files
from tests.compare import collect_rows
from tests.made_up import NAN, write_parquet_file, ride
from tests.stops import crash_at_each_step
from tests.stored import list_data_files, unreadable

PICKUP = "pickup_datetime"
JANUARY_RANGE = (date(2025, 1, 1), date(2025, 1, 31))


@pytest.fixture
def inventory(spark, tmp_path):
    return FileInventory(
        spark, str(tmp_path / "raw"), str(tmp_path / "inventory"), RIDES
    )


@pytest.fixture(scope="module")
def sorted_data(spark, city_data, tmp_path_factory):
    """Return a directory of rides split into 16 files by pickup time, with no date column or month partitions."""
    data_dir = str(tmp_path_factory.mktemp("sorted"))
    inputs.rides(spark, city_data).repartitionByRange(16, PICKUP).write.parquet(
        inputs.path(data_dir, inputs.RIDES)
    )
    return data_dir


def collect_entries(inventory, *columns):
    return {
        row[0].rpartition("/")[2]: row[1:]
        for row in collect_rows(inventory.read().select("file", *columns))
    }


def list_files_outside_range(rides, start_date, end_date):
    names_in_range = {
        row[0]
        for row in filter_by_date_range(rides, start_date, end_date)
        .select("_metadata.file_name")
        .distinct()
        .collect()
    }
    return [file for file in list_data_files(rides) if file.name not in names_in_range]


def test_update_scans_only_new_and_modified_files(inventory, tmp_path):
    raw_dir = tmp_path / "raw"
    pickups = [datetime(2025, 1, day) for day in (9, 5)]
    write_parquet_file(
        raw_dir / "a",
        [*map(ride, pickups), ride(pickup_datetime=None, tips=7.0)],
        RIDES,
    )
    write_parquet_file(raw_dir / "gone", [ride()], RIDES)
    write_parquet_file(raw_dir / "resent", [ride()], RIDES)
    assert inventory.update() == 3

    (raw_dir / "gone").unlink()
    write_parquet_file(raw_dir / "resent", [ride(), ride()], RIDES)
    write_parquet_file(raw_dir / "later/none", [], RIDES)
    with unreadable(raw_dir / "a"):
        assert inventory.update() == 2
        inventory_paths = set(tmp_path.glob("inventory/**/*"))
        assert (
            inventory.update() == 0
            and set(tmp_path.glob("inventory/**/*")) == inventory_paths
        )

    assert collect_entries(inventory, "run_no", "row_count") == {
        "a": (1, 3),
        "resent": (2, 2),
        "none": (2, 0),
    }
    file_stats = collect_entries(
        inventory, f"summary.{PICKUP}.*", "summary.tips.greatest"
    )
    assert (file_stats["a"], file_stats["none"]) == (
        (1, *sorted(pickups), 7.0),
        (0, None, None, None),
    )
    assert collect_rows(inventory.totals().select("row_count", "summary.tips.*")) == [
        (5, 0, 1.0, 7.0)
    ]


def test_compaction_drops_entries_for_deleted_files(inventory, tmp_path, monkeypatch):
    monkeypatch.setattr(listing, "MAX_LOGGED_RUNS", 1)
    raw_dir = tmp_path / "raw"
    for name in ("first", "gone"):
        write_parquet_file(raw_dir / name, [ride()], RIDES)
    inventory.update()
    (raw_dir / "gone").unlink()

    with unreadable(raw_dir / "first"):
        for name in ("second", "third"):
            write_parquet_file(raw_dir / name, [ride()], RIDES)
            assert inventory.update() == 1

    assert collect_entries(inventory, "run_no", "row_count") == {
        "first": (1, 1),
        "second": (2, 1),
        "third": (3, 1),
    }
    inventory_files = [
        file
        for file in list_data_files(inventory.read())
        if not file.is_relative_to(raw_dir)
    ]
    assert sorted(pq.read_metadata(file).num_rows for file in inventory_files) == [1, 2]


def test_metadata_cache_lists_each_file_once_after_compaction_crash(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(listing, "MAX_LOGGED_RUNS", 0)
    cache = FileMetadataCache(spark, str(tmp_path / "log"), "seen boolean")
    file_names = map(str, count())
    listed_files = []

    def add_file():
        listed_files.append((next(file_names), 1, 1))
        new_entry_df = create_literal_df(
            spark, listed_files[-1:], FILE_LISTING_SCHEMA
        ).withColumn("seen", F.lit(True))
        cache.add(
            new_entry_df, create_literal_df(spark, listed_files, FILE_LISTING_SCHEMA)
        )

    for _ in crash_at_each_step(monkeypatch, add_file):
        assert sorted(
            collect_rows(cache.read().select("file", "bytes", "modified"))
        ) == sorted(listed_files)
    assert len(listed_files) > 3


def test_range_query_scans_only_overlapping_and_unindexed_files(inventory, tmp_path):
    before = datetime(2024, 12, 31, 23, 59, 59, 999_999)
    after = datetime(2025, 2, 1)
    start = datetime(2025, 1, 1)
    end = datetime(2025, 1, 31, 23, 59, 59, 999_999)
    pickups_by_file = {
        "before": [before],
        "first": [before, start],
        "last": [end],
        "around": [before, after],
    }
    for name, timestamps in (
        pickups_by_file | {"after": [after], "untimed": [None]}
    ).items():
        write_parquet_file(
            tmp_path / "raw" / name,
            [ride(pickup_datetime=ts) for ts in timestamps],
            RIDES,
        )
    inventory.update()
    assert (
        collect_rows(
            inventory.rows_between(PICKUP, date(1999, 1, 1), date(1999, 1, 2)).select(
                "tips"
            )
        )
        == []
    )
    write_parquet_file(
        tmp_path / "raw/unknown", [ride(after), ride(datetime(2025, 1, 15))], RIDES
    )

    result_df = inventory.rows_between(PICKUP, *JANUARY_RANGE)

    assert {file.name for file in list_data_files(result_df)} == {
        "first",
        "last",
        "around",
        "unknown",
    }
    assert sorted(row[0].day for row in collect_rows(result_df.select(PICKUP))) == [
        1,
        15,
        31,
    ]


def make_retyped_schema(old_ddl, new_ddl):
    return StructType.fromDDL(RIDES.toDDL().replace(old_ddl, new_ddl))


def test_indexes_files_with_type_drift_without_pruning_on_incompatible_columns(
    inventory, tmp_path
):
    raw_dir = tmp_path / "raw"
    january = datetime(2025, 1, 5)
    march = datetime(2025, 3, 5)
    write_parquet_file(raw_dir / "plain", [ride(january, 10)], RIDES)
    write_parquet_file(
        raw_dir / "narrow",
        [ride(january, TRIP_SECONDS=20)],
        make_retyped_schema("trip_seconds BIGINT", "TRIP_SECONDS INT"),
    )
    write_parquet_file(
        raw_dir / "wide",
        [ride(march, 30), ride(march, 99.5)],
        make_retyped_schema("trip_seconds BIGINT", "trip_seconds DOUBLE"),
    )

    assert inventory.update() == 3

    assert collect_entries(
        inventory, F.array_join("retyped", ""), "summary.trip_seconds.*"
    ) == {
        "plain": ("", 0, 10, 10),
        "narrow": ("", 0, 20, 20),
        "wide": ("trip_seconds", 1, 30, 30),
    }
    with unreadable(raw_dir / "wide"):
        assert sorted(
            collect_rows(
                inventory.rows_between(PICKUP, *JANUARY_RANGE).select("trip_seconds")
            )
        ) == [(10,), (20,)]
    with unreadable(raw_dir / "plain", raw_dir / "narrow"):
        assert collect_rows(
            inventory.rows_between("trip_seconds", 50, None).select("trip_seconds")
        ) == [(99.5,)]
        assert inventory.count_between("trip_seconds", None, 100) == 4


def test_range_queries_on_any_column_match_full_scan(spark, inventory, tmp_path):
    rng = random.Random(0)
    dst_day = datetime(2025, 3, 9)
    for file_index in range(8):
        tips = [
            None,
            NAN if file_index == 3 else None,
            *(file_index + rng.randrange(4) / 2 for _ in range(4)),
        ]
        pickups = [
            dst_day + timedelta(hours=file_index, minutes=rng.randrange(90))
            for _ in tips
        ]
        rides = [
            ride(pickup, tips=tip, platform=f"PF-{file_index // 2}")
            for pickup, tip in zip(pickups, tips)
        ]
        write_parquet_file(tmp_path / f"raw/{file_index}", rides, RIDES)
    inventory.update()
    write_parquet_file(
        tmp_path / "raw/unknown", [ride(dst_day + timedelta(hours=3), tips=3.0)], RIDES
    )
    full_scan_df = spark.read.parquet(inventory.folder)
    # The lower bound falls in a daylight saving time gap in the session time zone.
    time_bounds = [dst_day + timedelta(hours=hours) for hours in (2.5, 5)]

    for range_args, predicate in {
        ("tips", 2.5, 5): "tips BETWEEN 2.5 AND 5",
        ("tips", 7, None): "tips >= 7",
        ("platform", "PF-1", "PF-1"): "platform = 'PF-1'",
        (
            PICKUP,
            *time_bounds,
        ): f"{PICKUP} BETWEEN TIMESTAMP_NTZ '{time_bounds[0]}' AND TIMESTAMP_NTZ '{time_bounds[1]}'",
    }.items():
        result_df = inventory.rows_between(*range_args)
        expected = collect_rows(full_scan_df.filter(predicate).select(PICKUP))
        assert sorted(collect_rows(result_df.select(PICKUP))) == sorted(expected) != []
        assert (
            inventory.count_between(*range_args) == len(expected)
            and len(list_data_files(result_df)) < 8
        )


def test_count_scans_only_files_that_partially_overlap_range(inventory, tmp_path):
    raw_dir = tmp_path / "raw"
    pickups = [datetime(2025, 1, 1), datetime(2025, 1, 31, 23), datetime(2025, 2, 1)]
    write_parquet_file(
        raw_dir / "inside", [*map(ride, pickups[:2]), ride(pickup_datetime=None)], RIDES
    )
    write_parquet_file(raw_dir / "across", map(ride, pickups[1:]), RIDES)
    write_parquet_file(raw_dir / "outside", [ride(pickups[2])], RIDES)
    inventory.update()

    with unreadable(raw_dir / "inside", raw_dir / "outside"):
        assert inventory.count_between(PICKUP, *JANUARY_RANGE) == 3
    with unreadable(*raw_dir.iterdir()):
        assert inventory.count_between(PICKUP, None, None) == 5
        assert inventory.count_between(PICKUP, None, date(1999, 1, 1)) == 0


def test_range_query_preserves_partition_columns(inventory, tmp_path):
    write_parquet_file(tmp_path / "raw/depot=7/a", [ride(datetime(2025, 1, 5))], RIDES)
    inventory.update()
    assert collect_rows(
        inventory.rows_between(PICKUP, *JANUARY_RANGE).select("depot")
    ) == [(7,)]


def test_sql_with_inventory_prunes_files_outside_date_range(
    spark, sorted_data, tmp_path
):
    inventory = FileInventory(
        spark, inputs.path(sorted_data, inputs.RIDES), str(tmp_path), RIDES
    )
    inventory.update()
    expected = Counter(collect_rows(lake_sql_query(spark, sorted_data, *JANUARY_RANGE)))
    out_of_range_files = list_files_outside_range(
        inputs.rides(spark, sorted_data), *JANUARY_RANGE
    )

    with unreadable(*out_of_range_files):
        assert (
            Counter(
                collect_rows(
                    lake_sql_query(spark, sorted_data, *JANUARY_RANGE, inventory)
                )
            )
            == expected
        )

    scanned_files_df = inventory.explain_period(PICKUP, *JANUARY_RANGE).filter("opened")
    scanned_rows, matched_rows = scanned_files_df.agg(
        F.sum("row_count"), F.sum("period_rows")
    ).first()
    assert (
        len(out_of_range_files) >= 10
        and matched_rows == sum(row[2] for row in expected)
        and scanned_rows < 1.5 * matched_rows
    )


def test_sql_without_inventory_prunes_files_outside_date_range(
    spark, city_data, sorted_data
):
    rides = inputs.rides(spark, sorted_data)
    result_df = lake_sql_query(spark, sorted_data, *JANUARY_RANGE)
    assert Counter(collect_rows(result_df)) == Counter(
        collect_rows(lake_sql_query(spark, city_data, *JANUARY_RANGE))
    )
    assert set(list_data_files(result_df)) == set(list_data_files(rides)) - set(
        list_files_outside_range(rides, *JANUARY_RANGE)
    )
    assert (
        collect_rows(
            lake_sql_query(spark, sorted_data, date(1900, 1, 1), date(1900, 1, 2))
        )
        == []
    )


def test_prunes_file_only_when_footer_statistics_prove_no_match(
    spark, tmp_path, monkeypatch
):
    before = datetime(2024, 12, 31, 23, 59, 59)
    start = datetime(2025, 1, 1)
    after = datetime(2025, 2, 1)

    def write_file(
        name, timestamps, data_type=pa.timestamp("us"), column=PICKUP, **options
    ):
        pq.write_table(
            pa.table({column: pa.array(timestamps, data_type)}),
            tmp_path / name,
            **options,
        )

    write_file("out early", [datetime(1, 1, 1), None, before])
    write_file("out late", [after], pa.timestamp("ms"), PICKUP.upper())
    write_file("out by its row groups", [before, after], row_group_size=1)
    write_file("out untimed", [None])
    write_file("out empty", [])
    write_file("in first", [before, start], pa.timestamp("ms"))
    write_file("in last", [datetime(2025, 1, 31, 23, 59, 59, 999_999)])
    write_file("in around", [before, after])
    write_file("in without statistics", [after], write_statistics=False)
    write_file("in zoned", [after], pa.timestamp("us", "UTC"))
    write_file("in legacy", [after], use_deprecated_int96_timestamps=True)
    write_file("in other column", [after], column="other")
    # Simulate a corrupt file with bytes that are not valid Parquet.
    (tmp_path / "in damaged").write_bytes(b"damaged")
    file_names = {file.name for file in tmp_path.iterdir()}

    def get_candidate_file_names():
        candidates_df = footers.files_between(
            list_files(spark, str(tmp_path)), PICKUP, *JANUARY_RANGE
        )
        return {
            row[0].rpartition("/")[2]
            for row in candidates_df.select(F.url_decode("file")).collect()
        }

    assert get_candidate_file_names() == {
        name for name in file_names if name.startswith("in")
    }
    monkeypatch.setattr(footers, "RANGED_SCHEMES", {})
    assert get_candidate_file_names() == file_names


def test_dashboard_refresh_prunes_files_outside_date_range(
    spark, sorted_data, workspace
):
    raw_dir = inputs.path(sorted_data, inputs.RIDES)
    rides = inputs.rides(spark, sorted_data)
    refresh_args = (
        raw_dir,
        f"{new_database_name(workspace)}.rides",
        workspace.path("panels"),
    )
    publishing.refresh_dashboard(
        spark, *refresh_args, (date(2024, 12, 1), date(2024, 12, 31))
    )

    with unreadable(*list_files_outside_range(rides, *JANUARY_RANGE)):
        panel_dfs = publishing.refresh_dashboard(spark, *refresh_args, JANUARY_RANGE)

    for name, panel in PANELS.items():
        assert (
            sorted(collect_rows(panel_dfs[name]))
            == sorted(collect_rows(panel(filter_by_date_range(rides, *JANUARY_RANGE))))
            != []
        )
