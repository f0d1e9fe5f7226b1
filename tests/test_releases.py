"""Tests for atomic multi-dataset releases, crash recovery and rollback."""

import shutil
from dataclasses import replace
from datetime import datetime
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from kerbside.analytics.reports import DATASETS, publish_views
from kerbside.jobs import incremental, publishing
from kerbside.jobs.etl import EtlJob, LoadRejectedError
from kerbside.operators.enrichment import process_trips
from kerbside.plans.sandbox import new_database_name
from kerbside.schemas import RAW_TRIPS
from kerbside.sources import catalog, files, releases
from kerbside.sources.lake import MONTH_PARTITION_COLUMNS, open_lake, write_lake
from kerbside.sources.raw import query_lake
from kerbside.sources.releases import Release, roll_back
from kerbside.sources.swaps import read_dataset
from kerbside.sources.versions import Dataset
from kerbside.sources.warehouse import read_table
from tests.made_up import write_parquet_file, records, trip
from tests.stops import SimulatedCrash, stop, crash_at_each_step

JANUARY = datetime(2025, 1, 5, 8)
FEBRUARY = datetime(2025, 2, 5, 8)


def publish(value, *datasets):
    """Publish a release in which each dataset has a single row containing `value`."""
    with Release(datasets[0].spark) as release:
        for dataset in datasets:
            release.stage(
                dataset, dataset.spark.range(value, value + 1, numPartitions=1)
            )


def get_stored_value(df):
    [(value,)] = df.collect()
    return value


def count_trips_per_dataset(datasets):
    """Return the distinct trip counts across datasets, skipping top_routes as it covers only some trips."""
    full_coverage_dfs = [df for name, df in datasets.items() if name != "top_routes"]
    return {
        sum(getattr(row, "total_trips", 1) for row in df.collect())
        for df in full_coverage_dfs
    }


@pytest.fixture
def pair(spark, workspace, tmp_path):
    """Return a path-based dataset and a dataset backed by a catalog table."""
    table = f"{new_database_name(workspace)}.numbers"
    catalog.ensure_table(spark, table, spark.range(0).schema)
    return Dataset(spark, str(tmp_path / "odd name 100%" / "folder")), Dataset.of_table(
        spark, table
    )


@pytest.mark.parametrize("undoing", [False, True], ids=["release", "rollback"])
def test_crash_at_any_step_leaves_datasets_on_same_release(
    spark, pair, monkeypatch, undoing
):
    values, committed = count(1), []
    if undoing:
        publish(0, *pair)
    publish(previous := next(values), *pair)

    for _ in crash_at_each_step(
        monkeypatch, lambda: roll_back(pair[0]) if undoing else publish(0, *pair)
    ):
        [current] = {
            get_stored_value(read_dataset(replace(dataset, spark=spark.newSession())))
            for dataset in pair
        }
        assert (
            current in (previous, 0)
            and get_stored_value(read_table(spark, pair[1].table)) == current
        )
        committed.append(current == 0)
        if undoing and current:
            roll_back(pair[0])
        publish(previous := next(values), *pair)
        assert (
            get_stored_value(spark.read.parquet(pair[0].path))
            == get_stored_value(spark.table(pair[1].table))
            == previous
        )

    assert (
        committed == sorted(committed)
        and 3 < committed.index(True) < len(committed) - 3
    )


def test_rollback_reverts_one_release_at_a_time_and_skips_reverted_releases(
    spark, pair
):
    for value in (1, 2, 3):
        publish(value, *pair)
    roll_back(pair[0])
    publish(4, *pair)

    for expected in (2, 1):
        roll_back(pair[expected % 2])
        assert (
            get_stored_value(spark.read.parquet(pair[0].path))
            == get_stored_value(spark.table(pair[1].table))
            == expected
        )
    with pytest.raises(ValueError, match="no earlier release"):
        roll_back(pair[0])


def test_superseded_directories_are_safe_to_delete(spark, pair):
    for value in (1, 2, 3):
        publish(value, *pair)
    with pytest.raises(SimulatedCrash), Release(spark) as release:
        stop(release.stage(pair[0], spark.range(9, 10)))

    superseded = [
        Path(path.removeprefix("file:"))
        for dataset in pair
        for path in dataset.superseded()
    ]

    assert sorted(
        get_stored_value(spark.read.parquet(str(path)))
        for path in superseded
        if any(path.iterdir())
    ) == [1, 1, 9]
    for path in superseded:
        shutil.rmtree(path)
    roll_back(pair[0])
    with pytest.raises(ValueError, match="have been deleted"):
        roll_back(pair[0])
    assert [get_stored_value(read_dataset(dataset)) for dataset in pair] == [2, 2]


def test_release_is_rejected_after_concurrent_commit(spark, pair):
    with pytest.raises(RuntimeError, match="another job"), Release(
        spark
    ) as stale_release:
        stale_release.stage(pair[0], spark.range(1))
        publish(2, pair[0])
    assert get_stored_value(read_dataset(pair[0])) == 2


def test_dataset_is_readable_after_moving_root_directory(spark, tmp_path):
    for value in (1, 2):
        publish(
            value,
            Dataset(spark, str(tmp_path / "a/lead")),
            Dataset(spark, str(tmp_path / "a/other")),
        )
    (tmp_path / "a").rename(tmp_path / "b")
    assert (
        get_stored_value(read_dataset(Dataset(spark, str(tmp_path / "b/other")))) == 2
    )


def test_object_store_release_does_not_rename_directories(
    spark, workspace, monkeypatch
):
    monkeypatch.setattr(files, "moves_in_one_step", lambda *_: False)
    path = workspace.path("lake")
    first_version_df = write_lake(process_trips(records(spark, trip(JANUARY))), path)

    write_lake(process_trips(records(spark, trip(FEBRUARY), trip())), path)
    incremental.append_new_trips(records(spark, trip(), trip(vendor_id=2)), path)

    assert (
        first_version_df.count() == 1
        and query_lake(spark, "SELECT * FROM trips", {"trips": path}).count() == 3
    )
    roll_back(Dataset(spark, path))
    assert open_lake(spark, path).read().count() == 1


def test_externally_written_lake_can_be_read_and_overwritten(spark, workspace):
    path = workspace.path("lake")
    process_trips(records(spark, trip(JANUARY))).write.partitionBy(
        *MONTH_PARTITION_COLUMNS
    ).parquet(path)
    assert open_lake(spark, path).read().count() == 1

    write_lake(process_trips(records(spark, trip(FEBRUARY))), path)

    assert [row.pickup_month for row in spark.read.parquet(path).collect()] == [2]


@pytest.mark.parametrize("failing", ["processed", "peak_hours"])
def test_failed_write_tasks_leave_lake_and_reports_unchanged(
    spark, tmp_path, monkeypatch, failing
):
    zone_paths = [str(tmp_path / zone) for zone in ("raw", "processed", "curated")]
    original_write = releases.write_counted

    def fail_while_writing(df, path, *args):
        failing_predicate = F.assert_true(
            F.monotonically_increasing_id() < 0, "disk full"
        ).isNull()
        return original_write(
            df.filter(failing_predicate) if Path(path).parent.name == failing else df,
            path,
            *args,
        )

    def count_trips_from_parquet():
        paths = {
            "lake": zone_paths[1],
            **{name: f"{zone_paths[2]}/{name}" for name in DATASETS},
        }
        return count_trips_per_dataset(
            {name: spark.read.parquet(path) for name, path in paths.items()}
        )

    write_parquet_file(tmp_path / "raw/a.parquet", [trip(JANUARY)], RAW_TRIPS)
    publishing.refresh_lake(spark, *zone_paths)
    write_parquet_file(tmp_path / "raw/b.parquet", [trip(FEBRUARY)], RAW_TRIPS)
    files_before = set(tmp_path.rglob("*.parquet"))

    with monkeypatch.context() as patch, pytest.raises(Exception, match="disk full"):
        patch.setattr(releases, "write_counted", fail_while_writing)
        publishing.refresh_lake(spark, *zone_paths)

    assert (
        count_trips_from_parquet() == {1}
        and set(tmp_path.rglob("*.parquet")) == files_before
    )
    publishing.refresh_lake(spark, *zone_paths)
    assert count_trips_from_parquet() == {2}


def test_full_load_is_atomic_with_non_persistent_catalog(
    spark, job, tmp_path, monkeypatch
):
    job = replace(job, curated=str(tmp_path / "curated"))

    def count_trips_in_new_session():
        spark.sql(f"DROP TABLE {job.database}.trips")
        session = spark.newSession()
        return count_trips_per_dataset(
            job.read(session)
            | {"view": session.table(f"{job.database}.vw_daily_revenue")}
        )

    write_parquet_file(f"{job.raw}/a.parquet", [trip(JANUARY)], RAW_TRIPS)
    job.run(spark)
    publish_views(spark, job.database, job.table)
    write_parquet_file(f"{job.raw}/b.parquet", [trip(FEBRUARY)], RAW_TRIPS)

    for crash_point, expected in [
        ((EtlJob, "write_reports"), 1),
        ((catalog, "_alter"), 2),
    ]:
        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            patch.setattr(*crash_point, stop)
            job.run(spark)
        assert (
            count_trips_per_dataset(job.read(spark))
            == count_trips_in_new_session()
            == {expected}
        )

    replace(job, source="nowhere").roll_back(spark)
    assert count_trips_in_new_session() == {1}


def test_load_with_missing_raw_file_is_rejected_despite_higher_total(
    spark, job, tmp_path
):
    job, raw_dir = replace(job, max_loss_percent=25), Path(job.raw)
    write_parquet_file(
        raw_dir / "first", [trip(JANUARY, seconds) for seconds in (60, 120)], RAW_TRIPS
    )
    write_parquet_file(
        raw_dir / "second",
        [trip(JANUARY, seconds) for seconds in (180, 240)],
        RAW_TRIPS,
    )
    job.run(spark)
    versions_before = set(tmp_path.glob("lake/_versions/processed/*"))
    (raw_dir / "second").unlink()
    write_parquet_file(
        raw_dir / "later",
        [trip(FEBRUARY, 60 * minutes) for minutes in range(1, 10)],
        RAW_TRIPS,
    )

    with pytest.raises(LoadRejectedError, match="over 25% .* 2025-01-05 from 4 to 2$"):
        job.run(spark)

    assert (
        count_trips_per_dataset(job.read(spark)) == {4}
        and set(tmp_path.glob("lake/_versions/processed/*")) == versions_before
    )
    assert replace(job, max_loss_percent=50).run(spark).table_records == 11
