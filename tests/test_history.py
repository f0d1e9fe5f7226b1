"""Tests for release history: listing, time travel reads, and diffs."""

import random
from collections import Counter
from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from kerbside.jobs import review, upkeep
from kerbside.operators.changes import compare_groups, row_changes
from kerbside.operators.enrichment import process_trips
from kerbside.sources import files
from kerbside.sources.history import list_releases, read_release, get_release_as_of
from kerbside.sources.lake import write_lake
from kerbside.sources.raw import AsOfSource, query_lake
from kerbside.sources.releases import Release, roll_back
from kerbside.sources.versions import Dataset
from tests.compare import collect_rows
from tests.made_up import records, trip
from tests.stops import crash_at_each_step


@pytest.fixture
def dataset(spark, tmp_path):
    return Dataset(spark, str(tmp_path / "numbers"))


def publish(dataset: Dataset, *exprs: str) -> None:
    with Release(dataset.spark) as release:
        release.stage(
            dataset, dataset.spark.range(1, numPartitions=1).selectExpr(*exprs)
        )


@pytest.mark.parametrize("moves", [True, False])
def test_each_release_retains_its_schema_after_rollback(dataset, monkeypatch, moves):
    monkeypatch.setattr(files, "moves_in_one_step", lambda *_: moves)
    assert list_releases(dataset) == []
    publish(dataset, "1 AS n")
    publish(dataset, "2 AS n", "'new' AS note")
    roll_back(dataset)

    history = [
        (release.number, release.restores, release.in_force, release.readable)
        for release in list_releases(dataset)
    ]

    assert history == [
        (3, 1, True, True),
        (2, None, False, True),
        (1, None, False, True),
    ]
    assert [collect_rows(read_release(dataset, number)) for number in (1, 2, 3)] == [
        [(1,)],
        [(2, "new")],
        [(1,)],
    ]
    with pytest.raises(ValueError, match="no release 4"):
        read_release(dataset, 4)


def test_sql_reads_dataset_as_of_timestamp(spark, dataset):
    timestamps = [datetime.now(timezone.utc)]
    for number in (1, 2):
        publish(dataset, f"{number} AS n")
        timestamps.append(datetime.now())

    sources = {
        "earlier": AsOfSource(dataset.path, timestamps[1]),
        "later": AsOfSource(dataset.path, timestamps[2]),
    }

    assert collect_rows(
        query_lake(spark, "SELECT n, (SELECT n FROM later) AS m FROM earlier", sources)
    ) == [(1, 2)]
    with pytest.raises(ValueError, match="no release yet"):
        get_release_as_of(dataset, timestamps[0])


def test_read_release_raises_when_files_are_deleted(dataset, monkeypatch):
    for number in (1, 2):
        publish(dataset, f"{number} AS n")
    deleted_paths = dataset.superseded(keep=0)
    original_exists = files.exists
    monkeypatch.setattr(
        files,
        "exists",
        lambda spark, path: path not in deleted_paths and original_exists(spark, path),
    )

    assert [release.readable for release in list_releases(dataset)] == [True, False]
    with pytest.raises(ValueError, match="deleted"):
        read_release(dataset, 1)


def test_crash_at_any_publish_step_preserves_release_contents(dataset, monkeypatch):
    publish(dataset, "-1 AS n")
    expected, run_ids = {1: [(-1,)]}, iter(range(100))
    for run_id in crash_at_each_step(
        monkeypatch, lambda: publish(dataset, f"{next(run_ids)} AS n")
    ):
        expected.setdefault(dataset.current().number, [(run_id,)])
        assert {
            release.number: collect_rows(read_release(dataset, release.number))
            for release in list_releases(dataset)
        } == expected
    assert len(expected) > 2


def test_row_changes_match_multiset_difference(spark):
    rng = random.Random(0)
    before = [
        (rng.choice([None, *range(30)]), *rng.choices([None, 1, 2], k=2))
        for _ in range(200)
    ]
    after = [row for row in before if rng.random() > 0.05] + rng.choices(before, k=8)
    # Edge cases: a value moved to a null column, values swapped between rows, and a heavily duplicated row.
    before += [(40, 1, None), (41, 1, 1), (41, 2, 2), *[(42, 1, 1)] * 300]
    after += [
        (40, None, 1),
        (41, 1, 2),
        (41, 2, 1),
        *[(42, 2, 2)] * 300,
        (43, None, None),
    ]
    snapshots = [
        spark.createDataFrame(rows, "key int, `a.b` int, c int")
        for rows in (before, after)
    ]
    count_deltas = Counter(after)
    count_deltas.subtract(before)
    expected = {row: delta for row, delta in count_deltas.items() if delta}

    assert {
        row[:3]: row[3] for row in collect_rows(row_changes(*snapshots))
    } == expected
    groups = compare_groups(*snapshots, ["key"]).collect()
    assert (
        {group.key for group in groups if group.differs}
        == {row[0] for row in expected}
        < {g.key for g in groups}
    )


def test_added_or_widened_column_flags_only_rows_with_changed_values(spark):
    before_df = spark.sql("VALUES (1, 1), (2, 2) AS t(key, n)")
    after_df = spark.sql("VALUES (NULL, 1, 1D), ('x', 2, 2D) AS t(note, key, n)")
    assert set(collect_rows(row_changes(before_df, after_df))) == {
        (2, 2.0, None, -1),
        (2, 2.0, "x", 1),
    }
    assert sorted(collect_rows(compare_groups(before_df, after_df, ["key"]))) == [
        (1, 1, 1, False),
        (2, 1, 1, True),
    ]


def test_diff_releases_runs_row_level_diff_only_on_changed_days(
    spark, workspace, monkeypatch
):
    path, (unchanged, updated, deleted, inserted) = workspace.path("lake"), (
        trip(datetime(2025, 1, day)) for day in (1, 2, 3, 4)
    )
    write_lake(process_trips(records(spark, unchanged, updated, deleted)), path)
    with pytest.raises(ValueError, match="no earlier release"):
        review.diff_releases(workspace, path)
    write_lake(
        process_trips(
            records(spark, unchanged, updated | {"total_amount": 17.5}, inserted)
        ),
        path,
    )
    compared_row_counts = []

    def spy_row_changes(*snapshots):
        compared_row_counts.extend(snapshot.count() for snapshot in snapshots)
        return row_changes(*snapshots)

    monkeypatch.setattr(review, "row_changes", spy_row_changes)

    assert sorted(collect_rows(review.diff_releases(workspace, path).by_day())) == [
        (date(2025, 1, 1), 1, 1, 0, 0, 0),
        (date(2025, 1, 2), 1, 1, 1, 1, Decimal("2.50")),
        (date(2025, 1, 3), 1, 0, 0, 1, -15),
        (date(2025, 1, 4), 0, 1, 1, 0, 15),
    ]
    assert compared_row_counts == [2, 2]


def test_task_failure_preserves_previous_quarantine_output(spark, workspace):
    path = workspace.path("misfits")
    trips = process_trips(records(spark, trip(total_amount=1e12)))
    upkeep.quarantine_out_of_range_trips(trips, path)
    with pytest.raises(Exception, match="made-up failure"):
        upkeep.quarantine_out_of_range_trips(
            trips.withColumn("extra", F.raise_error("made-up failure").cast("double")),
            path,
        )
    assert (
        spark.read.parquet(path).count()
        == len(list_releases(Dataset(spark, path)))
        == 1
    )
