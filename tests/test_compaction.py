"""Tests that compaction rewrites exactly the files that need it."""

import random
from collections import Counter
from datetime import datetime
from itertools import permutations
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from kerbside.analytics import reports
from kerbside.jobs import incremental, upkeep
from kerbside.operators import binning
from kerbside.operators.conform import to_facts
from kerbside.operators.enrichment import process_trips
from kerbside.operators.layout import files_are_sorted, files_overlap
from kerbside.plans import inputs
from kerbside.plans.sandbox import TRIP_TABLE, new_database_name
from kerbside.schemas import FACT_SORT_KEYS
from kerbside.sources import catalog, files, releases, swaps, warehouse
from kerbside.sources.compaction import (
    compact,
    compact_partitioned_table,
    compact_table,
)
from kerbside.sources.lake import open_lake, write_lake
from kerbside.sources.listing import FileMetadataCache
from kerbside.sources.versions import Dataset
from tests.compare import collect_rows
from tests.made_up import records, trip
from tests.stops import (
    SimulatedCrash,
    simulate_catalog_restart,
    stop,
    crash_at_each_step,
)
from tests.stored import assert_files_sorted, list_data_files, unreadable

# Each synthetic row is about 1 KB, so a file needs about 20 rows to clear the small-file threshold.
TARGET_BYTES = 40_000


def write_files(directory: Path, keys_by_name: dict[str, list]) -> None:
    directory.mkdir(parents=True)
    for name, keys in keys_by_name.items():
        padding = [
            random.Random(f"{directory.name} {name} {i}").randbytes(1000)
            for i in range(len(keys))
        ]
        arrow_table = pa.table(
            {
                "key": pa.array(keys, pa.int32()),
                "filling": pa.array(padding, pa.binary()),
            }
        )
        pq.write_table(
            arrow_table, directory / f"{name}.parquet", write_statistics=False
        )


def read_files(directory: Path, column: str = "key") -> dict[str, list]:
    return {
        file.stem: pq.ParquetFile(file).read()[column].to_pylist()
        for file in directory.glob("*.parquet")
    }


def assert_clustered(directory: Path) -> None:
    keys_per_file = [
        [-1 if key is None else key for key in keys]
        for keys in read_files(directory).values()
    ]
    assert all(keys == sorted(keys) for keys in keys_per_file)
    assert not any(
        left[0] < key < left[-1]
        for left, right in permutations(keys_per_file, 2)
        for key in right
    )


def test_rewrites_only_files_needing_compaction(spark, tmp_path):
    base_files = {
        name: list(range(start, start + 30))
        for name, start in zip("abcd", (100, 200, 300, 400))
    }
    # Per directory: (files added to the base files, files expected to be retained, expected final file count).
    cases = {
        "nothing": ({}, "abcd", 4),
        "one small": ({"x": [150]}, "abcdx", 5),
        "small at the end": ({"x": [500], "y": [501, 502], "z": [429]}, "abcd", 5),
        "small in two gaps": (
            {"w": [1], "x": [2, 100], "y": [250], "z": [251]},
            "abcd",
            6,
        ),
        "late on two dates": ({"x": [105, 405]}, "bc", 4),
        "unsorted": ({"x": list(range(530, 500, -1))}, "abcd", 5),
        "wrong clocks": ({"x": [None, 1, 999]}, "bc", 4),
        "without rows": ({"x": []}, "abcd", 4),
        "busy key": (
            {"v": [500] * 30, "w": [500] * 30, "x": [500], "y": [500]},
            "abcdvw",
            7,
        ),
    }
    for name, (extra_files, _, _) in cases.items():
        write_files(tmp_path / "table" / name, base_files | extra_files)

    result = compact(Dataset(spark, str(tmp_path / "table")), ["key"], TARGET_BYTES)

    for name, (extra_files, retained, file_count) in cases.items():
        after = read_files(tmp_path / "table" / name)
        assert (
            "".join(sorted(after.keys() & (base_files | extra_files))),
            len(after),
        ) == (retained, file_count), name
        assert Counter(sum(after.values(), [])) == Counter(
            sum((base_files | extra_files).values(), [])
        ), name
        assert_clustered(tmp_path / "table" / name)
    assert result.files_rewritten == result.files_before - sum(
        len(case[1]) for case in cases.values()
    )
    assert (
        compact(
            Dataset(spark, str(tmp_path / "table")), ["key"], TARGET_BYTES
        ).files_rewritten
        == 0
    )


def test_incremental_run_reads_only_new_modified_or_rewritten_files(spark, tmp_path):
    directory = tmp_path / "table"
    write_files(
        directory,
        {
            name: list(range(start, start + 30))
            for name, start in zip("abcd", (100, 200, 300, 400))
        },
    )
    dataset = Dataset(spark, str(directory))
    schema = spark.read.parquet(str(directory)).schema
    assert compact(dataset, ["key"], TARGET_BYTES, schema=schema).files_rewritten == 0
    write_files(tmp_path / "later", {"late": [205], "d": list(range(430, 400, -1))})
    for file in (tmp_path / "later").iterdir():
        (directory / file.name).write_bytes(file.read_bytes())

    with unreadable(directory / "a.parquet", directory / "c.parquet"):
        assert compact(dataset, ["key"], TARGET_BYTES, schema=schema) == (
            5,
            4,
            121,
            121,
            3,
        )

    assert_clustered(directory)


def test_rereads_file_with_partially_cached_keys(spark, tmp_path, monkeypatch):
    write_files(tmp_path / "table", {"a": list(range(30))})
    dataset = Dataset(spark, str(tmp_path / "table"))
    original_add = FileMetadataCache.add
    with monkeypatch.context() as patch:
        patch.setattr(
            FileMetadataCache,
            "add",
            lambda cache, df, listing: original_add(cache, df.limit(15), listing),
        )
        compact(dataset, ["key"], TARGET_BYTES)

    assert [compact(dataset, ["key"], TARGET_BYTES) for _ in range(2)] == [
        (1, 1, 30, 30, 0)
    ] * 2


def test_clusters_random_layouts_without_increasing_file_count(spark, tmp_path):
    directories = [tmp_path / "table" / f"case={case_id}" for case_id in range(30)]
    rng = random.Random(0)
    for directory in directories:
        keys = sorted(
            rng.choices(
                [*range(0, 60, rng.choice([1, 9])), *[rng.randrange(60)] * 9], k=150
            )
        )
        base_files = {
            f"h{start}": keys[start : start + 25]
            for start in range(0, 150, 25)
            if rng.random() < 0.8
        }
        appends = [
            rng.choices(range(65), k=rng.choice([1, 1, 2, 3, 30]))
            for _ in range(rng.randint(1, 4))
        ]
        write_files(
            directory,
            base_files
            | {
                f"s{n}": rng.choice([sorted, list])(batch)
                for n, batch in enumerate(appends)
            },
        )
    snapshots = [read_files(directory, "filling") for directory in directories]

    result = compact(Dataset(spark, str(tmp_path / "table")), ["key"], TARGET_BYTES)

    for directory, before in zip(directories, snapshots):
        after = read_files(directory, "filling")
        assert len(after) <= len(before) and sorted(sum(after.values(), [])) == sorted(
            sum(before.values(), [])
        )
        assert_clustered(directory)
    assert (
        result.rows_after == result.rows_before
        and 0 < result.files_rewritten < result.files_before
    )


def test_distributes_duplicate_rows_evenly_across_files(spark, tmp_path):
    duplicates_df = spark.range(0, 8000, numPartitions=20).selectExpr("7 AS key")
    duplicates_df.write.parquet(str(tmp_path / "table"))
    total_bytes = sum(file.stat().st_size for file in tmp_path.glob("table/*.parquet"))

    compact(Dataset(spark, str(tmp_path / "table")), ["key"], total_bytes * 2 // 7)

    assert list(map(len, read_files(tmp_path / "table").values())) == pytest.approx(
        [2000] * 4, rel=0.1
    )


def test_compacts_only_fragmented_table_partitions(spark, workspace):
    table = f"{new_database_name(workspace)}.by_part"
    spark.sql(
        f"CREATE TABLE {table} (key BIGINT, part STRING) USING parquet PARTITIONED BY (part)"
    )
    spark.sql(f"INSERT INTO {table} SELECT id, 'fine' FROM range(0, 5, 1, 1)")
    base_files = list_data_files(spark.table(table))
    spark.sql(
        f"INSERT INTO {table} SELECT -id, if(id % 2 = 0, 'a/b c', NULL) FROM range(0, 30, 1, 3)"
    )
    rows = Counter(collect_rows(spark.table(table)))

    assert compact_table(spark, table, sort_by=["key"]) == (7, 3, 35, 35, 6)

    assert Counter(collect_rows(spark.table(table))) == rows and set(base_files) < set(
        list_data_files(spark.table(table))
    )


def test_compacts_only_lake_partitions_with_appends(spark, workspace):
    path = workspace.path("lake")
    [july_file] = list_data_files(
        write_lake(process_trips(records(spark, trip())), path)
    )
    for day in (9, 5):
        incremental.append_new_trips(records(spark, trip(datetime(2025, 1, day))), path)
    rows = Counter(collect_rows(open_lake(spark, path).read()))

    assert compact_partitioned_table(open_lake(spark, path))[:2] == (3, 2)

    assert Counter(
        collect_rows(open_lake(spark, path).read())
    ) == rows and july_file in list_data_files(spark.read.parquet(path))
    assert_files_sorted(spark.read.parquet(path))


def test_file_swap_crash_at_any_step_never_loses_or_duplicates_rows(
    spark, workspace, table, monkeypatch
):
    facts_df = to_facts(
        process_trips(records(spark, *(trip(vendor_id=vendor) for vendor in range(4))))
    ).repartition(2)
    facts_df.write.insertInto(table)
    dataset = Dataset.of_table(spark, table)
    rows = Counter(collect_rows(facts_df))

    def run_swap():
        old_files, new_files = (
            map(str, list_data_files(df))
            for df in (spark.table(table), workspace.store(facts_df))
        )
        swaps.swap_files(dataset, dataset.folder(), old_files, new_files)

    for steps in crash_at_each_step(monkeypatch, run_swap):
        assert Counter(collect_rows(spark.newSession().table(table))) == rows, steps
        simulate_catalog_restart(spark, table)
        assert (
            Counter(collect_rows(spark.table(table)))
            == Counter(collect_rows(swaps.read_dataset(dataset)))
            == rows
        ), steps
        assert (
            Counter(collect_rows(spark.read.parquet(swaps.recover(dataset)))) == rows
        ), steps
    assert steps > 10


class TestWarehouseTable:
    @pytest.fixture
    def rows(self, spark, table, awkward_data):
        """Insert every row twice across many unsorted files and return a Counter of the table's rows."""
        facts_df = inputs.facts(spark, awkward_data)
        facts_df.union(facts_df).repartition(12).write.insertInto(table)
        return Counter(collect_rows(spark.table(table)))

    def test_preserves_rows_metadata_and_views_and_is_idempotent(
        self, spark, workspace, table, rows
    ):
        view = reports.publish_views(spark, workspace.name, TRIP_TABLE)[0]
        view_rows = collect_rows(spark.table(view))
        metadata = catalog.get_table_metadata(spark, table)
        column_types = catalog.get_declared_types(spark, table)

        assert compact_table(spark, table) == (12, 1, rows.total(), rows.total(), 12)

        assert Counter(collect_rows(spark.table(table))) == rows
        assert_files_sorted(spark.table(table))
        assert collect_rows(spark.table(view)) == view_rows
        assert (
            catalog.get_table_metadata(spark, table),
            catalog.get_declared_types(spark, table),
        ) == (metadata, column_types)
        compacted_files = list_data_files(spark.table(table))
        compact_table(spark, table)
        assert list_data_files(spark.table(table)) == compacted_files

    @pytest.mark.parametrize("pieces", [2, 3])
    def test_merges_small_files_and_splits_only_when_forced(
        self, spark, table, city_data, pieces
    ):
        inputs.facts(spark, city_data).repartition(pieces).write.insertInto(table)
        assert compact_table(spark, table)[:2] == (pieces, 1)
        total_bytes = sum(
            file.stat().st_size for file in list_data_files(spark.table(table))
        )
        assert compact_table(
            spark, table, target_bytes=total_bytes * 2 // 7, force=True
        )[:2] == (1, 4)

    def test_reclusters_overlapping_sorted_files_without_increasing_file_count(
        self, spark, table, city_data
    ):
        inputs.facts(spark, city_data).repartition(3).sortWithinPartitions(
            *FACT_SORT_KEYS
        ).write.insertInto(table)
        assert files_are_sorted(spark.table(table), FACT_SORT_KEYS) and files_overlap(
            spark.table(table), FACT_SORT_KEYS
        )
        total_bytes = sum(
            file.stat().st_size for file in list_data_files(spark.table(table))
        )

        assert compact_table(spark, table, target_bytes=total_bytes // 5)[:2] == (3, 3)

        assert warehouse.is_clustered(spark, table)

    def test_sorts_single_unsorted_file(self, spark, table, awkward_data):
        inputs.facts(spark, awkward_data).repartition(1).write.insertInto(table)
        assert not files_are_sorted(spark.table(table), FACT_SORT_KEYS)

        upkeep.maintain_table(spark, table)

        assert_files_sorted(spark.table(table))
        assert files_are_sorted(spark.table(table), FACT_SORT_KEYS)

    def test_row_count_mismatch_or_crash_leaves_table_intact(
        self, spark, table, rows, monkeypatch
    ):
        original_write = releases.write_counted
        with monkeypatch.context() as patch, pytest.raises(
            RuntimeError, match="rows instead of"
        ):
            patch.setattr(
                releases,
                "write_counted",
                lambda df, *args: original_write(df.filter("vendor_id = 1"), *args),
            )
            compact_table(spark, table)
        assert Counter(collect_rows(spark.table(table))) == rows
        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            patch.setattr(files, "move", stop)
            compact_table(spark, table)
        assert Counter(collect_rows(spark.table(table))) == rows

        assert compact_table(spark, table).files_after == 1
        assert Counter(collect_rows(spark.table(table))) == rows


def test_writes_each_output_file_in_separate_task(spark, tmp_path, monkeypatch):
    for month in (1, 2):
        write_files(
            tmp_path / f"data/month={month}",
            {f"f{n}": list(range(n, 150, 10))[::-1] for n in range(10)},
        )
    original_write = releases.write_counted
    bin_assignments = []

    def spy_on_write(df, *args):
        bin_assignments.extend(
            df.selectExpr("spark_partition_id()", *binning.BIN_COLUMNS)
            .distinct()
            .collect()
        )
        return original_write(df, *args)

    monkeypatch.setattr(releases, "write_counted", spy_on_write)
    result = compact(Dataset(spark, str(tmp_path / "data")), ["key"], TARGET_BYTES)

    assert result.rows_after == 300 and result.files_after >= 8
    assert (
        len({partition_id for partition_id, *_ in bin_assignments})
        == len(bin_assignments)
        == result.files_after
    )


def test_row_limit_splits_highly_compressible_data_across_tasks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(binning, "ROWS_PER_PARTITION", 50, raising=False)
    write_files(
        tmp_path / "data", {f"f{n}": list(range(n, 200, 10))[::-1] for n in range(10)}
    )
    dataset = Dataset(spark, str(tmp_path / "data"))

    compact(dataset, ["key"], 100 * TARGET_BYTES)

    assert [len(keys) for keys in read_files(tmp_path / "data").values()] == [50] * 4
    assert_clustered(tmp_path / "data")
    assert compact(dataset, ["key"], 100 * TARGET_BYTES).files_rewritten == 0
