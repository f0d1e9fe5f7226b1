"""Tests for type widening, ingestion and table discovery on mixed-schema raw files. Some are corrupted on purpose."""

from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.types import DataType, StructType

from kerbside.jobs.intake import take_in
from kerbside.operators.widening import widen_type
from kerbside.plans.sandbox import new_database_name
from kerbside.schemas import RAW_TRIPS, RIDES
from kerbside.sources import catalog, footers
from kerbside.sources.discovery import discover_table
from kerbside.sources.layouts import FileConflictError
from kerbside.sources.raw import DateRangeSource, query_lake, read_raw
from tests.compare import collect_rows
from tests.made_up import write_parquet_file, ride, trip
from tests.stored import list_data_files, unreadable


def write_parquet_rows(path: Path, ddl: str, *rows: tuple) -> None:
    schema = StructType.fromDDL(ddl)
    write_parquet_file(path, [dict(zip(schema.names, row)) for row in rows], schema)


@pytest.mark.parametrize(
    "one, other, expected",
    [
        ("int", "bigint", "bigint"),
        ("tinyint", "smallint", "smallint"),
        ("bigint", "double", "double"),
        ("int", "float", "double"),
        ("decimal(10,2)", "decimal(6,4)", "decimal(12,4)"),
        ("bigint", "decimal(10,2)", "decimal(22,2)"),
        ("void", "string", "string"),
        ("date", "timestamp_ntz", "timestamp_ntz"),
        ("decimal(38,0)", "decimal(3,2)", None),
        ("double", "string", None),
        ("timestamp", "timestamp_ntz", None),
    ],
)
def test_widen_type_returns_common_type(spark, one, other, expected):
    one = DataType.fromDDL(one)
    other = DataType.fromDDL(other)
    assert (
        widen_type(one, other)
        == widen_type(other, one)
        == (expected and DataType.fromDDL(expected))
    )


def test_read_raw_merges_schemas_with_different_types(spark, tmp_path):
    write_parquet_rows(
        tmp_path / "a [1]/a+b %20.parquet",
        "n bigint, fare decimal(5,2)",
        (2**40, Decimal("1.25")),
    )
    write_parquet_rows(
        tmp_path / "b.parquet", "FARE int, n double, note string", (3, 1.5, "x")
    )

    df = read_raw(spark, str(tmp_path))

    assert df.dtypes == [("n", "double"), ("fare", "decimal(12,2)"), ("note", "string")]
    assert sorted(collect_rows(df)) == [(1.5, 3, "x"), (2.0**40, Decimal("1.25"), None)]


def test_query_lake_widens_types_and_keeps_partition_columns(spark, tmp_path):
    write_parquet_rows(
        tmp_path / "depot=07/january",
        "at timestamp_ntz, n bigint",
        (datetime(2025, 1, 5), 1),
    )
    write_parquet_rows(
        tmp_path / "depot=x/march",
        "at timestamp_ntz, N double, note string",
        (datetime(2025, 3, 5), 1.5, "a"),
    )

    def run_query(source):
        return query_lake(
            spark, "SELECT depot, n, note FROM trips ORDER BY n", {"trips": source}
        )

    january_df = run_query(
        DateRangeSource(str(tmp_path), "at", date(2025, 1, 1), date(2025, 1, 31))
    )

    assert collect_rows(run_query(str(tmp_path))) == [
        ("07", 1.0, None),
        ("x", 1.5, "a"),
    ]
    assert (
        collect_rows(january_df) == [("07", 1.0, None)]
        and january_df.dtypes == run_query(str(tmp_path)).dtypes
    )
    assert [file.name for file in list_data_files(january_df)] == ["january"]


def test_full_load_deduplicates_across_files_with_different_types(spark, job):
    widened_schema = StructType.fromDDL(
        RAW_TRIPS.toDDL().replace("passenger_count BIGINT", "passenger_count DOUBLE")
    )
    write_parquet_file(
        f"{job.raw}/a.parquet", [trip(), trip(passenger_count=2)], RAW_TRIPS
    )
    write_parquet_file(
        f"{job.raw}/b.parquet", [trip(), trip(passenger_count=3)], widened_schema
    )

    assert job.run(spark) == (4, 3, 3)

    for df in job.read(spark).values():
        assert sorted(collect_rows(df.select("passenger_count"))) == [(1,), (2,), (3,)]


def test_type_conflict_error_lists_column_and_mismatched_files(spark, tmp_path):
    for i in range(25):
        write_parquet_rows(
            tmp_path / f"{i:02d}.parquet", "fare string" if i < 12 else "fare double"
        )
    with pytest.raises(
        FileConflictError,
        match=r"^fare is string instead of double in \S+/00.parquet, .* and 2 more$",
    ):
        read_raw(spark, str(tmp_path))


@pytest.mark.parametrize(
    "schemes", [footers.RANGED_SCHEMES, {}], ids=["ends of files", "through Spark"]
)
def test_intake_classifies_each_file_by_content(spark, tmp_path, monkeypatch, schemes):
    monkeypatch.setattr(footers, "RANGED_SCHEMES", schemes)
    raw_dir = tmp_path / "raw é+"
    expected_ddl = "n bigint, fare double, flag string"
    filler_rows = [(i, i / 7, "N") for i in range(500)]
    for name, (ddl, *rows) in {
        "ok": (expected_ddl, (1, 1.0, "Y"), (1, 1.0, "Y")),
        "more": ("flag string, other int, fare double, n bigint", ("N", 0, 2.0, 2)),
        "none": (expected_ddl,),
        "wider": ("n double, fare double, flag string", (2.5, 3.0, None)),
        "narrower": ("n int, fare int, flag int", (4, 4, 0)),
        "upper": ("N bigint, Fare double, flag string", (5, 5.0, "Y")),
        "lacking": ("n bigint", (6,)),
        "text": ("n bigint, FARE string, flag string", (7, "7.0", "Y")),
        **dict.fromkeys(
            ("cut", "torn", "footer", "tiny", "void"), (expected_ddl, *filler_rows)
        ),
    }.items():
        write_parquet_rows(raw_dir / name, ddl, *rows)
    valid_bytes = (raw_dir / "cut").read_bytes()
    corrupted = {
        "cut": valid_bytes[:2000],
        "torn": valid_bytes[:4] + bytes(99) + valid_bytes[103:],
        "tiny": b"P",
        "void": b"",
    }
    for name, content in (
        corrupted | {"footer": bytes(len(valid_bytes) - 8) + valid_bytes[-8:]}
    ).items():
        (raw_dir / name).write_bytes(content)
    contents_before = {file: file.read_bytes() for file in raw_dir.iterdir()}

    for _ in range(2):
        intake = take_in(
            spark,
            str(raw_dir),
            StructType.fromDDL(expected_ddl),
            str(tmp_path / "intake"),
        )

    report = {row.file.rpartition("/")[2]: row for row in intake.report.collect()}
    assert {
        name: (row.status, row.conflict_column, row.loaded_rows)
        for name, row in report.items()
    } == {
        "ok": ("ok", None, 2),
        "more": ("ok", None, 1),
        "none": ("ok", None, 0),
        "text": ("conflict", "fare", 0),
        **dict.fromkeys(
            ("wider", "narrower", "upper", "lacking"), ("adapted", None, 1)
        ),
        **dict.fromkeys(
            ("cut", "torn", "footer", "tiny", "void"), ("unreadable", None, 0)
        ),
    }
    assert all(bool(row.reason) == (row.status != "ok") for row in report.values())
    assert (
        report["lacking"].reason == "fare is missing, flag is missing"
        and intake.set_aside().count() == 6
    )
    assert sorted(
        (*row[:3], row[3].rpartition("/")[2]) for row in collect_rows(intake.rows)
    ) == [
        *[(1.0, 1.0, "Y", "ok")] * 2,
        (2.0, 2.0, "N", "more"),
        (2.5, 3.0, None, "wider"),
        (4.0, 4.0, "0", "narrower"),
        (5.0, 5.0, "Y", "upper"),
        (6.0, None, None, "lacking"),
    ]
    assert {file: file.read_bytes() for file in raw_dir.iterdir()} == contents_before


def test_intake_loads_no_rows_from_partially_readable_file(spark, tmp_path):
    df = spark.range(50_000, numPartitions=1)
    df.write.option("compression", "none").option(
        "parquet.block.size", 100_000
    ).parquet(str(tmp_path / "whole"))
    content = bytearray(next(tmp_path.glob("whole/*.parquet")).read_bytes())
    content[len(content) * 9 // 10] ^= 1
    write_parquet_rows(tmp_path / "raw/good", "id bigint", (-1,))
    (tmp_path / "raw/flipped").write_bytes(content)

    intake = take_in(
        spark,
        str(tmp_path / "raw"),
        StructType.fromDDL("id bigint"),
        str(tmp_path / "intake"),
    )

    [rejected] = intake.set_aside().collect()
    assert rejected.reason.endswith(
        "of 50000 rows could be read"
    ) and not rejected.reason.startswith("only 0")
    assert [row.id for row in intake.rows.collect()] == [-1]


class TestDiscovery:
    @pytest.fixture
    def name(self, workspace):
        return f"{new_database_name(workspace)}.rides"

    def test_discovers_new_partitions_and_columns_idempotently(
        self, spark, name, tmp_path
    ):
        table_dir = tmp_path / "zone=raw" / "rides"
        write_parquet_file(table_dir / "year=2024/month=12/a.parquet", [ride()], RIDES)
        assert discover_table(spark, str(table_dir), name).rows.count() == 1

        write_parquet_file(
            table_dir / "year=__HIVE_DEFAULT_PARTITION__/month=1/a.parquet",
            [ride()],
            RIDES,
        )
        write_parquet_file(
            table_dir / "year=2025/month=1/a.parquet",
            [{"surge": 1.5}],
            pa.schema([("surge", pa.float64())]),
        )
        assert discover_table(spark, str(table_dir), name)[1:] == (
            2,
            [("surge", None, "double", "added", None)],
        )
        rides, opened_files, changes = discover_table(spark, str(table_dir), name)

        assert (opened_files, changes) == (0, [])
        assert catalog.get_table_metadata(spark, name)["partition_columns"] == [
            "year",
            "month",
        ]
        assert Counter(
            collect_rows(rides.select("year", "month", "platform", "surge"))
        ) == Counter(
            [(2024, 12, "PF-A", None), (None, 1, "PF-A", None), (2025, 1, None, 1.5)]
        )
        assert all(str(table_dir) in file for file in rides.inputFiles())

    def test_skips_known_files_even_after_table_is_dropped(self, spark, name, tmp_path):
        write_parquet_rows(tmp_path / "monday/a", "n int, old string", (1, "x"))
        discover_table(spark, str(tmp_path), name)
        spark.sql(f"DROP TABLE {name}")
        write_parquet_rows(tmp_path / "tuesday/b", "n int", (2,))

        with unreadable(tmp_path / "monday/a"):
            result = discover_table(spark, str(tmp_path), name)

        assert result.opened_files == 1 and sorted(collect_rows(result.rows)) == [
            (1, "x"),
            (2, None),
        ]

    def test_widens_compatible_types_and_reports_conflicts_until_fixed(
        self, spark, name, tmp_path
    ):
        def discover_changes():
            changes = discover_table(spark, str(tmp_path), name).changes
            return sorted(
                (*change[:4], change.files.rpartition("/")[2]) for change in changes
            )

        write_parquet_rows(tmp_path / "day=1/a", "n int, fare double", (1, 1.5))
        discover_table(spark, str(tmp_path), name)
        write_parquet_rows(tmp_path / "day=2/b", "n bigint, fare int", (2**40, 2))
        write_parquet_rows(tmp_path / "day=3/c", "fare string", ("3.5",))
        conflict = ("fare", "double", "string", "conflict", "c")

        assert discover_changes() == [
            ("fare", "double", "int", "fits", "b"),
            conflict,
            ("n", "int", "bigint", "widened", "b"),
        ]
        assert discover_changes() == [conflict]
        write_parquet_rows(tmp_path / "day=3/c", "fare double", (3.5,))
        assert discover_changes() == []
        assert collect_rows(spark.table(name).orderBy("day")) == [
            (1, 1.5, 1),
            (2**40, 2.0, 2),
            (None, 3.5, 3),
        ]

    def test_refuses_to_overwrite_unrelated_table(self, spark, table, tmp_path):
        write_parquet_file(tmp_path / "a.parquet", [ride()], RIDES)
        with pytest.raises(ValueError, match="exists already"):
            discover_table(spark, str(tmp_path), table)
