"""Tests for the CLI, run in-process with the test SparkSession."""

import json
from datetime import datetime

import pytest

from kerbside import cli
from kerbside.plans.registry import PLANS
from kerbside.schemas import DELIVERIES, RAW_TRIPS, RIDES
from tests.made_up import make_delivery, write_parquet_file, ride, trip

JANUARY = datetime(2025, 1, 5, 8)


@pytest.fixture
def run(spark, monkeypatch, capsys, tmp_path):
    """Provide a function that runs a CLI command and returns its stdout. ``@`` expands to ``tmp_path``."""
    session = spark.newSession()
    monkeypatch.setattr(cli, "build_session", lambda *_: session)

    def run_command(command, *extra_args):
        cli.main(
            [arg.replace("@", str(tmp_path)) for arg in [*command.split(), *extra_args]]
        )
        return capsys.readouterr().out

    return run_command


def test_time_travel_to_earlier_release(run, tmp_path):
    for name, start in (("a", JANUARY), ("b", datetime(2025, 3, 9))):
        write_parquet_file(tmp_path / f"raw/{name}.parquet", [trip(start)], RAW_TRIPS)
        run("refresh-lake --raw @/raw --processed @/processed --curated @/curated")
    _, first_release = map(json.loads, run("releases --path @/processed").splitlines())

    for options in ("", "--releases 1 2 --trips"):
        changes = run(f"changes --processed @/processed {options}")
        assert "2025-03-09" in changes and "2025-01-05" not in changes
    january_location = "raw --period tpep_pickup_datetime 2025-01-01 2025-01-31"
    for location in (
        f"processed --as-of {first_release['published_at']}",
        january_location,
    ):
        output = run(
            f"sql --location trips=@/{location}",
            "SELECT tpep_pickup_datetime FROM trips",
        )
        assert "2025-01-05" in output and "2025-03-09" not in output


def test_warehouse_commands_end_to_end(run, spark, tmp_path, workspace):
    table_args = f"--database {workspace.name} --table trips"
    write_parquet_file(
        tmp_path / "raw/a.parquet", [trip(), trip(), trip(passenger_count=0)], RAW_TRIPS
    )
    assert "payment_type_desc" in run(f"set-up {table_args} --location @/warehouse")

    counts = run(f"etl --job-name nightly --source @ --target @ {table_args}")
    assert json.loads(counts) == {
        "raw_records": 3,
        "clean_records": 1,
        "table_records": 1,
    }
    assert "2025-07-06" in run(f"maintain {table_args}")
    assert spark.table(f"{workspace.name}.vw_daily_revenue").first().total_revenue == 15

    write_parquet_file(
        tmp_path / "raw/late/b.parquet",
        [make_delivery(1, JANUARY, trip(JANUARY))],
        DELIVERIES,
    )
    run("append --raw @/raw/late --processed @/processed")
    assert json.loads(run("compact-lake --processed @/processed"))["rows_after"] == 2
    run("backfill --raw @/raw --processed @/processed --month 2025-01")
    mismatches = run(f"reconcile --processed @/processed {table_args}")
    assert "2025-01-05" in mismatches and "2025-07-06" not in mismatches

    assert "bad_passengers" in run(
        "quarantine --raw @/raw --kept @/kept --rejected @/rejected"
    )
    run(
        "correct --start-from @/raw/a.parquet --deliveries @/raw/late --trips @/corrected"
    )
    run("refresh-lake --raw @/raw --processed @/processed --curated @/curated")
    for directory in ("corrected", "curated/daily_revenue"):
        assert spark.read.parquet(str(tmp_path / directory)).count() == 2


def test_rolls_back_load_and_lists_superseded_directories(
    run, spark, tmp_path, workspace
):
    target_args = f"--target @ --database {workspace.name} --table trips"
    for vendor in (1, 2):
        write_parquet_file(
            tmp_path / f"raw/{vendor}.parquet", [trip(vendor_id=vendor)], RAW_TRIPS
        )
        run(f"etl --job-name nightly --source @ {target_args}")

    run(f"roll-back {target_args}")

    assert (
        spark.table(f"{workspace.name}.trips").count()
        == spark.read.parquet(f"{tmp_path}/processed").count()
        == 1
    )
    [superseded_path] = run(f"superseded --table {workspace.name}.trips").split()
    assert spark.read.parquet(superseded_path).count() == 2


def test_commands_on_raw_directories(run, spark, tmp_path, city_data):
    write_parquet_file(
        tmp_path / "raw/a.parquet", [trip(), trip(JANUARY, fare_amount=30.0)], RAW_TRIPS
    )
    write_parquet_file(tmp_path / "raw/b.parquet", [trip(JANUARY)], RAW_TRIPS)
    write_parquet_file(tmp_path / "rides/a.parquet", [ride(), ride()], RIDES)

    summary = run(
        "inventory --raw @/raw --inventory @/inventory --period 2025-01-01 2025-01-31 --output @/january"
    )
    assert (
        json.loads(summary) == {"new_files": 2}
        and spark.read.parquet(f"{tmp_path}/january").first()[0] == 2
    )
    assert "fare_amount" in run(
        "drift --history @/raw/a.parquet --deliveries @/raw/b.parquet --rows 1"
    )
    counts = run(
        f"load-services --metered @/raw --rides @/rides --zones {city_data}/city_zones.parquet --target @/all"
    )
    assert json.loads(counts)["clean_records"] == {"metered": 3, "ride_hail": 1}
    # Write a deliberately corrupt file.
    (tmp_path / "raw/c.parquet").write_bytes(b"not Parquet")
    rejected_files = run("intake --raw @/raw --target @/intake")
    assert "c.parquet" in rejected_files and "a.parquet" not in rejected_files


def test_ride_hail_commands(run, spark, tmp_path, workspace):
    write_parquet_file(tmp_path / "raw/a.parquet", [ride(), ride(JANUARY)], RIDES)

    run("load-rides --raw @/raw --processed @/processed")
    assert "pickup_month" in run(
        f"discover --folder @/processed --table {workspace.name}_clean"
    )
    run(f"dashboard --raw @/raw --table {workspace.name} --panels @/panels")
    run("stream dashboard --landing @/raw --target @/live --checkpoint @/checkpoint")
    query = "SELECT * FROM rides WHERE pickup_year = :year"
    run(
        "sql --location rides=@/processed --parameter year=2025 --output @/answer",
        query,
    )

    for directory in ("panels/daily_volume", "live", "answer"):
        assert spark.read.parquet(str(tmp_path / directory)).count() == 2


def test_lists_and_runs_plans(run, city_data):
    assert [line.split(":")[0] for line in run("plans").splitlines()] == list(PLANS)
    assert "Solo" in run("run panel_shared_vs_solo --data-dir", city_data)


def test_etl_exits_on_missing_required_argument(run):
    with pytest.raises(SystemExit):
        run("etl --source @ --target @ --database fleet --table trips")
