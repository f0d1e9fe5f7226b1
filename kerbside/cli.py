"""Command-line interface: ``python -m kerbside COMMAND``. Each command runs one library job."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from kerbside import schemas
from kerbside.analytics.drift import compute_value_drift
from kerbside.analytics.load_checks import reconcile_daily_totals
from kerbside.analytics.reports import publish_views
from kerbside.jobs import etl, incremental, publishing, upkeep
from kerbside.jobs.corrections import TripUpsertTable
from kerbside.jobs.intake import take_in
from kerbside.jobs.quarantine import quarantine_trips
from kerbside.jobs.review import diff_releases
from kerbside.jobs.services import load_all_services
from kerbside.plans.registry import PLANS
from kerbside.session import build_session
from kerbside.sources import catalog, swaps
from kerbside.sources.compaction import compact_partitioned_table
from kerbside.sources.discovery import discover_table
from kerbside.sources.history import list_releases
from kerbside.sources.inventory import FileInventory
from kerbside.sources.jdbc import Connection
from kerbside.sources.lake import open_lake
from kerbside.sources.raw import (
    AsOfSource,
    Location,
    DateRangeSource,
    query_lake,
    read_raw,
)
from kerbside.sources.versions import Dataset
from kerbside.sources.warehouse import read_table
from kerbside.sources.workspace import Workspace
from kerbside.streaming import rides, trips
from kerbside.streaming.runner import StreamRunner, read_landing_stream

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]

_TRIP_STREAMS = ("lake", "daily-revenue", "delivery-quality")
_RIDE_STREAMS = ("dashboard", "district-demand", "zone-activity")
# Schema and pickup timestamp column for each kind of raw file.
_RAW_FILE_SPECS = {
    "metered": (schemas.RAW_TRIPS, schemas.PICKUP),
    "ride-hail": (schemas.RIDES, "pickup_datetime"),
}


def _build_etl_job(
    args: argparse.Namespace, **options: str | float | None
) -> etl.EtlJob:
    connection = (
        Connection(**json.loads(args.connection.read_text()))
        if args.connection
        else None
    )
    locations = (args.source, args.target, args.database, args.table)
    return etl.EtlJob(args.job_name, *locations, connection, **options)


def _run_etl(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load SOURCE/raw into TARGET/processed and into the warehouse table."""
    validation_options = {
        "on_misfit": args.on_misfit,
        "max_loss_percent": args.max_loss_percent,
    }
    job = _build_etl_job(
        args, archive=args.archive, curated=args.curated, **validation_options
    )
    print(json.dumps(job.run(spark)._asdict()))


def _rollback(spark: SparkSession, args: argparse.Namespace) -> None:
    """Roll back the last full load across the lake, the warehouse table and the reports."""
    _build_etl_job(args).roll_back(spark)


def _list_releases(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the releases of a dataset, latest first."""
    for release in list_releases(Dataset(spark, args.path)):
        print(json.dumps(release._asdict(), default=datetime.isoformat))


def _diff_releases(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show a daily diff of two releases of the metered trips, or list the added and removed trips."""
    diff = diff_releases(Workspace(spark), args.processed, args.releases)
    return (
        diff.trips
        if args.trips
        else diff.by_day().filter("trips_added + trips_removed > 0")
    )


def _list_superseded(spark: SparkSession, args: argparse.Namespace) -> None:
    """List a dataset's superseded directories that can be deleted. Do not run while a job is writing to it."""
    dataset = (
        Dataset.of_table(spark, args.table) if args.table else Dataset(spark, args.path)
    )
    swaps.recover(dataset)
    for path in dataset.superseded(args.keep):
        print(path)


def _ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Ingest raw files with mixed schemas, and show those skipped as corrupt or conflicting."""
    return take_in(
        spark, args.raw, _RAW_FILE_SPECS[args.kind][0], args.target
    ).set_aside()


def _inventory(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Index new files in a raw directory. With --period, query that date range as "trips", pruning other files."""
    schema, pickup_col = _RAW_FILE_SPECS[args.kind]
    inventory = FileInventory(spark, args.raw, args.inventory, schema)
    print(json.dumps({"new_files": inventory.update()}))
    return (
        query_lake(
            spark,
            args.query,
            {"trips": DateRangeSource(inventory, pickup_col, *args.period)},
        )
        if args.period
        else None
    )


def _load_services(spark: SparkSession, args: argparse.Namespace) -> None:
    """Overwrite the combined table of cleaned metered and ride-hail trips."""
    source_dfs = (
        read_raw(spark, path) for path in (args.metered, args.rides, args.zones)
    )
    load_result = load_all_services(*source_dfs, args.target)
    print(
        json.dumps(
            {
                "raw_records": load_result.raw_records,
                "clean_records": load_result.clean_records,
            }
        )
    )


def _compact_lake(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact the small and overlapping files that appends leave in a processed zone."""
    print(
        json.dumps(
            compact_partitioned_table(open_lake(spark, args.processed))._asdict()
        )
    )


def _show_drift(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show per-vendor drift between delivered and historical values, largest first."""
    drift_df = compute_value_drift(
        read_raw(spark, args.history), read_raw(spark, args.deliveries)
    )
    return drift_df.orderBy("drift", ascending=False)


def _load_rides(spark: SparkSession, args: argparse.Namespace) -> None:
    """Overwrite the processed zone of ride-hail trips."""
    etl.load_ride_lake(spark, args.raw, args.processed)


def _refresh_lake(spark: SparkSession, args: argparse.Namespace) -> None:
    """Overwrite the processed zone of metered trips and the six curated reports."""
    publishing.refresh_lake(spark, args.raw, args.processed, args.curated)


def _append(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append trips from newly landed files, skipping those already in the processed zone."""
    incremental.append_new_trips(read_raw(spark, args.raw), args.processed)


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill one month (YYYY-MM) of the processed zone."""
    month = datetime.strptime(args.month, "%Y-%m")
    incremental.backfill_month(
        read_raw(spark, args.raw), args.processed, month.year, month.month
    )


def _quarantine(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Split raw records into valid and rejected sets, and count rejections by reason."""
    rejected_df = quarantine_trips(read_raw(spark, args.raw), args.kept, args.rejected)
    return rejected_df.groupBy("reason").count()


def _upsert_corrections(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert deliveries into the stored trips, keeping the latest version of each trip."""
    upsert_table = TripUpsertTable(spark, args.trips)
    if args.start_from:
        upsert_table.start_from(read_raw(spark, args.start_from))
    upsert_table.merge(read_raw(spark, args.deliveries))


def _set_up_warehouse(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Create the warehouse table if it does not exist, publish the report views, and list the columns."""
    table = upkeep.set_up_warehouse(spark, args.database, args.table, args.location)
    publish_views(spark, args.database, args.table)
    return catalog.describe_columns(spark, table)


def _maintain_table(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compact and analyze the warehouse table, and show its sanity checks."""
    return upkeep.maintain_table(spark, f"{args.database}.{args.table}")


def _reconcile(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show the days on which the processed zone and the warehouse table differ."""
    warehouse_df = read_table(spark, f"{args.database}.{args.table}")
    return reconcile_daily_totals(
        open_lake(spark, args.processed).read(), warehouse_df
    ).filter("NOT in_sync")


def _discover_table(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Register Parquet files as a table, or update it with new partitions and schema changes."""
    for change in discover_table(spark, args.folder, args.table).changes:
        print(json.dumps(change._asdict()))
    return catalog.describe_columns(spark, args.table)


def _refresh_dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Register raw ride-hail files as a table and overwrite the five panel datasets."""
    publishing.refresh_dashboard(spark, args.raw, args.table, args.panels, args.period)


def _run_sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a SQL query directly on files."""

    def resolve_source(path: str) -> Location:
        if args.period:
            return DateRangeSource(
                path, args.period[0], *map(date.fromisoformat, args.period[1:])
            )
        return AsOfSource(path, args.as_of) if args.as_of else path

    return query_lake(
        spark,
        args.query,
        {name: resolve_source(path) for name, path in args.location},
        dict(args.parameter),
    )


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job on a landing directory, resuming from its checkpoint."""
    schema = schemas.DELIVERIES if args.job in _TRIP_STREAMS else schemas.RIDES
    stream_df = read_landing_stream(spark, args.landing, schema)
    runner = StreamRunner(args.checkpoint, args.interval)
    match args.job:
        case "lake":
            query = trips.stream_to_lake(stream_df, args.target, runner)
        case "daily-revenue":
            query = trips.stream_to_daily_revenue(stream_df, args.target, runner)
        case "delivery-quality":
            query = trips.DeliveryMonitor(spark, args.target).start(stream_df, runner)
        case "dashboard":
            query = rides.build_live_dashboard(stream_df, args.target).start(runner)
        case "zone-activity":
            query = rides.build_live_zone_activity(stream_df, args.target).start(runner)
        case "district-demand":
            if not args.zones:
                raise SystemExit("district-demand needs --zones")
            zones_df = read_raw(spark, args.zones)
            query = rides.build_live_district_demand(
                stream_df, zones_df, args.target
            ).start(runner)
    query.awaitTermination()


def _run_plan(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a predefined plan on a directory of input tables."""
    return PLANS[args.plan](spark, args.data_dir)


def _parse_key_value(argument: str) -> tuple[str, str]:
    key, separator, value = argument.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {argument!r}")
    return key, value


def _add_key_value_option(
    parser: argparse.ArgumentParser, option: str, help_text: str
) -> None:
    parser.add_argument(
        option,
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help=help_text,
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="kerbside", description="Trip data jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("plans", help="List the ready-made plans.").set_defaults(
        command=None
    )

    def add_command(
        name: str, command: Command, *required_options: str, returns_df: bool = False
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command, job_name=f"kerbside {name}")
        for option in required_options:
            subparser.add_argument(f"--{option}", required=True)
        _add_key_value_option(subparser, "--conf", "a Spark setting")
        if returns_df:
            subparser.add_argument(
                "--output", help="write the result to this new Parquet folder"
            )
            subparser.add_argument(
                "--rows", type=int, default=50, help="or else show this many rows"
            )
        return subparser

    subparser = add_command(
        "etl", _run_etl, "job-name", "source", "target", "database", "table"
    )
    subparser.add_argument(
        "--connection", type=Path, help="JSON file with a JDBC url and options"
    )
    subparser.add_argument("--on-misfit", choices=["null", "fail"], default="null")
    subparser.add_argument(
        "--max-loss-percent",
        type=float,
        help="refuse the load if a day loses more of its trips",
    )
    subparser.add_argument(
        "--archive", help="a folder of files in the older layout to load as well"
    )
    subparser.add_argument(
        "--curated", help="store the six reports in this folder as well"
    )
    subparser = add_command("roll-back", _rollback, "target", "database", "table")
    subparser.add_argument(
        "--connection", type=Path, help="JSON file with a JDBC url and options"
    )
    subparser.set_defaults(source="")
    add_command("releases", _list_releases, "path")
    subparser = add_command("changes", _diff_releases, "processed", returns_df=True)
    subparser.add_argument(
        "--releases",
        nargs=2,
        type=int,
        metavar=("BEFORE", "AFTER"),
        help="by default the last two",
    )
    subparser.add_argument(
        "--trips", action="store_true", help="list the trips instead of counting them"
    )
    subparser = add_command("superseded", _list_superseded)
    dataset_group = subparser.add_mutually_exclusive_group(required=True)
    dataset_group.add_argument("--path")
    dataset_group.add_argument("--table")
    subparser.add_argument(
        "--keep", type=int, default=1, help="how many rollbacks must stay possible"
    )
    subparser = add_command("intake", _ingest, "raw", "target", returns_df=True)
    subparser.add_argument("--kind", choices=_RAW_FILE_SPECS, default="metered")
    subparser = add_command(
        "inventory", _inventory, "raw", "inventory", returns_df=True
    )
    subparser.add_argument("--kind", choices=_RAW_FILE_SPECS, default="metered")
    subparser.add_argument(
        "--period", nargs=2, type=date.fromisoformat, metavar=("FIRST", "LAST")
    )
    subparser.add_argument(
        "--query", default="SELECT count(*) AS period_rows FROM trips"
    )
    add_command("load-services", _load_services, "metered", "rides", "zones", "target")
    add_command("load-rides", _load_rides, "raw", "processed")
    add_command("refresh-lake", _refresh_lake, "raw", "processed", "curated")
    add_command("append", _append, "raw", "processed")
    add_command("backfill", _backfill, "raw", "processed", "month")
    add_command("compact-lake", _compact_lake, "processed")
    add_command("drift", _show_drift, "history", "deliveries", returns_df=True)
    add_command("quarantine", _quarantine, "raw", "kept", "rejected", returns_df=True)
    subparser = add_command("correct", _upsert_corrections, "deliveries", "trips")
    subparser.add_argument(
        "--start-from", help="first replace the stored trips with these raw files"
    )
    subparser = add_command(
        "set-up", _set_up_warehouse, "database", "table", returns_df=True
    )
    subparser.add_argument("--location", help="the folder of a new database")
    add_command("maintain", _maintain_table, "database", "table", returns_df=True)
    add_command(
        "reconcile", _reconcile, "processed", "database", "table", returns_df=True
    )
    add_command("discover", _discover_table, "folder", "table", returns_df=True)
    subparser = add_command("dashboard", _refresh_dashboard, "raw", "table", "panels")
    subparser.add_argument(
        "--period", nargs=2, type=date.fromisoformat, metavar=("FIRST", "LAST")
    )
    subparser = add_command("sql", _run_sql, returns_df=True)
    subparser.add_argument("query")
    _add_key_value_option(subparser, "--location", "a table name and its files")
    _add_key_value_option(subparser, "--parameter", "the value of a :name marker")
    filter_group = subparser.add_mutually_exclusive_group()
    filter_group.add_argument(
        "--period",
        nargs=3,
        metavar=("COLUMN", "FIRST", "LAST"),
        help="read only these dates",
    )
    filter_group.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        help="read the releases in force at this time",
    )
    subparser = add_command("stream", _run_stream, "landing", "target", "checkpoint")
    subparser.add_argument("job", choices=_TRIP_STREAMS + _RIDE_STREAMS)
    subparser.add_argument(
        "--interval", help='keep running, with a batch every "5 minutes" or so'
    )
    subparser.add_argument("--zones", help="the zone list, for district-demand")
    subparser = add_command("run", _run_plan, "data-dir", returns_df=True)
    subparser.add_argument("plan", choices=PLANS, metavar="PLAN")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    if args.command is None:
        for name, plan in PLANS.items():
            print(f"{name}: {plan.__doc__.splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("kerbside").setLevel(logging.INFO)
    result_df = args.command(build_session(args.job_name, dict(args.conf)), args)
    if result_df is None:
        return
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.rows, truncate=False)
