"""Streaming jobs that run until all available landing files have been processed."""

from pyspark.sql import DataFrame, SparkSession

from kerbside import schemas
from kerbside.jobs.incremental import DailyRevenueTable
from kerbside.plans import inputs
from kerbside.sources.lake import open_lake
from kerbside.sources.workspace import Workspace
from kerbside.streaming import rides, trips
from kerbside.streaming.runner import StreamRunner, read_landing_stream


def _read_delivery_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landing_stream(
        spark, inputs.path(data_dir, inputs.DELIVERIES), schemas.DELIVERIES
    )


def _read_ride_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landing_stream(
        spark, inputs.path(data_dir, inputs.RIDES), schemas.RIDES
    )


def _create_output_and_runner(spark: SparkSession) -> tuple[str, StreamRunner]:
    workspace = Workspace(spark)
    return workspace.path("output"), StreamRunner(workspace.path("checkpoint"))


def _catch_up_and_read(
    table: rides.LiveTable | rides.ZoneActivity, runner: StreamRunner
) -> DataFrame:
    table.start(runner).awaitTermination()
    return table.read()


def stream_trip_lake_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append trips from landing files to the processed zone exactly once and return its contents."""
    lake_path, runner = _create_output_and_runner(spark)
    trips.stream_to_lake(
        _read_delivery_stream(spark, data_dir), lake_path, runner
    ).awaitTermination()
    return open_lake(spark, lake_path).read()


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update daily revenue from landing files, including late-arriving trips."""
    path, runner = _create_output_and_runner(spark)
    trips.stream_to_daily_revenue(
        _read_delivery_stream(spark, data_dir), path, runner
    ).awaitTermination()
    return DailyRevenueTable(spark, path).read().drop("last_changed_on")


def stream_delivery_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid, late and redelivered records per landing file and flag bad files."""
    path, runner = _create_output_and_runner(spark)
    monitor = trips.DeliveryMonitor(spark, path)
    monitor.start(_read_delivery_stream(spark, data_dir), runner).awaitTermination()
    return monitor.read()


def stream_ride_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly rides, shared rides, driver pay and platform cut for the live dashboard."""
    path, runner = _create_output_and_runner(spark)
    return _catch_up_and_read(
        rides.build_live_dashboard(_read_ride_stream(spark, data_dir), path), runner
    )


def stream_district_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups per district over a one-hour window that slides every 15 minutes."""
    path, runner = _create_output_and_runner(spark)
    zones_df = inputs.zones(spark, data_dir)
    return _catch_up_and_read(
        rides.build_live_district_demand(
            _read_ride_stream(spark, data_dir), zones_df, path
        ),
        runner,
    )


def stream_zone_busy_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sessions of continuous ride-hail demand for each pickup zone."""
    path, runner = _create_output_and_runner(spark)
    return rides.sessionize_zone_activity(
        _catch_up_and_read(
            rides.build_live_zone_activity(_read_ride_stream(spark, data_dir), path),
            runner,
        )
    )
