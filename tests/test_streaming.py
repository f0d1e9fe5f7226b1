"""Tests that streaming jobs match batch results regardless of micro-batch boundaries, restarts and replays."""

import os
from collections.abc import Callable
from datetime import timedelta
from pathlib import Path
from typing import NamedTuple

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from kerbside.jobs.incremental import DailyRevenueTable
from kerbside.plans import inputs
from kerbside.plans.crosscheck import load_crosscheck_sql
from kerbside.schemas import DELIVERIES, RIDES
from kerbside.sources.lake import open_lake
from kerbside.streaming import rides, trips
from kerbside.streaming.runner import StreamRunner, read_landing_stream
from tests.compare import assert_matches_sql, connect, collect_rows
from tests.made_up import (
    SUNDAY_EVENING,
    make_delivery,
    frame,
    write_parquet_file,
    ride,
    trip,
)


class StreamingJob(NamedTuple):
    start: Callable[[StreamRunner], StreamingQuery]
    read: Callable[[], DataFrame]


def build_streaming_job(plan, stream_df, zones, path):
    spark = stream_df.sparkSession
    match plan:
        case "stream_trip_lake_load":
            return StreamingJob(
                lambda runner: trips.stream_to_lake(stream_df, path, runner),
                open_lake(spark, path).read,
            )
        case "stream_daily_revenue":
            return StreamingJob(
                lambda runner: trips.stream_to_daily_revenue(stream_df, path, runner),
                lambda: DailyRevenueTable(spark, path).read().drop("last_changed_on"),
            )
        case "stream_delivery_quality":
            monitor = trips.DeliveryMonitor(spark, path)
            return StreamingJob(
                lambda runner: monitor.start(stream_df, runner), monitor.read
            )
        case "stream_ride_dashboard":
            return rides.build_live_dashboard(stream_df, path)
        case "stream_district_demand":
            return rides.build_live_district_demand(stream_df, zones, path)
        case "stream_zone_busy_spells":
            activity = rides.build_live_zone_activity(stream_df, path)
            return StreamingJob(
                activity.start, lambda: rides.sessionize_zone_activity(activity.read())
            )


class CrashingRunner(StreamRunner):
    """Runner that crashes after writing the second micro-batch but before committing it to the checkpoint."""

    def each_batch(self, stream, write, mode="append"):
        def write_and_crash(batch_df, batch_id):
            write(batch_df, batch_id)
            if batch_id == 1:
                raise InterruptedError("stopped by the test")

        return super().each_batch(stream, write_and_crash, mode)


@pytest.mark.parametrize(
    ("plan", "table", "schema"),
    [
        ("stream_trip_lake_load", inputs.DELIVERIES, DELIVERIES),
        ("stream_daily_revenue", inputs.DELIVERIES, DELIVERIES),
        ("stream_delivery_quality", inputs.DELIVERIES, DELIVERIES),
        ("stream_ride_dashboard", inputs.RIDES, RIDES),
        ("stream_district_demand", inputs.RIDES, RIDES),
        ("stream_zone_busy_spells", inputs.RIDES, RIDES),
    ],
)
def test_stream_resumes_after_crash_without_data_loss_or_duplicates(
    spark, tmp_path, awkward_data, plan, table, schema
):
    all_rows = pq.read_table(inputs.path(awkward_data, table)).to_pylist()
    landing = tmp_path / "landing"
    checkpoint = str(tmp_path / "checkpoint")
    write_parquet_file(landing / "monday/0.parquet", all_rows[0::3], schema)
    write_parquet_file(landing / "monday/1.parquet", all_rows[1::3], schema)
    stream_df = read_landing_stream(spark, str(landing), schema, files_per_batch=1)
    job = build_streaming_job(
        plan, stream_df, inputs.zones(spark, awkward_data), str(tmp_path / "output")
    )

    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        job.start(CrashingRunner(checkpoint)).awaitTermination()
    write_parquet_file(landing / "tuesday/2.parquet", all_rows[2::3], schema)
    os.utime(landing / "tuesday/2.parquet", (1e9, 1e9))
    job.start(StreamRunner(checkpoint)).awaitTermination()

    assert len(list(Path(checkpoint, "commits").glob("[0-9]*"))) == 3
    assert_matches_sql(job.read(), connect(awkward_data), load_crosscheck_sql()[plan])


def test_monitor_rereads_only_logs_containing_redelivered_file(spark, tmp_path):
    def make_batch(*records):
        rows = [
            make_delivery(number, SUNDAY_EVENING, trip()) | {"file_name": name}
            for name, number in records
        ]
        return frame(spark, rows, DELIVERIES)

    monitor = trips.DeliveryMonitor(spark, str(tmp_path))
    for batch_id, records in enumerate(
        [[("z", 1)], [("b", 2), ("b", 3)], [("y", 5)], []]
    ):
        monitor.take_in(make_batch(*records), batch_id)
    for file in tmp_path.glob("records/batch_[02]/*.parquet"):
        # Corrupt these batches so that any attempt to reread them fails.
        file.write_bytes(b"not Parquet")
    monitor.take_in(make_batch(("a", 4), ("b", 2)), 4)

    counts = collect_rows(
        monitor.read().select("file_name", "records", "redelivered_rows")
    )
    assert sorted(counts) == [("a", 1, 0), ("b", 2, 1), ("y", 1, 0), ("z", 1, 0)]


def test_running_stream_merges_sessions_when_late_ride_fills_gap(spark, tmp_path):
    first_ts, middle_ts, last_ts = (
        SUNDAY_EVENING + timedelta(minutes=minutes) for minutes in (0, 10, 20)
    )
    write_parquet_file(
        tmp_path / "landing/a.parquet", [ride(first_ts), ride(last_ts)], RIDES
    )
    stream_df = read_landing_stream(spark, str(tmp_path / "landing"), RIDES)
    activity = rides.build_live_zone_activity(stream_df, str(tmp_path / "output"))
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")

    query = activity.start(
        StreamRunner(str(tmp_path / "checkpoint"), "1 second", state_partitions=2)
    )
    try:
        query.processAllAvailable()
        assert rides.sessionize_zone_activity(activity.read()).count() == 2
        write_parquet_file(tmp_path / "b.parquet", [ride(middle_ts)], RIDES)
        (tmp_path / "b.parquet").rename(tmp_path / "landing/b.parquet")
        query.processAllAvailable()
    finally:
        query.stop()

    assert collect_rows(rides.sessionize_zone_activity(activity.read())) == [
        (1, first_ts, last_ts, 3)
    ]
    assert spark.conf.get("spark.sql.shuffle.partitions") == original_partitions
