"""Incremental loads for late-arriving files.

New records are deduplicated against the lake itself, so these jobs need no separate state, accept
trips of any age, and are idempotent.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbside.functions.clock import day_start, month_start
from kerbside.functions.money import to_money, money_sum
from kerbside.operators.cleaning import is_valid_trip, drop_envelope_columns
from kerbside.operators.enrichment import enrich_trips, process_trips
from kerbside.operators.joins import join_null_safe, build_key_prefilter
from kerbside.operators.summaries import union_all
from kerbside.operators.widening import diff_schemas, widened
from kerbside.schemas import (
    DROPOFF,
    FACT_SORT_KEYS,
    MONEY,
    PICKUP,
    PROCESSED_TRIPS,
    TRIP_COLUMNS,
)
from kerbside.sources import files
from kerbside.sources.lake import (
    MONTH_PARTITION_COLUMNS,
    build_pickup_hour_filter,
    month_partition_path,
    open_lake,
)
from kerbside.sources.listing import read_listed_parquet
from kerbside.sources.partitioned import PartitionedTable
from kerbside.sources.releases import Release
from kerbside.sources.versions import Dataset
from kerbside.sources.workspace import set_aside


def split_by_landing_date(records: DataFrame, max_batches: int) -> list[DataFrame]:
    """Split records into at most ``max_batches`` batches of consecutive landing dates, earliest first."""
    landing_date = F.to_date("landed_at")
    min_date, max_date = records.agg(F.min(landing_date), F.max(landing_date)).first()
    if min_date is None:
        return []
    total_days = (max_date - min_date).days + 1
    days_per_batch = -(-total_days // max_batches)
    day_offset = F.datediff(landing_date, F.lit(min_date))
    return [
        records.filter(day_offset.between(start, start + days_per_batch - 1))
        for start in range(0, total_days, days_per_batch)
    ]


def _get_lake_table(trips: DataFrame, path: str) -> PartitionedTable:
    """Open the processed zone with the column types of its last full load. Raise if ``trips`` needs wider types."""
    stored_schema = Dataset(trips.sparkSession, path).schema() or trips.schema
    if mismatches := [
        str(diff)
        for diff in diff_schemas(stored_schema, trips.schema)
        if diff.known and diff.common != diff.known
    ]:
        raise ValueError(f"{', '.join(mismatches)}, so {path} needs a full load")
    return open_lake(trips.sparkSession, path, widened(stored_schema, trips.schema))


def _find_candidate_duplicates(
    lake: PartitionedTable, hour_filter: Column, trips: DataFrame
) -> DataFrame:
    """Return the stored trips that may be duplicates of ``trips``.

    A few late trips can span every day in the lake, so the first scan is pruned by ``hour_filter`` and
    reads only the pickup and dropoff timestamps. Full rows are read only from files with a match.
    """
    prefilter = build_key_prefilter(trips, (PICKUP, DROPOFF), PICKUP)
    matching_files = (
        prefilter(lake.read_with_file().filter(hour_filter)).select("file").distinct()
    )
    return prefilter(read_listed_parquet(matching_files, lake.schema))


def _append_if_absent(
    lake: PartitionedTable, trips: DataFrame, key_columns: Sequence[str]
) -> None:
    """Append the already deduplicated ``trips`` that match no stored trip on ``key_columns``."""
    with set_aside(trips.to(lake.schema)) as trips:
        if (hour_filter := build_pickup_hour_filter(trips)) is None:
            return
        if lake.exists():
            trips = join_null_safe(
                trips,
                _find_candidate_duplicates(lake, hour_filter, trips).select(
                    *key_columns
                ),
                key_columns,
                "anti",
            )
        lake.append(trips)


def append_new_trips(records: DataFrame, lake_path: str) -> None:
    """Append the clean trips in ``records`` that are not yet in the processed zone."""
    trips = process_trips(records)
    _append_if_absent(
        _get_lake_table(trips, lake_path), trips, drop_envelope_columns(records).columns
    )


def backfill_month(records: DataFrame, lake_path: str, year: int, month: int) -> None:
    """Rebuild one month partition of the processed zone from the full set of raw ``records``."""
    start = day_start(F.lit(date(year, month, 1)))
    end = F.timestamp_add("MONTH", F.lit(1), start)
    trips = process_trips(
        records.filter((F.col(PICKUP) >= start) & (F.col(PICKUP) < end))
    )
    lake = _get_lake_table(trips, lake_path)
    lake.rewrite([month_partition_path(year, month)], lambda _: trips.to(lake.schema))


class DailyRevenueTable:
    """An incrementally maintained summary of revenue per pickup date, stored under ``path``.

    The underlying trips are stored alongside the summary with their first landing date, partitioned by
    month and batch. New trips are appended to the first batch not yet included in the summary. Only that
    batch is aggregated, and its totals are merged into the affected days atomically. Applying the same
    records twice, or retrying after a failure, is therefore safe.
    """

    def __init__(self, spark: SparkSession, path: str):
        trips_schema = (
            StructType(PROCESSED_TRIPS.fields[:])
            .add("entered_on", "date")
            .add("batch", "integer")
        )
        partition_columns = [*MONTH_PARTITION_COLUMNS, "batch"]
        self._trips = PartitionedTable(
            spark,
            files.join(path, "trips"),
            trips_schema,
            partition_columns,
            FACT_SORT_KEYS,
        )
        summary_schema = StructType.fromDDL(
            "pickup_date date, total_trips bigint, total_revenue decimal(20,2), avg_fare_per_trip decimal(10,2),"
            " total_tips decimal(20,2), last_changed_on date, priced_trips bigint, batch int, month date"
        )
        self._days = PartitionedTable(
            spark, files.join(path, "days"), summary_schema, ["month"]
        )

    def start_from(self, records: DataFrame) -> None:
        """Rebuild the trips and the summary from the clean trips in ``records``, with a null ``entered_on``."""
        trips = process_trips(records).withColumns(
            {"entered_on": F.lit(None).cast("date"), "batch": F.lit(0)}
        )
        with Release(records.sparkSession) as release:
            self._days.stage(
                _merge_daily_summaries(
                    _to_daily_summary_rows(self._trips.stage(trips, release).rows)
                ),
                release,
            )

    def apply(self, records: DataFrame) -> None:
        """Ingest records from one or more landing dates and update the days that have new trips."""
        batch_id = (self._days.read().agg(F.max("batch")).first()[0] or 0) + 1
        deduplicated = (
            records.filter(is_valid_trip())
            .groupBy(*TRIP_COLUMNS)
            .agg(
                F.to_date(F.min("landed_at")).alias("entered_on"),
                F.lit(batch_id).alias("batch"),
            )
        )
        _append_if_absent(self._trips, enrich_trips(deduplicated), TRIP_COLUMNS)
        increments = _to_daily_summary_rows(
            self._trips.read().filter(F.col("batch") == batch_id)
        )
        self._days.rewrite(
            self._days.folders_of(increments),
            lambda existing: _merge_daily_summaries(union_all([existing, increments])),
        )

    def read(self) -> DataFrame:
        """Return the daily summary. ``last_changed_on`` is null for days unchanged since the initial load."""
        return self._days.read().drop("priced_trips", "batch", "month")


def _to_daily_summary_rows(trips: DataFrame) -> DataFrame:
    """Convert each trip to a single-trip summary row that can be merged into its day's totals."""
    return trips.select(
        "pickup_date",
        F.lit(1).alias("total_trips"),
        to_money("total_amount").alias("total_revenue"),
        to_money("tip_amount").alias("total_tips"),
        F.col("entered_on").alias("last_changed_on"),
        to_money("total_amount").isNotNull().cast("int").alias("priced_trips"),
        "batch",
        month_start("pickup_date").alias("month"),
    )


def _merge_daily_summaries(summaries: DataFrame) -> DataFrame:
    return summaries.groupBy("pickup_date", "month").agg(
        F.sum("total_trips").alias("total_trips"),
        money_sum("total_revenue").alias("total_revenue"),
        F.try_divide(money_sum("total_revenue"), F.sum("priced_trips"))
        .cast(MONEY)
        .alias("avg_fare_per_trip"),
        money_sum("total_tips").alias("total_tips"),
        F.max("last_changed_on").alias("last_changed_on"),
        F.sum("priced_trips").alias("priced_trips"),
        F.max("batch").alias("batch"),
    )
