"""Streaming jobs for ride-hail records. Every ride is counted, including duplicates and arbitrarily late data."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from kerbside.analytics.panels import platform_commission
from kerbside.functions.clock import hour_start, month_start
from kerbside.functions.money import to_money, money_sum_or_zero
from kerbside.functions.predicates import is_flag_set, all_not_null
from kerbside.operators.joins import with_district
from kerbside.operators.summaries import total_trips
from kerbside.operators.timeline import sessionize, aggregate_time_slots
from kerbside.sources.partitioned import PartitionedTable
from kerbside.sources.workspace import set_aside
from kerbside.streaming.runner import StreamRunner

SESSION_GAP_SECONDS = 600


@dataclass(frozen=True)
class LiveTable:
    """A streaming aggregation upserted into ``path``, partitioned by the month of the ``moment`` column."""

    figures: DataFrame
    keys: tuple[str, ...]
    moment: str
    path: str

    def start(self, runner: StreamRunner) -> StreamingQuery:
        return runner.keep_current(self._with_month(), self._table(), self.keys)

    def read(self) -> DataFrame:
        return self._table().read().drop("month")

    def _with_month(self) -> DataFrame:
        return self.figures.withColumn("month", month_start(self.moment))

    def _table(self) -> PartitionedTable:
        spark = self.figures.sparkSession
        schema = self._with_month().schema
        return PartitionedTable(spark, self.path, schema, ["month"])


def build_live_dashboard(rides_df: DataFrame, path: str) -> LiveTable:
    """Aggregate hourly ride and shared-ride counts, plus driver pay and commission for rides with both amounts."""
    commission = F.col("cut")
    metrics_df = (
        rides_df.filter(all_not_null("pickup_datetime"))
        .withColumn("cut", platform_commission())
        .groupBy(hour_start("pickup_datetime").alias("hour_start"))
        .agg(
            total_trips(),
            F.count_if(is_flag_set("shared_flag")).alias("shared_trips"),
            F.count(commission).alias("priced_trips"),
            money_sum_or_zero(
                F.when(all_not_null(commission), to_money("driver_pay"))
            ).alias("total_driver_pay"),
            money_sum_or_zero(commission).alias("total_platform_cut"),
        )
    )
    return LiveTable(metrics_df, ("hour_start",), "hour_start", path)


def build_live_district_demand(
    rides_df: DataFrame, zones_df: DataFrame, path: str
) -> LiveTable:
    """Count pickups per district in one-hour windows that slide every 15 minutes."""
    pickups_df = rides_df.filter(all_not_null("pickup_datetime")).select(
        "pulocationid", "pickup_datetime"
    )
    demand_df = (
        with_district(pickups_df, zones_df)
        .groupBy("district", F.window("pickup_datetime", "60 minutes", "15 minutes"))
        .agg(total_trips())
        .select(
            "district",
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "total_trips",
        )
    )
    return LiveTable(demand_df, ("district", "window_start"), "window_start", path)


@dataclass(frozen=True)
class ZoneActivity:
    """First pickup, last pickup and pickup count per zone and ten-minute slot, for ``sessionize_zone_activity``.

    A late ride updates a single slot, whereas a session window would have to reopen and merge sessions
    and would send all of a busy zone's rides to one task. Each micro-batch is merged into the day
    partitions it affects, so the stream is stateless. Each slot records its last batch ID, which makes
    replays idempotent.
    """

    rides: DataFrame
    path: str

    def start(self, runner: StreamRunner) -> StreamingQuery:
        return runner.each_batch(self.rides, self.take_in)

    def read(self) -> DataFrame:
        return self._table(self.rides).read().drop("batch_id", "day")

    def take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        pickups_df = batch_df.select(
            F.col("pulocationid").alias("location_id"), "pickup_datetime"
        )
        slots_df = aggregate_time_slots(
            pickups_df, ["location_id"], "pickup_datetime", SESSION_GAP_SECONDS
        )
        slots_df = slots_df.withColumns(
            {"batch_id": F.lit(batch_id).cast("long"), "day": F.to_date("first_at")}
        )
        table = self._table(batch_df)
        is_current_batch = F.col("batch_id") == batch_id
        with set_aside(slots_df) as slots_df:

            def merge_slots(existing_df: DataFrame) -> DataFrame:
                return (
                    existing_df.unionByName(slots_df)
                    .groupBy("location_id", "slot", "day")
                    .agg(
                        F.min("first_at").alias("first_at"),
                        F.max("last_at").alias("last_at"),
                        F.when(F.count_if(is_current_batch) > 1, F.max("events"))
                        .otherwise(F.sum("events"))
                        .alias("events"),
                        F.max("batch_id").alias("batch_id"),
                    )
                )

            if table.exists():
                table.rewrite(table.folders_of(slots_df), merge_slots)
            else:
                table.append(slots_df)

    def _table(self, df: DataFrame) -> PartitionedTable:
        schema = StructType.fromDDL(
            "location_id bigint, slot bigint, first_at timestamp_ntz, last_at timestamp_ntz,"
            " events bigint, batch_id bigint, day date"
        )
        return PartitionedTable(df.sparkSession, self.path, schema, ["day"])


def build_live_zone_activity(rides_df: DataFrame, path: str) -> ZoneActivity:
    return ZoneActivity(rides_df, path)


def sessionize_zone_activity(activity_df: DataFrame) -> DataFrame:
    """Group each zone's pickups into sessions separated by gaps of more than ten minutes."""
    sessions_df = sessionize(activity_df, ["location_id"], SESSION_GAP_SECONDS)
    return sessions_df.withColumnRenamed("events", "total_trips")
