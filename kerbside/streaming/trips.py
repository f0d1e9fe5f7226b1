"""Streaming jobs for delivered meter records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from kerbside.functions.clock import SECONDS_PER_HOUR, add_seconds
from kerbside.functions.predicates import is_true
from kerbside.jobs.incremental import DailyRevenueTable, append_new_trips
from kerbside.operators.cleaning import is_valid_trip
from kerbside.schemas import DROPOFF
from kerbside.sources import files
from kerbside.sources.partitioned import PartitionedTable
from kerbside.streaming.runner import StreamRunner

LATE_THRESHOLD_HOURS = 48
INVALID_RATIO_ALERT_THRESHOLD = 0.5


def stream_to_lake(
    deliveries_df: DataFrame, lake_path: str, runner: StreamRunner
) -> StreamingQuery:
    """Clean and enrich records as they land, and append each trip to the processed zone exactly once."""
    return runner.each_batch(
        deliveries_df, lambda batch_df, _: append_new_trips(batch_df, lake_path)
    )


def stream_to_daily_revenue(
    deliveries_df: DataFrame, path: str, runner: StreamRunner
) -> StreamingQuery:
    """Incrementally update the ``DailyRevenueTable`` at ``path``, no matter how late trips arrive."""
    return runner.each_batch(
        deliveries_df,
        lambda batch_df, _: DailyRevenueTable(batch_df.sparkSession, path).apply(
            batch_df
        ),
    )


class DeliveryMonitor:
    """Data quality metrics per landed file, stored under ``path``, with an alert for mostly invalid files.

    A record can be redelivered in any later batch, so each batch first logs its record IDs to its own
    directory, which a replay overwrites. Metrics for the batch's files are then recomputed from the logs
    of only the batches that contain those files. Metrics are partitioned by each file's first landing date.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._log = files.join(path, "records")
        schema = StructType.fromDDL(
            "file_name string, records bigint, redelivered_rows bigint, invalid_records bigint,"
            " late_records bigint, alert boolean, batches array<bigint>, landed_on date"
        )
        self._figures = PartitionedTable(
            spark, files.join(path, "files"), schema, ["landed_on"]
        )

    def start(self, deliveries_df: DataFrame, runner: StreamRunner) -> StreamingQuery:
        return runner.each_batch(deliveries_df, self.take_in)

    def read(self) -> DataFrame:
        return self._figures.read().drop("batches", "landed_on")

    def take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        """Log a micro-batch and update the metrics for its files. Idempotent for a given batch ID."""
        log_df = batch_df.select(
            "file_name",
            "record_id",
            (~is_true(is_valid_trip())).alias("invalid"),
            is_true(
                F.col("landed_at")
                > add_seconds(DROPOFF, LATE_THRESHOLD_HOURS * SECONDS_PER_HOUR)
            ).alias("late"),
            F.to_date("landed_at").alias("landed_on"),
            F.lit(batch_id).cast("long").alias("batch_id"),
        )
        log_df.write.mode("overwrite").parquet(self._folder(batch_id))

        reader = self._spark.read.schema(log_df.schema)
        file_names_df = (
            reader.parquet(self._folder(batch_id)).select("file_name").distinct()
        )
        log_dirs = map(self._folder, self._batches_with(file_names_df) | {batch_id})
        metrics_df = self._per_file(reader.parquet(*log_dirs)).join(
            file_names_df, "file_name", "semi"
        )
        self._figures.upsert(metrics_df, ["file_name"])

    def _folder(self, batch_id: int) -> str:
        return files.join(self._log, f"batch_{batch_id}")

    def _batches_with(self, file_names_df: DataFrame) -> set[int]:
        """Return the IDs of earlier batches that contain records from the given files."""
        if not self._figures.exists():
            return set()
        existing_df = self._figures.read().join(file_names_df, "file_name", "semi")
        return {
            row[0]
            for row in existing_df.select(F.explode("batches")).distinct().collect()
        }

    @staticmethod
    def _per_file(log_df: DataFrame) -> DataFrame:
        record_count = F.count("*")
        invalid_count = F.count_if("invalid")
        return (
            log_df.groupBy("file_name", "record_id", "invalid", "late")
            .agg(
                F.count("*").alias("copies"),
                F.collect_set("batch_id").alias("batches"),
                F.min(F.struct("batch_id", "landed_on")).alias("arrival"),
            )
            .groupBy("file_name")
            .agg(
                record_count.alias("records"),
                (F.sum("copies") - record_count).alias("redelivered_rows"),
                invalid_count.alias("invalid_records"),
                F.count_if("late").alias("late_records"),
                (invalid_count > record_count * INVALID_RATIO_ALERT_THRESHOLD).alias(
                    "alert"
                ),
                F.array_distinct(F.flatten(F.collect_set("batches"))).alias("batches"),
                F.min("arrival")["landed_on"].alias("landed_on"),
            )
        )
