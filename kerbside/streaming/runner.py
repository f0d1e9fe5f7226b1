"""Read a landing directory as a stream and run streaming jobs on it."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from kerbside.session import override_shuffle_partitions
from kerbside.sources import files
from kerbside.sources.partitioned import PartitionedTable

MAX_BATCH_BYTES = 256 * 1024**3


def read_landing_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream existing and new Parquet files under ``path`` in size-limited micro-batches."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    # By default, Spark ignores files whose timestamp is more than a week older than the newest file's.
    reader = reader.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", MAX_BATCH_BYTES)
    if files.is_file(spark, path):
        # The file stream source requires a directory or glob, so express a single file as a glob.
        directory, separator, file_name = path.rpartition("/")
        path = f"{directory}{separator}{{{file_name}}}"
    return reader.parquet(path)


@dataclass(frozen=True)
class StreamRunner:
    """Configures and starts a streaming job. Restarting with the same ``checkpoint`` resumes it.

    With a trigger ``interval`` such as ``"5 minutes"`` the job keeps running; without one, it processes
    the available data and stops. ``state_partitions`` is fixed on the first run. It is separate from the
    session's shuffle partition count, which is sized for trip data and far too high for hourly aggregates.
    """

    checkpoint: str
    interval: str | None = None
    state_partitions: int = 8

    def each_batch(
        self,
        stream_df: DataFrame,
        write_batch: Callable[[DataFrame, int], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream_df.writeStream.outputMode(output_mode)
            .foreachBatch(write_batch)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )

    def keep_current(
        self, aggregated_df: DataFrame, table: PartitionedTable, keys: Sequence[str]
    ) -> StreamingQuery:
        """Upsert a streaming aggregation. Batches hold full values rather than deltas, so replays are idempotent."""
        with override_shuffle_partitions(
            aggregated_df.sparkSession, self.state_partitions
        ):
            return self.each_batch(
                aggregated_df,
                lambda batch_df, _: table.upsert(batch_df, keys),
                "update",
            )
