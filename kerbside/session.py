"""Spark session setup for the CLI and per-job partition tuning. The library works with any session."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession

# Executor, memory and catalog settings come from the cluster configuration. DataFrame debugging is
# disabled because capturing the Python call site of every expression doubles plan construction time.
DEFAULT_SPARK_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Three million trips take about 700 MB in a task and 60 MB on disk. Above the partition limit,
# tracking shuffle blocks costs more than letting tasks spill.
ROWS_PER_PARTITION = 3_000_000
MAX_SHUFFLE_PARTITIONS = 200_000
# File size is used as a proxy when the row count is unknown. This is about 800,000 trips.
FILE_BYTES_PER_PARTITION = 16 * 1024 * 1024

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def build_session(
    name: str, conf_overrides: Mapping[str, str] | None = None
) -> SparkSession:
    return (
        SparkSession.builder.appName(name)
        .config(map=DEFAULT_SPARK_CONF | dict(conf_overrides or {}))
        .getOrCreate()
    )


@contextmanager
def setting(spark: SparkSession, name: str, value: str | int) -> Iterator[None]:
    """Temporarily override a session config for jobs and streams started inside the block."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def override_shuffle_partitions(
    spark: SparkSession, count: int
) -> AbstractContextManager[None]:
    return setting(spark, _SHUFFLE_PARTITIONS_KEY, count)


def one_file_per_task(spark: SparkSession) -> AbstractContextManager[None]:
    """Prevent Spark from bin-packing files into tasks by size, which would mix non-adjacent row ranges."""
    max_partition_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    return setting(spark, "spark.sql.files.openCostInBytes", max_partition_bytes)


def scale_shuffle_partitions_by_rows(
    spark: SparkSession, rows: int
) -> AbstractContextManager[None]:
    """Temporarily increase the shuffle partition count if it is too low for ``rows`` trips.

    Spark coalesces undersized partitions but never splits oversized ones in an aggregation.
    """
    return _ensure_min_shuffle_partitions(spark, -(-rows // ROWS_PER_PARTITION))


def scale_shuffle_partitions_by_files(rows: DataFrame) -> AbstractContextManager[None]:
    """Like ``scale_shuffle_partitions_by_rows``, but use source file sizes to avoid computing a row count."""
    return _ensure_min_shuffle_partitions(
        rows.sparkSession, estimate_partitions_from_files(rows)
    )


def estimate_partitions_from_files(rows: DataFrame) -> int:
    """Estimate a partition count from source file sizes without reading the files. Non-file sources are ignored."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    sources = (leaves.apply(index) for index in range(leaves.size()))
    total_bytes = sum(
        int(source.computeStats().sizeInBytes())
        for source in sources
        if source.nodeName() == "LogicalRelation"
    )
    # A source of unknown size reports Long.MaxValue.
    return (
        0 if total_bytes >= 2**63 - 1 else -(-total_bytes // FILE_BYTES_PER_PARTITION)
    )


def _ensure_min_shuffle_partitions(
    spark: SparkSession, partitions: int
) -> AbstractContextManager[None]:
    target_partitions = min(partitions, MAX_SHUFFLE_PARTITIONS)
    needs_increase = target_partitions > int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))
    return (
        override_shuffle_partitions(spark, target_partitions)
        if needs_increase
        else nullcontext()
    )
