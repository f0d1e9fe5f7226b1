"""The warehouse table: typed trips in Spark's catalog, clustered by pickup date and hour.

The table is range-clustered rather than bucketed by date. Each file then covers a narrow time range,
which enables data skipping on file statistics, and a high-volume date is spread over many files and
tasks instead of skewing one bucket.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from kerbside.functions.sql import qualified_name
from kerbside.operators.conform import OnCastError, conform
from kerbside.operators.layout import files_are_sorted, files_overlap, range_partition
from kerbside.schemas import FACT_RENAMES, FACT_SORT_KEYS, FACT_TRIPS
from kerbside.session import one_file_per_task, scale_shuffle_partitions_by_files
from kerbside.sources import catalog, swaps
from kerbside.sources.releases import StagedDataset, Release
from kerbside.sources.versions import Dataset
from kerbside.sources.workspace import set_aside


def ensure_trip_table(spark: SparkSession, table: str) -> None:
    """Create the table if it does not exist, and point it at the current version's files."""
    catalog.ensure_table(spark, table, FACT_TRIPS, cluster_by=FACT_SORT_KEYS)
    dataset = Dataset.of_table(spark, table)
    dataset.settle()
    swaps.sync_table_file_filter(dataset)


def read_table(spark: SparkSession, table: str) -> DataFrame:
    """Read a view, or a table's latest release, even if that release was interrupted before the catalog update."""
    if "location" in catalog.get_table_metadata(spark, table):
        Dataset.of_table(spark, table).settle()
    return spark.table(qualified_name(table))


def get_cluster_keys(spark: SparkSession, table: str) -> list[str]:
    return catalog.get_table_metadata(spark, table).get("clustering_columns", [])


def stage_table(
    trips_df: DataFrame,
    table: str,
    release: Release,
    *,
    placed: bool = False,
    on_misfit: OnCastError = "null",
) -> StagedDataset:
    """Stage a full overwrite of a table, which takes effect when ``release`` is published.

    Columns are matched by name and cast to the declared types, and the files follow the clustering
    declared in the catalog. Set ``placed`` for trips read from a freshly loaded lake, where rows are
    already co-located by date; each file is then converted without a shuffle.

    A partitioned or bucketed table has no single directory to switch. It is also staged, but then
    overwritten in place, and is not covered by rollback.
    """
    spark = trips_df.sparkSession
    metadata = catalog.get_table_metadata(spark, table)
    cluster_keys = metadata.get("clustering_columns", [])
    schema = catalog.get_declared_schema(spark, table)
    needs_shuffle = cluster_keys and not placed
    if needs_shuffle and on_misfit == "fail":
        # Cast first so that a cast error fails the load before any rows are shuffled.
        conformed_df = range_partition(
            conform(trips_df, schema, FACT_RENAMES, on_misfit), cluster_keys
        )
    else:
        conformed_df = conform(
            range_partition(trips_df, cluster_keys) if needs_shuffle else trips_df,
            schema,
            FACT_RENAMES,
            on_misfit,
        )
    if metadata.get("partition_columns") or metadata.get("bucket_columns"):
        return release.enter_context(_stage_insert_overwrite(conformed_df, table))
    with (
        one_file_per_task(spark)
        if placed
        else scale_shuffle_partitions_by_files(trips_df)
    ):
        return release.stage(
            Dataset.of_table(spark, table), conformed_df, sort_by=cluster_keys
        )


def reload_table(
    trips_df: DataFrame,
    table: str,
    *,
    placed: bool = False,
    on_misfit: OnCastError = "null",
    check: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Overwrite a table as described in ``stage_table``, preserving its definition, and return the table.

    The old rows stay visible until the new ones are written, their count is validated, and ``check``
    runs on them without raising. A cast error with ``on_misfit="fail"`` or an interrupted run therefore
    leaves the last successful load intact.
    """
    with Release(trips_df.sparkSession) as release:
        staged = stage_table(
            trips_df, table, release, placed=placed, on_misfit=on_misfit
        )
        if check:
            check(staged.rows)
    return trips_df.sparkSession.table(qualified_name(table))


def is_clustered(spark: SparkSession, table: str) -> bool:
    """Check whether the files follow the declared clustering, which plain Parquet does not enforce."""
    df = read_table(spark, table)
    cluster_keys = get_cluster_keys(spark, table)
    return not cluster_keys or (
        files_are_sorted(df, cluster_keys) and not files_overlap(df, cluster_keys)
    )


@contextmanager
def _stage_insert_overwrite(rows: DataFrame, table: str) -> Iterator[StagedDataset]:
    with set_aside(rows) as staged_df:
        yield StagedDataset(staged_df, staged_df.count())
        staged_df.write.insertInto(qualified_name(table), overwrite=True)
