"""Compact a table by rewriting only its small, unsorted or overlapping files."""

import hashlib
import posixpath
from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbside.operators.binning import BIN_COLUMNS, plan_bins
from kerbside.operators.layout import folder_id, collect_file_key_stats
from kerbside.operators.summaries import create_empty_df
from kerbside.sources import catalog, files, releases, swaps, warehouse
from kerbside.sources.listing import (
    FILE_KEY_COLUMNS,
    FileMetadataCache,
    file_path,
    list_files,
    load_listed_files,
    read_listed_parquet,
)
from kerbside.sources.partitioned import PartitionedTable
from kerbside.sources.versions import Dataset
from kerbside.sources.workspace import Workspace, temporary

TARGET_FILE_BYTES = 128 * 1024 * 1024


class CompactionResult(NamedTuple):
    files_before: int
    files_after: int
    rows_before: int
    rows_after: int
    files_rewritten: int


class _KeyRangeCache:
    """Cache of ``collect_file_key_stats`` results for files retained by earlier runs. Safe to delete."""

    def __init__(self, dataset: Dataset, sort_keys: Sequence[str], schema: StructType):
        self._keys, self._schema = sort_keys, schema
        metadata = F.expr("struct('' AS file_path, 0L AS file_size, 0L AS row_index)")
        stats_df = collect_file_key_stats(
            create_empty_df(dataset.spark, schema).withColumn("_metadata", metadata),
            sort_keys,
        )
        stats_ddl = ", ".join(
            f"{name} {data_type}"
            for name, data_type in stats_df.drop(*FILE_KEY_COLUMNS).dtypes
        )
        cache_key = hashlib.sha256(
            f"{list(sort_keys)} {stats_ddl}".encode()
        ).hexdigest()[:16]
        self._log = FileMetadataCache(
            dataset.spark, dataset.history("keys", cache_key), stats_ddl
        )

    def pieces(
        self, files_df: DataFrame, workspace: Workspace
    ) -> tuple[DataFrame, DataFrame]:
        """Return the cached and newly computed key stats for the listed files. Only uncached files are opened."""
        # An interrupted run may have cached only some of a file's key stats.
        is_complete = F.count("*").over(Window.partitionBy("file", "run_no")) == F.col(
            "file_keys"
        )
        cached_stats_df = (
            self._log.read()
            .join(files_df, FILE_KEY_COLUMNS, "semi")
            .withColumn("whole", is_complete)
        )
        cached_stats_df = workspace.store(
            cached_stats_df.filter("whole").drop("whole", "run_no")
        )
        uncached_files_df = files_df.join(cached_stats_df, "file", "anti")
        new_stats_df = collect_file_key_stats(
            read_listed_parquet(uncached_files_df, self._schema), self._keys
        )
        return cached_stats_df, workspace.store(
            new_stats_df.join(files_df.drop("bytes"), "file")
        )

    def record(self, stats_df: DataFrame, retained_files_df: DataFrame) -> None:
        stats_df = stats_df.join(retained_files_df, "file", "semi")
        if not stats_df.isEmpty():
            self._log.add(stats_df, retained_files_df)


def compact_table(
    spark: SparkSession,
    table: str,
    target_bytes: int = TARGET_FILE_BYTES,
    force: bool = False,
    sort_by: Sequence[str] | None = None,
) -> CompactionResult:
    """Run ``compact`` on a catalog table, sorting by its clustering columns by default.

    Queries always see each row exactly once, even after an interrupted run. In a partitioned table, the
    exception is the partition whose files are being swapped: it can return duplicates, which persist until
    the next run if the swap is interrupted. Partitions outside the table's directory are skipped.
    """
    metadata = catalog.get_table_metadata(spark, table)
    if metadata.get("bucket_columns"):
        raise ValueError(f"{table} is bucketed, so its files cannot be merged")
    partition_columns = metadata.get("partition_columns", [])
    schema = warehouse.read_table(spark, table).drop(*partition_columns).schema
    sort_keys = metadata.get("clustering_columns", []) if sort_by is None else sort_by
    return compact(
        Dataset.of_table(spark, table), sort_keys, target_bytes, force, schema
    )


def compact_partitioned_table(
    table: PartitionedTable, target_bytes: int = TARGET_FILE_BYTES
) -> CompactionResult:
    """Run ``compact`` on a path-based table, such as the lake after many appends."""
    return compact(table.dataset, table.sort_by, target_bytes)


def compact(
    dataset: Dataset,
    sort_keys: Sequence[str],
    target_bytes: int,
    force: bool = False,
    schema: StructType | None = None,
) -> CompactionResult:
    """Rewrite each directory's compaction candidates into the same number of files or fewer.

    Output files are sorted by ``sort_keys`` and sized up to about ``target_bytes``. ``operators.binning``
    selects the candidates. For other files, only the key columns are read, and only by the first run that
    sees them, so the cost scales with the data written since the last run. Old files are replaced only
    after the row counts match. With ``force``, all files are rewritten and large ones are split.
    ``schema`` defaults to the merged schema of the files being rewritten.
    """
    spark = dataset.spark
    root = swaps.recover(dataset)
    with temporary(spark) as workspace:
        files_df = workspace.store(list_files(spark, root))
        if files_df.isEmpty():
            return CompactionResult(0, 0, 0, 0, 0)
        cache = _KeyRangeCache(
            dataset,
            sort_keys,
            schema or dataset.schema() or _read_files(files_df, None).schema,
        )
        cached_stats_df, new_stats_df = cache.pieces(files_df, workspace)
        bin_plan = plan_bins(
            cached_stats_df.unionByName(new_stats_df),
            sort_keys,
            target_bytes,
            force,
            workspace,
        )
        file_plan_df = workspace.store(
            files_df.join(bin_plan.files, "file", "left").fillna(
                {"goes": True, "file_rows": 0}
            )
        )
        cache.record(new_stats_df, file_plan_df.filter("NOT goes"))
        counts_before = file_plan_df.selectExpr(
            "count(*) AS files",
            "sum(file_rows) AS records",
            "count_if(goes) AS going_files",
            "sum(if(goes, file_rows, 0)) AS going_records",
        ).first()
        if not counts_before.going_files:
            return CompactionResult(
                counts_before.files,
                counts_before.files,
                counts_before.records,
                counts_before.records,
                0,
            )

        staging_path = swaps.get_staging_path(dataset, files.new_name())
        binned_df = bin_plan.deal(_read_files(file_plan_df.filter("goes"), schema))
        releases.validate_row_count(
            releases.write_counted(
                binned_df, staging_path, BIN_COLUMNS, sort_keys
            ).records,
            counts_before.going_records,
        )
        _swap_compacted_files(dataset, file_plan_df.filter("goes"), staging_path)

        files_after_df = workspace.store(
            list_files(spark, root).join(file_plan_df, FILE_KEY_COLUMNS, "left")
        )
        files_after, retained_row_count = files_after_df.selectExpr(
            "count(*)", "coalesce(sum(file_rows), 0)"
        ).first()
        new_row_count = read_listed_parquet(
            files_after_df.filter("file_rows IS NULL"),
            binned_df.drop(*BIN_COLUMNS).schema,
        ).count()
        return CompactionResult(
            counts_before.files,
            files_after,
            counts_before.records,
            retained_row_count + new_row_count,
            counts_before.going_files,
        )


def _read_files(files_df: DataFrame, schema: StructType | None) -> DataFrame:
    if schema:
        return read_listed_parquet(files_df, schema)
    return load_listed_files(
        files_df.sparkSession.read.format("parquet").option("mergeSchema", True),
        files_df,
    )


def _swap_compacted_files(
    dataset: Dataset, old_files_df: DataFrame, staging_path: str
) -> None:
    """Swap in compacted files one directory at a time. Paths are streamed to the driver, which moves each file."""

    def iter_staged_files(directory_id: int) -> Iterator[str]:
        bins_path = files.join(staging_path, f"{BIN_COLUMNS[0]}={directory_id}")
        for bin_name in files.list_names(dataset.spark, bins_path, "*"):
            for file_name in files.list_names(
                dataset.spark, files.join(bins_path, bin_name), "part-*"
            ):
                yield files.join(bins_path, bin_name, file_name)

    paths_df = old_files_df.select(
        folder_id("file").alias("folder"), file_path().alias("path")
    ).orderBy("folder", "path")
    for (directory_id, directory), rows in groupby(
        paths_df.toLocalIterator(),
        lambda row: (row.folder, posixpath.dirname(row.path)),
    ):
        swaps.swap_files(
            dataset,
            directory,
            (row.path for row in rows),
            iter_staged_files(directory_id),
        )
