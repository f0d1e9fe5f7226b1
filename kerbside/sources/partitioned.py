"""A partitioned Parquet table whose writes are safe to interrupt and retry.

Each table supports a single writer at a time.
"""

import secrets
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbside.functions.sql import identifier, text
from kerbside.operators.joins import join_null_safe
from kerbside.operators.layout import range_partition
from kerbside.session import scale_shuffle_partitions_by_files
from kerbside.sources import files, swaps
from kerbside.sources.releases import StagedDataset, Release
from kerbside.sources.versions import Dataset
from kerbside.sources.workspace import set_aside

_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class PartitionedTable:
    """A table's location, schema, partitioning and sort order.

    Partition columns must hold numbers, dates or simple strings. With ``sort_by``, recommended for trip
    tables, each write produces sorted, evenly sized files covering contiguous ranges of those columns.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: Sequence[str]
    sort_by: Sequence[str] = ()

    @property
    def dataset(self) -> Dataset:
        return Dataset(self.spark, self.path)

    def exists(self) -> bool:
        return files.exists(self.spark, self.dataset.folder())

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table or the given partitions. The result is empty if nothing has been written yet."""
        df = swaps.read_dataset(self.dataset, self.schema)
        return df if partitions is None else df.filter(self.folder().isin(*partitions))

    def read_with_file(self) -> DataFrame:
        """Read all rows with their source ``file``. Runs recovery first, so it is meant for a job about to write."""
        df = self.spark.read.schema(self.schema).parquet(swaps.recover(self.dataset))
        return df.selectExpr(*self._columns, "_metadata.file_path AS file")

    def folder(self) -> Column:
        """Return an expression for a row's partition path, such as ``pickup_year=2024/pickup_month=12``."""
        parts = [
            f"{text(name + '=')} || coalesce(string({identifier(name)}), '{_NULL_PARTITION_VALUE}')"
            for name in self.partition_by
        ]
        return F.expr(" || '/' || ".join(parts))

    def folders_of(self, df: DataFrame) -> list[str]:
        """Return the sorted, distinct partition paths of the rows in ``df``."""
        return sorted(row[0] for row in df.select(self.folder()).distinct().collect())

    def stage(
        self, df: DataFrame, release: Release, *, placed: bool = False
    ) -> StagedDataset:
        """Stage a full overwrite that takes effect when ``release`` is published.

        Set ``placed`` if ``df`` is already range-partitioned in the table's order, to sort it without a shuffle.
        """
        partitioned_df = df.selectExpr(*self._columns) if placed else self._dealt(df)
        with scale_shuffle_partitions_by_files(df):
            return release.stage(
                self.dataset, partitioned_df, self.partition_by, self.sort_by
            )

    def overwrite(self, df: DataFrame, *, placed: bool = False) -> None:
        """Overwrite the whole table, including partitions with no new rows. A failed write leaves it unchanged."""
        with Release(self.spark) as release:
            self.stage(df, release, placed=placed)

    def append(self, df: DataFrame) -> None:
        self._add(df, swaps.recover(self.dataset))

    def rewrite(
        self, partitions: Collection[str], transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite the given partitions by applying ``transform`` to their rows, which must stay in those partitions.

        The new rows are written once to a staging directory and then swapped in. If this is interrupted at
        any point, ``read`` returns either all the old partitions or all the new ones.
        """
        swaps.recover(self.dataset)
        if partitions:
            swap_id = files.new_name()
            self._add(
                transform(self.read(partitions)),
                swaps.get_staging_path(self.dataset, swap_id),
            )
            swaps.swap_partitions(self.dataset, swap_id, partitions)

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Insert rows, replacing existing rows with the same key. The key must determine the partition."""
        if not self.exists():
            self.append(df)
            return
        with set_aside(df.selectExpr(*self._columns)) as df:

            def merge_updates(existing_df: DataFrame) -> DataFrame:
                return join_null_safe(
                    existing_df, df.select(*keys), keys, "anti"
                ).unionByName(df)

            self.rewrite(self.folders_of(df), merge_updates)

    @property
    def _columns(self) -> list[str]:
        return [identifier(name) for name in self.schema.names]

    def _dealt(self, df: DataFrame) -> DataFrame:
        """Repartition so that each task writes to a few table partitions instead of a small file in every one."""
        df = df.selectExpr(*self._columns)
        if self.sort_by:
            return range_partition(df, [*self.partition_by, *self.sort_by])
        return df.hint("rebalance", *self.partition_by)

    def _add(self, df: DataFrame, output_path: str) -> None:
        # Hadoop commits all completed task output under the application attempt ID, which Spark
        # leaves at 0. A random ID stops this write from committing output left by a killed job.
        attempt_options = {
            "mapreduce.job.application.attempt.id": 1 + secrets.randbelow(2**31 - 1)
        }
        df = self._dealt(df).sortWithinPartitions(*self.partition_by, *self.sort_by)
        df.write.partitionBy(*self.partition_by).options(**attempt_options).mode(
            "append"
        ).parquet(output_path)
