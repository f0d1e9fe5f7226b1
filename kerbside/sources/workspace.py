"""Scratch space for a run's intermediate results, on storage that survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from kerbside.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_shared_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="kerbside-"))
    return sc.getCheckpointDir()


class Workspace:
    """A uniquely named scratch directory under ``parent``, which defaults to the shared checkpoint directory."""

    def __init__(self, spark: SparkSession, parent: str | None = None):
        self.spark = spark
        self.name = f"kerbside_{uuid4().hex}"
        self._root = files.join(parent or get_shared_checkpoint_dir(spark), self.name)
        self._numbers = count()
        self._stored: list[tuple[DataFrame, str]] = []

    def path(self, *parts: str) -> str:
        return files.join(self._root, *parts)

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` in the workspace and return a DataFrame backed by the written files.

        This truncates the lineage, enables column pruning downstream, and gives the optimizer the
        actual data size.
        """
        path = self.path(f"stored_{next(self._numbers)}")
        rows.write.parquet(path)
        materialized_df = self.spark.read.schema(rows.schema).parquet(path)
        self._stored.append((materialized_df, path))
        return materialized_df

    def free(self, *unused_dfs: DataFrame) -> None:
        """Delete the files behind ``store`` results that are no longer needed. Other DataFrames are ignored."""
        for materialized_df, path in self._stored:
            if any(materialized_df is df for df in unused_dfs):
                file_system, hadoop_path = files.resolve_hadoop_path(self.spark, path)
                file_system.delete(hadoop_path, True)

    def remove(self) -> None:
        """Delete this workspace. DataFrames that read from it stop working."""
        file_system, hadoop_path = files.resolve_hadoop_path(self.spark, self._root)
        file_system.delete(hadoop_path, True)


@contextmanager
def temporary(spark: SparkSession, parent: str | None = None) -> Iterator[Workspace]:
    """Yield a temporary workspace and delete it on exit."""
    workspace = Workspace(spark, parent)
    try:
        yield workspace
    finally:
        workspace.remove()


@contextmanager
def set_aside(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` in a temporary workspace that is deleted on exit."""
    with temporary(rows.sparkSession) as workspace:
        yield workspace.store(rows)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across actions until exit. Lineage is preserved, so lost blocks are recomputed."""
    rows = rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
