"""Helpers for running an operator as a series of Spark jobs whose results survive executor loss."""

import io
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.functions.sql import identifier
from kerbside.sources import files
from kerbside.sources.workspace import Workspace, temporary

Batches = Iterator[pa.RecordBatch]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_results_folder: ContextVar[str | None] = ContextVar("results_folder", default=None)


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors so they can import it even if it is not installed."""
    if spark.sparkContext in _shipped_contexts:
        return
    package_dir = Path(__file__).resolve().parent.parent
    if package_dir.is_dir():
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.write(module, module.relative_to(package_dir.parent))
        workspace = Workspace(spark)
        path = files.qualify_path(spark, workspace.path(f"{workspace.name}.zip"))
        file_system, hadoop_path = files.resolve_hadoop_path(spark, path)
        stream = file_system.create(hadoop_path, False)
        try:
            stream.write(zip_buffer.getvalue())
        finally:
            stream.close()
        spark.sparkContext.addPyFile(path)
    _shipped_contexts.add(spark.sparkContext)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, first shipping this package to the executors."""
    ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Workspace]:
    """Yield a temporary workspace for intermediate results and remove it on exit.

    Each step reads the materialised output of earlier steps, so its shuffle files are cleaned up as soon as it finishes.
    """
    workspace = Workspace(spark)
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield workspace
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
        workspace.remove()


def persist_result(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared folder so it stays readable after the scratch workspace is removed."""
    return Workspace(df.sparkSession, _results_folder.get()).store(df)


@contextmanager
def passing_results(spark: SparkSession) -> Iterator[None]:
    """Redirect ``persist_result`` to a temporary folder that is removed on exit, for callers that copy the result."""
    with temporary(spark) as workspace:
        token = _results_folder.set(workspace.path())
        try:
            yield
        finally:
            _results_folder.reset(token)


def unique_column_name(df: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def deduplicate_by_id(df: DataFrame, key: str, order_by: str) -> DataFrame:
    """Drop rows with a null ``key`` and keep the row with the smallest ``order_by`` (nulls last) for each key.

    Duplicates are rare, so check for them first with a shuffle of only the keys.
    """
    df = df.filter(F.col(key).isNotNull())
    if df.groupBy(F.col(key).alias("id")).count().filter("count > 1").isEmpty():
        return df
    row_col = unique_column_name(df, "row")
    sort_key = F.struct(F.col(order_by).isNull(), F.col(order_by))
    return (
        df.groupBy(key)
        .agg(F.min_by(F.struct("*"), sort_key).alias(row_col))
        .select(f"{row_col}.*")
    )


def prepare_texts(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``text`` for operators that compare documents with each other.

    Null texts become empty strings and rows with a null id are dropped. Duplicate ids are deduplicated,
    keeping the smallest non-null text.
    """
    docs = deduplicate_by_id(docs.select("doc_id", "text"), "doc_id", "text")
    return docs.select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
    )


def drop_docs_by_id(docs: DataFrame, ids_to_drop: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` as in ``prepare_texts`` and remove any ``doc_id`` in ``ids_to_drop``, keeping all columns."""
    remaining_df = deduplicate_by_id(docs, "doc_id", "text").join(
        ids_to_drop.select("doc_id"), "doc_id", "anti"
    )
    return remaining_df.select(*map(identifier, docs.columns))
