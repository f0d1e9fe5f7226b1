"""Register Parquet files in place as an external table and keep its schema and partitions in sync."""

import hashlib
import logging
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    LongType,
    NullType,
    StringType,
    StructField,
    StructType,
)

from kerbside.functions.sql import identifier, qualified_name, text
from kerbside.operators.widening import ColumnDiff, diff_schemas, widened
from kerbside.sources import catalog, files
from kerbside.sources.layouts import MixedFiles, infer_merged_schema, format_file_names
from kerbside.sources.listing import FileMetadataCache, list_files
from kerbside.sources.versions import Dataset
from kerbside.sources.workspace import Workspace, temporary

log = logging.getLogger(__name__)


class ColumnChange(NamedTuple):
    """A column-level schema difference between new files and the table, and its outcome.

    ``outcome`` is ``added`` or ``widened`` if the table changed, ``fits`` if the files use a narrower type,
    and ``conflict`` if no type can read both. ``files`` lists the files whose type differs.
    """

    column: str
    old_type: str | None
    new_type: str
    outcome: str
    files: str | None = None


class DiscoveryResult(NamedTuple):
    rows: DataFrame
    opened_files: int
    changes: list[ColumnChange]


def discover_table(spark: SparkSession, path: str, table: str) -> DiscoveryResult:
    """Register the Parquet files under ``path`` as a table, or update the existing table.

    The schema is inferred from the files, and partitions from ``name=value`` directories. Processed files
    are tracked in the table's namespace, so later runs open only new and modified files, even if the catalog
    entry is lost. Each run adds new partitions and columns and drops partitions that no longer exist.

    A column whose type has changed is widened if Spark can read the old and new files as a common type.
    Otherwise it keeps its type, queries on it fail for the new files, and every run reports those files
    until they are fixed.
    """
    location = files.qualify_path(spark, Dataset(spark, path).folder())
    digest = hashlib.sha256(location.encode()).hexdigest()[:16]
    cache = FileMetadataCache(
        spark,
        files.join(catalog.get_default_location(spark, table, "_discovered"), digest),
        "columns string",
    )
    schema = _get_known_schema(spark, path, table, cache)
    changes = []
    with temporary(spark) as workspace:
        files_df = list_files(spark, location)
        new_files_df = workspace.store(cache.unknown(files_df))
        if new_file_count := new_files_df.count():
            schema, changes, new_files_df = _merge_new_file_schemas(
                new_files_df, schema, workspace
            )
        if not schema:
            raise ValueError(f"there are no Parquet files under {path}")
        _register_table(spark, table, location, schema)
        if new_file_count:
            cache.add(
                new_files_df.withColumn(
                    "columns", F.lit(catalog.format_columns_ddl(schema.fields))
                ),
                files_df,
            )
    for change in changes:
        log.log(
            logging.INFO if change.outcome == "added" else logging.WARNING,
            "%s: %s",
            table,
            change,
        )
    return DiscoveryResult(spark.table(qualified_name(table)), new_file_count, changes)


def _get_known_schema(
    spark: SparkSession, path: str, table: str, cache: FileMetadataCache
) -> StructType:
    """Return the schema of the files discovered so far, excluding partition columns."""
    if not spark.catalog.tableExists(qualified_name(table)):
        cached_ddl = cache.read().agg(F.max_by("columns", "run_no")).first()[0]
        return StructType.fromDDL(cached_ddl) if cached_ddl else StructType()
    metadata = catalog.get_table_metadata(spark, table)
    if metadata["type"] != "EXTERNAL" or Dataset.of_table(
        spark, table
    ).path != files.qualify_path(spark, path):
        raise ValueError(
            f"{table} exists already, and is no external table over the files in {path}"
        )
    partition_columns = metadata.get("partition_columns", [])
    return StructType(
        [
            field
            for field in spark.table(qualified_name(table)).schema
            if field.name not in partition_columns
        ]
    )


def _merge_new_file_schemas(
    new_files_df: DataFrame, schema: StructType, workspace: Workspace
) -> tuple[StructType, list, DataFrame]:
    """Return ``schema`` merged with the new files' schemas, the column changes and the files without conflicts."""
    merged_schema = infer_merged_schema(new_files_df)
    if merged_schema and not any(
        diff.known for diff in diff_schemas(schema, merged_schema)
    ):
        return (
            widened(schema, merged_schema),
            list(map(_build_column_change, diff_schemas(schema, merged_schema))),
            new_files_df,
        )

    mixed_files = MixedFiles.examine(new_files_df, workspace)
    changes = []
    compatible_layouts = []
    mixed_files.require_readable()
    for layout in mixed_files.layouts:
        file_names = format_file_names(mixed_files.of(layout), layout.file_count)
        layout_changes = [
            _build_column_change(diff, file_names)
            for diff in diff_schemas(schema, layout.schema)
        ]
        if conflicts := [
            change for change in layout_changes if change.outcome == "conflict"
        ]:
            changes += conflicts
        else:
            changes += layout_changes
            schema = widened(schema, layout.schema)
            compatible_layouts.append(layout)
    return schema, changes, mixed_files.of(*compatible_layouts)


def _build_column_change(
    difference: ColumnDiff, names: str | None = None
) -> ColumnChange:
    column, old_type, new_type = difference
    if old_type is None:
        return ColumnChange(column, None, new_type.simpleString(), "added")
    # Spark's Parquet reader only widens a type to double if the conversion is lossless for every value.
    is_lossy = difference.common == DoubleType() and any(
        isinstance(x, LongType | DecimalType) for x in (old_type, new_type)
    )
    outcome = (
        "conflict"
        if is_lossy or not difference.common
        else "fits" if difference.common == old_type else "widened"
    )
    return ColumnChange(
        column, old_type.simpleString(), new_type.simpleString(), outcome, names
    )


def _register_table(
    spark: SparkSession, table: str, location: str, schema: StructType
) -> None:
    """Create or alter the table. Given the data schema, Spark infers partition columns without opening any files."""
    df = spark.read.schema(schema).parquet(location)
    quoted_table = qualified_name(table)
    # The type of an all-null partition column cannot be inferred, so default to string.
    fields = [
        StructField(f.name, StringType() if f.dataType == NullType() else f.dataType)
        for f in df.schema
    ]
    partition_columns = _get_partition_columns(df, location)
    if spark.catalog.tableExists(quoted_table):
        metadata = catalog.get_table_metadata(spark, table)
        diffs = list(diff_schemas(spark.table(quoted_table).schema, schema))
        storage_changed = (
            metadata["location"],
            metadata.get("partition_columns", []),
        ) != (location, partition_columns)
        if storage_changed or any(diff.known for diff in diffs):
            # Spark cannot alter these in place. Dropping an external table keeps its files, and its views work once it is recreated.
            spark.sql(f"DROP TABLE {quoted_table}")
        elif diffs:
            added_fields = [StructField(diff.column, diff.found) for diff in diffs]
            spark.sql(
                f"ALTER TABLE {quoted_table} ADD COLUMNS ({catalog.format_columns_ddl(added_fields)})"
            )
    partition_clause = (
        f"PARTITIONED BY ({', '.join(map(identifier, partition_columns))})"
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {quoted_table} ({catalog.format_columns_ddl(fields)}) USING parquet"
        f" {partition_clause if partition_columns else 'OPTIONS (recursiveFileLookup true)'} LOCATION {text(location)}"
    )
    if partition_columns:
        spark.sql(f"REPAIR TABLE {quoted_table} SYNC PARTITIONS")
    spark.catalog.refreshTable(quoted_table)


def _get_partition_columns(df: DataFrame, location: str) -> list[str]:
    """Return the partition columns Spark inferred from the directory names below ``location``."""
    uris = df._jdf.inputFiles()
    partition_dirs = (
        [segment for segment in uris[0].split("/")[:-1] if "=" in segment]
        if len(uris)
        else []
    )
    base_partition_depth = sum("=" in segment for segment in location.split("/"))
    return [
        unquote(segment.partition("=")[0])
        for segment in partition_dirs[base_partition_depth:]
    ]
