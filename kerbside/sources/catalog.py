"""Create and describe namespaces and tables in the Spark catalog.

Table names may be dot-qualified. Each part is quoted before it is used in SQL.
"""

import json
import re
from collections.abc import Sequence
from itertools import takewhile
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from kerbside.functions.sql import identifier, qualified_name, text
from kerbside.operators.summaries import create_literal_df
from kerbside.session import setting
from kerbside.sources import files


def format_columns_ddl(fields: Sequence[StructField]) -> str:
    return ", ".join(
        f"{identifier(f.name)} {f.dataType.simpleString()}" for f in fields
    )


def ensure_namespace(
    spark: SparkSession, name: str, location: str | None = None, use: bool = True
) -> None:
    """Create a namespace if it does not exist. If ``use`` is true, make it the current namespace."""
    location_clause = f" LOCATION {text(location)}" if location else ""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {qualified_name(name)}{location_clause}")
    if use:
        spark.sql(f"USE {qualified_name(name)}")


def get_default_location(spark: SparkSession, table: str, *purpose: str) -> str:
    """Return a table's default directory in its namespace, or a metadata directory if ``purpose`` is given."""
    namespace, _, name = table.rpartition(".")
    database = spark.catalog.getDatabase(
        qualified_name(namespace or spark.catalog.currentDatabase())
    )
    return files.join(unquote(database.locationUri), *purpose, name.lower())


def ensure_table(
    spark: SparkSession, table: str, schema: StructType, cluster_by: Sequence[str] = ()
) -> None:
    """Create a typed Parquet table in its namespace's directory if it does not exist. Existing rows are kept.

    The location is set explicitly so that a catalog that has lost the table's entry re-registers the existing
    files instead of refusing to create it. Spark's in-memory catalog loses its entries with every session.
    """
    if spark.catalog.tableExists(qualified_name(table)):
        return
    location = get_default_location(spark, table)
    files.make_directory(spark, location)
    cluster_clause = (
        f" CLUSTER BY ({', '.join(map(identifier, cluster_by))})" if cluster_by else ""
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {qualified_name(table)} ({format_columns_ddl(schema.fields)})"
        f" USING parquet OPTIONS (pathGlobFilter '*'){cluster_clause} LOCATION {text(location)}"
    )


def get_table_metadata(spark: SparkSession, table: str) -> dict[str, Any]:
    """Return the catalog metadata for a table."""
    return json.loads(
        spark.sql(f"DESCRIBE EXTENDED {qualified_name(table)} AS JSON").first()[0]
    )


def set_location(spark: SparkSession, table: str, path: str) -> None:
    """Point a table at the files under ``path``."""
    if get_table_metadata(spark, table)["location"] != path:
        _alter(spark, table, f"SET LOCATION {text(path)}")


def set_file_filter(spark: SparkSession, table: str, pattern: str) -> None:
    """Restrict a table to files whose names match a glob. Spark ignores this for partitioned tables."""
    if (
        get_table_metadata(spark, table)
        .get("storage_properties", {})
        .get("pathGlobFilter", "*")
        != pattern
    ):
        _alter(
            spark, table, f"SET SERDEPROPERTIES ('pathGlobFilter' = {text(pattern)})"
        )


def _alter(spark: SparkSession, table: str, change: str) -> None:
    # Without this setting, Spark writes the table's varchar columns back to the catalog as plain strings.
    with setting(spark, "spark.sql.preserveCharVarcharTypeInfo", "true"):
        spark.sql(f"ALTER TABLE {qualified_name(table)} {change}")
    spark.catalog.refreshTable(qualified_name(table))


def get_declared_types(spark: SparkSession, table: str) -> dict[str, str]:
    """Return each column's declared type in order, including types like ``varchar(3)`` that DataFrames hide."""
    rows = spark.sql(f"DESCRIBE TABLE {qualified_name(table)}").collect()
    return {
        row.col_name: row.data_type for row in takewhile(lambda x: x.data_type, rows)
    }


def get_declared_schema(spark: SparkSession, table: str) -> StructType:
    types = get_declared_types(spark, table)
    return StructType.fromDDL(
        ", ".join(
            f"{identifier(name)} {data_type}" for name, data_type in types.items()
        )
    )


def describe_columns(spark: SparkSession, table: str) -> DataFrame:
    """Return one row per table column with its name, position, type and maximum string length."""
    rows = []
    for position, (name, declared_type) in enumerate(
        get_declared_types(spark, table).items(), start=1
    ):
        char_match = re.fullmatch(r"(varchar|char)\((\d+)\)", declared_type)
        rows.append(
            (
                name,
                position,
                *(char_match.groups() if char_match else (declared_type, None)),
            )
        )
    return create_literal_df(
        spark,
        rows,
        "column_name string, ordinal_position int, data_type string, character_maximum_length int",
    )


def describe_layout(spark: SparkSession, table: str) -> DataFrame:
    """Return one row with the table's name, first sort key and distribution key."""
    metadata = get_table_metadata(spark, table)
    distribution_keys = metadata.get("clustering_columns") or metadata.get(
        "bucket_columns"
    )
    sort_keys = metadata.get("clustering_columns") or metadata.get("sort_columns")
    row = (
        metadata["table_name"],
        sort_keys[0] if sort_keys else None,
        f"KEY({distribution_keys[0]})" if distribution_keys else "NONE",
    )
    return create_literal_df(
        spark, [row], "tablename string, sortkey1 string, diststyle string"
    )
