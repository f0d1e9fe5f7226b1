"""Table statistics for the optimizer, aggregated from per-file summaries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    AtomicType,
    BinaryType,
    BooleanType,
    DateType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from kerbside.functions.sql import identifier, qualified_name
from kerbside.operators.summaries import create_literal_df
from kerbside.session import setting
from kerbside.sources import catalog, files, swaps
from kerbside.sources.inventory import FileInventory
from kerbside.sources.versions import Dataset


def get_table_inventory(spark: SparkSession, table: str) -> FileInventory:
    """Return the inventory of per-file summaries for a Parquet table, excluding nested columns."""
    dataset = Dataset.of_table(spark, table)
    atomic_fields = [
        field
        for field in spark.table(qualified_name(table)).schema
        if isinstance(field.dataType, AtomicType)
    ]
    schema = StructType(
        [StructField(field.name, field.dataType) for field in atomic_fields]
    )
    return FileInventory(
        spark,
        swaps.recover(dataset),
        dataset.history("statistics"),
        schema,
        sketches=True,
    )


def analyze_table(spark: SparkSession, table: str) -> int:
    """Write table and column statistics to the catalog, and return the number of files scanned.

    Only files without a summary are scanned, so after an append or compaction only new files are read.
    Counts, min/max values and string lengths exactly match a full ``ANALYZE TABLE`` scan. The optimizer
    needs the lengths to decide whether the data is small enough to broadcast.
    """
    inventory = get_table_inventory(spark, table)
    scanned_file_count = inventory.update()
    column_stats_sql = ", ".join(map(_build_column_statistics_sql, inventory.columns))
    table_stats_sql = f"struct(bytes AS sizeInBytes, row_count AS rowCount, struct({column_stats_sql}) AS colStats)"
    _write_catalog_statistics(
        spark,
        table,
        inventory.totals().selectExpr(f"to_json({table_stats_sql})").first()[0],
    )
    return scanned_file_count


def read_stored_statistics(
    spark: SparkSession, table: str, columns: Sequence[str]
) -> DataFrame:
    """Return the statistics ``analyze_table`` stored for the given numeric columns, without scanning data."""
    row_count = (
        catalog.get_table_metadata(spark, table).get("statistics", {}).get("num_rows")
    )
    if row_count is None:
        raise ValueError(f"{table} has no statistics; analyze it after every load")
    rows = []
    for column in columns:
        describe_df = spark.sql(
            f"DESCRIBE EXTENDED {qualified_name(table)} {identifier(column)}"
        )
        column_stats = {
            name: value for name, value in describe_df.collect() if value != "NULL"
        }
        rows.append(
            (
                column,
                row_count,
                *map(column_stats.get, ("num_nulls", "min", "max", "distinct_count")),
            )
        )
    return create_literal_df(
        spark,
        rows,
        "column_name string, row_count bigint, null_count bigint, min_value decimal(12,2),"
        " max_value decimal(12,2), distinct_estimate bigint",
    )


def _build_column_statistics_sql(column: StructField) -> str:
    """Build the SQL that converts a column's merged summary to the catalog's field names and string formats."""
    column_summary = f"summary.{identifier(column.name)}"
    non_null_count = f"(row_count - {column_summary}.nulls)"
    stat_exprs = [
        f"{column_summary}.nulls AS nullCount",
        f"least(hll_sketch_estimate({column_summary}.sketch), {non_null_count}) AS distinctCount",
    ]
    if isinstance(column.dataType, StringType | BinaryType):
        stat_exprs += [
            f"ceil(try_divide({column_summary}.length, {non_null_count})) AS avgLen",
            f"{column_summary}.longest AS maxLen",
        ]
    for name, bound in (
        ("min", f"string({column_summary}.least)"),
        ("max", f"string({column_summary}.greatest)"),
    ):
        if isinstance(column.dataType, TimestampNTZType):
            stat_exprs.append(
                f"{bound} || if(contains({bound}, '.'), '', '.0') AS {name}"
            )
        elif isinstance(column.dataType, NumericType | DateType | BooleanType):
            stat_exprs.append(f"{bound} AS {name}")
    return f"struct(2 AS version, {', '.join(stat_exprs)}) AS {identifier(column.name)}"


def _write_catalog_statistics(spark: SparkSession, table: str, stats_json: str) -> None:
    """Write statistics through the JVM catalog API, since no SQL statement accepts externally computed ones."""
    jackson = spark._jvm.com.fasterxml.jackson
    session_state = spark._jsparkSession.sessionState()
    stats_class = files.get_java_class(
        spark, "org.apache.spark.sql.catalyst.catalog.CatalogStatistics"
    )._java_lang_class
    mapper = jackson.databind.ObjectMapper().registerModule(
        jackson.module.scala.DefaultScalaModule()
    )
    mapper.configure(jackson.databind.DeserializationFeature.USE_LONG_FOR_INTS, True)
    table_identifier = session_state.sqlParser().parseTableIdentifier(
        qualified_name(table)
    )
    with setting(spark, "spark.sql.preserveCharVarcharTypeInfo", "true"):
        session_state.catalog().alterTableStats(
            table_identifier,
            spark._jvm.scala.Some(mapper.readValue(stats_json, stats_class)),
        )
