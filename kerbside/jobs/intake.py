"""Loading a raw folder in which some files are damaged or have other columns than expected."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StringType, StructType

from kerbside.operators.joins import join_null_safe
from kerbside.operators.summaries import create_literal_df
from kerbside.operators.widening import diff_schemas
from kerbside.sources import files
from kerbside.sources.layouts import SOURCE_FILE, SchemaGroup, MixedFiles, widen_schema
from kerbside.sources.listing import list_files_including_empty
from kerbside.sources.releases import Release
from kerbside.sources.swaps import read_dataset
from kerbside.sources.versions import Dataset
from kerbside.sources.workspace import temporary

OK = "ok"
ADAPTED = "adapted"
CONFLICT = "conflict"
UNREADABLE = "unreadable"
LOADED_STATUSES = (OK, ADAPTED)

# On a corrupt page, skip the rest of the file instead of failing the job. The file then yields too few rows.
_TOLERANT_READ_OPTIONS = {
    "ignoreCorruptFiles": True,
    "parquet.page.verify-checksum.enabled": True,
}


class IngestResult(NamedTuple):
    """The loaded ``rows``, each with its ``source_file``, and a ``report`` with one row per ``file``.

    The report also has ``status``, ``conflict_column``, ``reason`` (null for ``ok`` files) and ``loaded_rows``.
    """

    rows: DataFrame
    report: DataFrame

    def set_aside(self) -> DataFrame:
        return self.report.filter(~F.col("status").isin(*LOADED_STATUSES))


class _SchemaCheckResult(NamedTuple):
    status: str
    conflict_column: str | None = None
    reason: str | None = None


def take_in(
    spark: SparkSession, source_path: str, expected_schema: StructType, target_path: str
) -> IngestResult:
    """Load Parquet files from ``source_path`` into ``target_path``/rows, with a report in ``target_path``/report.

    A file is ``ok`` if it has every column of ``expected_schema``; extra columns are allowed. It is
    ``adapted`` if a column is missing (filled with null), is named in a different case, or has a different
    type (the output type is widened to hold all values). These files are loaded in full, without cleaning.
    A file is skipped entirely if it has a type ``conflict``, such as strings in a numeric column, or is
    ``unreadable`` because its footer or any page is corrupt. Zero-byte files are also reported as unreadable.

    The raw files are not modified. The rows and report are replaced atomically, so reruns are idempotent.
    """
    rows_dataset = Dataset(spark, files.join(target_path, "rows"))
    report_dataset = Dataset(spark, files.join(target_path, "report"))
    with temporary(spark) as workspace, Release(spark) as release:
        source_files = MixedFiles.examine(
            workspace.store(list_files_including_empty(spark, source_path)), workspace
        )
        schema_checks = {
            group.name: _check_schema(group, expected_schema)
            for group in source_files.layouts
        } | {None: _SchemaCheckResult(UNREADABLE)}
        loadable_groups = [
            group
            for group in source_files.layouts
            if schema_checks[group.name].status in LOADED_STATUSES
        ]
        schema = widen_schema(expected_schema, loadable_groups).add(
            SOURCE_FILE, StringType()
        )

        staged = release.stage(
            rows_dataset,
            MixedFiles(source_files.files, loadable_groups).read(
                schema, **_TOLERANT_READ_OPTIONS
            ),
        )
        report_df = release.stage(
            report_dataset,
            _build_file_report(source_files.files, schema_checks, staged.rows).hint(
                "rebalance"
            ),
            ["status"],
        ).rows
        if (report_df.agg(F.sum("loaded_rows")).first()[0] or 0) != staged.records:
            valid_files = source_files.files.join(
                report_df.filter(F.col("status").isin(*LOADED_STATUSES)), "file", "semi"
            )
            release.stage(
                rows_dataset, MixedFiles(valid_files, loadable_groups).read(schema)
            )
    return IngestResult(read_dataset(rows_dataset), read_dataset(report_dataset))


def _check_schema(
    group: SchemaGroup, expected_schema: StructType
) -> _SchemaCheckResult:
    if group.reason:
        return _SchemaCheckResult(UNREADABLE, reason=group.reason)
    type_diffs = [
        diff for diff in diff_schemas(expected_schema, group.schema) if diff.known
    ]
    for diff in type_diffs:
        can_cast_to_string = diff.known == StringType() and isinstance(
            diff.found, AtomicType
        )
        if not diff.common and not can_cast_to_string:
            return _SchemaCheckResult(CONFLICT, diff.column, str(diff))
    actual_names = {name.lower(): name for name in group.schema.names}
    name_diffs = [
        f"{name} is {actual}"
        for name in expected_schema.names
        if (actual := actual_names.get(name.lower(), "missing")) != name
    ]
    return (
        _SchemaCheckResult(
            ADAPTED, reason=", ".join([*map(str, type_diffs), *name_diffs])
        )
        if type_diffs or name_diffs
        else _SchemaCheckResult(OK)
    )


def _build_file_report(
    file_metadata: DataFrame,
    schema_checks: dict[str | None, _SchemaCheckResult],
    loaded_df: DataFrame,
) -> DataFrame:
    """Report each file's schema check result, or ``unreadable`` if fewer rows were read than its footer declares."""
    check_rows = [(group_name, *result) for group_name, result in schema_checks.items()]
    schema_ddl = "layout string, status string, conflict_column string, reason string"
    read_counts = loaded_df.groupBy(F.col(SOURCE_FILE).alias("file")).agg(
        F.count("*").alias("read_rows")
    )
    checked_files = join_null_safe(
        file_metadata,
        create_literal_df(file_metadata.sparkSession, check_rows, schema_ddl),
        ["layout"],
        "inner",
    )
    is_loadable = F.col("status").isin(*LOADED_STATUSES)
    is_complete = F.col("read_rows") == F.col("row_count")
    partial_read_reason = F.format_string(
        "only %d of %d rows could be read", "read_rows", "row_count"
    )
    return (
        checked_files.join(read_counts, "file", "left")
        .fillna({"read_rows": 0})
        .select(
            "file",
            F.when(is_loadable & ~is_complete, UNREADABLE)
            .otherwise(F.col("status"))
            .alias("status"),
            "conflict_column",
            F.coalesce(
                "damage",
                F.when(is_loadable & ~is_complete, partial_read_reason),
                "reason",
            ).alias("reason"),
            F.when(is_complete, F.col("read_rows")).otherwise(0).alias("loaded_rows"),
        )
    )
