"""A persistent inventory of the Parquet files in a directory, with per-file column statistics.

Spark cannot prune Parquet files on a ``timestamp_ntz`` column, and has to open a file to skip it on any
other type. The inventory prunes files without opening them. Its statistics are also mergeable, so
directory-level metrics only require scanning the new files.
"""

import hashlib
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime
from decimal import Decimal
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from kerbside.functions.predicates import is_true
from kerbside.functions.sql import identifier
from kerbside.operators.summaries import create_literal_df
from kerbside.operators.widening import diff_schemas
from kerbside.sources import files
from kerbside.sources.layouts import (
    MixedFiles,
    infer_merged_schema,
    read_with_type_widening,
)
from kerbside.sources.listing import (
    FILE_KEY_COLUMNS,
    FileMetadataCache,
    list_files,
    read_listed_parquet,
)
from kerbside.sources.workspace import Workspace, temporary

# An inclusive range bound. A date covers the whole day, and None means unbounded.
Bound = date | datetime | int | float | Decimal | str | None

# An HLL sketch with 2 ** 11 registers takes up to 2 KB and estimates distinct counts with about 2.3% error.
_SKETCH_BITS = 11
_FILE_COLUMN = "_inventory_file"


class _ColumnMetric(NamedTuple):
    """A column metric, with SQL templates to compute it per file and merge it across files. ``{0}`` is the input."""

    name: str
    kind: str
    of_values: str
    merged: str
    without_rows: str = "NULL"


def may_overlap_range(column: str, lower: Bound, upper: Bound) -> Column:
    """Return a predicate for entries whose file may contain ``column`` values within the bounds."""
    summary = F.col("summary")[column]
    return is_true(
        _meets_lower_bound(summary["greatest"], lower)
        & _meets_upper_bound(summary["least"], upper)
    ) | _has_type_changed(column)


def is_within_range(column: str, lower: Bound, upper: Bound) -> Column:
    """Return a predicate for entries whose non-null ``column`` values are all guaranteed to be within the bounds."""
    summary = F.col("summary")[column]
    return is_true(
        _meets_lower_bound(summary["least"], lower)
        & _meets_upper_bound(summary["greatest"], upper)
    ) & ~_has_type_changed(column)


def _is_between(column: str, lower: Bound, upper: Bound) -> Column:
    value = F.col(identifier(column))
    return _meets_lower_bound(value, lower) & _meets_upper_bound(value, upper)


def _meets_lower_bound(value: Column, lower: Bound) -> Column:
    return (
        value.isNotNull()
        if lower is None
        else _cast_for_bound(lower, value) >= _bound_to_literal(lower)
    )


def _meets_upper_bound(value: Column, upper: Bound) -> Column:
    return (
        value.isNotNull()
        if upper is None
        else _cast_for_bound(upper, value) <= _bound_to_literal(upper)
    )


def _cast_for_bound(bound: Bound, value: Column) -> Column:
    return F.to_date(value) if type(bound) is date else value


def _bound_to_literal(bound: Bound) -> Column:
    """Build a literal. Naive datetimes become ``timestamp_ntz``, as Spark would assume the system time zone."""
    is_naive = isinstance(bound, datetime) and not bound.tzinfo
    return F.lit(bound.isoformat()).cast("timestamp_ntz") if is_naive else F.lit(bound)


def _has_type_changed(column: str) -> Column:
    return is_true(F.array_contains("retyped", column.lower()))


@dataclass(frozen=True)
class FileInventory:
    """An inventory of the files under ``folder``, stored under ``path``.

    Each entry holds the ``file``, its size in ``bytes``, its ``modified`` time, the ``run_no`` that recorded it,
    its ``row_count``, and a ``summary`` for each of ``columns``: null count (``nulls``), min (``least``) and max
    (``greatest``). ``sketches`` adds a HyperLogLog ``sketch`` and, for string and binary columns, the total
    ``length`` and max length (``longest``). Each combination of folder and columns is a separate inventory, and
    several can share a path.

    Column types may vary between files. If a file's type cannot be widened to the one in ``columns``, the entry
    lists the column as ``retyped``. Values that cannot be cast then count as nulls, and the column is not used
    to prune that file.
    """

    spark: SparkSession
    folder: str
    path: str
    columns: StructType
    sketches: bool = False

    def update(self, run_no: int | None = None) -> int:
        """Record new and modified files, without opening any others, and return their count.

        This is a no-op if there are none. ``run_no`` defaults to the last recorded run number plus one.
        """
        with temporary(self.spark) as workspace:
            files_df = self._listed()
            new_files_df = workspace.store(self._log.unknown(files_df))
            if count := new_files_df.count():
                self._log.add(
                    self._entries(*self._open(new_files_df, workspace)),
                    files_df,
                    run_no,
                )
        return count

    def read(self) -> DataFrame:
        """Return the entries for files that still exist and are unmodified."""
        return self._log.read().join(self._listed(), FILE_KEY_COLUMNS, "semi")

    def files_between(self, column: str, lower: Bound, upper: Bound) -> DataFrame:
        """Return the files that cannot be pruned for a range, including any not yet in the inventory."""
        return self._listed().join(
            self._log.read().filter(~may_overlap_range(column, lower, upper)),
            FILE_KEY_COLUMNS,
            "anti",
        )

    def rows_between(
        self, column: str, lower: Bound, upper: Bound, schema: StructType | None = None
    ) -> DataFrame:
        """Read the rows with ``column`` within the bounds, scanning only the files from ``files_between``.

        ``schema`` defaults to the merged, widened schema of those files, or to the schema of the most recently
        modified file if all were pruned.
        """
        selected_df = self.files_between(column, lower, upper)
        range_filter = _is_between(column, lower, upper)
        if schema:
            return read_listed_parquet(selected_df, schema, self.folder).filter(
                range_filter
            )
        if selected_df.isEmpty():
            return read_with_type_widening(
                self._listed().orderBy(F.desc("modified"), "file").limit(1),
                self.folder,
                selected_df,
            )
        return read_with_type_widening(selected_df, self.folder).filter(range_filter)

    def count_between(self, column: str, lower: Bound, upper: Bound) -> int:
        """Count the rows within the bounds, opening only files that straddle a bound or lack usable statistics."""
        contained_df = self.read().filter(is_within_range(column, lower, upper))
        metadata_count = (
            contained_df.agg(
                F.sum(F.col("row_count") - F.col("summary")[column]["nulls"])
            ).first()[0]
            or 0
        )
        remaining_df = self.files_between(column, lower, upper).join(
            contained_df, "file", "anti"
        )
        if remaining_df.isEmpty():
            return metadata_count
        return (
            metadata_count
            + read_with_type_widening(remaining_df, self.folder)
            .filter(_is_between(column, lower, upper))
            .count()
        )

    def explain_period(
        self, column: str, start_date: date, end_date: date
    ) -> DataFrame:
        """Add to each entry whether a date range query scans it (``opened``) and its match count (``period_rows``)."""
        scanned_df = self.files_between(column, start_date, end_date).select(
            "file", F.lit(True).alias("opened")
        )
        df = self.rows_between(column, start_date, end_date, self.columns)
        counts_df = df.groupBy(F.col("_metadata.file_path").alias("file")).agg(
            F.count("*").alias("period_rows")
        )
        report_df = (
            self.read().join(scanned_df, "file", "left").join(counts_df, "file", "left")
        )
        return report_df.fillna({"opened": False, "period_rows": 0})

    def totals(self) -> DataFrame:
        """Aggregate ``bytes``, ``row_count`` and ``summary`` across all recorded files into one row.

        The summary has the same metrics as a per-file summary, with each ``sketch`` merged to cover all values.
        """
        summary = self._summary(
            lambda column, metric: metric.merged.format(
                f"summary.{column}.{metric.name}"
            )
        )
        sums = [
            f"coalesce(sum({name}), 0) AS {name}" for name in ("bytes", "row_count")
        ]
        return self.read().selectExpr(*sums, summary)

    @cached_property
    def _log(self) -> FileMetadataCache:
        metric_ddls = {
            field.name: ", ".join(f"{x.name}: {x.kind}" for x in self._figures(field))
            for field in self.columns
        }
        summary_ddl = ", ".join(
            f"{identifier(name)}: struct<{ddl}>" for name, ddl in metric_ddls.items()
        )
        name = hashlib.sha256(
            f"{files.qualify_path(self.spark, self.folder)} {summary_ddl}".encode()
        ).hexdigest()[:16]
        metadata_ddl = (
            f"row_count bigint, summary struct<{summary_ddl}>, retyped array<string>"
        )
        return FileMetadataCache(self.spark, files.join(self.path, name), metadata_ddl)

    def _listed(self) -> DataFrame:
        return list_files(self.spark, self.folder)

    def _open(
        self, files_df: DataFrame, workspace: Workspace
    ) -> tuple[DataFrame, DataFrame]:
        """Return the file listing with ``retyped`` added, and the files' rows as ``columns`` plus ``_FILE_COLUMN``."""
        merged_schema = infer_merged_schema(files_df)
        if merged_schema and not any(
            change.known for change in diff_schemas(self.columns, merged_schema)
        ):
            df = read_listed_parquet(files_df, self.columns, self.folder).withColumn(
                _FILE_COLUMN, F.col("_metadata.file_path")
            )
            return files_df.withColumn("retyped", F.array().cast("array<string>")), df

        mixed_files = MixedFiles.examine(files_df, workspace)
        mixed_files.require_readable()
        retyped = [
            (group.name, self._misfits(group.schema)) for group in mixed_files.layouts
        ]
        files_df = mixed_files.files.join(
            create_literal_df(
                self.spark, retyped, "layout string, retyped array<string>"
            ),
            "layout",
        )
        df = mixed_files.read(
            StructType([*self.columns]).add(_FILE_COLUMN, "string"),
            self.folder,
            file_column=_FILE_COLUMN,
        )
        return files_df.select(*FILE_KEY_COLUMNS, "retyped"), df

    def _misfits(self, file_schema: StructType) -> list[str]:
        type_changes = (
            change for change in diff_schemas(self.columns, file_schema) if change.known
        )
        return [
            change.column.lower()
            for change in type_changes
            if change.common != change.known
        ]

    def _figures(self, column: StructField) -> list[_ColumnMetric]:
        metrics = [
            _ColumnMetric(
                "nulls",
                "bigint",
                "count(*) - count({0})",
                "coalesce(sum({0}), 0)",
                without_rows="0L",
            ),
            _ColumnMetric(
                "least", column.dataType.simpleString(), "min({0})", "min({0})"
            ),
            _ColumnMetric(
                "greatest", column.dataType.simpleString(), "max({0})", "max({0})"
            ),
        ]
        if self.sketches:
            sketch_sql = (
                f"hll_sketch_agg(nvl2({{0}}, xxhash64({{0}}), NULL), {_SKETCH_BITS})"
            )
            metrics.append(
                _ColumnMetric("sketch", "binary", sketch_sql, "hll_union_agg({0})")
            )
        if self.sketches and isinstance(column.dataType, StringType | BinaryType):
            metrics.append(
                _ColumnMetric("length", "bigint", "sum(length({0}))", "sum({0})")
            )
            metrics.append(
                _ColumnMetric("longest", "int", "max(length({0}))", "max({0})")
            )
        return metrics

    def _summary(
        self, build_expr: Callable[[str, _ColumnMetric], str], alias: str = "summary"
    ) -> str:
        """Build the SQL for a summary struct by calling ``build_expr`` for each quoted column name and metric."""
        column_exprs = []
        for field in self.columns:
            column = identifier(field.name)
            metrics_sql = ", ".join(
                f"{build_expr(column, metric)} AS {metric.name}"
                for metric in self._figures(field)
            )
            column_exprs.append(f"struct({metrics_sql}) AS {column}")
        return f"struct({', '.join(column_exprs)}) AS {alias}"

    def _entries(self, files_df: DataFrame, df: DataFrame) -> DataFrame:
        summary = self._summary(lambda column, metric: metric.of_values.format(column))
        empty_summary = self._summary(
            lambda _, metric: f"CAST({metric.without_rows} AS {metric.kind})", "blank"
        )
        stats_df = df.groupBy(F.col(_FILE_COLUMN).alias("file")).agg(
            F.count("*").alias("row_count"), F.expr(summary)
        )
        entries_df = (
            files_df.join(stats_df, "file", "left")
            .fillna({"row_count": 0})
            .selectExpr("*", empty_summary)
        )
        return entries_df.withColumn("summary", F.coalesce("summary", "blank"))
