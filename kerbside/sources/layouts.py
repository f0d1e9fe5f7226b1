"""Read Parquet files with different schemas as a single table."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbside.operators.conform import conform
from kerbside.operators.summaries import create_literal_df, create_empty_df, union_all
from kerbside.operators.widening import diff_schemas, widened
from kerbside.sources.footers import read_footers
from kerbside.sources.listing import file_path, load_listed_files, read_listed_parquet
from kerbside.sources.workspace import Workspace, temporary

# If the requested schema includes this column, it is populated with each row's source file path.
SOURCE_FILE = "source_file"
# Maximum number of files named per problem in an error message. The rest are only counted.
MAX_REPORTED_FILES = 10


class FileConflictError(ValueError):
    """Raised when files are unreadable or have incompatible schemas."""


class SchemaGroup(NamedTuple):
    """Files that share a schema. If Spark cannot read them, ``schema`` is None and ``reason`` holds the error."""

    name: str
    file_count: int
    schema: StructType | None
    reason: str | None = None


def try_merge_schema_read(read: Callable[[], DataFrame]) -> DataFrame | None:
    """Run a ``mergeSchema`` read, returning None if column types conflict between files."""
    try:
        return read()
    except Py4JJavaError as error:
        if "CANNOT_MERGE_SCHEMAS" in str(error):
            return None
        raise


def infer_merged_schema(files_df: DataFrame) -> StructType | None:
    """Return the merged schema of the listed files, or None if their column types conflict."""
    reader = files_df.sparkSession.read.format("parquet").option("mergeSchema", True)
    merged_df = try_merge_schema_read(lambda: load_listed_files(reader, files_df))
    return merged_df and merged_df.schema


def read_with_type_widening(
    files_df: DataFrame, base: str | None = None, selected_df: DataFrame | None = None
) -> DataFrame:
    """Read the listed files, or the subset in ``selected_df``, with a schema widened to fit all listed files.

    Partition columns are discovered from the directories below ``base``. If a column has no common type,
    raise a ``FileConflictError`` naming the files.
    """
    if schema := infer_merged_schema(files_df):
        df = read_listed_parquet(files_df, schema, base)
        return (
            df
            if selected_df is None
            else read_listed_parquet(selected_df, df.schema, base)
        )
    with temporary(files_df.sparkSession) as workspace:
        mixed_files = MixedFiles.examine(workspace.store(files_df), workspace)
        schema = read_listed_parquet(
            mixed_files.files, mixed_files.common_schema(), base
        ).schema
        scan_files_df = (
            mixed_files.files
            if selected_df is None
            else workspace.store(mixed_files.files.join(selected_df, "file", "semi"))
        )
        return MixedFiles(scan_files_df, mixed_files.layouts).read(schema, base)


@dataclass(frozen=True)
class MixedFiles:
    """The ``read_footers`` output for a set of files, and their schema groups in descending order of file count."""

    files: DataFrame
    layouts: list[SchemaGroup]

    @classmethod
    def examine(cls, files_df: DataFrame, workspace: Workspace) -> "MixedFiles":
        """Group files by schema fingerprint and infer each group's Spark schema from a single sample file."""
        spark = files_df.sparkSession
        footers_df = read_footers(files_df, workspace)
        groups_df = (
            footers_df.filter("layout IS NOT NULL")
            .groupBy("layout")
            .agg(F.count("*"), F.min("file"))
        )
        groups = []
        for name, count, sample_file in sorted(
            groups_df.collect(), key=lambda row: (-row[1], row[2])
        ):
            try:
                df = load_listed_files(
                    spark.read.format("parquet"),
                    create_literal_df(spark, [[sample_file]], "file string"),
                )
                groups.append(SchemaGroup(name, count, df.schema))
            except AnalysisException as error:
                groups.append(SchemaGroup(name, count, None, error.getMessage()))
        return cls(footers_df, groups)

    def of(self, *groups: SchemaGroup) -> DataFrame:
        return self.files.filter(F.col("layout").isin([group.name for group in groups]))

    def require_readable(self) -> None:
        unreadable_df = self.files.filter("damage IS NOT NULL").union(
            self.of(*(x for x in self.layouts if x.reason))
        )
        if count := unreadable_df.count():
            raise FileConflictError(
                f"Spark cannot read {format_file_names(unreadable_df, count)}"
            )

    def common_schema(self) -> StructType:
        """Return a schema that fits all files, or raise an error naming those that conflict with more common ones."""
        self.require_readable()
        schema, conflicts = StructType(), []
        for group in self.layouts:
            if type_conflicts := [
                str(change)
                for change in diff_schemas(schema, group.schema)
                if not change.common
            ]:
                conflicts.append(
                    f"{', '.join(type_conflicts)} in {format_file_names(self.of(group), group.file_count)}"
                )
            schema = widened(schema, group.schema)
        if conflicts:
            raise FileConflictError("\n".join(conflicts))
        return schema

    def read(
        self,
        schema: StructType,
        base: str | None = None,
        file_column: str = SOURCE_FILE,
        **options: str | bool,
    ) -> DataFrame:
        """Read all rows as ``schema``, with one scan per group. Predicate pushdown and column pruning apply to each.

        Columns missing from a file are null, unless a partition directory below ``base`` supplies the value.
        """

        def read_group(group: SchemaGroup) -> DataFrame:
            existing_names = {
                name.lower() for name in (*group.schema.names, file_column)
            }
            read_schema = StructType(
                [
                    *group.schema,
                    *(
                        field
                        for field in schema
                        if field.name.lower() not in existing_names
                    ),
                ]
            )
            df = read_listed_parquet(self.of(group), read_schema, base, **options)
            if file_column in schema.names and file_column not in df.columns:
                df = df.withColumn(file_column, F.col("_metadata.file_path"))
            return conform(df, schema)

        return (
            union_all(map(read_group, self.layouts))
            if self.layouts
            else create_empty_df(self.files.sparkSession, schema)
        )


def widen_schema(schema: StructType, groups: Iterable[SchemaGroup]) -> StructType:
    """Widen the column types in ``schema`` to fit the given schema groups, without adding columns."""
    return reduce(widened, (group.schema for group in groups), schema)[: len(schema)]


def format_file_names(files_df: DataFrame, file_count: int) -> str:
    names = [
        row[0]
        for row in files_df.orderBy("file").select(file_path()).take(MAX_REPORTED_FILES)
    ]
    return ", ".join(names) + (
        f" and {file_count - len(names)} more" if file_count > len(names) else ""
    )
