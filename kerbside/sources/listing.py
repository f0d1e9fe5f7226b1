"""File listings as DataFrames, so that selecting from a million files is an ordinary join."""

from pyspark.errors import SparkRuntimeException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbside.operators.summaries import create_empty_df
from kerbside.sources import files
from kerbside.sources.releases import Release
from kerbside.sources.versions import Dataset

# Uniquely identifies a file and distinguishes it from earlier versions at the same path.
FILE_KEY_COLUMNS = ["file", "bytes", "modified"]
FILE_LISTING_SCHEMA = "file string, bytes bigint, modified bigint"
# Maximum number of run directories in a ``FileMetadataCache`` before it is compacted.
MAX_LOGGED_RUNS = 32

_PARTITION_DISCOVERY_ERRORS = (
    "CONFLICTING_DIRECTORY_STRUCTURES",
    "CONFLICTING_PARTITION_COLUMN_NAMES",
)


def list_files(spark: SparkSession, *paths: str) -> DataFrame:
    """Recursively list the data files under ``paths`` as ``FILE_LISTING_SCHEMA`` rows, without opening them.

    ``file`` is a URI, as in ``_metadata.file_path``. Spark skips hidden and zero-byte files.
    """
    return _list_non_empty_files(_scan_binary_files(spark, *paths))


def list_files_including_empty(spark: SparkSession, folder: str) -> DataFrame:
    """Like ``list_files``, but include zero-byte files left by failed uploads. Their ``modified`` time is null."""
    binary_df = _scan_binary_files(spark, folder)
    uris = files.get_java_class(
        spark, "scala.collection.immutable.ArraySeq"
    ).unsafeWrapArray(binary_df._jdf.inputFiles())
    all_files_df = DataFrame(
        spark._jsparkSession.createDataset(uris, _get_string_encoder(spark)).toDF(),
        spark,
    )
    all_files_df = all_files_df.select(
        F.regexp_replace("value", "^([^/]+):///", "$1:/").alias("file")
    )
    non_empty_files_df = _list_non_empty_files(binary_df)
    empty_files_df = all_files_df.join(non_empty_files_df, "file", "anti").withColumn(
        "bytes", F.lit(0)
    )
    return non_empty_files_df.unionByName(empty_files_df, allowMissingColumns=True)


def _scan_binary_files(spark: SparkSession, *paths: str) -> DataFrame:
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )


def _list_non_empty_files(binary_df: DataFrame) -> DataFrame:
    columns = (
        "_metadata.file_path AS file",
        "length AS bytes",
        "unix_millis(modificationTime) AS modified",
    )
    # Coalesce because Spark sizes partitions by file size, even though no content is read here.
    return binary_df.selectExpr(*columns).coalesce(
        binary_df.sparkSession.sparkContext.defaultParallelism
    )


def _get_string_encoder(spark: SparkSession):
    return files.get_java_class(spark, "org.apache.spark.sql.Encoders").STRING()


def file_path() -> Column:
    """Return the URL-decoded path of the ``file`` column."""
    return F.url_decode(F.replace("file", F.lit("+"), F.lit("%2B")))


def load_listed_files(reader: DataFrameReader, files_df: DataFrame) -> DataFrame:
    """Load only the files listed in the ``file`` column.

    Spark plans every scan from a list of paths on the driver. The paths are collected there too, within the JVM.
    """
    spark = files_df.sparkSession
    escaped_paths_df = files_df.select(
        F.regexp_replace(file_path(), files.GLOB_METACHAR_PATTERN, r"\\$0")
    )
    paths = getattr(escaped_paths_df._jdf, "as")(_get_string_encoder(spark))
    return DataFrame(reader._jreader.load(paths.collect()), spark)


def read_listed_parquet(
    files_df: DataFrame,
    schema: StructType,
    base: str | None = None,
    **options: str | bool,
) -> DataFrame:
    """Read the listed Parquet files, discovering partition columns below ``base`` where possible."""
    spark = files_df.sparkSession

    def read(**extra_options: str) -> DataFrame:
        return load_listed_files(
            spark.read.format("parquet")
            .schema(schema)
            .options(**options, **extra_options),
            files_df,
        )

    if not base or files.is_file(spark, base):
        return read()
    try:
        return read(basePath=base)
    except SparkRuntimeException as error:
        if error.getCondition() not in _PARTITION_DISCOVERY_ERRORS:
            raise
        return read()


class FileMetadataCache:
    """Per-file metadata, persisted under ``path`` so that no file is opened twice.

    Each run appends a directory. An interrupted run writes complete rows or none, and the next run picks up
    the missing files. After ``MAX_LOGGED_RUNS`` runs, the cache is compacted into a new release without the
    entries for modified or deleted files. Read cost therefore scales with the current file count, not job age.
    """

    def __init__(self, spark: SparkSession, path: str, findings: str):
        self._spark = spark
        self._dataset = Dataset(spark, path)
        self._schema = StructType.fromDDL(
            f"{FILE_LISTING_SCHEMA}, run_no int, {findings}"
        )

    def read(self) -> DataFrame:
        """Return all entries, including stale ones for files modified or deleted since the last compaction."""
        if not files.exists(self._spark, folder := self._dataset.folder()):
            return create_empty_df(self._spark, self._schema)
        return (
            self._spark.read.schema(self._schema)
            .option("recursiveFileLookup", True)
            .parquet(folder)
        )

    def unknown(self, files_df: DataFrame) -> DataFrame:
        return files_df.join(self.read(), FILE_KEY_COLUMNS, "anti")

    def add(
        self,
        metadata_df: DataFrame,
        current_files_df: DataFrame,
        run_no: int | None = None,
    ) -> None:
        """Append one run's entries, by default under the next run number.

        If this triggers a compaction, only entries for files in ``current_files_df`` are retained.
        """
        run_no = run_no or (self.read().agg(F.max("run_no")).first()[0] or 0) + 1
        entries_df = metadata_df.withColumn("run_no", F.lit(run_no)).select(
            *self._schema.names
        )
        folder = self._dataset.folder()
        entries_df.hint("rebalance").write.parquet(files.join(folder, files.new_name()))
        if (
            sum(1 for _ in files.list_names(self._spark, folder, "[0-9]*"))
            > MAX_LOGGED_RUNS
        ):
            self._merge(current_files_df)

    def _merge(self, current_files_df: DataFrame) -> None:
        self._dataset.settle()
        with Release(self._spark) as release:
            release.stage(
                self._dataset,
                self.read()
                .join(current_files_df, FILE_KEY_COLUMNS, "semi")
                .hint("rebalance"),
            )
