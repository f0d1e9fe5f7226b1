"""Partition rows for writing, and inspect the sort order and key ranges of stored files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions.sql import identifier


def range_partition(
    df: DataFrame, keys: Sequence[str], num_partitions: int | None = None
) -> DataFrame:
    """Range-partition rows evenly by ``keys``, with one partition per write task.

    A row hash is appended as a tiebreaker, so a skewed key, such as a date with a third of all trips,
    can be split across partitions. If ``num_partitions`` is omitted, Spark chooses the count.
    """
    range_cols = [*keys, F.expr(f"xxhash64({', '.join(map(identifier, df.columns))})")]
    return (
        df.repartitionByRange(num_partitions, *range_cols)
        if num_partitions
        else df.repartitionByRange(*range_cols)
    )


def sort_key_columns(keys: Sequence[str]) -> dict[str, Column]:
    """Return the sort key columns under internal aliases, or a single constant key if ``keys`` is empty."""
    return {f"_key_{i}": F.col(identifier(name)) for i, name in enumerate(keys)} or {
        "_key_0": F.lit(0)
    }


def folder_id(path_col: str) -> Column:
    """Return a hash of the file's parent folder path."""
    return F.xxhash64(
        F.left(
            path_col,
            F.length(path_col) - F.length(F.substring_index(path_col, "/", -1)),
        )
    )


def collect_file_key_stats(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row count (``rows``) for each ``file`` and ``key``. Only the key columns are read.

    Each row also has file-level stats: ``folder``, ``bytes``, ``file_rows``, the distinct key count
    (``file_keys``), the min and max key (``low``, ``high``), and whether the file is sorted (``in_order``).
    Keys should have low cardinality, such as date and hour.
    """
    row_index = F.col("_metadata.row_index")
    file_window = Window.partitionBy("file")
    key_stats = df.groupBy(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_size").alias("bytes"),
        F.struct(
            *(value.alias(name) for name, value in sort_key_columns(keys).items())
        ).alias("key"),
    ).agg(
        F.count("*").alias("rows"),
        F.min(row_index).alias("first"),
        F.max(row_index).alias("last"),
    )
    follows_previous_key = F.lag("last", default=-1).over(
        file_window.orderBy("key")
    ) < F.col("first")
    return key_stats.withColumn("follows", follows_previous_key).select(
        folder_id("file").alias("folder"),
        "file",
        "key",
        "rows",
        "bytes",
        F.sum("rows").over(file_window).alias("file_rows"),
        F.count("*").over(file_window).alias("file_keys"),
        F.min("key").over(file_window).alias("low"),
        F.max("key").over(file_window).alias("high"),
        F.bool_and("follows").over(file_window).alias("in_order"),
    )


def flag_overlapping_files(key_stats: DataFrame) -> DataFrame:
    """Return one row per file, with ``overlaps`` set if another file in its folder has a key inside its range.

    ``key_stats`` is the output of ``collect_file_key_stats``. Adjacent files may share a boundary key. To avoid
    pairwise comparisons, a running count gives the number of (file, key) entries strictly between a file's min
    and max key, which shows whether they all belong to that file.
    """
    key_counts = key_stats.groupBy("folder", "key").agg(F.count("*").alias("pieces"))
    key_counts = key_counts.withColumn(
        "so_far", F.sum("pieces").over(Window.partitionBy("folder").orderBy("key"))
    )
    entries_in_range = F.expr(
        "sum(if(key = high, so_far - pieces, 0) - if(key = low, so_far, 0))"
    )
    boundary_keys = key_stats.filter("key = low OR key = high").join(
        key_counts, ["folder", "key"]
    )
    files = boundary_keys.groupBy(
        "folder", "file", "bytes", "file_rows", "low", "high", "in_order"
    )
    return files.agg((entries_in_range > F.max("file_keys") - 2).alias("overlaps"))


def files_are_sorted(df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether every file backing ``df`` is sorted by ``keys``."""
    return collect_file_key_stats(df, keys).filter("NOT in_order").isEmpty()


def files_overlap(df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether any file has rows inside the key range of another file in the same folder."""
    return (
        not flag_overlapping_files(collect_file_key_stats(df, keys))
        .filter("overlaps")
        .isEmpty()
    )
