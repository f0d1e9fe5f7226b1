"""Compaction planning: select the files to rewrite and bin-pack their rows into new files.

A file is healthy if it is sorted, is at least half the target size, and overlaps no other file's key range.
Healthy files are retained and split their folder's key space into gaps. Rows from all other files are packed
per gap, so no new file spans a retained one. A late-arriving file with a few rows on scattered dates therefore
only causes a rewrite of the files holding those dates, not of every file between its min and max date.

Each input file contributes a budget of one output file, split among the gaps by row count. A gap with a budget
of less than one file absorbs the adjacent healthy file, so the file count never increases.

Each output file is sorted by a single task, whose memory use depends on row count rather than compressed size.
A file therefore also counts as full size once it has ``ROWS_PER_PARTITION`` rows.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside.operators.joins import join_lookup
from kerbside.operators.layout import (
    folder_id,
    flag_overlapping_files,
    sort_key_columns,
)
from kerbside.session import MAX_SHUFFLE_PARTITIONS, ROWS_PER_PARTITION
from kerbside.sources.workspace import Workspace

# Columns that identify a row's output file.
BIN_COLUMNS = ("bin_folder", "bin_number")

_GAP_KEYS = ["folder", "gap"]
# The epsilon allows for floating-point error: a file's fractions may sum to slightly less than one.
_FILE_BUDGET_SQL = "floor(sum(rows / file_rows) + 1e-9)"
_STEPS_PER_KEY = 1 << 30


class BinPlan(NamedTuple):
    """A compaction plan: which files to rewrite and how their rows map to output files (bins).

    ``files`` lists each non-empty ``file`` with its ``file_rows`` and whether it is rewritten (``goes``).
    ``spans`` maps each key to an interval on a per-folder axis, on which each output file has length one.
    Bins are numbered consecutively across folders, with each folder starting at ``_first``.
    """

    files: DataFrame
    spans: DataFrame
    keys: Sequence[str]

    def deal(self, rows: DataFrame) -> DataFrame:
        """Assign bins and give each its own partition. Hash partitioning would put several bins in some tasks."""
        num_bins = (
            self.spans.agg(F.max(F.col("_first") + F.ceil("_end"))).first()[0] or 1
        )
        return self.assign(rows).repartitionById(
            min(num_bins, MAX_SHUFFLE_PARTITIONS), BIN_COLUMNS[1]
        )

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add ``BIN_COLUMNS`` to the rows being rewritten. Hot keys are split by a hash of the row position."""
        key_cols, (folder_col, bin_col) = sort_key_columns(self.keys), BIN_COLUMNS
        salt = (
            F.pmod(
                F.xxhash64("_metadata.file_path", "_metadata.row_index"),
                F.lit(_STEPS_PER_KEY),
            )
            / _STEPS_PER_KEY
        )
        rows = rows.withColumns(
            {folder_col: folder_id("_metadata.file_path"), "_draw": salt, **key_cols}
        )
        rows = join_lookup(
            rows,
            self.spans.withColumnRenamed("folder", folder_col),
            [folder_col, *key_cols],
        )
        bin_id = F.expr(
            "int(_first + least(floor(_begin + _draw * (_end - _begin)), ceil(_end) - 1))"
        )
        return rows.withColumn(bin_col, bin_id).drop(
            "_draw", "_first", "_begin", "_end", *key_cols
        )


def plan_bins(
    key_stats: DataFrame,
    keys: Sequence[str],
    target_bytes: int,
    force: bool,
    workspace: Workspace,
) -> BinPlan:
    """Plan output files of up to about ``target_bytes`` from materialized ``layout.collect_file_key_stats`` output.

    With ``force``, every file is rewritten, into as many output files as the target size requires.
    """
    is_clustered = F.col("in_order") & ~F.col("overlaps") & F.lit(not force)
    is_large = (2 * F.col("bytes") >= target_bytes) | (
        2 * F.col("file_rows") >= ROWS_PER_PARTITION
    )
    file_stats = workspace.store(
        flag_overlapping_files(key_stats).withColumns(
            {"sound": is_clustered, "healthy": is_clustered & is_large}
        )
    )
    candidates = workspace.store(_assign_gaps(key_stats, file_stats))

    files_by_size = F.expr("sum(rows / file_rows * bytes)") / target_bytes
    files_needed = F.ceil(F.greatest(files_by_size, F.sum("rows") / ROWS_PER_PARTITION))
    gaps = candidates.groupBy(*_GAP_KEYS).agg(
        F.sum("rows").alias("gap_rows"),
        F.bool_and("sound").alias("sound"),
        F.expr(_FILE_BUDGET_SQL).alias("old_files"),
        (
            files_needed if force else F.least(files_needed, F.expr(_FILE_BUDGET_SQL))
        ).alias("new_files"),
    )
    selected = candidates.drop("sound").join(
        gaps.filter("NOT sound OR new_files < old_files"), _GAP_KEYS
    )
    files_to_rewrite = selected.groupBy("file").agg(F.lit(True).alias("goes"))
    files = (
        file_stats.select("file", "file_rows")
        .join(files_to_rewrite, "file", "left")
        .fillna({"goes": False})
    )
    return BinPlan(
        files,
        workspace.store(_add_bin_offsets(workspace.store(_compute_spans(selected)))),
        keys,
    )


def _assign_gaps(key_stats: DataFrame, file_stats: DataFrame) -> DataFrame:
    """Return the key stats of rewrite candidates, each with its ``gap``: the number of preceding healthy files."""
    healthy = file_stats.filter("healthy").withColumn("place", F.col("high"))
    candidates = key_stats.join(
        file_stats.filter("NOT healthy").select("file", "sound"), "file"
    )
    # A file that is merely undersized belongs to a single gap, even if it shares its max key with a healthy file.
    candidates = candidates.withColumn("place", F.expr("if(sound, low, key)"))
    markers = candidates.select("folder", "place", F.lit(0).alias("ends")).union(
        healthy.select("folder", "place", F.lit(1))
    )
    positions = markers.groupBy("folder", "place").agg(F.sum("ends").alias("ends"))
    positions = positions.withColumn(
        "gap", F.sum("ends").over(Window.partitionBy("folder").orderBy("place"))
    )
    candidates = candidates.join(positions, ["folder", "place"])

    tie_offset = (
        F.row_number().over(
            Window.partitionBy("folder", "place").orderBy(F.desc("low"), "file")
        )
        - 1
    )
    boundary_files = healthy.join(positions, ["folder", "place"]).withColumn(
        "gap", F.col("gap") - tie_offset
    )
    small_gaps = (
        candidates.groupBy(*_GAP_KEYS)
        .agg(F.expr(_FILE_BUDGET_SQL).alias("old_files"))
        .filter("old_files = 0")
    )
    # No healthy file precedes the first gap, so if its budget is below one file it merges with the second gap
    # and the file between them.
    small_gaps = small_gaps.select(
        *_GAP_KEYS, F.greatest("gap", F.lit(1)).alias("joins")
    )
    absorbed_files = boundary_files.join(
        small_gaps.selectExpr("folder", "joins AS gap"), _GAP_KEYS, "semi"
    ).select("file", "gap", "sound")
    candidates = candidates.join(small_gaps, _GAP_KEYS, "left").withColumn(
        "gap", F.coalesce("joins", "gap")
    )
    columns = [*_GAP_KEYS, "file", "key", "rows", "file_rows", "bytes", "sound"]
    return candidates.select(columns).union(
        key_stats.join(absorbed_files, "file").select(columns)
    )


def _compute_spans(selected: DataFrame) -> DataFrame:
    key_counts = selected.groupBy(*_GAP_KEYS, "gap_rows", "new_files", "key").agg(
        F.sum("rows").alias("rows")
    )
    key_counts = key_counts.withColumn(
        "so_far", F.sum("rows").over(Window.partitionBy(*_GAP_KEYS).orderBy("key"))
    )
    cumulative_files = F.sum(F.expr("if(so_far = rows, new_files, 0)")).over(
        Window.partitionBy("folder").orderBy("gap", "key")
    )
    spans = key_counts.withColumn(
        "offset", cumulative_files - F.col("new_files")
    ).groupBy("folder", "key")
    return spans.agg(
        F.expr("min(offset + (so_far - rows) / gap_rows * new_files) AS _begin"),
        F.expr("max(offset + so_far / gap_rows * new_files) AS _end"),
    ).select("folder", "key.*", "_begin", "_end")


def _add_bin_offsets(spans: DataFrame) -> DataFrame:
    bin_counts = spans.groupBy("folder").agg(F.ceil(F.max("_end")).alias("bins"))
    first_bin = F.sum("bins").over(Window.orderBy("folder")) - F.col("bins")
    return spans.join(bin_counts.select("folder", first_bin.alias("_first")), "folder")
