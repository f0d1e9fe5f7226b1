"""Read Parquet footers on the executors to get file schemas and timestamp ranges.

Spark only infers a schema across compatible files, and cannot prune on ``timestamp_ntz`` columns. This is
the only step of the trip jobs that runs Python on the executors, once per file rather than per row.
"""

import hashlib
import json
import sys
from collections.abc import Callable, Iterator
from datetime import date
from functools import partial
from urllib.parse import unquote, urlsplit

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from kerbside.sources.listing import load_listed_files
from kerbside.sources.workspace import Workspace

# Pickle this module by value so the executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maps Hadoop URI schemes to Arrow schemes for the filesystems where Arrow supports range reads.
RANGED_SCHEMES = {
    "file": "file",
    "hdfs": "hdfs",
    "s3": "s3",
    "s3a": "s3",
    "gs": "gs",
    "abfs": "abfs",
    "abfss": "abfss",
}

# A Parquet file ends with a 4-byte footer length followed by a 4-byte magic number.
_TRAILER_BYTES = 8
_FOOTER_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "layout": pa.string(),
        "row_count": pa.int64(),
        "damage": pa.string(),
    }
)
_PRUNING_SCHEMA = pa.schema({"file": pa.string(), "outside": pa.bool_()})
_TICKS_PER_DAY = {
    "milliseconds": 86_400 * 10**3,
    "microseconds": 86_400 * 10**6,
    "nanoseconds": 86_400 * 10**9,
}


def read_footers(files_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Add ``row_count`` and ``layout`` to each listed ``file``, or an error message in ``damage`` if it is corrupt.

    ``layout`` is a fingerprint of the column names, types and order. Footers are fetched with range reads.
    If only Spark supports the filesystem or has its credentials, fall back to reading the whole file with
    Spark, which works for files of up to 2 GB.
    """
    empty_files_df = files_df.where("bytes = 0").select(
        "file", F.lit("the file is empty").alias("damage")
    )
    footers_df = _map_footers(
        files_df.where("bytes > 0"), _parse_footer, _FOOTER_SCHEMA
    )
    footers_df = workspace.store(
        footers_df.unionByName(empty_files_df, allowMissingColumns=True)
    )
    fallback_df = files_df.join(footers_df, "file", "anti")
    if not fallback_df.isEmpty():
        raw_df = _extract_footer_bytes(
            load_listed_files(
                files_df.sparkSession.read.format("binaryFile"), fallback_df
            )
        )
        footers_df = footers_df.union(
            raw_df.mapInArrow(_parse_footer_batches, from_arrow_schema(_FOOTER_SCHEMA))
        )
    return workspace.store(files_df.join(footers_df, "file"))


def files_between(
    files_df: DataFrame, column: str, first: date, last: date
) -> DataFrame:
    """Prune files whose footer statistics put a ``timestamp_ntz`` column outside an inclusive date range.

    Nothing is persisted. A file is kept if its footer is inaccessible, corrupt or lacks such statistics.
    """
    first_day, last_day = ((day - date(1970, 1, 1)).days for day in (first, last))
    pruning_df = _map_footers(
        files_df,
        partial(
            _check_outside_date_range,
            column=column,
            first_day=first_day,
            last_day=last_day,
        ),
        _PRUNING_SCHEMA,
    )
    return files_df.join(pruning_df.where("outside"), "file", "anti")


def _map_footers(
    files_df: DataFrame, describe: Callable[[str, bytes], dict], schema: pa.Schema
) -> DataFrame:
    repartitioned_df = files_df.select("file").repartition(
        files_df.sparkSession.sparkContext.defaultParallelism, "file"
    )
    map_func = partial(
        _fetch_and_parse_footers,
        schemes=RANGED_SCHEMES,
        describe=describe,
        schema=schema,
    )
    return repartitioned_df.mapInArrow(map_func, from_arrow_schema(schema))


def _extract_footer_bytes(binary_df: DataFrame) -> DataFrame:
    """Slice the footer and trailer from each file's content in the JVM."""
    length_bytes = [
        F.substring("content", -offset, 1) for offset in range(5, _TRAILER_BYTES + 1)
    ]
    length = (
        F.conv(F.hex(F.concat(*length_bytes)), 16, 10).cast("long") + _TRAILER_BYTES
    )
    footer_bytes = F.substr("content", -F.least(length, F.col("length")).cast("int"))
    return binary_df.select(
        F.col("_metadata.file_path").alias("file"), footer_bytes.alias("end")
    )


def _parse_footer_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_pylist(
            [_parse_footer(**row) for row in batch.to_pylist()], _FOOTER_SCHEMA
        )


def _fetch_and_parse_footers(
    batches: Iterator[pa.RecordBatch],
    schemes: dict[str, str],
    describe: Callable[[str, bytes], dict],
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Fetch each footer with Arrow and parse it with ``describe``.

    The task stops at the first inaccessible file and leaves the rest to Spark, to avoid waiting on each one.
    """
    filesystems = {}
    for batch in batches:
        rows = []
        for file in batch["file"].to_pylist():
            scheme, authority, path, *_ = urlsplit(file)
            try:
                if (scheme, authority) not in filesystems:
                    filesystems[scheme, authority] = FileSystem.from_uri(
                        f"{schemes[scheme]}://{authority}/"
                    )
                filesystem, root = filesystems[scheme, authority]
                footer_bytes = _fetch_footer_bytes(
                    filesystem, root.rstrip("/") + unquote(path)
                )
            except (KeyError, OSError, pa.ArrowException):
                return
            rows.append(describe(file, footer_bytes))
        yield pa.RecordBatch.from_pylist(rows, schema)


def _fetch_footer_bytes(filesystem: FileSystem, path: str) -> bytes:
    with filesystem.open_input_file(path) as file:

        def read_tail(num_bytes: int) -> bytes:
            num_bytes = min(num_bytes, file.size())
            return file.read_at(num_bytes, file.size() - num_bytes)

        trailer = read_tail(_TRAILER_BYTES)
        return (
            read_tail(int.from_bytes(trailer[:4], "little") + _TRAILER_BYTES)
            if trailer.endswith(b"PAR1")
            else trailer
        )


def _check_outside_date_range(
    file: str, end: bytes, column: str, first_day: int, last_day: int
) -> dict:
    try:
        day_ranges = list(
            _get_row_group_day_ranges(pq.read_metadata(pa.BufferReader(end)), column)
        )
    except (OSError, ValueError, pa.ArrowException):
        return {"file": file, "outside": False}
    return {
        "file": file,
        "outside": all(
            max_day < first_day or min_day > last_day for min_day, max_day in day_ranges
        ),
    }


def _get_row_group_day_ranges(
    footer: pq.FileMetaData, column: str
) -> Iterator[tuple[int, int]]:
    """Yield the min and max epoch day of each row group with non-null values. Raise ``ValueError`` if unknown."""
    column_index = [field.path.lower() for field in footer.schema].index(column.lower())
    logical_type = json.loads(footer.schema.column(column_index).logical_type.to_json())
    if logical_type["Type"] != "Timestamp" or logical_type["isAdjustedToUTC"]:
        raise ValueError(f"{column} holds no wall-clock times")
    ticks_per_day = _TICKS_PER_DAY[logical_type["timeUnit"]]
    for row_group in map(footer.row_group, range(footer.num_row_groups)):
        stats = row_group.column(column_index).statistics
        if stats is not None and stats.has_min_max:
            yield stats.min_raw // ticks_per_day, stats.max_raw // ticks_per_day
        elif row_group.num_rows != (0 if stats is None else stats.null_count):
            raise ValueError(f"{column} has no statistics")


def _parse_footer(file: str, end: bytes) -> dict:
    try:
        footer = pq.read_metadata(pa.BufferReader(end))
        columns = [
            (c.path, c.physical_type, str(c.logical_type), c.max_repetition_level)
            for c in footer.schema
        ]
    except (OSError, ValueError, pa.ArrowException) as error:
        return {"file": file, "damage": str(error).strip()}
    return {
        "file": file,
        "layout": hashlib.sha256(repr(columns).encode()).hexdigest(),
        "row_count": footer.num_rows,
    }
