"""Read and write archive files through Spark, so that any file system it supports can be used."""

import zlib
from collections.abc import Iterable
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm.steps import Batches
from kerbside.sources import files

_BATCH_BYTES = 1 << 22


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read each file's ``path`` and ``content``. A task holds the whole compressed file; Spark's limit is 2 GB."""
    return spark.read.format("binaryFile").load(path).select("path", "content")


def compress_gzip_member(record: bytes, level: int = 1) -> bytes:
    """Compress a record as its own gzip member, so readers can seek to it. The result always ends with a zero byte."""
    member = zlib.compress(record, level, wbits=31)
    return (
        member
        if member.endswith(b"\0")
        else member + zlib.compress(b"", level, wbits=31)
    )


def write_archives(members: DataFrame, output_path: str, suffix: str) -> None:
    """Write a column of ``compress_gzip_member`` values to a new directory, one file per task, in row order.

    Spark's text writer passes bytes through unchanged and commits a task's file only once it is complete.
    It requires a line separator, so each member's trailing zero byte is stripped and written as the separator.
    """
    spark = members.sparkSession
    trimmed_member = F.expr("substring(member, 1, length(member) - 1)").cast("string")
    members.select(trimmed_member).write.options(lineSep="\0", compression="none").text(
        output_path
    )
    file_system, hadoop_path = files.resolve_hadoop_path(spark, output_path)
    for file_status in file_system.listStatus(
        hadoop_path, spark._jvm.org.apache.hadoop.fs.GlobFilter("part-*.txt")
    ):
        source = file_status.getPath()
        _, target = files.resolve_hadoop_path(
            spark,
            files.join(output_path, source.getName().removesuffix(".txt") + suffix),
        )
        if not file_system.rename(source, target):
            raise OSError(f"could not name {target.toString()}")


def to_record_batches(rows: Iterable[tuple], schema: pa.Schema) -> Batches:
    """Group rows into Arrow record batches, bounded by row count and by the total size of their binary values."""
    rows = iter(rows)
    while True:
        batch_rows, batch_bytes = [], 0
        for row in islice(rows, 4096):
            batch_rows.append(row)
            batch_bytes += sum(len(value) for value in row if isinstance(value, bytes))
            if batch_bytes > _BATCH_BYTES:
                break
        if not batch_rows:
            return
        yield pa.record_batch(list(zip(*batch_rows)), schema=schema)
