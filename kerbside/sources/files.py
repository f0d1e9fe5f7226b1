"""File operations using the Hadoop FileSystem API, so they work with any path Spark can read."""

import json
import re
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession

GLOB_METACHAR_PATTERN = r"[\\*?\[\]{}]"

# File systems with atomic directory renames. Object stores copy every file instead.
_ATOMIC_RENAME_SCHEMES = {
    "file",
    "hdfs",
    "viewfs",
    "webhdfs",
    "swebhdfs",
    "abfs",
    "abfss",
}
_NAME_TIMESTAMP_FORMAT = "%Y%m%dT%H%M%S%f"


def join(folder: str, *parts: str) -> str:
    return "/".join([folder.rstrip("/"), *parts])


def new_name() -> str:
    """Generate a unique directory name for this run. Names sort by creation time."""
    return f"{datetime.now(timezone.utc):{_NAME_TIMESTAMP_FORMAT}}-{uuid4().hex[:8]}"


def parse_name_timestamp(name: str) -> datetime:
    """Parse the creation timestamp from a name generated by ``new_name``."""
    return datetime.strptime(name.partition("-")[0], _NAME_TIMESTAMP_FORMAT).replace(
        tzinfo=timezone.utc
    )


def get_java_class(spark: SparkSession, name: str):
    """Look up a class in Spark's JVM. Using the fully qualified name saves a Py4J round trip per package."""
    return getattr(spark._jvm, name)


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def make_directory(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path including its scheme, suitable for storing or comparing."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def stored_bytes(spark: SparkSession, path: str) -> int:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def list_names(spark: SparkSession, folder: str, pattern: str) -> Iterator[str]:
    """Yield directory entry names matching a glob in descending order, fetching them from the JVM one at a time."""
    file_system, hadoop_path = resolve_hadoop_path(
        spark, join(re.sub(GLOB_METACHAR_PATTERN, r"\\\g<0>", folder), pattern)
    )
    entries = file_system.globStatus(hadoop_path) or []
    for index in reversed(range(len(entries))):
        yield entries[index].getPath().getName()


def moves_in_one_step(spark: SparkSession, path: str) -> bool:
    return (
        resolve_hadoop_path(spark, path)[0].getUri().getScheme()
        in _ATOMIC_RENAME_SCHEMES
    )


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory within its file system. An existing target is never overwritten."""
    file_system, hadoop_path = resolve_hadoop_path(spark, target)
    if file_system.exists(hadoop_path):
        raise FileExistsError(target)
    if not file_system.exists(parent := hadoop_path.getParent()):
        file_system.mkdirs(parent)
    if not file_system.rename(
        get_java_class(spark, "org.apache.hadoop.fs.Path")(source), hadoop_path
    ):
        raise OSError(f"could not move {source} to {target}")


def write_note(spark: SparkSession, path: str, note: Any = None) -> None:
    """Create or overwrite a small JSON metadata file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(json.dumps(note).encode())
    finally:
        stream.close()


def read_metadata_file(spark: SparkSession, path: str) -> Any:
    """Read JSON written by ``write_note``. Return None if the file is missing or was truncated by an interrupted write."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()
