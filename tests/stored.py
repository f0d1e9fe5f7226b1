"""Helpers for inspecting a DataFrame's underlying data files."""

import os
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from kerbside.schemas import FACT_SORT_KEYS


def list_data_files(df: DataFrame) -> list[Path]:
    return [Path(unquote(urlparse(uri).path)) for uri in df.inputFiles()]


def assert_files_sorted(df: DataFrame) -> None:
    for file in list_data_files(df):
        keys = list(
            zip(*pq.read_table(file, columns=list(FACT_SORT_KEYS)).to_pydict().values())
        )
        assert keys == sorted(keys)


@contextmanager
def unreadable(*files: Path) -> Iterator[None]:
    """Temporarily corrupt files so that reading them fails, preserving their size and modification time."""
    originals = {file: (file.read_bytes(), file.stat()) for file in files}

    def write_preserving_mtime(file: Path, content: bytes) -> None:
        file.write_bytes(content)
        os.utime(
            file, ns=(originals[file][1].st_atime_ns, originals[file][1].st_mtime_ns)
        )

    for file, (content, _) in originals.items():
        write_preserving_mtime(file, bytes(len(content)))
    try:
        yield
    finally:
        for file, (content, _) in originals.items():
            write_preserving_mtime(file, content)
