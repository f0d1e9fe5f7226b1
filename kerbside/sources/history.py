"""List a dataset's release history and read earlier releases (time travel) without restoring them."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame

from kerbside.functions.sql import identifier
from kerbside.sources import files, swaps
from kerbside.sources.versions import Dataset


class PublishedRelease(NamedTuple):
    """A dataset release. For a rollback, ``restores`` is the number of the release that first published its files."""

    number: int
    published_at: datetime
    restores: int | None
    in_force: bool
    readable: bool


def list_releases(dataset: Dataset) -> list[PublishedRelease]:
    """Return a dataset's releases, latest first, excluding runs that failed or were interrupted before publishing."""
    versions = list(dataset.published())
    first_release_by_folder = {version.folder: version.number for version in versions}
    return [
        PublishedRelease(
            version.number,
            files.parse_name_timestamp(version.release),
            (
                None
                if first_release_by_folder[version.folder] == version.number
                else first_release_by_folder[version.folder]
            ),
            version is versions[0],
            dataset.folder_of(version) is not None,
        )
        for version in versions
    ]


def get_release_as_of(dataset: Dataset, timestamp: datetime) -> int:
    """Return the number of the release that was current at ``timestamp``. A naive datetime is treated as local time."""
    for version in dataset.published():
        if files.parse_name_timestamp(version.release) <= timestamp.astimezone():
            return version.number
    raise ValueError(f"{dataset.path} had no release yet at {timestamp}")


def read_release(dataset: Dataset, release_number: int) -> DataFrame:
    """Read a release with its own schema, including any appends or rewrites made while it was current."""
    version = next(
        (
            candidate
            for candidate in dataset.published()
            if candidate.number == release_number
        ),
        None,
    )
    if version is None:
        raise ValueError(f"{dataset.path} has no release {release_number}")
    if version.folder == dataset.current().folder:
        return swaps.read_dataset(dataset)
    if (folder := dataset.folder_of(version)) is None:
        raise ValueError(
            f"the files of release {release_number} of {dataset.path} have been deleted"
        )
    schema = version.columns() or dataset.spark.read.parquet(folder).schema
    return (
        dataset.spark.read.schema(schema)
        .parquet(folder)
        .selectExpr(*map(identifier, schema.names))
    )
