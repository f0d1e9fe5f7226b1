"""Track the versions of a Parquet dataset and resolve the current one.

Versions are stored in the dataset's history directory, the hidden ``_versions/<name>`` next to it::

    lake/processed/                      the current version, as plain Parquet
    lake/_versions/processed/
        00000002.json                    one manifest per version
        <release>.released               one commit marker per published release
        <release>/                       the data files of any other version

The current version is the latest manifest whose release has a commit marker. After the commit, its
directory is moved to the dataset path for tools that are not version-aware. The move is skipped for
catalog tables, whose location is updated instead, and on object stores, where it would copy every file.
``Dataset.folder`` resolves the current version in all these cases, even after an interrupted publish.
``releases`` adds versions but never deletes them.
"""

import posixpath
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from kerbside.sources import catalog, files

# Directory name for any data that was at the dataset path before its first release.
ORIGINAL_VERSION = "original"

_VERSION_PATH_PATTERN = re.compile(r"/_versions(/[^/]+)/[^/]+$")


class VersionManifest(NamedTuple):
    """Metadata for one version in a dataset's history.

    ``lead`` is the history directory where the commit marker for ``release`` is first written. ``undo``
    lists the path, table and previous version number of every dataset published along with these files.
    """

    number: int = 0
    folder: str = ORIGINAL_VERSION
    schema: dict | None = None
    undo: Sequence[tuple[str, str | None, int]] = ()
    displaces: str = ""
    release: str = ""
    lead: str = ""

    def columns(self) -> StructType | None:
        return StructType.fromJson(self.schema) if self.schema else None


def get_commit_marker_path(history_dir: str, release_id: str) -> str:
    return files.join(history_dir, f"{release_id}.released")


@dataclass(frozen=True)
class Dataset:
    """A directory of Parquet files that is replaced as a unit. ``table`` is its catalog table name, if any."""

    spark: SparkSession
    path: str
    table: str | None = None

    @classmethod
    def of_table(cls, spark: SparkSession, table: str) -> "Dataset":
        return cls(
            spark,
            _VERSION_PATH_PATTERN.sub(
                r"\1", catalog.get_table_metadata(spark, table)["location"]
            ),
            table,
        )

    def history(self, *parts: str) -> str:
        parent, name = posixpath.split(self.path.rstrip("/"))
        if parent.endswith(":"):
            return files.join(self.path, "_versions", "root", *parts)
        return posixpath.join(parent, "_versions", name, *parts)

    def version(self, number: int) -> VersionManifest:
        return (
            VersionManifest(**files.read_metadata_file(self.spark, self._note(number)))
            if number
            else VersionManifest()
        )

    def published(self) -> Iterator[VersionManifest]:
        """Iterate over the committed versions, latest first."""
        return filter(self._is_published, map(self.version, self._numbers()))

    def current(self) -> VersionManifest:
        return next(self.published(), VersionManifest())

    def folder(self) -> str:
        """Return the directory that holds the current version's files."""
        version_dir = self.history(self.current().folder)
        return version_dir if files.exists(self.spark, version_dir) else self.path

    def folder_of(self, version: VersionManifest) -> str | None:
        """Where the files of any published version lie now; None if they have been deleted."""
        if files.exists(self.spark, version_dir := self.history(version.folder)):
            return version_dir
        current = self.current()
        is_current_in_history = files.exists(self.spark, self.history(current.folder))
        version_at_path = current.displaces if is_current_in_history else current.folder
        return (
            self.path
            if version.folder == version_at_path and files.exists(self.spark, self.path)
            else None
        )

    def schema(self) -> StructType | None:
        """Return the schema that the current version was published with."""
        return self.current().columns()

    def propose(self, version: VersionManifest) -> None:
        """Write a version manifest, which takes effect only once its release has a commit marker."""
        number = next(self._numbers(), 0) + 1
        temp_path = self.history(f"{version.release}.note")
        files.write_note(
            self.spark, temp_path, version._replace(number=number)._asdict()
        )
        files.move(self.spark, temp_path, self._note(number))

    def settle(self) -> VersionManifest:
        """Sync the dataset path or table location with the current version. Every write calls this first."""
        spark, version = self.spark, self.current()
        if not version.number:
            return version
        # Give the dataset its own commit marker so it no longer depends on the lead dataset's location.
        if not files.exists(
            spark,
            marker_path := get_commit_marker_path(self.history(), version.release),
        ):
            files.write_note(spark, marker_path)
        version_dir = self.history(version.folder)
        previous_version_dir = self.history(version.displaces)
        if self.table:
            catalog.set_location(
                spark,
                self.table,
                version_dir if files.exists(spark, version_dir) else self.path,
            )
        elif files.exists(spark, version_dir) and files.moves_in_one_step(
            spark, self.path
        ):
            if files.exists(spark, self.path):
                files.move(spark, self.path, previous_version_dir)
            else:
                files.make_directory(spark, previous_version_dir)
            files.move(spark, version_dir, self.path)
        return version

    def superseded(self, keep: int = 1) -> list[str]:
        """List the directories that can be deleted without affecting readers or ``keep`` consecutive rollbacks.

        These hold old versions, replaced partitions and files, and orphaned output from interrupted runs.
        Call this only after a successful run and while no other job is writing.
        """
        version, qualified_path = self.current(), files.qualify_path(
            self.spark, self.path
        )
        retained_dirs = {version.folder}
        for _ in range(keep):
            version = self.version(
                next(
                    (
                        number
                        for path, _, number in version.undo
                        if path == qualified_path
                    ),
                    0,
                )
            )
            retained_dirs.add(version.folder)
        names = files.list_names(
            self.spark, self.history(), f"{{[0-9]*,{ORIGINAL_VERSION}}}"
        )
        return [
            self.history(name)
            for name in names
            if "." not in name and name not in retained_dirs
        ]

    def _note(self, number: int) -> str:
        return self.history(f"{number:08d}.json")

    def _numbers(self) -> Iterator[int]:
        return (
            int(name.removesuffix(".json"))
            for name in files.list_names(self.spark, self.history(), "*.json")
        )

    def _is_published(self, version: VersionManifest) -> bool:
        return any(
            files.exists(
                self.spark, get_commit_marker_path(history_dir, version.release)
            )
            for history_dir in (self.history(), version.lead)
        )
