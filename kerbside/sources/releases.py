"""Atomic publishing and rollback across multiple datasets.

Each dataset's new version is staged in its own directory, hidden from readers, and its row count is
validated. A single commit marker then publishes all of them. Wherever a run is interrupted, readers see
complete datasets, either all old or all new, and the next run needs no cleanup. Concurrent writers are
not supported.
"""

from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbside.functions.sql import identifier
from kerbside.sources import files
from kerbside.sources.versions import (
    ORIGINAL_VERSION,
    Dataset,
    VersionManifest,
    get_commit_marker_path,
)


class StagedDataset(NamedTuple):
    """A DataFrame backed by staged files, and its row count. The files may move once published."""

    rows: DataFrame
    records: int


def write_counted(
    rows: DataFrame,
    folder: str,
    partition_by: Sequence[str] = (),
    sort_by: Sequence[str] = (),
) -> StagedDataset:
    """Write to a new directory, and raise if the row count read back differs from the count observed on write."""
    observation = Observation()
    observed_df = rows.observe(observation, F.count("*").alias("rows"))
    if sort_by:
        observed_df = observed_df.sortWithinPartitions(
            *map(identifier, [*partition_by, *sort_by])
        )
    observed_df.write.partitionBy(*partition_by).parquet(folder)
    written_df = (
        rows.sparkSession.read.schema(rows.schema)
        .parquet(folder)
        .selectExpr(*map(identifier, rows.columns))
    )
    return StagedDataset(
        written_df,
        validate_row_count(written_df.count(), observation.get.get("rows", 0)),
    )


def validate_row_count(actual: int, expected: int) -> int:
    if actual != expected:
        raise RuntimeError(f"the new files hold {actual} rows instead of {expected}")
    return actual


class Release(ExitStack):
    """Context manager that stages new dataset versions and publishes them atomically on a clean exit.

    On an error the staged versions are deleted. On an interrupt they are left behind but never read, as
    with a killed run. A target that is not a directory can take part through ``enter_context``: its
    context then exits and commits immediately before the release does.
    """

    def __init__(self, spark: SparkSession):
        super().__init__()
        self.spark = spark
        self._drafts: dict[Dataset, VersionManifest] = {}
        self._before: dict[Dataset, VersionManifest] = {}
        self.push(self._end)

    def stage(
        self,
        dataset: Dataset,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ) -> StagedDataset:
        """Write the next version of a dataset. Staging it again replaces the staged version."""
        return write_counted(
            rows, self.reserve(dataset, rows.schema), partition_by, sort_by
        )

    def reserve(self, dataset: Dataset, schema: StructType | None = None) -> str:
        """Return a new directory path for a dataset's next version, for the caller to write to (e.g. a model)."""
        if dataset in self._drafts:
            self._discard(dataset)
        else:
            self._before[dataset] = dataset.settle()
        self._drafts[dataset] = manifest = VersionManifest(
            folder=files.new_name(), schema=schema.jsonValue() if schema else None
        )
        return dataset.history(manifest.folder)

    def _end(self, kind: type[BaseException] | None, *_) -> None:
        if kind is None and self._drafts:
            rollback_targets = [
                (files.qualify_path(self.spark, d.path), d.table, previous.number)
                for d, previous in self._before.items()
            ]
            _publish(
                {
                    dataset: manifest._replace(undo=rollback_targets)
                    for dataset, manifest in self._drafts.items()
                },
                self._before,
            )
        elif kind and issubclass(kind, Exception):
            for dataset in self._drafts:
                self._discard(dataset)

    def _discard(self, dataset: Dataset) -> None:
        file_system, hadoop_path = files.resolve_hadoop_path(
            self.spark, dataset.history(self._drafts[dataset].folder)
        )
        file_system.delete(hadoop_path, True)


def roll_back(dataset: Dataset) -> None:
    """Atomically roll back every dataset in the release that published this dataset's files.

    Each dataset is restored to the files it had just before that release, including any appended data.
    No rows are read or written. Each further call goes back one more release.
    """
    spark = dataset.spark
    rollback_targets = {
        Dataset(spark, path, table): number
        for path, table, number in dataset.current().undo
    }
    if not rollback_targets.get(
        Dataset(spark, files.qualify_path(spark, dataset.path), dataset.table)
    ):
        raise ValueError(f"{dataset.path} has no earlier release to go back to")
    current_versions = {target: target.settle() for target in rollback_targets}
    restored_versions = {
        target: target.version(number) for target, number in rollback_targets.items()
    }
    for target, version in restored_versions.items():
        is_in_place = version.folder in (
            ORIGINAL_VERSION,
            current_versions[target].folder,
        )
        if not is_in_place and not files.exists(spark, target.history(version.folder)):
            raise ValueError(f"the earlier files of {target.path} have been deleted")
    _publish(restored_versions, current_versions)


def _publish(
    versions: Mapping[Dataset, VersionManifest],
    before: Mapping[Dataset, VersionManifest],
) -> None:
    lead_dataset = next(iter(versions))
    release_id = files.new_name()
    lead_history_dir = files.qualify_path(lead_dataset.spark, lead_dataset.history())
    for dataset, version in versions.items():
        if dataset.current().number != before[dataset].number:
            raise RuntimeError(f"another job has replaced {dataset.path} meanwhile")
        dataset.propose(
            version._replace(
                displaces=before[dataset].folder,
                release=release_id,
                lead=lead_history_dir,
            )
        )
    files.write_note(
        lead_dataset.spark, get_commit_marker_path(lead_history_dir, release_id)
    )
    for dataset in sorted(versions, key=lambda d: d.table is None):
        dataset.settle()
