"""Replace selected partitions or files of a dataset without touching its other files.

Replacements are staged first and then moved into place, which is not atomic. A swap manifest in the
dataset's directory therefore records the swap in progress. ``read_dataset`` uses it to return each row
exactly once at every step, and ``recover`` uses it to complete an interrupted swap. Replaced files are
moved to the dataset's history directory.
"""

import posixpath
from collections.abc import Collection, Iterable
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbside.functions.sql import identifier, qualified_name
from kerbside.operators.summaries import create_empty_df
from kerbside.sources import catalog, files
from kerbside.sources.versions import Dataset

_SWAP_MANIFEST = "_swap"
# File name prefixes that mark the new and the old files during a swap.
_COMING, _GOING = "@", "~"


def read_dataset(dataset: Dataset, schema: StructType | None = None) -> DataFrame:
    """Read a consistent view of the current data, even if a write is in progress or was interrupted.

    The result is empty if nothing has been written yet. ``schema`` defaults to the dataset's published
    schema, falling back to the one inferred from its files.
    """
    spark, root = dataset.spark, dataset.folder()
    schema = schema or dataset.schema() or spark.read.parquet(root).schema
    if not files.exists(spark, root):
        return create_empty_df(spark, schema)
    manifest = files.read_metadata_file(spark, files.join(root, _SWAP_MANIFEST)) or {}
    df = (
        spark.read.schema(schema)
        .option("pathGlobFilter", _get_visible_files_glob(dataset, manifest))
        .parquet(root)
    )
    if "partitions" in manifest:
        stale_partitions = [
            name
            for name in manifest["replaced"]
            if not files.exists(spark, _get_backup_path(dataset, manifest, name))
        ]
        depth = manifest["partitions"][0].count("/") + 1
        partition_path = F.substring_index(
            F.substring_index("_metadata.file_path", "/", -depth - 1), "/", depth
        )
        staged_df = spark.read.schema(schema).parquet(
            get_staging_path(dataset, manifest["name"])
        )
        df = df.filter(~partition_path.isin(stale_partitions)).unionByName(staged_df)
    return df.selectExpr(*map(identifier, schema.names))


def get_staging_path(dataset: Dataset, swap_id: str) -> str:
    """Return the staging directory for a swap's new files."""
    return dataset.history(swap_id, "new")


def swap_partitions(
    dataset: Dataset, swap_id: str, partitions: Collection[str]
) -> None:
    """Replace partition directories with those under ``get_staging_path``. Any not staged there end up empty."""
    spark, root = dataset.spark, dataset.folder()
    replaced_partitions = [
        partition
        for partition in partitions
        if files.exists(spark, files.join(root, partition))
    ]
    manifest = {
        "name": swap_id,
        "partitions": list(partitions),
        "replaced": replaced_partitions,
    }
    files.write_note(spark, files.join(root, _SWAP_MANIFEST), manifest)
    recover(dataset)


def swap_files(
    dataset: Dataset, directory: str, old_paths: Iterable[str], new_paths: Iterable[str]
) -> None:
    """Replace files in one directory of a dataset with new files containing the same rows.

    Old and new files are first prefixed so that a glob filter can tell them apart. Changing the filter
    then switches atomically from old to new. A swap interrupted before the switch is rolled back.
    """
    spark = dataset.spark
    manifest = {"name": files.new_name(), "folder": directory}
    if conflicting_name := next(
        files.list_names(spark, directory, f"[{_COMING}{_GOING}]*"), None
    ):
        raise ValueError(
            f"the names of data files must not begin like {files.join(directory, conflicting_name)}"
        )
    files.write_note(spark, files.join(dataset.folder(), _SWAP_MANIFEST), manifest)
    sync_table_file_filter(dataset)
    for path in old_paths:
        files.move(
            spark, path, files.join(directory, _GOING + posixpath.basename(path))
        )
    for path in new_paths:
        files.move(
            spark, path, files.join(directory, f"{_COMING}part-{uuid4()}.parquet")
        )
    files.write_note(spark, dataset.history(manifest["name"], "switched"))
    recover(dataset)


def sync_table_file_filter(dataset: Dataset) -> None:
    """Update a catalog table's file filter so that it exposes only the current files during a swap."""
    if dataset.table:
        manifest = (
            files.read_metadata_file(
                dataset.spark, files.join(dataset.folder(), _SWAP_MANIFEST)
            )
            or {}
        )
        catalog.set_file_filter(
            dataset.spark, dataset.table, _get_visible_files_glob(dataset, manifest)
        )
        dataset.spark.catalog.refreshTable(qualified_name(dataset.table))


def recover(dataset: Dataset) -> str:
    """Recover from any interrupted write, and return the current version's directory."""
    dataset.settle()
    spark, root = dataset.spark, dataset.folder()
    if manifest := files.read_metadata_file(spark, files.join(root, _SWAP_MANIFEST)):
        if "partitions" in manifest:
            _move_partitions(dataset, root, manifest)
        else:
            _move_files(dataset, manifest)
        files.write_note(spark, files.join(root, _SWAP_MANIFEST))
        sync_table_file_filter(dataset)
    return root


def _move_partitions(dataset: Dataset, root: str, manifest: dict) -> None:
    spark = dataset.spark
    replaced_partitions = set(manifest["replaced"])
    for partition in manifest["partitions"]:
        if partition in replaced_partitions and not files.exists(
            spark, backup_path := _get_backup_path(dataset, manifest, partition)
        ):
            files.move(spark, files.join(root, partition), backup_path)
        if files.exists(
            spark,
            staged_path := files.join(
                get_staging_path(dataset, manifest["name"]), partition
            ),
        ):
            files.move(spark, staged_path, files.join(root, partition))


def _move_files(dataset: Dataset, manifest: dict) -> None:
    spark = dataset.spark
    directory = manifest["folder"]
    sync_table_file_filter(dataset)
    for name in files.list_names(
        spark, directory, _get_hidden_prefix(dataset, manifest) + "*"
    ):
        files.move(
            spark,
            files.join(directory, name),
            _get_backup_path(dataset, manifest, name[1:]),
        )
    for name in files.list_names(spark, directory, f"[{_COMING}{_GOING}]*"):
        files.move(spark, files.join(directory, name), files.join(directory, name[1:]))


def _get_backup_path(dataset: Dataset, manifest: dict, name: str) -> str:
    return dataset.history(manifest["name"], "old", name)


def _get_hidden_prefix(dataset: Dataset, manifest: dict) -> str:
    return (
        _GOING
        if files.exists(dataset.spark, dataset.history(manifest["name"], "switched"))
        else _COMING
    )


def _get_visible_files_glob(dataset: Dataset, manifest: dict) -> str:
    return (
        f"[!{_get_hidden_prefix(dataset, manifest)}]*" if "folder" in manifest else "*"
    )
