"""Read and write small named datasets, each stored in its own directory."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from kerbside.sources import files
from kerbside.sources.releases import Release
from kerbside.sources.swaps import read_dataset
from kerbside.sources.versions import Dataset

DatasetBuilders = Mapping[str, Callable[[DataFrame], DataFrame]]


def stage_datasets(
    df: DataFrame, builders: DatasetBuilders, base_path: str, release: Release
) -> None:
    """Stage a new version of each dataset under ``base_path``, to take effect when ``release`` is published.

    Each builder reads only the columns it needs from ``df``. The writes run concurrently so that the
    cluster is not idle while one job finishes its last small stages.
    """
    spark = df.sparkSession

    def stage_dataset(name: str) -> None:
        release.stage(Dataset(spark, files.join(base_path, name)), builders[name](df))

    with ThreadPoolExecutor(len(builders)) as pool:
        # Each wrapper copies Spark's local properties once. Threads sharing a copy would overwrite each other's changes.
        for future in [
            pool.submit(inheritable_thread_target(spark)(stage_dataset), name)
            for name in builders
        ]:
            future.result()


def read_datasets(
    spark: SparkSession, names: Iterable[str], base_path: str
) -> dict[str, DataFrame]:
    return {
        name: read_dataset(Dataset(spark, files.join(base_path, name)))
        for name in names
    }


def write_datasets(
    df: DataFrame, builders: DatasetBuilders, base_path: str
) -> dict[str, DataFrame]:
    """Overwrite the datasets under ``base_path`` in one all-or-nothing release and read them back."""
    with Release(df.sparkSession) as release:
        stage_datasets(df, builders, base_path, release)
    return read_datasets(df.sparkSession, builders, base_path)
