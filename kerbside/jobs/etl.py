"""Full load of raw trip files into the lake's processed zone and the warehouse table."""

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.analytics.load_checks import find_days_with_trip_loss
from kerbside.analytics.reports import DATASETS
from kerbside.operators.conform import OnCastError, to_facts
from kerbside.operators.enrichment import process_layouts, process_rides, process_trips
from kerbside.session import scale_shuffle_partitions_by_rows
from kerbside.sources import catalog, files, releases, warehouse
from kerbside.sources.datasets import read_datasets, stage_datasets
from kerbside.sources.jdbc import Connection, ExternalTable
from kerbside.sources.lake import open_lake
from kerbside.sources.raw import read_raw
from kerbside.sources.releases import Release

log = logging.getLogger(__name__)

# Maximum number of days listed in a LoadRejectedError message.
MAX_REPORTED_DAYS = 5


class LoadRejectedError(RuntimeError):
    """Raised when a full load would drop too many published trips. Nothing is published."""


class LakeLoadResult(NamedTuple):
    """The processed zone read back after a load, with record counts before and after cleaning."""

    trips: DataFrame
    raw_records: int
    clean_records: int


class EtlCounts(NamedTuple):
    raw_records: int
    clean_records: int
    table_records: int


def _stage_lake(
    transform: Callable[..., DataFrame],
    processed_path: str,
    release: Release,
    *raw_paths: str,
    placed: bool = False,
) -> LakeLoadResult:
    spark, raw_count = release.spark, 0
    raw_dfs = [read_raw(spark, path) for path in raw_paths]
    for raw_df in raw_dfs:
        # Counting Parquet rows reads no columns, so the data itself is scanned only for the write.
        row_count = raw_df.count()
        log.info(
            "Read %d raw records with schema %s",
            row_count,
            raw_df.schema.simpleString(),
        )
        raw_count += row_count
    trips = transform(*raw_dfs)
    with scale_shuffle_partitions_by_rows(spark, raw_count):
        staged = open_lake(spark, processed_path, trips.schema).stage(
            trips, release, placed=placed
        )
    log.info("Wrote %d clean records for %s", staged.records, processed_path)
    return LakeLoadResult(staged.rows, raw_count, staged.records)


def stage_trip_lake(
    raw_path: str,
    processed_path: str,
    release: Release,
    archive_path: str | None = None,
) -> LakeLoadResult:
    """Stage the metered trips that will replace the processed zone when ``release`` is published.

    ``archive_path`` is a directory of legacy-schema files to load along with the current ones.
    """
    if archive_path:
        return _stage_lake(
            process_layouts, processed_path, release, raw_path, archive_path
        )
    return _stage_lake(
        partial(process_trips, placed=True),
        processed_path,
        release,
        raw_path,
        placed=True,
    )


def load_trip_lake(
    spark: SparkSession,
    raw_path: str,
    processed_path: str,
    archive_path: str | None = None,
) -> LakeLoadResult:
    """Rebuild the processed zone of metered trips from ``raw_path`` and, if given, ``archive_path``."""
    with Release(spark) as release:
        result = stage_trip_lake(raw_path, processed_path, release, archive_path)
    return result._replace(trips=open_lake(spark, processed_path).read())


def load_ride_lake(
    spark: SparkSession, raw_path: str, processed_path: str
) -> LakeLoadResult:
    """Rebuild the processed zone of ride-hail trips from ``raw_path``."""
    with Release(spark) as release:
        result = _stage_lake(process_rides, processed_path, release, raw_path)
    return result._replace(trips=open_lake(spark, processed_path).read())


@contextmanager
def _job_description(spark: SparkSession, description: str) -> Iterator[None]:
    """Temporarily set the job description shown in Spark's logs and history."""
    context = spark.sparkContext
    previous_description = context.getLocalProperty("spark.job.description")
    context.setJobDescription(description)
    try:
        yield
    finally:
        context.setJobDescription(previous_description)


@dataclass(frozen=True)
class EtlJob:
    """Load ``source``/raw into ``target``/processed and into ``database``.``table``.

    The table is created if missing, in the Spark catalog or in the external database given by
    ``connection``. If ``curated`` is set, the six reports are also written to that directory. ``archive``
    is an optional directory of legacy-schema files to include. Raw trips are cleaned once for all targets.

    Each run is one ``Release``: readers see the previous run until all targets are written and counted.
    To recover from a failure, rerun the job, which also picks up files that have landed since. An
    external table is swapped in a separate transaction, immediately before the other targets.

    An incomplete raw directory loads without error and would overwrite the whole lake. Set
    ``max_loss_percent`` to reject a run if any day would lose more than that percentage of its trips.
    """

    job_name: str
    source: str
    target: str
    database: str
    table: str
    connection: Connection | None = None
    on_misfit: OnCastError = "null"
    archive: str | None = None
    curated: str | None = None
    max_loss_percent: float | None = None

    @property
    def raw(self) -> str:
        return files.join(self.source, "raw")

    @property
    def processed(self) -> str:
        return files.join(self.target, "processed")

    def run(self, spark: SparkSession) -> EtlCounts:
        with Release(spark) as release:
            with _job_description(spark, f"{self.job_name}: lake"):
                lake_result = self.write_lake(release)
                self._refuse_losses(lake_result.trips)
            with _job_description(spark, f"{self.job_name}: table"):
                table_count = releases.validate_row_count(
                    self.write_table(lake_result.trips, release),
                    lake_result.clean_records,
                )
            with _job_description(spark, f"{self.job_name}: reports"):
                self.write_reports(lake_result.trips, release)
        if self.connection:
            self._tend_external(spark)
        log.info("%s loaded %d records into %s", self.job_name, table_count, self.table)
        return EtlCounts(
            lake_result.raw_records, lake_result.clean_records, table_count
        )

    def roll_back(self, spark: SparkSession) -> None:
        """Roll back the lake, table and reports to the previous release without reading raw files.

        An external table has no version history, so it is reloaded from the restored lake.
        """
        if not self.connection:
            self._catalog_table(spark)
        releases.roll_back(open_lake(spark, self.processed).dataset)
        if self.connection:
            self._external.reload(to_facts(open_lake(spark, self.processed).read()))
            self._tend_external(spark)

    def read(self, spark: SparkSession) -> dict[str, DataFrame]:
        """Read the current release's ``lake``, ``table`` and any reports. Works in any session, even after a failure."""
        if self.connection:
            table_df = self.connection.query(
                spark, f"SELECT * FROM {self._external.name}"
            )
        else:
            table_df = warehouse.read_table(spark, self._catalog_table(spark))
        reports = read_datasets(spark, DATASETS, self.curated) if self.curated else {}
        return {
            "lake": open_lake(spark, self.processed).read(),
            "table": table_df,
            **reports,
        }

    def write_lake(self, release: Release) -> LakeLoadResult:
        return stage_trip_lake(self.raw, self.processed, release, self.archive)

    def write_table(self, trips: DataFrame, release: Release) -> int:
        """Load the table from the staged lake files to avoid cleaning the trips twice."""
        if self.connection:
            self._external.set_up(release.spark)
            return release.enter_context(
                self._external.reloading(to_facts(trips, self.on_misfit))
            )
        table_name = self._catalog_table(release.spark)
        return warehouse.stage_table(
            trips, table_name, release, placed=True, on_misfit=self.on_misfit
        ).records

    def write_reports(self, trips: DataFrame, release: Release) -> None:
        if self.curated:
            stage_datasets(to_facts(trips), DATASETS, self.curated, release)

    def _refuse_losses(self, trips: DataFrame) -> None:
        if self.max_loss_percent is None:
            return
        loss_days = find_days_with_trip_loss(
            open_lake(trips.sparkSession, self.processed).read(),
            trips,
            self.max_loss_percent,
        )
        if worst_days := loss_days.orderBy(
            F.expr("trips_after - trips_before"), "pickup_date"
        ).take(MAX_REPORTED_DAYS):
            details = ", ".join(
                f"{day} from {before} to {after}" for day, before, after in worst_days
            )
            raise LoadRejectedError(
                f"days would lose over {self.max_loss_percent:g}% of their trips, above all {details}"
            )

    @property
    def _external(self) -> ExternalTable:
        return ExternalTable(self.connection, self.database, self.table)

    def _tend_external(self, spark: SparkSession) -> None:
        self._external.declare_order(spark)
        self._external.refresh_statistics(spark)

    def _catalog_table(self, spark: SparkSession) -> str:
        table_name = f"{self.database}.{self.table}"
        catalog.ensure_namespace(spark, self.database, use=False)
        warehouse.ensure_trip_table(spark, table_name)
        return table_name
