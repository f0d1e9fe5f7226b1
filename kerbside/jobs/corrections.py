"""Upsert trip corrections into the stored trips table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbside.functions.predicates import is_true, all_not_null
from kerbside.operators.cleaning import clean_trips, is_valid_trip
from kerbside.operators.joins import join_null_safe
from kerbside.schemas import DROPOFF, PICKUP, RAW_TRIPS, TRIP_COLUMNS, TRIP_KEY
from kerbside.sources.partitioned import PartitionedTable
from kerbside.sources.workspace import set_aside

_VERSION_COLUMNS = ("landed_at", "record_id")

_TABLE_SCHEMA = (
    StructType(RAW_TRIPS.fields[:])
    .add("landed_at", "timestamp_ntz")
    .add("record_id", "long")
    .add("pickup_date", "date")
    .add("state", "string")
)


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each trip, using partial aggregation to reduce the shuffle."""
    value_columns = [name for name in TRIP_COLUMNS if name not in TRIP_KEY]
    latest = F.max_by(
        F.struct(*value_columns, *_VERSION_COLUMNS), F.struct(*_VERSION_COLUMNS)
    )
    return (
        versions.groupBy(*TRIP_KEY)
        .agg(latest.alias("latest"))
        .select(*TRIP_KEY, "latest.*")
    )


def _add_partition_columns(df: DataFrame) -> DataFrame:
    """Add the ``pickup_date`` partition column and the live/voided ``state`` column."""
    state = F.when(is_true(is_valid_trip()), "live").otherwise("voided")
    return df.withColumns({"pickup_date": F.to_date(PICKUP), "state": state})


class TripUpsertTable:
    """A trips table at ``path`` with last-write-wins upserts, ordered by landing time and record ID.

    An update replaces all stored rows with the same trip key. An update that fails validation, such as
    a trip voided by zero amounts, deletes them and is kept as a tombstone, so that an older update
    merged later cannot restore the trip. Merges are therefore idempotent and order-independent.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = PartitionedTable(
            spark, path, _TABLE_SCHEMA, ["pickup_date"], [PICKUP]
        )

    def start_from(self, records: DataFrame) -> None:
        """Overwrite the table with the clean trips in ``records``."""
        null_version_columns = {
            name: F.lit(None).cast(_TABLE_SCHEMA[name].dataType)
            for name in _VERSION_COLUMNS
        }
        self._table.overwrite(
            _add_partition_columns(
                clean_trips(records).withColumns(null_version_columns)
            )
        )

    def merge(self, updates: DataFrame) -> None:
        """Apply ``updates`` as upserts and deletes, rewriting only the affected date partitions."""
        # Stored trips always have both timestamps, so an update with a null timestamp cannot match any.
        with set_aside(
            _get_latest_versions(updates.filter(all_not_null(PICKUP, DROPOFF)))
        ) as incoming:

            def apply_updates(existing: DataFrame) -> DataFrame:
                existing = existing.select(*incoming.columns)
                is_versioned = all_not_null("record_id")
                unchanged = join_null_safe(
                    existing.filter(~is_versioned),
                    incoming.select(*TRIP_KEY),
                    TRIP_KEY,
                    "anti",
                )
                latest = _get_latest_versions(
                    existing.filter(is_versioned).unionByName(incoming)
                )
                return _add_partition_columns(unchanged.unionByName(latest))

            self._table.rewrite(
                self._table.folders_of(_add_partition_columns(incoming)), apply_updates
            )

    def read(self) -> DataFrame:
        """Return the live trips. ``record_id`` identifies the update, and is null for rows from the initial load."""
        return (
            self._table.read()
            .filter(F.col("state") == "live")
            .select(*TRIP_COLUMNS, "record_id")
        )
