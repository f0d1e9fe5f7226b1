"""Load metered and ride-hail trips into one table, so that both services can be queried together."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbside.operators.cleaning import clean_rides, clean_trips, trip_seconds
from kerbside.operators.conform import conform
from kerbside.operators.enrichment import calendar_columns
from kerbside.operators.joins import join_lookup
from kerbside.schemas import METERED_TO_SERVICE_COLUMNS, ROUTE, SERVICE_TRIPS
from kerbside.session import scale_shuffle_partitions_by_rows
from kerbside.sources.lake import MONTH_PARTITION_COLUMNS
from kerbside.sources.partitioned import PartitionedTable

log = logging.getLogger(__name__)

METERED, RIDE_HAIL = "metered", "ride_hail"

_TABLE_SCHEMA = (
    StructType(SERVICE_TRIPS.fields[:])
    .add("pickup_year", "integer")
    .add("pickup_month", "integer")
)


class ServiceLoadResult(NamedTuple):
    """The table read back after a load, with record counts per service before and after cleaning."""

    trips: DataFrame
    raw_records: dict[str, int]
    clean_records: dict[str, int]


def build_service_trips(
    raw_trips: DataFrame, raw_rides: DataFrame, zones: DataFrame
) -> DataFrame:
    """Union the clean trips of both services in the ``SERVICE_TRIPS`` schema, adding pickup year and month.

    Each service is cleaned in its own raw schema, so trips that become identical only after conforming are
    all kept. Columns a service does not provide are null, as are the names for a null or unknown zone ID.
    """
    metered = clean_trips(raw_trips).withColumns(
        {"service": F.lit(METERED), "trip_seconds": trip_seconds()}
    )
    ride_hail = clean_rides(raw_rides).withColumn("service", F.lit(RIDE_HAIL))
    trips = conform(metered, SERVICE_TRIPS, METERED_TO_SERVICE_COLUMNS).union(
        conform(ride_hail, SERVICE_TRIPS)
    )
    for prefix, join_key in zip(("pickup", "dropoff"), ROUTE):
        zone_lookup = zones.select("location_id", "zone_name", "district").toDF(
            join_key, f"{prefix}_zone_name", f"{prefix}_district"
        )
        trips = join_lookup(
            trips.drop(*zone_lookup.columns[1:]), zone_lookup, [join_key]
        )
    return trips.withColumns(calendar_columns("pickup_datetime")).select(
        *_TABLE_SCHEMA.names
    )


def load_all_services(
    raw_trips: DataFrame, raw_rides: DataFrame, zones: DataFrame, path: str
) -> ServiceLoadResult:
    """Overwrite ``path`` with the output of ``build_service_trips``, partitioned by service, pickup year and month."""
    spark = raw_trips.sparkSession
    raw_counts = {METERED: raw_trips.count(), RIDE_HAIL: raw_rides.count()}
    table = PartitionedTable(
        spark,
        path,
        _TABLE_SCHEMA,
        ["service", *MONTH_PARTITION_COLUMNS],
        ["pickup_date"],
    )
    with scale_shuffle_partitions_by_rows(spark, sum(raw_counts.values())):
        table.overwrite(build_service_trips(raw_trips, raw_rides, zones))
    trips = table.read()
    clean_counts = dict.fromkeys(raw_counts, 0) | dict(
        trips.groupBy("service").count().collect()
    )
    for service, count in raw_counts.items():
        log.info(
            "Loaded %d clean trips of %d raw %s records into %s",
            clean_counts[service],
            count,
            service,
            path,
        )
    return ServiceLoadResult(trips, raw_counts, clean_counts)
