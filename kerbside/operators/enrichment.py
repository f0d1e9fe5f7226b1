"""Derived columns for the data lake's processed zone."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.clock import SECONDS_PER_MINUTE
from kerbside.functions.labels import PAYMENT_LABELS, decode
from kerbside.functions.money import revenue_per_mile
from kerbside.operators.cleaning import clean_rides, clean_trips, trip_seconds
from kerbside.operators.conform import conform
from kerbside.operators.summaries import union_all
from kerbside.schemas import LEGACY_RENAMES, PICKUP, RAW_TRIPS

# ``pickup_day`` is the day of the week, from 1 (Sunday) to 7 (Saturday).
_CALENDAR_FUNCTIONS = {
    "pickup_hour": F.hour,
    "pickup_day": F.dayofweek,
    "pickup_date": F.to_date,
    "pickup_month": F.month,
    "pickup_year": F.year,
}


def calendar_columns(pickup_col: str) -> dict[str, Column]:
    return {name: extract(pickup_col) for name, extract in _CALENDAR_FUNCTIONS.items()}


@cache
def _derived_trip_columns() -> dict[str, Column]:
    return {
        "trip_duration_minutes": trip_seconds() / SECONDS_PER_MINUTE,
        **calendar_columns(PICKUP),
        "revenue_per_mile": revenue_per_mile("total_amount", "trip_distance"),
        "payment_type_desc": decode("payment_type", PAYMENT_LABELS),
    }


def enrich_trips(trips: DataFrame) -> DataFrame:
    """Add duration, calendar, revenue per mile and payment label columns. Also works on raw records."""
    return trips.withColumns(_derived_trip_columns())


def enrich_rides(rides: DataFrame) -> DataFrame:
    """Add the reported duration in minutes and the pickup calendar columns."""
    minutes = F.col("trip_seconds") / SECONDS_PER_MINUTE
    return rides.withColumns(
        {"trip_duration_minutes": minutes, **calendar_columns("pickup_datetime")}
    )


def process_trips(records: DataFrame, *, placed: bool = False) -> DataFrame:
    """Clean and enrich raw meter records for the processed zone.

    With ``placed``, the deduplication shuffle also range-partitions the trips evenly by pickup time, so a
    write that is told the data is already partitioned can skip its own shuffle.
    """
    return enrich_trips(clean_trips(records, [PICKUP] if placed else ()))


def process_layouts(*layouts: DataFrame) -> DataFrame:
    """Like ``process_trips``, but conform records from several schema versions to the current one.

    Each input is cleaned in its original schema, so trips that only become equal after casting are all kept.
    """
    conformed = (
        conform(clean_trips(records), RAW_TRIPS, LEGACY_RENAMES) for records in layouts
    )
    return enrich_trips(union_all(conformed))


def process_rides(records: DataFrame) -> DataFrame:
    """Clean and enrich raw ride-hail records for the processed zone."""
    return enrich_rides(clean_rides(records))
