"""Validation and deduplication of raw trip records.

The expressions that nearly every job needs are built once and cached.
"""

from collections.abc import Iterable, Sequence
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame

from kerbside.functions.clock import seconds_between
from kerbside.functions.predicates import (
    all_of,
    is_positive,
    all_not_null,
    is_valid_duration,
    is_valid_passenger_count,
)
from kerbside.operators.repeats import deduplicate_rows
from kerbside.schemas import DROPOFF, ENVELOPE, PICKUP


class Rule(NamedTuple):
    """A validation rule and the rejection reason for trips that fail it."""

    name: str
    reason: str
    passes: Column


@cache
def trip_seconds() -> Column:
    """Return the duration of a metered trip in seconds."""
    return seconds_between(PICKUP, DROPOFF)


@cache
def trip_rules() -> tuple[Rule, ...]:
    """Return the validation rules for meter records, in the order used to attribute rejections.

    Duplicates are counted after the field-level rules and before the final duration rule.
    """
    return (
        Rule("timestamps", "missing_time", all_not_null(PICKUP, DROPOFF)),
        Rule("distance", "bad_distance", is_positive("trip_distance")),
        Rule("fare", "bad_fare", is_positive("fare_amount")),
        Rule(
            "passengers", "bad_passengers", is_valid_passenger_count("passenger_count")
        ),
        Rule("duration", "bad_duration", is_valid_duration(trip_seconds())),
    )


@cache
def ride_rules() -> tuple[Rule, ...]:
    """Return the validation rules for ride-hail records, which report their own duration."""
    return (
        Rule(
            "timestamps",
            "missing_time",
            all_not_null("pickup_datetime", "dropoff_datetime"),
        ),
        Rule("distance", "bad_distance", is_positive("trip_miles")),
        Rule("fare", "bad_fare", is_positive("passenger_fare")),
        Rule("duration", "bad_duration", is_valid_duration("trip_seconds")),
    )


def passes_all(rules: Iterable[Rule]) -> Column:
    return all_of(rule.passes for rule in rules)


def is_valid_trip() -> Column:
    return passes_all(trip_rules())


def drop_envelope_columns(records: DataFrame) -> DataFrame:
    """Drop the ingestion metadata added in the landing area, so that redelivered trips compare equal."""
    return records.drop(*ENVELOPE.names)


def deduplicate_records(
    records: DataFrame, range_keys: Sequence[str] = ()
) -> DataFrame:
    """Remove duplicate records. Records are duplicates only if they match in every raw column.

    Per-task memory does not grow with the input, and even a heavily duplicated record adds only one
    row per task to the shuffle.
    """
    return deduplicate_rows(drop_envelope_columns(records), range_keys)


def clean_trips(records: DataFrame, range_keys: Sequence[str] = ()) -> DataFrame:
    """Return valid, deduplicated metered trips. Invalid records are filtered out at the scan."""
    return deduplicate_records(records.filter(is_valid_trip()), range_keys)


def clean_rides(records: DataFrame) -> DataFrame:
    """Return valid, deduplicated ride-hail trips."""
    return deduplicate_rows(records.filter(passes_all(ride_rules())))
