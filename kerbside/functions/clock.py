"""Date and time arithmetic on wall-clock timestamps.

Trip timestamps are local and have no time zone. ``date_trunc`` and ``timestampdiff`` are avoided
because they convert through the session time zone, which shifts results around DST transitions.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbside.functions import ColumnOrName, as_column

SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 60 * SECONDS_PER_MINUTE
HOURS_PER_WEEK = 7 * 24


def epoch_seconds(timestamp: ColumnOrName) -> Column:
    """Return seconds since the Unix epoch, rounded down to a whole second."""
    seconds = F.unix_timestamp(timestamp)
    # Spark truncates toward zero, which rounds pre-1970 timestamps up to the next second.
    floor_correction = (
        F.pmod(seconds, F.lit(SECONDS_PER_MINUTE)) != F.second(timestamp)
    ).cast("long")
    return F.when(seconds > 0, seconds).otherwise(seconds - floor_correction)


def from_epoch_seconds(seconds: ColumnOrName) -> Column:
    return F.timestamp_add(
        "SECOND", seconds, F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from ``start`` to ``end``, rounding each down to a whole second first."""
    return epoch_seconds(end) - epoch_seconds(start)


def add_seconds(timestamp: ColumnOrName, seconds: int) -> Column:
    return as_column(timestamp) + F.lit(timedelta(seconds=seconds))


def time_bucket_index(timestamp: ColumnOrName, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width bucket containing a timestamp, counted from the Unix epoch."""
    return F.floor(epoch_seconds(timestamp) / bucket_seconds)


def day_start(day: ColumnOrName) -> Column:
    return F.to_date(day).cast("timestamp_ntz")


def hour_start(timestamp: ColumnOrName) -> Column:
    return F.timestamp_add("HOUR", F.hour(timestamp), day_start(timestamp))


def week_start(timestamp: ColumnOrName) -> Column:
    """Return the Monday on or before a date or timestamp."""
    return F.trunc(F.to_date(timestamp), "week")


def month_start(timestamp: ColumnOrName) -> Column:
    return F.trunc(F.to_date(timestamp), "month")
