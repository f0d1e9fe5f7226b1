"""Expressions that map codes and durations to report labels."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbside.functions import ColumnOrName, as_column

UNKNOWN = "Unknown"
CARD_PAYMENT = 1

# Payment type codes for metered trips.
PAYMENT_LABELS = {1: "Credit Card", 2: "Cash", 3: "No Charge", 4: "Dispute"}

# Buckets for the trip duration report, as inclusive bounds in minutes.
TRIP_BUCKETS = {
    "0-5 min": (0, 5),
    "6-15 min": (6, 15),
    "16-30 min": (16, 30),
    "31-60 min": (31, 60),
}
LONG_TRIP_LABEL = "60+ min"
TRIP_BUCKET_ORDER = (*TRIP_BUCKETS, LONG_TRIP_LABEL)

# Buckets for the ride duration panel, as inclusive upper bounds in seconds.
RIDE_BUCKETS = {"Under 10min": 599, "10-20min": 1199, "20-30min": 1800}
LONG_RIDE_LABEL = "Over 30min"
RIDE_BUCKET_ORDER = (*RIDE_BUCKETS, LONG_RIDE_LABEL)


def _case_when(cases: Sequence[tuple[Column, object]], default: object) -> Column:
    result = F.when(*cases[0])
    for condition, value in cases[1:]:
        result = result.when(condition, value)
    return result.otherwise(default)


def decode(
    code: ColumnOrName, labels: Mapping[int, str], default: str = UNKNOWN
) -> Column:
    """Map a code to its label, or to ``default`` if the code is unmapped or null."""
    return _case_when(
        [(as_column(code) == key, label) for key, label in labels.items()], default
    )


def label_rank(label: ColumnOrName, order: Sequence[str]) -> Column:
    """Return a label's 1-based position in ``order`` as a sort key. Unknown labels sort last."""
    cases = [
        (as_column(label) == name, rank) for rank, name in enumerate(order, start=1)
    ]
    return _case_when(cases, len(order) + 1)


def duration_bucket_sql(minutes_col: str, contiguous: bool = False) -> str:
    """Build the CASE expression that buckets trip duration, as SQL text for use in persistent views.

    The published bounds are whole minutes, so a 5.5-minute trip falls between two buckets and gets
    ``LONG_TRIP_LABEL``. With ``contiguous``, each bucket starts where the previous one ends.
    """
    cases = " ".join(
        f"WHEN {minutes_col} BETWEEN {0 if contiguous else low} AND {high} THEN '{label}'"
        for label, (low, high) in TRIP_BUCKETS.items()
    )
    return f"CASE {cases} ELSE '{LONG_TRIP_LABEL}' END"


def duration_bucket(minutes_col: str, contiguous: bool = False) -> Column:
    return F.expr(duration_bucket_sql(minutes_col, contiguous))


def ride_duration_bucket(seconds: ColumnOrName) -> Column:
    cases = [
        (as_column(seconds) <= upper_bound, label)
        for label, upper_bound in RIDE_BUCKETS.items()
    ]
    return _case_when(cases, LONG_RIDE_LABEL)
