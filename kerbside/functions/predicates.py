"""Column predicates used in validation. A null value satisfies none of them."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbside.functions import ColumnOrName, as_column

# A valid trip has at most six passengers and lasts less than five hours.
MAX_PASSENGERS = 6
MAX_DURATION_MINUTES = 300


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def is_true(condition: Column) -> Column:
    """Treat a null condition as false, so that it can be negated safely."""
    return condition.eqNullSafe(True)


def all_not_null(*values: ColumnOrName) -> Column:
    return all_of(as_column(value).isNotNull() for value in values)


def is_positive(value: ColumnOrName) -> Column:
    """Check that a value is greater than zero, which in Spark's ordering includes NaN.

    NaN is checked explicitly because Parquet statistics exclude it: a plain ``> 0`` is pushed down
    to the reader, so whether a NaN row was kept would depend on the other rows in its file.
    """
    value = as_column(value)
    return value.isNotNull() & ((value > 0) | F.isnan(value))


def is_finite(value: ColumnOrName) -> Column:
    return F.abs(value) < float("inf")


def is_valid_passenger_count(
    count: ColumnOrName, max_passengers: int = MAX_PASSENGERS
) -> Column:
    return as_column(count).between(1, max_passengers)


def is_valid_duration(
    seconds: ColumnOrName, max_minutes: int = MAX_DURATION_MINUTES
) -> Column:
    """Check that a duration is positive and strictly shorter than ``max_minutes``."""
    return as_column(seconds).between(1, max_minutes * 60 - 1)


def is_flag_set(flag: ColumnOrName) -> Column:
    """Check that a Y/N flag is exactly ``Y``. Never returns null."""
    return as_column(flag).eqNullSafe("Y")
