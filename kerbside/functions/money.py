"""Exact arithmetic on monetary amounts. Rounding is always to two decimal places, half away from zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from kerbside.functions import ColumnOrName, as_column
from kerbside.schemas import MONEY, MONEY_SUM

MONEY_DIFFERENCE_TYPE = DecimalType(11, 2)
PERCENT_TYPE = DecimalType(5, 2)


def to_money(amount: ColumnOrName) -> Column:
    """Cast an amount to the ``MONEY`` decimal type, returning null if it is not a number or overflows."""
    return as_column(amount).try_cast(MONEY)


def money_sum(amount: ColumnOrName) -> Column:
    """Sum decimal amounts, returning null if there are no non-null values."""
    return F.sum(amount).cast(MONEY_SUM)


def money_sum_or_zero(amount: ColumnOrName) -> Column:
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_SUM)


def rounded_mean(amount: ColumnOrName, result_type: DecimalType = MONEY) -> Column:
    """Return the mean of decimal amounts, avoiding double rounding.

    Spark's ``avg`` rounds to six decimal places first, which turns a mean of 0.0049997 into 0.01.
    """
    return F.try_divide(F.sum(amount), F.count(amount)).cast(result_type)


def percent(
    part: ColumnOrName, total: ColumnOrName, result_type: DecimalType = PERCENT_TYPE
) -> Column:
    """Return ``part`` as a rounded percentage of ``total``, or null if ``total`` is zero."""
    scaled_part = as_column(part).cast(MONEY_SUM) * 100
    return F.try_divide(scaled_part, as_column(total).cast(MONEY_SUM)).cast(result_type)


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles without rounding, returning null if the denominator is zero."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def revenue_per_mile(total: ColumnOrName, miles: ColumnOrName) -> Column:
    """Return dollars per mile to two decimal places, or 0 for a trip without a positive distance."""
    return F.when(
        as_column(miles) > 0, F.round(safe_divide(total, miles), 2)
    ).otherwise(0.0)
