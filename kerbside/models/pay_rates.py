"""Estimate what each ride-hail platform pays drivers per ride, mile and minute."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions.clock import SECONDS_PER_MINUTE
from kerbside.functions.predicates import all_not_null, is_valid_duration
from kerbside.operators.summaries import total_trips

# Miles and pay at or above this are recording errors.
_MAX_PLAUSIBLE_VALUE = 10_000

# Miles and minutes are treated as collinear when their unexplained variance (1 - r^2) is below this.
_COLLINEARITY_TOLERANCE = 1e-12


def fit_pay_rates(rides: DataFrame, min_trips: int = 30) -> DataFrame:
    """Fit a least-squares regression of pay on miles and minutes per platform, and report its RMSE.

    A single aggregation computes each platform's means and covariances, from which the two rates
    are solved in closed form. Platforms with collinear miles and minutes are excluded.
    """
    miles = F.col("trip_miles")
    minutes = F.col("trip_seconds") / SECONDS_PER_MINUTE
    pay = F.col("driver_pay")
    valid_rides = rides.filter(
        all_not_null("platform")
        & is_valid_duration("trip_seconds")
        & (miles > 0)
        & (miles < _MAX_PLAUSIBLE_VALUE)
        & (pay > 0)
        & (pay < _MAX_PLAUSIBLE_VALUE)
    )
    var_miles = F.var_pop(miles)
    var_minutes = F.var_pop(minutes)
    cov_miles_minutes = F.covar_pop(miles, minutes)
    cov_pay_miles = F.covar_pop(pay, miles)
    cov_pay_minutes = F.covar_pop(pay, minutes)

    determinant = var_miles * var_minutes - cov_miles_minutes * cov_miles_minutes
    per_mile = F.try_divide(
        cov_pay_miles * var_minutes - cov_pay_minutes * cov_miles_minutes, determinant
    )
    per_minute = F.try_divide(
        cov_pay_minutes * var_miles - cov_pay_miles * cov_miles_minutes, determinant
    )
    residual_variance = (
        F.var_pop(pay) - per_mile * cov_pay_miles - per_minute * cov_pay_minutes
    )
    return (
        valid_rides.groupBy("platform")
        .agg(
            total_trips(),
            (F.avg(pay) - per_mile * F.avg(miles) - per_minute * F.avg(minutes)).alias(
                "base_pay"
            ),
            per_mile.alias("pay_per_mile"),
            per_minute.alias("pay_per_minute"),
            F.sqrt(F.greatest(residual_variance, F.lit(0.0))).alias("rmse"),
            (determinant > _COLLINEARITY_TOLERANCE * var_miles * var_minutes).alias(
                "solvable"
            ),
        )
        .filter(F.col("solvable") & (F.col("total_trips") >= min_trips))
        .drop("solvable")
    )
