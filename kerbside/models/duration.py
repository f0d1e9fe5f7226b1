"""Predict the duration of a metered trip from its distance, zones and start time.

The model is a ridge regression on log duration, so the hour and zones have multiplicative effects
and predictions estimate the median rather than the mean. It is solved in a single pass.
"""

import math

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions.clock import SECONDS_PER_MINUTE
from kerbside.functions.predicates import MAX_DURATION_MINUTES
from kerbside.models import regression
from kerbside.operators.cleaning import trip_seconds
from kerbside.schemas import PICKUP, ROUTE

# Distances outside this range are meter faults and are treated as missing.
_PLAUSIBLE_MILES_RANGE = (0.06, 200.0)
_KNOT_MILES = (0.5, 2.0, 8.0)

# Regularization shrinks the effect of a zone or hour by half when it has about this many trips.
_REGULARIZATION_TRIPS = 10
_PRIOR_SECONDS = 600


def _build_features() -> regression.Features:
    has_valid_distance = F.col("trip_distance").between(*_PLAUSIBLE_MILES_RANGE)
    log_miles = F.when(has_valid_distance, F.log("trip_distance")).otherwise(0.0)
    is_weekend = F.dayofweek(PICKUP).isin(1, 7)
    return regression.Features(
        numbers={
            **regression.hinge_features(
                "log_miles", log_miles, tuple(map(math.log, _KNOT_MILES))
            ),
            **{f"hour_{hour}": F.hour(PICKUP) == hour for hour in range(24)},
            "weekend": is_weekend,
            "miles_unknown": ~has_valid_distance,
        },
        categories={
            "origin": F.col("pulocationid"),
            "destination": F.col("dolocationid"),
        },
        buckets=1024,
    )


def _build_estimator(examples: int) -> LinearRegression:
    return LinearRegression(
        solver="normal",
        regParam=_REGULARIZATION_TRIPS / examples,
        standardization=False,
    )


def train_duration_model(trips: DataFrame, path: str) -> None:
    """Train the duration model on clean trips and save it to ``path``."""
    label = F.log(trip_seconds())
    prior = math.log(_PRIOR_SECONDS)
    regression.train(trips, _build_features(), label, _build_estimator, prior, path)


def predict_durations(trips: DataFrame, path: str) -> DataFrame:
    """Return the actual and predicted duration of each clean trip, using the model saved at ``path``."""
    max_seconds = F.lit(MAX_DURATION_MINUTES * SECONDS_PER_MINUTE - 1.0)
    return regression.predict(trips, _build_features(), path).select(
        PICKUP,
        *ROUTE,
        "trip_distance",
        trip_seconds().alias("actual_seconds"),
        F.greatest(F.least(F.exp("prediction"), max_seconds), F.lit(1.0)).alias(
            "predicted_seconds"
        ),
    )
