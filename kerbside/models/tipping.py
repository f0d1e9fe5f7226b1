"""Predict whether a rider paying by card will tip, using logistic regression.

The tip and total amounts are excluded from the features to avoid target leakage. The model is fitted by
iteratively reweighted least squares (IRLS), which needs a few passes where gradient methods need dozens.
"""

import math

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions.labels import CARD_PAYMENT
from kerbside.functions.predicates import is_finite
from kerbside.models import regression
from kerbside.operators.joins import with_district
from kerbside.schemas import PICKUP

_FARE_RANGE = (1.0, 500.0)
_KNOT_FARES = (10.0, 20.0, 40.0)
_REGULARIZATION_TRIPS = 2


def _filter_card_trips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return card trips with a finite tip amount. Cash tips are not recorded, so cash trips cannot be labelled."""
    card_trips = trips.filter(
        (F.col("payment_type") == CARD_PAYMENT) & is_finite("tip_amount")
    )
    return with_district(card_trips, zones).withColumn(
        "tipped", F.col("tip_amount") > 0
    )


def _build_features() -> regression.Features:
    min_fare, max_fare = map(F.lit, _FARE_RANGE)
    log_fare = F.log(F.least(F.greatest("fare_amount", min_fare), max_fare))
    return regression.Features(
        numbers={
            **regression.hinge_features(
                "log_fare", log_fare, tuple(map(math.log, _KNOT_FARES))
            ),
            "passengers": F.col("passenger_count"),
            "at_night": ~F.hour(PICKUP).between(6, 21),
            "weekend": F.dayofweek(PICKUP).isin(1, 7),
        },
        categories={"origin": F.col("district"), "tariff": F.col("rate_code_id")},
        buckets=256,
    )


def _build_estimator(examples: int) -> GeneralizedLinearRegression:
    return GeneralizedLinearRegression(
        family="binomial", regParam=_REGULARIZATION_TRIPS / examples, tol=1e-2
    )


def train_tip_model(trips: DataFrame, zones: DataFrame, path: str) -> None:
    """Train the tip model on clean trips paid by card and save it to ``path``."""
    regression.train(
        _filter_card_trips(trips, zones),
        _build_features(),
        F.col("tipped"),
        _build_estimator,
        0.5,
        path,
    )


def predict_tips(trips: DataFrame, zones: DataFrame, path: str) -> DataFrame:
    """Return card trips with their ``tipped`` label and the tip probability from the model saved at ``path``."""
    return regression.predict(
        _filter_card_trips(trips, zones), _build_features(), path
    ).select(
        PICKUP,
        "pulocationid",
        "fare_amount",
        "tipped",
        F.col("prediction").alias("tip_probability"),
    )
