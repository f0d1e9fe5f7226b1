"""Shared feature encoding, training, persistence and scoring for the trip-level regression models."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher, SQLTransformer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.sources.releases import Release
from kerbside.sources.versions import Dataset
from kerbside.sources.workspace import cached


@dataclass(frozen=True)
class Features:
    """Named model features. Numeric features must be finite and non-null; categorical ones may take any value.

    Categorical features are hashed into ``buckets`` slots. Feature hashing needs no pass over the data,
    handles values unseen in training, and keeps the model size fixed regardless of cardinality.
    """

    numbers: Mapping[str, Column]
    categories: Mapping[str, Column]
    buckets: int

    def columns(self) -> dict[str, Column]:
        return {
            **{name: value.cast("double") for name, value in self.numbers.items()},
            **{name: value.cast("string") for name, value in self.categories.items()},
        }

    def encoders(self) -> list:
        return [
            FeatureHasher(
                numFeatures=self.buckets,
                inputCols=[*self.categories],
                outputCol="hashed",
            ),
            VectorAssembler(inputCols=[*self.numbers, "hashed"], outputCol="features"),
        ]


def hinge_features(
    name: str, value: Column, knots: tuple[float, ...]
) -> dict[str, Column]:
    """Return features for a piecewise linear fit in ``value`` with breakpoints at ``knots``."""
    hinges = {
        f"{name}_{i}": F.greatest(value - knot, F.lit(0.0))
        for i, knot in enumerate(knots)
    }
    return {name: value, **hinges}


def train(
    df: DataFrame,
    features: Features,
    label: Column,
    estimator_factory: Callable[[int], Estimator],
    prior: float,
    path: str,
) -> None:
    """Fit a model and publish it at ``path``. The previous version stays active on failure and is kept for rollback.

    ``estimator_factory`` builds the estimator from the number of training examples. If there are none,
    the saved model always predicts ``prior``.
    """
    columns = {**features.columns(), "label": label.cast("double")}
    with cached(
        df.select(*[value.alias(name) for name, value in columns.items()])
    ) as training_df:
        if num_examples := training_df.count():
            stages = [*features.encoders(), estimator_factory(num_examples)]
        else:
            stages = [
                SQLTransformer(
                    statement=f"SELECT *, {prior}D AS prediction FROM __THIS__"
                )
            ]
        model = Pipeline(stages=stages).fit(training_df)
    with Release(df.sparkSession) as release:
        model.write().save(release.reserve(Dataset(df.sparkSession, path)))


def predict(df: DataFrame, features: Features, path: str) -> DataFrame:
    """Return ``df`` with a ``prediction`` column from the model saved at ``path``."""
    model = (
        PipelineModel.read()
        .session(df.sparkSession)
        .load(Dataset(df.sparkSession, path).folder())
    )
    return model.transform(df.withColumns(features.columns())).select(
        *df.columns, "prediction"
    )
