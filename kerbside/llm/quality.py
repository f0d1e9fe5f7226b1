"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

Updates use the follow-the-regularised-leader rule from McMahan et al., "Ad Click Prediction: a
View from the Trenches". They are sequential, so each task trains on one shard of the examples, and
Spark averages the shards' deltas after every epoch (McDonald et al., "Distributed Training
Strategies for the Structured Perceptron"). Only the fixed-size model is collected to the driver.
"""

from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbside.functions.sql import identifier
from kerbside.llm.arrays import column, split_batches_by_bytes
from kerbside.llm.ngrams import NgramHasher, CsrMatrix
from kerbside.llm.steps import (
    Batches,
    map_batches,
    scratch,
    ship_package,
    prepare_texts,
)
from kerbside.operators.joins import join_lookup
from kerbside.sources.releases import Release
from kerbside.sources.swaps import read_dataset
from kerbside.sources.versions import Dataset
from kerbside.sources.workspace import Workspace

_BATCH_BYTES = 1 << 18


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)


@dataclass(frozen=True)
class FtrlOptimizer:
    """FTRL-Proximal optimiser. Its state has two rows: ``z`` (adjusted gradient sum) and ``n`` (squared gradient sum).

    The per-feature learning rate is ``alpha / (beta + sqrt(n))``. ``l1`` keeps a weight at exactly zero until
    ``abs(z)`` exceeds it, which excludes n-grams that were seen only by chance from the model.
    """

    alpha: float = 4.0
    beta: float = 0.2
    l1: float = 0.05
    l2: float = 0.001

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the cumulative regularised, linearised loss."""
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )

    def learn(self, state: np.ndarray, examples: CsrMatrix, labels: np.ndarray) -> None:
        """Update ``state`` in place, one example at a time. Each example updates only its own features."""
        all_z, all_n = state
        for (indices, values), label in zip(examples.each(), labels):
            z, n = all_z[indices], all_n[indices]
            weights = self.weights(z, n)
            gradient = (_sigmoid(np.sum(weights * values)) - label) * values
            new_n = n + gradient**2
            all_z[indices] = (
                z + gradient - (np.sqrt(new_n) - np.sqrt(n)) / self.alpha * weights
            )
            all_n[indices] = new_n


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression model with one weight per ``hasher`` feature."""

    hasher: NgramHasher
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        batches = split_batches_by_bytes(
            [pa.record_batch({"text": texts})], "text", _BATCH_BYTES
        )
        margins = [
            self.hasher.vectors(batch["text"]).dot(self.weights) for batch in batches
        ]
        return _sigmoid(np.concatenate([[], *margins]))

    def publish(self, spark: SparkSession, path: str) -> None:
        """Save the non-zero weights as a release, so that later crawls can be scored consistently without labels."""
        indices = np.flatnonzero(self.weights)
        row = pa.table(
            {
                "hasher": [asdict(self.hasher)],
                "places": [indices],
                "weights": [self.weights[indices]],
            }
        )
        with Release(spark) as release:
            release.stage(Dataset(spark, path), spark.createDataFrame(row))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        """Load the current model version from ``path``. It reproduces the published model's scores exactly."""
        [row] = read_dataset(Dataset(spark, path)).toArrow().to_pylist()
        hasher = NgramHasher(**row["hasher"])
        weights = np.zeros(hasher.width, np.float32)
        weights[row["places"]] = row["weights"]
        return cls(hasher, weights)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 20_000,
    epochs: int = 3,
    shard_documents: int = 2_000,
    hasher: NgramHasher = NgramHasher(),
    rule: FtrlOptimizer = FtrlOptimizer(),
    seed: int = 0,
) -> QualityModel:
    """Train a model on the full text of documents with a ``label`` of 0 or 1 in ``labels``, joined on ``doc_id``.

    At most ``max_documents`` are sampled, using a seeded hash of the ID. Each epoch reshuffles them into
    shards of about ``shard_documents``. The result is deterministic regardless of input partitioning
    and task retries.

    Other label values, including null, are ignored, and multiple labels for a document are averaged. Null
    text is treated as empty, rows with a null ID are dropped, and rows that share an ID count as one document
    (see ``prepare_texts``). Other columns are ignored. With no training examples, every score is 0.5.
    """
    spark = docs.sparkSession
    state = np.zeros((2, hasher.width))
    with scratch(spark) as workspace:
        examples = _sample_training_examples(
            docs, labels, max_documents, seed, workspace
        )
        num_shards = -(-examples.count() // shard_documents)
        for epoch in range(epochs if num_shards else 0):
            shuffle_key = F.xxhash64(F.lit(seed), F.lit(epoch), "doc_id")
            sharded = examples.repartitionById(
                num_shards, F.pmod(shuffle_key, F.lit(num_shards)).cast("int")
            )
            broadcast_state = spark.sparkContext.broadcast(state)
            train_fn = partial(
                _train_shard, start=broadcast_state, hasher=hasher, rule=rule
            )
            deltas = map_batches(
                sharded.sortWithinPartitions(shuffle_key, "doc_id"),
                train_fn,
                "place long, z double, n double",
            )
            delta_sums = (
                deltas.groupBy("place")
                .agg(F.sum("z").alias("z"), F.sum("n").alias("n"))
                .toArrow()
            )
            broadcast_state.destroy()
            state[:, delta_sums["place"].to_numpy()] += (
                np.stack([delta_sums["z"], delta_sums["n"]]) / num_shards
            )
    return QualityModel(hasher, rule.weights(*state).astype(np.float32))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` column with the probability of label 1, based only on the words in ``text``.

    Text that is null or has no words gets the intercept-only score. Text of any length is scored in full,
    in fixed-size blocks. Rows are scored independently, including duplicates, so identical texts get the same
    score. Empty input gives empty output. An existing ``score`` column is replaced; all others are preserved.
    """
    ship_package(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(broadcast_model.value.scores(texts))

    return docs.withColumn(
        "score", score.asNondeterministic()(F.col("text").cast("binary"))
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_score: float = 0.3
) -> DataFrame:
    """Return the rows that ``score_quality`` scores at ``min_score`` or above, unchanged."""
    scored = score_quality(docs.select(F.struct("*").alias("row"), "text"), model)
    return scored.filter(F.col("score") >= min_score).select(
        *(f"row.{identifier(name)}" for name in docs.columns)
    )


def compare_thresholds(
    scored: DataFrame, labels: DataFrame, steps: int = 100
) -> DataFrame:
    """Evaluate ``filter_by_quality`` at each ``min_score`` from 0 to 1, in ``steps`` equal increments.

    ``kept`` counts the rows of ``scored`` that pass, labelled or not. ``good_kept`` and ``bad_kept`` count
    those with a ``label`` of 1 and 0, and determine ``precision`` and ``recall``, which are null when their
    denominator is zero. Use held-out labels. Only the per-bucket counts are shuffled to a single partition.

    Labels are handled as in ``train_quality_model``, and a mean above 0.5 counts as 1. Every row with a non-null
    score is counted, including duplicates and rows with a null ID. Empty input gives zero counts.
    """
    if steps < 1:
        raise ValueError("there must be at least one step")
    labelled_scores = scored.select(F.col("doc_id").cast("long"), "score").join(
        _average_labels(labels), "doc_id", "left"
    )
    # Floating-point rounding can push the product across a threshold, so compare with the nearest one as the filter does.
    nearest_step = F.round(F.col("score") * steps).cast("long")
    bucket = nearest_step - (F.col("score") < nearest_step / steps).cast("long")
    conditions = {
        "kept": F.lit(True),
        "good_kept": F.col("label") > 0.5,
        "bad_kept": F.col("label") <= 0.5,
    }
    bucket_counts = labelled_scores.groupBy(bucket.alias("id")).agg(
        *(F.count_if(condition).alias(name) for name, condition in conditions.items())
    )
    by_threshold_desc = Window.orderBy(F.desc("id"))
    bucket_counts = (
        scored.sparkSession.range(steps + 1).join(bucket_counts, "id", "left").fillna(0)
    )
    running_totals = {name: F.sum(name).over(by_threshold_desc) for name in conditions}
    total_positives = F.sum("good_kept").over(
        by_threshold_desc.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
    )
    return bucket_counts.select(
        (F.col("id") / steps).alias("min_score"),
        *(total.alias(name) for name, total in running_totals.items()),
        F.try_divide(
            running_totals["good_kept"],
            running_totals["good_kept"] + running_totals["bad_kept"],
        ).alias("precision"),
        F.try_divide(running_totals["good_kept"], total_positives).alias("recall"),
    )


def _average_labels(labels: DataFrame) -> DataFrame:
    labels = labels.select(
        F.col("doc_id").cast("long"), F.col("label").cast("double")
    ).filter("label IN (0, 1)")
    return labels.groupBy("doc_id").agg(F.avg("label").alias("label"))


def _sample_training_examples(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int,
    seed: int,
    workspace: Workspace,
) -> DataFrame:
    """Return a sample with ``doc_id``, ``text`` and ``label``. IDs are sampled first, so only their texts are fetched."""
    texts = prepare_texts(docs)
    matched_labels = _average_labels(labels).join(
        texts.select("doc_id"), "doc_id", "semi"
    )
    sampled_labels = workspace.store(
        matched_labels.orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id").limit(
            max_documents
        )
    )
    return workspace.store(join_lookup(texts, sampled_labels, ["doc_id"], "inner"))


def _train_shard(
    batches: Batches, start: Broadcast, hasher: NgramHasher, rule: FtrlOptimizer
) -> Batches:
    """Run one training pass over a shard and yield the state deltas of the features that changed."""
    state = start.value.copy()
    for batch in split_batches_by_bytes(batches, "text", _BATCH_BYTES):
        rule.learn(state, hasher.vectors(batch["text"]), column(batch, "label"))
    # Round to multiples of a power of two so that the sum is exact and independent of shard order.
    deltas = np.round((state - start.value) * 2**24) / 2**24
    changed_indices = np.flatnonzero(deltas.any(axis=0))
    yield pa.record_batch(
        {
            "place": changed_indices,
            "z": deltas[0, changed_indices],
            "n": deltas[1, changed_indices],
        }
    )
