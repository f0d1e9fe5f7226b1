"""Language identification with a small byte-level convolutional network."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.sql import identifier
from kerbside.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    split_batches_by_bytes,
)
from kerbside.llm.steps import scratch, ship_package, unique_column_name
from kerbside.llm.texts import SPACE, Bytes
from kerbside.operators.joins import join_lookup

UNDETERMINED = "und"
WINDOW_BYTES = 128
FILTER_WIDTHS = (2, 3, 4, 5)
FILTERS_PER_WIDTH = 12
EMBEDDING_SIZE = 8

_KERNEL_SIZE = max(FILTER_WIDTHS)
# All filters share one matrix sized for the widest kernel; this mask zeroes the weights beyond each filter's width.
_KERNEL_MASK = (
    np.repeat(np.arange(_KERNEL_SIZE), EMBEDDING_SIZE)
    < np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH)[:, None]
)
_WINDOW_BATCH_SIZE = 1024
_BATCH_BYTES = 1 << 20


def has_letter() -> Column:
    """Check whether ``text`` contains a Unicode letter, without which it has no language."""
    return F.col("text").rlike(r"\p{L}")


@dataclass(frozen=True)
class LanguageModel:
    """CNN classifier with byte embeddings, filters of several widths, max pooling per window and a softmax."""

    languages: tuple[str, ...]
    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(
        cls, languages: tuple[str, ...], rng: np.random.Generator
    ) -> "LanguageModel":
        weights = (
            rng.normal(0, 0.5, (256, EMBEDDING_SIZE)),
            rng.normal(0, 0.2, _KERNEL_MASK.shape) * _KERNEL_MASK,
            np.zeros(len(_KERNEL_MASK)),
            rng.normal(0, 0.05, (len(_KERNEL_MASK), len(languages))),
            np.zeros(len(languages)),
        )
        return cls(languages, *(array.astype(np.float32) for array in weights))

    @property
    def weights(self) -> tuple[np.ndarray, ...]:
        return (
            self.embeddings,
            self.filters,
            self.filter_bias,
            self.output,
            self.output_bias,
        )

    def probabilities(self, texts: Bytes) -> np.ndarray:
        """Return each text's language probabilities, averaged over its windows and weighted by byte length."""
        lengths = np.diff(texts.bounds)
        window_counts = -(-lengths // WINDOW_BYTES)
        text_indices = offsets_to_parent_indices(lengths_to_offsets(window_counts))
        starts = (
            texts.bounds[text_indices]
            + concat_ranges(np.zeros_like(window_counts), window_counts) * WINDOW_BYTES
        )
        ends = np.minimum(starts + WINDOW_BYTES, texts.bounds[text_indices + 1])
        totals = np.zeros((len(lengths), len(self.languages)))
        for batch_start in range(0, len(starts), _WINDOW_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _WINDOW_BATCH_SIZE)
            _, probs = self._classify(
                self._pool(_windows(texts.data, starts[batch], ends[batch]))
            )
            np.add.at(
                totals,
                text_indices[batch],
                probs * (ends[batch] - starts[batch])[:, None],
            )
        return totals / np.maximum(lengths, 1)[:, None]

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the gradients of the mean cross-entropy loss, in the same order as ``weights``."""
        batch_size = len(windows)
        rows = np.arange(len(windows))
        ngrams = sliding_window_view(windows, _KERNEL_SIZE, axis=1)
        patches = self.embeddings[ngrams].reshape(batch_size, WINDOW_BYTES, -1)
        activations = self.filters @ patches.transpose(0, 2, 1)
        max_indices = activations.argmax(axis=2)
        hidden, grad_logits = self._classify(
            np.take_along_axis(activations, max_indices[..., None], 2)[..., 0]
        )
        grad_logits[rows, labels] -= 1
        grad_logits /= batch_size
        grad_pooled = (grad_logits @ self.output.T) * (hidden > 0)
        grad_filters = (
            np.einsum("nf,nfk->fk", grad_pooled, patches[rows[:, None], max_indices])
            * _KERNEL_MASK
        )
        grad_inputs = (grad_pooled[..., None] * self.filters).reshape(
            -1, EMBEDDING_SIZE
        )
        input_bytes = ngrams[rows[:, None], max_indices].ravel()
        grad_embeddings = np.stack(
            [np.bincount(input_bytes, values, 256) for values in grad_inputs.T], axis=1
        )
        return (
            grad_embeddings,
            grad_filters,
            grad_pooled.sum(axis=0),
            hidden.T @ grad_logits,
            grad_logits.sum(axis=0),
        )

    def _pool(self, windows: np.ndarray) -> np.ndarray:
        """Convolve and max-pool each filter, one position at a time for CPU cache locality."""
        byte_ids = np.ascontiguousarray(windows.T, np.intp)
        inputs = np.stack(
            [values.take(byte_ids) for values in self.embeddings.T], axis=1
        )
        pooled = np.full((len(self.filters), len(windows)), -np.inf, np.float32)
        for pos in range(WINDOW_BYTES):
            np.maximum(
                pooled,
                self.filters
                @ inputs[pos : pos + _KERNEL_SIZE].reshape(-1, len(windows)),
                out=pooled,
            )
        return pooled.T

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.filter_bias, 0)
        logits = hidden @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return hidden, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def train_language_model(
    labelled: DataFrame,
    max_documents: int = 8000,
    steps: int = 400,
    batch_size: int = 96,
    seed: int = 0,
) -> LanguageModel:
    """Train a model on a bounded sample of ``text`` and ``lang``, running Adam in the calling process.

    The sample contains at most ``max_documents`` distinct texts, balanced across languages. Spark samples
    the windows for all steps from any position in those texts. Sampling is deterministic for a given seed
    and independent of partitioning. Rows with a null language or no letters are skipped; if none remain,
    the model has no languages.
    """
    sample = _sample_training_windows(labelled, max_documents, steps * batch_size, seed)
    languages, labels = np.unique(
        sample["lang"].to_numpy(zero_copy_only=False), return_inverse=True
    )
    rng = np.random.default_rng(seed)
    model = LanguageModel.untrained(tuple(languages), rng)
    if len(languages) < 2:
        return model
    window_lists = sample["windows"].combine_chunks()
    windows = Bytes.of(window_lists.flatten())
    labels = np.repeat(labels, window_lists.value_lengths())
    sampling_probs = 1 / (np.bincount(labels)[labels] * len(languages))
    moments = [
        (np.zeros_like(weights), np.zeros_like(weights)) for weights in model.weights
    ]
    for step in range(1, steps + 1):
        rows = rng.choice(len(labels), batch_size, p=sampling_probs)
        starts = windows.bounds[rows]
        ends = windows.bounds[rows + 1]
        # Randomly crop some windows, since the last window of a text is usually short.
        crop_lengths = np.minimum(
            rng.integers(8, 3 * WINDOW_BYTES, batch_size), WINDOW_BYTES
        )
        crop_starts = rng.integers(starts, np.maximum(ends - crop_lengths, starts) + 1)
        gradients = model.gradients(
            _windows(
                windows.data, crop_starts, np.minimum(crop_starts + crop_lengths, ends)
            ),
            labels[rows],
        )
        learning_rate = (
            0.02 * (1 - step / (steps + 1)) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        )
        for weights, gradient, (first_moment, second_moment) in zip(
            model.weights, gradients, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            weights -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and a confidence ``score`` from 0 to 1, predicted from the full ``text`` alone.

    Texts that are null or have no letters get ``und`` with score 0, as do all texts if the model has no
    languages. Long texts are scored in batches of windows without truncation. Ties are broken
    alphabetically. Rows are scored independently, including duplicates. Existing columns with the two
    output names are overwritten; others are kept.
    """
    ship_package(docs.sparkSession)

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        return _predict(texts, model)

    prediction_col = unique_column_name(docs, "verdict")
    scored = docs.withColumn(
        prediction_col,
        predict.asNondeterministic()(F.when(has_letter(), F.col("text"))),
    )
    return scored.withColumns(
        {name: F.col(prediction_col)[name] for name in ("lang_pred", "score")}
    ).drop(prediction_col)


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: tuple[str, ...] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Return, unchanged, the rows predicted as one of ``languages`` (default: any) with at least ``min_score``."""
    scored = identify_languages(docs.select(F.struct("*").alias("row"), "text"), model)
    is_target_language = F.col("lang_pred").isin(
        *(model.languages if languages is None else languages)
    )
    filtered = scored.filter(
        is_target_language & (F.col("score") >= min_score) & (F.col("score") > 0)
    )
    return filtered.select(*(F.col(f"row.{identifier(name)}") for name in docs.columns))


def _sample_training_windows(
    labelled: DataFrame, max_documents: int, num_windows: int, seed: int
) -> pa.Table:
    """Return ``lang`` and random ``windows`` for each sampled text, about ``num_windows`` in total."""
    labelled = labelled.filter(F.col("lang").isNotNull() & has_letter())
    content = F.col("text").cast("binary").alias("content")
    text_hash = F.xxhash64(F.lit(seed), "text").alias("draw")
    hashed_docs = labelled.select(F.col("lang").cast("string"), text_hash, content)

    def sample_window(index: Column) -> Column:
        num_starts = F.greatest(F.length("content") - WINDOW_BYTES + 1, F.lit(1))
        return F.substr(
            "content",
            F.pmod(F.xxhash64("draw", index), num_starts).cast("int") + 1,
            F.lit(WINDOW_BYTES),
        )

    with scratch(labelled.sparkSession) as workspace:
        lang_counts = workspace.store(hashed_docs.groupBy("lang").count())
        quota = max_documents / max(lang_counts.count(), 1)
        # Estimate each text's rank by hash within its language, without sorting.
        approx_rank = (F.col("draw") / 2.0**64 + 0.5) * F.col("count")
        candidates = (
            join_lookup(hashed_docs, lang_counts, ["lang"])
            .withColumn("place", approx_rank)
            .filter(F.col("place") < 2 * quota + 16)
        )
        windows_per_text = F.ceil(
            num_windows * quota / max_documents / F.least("count", F.lit(quota))
        )
        candidates = candidates.select(
            "place",
            "lang",
            F.transform(F.sequence(F.lit(1), windows_per_text), sample_window).alias(
                "windows"
            ),
        )
        return (
            candidates.distinct()
            .orderBy("place", "lang", "windows")
            .limit(max_documents)
            .toArrow()
        )


def _windows(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Extract byte ranges as matrix rows, padded with spaces so the widest filter fits at every position."""
    positions = starts[:, None] + np.arange(WINDOW_BYTES + _KERNEL_SIZE - 1)
    return np.where(
        positions < ends[:, None], data.take(positions, mode="clip"), np.uint8(SPACE)
    )


def _predict(texts: pa.Array, model: LanguageModel) -> pa.Array:
    lang_indices = np.full(len(texts), len(model.languages))
    scores = np.zeros(len(texts))
    if model.languages and len(texts):
        chunks = split_batches_by_bytes(
            [pa.record_batch({"text": texts})], "text", _BATCH_BYTES
        )
        probs = np.vstack(
            [model.probabilities(Bytes.of(chunk["text"])) for chunk in chunks]
        )
        scores = np.minimum(probs.max(axis=1), 1.0)
        lang_indices = np.where(scores > 0, probs.argmax(axis=1), lang_indices)
    predictions = pa.array([*model.languages, UNDETERMINED]).take(lang_indices)
    return pa.StructArray.from_arrays(
        [predictions, pa.array(scores)], ["lang_pred", "score"]
    )
