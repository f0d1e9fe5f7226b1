import random

import numpy as np
import pyarrow as pa
import pytest

from kerbside.llm import language
from kerbside.llm.language import (
    LanguageModel,
    identify_languages,
    filter_by_language,
    train_language_model,
)
from kerbside.llm.texts import Bytes
from tests.llm.made_up import collect_by_id, frame

# Synthetic languages that share an alphabet, so only letter order distinguishes them.
SYLLABLES = {
    "aa": ["ka", "lo", "mi"],
    "bb": ["ak", "ol", "im"],
    "cc": ["kla", "oi", "mm"],
}


def generate_text(lang: str, num_words: int, seed: int = 0) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


def make_labelled_rows(start_id: int, count: int) -> list[tuple]:
    id_lang_pairs = zip(range(start_id, start_id + count), [*SYLLABLES] * count)
    return [(n, generate_text(lang, 10 + n % 50, n), lang) for n, lang in id_lang_pairs]


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    unusable_rows = [(900, None, "dd"), (901, "123", "dd"), (902, "kalo", None)]
    return train_language_model(
        frame(spark, make_labelled_rows(0, 90) + unusable_rows), steps=120
    )


def test_identifies_language_of_unseen_texts(spark, model):
    rows = make_labelled_rows(1000, 90)
    assert model.languages == ("aa", "bb", "cc")
    assert collect_by_id(
        identify_languages(frame(spark, rows), model), "lang_pred"
    ) == {n: lang for n, _, lang in rows}


def test_prediction_uses_the_entire_text(spark, model):
    text = generate_text("aa", 50_000) + " " + generate_text("bb", 200_000)
    [(lang, score)] = collect_by_id(
        identify_languages(frame(spark, {1: text}), model), "lang_pred", "score"
    ).values()
    assert lang == "bb" and score == pytest.approx(0.8, abs=0.03)


def test_texts_without_letters_are_undetermined_and_other_columns_are_preserved(
    spark, model
):
    docs_df = frame(
        spark,
        [
            (1, None),
            (2, ""),
            (3, "12 ... 🙂"),
            (4, "世界"),
            (None, "kalo"),
            (None, "kalo"),
        ],
    )
    docs_df = docs_df.withColumnRenamed("size", "score")
    predictions_df = identify_languages(docs_df, model)
    assert (
        predictions_df.columns == [*docs_df.columns, "lang_pred"]
        and predictions_df.count() == 6
    )
    actual = collect_by_id(
        predictions_df.filter("doc_id IS NOT NULL"), "lang_pred", "score"
    )
    assert [actual[n] for n in (1, 2, 3)] == [("und", 0.0)] * 3
    assert actual[4][0] in SYLLABLES and 0 < actual[4][1] <= 1


def test_filtering_keeps_rows_unchanged(spark, model):
    docs_df = frame(
        spark,
        [
            (1, generate_text("aa", 40), None),
            (2, generate_text("bb", 40), "aa"),
            (3, None, "aa"),
            (4, "7", "aa"),
        ],
    )
    assert filter_by_language(docs_df, model).dtypes == docs_df.dtypes
    assert collect_by_id(filter_by_language(docs_df, model), "lang") == {
        1: None,
        2: "aa",
    }
    assert collect_by_id(filter_by_language(docs_df, model, ("bb",)), "lang") == {
        2: "aa"
    }


def test_handles_zero_or_one_language_and_empty_input(spark, model):
    docs_df = frame(spark, {1: "kalo"})
    assert collect_by_id(
        identify_languages(docs_df, train_language_model(frame(spark, []))), "lang_pred"
    ) == {1: "und"}
    single_language_model = train_language_model(frame(spark, [(1, "x", "aa")]))
    assert collect_by_id(
        identify_languages(docs_df, single_language_model), "lang_pred", "score"
    ) == {1: ("aa", 1.0)}
    assert identify_languages(frame(spark, []), model).collect() == []


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    rows = (
        [(n, generate_text("aa", 400, n), "aa") for n in range(300)]
        + make_labelled_rows(1000, 60)
        + [(0, "kalo", "aa")] * 200
    )
    samples = [
        language._sample_training_windows(frame(spark, rows, num_partitions), 30, 90, 0)
        for num_partitions in (1, 5)
    ]
    assert samples[0].equals(samples[1]) and len(samples[0]) == 30
    assert set(samples[0]["lang"].to_pylist()) == set(SYLLABLES)
    assert sum(map(len, samples[0]["windows"].to_pylist())) == 90


def test_training_windows_are_sampled_throughout_a_long_text(spark):
    text = "".join(f"n{i:06d} " for i in range(100_000))
    [windows] = language._sample_training_windows(
        frame(spark, [(1, text, "aa")]), 30, 500, 0
    )["windows"].to_pylist()
    assert {text.index(window.decode()) * 20 // len(text) for window in windows} == set(
        range(20)
    )


def test_probabilities_match_reference_convolution():
    rng = np.random.default_rng(0)
    embedding_size = language.EMBEDDING_SIZE
    network = LanguageModel.untrained(("aa", "bb", "cc"), rng)
    for bias in (network.filter_bias, network.output_bias):
        bias += rng.normal(-1, 1, len(bias))
    widths = np.repeat(language.FILTER_WIDTHS, language.FILTERS_PER_WIDTH)

    def score_window(window: bytes) -> np.ndarray:
        embedded = network.embeddings[list(window.ljust(language.WINDOW_BYTES + 4))]
        max_pooled = [
            max(
                weights[: width * embedding_size] @ embedded[i : i + width].ravel()
                for i in range(language.WINDOW_BYTES)
            )
            for weights, width in zip(network.filters, widths)
        ]
        exp_logits = np.exp(
            np.maximum(max_pooled + network.filter_bias, 0) @ network.output
            + network.output_bias
        )
        return exp_logits / exp_logits.sum() * len(window)

    texts = [text.encode() for text in ("x", generate_text("aa", 70), "é" * 64)]
    expected = [
        sum(score_window(text[i : i + 128]) for i in range(0, len(text), 128))
        / len(text)
        for text in texts
    ]
    assert network.probabilities(Bytes.of(pa.array(texts))) == pytest.approx(
        np.array(expected), rel=1e-4
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_model = LanguageModel.untrained(("aa", "bb"), rng)
    network = LanguageModel(
        initial_model.languages,
        *(weights.astype(np.float64) for weights in initial_model.weights),
    )
    windows = rng.integers(97, 101, (4, language.WINDOW_BYTES + 4), np.uint8)
    labels = np.array([0, 1, 1, 0])

    def compute_loss() -> float:
        return -np.log(
            network._classify(network._pool(windows))[1][np.arange(4), labels]
        ).mean()

    for weights, gradient in zip(network.weights, network.gradients(windows, labels)):
        index = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        baseline_loss = compute_loss()
        weights[index] += 1e-3
        assert (compute_loss() - baseline_loss) / 1e-3 == pytest.approx(
            gradient[index], rel=0.05
        )
        weights[index] -= 1e-3
