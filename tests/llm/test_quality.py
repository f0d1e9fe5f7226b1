"""Tests for hashed n-gram features and the quality classifier. All texts are synthetic."""

import math
import random
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from kerbside.llm import ngrams
from kerbside.llm.hashing import PrefixHashes, hash_ranges
from kerbside.llm.ngrams import NgramHasher
from kerbside.llm.quality import (
    FtrlOptimizer,
    QualityModel,
    filter_by_quality,
    score_quality,
    train_quality_model,
)
from kerbside.sources.releases import roll_back
from kerbside.sources.versions import Dataset
from tests.llm.made_up import EDGE_CASE_TEXTS, collect_by_id, frame, split_words


def example(number: int) -> tuple[str, int]:
    """Generate prose with label 1, or one of three kinds of junk text with label 0 if `number` is a multiple of 3."""
    rng = random.Random(number)
    words = [
        "".join(rng.choices("aeiklmnost", k=rng.randint(2, 7)))
        for _ in range(rng.randint(20, 80))
    ]
    if number % 3:
        return " ".join(words).capitalize() + ".", 1
    return (
        rng.choice(
            [" | ".join(words), "!! ".join(words).upper(), f"{words[0]} " * len(words)]
        ),
        0,
    )


def make_labelled_dfs(spark, doc_ids, num_partitions=3):
    docs_df = frame(
        spark, {doc_id: example(doc_id)[0] for doc_id in doc_ids}, num_partitions
    )
    return docs_df, spark.createDataFrame(
        [(doc_id, example(doc_id)[1]) for doc_id in doc_ids], "doc_id long, label int"
    )


def count_ngrams(text, max_n):
    """Count word and word-shape n-grams without hashing."""
    words = [word.encode() for word in split_words(text)]

    def classify_byte(byte):
        char = chr(byte)
        return (
            "a"
            if byte > 127 or char.islower()
            else "A" if char.isupper() else "0" if char.isdigit() else byte
        )

    shapes = [
        (
            word == prev_word,
            classify_byte(word[0]),
            classify_byte(word[:2][-1]),
            classify_byte(word[-1]),
        )
        for prev_word, word in zip([None, *words], words)
    ]
    return Counter(
        tuple(tokens[start : start + length])
        for tokens in (words, shapes)
        for length in range(1, max_n + 1)
        for start in range(len(tokens) - length + 1)
    )


def test_hash_ranges_matches_prefix_hashes():
    rng = np.random.default_rng(0)
    for length in (0, 5, 1 << 19, (1 << 20) + 77):
        values = rng.integers(0, 256, length, np.uint8)
        bounds = np.sort(
            np.concatenate([[0, length, length // 2], rng.integers(0, length + 1, 50)])
        )
        assert np.array_equal(
            hash_ranges(values, bounds),
            PrefixHashes(values).of(bounds[:-1], bounds[1:]),
        )


@pytest.mark.parametrize("longest", [1, 2, 3])
def test_vectors_count_ngrams_independently_per_text(longest):
    texts = ["x", "x", "x x y x x", *EDGE_CASE_TEXTS, "A1 b, A1 b, é", example(1)[0]]
    hasher = NgramHasher(longest, bits=24)

    for text, (columns, values) in zip(
        texts, hasher.vectors(pa.array(texts)).each(), strict=True
    ):
        counts = count_ngrams(text, longest)
        assert sorted(values[:-1] ** 2) == pytest.approx(
            sorted(count / counts.total() for count in counts.values())
        )
        assert (columns[-1], values[-1]) == (hasher.width - 1, 1)
        assert np.array_equal(
            columns, hasher.vectors(pa.array([text], pa.string())).columns
        )


@pytest.mark.parametrize("longest", [1, 2, 4])
@pytest.mark.parametrize("block_bytes", [1, 7, 200])
def test_vectors_are_independent_of_block_boundaries(monkeypatch, longest, block_bytes):
    texts = [
        "x",
        "x",
        "x x y  \n\n\n\n\n\n\n\n\n y x x",
        *EDGE_CASE_TEXTS,
        "z" * 300,
        *(example(n)[0] for n in range(7)),
    ]
    hasher = NgramHasher(longest, bits=12)
    expected = hasher.vectors(pa.array(texts))

    monkeypatch.setattr(ngrams, "BLOCK_BYTES", block_bytes)

    assert all(map(np.array_equal, hasher.vectors(pa.array(texts)), expected))


def test_peak_memory_does_not_grow_with_text_length():
    def measure_peak_memory(megabytes):
        texts = pa.array(["some Words, again " * (megabytes * 60_000)])
        tracemalloc.start()
        try:
            NgramHasher().vectors(texts)
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_memory(2) > 0.9 * measure_peak_memory(16)


def test_training_and_scoring_match_per_coordinate_ftrl_reference():
    texts, labels = zip(*map(example, range(30)))
    hasher = NgramHasher(bits=10)
    optimizer = FtrlOptimizer(alpha=0.5, beta=1.0, l1=0.1, l2=0.3)
    features = hasher.vectors(pa.array(texts))
    z, n = defaultdict(float), defaultdict(float)

    def compute_weight(i):
        thresholded_z = (
            0 if abs(z[i]) <= optimizer.l1 else z[i] - math.copysign(optimizer.l1, z[i])
        )
        return -thresholded_z / (
            (optimizer.beta + math.sqrt(n[i])) / optimizer.alpha + optimizer.l2
        )

    def predict_proba(row):
        return 1 / (1 + math.exp(-sum(compute_weight(i) * x for i, x in zip(*row))))

    for row, label in zip(features.each(), labels):
        error = predict_proba(row) - label
        for i, x in zip(*row):
            sigma = (
                math.sqrt(n[i] + (error * x) ** 2) - math.sqrt(n[i])
            ) / optimizer.alpha
            z[i] += error * x - sigma * compute_weight(i)
            n[i] += (error * x) ** 2

    state = np.zeros((2, hasher.width))
    optimizer.learn(state, features, np.array(labels))

    model = QualityModel(hasher, optimizer.weights(*state))
    assert model.weights == pytest.approx(
        [compute_weight(i) for i in range(hasher.width)]
    )
    assert 0 < np.count_nonzero(model.weights) < np.count_nonzero(state[1])
    assert model.scores(pa.array(texts)) == pytest.approx(
        list(map(predict_proba, features.each()))
    )


def test_sharded_training_is_independent_of_partitioning(spark):
    models = [
        train_quality_model(
            *make_labelled_dfs(spark, range(400), num_partitions),
            300,
            shard_documents=100,
        )
        for num_partitions in (1, 5)
    ]
    held_out_df, _ = make_labelled_dfs(spark, range(1000, 1200))

    filtered_df = filter_by_quality(
        held_out_df.withColumn("score", F.lit("mine")), models[0]
    )

    assert np.array_equal(models[0].weights, models[1].weights)
    assert collect_by_id(filtered_df, "score") == {
        doc_id: "mine" for doc_id in range(1000, 1200) if doc_id % 3
    }


def test_training_respects_max_documents(spark):
    docs_df = frame(spark, {doc_id: f"word{doc_id}" for doc_id in range(50)})
    labels_df = spark.range(5000).selectExpr("id AS doc_id", "id % 2 AS label")

    model = train_quality_model(
        docs_df,
        labels_df,
        max_documents=7,
        epochs=1,
        hasher=NgramHasher(1, 22),
        rule=FtrlOptimizer(l1=0),
    )

    num_shape_and_intercept_weights = 2
    assert np.count_nonzero(model.weights) == 7 + num_shape_and_intercept_weights


def test_training_and_scoring_handle_edge_case_rows(spark):
    prose = " ".join(example(3 * i + 1)[0] for i in range(3000))
    edge_cases = [
        *enumerate([*EDGE_CASE_TEXTS, prose, prose + " spam" * 600_000], start=500),
        (None, "x"),
        (1, example(1)[0]),
    ]
    docs_df, labels_df = make_labelled_dfs(spark, range(90))
    docs_df = docs_df.union(frame(spark, edge_cases))
    edge_labels_df = spark.createDataFrame(
        [(None, 1), (2, None), (4, 7), (500, 0), (507, 1), (5, 1), (999, 0)],
        labels_df.schema,
    )

    scored_df = score_quality(
        docs_df,
        train_quality_model(
            docs_df, labels_df.union(edge_labels_df).withColumn("text", F.lit(0))
        ),
    )

    rows = scored_df.select("doc_id", "text", "score").collect()
    assert scored_df.columns == [*docs_df.columns, "score"] and len(rows) == 90 + len(
        edge_cases
    )
    assert len({(row.text, row.score) for row in rows}) == len(
        {row.text for row in rows}
    )
    scores = {row.doc_id: row.score for row in rows}
    assert all(0 <= score <= 1 for score in scores.values())
    assert scores[500] == scores[501] == scores[502]
    assert scores[508] < 0.3 < scores[507]


def test_empty_training_set_yields_scores_of_one_half(spark):
    docs_df, labels_df = make_labelled_dfs(spark, range(3))
    model = train_quality_model(docs_df, labels_df.limit(0))
    assert set(collect_by_id(score_quality(docs_df, model), "score").values()) == {0.5}
    assert (
        score_quality(
            docs_df.limit(0), train_quality_model(frame(spark, []), labels_df)
        ).collect()
        == []
    )


def test_rollback_restores_published_model_with_identical_scores(spark, workspace):
    path = workspace.path("model")
    texts = pa.array([example(i)[0] for i in range(100, 130)] + EDGE_CASE_TEXTS)
    model = train_quality_model(
        *make_labelled_dfs(spark, range(60)), epochs=1, hasher=NgramHasher(3, 12)
    )
    model.publish(spark, path)
    train_quality_model(*make_labelled_dfs(spark, [])).publish(spark, path)
    assert set(QualityModel.load(spark, path).scores(texts)) == {0.5}

    roll_back(Dataset(spark, path))

    assert (
        QualityModel.load(spark, path).scores(texts).tolist()
        == model.scores(texts).tolist()
    )
