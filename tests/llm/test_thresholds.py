"""Tests for comparing quality score thresholds used to filter documents."""

import math
import random

from kerbside.llm.quality import compare_thresholds


def test_threshold_metrics_match_filtering_at_each_threshold(spark):
    rng = random.Random(0)
    boundary_scores = [
        math.nextafter(step / 100, towards)
        for step in range(101)
        for towards in (0, step / 100, 1)
    ]
    rows = [*enumerate(boundary_scores), (0, 0.0), (None, 0.5), (-1, None)]
    labels = {
        doc_id: int(rng.random() < score)
        for doc_id, score in enumerate(boundary_scores)
        if doc_id % 4
    }
    scored_df = spark.createDataFrame(rows, "doc_id long, score double").selectExpr(
        "*", "7 AS label", "7 AS id"
    )
    labels_df = spark.createDataFrame(
        [*labels.items(), (None, 1), (4, None), (8, 7), (9999, 1)],
        "doc_id long, label int",
    )

    def compute_metrics(min_score):
        retained_labels = [
            labels.get(doc_id)
            for doc_id, score in rows
            if score is not None and score >= min_score
        ]
        tp = retained_labels.count(1)
        fp = retained_labels.count(0)
        return (
            min_score,
            len(retained_labels),
            tp,
            fp,
            tp / (tp + fp),
            tp / sum(labels.values()),
        )

    assert sorted(compare_thresholds(scored_df, labels_df).collect()) == [
        compute_metrics(step / 100) for step in range(101)
    ]
    empty_input_metrics_df = compare_thresholds(scored_df.limit(0), labels_df, steps=1)
    assert sorted(empty_input_metrics_df.collect()) == [
        (min_score, 0, 0, 0, None, None) for min_score in (0, 1)
    ]
