"""Tests for Shapley values and the filter order audit. All texts are synthetic."""

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import permutations
from math import factorial

import pytest
from pyspark.sql import functions as F

from kerbside.llm.audit import audit_documents, audit_filters
from kerbside.llm.filters import FILTERS, flag_documents
from kerbside.llm.shapley import shapley_weights
from tests.llm.made_up import EDGE_CASE_TEXTS, collect_by_id, frame, split_words

LABEL_SCHEMA = "doc_id long, quality int, toxic int"


def get_failed_filters(doc_id, text, docs) -> set[str]:
    text, words = text or "", split_words(text)
    earlier_texts = [
        other or ""
        for other_id, other, *_ in docs
        if None not in (doc_id, other_id) and other_id < doc_id
    ]
    failure_flags = [
        len(words) < 50,
        100 * len(set(words)) < 65 * len(words),
        100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        bool(set(text) & set("#$%&*|")),
        text in earlier_texts,
    ]
    return {letter for letter, failed in zip("ABCDE", failure_flags) if failed}


def reference_audit(rows, letters) -> Counter:
    """Audit (part, failed filter letters, *labels) rows by applying the filters sequentially in every order."""
    result = []
    for part in {row[0] for row in rows}:
        part_rows, steps, shapley = (
            [row[1:] for row in rows if row[0] == part],
            [],
            Counter(),
        )
        for order in permutations(letters):
            remaining = part_rows
            for step, letter in enumerate(order, start=1):
                removed, remaining = [row for row in remaining if letter in row[0]], [
                    row for row in remaining if letter not in row[0]
                ]
                total_fails = sum(letter in row[0] for row in part_rows)
                unique_fails = sum(row[0] == {letter} for row in part_rows)
                removed_per_label = [
                    sum(row[label_index] for row in removed)
                    for label_index in range(1, len(part_rows[0]))
                ]
                counts = (
                    len(remaining),
                    len(removed),
                    total_fails - len(removed),
                    unique_fails,
                    *removed_per_label,
                )
                steps.append((letter, part, "".join(order), step, *counts))
                shapley[letter] += len(removed)
        result += [(*counts, shapley[letter]) for letter, *counts in steps]
    return Counter(result)


@pytest.mark.parametrize("players", range(1, 7))
def test_shapley_weights_give_mean_marginal_contribution(players):
    rng = random.Random(players)
    payoffs = [rng.randint(-(10**18), 10**18) for _ in range(1 << players)]
    contributions = Counter()
    for order in permutations(range(players)):
        for position, player in enumerate(order):
            coalition = sum(1 << other for other in order[:position])
            contributions[player] += (
                payoffs[coalition | 1 << player] - payoffs[coalition]
            )

    shapley_values = [
        sum(weight * payoff for weight, payoff in zip(row, payoffs))
        for row in shapley_weights(players)
    ]

    assert shapley_values == [
        Fraction(contributions[player], factorial(players)) for player in range(players)
    ]


def test_each_filter_flags_documents_just_past_its_threshold(spark):
    def make_text(num_words=100, distinct=100):
        return " ".join(f"w{i % distinct:02d}" for i in range(num_words))

    cases = {
        make_text(50): None,
        make_text(49): "too_short",
        make_text(distinct=65): None,
        make_text(distinct=64): "repetitive",
        make_text(distinct=64).replace("w00", "W00", 1): None,
        make_text().replace("w", "W", 20) + "🙂": None,
        make_text().replace("w", "W", 20): "shouting",
        make_text().replace("w", "É"): None,
        make_text() + "|": "has_symbols",
        make_text(50) + " ": None,
    }
    actual = collect_by_id(
        flag_documents(frame(spark, dict(enumerate([*cases, make_text(50)])))), *FILTERS
    )

    expected = [
        tuple(name == failed_filter for name in FILTERS)
        for failed_filter in [*cases.values(), "is_copy"]
    ]
    assert actual == dict(enumerate(expected))


def test_audit_matches_reference_for_every_filter_order(spark):
    rng = random.Random(0)
    texts = [
        rng.choice([str, str.upper])(
            " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(length))
        )
        + suffix
        for vocab_size in (5, 1000)
        for length in (20, 70, 70)
        for suffix in ("", "", " #")
        for _ in range(3)
    ]
    texts += [*EDGE_CASE_TEXTS, " ".join(map(str, range(200_000)))]
    docs = [
        (doc_id, rng.choice(texts), None, rng.choice([None, "", "a", "A"]))
        for doc_id in range(-9, 150)
    ]
    docs += [
        (900, texts[-1], None, "alone"),
        (None, texts[0], None, "a"),
        (None, texts[0], None, "a"),
        *docs[:20],
    ]
    docs += [(0, "another text under the same id", None, "a")]
    labels = [
        (rng.randrange(170), rng.choice([0, 1, None, 2]), rng.choice([0, 1, None]))
        for _ in range(120)
    ]
    positive_ids = [
        {row[0] for row in labels if row[label_index] == 1} for label_index in (1, 2)
    ]
    conflicting_columns = {
        name: F.lit(1)
        for name in ("words", "rows", "digest", "good", "toxic", "quality", "is_copy")
    }

    audit_df = audit_documents(
        frame(spark, docs).withColumns(conflicting_columns),
        spark.createDataFrame([*labels, (None, 1, 1)], LABEL_SCHEMA).withColumn(
            "source", F.lit("x")
        ),
    )

    rows = [
        (
            row[3] or "",
            get_failed_filters(*row[:2], docs),
            row[0] in positive_ids[0],
            row[0] in positive_ids[1],
        )
        for row in docs
    ]
    assert len({frozenset(row[1]) for row in rows}) > 24
    assert Counter(map(tuple, audit_df.collect())) == reference_audit(rows, "ABCDE")
    assert audit_df.columns[3:] == [
        "kept",
        "removed",
        "redundant",
        "unique_fails",
        "good_lost",
        "toxic_lost",
        "shapley",
    ]
    assert [dtype for _, dtype in audit_df.dtypes] == [
        "string",
        "string",
        "int",
        *["bigint"] * 7,
    ]


@pytest.mark.parametrize("letters", ["2", "235"])
def test_audit_supports_arbitrary_conditions(spark, letters):
    numbers_df = spark.range(60).selectExpr("nullif(id, 30) AS n")
    failure_conditions = {letter: F.col("n") % int(letter) == 0 for letter in letters}

    audit_df = audit_filters(numbers_df, failure_conditions, part=F.col("n") < 20)

    rows = [
        (n < 20, {letter for letter in letters if n % int(letter) == 0})
        for n in range(60)
        if n != 30
    ]
    assert Counter(map(tuple, audit_df.collect())) == reference_audit(
        [*rows, (None, set())], letters
    )


def test_audit_handles_empty_inputs_and_rejects_invalid_filter_names(spark):
    empty_labels_df = spark.createDataFrame([], LABEL_SCHEMA)
    assert audit_documents(frame(spark, []), empty_labels_df).collect() == []
    rows = audit_documents(frame(spark, [(None, None)]), empty_labels_df).collect()
    assert len(rows) == 600 and {
        (row.part, row.good_lost, row.toxic_lost) for row in rows
    } == {("", 0, 0)}
    with pytest.raises(ValueError, match="one letter"):
        audit_filters(empty_labels_df, {"short": F.lit(True)}, F.lit(0))
