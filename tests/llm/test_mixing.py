import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle

import pytest

from kerbside.llm import mixing
from kerbside.llm.mixing import (
    mix_sources,
    plan_mix,
    weights_by_name,
    round_robin_weights,
)
from tests.llm.made_up import collect_by_id, frame


def make_docs_with_sizes(sizes: dict) -> list[tuple]:
    """Build one document row for each word count listed under each source."""
    rows = [
        ("w " * size, None, source)
        for source, doc_sizes in sizes.items()
        for size in doc_sizes
    ]
    return [(doc_id, *row) for doc_id, row in enumerate(rows)]


def collect_targets(plan_df) -> dict:
    return dict(plan_df.select("source", "target").distinct().collect())


def reference_targets(sizes: dict) -> dict:
    """Compute targets for round-robin weights 5, 2, 1, iteratively redistributing any excess over a three-epoch cap."""
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle((5, 2, 1)))
    )
    targets, excess = dict.fromkeys(sizes, Fraction(0)), Fraction(sum(sizes.values()))
    while excess:
        uncapped_weights = {
            name: weight
            for name, weight in weights.items()
            if targets[name] < 3 * sizes[name]
        }
        targets = {
            name: target
            + excess * uncapped_weights.get(name, 0) / sum(uncapped_weights.values())
            for name, target in targets.items()
        }
        excess = sum(
            max(target - 3 * sizes[name], 0) for name, target in targets.items()
        )
        targets = {
            name: min(target, 3 * sizes[name]) for name, target in targets.items()
        }
    return {name: float(target) for name, target in targets.items()}


def test_targets_match_reference_with_a_very_long_document(spark):
    sizes = {f"s{i}": [2**i, i] for i in range(0, 18, 2)} | {
        None: [0],
        "long": [1_000_000, 3],
    }
    plan_df = plan_mix(
        frame(spark, make_docs_with_sizes(sizes)), round_robin_weights(5, 2, 1)
    )
    assert collect_targets(plan_df) == pytest.approx(
        reference_targets({name: sum(doc_sizes) for name, doc_sizes in sizes.items()})
    )


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark):
    # Weights are 5, 2, 1, 5, 2. B and the empty source are capped first; the last named source only after redistribution.
    docs_df = frame(
        spark,
        make_docs_with_sizes(
            {"B": [10], "a": [400, 320], "é": [130], None: [0, 0], "😀": [140]}
        ),
    )
    targets = collect_targets(plan_mix(docs_df, round_robin_weights(5, 2, 1)))
    assert targets == pytest.approx(
        {"B": 30, "a": 550 * 2 / 3, "é": 550 / 3, "😀": 420, None: 0}
    )


@pytest.mark.parametrize("band_shift", [52, 62])
def test_sources_are_within_half_a_document_of_their_targets(
    spark, monkeypatch, band_shift
):
    monkeypatch.setattr(mixing, "_BAND_SHIFT", band_shift)
    rng = random.Random(1)
    counts = {"a": 900, "b": 30, "c": 200, "d": 5, "e": 90, None: 70}
    rows = make_docs_with_sizes(
        {
            name: [rng.randint(0, 40) for _ in range(count)]
            for name, count in counts.items()
        }
    )
    plan_dfs = [
        plan_mix(frame(spark, rows, num_partitions), round_robin_weights(5, 2, 1))
        for num_partitions in (1, 6)
    ]
    docs_by_source = defaultdict(list)
    for row in plan_dfs[0].collect():
        docs_by_source[row.source, row.target].append(row)
    for (_, target), documents in docs_by_source.items():
        counts = {row.copies for row in documents}
        assert abs(sum(row.size * row.copies for row in documents) - target) <= 20
        assert max(counts) <= 3 and max(counts) - min(counts) <= 1
        assert documents[0].source_size == sum(row.size for row in documents)
    assert collect_by_id(plan_dfs[0], "copies") == collect_by_id(plan_dfs[1], "copies")


def test_mix_replicates_rows_as_planned_and_depends_on_the_seed(spark):
    docs_df = frame(
        spark, make_docs_with_sizes({"a": [5] * 60, "b": [5] * 20, "c": [5] * 20})
    )
    weights = weights_by_name({"a": 3, "b": 5})
    mixed_df = mix_sources(docs_df, weights, share=0.8)
    planned_copies = collect_by_id(plan_mix(docs_df, weights, share=0.8), "copies")
    assert mixed_df.dtypes == docs_df.dtypes
    assert Counter(row.source for row in mixed_df.collect()) == {"a": 30, "b": 50}
    assert Counter(row.doc_id for row in mixed_df.collect()) == +Counter(planned_copies)
    assert (
        collect_by_id(plan_mix(docs_df, weights, share=0.8, seed=1), "copies")
        != planned_copies
    )


def test_unreachable_targets_are_capped_at_max_epochs(spark):
    docs_df = frame(spark, make_docs_with_sizes({"a": [300_000], "b": [7]}))
    assert collect_targets(
        plan_mix(docs_df, round_robin_weights(1), share=10, max_epochs=2)
    ) == {"a": 600_000, "b": 14}


def test_handles_nulls_duplicate_rows_and_empty_input(spark):
    rows = [
        (1, "a b", None, None),
        (1, "a b", None, None),
        (None, "c", None, None),
        (2, None, None, "s"),
    ]
    plan_df = plan_mix(frame(spark, rows), round_robin_weights(1)).select(
        "doc_id", "size", "source_size", "copies"
    )
    assert Counter(map(tuple, plan_df.collect())) == {
        (1, 2, 5, 1): 2,
        (None, 1, 5, 1): 1,
        (2, 0, 0, 0): 1,
    }
    assert plan_mix(frame(spark, []), round_robin_weights(1)).collect() == []
    assert mix_sources(frame(spark, []), round_robin_weights(1)).collect() == []
