import random
import re
from fractions import Fraction
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from kerbside.llm import lines
from tests.llm.made_up import EDGE_CASE_TEXTS, collect_by_id, frame, split_words


def reference_remove_repeated_lines(texts: dict, threshold: str) -> dict:
    seen_word_sets, expected = [], {}
    for doc_id in sorted(texts):
        retained_lines, removed_indices = [], []
        for line_index, line in enumerate(
            re.findall(r"[^\n]*\n|[^\n]+", texts[doc_id] or "")
        ):
            words = set(split_words(line))
            similarities = (
                Fraction(len(words & other), len(words | other))
                for other in seen_word_sets
            )
            if words and any(
                similarity >= Fraction(threshold) for similarity in similarities
            ):
                removed_indices.append(line_index)
            else:
                retained_lines.append(line)
            seen_word_sets.append(words)
        expected[doc_id] = (
            len(retained_lines) + len(removed_indices),
            len(removed_indices),
            removed_indices,
            "".join(retained_lines),
        )
    return expected


def collect_cleaned_docs(docs_df, *args) -> dict:
    return collect_by_id(
        lines.remove_near_duplicate_lines(docs_df, *args),
        "n_lines",
        "n_removed",
        "removed_lines",
        "text",
    )


def generate_near_duplicate_lines(seed: int) -> dict:
    """Generate texts whose lines are either random or an earlier line with a few words changed."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    generated_lines = []
    for _ in range(450):
        line = rng.choices(
            vocabulary,
            [1 / rank for rank in range(1, 401)],
            k=rng.choice([0, 1, 4, 9, 30, 300]),
        )
        if generated_lines and rng.random() < 0.6:
            line = [
                word for word in rng.choice(generated_lines) if rng.random() > 0.1
            ] + line[: rng.randint(0, 2)]
        generated_lines.append(line)
    texts = [
        "\n".join(map(" ".join, generated_lines[start : start + 9]))
        for start in range(0, len(generated_lines), 9)
    ] + EDGE_CASE_TEXTS
    return dict(zip(rng.sample(range(1000), len(texts)), texts))


@pytest.mark.parametrize(
    "threshold, group_rows, counters",
    [("0.8", 2048, 2**21), ("0.5", 4, 2**21), ("0.9", 8, 16), ("1", 2048, 1)],
)
def test_matches_all_pairs_reference_for_any_counter_count_and_group_size(
    spark, monkeypatch, threshold, group_rows, counters
):
    monkeypatch.setattr(lines, "COUNTERS", counters)
    texts = generate_near_duplicate_lines(group_rows)
    assert collect_cleaned_docs(
        frame(spark, texts), float(threshold), group_rows
    ) == reference_remove_repeated_lines(texts, threshold)


def test_threshold_is_inclusive_and_removed_lines_still_match_later_lines(spark):
    texts = {1: "a b c d\n\n", 2: "a b c d e\r\n\nkeep", 3: "e d c b a f\na b c x"}
    cleaned_texts = {
        doc_id: row[3]
        for doc_id, row in collect_cleaned_docs(frame(spark, texts)).items()
    }
    assert cleaned_texts == {1: "a b c d\n\n", 2: "\nkeep", 3: "a b c x"}


def test_handles_very_long_lines_and_frequent_boilerplate(spark):
    words = [f"w{i}" for i in range(30_000)]
    texts = {
        i: f"all rights are reserved by the author of page {i}\nhome"
        for i in range(200)
    }
    texts |= {200: " ".join(words), 201: " ".join(words[2000:])}
    assert collect_cleaned_docs(
        frame(spark, texts), 0.8, 16
    ) == reference_remove_repeated_lines(texts, "0.8")


def test_removes_line_whose_only_match_is_already_resolved_in_a_skewed_group(spark):
    template = "all rights are reserved by the author of page"
    texts = {i: f"{template} {i}" for i in range(120)}
    texts |= {500 + i: f"{template} {i} see also" for i in range(0, 120, 7)}
    texts |= {700 + i: f"{template} x{i} y{i} z{i}" for i in range(5)}
    expected = reference_remove_repeated_lines(texts, "0.8")
    assert expected[507][1] == 1 and expected[700][1] == 0
    assert collect_cleaned_docs(frame(spark, texts), 0.8, 4) == expected


def test_shuffled_rows_grow_linearly_with_boilerplate_lines(spark, monkeypatch):
    row_counts = []
    original_search = lines._SimilaritySelfJoin._search

    def search_spy(join, entries, within):
        row_counts.append(entries.count())
        return original_search(join, entries, within)

    monkeypatch.setattr(lines._SimilaritySelfJoin, "_search", search_spy)
    texts = {
        i: f"all rights are reserved by the author of page {i}" for i in range(3000)
    }
    removed_counts = collect_by_id(
        lines.remove_near_duplicate_lines(frame(spark, texts), 0.8, 32), "n_removed"
    )
    assert removed_counts == {doc_id: int(doc_id > 0) for doc_id in texts}
    # Pairing all 94 subgroups of the two shared prefix words would shuffle 186 rows per line.
    assert sum(row_counts) < 6 * len(texts)


def test_matches_reference_when_all_word_hashes_collide(spark, monkeypatch):
    def describe_with_collisions(batches, **kwargs):
        with mock.patch.object(
            lines, "hash_ranges", lambda _, bounds: np.zeros(len(bounds) - 1, np.uint64)
        ):
            yield from lines._describe_lines(batches, **kwargs)

    # Workers re-import the module, so there _describe_lines still resolves to the unpatched function.
    monkeypatch.setattr(lines, "_describe_lines", describe_with_collisions)
    texts = generate_near_duplicate_lines(1)
    assert collect_cleaned_docs(frame(spark, texts)) == reference_remove_repeated_lines(
        texts, "0.8"
    )


def test_overlap_is_exact_and_parity_bits_lower_bound_the_symmetric_difference():
    texts = [
        line
        for text in generate_near_duplicate_lines(2).values()
        for line in (text or "").split("\n")
        if split_words(line)
    ][:120]
    word_sets = lines.WordSets(pa.array(texts))
    reference_sets = [set(split_words(text)) for text in texts]
    left, right = np.indices((len(texts), len(texts))).reshape(2, -1)
    assert word_sets.overlap(left, right).tolist() == [
        len(reference_sets[a] & reference_sets[b]) for a, b in zip(left, right)
    ]
    assert all(
        word_sets.parities.apart(left, right)
        <= [len(reference_sets[a] ^ reference_sets[b]) for a, b in zip(left, right)]
    )


def test_verifies_only_candidate_pairs_that_pass_the_filters(monkeypatch):
    verified_pairs = []
    original_overlap = lines.WordSets.overlap

    def overlap_spy(word_sets, left, right):
        verified_pairs.extend(zip(left, right))
        return original_overlap(word_sets, left, right)

    monkeypatch.setattr(lines.WordSets, "overlap", overlap_spy)
    contents = [
        " ".join([f"own{row}", *(f"w{row // 2}_{n}" for n in range(12))]).encode()
        for row in range(400)
    ]
    candidates = pa.record_batch(
        {
            "party": [b"p"] * 400,
            "doc_id": range(400),
            "line": [0] * 400,
            "content": contents,
        }
    )

    matched = pa.concat_batches(
        list(lines._verify_candidates([candidates], lines.JaccardThreshold(4, 5)))
    )

    assert matched["doc_id"].to_pylist() == list(range(1, 400, 2))
    assert sorted(verified_pairs) == [(row, row + 1) for row in range(0, 400, 2)]


def test_handles_duplicate_ids_null_ids_and_empty_input(spark):
    rows = [(None, "a b"), (1, "a b"), (1, "a b"), (2, None)]
    assert collect_cleaned_docs(frame(spark, rows)) == {
        1: (1, 0, [], "a b"),
        2: (0, 0, [], ""),
    }
    assert collect_cleaned_docs(frame(spark, [])) == {}
