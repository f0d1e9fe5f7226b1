"""Tests for substring and suffix-array deduplication against brute-force reference implementations."""

import random
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbside.llm import passages as steps
from kerbside.llm import recompression
from kerbside.llm.arrays import lengths_to_offsets
from kerbside.llm.hashing import HASH_BASE
from kerbside.llm.recompression import RecompressionStrategy, remove_repeated_passages
from kerbside.llm.suffixes import SuffixArrays, SuffixSorter, remove_repeated_bytes
from kerbside.llm.symbols import Symbols, factorize_ranges
from kerbside.llm.texts import Words
from tests.llm.made_up import (
    collect_by_id,
    frame,
    generate_overlapping_texts,
    split_words,
)


def to_spans(removed: list[bool]) -> list[tuple[int, int]]:
    runs = [
        list(run)
        for is_removed, run in groupby(range(len(removed)), removed.__getitem__)
        if is_removed
    ]
    return [(run[0], run[-1] + 1) for run in runs]


def without_passages(texts: dict, size: int) -> dict:
    words_by_id = {doc_id: split_words(text) for doc_id, text in texts.items()}
    counts = Counter(
        tuple(words[i : i + size])
        for words in words_by_id.values()
        for i in range(len(words) - size + 1)
    )
    expected = {}
    for doc_id, words in words_by_id.items():
        removed = [False] * len(words)
        for i in range(len(words) - size + 1):
            if counts[tuple(words[i : i + size])] > 1:
                removed[i : i + size] = [True] * size
        deduped_text = " ".join(
            word for word, is_removed in zip(words, removed) if not is_removed
        )
        expected[doc_id] = (len(words), sum(removed), to_spans(removed), deduped_text)
    return expected


def without_later_bytes(texts: dict, size: int) -> dict:
    seen, expected = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        removed = [False] * len(data)
        for i in range(len(data) - size + 1):
            if data[i : i + size] in seen:
                removed[i : i + size] = [True] * size
            seen.add(data[i : i + size])
        deduped_bytes = bytes(
            byte for byte, is_removed in zip(data, removed) if not is_removed
        )
        expected[doc_id] = (len(data), sum(removed), to_spans(removed), deduped_bytes)
    return expected


def passages(docs, *arguments) -> dict:
    return collect_by_id(
        remove_repeated_passages(docs, *arguments),
        "n_words",
        "n_removed",
        "spans",
        "text",
    )


def later_bytes(docs, *arguments) -> dict:
    return collect_by_id(
        remove_repeated_bytes(docs, *arguments), "n_bytes", "n_removed", "spans", "kept"
    )


METHODS = [(passages, without_passages, 35), (later_bytes, without_later_bytes, 100)]


@pytest.mark.parametrize("operator, definition, usual", METHODS)
@pytest.mark.parametrize(
    "seed, size, group_rows", [(1, None, 4096), (2, None, 2), (3, 7, 5), (4, 1, 50)]
)
def test_matches_reference_for_any_group_size(
    spark, operator, definition, usual, seed, size, group_rows
):
    texts = generate_overlapping_texts(seed)
    assert operator(frame(spark, texts), size or usual, group_rows) == definition(
        texts, size or usual
    )


@pytest.mark.parametrize("operator, definition, size", METHODS)
def test_handles_long_text_and_high_frequency_passage(
    spark, operator, definition, size
):
    passage = " ".join(f"p{i}" for i in range(60))
    texts = {doc_id: f"own{doc_id} {passage} end{doc_id % 7}" for doc_id in range(300)}
    texts[300] = " ".join(f"w{i % 50_000}" for i in range(70_000)) + " z" * 3000
    assert operator(frame(spark, texts), size, 32) == definition(texts, size)


@pytest.mark.parametrize("operator, definition, size", METHODS)
def test_handles_duplicate_ids_null_ids_and_empty_input(
    spark, operator, definition, size
):
    text = " ".join(f"w{i}" for i in range(50))
    rows = [(1, text), (1, text), (None, text), (2, None), (2, "b"), (2, "a")]
    assert operator(frame(spark, rows)) == definition({1: text, 2: "a"}, size)
    assert operator(frame(spark, [])) == {}


@pytest.mark.parametrize("operator, definition, size", METHODS)
def test_handles_periodic_texts_with_any_period_and_context(
    spark, operator, definition, size
):
    periods = [
        "".join(f"p{length}x{i} " for i in range(length))
        for length in (1, 2, 3, 7, 12, 30)
    ]
    periods += ["=", "-+", "a ", "\u00e9 a ", "a " * 20 + "b "]
    texts = [
        f"{period[:3]}{period * count}{tail}"
        for period in periods
        for count, tail in ((150, "!"), (40, " ?"))
    ]
    texts += ["a " * count for count in (34, 35, 36, 50, 51)] + [
        f"{'z ' * 80}y {'z ' * 80}",
        "w " * 36,
        "v " * 35,
    ]
    for ordered in (texts, texts[::-1]):
        assert operator(frame(spark, dict(enumerate(ordered)))) == definition(
            dict(enumerate(ordered)), size
        )


@pytest.mark.parametrize(
    "find", [RecompressionStrategy(35).first_round, SuffixArrays(100).find_stretches]
)
@pytest.mark.parametrize("period", ["a ", "to and fro "])
def test_periodic_text_emits_few_shuffle_rows(find, period):
    batch = pa.record_batch({"doc_id": [1], "text": [period * 100_000]})
    assert (
        sum(len(output_batch["windows"].drop_null()) for output_batch in find([batch]))
        <= 4
    )


def test_keeps_duplicate_one_word_shorter_than_window(spark):
    words = [f"w{i}" for i in range(80)]
    texts = {1: " ".join(words), 2: " ".join(words[:34]), 3: " ".join(words[45:])}
    removed_counts = {
        doc_id: row[1] for doc_id, row in passages(frame(spark, texts)).items()
    }
    assert removed_counts == {1: 35, 2: 0, 3: 35}


def test_byte_windows_do_not_cross_document_boundaries(spark):
    actual = later_bytes(frame(spark, {1: "abc", 2: "def", 3: "bcde", 4: "abcabc"}), 3)
    assert {doc_id: row[3] for doc_id, row in actual.items()} == {
        1: b"abc",
        2: b"def",
        3: b"bcde",
        4: b"",
    }


def test_runs_are_identified_by_symbol_and_length():
    symbols, run_indices = Symbols.of_words(
        Words.of(pa.array(["a a a b a a a b a a", "a"]))
    ).name_runs()
    assert (symbols.begin.tolist(), run_indices.tolist()) == (
        [0, 3, 4, 7, 8, 10],
        [0, 2, 4],
    )
    assert symbols.name[0] == symbols.name[2] != symbols.name[4]


def collect_anchors_by_round(
    method: RecompressionStrategy, texts: list[str]
) -> list[dict]:
    """Return each anchored window's anchor and anchor offset per round, treating all anchors as shared."""
    rows = method.first_round(
        [pa.record_batch({"doc_id": range(len(texts)), "text": texts})]
    )
    anchors = []
    for levels in [*method.rounds[1:], None]:
        rows = pa.Table.from_batches(rows)
        spans = (
            rows.filter(rows["anchor"].is_valid()).drop_columns("symbols").to_pylist()
        )
        windows = ((span, i) for span in spans for i in range(span["windows"]))
        anchors.append(
            {
                (span["doc_id"], span["start"] + i): (span["anchor"], span["lead"] - i)
                for span, i in windows
            }
        )
        spans_by_doc = [
            [span for span in spans if span["doc_id"] == doc_id]
            for doc_id in range(len(texts))
        ]
        if levels:
            columns = {
                "doc_id": range(len(texts)),
                "symbols": rows["symbols"].drop_null().to_pylist(),
                "stretches": spans_by_doc,
            }
            rows = method.later_round([pa.record_batch(columns)], levels)
    return anchors


@settings(max_examples=150, deadline=None)
@given(
    *(
        st.lists(st.sampled_from("aabcdef"), min_size=min_size, max_size=70)
        for min_size in (35, 0, 0, 0, 0)
    )
)
def test_window_anchor_is_independent_of_context(
    shared, prefix, suffix, other_prefix, other_suffix
):
    texts = [prefix + shared + suffix, other_prefix + shared + other_suffix]
    for anchors in collect_anchors_by_round(
        RecompressionStrategy(35), list(map(" ".join, texts))
    ):
        anchor_by_content = {}
        for (doc_id, start), anchor in anchors.items():
            assert (
                anchor_by_content.setdefault(
                    tuple(texts[doc_id][start : start + 35]), anchor
                )
                == anchor
            )


@settings(max_examples=150, deadline=None)
@given(st.lists(st.integers(0, 2), min_size=1, max_size=25), st.integers(1, 3))
def test_ranges_share_a_code_iff_contents_are_equal(period, repeats):
    text = period * repeats
    spans = [(start, end) for end in range(len(text) + 1) for start in range(end)]
    codes = factorize_ranges(
        np.array(text, np.int32), *map(np.array, zip(*spans))
    ).tolist()
    contents = [tuple(text[start:end]) for start, end in spans]
    assert len(set(codes)) == len(set(contents)) == len(set(zip(codes, contents)))


def test_each_round_reduces_candidate_windows(spark, monkeypatch):
    # With such a small vocabulary, only long symbols distinguish the duplicated passage from random matches.
    rng = random.Random(0)
    candidate_counts = []
    original_shared_stretches = steps.shared_stretches
    texts = {doc_id: " ".join(rng.choices("abcdef", k=500)) for doc_id in range(100)}
    texts[100] = texts[0][200:400]

    def spy_shared_stretches(*arguments):
        shared_df = original_shared_stretches(*arguments)
        candidate_counts.append(
            sum(span.windows for row in shared_df.collect() for span in row.stretches)
        )
        return shared_df

    for module in (steps, recompression):
        monkeypatch.setattr(module, "shared_stretches", spy_shared_stretches)

    assert passages(frame(spark, texts)) == without_passages(texts, 35)
    assert (
        len(candidate_counts) == 3
        and candidate_counts[0] > candidate_counts[1] > candidate_counts[2]
        and candidate_counts[2] < 0.25 * 100 * 466
    )


@pytest.mark.parametrize(
    "base", [HASH_BASE, 1], ids=["sound hash", "hash under which anagrams collide"]
)
@settings(max_examples=80, deadline=None)
@given(
    st.lists(
        st.lists(st.text("ab\0", max_size=9), min_size=1, max_size=13),
        min_size=1,
        max_size=4,
    )
)
def test_suffix_sorter_returns_sort_order_and_lcp_array(base, groups):
    strings = [text.encode() for group in groups for text in group]
    lengths = np.array(list(map(len, strings)))
    bounds = lengths_to_offsets(list(map(len, groups)))
    data = np.frombuffer(b"".join(strings) + b"!", np.uint8)

    order, lcp = SuffixSorter(
        data, lengths_to_offsets(lengths)[:-1], lengths, base
    ).sort(bounds)

    for start, end in zip(bounds, bounds[1:]):
        actual = [strings[i] for i in order[start:end]]
        assert actual == sorted(strings[start:end])
        expected_lcp = [
            max(n for n in range(len(a) + 1) if b.startswith(a[:n]))
            for a, b in zip(actual, actual[1:])
        ]
        assert lcp[start:end].tolist() == [-1, *expected_lcp]
