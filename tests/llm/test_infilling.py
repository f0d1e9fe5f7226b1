"""Tests for the Roaring bitmap of unit boundaries and the fill-in-the-middle transform. All texts are synthetic."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kerbside.llm.infilling import Sentinels, apply_fim, invert_fim
from kerbside.llm.roaring import (
    CHUNK,
    ArrayContainer,
    BitmapContainer,
    RoaringSet,
    RunContainer,
)
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    frame,
    generate_overlapping_texts,
)

SPLITTERS = {
    "code_point": list,
    "word": re.compile(r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*|[\x20\x09-\x0D]+").findall,
    "line": re.compile(r"[^\n]*\n|[^\n]+").findall,
}
RESULT_COLUMNS = ("n_units", "form", "prefix_units", "middle_units", "output")


def reference_infill(doc_id, text, unit="code_point", seed=1):
    """Compute the expected fill-in-the-middle result in pure Python from a list of the text's units."""
    text = text or ""
    units = SPLITTERS[unit](text)
    digest = hashlib.sha256(
        f"{seed}:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    draws = [int(digest[start : start + 8], 16) for start in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    low, high = sorted(draw % (len(units) + 1) for draw in draws[:2])
    prefix = "".join(units[:low])
    middle = "".join(units[low:high])
    suffix = "".join(units[high:])
    if draws[3] % 100 < 20:
        return len(units), "spm", low, high - low, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", low, high - low, f"<P>{prefix}<S>{suffix}<M>{middle}"


def assert_set_matches_mask(mask):
    members = np.flatnonzero(mask)
    positions = np.arange(len(mask) + CHUNK + 1)
    roaring_set = RoaringSet.of(mask)
    assert len(roaring_set) == len(members)
    assert np.array_equal(
        roaring_set.select(np.arange(len(members))[::-1]), members[::-1]
    )
    assert np.array_equal(
        roaring_set.rank(positions), np.searchsorted(members, positions)
    )
    return roaring_set


def test_each_chunk_uses_the_smallest_container():
    rng = np.random.default_rng(0)
    positions = np.arange(CHUNK)
    chunks = [
        positions % 16 == 0,
        positions < 0,
        rng.random(CHUNK) < 0.5,
        positions >= 0,
        positions % 1000 > 5,
    ]
    over_array_limit = (positions % 16 == 0) | (positions == 8)

    roaring_set = assert_set_matches_mask(
        np.concatenate([*chunks, over_array_limit, [False, True]])
    )

    assert roaring_set.keys.tolist() == [0, 2, 3, 4, 5, 6]
    expected_types = [
        ArrayContainer,
        BitmapContainer,
        RunContainer,
        RunContainer,
        BitmapContainer,
        ArrayContainer,
    ]
    assert list(map(type, roaring_set.containers)) == expected_types
    for rank in (-1, len(roaring_set)):
        with pytest.raises(IndexError):
            roaring_set.select(np.array([rank]))


@settings(max_examples=25, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from([0, 0.001, 0.5, 0.999, 1]), st.integers(0, CHUNK + 9)
        ),
        max_size=4,
    )
)
def test_rank_and_select_match_sorted_array(segments):
    rng = np.random.default_rng(0)
    assert_set_matches_mask(
        np.concatenate(
            [np.zeros(0, bool), *(rng.random(n) < density for density, n in segments)]
        )
    )


@pytest.mark.parametrize("unit", SPLITTERS)
def test_fim_matches_reference_and_round_trips(spark, unit):
    rng = random.Random(0)
    sentinel_cases = [
        "<P>",
        "a<S>b",
        "<M><M>",
        "<",
        "<<P",
        "<P<S<M",
        "P><S",
        "<p>",
        "é‍",
    ] * 4
    long_texts = [
        "".join(rng.choices(alphabet, k=200_000))
        for alphabet in ("aé世🙂 \n", "世界", "ab" * 99 + " \né")
    ]
    texts = dict(
        enumerate(
            [
                *generate_overlapping_texts(1).values(),
                *EDGE_CASE_TEXTS * 4,
                *sentinel_cases,
                *long_texts * 2,
            ],
            start=-20,
        )
    )

    examples_df = apply_fim(frame(spark, texts), unit=unit)

    actual = collect_by_id(
        examples_df.withColumn("restored", invert_fim(F.col("output"), F.col("form"))),
        *RESULT_COLUMNS,
        "restored",
    )
    assert actual == {
        doc_id: (*reference_infill(doc_id, text, unit), text or "")
        for doc_id, text in texts.items()
    }
    assert {row[1] for row in actual.values()} == {"plain", "psm", "spm"}


def test_preserves_edge_case_rows_and_overwrites_conflicting_columns(spark):
    rows = [
        (None, "no id"),
        (None, None),
        (7, "twice"),
        (7, "twice"),
        (7, "another"),
        (2**63 - 1, "last"),
    ]
    docs_df = frame(spark, rows).withColumns(
        {name: F.lit("old") for name in ("cuts", *RESULT_COLUMNS)}
    )

    examples_df = apply_fim(docs_df, seed=5)

    assert examples_df.columns == docs_df.columns
    expected = [(*row, "old", *reference_infill(*row, seed=5)) for row in rows]
    assert Counter(
        map(
            tuple,
            examples_df.select("doc_id", "text", "cuts", *RESULT_COLUMNS).collect(),
        )
    ) == Counter(expected)
    assert apply_fim(frame(spark, [])).collect() == []


def test_invalid_utf8_round_trips_unchanged(spark):
    # Deliberately invalid UTF-8: stray continuation bytes and a truncated multi-byte character.
    docs_df = spark.range(40).selectExpr(
        "id AS doc_id", "CAST(X'80BF61E4B8FF20F09F' AS STRING) AS text"
    )
    sentinels = Sentinels("<|prefix|>", "<|suffix|>", "<|middle|>")

    examples_df = apply_fim(docs_df, percent=100, spm_percent=50, sentinels=sentinels)

    restored = invert_fim(F.col("output"), F.col("form"), sentinels).cast("binary")
    expected = {(form, bytes.fromhex("80BF61E4B8FF20F09F")) for form in ("psm", "spm")}
    assert {
        (form, bytes(text))
        for form, text in examples_df.select("form", restored).collect()
    } == expected


@pytest.mark.parametrize(
    "marks", [("<A>", "<A>"), ("", "<A>"), ("[a", "a]"), ("##", "<A>")]
)
def test_rejects_overlapping_sentinels(marks):
    with pytest.raises(ValueError, match="overlap"):
        Sentinels(*marks)
