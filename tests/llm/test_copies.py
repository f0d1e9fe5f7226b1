"""Tests for exact deduplication, SimHash deduplication and the connected components step it relies on."""

import random
import re
from collections import defaultdict
from hashlib import sha256
from itertools import combinations

import pyarrow as pa
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kerbside.llm import exact, simhash
from kerbside.llm.components import connected_components
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    frame,
    generate_overlapping_texts,
    split_words,
)


def reference_connected_components(nodes, edges) -> dict:
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def reference_duplicate_groups(texts: dict) -> dict:
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return {
        doc_id: (min(ids), len(ids), doc_id == min(ids))
        for ids in groups.values()
        for doc_id in ids
    }


def reference_simhash(text: str | None, shingle_size: int = 4) -> int:
    words = [word.encode().lower() for word in split_words(text)]
    shingles = (
        [
            words[i : i + shingle_size]
            for i in range(max(len(words) - shingle_size + 1, 1))
        ]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return signed(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def reference_near_duplicate_groups(fingerprints: dict, max_distance: int) -> dict:
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]
    return reference_connected_components(fingerprints, edges)


@pytest.fixture
def many_small_ranges(spark):
    spark_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    for key, value in spark_conf.items():
        spark.conf.set(key, value)
    yield
    for key in spark_conf:
        spark.conf.unset(key)


def test_groups_duplicates_across_partitions_and_batches(spark, many_small_ranges):
    prefix = "the same long opening " * 5
    texts = generate_overlapping_texts(1) | {
        1000 + i: f"{prefix}{' ' * (i % 3)} end" for i in range(200)
    }
    texts |= {2000 + i: f"{prefix}{i % 20}" for i in range(60)}
    texts |= {3000: "a b", 3001: " a b", 3002: "a\t\r\n b", 3003: "A b", 3004: "a b"}
    texts |= dict.fromkeys([3005, 3006], "x" * 10**6)
    assert collect_by_id(
        exact.find_exact_duplicates(frame(spark, texts)),
        "keep_id",
        "group_size",
        "kept",
    ) == reference_duplicate_groups(texts)


def test_digests_are_correct_when_runs_span_batches(spark, many_small_ranges):
    texts = {i: f"é\t {i % 3}" for i in range(200)} | {200: None, 201: ""}
    digests = collect_by_id(
        exact.find_exact_duplicates(frame(spark, texts), with_digest=True),
        "text_sha256",
    )
    assert digests == {
        doc_id: sha256((text or "").replace("\t", "").encode()).hexdigest()
        for doc_id, text in texts.items()
    }


def test_hash_collisions_do_not_merge_distinct_texts(
    spark, many_small_ranges, monkeypatch
):
    monkeypatch.setattr(
        exact.F,
        "xxhash64",
        lambda *columns: F.lit(0).cast("long") + F.length(columns[0]),
    )
    texts = {i: "-" * 40 + "abc"[i % 3] for i in range(90)}
    assert collect_by_id(
        exact.find_exact_duplicates(frame(spark, texts)),
        "keep_id",
        "group_size",
        "kept",
    ) == reference_duplicate_groups(texts)


def test_runs_continue_across_empty_batches():
    schema = pa.schema(
        {"doc_id": pa.int64(), "tie": pa.int64(), "content": pa.binary()}
    )
    batches = [
        pa.record_batch([ids, [0] * len(ids), [b""] * len(ids)], schema=schema)
        for ids in ([4, 5], [], [6])
    ]
    assert pa.Table.from_batches(exact._label_runs(batches))["run_id"].to_pylist() == [
        4,
        4,
        4,
        4,
    ]


@pytest.mark.parametrize("drop", [exact.drop_copies, simhash.drop_near_copies])
def test_dedup_keeps_one_full_row_per_group_with_duplicate_rows_and_nulls(spark, drop):
    rows = [
        (3, "a  b", "en", "s"),
        (5, "a b"),
        (3, "a  b", "en", "s"),
        (None, "c"),
        (7, None),
        (8, ""),
        (9, "other"),
    ]
    docs_df = frame(spark, rows)
    deduplicated_df = drop(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert collect_by_id(deduplicated_df, "text", "lang", "`a.b`") == {
        3: ("a  b", "en", 7),
        7: (None, None, 7),
        9: ("other", None, 7),
    }
    assert drop(frame(spark, [])).collect() == []


def test_fingerprints_and_groups_match_reference(spark):
    words = [f"W{i}" for i in range(6000)]
    texts = generate_overlapping_texts(2) | {
        1: " ".join(words),
        2: " ".join(words[3:]).lower(),
        3: "É b",
        4: "é B",
        5: "a b c d e",
    }
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    groups = reference_near_duplicate_groups(fingerprints, 4)
    assert groups[2] == 1 and groups[4] == 4
    actual = collect_by_id(
        simhash.find_near_duplicates(frame(spark, texts)), "fingerprint", "component_id"
    )
    assert actual == {
        doc_id: (fingerprints[doc_id], groups[doc_id]) for doc_id in texts
    }


def test_fingerprints_with_custom_shingle_size_and_very_long_text(spark):
    texts = dict(enumerate([*EDGE_CASE_TEXTS, "a b " * 200_000 + "c"]))
    actual = collect_by_id(
        simhash.compute_fingerprints(frame(spark, texts), 2), "fingerprint"
    )
    assert actual.pop(len(EDGE_CASE_TEXTS)) == reference_simhash("a b " * 3 + "c", 2)
    assert actual == {
        doc_id: reference_simhash(text, 2)
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    }


@pytest.mark.parametrize(
    "distance, keyed, bucket_rows",
    [(4, None, 2048), (4, 3, 8), (7, 2, 2048), (0, None, 2048)],
)
def test_clusters_match_reference_with_longer_keys_or_split_buckets(
    spark, distance, keyed, bucket_rows
):
    rng = random.Random(distance)
    fingerprints = [rng.getrandbits(64) for _ in range(20)]
    while len(fingerprints) < 300:
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(0, distance + 2))
        )
        fingerprints.append(
            rng.choice([fingerprints[0], rng.choice(fingerprints)]) ^ flip_mask
        )
    fingerprints = dict(
        zip(rng.sample(range(10**6), len(fingerprints)), map(signed, fingerprints))
    )
    fingerprints_df = spark.createDataFrame(
        list(fingerprints.items()), "doc_id long, fingerprint long"
    )
    clusters_df = simhash.cluster_fingerprints(
        fingerprints_df, distance, keyed, bucket_rows
    )
    assert collect_by_id(
        clusters_df, "component_id"
    ) == reference_near_duplicate_groups(fingerprints, distance)


@pytest.mark.parametrize("keyed", [1, 2, 3, 4, 5])
@settings(max_examples=200, deadline=None)
@given(st.sets(st.integers(0, 63), max_size=4))
def test_near_duplicates_share_a_probe_within_the_hamming_budget(keyed, bits):
    ring = simhash.SegmentRing(4)
    diff_mask = sum(1 << bit for bit in bits)

    def is_within_budget(start: int) -> bool:
        return all(
            (diff_mask & sum(ring.halves(start, n))).bit_count() <= ring.budget(n)
            for n in range(1, 6)
        )

    assert any(
        not diff_mask & mask and is_within_budget(start)
        for start, mask in ring.probes(keyed)
    )


def test_key_length_grows_with_corpus_size():
    assert [
        simhash.SegmentRing(4).cheapest_key(count) for count in (10**5, 10**9, 10**11)
    ] == [2, 3, 4]


def test_components_stay_connected_when_high_degree_nodes_are_split(spark, workspace):
    edges = [(hub, hub + n) for hub in (0, 100, 200) for n in range(1, 60)] + [
        (59, 159),
        (-1, -2),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "a long, b long"), workspace, part_rows=5
    )
    assert sorted(components_df.collect()) == sorted(
        reference_connected_components(
            {n for edge in edges for n in edge}, edges
        ).items()
    )


def test_connected_components_of_long_chain_star_and_pairs(spark, workspace):
    edges = [(n, n + 1) for n in range(150)] + [(900, n) for n in range(500, 600)]
    edges += [(n, -n) for n in range(1000, 1020)]
    components_df = connected_components(
        spark.createDataFrame(edges, "a long, b long"), workspace
    )
    assert dict(components_df.collect()) == reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
