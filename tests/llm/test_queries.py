"""Tests for the predefined queries and the corpus pipeline on generated documents."""

import zlib
from collections import Counter, defaultdict
from hashlib import sha256
from pathlib import Path

import duckdb
import numpy as np
import pytest

import corpus_pipeline
from kerbside.llm import crosscheck, plans
from kerbside.llm.language import LanguageModel
from kerbside.sources.workspace import get_shared_checkpoint_dir
from tests.compare import assert_matches_sql
from tests.llm.made_up import EDGE_CASE_TEXTS, collect_by_id, frame, split_words
from tests.llm.test_copies import (
    reference_duplicate_groups,
    reference_simhash,
    reference_near_duplicate_groups,
)
from tests.llm.test_language import make_labelled_rows, generate_text
from tests.llm.test_lines import reference_remove_repeated_lines
from tests.llm.test_mixing import reference_targets
from tests.llm.test_packing import encode_text
from tests.llm.test_passages import without_later_bytes


@pytest.fixture(scope="module")
def small_data(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def texts(spark, small_data) -> dict:
    return collect_by_id(plans.read_documents(spark, small_data), "text")


@pytest.mark.parametrize(
    "query, sql",
    [
        (plans.nearest_embeddings, crosscheck.NEAREST_EMBEDDINGS_SQL),
        (plans.repeated_passages, crosscheck.REPEATED_PASSAGES_SQL),
        (plans.exact_copy_groups, crosscheck.EXACT_DUPLICATE_GROUPS_SQL),
        (plans.infilling_examples, crosscheck.INFILLING_EXAMPLES_SQL),
        (plans.filter_interactions, crosscheck.FILTER_INTERACTIONS_SQL),
    ],
    ids=["search", "passages", "copies", "infilling", "audit"],
)
def test_query_matches_reference_sql(spark, corpus_data, query, sql):
    connection = duckdb.connect()
    for table in ("documents", "embeddings", "labels"):
        connection.read_parquet(f"{corpus_data}/{table}.parquet").create_view(table)
    assert_matches_sql(query(spark, corpus_data), connection, sql)


def test_language_id_is_accurate_on_held_out_documents(spark, corpus_data):
    labels = collect_by_id(plans.read_documents(spark, corpus_data), "lang")
    actual = collect_by_id(
        plans.document_languages(spark, corpus_data), "held_out", "lang_pred"
    )
    held_out_ids = {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    assert (
        actual.keys() == labels.keys()
        and {doc_id for doc_id, row in actual.items() if row[0]} == held_out_ids
    )
    assert sum(
        actual[doc_id][1] == labels[doc_id] for doc_id in held_out_ids
    ) >= 0.98 * len(held_out_ids)


def test_quality_classifier_is_accurate_on_held_out_documents(spark, corpus_data):
    labels = collect_by_id(plans.read_labels(spark, corpus_data), "quality")
    actual = collect_by_id(
        plans.quality_scores(spark, corpus_data), "held_out", "score", "predicted"
    )
    assert len(actual) == plans.read_documents(spark, corpus_data).count()
    for doc_id, (is_held_out, score, predicted) in actual.items():
        assert is_held_out == (
            zlib.crc32(str(doc_id).encode()) % 5 == 0
        ) and predicted == (score >= 0.3)
    for label in (0, 1):
        correct = [
            actual[doc_id][2] == label
            for doc_id in labels
            if labels[doc_id] == label and actual[doc_id][0]
        ]
        assert sum(correct) >= 0.9 * len(correct) > 0


def test_held_out_labels_do_not_leak_into_scores(spark, small_data, tmp_path):
    flip_expr = (
        "if(crc32(binary(string(doc_id))) % 5 = 0, 1 - quality, quality) AS quality"
    )
    plans.read_labels(spark, small_data).selectExpr("doc_id", flip_expr).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    plans.read_documents(spark, small_data).select("doc_id", "text").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual, expected = (
        collect_by_id(plans.quality_scores(spark, data_dir), "score")
        for data_dir in (str(tmp_path), small_data)
    )
    assert actual == expected


def test_packed_piece_checksums_match_token_ids(spark, small_data, texts):
    for row in plans.packed_pieces(spark, small_data).collect():
        token_ids = [*encode_text(texts[row.doc_id]), 1][
            row.start : row.start + row.length
        ]
        assert row.ids_crc32 == zlib.crc32(
            b"".join(token_id.to_bytes(4, "little") for token_id in token_ids)
        )


def test_source_mix_approximates_per_source_word_targets(spark, corpus_data):
    docs = collect_by_id(plans.read_documents(spark, corpus_data), "source", "text")
    rows_by_source = defaultdict(list)
    for row in plans.source_mix(spark, corpus_data).collect():
        assert (
            row.size == len(split_words(docs[row.doc_id][1]))
            and row.taken <= 3 * row.size
        )
        rows_by_source[docs[row.doc_id][0]].append(row)
    expected = reference_targets(
        {
            source: sum(row.size for row in rows)
            for source, rows in rows_by_source.items()
        }
    )
    for source, rows in rows_by_source.items():
        assert rows[0].target == pytest.approx(expected[source])
        assert (
            abs(sum(row.taken for row in rows) - expected[source])
            <= max(row.size for row in rows) / 2
        )
    assert sum(
        row.taken for rows in rows_by_source.values() for row in rows
    ) == pytest.approx(sum(expected.values()), rel=0.02)


def test_near_duplicate_groups_match_all_pairs_reference(spark, small_data, texts):
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    expected = {
        doc_id: (f"{fingerprints[doc_id] % 2**64:016x}", group)
        for doc_id, group in reference_near_duplicate_groups(fingerprints, 4).items()
    }
    assert (
        collect_by_id(
            plans.near_copy_groups(spark, small_data), "fingerprint", "component_id"
        )
        == expected
    )


def test_repeated_bytes_match_reference(spark, small_data, texts):
    reference = without_later_bytes(texts, 100)
    expected = {
        doc_id: (*row[:2], len(row[2]), sha256(row[3]).hexdigest())
        for doc_id, row in reference.items()
    }
    assert (
        collect_by_id(
            plans.repeated_bytes(spark, small_data),
            "n_bytes",
            "n_removed",
            "n_spans",
            "kept_sha256",
        )
        == expected
    )


def test_repeated_lines_match_reference(spark, small_data, texts):
    reference = reference_remove_repeated_lines(texts, "0.8")
    expected = {
        doc_id: (*row[:3], sha256(row[3].encode()).hexdigest())
        for doc_id, row in reference.items()
    }
    actual = collect_by_id(
        plans.repeated_lines(spark, small_data),
        "n_lines",
        "n_removed",
        "removed_lines",
        "kept_sha256",
    )
    assert actual == expected and any(0 < row[0] == row[1] for row in actual.values())


def test_each_stage_processes_previous_stage_output(spark, workspace):
    clean_rows = [(*row, "ab"[row[0] % 2]) for row in make_labelled_rows(0, 60)]
    long_text = generate_text("aa", 30_000)
    duplicate_rows = [
        (100, long_text, None, None),
        (101, long_text.replace(" ", "\n"), "aa", "a"),
        (102, long_text + " kalo", "aa", "a"),
    ]
    edge_cases = [
        *((200 + n, text, "aa", "a") for n, text in enumerate(EDGE_CASE_TEXTS[:3])),
        clean_rows[0],
        (None, generate_text("bb", 30, -1)),
    ]
    docs_df = frame(spark, clean_rows + duplicate_rows + edge_cases)
    id_counts = {}
    for name, stage in corpus_pipeline.STAGES:
        input_df, docs_df = docs_df, workspace.store(stage(spark, docs_df, ""))
        id_counts[name] = Counter(
            row.doc_id
            for row in docs_df.filter(
                "start = 0" if name == "packing" else "true"
            ).collect()
        )
        assert name == "packing" or docs_df.dtypes == input_df.dtypes
    assert id_counts["language_id"] == Counter([*range(60), 100, 101, 102, 0, None])
    assert id_counts["exact_dedup"] == Counter([*range(60), 100, 102])
    assert id_counts["near_dedup"] == Counter([*range(60), 100])
    assert (
        id_counts["mixing"] == Counter([*range(60)] * 3 + [100]) == id_counts["packing"]
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_empty_and_all_null_input(spark, name, stage):
    assert stage(spark, frame(spark, []), "").collect() == []
    assert stage(spark, frame(spark, [(None, None)] * 2), "").count() == (
        2 if name == "packing" else 0
    )


def test_language_filter_without_labels_drops_only_non_linguistic_text(spark, caplog):
    docs_df = frame(spark, {1: "kalo", 2: "123", 3: None})
    assert list(
        collect_by_id(
            corpus_pipeline.keep_identified_languages(spark, docs_df, ""), "text"
        )
    ) == [1]
    assert "no language labels" in caplog.text
    untrained_model = LanguageModel.untrained(tuple("abcdef"), np.random.default_rng(0))
    assert (
        corpus_pipeline.keep_identified_languages(
            spark, docs_df, "", untrained_model
        ).collect()
        == []
    )


def test_pipeline_packs_no_duplicates_and_removes_intermediate_files(
    spark, small_data, texts
):
    checkpoint_dir = Path(get_shared_checkpoint_dir(spark))
    existing_files = set(checkpoint_dir.rglob("*.parquet"))
    packed_ids = {
        row.doc_id
        for row in corpus_pipeline.run(spark, small_data).select("doc_id").collect()
    }
    assert (
        len(
            {
                file.parent
                for file in set(checkpoint_dir.rglob("*.parquet")) - existing_files
            }
        )
        == 1
    )
    assert packed_ids and all(
        reference_duplicate_groups(texts)[doc_id][2] for doc_id in packed_ids
    )
