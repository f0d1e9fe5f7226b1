import os
import random
from collections import Counter, defaultdict
from functools import cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from kerbside.llm import tokens
from kerbside.llm.packing import (
    SequencePacker,
    Piece,
    pack_documents,
    assemble_sequences,
)
from kerbside.llm.tokens import Encoder
from tests.llm.made_up import EDGE_CASE_TEXTS, frame, generate_overlapping_texts

TEXT_FRAGMENTS = [
    *" \n\t\r'sé!1à\x1c\x85\xa0  世",
    "  ",
    "word",
    "'ll",
    "<|endoftext|>",
]


@cache
def tokenizers(name: str = "byte_bpe_50k.json") -> tuple[Tokenizer, Encoder]:
    tokenizer_json = (Path(os.environ["TOKENIZER_DIR"]) / name).read_text(
        encoding="utf-8"
    )
    return Tokenizer.from_str(tokenizer_json), Encoder(tokenizer_json)


def encode_text(text: str | None, name: str = "byte_bpe_50k.json") -> list[int]:
    return tokenizers(name)[0].encode(text or "", add_special_tokens=False).ids


def unpack(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


def make_document_piece(doc_id: int, length: int) -> Piece:
    return Piece(doc_id, 0, length, np.arange(length, dtype="<u4").tobytes())


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    encoded = tokenizers(name)[1].encode(pa.array(texts, pa.string()))
    assert list(map(unpack, encoded)) == [encode_text(text, name) for text in texts]


def test_encoder_handles_hash_collisions_and_cache_resets(monkeypatch):
    monkeypatch.setattr(tokens, "PrefixHashes", partial(tokens.PrefixHashes, base=1))
    texts = ["post stop spot tops", "opts spot pots post", "tops stop"]
    for cache_limit in (10**6, 50):
        monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", cache_limit)
        for text in texts * 2:
            assert unpack(tokenizers()[1].encode(pa.array([text]))[0]) == encode_text(
                text
            )


def test_piece_placement_minimises_sum_of_squares():
    rng, packer = random.Random(0), SequencePacker(20)
    for doc_id in range(400):
        length, counts = rng.randint(1, 20), packer.open_at.tolist()

        def sum_of_squares(level: int) -> int:
            updated_counts = Counter(dict(enumerate(counts)))
            updated_counts.update({level: -1, level + length: 1})
            return sum(updated_counts[fill] ** 2 for fill in range(1, 20))

        candidate_levels = [
            level for level in range(21 - length) if level == 0 or counts[level]
        ]
        assert packer.best_level(length) == min(
            reversed(candidate_levels), key=sum_of_squares
        )
        list(packer.add(make_document_piece(doc_id, length)))


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(1, 40), max_size=60))
def test_each_token_is_packed_once_and_all_but_the_last_window_are_full(lengths):
    packer = SequencePacker(16)
    windows = [
        window
        for doc_id, length in enumerate(lengths)
        for window in packer.add(make_document_piece(doc_id, length))
    ]
    flushed = list(packer.close())
    packed_tokens = [
        (piece.doc_id, token)
        for window in windows + flushed
        for piece in window
        for token in unpack(piece.ids)
    ]
    assert sorted(packed_tokens) == [
        (doc_id, token)
        for doc_id, length in enumerate(lengths)
        for token in range(length)
    ]
    assert all(
        unpack(piece.ids)[0] == piece.start
        for window in windows + flushed
        for piece in window
    )
    assert all(
        sum(piece.length for piece in window) <= 16 for window in windows + flushed
    )
    assert all(
        sum(piece.length for piece in window) == 16 for window in windows + flushed[:-1]
    )


def test_packer_buffers_any_number_of_open_windows_until_close():
    packer = SequencePacker(16)
    assert not [
        window
        for doc_id in range(10_001)
        for window in packer.add(make_document_piece(doc_id, 9))
    ]
    assert [sum(piece.length for piece in window) for window in packer.close()] == [
        16
    ] * 5625 + [9]


def test_sequence_is_padded_unless_its_length_is_a_power_of_two(spark):
    pieces = [(length, 0, length, b"\1\0\0\0" * length) for length in (1, 3, 4, 6, 8)]
    sequences_df = assemble_sequences(
        spark.createDataFrame(
            pieces, "sequence_id long, offset long, length long, ids binary"
        ),
        8,
    )
    assert {row.length: len(unpack(row.ids)) for row in sequences_df.collect()} == {
        1: 1,
        3: 8,
        4: 4,
        6: 8,
        8: 8,
    }


@pytest.mark.parametrize("length", [2048, 64])
def test_packing_round_trips_documents_with_little_padding(spark, length):
    texts = generate_overlapping_texts(1) | {
        1: "a very long text. " * 30_000,
        2: "x" * 5000,
    }
    pieces_df = pack_documents(frame(spark, texts), sequence_length=length)
    tokens_by_doc = defaultdict(list)
    tokens_by_sequence = defaultdict(list)
    rows = pieces_df.collect()
    for row in sorted(rows, key=lambda row: row.start):
        assert (
            row.start == len(tokens_by_doc[row.doc_id])
            and row.length == len(unpack(row.ids)) > 0
        )
        tokens_by_doc[row.doc_id] += unpack(row.ids)
    assert tokens_by_doc == {
        doc_id: [*encode_text(text), 1] for doc_id, text in texts.items()
    }
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == len(
            tokens_by_sequence[row.sequence_id]
        ) and row.doc_tokens == len(tokens_by_doc[row.doc_id])
        tokens_by_sequence[row.sequence_id] += unpack(row.ids)
    assert max(map(len, tokens_by_sequence.values())) == length
    assert sum(len(ids) < length for ids in tokens_by_sequence.values()) <= 3
    sequences_df = assemble_sequences(
        spark.createDataFrame(rows, pieces_df.schema), length
    )
    padded = {row.sequence_id: unpack(row.ids) for row in sequences_df.collect()}
    assert padded == {
        n: ids + [0] * (length - len(ids)) * (len(ids).bit_count() > 1)
        for n, ids in tokens_by_sequence.items()
    }


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    rows = [(1, "twice"), (1, "twice"), (None, "no id"), *enumerate(EDGE_CASE_TEXTS, 2)]
    token_counts = dict(
        pack_documents(frame(spark, rows)).groupBy("doc_id").sum("length").collect()
    )
    assert token_counts == {
        doc_id: (len(encode_text(text)) + 1) * (2 if doc_id == 1 else 1)
        for doc_id, text in rows
    }
    assert pack_documents(frame(spark, [])).collect() == []
