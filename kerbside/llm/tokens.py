"""Encode texts with a ``tokenizers`` file, caching the token ids of repeated words."""

import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from kerbside.llm.arrays import lengths_to_offsets
from kerbside.llm.hashing import PrefixHashes
from kerbside.llm.texts import SPACE, Bytes, to_binary_array

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
ID_TYPE = np.dtype("<u4")

_REMEMBERED_BYTES = 48 << 20
_PIECES_PER_CALL = 256


def load_default_tokenizer() -> str:
    """Return the path of the default byte-level tokenizer file in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


class TokenCache:
    """Cache of token ids per text piece, stored in flat arrays a quarter the size of a dict.

    Entries are looked up by hash, then compared byte for byte to guard against collisions.
    """

    def __init__(self):
        # Use the empty piece as a sentinel so that every lookup resolves to an entry.
        self._pieces = self.ids = pa.array([b""])
        self._hashes = np.zeros(1, np.uint64)
        self._rows = np.zeros(1, np.int32)

    @property
    def size(self) -> int:
        return (
            self._pieces.nbytes
            + self.ids.nbytes
            + self._hashes.nbytes
            + self._rows.nbytes
        )

    def rows(self, pieces: pa.Array, encode: Callable[[Bytes], pa.Array]) -> np.ndarray:
        """Return each piece's row index in ``ids``, encoding and inserting cache misses. Pieces must be distinct."""
        piece_bytes = Bytes.of(pieces)
        hashes = PrefixHashes(piece_bytes.data).of(
            piece_bytes.bounds[:-1], piece_bytes.bounds[1:]
        )
        order = np.argsort(hashes)
        positions = np.searchsorted(self._hashes, hashes[order])
        rows = np.empty(len(pieces), np.int32)
        rows[order] = self._rows.take(positions, mode="clip")
        is_miss = pc.not_equal(self._pieces.take(rows), pieces).to_numpy(
            zero_copy_only=False
        )[order]
        misses = order[is_miss]
        positions = positions[is_miss]
        rows[misses] = len(self._pieces) + np.arange(len(misses))
        self._hashes = np.insert(self._hashes, positions, hashes[misses])
        self._rows = np.insert(self._rows, positions, rows[misses])
        self._pieces = pa.concat_arrays([self._pieces, pieces.take(misses)])
        self.ids = pa.concat_arrays([self.ids, encode(Bytes.of(pieces.take(misses)))])
        return rows


class Encoder:
    """Caching encoder that produces the same ids as tokenizing whole texts without adding special tokens.

    A plain byte-level tokenizer never merges a visible character with the following space, so texts are
    split at those boundaries and each distinct piece is encoded once. Other tokenizers encode whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = _token_bytes(self._tokenizer)
        self._memory = TokenCache()

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return each text's token ids as little-endian unsigned 32-bit integers. Nulls produce no ids."""
        texts = Bytes.of(texts)
        if self._token_bytes is None:
            return [
                np.array(ids, ID_TYPE).tobytes()
                for ids in self._tokenize(texts, texts.bounds)
            ]
        is_boundary = _find_word_ends(texts.data)
        is_boundary[texts.bounds] = True
        piece_offsets = np.flatnonzero(is_boundary)
        pieces = to_binary_array(texts.data, piece_offsets).dictionary_encode()
        if self._memory.size > _REMEMBERED_BYTES:
            self._memory = TokenCache()
        rows = self._memory.rows(pieces.dictionary, self._encode_pieces)
        ids = Bytes.of(self._memory.ids.take(rows).take(pieces.indices))
        bounds = ids.bounds[np.searchsorted(piece_offsets, texts.bounds)]
        return ids.cut(bounds[:-1], bounds[1:])

    def _tokenize(self, texts: Bytes, bounds: np.ndarray) -> Iterator[list[int]]:
        for text in texts.cut(bounds[:-1], bounds[1:]):
            yield self._tokenizer.encode_batch_fast(
                [text.decode()], add_special_tokens=False
            )[0].ids

    def _encode_pieces(self, pieces: Bytes) -> pa.Array:
        """Encode pieces in concatenated chunks where they cannot merge, then split the ids by piece byte length."""
        is_chunk_boundary = ~_find_word_ends(pieces.data)[pieces.bounds]
        is_chunk_boundary[::_PIECES_PER_CALL] = True
        ids = np.fromiter(
            chain.from_iterable(
                self._tokenize(pieces, pieces.bounds[is_chunk_boundary])
            ),
            ID_TYPE,
        )
        bounds = (
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), pieces.bounds)
            * ID_TYPE.itemsize
        )
        return to_binary_array(ids.view(np.uint8), bounds)


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return this Python worker's cached encoder. Parallelism defaults to off because a Spark task gets one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return the byte length of each token by id, or None if this is not a plain byte-level tokenizer."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    vocabulary = tokenizer.get_vocab()
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    is_plain_byte_level = (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and vocabulary.keys() >= set(pre_tokenizers.ByteLevel.alphabet())
        and all(
            token.content.isascii() and " " not in token.content
            for token in added_tokens
        )
        and not any(token.lstrip or token.rstrip for token in added_tokens)
    )
    if not is_plain_byte_level:
        return None
    lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    return lengths


def _find_word_ends(data: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces that follow a visible ASCII character or a two-byte character from U+00C0 up.

    Neither range contains whitespace, so each of these spaces ends a word.
    """
    prev_byte = data[1:-1]
    lead_byte = data[:-2]
    mask = np.zeros(len(data) + 1, bool)
    mask[2:-1] = (data[2:] == SPACE) & (
        ((prev_byte > SPACE) & (prev_byte < 0x7F))
        | ((lead_byte >= 0xC3) & (lead_byte <= 0xDF))
    )
    return mask
