"""Feature hashing of word n-grams into sparse vectors."""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from kerbside.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    find_run_offsets,
    mix64,
)
from kerbside.llm.hashing import hash_ranges
from kerbside.llm.texts import Bytes, Words

BLOCK_BYTES = 1 << 19

_WHITESPACE_RE = re.compile(rb"[\x20\x09-\x0D]")
# A word shape stores byte classes in its low three bytes. The next bit flags a repeat of the previous word.
_REPEAT_BIT = np.uint64(24)


def _build_byte_classes() -> np.ndarray:
    """Map uppercase letters, digits, and lowercase or non-ASCII bytes to one class each, and the rest to themselves."""
    classes = np.arange(256, dtype=np.uint64)
    for first, last, label in (
        ("A", "Z", "A"),
        ("0", "9", "0"),
        ("a", "z", "a"),
        ("\x80", "\xff", "a"),
    ):
        classes[ord(first) : ord(last) + 1] = ord(label)
    return classes


_BYTE_CLASSES = _build_byte_classes()


class CsrMatrix(NamedTuple):
    """A CSR matrix. Row ``i`` is the slice ``bounds[i]:bounds[i + 1]`` of ``values`` and their distinct ``columns``."""

    bounds: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def each(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for row in map(slice, self.bounds[:-1], self.bounds[1:]):
            yield self.columns[row], self.values[row]

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with a dense vector. Rows must not be empty."""
        return np.add.reduceat(weights[self.columns] * self.values, self.bounds[:-1])


@dataclass(frozen=True)
class NgramHasher:
    """Hashes all n-grams of up to ``longest`` words into ``2 ** bits`` columns.

    Each n-gram produces two features: one for its words and one for their shapes. A shape encodes how a
    word starts and ends and whether it repeats the previous word, so it generalises to unseen words.
    """

    longest: int = 2
    bits: int = 18

    def __post_init__(self):
        if self.longest < 1 or not 1 <= self.bits <= 24:
            raise ValueError("n-grams need at least one word, and from 1 to 24 bits")

    @property
    def width(self) -> int:
        """The number of columns, including a final intercept column that is always 1."""
        return (1 << self.bits) + 1

    def vectors(self, texts: pa.Array) -> CsrMatrix:
        """Vectorise each text as the square roots of its relative n-gram frequencies, which normalises for length.

        N-grams are counted block by block, so a long text only needs memory for one block and its non-zero columns.
        """
        intercepts = np.arange(1, len(texts) + 1) * self.width - 1
        blocks = self._cells(Bytes.of(texts))
        initial = _Tally.of(np.concatenate([intercepts, *islice(blocks, 1)]))
        flat_indices, counts = reduce(_Tally.plus, map(_Tally.of, blocks), initial)
        rows, columns = np.divmod(flat_indices, self.width)
        offsets = find_run_offsets(rows)
        values = np.sqrt(
            counts
            / np.maximum(np.diff(lengths_to_offsets(counts)[offsets]) - 1, 1)[rows]
        )
        values[offsets[1:] - 1] = 1
        return CsrMatrix(offsets, columns, values)

    def _cells(self, texts: Bytes) -> Iterator[np.ndarray]:
        """For each block, yield the flat index ``row * width + column`` of every n-gram that ends in it."""
        carryover = np.empty((3, 0), np.uint64)
        for words in map(Words.split, _split_into_blocks(texts)):
            hashes = mix64(hash_ranges(words.data, words.starts))
            current = [
                offsets_to_parent_indices(words.bounds).view(np.uint64),
                hashes,
                _compute_word_shapes(words),
            ]
            doc_idx, word_hashes, shapes = combined = np.hstack([carryover, current])
            is_repeat = np.zeros(len(doc_idx), np.uint64)
            is_repeat[1:] = (word_hashes[1:] == word_hashes[:-1]) & (
                doc_idx[1:] == doc_idx[:-1]
            )
            flat_indices = []
            for tokens in (word_hashes, mix64(is_repeat << _REPEAT_BIT | shapes)):
                ngrams = tokens
                for shift in range(self.longest):
                    if shift:
                        ngrams = mix64(mix64(ngrams[:-1]) + tokens[shift:])
                    rows = doc_idx[shift:]
                    is_valid = rows == doc_idx[: len(rows)]
                    is_valid[: max(carryover.shape[1] - shift, 0)] = False
                    flat_indices.append(
                        (
                            rows * np.uint64(self.width)
                            + (ngrams >> np.uint64(64 - self.bits))
                        )[is_valid]
                    )
            yield np.concatenate(flat_indices).view(np.int64)
            carryover = combined[:, -self.longest :]


class _Tally(NamedTuple):
    """Sorted, distinct flat matrix indices (``cells``) and their ``counts``."""

    cells: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, flat_indices: np.ndarray) -> "_Tally":
        flat_indices = np.sort(flat_indices)
        run_offsets = find_run_offsets(flat_indices)
        return cls(flat_indices[run_offsets[:-1]], np.diff(run_offsets))

    def plus(self, other: "_Tally") -> "_Tally":
        flat_indices, counts = map(np.concatenate, zip(self, other))
        order = np.argsort(flat_indices, kind="stable")
        run_starts = find_run_offsets(flat_indices[order])[:-1]
        return _Tally(
            flat_indices[order[run_starts]], np.add.reduceat(counts[order], run_starts)
        )


def _split_into_blocks(texts: Bytes) -> Iterator[Bytes]:
    """Split texts at word boundaries into blocks of about ``BLOCK_BYTES``. Texts outside a block are empty in it."""
    start = 0
    while start < len(texts.data):
        whitespace_match = _WHITESPACE_RE.search(texts.data.data, start + BLOCK_BYTES)
        end = whitespace_match.start() if whitespace_match else len(texts.data)
        yield Bytes(texts.data[start:end], texts.bounds.clip(start, end) - start)
        start = end


def _compute_word_shapes(words: Words) -> np.ndarray:
    """Pack the classes of each word's first, second and last byte into one integer."""
    first = words.starts[:-1]
    last = words.starts[1:] - 2
    shapes = np.zeros(len(first), np.uint64)
    for position in (first, np.minimum(first + 1, last), last):
        shapes = shapes << np.uint64(8) | _BYTE_CLASSES[words.data[position]]
    return shapes
