"""Run and pair compression, the two steps of recompression, and their use in matching equal passages.

Recompression (Jez, "Recompression: A Simple and Powerful Technique for Word Equations") shortens a text
level by level. It first replaces each maximal run of one symbol with a new symbol, then does the same for each
left symbol followed by a right symbol. Whether a symbol is left or right depends only on its hash and the level,
so equal passages compress to equal symbols except near their boundaries.
"""

from itertools import count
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
from kerbside.llm.texts import Bytes, Words, to_binary_array

# Cap on the number of context words that a serialised symbol records on each side.
MAX_MARGIN = 255

_SYMBOL_DTYPE = np.dtype(
    [
        ("name", "<u8"),
        ("words", "<u4"),
        *((field, "u1") for field in ("before", "after", "head", "tail")),
    ]
)


def is_right_symbol(hashes: np.ndarray, level: int) -> np.ndarray:
    """Return a mask of the symbols that can end a pair at ``level``, based on one bit of their well-mixed hashes."""
    return (hashes >> np.uint64(level % 32) & np.uint64(1)).astype(bool)


class Symbols(NamedTuple):
    """A batch of texts at one recompression level. Positions are word offsets into the concatenated texts.

    ``name`` is a hash of the symbol's constituents, so it is the same on every executor without a shared
    dictionary. A symbol covers the words in ``[begin, end)`` and is produced wherever its context, the words in
    ``[low, high)``, recurs; both bounds are non-decreasing from one symbol to the next. ``head`` and ``tail``
    are a few hash bits of its first and last word.
    """

    text: np.ndarray
    name: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    low: np.ndarray
    high: np.ndarray
    head: np.ndarray
    tail: np.ndarray

    @classmethod
    def of_words(cls, words: Words) -> "Symbols":
        hashes = mix64(hash_ranges(words.data, words.starts))
        begin = np.arange(len(hashes), dtype=np.int32)
        top_bits = (hashes >> np.uint64(56)).astype(np.uint8)
        return cls(
            offsets_to_parent_indices(words.bounds).astype(np.int32),
            hashes,
            begin,
            begin + 1,
            begin,
            begin + 1,
            top_bits,
            top_bits,
        )

    @classmethod
    def unpack(cls, packed: pa.Array) -> "Symbols":
        texts = Bytes.of(packed)
        records = texts.data.view(_SYMBOL_DTYPE)
        offsets = lengths_to_offsets(records["words"]).astype(np.int32)
        begin = offsets[:-1]
        end = offsets[1:]
        text_idx = offsets_to_parent_indices(
            texts.bounds // _SYMBOL_DTYPE.itemsize
        ).astype(np.int32)
        hashes, head, tail = (
            records[field].copy() for field in ("name", "head", "tail")
        )
        return cls(
            text_idx,
            hashes,
            begin,
            end,
            begin - records["before"],
            end + records["after"],
            head,
            tail,
        )

    def pack(self, num_texts: int) -> pa.Array:
        """Serialise the symbols to one binary value per text."""
        margins = np.minimum([self.begin - self.low, self.high - self.end], MAX_MARGIN)
        records = np.rec.fromarrays(
            [self.name, self.end - self.begin, *margins, self.head, self.tail],
            _SYMBOL_DTYPE,
        )
        offsets = np.searchsorted(self.text, np.arange(num_texts + 1))
        return to_binary_array(
            np.frombuffer(records.tobytes(), np.uint8), offsets * _SYMBOL_DTYPE.itemsize
        )

    def word_bounds(self, num_texts: int) -> np.ndarray:
        """Return the starting word offset of each text, followed by the end offset of the last."""
        return np.append(0, self.end)[
            np.searchsorted(self.text, np.arange(num_texts + 1))
        ]

    def name_runs(self) -> tuple["Symbols", np.ndarray]:
        """Compress each maximal run into one symbol. Return the symbols and the indices of the new ones.

        The adjacent word is usually enough to detect a run boundary. Only when it is not does the context
        extend over the whole neighbouring symbol.
        """
        heads_match = self.head[1:] == self.head[:-1]
        tails_match = self.tail[1:] == self.tail[:-1]
        widened = self._replace(
            low=np.minimum(self.low, self.begin - 1),
            high=np.maximum(self.high, self.end + 1),
        )
        is_repeat = heads_match & tails_match & (self.name[1:] == self.name[:-1])
        symbols, new_idx, first, last = widened._rest_on(
            heads_match, tails_match
        )._merge(is_repeat)
        symbols.name[new_idx] = mix64(
            mix64(self.name[first]) + (last - first).astype(np.uint64)
        )
        return symbols, new_idx

    def name_pairs(self, level: int) -> tuple["Symbols", np.ndarray]:
        """Compress each left-right pair into one symbol. Return the symbols and the indices of the new ones.

        Whether or not it is paired, a left symbol depends on the next symbol and a right symbol on the previous one.
        """
        is_right = is_right_symbol(self.name, level)
        symbols, new_idx, first, last = self._rest_on(
            ~is_right[:-1], is_right[1:]
        )._merge(~is_right[:-1] & is_right[1:])
        symbols.name[new_idx] = mix64(mix64(~self.name[first]) ^ self.name[last])
        return symbols, new_idx

    def _rest_on(
        self, depends_on_next: np.ndarray, depends_on_previous: np.ndarray
    ) -> "Symbols":
        """Extend each flagged symbol's context to include that of its next or previous neighbour."""
        low, high = self.low.copy(), self.high.copy()
        high[:-1] += np.diff(self.high) * depends_on_next
        low[1:] -= np.diff(self.low) * depends_on_previous
        return self._replace(low=low, high=high)

    def _merge(
        self, merge_mask: np.ndarray
    ) -> tuple["Symbols", np.ndarray, np.ndarray, np.ndarray]:
        """Merge the neighbours flagged in ``merge_mask``. Also return the indices of the new symbols and of their first and last constituents."""
        offsets = np.flatnonzero(
            np.concatenate(
                [[True], ~merge_mask | (self.text[1:] != self.text[:-1]), [True]]
            )
        )
        symbols = Symbols(*(values[offsets[:-1]] for values in self))
        new_idx = np.flatnonzero(np.diff(offsets) > 1)
        first = offsets[new_idx]
        last = offsets[new_idx + 1] - 1
        symbols.end[new_idx], symbols.high[new_idx], symbols.tail[new_idx] = (
            self.end[last],
            self.high[last],
            self.tail[last],
        )
        return symbols, new_idx, first, last


def factorize_rows(*columns: np.ndarray) -> np.ndarray:
    """Dictionary-encode the rows of 32-bit columns. Two rows get the same code if and only if they are equal."""
    rows = np.column_stack(columns).astype(np.int32, copy=False)
    values = pa.Array.from_buffers(
        pa.binary(4 * len(columns)), len(rows), [None, pa.py_buffer(rows)]
    )
    return values.dictionary_encode().indices.to_numpy()


def factorize_ranges(
    labels: np.ndarray, begin: np.ndarray, end: np.ndarray
) -> np.ndarray:
    """Return an integer code per symbol range. Two ranges get the same code if and only if they are equal.

    Before each step, boundary symbols that could merge with a symbol outside the range are trimmed off.
    The remainder compresses identically wherever it occurs, and this repeats until the range is empty. Two
    ranges are therefore equal exactly when the same symbols are trimmed from both. Labels are
    dictionary-encoded here, so hash collisions cannot affect the result.
    """
    codes = np.empty(len(begin), np.int64)
    active_ranges = np.arange(len(begin))
    partial_codes = np.zeros(len(begin), np.int32)
    for level in count():
        if not len(active_ranges):
            return codes
        run_offsets = find_run_offsets(labels)
        run_idx = offsets_to_parent_indices(run_offsets)
        first_run = run_idx[begin]
        last_run = run_idx[end - 1]
        trimmed = [labels[begin], np.minimum(run_offsets[first_run + 1], end) - begin]
        trimmed += [
            labels[end - 1],
            (end - run_offsets[last_run]) * (last_run > first_run),
        ]
        labels = _relabel_symbols(labels[run_offsets[:-1]], np.diff(run_offsets) - 1)
        begin = first_run + 1
        end = last_run

        is_right = is_right_symbol(
            mix64(mix64(labels.astype(np.uint64)) + np.uint64(level)), level
        )
        should_trim = (begin < end) & is_right.take(begin, mode="clip")
        trimmed.append(np.where(should_trim, labels.take(begin, mode="clip"), -1))
        begin = begin + should_trim
        should_trim = (begin < end) & ~is_right[end - 1]
        trimmed.append(np.where(should_trim, labels[end - 1], -1))
        end = end - should_trim
        is_pair_end = np.append(False, is_right[1:] & ~is_right[:-1])
        labels = _relabel_symbols(
            labels[~is_pair_end], np.roll((labels + 1) * is_pair_end, -1)[~is_pair_end]
        )

        partial_codes = factorize_rows(partial_codes, *trimmed)
        is_active = begin < end
        codes[active_ranges] = level * len(codes) + partial_codes.astype(np.int64)
        parent = np.cumsum(~is_pair_end) - 1
        active_ranges = active_ranges[is_active]
        partial_codes = partial_codes[is_active]
        begin = parent[begin[is_active]]
        end = parent[end[is_active] - 1] + 1


def _relabel_symbols(labels: np.ndarray, merge_keys: np.ndarray) -> np.ndarray:
    """Assign an unused label, in place, to each distinct (label, merge key) pair with a non-zero merge key."""
    new_idx = np.flatnonzero(merge_keys)
    labels[new_idx] = (
        labels.max() + 1 + factorize_rows(labels[new_idx], merge_keys[new_idx])
    )
    return labels
