"""Batches of texts stored in one contiguous buffer and indexed by byte or word offsets."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from kerbside.llm.arrays import lengths_to_offsets

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACE = 0x20


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (data == SPACE) | (data - np.uint8(0x09) <= 0x0D - 0x09)


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap consecutive byte ranges in an Arrow binary array without copying the data."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def slice_bytes(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> list[bytes]:
    return list(
        map(data.tobytes().__getitem__, map(slice, begin.tolist(), end.tolist()))
    )


def mask_outside_spans(length: int, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Return a mask of the positions outside the given sorted, non-overlapping spans."""
    edges = np.concatenate([[0], np.column_stack([begin, end]).ravel(), [length]])
    return np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))


@dataclass(frozen=True)
class Bytes:
    """A batch of texts indexed by byte offset. Text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Bytes":
        """Build a batch from an Arrow string or binary array, treating nulls as empty."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def cut(self, begin: np.ndarray, end: np.ndarray) -> list[bytes]:
        return slice_bytes(self.data, begin, end)

    def without(self, begin: np.ndarray, end: np.ndarray) -> pa.Array:
        """Return the texts with the given sorted spans removed. Spans must not overlap or cross text boundaries."""
        removed_bytes = lengths_to_offsets(end - begin)[
            np.searchsorted(begin, self.bounds)
        ]
        return to_binary_array(
            self.data[mask_outside_spans(len(self.data), begin, end)],
            self.bounds - removed_bytes,
        )


@dataclass(frozen=True)
class Words:
    """A batch of texts indexed by word. Text ``i`` spans words ``bounds[i]`` to ``bounds[i + 1]``, exclusive.

    ``data`` stores each word followed by one space, and word ``j`` begins at byte offset ``starts[j]``.
    """

    data: np.ndarray
    starts: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        return cls.split(Bytes.of(texts))

    @classmethod
    def split(cls, texts: Bytes) -> "Words":
        data = np.insert(texts.data, texts.bounds[1:], SPACE)
        is_space = is_whitespace(data)
        is_word_end = np.zeros_like(is_space)
        is_word_end[1:] = is_space[1:] & ~is_space[:-1]
        ends = np.flatnonzero(is_word_end)
        data[ends] = SPACE
        data = data[~is_space | is_word_end]
        starts = np.concatenate([[0], np.flatnonzero(data == SPACE) + 1])
        return cls(
            data,
            starts,
            np.searchsorted(ends, texts.bounds + np.arange(len(texts.bounds))),
        )

    def each(self) -> pa.Array:
        """Return every word, including its trailing space."""
        return to_binary_array(self.data, self.starts)

    def cut(self, begin: np.ndarray, end: np.ndarray) -> list[bytes]:
        """Return the given word ranges, each joined by single spaces."""
        return slice_bytes(
            self.data, self.starts[begin], np.maximum(self.starts[end] - 1, 0)
        )

    def without(self, begin: np.ndarray, end: np.ndarray) -> pa.Array:
        """Remove the given sorted word spans and join each text's remaining words with single spaces."""
        normalized = Bytes(self.data, self.starts[self.bounds])
        remaining = Bytes.of(normalized.without(self.starts[begin], self.starts[end]))
        ends = remaining.bounds[1:][np.diff(remaining.bounds) > 0]
        return remaining.without(ends - 1, ends)
