"""A Roaring bitmap: a compressed set of positions that supports rank and select queries.

The layout follows Lemire et al., "Consistently faster and smaller compressed bitmaps with
Roaring". Positions are split into chunks of 65,536, and each chunk is stored in the smallest of three
container types. All queries are vectorised, so a batch of texts costs one call per container.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from kerbside.llm.arrays import lengths_to_offsets, find_run_offsets

CHUNK = 1 << 16

# Container storage costs: per array member, per run, and per bitmap.
_MEMBER_BYTES = 2
_RUN_BYTES = 4
_BITMAP_BYTES = CHUNK // 8


@dataclass(frozen=True)
class ArrayContainer:
    """Container for sparse chunks, stored as a sorted array of members."""

    members: np.ndarray

    def rank(self, offsets: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.members, offsets)

    def select(self, ranks: np.ndarray) -> np.ndarray:
        return self.members[ranks].astype(np.int64)


@dataclass(frozen=True)
class BitmapContainer:
    """Container for dense chunks, stored as one bit per position in 1,024 64-bit words."""

    words: np.ndarray

    def rank(self, offsets: np.ndarray) -> np.ndarray:
        word_idx, bit_idx = np.divmod(offsets, 64)
        lower_bits = self.words[word_idx] & (
            np.uint64(1) << bit_idx.astype(np.uint64)
        ) - np.uint64(1)
        return self._before()[word_idx] + np.bitwise_count(lower_bits)

    def select(self, ranks: np.ndarray) -> np.ndarray:
        prefix_counts = self._before()
        word_idx = np.searchsorted(prefix_counts, ranks, "right") - 1
        bits = np.unpackbits(
            self.words[word_idx].view(np.uint8), bitorder="little"
        ).reshape(-1, 64)
        return 64 * word_idx + (
            bits.cumsum(axis=1, dtype=np.int8)
            > (ranks - prefix_counts[word_idx])[:, None]
        ).argmax(axis=1)

    def _before(self) -> np.ndarray:
        return lengths_to_offsets(np.bitwise_count(self.words).astype(np.int64))


@dataclass(frozen=True)
class RunContainer:
    """Run-length encoded container that stores the first and last offset (inclusive) of each run."""

    first: np.ndarray
    last: np.ndarray

    def rank(self, offsets: np.ndarray) -> np.ndarray:
        prefix_counts = self._before()
        run_idx = np.maximum(np.searchsorted(self.first, offsets, "right") - 1, 0)
        return np.clip(
            prefix_counts[run_idx] + offsets - self.first[run_idx],
            prefix_counts[run_idx],
            prefix_counts[run_idx + 1],
        )

    def select(self, ranks: np.ndarray) -> np.ndarray:
        prefix_counts = self._before()
        run_idx = np.searchsorted(prefix_counts, ranks, "right") - 1
        return self.first[run_idx] + (ranks - prefix_counts[run_idx])

    def _before(self) -> np.ndarray:
        return lengths_to_offsets(self.last.astype(np.int64) - self.first + 1)


Container = ArrayContainer | BitmapContainer | RunContainer


@dataclass(frozen=True)
class RoaringSet:
    """Roaring bitmap. Container ``i`` holds chunk ``keys[i]``, and ``before[i]`` counts members in earlier containers."""

    keys: np.ndarray
    containers: list[Container]
    before: np.ndarray

    @classmethod
    def of(cls, mask: np.ndarray) -> "RoaringSet":
        """Build the set of positions where ``mask`` is true. Empty chunks get no container."""
        chunks = [mask[begin : begin + CHUNK] for begin in range(0, len(mask), CHUNK)]
        counts = np.array([np.count_nonzero(chunk) for chunk in chunks], np.int64)
        keys = np.flatnonzero(counts)
        return cls(
            keys,
            [_build_smallest_container(chunks[key], counts[key]) for key in keys],
            lengths_to_offsets(counts[keys]),
        )

    def __len__(self) -> int:
        return int(self.before[-1])

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of members strictly less than each position."""
        chunk_keys, offsets = np.divmod(positions, CHUNK)
        container_idx = np.searchsorted(self.keys, chunk_keys)
        ranks = self.before[container_idx]
        matched_idx = np.flatnonzero(np.isin(chunk_keys, self.keys))
        for container, query_idx in self._by_container(container_idx[matched_idx]):
            ranks[matched_idx[query_idx]] += container.rank(
                offsets[matched_idx[query_idx]]
            )
        return ranks

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the member at each zero-based rank."""
        if np.any((ranks < 0) | (ranks >= len(self))):
            raise IndexError(f"the set has only {len(self)} members")
        container_idx = np.searchsorted(self.before, ranks, "right") - 1
        positions = self.keys[container_idx] * CHUNK
        local_ranks = ranks - self.before[container_idx]
        for container, query_idx in self._by_container(container_idx):
            positions[query_idx] += container.select(local_ranks[query_idx])
        return positions

    def _by_container(
        self, container_idx: np.ndarray
    ) -> Iterator[tuple[Container, np.ndarray]]:
        """Group queries by ``container_idx``, yielding each container with the indices of its queries."""
        order = np.argsort(container_idx, kind="stable")
        group_offsets = find_run_offsets(container_idx[order])
        for begin, end in zip(group_offsets[:-1], group_offsets[1:]):
            yield self.containers[container_idx[order[begin]]], order[begin:end]


def _build_smallest_container(mask: np.ndarray, cardinality: int) -> Container:
    transitions = np.diff(mask, prepend=False, append=False)
    if np.count_nonzero(transitions) // 2 * _RUN_BYTES < min(
        cardinality * _MEMBER_BYTES, _BITMAP_BYTES
    ):
        edges = np.flatnonzero(transitions)
        return RunContainer(
            edges[0::2].astype(np.uint16), (edges[1::2] - 1).astype(np.uint16)
        )
    if cardinality * _MEMBER_BYTES <= _BITMAP_BYTES:
        return ArrayContainer(np.flatnonzero(mask).astype(np.uint16))
    packed = np.packbits(mask, bitorder="little")
    return BitmapContainer(np.pad(packed, (0, _BITMAP_BYTES - len(packed))).view("<u8"))
