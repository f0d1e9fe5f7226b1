"""Repeated byte string removal using sparse suffix arrays sorted by hash comparisons.

Only suffixes at anchors that occur more than once are sorted, with all of an anchor's suffixes in one task.
Two windows around an anchor are equal if their suffixes share a long enough prefix in both the forward and
the reversed text. Both checks use the longest common prefix (LCP) of adjacent suffix array entries.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from kerbside.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    split_batches_by_bytes,
)
from kerbside.llm.hashing import HASH_BASE, PrefixHashes
from kerbside.llm.passages import (
    BATCH_BYTES,
    GROUP_ROWS,
    SEGMENTS_SCHEMA,
    DedupStrategy,
    remove_duplicate_passages,
    collapse_periodic_segments,
    build_segments,
)
from kerbside.llm.steps import Batches, map_batches
from kerbside.llm.texts import Bytes
from kerbside.sources.workspace import Workspace

_POSITION_MASK = np.uint64(2**32 - 1)


@dataclass
class SuffixSorter:
    """Sorts the suffixes ``data[begin:begin + length]`` within contiguous groups."""

    data: np.ndarray
    begin: np.ndarray
    length: np.ndarray
    base: int = HASH_BASE

    def __post_init__(self):
        self._hashes = PrefixHashes(self.data, self.base)

    def sort(self, group_offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffix array and each entry's LCP with the previous entry, or -1 at the start of a group.

        Adjacent entries are compared byte by byte, which verifies the whole order. If a hash collision
        produced a wrong order, the sort is rerun with direct byte comparisons.
        """
        for lcp_fn in (self._hashed_extension, self._plain_extension):
            order = self._mergesort(group_offsets, lcp_fn)
            non_first = np.setdiff1d(
                np.arange(len(order)), group_offsets, assume_unique=True
            )
            lcp = np.full(len(order), -1)
            lcp[non_first] = self._plain_extension(
                order[non_first - 1], order[non_first]
            )
            if np.all(
                self._difference(order[non_first - 1], order[non_first], lcp[non_first])
                <= 0
            ):
                break
        return order, lcp

    def _hashed_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the LCP length of each pair, using binary search on prefix hashes."""
        lcp = np.minimum(self.length[left], self.length[right])
        left, right = self.begin[left], self.begin[right]
        # Check the full length first, since many suffixes are duplicates and need no further search.
        mismatches = np.flatnonzero(
            self._hashes.of(left, left + lcp) != self._hashes.of(right, right + lcp)
        )
        left = left[mismatches]
        right = right[mismatches]
        max_len = lcp[mismatches]
        matched_len = np.zeros_like(mismatches)
        for bit in reversed(range(int(max_len.max(initial=0)).bit_length())):
            probe_len = np.minimum(matched_len + (1 << bit), max_len)
            is_match = self._hashes.of(left, left + probe_len) == self._hashes.of(
                right, right + probe_len
            )
            matched_len = np.where(is_match, probe_len, matched_len)
        lcp[mismatches] = matched_len
        return lcp

    def _plain_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        max_len = np.minimum(self.length[left], self.length[right])
        offsets = lengths_to_offsets(max_len)
        left, right = (
            self.data[concat_ranges(self.begin[rows], max_len)]
            for rows in (left, right)
        )
        mismatches = np.flatnonzero(left != right)
        first_mismatch = np.append(mismatches, offsets[-1])[
            np.searchsorted(mismatches, offsets[:-1])
        ]
        return np.minimum(first_mismatch - offsets[:-1], max_len)

    def _difference(
        self, left: np.ndarray, right: np.ndarray, lcp: np.ndarray
    ) -> np.ndarray:
        """Compare suffixes by the byte after their common prefix; negative where the left suffix sorts first."""

        def next_byte(rows: np.ndarray) -> np.ndarray:
            byte = self.data.take(self.begin[rows] + lcp, mode="clip").astype(np.int16)
            return np.where(lcp < self.length[rows], byte, -1)

        return next_byte(left) - next_byte(right)

    def _mergesort(self, group_offsets: np.ndarray, lcp_fn) -> np.ndarray:
        """Run a bottom-up merge sort, vectorised per level: each left-run entry binary-searches its right run."""
        order = np.arange(group_offsets[-1])
        group_idx = offsets_to_parent_indices(group_offsets)
        pos = order - group_offsets[group_idx]
        group_end = group_offsets[group_idx + 1]
        width = 1
        while len(
            left_idx := np.flatnonzero(
                (pos & width == 0)
                & (group_offsets[group_idx] + (pos | width - 1) + 1 < group_end)
            )
        ):
            right_start = left_idx - pos[left_idx] % width + width
            low = right_start.copy()
            high = np.minimum(right_start + width, group_end[left_idx])
            while len(active := np.flatnonzero(low < high)):
                mid = (low[active] + high[active]) // 2
                left, right = order[left_idx[active]], order[mid]
                is_greater = self._difference(left, right, lcp_fn(left, right)) > 0
                low[active[is_greater]], high[active[~is_greater]] = (
                    mid[is_greater] + 1,
                    mid[~is_greater],
                )
            # Insert each left entry just before the right entry at which its search ended.
            ranks = 2 * np.arange(len(order)) + 1
            ranks[left_idx] = 2 * low
            order = order[np.argsort(ranks, kind="stable")]
            width *= 2
        return order


class SuffixArrays(DedupStrategy):
    """Deduplication strategy that anchors each window at its minimizer, the byte n-gram with the lowest hash."""

    units = Bytes
    keeps_first = True

    @property
    def frame(self) -> int:
        """The length in bytes of the n-gram hashed for an anchor."""
        return max(1, self.window * 3 // 10)

    def stretches(
        self, texts: DataFrame, workspace: Workspace, group_rows: int
    ) -> DataFrame:
        return workspace.store(
            map_batches(texts, self.find_stretches, from_arrow_schema(SEGMENTS_SCHEMA))
        )

    def find_stretches(self, batches: Batches) -> Batches:
        for batch in split_batches_by_bytes(batches, "text", BATCH_BYTES):
            texts = Bytes.of(batch["text"])
            if texts.bounds[-1] >= self.window:
                hashes = PrefixHashes(texts.data).sliding(self.frame)
                positions = np.arange(len(hashes))
                sort_keys = (
                    hashes * np.uint64(HASH_BASE) & ~_POSITION_MASK
                ) | positions.view(np.uint64)
                minimizers = (
                    _sliding_minimum(sort_keys, self.window - self.frame + 1)
                    & _POSITION_MASK
                ).view(np.int64)
                segments, text_idx, _ = build_segments(
                    batch, texts.bounds, self.window, minimizers, hashes, positions
                )
                yield from collapse_periodic_segments(texts, segments, text_idx, self)

    def kinds(
        self, contexts: Bytes, group_offsets: np.ndarray, anchor_offsets: np.ndarray
    ) -> np.ndarray:
        anchors = contexts.bounds[:-1] + anchor_offsets
        ends = contexts.bounds[1:]
        window_counts = np.diff(contexts.bounds) - self.window + 1
        context_idx = offsets_to_parent_indices(lengths_to_offsets(window_counts))
        bytes_before = anchor_offsets[context_idx] - concat_ranges(
            np.zeros_like(window_counts), window_counts
        )
        depths = np.arange(self.window - self.frame + 1)

        def assign_class_ids(sorter: SuffixSorter, min_lcp: np.ndarray) -> np.ndarray:
            """Return, for each window, the id of the suffix array interval that shares its required prefix."""
            order, lcp = sorter.sort(group_offsets)
            interval_ids = np.cumsum(lcp[:, None] < min_lcp, axis=0, dtype=np.int32)
            return interval_ids[np.argsort(order)[context_idx], bytes_before].astype(
                np.int64
            )

        forward_ids = assign_class_ids(
            SuffixSorter(contexts.data, anchors, ends - anchors), self.window - depths
        )
        backward_ids = assign_class_ids(
            SuffixSorter(
                contexts.data[::-1], len(contexts.data) - anchors, anchor_offsets
            ),
            depths,
        )
        return (forward_ids * (len(anchor_offsets) + 1) + backward_ids) * len(
            depths
        ) + bytes_before


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 100, group_rows: int = GROUP_ROWS
) -> DataFrame:
    """Remove every substring of ``min_bytes`` UTF-8 bytes that has an earlier occurrence.

    An earlier occurrence starts in a document with a smaller id, or earlier in the same document, and may
    overlap. Matching is exact, runs against the original input and never crosses documents. Returns ``doc_id``,
    ``n_bytes``, ``n_removed``, the maximal removed ``spans`` and the ``kept`` bytes. ``kept`` is binary
    because a span may end inside a multi-byte character.

    Null texts are treated as empty. Texts of any length are searched in full, using tens of bytes of memory per
    input byte. Rows with a null id are dropped, duplicate ids are deduplicated (see ``prepare_texts``),
    other columns are ignored, and empty input gives an empty result.
    """
    return remove_duplicate_passages(docs, SuffixArrays(min_bytes), group_rows).select(
        "doc_id",
        F.col("length").alias("n_bytes"),
        F.col("removed").alias("n_removed"),
        "spans",
        "kept",
    )
