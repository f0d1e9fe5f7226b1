"""Remove duplicate word passages, using recompression to detect and verify them.

Each Spark round compresses the corpus's stored symbols to a higher level by replacing runs and pairs with
new symbols. A window's anchor is the longest symbol fully determined by the window's own words, so identical
windows have the same anchor. Anchors are then counted across the corpus. A window whose anchor occurs once is
unique, and only documents with non-unique candidates advance to the next round, where symbols are longer and
less likely to match by chance. Windows that still share an anchor after the last round are compared exactly,
using the symbols they decompose into.
"""

import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from kerbside.llm.arrays import (
    lengths_to_offsets,
    column,
    explode_structs,
    offsets_to_parent_indices,
    concat_ranges,
    split_batches_by_bytes,
)
from kerbside.llm.passages import (
    BATCH_BYTES,
    GROUP_ROWS,
    SEGMENTS_SCHEMA,
    DedupStrategy,
    remove_duplicate_passages,
    collapse_periodic_segments,
    shared_stretches,
    build_segments,
)
from kerbside.llm.steps import Batches, map_batches
from kerbside.llm.symbols import MAX_MARGIN, Symbols, factorize_ranges
from kerbside.llm.texts import Words
from kerbside.sources.workspace import Workspace

# Each level shortens a text by a quarter. Below level five, nearly every symbol has a chance match.
FIRST_ROUND_LEVELS = 5

# Each round stores one row per document with its symbols, and one row per segment with its anchor's word count.
_ROUND_SCHEMA = SEGMENTS_SCHEMA.append(pa.field("words", pa.int32())).append(
    pa.field("symbols", pa.binary())
)
_LOW_32_BITS_MASK = np.uint64(2**32 - 1)


class _AnchorCandidates(NamedTuple):
    """Candidate anchors: symbols spanning ``words`` words from ``begin``, valid for windows in ``[first, after)``."""

    name: np.ndarray
    begin: np.ndarray
    words: np.ndarray
    first: np.ndarray
    after: np.ndarray

    def best(self, windows: int) -> np.ndarray:
        """Return the index of each window's longest candidate, breaking ties by symbol name, then lowest index."""
        range_start = self.first.clip(0, windows)
        range_end = self.after.clip(0, windows)
        valid_idx = np.flatnonzero(range_start < range_end)
        priority = self.words[valid_idx].astype(np.uint64) << np.uint64(24) | self.name[
            valid_idx
        ] >> np.uint64(40)
        priority = priority << np.uint64(32) | _LOW_32_BITS_MASK - valid_idx.astype(
            np.uint64
        )
        # Reverse sparse table: cover each window range with two power-of-two blocks, then push each maximum down to the halves.
        block_levels = np.log2(range_end[valid_idx] - range_start[valid_idx]).astype(
            np.int64
        )
        sparse_table = np.zeros((block_levels.max(initial=0) + 1, windows), np.uint64)
        for block_start in (
            range_start[valid_idx],
            range_end[valid_idx] - (1 << block_levels),
        ):
            np.maximum.at(
                sparse_table.ravel(), block_levels * windows + block_start, priority
            )
        for level in reversed(range(len(sparse_table) - 1)):
            children = sparse_table[level]
            parents = sparse_table[level + 1]
            child_size = 1 << level
            np.maximum(children, parents, out=children)
            np.maximum(
                children[child_size:], parents[:-child_size], out=children[child_size:]
            )
        return (~sparse_table[0] & _LOW_32_BITS_MASK).astype(np.int64)


class RecompressionStrategy(DedupStrategy):
    """Anchors each window at the longest symbol it fully determines, and compares windows by their symbols."""

    units = Words
    keeps_first = False

    @property
    def reach(self) -> int:
        """Maximum number of words an anchor may depend on. The remaining slack lets adjacent windows share it."""
        return min(max(1, self.window * 3 // 5), MAX_MARGIN)

    @property
    def rounds(self) -> list[range]:
        """Compression levels computed in each Spark round. Symbols at higher levels mostly exceed ``reach``."""
        later_levels = range(
            FIRST_ROUND_LEVELS, math.ceil(math.log(self.reach / 3, 4 / 3))
        )
        return [
            range(FIRST_ROUND_LEVELS),
            *(range(level, level + 1) for level in later_levels),
        ]

    def stretches(
        self, texts: DataFrame, workspace: Workspace, group_rows: int
    ) -> DataFrame:
        def select_segments(round_df: DataFrame) -> DataFrame:
            return round_df.where(F.col("windows").isNotNull()).drop("symbols")

        round_df = workspace.store(
            map_batches(texts, self.first_round, from_arrow_schema(_ROUND_SCHEMA))
        )
        periodic = workspace.store(
            select_segments(round_df).where(F.col("anchor").isNull())
        )
        for levels in self.rounds[1:]:
            previous_df = round_df
            shared_segments = shared_stretches(
                select_segments(round_df), workspace, group_rows
            )
            candidate_docs = (
                previous_df.where(F.col("windows").isNull())
                .select("doc_id", "symbols")
                .join(shared_segments, "doc_id")
            )
            recompressed = map_batches(
                candidate_docs,
                partial(self.later_round, levels=levels),
                from_arrow_schema(_ROUND_SCHEMA),
            )
            round_df = workspace.store(recompressed)
            workspace.free(previous_df, shared_segments)
        segments = workspace.store(
            select_segments(round_df).union(periodic).drop("words")
        )
        workspace.free(round_df, periodic)
        return segments

    def first_round(self, batches: Batches) -> Batches:
        """Compress each ``text`` and yield its symbols and the segments covering all of its windows."""
        for batch in split_batches_by_bytes(batches, "text", BATCH_BYTES):
            words = Words.of(batch["text"])
            if words.bounds[-1] >= self.window:
                symbols = Symbols.of_words(words)
                symbols, candidates = self._name(
                    symbols, self.rounds[0], self._candidates(symbols, slice(None))
                )
                segments, text_idx = self._anchor(batch, words.bounds, candidates)
                yield from map(
                    _to_round_schema,
                    collapse_periodic_segments(words, segments, text_idx, self),
                )
                yield _build_symbol_rows(batch, symbols)

    def later_round(self, batches: Batches, levels: range) -> Batches:
        """Compress the stored ``symbols`` through ``levels`` and re-anchor the segments whose anchor is shared."""
        for batch in split_batches_by_bytes(batches, "symbols", BATCH_BYTES):
            symbols, (text_idx, segments) = Symbols.unpack(
                batch["symbols"]
            ), explode_structs(batch["stretches"])
            text_offsets = symbols.word_bounds(len(batch))
            windows = column(segments, "windows")
            starts = text_offsets[text_idx] + column(segments, "start")
            anchor_ids = column(segments, "anchor").view(np.uint64)
            current_anchors = _AnchorCandidates(
                anchor_ids,
                starts + column(segments, "lead"),
                column(segments, "words"),
                starts,
                starts + windows,
            )
            symbols, candidates = self._name(symbols, levels, current_anchors)
            yield _to_round_schema(
                self._anchor(
                    batch, text_offsets, candidates, only=concat_ranges(starts, windows)
                )[0]
            )
            if levels != self.rounds[-1]:
                yield _build_symbol_rows(batch, symbols)

    def kinds(
        self, contexts: Words, groups: np.ndarray, leads: np.ndarray
    ) -> np.ndarray:
        """Return a class ID per window. Contexts are deduplicated first, so identical ones are factorised only once."""
        word_ids = contexts.each().dictionary_encode().indices.to_numpy()
        lengths = np.diff(contexts.bounds)
        context_ids = factorize_ranges(
            word_ids, contexts.bounds[:-1], contexts.bounds[1:]
        )
        _, unique_idx, inverse = np.unique(
            context_ids, return_index=True, return_inverse=True
        )
        word_ids = word_ids[
            concat_ranges(contexts.bounds[unique_idx], lengths[unique_idx])
        ]
        window_counts = lengths - self.window + 1
        begin = concat_ranges(
            lengths_to_offsets(lengths[unique_idx])[:-1], window_counts[unique_idx]
        )
        class_ids = factorize_ranges(word_ids, begin, begin + self.window)[
            concat_ranges(
                lengths_to_offsets(window_counts[unique_idx])[inverse], window_counts
            )
        ]
        return class_ids * len(groups) + np.repeat(
            offsets_to_parent_indices(groups), window_counts
        )

    def _name(
        self, symbols: Symbols, levels: range, initial_candidates: _AnchorCandidates
    ) -> tuple[Symbols, _AnchorCandidates]:
        """Compress ``symbols`` through ``levels``, and return them with the initial and newly created candidates."""
        candidates = [initial_candidates]
        for level in levels:
            for compress in (
                Symbols.name_runs,
                partial(Symbols.name_pairs, level=level),
            ):
                symbols, new_idx = compress(symbols)
                candidates.append(
                    self._candidates(
                        symbols,
                        new_idx[
                            symbols.high[new_idx] - symbols.low[new_idx] <= self.reach
                        ],
                    )
                )
        return symbols, _AnchorCandidates(*map(np.concatenate, zip(*candidates)))

    def _candidates(
        self, symbols: Symbols, indices: np.ndarray | slice
    ) -> _AnchorCandidates:
        begin = symbols.begin[indices]
        first_window = symbols.high[indices] - self.window
        return _AnchorCandidates(
            symbols.name[indices],
            begin,
            symbols.end[indices] - begin,
            first_window,
            symbols.low[indices] + 1,
        )

    def _anchor(
        self,
        batch: pa.RecordBatch,
        text_offsets: np.ndarray,
        candidates: _AnchorCandidates,
        only: np.ndarray | slice = slice(None),
    ) -> tuple[pa.RecordBatch, np.ndarray]:
        """Return the segments for the windows selected by ``only`` (all by default), and each segment's text index."""
        window_anchors = np.full(text_offsets[-1] - self.window + 1, -1)
        window_anchors[only] = candidates.best(len(window_anchors))[only]
        segments, text_idx, anchor_idx = build_segments(
            batch,
            text_offsets,
            self.window,
            window_anchors,
            candidates.name,
            candidates.begin,
        )
        return (
            segments.append_column(
                "words", pa.array(candidates.words[anchor_idx], pa.int32())
            ),
            text_idx,
        )


def _build_symbol_rows(batch: pa.RecordBatch, symbols: Symbols) -> pa.RecordBatch:
    return _to_round_schema(
        pa.record_batch(
            {"doc_id": batch["doc_id"], "symbols": symbols.pack(len(batch))}
        )
    )


def _to_round_schema(rows: pa.RecordBatch) -> pa.RecordBatch:
    columns = [
        rows[f.name] if f.name in rows.column_names else pa.nulls(len(rows), f.type)
        for f in _ROUND_SCHEMA
    ]
    return pa.record_batch(columns, schema=_ROUND_SCHEMA)


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 35, group_rows: int = GROUP_ROWS
) -> DataFrame:
    """Remove every word covered by a sequence of ``min_words`` words that occurs more than once in the corpus.

    All occurrences are removed, including the first and repeats within a single document. Duplicates are detected
    on the original input, and equality never relies on a hash, so the result is exact. Returns ``doc_id``,
    ``n_words``, ``n_removed``, the removed ``spans`` as word offsets, and the remaining ``text`` joined by
    single spaces.

    Null text has no words. Text of any length is searched in full, using tens of bytes of memory per input
    byte. Rows with a null ID are dropped, rows that share an ID count as one document (see
    ``prepare_texts``), other columns are ignored, and empty input gives empty output.
    """
    return remove_duplicate_passages(
        docs, RecompressionStrategy(min_words), group_rows
    ).select(
        "doc_id",
        F.col("length").alias("n_words"),
        F.col("removed").alias("n_removed"),
        "spans",
        F.col("kept").cast("string").alias("text"),
    )
