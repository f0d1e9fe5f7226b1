"""Find all duplicate windows in a corpus while shuffling only a few anchors per document.

A strategy assigns each window an anchor that depends only on the window's content, so identical windows
have the same anchor, and adjacent windows usually share one. The pipeline has four stages:

1. Group consecutive windows with the same anchor into a segment (one narrow row) and count the anchors.
   Periodic text has one segment per period; segments identical to the previous one are marked as
   duplicates immediately and get a null anchor.
2. Fetch the text only for segments whose anchor occurs more than once, and partition them by anchor.
3. Compare their windows exactly, using the strategy. Skewed anchors are salted into parts, and the first
   occurrence of each distinct window in each part is then compared across parts.
4. Join the duplicate windows back to their documents and remove them.
"""

import operator
from abc import ABC, abstractmethod
from dataclasses import dataclass
from functools import partial
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside.llm.arrays import (
    lengths_to_offsets,
    column,
    explode_structs,
    merge_spans,
    offsets_to_parent_indices,
    concat_ranges,
    find_run_offsets,
    split_batches_by_bytes,
    rebatch_by_group,
)
from kerbside.llm.skew import salted_join
from kerbside.llm.steps import (
    Batches,
    persist_result,
    map_batches,
    scratch,
    prepare_texts,
)
from kerbside.llm.texts import Bytes, Words
from kerbside.sources.workspace import Workspace

GROUP_ROWS = 4096
BATCH_BYTES = 1 << 18
# A segment is ``windows`` consecutive windows from ``start`` that share an anchor, ``lead`` units after ``start``.
SEGMENTS_SCHEMA = pa.schema(
    {
        "anchor": pa.int64(),
        "doc_id": pa.int64(),
        "start": pa.int32(),
        "windows": pa.int32(),
        "lead": pa.int32(),
    }
)

_COMPARE_BATCH_SIZE = 1 << 14
_CONTEXTS_SCHEMA = "anchor long, start int, windows int, lead int, part int, split boolean, doc_id long, content binary"
_MATCHES_SCHEMA = "doc_id long, start int, windows int, content binary"
_RESULT_SCHEMA = "doc_id long, length long, removed long, spans array<struct<begin: long, end: long>>, kept binary"


@dataclass(frozen=True)
class DedupStrategy(ABC):
    """Strategy for anchoring and comparing sliding windows of ``window`` bytes or words."""

    window: int

    units: ClassVar[type[Bytes] | type[Words]]
    keeps_first: ClassVar[bool]

    def __post_init__(self):
        if self.window < 1:
            raise ValueError("a window cannot be empty")

    @abstractmethod
    def stretches(
        self, texts: DataFrame, workspace: Workspace, group_rows: int
    ) -> DataFrame:
        """Return materialised ``SEGMENTS_SCHEMA`` rows covering every potentially duplicate window.

        A null anchor marks a known duplicate.
        """

    @abstractmethod
    def kinds(
        self, contexts: Bytes | Words, groups: np.ndarray, leads: np.ndarray
    ) -> np.ndarray:
        """Return a class ID for each window of each context; within a group, equal IDs mean identical windows.

        ``groups`` holds the group offsets, and ``leads`` the number of units before each context's anchor.
        """


def remove_duplicate_passages(
    docs: DataFrame, method: DedupStrategy, group_rows: int = GROUP_ROWS
) -> DataFrame:
    """Remove duplicate windows from each document.

    Returns ``doc_id``, ``length``, the number of units ``removed``, their merged ``spans``, and the bytes ``kept``.
    """
    texts = prepare_texts(docs)
    with scratch(docs.sparkSession) as workspace:
        segments = method.stretches(texts, workspace, group_rows)
        periodic = workspace.store(
            segments.filter(F.col("anchor").isNull()).select(
                "doc_id", "start", "windows"
            )
        )
        candidates = shared_stretches(segments, workspace, group_rows)
        workspace.free(segments)

        contexts = map_batches(
            texts.join(candidates, "doc_id"),
            partial(_extract_contexts, method=method),
            _CONTEXTS_SCHEMA,
        )
        contexts = contexts.repartition("anchor", "part").sortWithinPartitions(
            "anchor", "part", "doc_id", "start"
        )
        matches = workspace.store(
            map_batches(
                contexts, partial(_compare_windows, method=method), _MATCHES_SCHEMA
            )
        )

        by_content = Window.partitionBy("content")
        by_content_ordered = by_content.orderBy("doc_id", "start")
        occurrence = (
            F.row_number().over(by_content_ordered)
            if method.keeps_first
            else F.count("*").over(by_content)
        )
        cross_part_duplicates = (
            matches.filter(F.col("content").isNotNull())
            .withColumn("place", occurrence)
            .filter("place > 1")
        )
        duplicates = matches.filter(F.col("content").isNull()).unionByName(
            cross_part_duplicates.drop("place")
        )
        duplicates = duplicates.drop("content").unionByName(periodic)
        duplicates = persist_result(
            duplicates.groupBy("doc_id").agg(
                F.collect_list(F.struct("start", "windows")).alias("repeats")
            )
        )
    return map_batches(
        texts.join(duplicates, "doc_id", "left"),
        partial(_remove_spans, method=method),
        _RESULT_SCHEMA,
    )


def shared_stretches(
    stretches: DataFrame, workspace: Workspace, group_rows: int
) -> DataFrame:
    """Materialise the segments whose anchor occurs more than once, grouped by ``doc_id``.

    The ``stretches`` column lists each document's segments, each with its salt in ``part``.
    """
    anchored = stretches.filter(F.col("anchor").isNotNull())
    shared_anchors = workspace.store(
        anchored.groupBy("anchor").agg(F.count("*").alias("size")).filter("size > 1")
    )
    candidates = salted_join(
        anchored, shared_anchors, "anchor", ["doc_id", "start"], group_rows
    )
    segment = F.struct(
        *anchored.drop("doc_id").columns, "part", (F.col("parts") > 1).alias("split")
    )
    candidates = workspace.store(
        candidates.groupBy("doc_id").agg(F.collect_list(segment).alias("stretches"))
    )
    workspace.free(shared_anchors)
    return candidates


def build_segments(
    batch: pa.RecordBatch,
    text_offsets: np.ndarray,
    window: int,
    window_anchors: np.ndarray,
    anchor_ids: np.ndarray,
    places: np.ndarray,
) -> tuple[pa.RecordBatch, np.ndarray, np.ndarray]:
    """Return a batch's ``SEGMENTS_SCHEMA`` rows, plus the text index and anchor index of each segment.

    ``window_anchors`` gives each window's anchor as an index into ``anchor_ids`` and ``places`` (the anchor
    positions), or -1 to skip the window. Windows that cross a boundary in ``text_offsets`` are also skipped.
    """
    start_limits = text_offsets[1:] - window + 1
    boundaries = np.union1d(
        find_run_offsets(window_anchors),
        np.concatenate([text_offsets, start_limits]).clip(0, len(window_anchors)),
    )
    text_idx = np.searchsorted(text_offsets, boundaries[:-1], "right") - 1
    is_valid = (boundaries[:-1] < start_limits[text_idx]) & (
        window_anchors[boundaries[:-1]] >= 0
    )
    text_idx, begin, end = (
        text_idx[is_valid],
        boundaries[:-1][is_valid],
        boundaries[1:][is_valid],
    )
    anchor_idx = window_anchors[begin]
    position_columns = (
        values.astype(np.int32)
        for values in (
            begin - text_offsets[text_idx],
            end - begin,
            places[anchor_idx] - begin,
        )
    )
    columns = [
        anchor_ids[anchor_idx].view(np.int64),
        column(batch, "doc_id")[text_idx],
        *position_columns,
    ]
    return pa.record_batch(columns, schema=SEGMENTS_SCHEMA), text_idx, anchor_idx


def collapse_periodic_segments(
    texts: Bytes | Words,
    stretches: pa.RecordBatch,
    text: np.ndarray,
    method: DedupStrategy,
) -> Batches:
    """Yield the segments, collapsing each run of consecutive duplicates into one row with a null anchor."""
    begin = texts.bounds[text] + column(stretches, "start")
    is_duplicate = _flag_consecutive_duplicates(
        texts,
        stretches,
        begin,
        begin + column(stretches, "windows") + method.window - 1,
    )
    yield stretches.filter(~is_duplicate)
    if is_duplicate.any():
        yield _build_periodic_rows(stretches, is_duplicate, method.keeps_first)


def _flag_consecutive_duplicates(
    texts: Bytes | Words, stretches: pa.RecordBatch, begin: np.ndarray, end: np.ndarray
) -> np.ndarray:
    """Return a mask of the segments whose content equals that of the previous segment in the same document."""
    is_duplicate = np.ones(len(stretches), bool)
    is_duplicate[
        find_run_offsets(
            *(column(stretches, name) for name in ("doc_id", "anchor", "windows"))
        )[:-1]
    ] = False
    candidate_rows = np.flatnonzero(is_duplicate)
    for offset in range(0, len(candidate_rows), _COMPARE_BATCH_SIZE):
        rows = candidate_rows[offset : offset + _COMPARE_BATCH_SIZE]
        previous_content = texts.cut(begin[rows - 1], end[rows - 1])
        is_duplicate[rows] = list(
            map(operator.eq, texts.cut(begin[rows], end[rows]), previous_content)
        )
    return is_duplicate


def _build_periodic_rows(
    stretches: pa.RecordBatch, is_duplicate: np.ndarray, keeps_first: bool
) -> pa.RecordBatch:
    """Build one row covering the duplicate windows of each run of consecutive duplicate segments.

    The segment preceding the run represents it in the corpus-wide comparison.
    """
    edges = np.flatnonzero(np.diff(is_duplicate, append=False))
    first = edges[0::2] + keeps_first
    last = edges[1::2]
    start = column(stretches, "start")
    windows = column(stretches, "windows")
    return pa.record_batch(
        {
            "anchor": pa.nulls(len(first), pa.int64()),
            "doc_id": column(stretches, "doc_id")[first],
            "start": start[first],
            "windows": start[last] + windows[last] - start[first],
            "lead": pa.nulls(len(first), pa.int32()),
        }
    )


def _extract_contexts(batches: Batches, method: DedupStrategy) -> Batches:
    for batch in split_batches_by_bytes(batches, "text", BATCH_BYTES):
        texts = method.units.of(batch["text"])
        text_idx, segments = explode_structs(batch["stretches"])
        begin = texts.bounds[text_idx] + column(segments, "start")
        content = pa.array(
            texts.cut(begin, begin + column(segments, "windows") + method.window - 1),
            pa.binary(),
        )
        yield segments.append_column(
            "doc_id", batch["doc_id"].take(text_idx)
        ).append_column("content", content)


def _build_match_batch(
    batch: pa.RecordBatch, rows: np.ndarray, offsets, windows, content=None
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "doc_id": column(batch, "doc_id")[rows],
            "start": (column(batch, "start")[rows] + offsets).astype(np.int32),
            "windows": np.broadcast_to(windows, len(rows)).astype(np.int32),
            "content": (
                pa.nulls(len(rows), pa.binary())
                if content is None
                else pa.array(content, pa.binary())
            ),
        }
    )


def _compare_windows(batches: Batches, method: DedupStrategy) -> Batches:
    """Yield ranges of duplicate windows, plus the windows that need a cross-part comparison, with their content."""
    for batch in rebatch_by_group(batches, ["anchor", "part"], GROUP_ROWS):
        group_offsets = find_run_offsets(column(batch, "anchor"), column(batch, "part"))
        windows = column(batch, "windows")
        contexts = method.units.of(batch["content"])
        class_ids = method.kinds(
            contexts, group_offsets, column(batch, "lead").astype(np.int64)
        )
        codes = pa.array(class_ids).dictionary_encode().indices.to_numpy()
        # Dictionary codes are assigned in order of first occurrence.
        is_first = np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
        is_duplicate = (
            ~is_first if method.keeps_first else np.bincount(codes)[codes] > 1
        )
        context_idx = offsets_to_parent_indices(lengths_to_offsets(windows))
        offset = concat_ranges(np.zeros(len(batch), np.int64), windows)
        run_offsets = find_run_offsets(context_idx, is_duplicate)
        begin = run_offsets[:-1][is_duplicate[run_offsets[:-1]]]
        length = np.diff(run_offsets)[is_duplicate[run_offsets[:-1]]]
        yield _build_match_batch(batch, context_idx[begin], offset[begin], length)

        unresolved = np.flatnonzero(is_first & column(batch, "split")[context_idx])
        begin = contexts.bounds[context_idx[unresolved]] + offset[unresolved]
        yield _build_match_batch(
            batch,
            context_idx[unresolved],
            offset[unresolved],
            1,
            contexts.cut(begin, begin + method.window),
        )


def _remove_spans(batches: Batches, method: DedupStrategy) -> Batches:
    for batch in split_batches_by_bytes(batches, "text", 4 * BATCH_BYTES):
        texts = method.units.of(batch["text"])
        text_idx, duplicates = explode_structs(batch["repeats"])
        begin = texts.bounds[text_idx] + column(duplicates, "start")
        text_idx, begin, end = merge_spans(
            text_idx, begin, begin + column(duplicates, "windows") + method.window - 1
        )
        span_offsets = np.searchsorted(text_idx, np.arange(len(batch) + 1))
        spans = pa.StructArray.from_arrays(
            [begin - texts.bounds[text_idx], end - texts.bounds[text_idx]],
            ["begin", "end"],
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "length": np.diff(texts.bounds),
                "removed": np.diff(lengths_to_offsets(end - begin)[span_offsets]),
                "spans": pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans),
                "kept": texts.without(begin, end),
            }
        )
