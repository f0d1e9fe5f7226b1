"""Small numpy and Arrow helpers for the work inside a task."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kerbside.llm.steps import Batches


def column(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return batch[name].to_numpy(zero_copy_only=False)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some adjoining ranges begins, and where the last one ends."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of several ranges, one range after the other."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def offsets_to_parent_indices(bounds: np.ndarray) -> np.ndarray:
    """For each element of adjoining ranges, the number of its range."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def explode_structs(lists: pa.ListArray) -> tuple[np.ndarray, pa.RecordBatch]:
    """The row of each struct in a column of lists, and the structs."""
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return offsets_to_parent_indices(
        lengths_to_offsets(lengths)
    ), pa.RecordBatch.from_struct_array(lists.flatten())


def find_run_offsets(*keys: np.ndarray) -> np.ndarray:
    """The bounds of the maximal runs of rows that agree in all keys."""
    opens = np.ones(len(keys[0]) + 1, bool)
    opens[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(opens)


def merge_spans(
    owner: np.ndarray, begin: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Unite the spans of each owner that overlap or touch. Positions count on from owner to owner."""
    order = np.argsort(begin, kind="stable")
    owner = owner[order]
    begin = begin[order]
    reach = np.maximum.accumulate(end[order])
    opens = np.ones(len(begin) + 1, bool)
    opens[1:-1] = (begin[1:] > reach[:-1]) | (owner[1:] != owner[:-1])
    bounds = np.flatnonzero(opens)
    return owner[bounds[:-1]], begin[bounds[:-1]], reach[bounds[1:] - 1]


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one hash of unsigned 64-bit integers."""
    values = (values ^ (values >> 31)) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> 29)


def iter_neighbour_pairs(reach: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The row pairs ``i < j < reach[i]``, by rising distance and never more at once than there are rows."""
    left, distance = np.arange(len(reach)), 1
    while len(left := left[left + distance < reach[left]]):
        yield left, left + distance
        distance += 1


def split_batches_by_bytes(batches: Batches, name: str, max_bytes: int) -> Batches:
    """Batches cut so that each holds about ``max_bytes`` of one column, or else one long value."""
    for batch in batches:
        lengths = pc.binary_length(batch[name]).fill_null(0).to_numpy()
        bounds = find_run_offsets(lengths_to_offsets(lengths)[:-1] // max_bytes)
        for begin, end in zip(bounds[:-1], bounds[1:]):
            yield batch.slice(begin, end - begin)


def rebatch_by_group(batches: Batches, keys: Sequence[str], min_rows: int) -> Batches:
    """Batches sorted by ``keys``, cut anew into ones of ``min_rows`` or more that split no group."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= min_rows:
            merged = pa.concat_batches(held)
            last = find_run_offsets(*(column(merged, key) for key in keys))[-2]
            if last:
                yield merged.slice(0, last)
            held, rows = [merged.slice(last)], rows - last
    if rows:
        yield pa.concat_batches(held)
