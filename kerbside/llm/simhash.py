"""Near-duplicate detection with SimHash fingerprints and the pigeonring principle.

Split a fingerprint into ``m = d + 1`` segments that form a ring. If two fingerprints differ in at most
``d`` bits, there is a starting segment from which every chain of ``l`` consecutive segments differs in at most
``l * d / m`` bits (Qin and Xiao, "Pigeonring: A Principle for Faster Thresholded Similarity Search").
The first segments of that chain form the shuffle key, and the rest prune candidate pairs within each task.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.llm.arrays import (
    lengths_to_offsets,
    column,
    iter_neighbour_pairs,
    offsets_to_parent_indices,
    concat_ranges,
    find_run_offsets,
    split_batches_by_bytes,
    rebatch_by_group,
)
from kerbside.llm.components import connected_components
from kerbside.llm.skew import assign_pair_tiles, salted_join
from kerbside.llm.steps import (
    Batches,
    persist_result,
    map_batches,
    scratch,
    prepare_texts,
    drop_docs_by_id,
)
from kerbside.llm.texts import Bytes, Words
from kerbside.sources.workspace import Workspace

FINGERPRINT_BITS = 64
SEED = 42
BUCKET_ROWS = 2048
# Shuffling and sorting a row costs about as much as this many comparisons in a task.
COMPARISONS_PER_ROW = 100

_BATCH_BYTES = 1 << 19
_MAX_BUFFERED_EDGES = 1 << 20
_LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def compute_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return each document's ``doc_id`` and 64-bit SimHash ``fingerprint``, as a long.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's shingles, counting
    duplicates, after ASCII lowercasing. A text with fewer than ``shingle_words`` words is a single shingle,
    and a text with no words has fingerprint zero.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    fingerprint_fn = partial(_fingerprint_batches, shingle_words=shingle_words)
    return map_batches(
        prepare_texts(docs), fingerprint_fn, "doc_id long, fingerprint long"
    )


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in the document's connected component.

    Documents are connected, directly or transitively, by fingerprints within a Hamming distance of
    ``max_distance``. There are no false negatives. Null and empty texts have fingerprint zero and are matched
    like any other, and long texts are not truncated. Rows with a null id are dropped, duplicate ids are
    deduplicated (see ``prepare_texts``), other columns are ignored, and empty input gives an empty result.
    """
    return cluster_fingerprints(compute_fingerprints(docs, shingle_words), max_distance)


def drop_near_copies(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the document with the smallest id in each component, with all its columns unchanged."""
    clusters = find_near_duplicates(docs, shingle_words, max_distance)
    return drop_docs_by_id(docs, clusters.filter("doc_id != component_id"))


def cluster_fingerprints(
    fingerprints: DataFrame,
    max_distance: int,
    keyed_segments: int | None = None,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Add ``component_id`` to a DataFrame with a unique ``doc_id`` and a ``fingerprint``.

    Fingerprints are deduplicated before the search. ``keyed_segments`` and ``bucket_rows`` affect only
    performance; the former defaults to the cheapest choice for the number of distinct fingerprints.
    """
    ring = SegmentRing(max_distance)
    with scratch(fingerprints.sparkSession) as workspace:
        fingerprints = workspace.store(fingerprints.select("doc_id", "fingerprint"))
        nodes = workspace.store(
            fingerprints.groupBy("fingerprint").agg(
                F.min("doc_id").alias("node"), F.count("*").alias("size")
            )
        )
        key_length = keyed_segments or ring.cheapest_key(nodes.count())
        edges = _build_edges(nodes, ring, key_length, bucket_rows, workspace)
        nodes = nodes.join(connected_components(edges, workspace), "node", "left")
        nodes = workspace.store(
            nodes.select(
                "fingerprint",
                "size",
                F.coalesce("component", "node").alias("component_id"),
            )
        )
        clustered_df = salted_join(fingerprints, nodes, "fingerprint", ["doc_id"])
        return persist_result(
            clustered_df.select("doc_id", "fingerprint", "component_id")
        )


@dataclass(frozen=True)
class SegmentRing:
    """The segments of a fingerprint for a given Hamming distance, as bit masks."""

    max_distance: int

    def __post_init__(self):
        if not 0 <= self.max_distance < FINGERPRINT_BITS // 4:
            raise ValueError(
                f"the distance must be from 0 to {FINGERPRINT_BITS // 4 - 1} bits"
            )

    @property
    def segments(self) -> int:
        return self.max_distance + 1

    def budget(self, length: int) -> int:
        """Return the maximum number of differing bits allowed in a chain of ``length`` segments."""
        return length * self.max_distance // self.segments

    def halves(self, start: int, length: int) -> list[int]:
        """Return a bit mask for each half segment of a chain."""
        num_halves = 2 * self.segments
        positions = [(2 * start + offset) % num_halves for offset in range(2 * length)]
        return [
            (1 << FINGERPRINT_BITS * (pos + 1) // num_halves)
            - (1 << FINGERPRINT_BITS * pos // num_halves)
            for pos in positions
        ]

    def probes(self, key_length: int) -> list[tuple[int, int]]:
        """Return (start, mask) pairs such that near-duplicates match on at least one mask at their chain's start.

        Each mask covers a chain of ``key_length`` segments, excluding the half segments allowed to differ.
        """
        key_length = min(key_length, self.segments)
        exclusions = [
            positions
            for positions in combinations(
                range(2 * key_length), self.budget(key_length)
            )
            if all(
                count <= self.budget(pos // 2 + 1)
                for count, pos in enumerate(positions, 1)
            )
        ]
        return [
            (
                start,
                sum(
                    half
                    for pos, half in enumerate(self.halves(start, key_length))
                    if pos not in positions
                ),
            )
            for start in range(self.segments)
            for positions in exclusions
        ]

    def cheapest_key(self, num_fingerprints: int) -> int:
        """Return the cheapest key length. Longer keys shuffle more rows but put fewer false positives in a bucket."""

        def estimate_cost(key_length: int) -> float:
            return sum(
                COMPARISONS_PER_ROW + num_fingerprints / 2 ** mask.bit_count()
                for _, mask in self.probes(key_length)
            )

        return min(range(2, 6), key=estimate_cost)


def _fingerprint_batches(batches: Batches, shingle_words: int) -> Batches:
    for batch in split_batches_by_bytes(batches, "text", _BATCH_BYTES):
        texts = Bytes.of(batch["text"])
        words = Words.split(Bytes(_LOWERCASE_TABLE[texts.data], texts.bounds))
        word_counts = np.diff(words.bounds)
        shingle_counts = np.maximum(
            word_counts - shingle_words + 1, np.minimum(word_counts, 1)
        )
        starts = concat_ranges(words.bounds[:-1], shingle_counts)
        shingles = words.cut(
            starts,
            starts + np.repeat(np.minimum(word_counts, shingle_words), shingle_counts),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8", len(shingles)
        )
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(
            -1, FINGERPRINT_BITS
        )
        offsets = lengths_to_offsets(shingle_counts).tolist()
        bit_counts = np.array(
            [
                bits[a:b].sum(axis=0, dtype=np.uint32)
                for a, b in zip(offsets, offsets[1:])
            ]
        )
        fingerprints = np.packbits(
            bit_counts > shingle_counts[:, None] // 2, bitorder="little"
        ).view("<i8")
        yield pa.record_batch({"doc_id": batch["doc_id"], "fingerprint": fingerprints})


def _build_edges(
    nodes: DataFrame,
    ring: SegmentRing,
    key_length: int,
    bucket_rows: int,
    workspace: Workspace,
) -> DataFrame:
    """Return the edges of a spanning forest per bucket, which give the same components as all near-duplicate pairs."""
    probes = ring.probes(key_length)
    masks = np.array([mask for _, mask in probes], np.uint64).view(np.int64).tolist()
    exploded_masks = F.posexplode(F.lit(masks).cast("array<long>")).alias(
        "probe", "mask"
    )
    entries = nodes.select("node", "fingerprint", exploded_masks)
    entries = entries.select(
        "node", "fingerprint", "probe", F.expr("fingerprint & mask").alias("key")
    )
    keys = ["probe", "key"]
    skewed_buckets = (
        entries.groupBy(*keys)
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > bucket_rows)
    )
    tiles = assign_pair_tiles(
        entries, workspace.store(skewed_buckets), keys, ["node"], bucket_rows
    )
    tiles = tiles.repartition(*keys, "tile").sortWithinPartitions(*keys, "tile", "node")
    compute_edges = partial(
        _compute_tile_edges, ring=ring, starts=[start for start, _ in probes]
    )
    return workspace.store(
        map_batches(tiles, compute_edges, "a long, b long").distinct()
    )


def _compute_tile_edges(
    batches: Batches, ring: SegmentRing, starts: list[int]
) -> Batches:
    keys = ["probe", "key", "tile"]
    lengths = range(1, ring.segments + 1)
    chain_masks = np.array(
        [[sum(ring.halves(start, length)) for start in starts] for length in lengths],
        np.uint64,
    )
    for batch in rebatch_by_group(batches, keys, 1 << 16):
        nodes = column(batch, "node")
        roots = np.arange(len(nodes))
        edge_buffer = []
        num_buffered = 0
        for pairs in _find_close_pairs(
            batch,
            find_run_offsets(*(column(batch, key) for key in keys)),
            ring,
            chain_masks,
        ):
            edge_buffer.append(pairs)
            num_buffered += pairs.shape[1]
            if num_buffered > _MAX_BUFFERED_EDGES:
                roots = _union_edges(roots, *np.hstack(edge_buffer))
                edge_buffer = []
                num_buffered = 0
        if edge_buffer:
            roots = _union_edges(roots, *np.hstack(edge_buffer))
        non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
        yield pa.record_batch({"a": nodes[roots[non_roots]], "b": nodes[non_roots]})


def _find_close_pairs(
    batch: pa.RecordBatch,
    tile_offsets: np.ndarray,
    ring: SegmentRing,
    chain_masks: np.ndarray,
) -> Iterator[np.ndarray]:
    """Yield the pairs in each tile that are within every chain's distance budget. The last chain is the whole fingerprint."""
    fingerprints = column(batch, "fingerprint").view(np.uint64)
    probes = column(batch, "probe")
    for left, right in iter_neighbour_pairs(
        tile_offsets[1:][offsets_to_parent_indices(tile_offsets)]
    ):
        for length in range(min(2, ring.segments), ring.segments + 1):
            diff_bits = (fingerprints[left] ^ fingerprints[right]) & chain_masks[
                length - 1
            ][probes[left]]
            within_budget = np.bitwise_count(diff_bits) <= ring.budget(length)
            left = left[within_budget]
            right = right[within_budget]
        yield np.stack([left, right])


def _union_edges(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge edges into a union-find forest in which each row points to its root, the smallest index in its tree."""
    while len(unmerged := np.flatnonzero(roots[left] != roots[right])):
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
