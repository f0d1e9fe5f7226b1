"""Near-duplicate line removal using an exact set-similarity join.

The prefix, positional and length filters follow Xiao et al., "Efficient Similarity Joins for Near
Duplicate Detection". The steps are:

1. Count word frequencies in a fixed-size hash table to sort each line's words rarest first. Hash
   collisions overestimate frequencies, which affects performance but not results.
2. Deduplicate lines with identical word sets by comparing their sorted words, keeping the first.
3. Group the remaining lines by each prefix word and apply the filters. Tasks emit the lines that
   have a candidate match in the group, never the pairs themselves.
4. Fetch the text of the candidate lines only, dictionary-encode their words, and verify the Jaccard
   similarity of the pairs that pass the filters on the sorted word ids. A hash collision therefore
   never causes a line to be removed.

A template shared by many lines produces a skewed group with too many pairs to filter. However, one
earlier match is enough to mark a line as a duplicate, and almost any subset of such a group contains
one. Skewed groups are therefore salted and searched split by split first, and only the few lines
that remain unmatched are compared against the whole group.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside.llm.arrays import (
    lengths_to_offsets,
    column,
    iter_neighbour_pairs,
    offsets_to_parent_indices,
    concat_ranges,
    find_run_offsets,
    mix64,
    split_batches_by_bytes,
    rebatch_by_group,
)
from kerbside.llm.hashing import hash_ranges
from kerbside.llm.skew import salt_skewed_groups, assign_pair_tiles
from kerbside.llm.steps import (
    Batches,
    persist_result,
    map_batches,
    scratch,
    prepare_texts,
)
from kerbside.llm.texts import SPACE, Bytes, Words, to_binary_array, is_whitespace
from kerbside.operators.joins import join_lookup
from kerbside.sources.workspace import Workspace

GROUP_ROWS = 2048
# Groups with more splits than this are treated as skewed. Up to this size, tiling is cheaper than an extra search.
SKEW_SPLITS = 8
COUNTERS = 1 << 21

_BATCH_BYTES = 1 << 20
_COUNTERS_PER_BLOCK = 1024
# A word's sort key has its capped count in the high bits and part of its hash in the low bits.
_HASH_BITS = 40
_MAX_COUNT = (1 << 63 - _HASH_BITS) - 1
_LINE_FEED = 0x0A
_LINES_SCHEMA = "doc_id long, line int, words binary, size int, low_bits long, high_bits long, prefix array<long>"
_LINE_KEY = ["doc_id", "line"]
_CANDIDATES_SCHEMA = "party binary, doc_id long, line int"
_RESULT_SCHEMA = (
    "doc_id long, n_lines long, n_removed long, removed_lines array<int>, text string"
)


@dataclass(frozen=True)
class JaccardThreshold:
    """A Jaccard threshold stored as the fraction ``over / under`` to avoid rounding errors in the filters."""

    over: int
    under: int

    def prefix_length(self, size: np.ndarray) -> np.ndarray:
        return size + (-size * self.over // self.under) + 1

    def largest_partner(self, size: np.ndarray) -> np.ndarray:
        return size * self.under // self.over

    def reached(self, overlap, size_sum):
        """Return whether two sets meet the threshold, given their ``overlap`` and the sum of their sizes."""
        return overlap * (self.over + self.under) >= size_sum * self.over


class Parities(NamedTuple):
    """A 128-bit XOR bitmap per set. The Hamming distance is a lower bound on the symmetric difference size."""

    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(
        cls, hashes: np.ndarray, members: np.ndarray, starts: np.ndarray
    ) -> "Parities":
        """Build bitmaps for the sets at offsets ``starts`` in ``members``, which indexes the signed ``hashes``."""
        bit = np.int64(1) << (hashes & 63)
        is_high = hashes < 0
        return cls(
            *(
                np.bitwise_xor.reduceat((bit * mask)[members], starts)
                for mask in (~is_high, is_high)
            )
        )

    def apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return sum(
            np.bitwise_count((half[left] ^ half[right]).view(np.uint64))
            for half in self
        )


class WordSets:
    """The distinct words of each line as sorted ids from a shared dictionary. Lines must not be blank."""

    def __init__(self, lines: pa.Array):
        words = Words.of(lines)
        encoded = words.each().dictionary_encode()
        line, self._words = _distinct_line_word_pairs(
            offsets_to_parent_indices(words.bounds), encoded.indices.to_numpy()
        )
        self._members = line << 32 | self._words
        self._bounds = find_run_offsets(line)
        hashes = _double_mix_hashes(np.arange(len(encoded.dictionary), dtype=np.uint64))
        self.sizes, self.parities = np.diff(self._bounds), Parities.of(
            hashes, self._words, self._bounds[:-1]
        )

    def overlap(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Count the words shared by each pair of lines by looking up the words of ``right`` in ``left``."""
        sizes = self.sizes[right]
        probe_keys = (
            np.repeat(left << 32, sizes)
            | self._words[concat_ranges(self._bounds[right], sizes)]
        )
        found = (
            self._members.take(np.searchsorted(self._members, probe_keys), mode="clip")
            == probe_keys
        )
        return np.diff(lengths_to_offsets(found)[lengths_to_offsets(sizes)])


@dataclass(frozen=True)
class Lines:
    """The lines of a batch of texts, including line feeds. ``bounds[i]`` indexes the first line of text ``i``."""

    content: Bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Lines":
        texts = Bytes.of(texts)
        line_offsets = np.union1d(
            texts.bounds, np.flatnonzero(texts.data == _LINE_FEED) + 1
        )
        return cls(
            Bytes(texts.data, line_offsets), np.searchsorted(line_offsets, texts.bounds)
        )


def remove_near_duplicate_lines(
    docs: DataFrame, threshold: float = 0.8, group_rows: int = GROUP_ROWS
) -> DataFrame:
    """Remove lines whose word set has a Jaccard similarity of at least ``threshold`` with an earlier line's.

    Lines are ordered by document id, then by line number. They are compared against the original
    input, so a removed line can still cause later lines to be removed. A line's trailing line feed is
    removed with it. Blank lines are kept, and long lines are never truncated. Returns ``doc_id``,
    ``n_lines``, ``n_removed``, the zero-based ``removed_lines``, and the remaining ``text``.

    Null text is treated as empty and has no lines. Rows with a null id are dropped, and rows with the
    same id are treated as one document (see ``prepare_texts``). Other columns are ignored, and empty
    input produces empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    jaccard = JaccardThreshold(
        *Fraction(threshold).limit_denominator(10**6).as_integer_ratio()
    )
    texts = prepare_texts(docs)
    with scratch(docs.sparkSession) as workspace:
        counts = docs.sparkSession.sparkContext.broadcast(_count_words(texts))
        lines = map_batches(
            texts,
            partial(_describe_lines, counts=counts, jaccard=jaccard),
            _LINES_SCHEMA,
        )
        # Sorting on low_bits first avoids most word comparisons. Each task shuffles only its first line per word set.
        row_number = F.row_number().over(
            Window.partitionBy("low_bits", "words").orderBy("doc_id", "line")
        )
        unique_lines = workspace.store(
            lines.withColumn("place", row_number)
            .filter("place = 1")
            .drop("words", "place")
        )
        counts.destroy()

        near_duplicates = _SimilaritySelfJoin(
            texts, jaccard, group_rows, workspace
        ).matched(unique_lines)
        retained = unique_lines.select(_LINE_KEY).join(
            near_duplicates, _LINE_KEY, "anti"
        )
        retained = persist_result(
            retained.groupBy("doc_id").agg(F.collect_list("line").alias("kept"))
        )
    return map_batches(
        texts.join(retained, "doc_id", "left"), _remove_lines, _RESULT_SCHEMA
    )


def _get_counter_indices(texts: Bytes, num_counters: int) -> np.ndarray:
    """Return each word's counter index, hashing only its first and last eight bytes to avoid a full pass."""
    data = np.pad(
        np.insert(texts.data, texts.bounds[1:], SPACE), 8, constant_values=SPACE
    )
    is_space = is_whitespace(data)
    edges = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
    starts, ends = edges[0::2], edges[1::2]
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    excess_bits = (8 * np.maximum(8 - (ends - starts), 0)).astype(np.uint64)
    hashes = mix64(
        mix64(uint64_view[starts] << excess_bits)
        + (uint64_view[ends - 8] >> excess_bits)
    )
    return (hashes % np.uint64(num_counters)).astype(np.int64)


def _count_words(texts: DataFrame) -> np.ndarray:
    """Count all words in ``COUNTERS`` hash buckets. Each task builds a partial table, and these are summed by block."""
    num_counters = COUNTERS
    block_size = min(COUNTERS, _COUNTERS_PER_BLOCK)

    def encode_blocks(counts: np.ndarray) -> pa.RecordBatch:
        blocks = (
            np.minimum(counts, _MAX_COUNT).astype(np.uint32).reshape(-1, block_size)
        )
        nonzero_blocks = np.flatnonzero(blocks.any(axis=1))
        values = pa.array(
            [blocks[block].tobytes() for block in nonzero_blocks], pa.binary()
        )
        return pa.record_batch({"block": nonzero_blocks, "counts": values})

    def sum_blocks(batches: Batches) -> np.ndarray:
        counts = np.zeros((num_counters // block_size, block_size), np.int64)
        for batch in batches:
            for block, values in zip(column(batch, "block"), column(batch, "counts")):
                counts[block] += np.frombuffer(values, np.uint32)
        return counts.ravel()

    def count_partition(batches: Batches) -> Batches:
        counts = np.zeros(num_counters, np.int64)
        for batch in split_batches_by_bytes(batches, "text", _BATCH_BYTES):
            np.add.at(
                counts, _get_counter_indices(Bytes.of(batch["text"]), num_counters), 1
            )
        yield encode_blocks(counts)

    schema = "block long, counts binary"
    partial_counts = map_batches(
        texts.select("text"), count_partition, schema
    ).repartition("block")
    merged_counts = map_batches(
        partial_counts,
        lambda batches: iter([encode_blocks(sum_blocks(batches))]),
        schema,
    )
    return sum_blocks(merged_counts.toArrow().to_batches()).astype(np.uint32)


def _double_mix_hashes(numbers: np.ndarray) -> np.ndarray:
    """Return signed hashes with all bits well mixed. One round leaves the low bits of nearby inputs correlated."""
    return mix64(mix64(numbers)).view(np.int64)


def _distinct_line_word_pairs(
    line: np.ndarray, word: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (line, word) pairs in sorted order."""
    pairs = np.sort(line << 32 | word)
    pairs = pairs[find_run_offsets(pairs)[:-1]]
    return pairs >> 32, pairs & 0xFFFFFFFF


def _describe_lines(
    batches: Batches, counts: Broadcast, jaccard: JaccardThreshold
) -> Batches:
    for batch in split_batches_by_bytes(batches, "text", _BATCH_BYTES):
        lines = Lines.of(batch["text"])
        words = Words.split(lines.content)
        if not words.bounds[-1]:
            continue
        encoded = words.each().dictionary_encode()
        line = offsets_to_parent_indices(words.bounds)
        word = encoded.indices.to_numpy()
        vocab = Bytes.of(encoded.dictionary)
        hashes = _double_mix_hashes(hash_ranges(vocab.data, vocab.bounds))
        frequencies = counts.value[
            _get_counter_indices(
                Bytes(vocab.data, vocab.bounds[[0, -1]]), len(counts.value)
            )
        ]
        keys = (
            frequencies.astype(np.int64) << _HASH_BITS
            | hashes >> 8 & (1 << _HASH_BITS) - 1
        )
        by_rarity = np.argsort(keys)
        rank = np.empty_like(by_rarity)
        rank[by_rarity] = np.arange(len(rank))
        line, word = _distinct_line_word_pairs(line, rank[word])
        keys, hashes = keys[by_rarity], hashes[by_rarity]
        offsets = find_run_offsets(line)
        starts = offsets[:-1]
        size = np.diff(offsets)
        line = line[offsets[:-1]]
        doc_idx = np.searchsorted(lines.bounds, line, "right") - 1
        sorted_words = Bytes.of(encoded.dictionary.take(by_rarity).take(word))
        low_bits, high_bits = Parities.of(hashes, word, starts)
        prefix_lengths = jaccard.prefix_length(size)
        prefix_keys = keys[word[concat_ranges(starts, prefix_lengths)]]
        yield pa.record_batch(
            {
                "doc_id": column(batch, "doc_id")[doc_idx],
                "line": (line - lines.bounds[doc_idx]).astype(np.int32),
                "words": to_binary_array(
                    sorted_words.data, sorted_words.bounds[offsets]
                ),
                "size": size.astype(np.int32),
                "low_bits": low_bits,
                "high_bits": high_bits,
                "prefix": pa.ListArray.from_arrays(
                    lengths_to_offsets(prefix_lengths).astype(np.int32), prefix_keys
                ),
            }
        )


def _entries(lines: DataFrame) -> DataFrame:
    """Explode each line's prefix into one row per ``word``, with its ``position`` in the prefix."""
    return lines.select("*", F.posexplode("prefix").alias("position", "word")).drop(
        "prefix"
    )


@dataclass(frozen=True)
class _SimilaritySelfJoin:
    """Finds lines of ``texts`` that are similar to an earlier line, using the features from ``_describe_lines``."""

    texts: DataFrame
    jaccard: JaccardThreshold
    group_rows: int
    workspace: Workspace

    def matched(self, lines: DataFrame) -> DataFrame:
        """Return the ``doc_id`` and ``line`` of each near-duplicate line. Rows may be repeated."""
        entries = _entries(lines.withColumn("settled", F.lit(False)))
        group_sizes = self._busy_words(entries)
        if match_dfs := list(self._thin_crowds(entries, group_sizes)):
            matched_lines = reduce(DataFrame.union, match_dfs).withColumn(
                "settled", F.lit(True)
            )
            entries = _entries(
                lines.join(matched_lines, _LINE_KEY, "left").fillna({"settled": False})
            )
            group_sizes = self._busy_words(entries)
        tiles = assign_pair_tiles(
            entries,
            group_sizes,
            ["word"],
            _LINE_KEY,
            self.group_rows,
            settled="settled",
        )
        return reduce(DataFrame.union, match_dfs, self._search(tiles, "tile"))

    def _busy_words(self, entries: DataFrame) -> DataFrame:
        frequent = entries.filter(
            F.col("word") >= min(self.group_rows, _MAX_COUNT) << _HASH_BITS
        )
        group_sizes = frequent.groupBy("word").agg(
            F.count("*").alias("size"), F.count_if("settled").alias("settled")
        )
        return self.workspace.store(group_sizes.filter(F.col("size") > self.group_rows))

    def _thin_crowds(
        self, entries: DataFrame, group_sizes: DataFrame
    ) -> Iterator[DataFrame]:
        """Yield matches within salted splits of skewed groups, re-salting the rest while each pass halves the group."""
        skewed_groups = group_sizes.filter(
            F.col("size") > SKEW_SPLITS * self.group_rows
        )
        while not skewed_groups.isEmpty():
            entries = self.workspace.store(
                join_lookup(entries, skewed_groups.select("word"), ["word"], "semi")
            )
            salted = salt_skewed_groups(
                entries, skewed_groups, ["word"], _LINE_KEY, self.group_rows
            ).drop("parts")
            matches = self.workspace.store(self._search(salted, "part").distinct())
            if matches.isEmpty():
                return
            yield matches
            entries = entries.join(matches, _LINE_KEY, "anti")
            previous_sizes = skewed_groups.select("word", F.col("size").alias("before"))
            skewed_groups = (
                self._busy_words(entries)
                .join(previous_sizes, "word")
                .filter("2 * size <= before")
            )

    def _search(self, entries: DataFrame, split_col: str) -> DataFrame:
        """Return the lines that match an earlier line with the same ``word`` and ``split_col`` value."""
        # A single integer key lets Spark use radix sort. A collision only means that two groups are filtered together.
        groups = entries.withColumn("group", F.xxhash64("word", split_col)).drop(
            "word", split_col
        )
        groups = groups.repartition("group").sortWithinPartitions("group")
        candidates = map_batches(
            groups,
            partial(_generate_candidates, jaccard=self.jaccard),
            _CANDIDATES_SCHEMA,
        )
        candidates = self.workspace.store(candidates.distinct())
        candidates_by_doc = candidates.groupBy("doc_id").agg(
            F.collect_list(F.struct("line", "party")).alias("wanted")
        )
        with_content = map_batches(
            self.texts.join(candidates_by_doc, "doc_id"),
            _extract_candidate_lines,
            f"{_CANDIDATES_SCHEMA}, content binary",
        )
        with_content = with_content.repartition("party").sortWithinPartitions(
            "party", *_LINE_KEY
        )
        return map_batches(
            with_content,
            partial(_verify_candidates, jaccard=self.jaccard),
            "doc_id long, line int",
        )


def _generate_candidates(batches: Batches, jaccard: JaccardThreshold) -> Batches:
    """Yield one candidate set (``party``) per group: unmatched lines and the earlier lines they may match."""
    for batch in rebatch_by_group(batches, ["group"], 1 << 16):
        group = offsets_to_parent_indices(find_run_offsets(column(batch, "group")))
        batch = batch.take(np.argsort(group << 32 | column(batch, "size")))
        size = column(batch, "size").astype(np.int64)
        suffix_length = size - column(batch, "position")
        parities = Parities(column(batch, "low_bits"), column(batch, "high_bits"))
        doc_id, line, already_matched = (
            column(batch, name) for name in (*_LINE_KEY, "settled")
        )
        # Length filter: rows are sorted by size, so each row's possible matches form a contiguous range.
        max_size = np.minimum(jaccard.largest_partner(size), 2**32 - 1)
        range_ends = np.searchsorted(
            group << 32 | size, group << 32 | max_size, "right"
        )
        range_ends[~jaccard.reached(suffix_length, 2 * size)] = 0
        is_candidate = np.zeros(len(size), bool)
        for left, right in iter_neighbour_pairs(range_ends):
            # Positional filter: if this is the pair's rarest shared word, only words from this position on can overlap.
            size_sum = size[left] + size[right]
            viable = jaccard.reached(
                np.minimum(suffix_length[left], suffix_length[right]), size_sum
            )
            left = left[viable]
            right = right[viable]
            size_sum = size_sum[viable]
            viable = jaccard.reached(
                (size_sum - parities.apart(left, right)) // 2, size_sum
            )
            left, right = left[viable], right[viable]
            left_first = np.where(
                doc_id[left] == doc_id[right],
                line[left] < line[right],
                doc_id[left] < doc_id[right],
            )
            needs_check = ~already_matched[np.where(left_first, right, left)]
            is_candidate[left[needs_check]] = is_candidate[right[needs_check]] = True
        if is_candidate.any():
            yield _build_candidate_groups(
                batch.filter(is_candidate), group[is_candidate]
            )


def _build_candidate_groups(
    candidates: pa.RecordBatch, group: np.ndarray
) -> pa.RecordBatch:
    """Key each candidate set by a hash of its members, so lines that share many words are verified only once."""
    members = np.column_stack(
        [column(candidates, "doc_id"), column(candidates, "line")]
    )
    members = members[np.lexsort((members[:, 1], members[:, 0], group))]
    offsets = find_run_offsets(group)
    digests = [
        xxhash.xxh3_128_digest(members[start:end])
        for start, end in zip(offsets[:-1], offsets[1:])
    ]
    return pa.record_batch(
        {
            "party": pa.array(digests).take(offsets_to_parent_indices(offsets)),
            "doc_id": members[:, 0],
            "line": members[:, 1].astype(np.int32),
        }
    )


def _extract_candidate_lines(batches: Batches) -> Batches:
    for batch in split_batches_by_bytes(batches, "text", _BATCH_BYTES // 8):
        lines = Lines.of(batch["text"])
        candidates = batch["wanted"].flatten()
        doc_idx = offsets_to_parent_indices(
            lengths_to_offsets(batch["wanted"].value_lengths().to_numpy())
        )
        line_contents = to_binary_array(lines.content.data, lines.content.bounds)
        yield pa.record_batch(
            {
                "party": candidates.field("party"),
                "doc_id": batch["doc_id"].take(doc_idx),
                "line": candidates.field("line"),
                "content": line_contents.take(
                    lines.bounds[doc_idx] + candidates.field("line").to_numpy()
                ),
            }
        )


def _verify_candidates(batches: Batches, jaccard: JaccardThreshold) -> Batches:
    """Yield the lines that match an earlier line in their candidate set, stopping at each line's first match."""
    for batch in rebatch_by_group(
        split_batches_by_bytes(batches, "content", _BATCH_BYTES), ["party"], 1
    ):
        word_sets = WordSets(batch["content"])
        group_offsets = find_run_offsets(column(batch, "party"))
        earlier = group_offsets[offsets_to_parent_indices(group_offsets)]
        later = np.arange(len(batch))
        matched = np.zeros(len(batch), bool)
        while (active := (earlier < later) & ~matched[later]).any():
            earlier, later = earlier[active], later[active]
            earlier_size = word_sets.sizes[earlier]
            later_size = word_sets.sizes[later]
            size_sum = earlier_size + later_size
            max_overlap = np.minimum(
                np.minimum(earlier_size, later_size),
                (size_sum - word_sets.parities.apart(earlier, later)) // 2,
            )
            if (viable := jaccard.reached(max_overlap, size_sum)).any():
                matched[later[viable]] = jaccard.reached(
                    word_sets.overlap(earlier[viable], later[viable]), size_sum[viable]
                )
            earlier = earlier + 1
        yield batch.select(["doc_id", "line"]).filter(matched)


def _remove_lines(batches: Batches) -> Batches:
    for batch in split_batches_by_bytes(batches, "text", _BATCH_BYTES):
        lines = Lines.of(batch["text"])
        data = lines.content.data
        line_offsets = lines.content.bounds
        should_remove = np.logical_or.reduceat(~is_whitespace(data), line_offsets[:-1])
        doc_idx = offsets_to_parent_indices(
            lengths_to_offsets(batch["kept"].value_lengths().fill_null(0).to_numpy())
        )
        should_remove[lines.bounds[doc_idx] + batch["kept"].flatten().to_numpy()] = (
            False
        )
        removed = np.flatnonzero(should_remove)
        removed_offsets = np.searchsorted(removed, lines.bounds)
        line_numbers = (
            removed - lines.bounds[offsets_to_parent_indices(removed_offsets)]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_lines": np.diff(lines.bounds),
                "n_removed": np.diff(removed_offsets),
                "removed_lines": pa.ListArray.from_arrays(
                    removed_offsets.astype(np.int32), line_numbers.astype(np.int32)
                ),
                "text": Bytes(data, line_offsets[lines.bounds])
                .without(line_offsets[removed], line_offsets[removed + 1])
                .view(pa.string()),
            }
        )
