"""Packing of tokenised documents into training sequences using sum-of-squares bin packing.

See Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing".
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.llm.arrays import split_batches_by_bytes
from kerbside.llm.steps import Batches, map_batches
from kerbside.llm.tokens import ID_TYPE, load_default_tokenizer, encoder_for

_BATCH_BYTES = 1 << 21
_PIECES_SCHEMA = pa.schema(
    [
        *(
            (name, pa.int64())
            for name in (
                "doc_id",
                "start",
                "length",
                "doc_tokens",
                "sequence_id",
                "offset",
            )
        ),
        ("ids", pa.binary()),
    ]
)


class Piece(NamedTuple):
    """A contiguous span of token ids from one document."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // ID_TYPE.itemsize

    def part(self, start: int, end: int) -> "Piece":
        ids = self.ids[start * ID_TYPE.itemsize : end * ID_TYPE.itemsize]
        return self._replace(start=self.start + start, ids=ids)


Window = list[Piece]


class SequencePacker:
    """Online bin packer that keeps open context windows (bins) evenly distributed across fill levels."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.open_at = np.zeros(capacity + 1, np.int32)
        self._windows: dict[int, list[Window]] = defaultdict(list)

    def best_level(self, length: int) -> int:
        """Return the fill level (0 for a new window) minimising the sum of squared counts. Ties go to the fullest."""
        open_counts = self.open_at[: self.capacity - length + 1]
        cost_delta = 2 * (self.open_at[length:] - open_counts) + 2
        # Empty and full windows are excluded from the sum.
        cost_delta[0] -= 1
        cost_delta[-1] -= 1
        cost_delta[1:][open_counts[1:] == 0] = np.iinfo(np.int32).max
        return len(cost_delta) - 1 - int(cost_delta[::-1].argmin())

    def add(self, document: Piece) -> Iterator[Window]:
        """Pack a document, splitting it only if it exceeds the capacity, and yield any completed windows."""
        for start in range(0, document.length, self.capacity):
            piece = document.part(start, start + self.capacity)
            level = self.best_level(piece.length)
            window = [*self._take(level), piece] if level else [piece]
            level += piece.length
            if level == self.capacity:
                yield window
            else:
                self._windows[level].append(window)
                self.open_at[level] += 1

    def close(self) -> Iterator[Window]:
        """Flush the open windows, splitting the emptiest to fill the fullest. The last may be only partly filled."""
        levels = np.repeat(np.arange(self.capacity + 1), self.open_at).tolist()
        windows = [self._take(level) for level in levels]
        pending: list[Piece] = []
        emptiest_idx = 0
        while emptiest_idx < len(windows) or pending:
            window = windows.pop() if emptiest_idx < len(windows) else []
            free_space = self.capacity - sum(piece.length for piece in window)
            while free_space and (pending or emptiest_idx < len(windows)):
                if not pending:
                    pending = windows[emptiest_idx]
                    emptiest_idx = emptiest_idx + 1
                piece = pending.pop()
                if piece.length > free_space:
                    pending.append(piece.part(free_space, piece.length))
                    piece = piece.part(0, free_space)
                window.append(piece)
                free_space -= piece.length
            yield window

    def _take(self, level: int) -> Window:
        self.open_at[level] -= 1
        return self._windows[level].pop()


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    sequence_length: int = 2048,
    end_id: int = 1,
) -> DataFrame:
    """Tokenise the documents, append ``end_id`` to each, and pack them into sequences.

    Returns one row per piece: ``doc_id``, ``start`` and ``length`` within the document's ``doc_tokens``
    tokens, ``sequence_id``, ``offset`` in that sequence, and the ``ids`` as little-endian unsigned 32-bit
    integers. Each task packs its own partition in one pass, so there is no shuffle and a failed task can
    simply be retried. Every sequence except a task's last is full. Sequence ids are unique but not
    consecutive. A task buffers the token ids of its open windows, which at worst is its whole partition.

    Null or empty text produces only ``end_id``, long text spans as many sequences as needed, and invalid
    UTF-8 is replaced with U+FFFD. Every row is packed, including duplicates and rows with a null id. Other
    columns are ignored, and empty input produces empty output. ``tokenizer_file`` is a ``tokenizers``
    file that only needs to be readable by the calling process.
    """
    if sequence_length < 1:
        raise ValueError("a sequence must hold at least one token")
    tokenizer_json = Path(tokenizer_file or load_default_tokenizer()).read_text(
        encoding="utf-8"
    )
    pack = partial(
        _pack_partition,
        tokenizer=docs.sparkSession.sparkContext.broadcast(tokenizer_json),
        capacity=sequence_length,
        end_id=end_id,
    )
    schema = ", ".join(
        f"{field.name} {'binary' if field.name == 'ids' else 'long'}"
        for field in _PIECES_SCHEMA
    )
    texts = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    return map_batches(texts, pack, schema)


def assemble_sequences(pieces: DataFrame, sequence_length: int = 2048) -> DataFrame:
    """Concatenate pieces into one row per sequence, with its ``ids`` and the start ``offsets`` of its pieces.

    Short sequences are zero-padded unless their ``length`` is a power of two.
    """
    padded_length = (
        F.when(F.bit_count("length") == 1, F.col("length"))
        .otherwise(sequence_length)
        .cast("int")
    )
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    ids = F.aggregate(F.col("pieces.ids"), F.lit(b""), lambda acc, x: F.concat(acc, x))
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"), F.sum("length").alias("length"))
        .select(
            "sequence_id",
            "length",
            F.col("pieces.offset").alias("offsets"),
            F.rpad(ids, padded_length * ID_TYPE.itemsize, F.lit(b"\0")).alias("ids"),
        )
    )


def _pack_partition(
    batches: Batches, tokenizer: Broadcast, capacity: int, end_id: int
) -> Batches:
    encoder = encoder_for(tokenizer.value)
    packer = SequencePacker(capacity)
    end_id_bytes = np.array([end_id], ID_TYPE).tobytes()
    first_sequence_id = TaskContext.get().partitionId() << 32
    sequence_ids = iter(range(first_sequence_id, first_sequence_id + (1 << 32)))
    for batch in split_batches_by_bytes(batches, "text", _BATCH_BYTES):
        full_windows = []
        for doc_id, ids in zip(
            batch["doc_id"].to_pylist(), encoder.encode(batch["text"])
        ):
            full_windows += packer.add(
                Piece(doc_id, 0, len(ids) // ID_TYPE.itemsize + 1, ids + end_id_bytes)
            )
        yield _rows(full_windows, sequence_ids)
    yield _rows(packer.close(), sequence_ids)


def _rows(windows: Iterable[Window], sequence_ids: Iterator[int]) -> pa.RecordBatch:
    rows = []
    for window, sequence_id in zip(windows, sequence_ids):
        offset = 0
        for piece in window:
            rows.append(
                (
                    piece.doc_id,
                    piece.start,
                    piece.length,
                    piece.doc_tokens,
                    sequence_id,
                    offset,
                    piece.ids,
                )
            )
            offset += piece.length
    return pa.record_batch(
        list(zip(*rows)) or [[]] * len(_PIECES_SCHEMA), schema=_PIECES_SCHEMA
    )
