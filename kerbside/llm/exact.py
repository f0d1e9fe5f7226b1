"""Sort-based exact deduplication of documents."""

from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.llm.arrays import column
from kerbside.llm.steps import (
    Batches,
    persist_result,
    map_batches,
    scratch,
    prepare_texts,
    drop_docs_by_id,
)

SPLITTER_BYTES = 32

_RUNS_SCHEMA = "doc_id long, run_id long, edge_text binary, digest binary"


def normalise_whitespace(text: Column) -> Column:
    """Collapse whitespace runs to one space and treat null as empty. Single spaces need no replacement."""
    return F.regexp_replace(
        F.coalesce(text, F.lit("")),
        r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+",
        " ",
    )


def find_exact_duplicates(docs: DataFrame, with_digest: bool = False) -> DataFrame:
    """Group documents whose texts are identical after whitespace normalisation.

    Returns ``doc_id``, ``keep_id`` (the group's smallest id), ``group_size`` and ``kept`` for every
    document. Spark range-partitions the normalised bytes and sorts each partition, spilling as needed.
    Identical texts are then adjacent and are compared in full, so hash collisions cannot affect the result.

    The partition key is a text prefix with the hash and id as tie-breakers, which keeps Spark's boundary
    sample small and spreads a large duplicate group across partitions. Runs at partition boundaries are
    merged afterwards. Texts are never truncated for sorting or comparison. ``with_digest`` adds the
    ``text_sha256`` of the normalised text, computed in the sorted pass once per run of identical texts.

    Null and empty texts are equal. Rows with a null id are skipped, rows that share an id count as one
    document (see ``prepare_texts``), other columns are ignored, and empty input gives empty output.
    """
    content = F.col("content")
    sorted_docs = (
        prepare_texts(docs)
        .select(
            "doc_id",
            normalise_whitespace(F.col("text")).cast("binary").alias("content"),
        )
        .withColumns(
            {
                "head": F.substring(content, 1, SPLITTER_BYTES),
                "tie": F.xxhash64(content),
            }
        )
        .repartitionByRange("head", "tie", "doc_id")
        .sortWithinPartitions("head", "tie", "content", "doc_id")
        .select("doc_id", "tie", "content")
    )
    with scratch(docs.sparkSession) as workspace:
        labelled = workspace.store(
            map_batches(
                sorted_docs, partial(_label_runs, with_digest=with_digest), _RUNS_SCHEMA
            )
        )
        boundary_runs = labelled.filter(F.col("edge_text").isNotNull()).select(
            "run_id", "edge_text"
        )
        runs = (
            labelled.groupBy("run_id")
            .agg(F.count("doc_id").alias("size"))
            .join(boundary_runs, "run_id", "left")
        )
        # Skew is bounded: a group has at most one run per partition, and a run never exceeds its partition.
        group_window = Window.partitionBy(
            "edge_text", F.when(F.col("edge_text").isNull(), F.col("run_id"))
        )
        groups = runs.select(
            "run_id",
            F.min("run_id").over(group_window).alias("keep_id"),
            F.sum("size").over(group_window).alias("group_size"),
        )
        members = labelled.filter(F.col("doc_id").isNotNull()).join(groups, "run_id")
        is_kept = (F.col("doc_id") == F.col("keep_id")).alias("kept")
        digest_cols = (
            [F.lower(F.hex("digest")).alias("text_sha256")] if with_digest else []
        )
        return persist_result(
            members.select("doc_id", "keep_id", "group_size", is_kept, *digest_cols)
        )


def drop_copies(docs: DataFrame) -> DataFrame:
    """Drop the duplicates identified by ``find_exact_duplicates``, leaving all columns unchanged."""
    return drop_docs_by_id(docs, find_exact_duplicates(docs).filter(~F.col("kept")))


def _compute_digests(texts: pa.Array, is_run_start: np.ndarray) -> pa.Array:
    """Return the SHA-256 of each text, hashing only the first row and the start of each run."""
    needs_hash = np.concatenate([[True], is_run_start[1:]])
    return pa.array(
        [sha256(text).digest() for text in texts.filter(needs_hash).to_pylist()]
    ).take(np.cumsum(needs_hash) - 1)


def _label_runs(batches: Batches, with_digest: bool = False) -> Batches:
    """Label each row of a sorted partition with the first id in its run of identical texts.

    Runs with the same hash as the partition's first or last row may continue in another partition.
    Each of these emits an extra row with its text and a null ``doc_id``.
    """
    last_text, last_run_id, first_hash = None, 0, None
    leading_runs, trailing_runs = [], []
    for batch in filter(len, batches):
        ids, hashes, texts = (
            column(batch, "doc_id"),
            column(batch, "tie"),
            batch["content"],
        )
        is_run_start = np.empty(len(ids), bool)
        is_run_start[0] = texts[0].as_py() != last_text
        is_run_start[1:] = pc.not_equal(texts[1:], texts[:-1]).to_numpy(
            zero_copy_only=False
        )
        run_ids = np.concatenate([[last_run_id], ids[is_run_start]])[
            np.cumsum(is_run_start)
        ]
        nulls = pa.nulls(len(ids), pa.binary())
        digests = _compute_digests(texts, is_run_start) if with_digest else nulls
        yield pa.record_batch(
            {"doc_id": ids, "run_id": run_ids, "edge_text": nulls, "digest": digests}
        )

        first_hash = hashes[0] if first_hash is None else first_hash
        trailing_runs = [run for run in trailing_runs if run[0] == hashes[-1]]
        for row in np.flatnonzero(
            is_run_start & ((hashes == first_hash) | (hashes == hashes[-1]))
        ):
            (leading_runs if hashes[row] == first_hash else trailing_runs).append(
                (hashes[row], ids[row], texts[row].as_py())
            )
        last_text = texts[-1].as_py()
        last_run_id = run_ids[-1]
    if boundary_runs := leading_runs + trailing_runs:
        _, run_ids, texts = zip(*boundary_runs)
        yield pa.record_batch(
            {
                "doc_id": pa.nulls(len(boundary_runs), pa.int64()),
                "run_id": np.array(run_ids),
                "edge_text": pa.array(texts),
                "digest": pa.nulls(len(boundary_runs), pa.binary()),
            }
        )
