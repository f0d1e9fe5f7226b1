"""Exact top-k search by inner product, with tiled matrix products."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.llm.arrays import lengths_to_offsets, concat_ranges
from kerbside.llm.steps import deduplicate_by_id, ship_package

SHARD_ROWS = 8192
BLOCK_ROWS = 8192
FAN_IN = 16

_MAX_SCORES_PER_BLOCK = 1 << 20
_INT64_MAX = 2**63 - 1
_MATCH_TYPE = pa.struct([("loss", pa.int64()), ("vec_id", pa.int64())])


def quantise(vector: Column, scale: float) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any component is null or not finite."""
    vector = vector.cast("array<double>")
    all_finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.when(all_finite, F.transform(vector, lambda x: F.floor(x * scale)))


def find_top_k_matches(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    skip_own_id: bool = True,
    shard_rows: int = SHARD_ROWS,
    block_rows: int = BLOCK_ROWS,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Return each query's ``k`` highest inner products as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector`` (see ``quantise``). Candidates are hash-partitioned
    into shards and queries into blocks, and each (block, shard) pair forms a tile of bounded size. Each tile
    keeps ``k`` matches per query, and those lists are merged ``fan_in`` at a time. Nothing is broadcast.

    Ties are broken by the smaller id, and a query with fewer than ``k`` candidates returns them all. Scores
    are exact, but clamped to the range of a long. Shorter vectors are treated as zero-padded. Rows with a null
    id, vector or component are dropped, and duplicate ids keep the smallest vector. Other columns are
    ignored. The result is empty if either input is empty.
    """
    if k < 1 or fan_in < 2:
        raise ValueError("k must be at least 1 and fan_in at least 2")
    ship_package(queries.sparkSession)
    queries = _get_valid_vectors(queries)
    candidates = _get_valid_vectors(candidates)
    num_blocks = max(1, -(-queries.count() // block_rows))
    num_shards = max(1, -(-candidates.count() // shard_rows))
    top_k_df = (
        _replicate_to_tiles(queries, "block", num_blocks, "shard", num_shards)
        .cogroup(
            _replicate_to_tiles(candidates, "shard", num_shards, "block", num_blocks)
        )
        .applyInArrow(
            partial(_search_tile, k=k, skip_own_id=skip_own_id),
            "query_id long, shard int, best array<struct<loss: long, vec_id: long>>",
        )
    )
    while num_shards > 1:
        top_k = F.slice(F.sort_array(F.flatten(F.collect_list("best"))), 1, k)
        top_k_df = top_k_df.groupBy(
            "query_id", F.floor(F.col("shard") / fan_in).alias("shard")
        ).agg(top_k.alias("best"))
        num_shards = -(-num_shards // fan_in)
    return top_k_df.select("query_id", F.posexplode("best")).select(
        "query_id",
        (F.col("pos") + 1).alias("rank"),
        "col.vec_id",
        (-F.col("col.loss")).alias("score"),
    )


def _get_valid_vectors(df: DataFrame) -> DataFrame:
    df = df.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"))
    return deduplicate_by_id(
        df.filter(F.forall("vector", F.isnotnull)), "vec_id", "vector"
    )


def _replicate_to_tiles(
    df: DataFrame,
    partition_col: str,
    num_partitions: int,
    replica_col: str,
    num_replicas: int,
):
    """Hash-partition rows along one axis of the tile grid, replicate them along the other, and group by tile."""
    df = df.withColumn(
        partition_col, F.pmod(F.xxhash64("vec_id"), F.lit(num_partitions)).cast("int")
    )
    df = df.withColumn(
        replica_col, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
    )
    # Tiles are small but compute-heavy, so set the partition count to stop AQE coalescing them by size.
    num_tasks = min(
        num_partitions * num_replicas,
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    return df.repartition(num_tasks, "block", "shard").groupBy("block", "shard")


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=0)), np.int64)
    matrix.flat[concat_ranges(np.arange(len(vectors)) * matrix.shape[1], lengths)] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def _select_exact_dtype(left: np.ndarray, right: np.ndarray) -> type:
    """Return the fastest dtype that computes these inner products without rounding or overflow."""
    max_abs = [
        max(int(matrix.max(initial=0)), -int(matrix.min(initial=0)))
        for matrix in (left, right)
    ]
    bound = max_abs[0] * max_abs[1] * left.shape[1]
    return np.float64 if bound < 2**53 else np.int64 if bound < _INT64_MAX else object


def _search_tile(
    queries: pa.Table, shard: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    if not len(queries) or not len(shard):
        return _build_match_table(
            queries.slice(0, 0), [np.empty(0, np.int64)], [pa.array([], _MATCH_TYPE)]
        )
    shard = shard.sort_by("vec_id")
    query_ids = queries["vec_id"].to_numpy()
    candidate_ids = shard["vec_id"].to_numpy()
    left = _to_matrix(queries["vector"])
    right = _to_matrix(shard["vector"])
    dim = min(left.shape[1], right.shape[1])
    dtype = _select_exact_dtype(left[:, :dim], right[:, :dim])
    left = left[:, :dim].astype(dtype)
    right = right[:, :dim].T.astype(dtype)

    counts, matches = [], []
    chunk_size = max(1, _MAX_SCORES_PER_BLOCK // len(candidate_ids))
    for start in range(0, len(query_ids), chunk_size):
        products = left[start : start + chunk_size] @ right
        losses = -(
            products.clip(-_INT64_MAX, _INT64_MAX) if dtype is object else products
        ).astype(np.int64)
        # Take k + 1 matches in case one of them is the query itself.
        rows, cols = _find_k_smallest(losses, min(k + 1, len(candidate_ids)))
        if skip_own_id:
            not_self = candidate_ids[cols] != query_ids[start + rows]
            rows, cols = rows[not_self], cols[not_self]
        match_counts = np.bincount(rows, minlength=len(losses))
        counts.append(np.minimum(match_counts, k))
        top_k_idx = concat_ranges(lengths_to_offsets(match_counts)[:-1], counts[-1])
        matches.append(
            pa.StructArray.from_arrays(
                [losses[rows, cols][top_k_idx], candidate_ids[cols][top_k_idx]],
                type=_MATCH_TYPE,
            )
        )
    return _build_match_table(queries, counts, matches)


def _find_k_smallest(losses: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of each row's ``k`` smallest values, sorted by value and then column."""
    threshold = np.partition(losses, k - 1, axis=1)[:, k - 1 : k]
    rows, cols = np.nonzero(losses <= threshold)
    order = np.lexsort((losses[rows, cols], rows))
    order = order[
        concat_ranges(
            np.searchsorted(rows, np.arange(len(losses))), np.full(len(losses), k)
        )
    ]
    return rows[order], cols[order]


def _build_match_table(
    queries: pa.Table, counts: list[np.ndarray], matches: list[pa.Array]
) -> pa.Table:
    top_k = pa.ListArray.from_arrays(
        lengths_to_offsets(np.concatenate(counts)).astype(np.int32),
        pa.concat_arrays(matches),
    )
    return pa.table(
        {"query_id": queries["vec_id"], "shard": queries["shard"], "best": top_k}
    )
