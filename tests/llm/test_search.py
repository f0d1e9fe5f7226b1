import random
from operator import mul

import pytest
from pyspark.sql import functions as F

from kerbside.llm.search import quantise, find_top_k_matches


def vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, vector array<long>").withColumn(
        "shard", F.lit("clash")
    )


def reference_top_k(queries, candidates, k: int) -> list[tuple]:
    expected = []
    for query_id, query in queries:
        ranked = sorted(
            (-sum(map(mul, query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        )
        expected += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return sorted(expected)


def found(*args, **kwargs) -> list[tuple]:
    return sorted(map(tuple, find_top_k_matches(*args, **kwargs).collect()))


@pytest.mark.parametrize(
    "largest", [2, 2**29], ids=["many ties", "too large for doubles"]
)
@pytest.mark.parametrize(
    "tiles",
    [{}, {"shard_rows": 6, "block_rows": 7, "fan_in": 4}],
    ids=["one tile", "merge tree"],
)
def test_top_k_matches_brute_force(spark, largest, tiles):
    rng = random.Random(largest)
    ids = rng.sample(range(-99, 999), 150)
    rows = [
        (vec_id, [rng.randint(-largest, largest) for _ in range(6)]) for vec_id in ids
    ]
    rows += [(1000 + i, rows[0][1]) for i in range(50)]
    queries = rows[::10]
    assert found(
        vectors(spark, queries), vectors(spark, rows), 10, **tiles
    ) == reference_top_k(queries, rows, 10)


def test_handles_edge_case_vectors_duplicate_ids_and_fewer_than_k_candidates(spark):
    valid_rows = [(1, [1, 2, 3]), (2, [4]), (3, []), (4, [1] * 5000)]
    vectors_df = vectors(
        spark,
        [*valid_rows, valid_rows[0], (2, [9]), (5, None), (6, [1, None]), (None, [1])],
    )
    assert found(vectors_df, vectors_df) == reference_top_k(valid_rows, valid_rows, 10)


def test_scores_are_clamped_to_long_range(spark):
    vectors_df = vectors(spark, [(1, [2**62]), (2, [2**62]), (3, [-(2**63)])])
    matches = found(vectors_df.filter("vec_id = 1"), vectors_df, skip_own_id=False)
    assert matches == [(1, 1, 1, 2**63 - 1), (1, 2, 2, 2**63 - 1), (1, 3, 3, 1 - 2**63)]


def test_returns_no_matches_for_empty_input_or_self_only_candidate(spark):
    single_df = vectors(spark, [(1, [1])])
    empty_df = vectors(spark, [])
    assert (
        found(single_df, empty_df)
        == found(empty_df, single_df)
        == found(single_df, single_df)
        == []
    )


def test_quantise_floors_values_and_returns_null_for_non_finite_vectors(spark):
    rows = [
        ([0.5, -0.0001],),
        ([float("nan")],),
        ([float("-inf")],),
        ([None],),
        (None,),
    ]
    quantised_df = spark.createDataFrame(rows, "x array<float>").select(
        quantise(F.col("x"), 1024)
    )
    assert [row[0] for row in quantised_df.collect()] == [
        [512, -1],
        None,
        None,
        None,
        None,
    ]
