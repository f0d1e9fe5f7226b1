"""Tests that hot keys are salted, text is not shuffled unnecessarily, and scratch data is cleaned up."""

from collections import defaultdict
from itertools import combinations
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from kerbside.llm import language, mixing, packing, plans, search, steps
from kerbside.llm.skew import assign_pair_tiles, salted_join
from tests.test_scaling import get_plan_field, get_physical_plan


@pytest.fixture
def skewed(spark):
    """Return 300 rows, a third of which share one hot key, and the row count per key."""
    df = spark.range(300).withColumn(
        "key", F.when(F.col("id") < 100, -1).otherwise(F.col("id") % 50)
    )
    return df, df.groupBy("key").agg(F.count("*").alias("size"))


def test_salted_join_preserves_rows_and_salts_only_hot_key(skewed):
    joined_df = salted_join(*skewed, "key", ["id"], limit=10)
    bucket_counts = joined_df.groupBy("key", "part").count().collect()
    assert sorted(row.id for row in joined_df.collect()) == list(range(300))
    assert len(bucket_counts) == 60 and max(row["count"] for row in bucket_counts) <= 20


def test_bounded_tiles_cover_all_pairs_within_a_group(skewed):
    tiles = defaultdict(list)
    for row in assign_pair_tiles(*skewed, ["key"], ["id"], limit=10).collect():
        tiles[row.key, row.tile].append(row.id)
    covered_pairs = {
        pair for members in tiles.values() for pair in combinations(sorted(members), 2)
    }
    assert (
        len(covered_pairs) == 100 * 99 // 2 + 50 * 6
        and max(map(len, tiles.values())) <= 35
    )


@pytest.mark.parametrize("open_rows, most_copies", [(0, 100), (4, 140), (25, 560)])
def test_tiles_cover_unresolved_pairs_with_bounded_replication(
    skewed, open_rows, most_copies
):
    df = skewed[0].withColumn("done", F.col("id") >= open_rows)
    sizes_df = df.groupBy("key").agg(
        F.count("*").alias("size"), F.count_if("done").alias("done")
    )
    tiles = defaultdict(list)
    for row in (
        assign_pair_tiles(df, sizes_df, ["key"], ["id"], limit=10, settled="done")
        .filter("key = -1")
        .collect()
    ):
        tiles[row.tile].append(row.id)
    covered_pairs = {
        pair for members in tiles.values() for pair in combinations(sorted(members), 2)
    }
    assert {
        pair for pair in combinations(range(100), 2) if pair[0] < open_rows
    } <= covered_pairs
    assert 100 <= sum(map(len, tiles.values())) <= most_copies


def test_language_id_mixing_and_packing_do_not_shuffle_text(spark, corpus_data):
    docs_df = plans.read_documents(spark, corpus_data)
    model = language.LanguageModel.untrained(("aa", "bb"), np.random.default_rng(0))
    filtered_df = language.filter_by_language(docs_df, model)
    packed_df = packing.pack_documents(docs_df)
    for df in (
        filtered_df,
        mixing.mix_sources(docs_df, plans.SOURCE_WEIGHTS),
        packed_df,
    ):
        assert "partitioning" not in get_physical_plan(df, "simple")
    assert get_physical_plan(filtered_df, "simple").count("ArrowEvalPython") == 1
    assert (
        get_plan_field(get_physical_plan(packed_df), "ReadSchema")
        == "struct<doc_id:bigint,text:string>"
    )


def test_search_plan_has_no_join_or_broadcast(spark):
    vectors_df = spark.range(40).select(
        F.col("id").alias("vec_id"), F.array("id").alias("vector")
    )
    plan = get_physical_plan(
        search.find_top_k_matches(vectors_df, vectors_df, shard_rows=2, fan_in=4),
        "simple",
    )
    assert (
        "Join" not in plan
        and "Broadcast" not in plan
        and plan.count("partial_collect_list") == 3
    )


def test_scratch_cleans_up_on_failure_and_keeps_persisted_results(spark):
    original_conf = spark.conf.get(steps._SHUFFLE_CLEANUP_CONF)
    with pytest.raises(InterruptedError), steps.scratch(spark) as workspace:
        result_df = steps.persist_result(workspace.store(spark.range(5).repartition(2)))
        assert Path(workspace.path()).exists()
        raise InterruptedError
    assert not Path(workspace.path()).exists() and result_df.count() == 5
    assert spark.conf.get(steps._SHUFFLE_CLEANUP_CONF) == original_conf
