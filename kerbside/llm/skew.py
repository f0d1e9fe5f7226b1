"""Salting for skewed groups that are too large for one task. No rows are dropped."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.operators.joins import join_lookup

ROWS_PER_PART = 100_000


def _num_salts(size: Column, limit: int) -> Column:
    return F.ceil(size / limit).cast("int")


def _hash_salt(id_cols: Sequence[str], num_salts: Column) -> Column:
    return F.pmod(F.xxhash64(*id_cols), num_salts).cast("int")


def salt_skewed_groups(
    df: DataFrame,
    group_sizes: DataFrame,
    keys: Sequence[str],
    id_cols: Sequence[str],
    limit: int,
) -> DataFrame:
    """Add a salt (``part``) and the group's salt count (``parts``), with at most about ``limit`` rows per salt.

    ``group_sizes`` is a materialised table that must include the ``size`` of every group over ``limit`` rows.
    Those groups are salted by a hash of ``id_cols``. All other groups get a single salt.
    """
    skewed_groups = group_sizes.filter(F.col("size") > limit).select(
        *keys, _num_salts(F.col("size"), limit).alias("parts")
    )
    df = join_lookup(df, skewed_groups, keys).fillna({"parts": 1})
    return df.withColumn("part", _hash_salt(id_cols, F.col("parts")))


def salted_join(
    df: DataFrame,
    groups: DataFrame,
    key: str,
    id_cols: Sequence[str],
    limit: int = ROWS_PER_PART,
) -> DataFrame:
    """Inner join ``df`` to ``groups``, a materialised table with one row per ``key`` and that group's ``size``.

    Only groups over ``limit`` rows are salted (see ``salt_skewed_groups``) and have their ``groups`` row replicated.
    """
    replicated_df = groups.withColumn(
        "part", F.explode(F.sequence(F.lit(0), _num_salts(F.col("size"), limit) - 1))
    )
    return salt_skewed_groups(df, groups, [key], id_cols, limit).join(
        replicated_df, [key, "part"]
    )


def assign_pair_tiles(
    df: DataFrame,
    group_sizes: DataFrame,
    keys: Sequence[str],
    id_cols: Sequence[str],
    limit: int,
    settled: str | None = None,
) -> DataFrame:
    """Replicate rows so that every pair in a group shares a ``tile`` of at most about ``2 * limit`` rows.

    Skewed groups are salted as in ``salt_skewed_groups``, and each pair of salts is a tile. ``settled`` names
    a boolean column in ``df``, and its count in ``group_sizes``, marking rows that need not be compared with
    each other. Those rows get separate salts, so if a group's open (unsettled) rows fit in one salt, its
    tile count is linear rather than quadratic in the number of salts.
    """
    is_settled, settled_count = (
        (F.col(settled), F.col(settled)) if settled else (F.lit(False), F.lit(0))
    )
    skewed_groups = group_sizes.filter(F.col("size") > limit).select(
        *keys,
        F.greatest(_num_salts(F.col("size") - settled_count, limit), F.lit(1)).alias(
            "open_parts"
        ),
        _num_salts(settled_count, limit).alias("settled_parts"),
    )
    salted_df = join_lookup(df, skewed_groups, keys).fillna(
        {"open_parts": 1, "settled_parts": 0}
    )
    num_open_salts = F.col("open_parts")
    num_settled_salts = F.col("settled_parts")
    step = F.col("step")
    has_settled_salt = is_settled & (num_settled_salts > 0)
    num_salts = num_open_salts + num_settled_salts
    salt = F.when(
        has_settled_salt, num_open_salts + _hash_salt(id_cols, num_settled_salts)
    ).otherwise(_hash_salt(id_cols, num_open_salts))
    # Replicate an open row once for every other salt, and a settled row once for every open salt.
    num_replicas = F.when(has_settled_salt, num_open_salts).otherwise(
        F.greatest(num_salts - 1, F.lit(1))
    )
    salted_df = salted_df.withColumn("part", salt).withColumn(
        "step", F.explode(F.sequence(F.lit(1), num_replicas))
    )
    other_salt = F.when(has_settled_salt, step - 1).otherwise(
        (F.col("part") + step) % num_salts
    )
    tile = F.least("part", other_salt).cast("long") * num_salts + F.greatest(
        "part", other_salt
    )
    return salted_df.select(*df.columns, tile.alias("tile"))
