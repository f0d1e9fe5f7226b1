"""Audit the overlap between chained filters and what each one removes under every ordering.

The removals attributed to a filter depend on which filters ran before it. Every ordering can be derived
from one small table: the number of documents removed by each coalition (subset) of filters. Documents are
therefore aggregated once, by the set of filters they fail, and all metrics are computed from one row per
corpus segment. A set of filters is encoded as a bitmask with bit ``i`` set for filter ``i``.
"""

import json
from collections.abc import Mapping
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.predicates import is_true
from kerbside.llm.filters import FILTERS, flag_documents
from kerbside.llm.shapley import shapley_weights

MAX_FILTERS = 7

_STEPS_SCHEMA = "array<struct<filter_order: string, step: int, number: int, earlier: int, so_far: int>>"


def audit_filters(
    df: DataFrame,
    failures: Mapping[str, Column],
    part: Column,
    losses: Mapping[str, Column] | None = None,
    weight: Column | None = None,
) -> DataFrame:
    """Return metrics per ``part``, ``filter_order`` and ``step`` for every permutation of the filters.

    ``failures`` maps each filter's one-letter code to its failure condition, and ``filter_order`` lists
    the codes in the order applied. The counts are ``kept`` (rows remaining after the step), ``removed``
    (rows removed by the step), ``redundant`` (rows that fail its filter but were already removed),
    ``unique_fails`` (rows that fail only this filter) and ``shapley`` (the filter's ``removed`` summed over
    all permutations, i.e. its Shapley value times the number of permutations). Each entry in ``losses``
    adds a count of the rows removed by the step that match its condition. ``weight`` defaults to 1 per row.

    Null conditions are treated as false, and a null ``part`` forms its own group. Zero counts are included,
    but empty input gives empty output. Each task shuffles at most one row per ``part`` and set of filters.
    """
    filter_codes, losses = list(failures), losses or {}
    if not 1 <= len(filter_codes) <= MAX_FILTERS or any(
        len(code) != 1 for code in filter_codes
    ):
        raise ValueError(f"name from 1 to {MAX_FILTERS} filters, each by one letter")
    full_mask = (1 << len(filter_codes)) - 1
    filter_index = F.col("number")
    filter_mask = F.col("so_far") - F.col("earlier")

    def removed_by(coalition: Column | int, metric_index: int = 0) -> Column:
        return F.col("removals")[metric_index][coalition]

    def removed_at_step(metric_index: int = 0) -> Column:
        return removed_by(F.col("so_far"), metric_index) - removed_by(
            F.col("earlier"), metric_index
        )

    weight = F.lit(1) if weight is None else weight
    metrics = [weight, *(F.when(condition, weight) for condition in losses.values())]
    part_stats = _count_coalition_removals(df, list(failures.values()), part, metrics)
    part_stats = part_stats.withColumn(
        "shapley", _shapley_sums(F.col("removals")[0], len(filter_codes))
    )
    return part_stats.select(
        "*", F.inline(_build_permutation_steps(filter_codes))
    ).select(
        "part",
        "filter_order",
        "step",
        (F.col("total") - removed_by(F.col("so_far"))).alias("kept"),
        removed_at_step().alias("removed"),
        (removed_by(filter_mask) - removed_at_step()).alias("redundant"),
        (removed_by(full_mask) - removed_by(full_mask - filter_mask)).alias(
            "unique_fails"
        ),
        *(
            removed_at_step(metric_index).alias(name)
            for metric_index, name in enumerate(losses, start=1)
        ),
        F.col("shapley")[filter_index].alias("shapley"),
    )


def audit_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Run ``audit_filters`` per source on the five ``flag_documents`` filters, coded A to E.

    ``good_lost`` and ``toxic_lost`` count removed documents whose ``quality`` or ``toxic`` value in
    ``labels`` is 1. One matching label row per id is enough; other values, nulls and unknown ids are
    ignored. Duplicates are detected across all documents, regardless of source or the other filters.

    Null texts and sources are treated as empty strings, and texts are never truncated. Every row of
    ``docs`` is counted, including repeated rows and null ids. Among identical texts, no row that ties for
    the smallest id is flagged as a duplicate. Other columns are ignored, and empty input gives empty output.
    """
    label_flags = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.bool_or(F.col("quality") == 1).alias("good"),
        F.bool_or(F.col("toxic") == 1).alias("toxic"),
    )
    return audit_filters(
        flag_documents(docs).join(label_flags, "doc_id", "left"),
        failures=dict(zip("ABCDE", map(F.col, FILTERS))),
        part=F.coalesce(F.col("source").cast("string"), F.lit("")),
        losses={"good_lost": F.col("good"), "toxic_lost": F.col("toxic")},
        weight=F.col("rows"),
    )


def _count_coalition_removals(
    df: DataFrame, failures: list[Column], part: Column, metrics: list[Column]
) -> DataFrame:
    """Aggregate the first metric's ``total`` and the ``removals[metric][coalition]`` matrix per ``part``."""
    failure_mask = sum(
        is_true(failure).cast("int") * (1 << i) for i, failure in enumerate(failures)
    )
    sums = F.array(
        *(F.coalesce(F.sum(metric), F.lit(0)).cast("long") for metric in metrics)
    )
    cells = df.groupBy(part.alias("part"), failure_mask.alias("failed")).agg(
        sums.alias("sums")
    )
    part_stats = cells.groupBy("part").agg(
        F.sum(F.col("sums")[0]).alias("total"),
        F.collect_list(F.struct("failed", "sums")).alias("cells"),
    )

    def removed_by(coalition: Column, metric_index: Column) -> Column:
        matching_cells = F.filter(
            "cells", lambda cell: cell["failed"].bitwiseAND(coalition) != 0
        )
        return _array_sum(
            F.transform(matching_cells, lambda cell: cell["sums"][metric_index])
        )

    coalitions, metric_indices = (
        F.sequence(F.lit(0), F.lit(count - 1))
        for count in (1 << len(failures), len(metrics))
    )
    removals = F.transform(
        metric_indices,
        lambda i: F.transform(coalitions, lambda mask: removed_by(mask, i)),
    )
    return part_stats.select("part", "total", removals.alias("removals"))


def _shapley_sums(coalition_values: Column, num_filters: int) -> Column:
    """Compute each filter's Shapley value, scaled by the number of permutations so all weights are integers."""
    weights = [
        [int(weight * factorial(num_filters)) for weight in row]
        for row in shapley_weights(num_filters)
    ]
    weights = F.from_json(F.lit(json.dumps(weights)), "array<array<long>>")
    return F.transform(
        weights,
        lambda row: _array_sum(F.zip_with(row, coalition_values, lambda w, x: w * x)),
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)


def _build_permutation_steps(filter_codes: list[str]) -> Column:
    """Build a literal array of all permutation steps, each with its filter index and the bitmasks before and after."""
    steps = []
    for order in permutations(range(len(filter_codes))):
        name = "".join(filter_codes[index] for index in order)
        before_mask = 0
        for step, index in enumerate(order, start=1):
            after_mask = before_mask | 1 << index
            steps.append(
                {
                    "filter_order": name,
                    "step": step,
                    "number": index,
                    "earlier": before_mask,
                    "so_far": after_mask,
                }
            )
            before_mask = after_mask
    return F.from_json(F.lit(json.dumps(steps)), _STEPS_SCHEMA)
