"""Distributed connected components using iterative graph contraction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.llm.skew import ROWS_PER_PART, salted_join
from kerbside.sources.workspace import Workspace


def connected_components(
    edges: DataFrame, workspace: Workspace, part_rows: int = ROWS_PER_PART
) -> DataFrame:
    """Label each ``node`` in the edges ``(a, b)`` with its ``component``, the smallest reachable node.

    Each iteration maps every node to the lowest-hash node among itself and its neighbours, then relabels
    the edges. The hash is reseeded per iteration, so even a long chain shrinks by a constant fraction each
    time. Contraction creates high-degree nodes, so an iteration uses salted joins if any node has more than
    ``part_rows`` edges. Iterations are materialised in ``workspace``, which the result reads from.
    """
    mappings = []
    while not edges.isEmpty():
        mapping = workspace.store(_choose_targets(edges, seed=len(mappings)))
        is_skewed = not mapping.filter(F.col("size") > part_rows).isEmpty()
        mappings.append((mapping.drop("size"), is_skewed))
        relabelled = (
            _relabel_edges_salted(edges, mapping, part_rows)
            if is_skewed
            else _relabel_edges(edges, mapping.drop("size"))
        )
        relabelled = relabelled.filter("x != y").select(
            F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")
        )
        edges = workspace.store(relabelled.distinct())
    if not mappings:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))

    # Compose the mappings in reverse order. A target with no later mapping is the root of its component.
    roots = mappings[-1][0].toDF("node", "root")
    for mapping, is_skewed in reversed(mappings[:-1]):
        target_roots = roots.toDF("target", "root")
        if is_skewed:
            targets = (
                mapping.groupBy("target")
                .agg(F.count("*").alias("size"))
                .join(target_roots, "target", "left")
            )
            roots = salted_join(
                mapping, workspace.store(targets), "target", ["node"], part_rows
            )
        else:
            roots = mapping.join(target_roots, "target", "left")
        roots = roots.select("node", F.coalesce("root", "target").alias("root"))
    roots = workspace.store(roots)
    components = roots.groupBy("root").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return salted_join(
        roots, workspace.store(components), "root", ["node"], part_rows
    ).select("node", "component")


def _choose_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Return each ``node`` with its contraction ``target`` and its degree as ``size``."""
    symmetric_edges = edges.select("a", "b").union(edges.select("b", "a"))
    a_is_lower = F.xxhash64("a", F.lit(seed)) < F.xxhash64("b", F.lit(seed))
    candidates = symmetric_edges.select(
        F.col("a").alias("node"),
        F.when(a_is_lower, F.col("a")).otherwise(F.col("b")).alias("to"),
    )
    target = F.min_by("to", F.xxhash64("to", F.lit(seed)))
    return candidates.groupBy("node").agg(
        target.alias("target"), F.count("*").alias("size")
    )


def _relabel_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Replace the endpoints of each edge with their targets, ``x`` and ``y``."""
    return (
        edges.join(mapping.toDF("a", "x"), "a")
        .join(mapping.toDF("b", "y"), "b")
        .select("x", "y")
    )


def _relabel_edges_salted(
    edges: DataFrame, mapping: DataFrame, part_rows: int
) -> DataFrame:
    """Like ``_relabel_edges``, but salt the joins to spread a high-degree node's edges across tasks."""
    endpoints = edges.select(F.col("a").alias("node"), "b")
    endpoints = salted_join(endpoints, mapping, "node", ["b"], part_rows).select(
        F.col("target").alias("x"), F.col("b").alias("node")
    )
    # Deduplicate first: many edges to a high-degree node may now be identical and would get the same salt.
    return salted_join(endpoints.distinct(), mapping, "node", ["x"], part_rows).select(
        "x", F.col("target").alias("y")
    )
