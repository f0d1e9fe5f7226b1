"""Iterative algorithms on a directed graph held in DataFrames.

Edges have the columns ``source`` and ``target``. Each pass joins and aggregates, then checkpoints its
result to the workspace, so losing an executor costs at most one pass.
"""

import math
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside.operators.summaries import stack_rows
from kerbside.sources.workspace import Workspace

_STEP_COLUMNS = [f"step_{i}" for i in range(11)]
_MAX_PASSES = 200

# A path's cost (high bits) and hop count (low bits) are packed into one long, so that paths can be
# added and compared with plain arithmetic.
_HOP_BITS = 20


def compute_node_degrees(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with the total ``weight`` of its ``outgoing`` and ``incoming`` edges."""
    weight, zero = F.col("weight"), F.lit(0)
    endpoints = stack_rows(
        {"node": F.col("source"), "outgoing": weight, "incoming": zero},
        {"node": F.col("target"), "outgoing": zero, "incoming": weight},
    )
    return (
        edges.select(endpoints)
        .groupBy("node")
        .agg(F.sum("outgoing").alias("outgoing"), F.sum("incoming").alias("incoming"))
    )


def _build_transitions(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return each edge's transition probability, its ``share`` of the source's outgoing weight.

    Every node also gets a zero-weight self-loop so that it is retained in each iteration.
    """
    share = F.col("weight") / F.sum("weight").over(Window.partitionBy("source"))
    self_loops = nodes.select("node", "node", F.lit(0.0))
    return edges.select("source", "target", share.alias("share")).union(self_loops)


def _run_power_iterations(
    transitions: DataFrame, scores: DataFrame, damping: float, teleport: float
) -> DataFrame:
    """Run one pass of power iterations, recording each node's successive scores in ``_STEP_COLUMNS``."""
    iterates = scores.toDF("node", _STEP_COLUMNS[0])
    for prev_col, next_col in pairwise(_STEP_COLUMNS):
        prior_scores = [
            f"max(if(source = target, {name}, NULL)) AS {name}"
            for name in iterates.columns[1:]
        ]
        next_score = f"{teleport}D + {damping}D * sum(share * {prev_col}) AS {next_col}"
        iterates = (
            transitions.join(iterates.withColumnRenamed("node", "source"), "source")
            .groupBy(F.expr("target AS node"))
            .agg(*map(F.expr, [*prior_scores, next_score]))
        )
    return iterates


def _weighted_sum_sql(weights: np.ndarray, terms: list[str]) -> str:
    return " + ".join(
        f"{weight}D * {term}" for weight, term in zip(weights, terms, strict=True)
    )


def _extrapolate(iterates: DataFrame) -> tuple[DataFrame, float]:
    """Return the linear combination of a pass's iterates that minimizes the residual, and that residual.

    Rides mostly stay within a district, so plain power iteration takes about a hundred steps to
    converge. Reduced rank extrapolation needs a third as many. Falls back to the last iterate if
    extrapolation does not improve on it.
    """
    deltas = [
        f"({next_col} - {prev_col})" for prev_col, next_col in pairwise(_STEP_COLUMNS)
    ]
    dot_products = ", ".join(f"sum({a} * {b})" for a in deltas for b in deltas)
    gram_matrix = np.reshape(
        iterates.selectExpr(f"array({dot_products})").first()[0], (len(deltas), -1)
    )
    ridge = np.diag(gram_matrix.diagonal() * 1e-14 + 1e-100)
    weights = np.linalg.solve(gram_matrix + ridge, np.ones(len(deltas)))
    candidates = [weights / weights.sum(), np.eye(len(deltas))[-1]]
    residuals = iterates.selectExpr(
        *[f"sum(abs({_weighted_sum_sql(c, deltas)}))" for c in candidates]
    ).first()
    best_index = int(np.nanargmin(residuals))
    score = _weighted_sum_sql(candidates[best_index], _STEP_COLUMNS[1:])
    return iterates.selectExpr("node", f"{score} AS score"), residuals[best_index]


def page_rank(
    edges: DataFrame,
    workspace: Workspace,
    damping: float = 0.85,
    tolerance: float = 1e-10,
) -> DataFrame:
    """Return the output of ``compute_node_degrees`` with each node's weighted PageRank ``score``.

    The random walk teleports to any node with probability ``1 - damping``, and always from a dangling
    node. The scores sum to 1, with a total error of at most about ``tolerance``.
    """
    edges = workspace.store(edges)
    nodes = workspace.store(compute_node_degrees(edges))
    num_nodes = max(nodes.count(), 1)
    scores = nodes.select("node", F.lit(1 / num_nodes).alias("score"))
    if edges.isEmpty():
        return nodes.join(scores, "node")

    transitions = workspace.store(_build_transitions(edges, nodes))
    iterates = None
    for _ in range(_MAX_PASSES):
        previous = iterates
        iterates = workspace.store(
            _run_power_iterations(
                transitions, scores, damping, (1 - damping) / num_nodes
            )
        )
        workspace.free(previous)
        scores, residual = _extrapolate(iterates)
        if residual <= tolerance * (1 - damping):
            # Mass lost at dangling nodes would be distributed like teleports, so normalizing restores it.
            total = scores.agg(F.sum("score")).first()[0]
            return nodes.join(
                scores.withColumn("score", F.col("score") / total), "node"
            )
    raise RuntimeError(f"the scores did not settle in {_MAX_PASSES} passes")


def shortest_paths(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Return the minimum ``cost`` between all connected node pairs, and the fewest ``hops`` at that cost.

    Edge costs must be positive integers. Each pass doubles the number of hops covered. A shortest
    path longer than ``max_hops`` starts with a shortest path of exactly ``max_hops`` hops, so only
    those are extended, and the search ends when there are none.
    """
    hop_mask = (1 << _HOP_BITS) - 1
    packed = F.col("cost").cast("long") * (1 << _HOP_BITS) + 1
    paths = workspace.store(edges.select("source", "target", packed.alias("length")))
    max_hops = 1
    while not (
        frontier := paths.filter(F.col("length").bitwiseAND(hop_mask) == max_hops)
    ).isEmpty():
        suffixes = paths.toDF("via", "target", "tail")
        extended = (
            frontier.toDF("source", "via", "head")
            # The join fans out, so it needs more partitions than its input size would suggest.
            .repartition(workspace.spark.sparkContext.defaultParallelism, "via")
            .join(suffixes, "via")
            .filter(F.col("source") != F.col("target"))
            .select("source", "target", (F.col("head") + F.col("tail")).alias("length"))
        )
        shortest = (
            paths.union(extended)
            .groupBy("source", "target")
            .agg(F.min("length").alias("length"))
        )
        previous, paths = paths, workspace.store(shortest)
        workspace.free(previous)
        max_hops *= 2
    return paths.select(
        "source",
        "target",
        F.shiftright("length", _HOP_BITS).alias("cost"),
        F.col("length").bitwiseAND(hop_mask).cast("int").alias("hops"),
    )


def successor_components(successors: DataFrame, workspace: Workspace) -> DataFrame:
    """Label the connected components of a graph in which each ``node`` has at most one ``successor``.

    A node without a successor is treated as a self-loop, so each component has exactly one cycle.
    Pointer jumping doubles the lookahead on each pass until every node reaches its cycle, whose lowest
    node becomes the ``component``. ``successors`` is read more than once, and must include a row for
    every node that is a successor.
    """
    next_node = F.coalesce("successor", "node")
    state = successors.select(
        "node",
        next_node.alias("next"),
        next_node.alias("ahead"),
        F.col("node").alias("lowest"),
    )
    for _ in range(math.ceil(math.log2(successors.count() + 1))):
        lookahead = state.select("node", "ahead", "lowest").toDF(
            "ahead", "further", "lowest_there"
        )
        previous = state
        state = workspace.store(
            state.join(lookahead, "ahead").select(
                "node",
                "next",
                F.col("further").alias("ahead"),
                F.least("lowest", "lowest_there").alias("lowest"),
                F.col("lowest_there").alias("component"),
            )
        )
        workspace.free(previous)
        next_components = state.select("node", "component").toDF(
            "next", "next_component"
        )
        if (
            state.join(next_components, "next")
            .filter("component != next_component")
            .isEmpty()
        ):
            return state.select("node", "component")
    lookahead = state.select("node", "lowest").toDF("ahead", "component")
    return (
        state.select("node", "ahead")
        .join(lookahead, "ahead")
        .select("node", "component")
    )
