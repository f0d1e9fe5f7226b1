"""Tests that compare zone network analytics with single-machine reference algorithms."""

import heapq
from collections import defaultdict

import numpy as np
import pytest

from kerbside.analytics import network
from kerbside.operators import graphs
from kerbside.plans import inputs
from kerbside.schemas import RIDES
from tests.compare import collect_rows
from tests.made_up import frame, ride


def make_rides_from_edges(spark, *edges):
    rows = [
        ride(pulocationid=src, dolocationid=dst, trip_seconds=seconds)
        for src, dst, seconds in edges
    ]
    return frame(spark, rows, RIDES)


def collect_edges(rides):
    edges = collect_rows(rides.select("pulocationid", "dolocationid", "trip_seconds"))
    return [edge for edge in edges if None not in edge[:2]]


@pytest.fixture(params=["sparse city", "awkward", "long ring", "one loop", "empty"])
def rides(request, spark, data_root, awkward_data):
    match request.param:
        case "sparse city":
            return inputs.rides(spark, str(data_root / "sf0.001"))
        case "awkward":
            return inputs.rides(spark, awkward_data)
        case "long ring":
            ring_edges = [(zone, (zone + 1) % 21, 10) for zone in range(21)]
            return make_rides_from_edges(
                spark, *ring_edges, (0, 2, 20), (0, 5, 51), (30, 0, 1), (7, 31, 1)
            )
        case "one loop":
            return make_rides_from_edges(spark, (1, 1, 60), (1, None, 60))
        case "empty":
            return make_rides_from_edges(spark)


def test_pagerank_matches_linear_system_solution(rides, workspace):
    edges = collect_edges(rides)
    zones = sorted({zone for edge in edges for zone in edge[:2]})
    adjacency = np.zeros((len(zones), len(zones)))
    for origin, destination, _ in edges:
        adjacency[zones.index(origin), zones.index(destination)] += 1
    transition_matrix = np.where(adjacency.any(axis=1, keepdims=True), adjacency, 1)
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(zones)) - 0.85 * transition_matrix.T, np.full(len(zones), 0.15)
    )

    actual = sorted(collect_rows(network.compute_zone_pagerank(rides, workspace)))

    assert [row[1] for row in actual] == pytest.approx(scores / len(zones), abs=1e-10)
    assert [(zone, outflow, inflow) for zone, _, outflow, inflow in actual] == list(
        zip(zones, adjacency.sum(1), adjacency.sum(0))
    )


def dijkstra(graph, origin):
    shortest_paths, queue = {}, [(0, 0, origin)]
    while queue:
        seconds, hops, zone = heapq.heappop(queue)
        if zone not in shortest_paths:
            shortest_paths[zone] = (seconds, hops)
            for neighbor, weight in graph.get(zone, {}).items():
                heapq.heappush(queue, (seconds + weight, hops + 1, neighbor))
    return shortest_paths


def test_shortest_paths_match_dijkstra(rides, workspace):
    durations_by_edge = defaultdict(list)
    for origin, destination, seconds in collect_edges(rides):
        if origin != destination and seconds is not None and 1 <= seconds <= 17_999:
            durations_by_edge[origin, destination].append(seconds)
    graph = defaultdict(dict)
    for (origin, destination), seconds in durations_by_edge.items():
        graph[origin][destination] = sorted(seconds)[(len(seconds) - 1) // 2]

    actual = collect_rows(network.compute_shortest_paths(rides, workspace))

    assert sorted(actual) == sorted(
        (origin, destination, seconds, hops, graph[origin].get(destination))
        for origin in graph
        for destination, (seconds, hops) in dijkstra(graph, origin).items()
        if destination != origin
    )


def test_finds_connected_components_in_long_chains_and_cycles(spark, workspace):
    chain = {node: node + 1 for node in range(40)} | {40: None}
    cycle = {node: 100 + (node - 93) % 17 for node in range(100, 117)} | {50: 105}
    pair = {-1: 200, 200: -1}
    expected_components = [chain, cycle, pair, {300: None}]
    rows = [
        {"node": node, "successor": successor}
        for edges in expected_components
        for node, successor in edges.items()
    ]

    labels_df = graphs.successor_components(
        frame(spark, rows, "node long, successor long"), workspace
    )

    nodes_by_component = defaultdict(set)
    for node, component in collect_rows(labels_df):
        nodes_by_component[component].add(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, expected_components)
    )
