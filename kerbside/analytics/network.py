"""Graph analytics with zones as nodes and ride-hail routes as edges. Rides are not deduplicated.

Rides are first aggregated to one edge per route, so the cost of iterating is independent of ride count.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions.predicates import all_not_null, is_valid_duration
from kerbside.operators import graphs
from kerbside.operators.ranks import exact_percentiles
from kerbside.schemas import ROUTE
from kerbside.sources.workspace import Workspace


def _build_edges(rides: DataFrame) -> DataFrame:
    return (
        rides.filter(all_not_null(*ROUTE))
        .groupBy(*ROUTE)
        .count()
        .toDF("source", "target", "weight")
    )


def _filter_inter_zone_rides(rides: DataFrame) -> DataFrame:
    return rides.filter(F.col("pulocationid") != F.col("dolocationid"))


def compute_zone_pagerank(rides: DataFrame, workspace: Workspace) -> DataFrame:
    """Compute each zone's PageRank: the long-run probability that a vehicle taking successive rides is there."""
    return graphs.page_rank(_build_edges(rides), workspace).select(
        F.col("node").alias("location_id"),
        F.col("score").alias("flow_score"),
        F.col("outgoing").alias("pickups"),
        F.col("incoming").alias("dropoffs"),
    )


def compute_shortest_paths(rides: DataFrame, workspace: Workspace) -> DataFrame:
    """Compute the shortest travel time between all connected zones, weighting edges by median ride duration."""
    valid_rides = _filter_inter_zone_rides(rides).filter(
        is_valid_duration("trip_seconds")
    )
    edges = workspace.store(
        exact_percentiles(
            valid_rides, ROUTE, "trip_seconds", {"cost": 50}, few_values=True
        )
        .select(*ROUTE, "cost")
        .toDF("source", "target", "cost")
    )
    paths = graphs.shortest_paths(edges, workspace).toDF(
        "from_zone", "to_zone", "fastest_seconds", "legs"
    )
    direct_routes = edges.toDF("from_zone", "to_zone", "direct_seconds")
    return paths.join(direct_routes, ["from_zone", "to_zone"], "left")


def compute_catchment_areas(rides: DataFrame, workspace: Workspace) -> DataFrame:
    """Group zones into connected components by linking each zone to its most frequent destination.

    Ties are broken by the lowest destination id. Each catchment is identified by its lowest zone id.
    """
    edges = _build_edges(_filter_inter_zone_rides(rides))
    endpoints = edges.select(
        F.explode(F.array("source", "target")).alias("node"),
        "source",
        "target",
        "weight",
    )
    sort_key = F.when(
        F.col("node") == F.col("source"), F.struct(-F.col("weight"), "target")
    )
    successors = workspace.store(
        endpoints.groupBy("node").agg(F.min_by("target", sort_key).alias("successor"))
    )
    members = successors.join(
        graphs.successor_components(successors, workspace), "node"
    )
    catchments = members.groupBy("component").agg(
        F.min("node").alias("catchment_id"), F.count("*").alias("catchment_zones")
    )
    return members.join(catchments, "component").select(
        F.col("node").alias("location_id"),
        F.col("successor").alias("main_destination"),
        "catchment_id",
        "catchment_zones",
    )
