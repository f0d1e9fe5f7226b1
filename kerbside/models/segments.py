"""Cluster pickup zones by their hourly ride-hail demand profile using k-means."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions.predicates import all_not_null
from kerbside.operators.summaries import total_trips
from kerbside.sources.workspace import Workspace

_MAX_ITERATIONS = 1000
_MAX_STARTS = 20


def build_demand_profiles(rides: DataFrame) -> DataFrame:
    """Return each pickup zone's ride count and ``profile``, its share of rides in each of the 24 hours of the day."""
    hourly_counts = (
        rides.filter(all_not_null("pulocationid", "pickup_datetime"))
        .groupBy(
            F.col("pulocationid").alias("location_id"),
            F.hour("pickup_datetime").alias("hour"),
        )
        .agg(total_trips())
    )
    trip_count = F.col("total_trips")
    shares = [
        F.sum(F.when(F.col("hour") == h, trip_count).otherwise(0)) / F.sum(trip_count)
        for h in range(24)
    ]
    return hourly_counts.groupBy("location_id").agg(
        F.sum(trip_count).alias("total_trips"), F.array(*shares).alias("profile")
    )


def _fit_kmeans(profiles: DataFrame, num_segments: int, seed: int) -> KMeansModel:
    """Run k-means to convergence, retrying with a new seed if any cluster is empty."""
    for attempt in range(_MAX_STARTS):
        kmeans = KMeans(
            k=num_segments, tol=0.0, maxIter=_MAX_ITERATIONS, seed=seed + attempt
        )
        model = kmeans.fit(profiles)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_segments:
            return model
    raise RuntimeError(f"found no grouping that uses all {num_segments} segments")


def cluster_demand_segments(
    rides: DataFrame, workspace: Workspace, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return each pickup zone's segment and the Euclidean distance from its profile to the segment centroid."""
    profiles = workspace.store(build_demand_profiles(rides))
    num_segments = profiles.select("profile").distinct().limit(num_segments).count()
    if num_segments < 2:
        assignments = profiles.withColumns(
            {"segment": F.lit(0), "centre": F.col("profile")}
        )
    else:
        profiles = profiles.withColumn("features", array_to_vector("profile"))
        model = _fit_kmeans(profiles, num_segments, seed)
        centroids = F.array(*[F.lit(centroid) for centroid in model.clusterCenters()])
        assignments = model.transform(profiles).withColumns(
            {"segment": F.col("prediction"), "centre": centroids[F.col("prediction")]}
        )
    squared_diffs = F.zip_with(
        "profile", "centre", lambda share, mean: (share - mean) ** 2
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    return assignments.select(
        "location_id", "total_trips", "segment", distance.alias("centre_distance")
    )
