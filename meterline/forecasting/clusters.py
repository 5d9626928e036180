"""Clustering of pickup locations by daily demand profile, so that similar locations can share a forecast."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    col,
    count_if,
    lit,
    sqrt,
    transform,
    zip_with,
)

from meterline.functions.clock import HOURS_PER_DAY, hour_of_day
from meterline.operators.volumes import filter_complete_pickups
from meterline.storage.scratch import materialize

_MAX_ITERATIONS = 1_000
_MAX_INIT_ATTEMPTS = 20


def build_demand_profiles(
    trips: DataFrame, min_trips: int = HOURS_PER_DAY
) -> DataFrame:
    """Compute ``trips``, ``peak_hour`` and 24 hourly ``shares`` per location with at least ``min_trips`` pickups."""
    hourly_counts = array(
        *(count_if(col("hour") == hour) for hour in range(HOURS_PER_DAY))
    )
    return (
        filter_complete_pickups(trips)
        .select("pickup_location_id", hour_of_day("pickup_ts").alias("hour"))
        .groupBy("pickup_location_id")
        .agg(F.count("*").alias("trips"), hourly_counts.alias("counts"))
        .filter(col("trips") >= min_trips)
        .select(
            "pickup_location_id",
            "trips",
            (array_position("counts", array_max("counts")) - 1)
            .cast("int")
            .alias("peak_hour"),
            transform("counts", lambda count: count / col("trips")).alias("shares"),
        )
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 4, seed: int = 0
) -> DataFrame:
    """Replace ``shares`` with a ``cluster_id`` and the ``centre_distance`` to that cluster's centroid.

    K-means runs to convergence, so every profile is assigned to its nearest centroid. Fewer than
    ``num_clusters`` clusters are returned only if there are fewer distinct profiles.
    """
    materialized = materialize(
        profiles.sortWithinPartitions("pickup_location_id"), "profiles"
    )
    features = materialized.withColumn("features", array_to_vector(col("shares")))
    distinct_sample = [
        row.shares
        for row in materialized.select("shares").distinct().head(max(num_clusters, 2))
    ]
    if len(distinct_sample) < 2:
        return materialized.withColumns(
            {"cluster_id": lit(0), "centre_distance": lit(0.0)}
        ).drop("shares")
    model = _fit_kmeans(features, min(num_clusters, len(distinct_sample)), seed)
    centroid = lit([centre.tolist() for centre in model.clusterCenters()])[
        col("cluster_id")
    ]
    squared_diffs = zip_with(
        "shares", centroid, lambda share, mean: (share - mean) ** 2
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    return (
        model.transform(features)
        .withColumn("centre_distance", distance)
        .drop("shares", "features")
    )


def _fit_kmeans(features: DataFrame, num_clusters: int, seed: int) -> KMeansModel:
    """Fit k-means, retrying with a new seed if a cluster is empty or the fit does not converge."""
    for attempt in range(_MAX_INIT_ATTEMPTS):
        kmeans = KMeans(
            k=num_clusters,
            seed=seed + attempt,
            maxIter=_MAX_ITERATIONS,
            tol=1e-12,
            predictionCol="cluster_id",
        )
        model = kmeans.fit(features)
        sizes = model.summary.clusterSizes
        if (
            len(sizes) == num_clusters
            and all(sizes)
            and model.summary.numIter < _MAX_ITERATIONS
        ):
            return model
    raise RuntimeError(
        f"k-means did not settle on {num_clusters} clusters in {_MAX_INIT_ATTEMPTS} starts"
    )
