"""Cluster hosts by their daily CPU usage profile."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    count_distinct,
    lit,
    size,
    sort_array,
    sqrt,
    struct,
    zip_with,
)

from tallytide.concurrency import run_concurrently
from tallytide.functions.times import DEFAULT_TIMEZONE, hour_of_day
from tallytide.plans.forecasts import filter_valid_cpu_samples
from tallytide.workspace import pin

_HOURS_PER_DAY = 24
_HOSTS_PER_TASK = 100_000


def host_profiles(samples: DataFrame, zone: str = DEFAULT_TIMEZONE) -> DataFrame:
    """Return mean CPU usage per local hour of day as `profile`, for hosts with all 24 hours."""
    grouped = filter_valid_cpu_samples(samples).groupBy(
        "group_name", hour_of_day("ts", zone)
    )
    hourly_means = grouped.agg(avg("value").alias("mean"))
    sorted_hours = sort_array(collect_list(struct("hour_of_day", "mean")))
    profiles = hourly_means.groupBy("group_name").agg(
        sorted_hours["mean"].alias("profile")
    )
    return profiles.filter(size("profile") == _HOURS_PER_DAY)


def host_profile_clusters(
    samples: DataFrame,
    num_clusters: int = 4,
    restarts: int = 4,
    zone: str = DEFAULT_TIMEZONE,
) -> DataFrame:
    """Cluster hosts by profile with k-means, keeping the best of several seeded runs.

    Each cluster is named after its first host by name. `distance` is the Euclidean distance from a
    host's profile to its cluster centroid.
    """
    profiles = pin(host_profiles(samples, zone))
    host_count, distinct_count = profiles.agg(
        count("*"), count_distinct("profile")
    ).first()
    if distinct_count <= num_clusters:
        labelled = profiles.withColumn("cluster", col("profile"))
    else:
        vectors = profiles.withColumn("features", array_to_vector(col("profile")))
        labelled = _fit_best_kmeans(
            vectors, host_count, num_clusters, restarts
        ).transform(vectors)

    centroids = labelled.groupBy("cluster").agg(
        F.min("group_name").alias("cluster_name"),
        array(*[avg(col("profile")[hour]) for hour in range(_HOURS_PER_DAY)]).alias(
            "centre"
        ),
    )
    squared_diffs = zip_with(
        "profile", "centre", lambda x, mean: (x - mean) * (x - mean)
    )
    # Safe to broadcast: there are at most `num_clusters` centroids.
    return labelled.join(broadcast(centroids), "cluster").select(
        "group_name",
        (_array_sum(col("profile")) / _HOURS_PER_DAY).alias("profile_mean"),
        "cluster_name",
        sqrt(_array_sum(squared_diffs)).alias("distance"),
    )


def _fit_best_kmeans(
    vectors: DataFrame, host_count: int, num_clusters: int, restarts: int
) -> KMeansModel:
    # Seeded initialization is only reproducible with deterministic partitioning and row order.
    num_partitions = host_count // _HOSTS_PER_TASK + 1
    partitioned = (
        vectors.repartition(num_partitions, "group_name")
        .sortWithinPartitions("group_name")
        .persist()
    )
    estimators = [
        KMeans(
            k=num_clusters,
            initSteps=num_clusters,
            seed=seed,
            maxIter=100,
            predictionCol="cluster",
        )
        for seed in range(restarts)
    ]
    try:
        models = run_concurrently(
            vectors.sparkSession,
            lambda estimator: estimator.fit(partitioned),
            estimators,
        )
    finally:
        partitioned.unpersist()
    return min(models, key=lambda model: model.summary.trainingCost)


def _array_sum(array_col: Column) -> Column:
    return aggregate(array_col, lit(0.0), lambda acc, x: acc + x)
