"""Silhouette scores and traffic statistics for request clusters."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    least,
    lit,
    mode,
    try_divide,
    when,
)

from logwright.clustering import kmeans
from logwright.clustering.behaviour import FEATURES, Behaviour


def cluster_silhouettes(
    behaviour: Behaviour, clustering: kmeans.Clustering
) -> DataFrame:
    """Return `cluster, size, silhouette, hosts, top_status, top_hour, mean_size` for each non-empty cluster."""
    requests = kmeans.assign(behaviour.requests, FEATURES, clustering.centres)
    traffic_stats = requests.groupBy("cluster").agg(
        count("*").alias("size"),
        mode("status", deterministic=True).alias("top_status"),
        mode("hour", deterministic=True).alias("top_hour"),
        avg("content_size").alias("mean_size"),
    )
    host_counts = requests.groupBy("cluster").agg(count_distinct("host").alias("hosts"))
    summary = traffic_stats.join(host_counts, "cluster").join(
        mean_silhouettes(behaviour.points, clustering), "cluster"
    )
    return summary.select(
        "cluster", "size", "silhouette", "hosts", "top_status", "top_hour", "mean_size"
    )


def mean_silhouettes(points: DataFrame, clustering: kmeans.Clustering) -> DataFrame:
    """Return the exact mean `silhouette` per `cluster`, using squared Euclidean distance.

    No pairwise distances are needed: a point's mean squared distance to a cluster equals its squared distance to the
    cluster mean plus the cluster's variance. A point scores 0 if it is in a singleton cluster or the only cluster.
    """
    features = points.drop("weight").columns
    sizes = clustering.sizes
    squared_centroid_shifts = ((clustering.means - clustering.centres) ** 2).sum(axis=1)
    variances = np.maximum(
        clustering.costs / np.maximum(sizes, 1) - squared_centroid_shifts, 0
    )
    cluster = col("cluster")
    intra_exprs = [lit(None)]
    inter_exprs = [lit(None), lit(None)]
    for cluster_id in np.flatnonzero(sizes).tolist():
        deltas = (
            col(name) - mean
            for name, mean in zip(
                features, clustering.means[cluster_id].tolist(), strict=True
            )
        )
        distance = sum(delta**2 for delta in deltas) + float(variances[cluster_id])
        size = float(sizes[cluster_id])
        intra_exprs.append(
            when(cluster == cluster_id, try_divide(distance * size, lit(size - 1)))
        )
        inter_exprs.append(when(cluster != cluster_id, distance))
    intra_dist = coalesce(*intra_exprs).cast("double")
    inter_dist = least(*inter_exprs).cast("double")
    silhouette = coalesce(
        try_divide(inter_dist - intra_dist, greatest(intra_dist, inter_dist)), lit(0.0)
    )
    mean = F.sum(silhouette * col("weight")) / F.sum("weight")
    return (
        kmeans.assign(points, features, clustering.centres)
        .groupBy("cluster")
        .agg(mean.alias("silhouette"))
    )
