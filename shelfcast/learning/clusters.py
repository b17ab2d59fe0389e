"""Cluster stores by their weekday sales distribution."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.arguments import validate_integer
from shelfcast.functions.dates import WEEKDAY_NAMES, weekday
from shelfcast.sources.database import Database
from shelfcast.sources.scratch import materialize

_MAX_STARTS = 20


def compute_weekday_shares(sale_df: DataFrame, branch_df: DataFrame) -> DataFrame:
    """Return total ``units`` sold and the share sold on each weekday for every store in ``branch_df``."""
    share_exprs = (
        F.expr(f"sum(if(dw = {dw}, sale_count, 0)) / sum(sale_count) AS {name}")
        for dw, name in enumerate(WEEKDAY_NAMES, start=1)
    )
    return (
        sale_df.filter("sale_count > 0")
        .withColumn("dw", weekday("sale_date"))
        .groupBy("branch_id")
        .agg(F.sum("sale_count").alias("units"), *share_exprs)
        .join(branch_df.select("branch_id"), "branch_id")
    )


def assign_clusters(
    profiles_df: DataFrame, cluster_count: int, seed: int = 0
) -> DataFrame:
    """Add a ``cluster`` column using k-means, retrying with a new seed if any cluster is empty.

    With at most ``cluster_count`` distinct profiles, each one becomes its own cluster.
    """
    features = array_to_vector(F.array(*WEEKDAY_NAMES))
    distinct_df = materialize(profiles_df.groupBy(*WEEKDAY_NAMES).count())
    if distinct_df.count() <= cluster_count:
        return profiles_df.withColumn("cluster", F.xxhash64(*WEEKDAY_NAMES))
    for attempt in range(_MAX_STARTS):
        kmeans = KMeans(
            k=cluster_count,
            seed=seed + attempt,
            weightCol="count",
            predictionCol="cluster",
            maxIter=200,
            tol=1e-5,
        )
        model = kmeans.fit(distinct_df.withColumn("features", features))
        if sum(size > 0 for size in model.summary.clusterSizes) == cluster_count:
            return model.transform(profiles_df.withColumn("features", features)).drop(
                "features"
            )
    raise RuntimeError(f"could not form {cluster_count} non-empty clusters")


def cluster_branches(
    database: Database, *, cluster_count: int = 5, seed: int = 0
) -> DataFrame:
    """Assign each store to a cluster and compute its distance from the centroid.

    A cluster's id is its lowest ``branch_id``. The centroids (unweighted means of the member stores'
    weekday shares) are saved to ``models/weekday_clusters``.
    """
    validate_integer(cluster_count, "cluster_count", at_least=2)
    clustered_df = assign_clusters(
        materialize(compute_weekday_shares(database["sale"], database["branch"])),
        cluster_count,
        seed,
    )
    centroids_df = clustered_df.groupBy("cluster").agg(
        F.min("branch_id").alias("cluster_id"),
        F.count("*").alias("branch_count"),
        *(F.avg(name).alias(name) for name in WEEKDAY_NAMES),
    )
    centroids_df = database.save("models/weekday_clusters", centroids_df).read()
    distance = F.sqrt(
        F.expr(" + ".join(f"pow({name} - centre.{name}, 2)" for name in WEEKDAY_NAMES))
    )
    # Safe to broadcast: one row per cluster.
    lookup_df = F.broadcast(
        centroids_df.select(
            "cluster", "cluster_id", F.struct(*WEEKDAY_NAMES).alias("centre")
        )
    )
    return clustered_df.join(lookup_df, "cluster").select(
        "branch_id", "units", "cluster_id", distance.alias("distance")
    )
