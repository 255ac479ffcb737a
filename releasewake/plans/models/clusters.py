"""K-means clustering of communities by their activity profile around a release."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from releasewake.operators.activity import aligned_counts, array_sum, monthly_counts
from releasewake.operators.releases import release_months
from releasewake.sources.scratch import Checkpoint, materialize
from releasewake.sources.tables import TableReader

N_CLUSTERS = 4
MIN_COMMENTS = 20
PROFILE_OFFSETS = range(-6, 6)

_MAX_STARTS = 10


def release_response_clusters(
    comments: DataFrame, releases: DataFrame, k: int = N_CLUSTERS, seed: int = 0
) -> DataFrame:
    """Cluster communities with k-means by their share of comments in each month around the release.

    Returns each community's ``n_comments``, ``profile``, ``cluster`` and Euclidean ``distance``
    to the cluster centroid.
    """
    if k < 2:
        raise ValueError("There must be at least two clusters.")
    monthly = monthly_counts(comments, needed_for=releases)
    profiles = materialize(
        aligned_counts(monthly, release_months(releases), PROFILE_OFFSETS)
        .withColumn("n_comments", array_sum(F.col("counts")))
        .filter(F.col("n_comments") >= MIN_COMMENTS)
        .withColumn(
            "profile", F.transform("counts", lambda count: count / F.col("n_comments"))
        )
        .select("subreddit", "n_comments", "profile")
    )
    distinct_profiles = Checkpoint(
        profiles.groupBy("profile").count(), n_shapes=F.count("*")
    )
    k = min(k, distinct_profiles.totals["n_shapes"])
    if k <= 1:
        return profiles.withColumns({"cluster": F.lit(0), "distance": F.lit(0.0)})

    clustered = _fit_kmeans(_with_features(distinct_profiles.rows), k, seed).transform(
        _with_features(profiles)
    )
    mean_profile = F.array(
        *(F.avg(F.col("profile")[i]) for i in range(len(PROFILE_OFFSETS)))
    )
    # One row per cluster, so always safe to broadcast.
    centroids = clustered.groupBy("cluster").agg(mean_profile.alias("centre"))
    squared_diffs = F.zip_with("profile", "centre", lambda x, y: (x - y) ** 2)
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    return clustered.join(F.broadcast(centroids), "cluster").select(
        *profiles.columns, "cluster", distance.alias("distance")
    )


def _with_features(profiles: DataFrame) -> DataFrame:
    return profiles.withColumn("features", array_to_vector(F.col("profile")))


def _fit_kmeans(distinct_profiles: DataFrame, k: int, seed: int) -> KMeansModel:
    """Fit k-means on count-weighted profiles, retrying with a new seed if a cluster is empty."""
    for attempt_seed in range(seed, seed + _MAX_STARTS):
        kmeans = KMeans(
            k=k,
            seed=attempt_seed,
            maxIter=100,
            weightCol="count",
            predictionCol="cluster",
        )
        model = kmeans.fit(distinct_profiles)
        if sum(size > 0 for size in model.summary.clusterSizes) == k:
            break
    return model


def run_release_response_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster communities into four response patterns, such as a short spike or lasting growth."""
    tables = TableReader(spark, data_dir)
    return release_response_clusters(tables.comments, tables.releases)
