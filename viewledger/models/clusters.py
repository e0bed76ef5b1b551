"""K-means clustering of videos by traffic source mix."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewledger.runtime import checkpoint, run_concurrently
from viewledger.sources.dataset import publish

# Each common traffic source is one feature. All other sources are pooled into one more.
COMMON_SOURCES = (
    "SHORTS",
    "YT_SEARCH",
    "SUGGESTED",
    "BROWSE_FEATURES",
    "EXT_URL",
    "PLAYLIST",
    "NOTIFICATION",
    "NO_LINK_OTHER",
)

# k-means can converge to a poor local optimum, so fit several seeds and keep the lowest cost.
SEEDS = (1, 2, 3)
MAX_ITERATIONS = 100
VIDEOS_PER_TASK = 500_000


def traffic_mixes(traffic: DataFrame, min_views: int = 20) -> DataFrame:
    """Return total_views and view shares by source (``mix``) for videos reaching ``min_views``."""
    source_filters = [f"traffic_source_type = '{source}'" for source in COMMON_SOURCES]
    other_filter = f"({' OR '.join(source_filters)}) IS NOT TRUE"
    shares = (
        f"sum(IF({cond}, views, 0)) / sum(views)"
        for cond in (*source_filters, other_filter)
    )
    return (
        traffic.filter("views > 0")
        .groupBy("video_id")
        .agg(
            F.sum("views").alias("total_views"),
            F.expr(f"array({', '.join(shares)}) AS mix"),
        )
        .filter(F.col("total_views") >= min_views)
    )


def cluster_traffic_mixes(
    traffic: DataFrame, folder: str, clusters: int = 5
) -> DataFrame:
    """Return each video's cluster and squared distance to its centroid.

    Saves the centroids in ``folder``.
    """
    assignments = _fit_and_assign_clusters(checkpoint(traffic_mixes(traffic)), clusters)
    mean_mix = F.array(
        *(F.expr(f"avg(mix[{i}])") for i in range(len(COMMON_SOURCES) + 1))
    )
    centroids = assignments.groupBy("cluster_id").agg(mean_mix.alias("centre"))
    centroid_map = _centres_by_id(publish(centroids, folder, "traffic_mix_centres"))
    distance = _squared_distance(F.element_at(centroid_map, F.col("cluster_id")))
    return assignments.select(
        "video_id", "total_views", "cluster_id", distance.alias("distance")
    )


def assign_to_saved_clusters(traffic: DataFrame, folder: str) -> DataFrame:
    """Assign each video to the nearest centroid saved by ``cluster_traffic_mixes``."""
    centroid_map = _centres_by_id(
        traffic.sparkSession.read.parquet(f"{folder}/traffic_mix_centres")
    )
    distances = F.transform(
        F.map_entries("centres"),
        lambda entry: F.struct(
            _squared_distance(entry.value).alias("distance"), entry.key.alias("id")
        ),
    )
    return (
        traffic_mixes(traffic)
        .withColumn("centres", centroid_map)
        .withColumn("nearest", F.array_min(distances))
        .selectExpr(
            "video_id", "total_views", "nearest.id AS cluster_id", "nearest.distance"
        )
    )


def _fit_and_assign_clusters(mixes: DataFrame, clusters: int) -> DataFrame:
    video_count, mixes_differ = mixes.selectExpr(
        "count(*)", "min(mix) <> max(mix)"
    ).first()
    if not mixes_differ:
        return mixes.withColumn("cluster_id", F.lit(0))
    # Initialization samples by row position, so partition and sort deterministically to make
    # fits reproducible.
    points = (
        mixes.repartition(video_count // VIDEOS_PER_TASK + 2, "video_id")
        .sortWithinPartitions("video_id")
        .withColumn("features", array_to_vector("mix"))
    )
    params = {"k": clusters, "maxIter": MAX_ITERATIONS, "predictionCol": "cluster_id"}
    fit_tasks = (partial(KMeans(seed=seed, **params).fit, points) for seed in SEEDS)
    models = run_concurrently(mixes.sparkSession, fit_tasks)
    best_model = min(
        models, key=lambda model: round(model.summary.trainingCost / video_count, 9)
    )
    return best_model.transform(points).drop("features")


def _centres_by_id(centroids: DataFrame) -> Column:
    return centroids.selectExpr(
        "map_from_entries(collect_list(struct(cluster_id, centre)))"
    ).scalar()


def _squared_distance(centroid: Column) -> Column:
    return sum(
        (F.col("mix")[i] - centroid[i]) ** 2 for i in range(len(COMMON_SOURCES) + 1)
    )
