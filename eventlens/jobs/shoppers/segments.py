"""Segment shoppers with k-means on their view, favourite, cart and purchase counts."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    log1p,
)

from eventlens.plans.lineage import checkpoint_with_count
from eventlens.sinks.tables import save_snapshot
from eventlens.sources.events import ACTION_COUNTS, action_counts, clean_actions

# K-means initialization depends on input partitioning, so partitioning is derived only from the
# data. Users with identical counts form one weighted point, leaving far fewer points than users.
MIN_TRAINING_TASKS = 8
USERS_PER_TASK = 1_000_000
MAX_ITERATIONS = 200
MAX_STARTS = 10
DECIMALS = 8

Point = list[float]


def user_segments(behavior: DataFrame, output: str, *, segments: int = 4) -> DataFrame:
    """Return each user's four action counts and ``segment``, numbered from least to most active.

    The features are ``log1p`` of each count. Each segment's mean features and user count are
    saved to ``<output>/segments``.
    """
    valid_actions = clean_actions(behavior, "user_id").filter(
        col("behavior").isin(*ACTION_COUNTS.values())
    )
    users, user_count = checkpoint_with_count(
        valid_actions.groupBy("user_id").agg(*action_counts())
    )
    centroids = _fit_centroids(
        users, segments, max(MIN_TRAINING_TASKS, user_count // USERS_PER_TASK)
    )
    labelled = users.withColumn(
        "segment", _nearest_centroid(sorted(centroids, key=sum))
    )
    means = (avg(log1p(name)).alias(f"log_{name}") for name in ACTION_COUNTS)
    summary = labelled.groupBy("segment").agg(count("*").alias("users"), *means)
    save_snapshot(summary, f"{output}/segments")
    return labelled


def _fit_centroids(
    users: DataFrame, num_clusters: int, num_partitions: int
) -> list[Point]:
    feature_vector = array_to_vector(array(*map(log1p, ACTION_COUNTS)))
    points, point_count = checkpoint_with_count(
        users.groupBy(*ACTION_COUNTS)
        .count()
        .repartition(num_partitions, *ACTION_COUNTS)
        .sortWithinPartitions(*ACTION_COUNTS)
        .select(feature_vector.alias("features"), "count")
    )
    if point_count <= num_clusters:
        return [row.features.tolist() for row in points.take(num_clusters)]
    # A poor initialization can leave a cluster empty, so retry with a different seed.
    for seed in range(MAX_STARTS):
        model = KMeans(
            k=num_clusters, weightCol="count", maxIter=MAX_ITERATIONS, seed=seed
        ).fit(points)
        if all(model.summary.clusterSizes):
            break
    return [centroid.round(DECIMALS).tolist() for centroid in model.clusterCenters()]


def _nearest_centroid(centroids: list[Point]) -> Column:
    """Return the index of the centroid nearest to a user's feature vector."""
    squared_distances = array(
        *(
            sum(
                (log1p(name) - x) ** 2
                for name, x in zip(ACTION_COUNTS, centroid, strict=True)
            )
            for centroid in centroids
        )
    ).cast("array<double>")
    return (array_position(squared_distances, array_min(squared_distances)) - 1).cast(
        "int"
    )
