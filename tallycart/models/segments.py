"""User segments by engagement, purchases and spending."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycart.functions.measures import sum_revenue
from tallycart.operators.facts import all_not_null, drop_null_revenue
from tallycart.storage.scratch import materialize

FEATURE_COLUMNS = ("interactions", "purchases", "total_revenue")

# Squared distances to a centroid below this are treated as zero, to allow for floating-point error.
_DISTANCE_TOLERANCE = 1e-20

Point = Sequence[float]


def segment_users(
    activity: DataFrame, transactions: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Assign each known user a ``segment`` using k-means on the log-transformed, standardised ``FEATURE_COLUMNS``.

    Segments are numbered from 0, from least to most active. None is empty if there are enough distinct feature vectors.
    """
    users = materialize(
        activity.select("user_id")
        .unionByName(
            drop_null_revenue(transactions).select("user_id", "revenue"),
            allowMissingColumns=True,
        )
        .filter(all_not_null("user_id"))
        .groupBy("user_id")
        .agg(
            F.count_if(F.isnull("revenue")).alias("interactions"),
            F.count("revenue").alias("purchases"),
            sum_revenue(),
        )
    )
    if users.isEmpty():
        return users.withColumn("segment", F.lit(0))
    points = _with_feature_vectors(users)
    model = KMeans(k=num_segments, seed=seed, maxIter=50, tol=0.005).fit(
        points.select(array_to_vector(F.col("point")).alias("features"))
    )
    clusters = zip(model.clusterCenters(), model.summary.clusterSizes, strict=False)
    centroids = _fill_empty_segments(
        points, [centroid.tolist() for centroid, size in clusters if size], num_segments
    )
    return _assign_segments(points, sorted(centroids, key=sum)).select(
        *users.columns, "segment"
    )


def _with_feature_vectors(users: DataFrame) -> DataFrame:
    log_features = [
        F.log1p(F.greatest(col_name, F.lit(0))) for col_name in FEATURE_COLUMNS
    ]
    stats = users.agg(
        *(F.array(F.avg(feature), F.stddev_pop(feature)) for feature in log_features)
    ).first()
    z_scores = [
        (feature - mean) / (stddev or 1.0)
        for feature, (mean, stddev) in zip(log_features, stats, strict=True)
    ]
    return users.withColumn("point", F.array(*z_scores))


def _assign_segments(points: DataFrame, centroids: Sequence[Point]) -> DataFrame:
    """Add the ``segment`` of the nearest centroid and the squared ``distance`` to it."""
    candidates = []
    for segment, centroid in enumerate(centroids):
        distance = sum(
            (F.col("point")[dim] - value) ** 2 for dim, value in enumerate(centroid)
        )
        candidates.append(
            F.struct(distance.alias("distance"), F.lit(segment).alias("segment"))
        )
    return points.withColumn("nearest", F.array_min(F.array(*candidates))).select(
        "*", "nearest.*"
    )


def _fill_empty_segments(
    points: DataFrame, centroids: list[Point], num_segments: int
) -> list[Point]:
    """Reseed empty clusters with the farthest points, since k-means can leave some empty when most users are alike."""
    while len(centroids) < num_segments:
        farthest = (
            _assign_segments(points, centroids)
            .orderBy(F.desc("distance"), "point")
            .first()
        )
        if farthest.distance < _DISTANCE_TOLERANCE:
            break
        centroids = [*centroids, farthest.point]
        centroids = [
            centroids[segment]
            for (segment,) in _assign_segments(points, centroids)
            .select("segment")
            .distinct()
            .collect()
        ]
    return centroids
