"""Cluster addresses by behavior, e.g. homes, shared gateways and card-testing sources."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.text import is_non_empty
from cardsieve.functions.times import utc_date
from cardsieve.schemas import ADDRESS, CARD
from cardsieve.sources.scratch import materialize

FEATURE_COLUMNS = ("txn_count", "cards", "states", "active_days")

# Restart k-means with a new seed while the unexplained variance exceeds this fraction.
GOOD_FIT_THRESHOLD = 0.2
MAX_INITIALIZATIONS = 8


def build_address_profiles(transactions: DataFrame) -> DataFrame:
    """Count transactions and distinct cards, states and active UTC days per address."""
    return (
        transactions.filter(is_non_empty(ADDRESS))
        .groupBy(ADDRESS)
        .agg(
            F.count("*").alias("txn_count"),
            F.count_distinct(CARD).alias("cards"),
            F.count_distinct("state").alias("states"),
            F.count_distinct(utc_date("txn_time")).alias("active_days"),
        )
    )


def cluster_addresses(transactions: DataFrame, k: int = 6) -> DataFrame:
    """Return address profiles with a k-means `cluster`, numbered by ascending transaction volume.

    Distances are computed on log1p-transformed features. Many addresses have identical profiles,
    so k-means runs on the distinct profiles, weighted by frequency.
    """
    profiles = materialize(build_address_profiles(transactions), "address-profiles")
    points = materialize(
        profiles.groupBy(*FEATURE_COLUMNS).agg(F.count("*").alias("weight")), "points"
    )
    return profiles.withColumn(
        "cluster", _nearest_centre(sorted(_fit_centres(points, k)))
    )


def _log_features() -> list[Column]:
    return [F.log1p(name) for name in FEATURE_COLUMNS]


def _fit_centres(points: DataFrame, k: int) -> list[list[float]]:
    weight = F.col("weight")
    sum_of_squares = sum(
        F.sum(weight * value * value) - F.pow(F.sum(weight * value), 2) / F.sum(weight)
        for value in _log_features()
    )
    point_count, total_sum_of_squares = points.agg(F.count("*"), sum_of_squares).first()
    if point_count <= k:
        return [list(point) for point in points.select(*_log_features()).collect()]

    vectors = points.select(
        array_to_vector(F.array(*_log_features())).alias("features"), weight
    )
    fits = []
    for seed in range(MAX_INITIALIZATIONS):
        model = KMeans(k=k, weightCol="weight", seed=seed, maxIter=100, tol=0.01).fit(
            vectors
        )
        cost = model.summary.trainingCost
        fits.append((cost, [centroid.tolist() for centroid in model.clusterCenters()]))
        if cost <= GOOD_FIT_THRESHOLD * total_sum_of_squares:
            break
    return min(fits)[1]


def _nearest_centre(centroids: list[list[float]]) -> Column:
    features = _log_features()
    distances = F.array(
        *(
            sum(F.pow(x - c, 2) for x, c in zip(features, centroid))
            for centroid in centroids
        )
    ).cast("array<double>")
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
