"""Unsupervised anomaly scoring of cards by their deviation from typical usage."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.text import is_non_empty
from cardsieve.functions.times import is_night
from cardsieve.schemas import ADDRESS, CARD
from cardsieve.sources.scratch import materialize

FEATURE_COLUMNS = ("txn_count", "addresses", "states", "night_count")

# Variances up to this fraction of max(largest variance, 1) are treated as floating-point noise.
_SINGULARITY_TOLERANCE = 1e-12


def build_card_profiles(transactions: DataFrame) -> DataFrame:
    """Count transactions, distinct addresses, distinct states and night transactions per card."""
    return (
        transactions.filter(is_non_empty(CARD))
        .groupBy(CARD)
        .agg(
            F.count("*").alias("txn_count"),
            F.count_distinct(ADDRESS).alias("addresses"),
            F.count_distinct("state").alias("states"),
            F.count_if(is_night("txn_time")).alias("night_count"),
        )
    )


def score_cards(transactions: DataFrame) -> DataFrame:
    """Return card profiles with their squared Mahalanobis distance from the mean as `score`.

    Distances are computed on log1p-transformed features. All scores are null if the covariance
    matrix is singular, for example when a feature is constant across cards.
    """
    profiles = materialize(build_card_profiles(transactions), "card-profiles")
    features = [F.log1p(name) for name in FEATURE_COLUMNS]
    return profiles.withColumn("score", _squared_mahalanobis(profiles, features))


def _squared_mahalanobis(df: DataFrame, features: list[Column]) -> Column:
    null_score = F.lit(None).cast("double")
    count, means, covariance = df.agg(
        F.count("*"),
        F.array(*map(F.avg, features)),
        F.array(*(F.array(*(F.covar_pop(x, y) for y in features)) for x in features)),
    ).first()
    if count <= len(features):
        return null_score
    eigenvalues, eigenvectors = np.linalg.eigh(np.array(covariance))
    if eigenvalues.min() <= _SINGULARITY_TOLERANCE * max(eigenvalues.max(), 1.0):
        return null_score

    # Whitening makes the distance a sum of squares, which guarantees a non-negative result.
    centered = [value - mean for value, mean in zip(features, means)]
    whitening = (eigenvectors / np.sqrt(eigenvalues)).T.tolist()
    whitened = (
        sum(value * weight for value, weight in zip(centered, row)) for row in whitening
    )
    return sum(F.pow(component, 2) for component in whitened)
