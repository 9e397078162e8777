"""Queries that train and apply models on transaction data."""

from pyspark.sql import DataFrame, SparkSession

from cardsieve.models import anomalies, candidates, clusters, fraud_score, patterns
from cardsieve.sources.scratch import scratch_path
from cardsieve.sources.tables import Tables


def fraud_score_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a fraud model on analyst review labels, save it and score every payment."""
    tables = Tables(spark, data_dir)
    model_path = output or scratch_path(spark, "fraud-model")
    return fraud_score.train_and_score(
        tables.transactions, tables.review_labels, model_path
    )


def address_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group IP addresses into six clusters to separate homes, gateways and card-testing sources."""
    return clusters.cluster_addresses(Tables(spark, data_dir).transactions)


def card_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an unsupervised anomaly score for each card from its distance to normal usage."""
    return anomalies.score_cards(Tables(spark, data_dir).transactions)


def fraud_pattern_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine patterns of card prefix, state and time of day where fraud is twice as likely."""
    tables = Tables(spark, data_dir)
    return patterns.find_risky_patterns(tables.transactions, tables.review_labels)


def watch_list_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest unlisted card/IP pairs whose traffic resembles that of watch-listed pairs."""
    tables = Tables(spark, data_dir)
    return candidates.find_candidate_pairs(tables.transactions, tables.watch_list)
