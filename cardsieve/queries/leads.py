"""Investigation leads beyond exact matches: unusual card behaviour and link analysis."""

from pyspark.sql import DataFrame, SparkSession

from cardsieve.operators import behaviour, links
from cardsieve.sources.tables import Tables


def card_velocity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate alerts when a card makes five or more payments within ten minutes."""
    return behaviour.find_velocity_alerts(Tables(spark, data_dir).transactions)


def rapid_state_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag consecutive payments on the same card made in different states within an hour."""
    return behaviour.find_rapid_state_changes(Tables(spark, data_dir).transactions)


def exposed_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unlisted cards that were used from a watch-listed IP address."""
    tables = Tables(spark, data_dir)
    return links.find_exposed_cards(tables.transactions, tables.watch_list)


def fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group watch-listed cards into fraud rings: components connected by shared IP addresses."""
    return links.find_rings(Tables(spark, data_dir).watch_list)


def fraud_ring_cores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the densely connected cores of fraud rings, excluding star and chain subgraphs."""
    return links.find_ring_cores(Tables(spark, data_dir).watch_list)


def hops_from_watch_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each card's hop count to the nearest watch-listed card via shared IP addresses."""
    tables = Tables(spark, data_dir)
    return links.compute_hops_from_list(tables.transactions, tables.watch_list)


def card_risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every card by propagating risk from watch-listed cards via shared IP addresses."""
    tables = Tables(spark, data_dir)
    return links.propagate_risk(tables.transactions, tables.watch_list)
