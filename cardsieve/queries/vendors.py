"""Classify cards by vendor and audit the classification rules."""

from pyspark.sql import DataFrame, SparkSession

from cardsieve.operators import vendor_audits
from cardsieve.operators.prefix_rules import RuleTable
from cardsieve.schemas import CARD
from cardsieve.sources.tables import Tables


def classify_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each distinct card with its vendor, if any, under the standard rules."""
    return vendor_audits.build_card_register(Tables(spark, data_dir).transactions)


def prefix_rule_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lookup index of user-defined vendor rules, keyed by prefix length and prefix."""
    return RuleTable(Tables(spark, data_dir).prefix_rules).index()


def classify_by_rule_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify transactions by vendor using a user-defined table of overlapping prefix rules."""
    tables = Tables(spark, data_dir)
    return RuleTable(tables.prefix_rules).classify(
        tables.transactions.select("txn_id", CARD)
    )


def overridden_prefix_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user-defined prefixes that match transactions but are overridden by another prefix."""
    tables = Tables(spark, data_dir)
    return RuleTable(tables.prefix_rules).overridden(tables.transactions)


def card_checksum_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cards with an invalid format or check digit per vendor."""
    return vendor_audits.checksum_audit(Tables(spark, data_dir).transactions)


def unclassified_prefix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report prefixes that match no standard rule and the watch-listed rows dropped as a result."""
    tables = Tables(spark, data_dir)
    return vendor_audits.find_unmatched_prefixes(tables.transactions, tables.watch_list)


def wildcard_rule_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how counts would change if '#' and '%' in the standard rules were wildcards."""
    tables = Tables(spark, data_dir)
    return vendor_audits.wildcard_impact(tables.transactions, tables.watch_list)
