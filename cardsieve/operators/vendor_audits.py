"""Audits of the built-in vendor rules against real transactions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.cards import get_checksum_status
from cardsieve.functions.vendors import (
    STANDARD_RULES,
    VendorRules,
    has_vendor,
    get_matched_prefix,
    get_vendor_by_pattern,
    get_vendor,
)
from cardsieve.operators.screening import mark_listed
from cardsieve.schemas import CARD

GAP_PREFIX_LENGTH = 4


def build_card_register(
    transactions: DataFrame, rules: VendorRules = STANDARD_RULES
) -> DataFrame:
    """Return each distinct card with its vendor (or null), matched prefix and transaction count."""
    cards = (
        transactions.filter(F.isnotnull(CARD))
        .groupBy(CARD)
        .agg(F.count("*").alias("txn_count"))
    )
    return cards.select(
        CARD,
        get_vendor(CARD, rules).alias("vendor"),
        get_matched_prefix(CARD, rules).alias("matched_prefix"),
        "txn_count",
    )


def checksum_audit(
    transactions: DataFrame, rules: VendorRules = STANDARD_RULES
) -> DataFrame:
    """Count cards and transactions by vendor and by format and check digit validation result."""
    return (
        build_card_register(transactions, rules)
        .groupBy("vendor", get_checksum_status(CARD).alias("verdict"))
        .agg(F.count("*").alias("cards"), F.sum("txn_count").alias("txn_count"))
    )


def find_unmatched_prefixes(
    transactions: DataFrame, watch_list: DataFrame, rules: VendorRules = STANDARD_RULES
) -> DataFrame:
    """Count the transactions, cards and listed rows dropped for having no vendor, by prefix."""
    unmatched = transactions.filter(~has_vendor(CARD, rules))
    return (
        mark_listed(unmatched, watch_list)
        .groupBy(F.left(CARD, F.lit(GAP_PREFIX_LENGTH)).alias("card_start"))
        .agg(
            F.count("*").alias("txn_count"),
            F.count_distinct(CARD).alias("cards"),
            F.count_if("listed").alias("listed_count"),
        )
    )


def wildcard_impact(
    transactions: DataFrame, watch_list: DataFrame, rules: VendorRules = STANDARD_RULES
) -> DataFrame:
    """Count total and listed transactions by vendor under literal and wildcard prefix matching."""
    return (
        mark_listed(transactions, watch_list)
        .groupBy(
            get_vendor(CARD, rules).alias("literal_vendor"),
            get_vendor_by_pattern(CARD, rules).alias("pattern_vendor"),
        )
        .agg(
            F.count("*").alias("txn_count"), F.count_if("listed").alias("listed_count")
        )
    )
