"""Audit the assumptions behind screening and card masking."""

from pyspark.sql import DataFrame, SparkSession

from cardsieve.operators import match_audits, payments, privacy, screening
from cardsieve.sources.tables import Tables


def watch_list_repeated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate watch list pairs and measure how much they inflate the flagged count."""
    tables = Tables(spark, data_dir)
    return match_audits.find_duplicate_pairs(
        screening.sanitize(tables.transactions), tables.watch_list
    )


def flagged_overcount_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each state's flagged count into unique payments, list duplicates and redeliveries."""
    tables = Tables(spark, data_dir)
    return match_audits.overcount_by_state(tables.transactions, tables.watch_list)


def matches_lost_to_formatting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions that fail to match only because of spaces, hyphens, ports or padding."""
    tables = Tables(spark, data_dir)
    return match_audits.find_formatting_misses(tables.transactions, tables.watch_list)


def status_state_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count per state how often the watch list status is missing, matches the state or differs."""
    tables = Tables(spark, data_dir)
    return match_audits.status_agreement(
        screening.sanitize(tables.transactions), tables.watch_list
    )


def screening_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate matching by pair, card or address against analysts' review labels."""
    tables = Tables(spark, data_dir)
    return match_audits.evaluate_match_rules(
        tables.transactions, tables.watch_list, tables.review_labels
    )


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible, weighted sample of payments, stratified by vendor and listed status."""
    tables = Tables(spark, data_dir)
    return payments.stratified_sample(tables.transactions, tables.watch_list)


def mask_anonymity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many cards share each mask, and how often address and state re-identify one."""
    return privacy.measure_mask_anonymity(Tables(spark, data_dir).transactions)
