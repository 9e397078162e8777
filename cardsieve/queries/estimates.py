"""Approximate queries that use sketches with known error bounds."""

from pyspark.sql import DataFrame, SparkSession

from cardsieve.operators import screening, sketches
from cardsieve.operators.prefilter import KeyFilter
from cardsieve.sources import exports
from cardsieve.sources.scratch import scratch_path
from cardsieve.sources.tables import Tables


def approx_distinct_cards(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct and watch-listed cards per state and week from stored daily sketches."""
    tables = Tables(spark, data_dir)
    daily_df = sketches.daily_card_sketches(tables.transactions, tables.watch_list)
    stored_df = exports.write_parquet(
        daily_df, output or scratch_path(spark, "card-sketches")
    )
    return sketches.distinct_cards_by_week(stored_df)


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cards and IP addresses with at least 0.5% of traffic, such as bots and gateways."""
    return sketches.find_heavy_hitters(Tables(spark, data_dir).transactions)


def approx_watch_list_prefilter(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Prefilter with a stored Bloom filter of the watch list, then confirm the candidate pairs."""
    tables = Tables(spark, data_dir)
    path = output or scratch_path(spark, "pair-filter")
    KeyFilter.build(tables.watch_list).save(path)
    candidates_df = KeyFilter.load(spark, path).keep_suspects(tables.transactions)
    return screening.confirm_candidates(candidates_df, tables.watch_list)


def approx_card_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of transactions per card for setting alert thresholds."""
    tables = Tables(spark, data_dir)
    return sketches.activity_percentiles(
        screening.sanitize(tables.transactions), tables.watch_list
    )
