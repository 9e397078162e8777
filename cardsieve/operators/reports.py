"""Counts and rates of flagged transactions."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardsieve.functions.addresses import is_ipv4, get_subnet
from cardsieve.functions.times import utc_date
from cardsieve.operators import screening
from cardsieve.schemas import ADDRESS, CARD, PAIR
from cardsieve.sizes import fits_broadcast

REPORT_GROUPS = ("state", "vendor")
SUMMARY_SCHEMA = "report string, group_value string, count bigint"


def flagged_total(matches: DataFrame) -> DataFrame:
    """Return one row with the total `count` of flagged rows in the output of `screening.match`."""
    return matches.agg(F.coalesce(F.sum("entries"), F.lit(0)).alias("count"))


def flagged_by(matches: DataFrame, group_col: str) -> DataFrame:
    """Return the `count` of flagged rows for each value of `group_col`."""
    return matches.groupBy(group_col).agg(F.sum("entries").alias("count"))


def union_reports(total: DataFrame, *grouped_reports: DataFrame) -> DataFrame:
    """Union the total and grouped reports into rows of `report`, `group_value` and `count`."""
    unioned = total.select(
        F.lit("total").alias("report"),
        F.lit(None).cast("string").alias("group_value"),
        "count",
    )
    for report in grouped_reports:
        group_col = report.columns[0]
        unioned = unioned.union(report.select(F.lit(group_col), group_col, "count"))
    return unioned


def empty_summary(spark: SparkSession) -> DataFrame:
    """Return the summary for no flagged transactions: a single total row with a count of 0."""
    return spark.sql(
        "SELECT 'total' AS report, string(NULL) AS group_value, 0L AS count"
    )


def add_to_summary(summary: DataFrame, matches: DataFrame) -> DataFrame:
    """Add new matches to a summary with the `union_reports` schema, in a single pass."""
    return (
        matches.withColumns(
            {"total": F.lit(None).cast("string"), "count": F.col("entries")}
        )
        .unpivot("count", ["total", *REPORT_GROUPS], "report", "group_value")
        .unionByName(summary)
        .groupBy("report", "group_value")
        .agg(F.sum("count").alias("count"))
    )


def listed_rates(sanitized: DataFrame, watch_list: DataFrame) -> DataFrame:
    """Return the listed rate by state and vendor, with subtotals for each and a grand total."""
    counts = (
        screening.mark_listed(sanitized, watch_list)
        .groupBy(*REPORT_GROUPS)
        .agg(*_counts())
    )
    levels = F.lit(["state_vendor", "state", "vendor", "total"])
    return (
        counts.cube(*REPORT_GROUPS)
        .agg(
            F.get(levels, F.grouping_id().cast("int")).alias("level"),
            F.sum("txn_count").alias("txn_count"),
            F.sum("listed_count").alias("listed_count"),
        )
        .select("level", *REPORT_GROUPS, "txn_count", "listed_count", _listed_rate())
    )


def daily_trend(sanitized: DataFrame, watch_list: DataFrame) -> DataFrame:
    """Return each vendor's listed rate per UTC day and over the preceding seven days."""
    timestamped = sanitized.filter(F.isnotnull("txn_time"))
    daily_counts = (
        screening.mark_listed(timestamped, watch_list)
        .groupBy("vendor", utc_date("txn_time").alias("txn_date"))
        .agg(*_counts())
    )
    prior_week = (
        Window.partitionBy("vendor")
        .orderBy(F.unix_date("txn_date"))
        .rangeBetween(-7, -1)
    )
    prior_rate = F.sum("listed_count").over(prior_week) / F.sum("txn_count").over(
        prior_week
    )
    return daily_counts.select("*", _listed_rate(), prior_rate.alias("prior_week_rate"))


def hits_per_pair(transactions: DataFrame, watch_list: DataFrame) -> DataFrame:
    """Return usage counts and first and last hit times per listed pair, including unused pairs."""
    hits = (
        screening.keep_listed(transactions, watch_list)
        .groupBy(*PAIR)
        .agg(
            F.count("*").alias("hit_count"),
            F.count_distinct("txn_id").alias("payments"),
            F.count_distinct("state").alias("states"),
            F.min("txn_time").alias("first_hit"),
            F.max("txn_time").alias("last_hit"),
        )
    )
    all_pairs = screening.get_listed_values(watch_list).join(hits, list(PAIR), "left")
    return all_pairs.fillna(0, ["hit_count", "payments", "states"])


def match_tiers(transactions: DataFrame, watch_list: DataFrame) -> DataFrame:
    """Count transactions and distinct cards by state and watch list match tier.

    A list too large to broadcast takes three shuffle joins, so transactions are pre-aggregated.
    """
    if fits_broadcast(watch_list):
        txn_counts = transactions.withColumn("rows", F.lit(1))
    else:
        txn_counts = transactions.groupBy(*PAIR, "state").agg(
            F.count("*").alias("rows")
        )
    card_listed = F.col("card_listed")
    address_listed = F.col("address_listed")
    tier = (
        F.when(F.col("pair_listed"), "pair")
        .when(card_listed & address_listed, "both_apart")
        .when(card_listed, "card_only")
        .when(address_listed, "address_only")
        .otherwise("none")
    )
    return (
        screening.mark_by_every_rule(txn_counts, watch_list, traffic=transactions)
        .groupBy("state", tier.alias("tier"))
        .agg(F.sum("rows").alias("txn_count"), F.count_distinct(CARD).alias("cards"))
    )


def top_listed_cards(
    transactions: DataFrame, watch_list: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each state's `top_n` cards by listed transactions, and their share of its total.

    Spark applies the filter on `place` before it shuffles by state, so each task emits only
    its local top N per state.
    """
    counts = (
        screening.keep_listed(transactions, watch_list)
        .groupBy("state", CARD)
        .agg(F.count("*").alias("listed_count"))
    )
    rank_window = Window.partitionBy("state").orderBy(F.desc("listed_count"), CARD)
    ranked = counts.withColumn("place", F.row_number().over(rank_window))
    top_cards = ranked.filter(F.col("place") <= top_n)
    totals = counts.groupBy(F.col("state").alias("of_state")).agg(
        F.sum("listed_count").alias("all")
    )
    share = (F.col("listed_count") / F.col("all")).alias("state_share")
    return top_cards.join(totals, F.equal_null("state", "of_state")).select(
        "state", "place", CARD, "listed_count", share
    )


def subnet_risk(transactions: DataFrame, watch_list: DataFrame) -> DataFrame:
    """Return traffic counts and the listed rate per /24 subnet, for valid IPv4 addresses only."""
    pairs = (
        transactions.filter(is_ipv4(ADDRESS))
        .groupBy(*PAIR)
        .agg(F.count("*").alias("rows"))
    )
    is_listed = F.col("listed")
    return (
        screening.mark_listed_groups(pairs, watch_list)
        .groupBy(get_subnet(ADDRESS).alias("subnet"))
        .agg(
            F.sum("rows").alias("txn_count"),
            F.count_distinct(ADDRESS).alias("addresses"),
            F.count_distinct(CARD).alias("cards"),
            F.sum(F.when(is_listed, F.col("rows")).otherwise(0)).alias("listed_count"),
            F.count_distinct(F.when(is_listed, F.col(ADDRESS))).alias(
                "listed_addresses"
            ),
        )
        .select("*", _listed_rate())
    )


def _counts() -> list[Column]:
    return [F.count("*").alias("txn_count"), F.count_if("listed").alias("listed_count")]


def _listed_rate() -> Column:
    return (F.col("listed_count") / F.col("txn_count")).alias("listed_rate")
