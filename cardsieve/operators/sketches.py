"""Approximate aggregations using small, mergeable sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.times import utc_date, week_start
from cardsieve.operators.screening import mark_listed, mark_listed_groups
from cardsieve.schemas import CARD, PAIR

# 2^14 registers: at most 8 KB per sketch, and a standard error of 0.8%.
HLL_PRECISION = 14
RANK_ACCURACY = 10_000
MERGE_GROUPS = 64


def daily_card_sketches(transactions: DataFrame, watch_list: DataFrame) -> DataFrame:
    """Return row counts and HyperLogLog sketches of all and listed cards per state and UTC day."""
    valid_txns = transactions.filter(F.isnotnull(CARD) & F.isnotnull("txn_time"))
    # Hash the card first, because the sketch would otherwise skip empty strings.
    card_hash = F.xxhash64(CARD)
    return (
        mark_listed(valid_txns, watch_list)
        .groupBy("state", utc_date("txn_time").alias("txn_date"))
        .agg(
            F.count("*").alias("txn_count"),
            F.hll_sketch_agg(card_hash, HLL_PRECISION).alias("cards"),
            F.hll_sketch_agg(F.when(F.col("listed"), card_hash), HLL_PRECISION).alias(
                "listed_cards"
            ),
        )
    )


def distinct_cards_by_week(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches into estimates per state and week; a null week marks the state total."""
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"approx_{name}")
        for name in ("cards", "listed_cards")
    )
    return (
        sketches.withColumn("week_start", week_start("txn_date"))
        .groupingSets([["state", "week_start"], ["state"]], "state", "week_start")
        .agg(F.sum("txn_count").alias("txn_count"), *estimates)
    )


def find_heavy_hitters(
    df: DataFrame, fields: Sequence[str] = PAIR, min_share: float = 0.005
) -> DataFrame:
    """Find values that make up at least `min_share` of a field's non-null rows, in a single pass.

    No value with less than half that share is reported. A frequent-items sketch with m counters
    overestimates by at most 3.5 / m of the rows, in any row order; m is chosen to keep that under
    an eighth of `min_share`. Sketches are merged in two stages, so no single task merges them all.
    """
    num_counters = round(32 / min_share)
    top_k = round(2 / min_share)
    values = df.select(*fields).unpivot([], list(fields), "field", "value").dropna()
    partial_sketches = (
        values.withColumn("group", F.spark_partition_id() % MERGE_GROUPS)
        .groupBy("field", "group")
        .agg(
            F.expr(f"approx_top_k_accumulate(value, {num_counters})").alias("sketch"),
            F.count("*").alias("rows"),
        )
    )
    merged = partial_sketches.groupBy("field").agg(
        F.expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
        F.sum("rows").alias("total_rows"),
    )
    top_items = F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})"))
    return merged.select(
        "field", top_items.alias("value", "approx_count"), "total_rows"
    ).filter(F.col("approx_count") >= 0.75 * min_share * F.col("total_rows"))


def activity_percentiles(
    sanitized: DataFrame,
    watch_list: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Estimate percentiles of transactions per card, by vendor and watch list membership."""
    card_activity = sanitized.groupBy(CARD, "vendor").agg(
        F.count("*").alias("activity")
    )
    quantiles = [percentile / 100 for percentile in percentiles]
    aggregated = (
        mark_listed_groups(card_activity, watch_list, [CARD], "on_list")
        .groupBy("vendor", "on_list")
        .agg(
            F.count("*").alias("cards"),
            F.lit(list(percentiles)).alias("percentile"),
            F.percentile_approx("activity", quantiles, RANK_ACCURACY).alias("activity"),
        )
    )
    exploded = aggregated.select(
        "vendor", "on_list", "cards", F.inline(F.arrays_zip("percentile", "activity"))
    )
    return exploded.select("vendor", "on_list", "percentile", "cards", "activity")
