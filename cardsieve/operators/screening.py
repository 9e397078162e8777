"""Match transactions against the watch list.

A transaction is *listed* if a watch list row matches both its card and address exactly; nulls never
match. It is *flagged* once per matching row, so a pair that is listed twice is flagged twice.

The watch list is always deduplicated by pair first. A small list is broadcast. For a larger one, a
Bloom filter is broadcast and only the transactions that pass it are shuffled, with hot keys salted.
The optional `traffic` argument is a cheaper DataFrame to sample for those hot keys instead.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.vendors import (
    STANDARD_RULES,
    VendorRules,
    has_vendor,
    get_vendor,
)
from cardsieve.operators.prefilter import Lookup, selective_join
from cardsieve.operators.skew import HotKeys, repeat_rows, skew_safe_join
from cardsieve.schemas import ADDRESS, CARD, PAIR

# Join keys for each way of matching a transaction against the watch list.
MATCH_RULES = {"pair": PAIR, "card": (CARD,), "address": (ADDRESS,)}


def sanitize(transactions: DataFrame, rules: VendorRules = STANDARD_RULES) -> DataFrame:
    """Add each transaction's `vendor`, and drop the transactions that have none."""
    return transactions.filter(has_vendor(CARD, rules)).withColumn(
        "vendor", get_vendor(CARD, rules)
    )


def get_listed_values(watch_list: DataFrame, keys: Sequence[str] = PAIR) -> DataFrame:
    """Return the distinct non-null pairs, cards or addresses on the watch list."""
    return watch_list.select(*keys).dropna().distinct()


def listed_pairs_with_status(watch_list: DataFrame) -> DataFrame:
    """Return one row per listed pair, with its maximum `status`."""
    return (
        watch_list.dropna(subset=PAIR)
        .groupBy(*PAIR)
        .agg(F.max("status").alias("status"))
    )


def count_entries_per_pair(watch_list: DataFrame) -> DataFrame:
    """Return one row per listed pair, with its watch list row count in `entries`."""
    return (
        watch_list.dropna(subset=PAIR).groupBy(*PAIR).agg(F.count("*").alias("entries"))
    )


def prepare_lookup(watch_list: DataFrame) -> Lookup:
    """Materialize `count_entries_per_pair` as a lookup for reuse across batches."""
    return Lookup.prepared(count_entries_per_pair(watch_list), PAIR)


def match(
    transactions: DataFrame, watch_list: DataFrame, traffic: DataFrame | None = None
) -> DataFrame:
    """Return the listed transactions, with the number of matching watch list rows in `entries`.

    This is the compact form of `flag`. Reports sum `entries` instead of duplicating rows.
    """
    return _join_lookup(
        transactions, count_entries_per_pair(watch_list), "inner", traffic
    )


def count_matches(
    transactions: DataFrame, watch_list: DataFrame, *group_cols: str
) -> DataFrame:
    """Return `group_cols` and `entries` for reporting, with the same group totals as `match`.

    With a large watch list, duplicate transactions are pre-aggregated before the shuffle.
    """
    facts = transactions.select(*PAIR, *group_cols)
    counted = Lookup.of(count_entries_per_pair(watch_list), PAIR, facts).join_counted(
        facts, "rows"
    )
    return counted.select(
        *group_cols, (F.col("entries") * F.col("rows")).alias("entries")
    )


def expand_matches(matches: DataFrame) -> DataFrame:
    """Explode the output of `match` to one row per transaction and matching watch list row."""
    return repeat_rows(matches, "entries")


def flag(transactions: DataFrame, watch_list: DataFrame) -> DataFrame:
    """Return each transaction, unchanged, once per matching watch list row."""
    return expand_matches(match(transactions, watch_list))


def keep_listed(
    transactions: DataFrame, watch_list: DataFrame, traffic: DataFrame | None = None
) -> DataFrame:
    """Return each listed transaction once, regardless of duplicates in the watch list."""
    return _join_lookup(transactions, get_listed_values(watch_list), "semi", traffic)


def keep_cleared(
    transactions: DataFrame, watch_list: DataFrame, traffic: DataFrame | None = None
) -> DataFrame:
    """Return the transactions that are not listed."""
    return _join_lookup(transactions, get_listed_values(watch_list), "anti", traffic)


def mark_listed(
    transactions: DataFrame, watch_list: DataFrame, traffic: DataFrame | None = None
) -> DataFrame:
    """Add the non-null boolean column `listed`."""
    joined = _join_lookup(
        transactions, _build_flag_lookup(watch_list, PAIR, "listed"), "left", traffic
    )
    return joined.withColumn("listed", F.isnotnull("listed"))


def mark_listed_with_status(
    transactions: DataFrame, watch_list: DataFrame
) -> DataFrame:
    """Add `listed` and the maximum `status` of the matching watch list rows."""
    pairs = listed_pairs_with_status(watch_list)
    lookup = pairs.select(*PAIR, F.lit(True).alias("listed"), "status")
    return _join_lookup(transactions, lookup, "left").withColumn(
        "listed", F.isnotnull("listed")
    )


def mark_listed_groups(
    aggregated: DataFrame,
    watch_list: DataFrame,
    keys: Sequence[str] = PAIR,
    flag_col: str = "listed",
) -> DataFrame:
    """Like `mark_listed`, for data aggregated by `keys`, so with no hot keys or extra shuffle."""
    joined = aggregated.join(
        _build_flag_lookup(watch_list, keys, flag_col), list(keys), "left"
    )
    return joined.withColumn(flag_col, F.isnotnull(flag_col))


def mark_by_every_rule(
    transactions: DataFrame, watch_list: DataFrame, traffic: DataFrame | None = None
) -> DataFrame:
    """Add `pair_listed`, `card_listed` and `address_listed`."""
    traffic = transactions if traffic is None else traffic
    for rule, keys in MATCH_RULES.items():
        flag_col = f"{rule}_listed"
        lookup = _build_flag_lookup(watch_list, keys, flag_col)
        transactions = skew_safe_join(
            transactions, lookup, keys, "left", HotKeys(traffic, keys)
        )
        transactions = transactions.withColumn(flag_col, F.isnotnull(flag_col))
    return transactions


def confirm_candidates(candidates: DataFrame, watch_list: DataFrame) -> DataFrame:
    """Return each pair that passed the Bloom filter, with its `txn_count` and `listed` flag."""
    pairs = candidates.groupBy(*PAIR).agg(F.count("*").alias("txn_count"))
    return mark_listed_groups(pairs, watch_list)


def _build_flag_lookup(
    watch_list: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    return get_listed_values(watch_list, keys).withColumn(flag_col, F.lit(True))


def _join_lookup(
    transactions: DataFrame,
    lookup: DataFrame,
    how: str,
    traffic: DataFrame | None = None,
) -> DataFrame:
    hot_keys = None if traffic is None else HotKeys(traffic, PAIR)
    joined = selective_join(transactions, lookup, PAIR, how, hot_keys)
    added_cols = (name for name in joined.columns if name not in transactions.columns)
    return joined.select(*transactions.columns, *added_cols)
