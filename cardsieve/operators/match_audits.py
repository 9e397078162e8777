"""Audit the matching assumptions: exact text comparison, the pair as join key, and state ignored."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.addresses import clean_address
from cardsieve.functions.cards import clean_card
from cardsieve.functions.text import is_non_empty
from cardsieve.operators import screening
from cardsieve.operators.payments import get_labelled_payments
from cardsieve.operators.prefilter import selective_join
from cardsieve.operators.skew import HotKeys, skew_safe_join
from cardsieve.schemas import ADDRESS, CARD, PAIR, TRANSACTION_FIELDS
from cardsieve.sources.scratch import materialize

_NORMALIZED_PAIR = ("clean_card", "clean_ipv4")


def find_duplicate_pairs(sanitized: DataFrame, watch_list: DataFrame) -> DataFrame:
    """Return the pairs listed more than once, with the number of extra flagged rows they cause."""
    duplicates = (
        watch_list.dropna(subset=PAIR)
        .groupBy(*PAIR)
        .agg(
            F.count("*").alias("entries"), F.count_distinct("status").alias("statuses")
        )
        .filter(F.col("entries") > 1)
    )
    txn_counts = (
        selective_join(sanitized, duplicates, PAIR, "semi")
        .groupBy(*PAIR)
        .agg(F.count("*").alias("txn_count"))
    )
    return (
        duplicates.join(txn_counts, list(PAIR), "left")
        .fillna(0, ["txn_count"])
        .withColumn("surplus_flags", F.col("txn_count") * (F.col("entries") - 1))
    )


def overcount_by_state(transactions: DataFrame, watch_list: DataFrame) -> DataFrame:
    """Reconcile the report's `flagged` count with the number of listed `payments` per state.

    The difference consists of `list_repeats`, the extra flags from duplicate list entries, and
    `redeliveries`, the listed deliveries that are duplicates or were superseded by a later one.
    """
    deliveries = transactions.select("txn_id", *TRANSACTION_FIELDS, "received_at")
    listed = materialize(
        screening.match(screening.sanitize(deliveries), watch_list)
        .groupBy("txn_id", "received_at", "state")
        .agg(F.count("*").alias("copies"), F.sum("entries").alias("flags")),
        "listed-deliveries",
    )
    # A later delivery may have a different pair, so search the full feed for it.
    latest = (
        selective_join(
            deliveries, listed.select("txn_id").distinct(), ["txn_id"], "semi"
        )
        .groupBy("txn_id")
        .agg(F.max("received_at").alias("received_at"), F.lit(True).alias("is_latest"))
    )
    return (
        listed.join(latest, ["txn_id", "received_at"], "left")
        .groupBy("state")
        .agg(
            F.sum("flags").alias("flagged"),
            (F.sum("flags") - F.sum("copies")).alias("list_repeats"),
            (F.sum("copies") - F.count("is_latest")).alias("redeliveries"),
            F.count("is_latest").alias("payments"),
        )
    )


def find_formatting_misses(transactions: DataFrame, watch_list: DataFrame) -> DataFrame:
    """Return the transactions that match the watch list only after both sides are normalized."""
    valid_entries = _with_normalized_pair(watch_list).filter(
        is_non_empty("clean_card") & is_non_empty("clean_ipv4")
    )
    normalized = _with_normalized_pair(transactions.select("txn_id", *PAIR))
    matches = selective_join(
        normalized,
        valid_entries.select(*_NORMALIZED_PAIR).distinct(),
        _NORMALIZED_PAIR,
        "semi",
    )
    missed = screening.keep_cleared(matches, watch_list, traffic=transactions)
    return missed.select("txn_id", *PAIR, *_NORMALIZED_PAIR)


def status_agreement(sanitized: DataFrame, watch_list: DataFrame) -> DataFrame:
    """Count flagged rows per state by whether the list status is missing, equal or different.

    List rows are aggregated before joining, so duplicates on both sides cannot cause join fan-out.
    """
    has_status = is_non_empty("status")
    per_pair = watch_list.groupBy(*PAIR).agg(
        F.count("*").alias("flagged"), F.count_if(~has_status).alias("no_status")
    )
    per_status = (
        watch_list.filter(has_status)
        .groupBy(*PAIR, F.col("status").alias("state"))
        .agg(F.count("*").alias("agreeing"))
    )
    listed = selective_join(sanitized, per_pair, PAIR)
    hot = HotKeys(sanitized, TRANSACTION_FIELDS)
    compared = skew_safe_join(listed, per_status, TRANSACTION_FIELDS, "left", hot)
    return (
        compared.fillna(0, ["agreeing"])
        .groupBy("state")
        .agg(
            *(F.sum(name).alias(name) for name in ("flagged", "no_status", "agreeing"))
        )
        .withColumn(
            "differing", F.col("flagged") - F.col("no_status") - F.col("agreeing")
        )
    )


def evaluate_match_rules(
    transactions: DataFrame, watch_list: DataFrame, labels: DataFrame
) -> DataFrame:
    """Evaluate the pair, card and address match rules against analysts' fraud labels."""
    payments = get_labelled_payments(
        transactions.select("txn_id", *PAIR, "received_at"), labels
    )
    predictions = screening.mark_by_every_rule(
        payments, watch_list, traffic=transactions
    )
    matrices = predictions.agg(
        F.array(*map(_confusion_matrix, screening.MATCH_RULES)).alias("rules")
    )
    true_positives = F.col("true_positives")
    return matrices.select(F.inline("rules")).withColumns(
        {
            "precision": F.try_divide(
                true_positives, true_positives + F.col("false_positives")
            ),
            "recall": F.try_divide(
                true_positives, true_positives + F.col("false_negatives")
            ),
        }
    )


def _confusion_matrix(rule: str) -> Column:
    is_flagged = F.col(f"{rule}_listed")
    is_fraud = F.col("is_fraud")
    return F.struct(
        F.lit(rule).alias("match_rule"),
        F.count_if(is_flagged & is_fraud).alias("true_positives"),
        F.count_if(is_flagged & ~is_fraud).alias("false_positives"),
        F.count_if(~is_flagged & is_fraud).alias("false_negatives"),
        F.count_if(~is_flagged & ~is_fraud).alias("true_negatives"),
    )


def _with_normalized_pair(df: DataFrame) -> DataFrame:
    return df.withColumns(
        dict(zip(_NORMALIZED_PAIR, (clean_card(CARD), clean_address(ADDRESS))))
    )
