"""Behavioral alerts on card usage over time, independent of the watch list."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.text import is_non_empty, is_state_code
from cardsieve.functions.times import HOUR, MINUTE, to_micros
from cardsieve.operators.payments import get_latest_deliveries
from cardsieve.operators.skew import HotKeys
from cardsieve.operators.timelines import Timeline, with_trailing_sum
from cardsieve.schemas import CARD


def find_velocity_alerts(
    transactions: DataFrame, min_payments: int = 5, window: timedelta = 10 * MINUTE
) -> DataFrame:
    """Return the times when a card has at least `min_payments` payments in the trailing `window`.

    Duplicate deliveries of a payment with the same `txn_time` are counted once.
    """
    counts = (
        transactions.filter(is_non_empty(CARD) & F.isnotnull("txn_time"))
        .groupBy(CARD, "txn_time")
        .agg(F.count_distinct("txn_id").alias("payments"))
    )
    windowed = with_trailing_sum(
        counts, "recent_payments", "payments", [CARD], "txn_time", window
    )
    return windowed.filter(F.col("recent_payments") >= min_payments).drop("payments")


def find_rapid_state_changes(
    transactions: DataFrame, max_gap: timedelta = HOUR
) -> DataFrame:
    """Return payments made in a different state within `max_gap` of the card's previous payment."""
    latest = get_latest_deliveries(
        transactions.select("txn_id", CARD, "state", "txn_time", "received_at")
    )
    payments = latest.drop("received_at").filter(
        is_non_empty(CARD) & F.isnotnull("txn_time") & is_state_code("state")
    )
    timeline = Timeline(
        [CARD], "txn_time", ["txn_id"], hot=HotKeys(transactions, [CARD])
    )
    lagged = timeline.with_previous(
        payments, "previous", F.struct("txn_id", "state", "txn_time")
    )
    gap_micros = F.unix_micros("txn_time") - F.unix_micros("previous.txn_time")
    state_changed = F.col("state") != F.col("previous.state")
    return lagged.filter(state_changed & (gap_micros <= to_micros(max_gap))).select(
        "txn_id",
        CARD,
        "state",
        F.col("previous.txn_id").alias("previous_txn_id"),
        F.col("previous.state").alias("previous_state"),
        (gap_micros / 1e6).alias("gap_seconds"),
    )
