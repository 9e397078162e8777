"""Tests for the watch list timeliness reports, using hand-computed expected results."""

from datetime import UTC, date, datetime, timedelta

import pytest

from cardsieve import schemas
from cardsieve.operators.timeliness import detection_lag, estimate_expiry_impact
from tests.helpers import rows


def make_noon_timestamp(day: int) -> datetime:
    return datetime(2025, 3, day, 12, tzinfo=UTC)


def payments(spark, *deliveries: tuple):
    """Build a transactions DataFrame from (txn_id, card, paid_day, received_day) tuples."""
    records = [
        (
            txn_id,
            card,
            "a",
            "AA",
            make_noon_timestamp(paid_day),
            make_noon_timestamp(received_day),
        )
        for txn_id, card, paid_day, received_day in deliveries
    ]
    return spark.createDataFrame(records, schemas.CARD_TRANSACTIONS_SCHEMA)


@pytest.fixture
def march(spark):
    """Return transactions for March 1-20 and a watch list of cards with varied payment activity."""
    days_by_card = {
        "steady": range(1, 21, 3),
        "late": [11, 12],
        "paused": [1, 7, 7],
        "never": [],
    }
    deliveries = [
        (0, card, day, day) for card in days_by_card for day in days_by_card[card]
    ]
    watch_list_df = spark.createDataFrame(
        [(card, "a", None) for card in days_by_card], schemas.WATCH_LIST_SCHEMA
    )
    return payments(spark, *deliveries, (0, "unlisted", 20, 20)), watch_list_df


def test_expiry_counts_idle_days_before_first_and_after_last_hit(march):
    # Idle periods in days: at most 2 for "steady", 10 and 8 for "late", 5 and 13 for "paused".
    assert rows(estimate_expiry_impact(*march, limits=(2, 5, 10, 11, 20, 21))) == [
        (2, 4, 4, 3, 12, 10),
        (5, 4, 3, 2, 12, 4),
        (10, 4, 3, 1, 12, 2),
        (11, 4, 2, 0, 12, 0),
        (20, 4, 1, 0, 12, 0),
        (21, 4, 0, 0, 12, 0),
    ]


def test_expiry_supports_later_start_date(march):
    assert rows(estimate_expiry_impact(*march, [5], first_day=date(2025, 3, 7))) == [
        (5, 4, 3, 0, 9, 0)
    ]


def test_detection_lag_deduplicates_payments_by_latest_timestamp(spark):
    duplicates = [(1, "4", 2, 2)] * 2 + [(1, "4", 2, 4)]
    corrections = [(2, "4", 1, 1), (2, "4", 6, 9)]
    payments_df = payments(spark, *duplicates, *corrections, (3, "4", 8, 8))
    change_rows = [
        (1, "add", "4", "a", None, make_noon_timestamp(5), make_noon_timestamp(7))
    ]
    changes_df = spark.createDataFrame(change_rows, schemas.WATCH_LIST_CHANGES_SCHEMA)
    result_df = detection_lag(
        payments_df, spark.createDataFrame([], schemas.WATCH_LIST_SCHEMA), changes_df
    )
    assert rows(result_df) == [
        (
            "4",
            "a",
            make_noon_timestamp(5),
            make_noon_timestamp(7),
            1,
            1,
            timedelta(3).total_seconds(),
        )
    ]
