"""Mine interpretable screening rules from analyst labels."""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.times import utc_hour
from cardsieve.operators.payments import get_labelled_payments
from cardsieve.schemas import ADDRESS, CARD
from cardsieve.sources.scratch import materialize

PATTERN_ATTRIBUTES = ("card_start", "state", "day_quarter")
ISSUER_DIGITS = 6


def find_risky_patterns(
    transactions: DataFrame,
    labels: DataFrame,
    min_frauds: int = 5,
    min_lift: float = 2.0,
) -> DataFrame:
    """Find combinations of card prefix (BIN), state and six-hour bucket with a high fraud rate.

    A pattern constrains one, two or all three attributes; a null attribute is a wildcard. Its
    `lift` is its fraud rate divided by the fraud rate of all labeled payments.
    """
    counts = materialize(
        get_labelled_payments(transactions.drop(ADDRESS), labels)
        .groupBy(
            F.left(CARD, F.lit(ISSUER_DIGITS)).alias("card_start"),
            "state",
            F.floor(utc_hour("txn_time") / 6).cast("int").alias("day_quarter"),
        )
        .agg(F.count("*").alias("payments"), F.count_if("is_fraud").alias("frauds")),
        "cells",
    )
    sums = [F.sum(name).alias(name) for name in ("payments", "frauds")]
    totals = counts.agg(*sums).first()

    # A payment with a null attribute only matches patterns with a wildcard for that attribute.
    is_pattern = reduce(
        and_,
        ((F.grouping(name) == 1) | F.isnotnull(name) for name in PATTERN_ATTRIBUTES),
    )
    patterns = counts.cube(*PATTERN_ATTRIBUTES).agg(
        *sums, is_pattern.alias("is_pattern")
    )

    # Cross-multiply as decimals so floating-point error cannot drop a lift of exactly `min_lift`.
    observed = F.col("frauds").cast("decimal(15, 0)") * F.lit(totals.payments).cast(
        "decimal(15, 0)"
    )
    expected = F.col("payments").cast("decimal(15, 0)") * F.lit(totals.frauds).cast(
        "decimal(15, 0)"
    )
    is_risky = observed >= expected * F.lit(min_lift).cast("decimal(6, 3)")
    return (
        patterns.filter(
            F.col("is_pattern") & (F.col("frauds") >= min_frauds) & is_risky
        )
        .dropna(how="all", subset=PATTERN_ATTRIBUTES)
        .select(
            *PATTERN_ATTRIBUTES,
            "payments",
            "frauds",
            (observed.cast("double") / expected).alias("lift")
        )
    )
