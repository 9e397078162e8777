"""Deduplicate deliveries into payments. The feed may redeliver a payment, possibly corrected."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsieve.operators.prefilter import selective_join
from cardsieve.operators.screening import mark_listed, sanitize
from cardsieve.schemas import PAIR
from cardsieve.sources.scratch import materialize


def get_latest_deliveries(transactions: DataFrame) -> DataFrame:
    """Return the latest delivery of each `txn_id` by `received_at`, preserving its null values."""
    payload = F.struct(*(name for name in transactions.columns if name != "txn_id"))
    latest = transactions.groupBy("txn_id").agg(
        F.max_by(payload, "received_at").alias("latest")
    )
    return latest.select("txn_id", "latest.*")


def get_labelled_payments(transactions: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the latest delivery of each analyst-labelled payment, with its fraud label."""
    non_null_labels = labels.drop("reviewed_at").filter(F.isnotnull("is_fraud"))
    return get_latest_deliveries(
        selective_join(transactions, non_null_labels, ["txn_id"])
    )


def stratified_sample(
    transactions: DataFrame, watch_list: DataFrame, per_stratum: int = 25, seed: int = 0
) -> DataFrame:
    """Randomly sample payments, stratified by `vendor` and `listed`, with sampling weights.

    Payments are ranked by a seeded hash of their ID, so the sample does not depend on row order or
    partitioning. Each task emits only its own top-ranked rows per stratum.
    """
    stratum_cols = ["vendor", "listed"]
    latest = get_latest_deliveries(transactions.select("txn_id", *PAIR, "received_at"))
    marked = mark_listed(sanitize(latest), watch_list, traffic=transactions)
    payments = materialize(marked.select(*stratum_cols, "txn_id"), "strata")
    sample_window = Window.partitionBy(*stratum_cols).orderBy(
        F.xxhash64(F.lit(seed), "txn_id"), "txn_id"
    )
    ranked = payments.withColumn("draw_no", F.row_number().over(sample_window))
    stratum_sizes = payments.groupBy(*stratum_cols).agg(
        F.count("*").alias("stratum_size")
    )
    weight = F.col("stratum_size") / F.least("stratum_size", F.lit(per_stratum))
    return (
        ranked.filter(F.col("draw_no") <= per_stratum)
        .join(stratum_sizes, stratum_cols)
        .select(
            *stratum_cols, "draw_no", "txn_id", "stratum_size", weight.alias("weight")
        )
    )
