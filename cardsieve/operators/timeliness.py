"""Screening timeliness metrics: feed latency, watch list lag and the impact of entry expiry."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsieve.functions.times import DAY, HOUR, MINUTE, to_micros, utc_date
from cardsieve.operators import screening
from cardsieve.operators.prefilter import selective_join
from cardsieve.schemas import PAIR

DELAY_LIMITS = {"minute": MINUTE, "hour": HOUR, "day": DAY, "three_days": 3 * DAY}
IDLE_LIMITS_IN_DAYS = (1, 3, 7, 14, 28)


def delivery_delays(transactions: DataFrame) -> DataFrame:
    """Return total deliveries, counts within each delay limit and max delay per UTC payment date.

    A delivery timestamped before its payment is treated as having zero delay.
    """
    delay = F.greatest(_micros_between("txn_time", "received_at"), F.lit(0))
    within_limit_counts = (
        F.count_if(delay <= to_micros(limit)).alias(f"within_{name}")
        for name, limit in DELAY_LIMITS.items()
    )
    return (
        transactions.filter(F.isnotnull("txn_time"))
        .groupBy(utc_date("txn_time").alias("txn_date"))
        .agg(
            F.count("*").alias("deliveries"),
            *within_limit_counts,
            (F.max(delay) / 1e6).alias("max_seconds"),
        )
    )


def detection_lag(
    transactions: DataFrame, watch_list: DataFrame, changes: DataFrame
) -> DataFrame:
    """For each pair that `changes` adds to the watch list, count payments missed before listing.

    Uses the pair's earliest addition. `before_report` counts its payments before `reported_at`,
    and `lag_seconds` is the time from the first of those to the report. `in_transit` counts
    payments between `reported_at` and `arrived_at`, which a faster change feed would have caught.
    Payments are deduplicated, using the transaction time from the latest delivery.
    """
    report_times = F.struct(
        F.col("changed_at").alias("reported_at"),
        F.col("received_at").alias("arrived_at"),
    )
    first_reports = (
        changes.filter(F.col("change_type") == "add")
        .dropna(subset=PAIR)
        .groupBy(*PAIR)
        .agg(F.min(report_times).alias("earliest"))
        .select(*PAIR, "earliest.*")
        .join(screening.get_listed_values(watch_list), list(PAIR), "anti")
    )
    txn_time = F.col("txn_time")
    is_before_report = txn_time < F.col("reported_at")
    missed_counts = (
        selective_join(
            transactions.select("txn_id", *PAIR, txn_time, "received_at"),
            first_reports,
            PAIR,
        )
        .groupBy(*first_reports.columns, "txn_id")
        .agg(F.max_by(txn_time, "received_at").alias("txn_time"))
        .groupBy(*PAIR)
        .agg(
            F.count_if(is_before_report).alias("before_report"),
            F.count_if(~is_before_report & (txn_time < F.col("arrived_at"))).alias(
                "in_transit"
            ),
            F.min(F.when(is_before_report, txn_time)).alias("first_paid_at"),
        )
    )
    return (
        first_reports.join(missed_counts, list(PAIR), "left")
        .fillna(0, ["before_report", "in_transit"])
        .withColumn(
            "lag_seconds", _micros_between("first_paid_at", "reported_at") / 1e6
        )
        .drop("first_paid_at")
    )


def estimate_expiry_impact(
    transactions: DataFrame,
    watch_list: DataFrame,
    limits: Sequence[int] = IDLE_LIMITS_IN_DAYS,
    first_day: date | None = None,
) -> DataFrame:
    """Estimate the impact of expiring listed pairs after `idle_days` full UTC days without a hit.

    All pairs are observed from `first_day` (by default the feed's first payment date) through the
    feed's last payment date. Returns one row per limit with the number of listed `pairs`, expired
    pairs including those with no hits (`struck_pairs`), pairs with a hit after expiry
    (`returning_pairs`), total `hits`, and hits after expiry (`missed_hits`). Hits are
    pre-aggregated by day, so each pair's window partition has at most one row per day.
    """
    txn_date = utc_date("txn_time")
    min_date, max_date = transactions.agg(F.min(txn_date), F.max(txn_date)).first()
    start_date, end_date = (
        F.lit(bound).cast("date") for bound in (first_day or min_date, max_date)
    )
    daily_hits = (
        screening.keep_listed(transactions.filter(txn_date >= start_date), watch_list)
        .groupBy(*PAIR, txn_date.alias("day"))
        .agg(F.count("*").alias("hits"))
    )
    # A zero-hit sentinel row on the day after the end date closes each pair's final idle period.
    sentinels = screening.get_listed_values(watch_list).select(
        *PAIR, F.date_add(end_date, 1), F.lit(0)
    )
    pair_window = Window.partitionBy(*PAIR).orderBy("day")
    idle_since = F.coalesce(F.date_add(F.lag("day").over(pair_window), 1), start_date)
    idle_periods = (
        daily_hits.union(sentinels)
        .withColumn("pause", F.datediff("day", idle_since))
        .withColumn("longest_pause", F.max("pause").over(pair_window))
        .withColumn("is_last_hit", F.lead("hits").over(pair_window) == 0)
    )

    def sum_hits_if(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("hits"))), F.lit(0))

    def build_metrics(limit: int) -> Column:
        is_sentinel = F.col("hits") == 0
        is_expired = F.col("longest_pause") >= limit
        return F.struct(
            F.lit(limit).alias("idle_days"),
            F.count_if(is_sentinel).alias("pairs"),
            F.count_if(is_sentinel & is_expired).alias("struck_pairs"),
            F.count_if(F.col("is_last_hit") & is_expired).alias("returning_pairs"),
            sum_hits_if(F.lit(True)).alias("hits"),
            sum_hits_if(is_expired).alias("missed_hits"),
        )

    return idle_periods.agg(
        F.array(*map(build_metrics, limits)).alias("limits")
    ).select(F.inline("limits"))


def _micros_between(start_col: str, end_col: str) -> Column:
    return F.unix_micros(end_col) - F.unix_micros(start_col)
