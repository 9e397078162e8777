"""Compare watch-list snapshots, apply incremental changes and screen transactions against them.

Incremental changes apply in `changed_at` order, with ties broken by `change_id`, regardless of
arrival order or duplicate delivery.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.operators.periods import join_periods
from cardsieve.operators.prefilter import selective_join
from cardsieve.operators.screening import listed_pairs_with_status, get_listed_values
from cardsieve.operators.timelines import Timeline
from cardsieve.schemas import PAIR, TRANSACTION_FIELDS, WATCH_LIST_FIELDS

# A pair's listing state and when screening first knew it. The greatest `verdict` takes precedence.
LIST_EVENT_SCHEMA = "known_at timestamp, verdict struct<changed_at: timestamp, change_id: bigint, listed: boolean>"


def diff_watch_lists(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the pairs that differ between two lists, as 'added', 'removed' or 'status_changed'."""
    per_status = (
        _union_snapshots(old, new)
        .groupBy(*WATCH_LIST_FIELDS)
        .agg(
            F.count_if(~F.col("is_new")).alias("old"), F.count_if("is_new").alias("new")
        )
    )
    per_pair = per_status.groupBy(*PAIR).agg(
        F.sum("old").alias("old_entries"),
        F.sum("new").alias("new_entries"),
        F.bool_or(F.least("old", "new") == 0).alias("differs"),
    )
    difference = (
        F.when(F.col("old_entries") == 0, "added")
        .when(F.col("new_entries") == 0, "removed")
        .otherwise("status_changed")
    )
    return per_pair.filter("differs").select(
        *PAIR, difference.alias("difference"), "old_entries", "new_entries"
    )


def rescreen(transactions: DataFrame, old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the transactions that are 'newly_listed' or 'no_longer_listed' under a new list.

    The lists are compared first, so transactions are joined only to the pairs that changed.
    """
    outcome = F.when(F.every("is_new"), "newly_listed").when(
        ~F.some("is_new"), "no_longer_listed"
    )
    changed_pairs = (
        _union_snapshots(old, new).groupBy(*PAIR).agg(outcome.alias("outcome")).dropna()
    )
    affected = selective_join(transactions, changed_pairs, PAIR)
    return affected.select("txn_id", *TRANSACTION_FIELDS, "outcome")


def find_invalid_changes(changes: DataFrame) -> DataFrame:
    """Return the changes with an unknown type or a null card or address."""
    return changes.filter(~_is_valid_change())


def get_initial_states(watch_list: DataFrame) -> DataFrame:
    """Return each listed pair's state before any change, in the schema of `get_latest_states`."""
    return listed_pairs_with_status(watch_list).select(
        *PAIR,
        F.lit(True).alias("listed"),
        "status",
        F.lit(None).cast("bigint").alias("last_change_id"),
        F.lit(None).cast("timestamp").alias("changed_at"),
    )


def get_latest_states(changes: DataFrame) -> DataFrame:
    """Return each changed pair's `listed` flag and status from its latest valid change."""
    is_add = _is_add_change()
    state = F.struct(
        is_add.alias("listed"),
        F.when(is_add, F.col("status")).alias("status"),
        F.col("change_id").alias("last_change_id"),
        "changed_at",
    )
    return (
        changes.filter(_is_valid_change())
        .groupBy(*PAIR)
        .agg(F.max_by(state, F.struct("changed_at", "change_id")).alias("state"))
        .select(*PAIR, "state.*")
    )


def build_listing_periods(watch_list: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the periods in which each pair was listed. A null start or end is unbounded."""
    timeline = Timeline(PAIR, "at")
    events = timeline.with_previous(
        _build_change_events(watch_list, changes), "was_listed", F.col("listed")
    )
    transitions = events.filter(
        F.col("listed") != F.coalesce("was_listed", F.lit(False))
    )
    periods = timeline.with_next(transitions, "listed_to", F.col("at")).filter("listed")
    return periods.select(*PAIR, F.col("at").alias("listed_from"), "listed_to")


def filter_listed_at_txn_time(
    transactions: DataFrame, watch_list: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return transactions whose pair was listed at `txn_time`, with the change that listed it."""
    events = Timeline(PAIR, "at").with_next(
        _build_change_events(watch_list, changes), "until", F.col("at")
    )
    payments = transactions.select("txn_id", *PAIR, "txn_time")
    listed = join_periods(
        payments, events.filter("listed"), PAIR, "txn_time", "at", "until"
    )
    return listed.select(*payments.columns, "change_id")


def get_initial_list_events(watch_list: DataFrame) -> DataFrame:
    """Convert the initial watch list to the schema of `to_list_events`.

    Timestamps are null, so these events count as always known and any change supersedes them.
    """
    return _news(
        get_initial_states(watch_list), "changed_at", "last_change_id", F.col("listed")
    )


def to_list_events(changes: DataFrame) -> DataFrame:
    """Convert valid changes to events with the pair and `LIST_EVENT_SCHEMA` columns.

    `known_at` is the later of `changed_at` and `received_at`.
    """
    return _news(
        changes.filter(_is_valid_change()), "received_at", "change_id", _is_add_change()
    )


def rebase_list_events(list_events: DataFrame, start: Column) -> DataFrame:
    """Set `known_at` to null for events known by `start`, so they count as always known."""
    return list_events.withColumn(
        "known_at", F.when(F.col("known_at") > start, F.col("known_at"))
    )


def filter_listed_on_arrival(
    transactions: DataFrame, list_events: DataFrame
) -> DataFrame:
    """Return transactions whose pair was known to be listed at `received_at`, with `change_id`."""
    timeline = Timeline(PAIR, "known_at")
    deduplicated = list_events.groupBy(*PAIR, "known_at").agg(
        F.max("verdict").alias("verdict")
    )
    effective_states = timeline.with_running_max(
        deduplicated, "standing", F.col("verdict")
    )
    periods = timeline.with_next(effective_states, "until", F.col("known_at")).filter(
        "standing.listed"
    )
    listed = join_periods(
        transactions,
        periods,
        PAIR,
        "received_at",
        "known_at",
        "until",
        costly_events=True,
    )
    return listed.select(*transactions.columns, "standing.change_id")


def _news(
    df: DataFrame, arrival_col: str, change_id_col: str, is_listed: Column
) -> DataFrame:
    state = F.struct(
        "changed_at", F.col(change_id_col).alias("change_id"), is_listed.alias("listed")
    )
    known_at = F.greatest("changed_at", arrival_col)
    return df.select(*PAIR, known_at.alias("known_at"), state.alias("verdict"))


def _is_add_change() -> Column:
    return F.col("change_type") == "add"


def _is_valid_change() -> Column:
    has_known_type = F.isnotnull("change_type") & F.col("change_type").isin(
        "add", "remove"
    )
    has_card, has_address = map(F.isnotnull, PAIR)
    return has_known_type & has_card & has_address


def _build_change_events(watch_list: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the latest change per pair and timestamp `at`, plus the initial list at a null time."""
    latest_changes = (
        changes.filter(_is_valid_change())
        .groupBy(*PAIR, F.col("changed_at").alias("at"))
        .agg(
            F.max_by(_is_add_change(), "change_id").alias("listed"),
            F.max("change_id").alias("change_id"),
        )
    )
    initial = get_listed_values(watch_list).withColumn("listed", F.lit(True))
    return latest_changes.unionByName(initial, allowMissingColumns=True)


def _union_snapshots(old: DataFrame, new: DataFrame) -> DataFrame:
    def tag_snapshot(entries: DataFrame, is_new: bool) -> DataFrame:
        return entries.select(*WATCH_LIST_FIELDS, F.lit(is_new).alias("is_new"))

    return tag_snapshot(old, False).union(tag_snapshot(new, True)).dropna(subset=PAIR)
