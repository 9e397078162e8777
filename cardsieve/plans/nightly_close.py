"""A ledger of listed payment counts by date, state and vendor, closed once per arrival date."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardsieve.functions.times import end_of_day, utc_date
from cardsieve.functions.vendors import get_vendor
from cardsieve.operators import screening
from cardsieve.operators.prefilter import selective_join
from cardsieve.schemas import CARD, TRANSACTION_FIELDS
from cardsieve.sources.scratch import dropping_working_tables, materialize
from cardsieve.sources.stored_tables import DELETED, KeyedTable, StoredTable

_GROUP = ("txn_date", "state", "vendor")
_GROUP_SCHEMA = "txn_date date, state string, vendor string"


class NightlyClose:
    """Posts each close's adjustments to previously published counts to the ledger under `folder`.

    A close counts each payment once, using its latest delivery as of that close. A late or
    corrected delivery therefore adjusts a past date. The ledger is append-only.
    """

    def __init__(self, spark: SparkSession, folder: str):
        ledger_schema = f"close_date date, {_GROUP_SCHEMA}, listed_payments bigint, adjustment bigint"
        counted_schema = f"txn_id bigint, counted_in struct<{_GROUP_SCHEMA}>"
        self._ledger = StoredTable(spark, f"{folder}/ledger", ledger_schema)
        self._counted = KeyedTable(
            spark, f"{folder}/_counted", counted_schema, ["txn_id"]
        )

    def ledger(self) -> DataFrame:
        """Return the new count and the `adjustment` for each group changed by each close."""
        return self._ledger.read()

    @dropping_working_tables()
    def close_through(
        self, last_day: date, transactions: DataFrame, watch_list: DataFrame
    ) -> None:
        """Close all open UTC arrival dates through `last_day`, reading only those dates.

        Each table tracks its own high-water mark, so a rerun recovers from a failure between the
        two writes.
        """
        received_at = F.col("received_at")
        arrivals = transactions.filter(received_at < end_of_day(last_day))
        if self._counted.exists():
            last_closed_date = date.fromordinal(self._counted.last_batch_id())
            arrivals = arrivals.filter(received_at >= end_of_day(last_closed_date))
        transitions = materialize(self._moves(arrivals, watch_list), "moves")

        batch_id = last_day.toordinal()
        latest_group = F.max_by("counted_in", "close_date")
        self._ledger.append(self._postings(transitions), batch_id)
        updates = transitions.groupBy("txn_id").agg(latest_group.alias("counted_in"))
        self._counted.upsert(
            updates.withColumn(DELETED, F.isnull("counted_in")), batch_id
        )

    def _moves(self, arrivals: DataFrame, watch_list: DataFrame) -> DataFrame:
        """Return each payment's group transitions, from `was_in` to `counted_in`, by close date."""
        min_id, max_id = map(
            F.lit, arrivals.agg(F.min("txn_id"), F.max("txn_id")).first()
        )
        counted = self._counted.read(F.col("txn_id").between(min_id, max_id))
        listed = screening.keep_listed(arrivals, watch_list)
        candidate_ids = (
            listed.select("txn_id").union(counted.select("txn_id")).distinct()
        )
        latest_delivery = F.max_by(
            F.struct(*TRANSACTION_FIELDS, "txn_time"), "received_at"
        )
        deliveries = (
            selective_join(arrivals, candidate_ids, ["txn_id"], "semi")
            .groupBy("txn_id", utc_date("received_at").alias("close_date"))
            .agg(latest_delivery.alias("last"))
            .select("txn_id", "close_date", "last.*")
            .withColumns({"txn_date": utc_date("txn_time"), "vendor": get_vendor(CARD)})
        )
        group_key = F.when(F.col("listed") & F.isnotnull("vendor"), F.struct(*_GROUP))
        txn_window = Window.partitionBy("txn_id").orderBy("close_date")
        return (
            screening.mark_listed(deliveries, watch_list, traffic=arrivals)
            .select("txn_id", "close_date", group_key.alias("counted_in"))
            .unionByName(counted, allowMissingColumns=True)
            .withColumn("was_in", F.lag("counted_in").over(txn_window))
            .filter(F.isnotnull("close_date") & ~F.equal_null("was_in", "counted_in"))
        )

    def _postings(self, transitions: DataFrame) -> DataFrame:
        if self._ledger.exists():
            last_posted_date = date.fromordinal(self._ledger.last_batch_id())
            transitions = transitions.filter(F.col("close_date") > last_posted_date)
        deltas = F.stack(F.lit(2), "counted_in", F.lit(1), "was_in", F.lit(-1))
        adjustments = (
            transitions.select("close_date", deltas.alias("group", "step"))
            .filter(F.isnotnull("group"))
            .select("close_date", "group.*", "step")
            .groupBy("close_date", *_GROUP)
            .agg(F.sum("step").alias("adjustment"))
            .filter(F.col("adjustment") != 0)
        )
        prior_totals = (
            self.ledger().groupBy(*_GROUP).agg(F.sum("adjustment").alias("adjustment"))
        )
        running_sum = F.sum("adjustment").over(
            Window.partitionBy(*_GROUP).orderBy("close_date")
        )
        combined = adjustments.unionByName(prior_totals, allowMissingColumns=True)
        return combined.withColumn("listed_payments", running_sum).filter(
            F.isnotnull("close_date")
        )
