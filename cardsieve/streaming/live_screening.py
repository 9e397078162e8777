"""Screen the live feed against a watch list that changes while the job runs."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from cardsieve import schemas
from cardsieve.functions.vendors import has_vendor
from cardsieve.operators import list_changes, privacy, screening
from cardsieve.plans.watch_list_store import ChangingWatchList
from cardsieve.schemas import ADDRESS, CARD, MASKED_CARD, PAIR, text_schema
from cardsieve.sources.pruning import find_covering_ranges, overlaps
from cardsieve.sources.scratch import materialize
from cardsieve.sources.stored_tables import StoredTable
from cardsieve.streaming.base import FileFeed, StreamingJob
from cardsieve.streaming.watch_list_upserts import COMPACTION_INTERVAL_BATCHES


class LiveScreening(StreamingJob):
    """Logs a masked alert for each transaction that matches the watch list as of its arrival time.

    A change applies once it has both arrived and taken effect. Alerts are never retracted, so the
    two feeds must stay in sync: a transaction must not be in an earlier batch than a change that
    arrived before it. The job also maintains the current watch list in `watch_list`.
    """

    def __init__(
        self,
        transactions: FileFeed,
        changes: FileFeed,
        watch_list: DataFrame,
        folder: str,
    ):
        super().__init__(transactions.spark, folder)
        self._transactions = transactions
        self._changes = changes
        self.table = ChangingWatchList(
            self.spark, f"{folder}/watch_list", COMPACTION_INTERVAL_BATCHES
        )
        self.table.start_from(watch_list)

        details_ddl = text_schema(MASKED_CARD, ADDRESS, "state", "vendor")
        alert_schema = (
            f"txn_id bigint, received_at timestamp, {details_ddl}, change_id bigint"
        )
        event_schema = (
            f"{text_schema(*PAIR)}, {list_changes.LIST_EVENT_SCHEMA}, pair_hash bigint"
        )
        self._log = StoredTable(self.spark, f"{folder}/alerts", alert_schema)
        self._news = StoredTable(
            self.spark, f"{folder}/_news", event_schema, sorted_by="pair_hash"
        )
        if not self._news.exists():
            self._remember(list_changes.get_initial_list_events(watch_list))

    def stream(self) -> DataFrame:
        payments = self._transactions.stream().drop("txn_time")
        return payments.unionByName(self._changes.stream(), allowMissingColumns=True)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        is_payment = F.isnotnull("txn_id")
        observation = Observation()
        first_arrival = F.min(F.when(is_payment, F.unix_micros("received_at"))).alias(
            "first"
        )
        changes = batch.observe(observation, first_arrival).filter(
            F.isnotnull("change_id")
        )
        # Filters on a batch are not pushed down, so each action rescans both feeds in full.
        changes = materialize(changes.drop("txn_id", "state"), "changes")
        self.table.merge(changes, self._batch_path("quarantine", batch_id), batch_id)
        self._remember(list_changes.to_list_events(changes), batch_id)

        columns = "txn_id", "received_at", *schemas.TRANSACTION_FIELDS
        payments = batch.filter(is_payment).select(*columns)
        events = self._news.read()
        in_batch_ranges = overlaps(
            find_covering_ranges(payments, F.xxhash64(*PAIR), events), "pair_hash"
        )
        # The card is part of the join key, so the vendor filter can be applied to the smaller side.
        events = events.filter(in_batch_ranges & has_vendor(CARD))
        # Collapse each pair's history before the first payment, as only its final state matters.
        events = list_changes.rebase_list_events(
            events, F.timestamp_micros(F.lit(observation.get["first"]))
        )
        matches = screening.sanitize(
            list_changes.filter_listed_on_arrival(payments, events)
        )
        self._log.append(privacy.replace_with_mask(matches), batch_id)

    def read(self) -> DataFrame:
        return self._log.read()

    def _remember(self, events: DataFrame, batch_id: int | None = None) -> None:
        self._news.append(events.withColumn("pair_hash", F.xxhash64(*PAIR)), batch_id)
