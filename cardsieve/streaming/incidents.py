"""Sessionize each card's watch-listed transactions into incidents, one per burst of activity."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsieve.functions.times import MINUTE, shift_timestamp, time_bucket_index
from cardsieve.operators import screening
from cardsieve.schemas import CARD, PAIR
from cardsieve.sources.pruning import find_covering_ranges, overlaps
from cardsieve.sources.scratch import materialize
from cardsieve.sources.stored_tables import DELETED, KeyedTable
from cardsieve.streaming.base import FileFeed, StreamingJob


class FraudIncidents(StreamingJob):
    """Tracks incidents: sessions of a card's watch-listed transactions with gaps up to `max_pause`.

    Spark's session windows would require a watermark, delay the output of open incidents and sort
    all rows for a hot key in one task. Instead, each batch is pre-aggregated to one span per card
    and `max_pause`-wide time bucket, and only those spans are merged with the card's stored
    incidents. Incidents are sorted by time, so a batch reads only those near its own buckets. Late
    data is never dropped, and a late row can merge two incidents.
    """

    def __init__(
        self,
        transactions: FileFeed,
        watch_list: DataFrame,
        folder: str,
        max_pause: timedelta = 30 * MINUTE,
    ):
        super().__init__(transactions.spark, folder)
        self._transactions = transactions
        self._entries = screening.prepare_lookup(watch_list)
        self._max_pause = max_pause
        schema = (
            f"{CARD} string, started_at timestamp, ended_at timestamp, txn_count bigint, "
            "first_slot bigint, last_slot bigint"
        )
        self._incidents = KeyedTable(
            self.spark,
            f"{folder}/incidents",
            schema,
            (CARD, "started_at"),
            sorted_by="first_slot",
        )

    def stream(self) -> DataFrame:
        return self._transactions.stream().select(*PAIR, "txn_time").dropna()

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        spans = materialize(
            self._entries.join(batch, "semi")
            .groupBy(CARD, time_bucket_index("txn_time", self._max_pause).alias("slot"))
            .agg(
                F.min("txn_time").alias("started_at"),
                F.max("txn_time").alias("ended_at"),
                F.count("*").alias("txn_count"),
            )
            .drop("slot"),
            "spans",
        )
        bucket_ranges = find_covering_ranges(
            spans, time_bucket_index("started_at", self._max_pause)
        )
        # Safe to push down: incidents only grow, so if an old version overlaps, so does the latest.
        candidates = self._incidents.read(overlaps(bucket_ranges, *self._reach())).drop(
            *self._reach()
        )
        upserts = merge_spans(
            candidates.join(spans, CARD, "semi"), spans, self._max_pause
        )
        self._incidents.upsert(upserts.withColumns(self._reach()), batch_id)

    def read(self) -> DataFrame:
        return self._incidents.read().drop(*self._reach())

    def _reach(self) -> dict[str, Column]:
        """Return the first and last time buckets whose transactions could merge into an incident."""
        return {
            "first_slot": time_bucket_index("started_at", self._max_pause) - 1,
            "last_slot": time_bucket_index("ended_at", self._max_pause) + 1,
        }


def merge_spans(
    incidents: DataFrame, spans: DataFrame, max_pause: timedelta
) -> DataFrame:
    """Return the upserts that merge new spans into existing incidents.

    The result has a row for each incident that contains a new span, and a tombstone for each
    existing incident that was merged into one with an earlier start.
    """
    all_spans = incidents.withColumn("is_new", F.lit(False)).unionByName(
        spans.withColumn("is_new", F.lit(True))
    )
    card_window = Window.partitionBy(CARD).orderBy("started_at", "is_new")
    prev_end = F.max("ended_at").over(
        card_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_incident = F.isnull(prev_end) | (
        F.col("started_at") > shift_timestamp(prev_end, max_pause)
    )
    incident_window = Window.partitionBy(CARD, "incident_no")
    merged = (
        all_spans.withColumn("opens", starts_incident)
        .withColumn("incident_no", F.count_if("opens").over(card_window))
        .withColumns(
            {
                "ended_at": F.max("ended_at").over(incident_window),
                "txn_count": F.sum("txn_count").over(incident_window),
                "changed": F.some("is_new").over(incident_window),
            }
        )
    )
    upserts = merged.filter(F.col("changed") & (F.col("opens") | ~F.col("is_new")))
    return upserts.select(*spans.columns, (~F.col("opens")).alias(DELETED))
