"""A date-partitioned table with the latest row for each payment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve import schemas
from cardsieve.functions.times import utc_date
from cardsieve.operators.payments import get_latest_deliveries
from cardsieve.operators.prefilter import selective_join
from cardsieve.sources.scratch import dropping_working_tables, materialize
from cardsieve.sources.stored_tables import DailyTable, distinct_days


class PaymentTable:
    """Payments stored under `path`, partitioned by UTC payment date."""

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{schemas.CARD_TRANSACTIONS_SCHEMA}, txn_date date"
        self._table = DailyTable(spark, path, schema, "txn_date")

    def read(self) -> DataFrame:
        """Return the latest delivery of each payment, with its `txn_date`."""
        return self._table.read()

    @dropping_working_tables()
    def upsert(self, deliveries: DataFrame) -> None:
        """Upsert a batch atomically. A delivery replaces the stored one only if it is newer.

        Batches can therefore be replayed or applied out of order. New payments are appended to
        their date partition, and only partitions with superseded rows are rewritten.
        """
        incoming = get_latest_deliveries(deliveries).withColumn(
            "txn_date", utc_date("txn_time")
        )
        if not self._table.exists():
            self._table.append(incoming)
            return

        matched = materialize(self._stored_rivals(deliveries), "rivals")
        superseded = matched.filter("superseded")
        unchanged = matched.filter(~F.col("superseded"))
        days = distinct_days(superseded, F.col("txn_date"))
        retained = self._table.read_days(days).join(superseded, "txn_id", "anti")
        self._table.replace_days(
            retained.unionByName(incoming.join(unchanged, "txn_id", "anti")), days
        )

    def _stored_rivals(self, deliveries: DataFrame) -> DataFrame:
        """Return the stored payments that also appear in the batch, with a `superseded` flag.

        Reads only three columns, and only from files that overlap the batch's `txn_id` range.
        """
        latest = deliveries.groupBy("txn_id").agg(F.max("received_at").alias("latest"))
        min_id, max_id = map(
            F.lit, deliveries.agg(F.min("txn_id"), F.max("txn_id")).first()
        )
        stored = self._table.read().filter(F.col("txn_id").between(min_id, max_id))
        is_superseded = (F.col("latest") > F.col("received_at")).alias("superseded")
        return selective_join(stored, latest, ["txn_id"]).select(
            "txn_id", "txn_date", is_superseded
        )
