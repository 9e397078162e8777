"""Incrementally updated counts over the transaction stream."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.times import HOUR, is_late, time_bucket_start
from cardsieve.operators import reports, screening
from cardsieve.operators.prefilter import CANDIDATE_COLUMN
from cardsieve.operators.skew import repeat_rows
from cardsieve.schemas import PAIR, TRANSACTION_FIELDS
from cardsieve.sources import exports
from cardsieve.sources.scratch import materialize
from cardsieve.sources.stored_tables import StoredTable
from cardsieve.streaming.base import FileFeed, StreamingJob


class RunningReports(StreamingJob):
    """Maintains running counts of flagged transactions: in total, by state and by vendor.

    Each batch is joined independently, with its own hot keys, and added to the stored counts, so
    late data is never dropped.
    """

    def __init__(self, transactions: FileFeed, watch_list: DataFrame, folder: str):
        super().__init__(transactions.spark, folder)
        self._transactions = transactions
        self._entries = screening.prepare_lookup(watch_list)
        self._reports = StoredTable(
            self.spark, f"{folder}/reports", reports.SUMMARY_SCHEMA
        )
        if not self._reports.exists():
            self._reports.replace(reports.empty_summary(self.spark))

    def stream(self) -> DataFrame:
        return screening.sanitize(
            self._transactions.stream().select(*TRANSACTION_FIELDS)
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        matches = self._entries.join(batch)
        self._reports.replace(
            reports.add_to_summary(self._reports.read(), matches), batch_id
        )

    def read(self) -> DataFrame:
        return self._reports.read()


class HourlyHitCounts(StreamingJob):
    """Counts transactions, watch list hits and late arrivals per event-time hour and vendor.

    Lateness is based on each row's event and arrival times rather than a watermark, which a single
    future-dated transaction would advance. Late rows are counted separately and written to the
    `late` side output.
    """

    _GROUP = ("hour_start", "vendor")
    _COUNTS = ("txn_count", "listed_count", "late_count")

    def __init__(self, transactions: FileFeed, watch_list: DataFrame, folder: str):
        super().__init__(transactions.spark, folder)
        self._transactions = transactions
        self._entries = screening.prepare_lookup(watch_list)
        counts_ddl = ", ".join(f"{name} bigint" for name in self._COUNTS)
        schema = f"hour_start timestamp, vendor string, {counts_ddl}"
        self._counts = StoredTable(self.spark, f"{folder}/counts", schema)

    def stream(self) -> DataFrame:
        return screening.sanitize(
            self._transactions.stream().filter(F.isnotnull("txn_time"))
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        aggregated = self._tally(batch)
        late = F.col("late")
        row_count = F.col("rows")
        late_rows = repeat_rows(aggregated.filter(late), "rows").select(*batch.columns)
        exports.write_parquet(late_rows, self._batch_path("late", batch_id))
        # Skip the lookup's prefilter, which was already applied during pre-aggregation.
        lookup = replace(self._entries, summary=None)
        increments = lookup.join(aggregated, "left").select(
            *self._GROUP,
            (row_count * (~late).cast("bigint")).alias("txn_count"),
            (row_count * (~late & F.isnotnull("entries")).cast("bigint")).alias(
                "listed_count"
            ),
            (row_count * late.cast("bigint")).alias("late_count"),
        )
        sums = (F.sum(name).alias(name) for name in self._COUNTS)
        totals = (
            increments.unionByName(self._counts.read()).groupBy(*self._GROUP).agg(*sums)
        )
        self._counts.replace(totals, batch_id)

    def read(self) -> DataFrame:
        return self._counts.read()

    def _tally(self, batch: DataFrame) -> DataFrame:
        """Pre-aggregate the batch, adding `hour_start`, `late` and the row count `rows`.

        Each action on a batch rescans its files in full, so it is reduced to a scratch table in one
        pass. Late rows keep all columns, candidate matches keep their card/address pair, and all
        other rows are only counted.
        """
        late = is_late("txn_time", "received_at")
        bucketed = batch.withColumns(
            {"hour_start": time_bucket_start("txn_time", HOUR), "late": late}
        )
        if self._entries.is_small:
            marked = self._entries.join(bucketed, "left").withColumn(
                CANDIDATE_COLUMN, F.isnotnull("entries")
            )
        elif self._entries.summary:
            marked = self._entries.mark_suspects(bucketed)
        else:
            # Every row is a candidate match, so a scratch table would be as large as the batch.
            return bucketed.withColumn("rows", F.lit(1))
        keep_when = {
            name: F.col("late") for name in batch.columns if name not in self._GROUP
        }
        keep_when |= {name: F.col("late") | F.col(CANDIDATE_COLUMN) for name in PAIR}
        detail_columns = (
            F.when(keep_when[name], F.col(name)).alias(name) for name in keep_when
        )
        grouped = marked.groupBy(*self._GROUP, "late", *detail_columns)
        return materialize(grouped.agg(F.count("*").alias("rows")), "tally")
