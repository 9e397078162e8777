"""Jobs that log each alert exactly once, even with duplicate or late-arriving input."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.times import (
    HOUR,
    get_dates_within_span,
    shift_timestamp,
    utc_date,
)
from cardsieve.operators import privacy, screening
from cardsieve.operators.prefilter import prefilter_join_sides, selective_join
from cardsieve.schemas import ADDRESS, MASKED_CARD, PAIR, text_schema
from cardsieve.sources.pruning import find_covering_ranges, overlaps
from cardsieve.sources.scratch import materialize
from cardsieve.sources.stored_tables import DailyTable, StoredTable
from cardsieve.streaming.base import FileFeed, StreamingJob


class DeduplicatedAlerts(StreamingJob):
    """Logs one masked alert per watch-listed transaction, in the first batch that contains it.

    Deduplication state is stored in a table sorted by transaction ID, so each batch looks up only
    its own IDs. A duplicate raises a new alert only if it arrives more than `forget_after` after
    the delivery that last raised one.
    """

    _IDENTITY = ["txn_id", *PAIR]

    def __init__(
        self,
        transactions: FileFeed,
        watch_list: DataFrame,
        folder: str,
        forget_after: timedelta | None = None,
    ):
        super().__init__(transactions.spark, folder)
        self._transactions = transactions
        self._entries = screening.prepare_lookup(watch_list)
        self._forget_after = forget_after
        seen_schema = (
            f"txn_id bigint, {text_schema(*PAIR, 'vendor')}, received_at timestamp"
        )
        alert_schema = f"txn_id bigint, {text_schema(MASKED_CARD, ADDRESS, 'vendor')}"
        self._seen = StoredTable(
            self.spark, f"{folder}/_seen", seen_schema, sorted_by="txn_id"
        )
        self._log = StoredTable(self.spark, f"{folder}/alerts", alert_schema)

    def stream(self) -> DataFrame:
        payments = self._transactions.stream().select(*self._IDENTITY, "received_at")
        return screening.sanitize(payments)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id > self._seen.last_batch_id():
            self._seen.append(self._unseen(batch), batch_id)
        self._log.append(
            privacy.replace_with_mask(self._seen.read_last_written()), batch_id
        )

    def read(self) -> DataFrame:
        return self._log.read()

    def _unseen(self, batch: DataFrame) -> DataFrame:
        matches = self._entries.join(batch, "semi").groupBy(*self._IDENTITY, "vendor")
        matches = materialize(
            matches.agg(F.min("received_at").alias("received_at")), "listed"
        )
        seen = _prune_to_batch("txn_id", self._seen.read(), matches)
        join_conditions = [matches[name] == seen[name] for name in self._IDENTITY]
        if self._forget_after is not None:
            join_conditions.append(
                matches["received_at"]
                <= shift_timestamp(seen["received_at"], self._forget_after)
            )
        return matches.join(seen, join_conditions, "anti")


class RetroactiveAlerts(StreamingJob):
    """Alerts on a card/address pair's payments within `look_back` before the pair was reported.

    Either side of the join may arrive first and with unbounded delay, so both must be retained
    indefinitely. That is too large for the executors' state store, so each side is stored in a
    table partitioned by date and sorted by pair hash. New rows on one side are joined only with the
    partitions they can match on the other, so old rows are never rejoined with each other.
    """

    def __init__(
        self,
        transactions: FileFeed,
        changes: FileFeed,
        folder: str,
        look_back: timedelta = 72 * HOUR,
    ):
        super().__init__(transactions.spark, folder)
        self._transactions = transactions
        self._changes = changes
        self._look_back = look_back

        def create_history_table(name: str, columns_ddl: str) -> DailyTable:
            schema = f"{columns_ddl}, {text_schema(*PAIR)}, pair_hash bigint, day date"
            return DailyTable(
                self.spark, f"{folder}/{name}", schema, "day", sorted_by="pair_hash"
            )

        payment_schema = "txn_id bigint, txn_time timestamp"
        alert_schema = f"change_id bigint, {payment_schema}, {text_schema(*PAIR)}, changed_at timestamp"
        self._payments = create_history_table("payments", payment_schema)
        self._reports = create_history_table(
            "reports", "change_id bigint, changed_at timestamp"
        )
        self._log = StoredTable(
            self.spark, f"{folder}/alerts", alert_schema, sorted_by="txn_id"
        )

    def stream(self) -> DataFrame:
        payments = self._transactions.stream().select("txn_id", "txn_time", *PAIR)
        additions = self._changes.stream().filter(F.col("change_type") == "add")
        reports = additions.select("change_id", "changed_at", *PAIR)
        events = payments.dropna().unionByName(
            reports.dropna(), allowMissingColumns=True
        )
        return events.withColumn("pair_hash", F.xxhash64(*PAIR))

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        payments, reports = self._payments, self._reports
        new_payments, new_reports = self._remember(batch, batch_id)

        def prune_history(history: DataFrame, new_rows: DataFrame) -> DataFrame:
            return _prune_to_batch("pair_hash", history, new_rows, if_it_pays=True)

        report_dates = get_dates_within_span(
            payments.last_written_days(), self._look_back
        )
        payment_dates = get_dates_within_span(
            reports.last_written_days(), -self._look_back
        )
        # `later_reports` includes the new reports, so those only need a join with older payments.
        later_reports = prune_history(reports.read_days(report_dates), new_payments)
        older_payments = prune_history(payments.read_older(payment_dates), new_reports)
        matches = self._alerts(new_payments, later_reports).union(
            self._alerts(older_payments, new_reports)
        )
        alerts = materialize(matches.distinct(), "alerts")
        existing_alerts = _prune_to_batch("txn_id", self._log.read(), alerts)
        self._log.append(alerts.join(existing_alerts, alerts.columns, "anti"), batch_id)

    def read(self) -> DataFrame:
        return self._log.read()

    def _remember(self, batch: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """Append the batch's payments and reports to their tables and return the written rows.

        Each action on a batch rescans both feeds in full, so it is evaluated only once. Reports are
        written with the payments, using the payment columns, and staged in the null-date partition,
        which holds no payments and is never read by lookups. They are then copied to their own
        table.
        """
        payment_columns = {
            "day": utc_date("txn_time"),
            "txn_id": F.coalesce("txn_id", "change_id"),
            "txn_time": F.coalesce("txn_time", "changed_at"),
        }
        self._payments.append(batch.withColumns(payment_columns), batch_id)
        written = self._payments.read_last_written()
        staged = written.filter(F.isnull("day"))
        reports = staged.withColumnsRenamed(
            {"txn_id": "change_id", "txn_time": "changed_at"}
        )
        self._reports.append(
            reports.withColumn("day", utc_date("changed_at")), batch_id
        )
        return written.filter(F.isnotnull("day")), self._reports.read_last_written()

    def _alerts(self, payments: DataFrame, reports: DataFrame) -> DataFrame:
        """Join payments to reports on pair and day, exploding reports over their lookback dates."""
        lookback_start = shift_timestamp("changed_at", -self._look_back)
        days = F.explode(F.sequence(utc_date(lookback_start), utc_date("changed_at")))
        daily_reports = reports.drop("pair_hash").distinct().withColumn("day", days)
        join_keys = [*PAIR, "day"]
        candidates, daily_reports = prefilter_join_sides(
            payments, daily_reports, join_keys
        )
        return (
            selective_join(candidates, daily_reports, join_keys)
            .filter(
                (F.col("txn_time") >= lookback_start)
                & (F.col("txn_time") < F.col("changed_at"))
            )
            .select(*self._log.schema.names)
        )


def _prune_to_batch(
    column: str, stored: DataFrame, batch: DataFrame, if_it_pays: bool = False
) -> DataFrame:
    """Prune a table sorted by `column` to ranges that cover the batch's values.

    The result may include non-matching rows. With `if_it_pays`, pruning is skipped when the table
    is smaller than the batch.
    """
    ranges = find_covering_ranges(batch, F.col(column), stored if if_it_pays else None)
    return stored.filter(overlaps(ranges, column))
