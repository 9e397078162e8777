"""Parse, validate and store incoming transactions."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.functions.times import DAY, shift_timestamp
from cardsieve.operators import parsing, quality, timeliness
from cardsieve.plans.backfill import split_by_arrival
from cardsieve.plans.incremental_screening import IncrementalScreening
from cardsieve.plans.payment_table import PaymentTable
from cardsieve.plans.retention import Archive
from cardsieve.plans.screening_run import quarantine_malformed
from cardsieve.sources import exports
from cardsieve.sources.scratch import scratch_path
from cardsieve.sources.tables import Tables


def parse_transaction_files(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Parse raw transaction lines into fields and identify malformed lines.

    Malformed lines are quarantined at `output` with their file, line number and text. If `strict`
    is set, any malformed line raises an error.
    """
    lines_df = Tables(spark, data_dir).transaction_lines.drop("landed_at")
    quarantine_malformed(
        lines_df, output or scratch_path(spark, "malformed-lines"), strict
    )
    return parsing.split_transaction_lines(lines_df).drop("line")


def screening_funnel_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's lines by outcome: malformed, no vendor, watch-listed or cleared."""
    tables = Tables(spark, data_dir)
    return quality.funnel_by_file(tables.transaction_lines, tables.watch_list)


def transaction_quality_checks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run nine data quality checks, quarantine failing rows and count failures per check."""
    transactions_df = Tables(spark, data_dir).transactions
    path = output or scratch_path(spark, "failing-rows")
    quarantined_df = exports.write_parquet(
        quality.get_failing_rows(transactions_df), path
    )
    return quality.build_check_report(quarantined_df, transactions_df.count())


def delivery_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival latency per payment date to show when each day's reports are final."""
    return timeliness.delivery_delays(Tables(spark, data_dir).transactions)


def incremental_file_screening(
    spark: SparkSession, data_dir: str, output: str | None = None, runs: int = 2
) -> DataFrame:
    """Screen archived files in arrival order, skipping duplicate files, and return the ledger."""
    tables = Tables(spark, data_dir)
    job = IncrementalScreening(spark, output or scratch_path(spark, "incremental"))
    for batch_df in split_by_arrival(tables.transaction_lines, "landed_at", runs):
        job.run(batch_df, tables.watch_list)
    return job.ledger()


def transaction_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None, batches: int = 2
) -> DataFrame:
    """Upsert the feed in batches into a date-partitioned table with one row per payment."""
    table = PaymentTable(spark, output or scratch_path(spark, "payments"))
    for batch_df in split_by_arrival(
        Tables(spark, data_dir).transactions, "received_at", batches
    ):
        table.upsert(batch_df)
    return table.read()


def card_data_retention_purge(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    retention: timedelta = 30 * DAY,
) -> DataFrame:
    """Archive the feed and purge card and IP from expired rows, retaining matches as evidence."""
    tables = Tables(spark, data_dir)
    archive = Archive(spark, output or scratch_path(spark, "kept"))
    archive.start_from(tables.transactions)
    latest_micros = tables.transactions.agg(
        F.max(F.unix_micros("received_at"))
    ).first()[0]
    cutoff = shift_timestamp(
        F.timestamp_micros(F.lit(latest_micros).cast("bigint")), -retention
    )
    archive.purge(cutoff, tables.watch_list)
    return archive.read()
