"""Check that incremental jobs reach the same final state however input is batched or replayed."""

from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cardsieve import schemas
from cardsieve.plans.backfill import split_by_arrival
from cardsieve.plans.incremental_screening import IncrementalScreening
from cardsieve.plans.nightly_close import NightlyClose
from cardsieve.plans.payment_table import PaymentTable
from cardsieve.plans.retention import Archive
from cardsieve.queries import sql
from cardsieve.sources.tables import Tables
from tests.awkward_tables import START
from tests.helpers import assert_matches_sql, to_multiset, rows


@pytest.fixture
def tables(spark, awkward_dir):
    return Tables(spark, awkward_dir)


def test_arrival_batches_are_ordered_and_contain_each_row_once(tables):
    batches = [
        rows(batch) for batch in split_by_arrival(tables.transactions, "received_at", 3)
    ]
    assert to_multiset(sum(batches, [])) == to_multiset(tables.transactions)
    for earlier, later in zip(batches, batches[1:]):
        assert max(row[-1] for row in earlier) < min(row[-1] for row in later)


def test_file_ledger_recovers_from_failed_commit(
    spark, tables, awkward, tmp_path, fail_commit
):
    job = IncrementalScreening(spark, str(tmp_path))
    lines_df = tables.transaction_lines
    assert job.run(lines_df.filter(F.col("landed_at") == START), tables.watch_list) == 2
    flagged_before = to_multiset(job.flagged())

    fail_commit(1)
    with pytest.raises(OSError):
        job.run(
            lines_df.filter(F.col("landed_at") <= START + timedelta(2)),
            tables.watch_list,
        )
    assert to_multiset(job.flagged()) == flagged_before

    assert job.run(lines_df, tables.watch_list) == 8
    assert job.run(lines_df, tables.watch_list) == 0
    assert_matches_sql(
        job.ledger(), sql.load_statement("incremental_file_screening"), tables.folder
    )
    ledger = rows(job.ledger())
    assert to_multiset(job.flagged().select("file_id")) == {
        (row[0],): row[3] for row in ledger if row[3]
    }
    original_file_ids = {
        file_id for file_id, duplicate_of, *_ in ledger if duplicate_of is None
    }
    malformed = [row for row in awkward["transaction_lines"] if row[2].count(",") < 2]
    assert to_multiset(job.rejected()) == to_multiset(
        [row for row in malformed if row[0] in original_file_ids]
    )


def test_payment_upsert_is_idempotent_and_order_independent(
    spark, tables, tmp_path, fail_commit
):
    table = PaymentTable(spark, str(tmp_path))
    first, second, third = split_by_arrival(tables.transactions, "received_at", 3)
    table.upsert(second)
    fail_commit(1)
    with pytest.raises(OSError):
        table.upsert(third)
    for batch in (third, first, second):
        table.upsert(batch)
    assert_matches_sql(
        table.read(), sql.load_statement("transaction_upsert"), tables.folder
    )


def test_correction_moves_payment_without_rewriting_other_partitions(spark, tmp_path):
    def make_delivery(txn_id: int, txn_day: int, received_day: int) -> tuple:
        txn_time = START + timedelta(txn_day)
        received_at = START + timedelta(received_day)
        return (txn_id, "4", "a", "AZ", txn_time, received_at)

    table = PaymentTable(spark, str(tmp_path))
    for batch in (
        [make_delivery(1, 0, 0), make_delivery(2, 1, 1)],
        [make_delivery(1, 2, 5)],
    ):
        table.upsert(spark.createDataFrame(batch, schemas.CARD_TRANSACTIONS_SCHEMA))
    txn_dates = {
        txn_id: str(day)
        for txn_id, day in rows(table.read().select("txn_id", "txn_date"))
    }
    assert table.read().count() == 2 and txn_dates == {1: "2025-03-10", 2: "2025-03-09"}
    assert len(list(tmp_path.glob("_versions/txn_date=2025-03-09/*"))) == 1
    for reader in (spark.read, spark.read.schema(schemas.CARD_TRANSACTIONS_SCHEMA)):
        with pytest.raises(Exception, match="READ_THROUGH_THE_JOURNAL"):
            reader.parquet(str(tmp_path)).collect()


def test_nightly_close_recovers_from_failure_between_table_commits(
    spark, tables, tmp_path, fail_commit
):
    def close_through(days: int) -> None:
        job.close_through(
            START.date() + timedelta(days), tables.transactions, tables.watch_list
        )

    job = NightlyClose(spark, str(tmp_path))
    fail_commit(2)
    with pytest.raises(OSError):
        close_through(1)
    published = to_multiset(job.ledger())
    close_through(999)
    assert published and published < to_multiset(job.ledger())
    assert_matches_sql(
        job.ledger(), sql.load_statement("nightly_report_close"), tables.folder
    )


@pytest.mark.parametrize("commit", [1, 2])
def test_purge_leaves_no_plaintext_copy_after_failed_commit(
    spark, tmp_path, fail_commit, commit
):
    # The card numbers are synthetic.
    records = [
        (n, f"400000000000{n}", "a", "AA", None, START + timedelta(hours=n))
        for n in range(5)
    ]
    watch_list_df = spark.createDataFrame(
        [(*records[0][1:3], None)], schemas.WATCH_LIST_SCHEMA
    )
    archive = Archive(spark, str(tmp_path))
    archive.start_from(spark.createDataFrame(records, schemas.CARD_TRANSACTIONS_SCHEMA))
    fail_commit(commit)
    with pytest.raises(OSError):
        archive.purge(F.lit(records[3][-1]), watch_list_df)
    archive.purge(F.lit(records[4][-1]), watch_list_df)

    erased = [(n, "4000*********", None, *records[n][3:], "erased") for n in (1, 2, 3)]
    assert sorted(rows(archive.read())) == [
        (*records[0], "held"),
        *erased,
        (*records[4], "current"),
    ]
    files = (pq.ParquetFile(file).read() for file in tmp_path.rglob("*.parquet"))
    cards_on_disk = {card for file in files for card in file[schemas.CARD].to_pylist()}
    assert cards_on_disk == {records[0][1], "4000*********", records[4][1]}
