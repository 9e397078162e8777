"""Tests for atomic writes to stored tables."""

import random
from datetime import date

import pytest

from cardsieve.sources import pruning, stored_tables
from cardsieve.sources.files import Folder, Journal
from cardsieve.sources.stored_tables import DELETED, DailyTable, KeyedTable, StoredTable
from tests.helpers import to_multiset, rows


def test_journal_returns_latest_entry(spark, tmp_path):
    assert Journal(spark, str(tmp_path)).latest() is None
    for number in range(20):
        Journal(spark, str(tmp_path)).add({"number": number})
        assert Journal(spark, str(tmp_path)).latest() == {"number": number}


def test_metadata_file_is_never_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.create_json("entry.json", 1)
    with pytest.raises(FileExistsError):
        folder.create_json("entry.json", 2)
    assert folder.read_json("entry.json") == 1


def test_failed_commit_leaves_table_unchanged(spark, tmp_path, fail_commit):
    table = StoredTable(spark, str(tmp_path), "id bigint")
    assert rows(table.read()) == []
    table.replace(spark.range(2))
    fail_commit(1)
    with pytest.raises(OSError):
        table.replace(spark.range(5, 9))
    assert sorted(rows(table.read())) == [(0,), (1,)]
    assert len(table.unused_folders()) == 1


def test_self_overwrite_is_idempotent_per_batch(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), "id bigint")
    table.append(spark.range(1), batch_id=0)
    for batch_id in (0, 1, 1, 2):
        table.replace(table.read().selectExpr("id + 10 AS id"), batch_id)
    assert rows(table.read()) == [(20,)]


def test_replace_days_overwrites_only_specified_partitions(spark, tmp_path):
    schema = "id int, day date"
    first_day = date(2025, 3, 1)
    second_day = date(2025, 3, 2)
    table = DailyTable(spark, str(tmp_path), schema, "day")
    table.append(
        spark.createDataFrame([(1, first_day), (2, second_day), (3, None)], schema)
    )
    table.replace_days(
        spark.createDataFrame([(4, second_day)], schema), [first_day, None]
    )
    assert sorted(rows(table.read())) == [(2, second_day), (4, second_day)]
    assert rows(table.read_days([first_day])) == []


def test_appended_folders_are_compacted_per_day(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored_tables, "FOLDERS_PER_MERGE", 2)
    schema = "id int, day date"
    table = DailyTable(spark, str(tmp_path), schema, "day")
    records = [(number, date(2025, 3, 2 if number else 1)) for number in range(10)]
    for row in records:
        table.append(spark.createDataFrame([row], schema))
    assert sorted(rows(table.read())) == records and len(table.folders()) == 3
    assert rows(table.read_last_written()) == records[-1:]


@pytest.mark.parametrize(
    "limit, ranges", [(9, [(-9, -9), (1, 5), (90, 91)]), (3, [(-9, 91)])]
)
def test_covering_ranges_exclude_widest_gaps(spark, monkeypatch, limit, ranges):
    monkeypatch.setattr(pruning, "MAX_RANGES", 3)
    monkeypatch.setattr(pruning, "MAX_VALUES", limit)
    values_df = spark.createDataFrame(
        [(n,) for n in (1, 2, 2, 5, 90, 91, -9, None)], "n bigint"
    )
    assert pruning.find_covering_ranges(values_df, values_df.n) == ranges
    assert values_df.filter(pruning.overlaps(ranges, "n")).count() == 7


@pytest.mark.parametrize("max_pending", [0, 2, None])
def test_upserts_match_dict_semantics(spark, tmp_path, monkeypatch, max_pending):
    monkeypatch.setattr(stored_tables, "FOLDERS_PER_MERGE", 3)
    table = KeyedTable(
        spark, str(tmp_path), "k int, v int", ["k"], max_pending=max_pending
    )
    rng, expected = random.Random(1), {}
    for step in range(7):
        batch = [(key, step, rng.random() < 0.3) for key in rng.sample(range(8), 4)]
        table.upsert(spark.createDataFrame(batch, f"k int, v int, {DELETED} boolean"))
        expected |= {key: None if deleted else value for key, value, deleted in batch}
        assert to_multiset(table.read()) == to_multiset(
            [row for row in expected.items() if row[1] is not None]
        )
