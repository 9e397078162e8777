"""Test watch list matching and its downstream outputs. All card numbers are synthetic."""

import hashlib
import hmac

import pytest

from cardsieve import schemas
from cardsieve.operators import quality, reports, screening
from cardsieve.operators.parsing import MalformedLineError
from cardsieve.queries import intake, outputs, sql
from tests.helpers import to_multiset, rows, run_sql

TRANSACTION_SCHEMA = schemas.text_schema(*schemas.TRANSACTION_FIELDS)


@pytest.fixture
def sanitized(spark):
    payments = [
        *[("41", "a", "AZ", "house brand")] * 2,
        ("42", "", "TN", "visa"),
        ("41", "b", "AZ", "visa"),
        ("43", None, "AZ", "visa"),
    ]
    return spark.createDataFrame(payments, schemas.FLAGGED_SCHEMA)


@pytest.fixture
def watch_list(spark):
    entries = [
        ("41", "a", "TN"),
        ("41", "a", None),
        ("42", "", None),
        ("44", "b", None),
    ]
    return spark.createDataFrame(
        [*entries, ("43", None, None)], schemas.WATCH_LIST_SCHEMA
    )


def test_sanitize_drops_unknown_cards_and_keeps_duplicates(spark):
    card_numbers = [
        "30200",
        "30000",
        "30000",
        "30400",
        "60110",
        "60120",
        "credit_card_number",
    ]
    transactions = spark.createDataFrame(
        [(card, "a", "AZ") for card in card_numbers], TRANSACTION_SCHEMA
    )
    valid_cards = screening.sanitize(transactions).select(schemas.CARD, "vendor")
    assert to_multiset(valid_cards) == {
        ("30000", "diners"): 2,
        ("30400", "diners"): 1,
        ("60110", "discover"): 1,
    }


def test_duplicate_keys_multiply_flagged_rows_and_nulls_never_match(
    sanitized, watch_list
):
    expected = {("41", "a", "AZ", "house brand"): 4, ("42", "", "TN", "visa"): 1}
    assert to_multiset(screening.flag(sanitized, watch_list)) == expected


def test_flag_preserves_input_columns(sanitized, watch_list):
    projected = sanitized.select("state", *schemas.PAIR)
    flagged = screening.flag(projected, watch_list.withColumnRenamed("status", "state"))
    assert flagged.columns == projected.columns
    assert flagged.count() == 5


def test_union_of_listed_and_cleared_rows_equals_input(sanitized, watch_list):
    listed = to_multiset(screening.keep_listed(sanitized, watch_list))
    assert listed.total() == 3
    assert listed + to_multiset(
        screening.keep_cleared(sanitized, watch_list)
    ) == to_multiset(sanitized)


def test_reports_use_input_vendor_and_have_consistent_totals(
    spark, sanitized, watch_list
):
    matches = screening.match(sanitized, watch_list)
    assert set(rows(reports.add_to_summary(reports.empty_summary(spark), matches))) == {
        ("total", None, 5),
        ("state", "AZ", 4),
        ("state", "TN", 1),
        ("vendor", "house brand", 4),
        ("vendor", "visa", 1),
    }


def test_reconciliation_detects_missing_duplicated_and_modified_rows(spark):
    def make_df(*values):
        return spark.createDataFrame([(value,) for value in values], "x string")

    targets = {
        "same": make_df("", None, "a", "a"),
        "off": make_df(None, None, "a"),
        "gone": make_df(),
    }
    result = quality.reconcile(make_df("a", "a", "", None), targets)
    assert rows(result) == [("same", 4, 0, 0), ("off", 3, 2, 1), ("gone", 0, 4, 0)]


def test_preview_returns_up_to_twenty_export_rows(spark, data_dir):
    export = to_multiset(run_sql(sql.load_statement("export_json_lines"), data_dir))
    preview = to_multiset(outputs.flagged_preview(spark, data_dir))
    assert preview <= export
    assert preview.total() == min(20, export.total())


def test_tokenized_export_contains_no_plaintext_card_numbers(
    spark, awkward_dir, tmp_path
):
    key = b"made-up test key"
    expected = [
        (hmac.new(key, card.encode(), hashlib.sha256).hexdigest(), masked_card, *rest)
        for card, *rest, masked_card in rows(
            run_sql(sql.load_statement("export_json_lines"), awkward_dir)
        )
    ]
    result = outputs.tokenized_export(
        spark, awkward_dir, str(tmp_path / "tokens"), key=key
    )
    assert (
        to_multiset(result)
        == to_multiset(spark.read.parquet(str(tmp_path / "tokens")))
        == to_multiset(expected)
    )


def test_tokenized_export_has_no_default_key(spark, awkward_dir):
    with pytest.raises(TypeError, match="key"):
        outputs.tokenized_export(spark, awkward_dir)


def test_quarantine_contains_each_failing_row_once(
    spark, awkward, awkward_dir, tmp_path
):
    report = intake.transaction_quality_checks(
        spark, awkward_dir, str(tmp_path / "failing")
    )
    quarantined = rows(spark.read.parquet(str(tmp_path / "failing")))
    assert to_multiset([row[:-1] for row in quarantined]) <= to_multiset(
        awkward["card_transactions"]
    )
    failures_by_check = to_multiset(
        [(name,) for row in quarantined for name in row[-1]]
    )
    assert failures_by_check == {
        (name,): failure_count for name, failure_count, _ in rows(report)
    }


def test_strict_parsing_fails_after_quarantining(spark, awkward, awkward_dir, tmp_path):
    with pytest.raises(MalformedLineError, match="line_no"):
        intake.parse_transaction_files(
            spark, awkward_dir, str(tmp_path / "bad"), strict=True
        )
    expected = [
        row[:3] for row in awkward["transaction_lines"] if row[2].count(",") < 2
    ]
    assert to_multiset(spark.read.parquet(str(tmp_path / "bad"))) == to_multiset(
        expected
    )
