"""Test the batch job end to end, from text files to outputs. All card numbers are synthetic."""

import gzip
import json

import pytest

from cardsieve import cli
from cardsieve.operators.parsing import MalformedLineError
from cardsieve.plans.screening_run import RunOutputs, run_screening
from cardsieve.plans.watch_list_store import (
    open_watch_list,
    refresh_watch_list,
    stored_watch_list,
)
from cardsieve.streaming.base import FileFeed
from cardsieve.streaming.file_screening import FileScreening
from tests.awkward_tables import START, write_file
from tests.helpers import to_multiset, rows

VISA = "4000000000000002"
AMEX = "340000000000009"
UNKNOWN = "5300000000000006"
ENTRIES = [
    (VISA, "10.0.0.1", None),
    (VISA, "10.0.0.1", "TN"),
    (AMEX, "", ""),
    (UNKNOWN, "x", None),
]
EXPECTED_EXPORT = [
    *[(VISA, "10.0.0.1", "AZ", "visa", "4000000*********")] * 4,
    (AMEX, "", "07", "amex", "340000*********"),
]


@pytest.fixture
def places(tmp_path):
    transactions_dir = tmp_path / "transactions"
    delivery_dir = tmp_path / "delivery"
    transactions_dir.mkdir()
    delivery_dir.mkdir()
    (transactions_dir / "monday.csv").write_text(
        f"credit_card_number,ipv4,state\n{VISA},10.0.0.1,AZ\n{VISA},10.0.0.2,AZ\n\n{UNKNOWN},x,AZ\n"
    )
    (transactions_dir / "tuesday.csv.gz").write_bytes(
        gzip.compress(
            f"{VISA},10.0.0.1,AZ,a note\n{AMEX},,07\n{VISA},10.0.0.1\n".encode()
        )
    )
    (delivery_dir / "first").write_text(
        f"credit_card_number,ipv4\n {VISA},10.0.0.1\t\n{AMEX},,\n{AMEX}\n\n{VISA},10.0.0.2\n"
    )
    (delivery_dir / "second").write_text(
        f"{VISA},10.0.0.2\n{VISA},10.0.0.1,TN\n{UNKNOWN},x\n"
    )
    return str(transactions_dir), str(delivery_dir), str(tmp_path / "output")


def assert_complete(outputs: RunOutputs) -> None:
    assert (
        to_multiset(outputs.json_export())
        == to_multiset(outputs.parquet_export())
        == to_multiset(EXPECTED_EXPORT)
    )
    assert to_multiset(outputs.flagged()) == to_multiset(
        [row[:4] for row in EXPECTED_EXPORT]
    )
    assert to_multiset(outputs.reports()) == to_multiset(
        [
            ("total", None, 5),
            ("state", "AZ", 4),
            ("state", "07", 1),
            ("vendor", "visa", 4),
            ("vendor", "amex", 1),
        ]
    )
    assert to_multiset(
        stored_watch_list(outputs.spark, outputs.path("watch_list")).read()
    ) == to_multiset(ENTRIES)


def test_run_writes_all_outputs_and_quarantines_rejected_lines(spark, places):
    outputs = run_screening(spark, *places)
    assert_complete(outputs)
    malformed = spark.read.parquet(outputs.path("quarantine/transactions"))
    assert to_multiset(malformed.select("line")) == to_multiset(
        [("",), (f"{VISA},10.0.0.1",)]
    )
    rejected = spark.read.parquet(outputs.path("quarantine/watch_list"))
    assert to_multiset(rejected.select("line_no", "reason")) == to_multiset(
        [
            (1, "header"),
            (1, "header"),
            (4, "field_count"),
            (5, "blank"),
            (6, "after_blank"),
        ]
    )


@pytest.mark.parametrize(
    "commit, steps_left", [(2, 8), (4, 7), (5, 6), (7, 4), (10, 1)]
)
def test_interrupted_run_resumes_from_failed_step(
    spark, places, fail_commit, commit, steps_left
):
    fail_commit(commit)
    with pytest.raises(OSError):
        run_screening(spark, *places)
    executed_steps = []
    assert_complete(run_screening(spark, *places, after_step=executed_steps.append))
    assert len(executed_steps) == steps_left


def test_changed_input_overwrites_all_outputs_of_interrupted_run(
    spark, places, fail_commit, tmp_path
):
    fail_commit(10)
    with pytest.raises(OSError):
        run_screening(spark, *places)
    for name in ("first", "second"):
        (tmp_path / "delivery" / name).write_text("credit_card_number,ipv4\n")
    outputs = run_screening(spark, *places)
    assert rows(outputs.reports()) == [("total", None, 0)]
    assert rows(outputs.flagged()) == rows(outputs.parquet_export()) == []
    assert rows(outputs.json_export()) == []


def test_input_directories_are_read_recursively(spark, places, tmp_path):
    for nested_path in (
        "transactions/day=2/late/tuesday.csv.gz",
        "delivery/2025-03-04/second",
    ):
        source, *_, name = nested_path.split("/")
        (tmp_path / nested_path).parent.mkdir(parents=True)
        (tmp_path / source / name).rename(tmp_path / nested_path)
    outputs = run_screening(spark, *places)
    assert_complete(outputs)
    assert list(tmp_path.glob("output/_progress/**/*.parquet")) == []

    watch_list = open_watch_list(spark, outputs.path("watch_list"))
    job = FileScreening(
        FileFeed.of_text(spark, places[0]), watch_list, str(tmp_path / "job")
    )
    job.catch_up()
    assert to_multiset(job.read()) == to_multiset(EXPECTED_EXPORT)


def test_refresh_without_readable_files_raises_and_preserves_watch_list(
    spark, places, tmp_path
):
    table = stored_watch_list(spark, str(tmp_path / "list"))
    quarantine_path = str(tmp_path / "rejects")
    refresh_watch_list(table, places[1], quarantine_path)
    (tmp_path / "next" / "empty").mkdir(parents=True)
    (tmp_path / "next" / ".uploading").write_text(
        f"credit_card_number,ipv4\n{VISA},x\n"
    )
    with pytest.raises(FileNotFoundError):
        refresh_watch_list(table, str(tmp_path / "next"), quarantine_path)
    assert to_multiset(table.read()) == to_multiset(ENTRIES)


def test_stream_uses_only_latest_watch_list_version(spark, places, tmp_path):
    cli.main(["screen", *places])
    for name, entries in {"first": f"{VISA},10.0.0.1\n", "second": ""}.items():
        (tmp_path / "delivery" / name).write_text(f"credit_card_number,ipv4\n{entries}")
    cli.main(["screen", *places])

    payments = [
        (1, VISA, "10.0.0.1", "AZ", START, START),
        (2, AMEX, "", "AZ", START, START),
    ]
    write_file(tmp_path / "feed" / "0.parquet", "card_transactions", payments)
    paths = [
        str(tmp_path / name) for name in ("feed", "output/watch_list", "job", "result")
    ]
    cli.main(["stream", "running_reports", *paths[:3], "--result", paths[3]])
    assert ("total", None, 1) in rows(spark.read.parquet(paths[3]))


def test_strict_run_fails_without_leaking_card_number(spark, places):
    with pytest.raises(MalformedLineError) as exc_info:
        run_screening(spark, *places, strict=True)
    assert VISA not in str(exc_info.value)


def test_failed_refresh_raises_and_preserves_watch_list(spark, places, tmp_path):
    table = stored_watch_list(spark, str(tmp_path / "list"))
    quarantine_path = str(tmp_path / "rejects")
    for _ in range(2):
        refresh_watch_list(table, places[1], quarantine_path)
    # Add a deliberately corrupt gzip file so the refresh fails.
    (tmp_path / "delivery" / "third.gz").write_bytes(b"not gzip at all")
    with pytest.raises(Exception, match="third.gz"):
        refresh_watch_list(table, places[1], quarantine_path)
    assert to_multiset(table.read()) == to_multiset(ENTRIES)


def test_cli_query_writes_output_and_result(spark, awkward_dir, tmp_path):
    options = [f"--{name}={tmp_path / name}" for name in ("output", "result")]
    cli.main(["query", "flagged_by_vendor", awkward_dir, *options])
    report = spark.read.csv(str(tmp_path / "output"), "vendor string, count bigint")
    assert (
        to_multiset(report)
        == to_multiset(spark.read.parquet(str(tmp_path / "result")))
        != {}
    )
