"""The core job's physical plans avoid unnecessary shuffles and reads."""

import re

import pytest
from pyspark.sql import functions as F

from cardsieve.operators import parsing, screening
from cardsieve.plans.backfill import split_by_arrival
from cardsieve.queries import outputs, reporting, vendors
from cardsieve.sources import exports
from cardsieve.sources.tables import Tables
from tests.helpers import get_physical_plan


@pytest.fixture
def tables(spark, sample_dir):
    return Tables(spark, sample_dir)


def plan_after_first_scan(plan: str) -> str:
    """Return the plan downstream of the transaction scan, which is the left side of every join."""
    return plan[: plan.index("FileScan")]


def test_flagged_total_reads_only_join_key_columns(spark, sample_dir):
    plan = get_physical_plan(reporting.flagged_total(spark, sample_dir))
    columns_read = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert columns_read == ["credit_card_number:string,ipv4:string"] * 2


@pytest.mark.parametrize(
    "query",
    [
        outputs.masked_payload_bytes,
        vendors.classify_by_rule_table,
    ],
)
def test_small_lookups_are_broadcast_without_shuffling_transactions(
    spark, sample_dir, query
):
    downstream_plan = plan_after_first_scan(get_physical_plan(query(spark, sample_dir)))
    assert "BroadcastHashJoin" in downstream_plan and "Exchange" not in downstream_plan


@pytest.mark.parametrize("report", ["total", "by state", "tiers"])
def test_reports_aggregate_before_shuffling(spark, tables, as_if_huge, report):
    sanitized = screening.sanitize(tables.transactions)
    result = {
        "total": lambda: reporting.flagged_total(spark, tables.folder),
        "by state": lambda: screening.count_matches(
            sanitized, tables.watch_list, "state"
        ),
        "tiers": lambda: reporting.partial_match_tiers(spark, tables.folder),
    }[report]()
    before_first_shuffle = plan_after_first_scan(get_physical_plan(result)).rpartition(
        "Exchange"
    )[2]
    assert (
        "partial_count" in before_first_shuffle and "Join" not in before_first_shuffle
    )


def test_line_is_not_reparsed_for_each_prefix(tables):
    def count_parse_expressions(prefix_count: int) -> int:
        rules = {"house": [str(number) for number in range(prefix_count)]}
        transactions = parsing.parse_transactions(tables.transaction_lines)
        downstream_plan = plan_after_first_scan(
            get_physical_plan(screening.sanitize(transactions, rules))
        )
        return downstream_plan.count("substring_index")

    assert count_parse_expressions(40) == count_parse_expressions(2) > 0


def test_arrival_batch_filter_is_pushed_down(tables):
    first_batch, _ = split_by_arrival(tables.transactions, "received_at", 2)
    assert re.search(
        r"PushedFilters: .*LessThanOrEqual\(received_at", get_physical_plan(first_batch)
    )


def test_write_parallelism_scales_with_state_row_count(spark, tmp_path):
    state = F.when(F.col("id") % 1000 == 0, "AA").otherwise("BB").alias("state")
    flagged = spark.range(80_000, numPartitions=16).select(
        F.lit("visa").alias("vendor"), state
    )
    exports.write_parquet_by_state(flagged, str(tmp_path / "export"))
    assert len(list(tmp_path.glob("export/state_folder=AA/*.parquet"))) == 1
    assert len(list(tmp_path.glob("export/state_folder=BB/*.parquet"))) == 8
