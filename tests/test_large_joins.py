"""Large-table joins match standard join results while minimizing shuffled rows."""

import random

import pytest
from pyspark.sql import functions as F

from cardsieve.operators import parsing, screening, sifting
from cardsieve.operators.periods import join_periods
from cardsieve.operators.prefilter import (
    BROADCAST_BUDGET_SETTING,
    CANDIDATE_COLUMN,
    KeyFilter,
    Lookup,
    prefilter_join_sides,
    selective_join,
)
from cardsieve.queries import sql
from cardsieve.sources.tables import Tables
from tests.awkward_tables import START, ONE_MICROSECOND
from tests.helpers import to_multiset, get_physical_plan, settings

BROADCAST_THRESHOLD_SETTING = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture
def only_summaries_fit(spark, as_if_huge):
    """Set the broadcast threshold below every table's size; key filters keep their usual budget."""
    with settings(spark, {BROADCAST_THRESHOLD_SETTING: "300"}):
        yield


@pytest.fixture(params=["small", "only_summaries_fit", "as_if_huge"])
def any_size(request):
    if request.param != "small":
        request.getfixturevalue(request.param)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_prefiltered_join_matches_standard_join(spark, only_summaries_fit, how):
    key = F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 3 == 1, F.col("id"))
    facts = spark.range(30_000).withColumn("key", key)
    lookup = spark.createDataFrame(
        [(7, 1), (7, 2), (4, 3), (None, 4), (5, 5)], "key long, v int"
    )
    joined = selective_join(facts, lookup, ["key"], how)
    assert "row_no" in get_physical_plan(joined) and "_salt" in get_physical_plan(
        joined
    )
    assert to_multiset(joined) == to_multiset(facts.join(lookup, ["key"], how))


def test_prefiltering_both_sides_preserves_join_result_without_broadcast(spark):
    key = F.when(F.col("id") % 1000 == 0, 7).when(
        F.col("id") % 2 == 1, F.col("id") * 100
    )
    facts = spark.range(100_000).withColumn("key", key)
    lookup = spark.range(10_000).select(
        F.nullif(F.col("id") % 5000, F.lit(0)).alias("key")
    )
    with settings(spark, {BROADCAST_THRESHOLD_SETTING: "20k"}):
        candidates, filtered_lookup = prefilter_join_sides(
            facts.coalesce(2), lookup, ["key"]
        )
        joined = selective_join(candidates, filtered_lookup, ["key"])
        assert candidates.count() < 1000 and "Broadcast" not in get_physical_plan(
            joined
        )
        assert to_multiset(joined) == to_multiset(facts.join(lookup, ["key"]))


def test_prefilter_is_selective_and_does_not_shuffle_facts(spark, only_summaries_fit):
    facts = spark.range(100_000, numPartitions=5).withColumn(
        "home", F.spark_partition_id()
    )
    candidates = (
        Lookup.of(spark.range(100), ["id"])
        .mark_suspects(facts)
        .filter(CANDIDATE_COLUMN)
    )
    assert 100 <= candidates.count() < 500
    assert (
        candidates.withColumn("now", F.spark_partition_id())
        .filter("now != home")
        .isEmpty()
    )


def test_key_filter_over_budget_is_not_broadcast(spark, only_summaries_fit):
    with settings(spark, {BROADCAST_BUDGET_SETTING: str(2**20 + 4000)}):
        joined = selective_join(spark.range(1_000_000), spark.range(5_000), ["id"])
    assert "Broadcast" not in get_physical_plan(joined)
    assert joined.count() == 5_000


@pytest.mark.parametrize("keys, passing_share", [(972_000, 0.006), (3_800_000, 0.18)])
def test_largest_key_filter_fits_broadcast_budget(spark, keys, passing_share):
    # Worst case: the budget allows slightly more rows than fit in a 2 MiB buffer.
    budget_bytes = 2**20 + 3800 * 1200
    with settings(spark, {BROADCAST_BUDGET_SETTING: str(budget_bytes)}):
        key_filter = KeyFilter.build_for_broadcast(spark.range(keys), ["id"])
        candidates = key_filter.keep_suspects(spark.range(keys - 50_000, keys + 50_000))
        with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
            assert 50_000 <= len(candidates.collect()) < 50_000 * (1 + passing_share)
    plan_node = candidates._jdf.queryExecution().executedPlan()
    while plan_node.nodeName() != "BroadcastExchange":
        plan_node = plan_node.children().last()
    assert (
        budget_bytes / 2 < plan_node.metrics().apply("dataSize").value() <= budget_bytes
    )


def test_screen_lines_reads_input_once_and_matches_separate_steps(
    spark, awkward_dir, any_size
):
    tables = Tables(spark, awkward_dir)
    rows_read = spark.sparkContext.accumulator(0)
    lines = tables.transaction_lines.select("file_id", "line")

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    screened = sifting.screen_lines(
        lines.mapInArrow(count_rows, lines.schema), tables.watch_list
    )
    materialized = spark.createDataFrame(screened.toArrow())
    assert rows_read.value == lines.count()
    assert to_multiset(sifting.get_malformed_lines(materialized)) == to_multiset(
        parsing.malformed_transaction_lines(lines)
    )
    sanitized = screening.sanitize(parsing.parse_transactions(lines))
    assert to_multiset(sifting.get_matches(materialized)) == to_multiset(
        screening.match(sanitized, tables.watch_list)
    )


def test_range_join_handles_periods_of_any_length(spark, any_size):
    rng, periods, events = random.Random(11), [], []
    for key, boundary_count in [("always", 0), ("few", 2), ("many", 150)]:
        # Boundaries are microseconds to centuries apart, on both sides of the epoch.
        offsets = (
            rng.choice([-1, 1]) * int(2 ** rng.uniform(0, 52))
            for _ in range(boundary_count)
        )
        boundaries = sorted({START + offset * ONE_MICROSECOND for offset in offsets})
        intervals = list(zip([None, *boundaries], [*boundaries, None]))
        periods += [
            (key, *interval)
            for index, interval in enumerate(intervals)
            if index % 3 != 1
        ]
        events += [
            (key, boundary + delta * ONE_MICROSECOND)
            for boundary in [START, *boundaries]
            for delta in (-1, 0, 0, 1)
        ]
    periods.append(("few", START, START))
    events += [("always", None), (None, START), ("never", START)]
    expected = [
        (key, event_time, start, end)
        for key, event_time in events
        for period_key, start, end in periods
        if event_time
        and key == period_key
        and (start or event_time) <= event_time < (end or event_time + ONE_MICROSECOND)
    ]
    joined = join_periods(
        spark.createDataFrame(events, "key string, at timestamp"),
        spark.createDataFrame(periods, "key string, since timestamp, until timestamp"),
        ["key"],
        "at",
        "since",
        "until",
    )
    assert to_multiset(joined) == to_multiset(expected)
