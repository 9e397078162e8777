"""Skew-safe joins and timelines match standard results and distribute hot keys across tasks."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cardsieve.operators import skew
from cardsieve.operators.skew import HotKeys, repeat_rows, skew_safe_join
from cardsieve.operators.timelines import Timeline, with_trailing_sum
from tests.awkward_tables import START
from tests.helpers import to_multiset, get_physical_plan, rows, settings, task_metrics


@pytest.fixture
def skewed(spark):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    return spark.range(300_000, numPartitions=64).select(key.alias("key"))


@pytest.fixture
def events(spark):
    rng = random.Random(3)
    records = [
        (
            rng.choice("aaabc"),
            START
            + timedelta(seconds=rng.choice([rng.randrange(200), rng.randrange(9000)])),
            event_id,
            rng.choice([None] * 8 + [event_id]),
        )
        for event_id in range(600)
    ]
    return spark.createDataFrame(
        records, "key string, time timestamp, id int, value int"
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_standard_join(spark, as_if_huge, how):
    keys = [1] * 50 + [None] * 30 + [7] * 30 + [2, 3, 4]
    facts = spark.createDataFrame(list(enumerate(keys)), "id int, key int")
    lookup = spark.createDataFrame(
        [(1, 1), (1, 2), (2, 3), (None, 4), (9, 5)], "key int, v int"
    )
    joined = skew_safe_join(facts, lookup, ["key"], how)
    assert "_salt" in get_physical_plan(
        joined
    ) and "Broadcast" not in get_physical_plan(joined)
    assert to_multiset(joined) == to_multiset(facts.join(lookup, ["key"], how))


def test_detects_only_the_hot_key(skewed):
    hot_keys = HotKeys(skewed, ["key"])
    assert rows(skewed.filter(hot_keys.is_hot()).distinct()) == [(0,)]


def test_hot_key_detection_reads_only_sampled_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(skew, "SAMPLED_FILES", 60)
    for file in range(200):
        lines = (
            f"{file}-{line}\n" if line % 4 else "everywhere\n" for line in range(1000)
        )
        (tmp_path / f"{file}.txt").write_text("".join(lines))
    (tmp_path / "large.txt").write_text("one file\n" * 100_000)
    keys = spark.read.text(str(tmp_path)).select(F.upper("value").alias("key"))

    sampled, weight = skew.sample_files(keys)
    sampled_files = {
        name for (name,) in rows(sampled.select("_metadata.file_name").distinct())
    }
    assert "large.txt" in sampled_files and len(sampled_files) < 100
    assert sampled.agg(F.sum(weight)).first()[0] == pytest.approx(300_000, rel=0.5)
    # Delete the unsampled files so any attempt to read them fails.
    for file in tmp_path.iterdir():
        if file.name not in sampled_files:
            file.unlink()
    is_hot = HotKeys(keys, ["key"]).is_hot()
    assert set(rows(sampled.filter(is_hot).distinct())) == {
        ("EVERYWHERE",),
        ("ONE FILE",),
    }


def test_join_distributes_hot_key_across_partitions(spark, skewed):
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    with settings(spark, conf_overrides):
        joined = skew_safe_join(skewed, skewed.groupBy("key").count(), ["key"])
        partition_sizes = [
            size for _, size in rows(joined.groupBy(F.spark_partition_id()).count())
        ]
    assert sum(partition_sizes) == 300_000
    assert max(partition_sizes) < 300_000 / 10


def test_rows_are_repeated_across_block_boundaries(spark):
    expected = {(1,): 1, (2,): 10_000, (3,): 10_001, (4,): 25_000}
    repeat_counts = spark.createDataFrame(
        [(*key, n) for key, n in expected.items()], "id int, n long"
    )
    assert to_multiset(repeat_rows(repeat_counts, "n")) == expected


def test_bucketed_timeline_matches_per_key_window(events):
    timeline = Timeline(["key"], "time", ["id"])
    value = F.col("value")
    key_window = Window.partitionBy("key").orderBy("time", "id")
    for timeline_fn, window_fn in [
        (timeline.with_previous, F.lag),
        (timeline.with_next, F.lead),
    ]:
        expected = events.withColumn("x", window_fn(value).over(key_window))
        assert to_multiset(timeline_fn(events, "x", value)) == to_multiset(expected)


def test_lead_after_running_max_reuses_partitioning(events):
    timeline = Timeline(["key"], "time", ["id"])
    events = events.withColumn("time", F.when(F.col("id") % 50 > 0, F.col("time")))
    key_window = Window.partitionBy("key").orderBy("time", "id")
    running_max = timeline.with_running_max(events, "x", F.col("value"))
    result = timeline.with_next(running_max, "y", F.col("x"))
    expected = events.withColumn("x", F.max("value").over(key_window))
    assert (
        get_physical_plan(result).count("Exchange")
        == get_physical_plan(running_max).count("Exchange") + 1
    )
    assert to_multiset(result) == to_multiset(
        expected.withColumn("y", F.lead("x").over(key_window))
    )


@pytest.mark.parametrize("busy", ["false", "key = 'a'", "true"])
def test_timeline_result_is_independent_of_hot_keys(events, as_if_huge, busy):
    timeline = Timeline(
        ["key"], "time", ["id"], hot=HotKeys(events.filter(busy), ["key"])
    )
    key_window = Window.partitionBy("key").orderBy("time", "id")
    value = F.col("value")
    for timeline_fn, window_fn in [
        (timeline.with_previous, F.lag),
        (timeline.with_next, F.lead),
    ]:
        result = timeline_fn(events, "x", value)
        assert (get_physical_plan(result).count("Exchange") == 1) == (busy == "false")
        assert to_multiset(result) == to_multiset(
            events.withColumn("x", window_fn(value).over(key_window))
        )


def test_hot_key_with_identical_timestamps_is_distributed_across_tasks(
    spark, skewed, tmp_path
):
    burst = skewed.withColumns(
        {"time": F.lit(START), "id": F.monotonically_increasing_id()}
    )
    conf_overrides = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    with settings(spark, conf_overrides), task_metrics(
        spark, tmp_path / "events"
    ) as tasks:
        timeline = Timeline(["key"], "time", ["id"], hot=HotKeys(burst, ["key"]))
        lagged = timeline.with_previous(burst, "previous", F.col("id"))
        assert lagged.filter("previous < id").count() == 100_000 - 1
    assert (
        max(task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks)
        < 300_000 / 10
    )


def test_trailing_sum_matches_sliding_window(events):
    sliding_window = (
        Window.partitionBy("key").orderBy(F.unix_seconds("time")).rangeBetween(-60, 0)
    )
    result = with_trailing_sum(events, "x", "id", ["key"], "time", timedelta(minutes=1))
    assert to_multiset(result) == to_multiset(
        events.withColumn("x", F.sum("id").over(sliding_window))
    )
