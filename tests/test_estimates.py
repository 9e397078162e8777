"""Check that estimates and samples stay within their documented bounds of the exact results."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cardsieve import schemas
from cardsieve.operators import payments, sketches
from cardsieve.operators.prefilter import KeyFilter
from cardsieve.queries import audits, estimates, sql
from cardsieve.sources.tables import Tables
from tests.helpers import to_multiset, rows, run_sql


def run_reference_query(query: str, data_dir: str) -> list[tuple]:
    return rows(run_sql(sql.with_definitions(query), data_dir))


def test_distinct_cards(spark, data_dir):
    expected = run_reference_query(
        """SELECT state, date_trunc('week', utc_time)::DATE AS week, count(*),
                  count(DISTINCT credit_card_number),
                  count(DISTINCT credit_card_number) FILTER (listed)
           FROM feed WHERE credit_card_number IS NOT NULL AND txn_time IS NOT NULL
           GROUP BY GROUPING SETS ((state, week), (state))""",
        data_dir,
    )
    result = rows(estimates.approx_distinct_cards(spark, data_dir))
    assert to_multiset([row[:3] for row in result]) == to_multiset(
        [row[:3] for row in expected]
    )
    estimates_by_group = {row[:2]: row[3:] for row in result}
    for row in expected:
        for estimate, count in zip(estimates_by_group[row[:2]], row[3:]):
            assert abs(estimate - count) <= max(0.05 * count, 2)
            assert (estimate == 0) == (count == 0)


def assert_heavy_hitters(result: list[tuple], field: str, values: list) -> None:
    counts = Counter(value for value in values if value is not None)
    total = counts.total()
    reported = {value: rest for name, value, *rest in result if name == field}
    assert {value for value, count in counts.items() if count >= 0.005 * total} <= set(
        reported
    )
    for value, (estimate, total_rows) in reported.items():
        assert total_rows == total
        assert abs(estimate - counts[value]) <= 0.0025 * total <= counts[value]


def test_heavy_hitters(spark, data_dir):
    result = rows(estimates.approx_heavy_hitters(spark, data_dir))
    for field in schemas.PAIR:
        values = [
            value
            for (value,) in run_reference_query(
                f"SELECT {field} FROM card_transactions", data_dir
            )
        ]
        assert_heavy_hitters(result, field, values)


@pytest.mark.parametrize("order", ["id", "-id", "hash(id)"])
def test_heavy_hitters_at_thresholds_with_long_tail(spark, order):
    # Of 200,000 rows, 100 values account for exactly 0.5% each, and 20 for just under 0.25% each.
    value = F.expr(
        """CASE WHEN id < 100000 THEN 'heavy' || id DIV 1000
                WHEN id < 109980 THEN 'light' || (id - 100000) DIV 499 ELSE string(id) END"""
    )
    df = spark.range(200_000, numPartitions=3).sortWithinPartitions(F.expr(order))
    df = df.select(value.alias("x"))
    result = rows(sketches.find_heavy_hitters(df, ["x"]))
    assert_heavy_hitters(result, "x", [value for (value,) in rows(df)])


def test_prefilter(spark, data_dir):
    all_pairs = run_reference_query(
        """SELECT credit_card_number, ipv4, count(*), listed FROM feed
           WHERE credit_card_number IS NOT NULL AND ipv4 IS NOT NULL GROUP BY ALL""",
        data_dir,
    )
    listed_pairs = to_multiset([row for row in all_pairs if row[3]])
    candidates = to_multiset(estimates.approx_watch_list_prefilter(spark, data_dir))
    assert listed_pairs <= candidates <= to_multiset(all_pairs)
    assert (
        len(candidates) - len(listed_pairs)
        <= 0.01 * (len(all_pairs) - len(listed_pairs)) + 10
    )


@pytest.mark.parametrize("size", [10, 400, 100_000])
def test_stored_prefilter_is_small_and_selective(spark, tmp_path, size):
    def make_pairs(start: int, end: int):
        return (
            spark.range(start, end).selectExpr("string(id)", "'a'").toDF(*schemas.PAIR)
        )

    path = tmp_path / "filter"
    KeyFilter.build(make_pairs(0, size)).save(str(path))
    assert sum(file.stat().st_size for file in path.iterdir()) <= 4 * size + 4096
    key_filter = KeyFilter.load(spark, str(path))
    assert key_filter.keep_suspects(make_pairs(0, size)).count() == size
    assert (
        key_filter.keep_suspects(make_pairs(size, size + 200_000)).count()
        < 0.006 * 200_000
    )


def test_activity_percentiles(spark, data_dir):
    expected = run_reference_query(
        """SELECT vendor, on_list, list(activity) FROM (
               SELECT vendor, count(*) AS activity, EXISTS (
                   FROM watch_list w WHERE w.credit_card_number = feed.credit_card_number
               ) AS on_list
               FROM feed WHERE vendor IS NOT NULL GROUP BY vendor, credit_card_number
           ) GROUP BY ALL""",
        data_dir,
    )
    groups = {row[:2]: row[2] for row in expected}
    result = rows(estimates.approx_card_activity_quantiles(spark, data_dir))
    assert to_multiset([row[:4] for row in result]) == to_multiset(
        [
            (*group, level, len(counts))
            for group, counts in groups.items()
            for level in (50, 90, 99)
        ]
    )
    for vendor, on_list, percentile, n_cards, activity in result:
        txn_counts = groups[vendor, on_list]
        assert (
            100 * sum(count < activity for count in txn_counts)
            <= (percentile + 0.5) * n_cards
        )
        assert (
            100 * sum(count <= activity for count in txn_counts)
            >= (percentile - 0.5) * n_cards
        )


def test_sample_fills_every_stratum(spark, data_dir):
    strata = run_reference_query(
        "SELECT vendor, listed, list(txn_id) FROM latest_deliveries WHERE vendor > '' GROUP BY ALL",
        data_dir,
    )
    samples_by_stratum = defaultdict(list)
    for vendor, listed, *sample_row in rows(audits.review_sample(spark, data_dir)):
        samples_by_stratum[vendor, listed].append(sample_row)
    assert len(samples_by_stratum) == len(strata)
    for vendor, listed, population in strata:
        ranks, ids, sizes, weights = zip(*samples_by_stratum[vendor, listed])
        assert sorted(ranks) == list(range(1, min(25, len(population)) + 1))
        assert len(set(ids)) == len(ids) and set(ids) <= set(population)
        assert set(sizes) == {len(population)} and sum(weights) == pytest.approx(
            len(population)
        )


def test_sample_depends_on_seed_not_row_order(spark, awkward_dir):
    tables = Tables(spark, awkward_dir)
    shuffled_df = tables.transactions.repartition(5).sortWithinPartitions(F.rand(1))
    sample = to_multiset(
        payments.stratified_sample(tables.transactions, tables.watch_list)
    )
    assert (
        to_multiset(payments.stratified_sample(shuffled_df, tables.watch_list))
        == sample
    )
    assert (
        to_multiset(payments.stratified_sample(shuffled_df, tables.watch_list, seed=1))
        != sample
    )
