"""Test models against NumPy reference calculations or held-out data."""

import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardsieve import schemas
from cardsieve.models import anomalies, candidates, clusters, features, fraud_score
from cardsieve.queries import learning, sql
from cardsieve.sources.tables import Tables
from tests.awkward_tables import START
from tests.helpers import to_multiset, rows, run_sql


def run_reference_query(query: str, data_dir: str) -> list[tuple]:
    return rows(run_sql(sql.with_definitions(query), data_dir))


def make_repeated_payments(spark, *counts: int):
    """Build payments for one synthetic card per count, each using its own IP address."""
    records = [
        (0, f"4{index}", f"10.0.0.{index}", "AA", START, START)
        for index, count in enumerate(counts)
        for _ in range(count)
    ]
    return spark.createDataFrame(records, schemas.CARD_TRANSACTIONS_SCHEMA)


def test_distinct_state_counts_are_exact_at_high_cardinality(spark):
    records = [
        (0, "4", f"address {n // 100}", f"state {n % 150}", START, START)
        for n in range(200)
    ]
    pair_features = features.build_pair_features(
        spark.createDataFrame(records, schemas.CARD_TRANSACTIONS_SCHEMA)
    )
    state_counts = np.exp(
        rows(pair_features.select("pair_states", "card_states", "address_states"))
    )
    assert state_counts == pytest.approx(np.array([[100, 150, 100]] * 2))


def test_every_payment_has_expected_split_and_valid_score(spark, data_dir):
    expected = run_reference_query(
        """SELECT txn_id, CASE
               WHEN is_fraud IS NULL THEN 'unlabeled'
               WHEN reviewed_at > (SELECT max(reviewed_at) FROM review_labels) - INTERVAL 14 DAY
                   THEN 'test'
               ELSE 'train' END
           FROM latest_deliveries LEFT JOIN review_labels USING (txn_id)""",
        data_dir,
    )
    result = rows(learning.fraud_score_model(spark, data_dir))
    assert to_multiset([row[:2] for row in result]) == to_multiset(expected)
    assert all(0 <= score <= 1 for *_, score in result)


def test_scores_predict_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    tables = Tables(spark, sample_dir)
    model_dir = tmp_path / "model"
    result = rows(learning.fraud_score_model(spark, sample_dir, str(model_dir)))
    labels = dict(rows(tables.review_labels.select("txn_id", "is_fraud")))
    test_scores = {txn_id: score for txn_id, split, score in result if split == "test"}
    positive_scores, negative_scores = (
        np.array(
            [score for txn_id, score in test_scores.items() if labels[txn_id] is label]
        )
        for label in (True, False)
    )
    auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
    assert auc > 0.9
    assert json.loads((model_dir / "evaluation.json").read_text())[
        "test_auc"
    ] == pytest.approx(auc)

    flip_expr = F.col("is_fraud") != F.col("txn_id").isin(list(test_scores))
    flipped_labels = tables.review_labels.withColumn("is_fraud", flip_expr)
    assert to_multiset(
        fraud_score.train_and_score(tables.transactions, flipped_labels, str(model_dir))
    ) == to_multiset(result)


def test_candidates_recover_held_out_watch_list_pairs(spark, sample_dir):
    tables = Tables(spark, sample_dir)
    is_held_out = F.pmod(F.xxhash64(*schemas.PAIR), F.lit(3)) == 0
    observed_pairs = set(rows(tables.transactions.select(*schemas.PAIR)))
    held_out_pairs = observed_pairs & set(
        rows(tables.watch_list.filter(is_held_out).select(*schemas.PAIR))
    )
    unlisted_pairs = observed_pairs - set(rows(tables.watch_list.select(*schemas.PAIR)))

    result = candidates.find_candidate_pairs(
        tables.transactions, tables.watch_list.filter(~is_held_out)
    )
    candidate_pairs = {row[:2] for row in rows(result)}
    assert candidate_pairs <= held_out_pairs | unlisted_pairs
    recall = len(candidate_pairs & held_out_pairs) / len(held_out_pairs)
    assert recall > 0.4
    assert recall > 10 * len(candidate_pairs & unlisted_pairs) / len(unlisted_pairs)


def test_candidates_are_unlisted_pairs_with_transaction_counts(spark, data_dir):
    unlisted = run_reference_query(
        "SELECT credit_card_number, ipv4, count(*) FROM feed WHERE NOT listed GROUP BY ALL",
        data_dir,
    )
    result = rows(learning.watch_list_candidates(spark, data_dir))
    assert to_multiset([row[:3] for row in result]) <= to_multiset(unlisted)


def test_anomaly_scores_match_numpy(spark, data_dir):
    profiles = run_reference_query(
        """SELECT credit_card_number, count(*), count(DISTINCT ipv4), count(DISTINCT state),
                  count(*) FILTER (hour(utc_time) < 5)
           FROM feed WHERE credit_card_number <> '' GROUP BY ALL""",
        data_dir,
    )
    result = rows(learning.card_anomaly_scores(spark, data_dir))
    assert to_multiset([row[:5] for row in result]) == to_multiset(profiles)
    if result:
        points = np.log1p([row[1:5] for row in result])
        centered = points - points.mean(axis=0)
        expected = (
            centered @ np.linalg.inv(np.cov(points.T, bias=True)) * centered
        ).sum(axis=1)
        assert [row[5] for row in result] == pytest.approx(expected, rel=1e-8)


def test_singular_covariance_gives_null_scores(spark):
    scored = anomalies.score_cards(make_repeated_payments(spark, 1, 2, 3, 4, 5, 6, 7))
    assert to_multiset(scored.select("score")) == {(None,): 7}


def test_clusters_are_compact(spark, data_dir):
    profiles = run_reference_query(
        """SELECT ipv4, count(*), count(DISTINCT credit_card_number), count(DISTINCT state),
                  count(DISTINCT utc_time::DATE)
           FROM feed WHERE ipv4 <> '' GROUP BY ALL""",
        data_dir,
    )
    result = rows(learning.address_behaviour_clusters(spark, data_dir))
    assert to_multiset([row[:5] for row in result]) == to_multiset(profiles)
    assert {row[5] for row in result} <= set(range(6))
    assert len({row[1:] for row in result}) == len({row[1:5] for row in result})
    if result:
        points = np.log1p([row[1:5] for row in result])
        cluster_ids, assignments = np.unique(
            [row[5] for row in result], return_inverse=True
        )
        centroids = np.array(
            [
                points[assignments == index].mean(axis=0)
                for index in range(len(cluster_ids))
            ]
        )
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        assert (distances.argmin(axis=1) == assignments).mean() >= 0.9
        total_sum_of_squares = ((points - points.mean(axis=0)) ** 2).sum()
        assert (
            (points - centroids[assignments]) ** 2
        ).sum() <= 0.25 * total_sum_of_squares


def test_few_distinct_profiles_form_separate_clusters(spark):
    clustered = clusters.cluster_addresses(make_repeated_payments(spark, 9, 1, 1, 2))
    assert to_multiset(clustered.select("txn_count", "cluster")) == {
        (1, 0): 2,
        (2, 1): 1,
        (9, 2): 1,
    }
