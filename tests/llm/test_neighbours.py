"""Tests for graph-based approximate nearest neighbour search, checked against brute force."""

import math

import numpy as np
import pytest

from cardsieve.llm import neighbours
from cardsieve.llm.neighbours import build_index, measure_recall, search, search_exact
from cardsieve.llm.small_world import SmallWorld
from tests.helpers import rows
from tests.llm.corpora import make_dataframe

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_neighbours(vectors: dict, query_ids, k: int) -> list[tuple]:
    result = []
    for query_id in query_ids:
        query_vector = vectors[query_id]
        ranked = sorted(
            (-float(np.cumsum(np.multiply(query_vector, vector))[-1]), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id and len(vector) == len(query_vector)
        )
        result += [
            (query_id, i + 1, vec_id, -neg_score)
            for i, (neg_score, vec_id) in enumerate(ranked[:k])
        ]
    return result


@pytest.mark.parametrize("shape", ["even", "clustered", "of many lengths"])
def test_narrow_beam_search_on_single_graph_has_high_recall(shape):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 24))
    if shape == "clustered":
        vectors = vectors / 10 + rng.normal(size=(20, 24))[rng.integers(20, size=3000)]
    elif shape == "of many lengths":
        vectors *= rng.lognormal(size=(3000, 1))
    approx_ids = SmallWorld.build(vectors, 16, 64).search(vectors[:200], 64)
    exact_ids = np.argsort(-vectors[:200] @ vectors.T)[:, :10]
    assert (exact_ids[:, :, None] == approx_ids[:, None, :10]).any(2).mean() >= 0.9
    assert all(len(set(row)) == 64 for row in approx_ids.tolist())


def test_recall_across_shards_and_blocks_with_one_third_duplicates(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "MAX_ROWS", 150)
    matrix = np.random.default_rng(2).normal(size=(1600, 16))
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    vectors_df = make_dataframe(spark, vectors, VECTORS_SCHEMA)
    index_df = build_index(vectors_df)
    queries_df = vectors_df.filter("vec_id % 10 = 0")
    assert sorted(sum((row[0] for row in rows(index_df.select("ids"))), [])) == list(
        vectors
    )

    approx_df = search(index_df, queries_df, 5)
    exact_df = search_exact(index_df, queries_df, 5)
    expected = brute_force_neighbours(vectors, range(0, 1600, 10), 5)
    assert sorted(rows(exact_df)) == expected
    scored_pairs = {(row[0], *row[2:]) for row in rows(approx_df)}
    assert len(scored_pairs) == len(expected)
    assert len(scored_pairs & {(row[0], *row[2:]) for row in expected}) >= 0.95 * len(
        expected
    )
    assert measure_recall(approx_df, exact_df) >= 0.95


def test_handles_invalid_rows_ties_and_fewer_than_k_candidates(spark):
    valid_vectors = {
        1: [1.0, 0.0],
        2: [1.0, 5.0],
        3: [1.0, -5.0],
        4: [-1e100, 0.0],
        5: [1.0, 0.0],
    }
    valid_vectors |= {6: [2.0], 7: [3.0], 8: [1.0, 1.0, 1.0]}
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    duplicate_or_null_id_rows = [(1, [1.0, 0.0]), (2, [9.0, 9.0]), (None, [1.0, 1.0])]
    vectors_df = make_dataframe(
        spark,
        [
            *valid_vectors.items(),
            *enumerate(invalid_vectors, 20),
            *duplicate_or_null_id_rows,
        ],
        VECTORS_SCHEMA,
    )
    assert sorted(
        rows(search(build_index(vectors_df), vectors_df))
    ) == brute_force_neighbours(valid_vectors, valid_vectors, 20)


def test_empty_tables(spark):
    vectors_df = make_dataframe(spark, {1: [1.0]}, VECTORS_SCHEMA)
    assert rows(search(build_index(vectors_df.limit(0)), vectors_df)) == []
    assert rows(search(build_index(vectors_df), vectors_df.limit(0))) == []
