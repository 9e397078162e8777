"""Tests that the Chosen Path similarity join finds the same clusters as an all-pairs comparison."""

import random
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from cardsieve.llm import near_duplicates
from cardsieve.llm.near_duplicates import (
    drop_near_duplicates,
    mark_near_duplicates,
    get_required_tree_count,
)
from cardsieve.llm.shingle_sets import SimilarityConfig, Sketches
from tests.helpers import to_multiset, rows
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_added_columns,
    collect_added_by_id,
    make_dataframe,
    random_text,
    with_edge_case_texts,
)


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"{seed}-{position}"
    return " ".join(words)


@pytest.fixture(scope="module")
def docs():
    chain_words = random_text(1, 400).split()
    long_text = random_text(2, 100_000)
    boundary_words = random_text(3, 11).split()
    return with_edge_case_texts(
        [
            *(
                " ".join(chain_words[start : start + 100])
                for start in range(0, 300, 10)
            ),
            *(
                apply_random_edits(random_text(4, 100), seed % 9, seed)
                for seed in range(120)
            ),
            *(
                f"{random_text(5, 60)} {random_text(seed, 15)}"
                for seed in range(100, 160)
            ),
            *(
                " ".join(words)
                for words in (boundary_words, boundary_words[:9], boundary_words[3:])
            ),
            *(
                long_text,
                apply_random_edits(long_text, 1000, 1),
                apply_random_edits(long_text, 9000, 2),
            ),
            *("Two Words", "two\n words", "É", "é", "X", ""),
        ]
    )


def expected_marks(docs: dict, shingle_size: int) -> dict:
    clusters = brute_force.cluster_near_duplicates(docs, shingle_size)
    return {
        doc_id: (*result, result[1] == doc_id) for doc_id, result in clusters.items()
    }


def test_clusters_match_brute_force(spark, docs):
    docs_df = make_dataframe(spark, docs)
    assert collect_added_by_id(
        mark_near_duplicates(docs_df), docs_df
    ) == expected_marks(docs, 5)


def test_deep_branching_and_tiled_nodes_preserve_clusters(
    spark, docs, as_if_huge, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "LEAF_SIZE", 8)
    monkeypatch.setattr(near_duplicates, "FIRST_LINKS_PER_SET", 0)
    monkeypatch.setattr(near_duplicates, "_tiles", Mock(wraps=near_duplicates._tiles))
    docs_df = make_dataframe(spark, docs)
    assert collect_added_by_id(
        mark_near_duplicates(docs_df, SimilarityConfig(2)), docs_df
    ) == expected_marks(docs, 2)
    assert near_duplicates._tiles.call_count == 3


def test_large_cluster_verifies_few_candidate_pairs(spark, monkeypatch):
    pair_counts = []
    original_confirm = near_duplicates._SimilarityJoin._confirm

    def count_and_confirm(join, pairs):
        pair_counts.append(pairs.count())
        return original_confirm(join, pairs)

    monkeypatch.setattr(near_duplicates._SimilarityJoin, "_confirm", count_and_confirm)
    docs_df = make_dataframe(
        spark,
        {
            seed: apply_random_edits(random_text(1, 150), 1, seed)
            for seed in range(2000)
        },
    )
    assert rows(drop_near_duplicates(docs_df).select("doc_id")) == [(0,)]
    assert sum(pair_counts) <= 3 * 2000


def test_sketch_filter_has_no_false_negatives():
    texts = [
        apply_random_edits(random_text(1, 200), seed % 20, seed) for seed in range(150)
    ]
    similarity = SimilarityConfig(2)
    sketches = Sketches(pa.record_batch(similarity.sketch(pa.array(texts))), similarity)
    shingle_sets = [similarity.shingles(text.encode()) for text in texts]
    is_similar = np.array(
        [
            [similarity.links(left, right) for right in shingle_sets]
            for left in shingle_sets
        ]
    )
    is_candidate = np.array([sketches.may_link(i, np.arange(150)) for i in range(150)])
    assert is_candidate[is_similar].all() and is_candidate[~is_similar].mean() < 0.05


def test_higher_recall_requires_more_trees():
    assert (
        1
        == get_required_tree_count(1, 0.99)
        < get_required_tree_count(0.8, 0.9)
        < get_required_tree_count(0.8, 0.999)
    )


def test_duplicate_and_null_ids(spark):
    records = [
        (1, "a"),
        (1, "a"),
        (1, "b"),
        (2, "B"),
        (None, "a"),
        (None, "c"),
        (None, "C"),
    ]
    docs_df = make_dataframe(spark, records)
    assert to_multiset(
        collect_added_columns(mark_near_duplicates(docs_df), docs_df)
    ) == {
        (1, 1, 1, True): 3,
        (2, 1, 1, False): 1,
        (None, 1, 1, False): 1,
        (None, 1, None, True): 2,
    }
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_multiset(
        deduplicated_df.selectExpr("doc_id", "lower(text)")
    ) == to_multiset([(1, "a"), (1, "b"), (None, "c")])


def test_empty_table(spark):
    assert rows(mark_near_duplicates(make_dataframe(spark, []))) == []
