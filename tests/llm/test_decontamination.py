"""Tests for benchmark decontamination, checked against a brute-force n-gram scan."""

import pytest

from cardsieve.llm import decontamination
from cardsieve.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    mark_contamination,
)
from tests.helpers import to_multiset, rows
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_added_columns,
    collect_added_by_id,
    make_dataframe,
    random_text,
    with_edge_case_texts,
)

ITEMS_SCHEMA = "item_id bigint, text string"
QUESTION = random_text(1, 25)
WORDS = QUESTION.split()


def test_contamination_matches_brute_force(spark, as_if_huge):
    items = [
        (1, QUESTION),
        (10, QUESTION),
        (2, "Éa, b"),
        (2, "X"),
        (3, "la " * 12),
        (4, None),
    ]
    items += [(5, "..."), (None, "one two three four"), (1, QUESTION)]
    docs = with_edge_case_texts(
        [
            f"{random_text(2, 5)} {QUESTION.upper().replace(' ', ', ')}!",
            " ".join(WORDS[:9]),
            " ".join(WORDS[9:18]),
            "\n".join(WORDS[15:]),
            " ".join([*WORDS[:12], "other", *WORDS[13:]]),
            f"{random_text(3, 150_000)} {QUESTION}",
            *("ÉA-B éa b", "la " * 9, "la " * 30, "zero one two three four"),
            *[QUESTION] * 8,
        ]
    )
    docs_df = make_dataframe(spark, docs)
    actual = collect_added_by_id(
        mark_contamination(docs_df, make_dataframe(spark, items, ITEMS_SCHEMA)), docs_df
    )
    expected = brute_force.find_contamination(docs, items)
    assert actual == {
        doc_id: (*result, bool(result[1])) for doc_id, result in expected.items()
    }


def test_lower_containment_threshold_matches_one_edit_but_not_two(spark):
    one_edit = [*WORDS[:5], "x", *WORDS[6:]]
    two_edits = [*WORDS[:5], "x", *WORDS[6:15], "y", *WORDS[16:]]
    docs_df = make_dataframe(
        spark, {1: " ".join(one_edit), 2: " ".join(two_edits), 3: " ".join(WORDS[1:])}
    )
    config = MatchConfig(window_words=25, min_containment=0.8)
    clean_df = drop_contaminated(
        docs_df, make_dataframe(spark, [(1, QUESTION)], ITEMS_SCHEMA), config
    )
    assert to_multiset(clean_df) == to_multiset(docs_df.filter("doc_id > 1"))


def test_common_shingle_is_not_joined(spark, monkeypatch):
    probe_dfs = []
    original_probes = decontamination._probes
    monkeypatch.setattr(
        decontamination,
        "_probes",
        lambda *args: probe_dfs.append(original_probes(*args)) or probe_dfs[0],
    )
    docs_df = make_dataframe(
        spark,
        {n: f"which of the following {random_text(n, 20)}" for n in range(2, 200)},
    )
    benchmark_df = make_dataframe(
        spark, [(1, f"which of the following {QUESTION}")], ITEMS_SCHEMA
    )
    assert drop_contaminated(docs_df, benchmark_df).count() == 198
    assert probe_dfs[0].count() == 0


def test_rows_with_duplicate_or_null_ids_are_matched_independently(spark):
    docs_df = make_dataframe(
        spark, [(1, "a b"), (1, "a b"), (1, "b a"), (None, "a b"), (None, None)]
    )
    actual = collect_added_columns(
        mark_contamination(docs_df, make_dataframe(spark, [(7, "a b")], ITEMS_SCHEMA)),
        docs_df,
    )
    assert to_multiset([(row[0], len(row[2])) for row in actual]) == to_multiset(
        [(1, 2), (1, 2), (1, 0), (None, 2), (None, 0)]
    )


def test_empty_tables(spark):
    docs_df = make_dataframe(spark, {1: "a b"})
    benchmark_df = make_dataframe(spark, [(7, "a b")], ITEMS_SCHEMA)
    assert rows(mark_contamination(docs_df.limit(0), benchmark_df)) == []
    assert collect_added_columns(
        mark_contamination(docs_df, benchmark_df.limit(0)), docs_df
    ) == [(1, 2, [], [], False)]


def test_invalid_config_is_rejected():
    with pytest.raises(ValueError):
        MatchConfig(min_containment=0)
