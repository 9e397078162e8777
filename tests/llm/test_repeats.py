"""Check byte and phrase deduplication against a brute-force sliding-window reference."""

import random
from unittest.mock import Mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cardsieve.llm import stretches
from cardsieve.llm.phrase_dedup import remove_repeated_phrases
from cardsieve.llm.suffix_dedup import remove_repeated_bytes, sort_suffixes
from tests.helpers import to_multiset, rows
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_added_columns,
    collect_added_by_id,
    make_dataframe,
    random_text,
    with_edge_case_texts,
)

PASSAGE = random_text(1, 60, "abcé😀")
OPERATORS = {
    "bytes": (remove_repeated_bytes, brute_force.repeated_bytes),
    "phrases": (remove_repeated_phrases, brute_force.repeated_phrases),
}


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(2)
    words = PASSAGE.split()
    ascii_text = random_text(3, 40)
    return with_edge_case_texts(
        [
            *(
                f"{random_text(seed, seed % 30)} {PASSAGE} {random_text(-seed, 20)}"
                for seed in range(10, 70)
            ),
            *(" ".join(rng.choices("ab", k=300)) for _ in range(5)),
            *(
                "\n ".join(words[:35]),
                " ".join(words[10:44]),
                ascii_text[:99],
                ascii_text[:100],
                ascii_text,
            ),
            *[random_text(4, 50)] * 40,
            *(
                "z" * 100,
                "y" * 101,
                "x" * 20_000,
                "ha " * 35,
                "ho " * 36,
                "to and fro " * 90,
            ),
            f"{random_text(5, 40)} {random_text(6, 60_000)} {random_text(5, 40)}",
        ]
    )


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.sampled_from(b"\0ab"), max_size=80).map(bytes), st.integers(1, 25))
def test_suffixes_share_bucket_iff_prefixes_match(chunk, depth):
    text = chunk + chunk[3:]
    suffix_lengths = np.arange(len(text), 0, -1)
    suffixes, is_bucket_start = sort_suffixes(
        np.frombuffer(text, np.uint8), suffix_lengths, depth
    )
    sort_keys = [(text[pos : pos + depth], pos) for pos in suffixes]
    assert sort_keys == sorted(sort_keys)
    starts = range(len(text) - depth + 1)
    assert sorted(suffixes[~is_bucket_start]) == [
        pos for pos in starts if text.find(text[pos:][:depth]) < pos
    ]


@pytest.mark.parametrize(
    "kind, length", [("bytes", 100), ("bytes", 17), ("phrases", 35), ("phrases", 1)]
)
def test_deduplication_matches_brute_force(spark, docs, kind, length):
    operator, reference = OPERATORS[kind]
    docs_df = make_dataframe(spark, docs)
    assert collect_added_by_id(operator(docs_df, length), docs_df) == reference(
        docs, length
    )


@pytest.mark.parametrize("kind, length", [("bytes", 100), ("phrases", 35)])
def test_splitting_skewed_buckets_preserves_results(
    spark, docs, as_if_huge, monkeypatch, kind, length
):
    monkeypatch.setattr(stretches, "MAX_BUCKET_LIMIT", 5)
    monkeypatch.setattr(
        stretches, "_judge_buckets", Mock(wraps=stretches._judge_buckets)
    )
    operator, reference = OPERATORS[kind]
    docs_df = make_dataframe(spark, docs)
    assert collect_added_by_id(operator(docs_df, length), docs_df) == reference(
        docs, length
    )
    buckets = stretches._judge_buckets.call_args.args[0].groupBy("anchor")
    assert (
        buckets.agg(F.count_distinct("text").alias("size")).filter("size > 5").isEmpty()
    )


def test_finds_repeats_across_batches_of_long_text(spark):
    long_text = random_text(7, stretches.WINDOWS_PER_BATCH + 1000)
    docs_df = make_dataframe(spark, {1: long_text, 2: f"X {long_text} Y"})
    kept_sizes_df = remove_repeated_bytes(docs_df).select(
        "doc_id", F.octet_length("kept_bytes")
    )
    assert sorted(rows(kept_sizes_df)) == [(1, len(long_text)), (2, 4)]
    assert sorted(rows(remove_repeated_phrases(docs_df).select("kept_text"))) == [
        ("",),
        ("X Y",),
    ]


def test_duplicate_and_null_ids(spark):
    docs_df = make_dataframe(
        spark, [(2, "a b c"), (2, "a b c"), (2, "d e f"), (None, "d e f"), (None, None)]
    )
    byte_results = collect_added_columns(remove_repeated_bytes(docs_df, 5), docs_df)
    assert to_multiset([(row[0], row[-1]) for row in byte_results]) == to_multiset(
        [(2, b"a b c"), (2, b"a b c"), (2, b"d e f"), (None, b""), (None, b"")]
    )
    phrase_results = collect_added_columns(remove_repeated_phrases(docs_df, 3), docs_df)
    assert to_multiset([(row[0], row[-1]) for row in phrase_results]) == to_multiset(
        [(2, "a b c"), (2, "a b c"), (2, ""), (None, ""), (None, "")]
    )


@pytest.mark.parametrize("kind", OPERATORS)
def test_empty_table(spark, kind):
    assert rows(OPERATORS[kind][0](make_dataframe(spark, []))) == []
