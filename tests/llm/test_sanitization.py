"""Tests for redacting identifiers and revealing terms. All names and numbers are synthetic."""

import math

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardsieve.llm.identifiers import find_identifiers, find_candidate_rows
from cardsieve.llm.sanitization import find_revealing_terms, sanitize
from tests.helpers import to_multiset, rows
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_added_columns,
    collect_added_by_id,
    make_dataframe,
    random_text,
    with_edge_case_texts,
)

CARD = "4000000000000002"
FRAGMENTS = [*"a@.-_+ ()19é", "255", "256", "1.2.3", "x@y.z", "+1 55", "0000", CARD]


@settings(deadline=None, database=None, max_examples=1000)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_identifier_search_matches_reference_patterns(text):
    expected = brute_force.identifiers(text)
    assert [span[:3] for span in find_identifiers(text)] == expected
    assert len(find_candidate_rows(pa.array([text]))) or not expected


def test_very_long_runs_are_searched_in_linear_time():
    text = f"{'a' * 1_000_000} {'1' * 1_000_000} {'0' * 9000}1.2.3.4"
    assert [span.kind for span in find_identifiers(text)] == ["ip"]


def test_masks_identifiers_and_preserves_other_text(spark):
    long_text = random_text(1, 150_000)
    expected = {
        "😀 ann@example.org, 10.0.0.256, 10.0.0.25": "😀 [EMAIL], 10.0.0.256, [IP]",
        f"pay 4000-0000-0000-0002 not {CARD[:-1]}3": f"pay [CARD] not {CARD[:-1]}3",
        "call +1.20.30.40.50 now": "call [PHONE] now",
        f"10.0.0.1 {CARD}": "[IP] [CARD]",
        f"{long_text} +1 (555) 555-0100": f"{long_text} [PHONE]",
    }
    docs = with_edge_case_texts(list(expected))
    docs_df = make_dataframe(spark, docs)
    for doc_id, (spans, text) in collect_added_by_id(
        sanitize(docs_df), docs_df
    ).items():
        assert [span[:3] for span in spans] == brute_force.identifiers(docs[doc_id])
        assert text == expected.get(docs[doc_id], docs[doc_id])


@pytest.fixture
def letters():
    """Return texts where two terms co-occur with an email; one term's stem and "regards" are common."""
    signed_docs = {
        n: f"{random_text(n, 9)} regards Zimmerli Quokka zq@example.org"
        for n in range(4)
    }
    background_docs = {
        n: f"{random_text(n, 9)} regards Zimmer{n}" for n in range(10, 200)
    }
    duplicate_docs = dict.fromkeys(range(200, 300), "Wombat wrote from wo@example.org")
    return signed_docs | background_docs | duplicate_docs | {300: "ask Quokka"}


def test_revealing_terms_are_generalised_or_removed(spark, letters, as_if_huge):
    docs_df = make_dataframe(spark, letters)
    result = collect_added_by_id(sanitize(docs_df), docs_df)
    assert result[0][1] == f"{random_text(0, 9)} regards zimm* [REMOVED] [EMAIL]"
    assert [span[0] for span in result[0][0]] == ["email", "term", "term"]
    assert result[200][1] == "Wombat wrote from [EMAIL]"
    assert all(result[doc_id] == ([], letters[doc_id]) for doc_id in range(10, 200))
    assert result[300] == ([("term", 4, 10, "[REMOVED]")], "ask [REMOVED]")


def test_disclosure_is_fraction_of_information_revealed(spark, letters):
    n_docs = len(letters)
    docs_df = make_dataframe(spark, letters)
    disclosures = {round(row[1], 9) for row in rows(find_revealing_terms(docs_df))}
    assert disclosures == {1.0, round(math.log(n_docs / 5) / math.log(n_docs / 4), 9)}
    assert collect_added_by_id(sanitize(docs_df), docs_df)[300][1] == "ask [REMOVED]"


def test_near_duplicates_count_once_towards_support(spark, letters):
    def make_variants(seed: int, count: int, suffix: str) -> dict[int, str]:
        return {
            seed + n: f"{random_text(seed, 60)} {random_text(-n, 5)} {suffix}"
            for n in range(count)
        }

    two_sources = make_variants(400, 6, "Numbat nu@example.org") | make_variants(
        410, 2, "Numbat nu@example.org"
    )
    three_sources = make_variants(420, 5, "bi@example.org") | make_variants(
        420, 1, "Bilby bi@example.org"
    )
    three_sources |= make_variants(430, 2, "Bilby bi@example.org") | make_variants(
        440, 1, "Bilby bi@example.org"
    )
    texts = two_sources | three_sources | {500: "ask Numbat or Bilby"}
    docs_df = make_dataframe(spark, letters | texts)
    result = collect_added_by_id(sanitize(docs_df), docs_df)
    for doc_id, text in texts.items():
        masked = text.replace("nu@example.org", "[EMAIL]").replace(
            "bi@example.org", "[EMAIL]"
        )
        assert result[doc_id][1] == masked.replace("Bilby", "bi*")


def test_redacts_name_far_from_associated_email(spark):
    long_docs = {
        n: f"Quokka {random_text(n, 400, 'ab')} quokka@example.org" for n in range(3)
    }
    background_docs = {n: random_text(n, 400, "ab") for n in range(10, 110)} | {
        200: "to quokka@example.org"
    }
    docs_df = make_dataframe(spark, long_docs | background_docs)
    result = collect_added_by_id(sanitize(docs_df), docs_df)
    assert all(
        result[n][1] == f"[REMOVED] {random_text(n, 400, 'ab')} [EMAIL]"
        for n in long_docs
    )


def test_duplicate_rows_null_ids_and_entity_in_every_document(spark):
    records = [(1, "a x@y.z"), (1, "a x@y.z"), (1, "a b x@y.z"), (None, "a c x@y.z")]
    docs_df = make_dataframe(spark, records)
    assert to_multiset(
        [
            (doc_id, text)
            for doc_id, _, text in collect_added_columns(sanitize(docs_df), docs_df)
        ]
    ) == to_multiset(
        [(doc_id, text.replace("x@y.z", "[EMAIL]")) for doc_id, text in records]
    )


def test_empty_table(spark):
    assert rows(sanitize(make_dataframe(spark, []))) == []
