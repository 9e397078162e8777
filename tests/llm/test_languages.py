"""Tests for language identification: training on labelled texts and rejecting unknown languages."""

import pytest

from cardsieve.llm.languages import identify_languages, train_language_model
from tests.helpers import rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_added_columns,
    make_dataframe,
    random_text,
)

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"
# Synthetic languages. Two share most of their letters, and one is written in two scripts.
ALPHABETS = [("aa", "aeiklmn"), ("bb", "aeiklst"), ("cc", "ouprvz"), ("cc", "абвгдеж")]


def texts(doc_ids: range) -> list[tuple]:
    assignments = ((doc_id, *ALPHABETS[doc_id % 4]) for doc_id in doc_ids)
    return [
        (doc_id, random_text(doc_id, 20 + doc_id % 50, alphabet), lang)
        for doc_id, lang, alphabet in assignments
    ]


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [
        (None, None, "aa"),
        (1, "123", "digits"),
        (2, "unlabelled", None),
        *texts(range(1)) * 99,
    ]
    training_df = make_dataframe(spark, texts(range(400)) + edge_cases, LABELLED_SCHEMA)
    return train_language_model(training_df, max_examples_per_language=80)


def test_held_out_texts_are_classified_correctly(spark, model):
    held_out = [
        *texts(range(400, 600)),
        (600, f"ouprvz {random_text(0, 150_000, 'aeiklst')}", "bb"),
    ]
    docs_df = make_dataframe(spark, held_out, LABELLED_SCHEMA)
    predictions = sorted(
        collect_added_columns(identify_languages(docs_df, model), docs_df)
    )
    assert [row[:3] for row in predictions] == [
        (doc_id, lang, lang) for doc_id, _, lang in held_out
    ]
    assert all(0 < row[3] <= 1 for row in predictions)


def test_each_language_has_several_centroids(model):
    assert set(model.languages) == {"aa", "bb", "cc"}
    assert all(model.languages.count(language) > 1 for language in model.languages)


def test_unknown_script_is_rejected_but_has_a_nearest_language(model):
    language, nearest, _ = model.classify(random_text(1, 40, "αβγδεζ"))
    assert language == "und" and nearest in model.languages


def test_texts_without_letters_are_undetermined(spark, model):
    docs_df = make_dataframe(
        spark, [*enumerate(EDGE_CASE_TEXTS), (0, None), (None, "12 ²")]
    )
    for doc_id, *prediction in collect_added_columns(
        identify_languages(docs_df, model), docs_df
    ):
        has_letter = doc_id and any(map(str.isalpha, EDGE_CASE_TEXTS[doc_id]))
        assert (
            prediction[1] in model.languages
            if has_letter
            else prediction == ["und", "und", 0]
        )


def test_ties_are_broken_alphabetically(spark):
    tied_model = train_language_model(
        make_dataframe(spark, [(1, "same", "zz"), (2, "same", "yy")], LABELLED_SCHEMA)
    )
    assert tied_model.classify("same")[:2] == ("yy", "yy")


def test_empty_table(spark):
    docs_df = make_dataframe(spark, [], LABELLED_SCHEMA)
    model = train_language_model(docs_df)
    assert model.classify("words") == ("und", "und", 0)
    assert rows(identify_languages(docs_df, model)) == []
