"""Tests for lexicon matching on obfuscated text and training from labels. The insults are synthetic."""

import random
from itertools import product

import pytest

from cardsieve.llm.lexicon import Lexicon
from cardsieve.llm.toxicity import THRESHOLD, drop_toxic, train_lexicon, score_toxicity
from tests.helpers import to_multiset, rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_added_by_id,
    make_dataframe,
    random_text,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"
LEXICON = Lexicon(
    {"slopist": 5, "snot*": 5, "wet sock": 5}, ["snotel", "no slopist here"]
)


@pytest.mark.parametrize(
    "text",
    [
        *("You SLOPIST!!", "5l0p157", "s1opist", "$lop!st", "slopist$$$", "slo​pist"),
        *(
            "ѕlоріѕt",
            "ｓｌｏｐｉｓｔ",
            "𝐬𝐥𝐨𝐩𝐢𝐬𝐭",
            "snotty",
            "wet,\n sock",
            "no slopist here, slopist",
        ),
    ],
)
def test_detects_obfuscated_terms(text):
    assert LEXICON.score(text) >= THRESHOLD


@pytest.mark.parametrize(
    "text",
    ["slopists", "isnot", "Sn0tel", "No slopist here.", "wet socks", "5107157", ""],
)
def test_ignores_unlisted_words_and_exceptions(text):
    assert LEXICON.score(text) == Lexicon().score("") < THRESHOLD


def test_score_depends_on_hit_rate_regardless_of_position():
    filler = random_text(1, 100_000)
    assert LEXICON.score(f"{filler} slopist") < THRESHOLD
    assert LEXICON.score(filler + " slopist" * 1500) >= THRESHOLD


def test_trained_lexicon_classifies_held_out_documents(spark):
    def make_text(doc_id: int) -> str:
        rng = random.Random(doc_id)
        words = [
            *random_text(doc_id, rng.randint(10, 300)).split(),
            *["zorblet"] * (doc_id % 7 == 0),
        ]
        insults = ["quux", "zorb" + random_text(doc_id, 1)] * (len(words) // 100 + 1)
        return " ".join(words + insults * (doc_id % 5 == 0))

    docs_df = make_dataframe(
        spark, {doc_id: make_text(doc_id) for doc_id in range(900)}
    )
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(600)]
    lexicon = train_lexicon(docs_df, make_dataframe(spark, labels, LABELS_SCHEMA))
    assert "zorblet" in lexicon.exceptions
    scores = collect_added_by_id(score_toxicity(docs_df, lexicon), docs_df)
    assert all((scores[n][0] >= THRESHOLD) == (n % 5 == 0) for n in range(600, 900))


def test_redundant_stems_do_not_displace_rarer_terms(spark):
    insults = ["".join(prefix) + "zorblet" for prefix in product("klmnopq", repeat=3)]
    insults_by_doc = dict(enumerate(insults * 2 + insults[:200]))
    texts = {
        n: f"{random_text(n, 3, 'ab')} {insults_by_doc.get(n, 'fine')}"
        for n in range(2 * len(insults_by_doc))
    }
    labels_df = make_dataframe(
        spark, [(n, int(n in insults_by_doc)) for n in texts], LABELS_SCHEMA
    )
    assert set(insults) <= set(
        train_lexicon(make_dataframe(spark, texts), labels_df).weights
    )


def test_edge_case_rows_in_documents_and_labels(spark):
    toxic_rows = [
        (n, f"quux {random_text(n, 3)} quux") for n in (20, 21, 22, 22, 22)
    ] + [(None, "quux quux")]
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *((n, random_text(n, 9)) for n in range(30, 60)),
        (22, "fine"),
    ]
    labels = [(n, int(20 <= n < 30)) for n in range(60)] + [
        (None, 1),
        (31, None),
        (20, 0),
        (20, 1),
    ]
    docs_df = make_dataframe(spark, toxic_rows + clean_rows).withColumnRenamed(
        "rank", "toxicity"
    )
    filtered_df = drop_toxic(
        docs_df, train_lexicon(docs_df, make_dataframe(spark, labels, LABELS_SCHEMA))
    )
    assert filtered_df.columns == docs_df.columns
    assert to_multiset(filtered_df.select("doc_id", "text")) == to_multiset(clean_rows)


def test_empty_tables(spark):
    docs_df = make_dataframe(spark, {1: "quux"})
    labels_df = make_dataframe(spark, [(1, 1)], LABELS_SCHEMA)
    assert (
        train_lexicon(docs_df, labels_df.limit(0))
        == train_lexicon(docs_df.limit(0), labels_df)
        == Lexicon()
    )
    assert rows(score_toxicity(docs_df.limit(0), LEXICON)) == []
