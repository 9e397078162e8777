"""Check each query on the full sample tables against a brute-force reference or held-out labels."""

import hashlib
import os
import zlib
from array import array
from collections import Counter
from statistics import fmean

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from cardsieve.llm import queries
from cardsieve.llm.identifiers import KINDS
from cardsieve.llm.transducers import DEFAULT_TOKENIZER
from tests.helpers import rows
from tests.llm import brute_force


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def total_span_length(spans: list[tuple[int, int]]) -> int:
    return sum(end - start for start, end in spans)


@pytest.fixture(scope="module")
def read(sample_dir):
    def read(name: str, *columns: str) -> list[tuple]:
        return rows(pq.read_table(f"{sample_dir}/{name}.parquet").select(columns))

    return read


@pytest.fixture(scope="module")
def docs(read):
    return dict(read("documents", "doc_id", "text"))


@pytest.fixture(scope="module")
def token_ids(docs):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    encodings = tokenizer.encode_batch(
        [text or "" for text in docs.values()], False, False
    )
    return {doc_id: encoding.ids for doc_id, encoding in zip(docs, encodings)}


@pytest.fixture
def per_document(spark, sample_dir, docs):
    def run_query(query, schema: str) -> dict:
        result_df = query(spark, sample_dir)
        assert ", ".join(map(" ".join, result_df.dtypes)) == f"doc_id bigint, {schema}"
        result_rows = rows(result_df)
        assert sorted(row[0] for row in result_rows) == sorted(docs)
        return {row[0]: row[1:] for row in result_rows}

    return run_query


def test_benchmark_contamination(per_document, read, docs):
    expected = brute_force.find_contamination(
        docs, read("benchmark", "item_id", "text")
    )
    schema = "n_words bigint, n_hit bigint, n_items bigint, items_sha256 string"
    assert per_document(
        queries.benchmark_contamination, f"{schema}, contaminated boolean"
    ) == {
        doc_id: (
            n_words,
            len(hits),
            len(items),
            sha256(",".join(sorted(map(str, items)))),
            bool(hits),
        )
        for doc_id, (n_words, hits, items) in expected.items()
    }


def test_personal_data(per_document, docs):
    count_fields = ", ".join(f"n_{kind} bigint" for kind in KINDS)
    schema = f"{count_fields}, base_sha256 string, spans string, n_term bigint"
    for doc_id, (*counts, digest, spans, _) in per_document(
        queries.personal_data, schema
    ).items():
        expected_spans = brute_force.identifiers(docs[doc_id])
        serialized = ",".join(":".join(map(str, span)) for span in expected_spans)
        assert counts == [
            sum(span[0] == kind for span in expected_spans) for kind in KINDS
        ]
        assert (
            digest == sha256(serialized)
            and spans.startswith(serialized)
            and bool(spans) == bool(expected_spans)
        )


def test_packed_pieces(spark, sample_dir, token_ids):
    doc_offsets = Counter()
    sequence_offsets = Counter()
    for piece in (
        queries.packed_pieces(spark, sample_dir).sort("sequence_id", "offset").collect()
    ):
        ids = array("I", [*token_ids[piece.doc_id], 1])
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.start : piece.start + piece.length]
        )
        assert (piece.start, piece.offset) == (
            doc_offsets[piece.doc_id],
            sequence_offsets[piece.sequence_id],
        )
        doc_offsets[piece.doc_id] += piece.length
        sequence_offsets[piece.sequence_id] += piece.length
    assert doc_offsets == {doc_id: len(ids) + 1 for doc_id, ids in token_ids.items()}
    assert set(list(sequence_offsets.values())[:-1]) == {2048}


def test_toxicity_scores(per_document, read):
    scored = per_document(
        queries.toxicity_scores, "held_out boolean, score double, predicted int"
    )
    for doc_id, (held_out, score, predicted) in scored.items():
        assert held_out == (zlib.crc32(b"%d" % doc_id) % 3 == 1)
        assert 0 <= score <= 1 and predicted == (score >= 0.7)
    labels = [row for row in read("labels", "doc_id", "toxic") if scored[row[0]][0]]
    assert fmean(scored[doc_id][2] for doc_id, toxic in labels if toxic) >= 0.7
    assert fmean(scored[doc_id][2] for doc_id, toxic in labels if not toxic) <= 0.02


def test_predicted_languages(per_document, read):
    schema = "held_out boolean, lang_pred string, score double, rejected boolean"
    predictions = per_document(queries.predicted_languages, schema)
    assert all(
        row[0] == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, row in predictions.items()
    )
    labels = read("documents", "doc_id", "lang")
    assert (
        fmean(
            predictions[doc_id][1] == lang
            for doc_id, lang in labels
            if predictions[doc_id][0]
        )
        >= 0.97
    )


def test_token_counts(per_document, docs, token_ids):
    schema = "n_bytes bigint, n_tokens bigint, over_limit boolean"
    assert per_document(queries.token_counts, schema) == {
        doc_id: (len((docs[doc_id] or "").encode()), len(ids), len(ids) > 1024)
        for doc_id, ids in token_ids.items()
    }


def test_nearest_neighbours(spark, sample_dir, read):
    ids, vectors = map(np.array, zip(*read("embeddings", "vec_id", "embedding")))
    result = rows(queries.nearest_neighbours(spark, sample_dir))
    actual = {(query, neighbour): score for query, _, neighbour, score in result}
    dot_products = vectors @ vectors.T
    np.fill_diagonal(dot_products, -np.inf)
    expected = {
        (ids[query], ids[neighbour]): dot_products[query, neighbour]
        for query in np.flatnonzero(ids % 20 == 0)
        for neighbour in np.argsort(-dot_products[query])[:20]
    }
    matched_pairs = actual.keys() & expected.keys()
    assert len(actual) == len(expected) and len(matched_pairs) >= 0.95 * len(expected)
    assert all(
        actual[pair] == pytest.approx(expected[pair], abs=1e-12)
        for pair in matched_pairs
    )


def test_near_duplicate_classes(per_document, docs):
    schema = "n_shingles bigint, component_id bigint, kept boolean"
    assert per_document(queries.near_duplicate_classes, schema) == {
        doc_id: (n_shingles, component_id, component_id == doc_id)
        for doc_id, (n_shingles, component_id) in brute_force.cluster_near_duplicates(
            docs, 2
        ).items()
    }


def test_repeated_bytes(per_document, docs):
    schema = "n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"
    assert per_document(queries.repeated_bytes, schema) == {
        doc_id: (
            len((docs[doc_id] or "").encode()),
            total_span_length(spans),
            len(spans),
            sha256(kept_bytes),
        )
        for doc_id, (spans, kept_bytes) in brute_force.repeated_bytes(docs, 100).items()
    }


def test_repeated_phrases(per_document, docs):
    schema = "n_words bigint, n_removed bigint, kept_sha256 string"
    assert per_document(queries.repeated_phrases, schema) == {
        doc_id: (n_words, total_span_length(spans), sha256(kept_text))
        for doc_id, (n_words, spans, kept_text) in brute_force.repeated_phrases(
            docs, 35
        ).items()
    }
