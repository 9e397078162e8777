"""Check token counts and packed sequences against the tokenizers library."""

import os
from array import array
from collections import defaultdict
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cardsieve.llm import transducers
from cardsieve.llm.packing import assemble_sequences, pack_documents
from cardsieve.llm.token_counts import count_tokens, count_block_tokens
from cardsieve.llm.transducers import DEFAULT_TOKENIZER, CompiledTokenizer
from tests.helpers import to_multiset, rows
from tests.llm.corpora import (
    collect_added_columns,
    make_dataframe,
    random_text,
    with_edge_case_texts,
)

FRAGMENTS = [
    *" \n\t'stmdrvelA19.!é中😀 \u0085\x1c᠎²",
    "  ",
    "aaa",
    "<|endoftext|>",
    "<|",
]
TEXTS = [
    "I'll say we've  seen it,\n\n  they'r e 1234567 <|endoftext|>  <|endoftext|>x ",
    "a" * 5001,
    " " * 3000 + "中文" * 1500,
    "é😀 x<|endoftext|> " * 200,
    random_text(1, 60_000),
]


def read_tokenizer_definition(name: str = DEFAULT_TOKENIZER) -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def compiled():
    return CompiledTokenizer(read_tokenizer_definition())


@pytest.fixture(scope="module")
def content():
    return [
        *with_edge_case_texts(TEXTS).items(),
        (999, TEXTS[3]),
        (999, TEXTS[3]),
        (None, TEXTS[1]),
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1)
)
def test_transducers_match_tokenizers_library(compiled, encode, texts):
    expected = list(map(encode, texts))
    assert count_block_tokens(compiled, pa.array(texts)).tolist() == list(
        map(len, expected)
    )
    pretokens, _ = compiled.splitter.split(pa.array(texts))
    assert sum(map(compiled.ids, pretokens.to_pylist()), []) == sum(expected, [])


def test_transition_cache_eviction_preserves_counts(encode, monkeypatch):
    monkeypatch.setattr(transducers, "MAX_TRANSITIONS", 7)
    text = Path(transducers.__file__).read_text(encoding="utf-8")
    assert count_block_tokens(
        CompiledTokenizer(read_tokenizer_definition()), pa.array([text])
    ) == len(encode(text))


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        CompiledTokenizer(read_tokenizer_definition("word_bpe_49k.json"))


@pytest.mark.parametrize("chunk_bytes", [37, 65_536])
def test_counts_are_independent_of_chunk_boundaries(
    spark, encode, content, chunk_bytes
):
    docs_df = make_dataframe(spark, content)
    counts = collect_added_columns(
        count_tokens(docs_df, chunk_bytes=chunk_bytes), docs_df
    )
    assert to_multiset(counts) == to_multiset(
        [(doc_id, len(encode(text))) for doc_id, text in content]
    )


def test_packing_round_trips_without_gaps(spark, encode, content):
    pieces_df = pack_documents(make_dataframe(spark, content), sequence_length=100)
    token_stream = [token for _, text in content for token in [*encode(text), 1]]
    sequences = sorted(rows(assemble_sequences(pieces_df, 100, padding_id=-1)))
    assert [row[0] for row in sequences] == list(range(-(-len(token_stream) // 100)))
    assert [
        token for row in sequences for token in row[1] if token >= 0
    ] == token_stream

    tokens_by_doc = {doc_id: [*encode(text), 1] for doc_id, text in content}
    sequence_offsets = defaultdict(int)
    for piece in sorted(rows(pieces_df), key=lambda row: row[-2:]):
        doc_id, start, length, ids, doc_tokens, sequence_id, offset = piece
        assert (
            list(array("I", ids)) == tokens_by_doc[doc_id][start : start + length] != []
        )
        assert (doc_tokens, offset) == (
            len(tokens_by_doc[doc_id]),
            sequence_offsets[sequence_id],
        )
        sequence_offsets[sequence_id] += length


@pytest.mark.parametrize(
    "documents, ids", [(3, [1, 1, 1, 0, 0, 0, 0, 0]), (4, [1, 1, 1, 1])]
)
def test_last_sequence_is_padded_unless_its_length_is_a_power_of_two(
    spark, documents, ids
):
    pieces_df = pack_documents(
        make_dataframe(spark, dict.fromkeys(range(documents))), sequence_length=8
    )
    assert rows(assemble_sequences(pieces_df, 8).select("input_ids")) == [(ids,)]


def test_empty_table(spark):
    docs_df = make_dataframe(spark, [])
    assert (
        rows(count_tokens(docs_df))
        == rows(assemble_sequences(pack_documents(docs_df)))
        == []
    )
