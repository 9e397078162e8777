"""Tests for n-gram hashing, block alignment, the Bloom filter and document annotation."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cardsieve.llm import sieve
from cardsieve.llm.arrays import expand_ranges
from cardsieve.llm.documents import annotate
from cardsieve.llm.hashing import ByteBlock, WordBlock
from cardsieve.llm.tasks import align_blocks_to_groups
from tests.helpers import rows


@settings(deadline=None, database=None)
@given(st.lists(st.text("aé \n\0", max_size=30), min_size=1), st.integers(1, 12))
def test_ngram_hashes_are_equal_iff_ngrams_are_equal(texts, ngram_size):
    for block in (ByteBlock(pa.array(texts)), WordBlock(pa.array(texts))):
        counts = np.maximum(np.diff(block.offsets) - ngram_size + 1, 0)
        starts = expand_ranges(block.offsets[:-1], counts)
        hashes = block.gram_hashes(ngram_size)[starts].tolist()
        ngrams = block.excerpts(starts, starts + ngram_size)
        assert (
            len(set(zip(ngrams, hashes, strict=True)))
            == len(set(ngrams))
            == len(set(hashes))
        )


def test_thue_morse_words_avoid_polynomial_hash_collision():
    thue_morse_words = [
        "".join(pair[n.bit_count() % 2] for n in range(1 << 14))
        for pair in ("ab", "ba")
    ]
    assert len(set(WordBlock(pa.array(thue_morse_words)).gram_hashes(1))) == 2


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 6)), st.integers(1, 5))
def test_no_group_is_split_between_blocks(keys, block_size):
    keys.sort()
    blocks = (
        pa.record_batch({"k": keys[start : start + block_size]})
        for start in range(0, len(keys), block_size)
    )
    aligned = [block["k"].to_pylist() for block in align_blocks_to_groups(blocks, "k")]
    assert sum(aligned, []) == keys
    assert all(
        block[-1] != next_block[0] for block, next_block in zip(aligned, aligned[1:])
    )


def test_bloom_filter_respects_size_limit_and_has_no_false_negatives(
    spark, monkeypatch
):
    monkeypatch.setattr(sieve, "MAX_WORDS", 1024)
    hashes_df = spark.range(30_000).select("id", F.xxhash64("id").alias("hash"))
    bloom_filter = sieve.broadcast_bloom_filter(
        hashes_df.filter("id < 3000"), "hash"
    ).value
    matched_indices = bloom_filter.passing(
        hashes_df.toArrow()["hash"].to_numpy().view(np.uint64)
    )
    assert len(bloom_filter.words) == 1024
    assert set(range(3000)) <= set(matched_indices) and len(matched_indices) < 3150


def test_annotate_replaces_existing_column_and_handles_invalid_utf8(spark):
    def echo(texts):
        return {"seen": texts}

    # The text is deliberately invalid UTF-8.
    docs_df = spark.sql(
        "SELECT 1 AS doc_id, string(X'61FF62') AS text, 7 AS Seen, NULL AS nothing"
    )
    assert rows(annotate(docs_df, "seen string", echo).drop("text")) == [
        (1, None, "a�b")
    ]
