"""Compute exact token counts with compiled transducers, without materializing the tokens.

Long texts are split into chunks that are processed in parallel. A chunk's state map describes its
result for any entry state. Both transducers reset where whitespace follows a visible character, so
the map has three parts: the `head` before the first reset, whose count depends on the entry state;
the `tokens` counted between the first and last resets, which do not; and the `tail` after the last
reset, which determines the exit state. A chunk with no reset point has only a head.
"""

import re

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsieve.llm.arrays import as_bytes, lengths_to_offsets
from cardsieve.llm.documents import (
    DOC_KEY,
    annotate,
    join_by_key,
    select_keyed_texts,
    valid_utf8_text,
    get_unique_column_name,
)
from cardsieve.llm.tasks import map_blocks, materialize
from cardsieve.llm.transducers import CompiledTokenizer, broadcast_tokenizer

CHUNK_BYTES = 1 << 16
# Each distinct piece is processed once per block, so use larger blocks than the default.
BLOCK_BYTES = 1 << 21

_FIRST_RESET = re.compile(rb"[!-~](?=\s)")
_LAST_RESET = re.compile(rb".*[!-~](?=\s)", re.DOTALL)


def count_tokens(
    docs: DataFrame, tokenizer_path: str | None = None, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Add `n_tokens`, matching the `tokenizers` library's count without added special tokens.

    The tokenizer must be a plain byte-level BPE. A special token appearing literally in a text
    counts as one token. Null or empty texts have 0 tokens, and duplicate rows are each counted.
    `chunk_bytes` affects only how the work is distributed, never the result.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def count_block(texts):
        return {"n_tokens": count_block_tokens(tokenizer.value, texts)}

    def with_token_count(df: DataFrame, text=None) -> DataFrame:
        return annotate(
            df, "n_tokens bigint", count_block, text=text, block_bytes=BLOCK_BYTES
        )

    is_long = F.octet_length(valid_utf8_text()) > chunk_bytes
    chunks = _split_into_chunks(select_keyed_texts(docs.filter(is_long)), chunk_bytes)
    partial_counts = with_token_count(
        _compose_state_maps(_build_state_maps(chunks, tokenizer))
    )
    total_col = get_unique_column_name(docs, "chunked")
    totals = partial_counts.groupBy(*DOC_KEY).agg(
        F.sum(F.col("tokens") + F.col("n_tokens")).alias(total_col)
    )

    with_counts = with_token_count(
        docs, F.when(is_long, "").otherwise(valid_utf8_text())
    )
    joined = join_by_key(with_counts, materialize(totals, "long-texts").rows)
    return joined.withColumn("n_tokens", F.coalesce(total_col, "n_tokens")).drop(
        total_col
    )


def count_block_tokens(tokenizer: CompiledTokenizer, texts: pa.Array) -> np.ndarray:
    """Return the token count of each text in a block."""
    pieces, offsets = tokenizer.splitter.split(texts)
    counts = np.fromiter(map(tokenizer.count, as_bytes(pieces.dictionary)), np.int64)
    return np.diff(lengths_to_offsets(counts[pieces.indices.to_numpy()])[offsets])


def _split_into_chunks(texts: DataFrame, chunk_bytes: int) -> DataFrame:
    """Split texts every `chunk_bytes` bytes, even mid-character, and shuffle the chunks across tasks."""
    data = F.col("text").cast("binary")
    starts = F.sequence(F.lit(1), F.octet_length(data), F.lit(chunk_bytes))
    return (
        texts.select(*DOC_KEY, data.alias("data"), starts.alias("starts"))
        .select(*DOC_KEY, "data", F.explode("starts").alias("start"))
        .select(
            *DOC_KEY,
            "start",
            F.substring("data", F.col("start"), F.lit(chunk_bytes)).alias("text"),
        )
        .dropDuplicates([*DOC_KEY, "start"])
    )


def _build_state_maps(chunks: DataFrame, tokenizer: Broadcast) -> DataFrame:
    def split_at_resets(chunk: bytes) -> tuple[bytes, bytes, bytes | None]:
        if not (first := _FIRST_RESET.search(chunk)):
            return chunk, b"", None
        last = _LAST_RESET.match(chunk)
        return (
            chunk[: first.end()],
            chunk[first.end() : last.end()],
            chunk[last.end() :],
        )

    def summarize_chunks(blocks):
        for block in blocks:
            heads, middles, tails = zip(*map(split_at_resets, as_bytes(block["text"])))
            token_counts = count_block_tokens(
                tokenizer.value, pa.array(middles, pa.large_binary())
            )
            key_columns = {name: block[name] for name in (*DOC_KEY, "start")}
            yield {**key_columns, "head": heads, "tokens": token_counts, "tail": tails}

    schema_ddl = "place bigint, variant bigint, start int, head binary, tokens bigint, tail binary"
    return map_blocks(chunks, schema_ddl, summarize_chunks, BLOCK_BYTES)


def _compose_state_maps(state_maps: DataFrame) -> DataFrame:
    """Concatenate each tail with the heads that follow it, using a prefix scan per document.

    Each output row holds a partial count, `tokens`, and the uncounted `text` around a chunk boundary.
    """
    preceding_window = (
        Window.partitionBy(*DOC_KEY)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_resets = state_maps.withColumn(
        "resets", F.count("tail").over(preceding_window)
    )
    head = F.col("resets"), F.col("head"), F.col("tokens")
    tail = F.col("resets") + 1, F.col("tail"), F.lit(0).cast("bigint")
    fragments = with_resets.select(
        *DOC_KEY, "start", F.stack(F.lit(2), *head, *tail).alias("seam", "end", "n")
    )
    sorted_fragments = F.sort_array(F.collect_list(F.struct("start", "end")))["end"]
    return fragments.groupBy(*DOC_KEY, "seam").agg(
        F.array_join(sorted_fragments.cast("array<string>"), "").alias("text"),
        F.sum("n").alias("tokens"),
    )
