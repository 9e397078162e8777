"""Pack documents into fixed-length training sequences by concatenating and chunking their tokens.

The first pass tokenizes each document and stores it with its offset within the partition. A prefix
sum over the per-partition token counts converts these to global offsets, which the second pass uses
to split documents at sequence boundaries. Neither text nor tokens are shuffled, and only the last
sequence can need padding.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.llm.arrays import to_binary_array, byte_view, lengths_to_offsets
from cardsieve.llm.documents import valid_utf8_text
from cardsieve.llm.tasks import make_block_udf, map_blocks, materialize
from cardsieve.llm.transducers import broadcast_tokenizer
from cardsieve.operators.skew import skew_safe_join

SEQUENCE_LENGTH = 2048
END_OF_DOCUMENT = 1
ID_BYTES = 4
# Pre-tokenizing a block needs about 20 times its size in memory.
BLOCK_BYTES = 1 << 19


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    sequence_length: int = SEQUENCE_LENGTH,
    eod_token_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Split documents at sequence boundaries and return one row per document segment.

    Each document consists of its token ids followed by `eod_token_id`, for a total of `doc_tokens`.
    A segment holds `length` tokens beginning at `start`, encoded in `ids` as little-endian uint32,
    and is placed at `offset` in sequence `sequence_id`. Documents are packed in storage order.

    Every row is packed, including duplicates and rows with a null `doc_id`. A null or empty text
    produces only `eod_token_id`. Other columns are dropped.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be positive")
    tokenized_df = materialize(
        _tokenize(docs, tokenizer_path, eod_token_id), "tokens"
    ).rows
    doc_start = F.col("first")
    seq_len = F.lit(sequence_length).cast("bigint")
    doc_end = doc_start + F.col("doc_tokens")
    sequence_ids = F.sequence(
        *(
            F.call_function("div", offset, seq_len)
            for offset in (doc_start, doc_end - 1)
        )
    )
    segments_df = (
        skew_safe_join(tokenized_df, _compute_partition_offsets(tokenized_df), ["part"])
        .withColumn("first", F.col("before_part") + F.col("within_part"))
        .withColumn("sequence_id", F.explode(sequence_ids))
    )

    sequence_start = F.col("sequence_id") * seq_len
    segment_start = F.greatest(doc_start, sequence_start)
    start = segment_start - doc_start
    length = F.least(doc_end, sequence_start + seq_len) - segment_start
    ids = F.substring(
        "ids", (start * ID_BYTES + 1).cast("int"), (length * ID_BYTES).cast("int")
    )
    return segments_df.select(
        "doc_id",
        start.alias("start"),
        length.alias("length"),
        ids.alias("ids"),
        "doc_tokens",
        "sequence_id",
        (segment_start - sequence_start).alias("offset"),
    )


def assemble_sequences(
    segments_df: DataFrame, sequence_length: int = SEQUENCE_LENGTH, padding_id: int = 0
) -> DataFrame:
    """Aggregate `pack_documents` segments into rows of `sequence_id`, `input_ids` and `boundaries`.

    A short sequence is padded to `sequence_length`, unless its length is a power of two.
    """

    def unpack_ids(packed_ids):
        data, offsets = byte_view(packed_ids)
        return {
            "ids": pa.LargeListArray.from_arrays(offsets // ID_BYTES, data.view("<i4"))
        }

    segments = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "start", "ids"))
    )
    sequences_df = segments_df.groupBy("sequence_id").agg(
        segments.alias("pieces"), F.sum("length").cast("int").alias("filled")
    )
    num_tokens = F.col("filled")
    packed_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda left, right: F.concat(left, right)
    )
    ids = make_block_udf(segments_df.sparkSession, "ids array<int>", unpack_ids)(
        packed_ids
    )["ids"]
    pad_length = F.when(F.bit_count(num_tokens) == 1, 0).otherwise(
        sequence_length - num_tokens
    )
    return sequences_df.select(
        "sequence_id",
        F.concat(ids, F.array_repeat(F.lit(padding_id), pad_length)).alias("input_ids"),
        F.transform("pieces", lambda segment: segment.dropFields("ids")).alias(
            "boundaries"
        ),
    )


def _tokenize(
    docs: DataFrame, tokenizer_path: str | None, eod_token_id: int
) -> DataFrame:
    """Tokenize documents, storing offsets with the token ids so task retries keep them in sync."""
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def tokenize(blocks):
        tokenizer = tokenizer_broadcast.value
        block_offset = 0
        for block in blocks:
            pretokens, doc_boundaries = tokenizer.splitter.split(block["text"])
            data, pretoken_offsets = byte_view(
                tokenizer.encode(pretokens.dictionary).take(pretokens.indices)
            )
            offsets = pretoken_offsets[doc_boundaries] // ID_BYTES
            ids = np.insert(data.view(np.uint32), offsets[1:], eod_token_id).astype(
                "<u4", copy=False
            )
            offsets += np.arange(len(offsets))
            yield {
                "doc_id": block["doc_id"],
                "ids": to_binary_array(ids.view(np.uint8), offsets * ID_BYTES),
                "doc_tokens": np.diff(offsets),
                "within_part": block_offset + offsets[:-1],
            }
            block_offset += len(ids)

    texts_df = docs.select(F.col("doc_id").cast("bigint"), valid_utf8_text())
    schema = "doc_id bigint, ids binary, doc_tokens bigint, within_part bigint"
    tokenized_df = map_blocks(texts_df, schema, tokenize, BLOCK_BYTES)
    return tokenized_df.withColumn("part", F.spark_partition_id())


def _compute_partition_offsets(tokenized_df: DataFrame) -> DataFrame:
    """Return each partition's global token offset, collecting only one count per partition."""
    totals = tokenized_df.groupBy("part").agg(F.sum("doc_tokens").alias("tokens"))
    totals = totals.toArrow().sort_by("part")
    start_offsets = lengths_to_offsets(totals["tokens"].to_numpy())[:-1]
    offsets_table = pa.table({"part": totals["part"], "before_part": start_offsets})
    return tokenized_df.sparkSession.createDataFrame(offsets_table)
