"""Deduplicate long byte substrings using bucketed suffix arrays.

Spark partitions the corpus suffixes into coarse q-gram buckets (see `stretches`). Each task then
sorts its suffixes by bucket-pointer refinement (Schürmann and Stoye, 2005), stopping at the minimum
repeat length. Suffixes that still share a bucket at that depth have the same prefix, and all but
the earliest are duplicates.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cardsieve.llm.arrays import (
    as_bytes,
    byte_view,
    find_segment_indices,
    mark_run_starts,
)
from cardsieve.llm.documents import DOC_KEY, annotate
from cardsieve.llm.hashing import ByteBlock, pack_eight_grams
from cardsieve.llm.stretches import (
    SPANS_TYPE,
    WindowConfig,
    iter_gaps,
    merge_spans,
    find_repeated_spans,
)

INITIAL_NGRAM_LENGTH = 5

_SINGLETON = -1


def remove_repeated_bytes(docs: DataFrame, min_length: int = 100) -> DataFrame:
    """Add `removed_spans` (merged byte ranges, end exclusive) and `kept_bytes` columns.

    A byte is removed if it is covered by a substring of `min_length` bytes that also starts earlier,
    either in a document with a smaller id or in the same document, where occurrences may overlap.
    Substrings are matched against the original input and never cross documents. A span boundary may
    fall inside a multi-byte character, so `kept_bytes` is binary.

    Nothing is removed from null or empty texts, or those shorter than `min_length`. Rows with the
    same id and text are treated as one document and get the same result. Different texts with the
    same id are ordered deterministically by hash, and null ids sort last.
    """

    def find_duplicate_ranges(segments: pa.RecordBatch):
        order = np.lexsort(
            [segments[name].to_numpy() for name in reversed([*DOC_KEY, "start"])]
        )
        data, offsets = byte_view(segments["text"].take(order))
        suffix_lengths = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
        suffixes, is_bucket_start = sort_suffixes(data, suffix_lengths, min_length)
        repeat_starts = np.sort(suffixes[~is_bucket_start])
        rows = find_segment_indices(offsets, repeat_starts)
        return (
            order[rows],
            repeat_starts - offsets[rows],
            repeat_starts - offsets[rows] + min_length,
        )

    def remove_spans(texts, spans):
        removed_spans = list(merge_spans(spans))
        kept_bytes = [
            b"".join(text[gap] for gap in iter_gaps(ranges))
            for text, ranges in zip(as_bytes(texts), removed_spans)
        ]
        return {"removed_spans": removed_spans, "kept_bytes": kept_bytes}

    spans = find_repeated_spans(
        docs, WindowConfig(ByteBlock, min_length), find_duplicate_ranges
    )
    return annotate(
        docs, f"removed_spans {SPANS_TYPE}, kept_bytes binary", remove_spans, spans
    )


def sort_suffixes(
    data: np.ndarray, lengths: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a suffix array sorted by the first `depth` bytes, then position, and a bucket-start mask.

    `lengths` holds the length of each suffix. Suffixes that are too short, or land in a singleton
    bucket during refinement, cannot be duplicates and are pruned.

    The initial buckets are based on q-grams. A suffix's pointer identifies its bucket, and each
    bucket is sorted by the pointers of the suffixes `offset` bytes ahead. These come from the
    previous round, so each round doubles the sorted depth without rereading the text.
    """
    sorted_depth = min(INITIAL_NGRAM_LENGTH, depth)
    suffixes = np.flatnonzero(lengths >= sorted_depth)
    keys = (
        pack_eight_grams(data)[suffixes].byteswap() >> (64 - 8 * sorted_depth)
    ).view(np.int64)
    while True:
        suffixes, keys = _sort_by_key(suffixes, keys, len(data))
        is_bucket_start = mark_run_starts(keys)
        if sorted_depth == depth:
            return suffixes, is_bucket_start

        shares_bucket = ~(is_bucket_start & np.roll(is_bucket_start, -1))
        pointers = np.full(len(data), _SINGLETON, np.int32)
        pointers[suffixes[shares_bucket]] = np.cumsum(is_bucket_start[shares_bucket])
        offset = min(sorted_depth, depth - sorted_depth)
        sorted_depth += offset

        left = pointers[:-offset]
        right = pointers[offset:]
        suffixes = np.flatnonzero(
            (left != _SINGLETON)
            & (right != _SINGLETON)
            & (lengths[:-offset] >= sorted_depth)
        )
        keys = left[suffixes] * np.int64(len(data)) + right[suffixes]


def _sort_by_key(
    suffixes: np.ndarray, keys: np.ndarray, data_length: int
) -> tuple[np.ndarray, ...]:
    """Stable-sort suffixes by key, with a fast path when key and position pack into one int64."""
    position_bits = data_length.bit_length()
    if int(keys.max(initial=0)).bit_length() + position_bits < 64:
        packed = np.sort(keys << position_bits | suffixes)
        return packed & ((1 << position_bits) - 1), packed >> position_bits
    order = np.argsort(keys, kind="stable")
    return suffixes[order], keys[order]
