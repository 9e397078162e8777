"""A bounded-size Bloom filter that lets tasks discard most hashes before emitting them as rows."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.llm.arrays import mark_run_starts
from cardsieve.llm.documents import valid_utf8_text
from cardsieve.llm.tasks import map_blocks

# 32 MiB. Above roughly 20 million hashes the false positive rate keeps rising. This costs time but
# does not affect results, because an exact join always follows.
MAX_WORDS = 1 << 22
MIN_WORDS = 1 << 12
MAX_HELD_COUNTS = 1 << 19

# Distinct hashes and their counts.
HashCounts = tuple[np.ndarray, np.ndarray]

_BIT_SHIFTS = (8, 14, 20, 26)
_WORD_SHIFT = 32


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter in which each hash sets four bits in a single 64-bit word.

    The length of `words` must be a power of two.
    """

    words: np.ndarray

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that may be in the filter."""
        words = self.words[
            (hashes >> _WORD_SHIFT).view(np.int64) & (len(self.words) - 1)
        ]
        might_contain = np.ones(len(hashes), np.uint64)
        for shift in _BIT_SHIFTS:
            might_contain &= words >> ((hashes >> shift) & 63)
        return np.flatnonzero(might_contain)


def broadcast_bloom_filter(df: DataFrame, column: str) -> Broadcast:
    """Build a `BloomFilter` of the hashes in `column` on the executors and broadcast it."""
    num_words = min(max(1 << df.count().bit_length(), MIN_WORDS), MAX_WORDS)
    bit_positions = (
        F.shiftright(column, shift).bitwiseAND(63).cast("int") for shift in _BIT_SHIFTS
    )
    bit_masks = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), pos)
        for pos in bit_positions
    )
    nonzero_words = (
        df.groupBy(
            F.shiftright(column, _WORD_SHIFT).bitwiseAND(num_words - 1).alias("word")
        )
        .agg(
            F.bit_or(reduce(lambda acc, mask: acc.bitwiseOR(mask), bit_masks)).alias(
                "bits"
            )
        )
        .toArrow()
    )
    words = np.zeros(num_words, np.int64)
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return df.sparkSession.sparkContext.broadcast(BloomFilter(words.view(np.uint64)))


def count_in_corpus(
    docs: DataFrame,
    extract_hashes: Callable[[pa.Array], np.ndarray],
    targets: DataFrame,
    column: str,
) -> DataFrame:
    """Count the exact corpus `frequency` of each target hash, as produced by `extract_hashes`.

    Hashes that never occur are omitted. Bloom filter false positives may add a few extra rows.
    """
    bloom_filter = broadcast_bloom_filter(targets, column)

    def count_candidates(blocks):
        block_hashes = (extract_hashes(block["text"]) for block in blocks)
        for candidates, counts in tally(
            hashes[bloom_filter.value.passing(hashes)] for hashes in block_hashes
        ):
            yield {column: candidates.view(np.int64), "frequency": counts}

    schema = f"{column} bigint, frequency bigint"
    counts = map_blocks(docs.select(valid_utf8_text()), schema, count_candidates)
    return counts.groupBy(column).agg(F.sum("frequency").alias("frequency"))


def tally(
    blocks: Iterable[np.ndarray], limit: int = MAX_HELD_COUNTS
) -> Iterator[HashCounts]:
    """Pre-aggregate hash counts so that a frequent hash is emitted once per task, not per block.

    About `limit` counts are buffered at a time. Beyond that they are flushed as partial counts,
    which the caller must sum.
    """
    buffer, buffer_size = [], 0
    for hashes in filter(len, blocks):
        buffer.append(np.unique(hashes, return_counts=True))
        buffer_size += len(buffer[-1][0])
        if buffer_size > limit:
            buffer = [_merge_counts(buffer)]
            buffer_size = len(buffer[0][0])
            if buffer_size > limit // 2:
                yield buffer.pop()
                buffer_size = 0
    if buffer:
        yield _merge_counts(buffer)


def _merge_counts(partial_counts: list[HashCounts]) -> HashCounts:
    hashes, counts = map(np.concatenate, zip(*partial_counts))
    order = np.argsort(hashes)
    starts = np.flatnonzero(mark_run_starts(hashes[order]))
    return hashes[order[starts]], np.add.reduceat(counts[order], starts)
