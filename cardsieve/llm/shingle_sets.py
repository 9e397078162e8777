"""Word shingle sets, their Jaccard similarity, and the sketches used to approximate them.

A sketch has two parts. The `signature` stores one byte from each of 128 MinHash values. The
`parity` bitmap records whether each of 2,048 hash buckets contains an odd number of shingles. The
Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric difference.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from cardsieve.llm.arrays import byte_view, distinct
from cardsieve.llm.hashing import WordBlock, mix64, hash_windows
from cardsieve.llm.tasks import Columns

NUM_MINHASHES = 128
PARITY_BITS = 2048
SKETCH_FIELDS = "size bigint, digest binary, signature binary, parity binary"
# Probability that a pair exactly at the threshold matches too few signature bytes to be verified.
SIGNATURE_MISS_PROBABILITY = 1e-7

_PERMUTATIONS = (
    mix64(np.arange(1, NUM_MINHASHES + 1, dtype=np.uint64)).astype(np.uint32) | 1
)
_SHINGLES_PER_BATCH = 1024


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size and minimum Jaccard similarity for two texts to count as near duplicates.

    Words are split on ASCII whitespace, and A-Z is lowercased. A text shorter than `shingle_words`
    words forms a single shingle. A text with no words has no shingles and never matches.
    """

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingle_words must be positive, and threshold within (0, 1]"
            )

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the full shingle set as tuples of words."""
        words = text.lower().split()
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                )
            )
        )

    def links(self, left: set, right: set) -> bool:
        """Return whether the exact Jaccard similarity of two sets meets the threshold."""
        return self.allows(len(left ^ right), len(left) + len(right))

    def allows(self, diff_size, total_size):
        """Check the threshold given two sets' symmetric difference size and sum of sizes."""
        numerator, denominator = self._ratio
        return diff_size * (denominator + numerator) <= total_size * (
            denominator - numerator
        )

    def sketch(self, texts: pa.Array) -> Columns:
        """Compute the `SKETCH_FIELDS` of each text. Equal sets have the same 128-bit `digest`."""
        shingle_sets = list(self.hashed_sets(texts))
        return {
            "size": [len(hashes) for hashes in shingle_sets],
            "digest": [xxhash.xxh3_128_digest(hashes) for hashes in shingle_sets],
            "signature": [
                _compute_minhash_signature(hashes) if len(hashes) else None
                for hashes in shingle_sets
            ],
            "parity": [_compute_parity_bitmap(hashes) for hashes in shingle_sets],
        }

    @cached_property
    def min_agreement(self) -> int:
        """Matching signature bytes required, given a miss rate of `SIGNATURE_MISS_PROBABILITY`."""
        n, p = NUM_MINHASHES, self.threshold
        binomial_pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(
            tail <= SIGNATURE_MISS_PROBABILITY for tail in accumulate(binomial_pmf)
        )

    @cached_property
    def _ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def hashed_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the shingle set of each text as sorted hashes."""
        words = WordBlock(pc.ascii_lower(texts))
        word_hashes = words.gram_hashes(1)
        shingle_hashes = hash_windows(word_hashes, self.shingle_words)
        for start, end in zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist()):
            if end - start < self.shingle_words:
                yield hash_windows(word_hashes[start:end], end - start)
            else:
                yield distinct(shingle_hashes[start : end - self.shingle_words + 1])


class Sketches:
    """A block of sketches that supports vectorized one-to-many comparison."""

    def __init__(self, block: pa.RecordBatch, similarity: SimilarityConfig):
        self._similarity = similarity
        self._sizes = block["size"].to_numpy()
        self._signatures = byte_view(block["signature"])[0].reshape(len(block), -1)
        self._parities = (
            byte_view(block["parity"])[0].view(np.uint64).reshape(len(block), -1)
        )

    def may_link(self, row: int, other_rows: np.ndarray) -> np.ndarray:
        """Return a mask over `other_rows`, False where the sketches rule out a match with `row`."""
        hamming_distances = np.bitwise_count(
            self._parities[other_rows] ^ self._parities[row]
        ).sum(1, np.int64)
        size = self._sizes[row]
        sizes = self._sizes[other_rows]
        is_candidate = self._similarity.allows(
            np.maximum(hamming_distances, abs(sizes - size)), sizes + size
        )
        if is_candidate.any():
            match_counts = (
                self._signatures[other_rows[is_candidate]] == self._signatures[row]
            ).sum(1)
            is_candidate[is_candidate] = match_counts >= self._similarity.min_agreement
        return is_candidate


def _compute_minhash_signature(hashes: np.ndarray) -> bytes:
    values = (hashes >> 32).astype(np.uint32) | 1
    minima = [
        np.outer(_PERMUTATIONS, values[start : start + _SHINGLES_PER_BATCH]).min(1)
        for start in range(0, len(values), _SHINGLES_PER_BATCH)
    ]
    return (np.min(minima, 0) >> 1).astype(np.uint8).tobytes()


def _compute_parity_bitmap(hashes: np.ndarray) -> bytes:
    buckets = (hashes % PARITY_BITS).view(np.int64)
    return np.packbits(
        np.bincount(buckets, minlength=PARITY_BITS).astype(np.uint8) & 1
    ).tobytes()
