"""Vectorized 64-bit hashing of the words, shingles or byte strings in a block of texts."""

import numpy as np
import pyarrow as pa

from cardsieve.llm.arrays import byte_view, expand_ranges, lengths_to_offsets

# The default separators of `bytes.split`.
WHITESPACE = b"\t\n\v\f\r "

# The multipliers of the SplitMix64 finaliser, and 2^64 divided by the golden ratio.
_FIRST, _SECOND, _GOLDEN = np.array(
    [0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0x9E3779B97F4A7C15], np.uint64
)
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_FULL_SLICE = slice(None)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= _FIRST
    values ^= values >> 27
    values *= _SECOND
    values ^= values >> 31
    return values


def pack_eight_grams(data: np.ndarray) -> np.ndarray:
    """Pack the eight bytes at each position into a little-endian uint64, zero-padding the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=1)


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash the full contents of each non-empty byte span, in eight-byte chunks."""
    grams = pack_eight_grams(data)
    hashes = grams[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        n_extra_chunks = (lengths[long_spans] - 1) // 8
        span_idx = np.repeat(long_spans, n_extra_chunks)
        offsets = 8 * expand_ranges(1, n_extra_chunks)
        chunks = (
            grams[starts[span_idx] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[span_idx] - offsets, 8)]
        )
        chunks = mix64(chunks + offsets.astype(np.uint64) * _GOLDEN)
        hashes[long_spans] += np.add.reduceat(
            chunks, lengths_to_offsets(n_extra_chunks)[:-1]
        )
    return mix64(hashes + lengths.astype(np.uint64) * _GOLDEN)


def hash_windows(values: np.ndarray, width: int, covered: int = 1) -> np.ndarray:
    """Hash each sliding window of `width` items; each input value represents `covered` items."""
    while covered < width:
        step = min(covered, width - covered)
        values = mix64(values[:-step] + _GOLDEN) + values[step:] * _GOLDEN
        covered += step
    return values


class ByteBlock:
    """A block of texts stored as one byte sequence, with text boundaries in `offsets`."""

    def __init__(self, texts: pa.Array):
        data, self.offsets = byte_view(texts)
        self._data = data.tobytes()

    def gram_hashes(self, width: int, span: slice = _FULL_SLICE) -> np.ndarray:
        """Hash each n-gram of `width` bytes in `span`, including those crossing text boundaries."""
        data = np.frombuffer(self._data, np.uint8)[span]
        if width <= 8:
            return hash_windows(data.astype(np.uint64), width)
        return hash_windows(pack_eight_grams(data)[:-7].copy(), width, covered=8)

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Return the bytes in each [start, end) range."""
        return [
            self._data[start:end] for start, end in zip(starts.tolist(), ends.tolist())
        ]


class WordBlock:
    """A block of texts stored as one word sequence, with text boundaries in `offsets`.

    A word is a run of non-separator bytes. `separators` must include whitespace.
    """

    def __init__(self, texts: pa.Array, separators: bytes = WHITESPACE):
        data, text_offsets = byte_view(texts)
        self._spaced = data.tobytes().translate(
            bytes.maketrans(separators, b" " * len(separators))
        )
        in_word = np.frombuffer(b" " + self._spaced + b" ", np.uint8) != ord(" ")
        is_boundary = in_word[1:] != in_word[:-1]
        is_boundary[text_offsets] = True
        self._starts = np.flatnonzero(is_boundary & in_word[1:])
        self._ends = np.flatnonzero(is_boundary & in_word[:-1])
        self.offsets = np.searchsorted(self._starts, text_offsets)

    def gram_hashes(self, width: int, span: slice = _FULL_SLICE) -> np.ndarray:
        """Hash each n-gram of `width` words in `span`, including those crossing text boundaries."""
        data = np.frombuffer(self._spaced, np.uint8)
        starts = self._starts[span]
        return hash_windows(hash_spans(data, starts, self._ends[span] - starts), width)

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Join each range's words with spaces. Each range must be non-empty and within one text."""
        bounds = zip(self._starts[starts].tolist(), self._ends[ends - 1].tolist())
        return [b" ".join(self._spaced[start:end].split()) for start, end in bounds]
