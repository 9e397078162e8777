"""NumPy views of Arrow columns and array utilities shared by the operators."""

import sys
import unicodedata
from collections.abc import Callable

import numpy as np
import pyarrow as pa


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and row offsets of a string or binary column."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def is_word_character(char: str) -> bool:
    """Return whether a character is a Unicode letter, number or combining mark."""
    return unicodedata.category(char)[0] in "LNM"


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Convert a string or binary column to a list of Python bytes."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets; the zero-copy inverse of `byte_view`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_segment_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the segment containing each position."""
    return np.searchsorted(offsets, positions, side="right") - 1


def expand_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Expand the given ranges into one flat array of positions."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Several times faster than `np.unique` for integers."""
    values = np.sort(values)
    return values[mark_run_starts(values)]


class CharacterLookupTable:
    """Apply a per-character function to arrays of code points, caching each character's result."""

    def __init__(self, func: Callable[[str], int], dtype: type):
        self._function = func
        self._unknown = np.iinfo(dtype).max
        self._values = np.full(sys.maxunicode + 1, self._unknown, dtype)

    def __call__(self, code_points: np.ndarray) -> np.ndarray:
        values = self._values.take(code_points)
        uncached = distinct(code_points[values == self._unknown])
        if not len(uncached):
            return values
        self._values[uncached] = [self._function(chr(code)) for code in uncached]
        return self._values.take(code_points)
