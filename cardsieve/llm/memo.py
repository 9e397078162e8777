"""Memoize an expensive function of short byte strings in a fixed-size, array-backed cache.

A dict of Python objects uses about twice as much memory, which a reused worker rarely releases.
Flat arrays also allow vectorized lookups of a whole column.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cardsieve.llm.arrays import as_bytes, to_binary_array, byte_view
from cardsieve.llm.hashing import hash_spans

MAX_KEY_BYTES = 64
BYTES_PER_ENTRY = 32
SLOTS_PER_ENTRY = 4

_NO_ENTRY = 0


class MemoizedFunction:
    """Apply `function` to columns of non-empty byte strings, caching up to `capacity` results.

    Each key hashes to two slots and uses the first free one. Keys are compared in full, so a hash
    collision costs an extra call but never changes the result. When the cache is full, the newer
    half is evicted, because frequent keys tend to appear early.
    """

    def __init__(self, function: Callable[[bytes], bytes], capacity: int):
        self._function = function
        self._slots = np.zeros(capacity * SLOTS_PER_ENTRY, np.int32)
        self._keys = _StringBuffer(capacity)
        self._values = _StringBuffer(capacity)

    def __call__(self, keys: pa.Array) -> pa.Array:
        keys, entry_ids = keys.cast(pa.large_binary()), np.full(len(keys), _NO_ENTRY)
        for candidates in self._slots[self._slots_of(keys)]:
            is_hit = pc.equal(self._keys.take(candidates), keys).to_numpy(
                zero_copy_only=False
            )
            entry_ids[is_hit] = candidates[is_hit]
        is_miss = entry_ids == _NO_ENTRY
        new_keys = keys.filter(is_miss)
        new_values = pa.array(
            map(self._function, as_bytes(new_keys)), pa.large_binary()
        )
        values = pc.replace_with_mask(self._values.take(entry_ids), is_miss, new_values)

        is_cacheable = pc.less_equal(pc.binary_length(new_keys), MAX_KEY_BYTES)
        self._remember(new_keys.filter(is_cacheable), new_values.filter(is_cacheable))
        return values

    def _slots_of(self, keys: pa.Array) -> np.ndarray:
        data, offsets = byte_view(keys)
        hashes = hash_spans(data, offsets[:-1], np.diff(offsets))
        return hashes.view(np.uint32).reshape(-1, 2).T % len(self._slots)

    def _remember(self, keys: pa.Array, values: pa.Array) -> None:
        if not (self._keys.has_room(keys) and self._values.has_room(values)):
            self._keys.count = self._values.count = (self._keys.count + 1) // 2
            self._slots[self._slots >= self._keys.count] = _NO_ENTRY
            return
        entry_ids = self._keys.count + np.arange(len(keys))
        is_pending = np.ones(len(keys), bool)
        self._keys.extend(keys)
        self._values.extend(values)
        for slots in self._slots_of(keys):
            can_insert = is_pending & (self._slots[slots] == _NO_ENTRY)
            self._slots[slots[can_insert]] = entry_ids[can_insert]
            is_pending &= self._slots[slots] != entry_ids


class _StringBuffer:
    """Contiguous buffer of `count` byte strings. Index 0 is an empty sentinel for `_NO_ENTRY`."""

    def __init__(self, capacity: int):
        self.count = 1
        self._data = np.empty(capacity * BYTES_PER_ENTRY, np.uint8)
        self._offsets = np.zeros(capacity + 2, np.int64)

    def take(self, indices: np.ndarray) -> pa.Array:
        """Return a copy of the strings at the given indices."""
        return to_binary_array(self._data, self._offsets[: self.count + 1]).take(
            indices
        )

    def has_room(self, strings: pa.Array) -> bool:
        """Return whether the buffer has enough capacity to append `strings`."""
        end = self._offsets[self.count] + len(byte_view(strings)[0])
        return self.count + len(strings) < len(self._offsets) and end <= len(self._data)

    def extend(self, strings: pa.Array) -> None:
        """Append `strings` to the buffer."""
        (data, offsets), start = byte_view(strings), self._offsets[self.count]
        self._data[start : start + len(data)] = data
        self._offsets[self.count : self.count + len(offsets)] = start + offsets
        self.count += len(strings)
