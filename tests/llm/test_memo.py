"""Tests that memoization is correct at any cache capacity and rarely recomputes a key."""

from unittest.mock import Mock

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cardsieve.llm.memo import MAX_KEY_BYTES, MemoizedFunction

KEYS = st.one_of(
    st.text("a\0", min_size=1, max_size=4).map(str.encode),
    st.binary(min_size=MAX_KEY_BYTES - 1, max_size=MAX_KEY_BYTES + 1),
)


def scrambled(key: bytes) -> bytes:
    return key[:0:-1] * 3


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.lists(KEYS, max_size=8), max_size=12), st.integers(1, 20))
def test_results_match_uncached_function(batches, capacity):
    memoized = MemoizedFunction(scrambled, capacity)
    results = [memoized(pa.array(keys, pa.binary())) for keys in batches]
    assert [result.to_pylist() for result in results] == [
        [*map(scrambled, keys)] for keys in batches
    ]


def test_cached_keys_are_rarely_recomputed():
    spy = Mock(wraps=scrambled)
    memoized = MemoizedFunction(spy, 2000)
    keys = pa.array([b"key %d" % number for number in range(2000)])
    assert memoized(keys) == memoized(keys)
    assert spy.call_count < 2100


def test_early_keys_are_not_evicted_when_cache_overflows():
    spy = Mock(wraps=scrambled)
    memoized = MemoizedFunction(spy, 100)
    early_keys = pa.array([b"the", b"of", b"and"])
    memoized(early_keys)
    for start in range(0, 1000, 10):
        memoized(pa.array([b"%d" % number for number in range(start, start + 10)]))
    spy.reset_mock()
    memoized(early_keys)
    assert spy.call_count == 0
