"""Tests for aggregating hash counts across the blocks of a task."""

from collections import Counter

import numpy as np
import pytest

from cardsieve.llm.sieve import tally

BLOCKS = list(np.random.default_rng(0).integers(2**64 - 60, 2**64, (40, 25), np.uint64))


@pytest.mark.parametrize("limit", [1, 70, 150, 10_000])
def test_partial_counts_sum_to_exact_counts(limit):
    totals = Counter()
    for hashes, counts in tally(BLOCKS, limit):
        assert len(hashes) <= limit + len(BLOCKS[0])
        totals.update(dict(zip(hashes.tolist(), counts.tolist())))
    assert totals == Counter(np.concatenate(BLOCKS).tolist())


def test_hashes_within_limit_are_emitted_once():
    ((hashes, _),) = tally(BLOCKS, limit=150)
    assert hashes.tolist() == sorted(set(np.concatenate(BLOCKS).tolist()))


def test_empty_input_yields_no_counts():
    assert not list(tally([])) and not list(tally([np.zeros(0, np.uint64)]))
