"""Build range predicates from a small batch's keys to enable data skipping on a sorted table.

The predicates keep every relevant row but allow false positives, so an exact join must follow.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.sizes import estimate_size_bytes

MAX_VALUES = 10_000
MAX_RANGES = 128

_INT64_RANGE = (-(2**63), 2**63 - 1)


def find_covering_ranges(
    df: DataFrame, number: Column, target_df: DataFrame | None = None
) -> list[tuple[int, int]]:
    """Return up to `MAX_RANGES` inclusive ranges covering the integer column `number`.

    This scans `df` up to twice. If `target_df`, the table to prune, is estimated to be smaller than
    `df`, the scans are skipped and the full int64 range is returned.
    """
    if (
        target_df is not None
        and estimate_size_bytes(target_df) < estimate_size_bytes(df) < math.inf
    ):
        return [_INT64_RANGE]
    values_df = df.select(number.alias("n")).dropna()
    values = sorted(row.n for row in values_df.distinct().take(MAX_VALUES + 1))
    if len(values) > MAX_VALUES:
        return [tuple(values_df.agg(F.min("n"), F.max("n")).first())]
    gaps = [(low, high) for low, high in zip(values, values[1:]) if high > low + 1]
    widest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_RANGES - 1]
    )
    bounds = [
        *values[:1],
        *(bound for gap in widest_gaps for bound in gap),
        *values[-1:],
    ]
    return list(zip(bounds[::2], bounds[1::2]))


def overlaps(
    ranges: list[tuple[int, int]], first: str, last: str | None = None
) -> Column:
    """Test whether column `first`, or the interval [`first`, `last`], overlaps any range."""
    predicates = (
        f"({last or first} >= {low}L AND {first} <= {high}L)" for low, high in ranges
    )
    return F.expr(" OR ".join(predicates) or "false")
