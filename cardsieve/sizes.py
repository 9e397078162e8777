"""DataFrame size estimates for choosing between broadcast and shuffle joins."""

import math

from pyspark.sql import DataFrame

from cardsieve.session import broadcast_limit
from cardsieve.sources.scratch import materialize

# Spark reports a size of exabytes for non-file sources, such as database tables.
_MAX_VALID_SIZE_ESTIMATE = 2**56


def estimate_size_bytes(df: DataFrame) -> float:
    """Return Spark's file-based size estimate in bytes, or infinity if the size is unknown."""
    if df.isStreaming:
        return math.inf
    size = float(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    return size if size < _MAX_VALID_SIZE_ESTIMATE else math.inf


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the broadcast threshold."""
    return estimate_size_bytes(df) <= broadcast_limit(df.sparkSession)


def materialize_if_large(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` if its size estimate exceeds the broadcast threshold but may be inflated.

    Spark's estimates ignore row reduction from filters and aggregations. The estimate for a plain
    file scan is already accurate.
    """
    if broadcast_limit(df.sparkSession) < 0 or fits_broadcast(df):
        return df
    is_scan = df._jdf.queryExecution().optimizedPlan().children().isEmpty()
    if is_scan and math.isfinite(estimate_size_bytes(df)):
        return df
    return materialize(df, label)
