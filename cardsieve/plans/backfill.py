"""Backfill an archive in arrival order, one time range at a time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def build_arrival_filters(
    df: DataFrame, arrival_col: str, num_batches: int
) -> list[Column]:
    """Build filters that split `df` into roughly equal batches by the non-null `arrival_col`.

    Each row matches exactly one filter, and rows with the same arrival time match the same one.
    The filters are simple range predicates, so a Parquet scan skips other batches' row groups.
    """
    percentiles = [i / num_batches for i in range(1, num_batches + 1)]
    upper_bounds = df.agg(
        F.percentile_approx(F.unix_micros(arrival_col), percentiles, 100)
    ).first()[0]
    # The last upper bound only approximates the maximum, so the last range is left open-ended.
    cutoffs = [
        F.timestamp_micros(F.lit(bound))
        for bound in (upper_bounds or [0] * num_batches)[:-1]
    ]
    lower_filters = [F.lit(True), *(F.col(arrival_col) > cutoff for cutoff in cutoffs)]
    upper_filters = [*(F.col(arrival_col) <= cutoff for cutoff in cutoffs), F.lit(True)]
    return [lower & upper for lower, upper in zip(lower_filters, upper_filters)]


def split_by_arrival(
    df: DataFrame, arrival_col: str, num_batches: int
) -> list[DataFrame]:
    """Return one DataFrame per filter from `build_arrival_filters`, earliest first."""
    return [
        df.filter(predicate)
        for predicate in build_arrival_filters(df, arrival_col, num_batches)
    ]
