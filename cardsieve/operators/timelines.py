"""Skew-safe window operations over each key's time-ordered rows.

A plain `Window.partitionBy(card)` sorts all payments of a card in a single task. Here each key's
rows are split into time slices that are processed independently. Only the first and last row of
each slice are shuffled together, so the largest partition is bounded by the time span rather than
by the row count.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cardsieve.functions.times import (
    MINUTE,
    to_micros,
    shift_timestamp,
    time_bucket_index,
)
from cardsieve.operators.skew import HotKeys

_SLICE = "_slice"
_LOCAL = "_local"
_INSIDE = "_inside"
_SPANS_PER_SLICE = 3

_Step = Callable[[Column], Column]


@dataclass(frozen=True)
class Timeline:
    """A window partitioned by `keys` and ordered by `time` (nulls first), then by `ties`.

    These columns must uniquely order any rows whose order matters.

    If the `hot` keys are known, lag and lead for all other keys take one shuffle, without slicing.
    Hot keys are then range-partitioned into equal-sized slices, which distributes even a burst of
    rows with the same timestamp.
    """

    keys: Sequence[str]
    time: str
    ties: Sequence[str] = ()
    slice_width: timedelta = MINUTE
    hot: HotKeys | None = None

    def with_previous(self, df: DataFrame, output_col: str, value: Column) -> DataFrame:
        """Add `output_col` with `value` from the key's previous row, or null for its first row."""
        return self._with_neighbour(df, output_col, value, F.lag)

    def with_next(self, df: DataFrame, output_col: str, value: Column) -> DataFrame:
        """Add `output_col` with `value` from the key's next row, or null for its last row."""
        return self._with_neighbour(df, output_col, value, F.lead)

    def with_running_max(
        self, df: DataFrame, output_col: str, value: Column
    ) -> DataFrame:
        """Add `output_col` with the key's running maximum of `value`, including the current row."""
        slice_index = time_bucket_index(self.time, self.slice_width)
        key_window = Window.partitionBy(*self.keys).orderBy(_SLICE)
        prior_max = F.max(F.max(value)).over(
            key_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        # Seed each later slice with a row at its start that holds the maximum of earlier slices.
        seed_rows = (
            df.withColumn(_SLICE, slice_index)
            .groupBy(*self.keys, _SLICE)
            .agg(prior_max.alias(_LOCAL))
            .filter(F.isnotnull(_LOCAL))
            .withColumn(
                self.time,
                F.timestamp_micros(F.col(_SLICE) * to_micros(self.slice_width)),
            )
        )
        return (
            df.withColumns({_LOCAL: value, _INSIDE: F.lit(True)})
            .unionByName(seed_rows, allowMissingColumns=True)
            # Partition by the time expression, not a temp column, so the next step skips a shuffle.
            .repartition(*self.keys, slice_index)
            .withColumn(_SLICE, slice_index)
            .withColumn(output_col, F.max(_LOCAL).over(self._window(_SLICE)))
            .filter(_INSIDE)
            .drop(_SLICE, _LOCAL, _INSIDE)
        )

    def _with_neighbour(
        self, df: DataFrame, output_col: str, value: Column, offset_fn: _Step
    ) -> DataFrame:
        if self.hot is None:
            sliced = df.withColumn(
                _SLICE, time_bucket_index(self.time, self.slice_width)
            )
            return self._across_slices(sliced, output_col, value, offset_fn)

        is_hot = self.hot.is_hot()
        non_hot_rows = df.filter(~is_hot).withColumn(
            output_col, offset_fn(value).over(self._window())
        )
        if not self.hot.hashes:
            return non_hot_rows
        sort_cols = *self.keys, self.time, *self.ties
        hot_rows = df.filter(is_hot).repartitionByRange(self.hot.tasks, *sort_cols)
        sliced = hot_rows.withColumn(_SLICE, F.spark_partition_id())
        return non_hot_rows.unionByName(
            self._across_slices(sliced, output_col, value, offset_fn)
        )

    def _across_slices(
        self, sliced: DataFrame, output_col: str, value: Column, offset_fn: _Step
    ) -> DataFrame:
        # The struct distinguishes an adjacent row with a null value from a missing row.
        adjacent = offset_fn(F.struct(value.alias("value")))
        slice_window = self._window(_SLICE)
        is_interior = F.lag(F.lit(True)).over(slice_window) & F.lead(F.lit(True)).over(
            slice_window
        )
        # Null at slice boundaries, so all boundary rows of a key share one window partition.
        interior_slice = F.when(is_interior, F.col(_SLICE))
        return (
            sliced.withColumns(
                {_LOCAL: adjacent.over(slice_window), _INSIDE: interior_slice}
            )
            .withColumn(
                output_col,
                F.coalesce(_LOCAL, adjacent.over(self._window(_INSIDE)))["value"],
            )
            .drop(_SLICE, _LOCAL, _INSIDE)
        )

    def _window(self, *partition_cols: str) -> WindowSpec:
        return Window.partitionBy(*self.keys, *partition_cols).orderBy(
            self.time, *self.ties
        )


def with_trailing_sum(
    df: DataFrame,
    output_col: str,
    value_col: str,
    keys: Sequence[str],
    time_col: str,
    span: timedelta,
) -> DataFrame:
    """Add `output_col` with the key's rolling sum of `value_col` over the trailing `span`.

    Both bounds are inclusive. Rows near the end of a slice are replicated into the next one. The
    sum is the difference of two running totals, because Spark recomputes a sliding frame for every
    row.
    """
    slice_width = span * _SPANS_PER_SLICE
    slice_index = time_bucket_index(time_col, slice_width)
    replicated = df.withColumn(
        _SLICE,
        F.explode(
            F.sequence(
                slice_index,
                time_bucket_index(shift_timestamp(time_col, span), slice_width),
            )
        ),
    ).withColumn("_instant", F.unix_micros(time_col))
    window = Window.partitionBy(*keys, _SLICE).orderBy("_instant")

    def running_total(offset: int) -> Column:
        total = F.sum(value_col).over(
            window.rangeBetween(Window.unboundedPreceding, offset)
        )
        return F.coalesce(total, F.lit(0))

    summed = replicated.withColumn(
        output_col, running_total(0) - running_total(-to_micros(span) - 1)
    )
    return summed.filter(F.col(_SLICE) == slice_index).drop(_SLICE, "_instant")
