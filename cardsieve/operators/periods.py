"""Range join events to the time periods that contain them, using only equi-joins.

Comparing each event with all periods of its key would be quadratic for a hot key. Instead, each
period is binned into a grid whose cell size is between one and sixteen times the period's length.
An event probes one cell of each grid that its key uses. Since a key's periods don't overlap, each
cell contains only a few of them, regardless of their number or distribution.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.operators.prefilter import prefilter_join_sides, selective_join
from cardsieve.operators.skew import skew_safe_join
from cardsieve.sizes import fits_broadcast
from cardsieve.sources.scratch import materialize

# A grid is identified by the right shift, in bits, that maps a microsecond timestamp to its cell.
_GRID_SHIFT_STEP = 4
_MAX_GRID_SHIFT = 63
_EARLIEST, _LATEST = -(2**63), 2**63 - 1


def join_periods(
    events: DataFrame,
    periods: DataFrame,
    keys: Sequence[str],
    time_col: str,
    start_col: str,
    end_col: str,
    costly_events: bool = False,
) -> DataFrame:
    """Inner join each event to the period with the same key that contains its `time_col`.

    `start_col` is inclusive and `end_col` is exclusive; a null in either leaves that side unbounded.
    Set `costly_events` if even sampling the events takes a full scan, as in a streaming micro-batch.
    """
    bounds = {
        "_first": F.coalesce(F.unix_micros(start_col), F.lit(_EARLIEST)),
        "_last": F.coalesce(F.unix_micros(end_col) - 1, F.lit(_LATEST)),
    }
    first = F.col("_first")
    last = F.col("_last")
    event_micros = F.unix_micros(time_col)
    shift_steps = F.ceil(F.log2(last.cast("double") - first + 1) / _GRID_SHIFT_STEP)
    grid_shift = F.least(shift_steps * _GRID_SHIFT_STEP, F.lit(_MAX_GRID_SHIFT)).cast(
        "int"
    )
    binned_periods = (
        periods.withColumns(bounds)
        .filter(first <= last)
        .withColumn("_grid", grid_shift)
    )
    binned_periods = materialize(binned_periods, "periods")

    grids = binned_periods.select(*keys, "_grid").distinct()
    cells = binned_periods.withColumn(
        "_cell", F.explode(F.sequence(_grid_cell(first), _grid_cell(last)))
    )
    if costly_events:
        events, grids = prefilter_join_sides(events, grids, keys)
    probes = selective_join(events, grids, keys).withColumn(
        "_cell", _grid_cell(event_micros)
    )
    if not fits_broadcast(cells):
        probes = materialize(probes, "probes")
    candidates = skew_safe_join(probes, cells, [*keys, "_grid", "_cell"])
    return candidates.filter(event_micros.between(first, last)).drop(
        *bounds, "_grid", "_cell"
    )


def _grid_cell(epoch_micros: Column) -> Column:
    return F.call_function("shiftright", epoch_micros, F.col("_grid"))
