"""Co-locate identical text windows in one partition without exploding to one row per window.

A window is a fixed number of consecutive units (bytes or words) of one text. Its anchor is its
minimizer, the smallest hash among its q-grams, so identical windows have the same anchor and
adjacent windows usually do too. A segment (or stretch) is the text covered by a run of windows with
the same anchor, and a bucket holds all segments with that anchor. All duplicates of a window
therefore fall in the same bucket.

1. Shuffle only the segment positions, to filter out singleton buckets.
2. Extract the text of the remaining segments.
3. Split oversized buckets using longer q-grams, up to the full window length if necessary.
4. Pass complete buckets to a `RepeatDetector`, which identifies the duplicate windows.

Hashes are used only for partitioning; duplicates are confirmed by comparing the text itself.
"""

from collections.abc import Callable, Hashable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import compress, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsieve.llm.arrays import distinct, find_segment_indices, mark_run_starts
from cardsieve.llm.documents import DOC_KEY, select_keyed_texts
from cardsieve.llm.hashing import ByteBlock, WordBlock
from cardsieve.llm.tasks import Columns, map_blocks, materialize, align_blocks_to_groups
from cardsieve.operators.skew import HotKeys, skew_safe_join
from cardsieve.session import get_shuffle_partitions

SPANS_TYPE = "array<struct<start: int, end: int>>"

# The limit on distinct segments per bucket is the mean partition size, clamped to these bounds.
MIN_BUCKET_LIMIT = 256
MAX_BUCKET_LIMIT = 8192
MAX_CACHED_KEYS = 200_000
WINDOWS_PER_BATCH = 1 << 19

# Takes complete buckets of distinct segments (DOC_KEY, `start`, `text`, and `copied` if the segment
# has a later duplicate). Returns the ranges to remove: row indices, and starts and ends in those rows.
RepeatDetector = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray, np.ndarray]]

_SPAN_KEY = [*DOC_KEY, "start", "end"]
_SPAN_FIELDS = "place bigint, variant bigint, start int, end int"
_ANCHOR_FIELDS = f"{_SPAN_FIELDS}, anchor bigint"
_SEGMENT_FIELDS = f"{_ANCHOR_FIELDS}, text binary"


@dataclass(frozen=True)
class WindowConfig:
    """Configuration for sliding windows of `length` consecutive `units`."""

    units: type[ByteBlock] | type[WordBlock]
    length: int

    def __post_init__(self):
        if self.length < 1:
            raise ValueError("a window must have a positive length")

    @property
    def gram_lengths(self) -> list[int]:
        """The initial q-gram length, followed by the longer ones used to split oversized buckets."""
        return sorted(
            {max(self.length // 3, 1), self.length - self.length // 10, self.length}
        )


def find_repeated_spans(
    docs: DataFrame, config: WindowConfig, judge: RepeatDetector
) -> DataFrame:
    """Return `DOC_KEY` and the `spans` to remove, which may overlap, for each document with repeats.

    An exact duplicate of an earlier segment is removed entirely; `judge` checks all other segments.
    Rows with the same id and text are treated as one document.
    """
    texts = select_keyed_texts(docs)
    candidates = materialize(
        _collect_spans(_find_shared_anchor_spans(texts, config)), "suspects"
    ).rows
    segments = _build_bounded_buckets(
        texts.dropDuplicates(DOC_KEY).join(candidates, DOC_KEY), config
    )
    has_text = F.isnotnull("anchor")
    repeats = _judge_buckets(segments.filter(has_text), judge)
    return materialize(
        _collect_spans(repeats.union(segments.filter(~has_text).select(_SPAN_KEY))),
        "spans",
    ).rows


def merge_spans(spans: pa.Array) -> Iterator[list[tuple[int, int]]]:
    """Merge overlapping or adjacent spans into sorted ranges, per row of a `SPANS_TYPE` column."""
    rows, starts, ends = _merge_ranges(*_flatten_spans(spans))
    ranges = list(zip(starts.tolist(), ends.tolist()))
    bounds = np.searchsorted(rows, np.arange(len(spans) + 1)).tolist()
    return (ranges[start:end] for start, end in zip(bounds, bounds[1:]))


def iter_gaps(ranges: list[tuple[int, int]]) -> Iterator[slice]:
    """Return the slices before, between and after the given sorted ranges."""
    starts = [start for start, _ in ranges]
    ends = [end for _, end in ranges]
    return map(slice, [0, *ends], [*starts, None])


class _SeenCache:
    """Bounded per-task key counts. Emitting two occurrences is enough to detect a duplicate."""

    def __init__(self):
        self._counts: dict[Hashable, int] = {}

    def seen_twice(self, keys: Iterable[Hashable]) -> np.ndarray:
        """Record the keys and return a mask of those already seen at least twice."""
        if len(self._counts) > MAX_CACHED_KEYS:
            frequent_keys = (key for key, count in self._counts.items() if count > 2)
            self._counts = dict.fromkeys(islice(frequent_keys, MAX_CACHED_KEYS // 2), 2)
        counts, running_counts = self._counts, []
        for key in keys:
            counts[key] = count = counts.get(key, 0) + 1
            running_counts.append(count)
        return np.array(running_counts) > 2


def _find_shared_anchor_spans(texts: DataFrame, config: WindowConfig) -> DataFrame:
    """Return the spans of segments whose anchor occurs more than once."""

    def generate_anchor_spans(blocks):
        seen_cache = _SeenCache()
        for block in blocks:
            units = config.units(block["text"])
            for runs, anchors in _iter_anchor_runs(
                units, config, config.gram_lengths[0]
            ):
                is_known = seen_cache.seen_twice(anchors.tolist())
                yield _with_null_anchor_and_text(
                    _build_span_columns(block, *_merge_ranges(*runs[:, is_known]))
                )
                yield {
                    **_build_span_columns(block, *runs[:, ~is_known]),
                    "anchor": anchors[~is_known],
                }

    # Sort so that the cache suppresses the same rows when a task is retried.
    anchor_spans = map_blocks(
        texts.sortWithinPartitions(DOC_KEY), _ANCHOR_FIELDS, generate_anchor_spans
    )
    bucket_window = Window.partitionBy(F.coalesce("anchor", F.xxhash64(*_SPAN_KEY)))
    with_counts = anchor_spans.withColumn("members", F.count("*").over(bucket_window))
    return with_counts.filter(F.isnull("anchor") | (F.col("members") > 1))


def _build_bounded_buckets(candidates: DataFrame, config: WindowConfig) -> DataFrame:
    """Split candidate spans into bucketed segments. Known duplicates have a null anchor and text."""
    min_gram_length, *longer_gram_lengths = config.gram_lengths

    def split_documents(blocks):
        return _split_into_segments(
            (_excerpt_spans(block, config) for block in blocks), config, min_gram_length
        )

    initial_segments = map_blocks(
        candidates.sortWithinPartitions(DOC_KEY), _SEGMENT_FIELDS, split_documents
    )
    table = materialize(initial_segments, "stretches", counted=F.isnotnull("anchor"))
    rows_per_partition = table.count // get_shuffle_partitions(candidates.sparkSession)
    limit = min(max(rows_per_partition, MIN_BUCKET_LIMIT), MAX_BUCKET_LIMIT)

    finalized_dfs = []
    for gram_length in longer_gram_lengths:
        anchored = table.rows.filter(F.isnotnull("anchor"))
        bucket_sizes = anchored.groupBy("anchor").agg(
            F.count_distinct(F.xxhash64("text")).alias("size")
        )
        oversized = materialize(
            bucket_sizes.filter(F.col("size") > limit).select("anchor"), "crowded"
        )
        if not oversized.count:
            break
        hot_keys = HotKeys(anchored, ["anchor"])
        finalized_dfs.append(table.rows.filter(F.isnull("anchor")))
        finalized_dfs.append(
            skew_safe_join(anchored, oversized.rows, ["anchor"], "anti", hot_keys)
        )
        to_resplit = skew_safe_join(
            anchored, oversized.rows, ["anchor"], "semi", hot_keys
        )
        table = materialize(
            _resplit_segments(to_resplit, config, gram_length), "stretches"
        )
    return reduce(DataFrame.unionByName, finalized_dfs, table.rows)


def _resplit_segments(
    stretches: DataFrame, config: WindowConfig, gram_length: int
) -> DataFrame:
    def resplit_blocks(blocks):
        return _split_into_segments(blocks, config, gram_length)

    return map_blocks(
        stretches.sortWithinPartitions(_SPAN_KEY), _SEGMENT_FIELDS, resplit_blocks
    )


def _judge_buckets(stretches: DataFrame, judge: RepeatDetector) -> DataFrame:
    def detect_repeats(blocks):
        for block in align_blocks_to_groups(blocks, "anchor"):
            rows, starts, ends = _merge_ranges(*judge(block))
            segment_starts = block["start"].to_numpy()[rows]
            yield _build_span_columns(
                block, rows, segment_starts + starts, segment_starts + ends
            )

    bucket_window = Window.partitionBy("anchor").orderBy("text", *_SPAN_KEY)
    prev_text = F.lag("text").over(bucket_window)
    next_text = F.lead("text").over(bucket_window)
    flagged = stretches.withColumns(
        {
            "is_copy": prev_text.eqNullSafe(F.col("text")),
            "copied": next_text.eqNullSafe(F.col("text")),
            "alone": F.isnull(prev_text) & F.isnull(next_text),
        }
    )
    originals = flagged.filter(~F.col("is_copy") & ~F.col("alone"))
    duplicates = flagged.filter("is_copy").select(_SPAN_KEY)
    return map_blocks(originals, _SPAN_FIELDS, detect_repeats).union(duplicates)


def _collect_spans(spans: DataFrame) -> DataFrame:
    return spans.groupBy(DOC_KEY).agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )


def _iter_anchor_runs(
    units: ByteBlock | WordBlock, config: WindowConfig, gram_length: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of segment positions (rows, starts, ends) and their anchors.

    A run ends when an occurrence of its anchor leaves the window, so its windows are all distinct.
    """
    offsets = units.offsets
    overlap = config.length - 1
    start_limits = np.maximum(offsets[1:] - overlap, offsets[:-1])
    for batch_start in range(0, offsets[-1], WINDOWS_PER_BATCH):
        batch_end = batch_start + WINDOWS_PER_BATCH
        hashes = units.gram_hashes(gram_length, slice(batch_start, batch_end + overlap))
        minima = _sliding_minima(hashes, config.length - gram_length + 1)
        is_run_start = mark_run_starts(minima)
        is_run_start[1:] |= (hashes[: len(minima)] == minima)[:-1]

        bounds = np.concatenate(
            [batch_start + np.flatnonzero(is_run_start), offsets, start_limits]
        )
        bounds = distinct(bounds.clip(batch_start, batch_end))
        rows = find_segment_indices(offsets, bounds[:-1])
        is_valid = bounds[:-1] < start_limits[rows]
        runs = np.stack(
            [rows, bounds[:-1] - offsets[rows], bounds[1:] + overlap - offsets[rows]]
        )
        yield runs[:, is_valid], minima[bounds[:-1][is_valid] - batch_start].view(
            np.int64
        )


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _excerpt_spans(block: pa.RecordBatch, config: WindowConfig) -> pa.RecordBatch:
    units = config.units(block["text"])
    rows, starts, ends = _merge_ranges(*_flatten_spans(block["spans"]))
    texts = units.excerpts(units.offsets[rows] + starts, units.offsets[rows] + ends)
    return pa.record_batch(
        {**_build_span_columns(block, rows, starts, ends), "text": pa.array(texts)}
    )


def _split_into_segments(
    blocks: Iterable[pa.RecordBatch], config: WindowConfig, gram_length: int
) -> Iterator[Columns]:
    """Split excerpts, which must be in corpus order, into segments anchored by `gram_length` units."""
    seen_cache = _SeenCache()
    for block in blocks:
        units = config.units(block["text"])
        for runs, anchors in _iter_anchor_runs(units, config, gram_length):
            texts = units.excerpts(*(runs[1:] + units.offsets[runs[0]]))
            is_duplicate = seen_cache.seen_twice(texts)
            runs[1:] += block["start"].to_numpy()[runs[0]]
            yield _with_null_anchor_and_text(
                _build_span_columns(block, *_merge_ranges(*runs[:, is_duplicate]))
            )
            segment_columns = {
                "anchor": anchors[~is_duplicate],
                "text": list(compress(texts, ~is_duplicate)),
            }
            yield _build_span_columns(block, *runs[:, ~is_duplicate]) | segment_columns


def _build_span_columns(
    block: pa.RecordBatch, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> dict:
    return {
        **{name: block[name].take(rows) for name in DOC_KEY},
        "start": starts,
        "end": ends,
    }


def _with_null_anchor_and_text(spans: dict) -> Columns:
    return spans | dict.fromkeys(("anchor", "text"), pa.nulls(len(spans["start"])))


def _flatten_spans(spans: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    starts, ends = (field.to_numpy() for field in spans.flatten().flatten())
    rows = np.repeat(
        np.arange(len(spans)), spans.value_lengths().fill_null(0).to_numpy()
    )
    return rows, starts, ends


def _merge_ranges(
    rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent ranges within each row and return them sorted."""
    row_prefix = rows.astype(np.int64) << 32
    starts = np.sort(row_prefix + starts)
    ends = np.sort(row_prefix + ends)
    is_range_start = np.ones(len(starts), bool)
    is_range_start[1:] = starts[1:] > ends[:-1]
    starts = starts[is_range_start]
    ends = ends[np.roll(is_range_start, -1)]
    return starts >> 32, starts & 0xFFFFFFFF, ends & 0xFFFFFFFF
