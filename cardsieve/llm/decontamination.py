"""Detect benchmark contamination in documents using a set similarity join with prefix filtering.

Each window of a benchmark item is a set of word shingles, sorted by ascending corpus frequency. A
document span that contains enough of the set must contain one of its first few shingles (the
prefix), so only those are joined. Boilerplate shingles sort last and stay out of the join.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsieve.llm.arrays import expand_ranges, find_segment_indices
from cardsieve.llm.documents import (
    DOC_KEY,
    annotate,
    join_by_key,
    join_sparse,
    select_keyed_texts,
    valid_utf8_text,
)
from cardsieve.llm.hashing import WordBlock
from cardsieve.llm.sieve import broadcast_bloom_filter, count_in_corpus
from cardsieve.llm.tasks import map_blocks, materialize
from cardsieve.operators.skew import skew_safe_join

# Every non-alphanumeric ASCII character is a word separator.
SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching benchmark items against documents.

    A window is `window_words` consecutive words of an item, or the whole item if it is shorter. It
    matches a document span of the same length if the fraction of its shingles found at the same
    offsets is at least `min_containment`. A value of 1 requires an exact word match.
    """

    window_words: int = 10
    shingle_words: int = 3
    min_containment: float = 1.0

    def __post_init__(self):
        if (
            min(self.window_words, self.shingle_words) < 1
            or not 0 < self.min_containment <= 1
        ):
            raise ValueError(
                "lengths must be positive, and min_containment within (0, 1]"
            )

    def needed(self, shingles: Column) -> Column:
        """Return the number of shingles required for a match, given a window's shingle count."""
        return F.ceil(F.round(shingles * self.min_containment, 9))


def mark_contamination(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add `n_words`, `hit_words` (0-based positions), `item_ids` and `contaminated` to documents.

    `benchmark` has `item_id` and `text`. ASCII letters are lowercased on both sides. A word is a
    hit if it falls within any window match. Both arrays are sorted and deduplicated. Null or empty
    text has no words, so it never matches on either side. Rows that share an `item_id` form one
    item; an item with a null id produces hits but is omitted from `item_ids`. Duplicate documents
    get identical results.
    """

    def count_words(texts):
        return {"n_words": np.diff(WordBlock(texts, SEPARATORS).offsets)}

    positions = F.flatten(
        F.collect_set(F.sequence("start", F.col("start") + F.col("length") - 1))
    )
    hits = (
        find_occurrences(docs, benchmark, matching)
        .groupBy(*DOC_KEY)
        .agg(
            F.sort_array(F.array_distinct(positions)).alias("hit_words"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
    )
    annotated = join_by_key(
        annotate(docs, "n_words bigint", count_words), materialize(hits, "hits").rows
    )
    array_cols = {
        name: F.coalesce(name, F.array()) for name in ("hit_words", "item_ids")
    }
    return annotated.withColumns(
        {**array_cols, "contaminated": F.isnotnull("hit_words")}
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows that `mark_contamination` would flag and return the rest unchanged."""
    contaminated = (
        find_occurrences(docs, benchmark, matching).select(*DOC_KEY).distinct()
    )
    return join_sparse(docs, materialize(contaminated, "contaminated").rows, "anti")


def find_occurrences(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Return `DOC_KEY`, `start` and `length` (in words), and `item_id` for each window match."""
    windows = materialize(_build_windows(benchmark, matching), "windows")
    expected_rows = windows.count * matching.window_words
    shingles = materialize(
        _build_shingles(windows.rows, matching), "shingles", expected=expected_rows
    ).rows
    widths = shingles.agg(F.collect_set("width")).first()[0] or [1]
    frequencies = materialize(
        _count_shingle_frequencies(docs, shingles, widths),
        "rarity",
        expected=expected_rows,
    ).rows
    prefixes = materialize(
        _select_prefix_shingles(shingles, frequencies, matching),
        "prefixes",
        expected=expected_rows,
    ).rows
    probes = materialize(_probes(docs, prefixes, widths, matching), "probes").rows

    start = F.col("start")
    length = F.col("length")
    n_words = F.col("n_words")
    candidates = (
        skew_safe_join(probes, prefixes, ["shingle"])
        .filter(length <= n_words)
        .withColumn("start", F.col("position") - F.col("offset"))
        .filter(start.between(0, n_words - length))
        .withColumn("wanted", F.split("window", " "))
        .withColumn(
            "found",
            F.slice(F.split("context", " "), start - F.col("skipped") + 1, length),
        )
    )
    overlap = F.filter(
        F.sequence(F.lit(1), "shingles"),
        lambda pos: F.slice("wanted", pos, F.col("width"))
        == F.slice("found", pos, F.col("width")),
    )
    verified = candidates.filter(F.size(overlap) >= matching.needed(F.col("shingles")))
    occurrences = materialize(
        verified.select(*DOC_KEY, "start", "length", "window"), "occurrences"
    ).rows
    return skew_safe_join(occurrences, windows.rows, ["window"]).drop("window")


def _split_words(texts: pa.Array) -> WordBlock:
    return WordBlock(pc.ascii_lower(texts), SEPARATORS)


def _build_windows(benchmark: DataFrame, matching: MatchConfig) -> DataFrame:
    """Return distinct (`item_id`, `window`) pairs, with words joined by single spaces."""
    lowered = F.translate(
        valid_utf8_text(), string.ascii_uppercase, string.ascii_lowercase
    )
    items = benchmark.select(
        "item_id", F.regexp_extract_all(lowered, F.lit(_WORD), 0).alias("all")
    )
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("all") - matching.window_words + 1, F.lit(1))
    )
    windows = F.transform(
        starts,
        lambda start: F.array_join(F.slice("all", start, matching.window_words), " "),
    )
    exploded = items.select("item_id", F.explode(windows).alias("window"))
    return exploded.filter(F.col("window") != "").distinct()


def _build_shingles(windows: DataFrame, matching: MatchConfig) -> DataFrame:
    """Return one row per shingle of each distinct window. A very short window is one shingle."""

    def generate_shingles(blocks):
        for block in blocks:
            words = _split_words(block["text"])
            lengths = np.diff(words.offsets)
            widths = np.minimum(lengths, matching.shingle_words)
            for width in set(widths.tolist()):
                counts = np.where(widths == width, lengths - width + 1, 0)
                row_idx = np.repeat(np.arange(len(block)), counts)
                offset = expand_ranges(0, counts)
                hashes = words.gram_hashes(width)[words.offsets[row_idx] + offset]
                yield {
                    "window": block["text"].take(row_idx),
                    "length": lengths[row_idx],
                    "width": widths[row_idx],
                    "shingles": counts[row_idx],
                    "offset": offset,
                    "shingle": hashes.view(np.int64),
                }

    schema = (
        "window string, length int, width int, shingles int, offset int, shingle bigint"
    )
    texts = windows.select(F.col("window").alias("text")).distinct()
    return map_blocks(texts, schema, generate_shingles)


def _count_shingle_frequencies(
    docs: DataFrame, shingles: DataFrame, widths: list[int]
) -> DataFrame:
    """Count the occurrences of each benchmark shingle across the corpus."""

    def hash_shingles(texts: pa.Array) -> np.ndarray:
        words = _split_words(texts)
        starts = words.offsets[:-1]
        lengths = np.diff(words.offsets)
        counts = {width: np.maximum(lengths - width + 1, 0) for width in widths}
        return np.concatenate(
            [
                words.gram_hashes(width)[expand_ranges(starts, counts[width])]
                for width in widths
            ]
        )

    return count_in_corpus(docs, hash_shingles, shingles, "shingle")


def _select_prefix_shingles(
    shingles: DataFrame, frequencies: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Select each window's k + 1 rarest shingles, where k is the number of mismatches allowed."""
    joined = skew_safe_join(shingles, frequencies, ["shingle"], "left")
    by_frequency = Window.partitionBy("window").orderBy(
        F.asc_nulls_first("frequency"), "offset"
    )
    prefix_length = F.col("shingles") - matching.needed(F.col("shingles")) + 1
    ranked = joined.withColumn("rank", F.row_number().over(by_frequency))
    return ranked.filter(F.col("rank") <= prefix_length).drop("rank", "frequency")


def _probes(
    docs: DataFrame, prefixes: DataFrame, widths: list[int], matching: MatchConfig
) -> DataFrame:
    """Return document shingles that pass the prefix Bloom filter, with their surrounding words."""
    bloom_filter = broadcast_bloom_filter(prefixes, "shingle")

    def probe(blocks):
        for block in blocks:
            words = _split_words(block["text"])
            for width in widths:
                hashes = words.gram_hashes(width)
                pos = bloom_filter.value.passing(hashes)
                doc_idx = find_segment_indices(words.offsets, pos)
                doc_start = words.offsets[doc_idx]
                doc_end = words.offsets[doc_idx + 1]
                context_start = np.maximum(
                    pos + min(width - matching.window_words, 0), doc_start
                )
                yield {
                    **{name: block[name].take(doc_idx) for name in DOC_KEY},
                    "shingle": hashes[pos].view(np.int64),
                    "position": pos - doc_start,
                    "n_words": doc_end - doc_start,
                    "skipped": context_start - doc_start,
                    "context": words.excerpts(
                        context_start, np.minimum(pos + matching.window_words, doc_end)
                    ),
                }

    schema = (
        "place bigint, variant bigint, shingle bigint, position int, n_words int, skipped int,"
        " context string"
    )
    return map_blocks(select_keyed_texts(docs), schema, probe)
