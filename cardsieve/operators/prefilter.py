"""Prefilter rows with a Bloom filter to reduce the shuffle when joining to a large table.

The table's join keys go into a blocked Bloom filter, stored as a DataFrame: each key hashes to a
few bits in one 64-bit word, and each row packs 64 words. At two bytes per key, the filter can be
broadcast for tables far above the broadcast threshold, and a huge filter is still built and joined
in parallel. It stores no plaintext keys, has no false negatives, and has a false positive rate of
about 0.4%. At a quarter of that size, it still rejects five in six non-matching keys.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.operators.skew import HotKeys, skew_safe_join
from cardsieve.schemas import PAIR
from cardsieve.session import broadcast_limit
from cardsieve.sizes import estimate_size_bytes, fits_broadcast, materialize_if_large
from cardsieve.sources import exports
from cardsieve.sources.files import Folder
from cardsieve.sources.scratch import materialize

CANDIDATE_COLUMN = "_suspect"

# Memory budget, in bytes, for a broadcast Bloom filter.
BROADCAST_BUDGET_SETTING = "spark.cardsieve.summaryBroadcastBytes"
DEFAULT_BROADCAST_BUDGET = 128 << 20

KEYS_PER_WORD = 4
MAX_KEYS_PER_WORD = 16
MAX_BITS_PER_KEY = 6
WORDS_PER_ROW = 64
# Padding for small tables, where one saturated word would otherwise cause many false positives.
SPARE_ROWS = 2
# Spark stores a broadcast row in 560 bytes, in a buffer that starts at 1 MiB and grows by doubling,
# and adds an index.
BROADCAST_BYTES_PER_ROW = 1200
MIN_BROADCAST_BYTES = 1 << 20
# Minimum ratio of fact table size to lookup table size at which a Bloom filter is worth building.
MIN_SIZE_RATIO = 4

_WORD_INDEX = "_word_no"
_KEY_BITS = "_key_bits"
_LAYOUT_FILE = "_layout.json"


@dataclass(frozen=True)
class KeyFilter:
    """A Bloom filter on `keys` with `size` rows. `words` stores only the non-zero rows."""

    words: DataFrame
    keys: Sequence[str]
    size: int
    bits_per_key: int

    @classmethod
    def build(cls, df: DataFrame, keys: Sequence[str] = PAIR) -> "KeyFilter":
        """Build a full-precision filter on the keys of `df`, with no size limit."""
        return cls._of_size(
            df, keys, _required_filter_rows(df.count()), MAX_BITS_PER_KEY
        )

    @classmethod
    def build_for_broadcast(
        cls, df: DataFrame, keys: Sequence[str]
    ) -> "KeyFilter | None":
        """Build a filter, reducing precision to fit the broadcast budget; None if ineffective."""
        if (max_rows := max_bloom_filter_rows(df.sparkSession)) < 1:
            return None
        num_keys = df.count()
        num_rows = min(_required_filter_rows(num_keys), max_rows)
        keys_per_word = num_keys / (num_rows * WORDS_PER_ROW)
        if keys_per_word > MAX_KEYS_PER_WORD:
            return None
        optimal_bits = round(64 * math.log(2) / max(keys_per_word, 1))
        return cls._of_size(df, keys, num_rows, min(optimal_bits, MAX_BITS_PER_KEY))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "KeyFilter":
        """Load a saved filter from `path`."""
        layout = Folder(spark, path).read_json(_LAYOUT_FILE)
        return cls(
            exports.read_parquet(spark, path, "row_no int, words array<bigint>"),
            **layout,
        )

    def save(self, path: str) -> None:
        """Write the filter to `path`, overwriting any existing one."""
        exports.write_parquet(self.words, path)
        layout = {
            "keys": self.keys,
            "size": self.size,
            "bits_per_key": self.bits_per_key,
        }
        Folder(self.words.sparkSession, path).create_json(_LAYOUT_FILE, layout)

    def mark(self, df: DataFrame) -> DataFrame:
        """Add a non-null `CANDIDATE_COLUMN`, false only if the row definitely has no match."""
        hashed = _place(df, self.keys, self.size, self.bits_per_key)
        if self.size <= max_bloom_filter_rows(df.sparkSession):
            probed = hashed.join(F.broadcast(self.words), "row_no", "left")
        else:
            probed = skew_safe_join(hashed, self.words, ["row_no"], "left")
        missing_bits = F.col(_KEY_BITS).bitwiseAND(
            F.bitwise_not(F.get("words", _WORD_INDEX))
        )
        is_candidate = reduce(
            and_, map(F.isnotnull, self.keys), missing_bits.eqNullSafe(0)
        )
        return probed.select(*df.columns, is_candidate.alias(CANDIDATE_COLUMN))

    def keep_suspects(self, df: DataFrame) -> DataFrame:
        """Return the rows that pass the filter, which may include false positives."""
        return self.mark(df).filter(CANDIDATE_COLUMN).drop(CANDIDATE_COLUMN)

    @classmethod
    def _of_size(
        cls, df: DataFrame, keys: Sequence[str], num_rows: int, bits_per_key: int
    ) -> "KeyFilter":
        word_indices = F.sequence(F.lit(0), F.lit(WORDS_PER_ROW - 1))
        packed = F.transform(
            word_indices, lambda i: F.coalesce(F.col("filled")[i], F.lit(0))
        )
        words = (
            _place(df.dropna(subset=keys), keys, num_rows, bits_per_key)
            .groupBy("row_no", _WORD_INDEX)
            .agg(F.bit_or(_KEY_BITS).alias("bits"))
            .groupBy("row_no")
            .agg(
                F.map_from_entries(F.collect_list(F.struct(_WORD_INDEX, "bits"))).alias(
                    "filled"
                )
            )
            .select("row_no", packed.alias("words"))
        )
        return cls(words, keys, num_rows, bits_per_key)


@dataclass(frozen=True)
class Lookup:
    """A lookup table that few fact rows match, with a Bloom filter where needed and feasible."""

    table: DataFrame
    keys: Sequence[str]
    summary: KeyFilter | None

    @classmethod
    def of(
        cls, table: DataFrame, keys: Sequence[str], facts: DataFrame | None = None
    ) -> "Lookup":
        """Create a lookup for one query. Skip the filter if `facts` is too small to justify it."""
        if facts is None or not fits_broadcast(facts):
            table = materialize_if_large(table, "lookup")
        worth_filtering = facts is None or estimate_size_bytes(
            facts
        ) >= MIN_SIZE_RATIO * estimate_size_bytes(table)
        if fits_broadcast(table) or not worth_filtering:
            return cls(table, keys, None)
        return cls(table, keys, KeyFilter.build_for_broadcast(table, keys))

    @classmethod
    def prepared(cls, table: DataFrame, keys: Sequence[str]) -> "Lookup":
        """Eagerly materialize a lookup for reuse across queries, such as micro-batches."""
        table = materialize(table, "lookup")
        bloom = (
            None
            if fits_broadcast(table)
            else KeyFilter.build_for_broadcast(table, keys)
        )
        materialized_bloom = bloom and replace(
            bloom, words=materialize(bloom.words, "summary")
        )
        return cls(table, keys, materialized_bloom)

    @property
    def is_small(self) -> bool:
        """Whether the table itself can be broadcast, so that joins do not shuffle the facts."""
        return fits_broadcast(self.table)

    def mark_suspects(self, facts: DataFrame) -> DataFrame:
        """Add `CANDIDATE_COLUMN` without shuffling `facts`; always true if there is no filter."""
        return (
            self.summary.mark(facts)
            if self.summary
            else facts.withColumn(CANDIDATE_COLUMN, F.lit(True))
        )

    def join(
        self, facts: DataFrame, how: str = "inner", hot: HotKeys | None = None
    ) -> DataFrame:
        """Run `skew_safe_join`, shuffling only the fact rows that pass the Bloom filter.

        A 'left' or 'anti' join scans `facts` again for the rejected rows, which bypass the join.
        """
        if self.summary is None:
            return skew_safe_join(facts, self.table, self.keys, how, hot)
        candidates = self.summary.keep_suspects(facts)
        hot = hot or HotKeys(facts, self.keys)
        joined = skew_safe_join(candidates, self.table, self.keys, how, hot)
        if how in ("inner", "semi"):
            return joined
        rejected = (
            self.summary.mark(facts)
            .filter(~F.col(CANDIDATE_COLUMN))
            .drop(CANDIDATE_COLUMN)
        )
        return joined.unionByName(rejected, allowMissingColumns=True)

    def join_counted(self, facts: DataFrame, count_col: str) -> DataFrame:
        """Inner join, adding `count_col`: the number of identical fact rows each row represents.

        Duplicate fact rows are pre-aggregated before any shuffle, which also eliminates hot keys.
        """
        if self.is_small:
            return self.join(facts).withColumn(count_col, F.lit(1))
        candidates = (
            self.mark_suspects(facts).filter(CANDIDATE_COLUMN).groupBy(*facts.columns)
        )
        return candidates.agg(F.count("*").alias(count_col)).join(
            self.table, list(self.keys)
        )


def selective_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Run `skew_safe_join` with prefiltering, for joins in which few fact rows match `lookup`."""
    return Lookup.of(lookup, keys, facts).join(facts, how, hot)


def prefilter_join_sides(
    facts: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Prepare both sides of an inner `selective_join` when `facts` is expensive to scan.

    A shuffle join scans the facts twice, first to detect hot keys. When a Bloom filter is
    worthwhile, the few rows that pass it are therefore materialized and returned instead.
    """
    lookup = Lookup.of(lookup_df, keys, facts)
    if lookup.summary:
        facts = materialize(lookup.summary.keep_suspects(facts), "suspects")
        if fits_broadcast(facts):
            # Each task then holds only its own partition; a broadcast would give it every row.
            facts = facts.hint("shuffle_hash")
    return facts, lookup.table


def max_bloom_filter_rows(spark: SparkSession) -> int:
    """Return the row limit for a broadcast Bloom filter, or 0 if broadcasting is disabled."""
    if broadcast_limit(spark) <= 0:
        return 0
    budget_bytes = int(
        spark.conf.get(BROADCAST_BUDGET_SETTING, str(DEFAULT_BROADCAST_BUDGET))
    )
    return max(budget_bytes - MIN_BROADCAST_BYTES, 0) // BROADCAST_BYTES_PER_ROW


def _required_filter_rows(num_keys: int) -> int:
    return num_keys // (KEYS_PER_WORD * WORDS_PER_ROW) + 1 + SPARE_ROWS


def _place(
    df: DataFrame, keys: Sequence[str], num_rows: int, bits_per_key: int
) -> DataFrame:
    """Add each key's filter row, and its word index and bitmask (6-bit slices of a second hash)."""
    bit_hash = F.xxhash64(F.lit("bits"), *keys)
    one = F.lit(1).cast("bigint")
    word_index, *bit_positions = (
        F.shiftright(bit_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(bits_per_key + 1)
    )
    bitmasks = (
        F.call_function("shiftleft", one, position) for position in bit_positions
    )
    return df.withColumns(
        {
            "row_no": F.pmod(F.xxhash64(*keys), F.lit(num_rows)).cast("int"),
            _WORD_INDEX: word_index,
            _KEY_BITS: reduce(lambda acc, mask: acc.bitwiseOR(mask), bitmasks),
        }
    )
