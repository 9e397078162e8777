"""Joins that handle data skew by salting hot keys.

One card and one gateway address can account for a third of all payments, and the watch list grows
with traffic, so neither a plain shuffle join nor an unconditional broadcast is safe. Spark's AQE
skew join optimization does not apply when one side of the join is an aggregate, as it is here.
"""

import math
from collections.abc import Sequence
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.session import broadcast_limit, get_shuffle_partitions
from cardsieve.sizes import estimate_size_bytes, fits_broadcast

SAMPLED_FILES = 256
SAMPLE_FRACTION = 0.01
MAX_HOT_KEYS = 10_000
MIN_SAMPLED_ROWS = 10

_SALT = "_salt"
_REPEAT_BLOCK_SIZE = 10_000


def sample_files(df: DataFrame) -> tuple[DataFrame, Column]:
    """Sample about `SAMPLED_FILES` files of a scan, and return their rows and a sampling weight.

    Selection probability is proportional to file size, so very large files are always included.
    Skipped files are never opened. A DataFrame that is not a direct file scan is left unsampled.
    """
    size_bytes = estimate_size_bytes(df)
    try:
        metadata = df.metadataColumn("_metadata")
    except AnalysisException:
        metadata = None
    if metadata is None or math.isinf(size_bytes):
        return df, F.lit(1.0)
    stride = F.lit(int(size_bytes / SAMPLED_FILES) + 1)
    is_sampled = (
        F.pmod(F.xxhash64(metadata["file_path"]), stride) < metadata["file_size"]
    )
    return df.filter(is_sampled), F.greatest(stride / metadata["file_size"], F.lit(1.0))


class HotKeys:
    """Skewed keys that would overload a task, detected lazily from a sample of `df`.

    The sample only affects partitioning. Missing a hot key, or misclassifying a key as hot, does
    not change the result.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str]):
        self._rows = df
        self._keys = keys
        self.tasks = get_shuffle_partitions(df.sparkSession)

    @cached_property
    def hashes(self) -> list[int]:
        """Hashes of up to `MAX_HOT_KEYS` keys that exceed a quarter of the average task load."""
        sampled, weight = sample_files(self._rows)
        top_keys = (
            sampled.select(F.xxhash64(*self._keys).alias("key"), weight.alias("weight"))
            .sample(SAMPLE_FRACTION, seed=0)
            .rollup("key")
            .agg(F.sum("weight").alias("load"), F.count("*").alias("rows"))
            .filter(F.col("rows") >= MIN_SAMPLED_ROWS)
            .orderBy(F.desc("load"))
        )
        load_by_key = {row.key: row.load for row in top_keys.take(MAX_HOT_KEYS + 1)}
        avg_task_load = load_by_key.pop(None, 0) / self.tasks
        return sorted(
            key for key, load in load_by_key.items() if load > avg_task_load / 4
        )

    def is_hot(self) -> Column:
        """Return a condition that is true for rows with a hot key."""
        return F.xxhash64(*self._keys).isin(self.hashes)


def skew_safe_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Equi-join `facts`, whose keys may be skewed, to `lookup`, whose keys are not.

    `how` is 'inner', 'left', 'semi' or 'anti'. A lookup side within the broadcast threshold is
    broadcast. Otherwise both sides are shuffled, with each hot key's fact rows salted across
    all tasks and its lookup rows replicated per salt. Pass `hot` if `facts` is a stream, is
    expensive to compute or is joined more than once.
    """
    keys = list(keys)
    lookup_bytes = estimate_size_bytes(lookup)
    threshold = broadcast_limit(lookup.sparkSession)
    if lookup_bytes <= threshold:
        return facts.join(F.broadcast(lookup), keys, how)
    if fits_broadcast(facts):
        return facts.join(lookup, keys, how)

    hot = hot or HotKeys(facts, keys)
    if hot.hashes:
        # Salt by partition ID, which unlike a random number is stable across task retries.
        is_hot = hot.is_hot()
        salt = F.when(is_hot, F.spark_partition_id() % hot.tasks).otherwise(0)
        all_salts = F.explode(
            F.sequence(F.lit(0), F.when(is_hot, hot.tasks - 1).otherwise(0))
        )
        facts = facts.withColumn(_SALT, salt)
        lookup = lookup.withColumn(_SALT, all_salts)
        keys.append(_SALT)
    if lookup_bytes / hot.tasks <= threshold:
        # Each lookup partition fits in memory, so use a hash join to avoid sorting the facts.
        lookup = lookup.hint("shuffle_hash")
    return facts.join(lookup, keys, how).drop(_SALT)


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row `count_col` times, then drop that column. Counts must be positive.

    Copies are generated in blocks, so large counts do not exceed the array size limit.
    """
    count = F.col(count_col)
    block_size = F.lit(_REPEAT_BLOCK_SIZE)
    blocks = df.withColumn(
        "_made", F.explode(F.sequence(F.lit(0), count - 1, block_size))
    )
    copies = F.explode(
        F.sequence(F.lit(1), F.least(count - F.col("_made"), block_size))
    )
    return blocks.withColumn("_copy", copies).drop(count_col, "_made", "_copy")
