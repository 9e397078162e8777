"""Read plain or compressed text files as lines.

A path may be a file, a glob or a folder, which is read recursively. As usual in Spark, names that
begin with a dot or an underscore are ignored.
"""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F

from cardsieve.sizes import materialize_if_large
from cardsieve.sources.scratch import materialize


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per line, with columns `file_id` (the file path) and `line`."""
    return with_file_id(_strict_reader(spark).text(path))


def with_file_id(text_df: DataFrame) -> DataFrame:
    """Select `file_id` and `line` from a batch or streaming text scan."""
    return text_df.select(
        F.col("_metadata.file_path").alias("file_id"), F.col("value").alias("line")
    )


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per line, with columns `file_id`, `line_no` (1-based per file) and `line`.

    Large files are read in parallel blocks and never sorted. Each task assigns consecutive IDs to
    its lines, and a cumulative line count over a file's blocks converts the IDs to line numbers.
    """
    scanned = (
        _strict_reader(spark)
        .text(path)
        .select(
            F.col("_metadata.file_path").alias("file_id"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("counter"),
            F.col("value").alias("line"),
        )
    )
    lines = materialize(scanned, "lines")
    blocks = lines.groupBy("file_id", "block").agg(
        F.count("*").alias("lines"), F.max("counter").alias("last_counter")
    )
    last_line_no = F.sum("lines").over(Window.partitionBy("file_id").orderBy("block"))
    offset = (last_line_no - F.col("last_counter")).alias("shift")
    block_offsets = materialize_if_large(
        blocks.select("file_id", "block", offset), "blocks"
    )
    return lines.join(block_offsets, ["file_id", "block"]).select(
        "file_id", (F.col("counter") + F.col("shift")).alias("line_no"), "line"
    )


def listing_fingerprint(spark: SparkSession, *paths: str) -> str:
    """Hash file metadata to detect added, removed or rewritten files without reading content."""
    files = _strict_reader(spark).format("binaryFile").load(list(paths))
    count, digest = files.agg(
        F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()
    return f"{count}:{digest}"


def _strict_reader(spark: SparkSession) -> DataFrameReader:
    """Return a reader that fails on corrupt or missing files, regardless of the session config."""
    return spark.read.options(
        recursiveFileLookup=True, ignoreCorruptFiles=False, ignoreMissingFiles=False
    )
