"""Screen transaction files incrementally, skipping processed files and re-sent duplicates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve import schemas
from cardsieve.functions.vendors import STANDARD_RULES, VendorRules
from cardsieve.operators import screening, sifting
from cardsieve.operators.skew import skew_safe_join
from cardsieve.sources import exports
from cardsieve.sources.scratch import WorkingTable, dropping_working_tables, materialize
from cardsieve.sources.stored_tables import StoredTable, empty_frame

_LEDGER_SCHEMA = "file_id bigint, copy_of bigint, line_count bigint, flagged bigint, fingerprint string"
_FINGERPRINT_SEEDS = (1, 2)


def compute_file_fingerprints(lines: DataFrame) -> DataFrame:
    """Return `landed_at`, `line_count` and a content `fingerprint` for each file.

    The fingerprint combines the file's length with a 128-bit XOR of the hashes of each line and
    its line number. XOR is order-independent, so a file of any size can be hashed in parallel.
    """
    xor_hashes = (
        F.bit_xor(F.xxhash64(F.lit(seed), "line_no", "line"))
        for seed in _FINGERPRINT_SEEDS
    )
    return lines.groupBy("file_id").agg(
        F.min("landed_at").alias("landed_at"),
        F.count("*").alias("line_count"),
        F.concat_ws(
            ":", F.count("*"), F.sum(F.octet_length("line")), *xor_hashes
        ).alias("fingerprint"),
    )


class IncrementalScreening:
    """A ledger of screened files under `folder`, with their flagged rows and rejected lines.

    Each run writes to partitions named after its run ID, then commits by appending its files to
    the ledger. If it fails before the commit, its rows are not visible, and the next run reuses
    the run ID and overwrites them.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rules: VendorRules = STANDARD_RULES
    ):
        self._spark = spark
        self._folder = folder
        self._rules = rules
        self._ledger = StoredTable(spark, f"{folder}/ledger", _LEDGER_SCHEMA)

    @dropping_working_tables()
    def run(self, landed_lines: DataFrame, watch_list: DataFrame) -> int:
        """Screen the files in `landed_lines` that are not in the ledger and return their count."""
        ledger = self._ledger.read()
        new_lines = skew_safe_join(
            landed_lines, ledger.select("file_id"), ["file_id"], "anti"
        )
        fingerprints = WorkingTable(
            compute_file_fingerprints(new_lines), "fingerprints"
        )
        if not fingerprints.count:
            return 0

        run_id = self._ledger.last_batch_id() + 1
        files = materialize(_mark_duplicate_files(fingerprints.rows, ledger), "files")
        original_file_ids = files.filter(F.isnull("copy_of")).select("file_id")
        lines = skew_safe_join(landed_lines, original_file_ids, ["file_id"], "semi")
        screened = materialize(
            sifting.screen_lines(lines, watch_list, self._rules), "sifted"
        )
        matches = sifting.get_matches(screened, "file_id")
        exports.write_parquet(
            sifting.get_malformed_lines(screened), self._path("rejected", run_id)
        )
        exports.write_parquet(
            screening.expand_matches(matches), self._path("flagged", run_id)
        )

        counts = matches.groupBy("file_id").agg(F.sum("entries").alias("flagged"))
        self._ledger.append(
            files.join(counts, "file_id", "left").fillna(0, ["flagged"]), run_id
        )
        return fingerprints.count

    def ledger(self) -> DataFrame:
        """Return each file's line count, flagged count and the file it duplicates (`copy_of`)."""
        return self._ledger.read().drop("fingerprint")

    def flagged(self) -> DataFrame:
        """Return the flagged rows of all committed runs, each with its `file_id`."""
        return self._read_finished(
            "flagged", f"file_id bigint, {schemas.FLAGGED_SCHEMA}"
        )

    def rejected(self) -> DataFrame:
        """Return the malformed lines of all committed runs."""
        return self._read_finished("rejected", schemas.TRANSACTION_LINES_SCHEMA)

    def _path(self, name: str, run_id: int) -> str:
        return f"{self._folder}/{name}/run={run_id}"

    def _read_finished(self, name: str, schema: str) -> DataFrame:
        if not self._ledger.exists():
            return empty_frame(self._spark, schema)
        df = exports.read_parquet(
            self._spark, f"{self._folder}/{name}", f"{schema}, run bigint"
        )
        return df.filter(F.col("run") <= self._ledger.last_batch_id()).drop("run")


def _mark_duplicate_files(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Set `copy_of` to the earlier file with the same content in the ledger or this run, if any."""
    existing = ledger.filter(F.isnull("copy_of")).select(
        "fingerprint", F.col("file_id").alias("old")
    )
    earliest_file_id = F.min_by("file_id", F.struct("landed_at", "file_id"))
    originals = (
        files.groupBy("fingerprint")
        .agg(earliest_file_id.alias("new"))
        .join(existing, "fingerprint", "left")
        .select("fingerprint", F.coalesce("old", "new").alias("copy_of"))
    )
    joined = skew_safe_join(files, originals, ["fingerprint"], "left")
    return joined.withColumn("copy_of", F.nullif("copy_of", "file_id"))
