"""Batch job that builds reports and exports from transaction files and a watch list delivery."""

import logging
from collections.abc import Callable
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve import schemas
from cardsieve.functions.vendors import STANDARD_RULES, VendorRules
from cardsieve.operators import parsing, privacy, reports, screening, sifting
from cardsieve.plans.watch_list_store import (
    WatchListTable,
    refresh_watch_list,
    stored_watch_list,
)
from cardsieve.sources import exports
from cardsieve.sources.files import Journal
from cardsieve.sources.scratch import dropping_working_tables, materialize
from cardsieve.sources.text_files import listing_fingerprint, read_lines

log = logging.getLogger(__name__)


def sanitize_files(
    spark: SparkSession,
    path: str,
    quarantine_path: str,
    rules: VendorRules = STANDARD_RULES,
    strict: bool = False,
) -> DataFrame:
    """Read transaction files and return the transactions that have a vendor.

    Lines with fewer than three fields go to `quarantine_path`; if `strict`, they also fail the job.
    """
    lines = read_lines(spark, path)
    quarantine_malformed(lines, quarantine_path, strict)
    return screening.sanitize(parsing.parse_transactions(lines), rules)


def quarantine_malformed(
    lines: DataFrame, quarantine_path: str, strict: bool = False
) -> None:
    """Quarantine malformed transaction lines. If `strict`, raise an error when any are found."""
    quarantined = exports.write_parquet(
        parsing.malformed_transaction_lines(lines), quarantine_path
    )
    if strict:
        parsing.require_well_formed(quarantined)


class RunOutputs:
    """The output folder layout of a screening run, with readers and writers for its datasets.

    ========================  ===========================================================
    `flagged_csv`             card, address, state and vendor of each flagged transaction
    `report_total`            the flagged transaction count, as one CSV file
    `report_by_state`         the flagged count per state, as one CSV file
    `report_by_vendor`        the flagged count per vendor, as one CSV file
    `export_parquet`          the flagged rows with a masked card, partitioned by state
    `export_json`             the same rows as JSON lines
    `quarantine`              the rejected lines from both inputs
    `watch_list`              the stored watch list, unless the caller keeps it elsewhere
    ========================  ===========================================================
    """

    def __init__(self, spark: SparkSession, folder: str, clear_numbers: bool = True):
        self.spark = spark
        self.folder = folder
        excluded_cols = () if clear_numbers else (schemas.CARD,)
        self._export_fields = [
            name for name in schemas.EXPORT_FIELDS if name not in excluded_cols
        ]

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.folder}/{name}"

    def writers(self) -> dict[str, Callable[[DataFrame, str], None]]:
        """Map each report and export name to a writer that takes the matches and a path."""
        return {
            "flagged_csv": self._write_flagged,
            "report_total": self._write_total,
            "report_by_state": partial(self._write_report, "state"),
            "report_by_vendor": partial(self._write_report, "vendor"),
            "export_parquet": partial(
                self._write_export, exports.write_parquet_by_state
            ),
            "export_json": partial(self._write_export, exports.write_json_lines),
        }

    def flagged(self) -> DataFrame:
        """Read the flagged transactions from CSV."""
        return exports.read_csv(
            self.spark, self.path("flagged_csv"), schemas.FLAGGED_SCHEMA
        )

    def total(self) -> DataFrame:
        """Read the single-row report with the `count` of flagged transactions."""
        return exports.read_csv(self.spark, self.path("report_total"), "count bigint")

    def report_by(self, group_col: str) -> DataFrame:
        """Read the report grouped by 'state' or 'vendor'."""
        schema = f"{group_col} string, count bigint"
        return exports.read_csv(self.spark, self.path(f"report_by_{group_col}"), schema)

    def reports(self) -> DataFrame:
        """Return the union of all three reports."""
        return reports.union_reports(
            self.total(), *map(self.report_by, reports.REPORT_GROUPS)
        )

    def parquet_export(self) -> DataFrame:
        """Read the Parquet export, which is partitioned by state."""
        path = self.path("export_parquet")
        return exports.read_parquet_by_state(self.spark, path, self._export_fields)

    def json_export(self) -> DataFrame:
        """Read the JSON lines export."""
        schema = schemas.text_schema(*self._export_fields)
        return exports.read_json_lines(self.spark, self.path("export_json"), schema)

    @staticmethod
    def _write_flagged(matches: DataFrame, path: str) -> None:
        exports.write_csv(screening.expand_matches(matches), path)

    @staticmethod
    def _write_total(matches: DataFrame, path: str) -> None:
        exports.write_csv_report(reports.flagged_total(matches), path)

    @staticmethod
    def _write_report(group_col: str, matches: DataFrame, path: str) -> None:
        exports.write_csv_report(reports.flagged_by(matches, group_col), path)

    def _write_export(
        self, write: Callable[[DataFrame, str], None], matches: DataFrame, path: str
    ) -> None:
        write(
            privacy.add_mask(screening.expand_matches(matches)).select(
                *self._export_fields
            ),
            path,
        )


@dropping_working_tables()
def run_screening(
    spark: SparkSession,
    transactions_path: str,
    delivery_path: str,
    output_path: str,
    *,
    watch_list: WatchListTable | None = None,
    rules: VendorRules = STANDARD_RULES,
    strict: bool = False,
    clear_numbers: bool = True,
    after_step: Callable[[str], None] | None = None,
) -> RunOutputs:
    """Replace the stored watch list, screen the transaction files, and write every output.

    The transaction files are read once, and all outputs are derived from the matches, which are
    materialized only for the duration of the run. Each completed step is recorded in a journal. If
    the previous run on `output_path` was interrupted and the input files and options are unchanged,
    this run resumes it, reusing the flagged rows if they were written. Otherwise all outputs are
    overwritten.

    Args:
        transactions_path: text files with lines of `card,address,state`.
        delivery_path: text files with a header, then lines of `card,address[,status]`.
        output_path: the output folder; see `RunOutputs` for its layout.
        watch_list: the watch list table, such as a database table; by default in `output_path`.
        rules: the card prefixes of each vendor.
        strict: fail on a malformed transaction line, after quarantining it.
        clear_numbers: include the unmasked card number alongside the masked one in both exports.
        after_step: callback invoked with the name of each step that this run completes.
    """
    outputs = RunOutputs(spark, output_path, clear_numbers)
    watch_list = watch_list or stored_watch_list(spark, outputs.path("watch_list"))
    journal = Journal(spark, outputs.path("_progress/steps"))

    def load_watch_list() -> None:
        refresh_watch_list(
            watch_list, delivery_path, outputs.path("quarantine/watch_list")
        )

    @cache
    def get_screened_lines() -> DataFrame:
        lines = read_lines(spark, transactions_path)
        return materialize(
            sifting.screen_lines(lines, watch_list.read(), rules), "sifted"
        )

    def screen_transactions() -> None:
        quarantine_path = outputs.path("quarantine/transactions")
        quarantine_malformed(
            sifting.get_malformed_lines(get_screened_lines()), quarantine_path, strict
        )

    @cache
    def get_matches() -> DataFrame:
        if "flagged_csv" in journal.latest()["remaining"]:
            return sifting.get_matches(get_screened_lines())
        return outputs.flagged().withColumn("entries", F.lit(1))

    @cache
    def get_counts() -> DataFrame:
        counts = (
            get_matches()
            .groupBy(*reports.REPORT_GROUPS)
            .agg(F.sum("entries").alias("entries"))
        )
        return materialize(counts, "counts")

    def write_output(name: str) -> None:
        source = get_counts() if name.startswith("report_") else get_matches()
        outputs.writers()[name](source, outputs.path(name))

    steps = {"watch_list": load_watch_list, "screen": screen_transactions}
    steps |= {name: partial(write_output, name) for name in outputs.writers()}
    run_signature = {
        "files": listing_fingerprint(spark, transactions_path, delivery_path),
        "places": repr((transactions_path, delivery_path, watch_list.name)),
        "options": repr((dict(rules), strict, clear_numbers)),
    }
    _run_pending_steps(steps, journal, run_signature, after_step)
    return outputs


def _run_pending_steps(
    steps: dict[str, Callable[[], None]],
    journal: Journal,
    run_signature: dict[str, str],
    after_step: Callable[[str], None] | None,
) -> None:
    """Resume an interrupted run with the same signature, or else run all steps."""
    last_entry = journal.latest()
    if last_entry and last_entry["run"] == run_signature and last_entry["remaining"]:
        remaining = last_entry["remaining"]
    else:
        remaining = list(steps)
        journal.add({"run": run_signature, "remaining": remaining})
    for step_number, name in enumerate(remaining, start=1):
        steps[name]()
        journal.add({"run": run_signature, "remaining": remaining[step_number:]})
        log.info("finished step %s", name)
        if after_step:
            after_step(name)
