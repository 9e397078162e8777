"""Maintain the stored watch list through full refreshes or incremental changes."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve import schemas
from cardsieve.operators import list_changes, parsing
from cardsieve.sources import exports
from cardsieve.sources.database import DatabaseTable
from cardsieve.sources.scratch import WorkingTable, dropping_working_tables
from cardsieve.sources.stored_tables import KeyedTable, StoredTable, get_stored_columns
from cardsieve.sources.text_files import read_numbered_lines

log = logging.getLogger(__name__)

WatchListTable = StoredTable | DatabaseTable

_STATE_SCHEMA = (
    f"{schemas.text_schema(*schemas.PAIR)}, listed boolean, status string, "
    "last_change_id bigint, changed_at timestamp"
)


def stored_watch_list(spark: SparkSession, path: str) -> StoredTable:
    """Return the Parquet-backed watch list table at `path`."""
    return StoredTable(spark, path, schemas.WATCH_LIST_SCHEMA)


def open_watch_list(spark: SparkSession, path: str) -> DataFrame:
    """Read the current entries at `path`, from plain Parquet or a table maintained by a job."""
    columns = get_stored_columns(spark, path)
    if columns is None:
        return exports.read_parquet(spark, path, schemas.WATCH_LIST_SCHEMA)
    table = stored_watch_list(spark, path)
    if not table.exists():
        raise FileNotFoundError(
            f"the first load of the watch list at {path} never finished"
        )
    return (
        ChangingWatchList(spark, path).listed_pairs()
        if "listed" in columns
        else table.read()
    )


@dropping_working_tables()
def refresh_watch_list(
    table: WatchListTable, delivery_path: str, quarantine_path: str
) -> None:
    """Overwrite `table` with the entries from the delivered text files.

    Rejected lines go to `quarantine_path` with their file, line number and reason. The table is
    modified only after the whole delivery has been read, and any failure is raised, because every
    payment would pass screening against an accidentally empty list. For the same reason, a delivery
    with no lines is an error; an empty list must be delivered as a header-only file.
    """
    lines = read_numbered_lines(table.spark, delivery_path)
    validated = WorkingTable(
        parsing.validate_watch_list_lines(lines), "delivery", F.isnull("reason")
    )
    if not validated.count and validated.rows.isEmpty():
        raise FileNotFoundError(f"no file with any line was found at {delivery_path}")
    exports.write_parquet(parsing.get_rejected_lines(validated.rows), quarantine_path)
    table.replace(parsing.get_accepted_entries(validated.rows))
    level = logging.INFO if validated.count else logging.WARNING
    log.log(level, "the watch list now holds %d entries", validated.count)


class ChangingWatchList:
    """A stored watch list with one row per pair, updated by merging incremental changes.

    A removed pair is kept as a tombstone, marked as not listed. This lets a late-arriving older
    addition be recognized as stale, so changes can be replayed or applied out of order.
    `max_pending` is the number of merges stored as deltas before the table is compacted.
    """

    def __init__(self, spark: SparkSession, path: str, max_pending: int = 0):
        self._table = KeyedTable(
            spark,
            path,
            _STATE_SCHEMA,
            schemas.PAIR,
            ("changed_at", "last_change_id"),
            max_pending,
        )

    def start_from(self, watch_list: DataFrame) -> None:
        """Initialize the table with the pairs in `watch_list`, unless it already exists."""
        if not self._table.exists():
            self._table.upsert(list_changes.get_initial_states(watch_list))

    def merge(
        self, changes: DataFrame, quarantine_path: str, batch_id: int | None = None
    ) -> None:
        """Apply the valid changes atomically and write the invalid ones to `quarantine_path`."""
        exports.write_parquet(
            list_changes.find_invalid_changes(changes), quarantine_path
        )
        self._table.upsert(list_changes.get_latest_states(changes), batch_id)

    def all_pairs(self) -> DataFrame:
        """Return every pair ever listed or changed, with its `listed` flag and latest change ID."""
        return self._table.read().drop("changed_at")

    def listed_pairs(self) -> DataFrame:
        """Return the currently listed pairs to screen against."""
        return self.all_pairs().filter("listed").drop("listed")
