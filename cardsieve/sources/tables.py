"""The input tables, each stored as `<name>.parquet` in one folder."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cardsieve import schemas


@dataclass(frozen=True)
class Tables:
    """Lazy access to the tables under `folder`, read with their declared schemas."""

    spark: SparkSession
    folder: str

    @property
    def transactions(self) -> DataFrame:
        """The transaction feed: one row per delivery, so a transaction may have duplicates."""
        return self._read("card_transactions", schemas.CARD_TRANSACTIONS_SCHEMA)

    @property
    def transaction_lines(self) -> DataFrame:
        """The archive of raw transaction files: one row per line."""
        return self._read("transaction_lines", schemas.TRANSACTION_LINES_SCHEMA)

    @property
    def watch_list(self) -> DataFrame:
        """Card/address pairs reported as fraudulent. No primary key; all columns are nullable."""
        return self._read("watch_list", schemas.WATCH_LIST_SCHEMA)

    @property
    def watch_list_lines(self) -> DataFrame:
        """A new full snapshot of the watch list: one row per line of its raw files."""
        return self._read("watch_list_lines", schemas.WATCH_LIST_LINES_SCHEMA)

    @property
    def watch_list_changes(self) -> DataFrame:
        """The watch list change feed: individual additions and removals."""
        return self._read("watch_list_changes", schemas.WATCH_LIST_CHANGES_SCHEMA)

    @property
    def review_labels(self) -> DataFrame:
        """Analyst review labels for a subset of transactions."""
        return self._read("review_labels", schemas.REVIEW_LABELS_SCHEMA)

    @property
    def prefix_rules(self) -> DataFrame:
        """User-defined vendor prefix rules."""
        return self._read("prefix_rules", schemas.PREFIX_RULES_SCHEMA)

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")
