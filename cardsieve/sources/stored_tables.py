"""Parquet tables that persist between job runs and are updated with atomic commits.

An in-place overwrite loses the table if the job fails midway, and cannot read from the table it
replaces. Instead, each commit writes to new folders and then adds a journal entry listing the
folders in the current snapshot. Superseded folders are retained for readers that still use them;
`StoredTable.unused_folders` lists them for a retention job.

Only the journal distinguishes current rows from stale ones. All folders are therefore stored under
`_versions`, which a plain Parquet reader ignores, and a marker file next to it makes such a reader
fail.
"""

import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from datetime import date
from itertools import count

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardsieve.sources.files import Folder, Journal

DELETED = "_deleted"
# Tiered compaction threshold: this many folders in one tier are merged into one in the next.
FOLDERS_PER_MERGE = 16
# Scans skip whole Parquet pages, so a point lookup in a sorted table reads about this many rows.
ROWS_PER_PAGE = 256

_SEQUENCE = "_sequence"
_VERSIONS = "_versions"
_NOTICE_FILE = "READ_THROUGH_THE_JOURNAL.json"
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
# Enough shuffle partitions that dates rarely collide. AQE coalesces small and splits large ones.
_DAY_BUCKETS = 200


def empty_frame(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as empty and eliminates from joins."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    null_columns = (
        F.lit(None).cast(field.dataType).alias(field.name) for field in fields
    )
    return spark.range(1).select(*null_columns).filter(F.lit(False))


def distinct_days(df: DataFrame, day: Column) -> list[date | None]:
    """Return the distinct values of `day` in `df`, i.e. the affected `DailyTable` partitions."""
    return [row[0] for row in df.select(day).distinct().collect()]


def get_stored_columns(spark: SparkSession, path: str) -> list[str] | None:
    """Return the column names of the stored table at `path`, or None if it does not exist."""
    folder = Folder(spark, path)
    return (
        folder.read_json(_NOTICE_FILE)["columns"] if folder.find(_NOTICE_FILE) else None
    )


class StoredTable:
    """A table that supports atomic overwrite and append. It reads as empty until the first write.

    A write may include an increasing `batch_id`. Batches that are already committed are skipped, so
    replaying one after a restart is idempotent. Files are sorted by the `sorted_by` column to
    enable data skipping. `condense` is applied during compaction and may drop rows.
    """

    _FOLDER_PATTERN = "commit=*"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        sorted_by: str | None = None,
        condense: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self.spark = spark
        self.name = path
        self.schema = StructType.fromDDL(schema)
        self._sorted_by = sorted_by
        self._condense = condense
        self._root = Folder(spark, f"{path}/{_VERSIONS}")
        self._journal = Journal(spark, f"{path}/_journal")

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._journal.latest() is not None

    def changes(self) -> int:
        """Return the number of completed commits."""
        return self._journal.count()

    def last_batch_id(self) -> int:
        """Return the highest committed batch ID, or -1 if there is none."""
        return self._state()["batch_id"]

    def folders(self) -> list[str]:
        """Return the folders in the current snapshot, relative to `_versions`."""
        state = self._state()
        return state["kept"] + state["written"]

    def unused_folders(self) -> list[str]:
        """Return the folders of superseded or incomplete commits, relative to the table path."""
        unused = set(self._root.find(self._FOLDER_PATTERN)) - set(self.folders())
        return [f"{_VERSIONS}/{folder}" for folder in sorted(unused)]

    def read(self) -> DataFrame:
        """Read the current snapshot. Later commits do not affect the returned DataFrame."""
        return self._read_folders(self.folders())

    def read_last_written(self) -> DataFrame:
        """Read the rows added by the latest commit."""
        return self._read_folders(self._state()["written"])

    def replace(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Overwrite the table with `df`."""
        if self._is_new(batch_id):
            self._commit(df, self.folders(), batch_id)

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append `df`. Compaction keeps the folder count logarithmic in the number of appends."""
        if self._is_new(batch_id):
            self._merge_appended_folders()
            self._commit(df, [], batch_id)

    def _state(self) -> dict:
        return self._journal.latest() or {"kept": [], "written": [], "batch_id": -1}

    def _is_new(self, batch_id: int | None) -> bool:
        return batch_id is None or batch_id > self.last_batch_id()

    def _merge_appended_folders(self) -> None:
        """Compact full tiers. A folder's tier prefix counts how often its rows were compacted."""
        for tier in count():
            prefix, folders = f"commit=t{tier}-", self.folders()
            parents = {
                folder: folder.split(prefix)[0]
                for folder in folders
                if prefix in folder
            }
            counts = Counter(parents.values())
            to_compact = [
                name
                for name, parent in parents.items()
                if counts[parent] >= FOLDERS_PER_MERGE
            ]
            if not to_compact:
                return
            self._commit(
                self._condense(self._read_folders(to_compact)),
                to_compact,
                tier=tier + 1,
            )

    def _commit(
        self,
        df: DataFrame,
        superseded: list[str],
        batch_id: int | None = None,
        tier: int = 0,
    ) -> None:
        state = self._state()
        if not self.exists() and get_stored_columns(self.spark, self.name) is None:
            marker = {
                "open_with": "cardsieve.sources.stored_tables",
                "columns": self.schema.names,
            }
            Folder(self.spark, self.name).create_json(_NOTICE_FILE, marker)
        commit_id = f"t{tier}-{uuid.uuid4().hex[:16]}"
        self._journal.add(
            {
                "kept": sorted({*state["kept"], *state["written"]} - set(superseded)),
                "written": self._write(df.select(*self.schema.names), commit_id),
                "batch_id": state["batch_id"] if batch_id is None else batch_id,
            }
        )

    def _write(self, df: DataFrame, commit_id: str) -> list[str]:
        self._writer(df).parquet(f"{self._root.path}/commit={commit_id}")
        return [f"commit={commit_id}"]

    def _writer(self, df: DataFrame, *partition_columns: str) -> DataFrameWriter:
        if self._sorted_by is None:
            return df.write
        sorted_df = df.sortWithinPartitions(*partition_columns, self._sorted_by)
        return sorted_df.write.option("parquet.page.row.count.limit", ROWS_PER_PAGE)

    def _read_folders(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return empty_frame(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self._root.path)
        paths = (f"{self._root.path}/{folder}" for folder in folders)
        return reader.parquet(*paths).select(*self.schema.names)


class DailyTable(StoredTable):
    """A stored table partitioned by a date column, with a separate partition for nulls."""

    _FOLDER_PATTERN = "*=*/commit=*"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        day_column: str,
        sorted_by: str | None = None,
    ):
        super().__init__(spark, path, schema, sorted_by)
        self.day_column = day_column

    def read_days(self, days: Iterable[date | None]) -> DataFrame:
        """Read the partitions for `days` without listing files in other partitions."""
        return self._read_folders(self._folders_of(days))

    def read_older(self, days: Iterable[date | None]) -> DataFrame:
        """Read the partitions for `days`, excluding rows added by the latest commit."""
        written = set(self._state()["written"])
        return self._read_folders(
            [name for name in self._folders_of(days) if name not in written]
        )

    def last_written_days(self) -> list[date]:
        """Return the non-null partition dates written by the latest commit."""
        values = map(_parse_partition_day, self._state()["written"])
        return [
            date.fromisoformat(value)
            for value in values
            if value != _NULL_PARTITION_VALUE
        ]

    def replace_days(self, df: DataFrame, days: Iterable[date | None]) -> None:
        """Atomically drop the partitions for `days` and append `df`, which may contain any date."""
        self._merge_appended_folders()
        self._commit(df, self._folders_of(days))

    def _folders_of(self, days: Iterable[date | None]) -> list[str]:
        partitions = {str(day or _NULL_PARTITION_VALUE) for day in days}
        return [
            folder
            for folder in self.folders()
            if _parse_partition_day(folder) in partitions
        ]

    def _write(self, df: DataFrame, commit_id: str) -> list[str]:
        partition_columns = [self.day_column, "commit"]
        with_commit_id = df.withColumn("commit", F.lit(commit_id))
        rebalanced = with_commit_id.hint("rebalance", _DAY_BUCKETS, self.day_column)
        self._writer(rebalanced, *partition_columns).parquet(
            self._root.path, "append", partitionBy=partition_columns
        )
        return self._root.find(f"{self.day_column}=*/commit={commit_id}")


class KeyedTable:
    """A merge-on-read table with one row per key, updated by upserts.

    For each key, the current row is the one with the highest `precedence` values, with ties broken
    by the latest write. An upsert writes only its own rows. Set `max_pending` for tables that are
    mostly read with full scans: once more upserts than that are pending, the table is compacted to
    one row per key. With 0, every upsert rewrites the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        precedence: Sequence[str] = (),
        max_pending: int | None = None,
        sorted_by: str | None = None,
    ):
        storage_schema = f"{schema}, {DELETED} boolean, {_SEQUENCE} int"
        self._table = StoredTable(
            spark, path, storage_schema, sorted_by, condense=self._winners
        )
        self._columns = self._table.schema.names[:-2]
        self._key = key
        self._precedence = precedence
        self._max_pending = max_pending

    def exists(self) -> bool:
        """Return whether at least one upsert has been committed."""
        return self._table.exists()

    def last_batch_id(self) -> int:
        """Return the highest committed batch ID, or -1 if there is none."""
        return self._table.last_batch_id()

    def unused_folders(self) -> list[str]:
        """Return the folders of superseded or incomplete commits, relative to the table path."""
        return self._table.unused_folders()

    def read(self, condition: Column | None = None) -> DataFrame:
        """Read the current row for each key, optionally filtered by `condition`.

        The condition is pushed down to the scan and applied to all row versions before
        deduplication. If a row satisfies it, every row that supersedes it must satisfy it too.
        """
        df = (
            self._table.read()
            if condition is None
            else self._table.read().filter(condition)
        )
        if len(self._table.folders()) > 1:
            df = self._winners(df)
        return df.filter(~F.col(DELETED)).select(*self._columns)

    def upsert(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Upsert `df`, which must have at most one row per key.

        A row whose optional `DELETED` column is true is a tombstone that deletes its key.
        """
        if DELETED not in df.columns:
            df = df.withColumn(DELETED, F.lit(False))
        df = df.select(
            *self._columns, DELETED, F.lit(self._table.changes()).alias(_SEQUENCE)
        )
        if self._max_pending is None or len(self._table.folders()) <= self._max_pending:
            self._table.append(df, batch_id)
        else:
            compacted = self._winners(df.unionByName(self._table.read()))
            self._table.replace(compacted.filter(~F.col(DELETED)), batch_id)

    def _winners(self, df: DataFrame) -> DataFrame:
        values = F.struct(*(name for name in df.columns if name not in self._key))
        current_row = F.max_by(values, F.struct(*self._precedence, _SEQUENCE))
        return (
            df.groupBy(*self._key)
            .agg(current_row.alias("winner"))
            .select(*self._key, "winner.*")
        )


def _parse_partition_day(folder: str) -> str:
    return folder.split("/")[0].split("=")[1]
