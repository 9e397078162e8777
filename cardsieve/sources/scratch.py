"""Temporary working tables on the cluster's shared storage.

Intermediate results are written to shared storage rather than cached on executors, so losing an
executor reruns one task instead of the full lineage. A materialized table also has accurate size
statistics, which lets downstream joins decide safely whether to broadcast it.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cardsieve.sources.files import resolve_hadoop_path

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
MIN_ROWS_PER_FILE = 20_000

_cleanup: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    It may be unset only in local mode, which falls back to a temporary directory that is deleted
    when the process exits.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    return _get_temp_dir()


@cache
def _get_temp_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="cardsieve-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return f"file:{temp_dir}"


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under this application's checkpoint subdirectory."""
    app_id = spark.sparkContext.applicationId
    return f"{get_checkpoint_dir(spark)}/cardsieve-{app_id}/{label}-{uuid.uuid4().hex[:12]}"


class WorkingTable:
    """A DataFrame materialized to its own scratch directory and read back as `rows`.

    Working tables contain plaintext card numbers, so they are deleted on application exit.
    `counted` is a predicate selecting the rows included in `count` (all rows by default). If the
    final stage is cheap, pass its estimated row count as `expected` to coalesce the output and
    avoid unnecessary tasks and small files.
    """

    def __init__(
        self,
        df: DataFrame,
        label: str,
        counted: Column | None = None,
        expected: int | None = None,
    ):
        spark = df.sparkSession
        if expected is not None:
            df = df.coalesce(expected // MIN_ROWS_PER_FILE + 1)
        self.path = scratch_path(spark, label)
        self._is_kept = False
        self._tally = Observation()
        row_count = F.count_if(F.lit(True) if counted is None else counted).alias(
            "rows"
        )
        # Most columns are high-cardinality, so dictionary encoding costs more time than it saves.
        writer = df.observe(self._tally, row_count).write.option(
            "parquet.enable.dictionary", False
        )
        writer.parquet(self.path, mode="errorifexists")
        self.rows = spark.read.schema(df.schema).parquet(self.path)

        self._file_system, self._own_folder = resolve_hadoop_path(spark, self.path)
        self._file_system.deleteOnExit(self._own_folder)
        if cleanup_stack := _cleanup.get():
            cleanup_stack.callback(lambda: self._is_kept or self.drop())

    @property
    def count(self) -> int:
        """The row count observed during the write."""
        return self._tally.get["rows"]

    def keep(self) -> "WorkingTable":
        """Exclude this table from cleanup by the enclosing `dropping_working_tables` block."""
        self._is_kept = True
        return self

    def drop(self) -> None:
        """Delete this table's directory, after which `rows` can no longer be read."""
        self._file_system.delete(self._own_folder, True)
        self._file_system.cancelDeleteOnExit(self._own_folder)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to a working table and return a DataFrame that reads it back."""
    return WorkingTable(df, label).rows


def read_materialized_tables(tables: Sequence[WorkingTable]) -> DataFrame:
    """Read multiple working tables with the same schema in a single scan."""
    df = tables[0].rows
    return df.sparkSession.read.schema(df.schema).parquet(
        *(table.path for table in tables)
    )


@contextmanager
def dropping_working_tables() -> Iterator[None]:
    """Drop the working tables created in a block or decorated function when it exits.

    Use this for steps that persist their results elsewhere, such as streaming micro-batches.
    """
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_cleanup.reset, _cleanup.set(cleanup_stack))
        yield
