"""The file source and base class shared by all streaming jobs."""

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cardsieve.sources.scratch import dropping_working_tables


@dataclass(frozen=True)
class FileFeed:
    """A streaming file source that reads a landing folder recursively.

    Files must be complete when they appear. `files_per_batch` limits the micro-batch size.
    """

    spark: SparkSession
    path: str
    schema: str
    file_format: str = "parquet"
    files_per_batch: int | None = None

    @classmethod
    def of_text(
        cls, spark: SparkSession, path: str, files_per_batch: int | None = None
    ):
        """Create a feed of text files, with one row per line in the `value` column."""
        return cls(spark, path, "value string", "text", files_per_batch)

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame over all existing and newly arriving files."""
        reader = self.spark.readStream.format(self.file_format).schema(self.schema)
        # By default, Spark silently skips files that are over a week older than the newest file.
        reader = reader.option("maxFileAge", "36500d")
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.load(self.path, recursiveFileLookup=True)


class StreamingJob(ABC):
    """A streaming query that stores its checkpoint and all of its outputs under `folder`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def stream(self) -> DataFrame:
        """Return the streaming DataFrame whose micro-batches are passed to `write_batch`."""

    @abstractmethod
    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Must be idempotent, as a restart can replay the last batch."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's current output."""

    def start(self, interval: str = "1 minute") -> StreamingQuery:
        """Start a query that polls for new files every `interval` until it is stopped."""
        return self._start(processingTime=interval)

    def catch_up(self) -> None:
        """Process all files that have arrived since the last run, then stop."""
        self._start(availableNow=True).awaitTermination()

    def _start(self, **trigger_options) -> StreamingQuery:
        return (
            self.stream()
            .writeStream.option("checkpointLocation", f"{self.folder}/_checkpoint")
            .foreachBatch(self._take_batch)
            .trigger(**trigger_options)
            .start()
        )

    def _take_batch(self, batch: DataFrame, batch_id: int) -> None:
        with dropping_working_tables():
            self.write_batch(batch, batch_id)

    def _batch_path(self, output_name: str, batch_id: int) -> str:
        """Return the batch's folder under `output_name`, which is overwritten on replay."""
        return f"{self.folder}/{output_name}/batch={batch_id}"
