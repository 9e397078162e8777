"""Small metadata files on any file system that Spark can access (HDFS, S3, local)."""

import json
import uuid
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return (
        jvm_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        jvm_path,
    )


class Folder:
    """A directory that may not exist yet. File names are resolved relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._file_system, self._location = resolve_hadoop_path(spark, path)

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        depth = pattern.count("/") + 1
        matches = self._file_system.globStatus(self._locate(pattern)) or []
        return sorted(
            "/".join(entry.getPath().toString().split("/")[-depth:])
            for entry in matches
        )

    def read_json(self, name: str) -> Any:
        """Read and parse a JSON file."""
        stream = self._file_system.open(self._locate(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, name: str, value: Any) -> None:
        """Create a JSON file atomically, raising `FileExistsError` if it already exists."""
        target = self._locate(name)
        temp_path = self._locate(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(json.dumps(value).encode())
        finally:
            stream.close()
        if self._file_system.exists(target) or not self._file_system.rename(
            temp_path, target
        ):
            raise FileExistsError(f"{self.path}/{name} was created by another writer")

    def _locate(self, name: str) -> JavaObject:
        return self._location.suffix(f"/{name}")


class Journal:
    """A commit log of numbered JSON files in which the latest entry holds the current state.

    Appends are atomic, so a job that writes its data before committing its entry can be safely
    interrupted at any point. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        self._known_entries = 0

    def latest(self) -> dict | None:
        """Return the latest entry, or None if the journal is empty."""
        num_entries = self.count()
        return self._folder.read_json(self._name(num_entries)) if num_entries else None

    def add(self, entry: dict) -> None:
        """Append `entry` to the journal."""
        self._folder.create_json(self._name(self.count() + 1), entry)

    def count(self) -> int:
        """Count entries. Numbering is contiguous, so exponential search avoids listing them."""
        step = 1
        while step:
            if self._folder.find(self._name(self._known_entries + step)):
                self._known_entries += step
                step *= 2
            else:
                step //= 2
        return self._known_entries

    @staticmethod
    def _name(sequence_number: int) -> str:
        return f"{sequence_number:010d}.json"
