"""Run vectorised Python over a DataFrame in small blocks, and store what a step has computed."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import lru_cache
from importlib import resources
from importlib.resources.abc import Traversable
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardsieve.llm.arrays import mark_run_starts
from cardsieve.sources.files import resolve_hadoop_path
from cardsieve.sources.scratch import WorkingTable, scratch_path

Columns = Mapping[str, Any]

# A block's temporary arrays are many times its size, and should stay in the processor's cache.
BLOCK_BYTES = 1 << 18

_ROW_OVERHEAD = 32
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_PACKAGE_NAME = __name__.partition(".")[0]


def map_blocks(
    rows: DataFrame,
    fields: str,
    generate: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Feed each partition to `generate` in blocks of about `block_bytes` of its column `text`.

    `generate` yields the columns declared in `fields`, by name, as lists or arrays. A row is never
    split, so a task's memory depends on the longest text and not on the size of the partition.
    """
    _ship_package(rows.sparkSession)
    schema = StructType.fromDDL(fields)
    arrow_schema = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (
            block for batch in batches for block in _split_batch(batch, block_bytes)
        )
        return (_as_batch(columns, arrow_schema) for columns in generate(blocks))

    run.__name__ = generate.__name__
    return rows.mapInArrow(run, schema)


def make_block_udf(
    spark: SparkSession,
    fields: str,
    compute: Callable[..., Columns],
    block_bytes: int = BLOCK_BYTES,
) -> Callable[..., Column]:
    """A column function that gives a struct of `fields` per row; its first argument is a text."""
    _ship_package(spark)
    schema = StructType.fromDDL(fields)
    arrow_schema = to_arrow_schema(schema)

    def run(texts: pa.Array, *others: pa.Array) -> pa.Array:
        batch = pa.record_batch(
            [texts, *others], ["text", *map(str, range(len(others)))]
        )
        results = (
            compute(*block.columns) for block in _split_batch(batch, block_bytes)
        )
        structs = [
            _as_batch(columns, arrow_schema).to_struct_array() for columns in results
        ]
        return pa.chunked_array(structs, pa.struct(arrow_schema)).combine_chunks()

    run.__name__ = compute.__name__
    # Without this mark, a filter on the result would be pushed down and run the function again.
    return F.arrow_udf(run, schema).asNondeterministic()


def align_blocks_to_groups(
    blocks: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Recut blocks sorted by `key` so that none ends inside a group. Groups must be bounded."""
    waiting: list[pa.RecordBatch] = []
    for block in filter(len, blocks):
        last_group = np.flatnonzero(mark_run_starts(block[key].to_numpy()))[-1]
        if last_group or (waiting and waiting[0][key][0] != block[key][0]):
            yield pa.concat_batches([*waiting, block[:last_group]])
            waiting = []
        waiting.append(block[last_group:])
    if waiting:
        yield pa.concat_batches(waiting)


def materialize(
    rows: DataFrame,
    label: str,
    counted: Column | None = None,
    expected: int | None = None,
) -> WorkingTable:
    """Write a working table, and free the disk of the shuffles behind it as soon as it stands."""
    settings = rows.sparkSession.conf
    before = settings.get(_SHUFFLE_CLEANUP_CONF)
    settings.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return WorkingTable(rows, label, counted, expected)
    finally:
        settings.set(_SHUFFLE_CLEANUP_CONF, before)


def _split_batch(batch: pa.RecordBatch, block_bytes: int) -> Iterator[pa.RecordBatch]:
    sizes = np.full(len(batch), _ROW_OVERHEAD)
    if "text" in batch.column_names:
        sizes += pc.binary_length(batch["text"]).fill_null(0).to_numpy()
    starts = np.flatnonzero(mark_run_starts(np.cumsum(sizes) // block_bytes)).tolist()
    return (batch[start:end] for start, end in zip(starts, [*starts[1:], len(batch)]))


def _as_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    def typed(values: Any, kind: pa.DataType) -> pa.Array:
        return (
            values.cast(kind)
            if isinstance(values, pa.Array)
            else pa.array(values, kind)
        )

    return pa.record_batch(
        [typed(columns[field.name], field.type) for field in schema], schema
    )


@lru_cache(maxsize=1)
def _ship_package(spark: SparkSession) -> None:
    """Send this library's source to the executors, so that it need not be installed there."""
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, source in _iter_source_files(
            resources.files(_PACKAGE_NAME), _PACKAGE_NAME
        ):
            archive.writestr(name, source)
    file_system, path = resolve_hadoop_path(
        spark, scratch_path(spark, _PACKAGE_NAME) + ".zip"
    )
    stream = file_system.create(path, False)
    try:
        stream.write(content.getvalue())
    finally:
        stream.close()
    file_system.deleteOnExit(path)
    spark.sparkContext.addPyFile(file_system.makeQualified(path).toString())


def _iter_source_files(folder: Traversable, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
