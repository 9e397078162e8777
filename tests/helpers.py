"""Shared test helpers for comparing results and inspecting Spark execution."""

import json
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tests.awkward_tables import COLUMNS


def rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples, with timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def to_multiset(result: DataFrame | pa.Table | list[tuple]) -> Counter:
    """Return the rows as a multiset, with floats rounded to nine decimal places."""
    return Counter(
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in (result if isinstance(result, list) else rows(result))
    )


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a query in DuckDB, with a view for each input table in `data_dir`."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for table_name in COLUMNS:
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(result: DataFrame, query: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the DuckDB query result."""
    actual = result.toArrow()
    expected = run_sql(query, data_dir)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert to_multiset(actual) == to_multiset(expected)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration."""
    original_conf = {key: spark.conf.get(key, None) for key in changed}
    try:
        for key, value in changed.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def task_metrics(spark: SparkSession, folder: Path) -> Iterator[list[dict]]:
    """Write an event log to a new folder and fill the yielded list with task metrics on exit."""
    jvm = spark._jvm
    context = spark.sparkContext._jsc.sc()
    metrics = []
    log_conf = context.getConf()
    for option in ("compress", "rolling.enabled"):
        log_conf.set(f"spark.eventLog.{option}", "false")
    folder.mkdir()
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "log", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), log_conf
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        yield metrics
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()
    with (folder / "log").open(encoding="utf-8") as log_file:
        metrics += (
            json.loads(line)["Task Metrics"]
            for line in log_file
            if '"Task Metrics"' in line
        )
