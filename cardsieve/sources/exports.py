"""Write outputs as CSV, JSON Lines or Parquet, and read them back unchanged.

Every writer overwrites any existing output at its path.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardsieve.schemas import text_schema
from cardsieve.session import get_shuffle_partitions

# Multiline CSV files are not splittable and are read by a single task, so cap the file size.
MAX_ROWS_PER_FILE = 5_000_000

# Spark trims values by default when writing CSV; these options preserve them.
_CSV_DIALECT = {
    "header": False,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

STATE_PARTITION_COLUMN = "state_folder"


def write_csv(rows: DataFrame, path: str) -> None:
    """Write headerless CSV, encoding null as an empty field and an empty string as `""`."""
    _overwrite_writer(rows).options(**_CSV_DIALECT).csv(path)


def write_csv_report(report_df: DataFrame, path: str) -> None:
    """Write an aggregated report as a single headerless CSV file, sorted by the first column."""
    sorted_df = report_df.repartition(1).sortWithinPartitions(report_df.columns[0])
    sorted_df.write.mode("overwrite").options(**_CSV_DIALECT).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV written by this module, distinguishing nulls from empty strings."""
    # Spark reads every value equal to `nullValue` as null, and by default that is "".
    null_sentinel = uuid.uuid4().hex
    reader = spark.read.schema(schema).options(**_CSV_DIALECT)
    return reader.csv(path, nullValue=null_sentinel, multiLine=True, mode="FAILFAST")


def write_json_lines(rows: DataFrame, path: str) -> None:
    """Write one UTF-8 JSON object per line, omitting null fields and preserving empty strings."""
    _overwrite_writer(rows).json(path, ignoreNullFields=True)


def read_json_lines(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read JSON Lines, failing on a malformed record instead of returning a row of nulls."""
    return spark.read.schema(schema).json(path, mode="FAILFAST")


def write_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Write unpartitioned Parquet and return a DataFrame that reads it back."""
    _overwrite_writer(rows).parquet(path)
    return read_parquet(rows.sparkSession, path, rows.schema)


def read_parquet(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a Parquet dataset, which may be empty."""
    return spark.read.schema(schema).parquet(path)


def write_partitioned_parquet(rows: DataFrame, column: str, path: str) -> None:
    """Write Parquet partitioned by `column`, such as a date, rebalancing for even file sizes."""
    _overwrite_writer(rows.hint("rebalance", column)).partitionBy(column).parquet(path)


def write_parquet_by_state(rows: DataFrame, path: str) -> None:
    """Write Parquet partitioned by state, storing an empty state as null.

    Every file stores `state` as a string column, so any Parquet reader gets it back unchanged. The
    partition directories only group the files. They use the state itself if it is two uppercase
    letters (`state_folder=AZ`) and a hash otherwise, since other values may be invalid or collide
    as paths on some file systems.

    Rows are range-partitioned by row count, so a small state gets one file and a large state is
    written by many tasks. Sampling the range boundaries takes an extra pass over `rows`, so the
    input should be materialized.
    """
    state = F.nullif("state", F.lit(""))
    digest = F.concat(F.lit("other-"), F.sha2(state, 256))
    partition = F.when(state.rlike(r"\A[A-Z]{2}\z"), state).otherwise(
        F.ifnull(digest, F.lit("none"))
    )
    columns = {
        "state": state,
        STATE_PARTITION_COLUMN: partition,
        "_origin": F.spark_partition_id(),
    }
    # Duplicate rows compress to almost nothing in a shuffle, so rebalancing by size leaves skew.
    num_tasks = get_shuffle_partitions(rows.sparkSession)
    df = rows.withColumns(columns).repartitionByRange(
        num_tasks, STATE_PARTITION_COLUMN, "_origin"
    )
    _overwrite_writer(df.drop("_origin")).partitionBy(STATE_PARTITION_COLUMN).parquet(
        path
    )


def read_parquet_by_state(
    spark: SparkSession, path: str, columns: Sequence[str]
) -> DataFrame:
    """Read the given string columns from a state-partitioned dataset, which may be empty."""
    return read_parquet(spark, path, text_schema(*columns)).select(*columns)


def _overwrite_writer(rows: DataFrame) -> DataFrameWriter:
    return rows.write.mode("overwrite").options(
        partitionOverwriteMode="static", maxRecordsPerFile=MAX_ROWS_PER_FILE
    )
