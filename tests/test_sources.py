"""Data round-trips through files, exports and the database. All values are synthetic."""

import gzip
import random
from types import SimpleNamespace

import duckdb
import pytest
from pyspark.sql import functions as F

from cardsieve import schemas
from cardsieve.sources import exports, scratch, text_files
from cardsieve.sources.files import Folder
from tests.helpers import to_multiset, rows, settings

SYMBOLS = [
    "a",
    '"',
    ",",
    "\\",
    " ",
    "\t",
    "\n",
    "\r",
    "\0",
    "#",
    "é",
    "😀",
    "\x85",
    "/",
    "%",
    "=",
]


@pytest.fixture
def garbled(spark):
    """Return flagged rows of random text with special characters, empty strings and nulls."""
    rng = random.Random(5)

    def generate_text(max_length: int) -> str | None:
        text = "".join(rng.choices(SYMBOLS, k=rng.randint(0, max_length)))
        return rng.choice([None, *[text] * 9])

    records = [
        (f"4{generate_text(4)}", generate_text(5), generate_text(1), "visa")
        for _ in range(3000)
    ]
    return spark.createDataFrame(records, schemas.FLAGGED_SCHEMA)


def test_csv_round_trip_preserves_values(spark, garbled, tmp_path):
    path = str(tmp_path / "csv")
    exports.write_csv(garbled, path)
    assert to_multiset(
        exports.read_csv(spark, path, schemas.FLAGGED_SCHEMA)
    ) == to_multiset(garbled)


def test_json_round_trip_preserves_values(spark, garbled, tmp_path):
    path = str(tmp_path / "json")
    exports.write_json_lines(garbled, path)
    assert to_multiset(
        exports.read_json_lines(spark, path, schemas.FLAGGED_SCHEMA)
    ) == to_multiset(garbled)


def test_partitioned_parquet_round_trip_preserves_values_except_empty_state(
    spark, garbled, tmp_path
):
    path = str(tmp_path / "parquet")
    exports.write_parquet_by_state(garbled, path)
    expected = garbled.withColumn("state", F.nullif("state", F.lit("")))
    assert to_multiset(
        exports.read_parquet_by_state(spark, path, garbled.columns)
    ) == to_multiset(expected)
    partition_dirs = [entry.name for entry in tmp_path.glob("parquet/state_folder=*")]
    assert len(partition_dirs) == expected.select("state").distinct().count()
    assert all(map(str.isascii, partition_dirs))


@pytest.mark.parametrize(
    "states", [["ÉZ", "07", "x" * 500, "AZ", "az", None], ["07", "08"]]
)
def test_state_values_are_preserved_across_parquet_readers(spark, tmp_path, states):
    path = str(tmp_path / "parquet")
    expected = to_multiset([(state,) for state in states])
    exports.write_parquet_by_state(
        spark.createDataFrame(list(expected), "state string"), path
    )
    assert to_multiset(spark.read.parquet(path).select("state")) == expected
    assert (
        to_multiset(duckdb.sql(f"SELECT state FROM '{path}/*/*.parquet'").fetchall())
        == expected
    )
    partition_dirs = {entry.name.lower() for entry in tmp_path.glob("parquet/*=*")}
    assert len(partition_dirs) == len(states) and all(map(str.isascii, partition_dirs))


def test_export_removes_stale_state_partitions(spark, tmp_path):
    output_dir = tmp_path / "parquet"
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        for state in ("07", "AZ"):
            flagged = spark.createDataFrame(
                [("4", "a", state, "visa")], schemas.FLAGGED_SCHEMA
            )
            exports.write_parquet_by_state(flagged, str(output_dir))
    assert [entry.name for entry in output_dir.glob("state_folder=*")] == [
        "state_folder=AZ"
    ]
    assert rows(exports.read_parquet_by_state(spark, str(output_dir), ["state"])) == [
        ("AZ",)
    ]


def test_report_is_one_headerless_file(spark, tmp_path):
    report = spark.createDataFrame(
        [("TN", 1), ("AZ", 2), ("", 3), (None, 4)], "s string, n long"
    )
    exports.write_csv_report(report, str(tmp_path / "report"))
    (file,) = (tmp_path / "report").glob("*.csv")
    assert file.read_text() == ',4\n"",3\nAZ,2\nTN,1\n'


def test_json_line_has_keys_in_column_order_and_no_nulls(spark, tmp_path):
    flagged = spark.createDataFrame([("04é", "", None, "visa")], schemas.FLAGGED_SCHEMA)
    exports.write_json_lines(flagged, str(tmp_path / "json"))
    content = "".join(
        file.read_text("utf-8") for file in (tmp_path / "json").glob("*.json")
    )
    assert content == '{"credit_card_number":"04é","ipv4":"","vendor":"visa"}\n'


def test_lines_are_numbered_across_splits_and_compressed_files(spark, tmp_path):
    lines = ["" if number % 7 == 0 else f"line {number}" for number in range(1, 3001)]
    (tmp_path / "large.txt").write_text("\n".join(lines) + "\n")
    (tmp_path / "small.txt").write_bytes("\r\n".join(lines[:3]).encode())
    (tmp_path / "packed.gz").write_bytes(gzip.compress("\n".join(lines[:50]).encode()))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        result = rows(text_files.read_numbered_lines(spark, str(tmp_path)))
    line_counts = {"large.txt": 3000, "small.txt": 3, "packed.gz": 50}
    assert sorted((file.rsplit("/")[-1], *rest) for file, *rest in result) == sorted(
        (name, index + 1, lines[index])
        for name, count in line_counts.items()
        for index in range(count)
    )


def test_working_table_counts_rows_on_write_and_drops_only_its_own_files(spark):
    retained_table = scratch.WorkingTable(spark.range(10), "kept")
    dropped_table = scratch.WorkingTable(
        spark.range(10), "dropped", counted=F.col("id") < 3
    )
    assert (retained_table.count, dropped_table.count) == (10, 3)
    assert (
        scratch.read_materialized_tables([retained_table, dropped_table]).count() == 20
    )
    dropped_table.drop()
    assert Folder(spark, dropped_table.path).find("*") == []
    assert retained_table.rows.count() == 10


def test_failing_step_drops_only_its_own_working_tables(spark):
    outer_table = scratch.WorkingTable(spark.range(1), "outer")
    with pytest.raises(OSError), scratch.dropping_working_tables():
        inner_table = scratch.WorkingTable(outer_table.rows, "inner")
        raise OSError("stopped")
    assert Folder(spark, inner_table.path).find("*") == []
    assert rows(scratch.materialize(outer_table.rows, "later")) == [(0,)]


def test_local_mode_reuses_temp_dir_without_changing_config():
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    session = SimpleNamespace(conf={}, sparkContext=context)
    assert scratch.get_checkpoint_dir(session) == scratch.get_checkpoint_dir(session)
    assert session.conf == {}


def fake_cluster_session(conf: dict):
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, applicationId="app-1"
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_working_tables_use_shared_checkpoint_dir():
    session = fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert scratch.scratch_path(session, "links").startswith(
        "hdfs:///shared/cardsieve-app-1/links"
    )
