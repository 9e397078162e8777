"""Screen and export transactions. Queries that write output read it back for their result."""

from pyspark.sql import DataFrame, SparkSession

from cardsieve import schemas
from cardsieve.operators import privacy, quality, screening
from cardsieve.schemas import TRANSACTION_FIELDS
from cardsieve.sources import exports
from cardsieve.sources.scratch import materialize, scratch_path
from cardsieve.sources.tables import Tables

PREVIEW_ROWS = 20
# This key is public, so its tokens are insecure. Production exports must use a secret key.
EXAMPLE_TOKEN_KEY = b"example-key"


def flag_transactions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export transactions whose card/IP pair is on the watch list as CSV."""
    path = output or scratch_path(spark, "flagged")
    exports.write_csv(_load_flagged(spark, data_dir), path)
    return exports.read_csv(spark, path, schemas.FLAGGED_SCHEMA)


def flagged_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview up to twenty arbitrary rows of the export without writing it."""
    return privacy.add_mask(_load_flagged(spark, data_dir)).limit(PREVIEW_ROWS)


def export_parquet_by_state(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export flagged rows with plaintext and masked card numbers as state-partitioned Parquet."""
    path = output or scratch_path(spark, "export-parquet")
    flagged_df = materialize(_load_flagged(spark, data_dir), "flagged")
    exports.write_parquet_by_state(privacy.add_mask(flagged_df), path)
    return exports.read_parquet_by_state(spark, path, schemas.EXPORT_FIELDS)


def export_json_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export flagged rows with plaintext and masked card numbers as JSON Lines."""
    path = output or scratch_path(spark, "export-json")
    exports.write_json_lines(privacy.add_mask(_load_flagged(spark, data_dir)), path)
    return exports.read_json_lines(spark, path, schemas.EXPORT_SCHEMA)


def export_reconciliation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Round-trip flagged rows through CSV, Parquet and JSON, and count mismatches per format."""
    base_dir = output or scratch_path(spark, "reconciliation")
    csv, parquet, json = (f"{base_dir}/{fmt}" for fmt in ("csv", "parquet", "json"))
    flagged_df = materialize(_load_flagged(spark, data_dir), "flagged")
    exports.write_csv(flagged_df, csv)
    exports.write_parquet_by_state(flagged_df, parquet)
    exports.write_json_lines(flagged_df, json)
    dfs_by_format = {
        "csv": exports.read_csv(spark, csv, schemas.FLAGGED_SCHEMA),
        "parquet": exports.read_parquet_by_state(
            spark, parquet, schemas.FLAGGED_FIELDS
        ),
        "json": exports.read_json_lines(spark, json, schemas.FLAGGED_SCHEMA),
    }
    return quality.reconcile(flagged_df, dfs_by_format)


def masked_payload_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a masked outbound payload for each flagged transaction and compute its size."""
    return privacy.build_payloads(_load_flagged(spark, data_dir))


def tokenized_export(
    spark: SparkSession, data_dir: str, output: str | None = None, *, key: bytes
) -> DataFrame:
    """Export flagged transactions with a keyed token in place of the plaintext card number."""
    return _publish(
        privacy.replace_with_token(_load_flagged(spark, data_dir), key), output
    )


def tokenized_export_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the tokenized export with the public example key, writing only to a scratch directory."""
    return tokenized_export(spark, data_dir, key=EXAMPLE_TOKEN_KEY)


def mask_transactions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish a copy of the full feed with all card numbers masked."""
    transactions_df = Tables(spark, data_dir).transactions.drop("received_at")
    return _publish(privacy.replace_with_mask(transactions_df), output)


def transactions_with_fraud_flag(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish masked transactions that have a vendor, with a match flag and watch list status."""
    tables = Tables(spark, data_dir)
    marked_df = screening.mark_listed_with_status(
        _load_sanitized(tables, "txn_id"), tables.watch_list
    )
    return _publish(privacy.replace_with_mask(marked_df), output)


def cleared_transactions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish transactions that have a vendor and are not on the watch list."""
    tables = Tables(spark, data_dir)
    return _publish(
        screening.keep_cleared(_load_sanitized(tables, "txn_id"), tables.watch_list),
        output,
    )


def _load_sanitized(tables: Tables, *extra_columns: str) -> DataFrame:
    return screening.sanitize(
        tables.transactions.select(*extra_columns, *TRANSACTION_FIELDS)
    )


def _load_flagged(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return screening.flag(_load_sanitized(tables), tables.watch_list)


def _publish(df: DataFrame, output: str | None) -> DataFrame:
    return exports.write_parquet(
        df, output or scratch_path(df.sparkSession, "published")
    )
