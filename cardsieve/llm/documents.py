"""Helpers for reading documents, keying them in intermediate tables and joining results back."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardsieve.llm.tasks import BLOCK_BYTES, Columns, make_block_udf
from cardsieve.operators.prefilter import selective_join

# The document key is never null and sorts by id. `variant` is a hash of the text: it distinguishes
# different texts with a duplicate or null id and distributes them across tasks.
DOC_KEY = ["place", "variant"]
NULL_ID_SENTINEL = 2**63 - 1


def valid_utf8_text() -> Column:
    """Return the `text` column as valid UTF-8, with nulls replaced by empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit("")).alias(
        "text"
    )


def select_keyed_texts(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select `DOC_KEY`, `text` and any `extra_cols`."""
    return docs.select(*_key_columns(), valid_utf8_text(), *extra_cols).toDF(
        *DOC_KEY, "text", *extra_cols
    )


def join_by_key(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join the documents to `results`, which must have at most one row per `DOC_KEY`."""
    docs = docs.drop(*(name for name in results.columns if name not in DOC_KEY))
    join_keys = [get_unique_column_name(docs, name) for name in DOC_KEY]
    keyed = docs.withColumns(dict(zip(join_keys, _key_columns())))
    return keyed.join(
        results.withColumnsRenamed(dict(zip(DOC_KEY, join_keys))), join_keys, "left"
    ).drop(*join_keys)


def join_sparse(
    docs: DataFrame, results: DataFrame, how: str = "left", once: bool = False
) -> DataFrame:
    """Join `results` covering a minority of the documents, without shuffling the other texts.

    `how` is 'left', 'semi' or 'anti'. If `once` is true, the output is deduplicated on `doc_id`
    and `text`.
    """
    result_cols = [name for name in results.columns if name not in DOC_KEY]
    packed = (
        docs.drop(*result_cols)
        .select(*_key_columns(), F.struct("*"))
        .toDF(*DOC_KEY, "_document")
    )
    joined = selective_join(packed, results, DOC_KEY, how)
    return (joined.dropDuplicates(DOC_KEY) if once else joined).select(
        "_document.*", *result_cols
    )


def annotate(
    docs: DataFrame,
    schema: str,
    func: Callable[..., Columns],
    doc_results: DataFrame | None = None,
    text: Column | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply `func` to each block of texts and add the columns declared in the DDL `schema`.

    If given, `doc_results` must have exactly one column besides `DOC_KEY`. That column is also
    passed to `func`, with nulls for documents that have no matching row.
    """
    udf_args = [valid_utf8_text() if text is None else text]
    temp_cols = []
    if doc_results is not None:
        (value_col,) = set(doc_results.columns) - set(DOC_KEY)
        temp_cols.append(get_unique_column_name(docs, "findings"))
        docs = join_by_key(docs, doc_results.withColumnRenamed(value_col, temp_cols[0]))
    result_col = get_unique_column_name(docs, "result")
    block_udf = make_block_udf(docs.sparkSession, schema, func, block_bytes)
    annotated = docs.withColumn(result_col, block_udf(*udf_args, *temp_cols))
    output_cols = StructType.fromDDL(schema).names
    return (
        annotated.drop(*output_cols, *temp_cols)
        .select("*", f"{result_col}.*")
        .drop(result_col)
    )


def get_unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix `name` with underscores until it no longer collides with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def _key_columns() -> list[Column]:
    doc_id = F.col("doc_id").cast("bigint")
    text_hash = F.xxhash64(
        F.coalesce(F.col("text").cast("string"), F.lit("")), F.isnull(doc_id)
    )
    return [F.coalesce(doc_id, F.lit(NULL_ID_SENTINEL)), text_hash]
