"""Turn raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), processes the previous stage's full output, and is
materialized as Parquet before the next begins. `sf_dir` is the directory of corpus tables described
in `cardsieve.llm.queries`. All stages but the last preserve the input columns and their order.

A document with null or empty text is treated as clean, unique and free of PII, so it passes every
stage and is packed as a single end-of-document token. Nulls in other columns also pass through.
Rows with the same id and text are deduplicated. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.llm.decontamination import drop_contaminated
from cardsieve.llm.documents import get_unique_column_name
from cardsieve.llm.near_duplicates import drop_near_duplicates
from cardsieve.llm.packing import pack_documents
from cardsieve.llm.queries import read_table, train_toxicity_lexicon
from cardsieve.llm.sanitization import sanitize
from cardsieve.llm.tasks import materialize
from cardsieve.llm.toxicity import drop_toxic
from cardsieve.sources.scratch import dropping_working_tables


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity lexicon trained on the labels."""
    return drop_toxic(docs, train_toxicity_lexicon(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster (80% similarity on five-word shingles)."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII in each text and recompute `n_chars` for the rows that changed."""
    spans_column = get_unique_column_name(docs, "pii_spans")
    text_column = get_unique_column_name(docs, "sanitized_text")
    column_updates = {"text": F.col(text_column)}
    if "n_chars" in docs.columns:
        sanitized_length = F.char_length(text_column).cast(
            docs.schema["n_chars"].dataType
        )
        column_updates["n_chars"] = F.when(
            F.size(spans_column) > 0, sanitized_length
        ).otherwise(F.col("n_chars"))
    sanitized_df = sanitize(docs, spans_column=spans_column, text_column=text_column)
    return sanitized_df.withColumns(column_updates).drop(spans_column, text_column)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences; return segments with token ids and a checksum."""
    return pack_documents(docs).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table and return the final stage's output."""
    docs = read_table(spark, sf_dir, "documents")
    previous_output = None
    for name, stage in STAGES:
        with dropping_working_tables():
            stage_output = materialize(stage(spark, docs, sf_dir), name).keep()
        if previous_output:
            previous_output.drop()
        docs = stage_output.rows
        previous_output = stage_output
    return docs
