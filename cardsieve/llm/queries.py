"""Queries that run each operator on a folder of corpus tables and summarize results per document.

The folder contains `documents` (doc_id, text, lang), `benchmark` (item_id, text), `labels` (doc_id,
toxic) and `embeddings` (vec_id, embedding), each stored as `<name>.parquet`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.llm import neighbours, toxicity
from cardsieve.llm.decontamination import mark_contamination
from cardsieve.llm.documents import valid_utf8_text
from cardsieve.llm.identifiers import KINDS
from cardsieve.llm.languages import identify_languages, train_language_model
from cardsieve.llm.lexicon import Lexicon
from cardsieve.llm.near_duplicates import mark_near_duplicates
from cardsieve.llm.packing import pack_documents
from cardsieve.llm.phrase_dedup import remove_repeated_phrases
from cardsieve.llm.sanitization import TERM, sanitize
from cardsieve.llm.shingle_sets import SimilarityConfig
from cardsieve.llm.suffix_dedup import remove_repeated_bytes
from cardsieve.llm.token_counts import count_tokens

TOKEN_LIMIT = 1024
QUERY_INTERVAL = 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def train_toxicity_lexicon(spark: SparkSession, folder: str) -> Lexicon:
    """Train a toxicity lexicon on the folder's labels, holding out one third for testing."""
    labels = read_table(spark, folder, "labels").filter(~_in_fold(1, 3))
    return toxicity.train_lexicon(read_table(spark, folder, "documents"), labels)


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words in each document covered by a 10-gram shared with a benchmark item."""
    docs, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return mark_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        _count("hit_words").alias("n_hit"),
        _count(item_ids).alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
    )


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Locate each document's personal identifiers and the terms that could disclose them."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii_spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return sanitize(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        *(_count(filter_spans(kind)).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(format_spans(filter_spans(*KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("pii_spans")).alias("spans"),
        _count(filter_spans(TERM)).alias("n_term"),
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return the position of each piece."""
    pieces = pack_documents(read_table(spark, sf_dir, "documents"))
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document for toxicity using a lexicon trained on two thirds of the labels."""
    docs = read_table(spark, sf_dir, "documents")
    score = F.col("toxicity")
    return toxicity.score_toxicity(docs, train_toxicity_lexicon(spark, sf_dir)).select(
        "doc_id",
        _in_fold(1, 3).alias("held_out"),
        score.alias("score"),
        (score >= toxicity.THRESHOLD).cast("int").alias("predicted"),
    )


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict every document's language using centroids trained on four fifths of the corpus."""
    docs = read_table(spark, sf_dir, "documents")
    is_held_out = _in_fold(0, 5)
    return identify_languages(
        docs, train_language_model(docs.filter(~is_held_out))
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        F.col("nearest_language").alias("lang_pred"),
        F.col("language_score").alias("score"),
        (F.col("language") != F.col("nearest_language")).alias("rejected"),
    )


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents with over 1,024 tokens."""
    n_bytes = F.octet_length(valid_utf8_text()).cast("bigint")
    docs = read_table(spark, sf_dir, "documents").withColumn("n_bytes", n_bytes)
    return count_tokens(docs).select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def nearest_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Index all embeddings and find the 20 nearest neighbours of every 20th vector."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % QUERY_INTERVAL == 0)
    return neighbours.search(neighbours.build_index(embeddings), queries, count=20)


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster documents whose word bigram sets have a Jaccard similarity of at least 0.8."""
    clustered = mark_near_duplicates(
        read_table(spark, sf_dir, "documents"), SimilarityConfig(2, 0.8)
    )
    return clustered.select("doc_id", "n_shingles", "component_id", "kept")


def repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove all but the first occurrence of every 100-byte substring."""
    return remove_repeated_bytes(
        read_table(spark, sf_dir, "documents"), min_length=100
    ).select(
        "doc_id",
        (F.octet_length("kept_bytes") + _removed_length()).alias("n_bytes"),
        _removed_length().alias("n_removed"),
        _count("removed_spans").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def repeated_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove all occurrences of any 35-word sequence that appears more than once."""
    return remove_repeated_phrases(
        read_table(spark, sf_dir, "documents"), min_words=35
    ).select(
        "doc_id",
        "n_words",
        _removed_length().alias("n_removed"),
        F.sha2("kept_text", 256).alias("kept_sha256"),
    )


def _in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a document is in the given fold. Documents with a null id are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def _count(array_col: Column | str) -> Column:
    return F.size(array_col).cast("bigint")


def _removed_length() -> Column:
    zero = F.lit(0).cast("bigint")
    return F.aggregate(
        "removed_spans", zero, lambda total, s: total + s["end"] - s["start"]
    )
