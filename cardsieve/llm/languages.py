"""Identify document languages with a nearest-centroid classifier over character n-grams.

Each text is represented as an L2-normalized TF-IDF vector of hashed character n-grams. Each
language has several centroids, fitted with spherical k-means, because a single mean cannot cover
its different text lengths, dialects and scripts. A text that is too far from its nearest centroid
is labelled as undetermined.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsieve.llm.arrays import (
    CharacterLookupTable,
    to_code_points,
    is_word_character,
    mark_run_starts,
)
from cardsieve.llm.documents import annotate, valid_utf8_text
from cardsieve.llm.tasks import map_blocks

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
FEATURE_BITS = 15
NUM_FEATURES = 1 << FEATURE_BITS
# At four centroids per language, this limits the broadcast model to 128 MiB.
MAX_LANGUAGES = 256
KMEANS_ITERATIONS = 8
# A centroid's acceptance threshold, as a fraction of its members' 1st-percentile cosine similarity.
REJECTION_SLACK = 0.6

SparseVector = tuple[np.ndarray, np.ndarray]

_CHARACTERS_PER_BATCH = 1 << 18
_SPACE = ord(" ")
_MULTIPLIER = np.uint32(0x9E3779B1)
_is_letter = CharacterLookupTable(str.isalpha, np.uint8)
_normalize_characters = CharacterLookupTable(
    lambda char: ord(
        char.lower()[0] if is_word_character(char) and not char.isdigit() else " "
    ),
    np.uint32,
)


@dataclass(frozen=True)
class LanguageModel:
    """IDF weights and centroids (one per column), each with a language and similarity threshold."""

    idf: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    min_cosines: np.ndarray

    def classify(self, text: str) -> tuple[str, str, float]:
        """Return the prediction, the nearest language (even if rejected) and its cosine score."""
        features, weights = _compute_tfidf_vector(text, self.idf)
        if not len(features) or not self.languages:
            return UNDETERMINED, UNDETERMINED, 0.0
        cosines = weights @ self.centroids.take(features, axis=0)
        best = cosines.argmax()
        nearest = self.languages[best]
        cosine = min(float(cosines[best]), 1.0)
        return (
            nearest if cosine >= self.min_cosines[best] else UNDETERMINED,
            nearest,
            cosine,
        )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `language`, `nearest_language` and `language_score` (cosine similarity, 0 to 1).

    `language` is the nearest language, or 'und' if the score is below its threshold. Both columns
    are 'und', with score 0, if the text is null or has no letters, or if the model is empty. Ties
    go to the language that sorts first. Classification uses the full text and no other column.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def classify(texts):
        columns = zip(*map(broadcast_model.value.classify, texts.to_pylist()))
        return dict(zip(("language", "nearest_language", "language_score"), columns))

    schema = "language string, nearest_language string, language_score double"
    return annotate(docs, schema, classify)


def train_language_model(
    docs: DataFrame,
    centroids_per_language: int = 4,
    max_examples_per_language: int = 1000,
) -> LanguageModel:
    """Train a model on documents that have a non-null `lang` and contain at least one letter.

    Document frequencies are computed over all such documents. Each language's centroids are fitted
    in a separate task, on at most `max_examples_per_language` distinct texts.
    """
    spark = docs.sparkSession
    labelled_df = docs.select(F.col("lang").cast("string"), valid_utf8_text()).filter(
        F.isnotnull("lang") & F.col("text").rlike(r"\p{L}")
    )
    lang_counts = labelled_df.groupBy("lang").agg(
        F.approx_count_distinct("text").alias("texts")
    )
    lang_counts = sorted(lang_counts.take(MAX_LANGUAGES + 1))
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"`lang` has more than {MAX_LANGUAGES} different values")
    idf = _compute_idf(labelled_df)

    def fit_centroids(blocks):
        examples = (example for block in blocks for example in block.to_pylist())
        for lang, lang_examples in groupby(examples, itemgetter("lang")):
            vectors = [
                _compute_tfidf_vector(example["text"], idf) for example in lang_examples
            ]
            centroids, cosines = _fit_spherical_kmeans(vectors, centroids_per_language)
            yield {
                "lang": [lang] * len(cosines),
                "centroid": [*centroids],
                "min_cosine": cosines,
            }

    # Downsample each language to twice its example limit before shuffling any text.
    sample_size = 2.0 * max_examples_per_language
    sample_fractions = {
        "lang": pa.array([row.lang for row in lang_counts], pa.string()),
        "number": pa.array(range(len(lang_counts)), pa.int32()),
        "share": pa.array(
            [sample_size / max(row.texts, 1) for row in lang_counts], pa.float64()
        ),
    }
    sample_key = F.shiftrightunsigned(F.xxhash64("text"), 11) / 2**53
    examples_df = (
        labelled_df.join(
            F.broadcast(spark.createDataFrame(pa.table(sample_fractions))), "lang"
        )
        .filter(sample_key < F.col("share"))
        .distinct()
        .repartitionById(max(len(lang_counts), 1), "number")
        .withColumn(
            "rank",
            F.row_number().over(Window.partitionBy("number").orderBy(sample_key)),
        )
        .filter(F.col("rank") <= max_examples_per_language)
        .sortWithinPartitions("number", "rank")
    )
    centroids_df = map_blocks(
        examples_df,
        "lang string, centroid array<float>, min_cosine float",
        fit_centroids,
    )
    table = centroids_df.toArrow().sort_by(
        [("lang", "ascending"), ("min_cosine", "ascending")]
    )
    centroids = (
        table["centroid"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, NUM_FEATURES)
    )
    languages = table["lang"].to_pylist()
    min_cosines = table["min_cosine"].to_numpy()
    return LanguageModel(idf, languages, centroids.T.copy(), min_cosines)


def _count_ngrams(text: str) -> SparseVector:
    """Return hashed n-gram indices and their counts, or empty arrays if the text has no letters."""
    codes = _normalize_characters(to_code_points(f" {text} "))
    if not _is_letter(codes).any():
        return np.empty(0, np.intp), np.empty(0, np.intp)
    codes = codes[(codes != _SPACE) | mark_run_starts(codes)]
    batch_starts = range(0, len(codes), _CHARACTERS_PER_BATCH)
    counts = reduce(
        np.add, (_count_batch_ngrams(codes[start:]) for start in batch_starts)
    )
    features = np.flatnonzero(counts > 0)
    return features, counts[features]


def _count_batch_ngrams(codes: np.ndarray) -> np.ndarray:
    """Count the n-grams that start in the first `_CHARACTERS_PER_BATCH` characters."""
    codes = codes[: _CHARACTERS_PER_BATCH + MAX_NGRAM_LENGTH]
    ngrams = [codes * _MULTIPLIER]
    for length in range(1, MAX_NGRAM_LENGTH):
        prefix_hashes = ngrams[-1][:-1]
        ngrams.append(
            ((prefix_hashes ^ (prefix_hashes >> 15)) + codes[length:]) * _MULTIPLIER
        )
    hashes = np.concatenate(
        [ngram_hashes[:_CHARACTERS_PER_BATCH] for ngram_hashes in ngrams]
    )
    return np.bincount(hashes >> (32 - FEATURE_BITS), minlength=NUM_FEATURES)


def _compute_tfidf_vector(text: str, idf: np.ndarray) -> SparseVector:
    features, counts = _count_ngrams(text)
    weights = (1 + np.log(counts, dtype=np.float32)) * idf[features]
    return features, weights / (np.linalg.norm(weights) or 1)


def _compute_idf(labelled_df: DataFrame) -> np.ndarray:
    """Compute the smoothed IDF per feature, using index `NUM_FEATURES` for the document count."""

    def count_documents(blocks):
        counts = np.zeros(NUM_FEATURES + 1, np.int64)
        for block in blocks:
            counts[NUM_FEATURES] += len(block)
            for text in block["text"].to_pylist():
                counts[_count_ngrams(text)[0]] += 1
        yield {"feature": np.flatnonzero(counts), "documents": counts[counts > 0]}

    counts_df = map_blocks(
        labelled_df.select("text"), "feature int, documents bigint", count_documents
    )
    totals = (
        counts_df.groupBy("feature")
        .agg(F.sum("documents").alias("documents"))
        .toArrow()
    )
    counts = np.zeros(NUM_FEATURES + 1)
    counts[totals["feature"].to_numpy()] = totals["documents"].to_numpy()
    return (
        1 + np.log((1 + counts[NUM_FEATURES]) / (1 + counts[:NUM_FEATURES]))
    ).astype(np.float32)


def _fit_spherical_kmeans(
    vectors: list[SparseVector], num_clusters: int
) -> tuple[np.ndarray, list[float]]:
    """Return unit-length centroids and their cosine thresholds. Expects vectors in random order."""
    # Very small clusters would overfit and accept only their own training texts.
    num_clusters = max(min(num_clusters, len(vectors) // 10), 1)
    assignments = np.arange(len(vectors)) % num_clusters
    for _ in range(KMEANS_ITERATIONS):
        centroids = np.zeros((num_clusters, NUM_FEATURES), np.float32)
        for cluster, (features, weights) in zip(assignments, vectors):
            centroids[cluster, features] += weights
        centroids /= np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1)
        cosines = np.array(
            [centroids[:, features] @ weights for features, weights in vectors]
        )
        assignments = cosines.argmax(1)
    non_empty = np.unique(assignments)
    quantiles = [
        np.quantile(cosines[assignments == cluster, cluster], 0.01)
        for cluster in non_empty
    ]
    return centroids[non_empty], [
        REJECTION_SLACK * float(cosine) for cosine in quantiles
    ]
