"""Score documents for toxicity with a weighted lexicon, and train a lexicon from labelled data."""

from collections import Counter
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.llm.documents import annotate, valid_utf8_text, get_unique_column_name
from cardsieve.llm.lexicon import (
    LENGTH_PRIOR,
    MAX_RATE,
    Lexicon,
    compute_hit_rate,
    get_normalized_variants,
)
from cardsieve.llm.shingle_sets import SimilarityConfig
from cardsieve.llm.tasks import map_blocks, materialize

THRESHOLD = 0.7
MAX_EXAMPLES_PER_LABEL = 5_000
MAX_ENTRIES = 1_000
STEM_LENGTHS = range(3, 9)
# An entry must occur in at least this many toxic examples and exceed this toxic-to-clean rate ratio.
MIN_EXAMPLES = 2
MIN_RATE_RATIO = 5

_LASSO, _RIDGE, _STEPS = 0.03, 0.003, 3000


def score_toxicity(
    docs: DataFrame, lexicon: Lexicon, column: str = "toxicity"
) -> DataFrame:
    """Add a toxicity score from 0 to 1 that depends only on the document's full text.

    A null or empty text has no hits and gets the lexicon's minimum score, like any clean text.
    """
    broadcast_lexicon = docs.sparkSession.sparkContext.broadcast(lexicon)

    def score_block(texts):
        return {
            column: [broadcast_lexicon.value.score(text) for text in texts.to_pylist()]
        }

    return annotate(docs, f"{column} double", score_block)


def drop_toxic(
    docs: DataFrame, lexicon: Lexicon, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below `threshold`, with their columns unchanged."""
    score_col = get_unique_column_name(docs, "toxicity")
    return (
        score_toxicity(docs, lexicon, score_col)
        .filter(F.col(score_col) < threshold)
        .drop(score_col)
    )


def train_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    exceptions: Sequence[str] = (),
    max_examples_per_label: int = MAX_EXAMPLES_PER_LABEL,
    max_entries: int = MAX_ENTRIES,
) -> Lexicon:
    """Fit a lexicon to `labels`, which has the columns `doc_id` and `toxic` (0 or 1).

    Up to `max_examples_per_label` documents are sampled per label. The words and stems most
    overrepresented in toxic examples become candidates. Words that match a candidate stem but are
    similarly frequent in clean texts are added to `exceptions`. A sparse logistic regression then
    fits the candidate weights, and zero-weight candidates are dropped.

    `max_entries` caps both the entries and the learned exceptions. Stems that match no more than a
    longer entry are pruned before the cap applies. If too many candidates remain, the least
    discriminative are excluded from the fit.

    Labels with a null in either column are ignored. A document with conflicting labels counts as
    toxic, and duplicate texts count once per label. Without toxic examples the lexicon is empty.
    """
    examples = materialize(
        _sample_examples(docs, labels, max_examples_per_label), "examples"
    ).rows
    label_counts = Counter(dict(examples.groupBy("toxic").count().collect()))
    candidates = _select_candidate_terms(examples, label_counts, max_entries)
    if not candidates:
        return Lexicon(exceptions=tuple(exceptions))

    unweighted = Lexicon(dict.fromkeys(candidates, 0.0), exceptions)
    harmless_words = _find_harmless_words(
        examples, label_counts, unweighted, max_entries
    )
    weights, bias = _fit_weights(
        examples, Lexicon(unweighted.weights, [*exceptions, *harmless_words])
    )
    stems = tuple(entry[:-1] for entry in weights if entry.endswith("*"))
    learned_exceptions = (word for word in harmless_words if word.startswith(stems))
    return Lexicon(weights, (*exceptions, *learned_exceptions), bias)


def _sample_examples(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Sample documents and return their normalized `text` with the `toxic` label.

    Examples are deduplicated by `minhash` within each label. Otherwise, every word of a heavily
    duplicated toxic text would appear toxic.
    """

    def normalize_examples(blocks):
        for block in blocks:
            normalized = [
                get_normalized_variants(text)[0] for text in block["text"].to_pylist()
            ]
            minhashes = [
                hashes[:1].tobytes()
                for hashes in SimilarityConfig().hashed_sets(block["text"])
            ]
            yield {"text": normalized, "minhash": minhashes, "toxic": block["toxic"]}

    doc_labels = (
        labels.select("doc_id", (F.col("toxic").cast("int") > 0).alias("toxic"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.some("toxic").alias("toxic"))
    )
    toxic_sample, clean_sample = (
        doc_labels.filter(F.col("toxic") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(limit)
        for label in (True, False)
    )
    sampled_docs = (
        docs.select("doc_id", valid_utf8_text())
        .join(F.broadcast(toxic_sample.union(clean_sample)), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
    )
    normalized = map_blocks(
        sampled_docs, "text string, minhash binary, toxic boolean", normalize_examples
    )
    return normalized.groupBy("minhash", "toxic").agg(F.max("text").alias("text"))


def _aggregate_term_stats(rates: DataFrame, label_counts: Counter) -> DataFrame:
    """Compute each term's document frequency and mean rate over all examples of each label."""

    def build_aggregates(label: bool, prefix: str) -> list[Column]:
        has_label = F.col("toxic") == label
        total = F.sum(
            F.when(has_label, F.col("rate").cast("decimal(18, 9)")).otherwise(0)
        )
        mean = total.cast("double") / max(label_counts[label], 1)
        return [
            F.count_if(has_label).alias(f"{prefix}_examples"),
            mean.alias(f"{prefix}_rate"),
        ]

    return rates.groupBy("term").agg(
        *build_aggregates(True, "toxic"), *build_aggregates(False, "clean")
    )


def _select_candidate_terms(
    examples: DataFrame, label_counts: Counter, limit: int
) -> list[str]:
    def count_terms(blocks):
        for block in blocks:
            terms, hits, lengths, labels = [], [], [], []
            for text, label in zip(
                block["text"].to_pylist(), block["toxic"].to_pylist()
            ):
                words = text.split()
                counts = Counter(words)
                for length in STEM_LENGTHS:
                    counts.update(
                        [f"{word[:length]}*" for word in words if len(word) >= length]
                    )
                terms += counts
                hits += counts.values()
                lengths += [len(words)] * len(counts)
                labels += [label] * len(counts)
            rates = np.minimum(
                100 * np.array(hits) / (np.array(lengths) + LENGTH_PRIOR), MAX_RATE
            )
            yield {"term": terms, "rate": rates, "toxic": labels}

    rates = map_blocks(examples, "term string, rate double, toxic boolean", count_terms)
    excess_rate = F.col("toxic_rate") - MIN_RATE_RATIO * F.col("clean_rate")
    candidates = _aggregate_term_stats(rates, label_counts).filter(
        F.col("toxic_examples") >= MIN_EXAMPLES
    )
    candidates = materialize(candidates.filter(excess_rate > 0), "candidates").rows
    # A stem that matches no more toxic words than a longer entry would only add false positives.
    stems = (
        F.concat(F.substring("term", 1, length), F.lit("*")) for length in STEM_LENGTHS
    )
    shorter_stems = F.array_except(F.array(*stems), F.array("term"))
    redundant_stems = candidates.select(
        F.explode(shorter_stems).alias("term"), "toxic_rate"
    ).distinct()
    pruned_candidates = candidates.join(redundant_stems, ["term", "toxic_rate"], "anti")
    return [
        row.term
        for row in pruned_candidates.orderBy(F.desc(excess_rate), "term").take(limit)
    ]


def _find_harmless_words(
    examples: DataFrame, label_counts: Counter, lexicon: Lexicon, limit: int
) -> list[str]:
    def count_matched_words(blocks):
        for block in blocks:
            terms, rates, labels = [], [], []
            for text, label in zip(
                block["text"].to_pylist(), block["toxic"].to_pylist()
            ):
                starts = {start + 1 for start, _ in lexicon.hits(text)}
                word_counts = Counter(
                    text[start : text.index(" ", start)] for start in starts
                )
                terms += word_counts
                rates += (compute_hit_rate(hits, text) for hits in word_counts.values())
                labels += [label] * len(word_counts)
            yield {"term": terms, "rate": rates, "toxic": labels}

    rates = map_blocks(
        examples, "term string, rate double, toxic boolean", count_matched_words
    )
    harmless_words = _aggregate_term_stats(rates, label_counts).filter(
        (F.col("clean_examples") >= MIN_EXAMPLES)
        & (F.col("toxic_rate") < 2 * F.col("clean_rate"))
    )
    return [
        row.term
        for row in harmless_words.orderBy(F.desc("clean_rate"), "term").take(limit)
    ]


def _fit_weights(
    examples: DataFrame, lexicon: Lexicon
) -> tuple[dict[str, float], float]:
    """Fit and return the positive weights and bias, collecting at most one rate per example and entry."""
    entries = list(lexicon.weights)
    entry_to_index = {entry: index for index, entry in enumerate(entries)}

    def extract_features(texts):
        rates_per_text = [lexicon.rates([text]) for text in texts.to_pylist()]
        return {
            "entries": [
                [entry_to_index[entry] for entry in rates] for rates in rates_per_text
            ],
            "rates": [list(rates.values()) for rates in rates_per_text],
        }

    features = annotate(
        examples, "entries array<int>, rates array<float>", extract_features
    )
    table = features.drop("text").toArrow().sort_by("minhash")
    feature_indices, rates = (
        table[name].combine_chunks() for name in ("entries", "rates")
    )
    weights, bias = _fit_nonnegative_logistic(
        np.repeat(np.arange(len(table)), feature_indices.value_lengths()),
        feature_indices.flatten().to_numpy().astype(np.intp),
        rates.flatten().to_numpy().astype(float),
        table["toxic"].to_numpy(),
        len(entries),
    )
    return {
        entry: float(weight) for entry, weight in zip(entries, weights) if weight > 0
    }, bias


def _fit_nonnegative_logistic(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    labels: np.ndarray,
    n_features: int,
) -> tuple[np.ndarray, float]:
    """Fit elastic-net logistic regression on a COO matrix by accelerated projected gradient descent.

    Each weight has its own step size, derived from a bound on the loss curvature in that coordinate.
    """
    n_samples = len(labels)
    row_sums = np.bincount(rows, values, n_samples) + 1
    curvature = (
        np.append(
            np.bincount(columns, values * row_sums[rows], n_features), row_sums.sum()
        )
        / 4
    )
    params = lookahead = np.zeros(n_features + 1)
    for step in range(_STEPS):
        log_odds = (
            np.bincount(rows, values * lookahead[columns], n_samples) + lookahead[-1]
        )
        errors = (1 + np.tanh(log_odds / 2)) / 2 - labels
        gradient = (
            np.bincount(columns, values * errors[rows], n_features)
            + _LASSO
            + _RIDGE * lookahead[:-1]
        )
        prev_params = params
        params = lookahead - np.append(gradient, errors.sum()) / (curvature + _RIDGE)
        params[:-1] = np.maximum(params[:-1], 0)
        lookahead = params + step / (step + 3) * (params - prev_params)
    return params[:-1], float(params[-1])
