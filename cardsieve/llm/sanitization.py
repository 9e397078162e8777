"""Mask personal identifiers (PII) and the terms from which the masked values could be inferred.

Implements the model of Sánchez and Batet, "C-sanitized" (2016), with identifiers as the protected
entities. An entity c has information content IC(c) = -log p(c), of which a term t discloses
PMI(c; t) = log p(c, t) / (p(c) p(t)). Probabilities are estimated as fractions of all documents.
The ratio PMI / IC is the term's disclosure; at 1, the term identifies the entity as reliably as the
masked text did.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.llm.arrays import (
    CharacterLookupTable,
    to_code_points,
    distinct,
    is_word_character,
)
from cardsieve.llm.documents import (
    DOC_KEY,
    annotate,
    select_keyed_texts,
    valid_utf8_text,
)
from cardsieve.llm.hashing import mix64, hash_spans
from cardsieve.llm.identifiers import (
    Span,
    find_identifiers,
    normalize_identifier,
    find_candidate_rows,
    replace_spans,
)
from cardsieve.llm.near_duplicates import mark_near_duplicates
from cardsieve.llm.shingle_sets import SimilarityConfig
from cardsieve.llm.sieve import broadcast_bloom_filter, count_in_corpus
from cardsieve.llm.tasks import map_blocks, materialize
from cardsieve.operators.prefilter import selective_join
from cardsieve.operators.skew import skew_safe_join
from cardsieve.sources.stored_tables import empty_frame

TERM = "term"
REMOVED = "[REMOVED]"
# Prefix lengths used to generalise a word, as in "Zimm*" or "94*", ordered longest first.
STEM_LENGTHS = (4, 2)

_SPANS_TYPE = "array<struct<kind: string, start: int, end: int, replacement: string>>"
_normalize_characters = CharacterLookupTable(
    lambda character: ord(character.lower()[0]) if is_word_character(character) else 0,
    np.uint32,
)


@dataclass(frozen=True)
class DisclosurePolicy:
    """Thresholds for classifying a term as revealing.

    A term co-occurs with an entity if both appear anywhere in the same document. It is revealing if
    its disclosure exceeds `max_disclosure` and they co-occur in at least `min_support` independent
    texts, since rare words can correlate by chance. Revealing terms are masked in every document.

    Texts that match under `copies`, directly or transitively, count as one. This is looser than the
    deduplication setting, because even a heavily edited copy keeps the original's rare words.
    """

    max_disclosure: float = 0.9
    min_support: int = 3
    copies: SimilarityConfig = SimilarityConfig(shingle_words=2, threshold=0.5)


def sanitize(
    docs: DataFrame,
    policy: DisclosurePolicy = DisclosurePolicy(),
    spans_column: str = "pii_spans",
    text_column: str = "sanitized_text",
) -> DataFrame:
    """Add the detected spans (kind, start, end, replacement; in code points) and sanitized text.

    Spans are ordered by kind (`identifiers.KINDS`, then `TERM`) and start. An identifier is
    replaced by the name of its kind. A revealing word is generalised to its longest non-revealing
    stem, or removed if it has none.

    A text with no spans is returned unchanged, so nulls are preserved. Duplicate rows get the same
    result. Exact and near-duplicate texts all count towards probabilities, but only once towards
    support. An entity found in every document carries no information and has no revealing terms.
    """

    def sanitize_batch(texts, revealing_terms):
        candidate_rows = set(find_candidate_rows(texts).tolist())
        all_spans, sanitized_texts = [], []
        for row, (text, terms) in enumerate(
            zip(texts.to_pylist(), revealing_terms.to_pylist())
        ):
            spans = find_identifiers(text) if row in candidate_rows else []
            if terms:
                spans += _Terms(text, spans).hide(terms)
            all_spans.append(spans)
            sanitized_texts.append(_mask_identifiers(text, spans) if spans else None)
        return {spans_column: all_spans, text_column: sanitized_texts}

    doc_terms = _locate(docs, find_revealing_terms(docs, policy))
    annotated = annotate(
        docs,
        f"{spans_column} {_SPANS_TYPE}, {text_column} string",
        sanitize_batch,
        doc_terms,
    )
    return annotated.withColumn(text_column, F.coalesce(text_column, "text"))


def find_revealing_terms(
    docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Return the hash of each revealing `term` (word or stem) with its maximum `disclosure`."""
    mentions = materialize(_count_entity_mentions(docs), "mentions")
    doc_count = F.sum("documents")
    has_min_support = F.col("texts") >= policy.min_support
    entity_aggs = doc_count.alias("mentions"), F.count("*").alias("texts")
    entities = (
        mentions.rows.groupBy("entity")
        .agg(*entity_aggs)
        .filter(has_min_support)
        .drop("texts")
    )
    entities = materialize(entities, "entities", expected=mentions.count)
    if not entities.count:
        return empty_frame(docs.sparkSession, f"{TERM} bigint, disclosure double")

    supported_mentions = skew_safe_join(mentions.rows, entities.rows, ["entity"])
    clusters = _group_near_duplicates(
        docs, supported_mentions, policy.copies, mentions.count
    )
    cooccurrences = _count_cooccurrences(supported_mentions.join(clusters, "digest"))
    pair_aggs = doc_count.alias("documents"), F.count_distinct("family").alias("texts")
    pairs = (
        cooccurrences.groupBy("entity", "mentions", TERM)
        .agg(*pair_aggs)
        .filter(has_min_support)
    )
    pairs = materialize(pairs, "co-occurrences")
    frequencies = count_in_corpus(docs, _flatten_distinct_terms, pairs.rows, TERM)
    frequencies = materialize(frequencies, "frequencies", expected=pairs.count).rows

    total_docs = float(docs.count())
    information_content = F.log(total_docs / F.col("mentions"))
    pmi = F.log(
        total_docs * F.col("documents") / F.col("mentions") / F.col("frequency")
    )
    revealing_terms = (
        skew_safe_join(pairs.rows, frequencies, [TERM])
        .withColumn("disclosure", F.try_divide(pmi, information_content))
        .filter(F.col("disclosure") > policy.max_disclosure)
        .groupBy(TERM)
        .agg(F.max("disclosure").alias("disclosure"))
    )
    return materialize(revealing_terms, "revealing-terms", expected=pairs.count).rows


class _Terms:
    """The normalized words of a text, excluding the `skipped` spans."""

    def __init__(self, text: str, skipped: list[Span] | None = None):
        self._folded = _normalize_characters(to_code_points(text))
        for span in skipped or ():
            self._folded[span.start : span.end] = 0
        boundaries = np.flatnonzero(
            np.diff(self._folded != 0, prepend=False, append=False)
        )
        self.starts = boundaries[::2]
        self._ends = boundaries[1::2]

    def hashes(self) -> np.ndarray:
        """Return a matrix with one column per word: the word's hash, then its stem hashes."""
        data = self._folded.view(np.uint8)
        itemsize = self._folded.itemsize
        starts = self.starts * itemsize
        lengths = (self._ends - self.starts) * itemsize
        stem_hashes = (
            mix64(
                hash_spans(data, starts, np.minimum(lengths, stem_length * itemsize))
                + stem_length
            )
            for stem_length in STEM_LENGTHS
        )
        return np.stack([hash_spans(data, starts, lengths), *stem_hashes])

    def hide(self, revealing_hashes: list[int]) -> Iterator[Span]:
        """Yield a replacement span for each revealing word."""
        is_revealing = np.isin(self.hashes().view(np.int64), revealing_hashes)
        for word_idx in np.flatnonzero(is_revealing[0]):
            start, end = int(self.starts[word_idx]), int(self._ends[word_idx])
            safe_stems = (
                "".join(map(chr, self._folded[start : start + length])) + "*"
                for length, is_stem_revealing in zip(
                    STEM_LENGTHS, is_revealing[1:, word_idx]
                )
                if start + length < end and not is_stem_revealing
            )
            yield Span(TERM, start, end, next(safe_stems, REMOVED))


def _mask_identifiers(text: str, spans: list[Span]) -> str:
    """Mask spans until no identifiers remain, since masking one can expose an adjacent one."""
    while spans:
        text = replace_spans(text, spans)
        spans = find_identifiers(text)
    return text


def _with_digest(docs: DataFrame) -> DataFrame:
    return docs.select(valid_utf8_text()).withColumn("digest", F.xxhash64("text"))


def _count_entity_mentions(docs: DataFrame) -> DataFrame:
    """Count the `documents` that mention each `entity`, grouped by text `digest`."""

    def find_mentions(blocks):
        for block in blocks:
            entities, digests = [], []
            block = block.take(find_candidate_rows(block["text"]))
            for digest, text in zip(
                block["digest"].to_pylist(), block["text"].to_pylist()
            ):
                identifiers = {
                    normalize_identifier(text, span) for span in find_identifiers(text)
                }
                entities += map(xxhash.xxh3_128_digest, identifiers)
                digests += [digest] * len(identifiers)
            yield {"entity": entities, "digest": digests}

    mentions = map_blocks(
        _with_digest(docs), "entity binary, digest bigint", find_mentions
    )
    return mentions.groupBy("entity", "digest").agg(F.count("*").alias("documents"))


def _group_near_duplicates(
    docs: DataFrame,
    mentions: DataFrame,
    similarity: SimilarityConfig,
    expected_rows: int,
) -> DataFrame:
    """Return each `digest` in `mentions` with its `text` and near-duplicate cluster (`family`)."""
    digests = materialize(
        mentions.select("digest").distinct(), "digests", expected=expected_rows
    ).rows
    texts = selective_join(
        _with_digest(docs), digests, ["digest"], "semi"
    ).dropDuplicates(["digest"])
    texts = materialize(texts, "mentioning-texts").rows
    clustered = mark_near_duplicates(
        texts.withColumn("doc_id", F.col("digest")), similarity
    )
    return clustered.select("digest", "text", F.col("component_id").alias("family"))


def _count_cooccurrences(mentions: DataFrame) -> DataFrame:
    """Return per-block partial sums of `documents` by entity, `family` and term."""

    def aggregate_blocks(blocks):
        for block in blocks:
            terms_per_doc = _extract_distinct_terms(block["text"])
            row_indices = np.repeat(
                np.arange(len(block)), list(map(len, terms_per_doc))
            )
            pairs = pa.table(block.drop_columns("text").take(row_indices))
            pairs = pairs.append_column(
                TERM, pa.array(np.concatenate(terms_per_doc).view(np.int64))
            )
            grouped = pairs.group_by(
                ["entity", "mentions", "family", TERM], use_threads=False
            )
            sums = grouped.aggregate([("documents", "sum")])
            yield {
                n.removesuffix("_sum"): sums[n].combine_chunks()
                for n in sums.column_names
            }

    schema = f"entity binary, mentions bigint, family bigint, {TERM} bigint, documents bigint"
    return map_blocks(mentions.drop("digest"), schema, aggregate_blocks)


def _extract_distinct_terms(texts: pa.Array) -> list[np.ndarray]:
    """Return the distinct term hashes of each text, excluding its identifiers."""
    strings = texts.to_pylist()
    for row in find_candidate_rows(texts):
        blank_spans = (
            span._replace(replacement=" ") for span in find_identifiers(strings[row])
        )
        strings[row] = replace_spans(strings[row], blank_spans)
    terms = _Terms(" ".join(strings))
    split_indices = np.searchsorted(
        terms.starts, np.cumsum([len(text) + 1 for text in strings])[:-1]
    )
    return [
        distinct(hashes.ravel())
        for hashes in np.split(terms.hashes(), split_indices, axis=1)
    ]


def _flatten_distinct_terms(texts: pa.Array) -> np.ndarray:
    return np.concatenate(_extract_distinct_terms(texts))


def _locate(docs: DataFrame, revealing_terms: DataFrame) -> DataFrame:
    """Return the revealing `terms` of each document, omitting documents that have none."""
    bloom_filter = broadcast_bloom_filter(revealing_terms, TERM)

    def find_candidate_terms(blocks):
        for block in blocks:
            if len(block):
                terms_per_doc = _extract_distinct_terms(block["text"])
                hits = [
                    terms[bloom_filter.value.passing(terms)].view(np.int64)
                    for terms in terms_per_doc
                ]
                yield {**{name: block[name] for name in DOC_KEY}, "terms": hits}

    schema = "place bigint, variant bigint, terms array<bigint>"
    candidates = map_blocks(select_keyed_texts(docs), schema, find_candidate_terms)
    candidates = materialize(
        candidates.select(*DOC_KEY, F.explode("terms").alias(TERM)), "suspect-terms"
    )
    matches = skew_safe_join(candidates.rows, revealing_terms, [TERM], "semi")
    doc_terms = matches.groupBy(DOC_KEY).agg(F.collect_set(TERM).alias("terms"))
    return materialize(doc_terms, "revealing-words", expected=candidates.count).rows
