"""Remove every occurrence of repeated passages from a corpus using Aho-Corasick automata.

The repeated phrases of a large corpus do not fit in a single automaton, and scanning the corpus
once per automaton would take quadratic time. Instead, phrases are sharded by anchor, and each
document segment is streamed to the only shard that can contain its phrases (see `stretches`). Each
shard verifies the repeated phrases by exact word comparison, compiles them into an automaton, and
matches its segments against it.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain, count

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cardsieve.llm.arrays import as_bytes
from cardsieve.llm.documents import annotate
from cardsieve.llm.hashing import WordBlock
from cardsieve.llm.stretches import (
    SPANS_TYPE,
    WindowConfig,
    iter_gaps,
    merge_spans,
    find_repeated_spans,
)

Phrase = tuple[int, ...]


def remove_repeated_phrases(docs: DataFrame, min_words: int = 35) -> DataFrame:
    """Add `n_words`, `removed_spans` (maximal runs of words, end exclusive) and `kept_text`.

    Words are split on ASCII whitespace and compared without normalization. A word is removed if it
    falls in a window of `min_words` consecutive words that also occurs elsewhere, in the same or
    another document, so the first occurrence is removed too. Windows are evaluated on the original
    input. `kept_text` joins the remaining words with single spaces.

    A null or empty text has no words, and nothing is removed from a text shorter than one window.
    Rows with the same id and text count as one document rather than a repeat, and all get the same
    result. Rows with different texts are separate documents, even if their ids are equal or null.
    """

    def locate_occurrences(segments: pa.RecordBatch):
        get_word_id = defaultdict(count().__next__).__getitem__
        texts = [
            tuple(map(get_word_id, text.split())) for text in as_bytes(segments["text"])
        ]
        automaton = ahocorasick.Automaton(
            ahocorasick.STORE_LENGTH, ahocorasick.KEY_SEQUENCE
        )
        for phrase in _find_repeated_phrases(
            texts, segments["copied"].to_pylist(), min_words
        ):
            automaton.add_word(phrase)
        automaton.make_automaton()
        matches = [
            (row, last + 1 - length, last + 1)
            for row, text in enumerate(texts if len(automaton) else [])
            for last, length in automaton.iter(text)
        ]
        return tuple(np.array(matches, np.int64).reshape(-1, 3).T)

    def remove_word_spans(texts, spans):
        all_words = [text.split() for text in as_bytes(texts)]
        removed_spans = list(merge_spans(spans))
        kept_texts = [
            b" ".join(chain.from_iterable(words[gap] for gap in iter_gaps(doc_spans)))
            for words, doc_spans in zip(all_words, removed_spans)
        ]
        return {
            "n_words": list(map(len, all_words)),
            "removed_spans": removed_spans,
            "kept_text": kept_texts,
        }

    spans = find_repeated_spans(
        docs, WindowConfig(WordBlock, min_words), locate_occurrences
    )
    schema = f"n_words bigint, removed_spans {SPANS_TYPE}, kept_text string"
    return annotate(docs, schema, remove_word_spans, spans)


def _find_repeated_phrases(
    texts: list[Phrase], duplicate_flags: list[bool], window_size: int
) -> Iterator[Phrase]:
    """Yield fully duplicated segments, then the repeated windows of the remaining segments."""
    duplicate_windows = set()
    window_counts = Counter()
    for text, is_duplicate in zip(texts, duplicate_flags):
        windows = [
            text[start : start + window_size]
            for start in range(len(text) - window_size + 1)
        ]
        (duplicate_windows if is_duplicate else window_counts).update(windows)
        if is_duplicate:
            yield text
    yield from (
        window
        for window, freq in window_counts.items()
        if freq > 1 or window in duplicate_windows
    )
