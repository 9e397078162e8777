"""Brute-force reference implementations of the exact operators. `docs` maps ids to texts."""

import re
import string
from collections import Counter
from itertools import combinations, groupby

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def find_contiguous_spans(positions: set[int]) -> list[tuple[int, int]]:
    """Merge consecutive positions into (start, end) spans, end exclusive."""
    grouped = groupby(enumerate(sorted(positions)), lambda pair: pair[1] - pair[0])
    return [
        (run[0][1], run[-1][1] + 1) for run in (list(group) for _, group in grouped)
    ]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def find_contamination(
    docs: dict, benchmark_items: list[tuple], length: int = 10
) -> dict:
    """Return each document's word count, matched word positions and matching benchmark item ids."""

    def tokenize(text):
        return re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
        )

    ngram_index = {}
    for item_id, text in benchmark_items:
        item_words = tokenize(text)
        for start in range(max(len(item_words) - length + 1, bool(item_words))):
            ngram_index.setdefault(
                tuple(item_words[start : start + length]), set()
            ).add(item_id)
    results = {}
    ngram_sizes = set(map(len, ngram_index))
    for doc_id, text in docs.items():
        doc_words = tokenize(text)
        matched_positions = set()
        matched_item_ids = set()
        for size in ngram_sizes:
            for start in range(len(doc_words) - size + 1):
                if item_ids := ngram_index.get(tuple(doc_words[start : start + size])):
                    matched_positions.update(range(start, start + size))
                    matched_item_ids |= item_ids - {None}
        results[doc_id] = (
            len(doc_words),
            sorted(matched_positions),
            sorted(matched_item_ids),
        )
    return results


def identifiers(text: str | None) -> list[tuple[str, int, int]]:
    """Return the type, start and end of each PII match."""

    def extract_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def is_luhn_valid(match):
        doubled = (
            digit * (1 + position % 2)
            for position, digit in enumerate(extract_digits(match)[::-1])
        )
        return sum(value - 9 * (value > 9) for value in doubled) % 10 == 0

    pii_rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        (
            "card",
            r"[0-9]([ -]?[0-9])+",
            lambda m: 16 <= len(extract_digits(m)) <= 19 and is_luhn_valid(m),
        ),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 8 <= len(extract_digits(match)) <= 15,
        ),
    ]
    return [
        (pii_type, *match.span())
        for pii_type, pattern, is_valid in pii_rules
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def cluster_near_duplicates(
    docs: dict, shingle_size: int, threshold_percent: int = 80
) -> dict:
    """Cluster by Jaccard similarity; return each document's shingle count and its cluster's minimum id."""
    shingle_sets = {}
    for doc_id, text in docs.items():
        words = split_words((text or "").translate(_LOWER))
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingle_sets[doc_id] = {
            " ".join(words[start : start + shingle_size]) for start in starts
        }
    clusters = {doc_id: {doc_id} for doc_id in docs}
    for left_id, right_id in combinations(filter(shingle_sets.get, docs), 2):
        min_size, max_size = sorted(
            [len(shingle_sets[left_id]), len(shingle_sets[right_id])]
        )
        if (
            clusters[left_id] is not clusters[right_id]
            and 100 * min_size >= threshold_percent * max_size
        ):
            overlap = len(shingle_sets[left_id] & shingle_sets[right_id])
            if 100 * overlap >= threshold_percent * (min_size + max_size - overlap):
                merged = clusters[left_id] | clusters[right_id]
                clusters.update(dict.fromkeys(merged, merged))
    return {
        doc_id: (len(shingle_sets[doc_id]), min(clusters[doc_id])) for doc_id in docs
    }


def repeated_bytes(docs: dict, length: int) -> dict:
    """Return each document's duplicate byte spans and the bytes left after removing them."""
    seen, results = set(), {}
    for doc_id in sorted(docs):
        data, removed_positions = (docs[doc_id] or "").encode(), set()
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removed_positions.update(range(start, start + length))
            seen.add(data[start : start + length])
        remaining_bytes = bytes(
            byte
            for position, byte in enumerate(data)
            if position not in removed_positions
        )
        results[doc_id] = find_contiguous_spans(removed_positions), remaining_bytes
    return results


def repeated_phrases(docs: dict, length: int) -> dict:
    """Return each document's word count, repeated word spans and the text left after removing them."""

    def get_ngrams(words):
        return [
            " ".join(words[start : start + length])
            for start in range(len(words) - length + 1)
        ]

    ngram_counts = Counter(
        ngram for text in docs.values() for ngram in get_ngrams(split_words(text))
    )
    results = {}
    for doc_id, text in docs.items():
        words, removed_positions = split_words(text), set()
        for start, ngram in enumerate(get_ngrams(words)):
            if ngram_counts[ngram] > 1:
                removed_positions.update(range(start, start + length))
        remaining_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        results[doc_id] = (
            len(words),
            find_contiguous_spans(removed_positions),
            remaining_text,
        )
    return results
