"""Detect PII in text: email addresses, IP addresses, card numbers and phone numbers."""

import re
from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class Span(NamedTuple):
    """A character range [start, end) and its replacement text."""

    kind: str
    start: int
    end: int
    replacement: str


def _extract_digits(text: str) -> list[int]:
    return [int(char) for char in text if char.isdigit()]


def _is_ip_address(text: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in text.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(text: str) -> bool:
    digits = _extract_digits(text)
    luhn_sum = sum(digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


# Group 1 captures the identifier. A pattern's second alternative consumes runs in which no match
# can start; without it, the search would be quadratic in the run length.
_IDENTIFIER_RULES: dict[str, tuple[str, Callable[[str], bool]]] = {
    "email": (
        r"([A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+)|[A-Za-z0-9._%+-]+",
        lambda text: True,
    ),
    "ip": (r"([0-9]++\.[0-9]++\.[0-9]++\.[0-9]++)|[0-9]+", _is_ip_address),
    "card": (r"([0-9](?:[ -]?[0-9]++)+)", _is_card),
    "phone": (
        r"(\+[0-9][ ().0-9-]+[0-9])",
        lambda text: 8 <= len(_extract_digits(text)) <= 15,
    ),
}
_PREFILTER_PATTERN = (
    r"@[A-Za-z0-9-]|[0-9]\.[0-9]+\.[0-9]+\.[0-9]|[0-9]([ -]?[0-9]){15}|\+[0-9]"
)

KINDS = list(_IDENTIFIER_RULES)


def find_candidate_rows(texts: pa.Array) -> np.ndarray:
    """Return the indices of rows that pass the regex prefilter and may contain an identifier."""
    return np.flatnonzero(pc.match_substring_regex(texts, _PREFILTER_PATTERN))


def find_identifiers(text: str) -> list[Span]:
    """Return each kind's valid leftmost, non-overlapping matches, ordered by kind and start."""
    return [
        Span(kind, *match.span(), f"[{kind.upper()}]")
        for kind, (pattern, is_valid) in _IDENTIFIER_RULES.items()
        for match in re.finditer(pattern, text)
        if match[1] and is_valid(match[1])
    ]


def normalize_identifier(text: str, span: Span) -> str:
    """Return an identifier's canonical 'kind:value' form, ignoring case and number formatting."""
    value = text[span.start : span.end].lower()
    is_number = span.kind in ("card", "phone")
    return f"{span.kind}:{re.sub('[^0-9]', '', value) if is_number else value}"


def replace_spans(text: str, spans: Iterable[Span]) -> str:
    """Replace each span in `text`. Overlapping spans are merged and use the first replacement."""
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: span.start):
        if span.start >= cursor:
            parts += text[cursor : span.start], span.replacement
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
