"""Identify a card's vendor from its number prefix.

Rules map each vendor to its prefixes. When prefixes overlap, their lengths are tried in order of
first appearance in the rules, and a duplicate prefix resolves to the last vendor that declares it.
The rules compile to a single CASE expression; for thousands of prefixes stored in a table, see
`cardsieve.operators.prefix_rules`.
"""

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

VendorRules = Mapping[str, Sequence[str]]

# Standard card prefixes by vendor. They are matched literally: '#' and '%' are not wildcards.
STANDARD_RULES: VendorRules = {
    "maestro": ("5018", "5020", "5038", "56##"),
    "mastercard": ("51", "52", "54", "55", "222%"),
    "visa": ("4",),
    "amex": ("34", "37"),
    "discover": ("6011", "65"),
    "diners": ("300", "301", "304", "305", "36", "38"),
    "jcb16": ("35",),
    "jcb15": ("2131", "1800"),
}

_WILDCARDS = {"#": "[0-9]", "%": ".*"}
_MATCHES_NOTHING = "(?!)"


def get_vendor(card: Column | str, rules: VendorRules = STANDARD_RULES) -> Column:
    """Return the card's vendor, or null if no prefix matches or the matched rule has no vendor."""
    return _build_case_when(
        (F.startswith(card, F.lit(prefix)), vendor or None)
        for prefix, vendor in _probes(rules)
    )


def has_vendor(card: Column | str, rules: VendorRules = STANDARD_RULES) -> Column:
    """Return true if `get_vendor` finds a vendor, or null for a null card.

    Prefer this in filters. Predicate pushdown re-evaluates the expression that produces `card`
    (such as splitting a line) for every reference to it, and this references it only once.
    """
    pattern = _MATCHES_NOTHING
    for prefix, vendor in reversed(_probes(rules)):
        literal = re.escape(prefix)
        pattern = f"{literal}|{pattern}" if vendor else f"(?!{literal})(?:{pattern})"
    return F.regexp_like(card, F.lit(rf"\A(?:{pattern})"))


def get_matched_prefix(
    card: Column | str, rules: VendorRules = STANDARD_RULES
) -> Column:
    """Return the prefix that determines the card's vendor, or null if none matches."""
    return _build_case_when(
        (F.startswith(card, F.lit(prefix)), prefix) for prefix, _ in _probes(rules)
    )


def get_vendor_by_pattern(
    card: Column | str, rules: VendorRules = STANDARD_RULES
) -> Column:
    """Return the card's vendor, treating '#' (one digit) and '%' (any text) as wildcards."""
    return _build_case_when(
        (_matches_prefix_pattern(card, prefix), vendor or None)
        for prefix, vendor in _probes(rules)
    )


def _probes(rules: VendorRules) -> list[tuple[str, str]]:
    """Return the (prefix, vendor) pairs in order of precedence."""
    vendor_by_prefix = {
        prefix: vendor for vendor, prefixes in rules.items() for prefix in prefixes
    }
    lengths = list(dict.fromkeys(map(len, vendor_by_prefix)))
    return sorted(
        vendor_by_prefix.items(), key=lambda item: lengths.index(len(item[0]))
    )


def _matches_prefix_pattern(card: Column | str, pattern: str) -> Column:
    if not _WILDCARDS.keys() & set(pattern):
        return F.startswith(card, F.lit(pattern))
    regex = "".join(_WILDCARDS.get(char) or re.escape(char) for char in pattern)
    return F.regexp_like(card, F.lit(rf"(?s)\A{regex}"))


def _build_case_when(cases: Iterable[tuple[Column, str | None]]) -> Column:
    case_expr = F.when(F.lit(False), "")
    for condition, value in cases:
        case_expr = case_expr.when(condition, value)
    return case_expr
