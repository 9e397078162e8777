"""Score toxicity by matching a weighted lexicon against deobfuscated text with Aho-Corasick."""

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property

import ahocorasick
import numpy as np

from cardsieve.llm.arrays import CharacterLookupTable, to_code_points, is_word_character

# Lowercase Cyrillic, Greek and other homoglyphs of Latin letters.
HOMOGLYPHS = {
    "a": "аαɑ",
    "b": "вβ",
    "c": "сϲ",
    "d": "ԁ",
    "e": "еε",
    "g": "ɡ",
    "h": "нһ",
    "i": "іιı",
    "j": "ј",
    "k": "кκ",
    "l": "ӏ",
    "m": "м",
    "n": "η",
    "o": "оο",
    "p": "рρ",
    "s": "ѕ",
    "t": "тτ",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хχ",
    "y": "уγ",
}
# Leetspeak digits and symbols, mapped to the letters they replace. "1" is also tried as "l".
LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "i",
    "$": "s",
    "@": "a",
}
# Smoothing term added to the word count so that one word cannot dominate a short text's score.
LENGTH_PRIOR = 100
# Cap on each entry's hit rate, in hits per 100 words.
MAX_RATE = 2.0

_HOMOGLYPH_TO_LATIN = {
    glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
}
_LEET_TABLES = str.maketrans(LEET_SUBSTITUTIONS), str.maketrans(
    LEET_SUBSTITUTIONS | {"1": "l"}
)
_LEET_SYMBOLS = "".join(symbol for symbol in LEET_SUBSTITUTIONS if not symbol.isdigit())
_OBFUSCATED_WORD = re.compile(f" [^ {''.join(LEET_SUBSTITUTIONS)}]*+[^ ]+")


def _normalize_character(character: str) -> int:
    if unicodedata.category(character) == "Cf":
        return 0
    letter = character.lower()[0]
    return ord(
        _HOMOGLYPH_TO_LATIN.get(letter, letter)
        if is_word_character(letter) or letter in _LEET_SYMBOLS
        else " "
    )


_normalize_characters = CharacterLookupTable(_normalize_character, np.uint32)


def get_normalized_variants(text: str) -> list[str]:
    """Return one or two normalized variants, as lowercase words surrounded by single spaces.

    Normalizes full-width letters, styled letters and homoglyphs, and removes invisible characters.
    Leetspeak is decoded in words that contain a letter, but trailing symbols are stripped instead.
    A second variant is returned only if decoding "1" as "l" gives a different result.
    """
    codes = _normalize_characters(
        to_code_points(f" {unicodedata.normalize('NFKC', text)} ")
    )
    normalized_text = codes[codes != 0].tobytes().decode("utf-32-le")
    if not any(leet_char in normalized_text for leet_char in LEET_SUBSTITUTIONS):
        return [_normalize_spaces(normalized_text)]

    def decode_leet(table: dict) -> str:
        def decode_word(match: re.Match) -> str:
            word = match[0].rstrip(_LEET_SYMBOLS)
            return word.translate(table) if any(map(str.isalpha, word)) else word

        return _normalize_spaces(_OBFUSCATED_WORD.sub(decode_word, normalized_text))

    return list(
        dict.fromkeys(
            map(
                decode_leet,
                _LEET_TABLES if "1" in normalized_text else _LEET_TABLES[:1],
            )
        )
    )


def compute_hit_rate(hit_count: int, normalized_text: str) -> float:
    """Return the smoothed number of hits per 100 words of normalized text, capped at `MAX_RATE`."""
    return min(
        100 * hit_count / (normalized_text.count(" ") - 1 + LENGTH_PRIOR), MAX_RATE
    )


@dataclass(frozen=True)
class Lexicon:
    """Weighted entries, plus an allowlist (`exceptions`) of phrases in which matches are ignored.

    Each entry or exception is a word or phrase; a trailing `*` makes it a prefix match. The
    log-odds that a text is toxic are `bias` plus the weighted sum of the entries' hit rates (see
    `compute_hit_rate`).
    """

    weights: Mapping[str, float] = field(default_factory=dict)
    exceptions: Sequence[str] = ()
    bias: float = -3.0

    def score(self, text: str) -> float:
        """Return the probability that the text is toxic."""
        rates = self.rates(get_normalized_variants(text))
        log_odds = self.bias + sum(
            self.weights[entry] * rate for entry, rate in rates.items()
        )
        return (1 + math.tanh(log_odds / 2)) / 2

    def rates(self, variants: list[str]) -> dict[str, float]:
        """Return the hit rate of each entry found in any normalized variant of a text."""
        unique_hits = {hit for variant in variants for hit in self.hits(variant)}
        counts = Counter(entry for _, entry in sorted(unique_hits))
        return {
            entry: compute_hit_rate(count, variants[0])
            for entry, count in counts.items()
        }

    def hits(self, normalized_text: str) -> Iterator[tuple[int, str]]:
        """Yield the start offset and entry of each match that is not contained in an exception."""
        matches = list(self._automaton.iter(normalized_text)) if self.weights else []
        spans = ((end - length + 1, -end, entry) for end, (length, entry) in matches)
        exception_end = -1
        for start, negated_end, entry in sorted(spans):
            if not entry:
                exception_end = max(exception_end, -negated_end)
            elif -negated_end > exception_end:
                yield start, entry

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        phrase_to_entry = {entry: entry for entry in self.weights} | dict.fromkeys(
            self.exceptions, ""
        )
        for phrase, entry in phrase_to_entry.items():
            pattern = get_normalized_variants(phrase)[0]
            if pattern.strip():
                pattern = pattern.rstrip() if phrase.endswith("*") else pattern
                automaton.add_word(pattern, (len(pattern), entry))
        if not len(automaton):
            raise ValueError("no entry of the lexicon has a word")
        automaton.make_automaton()
        return automaton


def _normalize_spaces(text: str) -> str:
    return " ".join(["", *text.split(), ""])
