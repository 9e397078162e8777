"""Column expressions for masking, tokenizing, validating and cleaning card numbers."""

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardsieve.functions.text import is_full_match

MASKED_CHARACTERS = 9

_DIGIT_SEPARATORS = " \N{NO-BREAK SPACE}-"

# Block size of SHA-256 and the two HMAC pad bytes (RFC 2104).
_BLOCK_BYTES = 64
_INNER_PAD = 0x36
_OUTER_PAD = 0x5C


def mask_card(card: Column | str) -> Column:
    """Replace the last nine characters (all, if fewer) with nine asterisks, preserving nulls."""
    visible_prefix = F.left(card, F.length(card) - MASKED_CHARACTERS)
    return F.concat(visible_prefix, F.lit("*" * MASKED_CHARACTERS))


def tokenize_card(card: Column | str, key: bytes) -> Column:
    """Return the HMAC-SHA-256 of the card's UTF-8 bytes as 64 lowercase hex digits.

    The padded key is a literal in the query plan, so treat plans and event logs as secrets.
    """
    if len(key) > _BLOCK_BYTES:
        key = hashlib.sha256(key).digest()
    padded_key = key.ljust(_BLOCK_BYTES, b"\0")

    def digest(pad: int, message: Column) -> Column:
        return F.sha2(
            F.concat(F.lit(bytes(byte ^ pad for byte in padded_key)), message), 256
        )

    return digest(_OUTER_PAD, F.unhex(digest(_INNER_PAD, F.encode(card, "UTF-8"))))


def is_card_number(card: Column | str) -> Column:
    """Return true if the value consists of 12 to 19 ASCII digits."""
    return is_full_match(card, "[0-9]{12,19}")


def get_checksum_status(card: Column | str) -> Column:
    """Return 'malformed' for an invalid format, else 'valid' or 'bad_checksum' (Luhn check)."""
    return (
        F.when(~is_card_number(card), "malformed")
        .when(F.call_function("luhn_check", card), "valid")
        .otherwise("bad_checksum")
    )


def clean_card(card: Column | str) -> Column:
    """Remove digit separators (spaces, no-break spaces and hyphens) from a card number."""
    for separator in _DIGIT_SEPARATORS:
        card = F.replace(card, F.lit(separator))
    return card
